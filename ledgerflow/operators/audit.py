"""Audits of what the loads drop, repeat or receive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.keys import transaction_key
from ledgerflow.functions.money import exact_sum
from ledgerflow.functions.parsing import strict_event_time
from ledgerflow.operators import clean, star

_KEY_PARTS = ["from_account", "to_account", "timestamp"]


def _has_key():
    return (F.col("from_account").isNotNull() & F.col("to_account").isNotNull()
            & F.col("timestamp").isNotNull())


def restatement_history(raw_transfers: DataFrame) -> DataFrame:
    """Transfer keys delivered in two or more distinct versions.

    First aggregates per (key, version) so repeated rows collapse before the
    per-key aggregate; a key's versions are few, so the second shuffle is small.
    """
    versions = (raw_transfers.filter(_has_key())
                .groupBy(*schemas.TRANSFER_FIELDS)
                .agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"),
                     F.max("landed_at").alias("last")))
    per_key = (versions.groupBy(*_KEY_PARTS)
               .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"),
                    F.min("first").alias("first_landed_at"), F.max("last").alias("last_landed_at"))
               .filter(F.col("versions") >= 2))
    return per_key.select(
        transaction_key(F.col("from_account"), F.col("to_account"), F.col("timestamp"))
        .alias("transaction_sk"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("rows").cast("bigint").alias("rows"),
        "first_landed_at", "last_landed_at")


def transfer_dedup_audit(bronze: DataFrame) -> DataFrame:
    """Per event day: raw rows, rows without a full key, exact copies and
    conflicting versions that the silver dedup drops, and rows it loads.

    Distinct rows are counted by grouping on the 11 columns first; the
    per-day totals then come from that much smaller table.
    """
    base = bronze.withColumn("_keyed", _has_key())
    per_day = base.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("_keyed")).alias("null_key_rows"))
    distinct_rows = (base.filter("_keyed")
                     .groupBy("event_date", *schemas.TRANSFER_FIELDS)
                     .agg(F.count(F.lit(1)).alias("n")))
    per_key = (distinct_rows.groupBy("event_date", *_KEY_PARTS)
               .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")))
    keyed = per_key.groupBy("event_date").agg(
        F.sum("rows").alias("keyed_rows"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("loaded_rows")).withColumnRenamed("event_date", "keyed_date")
    # NULL is a day of its own: rows whose time text cannot be read.
    j = per_day.join(keyed, F.col("event_date").eqNullSafe(F.col("keyed_date")), "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "event_date", F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        (z("keyed_rows") - z("distinct_rows")).alias("exact_copy_rows"),
        (z("distinct_rows") - z("loaded_rows")).alias("conflicting_rows"),
        z("loaded_rows").alias("loaded_rows"))


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Per event day: rows, rows landed on a later date, and the worst delay
    in whole minutes from event time to landing."""
    dated = bronze.filter(F.col("event_date").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", strict_event_time(F.col("timestamp")),
                              F.col("landed_at"))
    delay = F.floor(micros / F.lit(60_000_000))
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.to_date("landed_at") > F.col("event_date")).alias("late_rows"),
        F.max(delay).cast("bigint").alias("max_delay_minutes"))


def pattern_key_collisions(patterns: DataFrame) -> DataFrame:
    """Transfer keys listed more than once in the parsed attempts."""
    return (patterns.filter(F.col("transaction_sk").isNotNull())
            .groupBy("transaction_sk")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("pattern_group_id").alias("attempt_groups"))
            .filter(F.col("occurrences") > 1))


def unmatched_attempt_transfers(patterns: DataFrame, silver: DataFrame) -> DataFrame:
    """Attempt transfers with no silver transfer of equal key and time."""
    loaded = silver.select("transaction_sk", F.col("transaction_timestamp").alias("timestamp"))
    listed = patterns.select("pattern_group_id", "transaction_sk", "timestamp").distinct()
    cond = ((listed["transaction_sk"] == loaded["transaction_sk"])
            & (listed["timestamp"] == loaded["timestamp"]))
    return listed.join(loaded, cond, "left_anti")


def published_vs_current(bronze: DataFrame, patterns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per day and payment currency: fact rows and amount paid as published at the midnight
    that ends the day, from what had landed by then, and as they are now.

    Both states come from one pass: the best row of each transfer among those landed in time,
    and the best of all.  A key with very many rows shrinks to one row of each kind per task
    before it is shuffled.
    """
    midnight = F.date_add("event_date", 1).cast("timestamp_ntz")
    rows = clean.keyed_transfers(bronze).withColumn("in_time", F.coalesce(F.col("landed_at") <= midnight, F.lit(False)))
    best = clean.keep_first(rows, [*_KEY_PARTS, "in_time"], clean.transfer_preference())
    rank = F.row_number().over(Window.partitionBy(*_KEY_PARTS).orderBy(*clean.transfer_preference()))
    either = best.withColumn("is_current", rank == 1).where("in_time or is_current")
    fact = star.fact_transactions(clean.typed_transfers(either), patterns, accounts)

    def figures(name: str, counted) -> list:
        paid = F.coalesce(exact_sum(F.when(counted, F.col("amount_paid"))), F.lit(0.0))
        return [F.count_if(counted).alias(f"{name}_transactions"), paid.alias(f"{name}_paid")]

    return fact.groupBy(F.to_date("transaction_timestamp").alias("transaction_date"), F.col("payment_currency").alias("currency")).agg(
        *figures("published", F.col("in_time")), *figures("current", F.col("is_current"))).select(
        "transaction_date", "currency", "published_transactions", "current_transactions", "published_paid", "current_paid")


def owner_link_repair(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts of transfers that the account list has only under a zero-padded bank id or with
    spaces around the account number, with the owner found there.

    ``transfers`` holds each transfer once.  Of several candidates, the one with the smallest
    owner id, then owner name, gives the owner.
    """
    def side(name):
        return F.struct(*[F.col(f"{name}_{c}").alias(c) for c in ("account_sk", "account", "bank")])

    used = (transfers.select(F.explode(F.array_distinct(F.array(side("from"), side("to")))).alias("a")).select("a.*")
            .where("account_sk is not null").groupBy("account_sk", "account", "bank").agg(F.count(F.lit(1)).alias("transfers")))
    missing = used.join(accounts, F.col("account_sk") == F.col("bank_account_surrogate_key"), "left_anti")
    # Structs compare by their first difference; a NULL comes after every value.
    order = F.struct(*[part for c in ("entity_id", "entity_name") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    listed = (accounts.groupBy(F.col("bank_id").alias("bank"), F.trim("account_number").alias("number"))
              .agg(F.count(F.lit(1)).alias("candidates"), F.min(order).alias("owner")))
    return missing.withColumn("number", F.trim("account")).join(listed, ["bank", "number"]).select(
        F.col("account_sk").alias("bank_account_sk"), F.col("account").alias("account_number"), F.col("bank").alias("bank_id"),
        "owner.entity_id", "owner.entity_name", "candidates", "transfers")


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the audits over the raw tables and layer CTEs.
def _layers(select: str) -> str:
    from ledgerflow.operators.star import layers_sql
    return layers_sql(select)


_RAW_COLS = ('"timestamp", from_bank, from_account, to_bank, to_account, amount_received, '
             'receiving_currency, amount_paid, payment_currency, payment_format, is_laundering')
_KEYED = 'from_account IS NOT NULL AND to_account IS NOT NULL AND "timestamp" IS NOT NULL'
_EVENT_DATE = "CAST(try_strptime(\"timestamp\", '%Y/%m/%d %H:%M') AS DATE)"

RESTATEMENT_HISTORY_SQL = f"""
WITH v AS (
    SELECT {_RAW_COLS}, count(*) AS n, min(landed_at) AS first, max(landed_at) AS last
    FROM raw_transfers WHERE {_KEYED} GROUP BY ALL
)
SELECT md5(from_account || '-' || to_account || '-' || "timestamp") AS transaction_sk,
       CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows,
       min(first) AS first_landed_at, max(last) AS last_landed_at
FROM v GROUP BY from_account, to_account, "timestamp" HAVING count(*) >= 2"""

TRANSFER_DEDUP_AUDIT_SQL = f"""
WITH b AS (SELECT *, {_EVENT_DATE} AS event_date, {_KEYED} AS keyed FROM raw_transfers),
per_day AS (
    SELECT event_date, count(*) AS raw_rows, count(*) FILTER (WHERE NOT keyed) AS null_key_rows
    FROM b GROUP BY event_date
), keyed AS (
    SELECT event_date, count(*) AS keyed_rows,
           count(DISTINCT ({_RAW_COLS})) AS distinct_rows,
           count(DISTINCT (from_account, to_account, "timestamp")) AS loaded_rows
    FROM b WHERE keyed GROUP BY event_date
)
SELECT p.event_date, CAST(p.raw_rows AS BIGINT) AS raw_rows, CAST(p.null_key_rows AS BIGINT) AS null_key_rows,
       CAST(coalesce(k.keyed_rows, 0) - coalesce(k.distinct_rows, 0) AS BIGINT) AS exact_copy_rows,
       CAST(coalesce(k.distinct_rows, 0) - coalesce(k.loaded_rows, 0) AS BIGINT) AS conflicting_rows,
       CAST(coalesce(k.loaded_rows, 0) AS BIGINT) AS loaded_rows
FROM per_day p LEFT JOIN keyed k ON p.event_date IS NOT DISTINCT FROM k.event_date"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {_EVENT_DATE} AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(landed_at AS DATE) > {_EVENT_DATE}) AS BIGINT) AS late_rows,
       CAST(max(floor(date_diff('microsecond', strptime("timestamp", '%Y/%m/%d %H:%M'), landed_at)
                      / 60000000.0)) AS BIGINT) AS max_delay_minutes
FROM raw_transfers WHERE {_EVENT_DATE} IS NOT NULL GROUP BY 1"""

PATTERN_KEY_COLLISIONS_SQL = _layers("""
SELECT transaction_sk, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT pattern_group_id) AS BIGINT) AS attempt_groups
FROM silver_patterns WHERE transaction_sk IS NOT NULL GROUP BY transaction_sk HAVING count(*) > 1""")

UNMATCHED_ATTEMPT_TRANSFERS_SQL = _layers("""
SELECT DISTINCT p.pattern_group_id, p.transaction_sk, p."timestamp"
FROM silver_patterns p
WHERE NOT EXISTS (SELECT 1 FROM silver_transactions t
                  WHERE t.transaction_sk = p.transaction_sk AND t.transaction_timestamp = p."timestamp")""")


# The fact of what had landed by the midnight after each transfer's day, beside the present one.
_IN_TIME = f"(SELECT * FROM raw_transfers WHERE landed_at <= CAST({_EVENT_DATE} + 1 AS TIMESTAMP))"


def _published_vs_current_sql() -> str:
    from ledgerflow.operators.clean import silver_transactions_sql
    sums = """SELECT CAST(transaction_timestamp AS DATE) AS d, payment_currency AS c, count(*) AS n,
        sum(CAST(round(CAST(amount_paid AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))) AS paid
    FROM {} t LEFT JOIN attempt_links l USING (transaction_sk, transaction_timestamp) GROUP BY ALL"""
    return _layers("," + silver_transactions_sql("IS NOT NULL", _IN_TIME, "published_transfers") + f"""
, p AS ({sums.format("published_transfers")}), q AS ({sums.format("silver_transactions")})
SELECT coalesce(p.d, q.d) AS transaction_date, coalesce(p.c, q.c) AS currency, coalesce(p.n, 0) AS published_transactions,
       coalesce(q.n, 0) AS current_transactions, CAST(coalesce(p.paid, 0) AS DOUBLE) AS published_paid,
       CAST(coalesce(q.paid, 0) AS DOUBLE) AS current_paid
FROM p FULL JOIN q ON p.d = q.d AND p.c IS NOT DISTINCT FROM q.c""")


PUBLISHED_VS_CURRENT_SQL = _published_vs_current_sql()

OWNER_LINK_REPAIR_SQL = _layers("""
, used AS (
    SELECT k, a, b, count(DISTINCT transaction_sk) AS n FROM (
        SELECT transaction_sk, from_account_sk AS k, from_account AS a, from_bank AS b FROM fact
        UNION ALL SELECT transaction_sk, to_account_sk, to_account, to_bank FROM fact)
    WHERE k IS NOT NULL AND k NOT IN (SELECT bank_account_surrogate_key FROM silver_accounts
                                      WHERE bank_account_surrogate_key IS NOT NULL)
    GROUP BY ALL
)
SELECT k AS bank_account_sk, a AS account_number, b AS bank_id, entity_id, entity_name,
       count(*) OVER (PARTITION BY k) AS candidates, n AS transfers
FROM used JOIN silver_accounts s ON s.bank_id = b AND trim(s.account_number, ' ') = trim(a, ' ')
QUALIFY row_number() OVER (PARTITION BY k ORDER BY entity_id NULLS LAST, entity_name NULLS LAST) = 1""")
