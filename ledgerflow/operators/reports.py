"""Reports over the fact, the marts and the attempt dimension.

Most read a stored mart rather than the fact, so dashboard figures cost one
small aggregation.  Money totals are kept per currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.keys import account_key, packed, unpacked
from ledgerflow.functions.money import exact_sum
from ledgerflow.values import UNCLASSIFIED_ID


def payment_format_analysis(fact: DataFrame) -> DataFrame:
    """Per payment format: all transfers, laundering transfers and their share."""
    agg = fact.groupBy("payment_format").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_laundering")).alias("laundering_count"))
    return agg.withColumn("laundering_rate",
                          F.col("laundering_count").cast("double") / F.col("total_transactions"))


def pattern_type_rollup(dim_patterns: DataFrame) -> DataFrame:
    """Per attempt type (excluding the Unclassified member): attempts, their
    transfers, average length and average day span."""
    return (dim_patterns.filter(F.col("pattern_group_id") != UNCLASSIFIED_ID)
            .groupBy("pattern_type")
            .agg(F.count(F.lit(1)).alias("pattern_groups"),
                 F.sum("chain_length").cast("bigint").alias("total_transactions"),
                 F.avg("chain_length").alias("avg_chain_length"),
                 F.avg("pattern_duration_days").alias("avg_duration_days")))


def hourly_heatmap(hourly: DataFrame) -> DataFrame:
    """Weekday by hour counts with a seven-step log-scaled intensity.

    The grid has at most 7 x 24 cells whatever the data size, so the maximum
    is taken with a window over all cells in one task.
    """
    cells = (hourly.groupBy(F.date_format("transaction_date", "EEE").alias("day_name"), "hour")
             .agg(F.sum("total_transactions").cast("bigint").alias("n")))
    m = F.max("n").over(Window.partitionBy())
    step = F.least(F.lit(7), F.lit(1) + F.floor(F.lit(7) * F.log1p("n") / F.log1p(m)))
    return cells.select("day_name", "hour", "n", step.cast("int").alias("step"))


def overview_kpis(hourly: DataFrame) -> DataFrame:
    """Total transfers, laundering transfers and the laundering rate."""
    agg = hourly.agg(F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                     F.sum("laundering_count").cast("bigint").alias("laundering_count"))
    return agg.withColumn("laundering_rate",
                          F.col("laundering_count").cast("double") / F.col("total_transactions"))


def currency_trend(hourly: DataFrame) -> DataFrame:
    """Daily transfers and amount paid per payment currency."""
    return (hourly.groupBy("transaction_date", "currency")
            .agg(F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                 exact_sum(F.col("total_transferred")).alias("total_transferred")))


def _chosen_keys(chosen: DataFrame) -> DataFrame:
    """``chosen(account_number, bank_id)`` with the key that transfers give these accounts."""
    bank = F.col("bank_id").cast("bigint")
    return chosen.select(account_key(F.col("account_number"), bank).alias("bank_account_sk"),
                         "account_number", bank.alias("bank_id")).distinct()


def transfers_of(fact: DataFrame, chosen: DataFrame) -> DataFrame:
    """The transfers that a chosen account sent or received."""
    key = _chosen_keys(chosen).select(packed(F.col("bank_account_sk")).alias("bank_account_sk")).filter("bank_account_sk is not null").distinct()
    sides = ["from_account_sk", "to_account_sk"]
    sent = key.select(F.col("bank_account_sk").alias("from_account_sk"), F.lit(True).alias("sent_by_chosen"))
    received = key.select(F.col("bank_account_sk").alias("to_account_sk"), F.lit(True).alias("received_by_chosen"))
    return (fact.withColumns({c: packed(F.col(c)) for c in sides})
            .join(sent, "from_account_sk", "left").join(received, "to_account_sk", "left")
            .filter(F.coalesce("sent_by_chosen", "received_by_chosen"))
            .select(*[unpacked(F.col(c)).alias(c) if c in sides else c for c in fact.columns]))


def account_drillthrough(currency_summary: DataFrame, activity: DataFrame,
                         chosen: DataFrame) -> DataFrame:
    """Currency rows of chosen accounts with that day's activity counts.

    ``chosen`` has (account_number, bank_id integer); its keys are computed
    the way transfers key accounts.
    """
    keys = _chosen_keys(chosen)
    counts = activity.select("bank_account_sk", "transaction_date", "transactions_sent",
                             "transactions_received", "laundering_txn_count")
    return (currency_summary.join(keys, "bank_account_sk")
            .join(counts, ["bank_account_sk", "transaction_date"], "left")
            .select("bank_account_sk", "account_number", "bank_id", "transaction_date", "currency",
                    "amount_transferred", "amount_received", "net_flow", "transactions_sent",
                    "transactions_received", "laundering_txn_count"))


def bank_names(dim_banks: DataFrame) -> DataFrame:
    """One name per bank id: the smallest non-NULL name."""
    return (dim_banks.filter(F.col("bank_id").isNotNull() & F.col("bank_name").isNotNull())
            .groupBy("bank_id").agg(F.min("bank_name").alias("bank_name")))


def bank_flow_named(flow: DataFrame, dim_banks: DataFrame) -> DataFrame:
    """The bank flow matrix with sending and receiving bank names."""
    names = bank_names(dim_banks)
    f = names.select(F.col("bank_id").alias("from_bank_id"), F.col("bank_name").alias("from_bank_name"))
    t = names.select(F.col("bank_id").alias("to_bank_id"), F.col("bank_name").alias("to_bank_name"))
    return (flow.join(f, "from_bank_id", "left").join(t, "to_bank_id", "left")
            .select("from_bank_id", "from_bank_name", "to_bank_id", "to_bank_name", "currency",
                    "total_transactions", "total_transferred"))


def cross_currency_pair_flow(fact: DataFrame) -> DataFrame:
    """Cross-currency transfers per day and currency pair, each side totalled
    in its own currency."""
    return (fact.filter(F.col("is_cross_currency"))
            .groupBy(F.to_date("transaction_timestamp").alias("transaction_date"),
                     "payment_currency", "receiving_currency")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 exact_sum(F.col("amount_paid")).alias("total_paid"),
                 exact_sum(F.col("amount_received")).alias("total_received")))


def entity_currency_exposure(currency_summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account net flows rolled up to owners per day and currency."""
    owners = (accounts.filter(F.col("bank_account_surrogate_key").isNotNull()
                              & F.col("entity_id").isNotNull())
              .select(packed(F.col("bank_account_surrogate_key")).alias("bank_account_sk"), "entity_id"))
    return (currency_summary.withColumn("bank_account_sk", packed(F.col("bank_account_sk"))).join(owners, "bank_account_sk")
            .groupBy("entity_id", "transaction_date", "currency")
            .agg(F.count_distinct("bank_account_sk").alias("accounts"),
                 exact_sum(F.col("amount_transferred")).alias("amount_transferred"),
                 exact_sum(F.col("amount_received")).alias("amount_received"),
                 exact_sum(F.col("net_flow")).alias("net_flow")))


def bank_laundering_exposure(fact: DataFrame) -> DataFrame:
    """Per bank: transfers sent and received, and how many are laundering.
    Both sides come from one pass over the fact."""
    sides = F.array(
        F.struct(F.col("from_bank").alias("bank_id"), F.lit(True).alias("sent")),
        F.struct(F.col("to_bank").alias("bank_id"), F.lit(False).alias("sent")),
    )
    legs = fact.select("is_laundering", F.inline(sides)).filter(F.col("bank_id").isNotNull())
    return legs.groupBy("bank_id").agg(
        F.count_if(F.col("sent")).alias("sent"),
        F.count_if(~F.col("sent")).alias("received"),
        F.count_if(F.col("sent") & F.col("is_laundering")).alias("laundering_sent"),
        F.count_if(~F.col("sent") & F.col("is_laundering")).alias("laundering_received"))


def pattern_account_participation(patterns: DataFrame) -> DataFrame:
    """Per account: attempts it took part in and attempt transfers it sent and
    received."""
    sides = F.array(
        F.struct(F.col("from_bank_account_sk").alias("bank_account_sk"), F.lit(True).alias("sent")),
        F.struct(F.col("to_bank_account_sk").alias("bank_account_sk"), F.lit(False).alias("sent")),
    )
    legs = patterns.select("pattern_group_id", F.inline(sides)).filter(
        F.col("bank_account_sk").isNotNull())
    return legs.groupBy("bank_account_sk").agg(
        F.count_distinct("pattern_group_id").alias("attempt_groups"),
        F.count_if(F.col("sent")).alias("transfers_sent"),
        F.count_if(~F.col("sent")).alias("transfers_received"))


def top_senders_by_volume(fact: DataFrame, dim_bank_accounts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts that sent the most distinct transfers.

    Counts are one aggregate per account; ``orderBy().limit(k)`` becomes a
    top-k in each task followed by a merge of ``k`` rows per task, so no task
    sees all accounts.  Ranks are numbered over those ``k`` rows.
    """
    sent = (fact.filter(F.col("from_account_sk").isNotNull())
            .groupBy(F.col("from_account_sk").alias("bank_account_sk"))
            .agg(F.count_distinct("transaction_sk").alias("transfers_sent")))
    order = [F.col("transfers_sent").desc(), F.col("bank_account_sk").asc()]
    top = (sent.orderBy(*order).limit(k)
           .withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    dims = (dim_bank_accounts.filter(F.col("bank_account_surrogate_key").isNotNull())
            .groupBy(F.col("bank_account_surrogate_key").alias("bank_account_sk"))
            .agg(F.min("account_number").alias("account_number"), F.min("bank_id").alias("bank_id")))
    return (top.join(dims, "bank_account_sk", "left")
            .select(F.col("rank").cast("int").alias("rank"), "bank_account_sk", "account_number",
                    "bank_id", "transfers_sent"))


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the reports, over the layer and mart CTEs of
# every day.
def _marts(select: str) -> str:
    from ledgerflow.operators.marts import marts_sql
    return marts_sql(select)


PAYMENT_FORMAT_ANALYSIS_SQL = _marts("""
SELECT payment_format, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_laundering) AS BIGINT) AS laundering_count,
       count(*) FILTER (WHERE is_laundering) / count(*) AS laundering_rate
FROM fact GROUP BY payment_format""")

PATTERN_TYPE_ROLLUP_SQL = _marts("""
SELECT pattern_type, CAST(count(*) AS BIGINT) AS pattern_groups,
       CAST(sum(chain_length) AS BIGINT) AS total_transactions,
       avg(chain_length) AS avg_chain_length, avg(pattern_duration_days) AS avg_duration_days
FROM dim_patterns WHERE pattern_group_id <> -1 GROUP BY pattern_type""")

HOURLY_HEATMAP_SQL = _marts("""
, cells AS (
    SELECT strftime(transaction_date, '%a') AS day_name, hour, CAST(sum(total_transactions) AS BIGINT) AS n
    FROM hourly GROUP BY 1, 2
)
SELECT day_name, hour, n,
       CAST(least(7, 1 + floor(7 * ln(1 + n) / ln(1 + max(n) OVER ()))) AS INTEGER) AS step
FROM cells""")

OVERVIEW_KPIS_SQL = _marts("""
SELECT CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(sum(laundering_count) AS BIGINT) AS laundering_count,
       sum(laundering_count) / sum(total_transactions) AS laundering_rate
FROM hourly""")

CURRENCY_TREND_SQL = _marts("""
SELECT transaction_date, currency, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(sum(CAST(total_transferred AS DECIMAL(38,2))) AS DOUBLE) AS total_transferred
FROM hourly GROUP BY ALL""")

ACCOUNT_DRILLTHROUGH_SQL = _marts("""
, chosen AS (
    SELECT DISTINCT md5(from_account || '-' || CAST(from_bank AS VARCHAR)) AS bank_account_sk,
           from_account AS account_number, from_bank AS bank_id
    FROM fact WHERE is_laundering AND from_account IS NOT NULL AND from_bank IS NOT NULL
)
SELECT c.bank_account_sk, k.account_number, k.bank_id, c.transaction_date, c.currency,
       c.amount_transferred, c.amount_received, c.net_flow, a.transactions_sent,
       a.transactions_received, a.laundering_txn_count
FROM currency_summary c JOIN chosen k ON c.bank_account_sk = k.bank_account_sk
LEFT JOIN activity a ON a.bank_account_sk = c.bank_account_sk AND a.transaction_date = c.transaction_date""")

BANK_FLOW_NAMED_SQL = _marts("""
, names AS (
    SELECT bank_id, min(bank_name) AS bank_name FROM (SELECT DISTINCT bank_id, bank_name FROM silver_accounts)
    WHERE bank_id IS NOT NULL AND bank_name IS NOT NULL GROUP BY bank_id
)
SELECT b.from_bank_id, f.bank_name AS from_bank_name, b.to_bank_id, t.bank_name AS to_bank_name,
       b.currency, b.total_transactions, b.total_transferred
FROM bank_flow b LEFT JOIN names f ON f.bank_id = b.from_bank_id
LEFT JOIN names t ON t.bank_id = b.to_bank_id""")

CROSS_CURRENCY_PAIR_FLOW_SQL = _marts("""
SELECT transaction_date, payment_currency, receiving_currency, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(CAST(amount_paid AS DECIMAL(38,2))) AS DOUBLE) AS total_paid,
       CAST(sum(CAST(amount_received AS DECIMAL(38,2))) AS DOUBLE) AS total_received
FROM fact WHERE is_cross_currency GROUP BY ALL""")

ENTITY_CURRENCY_EXPOSURE_SQL = _marts("""
SELECT a.entity_id, c.transaction_date, c.currency, CAST(count(DISTINCT c.bank_account_sk) AS BIGINT) AS accounts,
       CAST(sum(CAST(c.amount_transferred AS DECIMAL(38,2))) AS DOUBLE) AS amount_transferred,
       CAST(sum(CAST(c.amount_received AS DECIMAL(38,2))) AS DOUBLE) AS amount_received,
       CAST(sum(CAST(c.net_flow AS DECIMAL(38,2))) AS DOUBLE) AS net_flow
FROM currency_summary c JOIN silver_accounts a ON a.bank_account_surrogate_key = c.bank_account_sk
WHERE a.entity_id IS NOT NULL GROUP BY ALL""")

BANK_LAUNDERING_EXPOSURE_SQL = _marts("""
, legs AS (
    SELECT from_bank AS bank_id, TRUE AS sent, is_laundering FROM fact
    UNION ALL SELECT to_bank, FALSE, is_laundering FROM fact
)
SELECT bank_id, CAST(count(*) FILTER (WHERE sent) AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE NOT sent) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE sent AND is_laundering) AS BIGINT) AS laundering_sent,
       CAST(count(*) FILTER (WHERE NOT sent AND is_laundering) AS BIGINT) AS laundering_received
FROM legs WHERE bank_id IS NOT NULL GROUP BY bank_id""")

PATTERN_ACCOUNT_PARTICIPATION_SQL = _marts("""
, legs AS (
    SELECT from_bank_account_sk AS k, TRUE AS sent, pattern_group_id FROM silver_patterns
    UNION ALL SELECT to_bank_account_sk, FALSE, pattern_group_id FROM silver_patterns
)
SELECT k AS bank_account_sk, CAST(count(DISTINCT pattern_group_id) AS BIGINT) AS attempt_groups,
       CAST(count(*) FILTER (WHERE sent) AS BIGINT) AS transfers_sent,
       CAST(count(*) FILTER (WHERE NOT sent) AS BIGINT) AS transfers_received
FROM legs WHERE k IS NOT NULL GROUP BY k""")

TOP_SENDERS_BY_VOLUME_SQL = _marts("""
, sent AS (
    SELECT from_account_sk AS k, count(DISTINCT transaction_sk) AS n
    FROM fact WHERE from_account_sk IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT k, n, row_number() OVER (ORDER BY n DESC, k ASC) AS rank FROM sent
), dims AS (
    SELECT bank_account_surrogate_key AS k, min(account_number) AS account_number, min(bank_id) AS bank_id
    FROM silver_accounts WHERE bank_account_surrogate_key IS NOT NULL GROUP BY 1
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.k AS bank_account_sk, d.account_number, d.bank_id,
       CAST(r.n AS BIGINT) AS transfers_sent
FROM ranked r LEFT JOIN dims d ON d.k = r.k WHERE r.rank <= 10""")


def weekly_account_risk(fact: DataFrame) -> DataFrame:
    """Per account and ISO week (weeks start on Monday): transfers sent and
    received, how many of them are labelled laundering, and the labelled
    share of all its transfer sides.  A self-transfer counts on both sides.
    Both sides come from one pass over the fact."""
    sides = F.array(
        F.struct(F.col("from_account_sk").alias("bank_account_sk"), F.lit(True).alias("sent")),
        F.struct(F.col("to_account_sk").alias("bank_account_sk"), F.lit(False).alias("sent")),
    )
    legs = (fact.select(F.to_date(F.date_trunc("week", "transaction_timestamp")).alias("week_start"),
                        "is_laundering", F.inline(sides))
            .filter(F.col("bank_account_sk").isNotNull()))
    agg = legs.groupBy("bank_account_sk", "week_start").agg(
        F.count_if(F.col("sent")).alias("transfers_sent"),
        F.count_if(~F.col("sent")).alias("transfers_received"),
        F.count_if(F.col("sent") & F.col("is_laundering")).alias("laundering_sent"),
        F.count_if(~F.col("sent") & F.col("is_laundering")).alias("laundering_received"))
    share = ((F.col("laundering_sent") + F.col("laundering_received")).cast("double")
             / (F.col("transfers_sent") + F.col("transfers_received")))
    return agg.withColumn("laundering_share", share)


WEEKLY_ACCOUNT_RISK_SQL = _marts("""
, legs AS (
    SELECT CAST(date_trunc('week', transaction_timestamp) AS DATE) AS week_start,
           from_account_sk AS k, TRUE AS sent, is_laundering FROM fact
    UNION ALL
    SELECT CAST(date_trunc('week', transaction_timestamp) AS DATE), to_account_sk, FALSE, is_laundering FROM fact
), agg AS (
    SELECT k AS bank_account_sk, week_start,
           CAST(count(*) FILTER (WHERE sent) AS BIGINT) AS transfers_sent,
           CAST(count(*) FILTER (WHERE NOT sent) AS BIGINT) AS transfers_received,
           CAST(count(*) FILTER (WHERE sent AND is_laundering) AS BIGINT) AS laundering_sent,
           CAST(count(*) FILTER (WHERE NOT sent AND is_laundering) AS BIGINT) AS laundering_received
    FROM legs WHERE k IS NOT NULL GROUP BY 1, 2
)
SELECT *, (laundering_sent + laundering_received) / (transfers_sent + transfers_received) AS laundering_share
FROM agg""")
