"""Data-quality checks.

A check returns the offending rows (or one count row per failing column); an
empty result means it passes.  Checks over many columns of one table read the
table once: one aggregate with a conditional count per column, unpivoted
afterwards.  The foreign-key check unpivots the fact's key columns into
(column, value) pairs, pre-aggregates them (so a hub account becomes one row
per task before the shuffle) and anti-joins them with the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import packed, unpacked
from ledgerflow.functions.money import CENTS

# ------------------------------------------------------------ primitives ---


def as_text(col: Column) -> Column:
    """Text form of a value: dates yyyy-MM-dd, times yyyy-MM-dd HH:mm:ss."""
    return col.cast("string")


def _unpivot_counts(counts: DataFrame, table_name: str, columns: list[str],
                    value_name: str = "failures") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value_name))
                      for c in columns])
    return (counts.select(F.inline(pairs))
            .filter(F.col(value_name) > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", value_name))


def count_nulls(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column with NULLs: (table_name, column_name, failures)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, table_name, columns)


def count_negatives(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column with values below 0 (NULL and 0 pass)."""
    counts = df.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    return _unpivot_counts(counts, table_name, columns)


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values seen more than once: (table_name, column_name, value, occurrences)."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(as_text(F.col(column)).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def values_outside(df: DataFrame, table_name: str, column: str, accepted: list[str]) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact text), with occurrences."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def bad_dates(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Values whose text is not a real yyyy-MM-dd date, NULL included."""
    text = as_text(F.col(column))
    bad = text.isNull() | F.try_to_date(text, "yyyy-MM-dd").isNull() | (F.length(text) != 10)
    return (df.filter(bad).groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows"))


def out_of_range(df: DataFrame, table_name: str, column: str, low: int, high: int) -> DataFrame:
    """Values outside [low, high]; NULL passes."""
    return (df.filter(~F.col(column).between(low, high))
            .groupBy(F.col(column).cast("int").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows"))


def orphan_keys(child: DataFrame, links: list[tuple[str, DataFrame]],
                looked_up: dict[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """Foreign keys of ``child`` with no parent.

    ``links`` pairs a child column with a one-column DataFrame of parent
    values.  Returns (column_name, value, rows), values as text.

    ``looked_up`` names columns that ``child`` takes from another table: the linked column that
    finds them, one for each, and that table's unique keys and values.  They are looked up once per
    key and not per row, so a large child need not be joined.
    """
    looked_up = looked_up or {}
    key = lambda col: packed(as_text(col))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), key(F.col(c)).alias("value"))
                      for c, _ in links if c not in looked_up])
    used = (child.select(F.inline(pairs))
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    if looked_up:
        found = reduce(DataFrame.unionByName, [
            table.select(F.lit(by).alias("column_name"), key(F.col(table.columns[0])).alias("value"),
                         F.struct(F.lit(c).alias("column_name"), key(F.col(table.columns[1])).alias("value")).alias("found"))
            for c, (by, table) in looked_up.items()])
        used = (used.join(found, ["column_name", "value"], "left")
                .select("rows", F.inline(F.array(F.struct("column_name", "value"), "found")))
                .filter(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.sum("rows").alias("rows")))
    parents = None
    for c, parent in links:
        p = parent.select(F.lit(c).alias("column_name"),
                          key(F.col(parent.columns[0])).alias("value"))
        parents = p if parents is None else parents.unionByName(p)
    parents = parents.filter(F.col("value").isNotNull()).distinct()
    return used.join(parents, ["column_name", "value"], "left_anti").withColumn("value", unpacked(F.col("value")))


# ------------------------------------------------------ declared checks ---


def check_amount_paid(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("amount_paid") < 0).select("transaction_sk", "amount_paid")


def check_amount_received(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("amount_received") < 0).select("transaction_sk", "amount_received")


def check_chain_length(dim_patterns: DataFrame) -> DataFrame:
    return (dim_patterns.filter((F.col("chain_length") <= 0) & (F.col("pattern_group_id") > 0))
            .select("pattern_group_id").distinct())


def check_pattern_duration(dim_patterns: DataFrame) -> DataFrame:
    return (dim_patterns.filter((F.col("pattern_duration_days") < 0) & (F.col("pattern_group_id") > 0))
            .select("pattern_group_id").distinct())


def check_pattern_order(dim_patterns: DataFrame) -> DataFrame:
    return (dim_patterns.filter(F.col("pattern_start_ts") > F.col("pattern_end_ts"))
            .select("pattern_group_id").distinct())


def check_same_currency_amount(fact: DataFrame) -> DataFrame:
    same = F.col("payment_currency") == F.col("receiving_currency")
    differs = F.round(F.col("amount_paid"), 2) != F.col("amount_received")
    return fact.filter(same & differs).select("transaction_sk").distinct()


def check_not_in_future(silver: DataFrame, as_of) -> DataFrame:
    return (silver.filter(F.to_date("transaction_timestamp") > F.lit(as_of).cast("date"))
            .select("transaction_sk", "transaction_timestamp"))


def check_currency_summary_reconciles(fact: DataFrame, currency_summary: DataFrame) -> DataFrame:
    """(date, currency) pairs where the account currency mart's sent or
    received total differs from the fact's by a cent or more."""
    dated = fact.withColumn("transaction_date", F.to_date("transaction_timestamp"))
    legs = F.array(
        F.struct(F.col("payment_currency").alias("currency"),
                 F.col("amount_paid").cast(CENTS).alias("sent"),
                 F.lit(None).cast(CENTS).alias("received")),
        F.struct(F.col("receiving_currency").alias("currency"),
                 F.lit(None).cast(CENTS).alias("sent"),
                 F.col("amount_received").cast(CENTS).alias("received")),
    )
    fact_totals = (dated.select("transaction_date", F.inline(legs))
                   .filter(F.col("currency").isNotNull())
                   .groupBy("transaction_date", "currency")
                   .agg(F.sum("sent").alias("fs"), F.sum("received").alias("fr")))
    mart_totals = (currency_summary.filter(F.col("currency").isNotNull())
                   .groupBy("transaction_date", "currency")
                   .agg(F.sum(F.col("amount_transferred").cast(CENTS)).alias("ms"),
                        F.sum(F.col("amount_received").cast(CENTS)).alias("mr")))
    zero = F.lit(0).cast(CENTS)
    j = fact_totals.join(mart_totals, ["transaction_date", "currency"], "full")
    fs, ms = F.coalesce("fs", zero), F.coalesce("ms", zero)
    fr, mr = F.coalesce("fr", zero), F.coalesce("mr", zero)
    bad = (F.abs(fs - ms) >= F.lit(0.01)) | (F.abs(fr - mr) >= F.lit(0.01))
    return j.filter(bad).select(
        "transaction_date", "currency",
        fs.cast("double").alias("fact_sent"), ms.cast("double").alias("mart_sent"),
        fr.cast("double").alias("fact_received"), mr.cast("double").alias("mart_received"))


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the declared checks, on the layer CTEs.
def _layers(select: str) -> str:
    from ledgerflow.operators.star import layers_sql
    return layers_sql(select)


def _null_counts_sql(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS failures FROM {source} "
        f"HAVING count(*) FILTER (WHERE \"{c}\" IS NULL) > 0" for c in columns)


_TRANSFER_COLS = ["timestamp", "from_bank", "from_account", "to_bank", "to_account",
                  "amount_received", "receiving_currency", "amount_paid", "payment_currency",
                  "payment_format", "is_laundering"]
_ACCOUNT_COLS = ["bank_name", "bank_id", "account_number", "entity_id", "entity_name"]

CHECK_NOT_NULL_SQL = _layers(
    _null_counts_sql("raw_transfers", "raw_transfers", _TRANSFER_COLS) + "\nUNION ALL\n"
    + _null_counts_sql("raw_accounts", "raw_accounts", _ACCOUNT_COLS) + "\nUNION ALL\n"
    + _null_counts_sql("raw_patterns", "parsed_attempts",
                       ["pattern_group_id", "pattern_type"] + _TRANSFER_COLS))


def _repeated_sql(table: str, source: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(\"{column}\" AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences "
            f"FROM {source} WHERE \"{column}\" IS NOT NULL GROUP BY \"{column}\" HAVING count(*) > 1")


CHECK_UNIQUE_SQL = _layers("\nUNION ALL\n".join([
    _repeated_sql("silver_patterns", "silver_patterns", "transaction_sk"),
    _repeated_sql("dim_bank_accounts", "(SELECT DISTINCT bank_account_surrogate_key, account_number, "
                  "bank_id FROM silver_accounts)", "bank_account_surrogate_key"),
    _repeated_sql("dim_entity", "(SELECT DISTINCT entity_id, entity_name FROM silver_accounts)",
                  "entity_id"),
    _repeated_sql("dim_entity", "(SELECT DISTINCT entity_id, entity_name FROM silver_accounts)",
                  "entity_name"),
    _repeated_sql("dim_patterns", "dim_patterns", "pattern_group_id"),
    _repeated_sql("dim_date_minutes", "dim_date_minutes", "date_time_sk"),
    _repeated_sql("dim_date_days", "dim_date_days", "date_sk"),
    _repeated_sql("fact_transactions", "fact", "transaction_sk"),
]))


def _outside_sql(table: str, source: str, column: str, accepted: list[str]) -> str:
    values = ", ".join(f"'{v}'" for v in accepted)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
            f"CAST(count(*) AS BIGINT) AS occurrences FROM {source} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values}) GROUP BY {column}")


_FORMATS = ["Reinvestment", "Credit Card", "Cash", "Bitcoin", "Cheque", "ACH", "Wire"]
CHECK_ACCEPTED_VALUES_SQL = _layers("\nUNION ALL\n".join([
    _outside_sql("raw_transfers", "raw_transfers", "payment_format", _FORMATS),
    _outside_sql("raw_transfers", "raw_transfers", "is_laundering", ["0", "1"]),
    _outside_sql("raw_patterns", "parsed_attempts", "payment_format", _FORMATS),
    _outside_sql("raw_patterns", "parsed_attempts", "is_laundering", ["0", "1"]),
]))

_FK = [
    ("from_account_sk", "SELECT bank_account_surrogate_key AS v FROM silver_accounts"),
    ("to_account_sk", "SELECT bank_account_surrogate_key AS v FROM silver_accounts"),
    ("from_bank", "SELECT bank_id AS v FROM silver_accounts"),
    ("to_bank", "SELECT bank_id AS v FROM silver_accounts"),
    ("payment_currency", "SELECT currency AS v FROM currency_list"),
    ("receiving_currency", "SELECT currency AS v FROM currency_list"),
    ("payment_format", "SELECT payment_format AS v FROM payment_format_list"),
    ("pattern_group_id", "SELECT pattern_group_id AS v FROM dim_patterns"),
    ("from_entity_id", "SELECT entity_id AS v FROM silver_accounts"),
    ("to_entity_id", "SELECT entity_id AS v FROM silver_accounts"),
    ("transaction_timestamp", "SELECT date_time_sk AS v FROM dim_date_minutes"),
]
CHECK_RELATIONSHIPS_SQL = _layers("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM fact WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT v FROM ({parent}) p WHERE v IS NOT NULL) "
    f"GROUP BY {c}" for c, parent in _FK))


def _bad_dates_sql(table: str, source: str, column: str) -> str:
    text = f"CAST(\"{column}\" AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {text} AS value, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {source} "
            f"WHERE {text} IS NULL OR try_strptime({text}, '%Y-%m-%d') IS NULL OR length({text}) <> 10 "
            f"GROUP BY {text}")


_HOURLY_ALL = ("(SELECT transaction_date, CAST(hour(transaction_timestamp) AS INTEGER) AS hour "
               "FROM fact GROUP BY transaction_date, hour(transaction_timestamp), payment_currency, "
               "payment_format)")
CHECK_DATE_FORMAT_SQL = _layers("\nUNION ALL\n".join([
    _bad_dates_sql("dim_date_minutes", "dim_date_minutes", "date"),
    _bad_dates_sql("dim_date_days", "dim_date_days", "date_sk"),
    _bad_dates_sql("hourly_transaction_patterns", _HOURLY_ALL, "transaction_date"),
]))

CHECK_HOUR_RANGE_SQL = _layers("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'hour' AS column_name, hour AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {s} WHERE hour NOT BETWEEN 0 AND 23 GROUP BY hour"
    for t, s in [("dim_date_minutes", "dim_date_minutes"), ("hourly_transaction_patterns", _HOURLY_ALL)]))

CHECK_AMOUNT_PAID_SQL = _layers(
    "SELECT transaction_sk, amount_paid FROM silver_transactions WHERE amount_paid < 0")
CHECK_AMOUNT_RECEIVED_SQL = _layers(
    "SELECT transaction_sk, amount_received FROM silver_transactions WHERE amount_received < 0")
CHECK_CHAIN_LENGTH_SQL = _layers(
    "SELECT DISTINCT pattern_group_id FROM dim_patterns WHERE chain_length <= 0 AND pattern_group_id > 0")
CHECK_PATTERN_DURATION_SQL = _layers(
    "SELECT DISTINCT pattern_group_id FROM dim_patterns "
    "WHERE pattern_duration_days < 0 AND pattern_group_id > 0")
CHECK_PATTERN_ORDER_SQL = _layers(
    "SELECT DISTINCT pattern_group_id FROM dim_patterns WHERE pattern_start_ts > pattern_end_ts")
CHECK_SAME_CURRENCY_AMOUNT_SQL = _layers(
    "SELECT DISTINCT transaction_sk FROM fact WHERE payment_currency = receiving_currency "
    "AND CAST(round(CAST(amount_paid AS DECIMAL(38,10)), 2) AS DOUBLE) <> amount_received")
CHECK_NOT_IN_FUTURE_SQL = _layers(
    "SELECT transaction_sk, transaction_timestamp FROM silver_transactions "
    "WHERE CAST(transaction_timestamp AS DATE) > DATE '2022-09-29'")


def _marts(select: str) -> str:
    from ledgerflow.operators.marts import marts_sql
    return marts_sql(select)


CHECK_CURRENCY_SUMMARY_RECONCILES_SQL = _marts("""
, rec_f AS (
    SELECT transaction_date, currency, sum(sent) AS fs, sum(received) AS fr FROM (
        SELECT transaction_date, payment_currency AS currency,
               CAST(amount_paid AS DECIMAL(38,2)) AS sent, CAST(NULL AS DECIMAL(38,2)) AS received FROM fact
        UNION ALL
        SELECT transaction_date, receiving_currency, NULL, CAST(amount_received AS DECIMAL(38,2)) FROM fact)
    WHERE currency IS NOT NULL GROUP BY ALL
), rec_m AS (
    SELECT transaction_date, currency, sum(CAST(amount_transferred AS DECIMAL(38,2))) AS ms,
           sum(CAST(amount_received AS DECIMAL(38,2))) AS mr
    FROM currency_summary WHERE currency IS NOT NULL GROUP BY ALL
)
SELECT coalesce(f.transaction_date, m.transaction_date) AS transaction_date,
       coalesce(f.currency, m.currency) AS currency,
       CAST(coalesce(fs, 0) AS DOUBLE) AS fact_sent, CAST(coalesce(ms, 0) AS DOUBLE) AS mart_sent,
       CAST(coalesce(fr, 0) AS DOUBLE) AS fact_received, CAST(coalesce(mr, 0) AS DOUBLE) AS mart_received
FROM rec_f f FULL OUTER JOIN rec_m m ON f.transaction_date = m.transaction_date AND f.currency = m.currency
WHERE abs(coalesce(fs, 0) - coalesce(ms, 0)) >= 0.01 OR abs(coalesce(fr, 0) - coalesce(mr, 0)) >= 0.01""")

_ACTIVITY_MEASURES = [
    "transactions_sent", "transactions_received", "unique_counterparties_sent_to",
    "unique_counterparties_received_from", "unique_banks_sent_to", "unique_banks_received_from",
    "cross_currency_txn_count", "cross_border_txn_count", "laundering_txn_count",
    "distinct_payment_formats", "distinct_patterns_count",
]
_PFA = ("(SELECT payment_format, count(*) AS total_transactions, "
        "count(*) FILTER (WHERE is_laundering) AS laundering_count, "
        "count(*) FILTER (WHERE is_laundering) / count(*) AS laundering_rate FROM fact GROUP BY ALL)")


def _negatives_sql(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS failures FROM {source} "
        f"HAVING count(*) FILTER (WHERE {c} < 0) > 0" for c in columns)


CHECK_AT_LEAST_ZERO_SQL = _marts("\nUNION ALL\n".join([
    _negatives_sql("account_activity_summary", "activity", _ACTIVITY_MEASURES),
    _negatives_sql("account_currency_summary", "currency_summary",
                   ["amount_transferred", "amount_received"]),
    _negatives_sql("hourly_transaction_patterns", "hourly", ["total_transactions", "laundering_count"]),
    _negatives_sql("payment_format_analysis", _PFA,
                   ["total_transactions", "laundering_count", "laundering_rate"]),
    _negatives_sql("bank_flow_matrix", "bank_flow", ["total_transactions", "total_transferred"]),
    _negatives_sql("patterns_summary", "patterns_summary", ["total_transactions"]),
]))

CHECK_MINUTE_RANGE_SQL = _layers(
    "SELECT 'dim_date_minutes' AS table_name, 'minute' AS column_name, minute AS value, "
    "CAST(count(*) AS BIGINT) AS rows FROM dim_date_minutes WHERE minute NOT BETWEEN 0 AND 59 GROUP BY minute")
