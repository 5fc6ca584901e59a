"""Reporting marts over the transfer fact.

Every mart is one aggregation with partial (map-side) aggregation before its
shuffle, so a hub account or a popular currency is pre-reduced in each task
before rows move.  Money is summed per currency as exact decimals and never
added across currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.keys import packed, unpacked
from ledgerflow.functions.money import exact_sum, round_cents
from ledgerflow.values import DEFAULT_RUN_DATE, UNCLASSIFIED_ID, UNCLASSIFIED_TYPE


def _dated(fact: DataFrame) -> DataFrame:
    if "transaction_date" in fact.columns:
        return fact
    return fact.withColumn("transaction_date", F.to_date("transaction_timestamp"))


def hourly_transaction_patterns(fact: DataFrame) -> DataFrame:
    """Transfers, laundering transfers and amount paid per day, hour, payment
    currency and format."""
    return (
        _dated(fact)
        .groupBy("transaction_date",
                 F.hour("transaction_timestamp").alias("hour"),
                 F.col("payment_currency").alias("currency"),
                 "payment_format")
        .agg(F.count(F.lit(1)).alias("total_transactions"),
             F.count_if(F.col("is_laundering")).alias("laundering_count"),
             exact_sum(F.col("amount_paid")).alias("total_transferred"))
        .select(*schemas.HOURLY_COLUMNS)
    )


def account_activity_summary(fact: DataFrame) -> DataFrame:
    """Per account and day: sent and received counts, distinct counterparties
    and banks, flagged transfers (a self-transfer counts on both sides).

    Each transfer gives a sent and a received leg.  Legs are first summed up per account, day
    and counterparty, which spreads a hub account over many tasks, so counterparties need only be
    counted afterwards.  Banks, formats and attempts are few per account and day; they are
    gathered as sets.
    """
    dated = _dated(fact).withColumns({"sender": packed(F.col("from_account_sk")), "receiver": packed(F.col("to_account_sk"))})
    legs = dated.select(
        "transaction_date", "is_cross_currency", "is_cross_border", "is_laundering", "payment_format",
        F.when(F.col("pattern_group_id") != UNCLASSIFIED_ID, F.col("pattern_group_id")).alias("pattern"),
        F.inline(F.array(
            F.struct(F.col("sender").alias("account"), F.lit(True).alias("sent"), F.col("receiver").alias("other"), F.col("to_bank").alias("bank")),
            F.struct(F.col("receiver").alias("account"), F.lit(False).alias("sent"), F.col("sender").alias("other"), F.col("from_bank").alias("bank")))))
    flags = ["is_cross_currency", "is_cross_border", "is_laundering"]
    pairs = legs.where("account is not null").groupBy("account", "transaction_date", "sent", "other").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(c) for c in flags],
        F.collect_set(F.struct("bank", "payment_format", "pattern")).alias("kinds"))
    # Only the first of a pair's kinds carries its counts.
    kinds = pairs.select("account", "transaction_date", "sent", "other", "n", *flags, F.posexplode("kinds").alias("at", "kind"))
    once = lambda c: F.when(F.col("at") == 0, F.col(c)).otherwise(0)

    def per_side(name: str, sent: bool) -> list:
        ours = F.col("sent") == sent
        known = ours & (F.col("at") == 0) & F.col("other").isNotNull()
        return [F.sum(F.when(ours, once("n")).otherwise(0)).alias(f"{name}_rows"), F.count_if(known).alias(f"{name}_counterparties"),
                *[F.size(F.collect_set(F.when(ours, F.col(f"kind.{c}")))).cast("bigint").alias(f"{name}_{c}")
                  for c in ("bank", "payment_format", "pattern")]]

    days = kinds.groupBy("account", "transaction_date").agg(
        *per_side("s", True), *per_side("r", False), *[F.sum(once(c)).alias(c) for c in flags])
    sent_any = F.col("s_rows") > 0
    return days.select(
        unpacked(F.col("account")).alias("bank_account_sk"), "transaction_date",
        F.col("s_rows").alias("transactions_sent"),
        F.col("r_rows").alias("transactions_received"),
        F.col("s_counterparties").alias("unique_counterparties_sent_to"),
        F.col("r_counterparties").alias("unique_counterparties_received_from"),
        F.col("s_bank").alias("unique_banks_sent_to"),
        F.col("r_bank").alias("unique_banks_received_from"),
        F.col("is_cross_currency").alias("cross_currency_txn_count"),
        F.col("is_cross_border").alias("cross_border_txn_count"),
        F.col("is_laundering").alias("laundering_txn_count"),
        (F.col("is_laundering") > 0).alias("is_flagged_account_day"),
        F.when(sent_any, F.col("s_payment_format")).otherwise(F.col("r_payment_format")).alias("distinct_payment_formats"),
        F.when(sent_any, F.col("s_pattern")).otherwise(F.col("r_pattern")).alias("distinct_patterns_count"),
    )


def money_legs(fact: DataFrame) -> DataFrame:
    """Each transfer as two legs in one pass: (account, day, currency, sent,
    received).  The sent leg carries amount paid in the payment currency, the
    received leg amount received in the receiving currency."""
    dated = _dated(fact)
    legs = F.array(
        F.struct(F.col("from_account_sk").alias("bank_account_sk"),
                 F.col("payment_currency").alias("currency"),
                 F.col("amount_paid").alias("sent"),
                 F.lit(None).cast("double").alias("received")),
        F.struct(F.col("to_account_sk").alias("bank_account_sk"),
                 F.col("receiving_currency").alias("currency"),
                 F.lit(None).cast("double").alias("sent"),
                 F.col("amount_received").alias("received")),
    )
    return (dated.select("transaction_date", F.inline(legs))
            .filter(F.col("bank_account_sk").isNotNull()))


def account_currency_summary(fact: DataFrame) -> DataFrame:
    """Per account, day and currency: money sent, received and the net flow.

    One scan and one shuffle: both legs of every transfer are emitted from the
    same row and aggregated together.
    """
    sums = (
        money_legs(fact).withColumn("account", packed(F.col("bank_account_sk")))
        .groupBy("account", "transaction_date", "currency")
        .agg(F.sum(F.col("sent").cast("decimal(38,2)")).alias("_sent"),
             F.sum(F.col("received").cast("decimal(38,2)")).alias("_received"))
    )
    sent = F.coalesce(F.col("_sent"), F.lit(0).cast("decimal(38,2)"))
    received = F.coalesce(F.col("_received"), F.lit(0).cast("decimal(38,2)"))
    return sums.select(
        unpacked(F.col("account")).alias("bank_account_sk"), "transaction_date", "currency",
        round_cents(sent.cast("double")).alias("amount_transferred"),
        round_cents(received.cast("double")).alias("amount_received"),
        (received - sent).cast("double").alias("net_flow"),
    )


def bank_flow_matrix(fact: DataFrame) -> DataFrame:
    """Transfers and amount paid per ordered (sending bank, receiving bank,
    payment currency) over all loaded days."""
    return (
        fact.groupBy(F.col("from_bank").alias("from_bank_id"),
                     F.col("to_bank").alias("to_bank_id"),
                     F.col("payment_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("total_transactions"),
             exact_sum(F.col("amount_paid")).alias("total_transferred"))
    )


def patterns_summary(fact: DataFrame, dim_patterns: DataFrame) -> DataFrame:
    """Laundering rows per attempt id, format and payment currency: row count
    and the day span of that subgroup, with the attempt's type and metadata.

    Aggregates first, then joins the (small, one row per attempt) dimension.
    """
    agg = (
        _dated(fact).filter(F.col("is_laundering"))
        .groupBy("pattern_group_id", "payment_format",
                 F.col("payment_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("total_transactions"),
             F.min("transaction_date").alias("_first"),
             F.max("transaction_date").alias("_last"))
    )
    dims = dim_patterns.select("pattern_group_id", F.col("pattern_type").alias("_type"),
                               F.col("pattern_metadata").alias("_meta"))
    j = agg.join(dims, "pattern_group_id", "left")
    return j.select(
        "pattern_group_id",
        F.coalesce(F.col("_type"), F.lit(UNCLASSIFIED_TYPE)).alias("pattern_type"),
        F.col("_meta").alias("pattern_metadata"),
        "payment_format", "currency",
        F.col("total_transactions"),
        F.col("total_transactions").alias("chain_length"),
        F.datediff("_last", "_first").alias("duration_days"),
    )


CONFORMED_VIEWS = [
    "conformed_dim_bank_accounts", "conformed_dim_banks", "conformed_dim_currency",
    "conformed_dim_date_no_timestamp", "conformed_dim_payment_formats",
]


def register_conformed_views(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish five dimensions unchanged as temporary views beside the marts.

    ``dims`` maps the view names in :data:`CONFORMED_VIEWS` to DataFrames.
    """
    for name in CONFORMED_VIEWS:
        dims[name].createOrReplaceTempView(name)
    return {name: dims[name] for name in CONFORMED_VIEWS}


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the marts, as CTEs over the ``fact`` CTE (see
# ``star.layers_sql``).  Each defines one mart for the days the fact holds.
HOURLY_SQL_CTE = """
, hourly AS (
    SELECT transaction_date, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
           payment_currency AS currency, payment_format,
           CAST(count(*) AS BIGINT) AS total_transactions,
           CAST(count(*) FILTER (WHERE is_laundering) AS BIGINT) AS laundering_count,
           CAST(sum(CAST(amount_paid AS DECIMAL(38,2))) AS DOUBLE) AS total_transferred
    FROM fact GROUP BY ALL
)"""

ACTIVITY_SQL_CTE = """
, act_s AS (
    SELECT from_account_sk AS k, transaction_date AS d, count(*) AS n,
           count(DISTINCT to_account_sk) AS cp, count(DISTINCT to_bank) AS banks,
           count(*) FILTER (WHERE is_cross_currency) AS cc, count(*) FILTER (WHERE is_cross_border) AS cb,
           count(*) FILTER (WHERE is_laundering) AS ml, count(DISTINCT payment_format) AS fmt,
           count(DISTINCT CASE WHEN pattern_group_id <> -1 THEN pattern_group_id END) AS pat
    FROM fact WHERE from_account_sk IS NOT NULL GROUP BY 1, 2
), act_r AS (
    SELECT to_account_sk AS k, transaction_date AS d, count(*) AS n,
           count(DISTINCT from_account_sk) AS cp, count(DISTINCT from_bank) AS banks,
           count(*) FILTER (WHERE is_cross_currency) AS cc, count(*) FILTER (WHERE is_cross_border) AS cb,
           count(*) FILTER (WHERE is_laundering) AS ml, count(DISTINCT payment_format) AS fmt,
           count(DISTINCT CASE WHEN pattern_group_id <> -1 THEN pattern_group_id END) AS pat
    FROM fact WHERE to_account_sk IS NOT NULL GROUP BY 1, 2
), activity AS (
    SELECT coalesce(s.k, r.k) AS bank_account_sk, coalesce(s.d, r.d) AS transaction_date,
           CAST(coalesce(s.n, 0) AS BIGINT) AS transactions_sent,
           CAST(coalesce(r.n, 0) AS BIGINT) AS transactions_received,
           CAST(coalesce(s.cp, 0) AS BIGINT) AS unique_counterparties_sent_to,
           CAST(coalesce(r.cp, 0) AS BIGINT) AS unique_counterparties_received_from,
           CAST(coalesce(s.banks, 0) AS BIGINT) AS unique_banks_sent_to,
           CAST(coalesce(r.banks, 0) AS BIGINT) AS unique_banks_received_from,
           CAST(coalesce(s.cc, 0) + coalesce(r.cc, 0) AS BIGINT) AS cross_currency_txn_count,
           CAST(coalesce(s.cb, 0) + coalesce(r.cb, 0) AS BIGINT) AS cross_border_txn_count,
           CAST(coalesce(s.ml, 0) + coalesce(r.ml, 0) AS BIGINT) AS laundering_txn_count,
           coalesce(s.ml, 0) + coalesce(r.ml, 0) > 0 AS is_flagged_account_day,
           CAST(CASE WHEN s.n IS NOT NULL THEN s.fmt ELSE r.fmt END AS BIGINT) AS distinct_payment_formats,
           CAST(CASE WHEN s.n IS NOT NULL THEN s.pat ELSE r.pat END AS BIGINT) AS distinct_patterns_count
    FROM act_s s FULL OUTER JOIN act_r r ON s.k = r.k AND s.d = r.d
)"""

CURRENCY_SUMMARY_SQL_CTE = """
, acs_legs AS (
    SELECT from_account_sk AS k, transaction_date AS d, payment_currency AS currency,
           CAST(amount_paid AS DECIMAL(38,2)) AS sent, CAST(NULL AS DECIMAL(38,2)) AS received
    FROM fact WHERE from_account_sk IS NOT NULL
    UNION ALL
    SELECT to_account_sk, transaction_date, receiving_currency,
           NULL, CAST(amount_received AS DECIMAL(38,2))
    FROM fact WHERE to_account_sk IS NOT NULL
), acs_sums AS (
    SELECT k, d, currency, coalesce(sum(sent), 0) AS sent, coalesce(sum(received), 0) AS received
    FROM acs_legs GROUP BY k, d, currency
), currency_summary AS (
    SELECT k AS bank_account_sk, d AS transaction_date, currency,
           CAST(round(sent, 2) AS DOUBLE) AS amount_transferred,
           CAST(round(received, 2) AS DOUBLE) AS amount_received,
           CAST(received - sent AS DOUBLE) AS net_flow
    FROM acs_sums
)"""

BANK_FLOW_SQL_CTE = """
, bank_flow AS (
    SELECT from_bank AS from_bank_id, to_bank AS to_bank_id, payment_currency AS currency,
           CAST(count(*) AS BIGINT) AS total_transactions,
           CAST(sum(CAST(amount_paid AS DECIMAL(38,2))) AS DOUBLE) AS total_transferred
    FROM fact GROUP BY ALL
)"""

PATTERNS_SUMMARY_SQL_CTE = """
, ps_agg AS (
    SELECT pattern_group_id, payment_format, payment_currency AS currency,
           count(*) AS n, min(transaction_date) AS first_day, max(transaction_date) AS last_day
    FROM fact WHERE is_laundering GROUP BY ALL
), patterns_summary AS (
    SELECT a.pattern_group_id, coalesce(p.pattern_type, 'Unclassified') AS pattern_type,
           p.pattern_metadata, a.payment_format, a.currency,
           CAST(a.n AS BIGINT) AS total_transactions, CAST(a.n AS BIGINT) AS chain_length,
           CAST(date_diff('day', a.first_day, a.last_day) AS INTEGER) AS duration_days
    FROM ps_agg a LEFT JOIN dim_patterns p ON a.pattern_group_id = p.pattern_group_id
)"""

MART_SQL_CTES = (HOURLY_SQL_CTE + ACTIVITY_SQL_CTE + CURRENCY_SUMMARY_SQL_CTE + BANK_FLOW_SQL_CTE
                 + PATTERNS_SUMMARY_SQL_CTE)


def marts_sql(select: str, run_date=None, date_predicate: str | None = None) -> str:
    """A full DuckDB query: layer and mart CTEs (fact of ``run_date``, of the
    dates matching ``date_predicate``, or of every day), then ``select``."""
    from ledgerflow.operators.star import layers_sql
    if date_predicate is None:
        date_predicate = f"= DATE '{run_date}'" if run_date else "IS NOT NULL"
    return layers_sql(MART_SQL_CTES + "\n" + select, date_predicate)


HOURLY_TRANSACTION_PATTERNS_SQL = marts_sql("SELECT * FROM hourly", DEFAULT_RUN_DATE)
ACCOUNT_ACTIVITY_SUMMARY_SQL = marts_sql("SELECT * FROM activity", DEFAULT_RUN_DATE)
ACCOUNT_CURRENCY_SUMMARY_SQL = marts_sql("SELECT * FROM currency_summary", DEFAULT_RUN_DATE)
BANK_FLOW_MATRIX_SQL = marts_sql("SELECT * FROM bank_flow")
PATTERNS_SUMMARY_SQL = marts_sql("SELECT * FROM patterns_summary")

CONFORMED_DIMENSION_VIEWS_SQL = marts_sql("""
SELECT 'conformed_dim_bank_accounts' AS view_name, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT bank_account_surrogate_key, account_number, bank_id FROM silver_accounts)
UNION ALL
SELECT 'conformed_dim_banks', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT bank_id, bank_name FROM silver_accounts)
UNION ALL
SELECT 'conformed_dim_currency', CAST(count(*) AS BIGINT) FROM currency_list
UNION ALL
SELECT 'conformed_dim_date_no_timestamp', CAST(count(*) AS BIGINT) FROM dim_date_days
UNION ALL
SELECT 'conformed_dim_payment_formats', CAST(count(*) AS BIGINT) FROM payment_format_list""")
