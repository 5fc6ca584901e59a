"""Silver layer: typed, keyed and deduplicated transfers, accounts and attempts.

Deduplication keeps one row per key with a window ``row_number() = 1``.  Spark
plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so only the
best row per key and task crosses the network.  The orderings are total, so
the surviving row never depends on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.keys import account_key, transaction_key
from ledgerflow.functions.parsing import (
    event_date,
    strict_amount,
    strict_bank_id,
    strict_event_time,
    strict_label,
)
from ledgerflow.sources.bronze import new_columns

TRANSFER_KEY_PARTS = ["from_account", "to_account", "timestamp"]
ACCOUNT_KEY_PARTS = ["account_number", "bank_id"]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (which must be total)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def transfer_preference() -> list[Column]:
    """Which raw row of a transfer key wins: the latest landed; then label 1
    before 0; then the smaller amount paid; then raw columns ascending.
    NULLs sort last throughout."""
    return (
        [F.col("landed_at").desc_nulls_last(),
         F.col("is_laundering").desc_nulls_last(),
         F.col("amount_paid").try_cast("double").asc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in schemas.TRANSFER_FIELDS]
    )


def _date_of(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def slice_by_date(bronze: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose event date lies in ``[start, end]`` (both optional).

    Uses the stored ``event_date`` column when present (a partition column in
    bronze, so the filter prunes folders); otherwise derives it from the text.
    """
    if "event_date" not in bronze.columns:
        bronze = bronze.withColumn("event_date", event_date(F.col("timestamp")))
    cond = F.col("event_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(_date_of(start)))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(_date_of(end)))
    return bronze.filter(cond)


def typed_transfers(raw: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Key, type and flag raw transfer rows (one output row per input row).

    Columns that the declared schema lacks stay, unchanged, after the others.  With
    ``keep_landed_at`` so does the landing time of each row, for loads that track
    which delivery a row came from.
    """
    from_bank = strict_bank_id(F.col("from_bank"))
    to_bank = strict_bank_id(F.col("to_bank"))
    extra = [F.col(c) for c in new_columns(raw) + (["landed_at"] if keep_landed_at else [])]
    return raw.select(
        transaction_key(F.col("from_account"), F.col("to_account"), F.col("timestamp"))
        .alias("transaction_sk"),
        strict_event_time(F.col("timestamp")).alias("transaction_timestamp"),
        account_key(F.col("from_account"), from_bank).alias("from_account_sk"),
        from_bank.alias("from_bank"),
        F.col("from_account"),
        account_key(F.col("to_account"), to_bank).alias("to_account_sk"),
        to_bank.alias("to_bank"),
        F.col("to_account"),
        strict_amount(F.col("amount_received")).alias("amount_received"),
        F.col("receiving_currency"),
        strict_amount(F.col("amount_paid")).alias("amount_paid"),
        F.col("payment_currency"),
        F.col("payment_format"),
        (F.col("payment_currency") != F.col("receiving_currency")).alias("is_cross_currency"),
        (F.col("from_bank") != F.col("to_bank")).alias("is_cross_border"),
        strict_label(F.col("is_laundering")).alias("is_laundering"),
        *extra,
    )


def keyed_transfers(bronze: DataFrame, start=None, end=None) -> DataFrame:
    """Raw rows of the date range that have all three key parts."""
    sliced = slice_by_date(bronze, start, end)
    return sliced.filter(F.col("from_account").isNotNull() & F.col("to_account").isNotNull()
                         & F.col("timestamp").isNotNull())


def silver_transactions(bronze: DataFrame, start=None, end=None,
                        keep_landed_at: bool = False) -> DataFrame:
    """Silver transfers for event dates in ``[start, end]``.

    One row per raw key (from_account, to_account, time text) among rows with
    all three parts, chosen by :func:`transfer_preference`.  The key fixes the
    day, so loading a range at once equals loading each day separately.
    """
    rows = keyed_transfers(bronze, start, end)
    added = new_columns(rows)
    best = keep_first(rows, TRANSFER_KEY_PARTS, transfer_preference() + ([F.xxhash64(*added)] if added else []))
    return typed_transfers(best, keep_landed_at)


def silver_transactions_day(bronze: DataFrame, run_date) -> DataFrame:
    """Silver transfers of one day."""
    return silver_transactions(bronze, run_date, run_date)


def with_transaction_date(silver: DataFrame) -> DataFrame:
    """Add the storage column ``transaction_date`` (the date of the event time)."""
    return silver.withColumn("transaction_date", F.to_date(F.col("transaction_timestamp")))


def silver_accounts(raw_accounts: DataFrame) -> DataFrame:
    """One row per raw (account_number, bank_id) text pair.

    Keeps the row with the smallest entity id, then entity name, then bank
    name.  The key hashes the raw bank text, so a zero-padded id yields a
    different key from the unpadded one transfers use.
    """
    order = [F.col(c).asc_nulls_last() for c in ["entity_id", "entity_name", "bank_name"]]
    best = keep_first(raw_accounts, ACCOUNT_KEY_PARTS, order)
    return best.select(
        account_key(F.col("account_number"), F.col("bank_id")).alias("bank_account_surrogate_key"),
        F.col("account_number"),
        strict_bank_id(F.col("bank_id")).alias("bank_id"),
        F.col("bank_name"),
        F.col("entity_id"),
        F.col("entity_name"),
    )


def silver_patterns(parsed: DataFrame) -> DataFrame:
    """Key and type every parsed attempt transfer; no dedup, no date slice."""
    from_bank = strict_bank_id(F.col("from_bank"))
    to_bank = strict_bank_id(F.col("to_bank"))
    return parsed.select(
        F.col("pattern_group_id").cast("bigint").alias("pattern_group_id"),
        F.col("pattern_type"),
        F.col("pattern_metadata"),
        transaction_key(F.col("from_account"), F.col("to_account"), F.col("timestamp"))
        .alias("transaction_sk"),
        strict_event_time(F.col("timestamp")).alias("timestamp"),
        account_key(F.col("from_account"), from_bank).alias("from_bank_account_sk"),
        from_bank.alias("from_bank"),
        F.col("from_account"),
        account_key(F.col("to_account"), to_bank).alias("to_bank_account_sk"),
        to_bank.alias("to_bank"),
        F.col("to_account"),
        strict_amount(F.col("amount_received")).alias("amount_received"),
        F.col("receiving_currency"),
        strict_amount(F.col("amount_paid")).alias("amount_paid"),
        F.col("payment_currency"),
        F.col("payment_format"),
        strict_label(F.col("is_laundering")).alias("is_laundering"),
    )


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the silver layer over the raw tables.  The
# transfer slice takes a date predicate, e.g. "= DATE '2022-09-02'" or
# "IS NOT NULL" for every day.
SILVER_TRANSACTIONS_SQL_TEMPLATE = r"""
{name} AS (
    SELECT md5(from_account || '-' || to_account || '-' || "timestamp") AS transaction_sk,
           strptime("timestamp", '%Y/%m/%d %H:%M') AS transaction_timestamp,
           md5(from_account || '-' || CAST(CAST(from_bank AS BIGINT) AS VARCHAR)) AS from_account_sk,
           CAST(from_bank AS BIGINT) AS from_bank,
           from_account,
           md5(to_account || '-' || CAST(CAST(to_bank AS BIGINT) AS VARCHAR)) AS to_account_sk,
           CAST(to_bank AS BIGINT) AS to_bank,
           to_account,
           CAST(amount_received AS DOUBLE) AS amount_received,
           receiving_currency,
           CAST(amount_paid AS DOUBLE) AS amount_paid,
           payment_currency,
           payment_format,
           payment_currency <> receiving_currency AS is_cross_currency,
           from_bank <> to_bank AS is_cross_border,
           CASE is_laundering WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS is_laundering
    FROM {source}
    WHERE from_account IS NOT NULL AND to_account IS NOT NULL AND "timestamp" IS NOT NULL
      AND CAST(try_strptime("timestamp", '%Y/%m/%d %H:%M') AS DATE) {date_predicate}
    QUALIFY row_number() OVER (
        PARTITION BY from_account, to_account, "timestamp"
        ORDER BY landed_at DESC NULLS LAST, is_laundering DESC NULLS LAST,
                 TRY_CAST(amount_paid AS DOUBLE) ASC NULLS LAST,
                 "timestamp" ASC NULLS LAST, from_bank ASC NULLS LAST,
                 from_account ASC NULLS LAST, to_bank ASC NULLS LAST,
                 to_account ASC NULLS LAST, amount_received ASC NULLS LAST,
                 receiving_currency ASC NULLS LAST, amount_paid ASC NULLS LAST,
                 payment_currency ASC NULLS LAST, payment_format ASC NULLS LAST,
                 is_laundering ASC NULLS LAST) = 1
)"""



def silver_transactions_sql(date_predicate: str, source: str = "raw_transfers",
                            name: str = "silver_transactions") -> str:
    """The silver transfer CTE over ``source`` for dates matching the predicate."""
    return (SILVER_TRANSACTIONS_SQL_TEMPLATE.replace("{name}", name)
            .replace("{source}", source).replace("{date_predicate}", date_predicate))


SILVER_ACCOUNTS_SQL_CTE = r"""
silver_accounts AS (
    SELECT md5(account_number || '-' || bank_id) AS bank_account_surrogate_key,
           account_number, CAST(bank_id AS BIGINT) AS bank_id, bank_name, entity_id, entity_name
    FROM raw_accounts
    QUALIFY row_number() OVER (
        PARTITION BY account_number, bank_id
        ORDER BY entity_id ASC NULLS LAST, entity_name ASC NULLS LAST,
                 bank_name ASC NULLS LAST) = 1
)"""

SILVER_PATTERNS_SQL_CTE = r"""
silver_patterns AS (
    SELECT pattern_group_id, pattern_type, pattern_metadata,
           md5(from_account || '-' || to_account || '-' || "timestamp") AS transaction_sk,
           strptime("timestamp", '%Y/%m/%d %H:%M') AS "timestamp",
           md5(from_account || '-' || CAST(CAST(from_bank AS BIGINT) AS VARCHAR)) AS from_bank_account_sk,
           CAST(from_bank AS BIGINT) AS from_bank,
           from_account,
           md5(to_account || '-' || CAST(CAST(to_bank AS BIGINT) AS VARCHAR)) AS to_bank_account_sk,
           CAST(to_bank AS BIGINT) AS to_bank,
           to_account,
           CAST(amount_received AS DOUBLE) AS amount_received,
           receiving_currency,
           CAST(amount_paid AS DOUBLE) AS amount_paid,
           payment_currency,
           payment_format,
           CASE is_laundering WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS is_laundering
    FROM parsed_attempts
)"""
