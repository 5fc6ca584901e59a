"""Gold layer: dimensions and the transfer fact.

Join strategy for the fact: the attempt links and the account list are joined
with plain equi-joins and no broadcast hint.  Adaptive execution measures each
side at run time and broadcasts it only when it is below
``spark.sql.autoBroadcastJoinThreshold``; larger sides stay sort-merge joins,
and a hub account that dominates one join key is split by the skew-join rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.keys import packed, unpacked
from ledgerflow.functions.money import round_cents
from ledgerflow.values import (
    CALENDAR_START,
    DAY_CALENDAR_DAYS,
    DEFAULT_RUN_DATE,
    MINUTE_CALENDAR_DAYS,
    UNCLASSIFIED_ID,
    UNCLASSIFIED_TYPE,
)


def dim_bank_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("bank_account_surrogate_key", "account_number", "bank_id").distinct()


def dim_banks(accounts: DataFrame) -> DataFrame:
    return accounts.select("bank_id", "bank_name").distinct()


def dim_entity(accounts: DataFrame) -> DataFrame:
    return accounts.select("entity_id", "entity_name").distinct()


def _calendar_parts(day_col):
    """Calendar attributes shared by both calendars.  Weekend means Saturday
    or Sunday (Spark's dayofweek: 1 = Sunday, 7 = Saturday)."""
    return [
        F.date_format(day_col, "EEE").alias("day_name"),
        F.dayofweek(day_col).isin(1, 7).alias("is_weekend"),
        F.weekofyear(day_col).alias("week_of_year"),
        F.month(day_col).alias("month"),
        F.date_format(day_col, "MMM").alias("month_name"),
        F.quarter(day_col).alias("quarter"),
        F.year(day_col).alias("year"),
    ]


def dim_date_minutes(spark: SparkSession, start: str = CALENDAR_START,
                     days: int = MINUTE_CALENDAR_DAYS) -> DataFrame:
    """Minute calendar: one row per minute of ``days`` days from ``start``."""
    return _minutes_of(_days_from(spark, start, days))


def dim_date(bronze: DataFrame, start: str = CALENDAR_START, days: int = MINUTE_CALENDAR_DAYS) -> DataFrame:
    """Minute calendar of ``days`` days from ``start`` and of every other date that transfers
    fall on, so each readable transfer time has its row."""
    used = bronze.select(F.col("event_date").alias("d")).where("d is not null")
    return _minutes_of(_days_from(bronze.sparkSession, start, days).unionByName(used).distinct())


def _days_from(spark: SparkSession, start: str, days: int) -> DataFrame:
    first = dt.date.fromisoformat(str(start)[:10])
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))


def _minutes_of(days: DataFrame) -> DataFrame:
    minute = F.explode(F.sequence(F.lit(0), F.lit(1439)))
    return days.select("d", minute.alias("m")).select(
        F.timestamp_add("MINUTE", F.col("m"), F.col("d").cast("timestamp_ntz")).alias("ts")).select(
        F.col("ts").alias("date_time_sk"),
        F.to_date("ts").alias("date"),
        F.hour("ts").alias("hour"),
        F.minute("ts").alias("minute"),
        *_calendar_parts(F.col("ts")),
    )


def dim_date_days(spark: SparkSession, start: str = CALENDAR_START,
                  days: int = DAY_CALENDAR_DAYS) -> DataFrame:
    """Day calendar: one row per day of ``days`` days from ``start``."""
    return _days_from(spark, start, days).select(
        F.col("d").alias("date_sk"),
        F.dayofmonth("d").alias("day_num"),
        *_calendar_parts(F.col("d")),
    )


def dim_patterns(patterns: DataFrame) -> DataFrame:
    """One row per (attempt id, type, metadata) with its length and time span,
    plus the ``Unclassified`` member for transfers outside any attempt."""
    spark = patterns.sparkSession
    summary = (
        patterns.groupBy("pattern_group_id", "pattern_type", "pattern_metadata")
        .agg(F.count(F.lit(1)).alias("chain_length"),
             F.min("timestamp").alias("pattern_start_ts"),
             F.max("timestamp").alias("pattern_end_ts"))
        .withColumn("pattern_duration_days",
                    F.datediff(F.to_date("pattern_end_ts"), F.to_date("pattern_start_ts")))
    )
    unclassified = spark.range(1).select(
        F.lit(UNCLASSIFIED_ID).cast("bigint").alias("pattern_group_id"),
        F.lit(UNCLASSIFIED_TYPE).alias("pattern_type"),
        F.lit(None).cast("string").alias("pattern_metadata"),
        F.lit(-1).cast("bigint").alias("chain_length"),
        F.lit(None).cast("timestamp_ntz").alias("pattern_start_ts"),
        F.lit(None).cast("timestamp_ntz").alias("pattern_end_ts"),
        F.lit(-1).cast("int").alias("pattern_duration_days"),
    )
    return summary.select(*schemas.DIM_PATTERN_COLUMNS).unionByName(unclassified)


def attempt_links(patterns: DataFrame) -> DataFrame:
    """Distinct (transfer key, time, attempt id) links from the silver attempts."""
    return (patterns
            .filter(F.col("transaction_sk").isNotNull() & F.col("timestamp").isNotNull())
            .select("transaction_sk", F.col("timestamp").alias("transaction_timestamp"),
                    "pattern_group_id")
            .distinct())


def account_owners(accounts: DataFrame) -> DataFrame:
    """The owner of each account key.  Keys are unique; grouping by them shows the optimizer so,
    and it drops the join from reports that use no owner."""
    return (accounts.filter(F.col("bank_account_surrogate_key").isNotNull())
            .groupBy("bank_account_surrogate_key").agg(F.min("entity_id").alias("entity_id")))


def fact_transactions(silver: DataFrame, patterns: DataFrame, accounts: DataFrame) -> DataFrame:
    """The transfer fact for whatever days ``silver`` holds.

    One row per silver transfer and distinct attempt it is listed in (-1 when
    none), with both owners from the account list and amounts rounded to
    cents.  The label comes from the transfer, so a laundering row can carry -1.
    Columns that silver transfers have besides the declared ones come last.
    """
    added = [c for c in silver.columns if c not in schemas.SILVER_TRANSACTION_COLUMNS]
    # Where both sides of a join are large, each moves all transfers, so keys travel packed.
    keys = ["transaction_sk", "from_account_sk", "to_account_sk"]
    links = attempt_links(patterns).withColumn("transaction_sk", packed(F.col("transaction_sk")))
    owners = account_owners(accounts.withColumn("bank_account_surrogate_key", packed(F.col("bank_account_surrogate_key"))))
    from_owner = owners.select(F.col("bank_account_surrogate_key").alias("from_account_sk"),
                               F.col("entity_id").alias("from_entity_id"))
    to_owner = owners.select(F.col("bank_account_surrogate_key").alias("to_account_sk"),
                             F.col("entity_id").alias("to_entity_id"))
    fact = (
        silver.withColumns({k: packed(F.col(k)) for k in keys})
        .join(links, ["transaction_sk", "transaction_timestamp"], "left")
        .withColumn("pattern_group_id",
                    F.coalesce(F.col("pattern_group_id"), F.lit(UNCLASSIFIED_ID).cast("bigint")))
        .join(from_owner, "from_account_sk", "left")
        .join(to_owner, "to_account_sk", "left")
        .withColumn("amount_received", round_cents(F.col("amount_received")))
        .withColumn("amount_paid", round_cents(F.col("amount_paid")))
        .withColumns({k: unpacked(F.col(k)) for k in keys})
    )
    return fact.select(*schemas.FACT_COLUMNS, *added)


def with_fact_date(fact: DataFrame) -> DataFrame:
    """Add ``transaction_date``, the fact's storage partition column."""
    return fact.withColumn("transaction_date", F.to_date("transaction_timestamp"))


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the dimensions and the fact, built on the silver
# CTEs.  ``layers_sql(select, date_predicate)`` returns a full query.
DIM_PATTERNS_SQL_CTE = r"""
dim_patterns AS (
    SELECT pattern_group_id, pattern_type, pattern_metadata,
           CAST(count(*) AS BIGINT) AS chain_length,
           min("timestamp") AS pattern_start_ts, max("timestamp") AS pattern_end_ts,
           CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS INTEGER)
               AS pattern_duration_days
    FROM silver_patterns
    GROUP BY pattern_group_id, pattern_type, pattern_metadata
    UNION ALL
    SELECT CAST(-1 AS BIGINT), 'Unclassified', CAST(NULL AS VARCHAR), CAST(-1 AS BIGINT),
           CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), CAST(-1 AS INTEGER)
)"""

FACT_SQL_CTE = r"""
attempt_links AS (
    SELECT DISTINCT transaction_sk, "timestamp" AS transaction_timestamp, pattern_group_id
    FROM silver_patterns WHERE transaction_sk IS NOT NULL AND "timestamp" IS NOT NULL
),
fact AS (
    SELECT t.transaction_sk, t.transaction_timestamp, t.from_account_sk, t.from_account,
           t.from_bank, t.to_account_sk, t.to_account, t.to_bank,
           CAST(round(CAST(t.amount_received AS DECIMAL(38,10)), 2) AS DOUBLE) AS amount_received,
           t.receiving_currency,
           CAST(round(CAST(t.amount_paid AS DECIMAL(38,10)), 2) AS DOUBLE) AS amount_paid,
           t.payment_currency, t.payment_format, t.is_cross_currency, t.is_cross_border,
           t.is_laundering, coalesce(l.pattern_group_id, -1) AS pattern_group_id,
           fa.entity_id AS from_entity_id, ta.entity_id AS to_entity_id,
           CAST(t.transaction_timestamp AS DATE) AS transaction_date
    FROM silver_transactions t
    LEFT JOIN attempt_links l
      ON l.transaction_sk = t.transaction_sk AND l.transaction_timestamp = t.transaction_timestamp
    LEFT JOIN silver_accounts fa ON fa.bank_account_surrogate_key = t.from_account_sk
    LEFT JOIN silver_accounts ta ON ta.bank_account_surrogate_key = t.to_account_sk
)"""

DIM_BANK_ACCOUNTS_SQL = "SELECT DISTINCT bank_account_surrogate_key, account_number, bank_id FROM silver_accounts"
DIM_BANKS_SQL = "SELECT DISTINCT bank_id, bank_name FROM silver_accounts"
DIM_ENTITY_SQL = "SELECT DISTINCT entity_id, entity_name FROM silver_accounts"

# Minute and day calendars with the default start and length.
_MINUTE_PARTS = """ts AS date_time_sk, CAST(ts AS DATE) AS "date",
           CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
           strftime(ts, '%a') AS day_name, dayofweek(ts) IN (0, 6) AS is_weekend,
           CAST(weekofyear(ts) AS INTEGER) AS week_of_year, CAST(month(ts) AS INTEGER) AS month,
           strftime(ts, '%b') AS month_name, CAST(quarter(ts) AS INTEGER) AS quarter,
           CAST(year(ts) AS INTEGER) AS year"""

DIM_DATE_MINUTES_SQL_CTE = r"""
dim_date_minutes AS (
    SELECT {parts}
    FROM (SELECT TIMESTAMP '2022-08-30 00:00:00' + i * INTERVAL 1 MINUTE AS ts
          FROM range(1440 * 31) r(i))
)""".replace("{parts}", _MINUTE_PARTS)

DIM_DATE_DAYS_SQL_CTE = r"""
dim_date_days AS (
    SELECT d AS date_sk, CAST(day(d) AS INTEGER) AS day_num, strftime(d, '%a') AS day_name,
           dayofweek(d) IN (0, 6) AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
           CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
           CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
    FROM (SELECT CAST(DATE '2022-08-30' + CAST(i AS INTEGER) AS DATE) AS d FROM range(30) r(i))
)"""


def layers_sql(select: str, date_predicate: str = "IS NOT NULL", transfers: str = "raw_transfers") -> str:
    """A full DuckDB query: every layer CTE over ``transfers``, then ``select``."""
    from ledgerflow.operators.clean import (
        SILVER_ACCOUNTS_SQL_CTE,
        SILVER_PATTERNS_SQL_CTE,
        silver_transactions_sql,
    )
    from ledgerflow.sources.attempts import PARSED_ATTEMPTS_SQL_CTES

    ctes = [
        PARSED_ATTEMPTS_SQL_CTES,
        silver_transactions_sql(date_predicate, transfers),
        SILVER_ACCOUNTS_SQL_CTE,
        SILVER_PATTERNS_SQL_CTE,
        DIM_PATTERNS_SQL_CTE,
        FACT_SQL_CTE,
        DIM_DATE_MINUTES_SQL_CTE,
        DIM_DATE_DAYS_SQL_CTE,
    ]
    return "WITH " + ",".join(ctes) + "\n" + select


def _day(run_date) -> str:
    return f"= DATE '{run_date}'"


# Full equivalent queries for the dimensions and the daily fact (default day).
DIM_BANK_ACCOUNTS_FULL_SQL = layers_sql(DIM_BANK_ACCOUNTS_SQL)
DIM_BANKS_FULL_SQL = layers_sql(DIM_BANKS_SQL)
DIM_ENTITY_FULL_SQL = layers_sql(DIM_ENTITY_SQL)
DIM_PATTERNS_SQL = layers_sql("SELECT * FROM dim_patterns")
FACT_TRANSACTIONS_DAILY_SQL = layers_sql("SELECT * EXCLUDE (transaction_date) FROM fact",
                                         _day(DEFAULT_RUN_DATE))
SILVER_TRANSACTIONS_DAILY_SQL = layers_sql("SELECT * FROM silver_transactions",
                                           _day(DEFAULT_RUN_DATE))
SILVER_ACCOUNTS_SQL = layers_sql("SELECT * FROM silver_accounts")
SILVER_PATTERNS_SQL = layers_sql("SELECT * FROM silver_patterns")
DIM_DATE_MINUTES_SQL = layers_sql("SELECT * FROM dim_date_minutes")
DIM_DATE_DAYS_SQL = layers_sql("SELECT * FROM dim_date_days")
DIM_DATE_SQL = f"""
SELECT {_MINUTE_PARTS}
FROM (SELECT CAST(d AS TIMESTAMP) + i * INTERVAL 1 MINUTE AS ts
      FROM (SELECT CAST(DATE '2022-08-30' + CAST(j AS INTEGER) AS DATE) AS d FROM range(31) s(j)
            UNION SELECT CAST(try_strptime("timestamp", '%Y/%m/%d %H:%M') AS DATE) FROM raw_transfers)
      CROSS JOIN range(1440) r(i) WHERE d IS NOT NULL)"""
