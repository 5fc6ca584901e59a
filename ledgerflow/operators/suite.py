"""The declared data-quality rule suite, run over every layer.

Rules are data: (table, column, rule, argument).  Row rules of one table
(not NULL, accepted values, at least zero, hour and minute ranges, date
format) are evaluated together in one aggregate per table.  Uniqueness,
relationships and the one-off assertions each add one small aggregate.  The
report has one row per rule with its failure count; 0 means it passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import marts, quality, reports
from ledgerflow.plans.layers import Layers
from ledgerflow.session import BRIEF_SHUFFLES, session_settings, stored_once
from ledgerflow.values import LABELS, PATTERN_TYPES, PAYMENT_FORMATS, UNCLASSIFIED_TYPE

DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _row_failure(col: Column, rule: str, arg) -> Column:
    """Condition under which one row fails a row rule."""
    if rule == "not_null":
        return col.isNull()
    if rule == "accepted_values":
        return col.isNotNull() & ~col.isin(arg)
    if rule == "at_least_zero":
        return col < 0
    if rule == "hour_range":
        return ~col.between(0, 23)
    if rule == "minute_range":
        return ~col.between(0, 59)
    if rule == "date_format":
        text = col.cast("string")
        return text.isNull() | F.try_to_date(text, "yyyy-MM-dd").isNull() | (F.length(text) != 10)
    raise ValueError(f"unknown row rule {rule}")


def row_rules_report(df: DataFrame, table: str, rules: list[tuple[str, str, object]]) -> DataFrame:
    """Evaluate all row rules of one table in a single pass."""
    aggs = [F.count_if(F.coalesce(_row_failure(F.col(c), rule, arg), F.lit(False))).alias(f"r{i}")
            for i, (c, rule, arg) in enumerate(rules)]
    counts = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                               F.col(f"r{i}").cast("bigint").alias("failures"))
                      for i, (c, rule, _) in enumerate(rules)])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs))


def _count_rule(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"), "failures")


def _not_null(columns: list[str], *nullable: str) -> list[tuple[str, str, object]]:
    return [(c, "not_null", None) for c in columns if c not in nullable]


def _at_least_zero(*columns: str) -> list[tuple[str, str, object]]:
    return [(c, "at_least_zero", None) for c in columns]


FORMATS = ("payment_format", "accepted_values", PAYMENT_FORMATS)
SOURCE_VALUES = [FORMATS, ("is_laundering", "accepted_values", LABELS)]
FLAGS = [(c, "accepted_values", [True, False]) for c in ("is_cross_currency", "is_cross_border", "is_laundering")]
CALENDAR = _not_null(["day_name", "is_weekend", "week_of_year", "month", "month_name", "quarter", "year"]) + [
    ("day_name", "accepted_values", DAY_NAMES),
    ("is_weekend", "accepted_values", [True, False]),
    ("month", "accepted_values", list(range(1, 13))),
    ("month_name", "accepted_values", MONTH_NAMES),
    ("quarter", "accepted_values", [1, 2, 3, 4]),
]

# Rules that look at one row, by table.
ROW_RULES = {
    "raw_transfers": _not_null(schemas.TRANSFER_FIELDS) + SOURCE_VALUES,
    "raw_accounts": _not_null(schemas.ACCOUNT_FIELDS),
    "raw_patterns": _not_null(schemas.PARSED_ATTEMPT_FIELDS, "pattern_metadata") + SOURCE_VALUES,
    "silver_transactions": _not_null(schemas.SILVER_TRANSACTION_COLUMNS) + [FORMATS] + FLAGS
    + _at_least_zero("amount_paid", "amount_received"),
    "silver_accounts": _not_null(schemas.SILVER_ACCOUNT_COLUMNS),
    "silver_patterns": _not_null(schemas.SILVER_PATTERN_COLUMNS, "pattern_metadata") + [FORMATS],
    "fact_transactions": _not_null(schemas.FACT_COLUMNS) + [FORMATS] + FLAGS
    + _at_least_zero("amount_paid", "amount_received"),
    "dim_bank_accounts": _not_null(["bank_account_surrogate_key", "account_number", "bank_id"]),
    "dim_banks": _not_null(["bank_id", "bank_name"]),
    "dim_entity": _not_null(["entity_id", "entity_name"]),
    "dim_currency": _not_null(["currency"]),
    "dim_payment_formats": _not_null(["payment_format"]),
    "dim_patterns": _not_null(["pattern_group_id", "pattern_type", "chain_length", "pattern_duration_days"])
    + [("pattern_type", "accepted_values", PATTERN_TYPES + [UNCLASSIFIED_TYPE])],
    "dim_date_minutes": _not_null(["date_time_sk", "date", "hour", "minute"]) + CALENDAR
    + [("date", "date_format", None), ("hour", "hour_range", None), ("minute", "minute_range", None)],
    "dim_date_days": _not_null(["date_sk", "day_num"]) + CALENDAR + [("date_sk", "date_format", None)],
    "hourly_transaction_patterns": _not_null(["transaction_date", "hour", "total_transactions", "laundering_count"])
    + [("transaction_date", "date_format", None), ("hour", "hour_range", None)]
    + _at_least_zero("total_transactions", "laundering_count"),
    "account_activity_summary": _not_null(schemas.ACTIVITY_COLUMNS)
    + _at_least_zero(*(c for c in schemas.ACTIVITY_COLUMNS
                       if c not in ("bank_account_sk", "transaction_date", "is_flagged_account_day"))),
    "account_currency_summary": _not_null(schemas.CURRENCY_SUMMARY_COLUMNS)
    + _at_least_zero("amount_transferred", "amount_received"),
    "bank_flow_matrix": _not_null(["from_bank_id", "to_bank_id", "currency", "total_transactions", "total_transferred"])
    + _at_least_zero("total_transactions", "total_transferred"),
    "patterns_summary": _not_null(["pattern_group_id", "pattern_type", "currency", "total_transactions",
                                   "chain_length", "duration_days"])
    + [FORMATS] + _at_least_zero("total_transactions"),
    "payment_format_analysis": _not_null(["payment_format", "total_transactions", "laundering_count",
                                          "laundering_rate"])
    + _at_least_zero("total_transactions", "laundering_count", "laundering_rate"),
}

# Columns without repeated values.
UNIQUE = [
    ("silver_accounts", "bank_account_surrogate_key"), ("silver_patterns", "transaction_sk"),
    ("silver_transactions", "transaction_sk"), ("dim_bank_accounts", "bank_account_surrogate_key"),
    ("dim_entity", "entity_id"), ("dim_entity", "entity_name"), ("dim_patterns", "pattern_group_id"),
    ("dim_payment_formats", "payment_format"), ("dim_currency", "currency"),
    ("dim_date_minutes", "date_time_sk"), ("dim_date_days", "date_sk"), ("fact_transactions", "transaction_sk"),
]


# Tables or rules whose failures are counted by one query.
RULES_AT_ONCE = 5


def quality_report(layers: Layers, as_of) -> DataFrame:
    """Run every rule; one row per (table, column, rule) with its failures.
    Transfers dated after ``as_of`` lie in the future."""
    with session_settings(layers.spark, BRIEF_SHUFFLES):
        return _report(layers, as_of)


def _report(layers: Layers, as_of) -> DataFrame:
    fact = layers.fact()
    silver = layers.silver_transactions()
    # Two rules read this mart, so it is computed once.
    currency = layers.kept(marts.account_currency_summary(fact))
    tables = {
        "raw_transfers": layers.raw.transfers,
        "raw_accounts": layers.raw.accounts,
        "raw_patterns": layers.parsed_attempts,
        "silver_transactions": silver,
        "silver_accounts": layers.silver_accounts,
        "silver_patterns": layers.silver_patterns,
        "fact_transactions": fact,
        "dim_bank_accounts": layers.dim_bank_accounts,
        "dim_banks": layers.dim_banks,
        "dim_entity": layers.dim_entity,
        "dim_currency": layers.dim_currency,
        "dim_payment_formats": layers.dim_payment_formats,
        "dim_patterns": layers.dim_patterns,
        "dim_date_minutes": layers.dim_date_minutes,
        "dim_date_days": layers.dim_date_days,
        "hourly_transaction_patterns": marts.hourly_transaction_patterns(fact),
        "account_activity_summary": marts.account_activity_summary(fact),
        "account_currency_summary": currency,
        "bank_flow_matrix": marts.bank_flow_matrix(fact),
        "patterns_summary": marts.patterns_summary(fact, layers.dim_patterns),
        "payment_format_analysis": reports.payment_format_analysis(fact),
    }
    frames = [row_rules_report(tables[table], table, rules) for table, rules in ROW_RULES.items()]
    for table, col in UNIQUE:
        frames.append(_count_rule(quality.repeated_values(tables[table], table, col), table, col, "unique"))

    accounts = layers.dim_bank_accounts.select("bank_account_surrogate_key")
    links = [
        ("from_account_sk", accounts), ("to_account_sk", accounts),
        ("from_bank", layers.dim_banks.select("bank_id")), ("to_bank", layers.dim_banks.select("bank_id")),
        ("payment_currency", layers.dim_currency), ("receiving_currency", layers.dim_currency),
        ("payment_format", layers.dim_payment_formats.select("payment_format")),
        ("pattern_group_id", layers.dim_patterns.select("pattern_group_id")),
        ("from_entity_id", layers.dim_entity.select("entity_id")),
        ("to_entity_id", layers.dim_entity.select("entity_id")),
        ("transaction_timestamp", layers.dim_date_minutes.select("date_time_sk")),
    ]
    orphans = quality.orphan_keys(fact, links)
    per_column = orphans.groupBy("column_name").agg(F.sum("rows").alias("rows"))
    names = fact.sparkSession.createDataFrame([(c,) for c, _ in links], "column_name string")
    frames.append(names.join(per_column, "column_name", "left").select(
        F.lit("fact_transactions").alias("table_name"), "column_name",
        F.lit("relationships").alias("rule"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("failures")))

    singular = [
        (quality.check_amount_paid(silver), "silver_transactions", "amount_paid", "amount_paid_positive"),
        (quality.check_amount_received(silver), "silver_transactions", "amount_received",
         "amount_received_positive"),
        (quality.check_not_in_future(silver, as_of), "silver_transactions", "transaction_timestamp",
         "not_in_future"),
        (quality.check_chain_length(layers.dim_patterns), "dim_patterns", "chain_length",
         "chain_length_positive"),
        (quality.check_pattern_duration(layers.dim_patterns), "dim_patterns", "pattern_duration_days",
         "duration_not_negative"),
        (quality.check_pattern_order(layers.dim_patterns), "dim_patterns", "pattern_start_ts",
         "start_before_end"),
        (quality.check_same_currency_amount(fact), "fact_transactions", "amount_received",
         "same_amount_if_same_currency"),
        (quality.check_currency_summary_reconciles(fact, currency), "account_currency_summary",
         "currency", "reconciles_with_fact"),
    ]
    for df, table, col, rule in singular:
        frames.append(_count_rule(df, table, col, rule))

    # A few rules at a time, so that the disk holds the shuffles of those only.
    parts = [reduce(DataFrame.unionByName, frames[i:i + RULES_AT_ONCE]) for i in range(0, len(frames), RULES_AT_ONCE)]
    return reduce(DataFrame.unionByName, [stored_once(part.coalesce(1)) for part in parts])
