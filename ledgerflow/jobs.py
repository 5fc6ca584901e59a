"""Runnable jobs: each takes a SparkSession and the folder holding the raw
Parquet inputs (``raw_transfers``, ``raw_accounts``, ``raw_attempt_lines``,
``currency_list``, ``payment_format_list``) and returns a DataFrame.

Jobs that only compute return a lazy DataFrame.  Jobs that store tables write
under a new folder in the shared work area (``spark.checkpoint.dir``) and
return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import round_cents
from ledgerflow.operators import audit, cases, clean, marts, movement, quality, reports, star
from ledgerflow.plans import daily
from ledgerflow.plans.layers import Layers
from ledgerflow.plans.storage import Warehouse
from ledgerflow.session import new_work_dir, stored_once
from ledgerflow.sources import attempts, seeds
from ledgerflow.sources.files import read_source_files
from ledgerflow.values import DEFAULT_RUN_DATE, LABELS, PAYMENT_FORMATS

# Range a backfill covers when none is given: the days the transfers cover.
DEFAULT_BACKFILL_START = "2022-09-01"
DEFAULT_BACKFILL_END = "2022-09-28"
# Last-load instant for a late-day reload when none is given.
DEFAULT_SINCE = "2022-09-25 00:00:00"

# Day from which transfers carry a new column, and day whose delivery is withdrawn, when none is given.
DEFAULT_CHANGE_DATE = DEFAULT_DELIVERY_DATE = "2022-09-15"

# As-of date for the future-date check when none is given: the day after the
# last day the transfers cover.
DEFAULT_AS_OF = "2022-09-29"


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_work_dir(spark, "warehouse"))


def _layers(spark: SparkSession, source_dir: str, root: str | None) -> Layers:
    """Layers over the raw inputs, with the transfers landed in the warehouse at ``root`` where
    there are any: those are stored by day, so a job for one day reads only its folder."""
    layers = Layers.from_dir(spark, source_dir)
    if root and Warehouse(spark, root).exists(daily.BRONZE_TRANSFERS):
        return Layers(layers.raw, transfers=daily.read_bronze(Warehouse(spark, root)))
    return layers


def _read_day(wh: Warehouse, table: str, computed: DataFrame, run_date) -> DataFrame:
    """The stored rows of one day with the columns of ``computed``, which is
    empty itself when the day has no stored rows."""
    day = daily.as_date(run_date)
    return wh.read_dates(table, [day]).select(*computed.columns) if wh.stored_dates(table, [day]) else computed


def _replaced_mart(spark: SparkSession, root: str | None, table: str, mart: DataFrame, run_date) -> DataFrame:
    """Replace one day of a stored mart, which ``mart`` holds whole, and read it back."""
    wh = _warehouse(spark, root)
    wh.replace_dates(table, mart)
    return _read_day(wh, table, mart, run_date)


# ---------------------------------------------------------------- silver ---


def silver_transactions_daily(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                              root: str | None = None) -> DataFrame:
    """Upsert one day's typed, keyed, deduplicated transfers, and store how
    many rows the dedup left out."""
    layers, wh = _layers(spark, source_dir, root), _warehouse(spark, root)
    silver = layers.silver_transactions(run_date, run_date)
    daily.report_dropped_rows(wh, layers.bronze_transfers.filter(F.col("event_date") == F.lit(daily.as_date(run_date))))
    wh.upsert_following_schema(daily.SILVER_TRANSACTIONS, clean.with_transaction_date(silver),
                               daily.KEYS[daily.SILVER_TRANSACTIONS])
    return _read_day(wh, daily.SILVER_TRANSACTIONS, silver, run_date)


def silver_accounts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stored keyed, typed, deduplicated account list."""
    return _warehouse(spark, root).replace("silver_accounts", Layers.from_dir(spark, source_dir).silver_accounts)


def silver_patterns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stored attempt transfers, keyed and typed."""
    return _warehouse(spark, root).replace("silver_patterns", Layers.from_dir(spark, source_dir).silver_patterns)


def parse_laundering_attempts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The attempt text as one row per listed transfer with its attempt
    number, type and metadata; also exported as CSV to ``patterns_csv``."""
    wh = _warehouse(spark, root)
    parsed = wh.replace("parsed_attempts", Layers.from_dir(spark, source_dir).parsed_attempts)
    attempts.export_patterns_csv(parsed, wh.path("patterns_csv"))
    return parsed


def load_seed_dimensions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stored ``dim_currency`` and ``dim_payment_formats`` seeds
    and return both as one long table (list_name, value, description)."""
    layers = Layers.from_dir(spark, source_dir)
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    cur = wh.replace("dim_currency", layers.dim_currency)
    fmt = wh.replace("dim_payment_formats", layers.dim_payment_formats)
    return seeds.seed_rows(cur, fmt)


# ------------------------------------------------------------------ gold ---


def fact_transactions_daily(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                            root: str | None = None) -> DataFrame:
    """Upsert one day of the transfer fact, stored by transaction date."""
    wh, fact = _warehouse(spark, root), _layers(spark, source_dir, root).fact(run_date, run_date)
    wh.upsert_following_schema(daily.FACT, star.with_fact_date(fact), daily.KEYS[daily.FACT])
    return _read_day(wh, daily.FACT, fact, run_date)


def dim_bank_accounts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _warehouse(spark, root).replace("dim_bank_accounts", Layers.from_dir(spark, source_dir).dim_bank_accounts)


def dim_banks(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _warehouse(spark, root).replace("dim_banks", Layers.from_dir(spark, source_dir).dim_banks)


def dim_entity(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _warehouse(spark, root).replace("dim_entity", Layers.from_dir(spark, source_dir).dim_entity)


def dim_patterns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _warehouse(spark, root).replace("dim_patterns", Layers.from_dir(spark, source_dir).dim_patterns)


def dim_date_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minute calendar with the default start and length, one row per
    minute: date, hour, minute, weekday and month names, weekend flag, ISO
    week, month, quarter and year."""
    return star.dim_date_minutes(spark)


def dim_date_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day calendar with the default start and length, one row per day."""
    return star.dim_date_days(spark)


def check_minute_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minute values of the minute calendar outside 0-59."""
    return quality.out_of_range(star.dim_date_minutes(spark), "dim_date_minutes", "minute", 0, 59)


# ----------------------------------------------------------------- marts ---


def hourly_transaction_patterns(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                                root: str | None = None) -> DataFrame:
    """Hourly counts and amount paid per payment currency and format, one day."""
    mart = marts.hourly_transaction_patterns(_layers(spark, source_dir, root).fact(run_date, run_date))
    return _replaced_mart(spark, root, daily.HOURLY, mart, run_date)


def account_activity_summary(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                             root: str | None = None) -> DataFrame:
    """Per account and day activity counts, one day."""
    mart = marts.account_activity_summary(_layers(spark, source_dir, root).fact(run_date, run_date))
    return _replaced_mart(spark, root, daily.ACTIVITY, mart, run_date)


def account_currency_summary(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                             root: str | None = None) -> DataFrame:
    """Per account, day and currency money flows, one day."""
    mart = marts.account_currency_summary(_layers(spark, source_dir, root).fact(run_date, run_date))
    return _replaced_mart(spark, root, daily.CURRENCY, mart, run_date)


def _publish_fact_views(spark: SparkSession, source_dir: str, root: str | None) -> None:
    """Views over the warehouse's fact, which is stored first where it is missing.  Without a
    warehouse they are views over the raw inputs, through every layer."""
    layers = Layers.from_dir(spark, source_dir)
    if root is None:
        marts.bank_flow_matrix(layers.fact()).createOrReplaceTempView("bank_flow_matrix")
        marts.patterns_summary(layers.fact(), layers.dim_patterns).createOrReplaceTempView("patterns_summary")
        return
    wh = Warehouse(spark, root)
    if not wh.exists(daily.FACT):
        wh.replace_dates(daily.FACT, star.with_fact_date(layers.fact()))
    if not wh.exists("dim_patterns"):
        wh.replace("dim_patterns", layers.dim_patterns)
    daily.publish_fact_views(wh)


def bank_flow_matrix(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bank-to-bank flows over every loaded day, as a view that reflects the fact when read."""
    _publish_fact_views(spark, source_dir, root)
    return spark.table("bank_flow_matrix")


def patterns_summary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Laundering rows per attempt, format and currency over every loaded day, as a view that
    reflects the fact when read."""
    _publish_fact_views(spark, source_dir, root)
    return spark.table("patterns_summary")


def conformed_dimension_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the five conformed dimension views; one row per view with its
    row count."""
    layers = Layers.from_dir(spark, source_dir)
    views = marts.register_conformed_views({
        "conformed_dim_bank_accounts": layers.dim_bank_accounts,
        "conformed_dim_banks": layers.dim_banks,
        "conformed_dim_currency": layers.dim_currency,
        "conformed_dim_date_no_timestamp": layers.dim_date_days,
        "conformed_dim_payment_formats": layers.dim_payment_formats,
    })
    counts = [spark.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dim_date(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stored minute calendar by one that covers every date with transfers."""
    return _warehouse(spark, root).replace("dim_date", star.dim_date(Layers.from_dir(spark, source_dir).bronze_transfers))


def full_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact over every day present in the data."""
    return Layers.from_dir(spark, source_dir).fact()


# -------------------------------------------------------- quality checks ---


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the source columns that must always be filled."""
    layers = Layers.from_dir(spark, source_dir)
    parsed_cols = [c for c in schemas.PARSED_ATTEMPT_FIELDS if c != "pattern_metadata"]
    return _union_all([
        quality.count_nulls(layers.raw.transfers, "raw_transfers", schemas.TRANSFER_FIELDS),
        quality.count_nulls(layers.raw.accounts, "raw_accounts", schemas.ACCOUNT_FIELDS),
        quality.count_nulls(layers.parsed_attempts, "raw_patterns", parsed_cols),
    ])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in columns declared unique."""
    layers = Layers.from_dir(spark, source_dir)
    return _union_all([
        quality.repeated_values(layers.silver_patterns, "silver_patterns", "transaction_sk"),
        quality.repeated_values(layers.dim_bank_accounts, "dim_bank_accounts",
                                "bank_account_surrogate_key"),
        quality.repeated_values(layers.dim_entity, "dim_entity", "entity_id"),
        quality.repeated_values(layers.dim_entity, "dim_entity", "entity_name"),
        quality.repeated_values(layers.dim_patterns, "dim_patterns", "pattern_group_id"),
        quality.repeated_values(layers.dim_date_minutes, "dim_date_minutes", "date_time_sk"),
        quality.repeated_values(layers.dim_date_days, "dim_date_days", "date_sk"),
        quality.repeated_values(layers.fact(), "fact_transactions", "transaction_sk"),
    ])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment formats and labels outside their lists, at the source."""
    layers = Layers.from_dir(spark, source_dir)
    frames = []
    for name, df in [("raw_transfers", layers.raw.transfers), ("raw_patterns", layers.parsed_attempts)]:
        frames.append(quality.values_outside(df, name, "payment_format", PAYMENT_FORMATS))
        frames.append(quality.values_outside(df, name, "is_laundering", LABELS))
    return _union_all(frames)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign keys with no matching dimension row."""
    layers = Layers.from_dir(spark, source_dir)
    accounts = layers.dim_bank_accounts.select("bank_account_surrogate_key")
    banks = layers.dim_banks.select("bank_id")
    currencies = layers.dim_currency.select("currency")
    entities = layers.dim_entity.select("entity_id")
    links = [
        ("from_account_sk", accounts), ("to_account_sk", accounts),
        ("from_bank", banks), ("to_bank", banks),
        ("payment_currency", currencies), ("receiving_currency", currencies),
        ("payment_format", layers.dim_payment_formats.select("payment_format")),
        ("pattern_group_id", layers.dim_patterns.select("pattern_group_id")),
        ("from_entity_id", entities), ("to_entity_id", entities),
        ("transaction_timestamp", layers.dim_date_minutes.select("date_time_sk")),
    ]
    owners = star.account_owners(layers.silver_accounts)
    return quality.orphan_keys(layers.fact(), links, {"from_entity_id": ("from_account_sk", owners),
                                                      "to_entity_id": ("to_account_sk", owners)})


def check_date_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar and mart dates whose text is not a valid yyyy-MM-dd date."""
    layers = Layers.from_dir(spark, source_dir)
    return _union_all([
        quality.bad_dates(layers.dim_date_minutes, "dim_date_minutes", "date"),
        quality.bad_dates(layers.dim_date_days, "dim_date_days", "date_sk"),
        quality.bad_dates(marts.hourly_transaction_patterns(layers.fact()),
                          "hourly_transaction_patterns", "transaction_date"),
    ])


def check_hour_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours outside 0-23 in the minute calendar and the hourly mart."""
    layers = Layers.from_dir(spark, source_dir)
    return _union_all([
        quality.out_of_range(layers.dim_date_minutes, "dim_date_minutes", "hour", 0, 23),
        quality.out_of_range(marts.hourly_transaction_patterns(layers.fact()),
                             "hourly_transaction_patterns", "hour", 0, 23),
    ])


ACTIVITY_COUNT_MEASURES = [c for c in schemas.ACTIVITY_COLUMNS
                           if c not in ("bank_account_sk", "transaction_date", "is_flagged_account_day")]


# Fact columns that no mart reads.  Without the owners, the fact needs no join with the account list.
NOT_IN_MARTS = ["transaction_sk", "from_account", "to_account", "from_entity_id", "to_entity_id"]


def check_at_least_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative values in mart measures declared non-negative."""
    layers = Layers.from_dir(spark, source_dir)
    fact = stored_once(layers.fact().drop(*NOT_IN_MARTS))
    return _union_all([
        quality.count_negatives(marts.account_activity_summary(fact), "account_activity_summary",
                                ACTIVITY_COUNT_MEASURES),
        quality.count_negatives(marts.account_currency_summary(fact), "account_currency_summary",
                                ["amount_transferred", "amount_received"]),
        quality.count_negatives(marts.hourly_transaction_patterns(fact), "hourly_transaction_patterns",
                                ["total_transactions", "laundering_count"]),
        quality.count_negatives(reports.payment_format_analysis(fact), "payment_format_analysis",
                                ["total_transactions", "laundering_count", "laundering_rate"]),
        quality.count_negatives(marts.bank_flow_matrix(fact), "bank_flow_matrix",
                                ["total_transactions", "total_transferred"]),
        quality.count_negatives(marts.patterns_summary(fact, layers.dim_patterns), "patterns_summary",
                                ["total_transactions"]),
    ])


def check_amount_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded transfers with a negative amount paid."""
    return quality.check_amount_paid(Layers.from_dir(spark, source_dir).silver_transactions())


def check_amount_received(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded transfers with a negative amount received."""
    return quality.check_amount_received(Layers.from_dir(spark, source_dir).silver_transactions())


def check_chain_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_chain_length(Layers.from_dir(spark, source_dir).dim_patterns)


def check_pattern_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_pattern_duration(Layers.from_dir(spark, source_dir).dim_patterns)


def check_pattern_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_pattern_order(Layers.from_dir(spark, source_dir).dim_patterns)


def check_same_currency_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_same_currency_amount(Layers.from_dir(spark, source_dir).fact())


def check_not_in_future(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loaded transfers dated after ``as_of``."""
    return quality.check_not_in_future(Layers.from_dir(spark, source_dir).silver_transactions(), as_of)


def check_currency_summary_reconciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and currency pairs where the account currency mart does not add up
    to the fact."""
    fact = Layers.from_dir(spark, source_dir).fact()
    return quality.check_currency_summary_reconciles(fact, marts.account_currency_summary(fact))


# --------------------------------------------------------------- reports ---


# The dashboard's reports read the stored tables of the warehouse at ``root``
# when it is given, and compute what they need from the raw inputs otherwise.


def _fact_at(spark: SparkSession, source_dir: str, root: str | None) -> DataFrame:
    return Warehouse(spark, root).read(daily.FACT) if root else full_fact(spark, source_dir)


def _hourly_at(spark: SparkSession, source_dir: str, root: str | None) -> DataFrame:
    if root:
        return Warehouse(spark, root).read(daily.HOURLY)
    return marts.hourly_transaction_patterns(full_fact(spark, source_dir))


def payment_format_analysis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return reports.payment_format_analysis(_fact_at(spark, source_dir, root))


def pattern_type_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pattern_type_rollup(Layers.from_dir(spark, source_dir).dim_patterns)


def hourly_heatmap(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return reports.hourly_heatmap(_hourly_at(spark, source_dir, root))


def overview_kpis(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return reports.overview_kpis(_hourly_at(spark, source_dir, root))


def currency_trend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return reports.currency_trend(_hourly_at(spark, source_dir, root))


def account_drillthrough(spark: SparkSession, source_dir: str, accounts=None) -> DataFrame:
    """Daily currency flows beside activity counts for chosen accounts.

    ``accounts`` is a list of (account_number, bank_id) pairs, or a DataFrame
    with those columns.  Without it, every account that sent a transfer
    labelled laundering is chosen, as an investigator's default worklist.
    """
    fact = full_fact(spark, source_dir)
    if accounts is None:
        fact = stored_once(fact.drop(*(c for c in NOT_IN_MARTS if c != "from_account")))
        chosen = (fact.filter(F.col("is_laundering"))
                  .select(F.col("from_account").alias("account_number"),
                          F.col("from_bank").alias("bank_id")).distinct().checkpoint(eager=True))
    elif isinstance(accounts, DataFrame):
        chosen = accounts
    else:
        chosen = spark.createDataFrame(list(accounts), "account_number string, bank_id bigint")
    # Both summaries are computed from the chosen accounts' transfers only.
    theirs = stored_once(reports.transfers_of(fact.drop(*NOT_IN_MARTS), chosen))
    return reports.account_drillthrough(marts.account_currency_summary(theirs),
                                        marts.account_activity_summary(theirs), chosen)


def bank_flow_named(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    banks = Warehouse(spark, root).read("dim_banks") if root else Layers.from_dir(spark, source_dir).dim_banks
    return reports.bank_flow_named(marts.bank_flow_matrix(_fact_at(spark, source_dir, root)), banks)


def cross_currency_pair_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cross_currency_pair_flow(Layers.from_dir(spark, source_dir).fact())


def entity_currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.from_dir(spark, source_dir)
    return reports.entity_currency_exposure(marts.account_currency_summary(layers.fact()),
                                            layers.silver_accounts)


def bank_laundering_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bank_laundering_exposure(Layers.from_dir(spark, source_dir).fact())


def pattern_account_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pattern_account_participation(Layers.from_dir(spark, source_dir).silver_patterns)


def weekly_account_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and ISO week: sent and received transfers, the labelled
    ones, and the labelled share, for the investigators' weekly list."""
    return reports.weekly_account_risk(Layers.from_dir(spark, source_dir).fact())


def top_senders_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.from_dir(spark, source_dir)
    return reports.top_senders_by_volume(layers.fact(), layers.dim_bank_accounts)


# ---------------------------------------------------------------- audits ---


def restatement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.restatement_history(Layers.from_dir(spark, source_dir).raw.transfers)


def transfer_dedup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.transfer_dedup_audit(Layers.from_dir(spark, source_dir).bronze_transfers)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.late_arrival_report(Layers.from_dir(spark, source_dir).bronze_transfers)


def pattern_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.pattern_key_collisions(Layers.from_dir(spark, source_dir).silver_patterns)


def unmatched_attempt_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.from_dir(spark, source_dir)
    return audit.unmatched_attempt_transfers(layers.silver_patterns, layers.silver_transactions())


def published_vs_current(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers.from_dir(spark, source_dir)
    return audit.published_vs_current(layers.bronze_transfers, layers.silver_patterns, layers.silver_accounts)


def owner_link_repair(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return audit.owner_link_repair(_transfers_once(spark, source_dir, root), Layers.from_dir(spark, source_dir).silver_accounts)


# -------------------------------------------------------- account history ---


def _transfers_once(spark: SparkSession, source_dir: str, root: str | None) -> DataFrame:
    """Each transfer once with amounts in cents, stored ones when ``root`` names a warehouse."""
    silver = Warehouse(spark, root).read(daily.SILVER_TRANSACTIONS) if root else Layers.from_dir(spark, source_dir).silver_transactions()
    return silver.withColumns({c: round_cents(F.col(c)) for c in ("amount_received", "amount_paid")})


def _stored_transfers(spark: SparkSession, source_dir: str, root: str | None) -> DataFrame:
    """The same for jobs that read transfers several times: computed and written once."""
    once = _transfers_once(spark, source_dir, root)
    if root:
        return once
    return stored_once(once.select(
        "transaction_sk", "transaction_timestamp", "from_account_sk", "to_account_sk", "amount_received",
        "receiving_currency", "amount_paid", "payment_currency", "is_laundering"))


def money_dwell_time(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return movement.money_dwell_time(_transfers_once(spark, source_dir, root))


def account_statements(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return movement.account_statements(_stored_transfers(spark, source_dir, root))


def transfer_history_features(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return movement.transfer_history_features(_stored_transfers(spark, source_dir, root))


def scatter_gather_search(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return cases.scatter_gather_search(_stored_transfers(spark, source_dir, root))


def attempt_case_files(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    layers = Layers.from_dir(spark, source_dir)
    return cases.attempt_case_files(layers.silver_patterns, layers.silver_accounts, _transfers_once(spark, source_dir, root))


# ----------------------------------------------------------------- loads ---


def land_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the raw inputs as bronze tables; returns bronze transfers."""
    wh = _warehouse(spark, root)
    return daily.land_bronze(Layers.from_dir(spark, source_dir).raw, wh)


def daily_refresh(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                  root: str | None = None) -> DataFrame:
    """Load one day from the raw inputs through every layer; returns
    (table_name, rows) per written table."""
    wh = _warehouse(spark, root)
    return daily.daily_refresh(wh, run_date, raw=Layers.from_dir(spark, source_dir).raw)


def backfill_range(spark: SparkSession, source_dir: str, start_date=DEFAULT_BACKFILL_START,
                   end_date=DEFAULT_BACKFILL_END, root: str | None = None) -> DataFrame:
    """Load every day of the range from the raw inputs; returns
    (table_name, transaction_date, rows) for the dated tables."""
    wh = _warehouse(spark, root)
    return daily.backfill(wh, start_date, end_date, raw=Layers.from_dir(spark, source_dir).raw)


def reload_late_days(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE,
                     root: str | None = None) -> DataFrame:
    """Reload the event days with rows landed after ``since`` from the raw
    inputs; returns (transaction_date, fact_rows)."""
    wh = _warehouse(spark, root)
    return daily.reload_late_days(wh, since, raw=Layers.from_dir(spark, source_dir).raw)


def load_source_files(spark: SparkSession, transfers: str, accounts: str, attempts: str, root: str | None = None) -> DataFrame:
    """Load the original files: transfer CSV files with their landing date in their names, the
    account CSV and the attempt text.  Files loaded before are not read again.  Returns the
    stored fact."""
    raw = read_source_files(spark, transfers, accounts, attempts)
    return daily.load_new_files(_warehouse(spark, root), raw).select(*schemas.FACT_COLUMNS)


def daily_loads_new_column(spark: SparkSession, source_dir: str, change_date=DEFAULT_CHANGE_DATE,
                           reload_date=DEFAULT_RUN_DATE, root: str | None = None) -> DataFrame:
    """Load every day, from ``change_date`` on with the landing time as a new column, then one
    earlier day again; returns the stored fact."""
    wh = _warehouse(spark, root)
    daily.land_new_transfers(Layers.from_dir(spark, source_dir).raw, wh)
    daily.land_static_inputs(Layers.from_dir(spark, source_dir).raw, wh)
    return daily.load_gaining_landing_time(wh, change_date, reload_date).select(*schemas.FACT_COLUMNS, "landed_at")


def withdraw_delivery(spark: SparkSession, source_dir: str, delivery_date=DEFAULT_DELIVERY_DATE,
                      root: str | None = None) -> DataFrame:
    """Load what is new in the raw inputs, then take out again what landed on ``delivery_date``;
    returns the stored fact."""
    wh = _warehouse(spark, root)
    daily.load_new_files(wh, Layers.from_dir(spark, source_dir).raw)
    daily.withdraw_delivery(wh, delivery_date)
    return wh.read(daily.FACT).select(*schemas.FACT_COLUMNS)


def _delivery(layers: Layers, run_date, cutoff, later: bool) -> DataFrame:
    cond = F.col("landed_at") > F.lit(cutoff).cast("timestamp_ntz")
    rows = layers.bronze_transfers.filter(cond if later else ~cond)
    return clean.with_transaction_date(clean.silver_transactions(rows, run_date, run_date))


def default_cutoff(run_date) -> str:
    """Midnight after ``run_date``: rows landed later form the late delivery."""
    return f"{daily.as_date(run_date) + dt.timedelta(days=1)} 00:00:00"


def upsert_by_key(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                  cutoff=None, root: str | None = None) -> DataFrame:
    """Load the day's transfers landed by ``cutoff``, then upsert the later
    delivery (rows landed after it) by key; returns the stored day."""
    cutoff = cutoff or default_cutoff(run_date)
    layers = _layers(spark, source_dir, root)
    wh = _warehouse(spark, root)
    table = daily.SILVER_TRANSACTIONS
    wh.upsert(table, _delivery(layers, run_date, cutoff, later=False), ["transaction_sk"])
    wh.upsert(table, _delivery(layers, run_date, cutoff, later=True), ["transaction_sk"])
    return (wh.read_dates(table, [daily.as_date(run_date)])
            .select(*schemas.SILVER_TRANSACTION_COLUMNS))


def quality_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the declared rule suite on every layer; one row per table, column
    and rule with its failure count (0 when it passes)."""
    from ledgerflow.operators import suite
    return suite.quality_report(Layers.from_dir(spark, source_dir, materialize=True), as_of)


# ---------------------------------------------------------------- graphs ---


def laundering_components(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators import graph
    return graph.laundering_components(full_fact(spark, source_dir))


def transfer_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators import graph
    return graph.transfer_cycles(full_fact(spark, source_dir))


def taint_propagation(spark: SparkSession, source_dir: str, max_hops: int = 3) -> DataFrame:
    from ledgerflow.operators import graph
    return graph.taint_propagation(full_fact(spark, source_dir), max_hops)


def account_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators import graph
    return graph.account_pagerank(full_fact(spark, source_dir))


def pattern_shape_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators import graph
    return graph.pattern_shape_check(Layers.from_dir(spark, source_dir).silver_patterns)


# -------------------------------------------------------------- sketches ---


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators import sketches
    return sketches.approx_amount_quantiles(Layers.from_dir(spark, source_dir).fact())


def approx_daily_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators import sketches
    return sketches.approx_daily_counterparties(Layers.from_dir(spark, source_dir).fact())


# --------------------------------------------------------------- scoring ---

# Days the classifier learns from and the days it scores.
TRAIN_LAST_DAY = "2022-09-21"
SCORE_FIRST_DAY = "2022-09-22"
SCORE_LAST_DAY = "2022-09-28"


def laundering_classifier(spark: SparkSession, source_dir: str, model_path: str | None = None,
                          train_last_day=TRAIN_LAST_DAY, score_first_day=SCORE_FIRST_DAY,
                          score_last_day=SCORE_LAST_DAY) -> DataFrame:
    """Fit the laundering score on earlier days, save the fitted pipeline to
    ``model_path`` (a new shared folder when not given), and score later days."""
    from pyspark.ml import PipelineModel

    from ledgerflow.operators import scoring
    features = stored_once(scoring.transfer_features(full_fact(spark, source_dir)))
    model = scoring.train(features, train_last_day)
    path = model_path or new_work_dir(spark, "laundering-model")
    model.write().overwrite().save(path)
    return scoring.score(PipelineModel.load(path), features, score_first_day, score_last_day)
