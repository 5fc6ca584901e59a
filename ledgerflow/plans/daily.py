"""Daily loads, backfills, restarts and late-day reloads.

A load of a set of days runs, in order:

1. full replace of the seeds, silver accounts, silver patterns and every
   dimension (static tables, rebuilt once per call), and the
   repeated-attempt-key report, before any fact load;
2. the dedup audit of the days loaded;
3. silver transfers of those days from bronze (reading only their
   ``event_date`` folders), upserted by ``transaction_sk``;
4. the fact of those days, upserted by (transaction_sk, pattern_group_id);
5. the three stored marts, computed from the whole stored fact of those days,
   whose partitions they replace, so a group that a restatement emptied goes;
6. views over the stored fact (bank flow matrix, patterns summary) and the
   conformed dimension views.

Every incremental key determines its day, so loading several days in one pass
leaves the same tables as loading them one at a time, in any order, and a
rerun changes nothing.  Each backfill is a run of its own and logs the days it
has finished; resuming redoes only the days its own run has not finished.

Landing keeps a list of the files it has read.  A load reads new files only, and compares
rows only for a file that has changed since, so its cost follows the delivery and not the
history.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import audit, clean, marts, star
from ledgerflow.plans.storage import DATE_COLUMN, Warehouse
from ledgerflow.session import BRIEF_SHUFFLES, session_settings, shared_root
from ledgerflow.sources import attempts, bronze, seeds
from ledgerflow.sources.tables import RawInputs

BRONZE_TRANSFERS = "bronze_transfers"
BRONZE_ACCOUNTS = "bronze_accounts"
BRONZE_ATTEMPT_LINES = "bronze_attempt_lines"
CURRENCY_LIST = "currency_list"
PAYMENT_FORMAT_LIST = "payment_format_list"

# Stored table names, as the jobs name them.
SILVER_TRANSACTIONS = "silver_transactions_daily"
FACT = "fact_transactions_daily"
HOURLY = "hourly_transaction_patterns"
ACTIVITY = "account_activity_summary"
CURRENCY = "account_currency_summary"
DATED_TABLES = [SILVER_TRANSACTIONS, FACT, HOURLY, ACTIVITY, CURRENCY]
DAILY_MARTS = {HOURLY: marts.hourly_transaction_patterns, ACTIVITY: marts.account_activity_summary,
               CURRENCY: marts.account_currency_summary}
STATIC_TABLES = [
    "dim_currency", "dim_payment_formats", "silver_accounts", "silver_patterns",
    "dim_bank_accounts", "dim_banks", "dim_entity", "dim_patterns",
    "dim_date_minutes", "dim_date_days",
]
KEYS = {
    SILVER_TRANSACTIONS: ["transaction_sk"],
    FACT: ["transaction_sk", "pattern_group_id"],
    HOURLY: ["transaction_date", "hour", "currency", "payment_format"],
    ACTIVITY: ["bank_account_sk", "transaction_date"],
    CURRENCY: ["bank_account_sk", "transaction_date", "currency"],
}
BACKFILL_RUNS = "_control/backfill_runs"
BACKFILL_DAYS = "_control/backfill_days"
LAST_LOAD = "_control/last_load"
UNORDERED_DAYS = "_control/unordered_days"
LANDED_FILES = "_control/landed_files"
ADDED_COLUMNS = "_control/added_columns"
LANDED_DAYS = "_control/landed_days"
WITHDRAWN = "_control/withdrawn_deliveries"
PATTERN_KEY_REPORT = "_reports/pattern_key_collisions"
DEDUP_REPORT = "_reports/transfer_dedup_audit"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_range(start, end) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _brief_shuffles(load):
    """``load`` leaves no shuffle files of a finished write on disk."""
    @wraps(load)
    def run(*args, **kwargs):
        wh = next(a for a in args if isinstance(a, Warehouse))
        with session_settings(wh.spark, BRIEF_SHUFFLES):
            return load(*args, **kwargs)
    return run


# ------------------------------------------------------------- landing ---


@_brief_shuffles
def land_bronze(raw: RawInputs, wh: Warehouse) -> DataFrame:
    """Land the raw inputs unchanged; transfers partitioned by event date.

    Replaces earlier copies, so a rerun over the same input gives the same
    tables.  Returns bronze transfers read back from storage.
    """
    rows, landing = bronze.with_event_date(raw.transfers), _begin_landing(wh)
    _note_new_columns(wh, rows)
    wh.replace(BRONZE_TRANSFERS, _with_file(rows), partition_by="event_date")
    _finish_landing(wh, [landing], _files_of(raw), rows, mode="overwrite")
    land_static_inputs(raw, wh)
    return read_bronze(wh)


def _per_landing_day(rows: DataFrame) -> DataFrame:
    """Number and checksum of the rows landed on each day, NULL included."""
    return rows.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("checksum"))


def missing_transfers(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows that ``landed`` lacks, whatever their landing time; a row that
    ``rows`` repeats more often than ``landed`` comes as often as it lacks.

    Landing days whose number and checksum of rows agree are not compared row
    by row, so history is scanned but not shuffled.
    """
    known = _per_landing_day(landed).select(F.col("day").alias("known_day"), F.struct("rows", "checksum").alias("known"))
    differing = _per_landing_day(rows).join(known, F.col("day").eqNullSafe(F.col("known_day")), "left").where(
        ~F.struct("rows", "checksum").eqNullSafe(F.col("known")))
    days = [r[0] for r in differing.select("day").collect()]
    day = F.to_date("landed_at")
    differs = F.when(day.isNull(), F.lit(None in days)).otherwise(day.isin([d for d in days if d is not None]))
    return rows.where(differs).exceptAll(landed.where(differs))


def _plain(path: str) -> str:
    """A file's address with one slash after its scheme, however many the source wrote."""
    return re.sub(r"^(\w+:)/+", r"\1/", path)


def _with_file(rows: DataFrame) -> DataFrame:
    """Rows read from files with the address of theirs, which only landing uses."""
    return rows.withColumn("landed_file", F.regexp_replace(F.input_file_name(), r"^(\w+:)/+", "$1/"))


def _files_of(raw: RawInputs) -> DataFrame | None:
    """``path, length, modified`` of the transfer files, from their listing; None for rows that are in no file."""
    spark, files = raw.transfers.sparkSession, raw.transfers.inputFiles() if raw.read_transfers else []
    if not files:
        return None
    listed = spark.read.format("binaryFile").load([unquote(f) for f in files])
    return listed.select("path", "length", F.col("modificationTime").alias("modified"))


LANDING_SCHEMA = "landing string, path string, length long, modified timestamp, newest timestamp_ntz"


def _begin_landing(wh: Warehouse) -> str:
    """Note that a landing has begun.  One that is not finished makes the next compare all rows."""
    landing = uuid.uuid4().hex
    wh.spark.createDataFrame([(landing, None, None, None, None)], LANDING_SCHEMA).write.mode("append").parquet(wh.path(LANDED_FILES))
    return landing


def _finish_landing(wh: Warehouse, landings: list[str], files: DataFrame | None, rows: DataFrame, mode: str = "append") -> None:
    """List the files landed, with the newest landing time among their rows."""
    newest = rows.agg(F.max("landed_at")).first()[0]
    done = wh.spark.createDataFrame([(i, "", 0, None, newest) for i in landings], LANDING_SCHEMA)
    if files is not None:
        done = done.unionByName(files.select(F.lit(landings[0]).alias("landing"), "path", "length", "modified",
                                             F.lit(newest).cast("timestamp_ntz").alias("newest")))
    if mode == "overwrite":
        wh.replace(LANDED_FILES, done.coalesce(1))
    else:
        done.coalesce(1).write.mode(mode).parquet(wh.path(LANDED_FILES))


def _note_new_columns(wh: Warehouse, rows: DataFrame) -> None:
    """Remember columns that transfers have gained, for reading bronze files of any age together."""
    known = {f.name for f in _added_columns(wh)}
    new = [(c, rows.schema[c].dataType.json()) for c in bronze.new_columns(rows) if c not in known]
    if new:
        wh.spark.createDataFrame(new, "name string, type string").write.mode("append").parquet(wh.path(ADDED_COLUMNS))


def _added_columns(wh: Warehouse) -> list[T.StructField]:
    if not wh.exists(ADDED_COLUMNS):
        return []
    return [T.StructField(r["name"], T._parse_datatype_json_string(r["type"])) for r in wh.read(ADDED_COLUMNS).orderBy("name").collect()]


@_brief_shuffles
def land_new_transfers(raw: RawInputs, wh: Warehouse, note_days: bool = False) -> None:
    """Append the raw transfers that the stored ones lack; with ``note_days``, remember the
    event days that they fall on for :func:`load_new_files`.

    Files that have landed are not read again.  Where a file has changed, its rows are
    compared with those landed from it.  Rows that come from no file, and all rows after a
    landing that was stopped, are compared with every stored one.

    Rows may appear late with an old landing time or with none.  Their event
    days are noted for the next :func:`reload_late_days`, which could not tell
    them by landing time.
    """
    files, landed, open_landings = _files_of(raw), wh.exists(BRONZE_TRANSFERS), []
    rows, known = bronze.with_event_date(raw.transfers), wh.read(LANDED_FILES) if wh.exists(LANDED_FILES) else None
    if known is not None:
        open_landings = [r[0] for r in known.groupBy("landing").agg(F.count("path").alias("n")).where("n = 0").collect()]
    if landed and (files is None or known is None or open_landings):
        shared_root(wh.spark)
        rows = _missing_rows(_with_file(rows), _landed_rows(wh)).checkpoint()
    elif landed:
        files = files.join(known, ["path", "length", "modified"], "left_anti")
        changed = {r[0] for r in files.join(known, "path", "left_semi").select("path").collect()}
        new = [r[0] for r in files.select("path").collect()]
        if not new:
            return
        rows = _with_file(bronze.with_event_date(raw.read_transfers(new)))
        if changed:
            again = F.col("landed_file").isin([_plain(c) for c in changed])
            earlier = wh.spark.read.schema(T.StructType([*bronze.BRONZE_TRANSFERS.fields, *_added_columns(wh), T.StructField(
                "landed_file", T.StringType())])).parquet(wh.path(BRONZE_TRANSFERS)).where(again)
            shared_root(wh.spark)
            rows = rows.where(~again).unionByName(_missing_rows(rows.where(again), earlier, every=True)).checkpoint()
    else:
        rows = _with_file(rows)
    if landed and not rows.isEmpty() and known is not None:
        newest = known.agg(F.max("newest")).first()[0]
        late = F.col("landed_at").isNull() | (F.col("landed_at") <= F.lit(newest).cast("timestamp_ntz"))
        (rows.where(late & F.col("event_date").isNotNull()).select("event_date").distinct()
         .write.mode("append").parquet(wh.path(UNORDERED_DAYS)))
    if note_days:
        (rows.where("event_date is not null").select("event_date").distinct()
         .write.mode("append").parquet(wh.path(LANDED_DAYS)))
    landing = _begin_landing(wh)
    _note_new_columns(wh, rows.drop("landed_file"))
    bronze.write_bronze_transfers(rows, wh.path(BRONZE_TRANSFERS), mode="append")
    _finish_landing(wh, [landing, *open_landings], files, rows)


def _missing_rows(rows: DataFrame, landed: DataFrame, every: bool = False) -> DataFrame:
    """Rows that ``landed`` lacks, with their file; ``every`` compares them all at once."""
    columns = [c for c in rows.columns if c != "landed_file"]
    known = landed.select(*[F.col(c) if c in landed.columns else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns])
    if every:
        return rows.select(*columns, "landed_file").exceptAll(known.withColumn("landed_file", landed["landed_file"]))
    return missing_transfers(rows.select(*columns), known).withColumn("landed_file", F.lit(None).cast("string"))


def land_static_inputs(raw: RawInputs, wh: Warehouse) -> None:
    """Land the account list, the attempt text and both lookups unchanged."""
    for table, df in {BRONZE_ACCOUNTS: raw.accounts, BRONZE_ATTEMPT_LINES: raw.attempt_lines,
                      CURRENCY_LIST: raw.currencies, PAYMENT_FORMAT_LIST: raw.formats}.items():
        if df is not None:
            wh.replace(table, df)


def _landed_rows(wh: Warehouse) -> DataFrame:
    wh.exists(BRONZE_TRANSFERS)  # finishes a stopped refresh
    return bronze.read_bronze_transfers(wh.spark, wh.path(BRONZE_TRANSFERS), _added_columns(wh))


def read_bronze(wh: Warehouse) -> DataFrame:
    """Landed transfers without those of withdrawn deliveries."""
    rows = _landed_rows(wh)
    for delivery in sorted({r[0] for r in wh.read(WITHDRAWN).select("delivery").collect()}) if wh.exists(WITHDRAWN) else []:
        rows = rows.where(~_landed_on(delivery))
    return rows


def _landed_on(day: dt.date) -> Column:
    """Whether a row landed on ``day``, as a range that file statistics can answer."""
    landed, start = F.col("landed_at"), F.lit(day).cast("timestamp_ntz")
    return F.coalesce((landed >= start) & (landed < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")), F.lit(False))


# -------------------------------------------------------- static tables ---


# Independent table writes submitted at once, as concurrent Spark jobs.
PARALLEL_WRITES = 4


def in_parallel(tasks: dict) -> dict:
    """Run independent write tasks (name -> zero-argument callable) as
    concurrent Spark jobs; returns their results by name.  A failure in any
    task is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@_brief_shuffles
def load_static(wh: Warehouse, lines_per_chunk: int = attempts.LINES_PER_CHUNK,
                raw: RawInputs | None = None) -> dict[str, DataFrame]:
    """Full replace of seeds, silver accounts and patterns, and dimensions.

    Inputs come from ``raw`` when given, else from the landed bronze tables.
    Silver tables are written first and read back, so the dimensions and the
    fact read stored rows instead of recomputing the parse and dedup.
    """
    spark = wh.spark
    currencies = raw.currencies if raw else wh.read(CURRENCY_LIST) if wh.exists(CURRENCY_LIST) else None
    formats = raw.formats if raw else wh.read(PAYMENT_FORMAT_LIST) if wh.exists(PAYMENT_FORMAT_LIST) else None
    account_rows = raw.accounts if raw else wh.read(BRONZE_ACCOUNTS)
    attempt_rows = raw.attempt_lines if raw else wh.read(BRONZE_ATTEMPT_LINES)
    parsed = attempts.parse_attempt_table(attempt_rows, lines_per_chunk)
    lookups = {
        "dim_currency": currencies is not None and (lambda: wh.replace("dim_currency", seeds.seed_currencies(currencies))),
        "dim_payment_formats": formats is not None and (lambda: wh.replace("dim_payment_formats", seeds.seed_payment_formats(formats))),
    }
    out = in_parallel({name: load for name, load in lookups.items() if load} | {
        "silver_accounts": lambda: wh.replace("silver_accounts", clean.silver_accounts(account_rows)),
        "silver_patterns": lambda: wh.replace("silver_patterns", clean.silver_patterns(parsed)),
        "dim_date_minutes": lambda: wh.replace("dim_date_minutes", star.dim_date_minutes(spark)),
        "dim_date_days": lambda: wh.replace("dim_date_days", star.dim_date_days(spark)),
    })
    accounts, patterns = out["silver_accounts"], out["silver_patterns"]
    out.update(in_parallel({
        "dim_bank_accounts": lambda: wh.replace("dim_bank_accounts", star.dim_bank_accounts(accounts)),
        "dim_banks": lambda: wh.replace("dim_banks", star.dim_banks(accounts)),
        "dim_entity": lambda: wh.replace("dim_entity", star.dim_entity(accounts)),
        "dim_patterns": lambda: wh.replace("dim_patterns", star.dim_patterns(patterns)),
        # Attempt keys listed more than once would multiply fact rows: report
        # them before any fact load of this call.
        "_pattern_keys": lambda: audit.pattern_key_collisions(patterns).write.mode("overwrite")
        .parquet(wh.path(PATTERN_KEY_REPORT)),
    }))
    out.pop("_pattern_keys")
    return out


# ---------------------------------------------------------- dated loads ---


@_brief_shuffles
def load_days(wh: Warehouse, days: list, static: dict[str, DataFrame] | None = None,
              source: DataFrame | None = None, replace_days: bool = False,
              reports: bool = True, run_id: str | None = None, keep_landed_at: bool = False) -> list:
    """Load the given event days through silver, fact and stored marts.

    ``static`` holds the static tables of this call (loaded if absent).
    ``source`` holds bronze transfer rows (stored bronze when absent); only
    rows of the given days are read.  By default every table is upserted by
    its key, keeping stored rows the new rows lack.  With ``replace_days``,
    the given days' partitions are replaced outright, for callers whose
    source holds every row of those days.  Columns that transfers have gained go on to
    silver transfers and the fact, and with ``keep_landed_at`` so does the landing time;
    stored rows of other days have NULL there.  With ``run_id``, the days are logged
    as finished by that backfill.  Returns the days that had rows.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return []
    static = static or load_static(wh)

    def store(table: str, df: DataFrame) -> list:
        if replace_days:
            wh.replace_dates(table, df)
            return days
        # Silver and fact take on the columns that deliveries gain or lose.
        return wh.upsert_following_schema(table, df, KEYS[table])

    source = source if source is not None else read_bronze(wh)
    day_rows = source.filter(F.col("event_date").isin(days))
    if reports:
        report_dropped_rows(wh, day_rows)

    silver = clean.with_transaction_date(clean.silver_transactions(day_rows, keep_landed_at=keep_landed_at))
    written = store(SILVER_TRANSACTIONS, silver)
    if not written:
        record_finished(wh, run_id, days)
        return []

    silver_days = wh.read_dates(SILVER_TRANSACTIONS, written).drop(DATE_COLUMN)
    fact = star.with_fact_date(star.fact_transactions(silver_days, static["silver_patterns"],
                                                      static["silver_accounts"]))
    store(FACT, fact)

    stored_fact = wh.read_dates(FACT, written)
    _write_marts(wh.replace_dates, stored_fact)
    publish_views(wh)
    record_finished(wh, run_id, days)
    return written


def _write_marts(write, fact: DataFrame) -> None:
    """``write`` each stored mart of ``fact``, the one with the largest shuffles apart from the others."""
    writes = {table: lambda table=table, mart=mart: write(table, _date_last(mart(fact))) for table, mart in DAILY_MARTS.items()}
    writes.pop(ACTIVITY)()
    in_parallel(writes)


def report_dropped_rows(wh: Warehouse, day_rows: DataFrame) -> None:
    """Store what the transfer dedup drops, per event day of ``day_rows``."""
    (audit.transfer_dedup_audit(day_rows).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
     .parquet(wh.path(DEDUP_REPORT)))


def _date_last(df: DataFrame) -> DataFrame:
    """Put the partition column last, as stored tables read back."""
    return df.select(*[c for c in df.columns if c != DATE_COLUMN], DATE_COLUMN)


def begin_backfill(wh: Warehouse, start, end) -> str:
    """Log a new backfill of ``[start, end]``; returns its run id."""
    run_id = uuid.uuid4().hex
    (wh.spark.createDataFrame([(run_id, as_date(start), as_date(end))], "run_id string, first_day date, last_day date")
     .withColumn("started_at", F.localtimestamp()).write.mode("append").parquet(wh.path(BACKFILL_RUNS)))
    return run_id


def record_finished(wh: Warehouse, run_id: str | None, days: list) -> None:
    if run_id:
        (wh.spark.createDataFrame([(run_id, as_date(d)) for d in days], "run_id string, run_date date")
         .write.mode("append").parquet(wh.path(BACKFILL_DAYS)))


def last_backfill(wh: Warehouse, start, end) -> tuple[str | None, set[dt.date]]:
    """The latest backfill of exactly ``[start, end]`` and the days it has finished."""
    if not wh.exists(BACKFILL_RUNS):
        return None, set()
    run = (wh.read(BACKFILL_RUNS).filter((F.col("first_day") == F.lit(as_date(start))) & (F.col("last_day") == F.lit(as_date(end))))
           .orderBy(F.desc("started_at")).first())
    if run is None or not wh.exists(BACKFILL_DAYS):
        return run and run["run_id"], set()
    done = wh.read(BACKFILL_DAYS).filter(F.col("run_id") == run["run_id"]).select("run_date").distinct()
    return run["run_id"], {r[0] for r in done.collect()}


# ---------------------------------------------------------------- views ---

BANK_FLOW_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW bank_flow_matrix AS
SELECT from_bank AS from_bank_id, to_bank AS to_bank_id, payment_currency AS currency,
       count(1) AS total_transactions,
       CAST(sum(CAST(amount_paid AS DECIMAL(38,2))) AS DOUBLE) AS total_transferred
FROM parquet.`{fact}`
GROUP BY from_bank, to_bank, payment_currency
"""

PATTERNS_SUMMARY_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW patterns_summary AS
WITH agg AS (
    SELECT pattern_group_id, payment_format, payment_currency AS currency, count(1) AS n,
           min(transaction_date) AS first_day, max(transaction_date) AS last_day
    FROM parquet.`{fact}` WHERE is_laundering
    GROUP BY pattern_group_id, payment_format, payment_currency
)
SELECT a.pattern_group_id, coalesce(p.pattern_type, 'Unclassified') AS pattern_type,
       p.pattern_metadata, a.payment_format, a.currency, a.n AS total_transactions,
       a.n AS chain_length, datediff(a.last_day, a.first_day) AS duration_days
FROM agg a LEFT JOIN parquet.`{dim_patterns}` p ON a.pattern_group_id = p.pattern_group_id
"""


def publish_fact_views(wh: Warehouse) -> None:
    """Register the two views over the stored fact.  They are SQL text, re-read
    on every query, so they reflect the fact when read."""
    wh.spark.sql(BANK_FLOW_VIEW_SQL.format(fact=wh.path(FACT)))
    wh.spark.sql(PATTERNS_SUMMARY_VIEW_SQL.format(fact=wh.path(FACT), dim_patterns=wh.path("dim_patterns")))


def publish_views(wh: Warehouse) -> list[str]:
    """Register every view over stored tables."""
    publish_fact_views(wh)
    conformed = {
        "conformed_dim_bank_accounts": "dim_bank_accounts",
        "conformed_dim_banks": "dim_banks",
        "conformed_dim_currency": "dim_currency",
        "conformed_dim_date_no_timestamp": "dim_date_days",
        "conformed_dim_payment_formats": "dim_payment_formats",
    }
    conformed = {view: table for view, table in conformed.items() if wh.exists(table)}
    for view, table in conformed.items():
        wh.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM parquet.`{wh.path(table)}`")
    return ["bank_flow_matrix", "patterns_summary", *conformed]


# --------------------------------------------------------------- runs ---


def daily_refresh(wh: Warehouse, run_date, raw: RawInputs | None = None) -> DataFrame:
    """Load one day from landed bronze, after landing what is new in ``raw``;
    returns (table_name, rows) for every written table."""
    if raw:
        land_new_transfers(raw, wh)
    load_days(wh, [run_date], load_static(wh, raw=raw))
    return written_counts(wh, as_date(run_date))


def written_counts(wh: Warehouse, run_date: dt.date) -> DataFrame:
    """Rows of ``run_date`` in the dated tables, total rows in the others."""
    frames = []
    for t in DATED_TABLES:
        if wh.exists(t):
            df = wh.read(t).filter(F.col(DATE_COLUMN) == F.lit(run_date))
        else:
            df = wh.spark.range(0)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"))
    for t in filter(wh.exists, STATIC_TABLES):
        frames.append(wh.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def backfill(wh: Warehouse, start, end, days_per_pass: int = 7, raw: RawInputs | None = None) -> DataFrame:
    """Load every day of ``[start, end]``, ``days_per_pass`` days per pass,
    from landed bronze, after landing what is new in ``raw``.

    Static tables are replaced once.  Returns (table_name, transaction_date,
    rows) for the five dated tables and each day of the range that has rows.
    """
    if raw:
        land_new_transfers(raw, wh)
    _load_passes(wh, day_range(start, end), days_per_pass, begin_backfill(wh, start, end), load_static(wh, raw=raw))
    return dated_counts(wh, start, end)


def _load_passes(wh: Warehouse, days: list, days_per_pass: int, run_id: str, static: dict[str, DataFrame]) -> None:
    for i in range(0, len(days), max(1, days_per_pass)):
        load_days(wh, days[i:i + days_per_pass], static, run_id=run_id)


def resume_backfill(wh: Warehouse, start, end, days_per_pass: int = 7) -> DataFrame:
    """Finish the latest backfill of ``[start, end]``, which stopped part way.

    Days that this run has not finished are redone whole; the keyed upserts
    replace any rows it left.  Days that other runs or daily loads have loaded
    don't count as finished.  When no such run was left unfinished, all days
    are loaded as a new one.
    """
    run_id, finished = last_backfill(wh, start, end)
    days = [d for d in day_range(start, end) if d not in finished]
    if not run_id or not days:
        return backfill(wh, start, end, days_per_pass)
    _load_passes(wh, days, days_per_pass, run_id, load_static(wh))
    return dated_counts(wh, start, end)


def dated_counts(wh: Warehouse, start, end) -> DataFrame:
    first, last = as_date(start), as_date(end)
    frames = []
    for t in DATED_TABLES:
        if not wh.exists(t):
            continue
        frames.append(wh.read(t)
                      .filter((F.col(DATE_COLUMN) >= F.lit(first)) & (F.col(DATE_COLUMN) <= F.lit(last)))
                      .groupBy(DATE_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(t).alias("table_name"), DATE_COLUMN, "rows"))
    if not frames:
        return wh.spark.createDataFrame([], "table_name string, transaction_date date, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bronze_days(wh: Warehouse) -> list[dt.date]:
    """Every event day with landed transfers."""
    return sorted(r[0] for r in read_bronze(wh).where("event_date is not null").select("event_date").distinct().collect())


def load_new_files(wh: Warehouse, raw: RawInputs) -> DataFrame:
    """Land what is new in ``raw`` and load the event days that it touches; returns the stored fact.

    The days stay noted until they are loaded, so a load that was stopped is finished by the
    next one.  When no file is new, only the static tables are refreshed.
    """
    land_new_transfers(raw, wh, note_days=True)
    land_static_inputs(raw, wh)
    static = load_static(wh)
    days = sorted({r[0] for r in wh.read(LANDED_DAYS).collect()}) if wh.exists(LANDED_DAYS) else []
    if days:
        load_days(wh, days, static, replace_days=True)
        wh.replace(LANDED_DAYS, wh.spark.createDataFrame([], "event_date date"))
    return wh.read(FACT)


def load_gaining_landing_time(wh: Warehouse, change_date, reload_date) -> DataFrame:
    """Load every landed day in order, from ``change_date`` on with each transfer's landing time
    as a new column, then ``reload_date`` once more; returns the stored fact.

    Silver transfers and the fact take the column on, NULL in their history; the marts don't have it.
    """
    static, days, change = load_static(wh), bronze_days(wh), as_date(change_date)
    load_days(wh, [d for d in days if d < change], static)
    load_days(wh, [d for d in days if d >= change], static, keep_landed_at=True)
    load_days(wh, [reload_date], static, keep_landed_at=True)
    return wh.read(FACT)


@_brief_shuffles
def withdraw_delivery(wh: Warehouse, delivery_date) -> list[dt.date]:
    """Take the transfers that landed on ``delivery_date`` back out of every stored table.

    Their event days are derived anew from the other landed rows, beside the stored tables,
    which change only when all of that has been written.  Landed rows stay as they came, but
    no later load reads the delivery.  Returns the days that were replaced; none when the
    delivery has been withdrawn before.
    """
    delivery = as_date(delivery_date)
    if wh.exists(WITHDRAWN) and not wh.read(WITHDRAWN).where((F.col("delivery") == F.lit(delivery)) & F.col("finished")).isEmpty():
        return []
    touched = _landed_rows(wh).where(_landed_on(delivery) & F.col("event_date").isNotNull())
    days = sorted(r[0] for r in touched.select("event_date").distinct().collect())
    rows = read_bronze(wh).where(F.col("event_date").isin(days) & ~_landed_on(delivery))
    tracked = "landed_at" in wh.read(SILVER_TRANSACTIONS).columns
    silver = wh.stage_dates(SILVER_TRANSACTIONS, clean.with_transaction_date(clean.silver_transactions(rows, keep_landed_at=tracked)))
    fact = wh.stage_dates(FACT, star.with_fact_date(star.fact_transactions(
        silver.drop(DATE_COLUMN), wh.read("silver_patterns"), wh.read("silver_accounts"))))
    _write_marts(wh.stage_dates, fact)
    _note_withdrawal(wh, delivery, finished=False)
    for table in DATED_TABLES:
        wh.swap_in_dates(table, days)
    _note_withdrawal(wh, delivery, finished=True)
    publish_views(wh)
    return days


def _note_withdrawal(wh: Warehouse, delivery: dt.date, finished: bool) -> None:
    wh.spark.createDataFrame([(delivery, finished)], "delivery date, finished boolean").write.mode("append").parquet(wh.path(WITHDRAWN))


def reload_late_days(wh: Warehouse, since, raw: RawInputs | None = None) -> DataFrame:
    """Reload every event day with rows landed after ``since`` from landed
    bronze, after landing what is new in ``raw``, and every day that has got
    rows with an older landing time or none since the last reload.

    Returns (transaction_date, fact_rows) for the reloaded days, 0 for a day
    without fact rows, and records the newest landing instant as the next
    ``since``.
    """
    spark = wh.spark
    if raw:
        land_new_transfers(raw, wh)
    rows = read_bronze(wh)
    landed = rows.filter(F.col("landed_at") > F.lit(since).cast("timestamp_ntz"))
    late = landed.filter(F.col("event_date").isNotNull()).select("event_date")
    unordered = wh.exists(UNORDERED_DAYS)
    if unordered:
        late = late.unionByName(wh.read(UNORDERED_DAYS))
    days = sorted(r[0] for r in late.distinct().collect())
    newest = rows.agg(F.max("landed_at").alias("last_load"))
    if days:
        load_days(wh, days, load_static(wh, raw=raw))
    newest.write.mode("overwrite").parquet(wh.path(LAST_LOAD))
    if unordered:
        spark.createDataFrame([], "event_date date").write.mode("overwrite").parquet(wh.path(UNORDERED_DAYS))
    reloaded = spark.createDataFrame([(d,) for d in days], f"{DATE_COLUMN} date")
    if not days or not wh.exists(FACT):
        return reloaded.withColumn("fact_rows", F.lit(0).cast("bigint"))
    counts = wh.read_dates(FACT, days).groupBy(DATE_COLUMN).agg(F.count(F.lit(1)).alias("fact_rows"))
    return reloaded.join(counts, DATE_COLUMN, "left").fillna(0, "fact_rows")


def last_load(wh: Warehouse):
    """The landing instant recorded by the last :func:`reload_late_days`."""
    if not wh.exists(LAST_LOAD):
        return None
    return wh.read(LAST_LOAD).first()[0]



# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests,
# for what the load jobs leave in their tables with their default
# arguments.
def _equivalent(select: str, date_predicate: str) -> str:
    from ledgerflow.operators.marts import marts_sql
    return marts_sql(select, date_predicate=date_predicate)


_DATED_COUNTS = """
SELECT 'silver_transactions_daily' AS table_name, CAST(transaction_timestamp AS DATE) AS transaction_date,
       CAST(count(*) AS BIGINT) AS rows FROM silver_transactions GROUP BY 2
UNION ALL SELECT 'fact_transactions_daily', transaction_date, CAST(count(*) AS BIGINT) FROM fact GROUP BY 2
UNION ALL SELECT 'hourly_transaction_patterns', transaction_date, CAST(count(*) AS BIGINT) FROM hourly GROUP BY 2
UNION ALL SELECT 'account_activity_summary', transaction_date, CAST(count(*) AS BIGINT) FROM activity GROUP BY 2
UNION ALL SELECT 'account_currency_summary', transaction_date, CAST(count(*) AS BIGINT) FROM currency_summary GROUP BY 2"""

BACKFILL_RANGE_SQL = _equivalent(_DATED_COUNTS, "BETWEEN DATE '2022-09-01' AND DATE '2022-09-28'")

DAILY_REFRESH_SQL = _equivalent("""
, day_counts AS (""" + _DATED_COUNTS + """
)
SELECT table_name, rows FROM day_counts
UNION ALL SELECT 'dim_currency', CAST(count(*) AS BIGINT) FROM currency_list
UNION ALL SELECT 'dim_payment_formats', CAST(count(*) AS BIGINT) FROM payment_format_list
UNION ALL SELECT 'silver_accounts', CAST(count(*) AS BIGINT) FROM silver_accounts
UNION ALL SELECT 'silver_patterns', CAST(count(*) AS BIGINT) FROM silver_patterns
UNION ALL SELECT 'dim_bank_accounts', CAST(count(*) AS BIGINT)
    FROM (SELECT DISTINCT bank_account_surrogate_key, account_number, bank_id FROM silver_accounts)
UNION ALL SELECT 'dim_banks', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT bank_id, bank_name FROM silver_accounts)
UNION ALL SELECT 'dim_entity', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT entity_id, entity_name FROM silver_accounts)
UNION ALL SELECT 'dim_patterns', CAST(count(*) AS BIGINT) FROM dim_patterns
UNION ALL SELECT 'dim_date_minutes', CAST(count(*) AS BIGINT) FROM dim_date_minutes
UNION ALL SELECT 'dim_date_days', CAST(count(*) AS BIGINT) FROM dim_date_days""", "= DATE '2022-09-02'")

RELOAD_LATE_DAYS_SQL = _equivalent("""
SELECT transaction_date, CAST(count(*) AS BIGINT) AS fact_rows FROM fact GROUP BY 1""",
    """IN (SELECT CAST(try_strptime("timestamp", '%Y/%m/%d %H:%M') AS DATE) FROM raw_transfers """
    "WHERE landed_at > TIMESTAMP '2022-09-25 00:00:00')")


def _upsert_sql() -> str:
    from ledgerflow.operators.clean import silver_transactions_sql
    day = "= DATE '2022-09-02'"
    cutoff = "TIMESTAMP '2022-09-03 00:00:00'"
    return ("WITH " + silver_transactions_sql(
                day, f"(SELECT * FROM raw_transfers WHERE landed_at <= {cutoff})", "target") + ","
            + silver_transactions_sql(
                day, f"(SELECT * FROM raw_transfers WHERE landed_at > {cutoff})", "batch")
            + "\nSELECT * FROM batch UNION ALL SELECT * FROM target "
              "WHERE transaction_sk NOT IN (SELECT transaction_sk FROM batch)")


UPSERT_BY_KEY_SQL = _upsert_sql()


def _whole_fact_sql(transfers: str, select: str = "SELECT * EXCLUDE (transaction_date) FROM fact") -> str:
    return star.layers_sql(select, transfers=transfers)


# The fact without the transfers that landed on one day.
WITHDRAW_DELIVERY_SQL = _whole_fact_sql("(SELECT * FROM raw_transfers WHERE CAST(landed_at AS DATE) <> DATE '2022-09-15')")

DAILY_LOADS_NEW_COLUMN_SQL = _whole_fact_sql("raw_transfers", """
, landed AS (
    SELECT md5(from_account || '-' || to_account || '-' || "timestamp") AS transaction_sk, max(landed_at) AS landed_at
    FROM raw_transfers WHERE from_account IS NOT NULL AND to_account IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1
)
SELECT fact.* EXCLUDE (transaction_date),
       CASE WHEN transaction_date >= DATE '2022-09-15' OR transaction_date = DATE '2022-09-02' THEN landed_at END AS landed_at
FROM fact JOIN landed USING (transaction_sk)""")
