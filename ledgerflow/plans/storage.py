"""Stored tables: where they live and how they are replaced or upserted.

Tables are Parquet folders under one warehouse root.  Dated tables (silver
transfers, the fact and three marts) are partitioned by ``transaction_date``;
every incremental key determines its date, so an upsert only reads and
rewrites the partitions of the dates in the batch.

An upsert first writes the batch to a staging folder under the warehouse, by date
(cutting its lineage, so validation, the date list and the merge read stored
rows).  Dates that the table lacks are moved from there as they are; otherwise only
the touched date partitions are rewritten, with dynamic partition overwrite.  With dynamic overwrite, tasks write into Spark's own staging area
and the touched partitions are swapped in at job commit, after every task has
finished reading the old rows, so a lost executor re-runs its tasks without
leaving partial files.  Allow one writer per table at a time.

Whole tables, and dates whose files are merged, are replaced by a swap.  The new version is
written beside the stored one, where Spark clears what an older swap left.  Moving it to
``_next`` is a single rename, and from then on it counts: a reader that finds it there after
a stop puts it in its place first.  So at any moment the table is complete, in the old
version or in the new one.  The replaced version stays beside the table until the next swap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.keys import packed, unpacked
from ledgerflow.session import child_names, move_dir, path_exists, remove_own_dir

DATE_COLUMN = "transaction_date"
# Size of the files that merging aims at.
FILE_BYTES = 128 * 1024 * 1024


class RejectedBatch(ValueError):
    """A batch with NULL or repeated keys; nothing was written."""


def overwriting(df: DataFrame, partitions: str) -> DataFrameWriter:
    """A writer that replaces all partitions (``static``) or those that ``df`` holds (``dynamic``).
    Keys are hex digits, which zstd stores in about half their length and Spark's default does not."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", partitions).option("compression", "zstd")


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """``df`` with the rows of each value of ``by`` together, in tasks of about equal size.
    Keys travel packed, as they are most of a transfer's bytes."""
    keys = [f.name for f in df.schema.fields if f.name.endswith("_sk") and f.dataType == T.StringType()]
    narrow = df.withColumns({k: packed(F.col(k)) for k in keys}) if keys else df
    narrow = narrow.hint("rebalance", *by)
    return narrow.withColumns({k: unpacked(F.col(k)) for k in keys}) if keys else narrow


class Warehouse:
    """Paths of the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        self._finish_swaps(table)
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        self._finish_swaps(table)
        return self.spark.read.parquet(self.path(table))

    def staging_path(self, table: str) -> str:
        return f"{self.root}/_staging/{table}-{uuid.uuid4().hex[:12]}"

    # ----------------------------------------------------------- writes ---

    def _beside(self, place: str, table: str, date_folder: str = "") -> str:
        """A folder for a version of the table, or of one of its dates, outside the table."""
        return f"{self.root}/{place}/{table}" + (f".dates/{date_folder}" if date_folder else "")

    def _swap_in(self, table: str, date_folder: str = "") -> None:
        """Make the version under ``_previous`` the stored one."""
        move_dir(self.spark, self._beside("_previous", table, date_folder), self._beside("_next", table, date_folder))
        self._finish_swap(table, date_folder)

    def _finish_swap(self, table: str, date_folder: str = "") -> None:
        stored = f"{self.path(table)}/{date_folder}".rstrip("/")
        if path_exists(self.spark, stored):
            move_dir(self.spark, stored, self._beside("_previous", table, date_folder))
        move_dir(self.spark, self._beside("_next", table, date_folder), stored)

    def _finish_swaps(self, table: str) -> None:
        """Finish what a stopped run had committed but not yet put in its place."""
        if path_exists(self.spark, self._beside("_next", table)):
            self._finish_swap(table)
        for date_folder in child_names(self.spark, f"{self.root}/_next/{table}.dates"):
            self._finish_swap(table, date_folder)

    def replace(self, table: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Full refresh: replace the whole table, then return it read back."""
        self._finish_swaps(table)
        return self._replace(table, dealt(df, partition_by) if partition_by else df, partition_by)

    def _replace(self, table: str, df: DataFrame, partition_by: str | None) -> DataFrame:
        writer = overwriting(df, "static")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self._beside("_previous", table))
        self._swap_in(table)
        return self.read(table)

    def files_by_date(self, table: str) -> DataFrame:
        """``transaction_date, rows, files, bytes`` of the files that hold rows, from their footers."""
        files = self.read(table).groupBy(DATE_COLUMN, F.col("_metadata.file_path").alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
        return files.groupBy(DATE_COLUMN).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                              F.sum("bytes").alias("bytes"))

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Merge the small files of a dated table, a date at a time, without changing its rows.

        Afterwards a date has at most one file per started ``file_bytes`` of its old ones.
        Dates that have no more are not touched, so running it again changes no file.
        Returns ``transaction_date, rows, files_before, files_after``.
        """
        before = {r[DATE_COLUMN]: r for r in self.files_by_date(table).collect()}
        wanted = {day: -(-r["bytes"] // file_bytes) for day, r in before.items()}
        crowded = [(day, n) for day, n in wanted.items() if before[day]["files"] > n]
        if crowded:
            self._merge_files(table, crowded)
            merged = self.spark.read.parquet(self._beside("_previous", table) + ".dates")
            rows = {r[0]: r[1] for r in merged.groupBy(DATE_COLUMN).count().collect()}
            for day, _ in crowded:
                if rows.get(day) != before[day]["rows"]:
                    raise RuntimeError(f"{table} {day}: {rows.get(day)} rows after merging, {before[day]['rows']} before")
            for day, _ in crowded:
                self._swap_in(table, f"{DATE_COLUMN}={day}")
        earlier = self.spark.createDataFrame([(day, r["files"]) for day, r in before.items()], f"{DATE_COLUMN} date, files_before long")
        return self.files_by_date(table).join(earlier, DATE_COLUMN).select(
            DATE_COLUMN, "rows", "files_before", F.col("files").alias("files_after"))

    def _merge_files(self, table: str, crowded: list[tuple]) -> None:
        """Write the crowded dates anew, each to its number of files, beside the table."""
        stored = self.read(table)
        # One row per date.
        parts = F.broadcast(self.spark.createDataFrame(crowded, "day date, parts long"))
        dealt = (stored.join(parts, stored[DATE_COLUMN] == parts["day"])
                 .withColumn("part", F.pmod(F.xxhash64(*stored.columns), F.col("parts")))
                 .repartition(sum(n for _, n in crowded), DATE_COLUMN, "part").select(*stored.columns))
        (overwriting(dealt, "static").option("maxRecordsPerFile", 0)
         .partitionBy(DATE_COLUMN).parquet(self._beside("_previous", table) + ".dates"))

    def stored_dates(self, table: str, dates: list) -> list:
        """The given dates that already have a partition folder in the table."""
        return [d for d in dates
                if path_exists(self.spark, f"{self.path(table)}/{DATE_COLUMN}={d}")]

    def read_dates(self, table: str, dates: list) -> DataFrame:
        """Rows of the given dates (partition pruning on the date folders)."""
        return self.read(table).filter(F.col(DATE_COLUMN).isin(dates))

    def _overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Dynamic overwrite of the dates ``df`` holds.  The rebalance hint
        sizes output files per date (splitting a heavy day, merging light
        ones) instead of writing one file per task and date."""
        (overwriting(dealt(df, DATE_COLUMN), "dynamic")
         .partitionBy(DATE_COLUMN).parquet(self.path(table)))

    def replace_dates(self, table: str, df: DataFrame) -> None:
        """Replace whole date partitions with ``df``'s rows (dates ``df`` holds);
        other dates are untouched.  For batches that hold every row of their
        dates."""
        self._overwrite_partitions(table, df)

    def stage_dates(self, table: str, df: DataFrame) -> DataFrame:
        """Write new versions of whole dates beside the table, for :meth:`swap_in_dates`; returns them read back."""
        self._finish_swaps(table)
        place = self._beside("_previous", table) + ".dates"
        (overwriting(dealt(df, DATE_COLUMN), "static")
         .partitionBy(DATE_COLUMN).parquet(place))
        return self.spark.read.schema(df.schema).parquet(place)

    def swap_in_dates(self, table: str, dates: list) -> None:
        """Put the staged versions of ``dates`` in their place.  A date without staged rows has none any more."""
        for folder in (f"{DATE_COLUMN}={day}" for day in dates):
            if path_exists(self.spark, self._beside("_previous", table, folder)):
                self._swap_in(table, folder)
            elif path_exists(self.spark, f"{self.path(table)}/{folder}"):
                move_dir(self.spark, f"{self.path(table)}/{folder}", self._beside("_previous", table, folder))

    def _staged(self, table: str, df: DataFrame) -> tuple[str, DataFrame]:
        stage = self.staging_path(table)
        overwriting(dealt(df, DATE_COLUMN), "static").partitionBy(DATE_COLUMN).parquet(stage)
        return stage, self.spark.read.schema(df.schema).parquet(stage)

    def upsert(self, table: str, batch: DataFrame, keys: list[str],
               nulls_are_values: bool = False) -> list:
        """Keyed upsert of a dated batch: matched keys take the batch's row,
        new keys are inserted, keys the batch lacks are kept.

        The batch must carry ``transaction_date``.  A batch with a repeated
        key, or a NULL key part unless ``nulls_are_values`` (mart keys, where
        NULL is a group of its own), is rejected before anything is written.
        Returns the dates written.
        """
        stage, staged = self._staged(f"{table}-batch", batch)
        try:
            dates = validated_dates(staged, keys, allow_nulls=nulls_are_values)
            if not dates:
                return []
            folders = child_names(self.spark, stage)
            if not any(path_exists(self.spark, f"{self.path(table)}/{folder}") for folder in folders):
                # First load of these dates: nothing to merge with.
                for folder in folders:
                    move_dir(self.spark, f"{stage}/{folder}", f"{self.path(table)}/{folder}")
                return dates
            stored = self.stored_dates(table, dates)
            old = self.read_dates(table, stored).select(*staged.columns)
            self._overwrite_partitions(table, without_keys(old, staged, keys).unionByName(staged))
            return dates
        finally:
            remove_own_dir(self.spark, stage)

    def upsert_following_schema(self, table: str, batch: DataFrame, keys: list[str]) -> list:
        """Upsert where the table takes the batch's schema.

        When the columns or types differ, stored history is rewritten once:
        new columns are NULL there, removed columns are dropped, and types
        follow the batch.  Otherwise this is :meth:`upsert`.

        The new version takes the table's place only when it is complete, so a failed
        write leaves the table as it was.
        """
        if not self.exists(table):
            return self.upsert(table, batch, keys)
        stored = self.read(table)
        same = {f.name: f.dataType for f in stored.schema.fields} == \
               {f.name: f.dataType for f in batch.schema.fields}
        if same:
            return self.upsert(table, batch, keys)
        stage, staged = self._staged(f"{table}-batch", batch)
        try:
            dates = validated_dates(staged, keys)
            aligned = stored.select(*[
                (F.col(f.name).cast(f.dataType) if f.name in stored.columns
                 else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in staged.schema.fields])
            # Only dates of the batch are merged and dealt anew; the others are written as they are read.
            touched = F.coalesce(F.col(DATE_COLUMN).isin(dates), F.lit(False))
            merged = staged
            if self.stored_dates(table, dates):
                merged = dealt(without_keys(aligned.where(touched), staged, keys).unionByName(staged), DATE_COLUMN)
            self._replace(table, merged.unionByName(aligned.where(~touched)), DATE_COLUMN)
            return dates
        finally:
            remove_own_dir(self.spark, stage)


def without_keys(old: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` whose key is not in ``batch`` (NULL-safe key match)."""
    b = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = old[k].eqNullSafe(b[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return old.join(b, cond, "left_anti")


def validated_dates(batch: DataFrame, keys: list[str], allow_nulls: bool = False) -> list:
    """The batch's dates, after rejecting a repeated key or a NULL key part
    (unless allowed).  One aggregate per key, then one small global
    aggregate: a single job whose result is a few numbers and the distinct
    dates."""
    any_null = F.lit(False)
    if not allow_nulls:
        for k in keys:
            any_null = any_null | F.col(k).isNull()
    per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       F.min(DATE_COLUMN).alias("_d"),
                                       F.max(any_null.cast("int")).alias("_null"))
    summary = per_key.agg(F.max("_n").alias("repeats"), F.max("_null").alias("nulls"),
                          F.collect_set("_d").alias("dates")).first()
    if (summary["repeats"] or 0) > 1 or (summary["nulls"] or 0) > 0:
        raise RejectedBatch(f"batch has NULL or repeated keys on {keys}")
    return sorted(summary["dates"] or [])


def validate_keys(batch: DataFrame, keys: list[str], allow_nulls: bool = False) -> None:
    """Reject a batch with a repeated key, or a NULL key part unless allowed."""
    validated_dates(batch, keys, allow_nulls)
