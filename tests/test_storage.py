"""Stored tables survive failed and stopped writes, and merging files keeps every row."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import daily, storage
from ledgerflow.plans.storage import Warehouse
from ledgerflow.session import BRIEF_SHUFFLES
from ledgerflow.sources.tables import RawInputs

DAYS = [dt.date(2022, 9, d) for d in (1, 2, 3)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def dated_rows(spark, count=90):
    day = F.element_at(F.array(*map(F.lit, DAYS)), (F.col("id") % 3 + 1).cast("int"))
    return spark.range(count).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("v"), day.alias("transaction_date"))


def ids(df):
    return sorted(r.id for r in df.collect())


def test_failed_refresh_keeps_the_table(spark, warehouse):
    warehouse.replace("t", spark.range(5))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace("t", spark.range(3).select(F.when(F.col("id") == 2, F.raise_error("made to fail")).otherwise(F.col("id")).alias("id")))
    assert ids(warehouse.read("t")) == [0, 1, 2, 3, 4]
    assert ids(warehouse.replace("t", warehouse.read("t").where("id > 2"))) == [3, 4]


@pytest.mark.parametrize("moves", [1, 2])
def test_stopped_refresh_is_finished_by_the_next_reader(spark, warehouse, monkeypatch, moves):
    """The run stops after the given number of renames; the new version counts from the first on."""
    warehouse.replace("t", spark.range(5))
    warehouse.replace("t", spark.range(6))
    move, done = storage.move_dir, []

    def stopping(*args):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(move(*args))

    monkeypatch.setattr(storage, "move_dir", stopping)
    with pytest.raises(KeyboardInterrupt):
        warehouse.replace("t", spark.range(7))
    monkeypatch.setattr(storage, "move_dir", move)
    assert warehouse.exists("t") and ids(warehouse.read("t")) == list(range(7))


def stored_files(tmp_path):
    return {p: p.stat().st_mtime_ns for p in tmp_path.glob("t/*/*.parquet")}


def test_merging_files_keeps_rows_and_happens_once(spark, warehouse, tmp_path):
    rows = dated_rows(spark)
    warehouse.replace_dates("t", rows.where("transaction_date = '2022-09-01'"))
    for part in range(4):
        (rows.where("transaction_date > '2022-09-01'").where(F.col("id") % 4 == part).coalesce(1)
         .write.mode("append").partitionBy("transaction_date").parquet(warehouse.path("t")))
    schema = warehouse.read("t").schema
    kept = next(iter(tmp_path.glob("t/transaction_date=2022-09-01/*.parquet")))
    got = {r.transaction_date: (r.rows, r.files_before, r.files_after) for r in warehouse.compact("t").collect()}
    assert got == {DAYS[0]: (30, 1, 1), DAYS[1]: (30, 4, 1), DAYS[2]: (30, 4, 1)}
    assert kept.exists()
    assert sorted(map(str, warehouse.read("t").collect())) == sorted(map(str, rows.collect()))
    assert warehouse.read("t").schema == schema
    files = stored_files(tmp_path)
    warehouse.compact("t")
    assert stored_files(tmp_path) == files
    sizes = warehouse.files_by_date("t").collect()
    assert all(r.files == 1 for r in sizes)
    warehouse.compact("t", file_bytes=max(r.bytes for r in sizes))
    assert stored_files(tmp_path) == files


def test_stopped_merge_leaves_the_table_complete(spark, warehouse, monkeypatch):
    rows = dated_rows(spark)
    for part in range(3):
        rows.where(F.col("id") % 4 % 3 == part).write.mode("append").partitionBy("transaction_date").parquet(warehouse.path("t"))
    move, done = storage.move_dir, []
    for moves in range(9):
        def stopping(*args, allowed=moves):
            if len(done) == allowed:
                raise KeyboardInterrupt
            done.append(move(*args))
        done.clear()
        monkeypatch.setattr(storage, "move_dir", stopping)
        try:
            warehouse.compact("t")
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(storage, "move_dir", move)
        assert ids(warehouse.read("t")) == list(range(90))
    assert all(r.files == 1 for r in warehouse.files_by_date("t").collect())


def test_stored_keys_take_about_half_their_length(spark, warehouse, tmp_path):
    """However rows get into a table, 32 hex digits of key and a day take fewer than 24 bytes."""
    rows = spark.range(30000).select(F.md5(F.col("id").cast("string")).alias("id"), F.lit(DAYS[0]).alias("transaction_date"))
    warehouse.replace("whole", rows)
    warehouse.replace_dates("dated", rows)
    warehouse.upsert("keyed", rows, ["id"])
    for table in ("whole", "dated", "keyed"):
        assert sum(f.stat().st_size for f in (tmp_path / table).rglob("*.parquet")) < 24 * 30000
        assert warehouse.read(table).count() == 30000


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_loads_leave_no_shuffle_files(spark, warehouse):
    setting, before = next(iter(BRIEF_SHUFFLES)), shuffle_files(spark)
    own = spark.conf.get(setting, None)
    accounts = spark.createDataFrame([("Bank", "10", "A", "E1", "Ann"), ("Bank", "10", "B", "E2", "Bob")], schemas.RAW_ACCOUNTS)
    daily.load_static(warehouse, raw=RawInputs(None, accounts, spark.createDataFrame([("f", 1, "")], schemas.RAW_ATTEMPT_LINES)))
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not shuffle_files(spark) - before and spark.conf.get(setting, None) == own


def test_first_load_of_a_date_writes_its_rows_once(spark, warehouse, monkeypatch):
    rows = dated_rows(spark)
    warehouse.upsert("t", rows.where("transaction_date = '2022-09-01'"), ["id"])
    monkeypatch.setattr(warehouse, "_overwrite_partitions", None)
    assert warehouse.upsert("t", rows.where("transaction_date > '2022-09-01'"), ["id"]) == DAYS[1:]
    monkeypatch.undo()
    warehouse.upsert("t", rows.where("id < 6").withColumn("v", F.lit(9)), ["id"])
    assert sorted((r.id, r.v) for r in warehouse.read("t").collect() if r.id < 7) == [(i, 9) for i in range(6)] + [(6, 1)]
    assert ids(warehouse.read("t")) == list(range(90))
