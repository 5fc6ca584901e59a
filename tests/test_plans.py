"""Physical plans: daily reads prune to their date folder, deduplication keeps
one row per key before the shuffle, and no Python runs in the data path."""

import pytest

from ledgerflow import jobs
from ledgerflow.operators import clean, marts
from ledgerflow.plans import daily
from ledgerflow.plans.layers import Layers
from ledgerflow.plans.storage import Warehouse

from helpers import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas"]


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_read_prunes_to_its_day(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    daily.land_bronze(Layers.from_dir(spark, data_dir("odd")).raw, wh)
    silver = clean.silver_transactions(daily.read_bronze(wh), "2022-09-02", "2022-09-02")
    plan = silver._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(event_date" in scan and "2022-09-02" in scan


def test_dedup_limits_before_the_shuffle(spark):
    plan = executed(Layers.from_dir(spark, data_dir("odd")).silver_transactions("2022-09-02", "2022-09-02"))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["hourly_transaction_patterns", "account_activity_summary",
                                  "account_currency_summary", "bank_flow_matrix"])
def test_no_python_in_marts(spark, name):
    fact = Layers.from_dir(spark, data_dir("odd")).fact("2022-09-02", "2022-09-02")
    plan = executed(getattr(marts, name)(fact))
    assert not any(node in plan for node in PYTHON_NODES)
    # No mart uses the owners, so the account list is not read.
    assert "entity_id" not in plan


def test_no_python_in_other_plans(spark):
    layers = Layers.from_dir(spark, data_dir("odd"))
    for df in (layers.fact(), layers.parsed_attempts, marts.patterns_summary(layers.fact(), layers.dim_patterns),
               jobs.check_relationships(spark, data_dir("odd")), jobs.approx_daily_counterparties(spark, data_dir("odd"))):
        plan = executed(df)
        assert not any(node in plan for node in PYTHON_NODES)
