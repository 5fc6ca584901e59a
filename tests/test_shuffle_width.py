"""Wide shuffles stay narrow: keys travel packed, and rows are neither multiplied nor dealt twice."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from ledgerflow.functions.keys import packed, unpacked
from ledgerflow.operators import graph, marts, quality, reports

MD5 = hashlib.md5(b"a").hexdigest()


def plan(df):
    return df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]


def transfers(spark, rows):
    """``rows`` of sender, receiver and minute."""
    at = dt.datetime(2022, 9, 1)
    return spark.createDataFrame(
        [(f"t{i}", at + dt.timedelta(minutes=m), a, b, 7, 8, 1.5, "Euro", 2.5, "Euro", "Wire", False, False, i == 0, -1) for i, (a, b, m) in enumerate(rows)],
        "transaction_sk string, transaction_timestamp timestamp_ntz, from_account_sk string, to_account_sk string, from_bank long, to_bank long, "
        "amount_received double, receiving_currency string, amount_paid double, payment_currency string, payment_format string, "
        "is_cross_currency boolean, is_cross_border boolean, is_laundering boolean, pattern_group_id long")


def test_packed_keys_come_back(spark):
    texts = [MD5, MD5.upper(), MD5 + "\n", MD5[:-1], "", "a", "sixteen letters!", "é", None]
    df = spark.createDataFrame([(t,) for t in texts], "key string").withColumn("bytes", packed(F.col("key")))
    got = df.select("key", F.length("bytes"), unpacked(F.col("bytes"))).collect()
    assert [r[2] for r in got] == texts
    assert [r[0] for r in got if r[1] == 16] == [MD5]


def test_stored_edges_are_not_shuffled_again(spark):
    edges = graph._dealt(spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string"), 8, "src")
    nodes = spark.createDataFrame([("a",)], "src string").repartition(8, "src")
    assert plan(edges.hint("merge").join(nodes, "src")).count("Exchange") == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_a_round_of_ranks_shuffles_only_ranks_and_their_sums(spark):
    ranks = graph._dealt(spark.createDataFrame([("a", 1, False, 0.5), ("b", None, True, 0.5)],
                                               "node string, src_parts int, dangling boolean, rank double"), 8, "node")
    links = graph._dealt(spark.createDataFrame([("a", 0, "b", 1.0)], "src string, part int, dst string, p double"), 8, "src", "part")
    with graph._fixed_plans(spark):
        for _ in range(2):
            after = graph._next_ranks(ranks.hint("merge"), links.hint("merge"), 8, 0.85, 0.1)
            assert plan(after).count("Exchange") == 2
            ranks = after.checkpoint()


def test_activity_does_not_multiply_transfers(spark):
    mart = marts.account_activity_summary(transfers(spark, [("a", "b", 0), ("a", "b", 1), ("a", None, 2), ("a", "a", 3)]))
    assert "Expand" not in plan(mart)
    got = {r["bank_account_sk"]: r for r in mart.collect()}
    a, b = got["a"], got["b"]
    assert (a["transactions_sent"], a["transactions_received"], a["unique_counterparties_sent_to"], a["unique_banks_sent_to"]) == (4, 1, 2, 1)
    assert (b["transactions_sent"], b["transactions_received"], b["laundering_txn_count"], b["distinct_payment_formats"]) == (0, 2, 1, 1)


def test_transfers_of_chosen_accounts_keep_their_keys(spark):
    key = hashlib.md5(b"x-7").hexdigest()
    chosen = spark.createDataFrame([("x", 7)], "account_number string, bank_id long")
    got = reports.transfers_of(transfers(spark, [(key, "b", 0), ("c", key, 1), ("b", "c", 2)]), chosen)
    assert sorted((r["from_account_sk"], r["to_account_sk"]) for r in got.collect()) == sorted([(key, "b"), ("c", key)])
    assert "unhex" in plan(got)


def test_keys_of_owners_are_looked_up_once_per_account(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 1), (None, 1)], "account string, bank int")
    owners = spark.createDataFrame([("a", "Ann"), ("b", "Bob"), ("c", None)], "account string, owner string")
    links = [("account", owners.select("account").where("account <> 'c'")), ("bank", spark.range(1, 2)),
             ("owner", spark.createDataFrame([("Bob",)], "owner string"))]
    got = quality.orphan_keys(child, links, {"owner": ("account", owners)})
    assert sorted(map(tuple, got.collect())) == [("account", "c", 1), ("bank", "2", 1), ("owner", "Ann", 2)]
    assert sorted(map(tuple, quality.orphan_keys(child.join(owners, "account", "left"), links).collect())) == sorted(map(tuple, got.collect()))
