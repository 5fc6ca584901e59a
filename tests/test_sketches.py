"""Approximate aggregates within their stated error against exact answers."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow import jobs

from helpers import data_dir


def test_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    got = {r["currency"]: r for r in jobs.approx_amount_quantiles(spark, source).collect()}
    fact = jobs.full_fact(spark, source).filter(
        F.col("payment_currency").isNotNull() & F.col("amount_paid").isNotNull())
    values = defaultdict(list)
    for c, v in fact.select("payment_currency", "amount_paid").collect():
        values[c].append(v)
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[c][col]
            at_most = bisect.bisect_right(vs, v)
            below = bisect.bisect_left(vs, v)
            assert v in vs
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_counterparty_estimates(spark):
    source = data_dir("sf0.01")
    est = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_daily_counterparties(spark, source).collect()}
    fact = jobs.full_fact(spark, source).withColumn("d", F.to_date("transaction_timestamp"))
    exact = defaultdict(lambda: [0, set()])
    for a, b, d in fact.select("from_account_sk", "to_account_sk", "d").collect():
        for me, other in [(a, b), (b, a)]:
            if me is None:
                continue
            exact[(me, d)][0] += 1
            if other is not None:
                exact[(me, d)][1].add(other)
    assert set(est) == set(exact)
    bad = 0
    for k, (rows, parties) in exact.items():
        assert est[k][0] == rows
        d = len(parties)
        if abs(est[k][1] - d) > max(1, 0.05 * d):
            bad += 1
    assert bad <= 0.01 * len(exact)
