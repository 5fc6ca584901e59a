"""Approximate aggregates backed by mergeable sketches.

Both run as ordinary aggregations: each task builds a sketch per group
(a quantile summary or a HyperLogLog sketch) and only the sketches
are shuffled and merged, so a group holding a third of all rows still costs
one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Log2 of a full sketch's registers: a relative error of about 1.6 %.  Groups of a few
# counterparties take a few bytes and are exact.
SKETCH_LOG_REGISTERS = 12


def approx_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Per payment currency: row count and approximate 50th, 90th and 99th
    percentiles of the amount paid (each an input value)."""
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (fact.filter(F.col("payment_currency").isNotNull() & F.col("amount_paid").isNotNull())
            .groupBy(F.col("payment_currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_daily_counterparties(fact: DataFrame) -> DataFrame:
    """Per account and day: exact number of transfer sides it appears on, and
    an estimate of the distinct accounts it traded with in either direction."""
    dated = fact.withColumn("transaction_date", F.to_date("transaction_timestamp"))
    sides = F.array(
        F.struct(F.col("from_account_sk").alias("bank_account_sk"),
                 F.col("to_account_sk").alias("counterparty")),
        F.struct(F.col("to_account_sk").alias("bank_account_sk"),
                 F.col("from_account_sk").alias("counterparty")),
    )
    legs = dated.select("transaction_date", F.inline(sides)).filter(
        F.col("bank_account_sk").isNotNull())
    return legs.groupBy("bank_account_sk", "transaction_date").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("counterparty", SKETCH_LOG_REGISTERS)), F.lit(0))
        .alias("est_counterparties"))
