"""The two seeded lookup dimensions: currencies and payment formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas


def seed_currencies(currency_list: DataFrame) -> DataFrame:
    """``dim_currency``: the currency list unchanged."""
    return currency_list.select("currency")


def seed_payment_formats(format_list: DataFrame) -> DataFrame:
    """``dim_payment_formats``: formats with their descriptions, unchanged."""
    return format_list.select("payment_format", "description")


def read_seed_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a seed CSV (``kind`` is ``currency`` or ``payment_format``).

    Spark's CSV reader drops a UTF-8 byte-order mark at the start of a file,
    as such seed files often carry one.
    """
    schema = schemas.CURRENCY_LIST if kind == "currency" else schemas.PAYMENT_FORMAT_LIST
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def seed_rows(currencies: DataFrame, formats: DataFrame) -> DataFrame:
    """Both seeds as one long table: list_name, value, description."""
    cur = currencies.select(F.lit("currency").alias("list_name"),
                            F.col("currency").alias("value"),
                            F.lit(None).cast("string").alias("description"))
    fmt = formats.select(F.lit("payment_format").alias("list_name"),
                         F.col("payment_format").alias("value"),
                         F.col("description"))
    return cur.unionByName(fmt)


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
LOAD_SEED_DIMENSIONS_SQL = """
SELECT 'currency' AS list_name, currency AS value, CAST(NULL AS VARCHAR) AS description
FROM currency_list
UNION ALL
SELECT 'payment_format', payment_format, description FROM payment_format_list"""
