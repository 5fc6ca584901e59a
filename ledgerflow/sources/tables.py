"""Readers for the raw inputs stored as Parquet tables in one folder.

Each reader applies the declared schema, so a file with reordered columns still
yields the columns the jobs expect, and the scan reads only the columns a later
projection uses.  Transfers also keep columns that the declared schema lacks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow import schemas


def read_raw_transfers(spark: SparkSession, *paths: str) -> DataFrame:
    known = {f.name.lower() for f in schemas.RAW_TRANSFERS.fields}
    new = [f for f in spark.read.parquet(*paths).schema.fields if f.name.lower() not in known]
    return spark.read.schema(StructType([*schemas.RAW_TRANSFERS.fields, *new])).parquet(*paths)


def read_raw_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_ACCOUNTS).parquet(path)


def read_raw_attempt_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_ATTEMPT_LINES).parquet(path)


def read_currency_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CURRENCY_LIST).parquet(path)


def read_payment_format_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PAYMENT_FORMAT_LIST).parquet(path)


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one load.

    ``read_transfers`` reads transfers from given files only, in the format of
    ``transfers``.  Loads need it to land new files without reading old ones.  Without the
    two lookup lists, their dimensions are not loaded.
    """

    transfers: DataFrame
    accounts: DataFrame
    attempt_lines: DataFrame
    currencies: DataFrame | None = None
    formats: DataFrame | None = None
    read_transfers: Callable[[list[str]], DataFrame] | None = None


def read_source_dir(spark: SparkSession, source_dir: str) -> RawInputs:
    """Read ``raw_transfers``, ``raw_accounts``, ``raw_attempt_lines``,
    ``currency_list`` and ``payment_format_list`` Parquet tables from a folder."""
    base = source_dir.rstrip("/")
    return RawInputs(
        transfers=read_raw_transfers(spark, f"{base}/raw_transfers.parquet"),
        accounts=read_raw_accounts(spark, f"{base}/raw_accounts.parquet"),
        attempt_lines=read_raw_attempt_lines(spark, f"{base}/raw_attempt_lines.parquet"),
        currencies=read_currency_list(spark, f"{base}/currency_list.parquet"),
        formats=read_payment_format_list(spark, f"{base}/payment_format_list.parquet"),
        read_transfers=lambda files: read_raw_transfers(spark, *files),
    )
