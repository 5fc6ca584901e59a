"""Bronze: the raw files landed unchanged as all-text tables.

Transfers gain one storage column, ``event_date``, parsed once from the time
text at landing.  Bronze transfers are stored partitioned by it, so a daily load
reads only its day's folder instead of parsing every row's time text again.  Columns that
the declared schema lacks are landed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.parsing import event_date

BRONZE_TRANSFER_COLUMNS = schemas.TRANSFER_FIELDS + ["landed_at", "event_date"]


def with_event_date(raw_transfers: DataFrame) -> DataFrame:
    """Raw transfers plus ``event_date``: the date of the time text (NULL if
    it is NULL or not a ``y/M/d H:m`` time)."""
    return raw_transfers.select(
        *schemas.TRANSFER_FIELDS, "landed_at",
        event_date(F.col("timestamp")).alias("event_date"),
        *new_columns(raw_transfers),
    )


def new_columns(transfers: DataFrame) -> list[str]:
    """Columns of raw or bronze transfers that the declared schema lacks."""
    known = {c.lower() for c in BRONZE_TRANSFER_COLUMNS}
    return [c for c in transfers.columns if c.lower() not in known]


def write_bronze_transfers(bronze: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store bronze transfers partitioned by ``event_date``.

    ``overwrite`` replaces the table (a rerun gives the same table); ``append``
    adds newly landed rows.  The rebalance hint clusters rows by day and lets
    adaptive execution size the output: a day holding a large share of all
    rows is split over several tasks and small days are merged, so each day
    gets a few files of the advisory size instead of one file per task.
    """
    (bronze.hint("rebalance", "event_date")
     .write.mode(mode).partitionBy("event_date").parquet(path))


BRONZE_TRANSFERS = T.StructType(
    list(schemas.RAW_TRANSFERS.fields) + [T.StructField("event_date", T.DateType())]
)


def read_bronze_transfers(spark, path: str, added: list[T.StructField] = ()) -> DataFrame:
    """Read bronze transfers; ``event_date`` is the partition column, so a
    filter on it prunes folders.  ``added`` are columns that some files have."""
    schema = T.StructType([*BRONZE_TRANSFERS.fields, *added])
    return spark.read.schema(schema).parquet(path).select(*BRONZE_TRANSFER_COLUMNS, *[f.name for f in added])


def write_bronze_table(df: DataFrame, path: str) -> None:
    """Land accounts or attempt lines row for row, replacing earlier copies."""
    df.write.mode("overwrite").parquet(path)


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests:
# bronze transfers are the raw rows plus the event date of their time text.
LAND_BRONZE_SQL = """
SELECT "timestamp", from_bank, from_account, to_bank, to_account, amount_received,
       receiving_currency, amount_paid, payment_currency, payment_format, is_laundering,
       landed_at, CAST(try_strptime("timestamp", '%Y/%m/%d %H:%M') AS DATE) AS event_date
FROM raw_transfers"""
