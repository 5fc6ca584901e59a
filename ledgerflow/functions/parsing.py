"""Typing raw text.

The strict forms fail the job on a non-NULL value that does not parse, in ANSI
mode or not: a malformed file must stop a load rather than silently lose rows.
The lenient ``event_date`` is for routing rows to a day, where NULL means the
row has no usable time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.values import EVENT_TIME_FORMAT


def _guard(raw: Column, typed: Column, what: str) -> Column:
    return F.when(raw.isNotNull() & typed.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw))).otherwise(typed)


def strict_event_time(raw: Column) -> Column:
    """Parse ``yyyy/MM/dd HH:mm`` text (fields padded or not) to timestamp_ntz."""
    parsed = F.to_timestamp_ntz(raw, F.lit(EVENT_TIME_FORMAT))
    return _guard(raw, parsed, "event time")


def event_date(raw: Column) -> Column:
    """Calendar date of the event time text; NULL when NULL or not such a time."""
    return F.try_to_date(raw, EVENT_TIME_FORMAT)


def strict_bank_id(raw: Column) -> Column:
    return _guard(raw, raw.try_cast("bigint"), "bank id")


def strict_amount(raw: Column) -> Column:
    return _guard(raw, raw.try_cast("double"), "amount")


def strict_label(raw: Column) -> Column:
    """Raw label '1'/'0' to boolean; anything else fails."""
    return (F.when(raw == "1", F.lit(True))
            .when(raw == "0", F.lit(False))
            .when(raw.isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.raise_error(F.concat(F.lit("cannot parse label: "), raw))))
