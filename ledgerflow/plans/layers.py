"""Lazily built layers over one set of raw inputs.

``Layers`` wires the operators together: bronze, silver, dimensions and the
fact for a day, a range or all days.  Every attribute is a lazy DataFrame;
nothing runs until a job writes or collects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import clean, star
from ledgerflow.session import stored_once
from ledgerflow.sources import attempts, bronze, seeds
from ledgerflow.sources.tables import RawInputs, read_source_dir


class Layers:
    """All derived tables of one load, as lazy DataFrames."""

    def __init__(self, raw: RawInputs, transfers: DataFrame | None = None,
                 lines_per_chunk: int = attempts.LINES_PER_CHUNK, materialize: bool = False):
        self.raw = raw
        self._transfers = transfers
        self.lines_per_chunk = lines_per_chunk
        self.materialize = materialize
        self._fact_all: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, materialize: bool = False) -> Layers:
        """Layers over the raw tables of a folder.  With ``materialize`` the
        silver tables and the full fact are stored under the shared
        folder on first use, for jobs that read them many times."""
        return cls(read_source_dir(spark, source_dir), materialize=materialize)

    def kept(self, df: DataFrame) -> DataFrame:
        """``df``, stored once when these layers are materialized."""
        return stored_once(df) if self.materialize else df

    @property
    def spark(self) -> SparkSession:
        return self.raw.transfers.sparkSession

    @cached_property
    def bronze_transfers(self) -> DataFrame:
        """Raw transfers with ``event_date`` (or stored bronze when given)."""
        if self._transfers is not None:
            return self._transfers
        return bronze.with_event_date(self.raw.transfers)

    @cached_property
    def parsed_attempts(self) -> DataFrame:
        return attempts.parse_attempt_table(self.raw.attempt_lines, self.lines_per_chunk)

    @cached_property
    def silver_accounts(self) -> DataFrame:
        return self.kept(clean.silver_accounts(self.raw.accounts))

    @cached_property
    def silver_patterns(self) -> DataFrame:
        return self.kept(clean.silver_patterns(self.parsed_attempts))

    @cached_property
    def _silver_all(self) -> DataFrame:
        return self.kept(clean.silver_transactions(self.bronze_transfers))

    def silver_transactions(self, start=None, end=None) -> DataFrame:
        if start is None and end is None:
            return self._silver_all
        return clean.silver_transactions(self.bronze_transfers, start, end)

    def fact(self, start=None, end=None) -> DataFrame:
        """The fact for event dates in ``[start, end]``; all days when both are None."""
        if start is None and end is None:
            if self._fact_all is None:
                self._fact_all = self.kept(star.fact_transactions(
                    self._silver_all, self.silver_patterns, self.silver_accounts))
            return self._fact_all
        return star.fact_transactions(self.silver_transactions(start, end),
                                      self.silver_patterns, self.silver_accounts)

    @cached_property
    def dim_bank_accounts(self) -> DataFrame:
        return star.dim_bank_accounts(self.silver_accounts)

    @cached_property
    def dim_banks(self) -> DataFrame:
        return star.dim_banks(self.silver_accounts)

    @cached_property
    def dim_entity(self) -> DataFrame:
        return star.dim_entity(self.silver_accounts)

    @cached_property
    def dim_patterns(self) -> DataFrame:
        return star.dim_patterns(self.silver_patterns)

    @cached_property
    def dim_date_minutes(self) -> DataFrame:
        return star.dim_date_minutes(self.spark)

    @cached_property
    def dim_date_days(self) -> DataFrame:
        return star.dim_date_days(self.spark)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return seeds.seed_currencies(self.raw.currencies)

    @cached_property
    def dim_payment_formats(self) -> DataFrame:
        return seeds.seed_payment_formats(self.raw.formats)
