"""What a job needs to run over one input folder: the session, the inputs, a warehouse."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.operators.dedup import dedupe_lines
from tillroll.session import now_utc, run_timestamp, warehouse_root
from tillroll.sources.tables import Warehouse, read_input, read_raw_lines


@dataclass
class JobContext:
    spark: SparkSession
    source: str
    job: str = "adhoc"
    rules: Rules = DEFAULT_RULES
    run_ts: _dt.datetime = field(default_factory=now_utc)
    warehouse_folder: str | None = None

    @property
    def warehouse(self) -> Warehouse:
        """The job's own warehouse: tables one job replaces never back another job's result."""
        root = self.warehouse_folder or f"{warehouse_root(self.spark, self.source)}/{self.job}"
        return Warehouse(self.spark, root)

    @property
    def created_at(self) -> Column:
        return run_timestamp(self.run_ts)

    def raw(self) -> DataFrame:
        return read_raw_lines(self.spark, self.source)

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source, name)

    def main(self, where: Column | None = None) -> DataFrame:
        """Deduplicated lines computed from the raw input.

        ``where`` may only test what all lines of a duplicate group share (text by key,
        null-ness, the exact numbers and dates), as the line rules do; it is then applied
        before deduplication, which gives the same rows and shuffles fewer of them.
        """
        raw = self.raw()
        return dedupe_lines(raw if where is None else raw.where(where))
