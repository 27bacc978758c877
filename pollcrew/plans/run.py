"""Context for a job run: input tables, output location and the timestamp that versions its outputs."""

import logging
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.relational.tally import RowCounter
from pollcrew.session import run_concurrently, new_scratch_path
from pollcrew.sources.documents import WRITERS, read_document
from pollcrew.sources.layouts import Layout, read_table
from pollcrew.sources.snapshots import Snapshots
from pollcrew.sources.storage import child_names
from pollcrew.sources.tables import Tables, read_json_aliases

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Run:
    """A job run that writes outputs to `<output_folder>/<name>/<stamp>` and treats inputs as read-only.

    Rerunning with the same `started_at` resumes an interrupted run: completed outputs are kept and
    the rest are written. If a completed output differs from what the rerun would write, the rerun
    fails so that new results are never silently discarded.
    """

    tables: Tables
    output_folder: str
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @classmethod
    def one_off(cls, spark: SparkSession, input_folder: str) -> "Run":
        """Create a run with no history that writes to a new scratch path in the cluster's shared folder."""
        return cls(Tables(spark, input_folder), new_scratch_path(spark, "run"))

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def stamp(self) -> str:
        return self.started_at.astimezone(timezone.utc).strftime(TIMESTAMP_FORMAT)

    @property
    def before(self) -> "Run":
        """A copy of this run dated one second earlier, so its reads exclude this run's outputs."""
        return replace(self, started_at=self.started_at - timedelta(seconds=1))

    def folder(self, name: str) -> str:
        """Return the named output's base path, which is shared by all runs."""
        return posixpath.join(self.output_folder, name)

    def snapshots(self, name: str) -> Snapshots:
        """Return the snapshot store for the named output."""
        return Snapshots(self.spark, self.folder(name))

    def publish(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = Layout(),
        row_counter: RowCounter | None = None,
    ) -> DataFrame:
        """Publish a table snapshot for downstream jobs and return the stored table."""
        table = self.snapshots(name).publish_table(self.stamp, df, layout, row_counter)
        log.info("stored %s under stamp %s", name, self.stamp)
        return table

    def figures(self, counts: Mapping[str, int]) -> DataFrame:
        """Convert named counts to a single-row DataFrame."""
        columns = (
            F.lit(count).cast("long").alias(name) for name, count in counts.items()
        )
        return self.spark.range(1, numPartitions=1).select(*columns)

    def record(self, name: str, counts: Mapping[str, int]) -> None:
        """Persist run metrics. A rerun does less work, so the counts written first are kept."""
        log.info("%s: %s", name, dict(counts))
        self.snapshots(name).publish(self.stamp, self.figures(counts).write.parquet)

    def export(self, name: str, df: DataFrame, document_format: str = "csv") -> str:
        """Export a table in a human-readable format and return its folder."""
        write = partial(WRITERS[document_format], df)
        read = partial(read_document, self.spark, document_format)
        path = self.snapshots(name).publish(self.stamp, write, read)
        log.info("wrote %s", path)
        return path

    def export_all(
        self, outputs: Mapping[str, DataFrame], document_format: str = "csv"
    ) -> None:
        """Export several named tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.export, name, outputs[name], document_format)
                for name in outputs
            ),
        )

    def current(self, name: str) -> DataFrame | None:
        """Read a table's latest snapshot as of this run, falling back to the input table, or None if neither exists."""
        if (path := self.snapshots(name).newest_path(self.stamp)) is None:
            return self.tables.optional(name)
        if any(
            file_name.endswith(".json") and not file_name.startswith("_")
            for file_name in child_names(self.spark, path)
        ):
            return read_json_aliases(self.spark, path)
        return read_table(self.spark, path)

    def carried_over(self, name: str, required: bool = False) -> DataFrame:
        """Return the `current` table. If it is missing, raise when `required`, otherwise return an empty table."""
        if (table := self.current(name)) is not None:
            return table
        return self.tables.required(name) if required else self.tables.or_empty(name)
