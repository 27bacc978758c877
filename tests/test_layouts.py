"""Tests for table storage layouts: shuffle-free merges, lookups without a full scan and row counts on write."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pollcrew.operators.schedules import volunteer_history
from pollcrew.queries import inputs
from pollcrew.relational.tally import RowCounter
from pollcrew.session import stored
from pollcrew.sources.snapshots import Snapshots
from tests.support import table


def find_file_scans(df, folder: str) -> list[tuple[object, list[str]]]:
    """Return each Parquet scan of `folder` with its ancestor operator names. Requires a plan without AQE."""

    def iter_scans(node, ancestors: list[str]):
        if (
            node.nodeName().startswith("Scan parquet")
            and folder in node.relation().location().rootPaths().toString()
        ):
            yield node, ancestors
        children = node.children()
        for index in range(children.size()):
            yield from iter_scans(children.apply(index), [*ancestors, node.nodeName()])

    return list(iter_scans(df._jdf.queryExecution().executedPlan(), []))


@pytest.mark.parametrize("rows", [0, 1000])
def test_row_count_is_available_without_extra_job_after_write_and_replay(
    spark, tmp_path, rows
):
    for _ in range(2):
        odd_counter = RowCounter(F.col("id") % 2 == 1)
        Snapshots(spark, str(tmp_path)).publish_table(
            "1", spark.range(rows).repartition(3), tally=odd_counter
        )
        jobs_before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        assert odd_counter.rows == rows // 2
        assert spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() == jobs_before
