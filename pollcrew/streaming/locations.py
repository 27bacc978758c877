"""Streaming jobs that maintain the unmatched location and alias tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.operators.aliases import (
    as_unedited_entries,
    edits_as_aliases,
    get_latest_edits,
)
from pollcrew.operators.matching import (
    LocationMatcher,
    get_distinct_locations,
    unmatched,
)
from pollcrew.sources.upserts import INITIAL_BATCH, UpsertTable
from pollcrew.streaming.job import StreamingJob, Target, for_each_batch


def maintain_unmatched_locations(
    signups: DataFrame, matcher: LocationMatcher, target: Target
) -> StreamingJob:
    """Maintain a table of locations that need an alias, with their running sign-up counts.

    The matcher runs in the batch where a location first appears. Later batches look it up in the table instead.
    """
    # All rows in a batch share a timestamp. If two batches share one, the only cost is matching a location again.
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    locations = get_distinct_locations(
        signups.withColumn("batch_time", F.current_timestamp()), is_new
    )
    schema = locations.drop("is_new").schema
    table = UpsertTable(
        signups.sparkSession, target.path("unmatched"), schema, ["location_text"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, seen_df = (
            batch_df.filter(F.col("is_new") == flag).drop("is_new")
            for flag in (True, False)
        )
        table.upsert(
            unmatched(matcher.match(new_df))
            .select(schema.names)
            .unionByName(table.known(seen_df)),
            batch_id,
        )

    return StreamingJob(for_each_batch(locations, target, upsert_batch), table.read)


def maintain_aliases(
    edits: DataFrame, initial_aliases: DataFrame, target: Target
) -> StreamingJob:
    """Upsert incoming edits into the alias table. The highest `edit_id` wins, regardless of arrival order."""
    entries = edits_as_aliases(edits)
    table = UpsertTable(
        edits.sparkSession,
        target.path("aliases"),
        entries.schema,
        ["alias_key"],
        get_latest_edits,
    )
    table.upsert(as_unedited_entries(initial_aliases), INITIAL_BATCH)
    return StreamingJob(for_each_batch(entries, target, table.upsert), table.read)
