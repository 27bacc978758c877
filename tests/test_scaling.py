"""Test the query plan properties that the jobs rely on for large or skewed data."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.queries import coverage, locations
from pollcrew.relational.containment import SubstringIndex
from pollcrew.relational.edit_distance import generate_candidate_pairs
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.numbering import with_row_number
from pollcrew.relational.word_sets import SETS_PER_KEY, WordSetIndex
from pollcrew.session import checkpoint_dataframe, get_shared_folder, stored
from tests.support import frame, get_executed_plan


def make_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def make_skewed_df(session, num_rows: int = 60_000):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    payload = F.md5(F.col("id").cast("string"))
    return session.range(num_rows, numPartitions=12).select(
        key.alias("key"), payload.alias("load")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_applies_between_aggregations_on_the_join_key(spark, how):
    session = make_session(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=32,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="100k",
        adaptive_advisoryPartitionSizeInBytes="100k",
    )
    skewed_df = make_skewed_df(session)
    counts_df = skewed_df.groupBy("key").count()
    result_df = (
        lookup_join(skewed_df, counts_df, ["key"], how)
        .groupBy("key")
        .agg(F.max("load"), F.max("count"))
    )
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_executed_plan(result_df)


def test_tied_sort_keys_do_not_skew_partitions(spark):
    session = make_session(
        spark, shuffle_partitions=12, adaptive_coalescePartitions_enabled=False
    )
    numbered_df = with_row_number(make_skewed_df(session), ["key"], "position")
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


def test_patterns_with_a_common_prefix_generate_no_extra_fragments(spark):
    names_df = spark.range(1000, 3000).select(
        F.col("id").alias("text_id"),
        F.lit("name").alias("field"),
        F.concat(F.lit("precinct "), "id").alias("text"),
    )
    assert SubstringIndex(names_df).fragments(names_df).count() == 2000


@pytest.mark.parametrize(
    ("vocabulary", "rows"), [(300, 2000), (300, 20_000), (40, 20_000)]
)
def test_word_set_candidates_scale_linearly_with_rows_and_matches_for_a_fixed_vocabulary(
    spark, vocabulary, rows
):
    rng = random.Random(rows)
    names, texts = (
        [
            " ".join(sorted(map("W{}".format, rng.sample(range(vocabulary), 3))))
            for _ in range(rows)
        ]
        for _ in "12"
    )
    index = WordSetIndex(frame(spark, text=sorted(set(names))))
    texts_df = frame(spark, text_id=range(rows), text=texts)
    match_count = sum(map(set(names).__contains__, texts))
    assert index.occurrences(texts_df).count() == match_count
    assert index.candidates(texts_df).count() <= match_count + SETS_PER_KEY // 4 * rows


@pytest.mark.parametrize(
    "ending", [" elementary school", " school, please use the side door by the gym" * 4]
)
def test_common_suffix_does_not_cause_all_pairs_comparison(spark, ending):
    name = F.substring(F.md5(F.col("id").cast("string")), 1, 10)
    right_df = spark.range(300).select(
        F.col("id").alias("text_id"), F.concat(name, F.lit(ending)).alias("text")
    )
    left_df = right_df.withColumn(
        "text", F.overlay("text", F.lit("#"), F.length("text") - F.col("text_id") % 15)
    )
    assert generate_candidate_pairs(left_df, right_df, edits=2).count() == 300


@pytest.mark.parametrize(
    "query", [locations.match_locations, locations.alias_candidates]
)
def test_matching_needs_no_broadcast_cross_join_or_single_partition(
    unbroadcast, small_dir, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition",
        get_executed_plan(query(unbroadcast, small_dir)),
    )


def test_scoring_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_executed_plan(coverage.district_health(spark, small_dir))
    assert "PushedFilters: [IsNotNull(district), IsNotNull(precinct)]" in plan
    assert not re.search("volunteer_name|maps_url|Python", plan)


def test_intermediate_results_are_written_to_the_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint_dataframe(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in file for file in stored(spark.range(3)).inputFiles()
    )


def test_cluster_requires_a_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
