"""DataFrame utilities shared by several operators."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.errors import MissingInputError
from pollcrew.llm.batches import SLICE_BYTES
from pollcrew.session import stored
from pollcrew.sources import storage
from pollcrew.sources.files import file_states

BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STASH_PREFIX = "own_"
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_INDEX_BITS = 33


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and clean up its upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, and losing an executor reruns only one step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stored(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit. Rows are never split.

    A task holds several off-heap copies of a batch. With long texts and Spark's default of
    64 MB, these exceed the memory overhead of a small executor.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def select_id_and_text(docs: DataFrame, *integer_cols: str) -> DataFrame:
    """Select `doc_id`, `integer_cols` and `text`, treating null text as empty and replacing invalid UTF-8."""
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    return docs.select(
        *(F.col(name).cast("long") for name in ("doc_id", *integer_cols)), text
    )


def stash_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add `temp_cols` and prefix the existing columns to avoid name collisions."""
    return df.select("*", *temp_cols.values()).toDF(
        *map(stashed_name, df.columns), *temp_cols
    )


def stashed_name(name: str) -> str:
    """Return the prefixed name of a stashed column."""
    return _STASH_PREFIX + name


def restore_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Return only the stashed columns, under their original names, with `columns` added or replaced."""
    df = df.withColumns(
        {stashed_name(name): column for name, column in columns.items()}
    )
    stashed_df = df.drop(
        *(name for name in df.columns if not name.startswith(_STASH_PREFIX))
    )
    return stashed_df.toDF(
        *(name.removeprefix(_STASH_PREFIX) for name in stashed_df.columns)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def apply_preserving_order(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and restore the original row order. `transform` must preserve the `position` column.

    Each row returns to its original partition, which avoids the sampling pass of a global sort.
    """
    max_partition_id = (
        df.select(F.spark_partition_id().alias("partition"))
        .agg(F.max("partition"))
        .first()[0]
        or 0
    )
    result_df = transform(df.withColumn("position", F.monotonically_increasing_id()))
    partitioned_df = result_df.repartitionById(
        max_partition_id + 1, F.shiftright("position", _INDEX_BITS).cast("int")
    )
    return partitioned_df.sortWithinPartitions("position").drop("position")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class IdRanges:
    """Ranges over an integer column with roughly equal row counts, at most one per shuffle partition.

    Each range starts at a value present in the column. Nulls are assigned to the first range.
    """

    def __init__(self, df: DataFrame, column: str):
        n_ranges = shuffle_partitions(df)
        quantiles = [index / n_ranges for index in range(n_ranges)]
        min_id, bounds = df.agg(
            F.min(column),
            F.percentile_approx(column, quantiles, max(10_000, 4 * n_ranges)),
        ).first()
        self.starts = np.unique(
            np.array([min_id, *bounds] if bounds else [0], dtype="int64")
        )

    def __len__(self) -> int:
        return len(self.starts)

    def start(self, index: Column) -> Column:
        """Return the lower bound of the range at `index`, or null if the index is out of bounds."""
        return F.get(F.lit(self.starts), index)

    def index(self, value: Column) -> Column:
        """Return the index of the range containing `value`, using binary search."""
        steps = [1 << power for power in reversed(range(len(self).bit_length()))]
        return F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda low, step: F.when(
                self.start(low + step) <= value, low + step
            ).otherwise(low),
        )


def list_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively list the qualified `path` and `length` of files ending in `suffix`, including hidden files."""
    if not storage.exists(spark, directory):
        raise MissingInputError(f"there is no folder {directory}")
    return (
        file_states(spark, directory, recursive=True)
        .filter(F.col("name").endswith(suffix))
        .select("path", "length")
    )
