"""A many-to-one join that tolerates skewed keys, and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` so that Spark can split a hot key across tasks.

    A lookup table under the broadcast threshold is broadcast. Otherwise, adaptive query execution
    (AQE) splits skewed partitions of `df`, but only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. An aggregation on the same key, before
    or after, silently disables this. Adding the key's hash to the join keys gives the join its own
    partitioning, so the split is always possible.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute rows across all shuffle partitions by a unique key, before a step with high fan-out.

    AQE sizes partitions by a stage's input, not its output.
    """
    return repartition_by_group(df, F.xxhash64(*keys))


def repartition_by_group(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Like `repartition_evenly`, for small groups: later windows, aggregates and joins on `keys` need no shuffle."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
