"""Global sorting and row numbering without moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.relational.lookup import lookup_join
from pollcrew.session import checkpoint_dataframe, stored

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_INDEX_BITS = 33


def sort_with_salt(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, salting the sort key so that a large group of tied rows spans several partitions."""
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*order, "_origin").drop("_origin")


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort the rows and number them consecutively from `start` in `output_col`.

    Each sorted partition numbers its own rows, offset by the row counts of the preceding partitions.
    Only those counts, one per partition, are collected to the driver.
    """
    indexed = checkpoint_dataframe(
        sort_with_salt(df, order).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(p, 0) for p in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    local_index = F.col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    return indexed.withColumn(
        output_col,
        F.get(F.lit(np.array(offsets, dtype="int64")), partition_id) + local_index,
    )


def with_row_number_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, for groups too large for one task. Keys must be non-null."""
    numbered = with_row_number(df, [*keys, *order], output_col)
    group_starts = stored(
        numbered.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    )
    return (
        lookup_join(numbered, group_starts, keys)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )
