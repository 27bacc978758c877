"""First, last and top-N row selection per group, with other rows pruned before the shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The largest limit that Spark applies before the shuffle.
MAX_GROUP_LIMIT = 1000


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the first row of each group by `order`, plus any named aggregates in `aggs`.

    Implemented as an aggregation, so it reduces skewed groups before the shuffle and also works on streams.
    """
    return _pick_row_per_group(df, keys, F.min_by, order, aggs)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Like `first_row_per_group`, but return the last row by `order`. Nulls sort first."""
    return _pick_row_per_group(df, keys, F.max_by, order, aggs)


def _pick_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    selector: Callable,
    order: Sequence[Column | str],
    aggs: dict[str, Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        selector(value_struct, F.struct(*order)).alias("picked"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return aggregated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns), *aggs
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    For limits up to `MAX_GROUP_LIMIT`, Spark prunes each input partition before the shuffle (a
    partial WindowGroupLimit), so a skewed group is never sent to a single task in full.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)


def prefilter_top_members(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    order: Sequence[str],
    limit: int,
) -> DataFrame:
    """Prefilter each group for a top-N over distinct `member_col` values, without a shuffle.

    Always keeps the first row of each of a group's first `limit` members, plus up to `limit` other
    rows per group in each Arrow batch. Spark's partial top-N counts rows, not distinct members.
    """

    def prefilter_batches(batches):
        for batch in batches:
            encoded = {
                name: batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in (*keys, member_col)
            }
            yield batch.take(
                pd.DataFrame(encoded)
                .drop_duplicates()
                .groupby(list(keys))
                .head(limit)
                .index.to_numpy()
            )

    return df.sortWithinPartitions(*keys, *order).mapInArrow(
        prefilter_batches, df.schema
    )


def top_n_overall(
    df: DataFrame, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of the whole DataFrame, numbered from 1 in `rank_col`."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
