"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.frames import let, restore_columns, stash_columns, materialize
from pollcrew.relational.lookup import repartition_evenly
from pollcrew.relational.numbering import sort_with_salt

# The most copies of one document that a single task writes out.
COPIES_PER_TASK = 256

_RANDOM_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat and drop documents so that each `source` has its target share of the characters, in shuffled order.

    `weights` gives the shares in any unit, and a source it omits gets none. Without it, a share
    follows the source's size to the power `1 / temperature`, which lifts small sources. The mix is
    expected to be `epochs` times as large as the input.

    Each document appears a Poisson number of times, whose mean is its source's target size over
    its actual size. Count and order follow from `seed` and the document alone, so repeated rows
    fare alike. A null source is a source, and an empty or null text counts as one character. All
    columns stay, and `copy` numbers a document's copies from 0, replacing a column of that name.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ConfigurationError(
            "the temperature must be positive, and epochs and weights must not be negative"
        )
    rows = stash_columns(
        docs, source=F.col("source"), draw=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    rates = repetition_rates(docs, weights, temperature, epochs).withColumnRenamed(
        "source", "rated_source"
    )
    uniform = (
        F.shiftrightunsigned("draw", 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS
    counted = rows.join(rates, F.col("source").eqNullSafe(F.col("rated_source")))
    counted = counted.withColumn("copies", poisson_quantile(uniform, F.col("rate")))
    last_copy = F.col("copies") - 1
    firsts = F.when(
        last_copy >= 0,
        F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_TASK).cast("long")),
    )
    runs = counted.withColumn("first", F.explode(firsts))
    if not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        runs = repartition_evenly(runs, "draw", "first")
    run = F.sequence("first", F.least(F.col("first") + COPIES_PER_TASK - 1, last_copy))
    copies = runs.withColumn("copy", F.explode(run))
    return restore_columns(
        sort_with_salt(copies, [F.xxhash64("draw", "copy")]), copy=F.col("copy")
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """For each `source`, the mean number of times (`rate`) that `mix_sources` repeats its documents."""
    sources = docs.groupBy("source").agg(
        F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named = {
            source: float(share)
            for source, share in weights.items()
            if source is not None
        }
        table = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(table[F.col("source")])
    sources = materialize(sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return sources.select(
        "source", (F.col("weight") * size_per_weight / F.col("size")).alias("rate")
    )


def poisson_quantile(share: Column, mean: Column) -> Column:
    """The smallest count at which a Poisson distribution with this `mean` has accumulated `share`.

    Only counts within nine standard deviations are summed, relative to the first of them. That is
    all the mass a double can tell, and it does not underflow for a large mean as `exp(-mean)` would.
    """
    reach = 9 * F.sqrt(mean) + 10
    lowest = F.greatest(F.floor(mean - reach), F.lit(0))
    counts = F.sequence(lowest, F.ceil(mean + reach))

    def walk(limit: Column) -> Column:
        """Sum the masses in order, and count how many sums stay below `limit`."""

        def step(state: Column, count: Column) -> Column:
            total = state["total"] + state["mass"]
            return F.struct(
                (state["mass"] * mean / (count + 1)).alias("mass"),
                total.alias("total"),
                (state["below"] + (total < limit).cast("int")).alias("below"),
            )

        start = F.struct(
            F.lit(1.0).alias("mass"), F.lit(0.0).alias("total"), F.lit(0).alias("below")
        )
        return F.aggregate(counts, start, step)

    return lowest + let(
        share * walk(F.lit(0.0))["total"], lambda limit: walk(limit)["below"]
    )
