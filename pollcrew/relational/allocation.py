"""Assign each person to at most one capacity-limited site, in priority order or by maximal matching."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.numbers import null_to_zero
from pollcrew.relational.components import connected_components
from pollcrew.relational.grouping import (
    MAX_GROUP_LIMIT,
    first_row_per_group,
    top_n_per_group,
    union_all,
)
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.numbering import with_row_number_in_group
from pollcrew.session import stored

# Maximum number of claims from one conflict group that a task processes in a single pass.
MAX_CLAIMS_PER_TASK = 1_000_000


def allocate_in_order(
    claims: DataFrame,
    person_keys: Sequence[str],
    site_keys: Sequence[str],
    order: Sequence[str],
    claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the claims accepted by greedy allocation in ascending `order`.

    A claim is rejected if its person is already assigned or its site is full. The `room` column
    holds each site's capacity. Claims must be unique per person and site, and `order` must have
    no nulls and no ties between competing claims.
    """
    return union_all(
        [
            claims.limit(0),
            *iter_allocation_passes(
                claims, person_keys, site_keys, order, claims_per_task
            ),
        ]
    ).drop("room")


def iter_allocation_passes(
    claims: DataFrame,
    person_keys: Sequence[str],
    site_keys: Sequence[str],
    order: Sequence[str],
    claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield the claims accepted in each pass of `allocate_in_order`. The steps don't vary with input size.

    A claim that ranks first for its person and within its site's capacity cannot be rejected, so
    each pass accepts those in bulk. The remaining claims split into independent conflict groups.
    Each group processes its first `claims_per_task` claims sequentially, which resolves cascading
    rejections in one pass. Only larger groups need another pass, and they don't block the others.
    """
    pending = stored(claims)
    while max_capacity := pending.agg(F.max("room")).first()[0]:
        guaranteed = stored(
            _get_guaranteed_claims(
                pending,
                person_keys,
                site_keys,
                order,
                min(max_capacity, MAX_GROUP_LIMIT),
            )
        )
        contested = stored(
            _get_remaining_claims(pending, guaranteed, person_keys, site_keys)
        )
        queued = with_row_number_in_group(
            _with_conflict_groups(contested, person_keys, site_keys),
            ["rivals"],
            order,
            "queue_place",
        )
        in_current_pass = F.col("queue_place") <= claims_per_task
        allocated = stored(
            _allocate_sequentially(
                queued.filter(in_current_pass), person_keys, site_keys
            ).select(pending.columns)
        )
        yield guaranteed.union(allocated)
        if queued.filter(~in_current_pass).isEmpty():
            return
        pending = stored(
            _get_remaining_claims(
                queued.filter(~in_current_pass).select(pending.columns),
                allocated,
                person_keys,
                site_keys,
            )
        )


def allocate_maximally(
    claims: DataFrame,
    person_keys: Sequence[str],
    site_keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return a maximal matching: every rejected claim has an assigned person or a full site.

    Takes the same input as `allocate_in_order`, but ascending `order` is only a preference and may have
    ties. This lets all people and sites be processed in parallel, however their claims conflict.
    """
    return union_all(
        [
            claims.limit(0),
            *iter_allocation_rounds(claims, person_keys, site_keys, order),
        ]
    ).drop("room")


def iter_allocation_rounds(
    claims: DataFrame,
    person_keys: Sequence[str],
    site_keys: Sequence[str],
    order: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the claims that `allocate_maximally` accepts, using parallel iterative matching (Anderson et al., 1993).

    In each round, every unassigned person applies to one site with spare capacity, and every site accepts its
    top-ranked applicants. People try their first choice, then a pseudorandom one reseeded each round. A site
    with many candidates is therefore likely to fill, so each round resolves a constant fraction of pending claims.
    """
    pending = stored(claims)
    for round_index in count():
        if not (max_capacity := pending.agg(F.max("room")).first()[0]):
            return
        random_order = [
            F.xxhash64(F.lit(round_index), *person_keys, *site_keys),
            *person_keys,
            *site_keys,
        ]
        applications = first_row_per_group(
            pending,
            person_keys,
            random_order if round_index else [*order, *random_order],
        )
        if max_capacity <= MAX_GROUP_LIMIT:
            ranked = top_n_per_group(
                applications, site_keys, [*order, *random_order], max_capacity, "place"
            )
        else:
            ranked = with_row_number_in_group(
                applications, site_keys, [*order, *random_order], "place"
            )
        yield (
            accepted := stored(
                ranked.filter(F.col("place") <= F.col("room")).select(pending.columns)
            )
        )
        pending = stored(
            _get_remaining_claims(pending, accepted, person_keys, site_keys)
        )


def _get_guaranteed_claims(
    pending: DataFrame,
    person_keys: Sequence[str],
    site_keys: Sequence[str],
    order: Sequence[str],
    max_capacity: int,
) -> DataFrame:
    """Return the claims that no earlier claim can block."""
    first_choices = top_n_per_group(pending, person_keys, order, 1, "choice").select(
        *dict.fromkeys([*person_keys, *site_keys])
    )
    within_capacity = top_n_per_group(
        pending, site_keys, order, max_capacity, "place"
    ).filter(F.col("place") <= F.col("room"))
    return within_capacity.join(
        first_choices, first_choices.columns, "left_semi"
    ).select(pending.columns)


def _get_remaining_claims(
    pending: DataFrame,
    accepted: DataFrame,
    person_keys: Sequence[str],
    site_keys: Sequence[str],
) -> DataFrame:
    """Return unassigned people's claims on sites that aren't full, with `room` set to the remaining capacity."""
    unassigned = lookup_join(
        pending, accepted.select(*person_keys), person_keys, "left_anti"
    )
    site_counts = accepted.groupBy(*site_keys).agg(
        F.count("*").cast("int").alias("taken")
    )
    return (
        lookup_join(unassigned, site_counts, site_keys)
        .withColumn("room", F.col("room") - null_to_zero("taken"))
        .filter(F.col("room") > 0)
        .select(pending.columns)
    )


def _with_conflict_groups(
    claims: DataFrame, person_keys: Sequence[str], site_keys: Sequence[str]
) -> DataFrame:
    """Add a `rivals` column identifying each claim's connected component in the person-site graph.

    People and sites are identified by hash. A collision merges two groups, which doesn't affect correctness.
    """
    claims = claims.withColumn("node", F.xxhash64(F.lit("site"), *site_keys))
    components = connected_components(
        claims.select("node", F.xxhash64(F.lit("person"), *person_keys))
    )
    return stored(
        lookup_join(claims, components.toDF("node", "rivals"), ["node"]).drop("node")
    )


def _allocate_sequentially(
    queued: DataFrame, person_keys: Sequence[str], site_keys: Sequence[str]
) -> DataFrame:
    """Process each conflict group's claims in order, keeping state for the current group only."""

    def allocate_partition(batches):
        current_group = None
        assigned = set()
        site_counts = Counter()
        for batch in batches:
            people, sites = (
                zip(*batch.select(list(keys)).to_pydict().values())
                for keys in (person_keys, site_keys)
            )
            accepted_mask = []
            for group_id, person, site, capacity in zip(
                batch["rivals"].to_pylist(), people, sites, batch["room"].to_pylist()
            ):
                if group_id != current_group:
                    current_group = group_id
                    assigned = set()
                    site_counts = Counter()
                accepted_mask.append(
                    person not in assigned and site_counts[site] < capacity
                )
                if accepted_mask[-1]:
                    assigned.add(person)
                    site_counts[site] += 1
            yield batch.filter(accepted_mask)

    return (
        queued.repartition("rivals")
        .sortWithinPartitions("rivals", "queue_place")
        .mapInArrow(allocate_partition, queued.schema)
    )
