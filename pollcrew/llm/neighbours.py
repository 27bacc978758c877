"""Nearest neighbour search by inner product, using a hierarchical k-means tree (Muja and Lowe, 2014).

The top-level tree is fitted on a bounded sample, and every vector is assigned to one of its leaves.
The executors then fit a subtree for each oversized leaf, one tier at a time, so leaves stay small
regardless of table size. Only the top-level tree is held on the driver.

Queries use best-bin-first search. A query's queue starts with the highest-priority top-level leaves,
and at each tier its bins are replaced by the best leaves of their subtrees. The beam width is
calibrated against a brute-force search, so the search is cheap on clustered data and maintains
recall on unclustered data.

Each bin in a tier covers a contiguous range of offsets, one per vector, and its leaves partition
that range. A bin is identified by its start offset, and a shard is a fixed-size range of offsets.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.batches import lengths_to_offsets, ragged_range
from pollcrew.llm.frames import limit_arrow_batch_size, materialize
from pollcrew.relational.grouping import MAX_GROUP_LIMIT, top_n_per_group
from pollcrew.relational.lookup import lookup_join, repartition_evenly

# Sample size limits: vectors and total components used to fit one tree, and queries used to measure recall.
SAMPLE_ROWS = 50_000
SAMPLE_COMPONENTS = 4_000_000
CALIBRATION_QUERIES = 400
TARGET_RECALL = 0.95

# Approximate number of vectors, and of queries, per task.
SHARD_ROWS = 8192
# Per-task limits: rows per matrix multiplication, pairs per rescoring batch, and hits buffered before ranking.
_CHUNK_ROWS = 128
_SUMMED_PAIRS = 1024
_MAX_BUFFERED_HITS = 500_000

# A leaf is split once it exceeds this multiple of its target size.
_LEAF_OVERFLOW_FACTOR = 3

_KMEANS_ITERATIONS = 8
# Optimistic estimate of how many standard deviations a bin's best vector scores above its centroid.
_EXPLORATION_WEIGHT = 2.0

_HITS_SCHEMA = "query_id long, vec_id long, leaf long, score double"
_NODES_SCHEMA = (
    "leaf long, node long, children array<long>, centre array<double>, promise double"
)
# One entry in a query's queue. Queues are serialized as the raw bytes of arrays with this dtype.
_BIN_DTYPE = np.dtype([("priority", "<f8"), ("leaf", "<i8"), ("size", "<i8")])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _exploration_bonus(points: np.ndarray) -> float:
    return _EXPLORATION_WEIGHT * np.sqrt(points.var(axis=0).mean())


def _kmeans(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition the points into at most `count` non-empty clusters."""
    centroids = points[rng.choice(len(points), count, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        clusters = [points[nearest == index] for index in np.unique(nearest)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored in depth-first order, with each node's children, centroid and exploration bonus (`promise`)."""

    children: list[list[int]]
    centres: np.ndarray
    promise: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: int) -> "KMeansTree":
        """Split the sample with k-means until each leaf has at most `leaf_rows` points or cannot be split further."""
        children, centroids, bonuses = [], [], []
        rng = np.random.default_rng(0)
        stack = [(sample if len(sample) else np.zeros((1, sample.shape[1])), [])]
        while stack:
            points, siblings = stack.pop()
            siblings.append(len(centroids))
            centroids.append(points.mean(axis=0))
            bonuses.append(_exploration_bonus(points))
            children.append([])
            n_clusters = min(branching, math.ceil(len(points) / leaf_rows))
            if n_clusters > 1 and len(clusters := _kmeans(points, n_clusters, rng)) > 1:
                stack += [(cluster, children[-1]) for cluster in clusters]
        centroids = np.array(centroids)
        bonuses = np.array(bonuses)
        for node in reversed(range(len(centroids))):
            if child_ids := children[node]:
                bonuses[node] = bonuses[child_ids].max() + _exploration_bonus(
                    centroids[child_ids]
                )
        return cls(children, centroids, bonuses)

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "KMeansTree":
        """Rebuild a tree from its node rows, which may be in any order."""
        nodes = nodes.sort_by("node")
        centroids = _to_matrix(nodes["centre"], len(nodes["centre"][0]))
        return cls(
            nodes["children"].to_pylist(), centroids, nodes["promise"].to_numpy()
        )

    def nodes(self, leaf: int) -> pa.Table:
        """Return one row per node, keyed by the `leaf` that this tree splits."""
        n_nodes = len(self.children)
        children = pa.array(self.children, pa.list_(pa.int64()))
        key_columns = {"leaf": np.full(n_nodes, leaf), "node": np.arange(n_nodes)}
        return pa.table(
            key_columns
            | {
                "children": children,
                "centre": list(self.centres),
                "promise": self.promise,
            }
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), dtype="int64")
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (child_ids := self.children[node]) and len(rows):
                nearest = _nearest_centroids(points[rows], self.centres[child_ids])
                stack += [
                    (child, rows[nearest == index])
                    for index, child in enumerate(child_ids)
                ]
        return leaves

    def best_bins(self, priority: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order by node `priority`, keeping unexplored branches in a heap."""
        order = (-priority).argsort(kind="stable")
        nodes = order.tolist()
        ranks = order.argsort().tolist()
        heap = [ranks[0]]
        while heap:
            node = nodes[heapq.heappop(heap)]
            for child in (child_ids := self.children[node]):
                heapq.heappush(heap, ranks[child])
            if not child_ids:
                yield node


@dataclass(frozen=True)
class Calibration:
    """The beam `widths` for each tier and the `recall` they achieved on the calibration queries."""

    widths: tuple[int, ...]
    leaves: int
    recall: float

    @property
    def visits(self) -> int:
        """The number of leaves probed per query."""
        return self.widths[-1]


def _priority(
    centroids: np.ndarray, bonuses: np.ndarray, query: np.ndarray
) -> np.ndarray:
    return centroids @ query + np.linalg.norm(query) * bonuses


def _head(bins: np.ndarray, width: int, count: int) -> bytes:
    """Serialize the top `width` bins as a queue, adding more until they hold `count` vectors besides the query."""
    bins = bins[np.lexsort((bins["leaf"], -bins["priority"]))]
    return bins[
        : max(width, np.searchsorted(bins["size"].cumsum(), count, side="right") + 1)
    ].tobytes()


def _unpack_queues(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(queue, _BIN_DTYPE) for queue in column.to_pylist()]


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + ragged_range(lengths)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _resize_vector(dimensions: int) -> Column:
    return F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), dimensions - F.size("vector"))),
        1,
        dimensions,
    )


class _TopKHits:
    """Select the top `count` candidate rows for each query, excluding self-matches.

    Floating-point rounding varies between the cells of a matrix product. Candidates near or above a
    query's cutoff are therefore rescored with a fixed summation order, so equal vectors tie exactly.
    """

    def __init__(self, queries: pa.Table, rows: pa.Table, count: int):
        dimensions = len(rows["vector"][0])
        self._asking = _to_matrix(queries["vector"], dimensions)
        self._stored = _to_matrix(rows["vector"], dimensions)
        self._query_ids = queries["vec_id"].to_numpy()
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._count = count
        self._rounding = (
            1e-12
            * np.linalg.norm(self._asking, axis=1)
            * np.linalg.norm(self._stored, axis=1).max()
        )

    def among(self, visits: list[tuple[np.ndarray, slice]]) -> pa.Table:
        """Return the top hits across the given (query indices, row slice) pairs. The slices must be disjoint."""
        cutoffs = self._floors(visits)
        hits = [(np.empty(0, "int64"),) * 2 + (np.empty(0),)]
        n_buffered = 0
        for chunk_queries, chunk in visits:
            query_idx, row_idx = np.nonzero(
                self._asking[chunk_queries] @ self._stored[chunk].T
                >= cutoffs[chunk_queries, None]
            )
            for start in range(0, len(query_idx), _SUMMED_PAIRS):
                batch = slice(start, start + _SUMMED_PAIRS)
                hits.append(
                    self._exact(
                        chunk_queries[query_idx[batch]], chunk.start + row_idx[batch]
                    )
                )
            if (n_buffered := n_buffered + len(query_idx)) > _MAX_BUFFERED_HITS:
                hits, n_buffered = [self._best(hits)], 0
        query_idx, row_idx, scores = self._best(hits)
        ids = {"query_id": self._query_ids[query_idx], "vec_id": self._ids[row_idx]}
        return pa.table(ids | {"leaf": self._leaves[row_idx], "score": scores})

    def _floors(self, visits: list[tuple[np.ndarray, slice]]) -> np.ndarray:
        """Return a safe score cutoff per query: `count + 1` chunks reach it, and at most one holds a self-match."""
        top_scores = np.full((len(self._asking), self._count + 1), -np.inf)
        for chunk_queries, chunk in visits:
            chunk_max = (self._stored[chunk] @ self._asking[chunk_queries].T).max(
                axis=0
            )
            min_idx = chunk_queries, top_scores[chunk_queries].argmin(axis=1)
            top_scores[min_idx] = np.maximum(top_scores[min_idx], chunk_max)
        return top_scores.min(axis=1) - self._rounding

    def _exact(
        self, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        not_self_match = self._query_ids[query_idx] != self._ids[row_idx]
        query_idx = query_idx[not_self_match]
        row_idx = row_idx[not_self_match]
        return (
            query_idx,
            row_idx,
            (self._stored[row_idx] * self._asking[query_idx])
            .cumsum(axis=1)[:, -1]
            .copy(),
        )

    def _best(self, hits: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_idx, row_idx, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        top_k = order[ragged_range(np.bincount(query_idx)) < self._count]
        return query_idx[top_k], row_idx[top_k], scores[top_k]


def _chunk_slices(start: int, end: int) -> list[slice]:
    return [
        slice(offset, min(offset + _CHUNK_ROWS, end))
        for offset in range(start, end, _CHUNK_ROWS)
    ]


def _drop_excess_duplicates(rows: pa.Table, count: int) -> pa.Table:
    """Sort rows by leaf and keep the `count + 1` smallest ids per distinct vector, since no others can be hits."""
    rows = rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    points = np.ascontiguousarray(_to_matrix(rows["vector"], len(rows["vector"][0])))
    _, group_ids, group_sizes = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    return rows.take(
        np.sort(group_ids.argsort(kind="stable")[ragged_range(group_sizes) <= count])
    )


def _rank_hits(hits: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        hits, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )


def _search_shard(probes: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Return each query's top `count` hits in one shard, searching only the leaves in its queue."""
    if not len(probes) or not len(rows):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "leaf"], np.empty(0, "int64"))
            | {"score": np.empty(0)}
        )
    rows = _drop_excess_duplicates(rows, count)
    queues = _unpack_queues(probes["queue"])
    leaf_ids = np.concatenate([queue["leaf"] for queue in queues])
    order = leaf_ids.argsort()
    query_idx = np.repeat(np.arange(len(queues)), [len(queue) for queue in queues])[
        order
    ]
    leaf_ids = leaf_ids[order]
    visits = []
    for leaf, start, size in zip(
        *np.unique(rows["leaf"].to_numpy(), return_index=True, return_counts=True)
    ):
        leaf_queries = query_idx[slice(*np.searchsorted(leaf_ids, [leaf, leaf + 1]))]
        visits += [
            (leaf_queries, chunk)
            for chunk in _chunk_slices(start, start + size)
            if len(leaf_queries)
        ]
    return _TopKHits(probes, rows, count).among(visits)


def _expand_bins(
    probes: pa.Table, leaves: pa.Table, width: int, count: int
) -> pa.Table:
    """Replace each query's queue with the highest-priority `leaves` whose `parent` is in that queue."""
    leaves = leaves.sort_by("parent")
    parents = leaves["parent"].to_numpy()
    bonuses = leaves["promise"].to_numpy()
    centroids = _to_matrix(leaves["centre"], len(leaves["centre"][0]))
    bins = np.zeros(len(leaves), _BIN_DTYPE)
    bins["leaf"], bins["size"] = leaves["leaf"].to_numpy(), leaves["size"].to_numpy()
    next_queues = []
    for query, queue in zip(
        _to_matrix(probes["vector"], centroids.shape[1]),
        _unpack_queues(probes["queue"]),
    ):
        starts, ends = (
            np.searchsorted(parents, queue["leaf"], side) for side in ("left", "right")
        )
        rows = _expand_ranges(starts, ends - starts)
        candidates = bins[rows]
        candidates["priority"] = _priority(centroids[rows], bonuses[rows], query)
        next_queues.append(_head(candidates, width, count))
    return pa.table(
        {"vec_id": probes["vec_id"], "queue": pa.array(next_queues, pa.binary())}
    )


def _leaf_probe_ranks(queues: pa.Array, leaves: pa.Array) -> pa.Array:
    """For each queue, return the 1-based rank of the bin containing each given leaf. Unmatched leaves are omitted."""
    ranks = []
    for queue, target_leaves in zip(_unpack_queues(queues), leaves.to_pylist()):
        offsets = np.array(target_leaves)[:, None] - queue["leaf"]
        ranks.append(np.nonzero((offsets >= 0) & (offsets < queue["size"]))[1] + 1)
    return pa.array(ranks, pa.list_(pa.int64()))


class NeighbourIndex:
    """A k-means tree index over (`vec_id`, `embedding`) rows. Each tree is fitted on at most `sample_rows` vectors.

    A leaf has a target size of `leaf_rows` vectors and holds at most three times that, unless they
    are too similar to split. Such a leaf is spread across as many tasks as needed.

    Indexed rows and queries are dropped if the id is null or the vector is null, zero, or has a null
    or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Short vectors
    are padded with zeros, and other columns are ignored. An empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        leaf_rows: int = 48,
        sample_rows: int = SAMPLE_ROWS,
        shard_rows: int = SHARD_ROWS,
    ):
        limit_arrow_batch_size(vectors.sparkSession)
        vectors = materialize(_clean_vectors(vectors))
        self._dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        self._branching = branching
        self._leaf_rows = leaf_rows
        self._shard_rows = shard_rows
        self._sample_rows = min(sample_rows, SAMPLE_COMPONENTS // self._dimensions)
        self._tiers: list[DataFrame] = []
        bins = self._plant(
            vectors.withColumn("vector", _resize_vector(self._dimensions))
        )
        while not bins.filter("overfull").isEmpty():
            bins = self._grow(bins)

    def leaf_sizes(self) -> DataFrame:
        """Return each non-empty `leaf` with its vector count as `size`."""
        return self._filed.select("leaf", "size").distinct()

    def calibrate(
        self, queries: DataFrame, count: int, target_recall: float = TARGET_RECALL
    ) -> Calibration:
        """Increase the beam width at each tier until a sample of the queries reaches the target recall.

        The allowed recall loss is divided evenly across the tiers.
        """
        if count < 1 or not 0 < target_recall <= 1:
            raise ConfigurationError(
                "ask for at least one neighbour, and a recall above 0 and up to 1"
            )
        sample = materialize(
            self._queries(queries)
            .orderBy(F.xxhash64("vec_id", F.lit(1)))
            .limit(CALIBRATION_QUERIES)
        )
        ground_truth = materialize(self._true_leaves(sample.toArrow(), count))
        n_neighbours = ground_truth.agg(F.sum(F.size("leaves"))).first()[0]
        n_leaves = self.leaf_sizes().count()
        depth = len(self._tiers) + 1
        if not n_neighbours:
            return Calibration((1,) * depth, n_leaves, 1.0)

        probe_ranks_udf = F.arrow_udf(_leaf_probe_ranks, "array<long>")
        widths = []
        for tier in range(1, depth + 1):
            unpruned = self._descend(sample, count, [*widths, n_leaves]).join(
                ground_truth, "vec_id"
            )
            ranks = pc.list_flatten(
                unpruned.select(probe_ranks_udf("queue", "leaves")).toArrow()[0]
            ).to_numpy()
            tier_target = target_recall ** (tier / depth)
            width = 1
            while (
                recall := float((ranks <= width).sum() / n_neighbours)
            ) < tier_target and width < n_leaves:
                width = min(math.ceil(1.1 * width), n_leaves)
            widths.append(width)
        return Calibration(tuple(widths), n_leaves, recall)

    def search(
        self, queries: DataFrame, count: int, visits: int | Sequence[int] | None = None
    ) -> DataFrame:
        """Find the `count` approximate nearest neighbours of each query (`vec_id`, `embedding`).

        Returns `query_id`, `rank`, `vec_id` and `score`. The score is the exact inner product in double
        precision, ties go to the smaller id, and self-matches are excluded. `visits` is the number of
        bins to probe, as a single value or one per tier, and defaults to the `widths` from `calibrate`.
        More bins are probed if those hold too few vectors.
        """
        probes = self._probes(self._planned(queries, count, visits), whole_bins=True)
        indexed = self._filed.select("vec_id", "vector", "leaf", self._row_shard())
        hits = self._meet(
            probes,
            indexed,
            lambda shard_probes, rows: _search_shard(shard_probes, rows, count),
            _HITS_SCHEMA,
        )
        return _rank_hits(hits, count).select("query_id", "rank", "vec_id", "score")

    def effort(
        self, queries: DataFrame, count: int, visits: int | Sequence[int] | None = None
    ) -> DataFrame:
        """Return the cost of the equivalent `search`: the number of vectors `compared` for each `query_id`."""

        @F.arrow_udf("long")
        def count_candidates(queues: pa.Array) -> pa.Array:
            return pa.array(
                [queue["size"].sum() for queue in _unpack_queues(queues)], pa.int64()
            )

        return (
            self._planned(queries, count, visits)
            .select("vec_id", count_candidates("queue"))
            .toDF("query_id", "compared")
        )

    def _shard(self, offset: Column) -> Column:
        return F.floor(offset / self._shard_rows)

    def _row_shard(self) -> Column:
        return self._shard(
            F.col("leaf") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
        ).alias("shard")

    def _too_large(self) -> Column:
        return F.col("size") > _LEAF_OVERFLOW_FACTOR * self._leaf_rows

    def _plant(self, vectors: DataFrame) -> DataFrame:
        """Fit the top-level tree, assign every vector to a leaf, and return the leaves as the first tier of bins."""
        dimensions = self._dimensions
        sample_ids = (
            vectors.select("vec_id")
            .orderBy(F.xxhash64("vec_id"))
            .limit(self._sample_rows)
        )
        sample = (
            vectors.join(F.broadcast(sample_ids), "vec_id").toArrow().sort_by("vec_id")
        )
        self._top = top_tree = KMeansTree.fit(
            _to_matrix(sample["vector"], dimensions), self._branching, self._leaf_rows
        )

        @F.arrow_udf("long")
        def assign_nodes(batch: pa.Array) -> pa.Array:
            return pa.array(top_tree.leaves_of(_to_matrix(batch, dimensions)))

        assigned = materialize(vectors.withColumn("node", assign_nodes("vector")))
        self._top_sizes = sizes = np.zeros(len(top_tree.children), dtype="int64")
        for node, size in assigned.groupBy("node").count().collect():
            sizes[node] = size
        node = F.col("node").cast("int")
        bin_columns = {
            "leaf": F.lit(lengths_to_offsets(sizes))[node],
            "size": F.lit(sizes)[node],
        }
        self._filed = assigned.withColumns(bin_columns).drop("node")
        bins = (
            vectors.sparkSession.createDataFrame(top_tree.nodes(0), _NODES_SCHEMA)
            .withColumns(bin_columns)
            .filter(F.col("size") > 0)
        )
        return bins.select(
            "leaf", "size", "centre", "promise", self._too_large().alias("overfull")
        )

    def _grow(self, bins: DataFrame) -> DataFrame:
        """Add and return a tier that splits the oversized bins and carries the others over unchanged."""
        oversized_bins = bins.filter("overfull").select("leaf", "size")
        rows_to_split = self._filed.filter(self._too_large()).join(
            oversized_bins, "leaf", "left_semi"
        )
        nodes = materialize(self._subtrees(rows_to_split))
        if nodes.filter(F.col("node") > 0).isEmpty():
            return bins.withColumn("overfull", F.lit(False))
        reassigned = materialize(
            self._refiled(rows_to_split, nodes.join(oversized_bins, "leaf"))
        )

        parent_window = Window.partitionBy("parent")
        node_sizes = reassigned.groupBy("parent", "node").agg(
            F.count("*").alias("size")
        )
        start_offset = (
            F.col("parent")
            + F.sum("size").over(parent_window.orderBy("node"))
            - F.col("size")
        )
        was_split = F.col("size") < F.sum("size").over(parent_window)
        leaves = materialize(
            node_sizes.withColumns(
                {"leaf": start_offset, "overfull": self._too_large() & was_split}
            )
        )

        updated_rows = lookup_join(
            reassigned, leaves, ["parent", "node"], "inner"
        ).select(self._filed.columns)
        self._filed = materialize(
            self._filed.join(oversized_bins, "leaf", "left_anti").unionByName(
                updated_rows
            )
        )
        unchanged_bins = bins.filter(~F.col("overfull")).withColumn(
            "parent", F.col("leaf")
        )
        split_bins = leaves.join(
            nodes.withColumnRenamed("leaf", "parent"), ["parent", "node"]
        ).select(unchanged_bins.columns)
        self._tiers.append(materialize(unchanged_bins.union(split_bins)))
        return self._tiers[-1]

    def _subtrees(self, rows_to_split: DataFrame) -> DataFrame:
        """Fit one subtree per leaf and return the nodes. Vectors are deduplicated so duplicates cannot skew the sample.

        The sample is small enough to be drawn before the shuffle, so no task receives an entire oversized leaf.
        """
        dimensions = self._dimensions
        branching = self._branching
        sample_rows = min(self._sample_rows, MAX_GROUP_LIMIT)
        leaf_rows = min(self._leaf_rows, math.ceil(sample_rows / 2))

        def fit_subtree(sample: pa.Table) -> pa.Table:
            points = _to_matrix(sample.sort_by("draw")["vector"], dimensions)
            return KMeansTree.fit(points, branching, leaf_rows).nodes(
                sample["leaf"][0].as_py()
            )

        distinct_vectors = rows_to_split.select("leaf", "vector").distinct()
        samples = top_n_per_group(
            distinct_vectors, ["leaf"], [F.xxhash64("vector")], sample_rows, "draw"
        )
        return samples.groupBy("leaf").applyInArrow(fit_subtree, _NODES_SCHEMA)

    def _refiled(self, rows_to_split: DataFrame, nodes: DataFrame) -> DataFrame:
        """Assign each vector to a `node` in its leaf's subtree, recording the previous leaf as `parent`."""
        dimensions = self._dimensions

        def assign_nodes(rows: pa.Table, trees: pa.Table) -> pa.Table:
            points = _to_matrix(rows["vector"], dimensions)
            leaves = rows["leaf"].to_numpy()
            node_ids = np.zeros(len(rows), dtype="int64")
            for leaf in np.unique(leaves):
                tree = KMeansTree.from_nodes(
                    trees.filter(pc.equal(trees["leaf"], leaf))
                )
                node_ids[leaves == leaf] = tree.leaves_of(points[leaves == leaf])
            return pa.table(
                {
                    "vec_id": rows["vec_id"],
                    "vector": rows["vector"],
                    "parent": leaves,
                    "node": node_ids,
                }
            )

        shards = F.sequence(
            self._shard(F.col("leaf")), self._shard(F.col("leaf") + F.col("size") - 1)
        )
        trees = nodes.withColumn("shard", F.explode(shards)).groupBy("shard")
        rows = rows_to_split.select(
            "vec_id", "vector", "leaf", self._row_shard()
        ).groupBy("shard")
        return rows.cogroup(trees).applyInArrow(
            assign_nodes, "vec_id long, vector array<double>, parent long, node long"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).withColumn(
            "vector", _resize_vector(self._dimensions)
        )

    def _true_leaves(self, sample: pa.Table, count: int) -> DataFrame:
        """Return each sampled query's `vec_id` and the `leaves` of its true neighbours, found by brute force."""

        def brute_force_search(batches):
            for batch in (batch for batch in batches if len(batch) and len(sample)):
                rows, query_idx = _drop_excess_duplicates(
                    pa.table(batch), count
                ), np.arange(len(sample))
                visits = [(query_idx, chunk) for chunk in _chunk_slices(0, len(rows))]
                yield from _TopKHits(sample, rows, count).among(visits).to_batches()

        ground_truth = _rank_hits(
            self._filed.mapInArrow(brute_force_search, _HITS_SCHEMA), count
        )
        return ground_truth.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.collect_list("leaf").alias("leaves")
        )

    def _planned(
        self, queries: DataFrame, count: int, visits: int | Sequence[int] | None
    ) -> DataFrame:
        widths = visits or self.calibrate(queries, count).widths
        depth = len(self._tiers) + 1
        widths = widths if isinstance(widths, Sequence) else [widths] * depth
        if len(widths) != depth:
            raise ConfigurationError(
                f"give one number of visits, or one for each of the {depth} tiers"
            )
        return self._descend(self._queries(queries), count, widths)

    def _descend(
        self, queries: DataFrame, count: int, widths: Sequence[int]
    ) -> DataFrame:
        """Run the beam search through one tier per entry in `widths` and return each query with its `queue`."""
        top_tree, dimensions = self._top, self._dimensions
        bins = np.zeros(len(top_tree.children), _BIN_DTYPE)
        sizes = self._top_sizes.tolist()
        bins["leaf"], bins["size"] = lengths_to_offsets(self._top_sizes)[:-1], sizes

        def build_initial_queue(query: np.ndarray) -> bytes:
            priority = _priority(top_tree.centres, top_tree.promise, query)
            non_empty = (node for node in top_tree.best_bins(priority) if sizes[node])
            nodes = list(islice(non_empty, widths[0]))
            while (queue := bins.take(nodes))["size"].sum() <= count and (
                node := next(non_empty, None)
            ) is not None:
                nodes.append(node)
            queue["priority"] = priority.take(nodes)
            return queue.tobytes()

        @F.arrow_udf("binary")
        def build_initial_queues(batch: pa.Array) -> pa.Array:
            return pa.array(
                map(build_initial_queue, _to_matrix(batch, dimensions)), pa.binary()
            )

        query_queues = repartition_evenly(queries, "vec_id").withColumn(
            "queue", build_initial_queues("vector")
        )
        for tier, width in zip(self._tiers, widths[1:]):
            query_queues = queries.join(
                self._next_queues(query_queues, tier, width, count), "vec_id"
            )
        return query_queues

    def _next_queues(
        self, query_queues: DataFrame, tier: DataFrame, width: int, count: int
    ) -> DataFrame:
        """Advance each query's `queue` one tier: expand each bin in the shard where it starts, then merge the results."""

        @F.arrow_udf("binary")
        def merge_queues(batch: pa.Array) -> pa.Array:
            queues = (
                np.frombuffer(b"".join(parts), _BIN_DTYPE)
                for parts in batch.to_pylist()
            )
            return pa.array(
                [_head(queue, width, count) for queue in queues], pa.binary()
            )

        partial_queues = self._meet(
            self._probes(query_queues, whole_bins=False),
            tier.withColumn("shard", self._shard(F.col("parent"))),
            lambda shard_probes, leaves: _expand_bins(
                shard_probes, leaves, width, count
            ),
            "vec_id long, queue binary",
        )
        grouped_queues = partial_queues.groupBy("vec_id").agg(
            F.collect_list("queue").alias("parts")
        )
        return grouped_queues.select("vec_id", merge_queues("parts").alias("queue"))

    def _probes(self, query_queues: DataFrame, whole_bins: bool) -> DataFrame:
        """Explode each query into one row per `shard`, with that shard's part of its `queue`.

        A bin is routed to every shard it spans if `whole_bins` is set, and otherwise only to the first.
        """
        shard_rows = self._shard_rows

        def split_by_shard(queue: np.ndarray) -> list[dict]:
            queue = queue[queue["leaf"].argsort()]
            first = queue["leaf"] // shard_rows
            last = (
                (queue["leaf"] + queue["size"] - 1) // shard_rows
                if whole_bins
                else first
            )
            shards, offsets = np.unique(
                _expand_ranges(first, last - first + 1), return_index=True
            )
            parts = np.split(np.repeat(queue, last - first + 1), offsets[1:])
            return [
                {"shard": shard, "queue": part.tobytes()}
                for shard, part in zip(shards, parts)
            ]

        @F.arrow_udf("array<struct<shard: long, queue: binary>>")
        def split_queues(queues: pa.Array) -> pa.Array:
            probe_type = pa.struct({"shard": pa.int64(), "queue": pa.binary()})
            return pa.array(
                map(split_by_shard, _unpack_queues(queues)), pa.list_(probe_type)
            )

        # An inner explode would make Spark filter out empty lists first, computing every query's queue twice.
        return query_queues.withColumn("stops", split_queues("queue")).select(
            "vec_id", "vector", F.inline_outer("stops")
        )

    def _meet(
        self, probes: DataFrame, indexed: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup probes and indexed rows by shard, and apply `func(probes, rows)` to every probed shard.

        Hot shards are salted and replicated once per `shard_rows` probes, so the extra rows stay bounded by the probes.
        """
        probes = materialize(probes)
        block_counts = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / self._shard_rows).alias("blocks")
            )
        )
        salted_probes = probes.join(block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
        )
        indexed = indexed.join(block_counts.toDF("shard", "copies"), "shard")
        indexed = indexed.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        return (
            salted_probes.groupBy("shard", "block")
            .cogroup(indexed.groupBy("shard", "block"))
            .applyInArrow(func, schema)
        )
