"""Near-duplicate detection with circulant MinHash (Li and Li, 2022), LSH banding and exact verification.

1. Compute each set's signature from two permutations: one shuffles the shingles, and the other ranks
   them, shifted by one more position for each coordinate. Each band of the signature hashes to a bucket.
2. Verify each set that shares a bucket against one pivot, the most central set in its buckets.
   This resolves a cluster of near duplicates with one comparison per member, regardless of its size.
3. Verify buckets that still contain multiple clusters pairwise, in tiles of bounded size.
   In large buckets, first prune the sets with too many unique shingles to meet the threshold.

Bucket sizes are not capped, and every edge is verified on the full sets of 64-bit shingle hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.batches import Words, is_space, mix64, to_byte_buffer, slice_batches
from pollcrew.llm.frames import select_id_and_text, limit_arrow_batch_size, materialize
from pollcrew.relational.components import connected_components
from pollcrew.relational.lookup import lookup_join
from pollcrew.session import persistent_results_scope, temporary_results_scope

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Average number of shingles per tile side. Each set adds `_SET_WEIGHT` of overhead, which also bounds the set count.
TILE_WEIGHT = 400_000
_SET_WEIGHT = 300
_MATRIX_COLUMNS = 1024
# Bucket size at which counting each set's unique shingles becomes cheaper than pairwise comparison.
LARGE_BUCKET_SIZE = 256

_UNIVERSE_BITS = 20
_SHINGLES_PER_STEP = 128
_MEMBERSHIPS_PER_FILE = 200_000


@dataclass(frozen=True)
class CirculantHash:
    """MinHash signatures of length `bands * rows`. The defaults miss 1 in 3 million pairs of similarity 0.8."""

    bands: int = 64
    rows: int = 7
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two permutations of the shingle universe: the initial shuffle and the ranking."""
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(1 << _UNIVERSE_BITS).astype("int32") for _ in range(2)
        )

    def signatures(
        self, sets: list[np.ndarray], initial_perm: np.ndarray, rank_perm: np.ndarray
    ) -> np.ndarray:
        """Return one signature per set, where coordinate k is its minimum rank after a circular shift by k.

        A shingle's ranks under all shifts are contiguous, so they are read from a sliding window, not computed.
        """
        length = self.bands * self.rows
        shifted = sliding_window_view(
            np.concatenate([rank_perm, rank_perm[: length - 1]]), length
        )
        signatures = np.full((len(sets), length), len(rank_perm), dtype="int32")
        for signature, shingles in zip(signatures, sets):
            indices = initial_perm[shingles % len(initial_perm)]
            for start in range(0, len(indices), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shifted[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and band, hashed from the band's number and coordinates."""
        keys = mix64(np.arange(1, self.bands + 1, dtype="uint64"))
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows].astype("uint64"))
        return keys.view("int64")


def distinct_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    hashes, bounds = Words(data, offsets, ~is_space(data)).shingle_hashes(width)
    sorted_hashes = (
        np.sort(hashes[start:end].view("int64")) for start, end in pairwise(bounds)
    )
    return [
        np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        for shingles in sorted_hashes
    ]


def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    hasher: CirculantHash = CirculantHash(),
    tile_weight: int = TILE_WEIGHT,
    crowded_bucket: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Text is split on ASCII whitespace, and A-Z are lowercased. Documents match if their sets of `width`-word
    shingles meet the Jaccard `threshold`; a shorter text is a single shingle. `component_id` is the smallest id in
    the connected component, and that document is kept. `tile_weight` and `crowded_bucket` only affect performance.

    A null, empty or blank text has no shingles, matches nothing and is kept. Duplicate rows get the same
    result. A null id never represents a group that has a non-null id. Other columns are ignored, and
    an empty input gives an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "a shingle has at least one word, and the threshold lies above 0 and up to 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("text_key", F.unhex(F.md5("text")))
    with temporary_results_scope(docs.sparkSession):
        sets = materialize(_compute_signatures(texts, width, hasher))
        verifier = CandidateVerifier(texts, sets, width, _Threshold.of(threshold))
        components = connected_components(verifier.links(tile_weight, crowded_bucket))
        labelled = sets.drop("buckets").join(
            components.toDF("set_id", "group"), "set_id", "left"
        )
        labelled = materialize(
            labelled.withColumn("group", F.coalesce("group", "set_id"))
        )
        min_doc_ids = labelled.groupBy("group").agg(F.min("doc_id").alias("leader"))
        with persistent_results_scope():
            grouped = materialize(
                lookup_join(labelled, min_doc_ids, ["group"]).select(
                    "text_key", "size", "leader"
                )
            )
    result = lookup_join(texts.drop("text"), grouped, ["text_key"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("leader"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@dataclass(frozen=True)
class _Threshold:
    """Minimum Jaccard similarity, stored as the fraction `shared / total` to avoid rounding errors."""

    shared: int
    total: int

    @classmethod
    def of(cls, threshold: float) -> "_Threshold":
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        return overlap * self.total >= (size + other_size - overlap) * self.shared

    def largest_partner(self, max_overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match one of this `size`, sharing up to `max_overlap` shingles."""
        return F.floor(max_overlap * (self.total + self.shared) / self.shared) - size


def _compute_signatures(
    texts: DataFrame, width: int, hasher: CirculantHash
) -> DataFrame:
    """Return one row per distinct text with `set_id`, `text_key`, its smallest `doc_id`, `size` and `buckets`."""
    permutations = texts.sparkSession.sparkContext.broadcast(hasher.permutations())

    def hash_batches(batches):
        for batch in slice_batches(batches):
            sets = distinct_shingles(batch["text"], width)
            keys = hasher.buckets(hasher.signatures(sets, *permutations.value))
            buckets = pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * hasher.bands, keys.ravel()
            )
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(map(len, sets), pa.int64())
            )
            yield with_size.append_column("buckets", buckets)

    return (
        texts.mapInArrow(
            hash_batches, "doc_id long, text_key binary, size long, buckets array<long>"
        )
        .groupBy("text_key", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


class CandidateVerifier:
    """Exact Jaccard verification of candidate sets that share an LSH bucket."""

    def __init__(
        self, texts: DataFrame, sets: DataFrame, width: int, threshold: _Threshold
    ):
        self._threshold = threshold
        exploded = sets.filter(F.col("size") > 0).select(
            "set_id", F.explode("buckets").alias("bucket")
        )
        shared = materialize(
            exploded.groupBy("bucket")
            .agg(F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
        )
        n_memberships = shared.agg(F.sum("holders")).first()[0] or 0
        self._files = max(
            sets.sparkSession.sparkContext.defaultParallelism,
            n_memberships // _MEMBERSHIPS_PER_FILE,
        )
        self._members = materialize(
            lookup_join(exploded, shared, ["bucket"], "inner").repartition(
                self._files, "set_id"
            )
        )
        pivots = self._stored(self._pivots())
        self._shingles = materialize(
            _packed_shingles(texts, sets.join(pivots, "set_id", "left_semi"), width)
        )
        self._tried = materialize(self._against_pivots(pivots))

    def links(self, tile_weight: int, crowded_bucket: int) -> DataFrame:
        """Return enough verified edges between candidate sets to preserve their connected components."""
        threshold = self._threshold
        assignments = lookup_join(
            self.seats(tile_weight, crowded_bucket), self._shingles, ["set_id"], "inner"
        )
        tiles = assignments.groupBy("host", "guest", "host_block", "guest_block")
        tile_edges = tiles.applyInArrow(
            lambda tile: _spanning_edges(tile, threshold), "set_id long, pivot long"
        )
        return (
            self._tried.filter("linked")
            .select("set_id", "pivot")
            .union(tile_edges)
            .repartition(self._files)
        )

    def seats(self, tile_weight: int, crowded_bucket: int) -> DataFrame:
        """Assign sets to tiles for pairwise comparison.

        Each pivot defines two groups (`party`): its matched sets and its unmatched sets. When two groups
        share buckets, or an unmatched group shares them internally, the sets in those buckets are hashed
        into blocks. A tile pairs one block of the left (`host`) group with one of the right (`guest`) group.
        """
        groups = self._tried.select(
            "set_id",
            "size",
            "linked",
            (2 * F.col("pivot") + F.col("linked").cast("int")).alias("party"),
        )
        pending = _filter_unresolved_buckets(
            self._members.join(groups, "set_id")
        ).groupBy(*groups.columns)
        sets = self._stored(
            pending.agg(
                F.max("holders").alias("fullest"),
                F.collect_list("bucket").alias("buckets"),
            )
        )
        if (
            large_bucket_sets := sets.filter(F.col("fullest") >= crowded_bucket)
        ).isEmpty():
            members = _explode_buckets(sets)
        else:
            members = self._without_hopeless(
                self._stored(
                    sets.join(self._reaches(large_bucket_sets), "set_id", "left")
                )
            )

        group, pair = F.col("party"), ["host", "guest"]
        pair_sets = self._stored(self._meetings(members))
        weights = {
            side: F.sum(F.when(group == F.col(side), F.col("size") + _SET_WEIGHT))
            for side in pair
        }
        blocks = pair_sets.groupBy(*pair).agg(
            *(F.ceil(weights[side] / tile_weight).alias(f"{side}s") for side in pair)
        )
        return _assign_to_tiles(lookup_join(pair_sets, blocks, pair))

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Return one row per set and group pair (`host`, `guest`) that the set is compared in.

        Pairing is done at the group level. A group with at least half of its sets in a bucket shared with
        another is included in full, so a large cluster is listed once per pair rather than once per pair and bucket.
        """
        group, other = F.col("party"), F.col("other")
        sets = members.select("set_id", "size", group).distinct()
        counts = self._stored(
            members.groupBy("bucket", group, "linked").agg(
                F.count("*").alias("present")
            )
        )
        group_sizes = sets.groupBy(group).agg(F.count("*").alias("strength"))
        group_pairs = self._stored(
            lookup_join(
                lookup_join(counts, group_sizes, ["party"]),
                _select_bucket_groups(counts),
                ["bucket"],
                "inner",
            )
            .filter((group != other) | (~F.col("linked") & (F.col("present") > 1)))
            .select(
                "bucket",
                group,
                other,
                (2 * F.col("present") >= F.col("strength")).alias("is_whole"),
            )
        )
        full_pairs = group_pairs.filter("is_whole").select(group, other).distinct()
        partial_pairs = lookup_join(
            group_pairs, full_pairs, ["party", "other"], "left_anti"
        )
        columns = (
            "set_id",
            "size",
            group,
            F.least(group, other).alias("host"),
            F.greatest(group, other).alias("guest"),
        )
        partial_sets = (
            lookup_join(members, partial_pairs, ["bucket", "party"], "inner")
            .select(*columns)
            .distinct()
        )
        return (
            lookup_join(sets, full_pairs, ["party"], "inner")
            .select(*columns)
            .union(partial_sets)
        )

    def _without_hopeless(self, sets: DataFrame) -> DataFrame:
        """Explode sets by bucket. Where every `reach` in a bucket is known, prune sets that fail the size bounds."""
        size = F.col("size")
        max_size = F.col("reach")
        members = _explode_buckets(sets)
        bounds = members.groupBy(F.col("bucket").alias("limited")).agg(
            F.every(max_size.isNotNull()).alias("is_known"),
            F.min(F.when(max_size > 0, size)).alias("smallest"),
            F.max(max_size).alias("widest"),
        )
        can_prune = (F.col("bucket") == F.col("limited")) & (
            (size > F.col("widest")) | (max_size < F.col("smallest"))
        )
        return self._stored(
            members.join(
                self._stored(bounds.filter("is_known")), can_prune, "left_anti"
            )
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow DataFrame, with a file count sized for the shared buckets rather than the corpus."""
        return materialize(df.coalesce(self._files))

    def _pivots(self) -> DataFrame:
        """Select each set's `pivot`: the set in its buckets, itself included, with the largest total bucket size."""
        ranks = self._members.groupBy("set_id").agg(
            F.struct(F.sum("holders"), "set_id").alias("rank")
        )
        max_ranks = (
            self._members.join(ranks, "set_id")
            .groupBy("bucket")
            .agg(F.max("rank").alias("rank"))
        )
        candidates = lookup_join(self._members, max_ranks, ["bucket"])
        return candidates.groupBy("set_id").agg(F.max("rank")["set_id"].alias("pivot"))

    def _against_pivots(self, pivots: DataFrame) -> DataFrame:
        """Return each set's `size`, whether it matches its `pivot` (`linked`), and its `extra` non-pivot shingles."""
        threshold = self._threshold

        def compare_batches(batches):
            for batch in batches:
                sets, pivot_sets = _unpack_shingles(
                    batch["shingles"]
                ), _unpack_shingles(batch["centre"])
                diffs = list(map(_set_difference, sets, pivot_sets))
                size, pivot_size, diff_size = (
                    np.fromiter(map(len, xs), "int64")
                    for xs in (sets, pivot_sets, diffs)
                )
                is_match = threshold.is_met(size - diff_size, size, pivot_size)
                result_columns = {
                    "size": size,
                    "linked": is_match,
                    "extra": pa.array(diffs, pa.list_(pa.int64())),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in ("set_id", "pivot")} | result_columns
                )

        pairs = lookup_join(
            pivots.join(self._shingles, "set_id"),
            self._shingles.toDF("pivot", "centre"),
            ["pivot"],
        )
        return pairs.mapInArrow(
            compare_batches,
            "set_id long, pivot long, size long, linked boolean, extra array<long>",
        )

    def _reaches(self, sets: DataFrame) -> DataFrame:
        """Compute each set's `reach`: the maximum size of a match within `sets`, given the shingles unique to it.

        Every shingle of a set is in either its pivot or its `extra` column, so only those are counted.
        """
        compared = self._tried.join(sets, "set_id", "left_semi")
        pivots = self._shingles.join(
            compared.select(F.col("pivot").alias("set_id")).distinct(),
            "set_id",
            "left_semi",
        )

        def unpack(batches):
            for batch in batches:
                yield pa.record_batch(
                    {
                        "extra": pa.array(
                            _unpack_shingles(batch["shingles"]), pa.list_(pa.int64())
                        )
                    }
                )

        shingles = compared.select("set_id", "extra").unionByName(
            pivots.mapInArrow(unpack, "extra array<long>"), True
        )
        unique_counts = (
            shingles.select("set_id", F.explode("extra").alias("shingle"))
            .groupBy("shingle")
            .agg(F.when(F.count("*") == 1, F.max("set_id")).alias("set_id"))
            .groupBy("set_id")
            .agg(F.count("*").alias("private"))
        )
        size, threshold = F.col("size"), self._threshold
        max_overlap = size - F.coalesce("private", F.lit(0))
        max_size = F.when(
            threshold.is_met(max_overlap, size, max_overlap),
            threshold.largest_partner(max_overlap, size),
        )
        return compared.join(unique_counts, "set_id", "left").select(
            "set_id", max_size.otherwise(0).alias("reach")
        )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.withColumn("bucket", F.explode("buckets")).drop("buckets", "fullest")


def _select_bucket_groups(group_counts: DataFrame) -> DataFrame:
    return group_counts.select("bucket", F.col("party").alias("other"))


def _packed_shingles(texts: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return each set's `shingles` as packed hashes. Adding the id to the join key filters out duplicate texts."""

    def pack(batches):
        for batch in slice_batches(batches):
            packed = [
                shingles.tobytes()
                for shingles in distinct_shingles(batch["text"], width)
            ]
            yield pa.record_batch(
                {"set_id": batch["set_id"], "shingles": pa.array(packed, pa.binary())}
            )

    keys = ["text_key", F.xxhash64("doc_id").alias("id_key")]
    joined = lookup_join(
        texts.select("text", *keys),
        sets.select("set_id", *keys),
        ["text_key", "id_key"],
        "inner",
    )
    return (
        joined.select("set_id", "text")
        .dropDuplicates(["set_id"])
        .mapInArrow(pack, "set_id long, shingles binary")
    )


def _unpack_shingles(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles.as_buffer(), "int64") for shingles in packed]


def _set_difference(shingles: np.ndarray, others: np.ndarray) -> np.ndarray:
    return shingles[others.take(others.searchsorted(shingles), mode="clip") != shingles]


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets whose sets do not all match the same pivot."""
    is_resolved = F.every("linked") & (F.min("party") == F.max("party"))
    unresolved = (
        members.groupBy("bucket")
        .agg(is_resolved.alias("is_settled"))
        .filter(~F.col("is_settled"))
    )
    return lookup_join(members, unresolved, ["bucket"], "left_semi")


def _assign_to_tiles(pair_sets: DataFrame) -> DataFrame:
    """Replicate each set to one tile per block of the other side. Self-pairs use only the upper triangle."""
    is_left = F.col("party") == F.col("host")
    is_right = F.col("party") == F.col("guest")
    n_own_blocks = F.when(is_left, F.col("hosts")).otherwise(F.col("guests"))
    n_other_blocks = F.when(is_left, F.col("guests")).otherwise(F.col("hosts"))
    own = F.pmod(F.xxhash64("set_id"), n_own_blocks)
    other = F.col("other_block")
    on_left = is_left & (~is_right | (own <= other))
    on_right = is_right & (~is_left | (own >= other))
    return pair_sets.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    ).select(
        "set_id",
        "host",
        "guest",
        F.when(on_left, own).otherwise(other).alias("host_block"),
        F.when(on_left, other).otherwise(own).alias("guest_block"),
        on_left.alias("is_host"),
        on_right.alias("is_guest"),
    )


def _spanning_edges(tile: pa.Table, threshold: _Threshold) -> pa.Table:
    """Compare a tile's left and right sets, and return an edge from each non-root set to its component's root."""
    sets = _unpack_shingles(tile["shingles"])
    sizes = np.fromiter(map(len, sets), "int64")
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_host", "is_guest")
    )
    parent = np.arange(len(sets))
    if len(left) and len(right):
        overlap = _intersection_sizes([sets[i] for i in left], [sets[j] for j in right])
        left_idx, right_idx = np.nonzero(
            threshold.is_met(overlap, sizes[left, None], sizes[right])
        )
        while (
            (left_roots := parent[left[left_idx]])
            != (right_roots := parent[right[right_idx]])
        ).any():
            np.minimum.at(
                parent,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
    ids = tile["set_id"]
    return pa.table({"set_id": ids, "pivot": ids.take(parent)}).filter(
        parent != np.arange(len(sets))
    )


def _intersection_sizes(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices over shingles found on both sides."""
    shared = np.intersect1d(np.concatenate(left_sets), np.concatenate(right_sets))

    def iter_incidence_matrices(sets: list[np.ndarray]):
        shingles = np.concatenate(sets)
        order = shingles.argsort()
        shingles = shingles[order]
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        for start in range(0, len(shared), _MATRIX_COLUMNS):
            chunk = shared[start : start + _MATRIX_COLUMNS]
            span = slice(
                shingles.searchsorted(chunk[0]),
                shingles.searchsorted(chunk[-1], "right"),
            )
            columns = chunk.searchsorted(shingles[span])
            is_shared = chunk[columns] == shingles[span]
            matrix = np.zeros((len(sets), len(chunk)), dtype="float32")
            matrix[rows[span][is_shared], columns[is_shared]] = 1
            yield matrix

    overlap = np.zeros((len(left_sets), len(right_sets)), dtype="int64")
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left_sets), iter_incidence_matrices(right_sets)
    ):
        overlap += (left_matrix @ right_matrix.T).astype("int64")
    return overlap
