"""An exact Jaccard self-join on word shingles, using the size-aware approach of Deng, Tao and Li (2018).

1. Identical texts are deduplicated into one set. Each set's shingles are ordered from rare to common,
   and only a prefix is indexed: two matching sets must share shingles in their prefixes.
2. Sets are clustered by posting list and packed into blocks of bounded size. In a multi-block cluster,
   sets connected to the pivot form a family, whose members need not be compared with each other.
3. Small sets generate candidates from every pair of their prefix shingles. Large sets scan the posting
   lists of single shingles and count overlaps. The size boundary minimizes the combined cost.
4. Candidate blocks are grouped into tiles of bounded size, with one row of parity sketches per block.
   Only sets that pass a tile's sketch filter have their text shuffled to it for exact comparison.

Shingles are compared by 58-bit hashes. No step introduces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from pollcrew.errors import ConfigurationError
from pollcrew.llm.batches import Words, is_space, to_byte_buffer, slice_batches
from pollcrew.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    restore_columns,
    stash_columns,
    materialize,
)
from pollcrew.llm.parity import difference_lower_bounds, parity_sketch
from pollcrew.relational.components import connected_components
from pollcrew.relational.grouping import top_n_per_group
from pollcrew.relational.lookup import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Average shingles per block. Each set adds `_SET_WEIGHT` of overhead, which also bounds the sets per block.
BLOCK_WEIGHT = 200_000
_SET_WEIGHT = 400

_HASH_BITS = 58
# Number of one-byte slots in the shingle frequency table, independent of corpus size.
_SLOTS = 1 << 22
# For every this many shingles in a set, its prefix length and required prefix overlap grow by one.
_SHINGLES_PER_WITNESS = 40
# Shorter posting lists are skipped when reassigning sets to the majority cluster.
_LONG_POSTING_LIST_SIZE = 32
_CANDIDATES_PER_PARTITION = 2000
_TILE_COLUMNS = 2048


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce(F.make_valid_utf8("text"), F.lit(""))))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted hashes.

    A text with fewer than `width` words has one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and A-Z are lowercased.
    """
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    hashes, bounds = Words(data, offsets, ~is_space(data)).shingle_hashes(width)
    hashes = (hashes >> (64 - _HASH_BITS)).view("int64")
    for start, end in pairwise(bounds):
        sorted_hashes = np.sort(hashes[start:end])
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


@dataclass(frozen=True)
class _Similarity:
    """Jaccard similarity on `width`-word shingles, with the threshold given as the fraction `shared / of`."""

    width: int
    shared: int
    of: int

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set needs for a match, which is also the minimum size of a matching set."""
        return F.ceil(size * self.shared / self.of)

    def prefix_length(self, size: int) -> int:
        """Return a length covering the first `2 + size // _SHINGLES_PER_WITNESS` shingles shared with any match."""
        return (
            size * (self.of - self.shared) // self.of
            + 2
            + size // _SHINGLES_PER_WITNESS
        )

    def witnesses(self, size: Column) -> Column:
        """Return the minimum overlap between a set's prefix and the prefix of any matching set."""
        overlap = self.least_overlap(size)
        return F.least(overlap, 2 + F.floor(overlap / _SHINGLES_PER_WITNESS))

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a match whose required prefix overlap includes the shingle at `position`."""
        unshared = F.greatest(
            position - 1 - F.floor(size / _SHINGLES_PER_WITNESS), F.lit(0)
        )
        return F.floor((size - unshared) * (self.shared + self.of) / self.shared) - size

    def hopeful_in(self, tile: pa.Table) -> pa.Table:
        """Explode the `sets` of a tile's blocks, keeping those whose size and sketch allow a match in the tile."""
        blocks = tile["sets"].combine_chunks()
        ids, sizes, sketches = blocks.flatten().flatten()
        assignments = (
            tile.drop_columns("sets")
            .take(pc.list_parent_indices(blocks))
            .append_column("set_id", ids)
        )
        hosts, guests = (
            np.flatnonzero(assignments[side].to_numpy())
            for side in ("is_host", "is_guest")
        )
        host_sizes = sizes.to_numpy()[hosts, None]
        guest_sizes = sizes.to_numpy()[guests]

        min_diff = difference_lower_bounds(
            sketches.take(hosts).to_pylist(), sketches.take(guests).to_pylist()
        )
        min_diff = np.maximum(min_diff, abs(host_sizes - guest_sizes))
        is_candidate = min_diff * (self.of + self.shared) <= (
            host_sizes + guest_sizes
        ) * (self.of - self.shared)
        is_candidate &= hosts[:, None] != guests
        return assignments.take(
            np.union1d(
                hosts[is_candidate.any(axis=1)], guests[is_candidate.any(axis=0)]
            )
        )

    def forest_of(self, tile: pa.Table) -> pa.Table:
        """Map each non-root set in a tile to its root: the first set in its component, with guests sorted first."""
        tile = tile.sort_by("is_host")
        edges = np.stack(self.links_in(tile)[:2])
        root = np.arange(len(tile))
        while ((edge_roots := root[edges])[0] != edge_roots[1]).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        ids = tile["set_id"]
        return pa.table({"set_id": ids, "root": ids.take(root)}).filter(
            root != np.arange(len(tile))
        )

    def links_in(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching host-guest pair in a tile once: both row indices, intersection size and union size."""
        sets = list(shingle_sets(tile["text"].combine_chunks(), self.width))
        sizes = np.array([len(shingles) for shingles in sets])
        is_host = tile["is_host"].to_numpy()
        is_guest = tile["is_guest"].to_numpy()
        hosts = np.flatnonzero(is_host)
        guests = np.flatnonzero(is_guest)

        shingles = np.concatenate(sets)
        order = shingles.argsort()
        rows = np.repeat(np.arange(len(sets)), sizes)[order]
        columns = np.cumsum(np.diff(shingles[order], prepend=-1) != 0)
        present_by_side = [
            np.bincount(columns, side[rows]) > 0 for side in (is_host, is_guest)
        ]
        is_shared = present_by_side[0] & present_by_side[1] & (np.bincount(columns) > 1)
        rows, columns = (
            rows[is_shared[columns]],
            (is_shared.cumsum() - 1)[columns[is_shared[columns]]],
        )

        intersection = np.zeros((len(hosts), len(guests)), dtype="int64")
        for column_offset in range(0, is_shared.sum(), _TILE_COLUMNS):
            start, end = np.searchsorted(
                columns, [column_offset, column_offset + _TILE_COLUMNS]
            )
            incidence = np.zeros(
                (len(sets), columns[end - 1] - column_offset + 1), dtype="float32"
            )
            incidence[rows[start:end], columns[start:end] - column_offset] = 1
            intersection += (incidence[hosts] @ incidence[guests].T).astype("int64")

        union = sizes[hosts, None] + sizes[guests] - intersection
        is_canonical_pair = ~is_host[guests] | (hosts[:, None] < guests)
        host_idx, guest_idx = np.nonzero(
            is_canonical_pair & (self.of * intersection >= self.shared * union)
        )
        return (
            hosts[host_idx],
            guests[guest_idx],
            intersection[host_idx, guest_idx],
            union[host_idx, guest_idx],
        )


class JaccardJoin:
    """Find all matching document pairs: those whose `width`-word shingle sets reach the Jaccard `threshold`.

    A null, empty or blank text has no shingles and matches nothing. Every row is a document, so
    repeated rows are duplicates of each other. Only `doc_id` and `text` are used for matching.
    `boundary`, the minimum size of a large set, is chosen by estimated cost unless specified.
    Neither it nor `block_weight` changes the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        boundary: int | None = None,
        block_weight: int = BLOCK_WEIGHT,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ConfigurationError(
                "a shingle has at least one word, and the threshold lies above 0 and up to 1"
            )
        limit_arrow_batch_size(docs.sparkSession)
        self._docs = docs
        self._boundary = boundary
        self._block_weight = block_weight
        self._similarity = _Similarity(
            width, *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        self._sets = materialize(self._distinct_sets())
        candidates = materialize(self._sets_with_shared_prefix())
        self._parts = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            candidates.count() // _CANDIDATES_PER_PARTITION,
        )
        self._suspects = self._settled(_reassign_to_majority_cluster(candidates))
        texts = materialize(self._texts_of_suspects())
        self._texts = texts.drop("sketch").dropDuplicates(["set_id"])
        self._sketches = texts.select("set_id", "sketch").dropDuplicates(["set_id"])

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct texts: `doc_id`, `other_id`, and the `intersection` and `union` sizes.

        Each text is represented by its smallest document id, and the smaller id comes first. Unlike
        `groups`, this requires a pairwise comparison within each family of near-duplicates.
        """
        similarity = self._similarity

        def find_matches(tile: pa.Table) -> pa.Table:
            hosts, guests, overlap, union = similarity.links_in(tile)
            ids = tile["doc_id"]
            return pa.table(
                {
                    "one": ids.take(hosts),
                    "two": ids.take(guests),
                    "intersection": overlap,
                    "union": union,
                }
            )

        matches = self._tiles().applyInArrow(
            find_matches, "one long, two long, intersection long, union long"
        )
        ordered_ids = F.least("one", "two").alias("doc_id"), F.greatest(
            "one", "two"
        ).alias("other_id")
        return matches.select(*ordered_ids, "intersection", "union")

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with its number of matching documents, `n_links`. Costs as much as `pairs`."""
        similarity = self._similarity

        def count_matches(tile: pa.Table) -> pa.Table:
            edges = np.stack(similarity.links_in(tile)[:2])
            match_counts = np.zeros(len(tile), dtype="int64")
            np.add.at(
                match_counts,
                edges.ravel(),
                tile["copies"].to_numpy()[edges[::-1].ravel()],
            )
            return pa.table({"set_id": tile["set_id"], "links": match_counts})

        counts = (
            self._tiles()
            .applyInArrow(count_matches, "set_id long, links long")
            .groupBy("set_id")
            .sum("links")
        )
        exact_duplicate_count = F.when(
            F.col("size") > 0, F.col("copies") - 1
        ).otherwise(0)
        texts = self._sets.join(counts.toDF("set_id", "links"), "set_id", "left")
        return self._by_document(
            texts,
            (F.coalesce("links", F.lit(0)) + exact_duplicate_count).alias("n_links"),
        )

    def groups(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `component_id` and component size, `group_size`.

        `component_id` is the smallest id in the connected component, or null if all its ids are null.
        """
        docs = self._by_document(
            self._grouped_texts(),
            F.col("size").alias("n_shingles"),
            "component_id",
            "group_size",
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        return docs.withColumn("component_id", component_id)

    def without_near_duplicates(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the smallest id per group and preserving all columns."""
        duplicates = (
            self._grouped_texts()
            .filter(F.col("group_size") > 1)
            .select("text_key", "component_id", "leads")
        )
        rows = stash_columns(self._docs, text_key=_text_key(), doc_id=F.col("doc_id"))
        rows = rows.join(materialize(duplicates), "text_key", "left")
        canonical = rows.filter(
            F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
        canonical = top_n_per_group(
            canonical,
            ["text_key"],
            [F.xxhash64(F.struct("*").cast("string"))],
            1,
            "place",
        )
        return restore_columns(rows.filter(F.col("leads").isNull())).union(
            restore_columns(materialize(canonical))
        )

    def _settled(self, df: DataFrame) -> DataFrame:
        """Materialize `df` with a partition count sized for the candidate sets rather than the whole corpus."""
        return materialize(df.coalesce(self._parts))

    def _by_document(self, texts: DataFrame, *columns: Column | str) -> DataFrame:
        doc_keys = self._docs.select(
            F.col("doc_id").cast("long"), _text_key().alias("text_key")
        )
        return lookup_join(
            doc_keys, texts.select("text_key", *columns), ["text_key"]
        ).drop("text_key")

    def _commonness(self) -> np.ndarray:
        """Estimate the log frequency of recurring shingles for each hash slot.

        A shingle is counted only where several documents in a batch share it, which finds frequent
        shingles without a full shuffle. The resulting order affects performance, not the matches.
        """
        width = self._similarity.width

        def count_recurring(batches):
            counts = np.zeros(_SLOTS, dtype="int64")
            for batch in slice_batches(batches):
                shingles = np.sort(
                    np.concatenate(list(shingle_sets(batch["text"], width)))
                )
                np.add.at(
                    counts, shingles[2:][shingles[2:] == shingles[:-2]] % _SLOTS, 1
                )
            slots = np.flatnonzero(counts)
            yield pa.record_batch({"slot": slots, "count": counts[slots]})

        slot_counts = self._docs.select("text").mapInArrow(
            count_recurring, "slot long, count long"
        )
        level = F.least(F.floor(F.log2(F.sum("count"))) + 1, F.lit(31)).cast("byte")
        slot_levels = slot_counts.groupBy("slot").agg(level.alias("level")).toArrow()
        levels = np.zeros(_SLOTS, dtype="int8")
        levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
        return levels

    def _distinct_sets(self) -> DataFrame:
        """Return each distinct text's `set_id`, `text_key`, smallest `doc_id`, `copies`, `size`, `prefix`, `sketch`."""
        similarity = self._similarity
        levels = self._docs.sparkSession.sparkContext.broadcast(self._commonness())

        def compute_prefixes(batches):
            for batch in slice_batches(batches):
                sizes, prefixes, sketches = [], [], []
                for shingles in shingle_sets(batch["text"], similarity.width):
                    ranked = np.sort(
                        levels.value[shingles % _SLOTS].astype("int64") << _HASH_BITS
                        | shingles
                    )
                    sizes.append(len(ranked))
                    prefixes.append(ranked[: similarity.prefix_length(len(ranked))])
                    sketches.append(parity_sketch(shingles))
                with_sizes = batch.drop_columns("text").append_column("size", sizes)
                yield with_sizes.append_column(
                    "prefix", pa.array(prefixes)
                ).append_column("sketch", pa.array(sketches))

        first_value_aggs = (F.first(name).alias(name) for name in ("prefix", "sketch"))
        return (
            select_id_and_text(self._docs)
            .withColumn("text_key", _text_key())
            .mapInArrow(
                compute_prefixes,
                "doc_id long, text_key binary, size long, prefix array<long>, sketch binary",
            )
            .groupBy("text_key", "size")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *first_value_aggs,
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    def _sets_with_shared_prefix(self) -> DataFrame:
        """Return the candidate sets, whose prefixes share enough shingles with other prefixes to allow a match.

        `shared` lists those shingles in order. The one with the longest posting list is the cluster key, `crowd`.
        """
        postings = self._sets.select(
            "set_id", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        counts = materialize(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
        )
        return (
            postings.join(counts, "shingle")
            .groupBy("set_id", "size")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "shingle", "holders"))
                ).alias("shared"),
                F.max(F.struct("holders", "shingle"))["shingle"].alias("crowd"),
            )
            .filter(F.size("shared") >= self._similarity.witnesses(F.col("size")))
        )

    def _texts_of_suspects(self) -> DataFrame:
        """Return each candidate set's `text`, `doc_id`, `copies` and `sketch`.

        Including the id in the join key excludes copies of the text that have other ids.
        """
        id_key = F.xxhash64("doc_id").alias("id_key")
        candidates = self._sets.select(
            "set_id", "doc_id", "copies", "sketch", "text_key", id_key
        )
        candidates = candidates.join(self._suspects, "set_id", "left_semi")
        docs = select_id_and_text(self._docs).select(
            "text", _text_key().alias("text_key"), id_key
        )
        return docs.join(candidates, ["text_key", "id_key"]).drop("text_key", "id_key")

    def _in_blocks(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each cluster into `blocks`, adding `block` and the mean `members` and `weight` per block."""
        cluster_stats = sets.groupBy("crowd").agg(
            F.count("*").alias("members"),
            F.sum(F.col("size") + _SET_WEIGHT).alias("weight"),
        )
        num_blocks = F.ceil(F.col("weight") / self._block_weight)
        means = {
            name: F.ceil(F.col(name) / num_blocks) for name in ("members", "weight")
        }
        block = F.xxhash64("crowd", F.pmod(F.xxhash64("set_id"), num_blocks))
        blocked = lookup_join(sets, cluster_stats, ["crowd"]).withColumns(
            {"block": block, "blocks": num_blocks, **means}
        )
        return self._settled(blocked)

    def _families(self) -> DataFrame:
        """Find the sets in multi-block clusters that connect to the cluster's pivot, their `root`, within their block.

        The pivot is the set that overlaps most with the others. Each block is compared once, with
        itself and the pivot, so the cost is linear in the size of a near-duplicate family.
        """
        multi_block = self._in_blocks(self._suspects).filter(F.col("blocks") > 1)
        score = F.aggregate(
            "shared.holders", F.lit(0.0), lambda acc, frequency: acc + frequency
        ) / F.col("size")
        pivots = multi_block.groupBy("crowd").agg(
            F.max_by("set_id", F.struct(score, "set_id")).alias("set_id")
        )
        block_pivots = lookup_join(
            multi_block.select("crowd", "block").distinct(), pivots, ["crowd"]
        )
        members = multi_block.select("set_id", "block", F.lit(True).alias("is_host"))
        members = members.union(
            block_pivots.select("set_id", "block", F.lit(False))
        ).withColumn("is_guest", F.lit(True))
        return self._settled(
            self._forest(
                lookup_join(members, self._texts, ["set_id"], "inner").groupBy("block")
            )
        )

    def _forest(self, tiles: GroupedData) -> DataFrame:
        similarity = self._similarity
        return tiles.applyInArrow(
            lambda tile: similarity.forest_of(tile), "set_id long, root long"
        )

    def _tiles(self, families: DataFrame | None = None) -> GroupedData:
        """Group texts into tiles, each pairing a host block with about one block's weight of guest blocks.

        Every match falls in exactly one tile, except for matches within one of the `families`. A `party`
        is a whole family or a single block, and each candidate party pair expands to all its block pairs.
        For near misses, such as pages from one template, only sketches are shuffled to a tile, not texts.
        """
        sets = self._suspects.withColumn("root", F.lit(None).cast("long"))
        if families is not None:
            sets = self._suspects.join(families, "set_id", "left")
        blocked = self._in_blocks(sets.withColumn("crowd", F.xxhash64("crowd", "root")))
        blocked = blocked.withColumn(
            "party", F.nvl2(F.col("root"), F.col("crowd"), F.col("block"))
        )

        blocks = blocked.select("party", "block", "weight").distinct()
        block_pairs = self._settled(
            self._meetings(blocked)
            .join(blocks.drop("weight").toDF("host_party", "host"), "host_party")
            .join(blocks.toDF("guest_party", "guest", "weight"), "guest_party")
        )
        tile_counts = block_pairs.groupBy("host").agg(
            F.ceil(F.sum("weight") / self._block_weight).alias("tiles")
        )
        assignments = (
            lookup_join(block_pairs, tile_counts, ["host"])
            .withColumn("tile", F.pmod(F.xxhash64("guest"), F.col("tiles")))
            .select(
                "host",
                "tile",
                F.posexplode(F.array("host", "guest")).alias("side", "block"),
            )
            .groupBy("host", "tile", "block")
            .agg(
                (F.min("side") == 0).alias("is_host"),
                (F.max("side") == 1).alias("is_guest"),
            )
        )
        return (
            self._hopeful(blocked, assignments)
            .join(self._texts, "set_id")
            .groupBy("host", "tile")
        )

    def _hopeful(self, blocked: DataFrame, assignments: DataFrame) -> DataFrame:
        """Expand block-to-tile `assignments` to individual sets, keeping those that may have a match in the tile."""
        similarity = self._similarity
        block_sketches = blocked.join(self._sketches, "set_id").groupBy("block")
        block_sketches = block_sketches.agg(
            F.collect_list(F.struct("set_id", "size", "sketch")).alias("sets")
        )
        tiles = (
            assignments.join(block_sketches, "block")
            .drop("block")
            .groupBy("host", "tile")
        )
        schema = "host long, tile long, is_host boolean, is_guest boolean, set_id long"
        return tiles.applyInArrow(lambda tile: similarity.hopeful_in(tile), schema)

    def _cheapest_boundary(self, blocked: DataFrame) -> int:
        """Return the set size below which enumerating subsets produces fewer rows than scanning posting lists.

        Costs are aggregated by size class, with four classes per doubling in size.
        """
        scan_cost = F.aggregate(
            "shared.holders",
            F.lit(0.0),
            lambda acc, frequency: acc + 1 + frequency / F.col("members") ** 2,
        )
        shared = F.size("shared").cast("double")
        size_classes = blocked.groupBy(F.floor(4 * F.log2("size"))).agg(
            F.sum(shared * (shared - 1) / 2).alias("subsets"),
            F.sum(scan_cost).alias("scan"),
            F.max("size").alias("size"),
        )
        return find_min_cost_boundary(
            size_classes.collect(), self._similarity.shared / self._similarity.of
        )

    def _signatures(self, boundary: int) -> Column:
        """Build a set's index entries: each `signature`, its `position`, and how many a match must share, `needed`.

        A set is indexed by single shingles if it is large, if it can match a large set, or if one
        shared shingle is enough for a match.
        """
        size, similarity = F.col("size"), self._similarity

        def make_signature(min_overlap: Column, *postings: Column) -> Column:
            key = F.xxhash64(*(posting["shingle"] for posting in postings)).alias(
                "signature"
            )
            return F.struct(
                key,
                postings[-1]["position"].alias("position"),
                min_overlap.cast("long").alias("needed"),
            )

        def make_pair_signatures(second: Column, index: Column) -> Column:
            return F.transform(
                F.slice("shared", 1, index),
                lambda first: make_signature(F.lit(1), first, second),
            )

        use_scan = (size >= similarity.least_overlap(F.lit(boundary).cast("long"))) | (
            similarity.least_overlap(size) < 2
        )
        singles = F.when(
            use_scan,
            F.transform(
                "shared",
                lambda posting: make_signature(similarity.witnesses(size), posting),
            ),
        )
        subsets = F.when(
            size < boundary, F.flatten(F.transform("shared", make_pair_signatures))
        )
        return F.flatten(F.array_compact(F.array(singles, subsets)))

    def _meetings(self, blocked: DataFrame) -> DataFrame:
        """Return the candidate `party` pairs, which share enough signatures between sets of compatible sizes.

        The side with the higher block weight is the `host_party`. A single block can be its own `guest_party`.
        """
        boundary = (
            self._cheapest_boundary(blocked)
            if self._boundary is None
            else self._boundary
        )
        max_match_size = self._similarity.largest_partner(
            F.col("size"), F.col("position")
        )
        signature_index = self._settled(
            blocked.select(
                "party", "root", "weight", "size", F.inline(self._signatures(boundary))
            )
            .groupBy("signature", "party", "weight")
            .agg(
                F.min("size").alias("smallest"),
                F.max(max_match_size).alias("reach"),
                F.min("needed").alias("needed"),
                (F.count_if(F.col("root").isNull()) > 1).alias("meets_itself"),
            )
        )
        host, guest = (
            F.struct(f"{side}.weight", f"{side}.party") for side in ("host", "guest")
        )
        size_filter = (F.col("host.smallest") <= F.col("guest.reach")) & (
            F.col("guest.smallest") <= F.col("host.reach")
        )
        return (
            signature_index.alias("host")
            .join(signature_index.alias("guest"), "signature")
            .filter(
                size_filter
                & ((host > guest) | ((host == guest) & F.col("host.meets_itself")))
            )
            .groupBy(
                F.col("host.party").alias("host_party"),
                F.col("guest.party").alias("guest_party"),
            )
            .agg(
                (
                    F.count("*") >= F.min(F.greatest("host.needed", "guest.needed"))
                ).alias("enough")
            )
            .filter("enough")
        )

    def _grouped_texts(self) -> DataFrame:
        """Return each distinct text with its `component_id`, `group_size`, and whether it is canonical, `leads`.

        Each tile emits only a spanning forest, so its output scales with the number of sets rather than pairs.
        """
        families = self._families()
        components = connected_components(
            families.union(self._forest(self._tiles(families)).coalesce(self._parts))
        )
        rank = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"
        ).alias("rank")
        texts = self._sets.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        texts = materialize(
            texts.select(
                "text_key",
                "size",
                "copies",
                rank,
                F.coalesce("component", "set_id").alias("component"),
            )
        )
        groups = texts.groupBy("component").agg(
            F.min("rank").alias("leader"),
            F.sum(F.when(F.col("size") > 0, F.col("copies")).otherwise(1)).alias(
                "group_size"
            ),
        )
        return lookup_join(texts, groups, ["component"]).withColumns(
            {
                "component_id": F.col("leader.doc_id"),
                "leads": F.col("leader.text_key") == F.col("text_key"),
            }
        )


def _reassign_to_majority_cluster(sets: DataFrame) -> DataFrame:
    """Reassign each cluster to the most common cluster among the sets indexed under its key shingle.

    This returns a near-duplicate to its family when an edit happened to change the family's key shingle.
    """
    postings = sets.select("crowd", F.inline("shared")).filter(
        F.col("holders") >= _LONG_POSTING_LIST_SIZE
    )
    votes = postings.groupBy("shingle", "crowd").count()
    majorities = (
        votes.groupBy("shingle")
        .agg(F.max(F.struct("count", "crowd"))["crowd"])
        .toDF("crowd", "majority")
    )
    reassigned = lookup_join(sets, majorities, ["crowd"]).withColumn(
        "crowd", F.coalesce("majority", "crowd")
    )
    return reassigned.drop("majority")


def find_min_cost_boundary(size_classes: list[Row], threshold: float) -> int:
    """Return the minimum-cost boundary, given each size class's maximum `size` and its `subsets` and `scan` costs.

    Sets just below a boundary incur both costs, since their matches may lie above it.
    """

    def estimate_cost(boundary: int) -> float:
        return sum(
            c.subsets * (c.size < boundary) + c.scan * (c.size >= threshold * boundary)
            for c in size_classes
        )

    breakpoints = {
        size + 1 for c in size_classes for size in (c.size, int(c.size / threshold))
    }
    return min([0, *sorted(breakpoints)], key=estimate_cost)
