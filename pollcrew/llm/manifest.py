"""A Merkle manifest that provides an inclusion proof for any row of a published corpus.

Each source has a tree over its rows, and a top tree combines their subroots. A tree is stored as an
append-only log in postorder: a node follows its last child. The log needs no pointers, because a
node's position can be computed in closed form from the sizes of the preceding subtrees.

Builders process aligned spans of leaves in parallel, and the span roots are the input to the next
tier of builders. No builder or aggregation group holds more than one span.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pollcrew.llm.frames import materialize
from pollcrew.relational.lookup import lookup_join
from pollcrew.relational.numbering import with_row_number
from pollcrew.session import temporary_results_scope
from pollcrew.sources import storage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVEL_BITS = 4
FANOUT = 1 << _LEVEL_BITS
# Tree levels computed by each builder, so a span has `FANOUT ** BUILDER_LEVELS` inputs.
BUILDER_LEVELS = 2

# Id of the top tree. Source trees are numbered from 0, in the order of their subroots in the top tree.
TOP_TREE = -1
_DIGEST_CHARS = 64


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as '<byte length>:<text>', or '-' if null."""
    return F.sha2(F.concat(*map(_length_prefix, fields)), 256)


def _length_prefix(field: str) -> Column:
    value = F.col(field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf by hashing it with the siblings `before` and `after` it at each proof step."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def _ancestor(index: Column, levels: Column | int) -> Column:
    return F.call_function("shiftright", index, F.lit(levels) * _LEVEL_BITS)


def _height(num_leaves: Column) -> Column:
    """Return the number of levels above the leaves: one per hexadecimal digit of the last leaf's index."""
    return F.when(num_leaves > 1, F.length(F.hex(num_leaves - 1))).otherwise(0)


def postorder_position(level: Column, index: Column, num_leaves: Column) -> Column:
    """Return the log position of the node at `level` and `index` in a tree of `num_leaves` leaves, all zero-based.

    The node's last leaf is preceded by the full subtrees of every height that end before it, and
    is followed by its ancestors in order.
    """
    last_leaf = (
        F.least(
            F.call_function("shiftleft", index.cast("long") + 1, level * _LEVEL_BITS),
            num_leaves,
        )
        - 1
    )
    return sum(
        (F.shiftright(last_leaf, bits) for bits in range(0, 64, _LEVEL_BITS)), level
    )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    builder_levels: int = BUILDER_LEVELS,
) -> "Manifest":
    """Write a manifest of the rows' `fields` to a new folder. `builder_levels` affects no digest or position.

    Every row is a leaf, including duplicates. A source's leaves are sorted by `doc_id`, nulls first,
    then by digest. Sources are sorted by their bytes, with null as a separate source that sorts first.
    A single leaf is its own subroot, and a single subroot is the root. An empty table has a null root.
    """
    spark = docs.sparkSession
    manifest = Manifest(spark, storage.create_folder(spark, folder))
    with temporary_results_scope(spark):
        leaves = materialize(
            docs.select(
                F.col("doc_id").cast("long"),
                "source",
                leaf_digest(fields).alias("digest"),
            )
        )
        ranked = with_row_number(
            leaves, ["source", "doc_id", "digest"], "rank"
        ).withColumn("name", _length_prefix("source"))
        sources = ranked.groupBy("name", "source").agg(
            F.min("rank").alias("first"), F.count("*").alias("leaves")
        )
        sources = materialize(with_row_number(sources, ["first"], "tree", start=0))
        entries = lookup_join(ranked.drop("source"), sources, ["name"])
        entries = entries.select(
            "doc_id",
            "digest",
            "tree",
            "leaves",
            (F.col("rank") - F.col("first")).alias("index"),
        )
        entries = _write_and_reload(entries, manifest.path("entries"))

        count = F.count("*")
        num_trees, max_height, top_height = sources.agg(
            count, _height(F.max("leaves")), _height(count)
        ).first()
        subroots = _build_trees(
            entries, max_height, builder_levels, manifest.path("log/sources")
        )
        subroots = sources.join(
            subroots.select("tree", F.col("digest").alias("subroot")), "tree"
        )
        subroots = _write_and_reload(
            subroots.select("tree", "source", "leaves", "subroot"),
            manifest.path("trees"),
        )
        top_leaves = subroots.select(
            F.lit(TOP_TREE).cast("long").alias("tree"),
            F.lit(num_trees).cast("long").alias("leaves"),
            F.col("tree").alias("index"),
            F.col("subroot").alias("digest"),
        )
        top = _build_trees(
            top_leaves, top_height, builder_levels, manifest.path("log/top")
        )
        # Write the head last so that a partially written manifest has no root.
        head = top.agg(
            F.max("digest").alias("root"),
            F.lit(num_trees).alias("trees"),
            F.lit(list(fields)).alias("fields"),
        )
        _write_and_reload(head, manifest.path("head"))
    return manifest


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(path))


def _build_trees(
    leaves: DataFrame, max_height: int, builder_levels: int, log_prefix: str
) -> DataFrame:
    """Write the logs of trees up to `max_height`, one folder per builder tier, and return their roots."""
    nodes = leaves.withColumn(
        "position", postorder_position(F.lit(0), F.col("index"), F.col("leaves"))
    )
    for base_level in range(0, max(max_height, 1), builder_levels):
        tier = _write_and_reload(
            _build_tier_nodes(nodes, base_level, builder_levels),
            f"{log_prefix}-{base_level:02d}",
        )
        nodes = tier.filter(F.col("ends_span").isNotNull()).withColumnRenamed(
            "ends_span", "index"
        )
    return nodes


def _build_tier_nodes(nodes: DataFrame, base_level: int, num_levels: int) -> DataFrame:
    """Build `num_levels` levels above `base_level` in postorder, setting `ends_span` on each span's last node.

    A tree that is already complete passes its root through with `is_new` set to false.
    """
    input_node = F.struct("position", "digest", F.lit(base_level == 0).alias("is_new"))
    spans = nodes.groupBy(
        "tree", "leaves", _ancestor(F.col("index"), num_levels).alias("span")
    ).agg(
        F.transform(
            F.sort_array(F.collect_list(input_node)), lambda node: F.array(node)
        ).alias("subtrees")
    )
    for level in range(base_level, base_level + num_levels):
        merged_subtrees = F.when(
            _height(F.col("leaves")) > level, _with_parents(F.col("subtrees"))
        )
        spans = spans.withColumn(
            "subtrees", merged_subtrees.otherwise(F.col("subtrees"))
        )
    log = F.col("subtrees")[0]
    tier_nodes = spans.select(
        "tree",
        "leaves",
        "span",
        F.element_at(log, -1)["position"].alias("end"),
        F.inline(log),
    )
    ends_span = F.when(F.col("position") == F.col("end"), F.col("span"))
    return tier_nodes.withColumn("ends_span", ends_span).drop("span", "end")


def _with_parents(subtrees: Column) -> Column:
    """Merge each group of `FANOUT` consecutive postorder subtrees by appending their parent node."""

    def merge_subtrees(children: Column) -> Column:
        roots = F.transform(children, lambda child: F.element_at(child, -1))
        parent = F.struct(
            (F.array_max(roots["position"]) + 1).alias("position"),
            F.sha2(F.array_join(roots["digest"], ""), 256).alias("digest"),
            F.lit(True).alias("is_new"),
        )
        return F.concat(F.flatten(children), F.array(parent))

    group_starts = F.sequence(F.lit(1), F.size(subtrees), F.lit(FANOUT))
    return F.transform(
        F.transform(group_starts, lambda start: F.slice(subtrees, start, FANOUT)),
        merge_subtrees,
    )


@dataclass(frozen=True)
class Manifest:
    """Reader for a manifest folder created by `write_manifest`.

    A `proof` has one step per level from the leaf through its subroot to the root. Each step holds
    the concatenated hexadecimal digests of the siblings `before` and `after` the node.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named manifest table."""
        return f"{self.folder}/{name}"

    @property
    def root(self) -> str | None:
        """The Merkle root of the whole corpus."""
        return self._head.root

    def trees(self) -> DataFrame:
        """Return each `source` with its `tree` id, number of `leaves` and `subroot`."""
        return self._table("trees")

    def log(self) -> DataFrame:
        """Return every node's `tree`, postorder `position` within that tree, and `digest`."""
        return self._table("log").filter("is_new").select("tree", "position", "digest")

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return the `doc_id`, `leaf`, `subroot` and `proof` of every row, optionally filtered to `doc_ids`."""
        entries = self._table("entries")
        if doc_ids is not None:
            entries = materialize(
                lookup_join(entries, _ids(doc_ids).distinct(), ["doc_id"], "left_semi")
            )
        return self._with_proofs(entries).select("doc_id", "leaf", "subroot", "proof")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a delivered corpus against the manifest.

        Returns the `proofs` columns for the row's matched entry, the `root`, the `folded_root` recomputed
        from the row, and whether the two are equal, `verified`. A row is matched to the first identical
        entry, falling back to the first with the same id. An unknown id has no proof and fails verification.
        """
        rows = materialize(
            _with_join_keys(_ids(docs, leaf_digest(self._head.fields).alias("digest")))
        )
        entries = _with_join_keys(self._table("entries"))
        for match_column, join_keys in (
            ("equal", ["id_key", "digest_key"]),
            ("namesake", ["id_key"]),
        ):
            first_entries = entries.groupBy(*join_keys).agg(
                F.min(F.struct("tree", "index")).alias(match_column)
            )
            rows = lookup_join(rows, first_entries, join_keys)
        resolved = rows.withColumn("entry", F.coalesce("equal", "namesake")).select(
            "doc_id", "digest", "entry.*"
        )
        proofs = self._with_proofs(materialize(resolved)).withColumns(
            {
                "root": F.lit(self.root).cast("string"),
                "folded_root": root_from_proof(F.col("digest"), F.col("proof")),
            }
        )
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return proofs.select(
            "doc_id",
            "leaf",
            "subroot",
            "proof",
            "root",
            "folded_root",
            verified.alias("verified"),
        )

    @cached_property
    def _head(self) -> Row:
        return self._table("head").first()

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", True).parquet(
            storage.escape_glob(self.path(name))
        )

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        """Add the `leaf`, `subroot` and `proof` for each `tree` and `index`.

        Sibling leaves share every proof step except the first, so the path to the root is built
        once per sibling group, and individual proofs are never shuffled.
        """
        entries = entries.withColumn("parent", _ancestor(F.col("index"), 1))
        parents = lookup_join(
            entries.select("tree", "parent").distinct(), self.trees(), ["tree"], "inner"
        )
        steps = materialize(
            parents.select("tree", "parent", "subroot", F.inline(self._way_up()))
        )
        path_step = F.struct(
            F.col("in_tree") == TOP_TREE, "level", "place", "digests", "is_root"
        )
        proof_paths = (
            lookup_join(steps, self._runs(steps), ["in_tree", "level", "run"])
            .groupBy("tree", "parent", "subroot")
            .agg(F.sort_array(F.collect_list(path_step)).alias("way"))
        )
        leaf_offset = (F.col("index") % FANOUT).cast("int")

        def split_siblings(step: Column) -> Column:
            start = F.coalesce(step["place"], leaf_offset) * _DIGEST_CHARS
            digests = step["digests"].cast("binary")
            before = F.substr(digests, F.lit(1), start)
            after = F.substr(digests, start + _DIGEST_CHARS + 1)
            return F.struct(
                before.cast("string").alias("before"),
                after.cast("string").alias("after"),
            )

        return lookup_join(entries, proof_paths, ["tree", "parent"]).withColumns(
            {
                "leaf": F.substring(
                    F.col("way")[0]["digests"],
                    leaf_offset * _DIGEST_CHARS + 1,
                    _DIGEST_CHARS,
                ),
                "proof": F.transform(
                    F.filter("way", lambda step: ~step["is_root"]), split_siblings
                ),
            }
        )

    def _way_up(self) -> Column:
        """Return the sibling groups from a `parent`'s leaves to the root, with the path's offset in each, `place`.

        A single-leaf tree has no siblings. Its only group is flagged `is_root` and is used to read the leaf.
        """

        def build_tree_path(
            tree: Column, num_leaves: Column, parent: Column, leaf_offset: Column
        ) -> Column:
            def build_step(level: Column) -> Column:
                offset = F.when(
                    level > 0, _ancestor(parent, level - 1) % FANOUT
                ).otherwise(leaf_offset)
                return F.struct(
                    tree.cast("long").alias("in_tree"),
                    num_leaves.cast("long").alias("leaves"),
                    level.alias("level"),
                    _ancestor(parent, level).alias("run"),
                    offset.cast("int").alias("place"),
                    (num_leaves == 1).alias("is_root"),
                )

            return F.transform(
                F.sequence(F.lit(0), F.greatest(_height(num_leaves) - 1, F.lit(0))),
                build_step,
            )

        tree = F.col("tree")
        return F.concat(
            build_tree_path(tree, F.col("leaves"), F.col("parent"), F.lit(None)),
            build_tree_path(
                F.lit(TOP_TREE),
                F.lit(self._head.trees),
                _ancestor(tree, 1),
                tree % FANOUT,
            ),
        )

    def _runs(self, steps: DataFrame) -> DataFrame:
        """Look up the `digests` of each sibling group (`run`) in `steps` by their computed log positions."""
        level = F.col("level")
        num_leaves = F.col("leaves")
        start = F.col("run") * FANOUT
        sibling_index = F.explode(
            F.sequence(
                start, F.least(start + FANOUT - 1, _ancestor(num_leaves - 1, level))
            )
        )
        siblings = (
            steps.select("in_tree", "leaves", "level", "run")
            .distinct()
            .withColumn("index", sibling_index)
        )
        siblings = siblings.withColumn(
            "position", postorder_position(level, F.col("index"), num_leaves)
        )
        nodes = lookup_join(
            siblings,
            self.log().withColumnRenamed("tree", "in_tree"),
            ["in_tree", "position"],
        )
        sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "digest")))
        return nodes.groupBy("in_tree", "level", "run").agg(
            F.array_join(sorted_nodes["digest"], "").alias("digests")
        )


def _ids(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), *extra_columns)


def _with_join_keys(df: DataFrame) -> DataFrame:
    """Add compact, null-safe join keys for the id and digest."""
    return df.withColumns(
        {"id_key": _length_prefix("doc_id"), "digest_key": F.xxhash64("digest")}
    )
