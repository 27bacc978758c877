"""Brute-force reference implementations of the operators, for small inputs."""

import hashlib
import re
from itertools import combinations, groupby

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str | None:
    return text and text.encode().lower().decode()


def near_duplicate_groups(rows, width: int, percent: int) -> list[tuple]:
    """Compare all pairs of (id, text) rows and return each row's id, shingle count, component id and keep flag."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
            and j not in components[i]
        ):
            if 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)):
                for index in (merged := components[i] | components[j]):
                    components[index] = merged
    min_ids = [
        min({rows[index][0] for index in members} - {None}, default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def periodic_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each periodic run by scanning every candidate period."""
    period_by_span = {}
    word_ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[:-period] == word_ids[period:]
        starts, ends = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        long_enough = ends - starts + period >= max(min_words, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list, runs) -> str:
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def leaf_hash(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                sha256("".join(nodes[start : start + 16]))
                for start in range(0, len(nodes), 16)
            ]
        )
    return levels


def proof(levels: list[list[str]], index: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        group_start = index - index % 16
        steps.append(
            (
                "".join(nodes[group_start:index]),
                "".join(nodes[index + 1 : group_start + 16]),
            )
        )
        index //= 16
    return steps


def compute_root_from_proof(node: str, steps) -> str:
    for left_siblings, right_siblings in steps:
        node = sha256(left_siblings + node + right_siblings)
    return node


def build_manifest(
    rows: list[dict],
) -> tuple[list[list[list[str]]], list[tuple[dict, str, list]]]:
    """Return the levels of each Merkle tree (per source, then the top tree) and each row with its subroot and proof."""

    def sort_key(row: dict) -> tuple:
        source_key = row["source"] is not None, (row["source"] or "").encode()
        return (
            *source_key,
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            leaf_hash(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=sort_key), lambda row: row["source"]
        )
    ]
    trees = [
        build_merkle_levels(list(map(leaf_hash, source_rows)))
        for source_rows in source_groups
    ]
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees])
    return [*trees, top_tree], [
        (row, levels[-1][0], proof(levels, index) + proof(top_tree, tree_index))
        for tree_index, (source_rows, levels) in enumerate(zip(source_groups, trees))
        for index, row in enumerate(source_rows)
    ]
