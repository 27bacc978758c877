"""Brute-force reference implementations of the business rules, for small inputs."""

import csv
import io
import re
from collections import Counter
from itertools import combinations, count
from os.path import commonprefix

from pollcrew.sources.exports import EXPORT_HEADERS


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the edit distance is at most `limit`, trying each edit operation at the first mismatch."""
    prefix_length = len(commonprefix([first, second]))
    a = first[prefix_length:]
    b = second[prefix_length:]
    candidates = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return a == b or (
        limit > 0 and any(within_edit_distance(*pair, limit - 1) for pair in candidates)
    )


def edit_distance(first: str, second: str) -> int:
    return next(
        limit for limit in count() if within_edit_distance(first, second, limit)
    )


def lcs_length(first: str, second: str) -> int:
    prev_row = [0] * (len(second) + 1)
    for a in first:
        row = [0]
        for j, b in enumerate(second, start=1):
            row.append(prev_row[j - 1] + 1 if a == b else max(prev_row[j], row[-1]))
        prev_row = row
    return prev_row[-1]


def window_score(first: str, second: str) -> float:
    return max(
        200 * lcs_length(short, window) / (len(short) + len(window))
        for short, long in ((first, second), (second, first))
        if len(short) <= len(long)
        for window in (
            long[max(start, 0) : start + len(short)]
            for start in range(1 - len(short), len(long))
        )
    )


def trigram_similarity(first: str, second: str) -> float:
    a, b = ({text[i : i + 3] for i in range(len(text) - 2)} for text in (first, second))
    return len(a & b) / len(a | b) if a and b else 0.0


def parse_item_time_range(item: str) -> tuple:
    tokens = re.findall(r"([0-9]{1,2})(?::([0-9]{2}))? *(am|pm)?", item.lower())[:2]
    if len(tokens) < 2 or not all(
        am_pm and 1 <= int(h) <= 12 and int(m or 0) < 60 for h, m, am_pm in tokens
    ):
        return None, None
    return tuple(
        int(h) % 12 * 60 + int(m or 0) + (720 if am_pm == "pm" else 0)
        for h, m, am_pm in tokens
    )


def normalize_location(location: str) -> str:
    return re.sub(r"\s+", " ", re.sub("[*,]", "", location.lower().strip()))


def roster_sort_key(row: dict) -> list:
    """Return a row's sort key in the printed roster. Unknown types, unknown times and nulls sort last."""
    labels = [
        f"{(half_hour // 2 - 1) % 12 + 1}:{half_hour % 2 * 30:02d} {'AP'[half_hour >= 24]}M"
        for half_hour in range(11, 39)
    ]
    assignment_type = row["assignment_type"]
    slot = row["slot_time"]
    ranks = {"Proposed": 0, "Backup": 1}.get(assignment_type), (
        labels.index(slot) if slot in labels else None
    )
    keys = (
        ranks[0],
        row["district"],
        row["precinct"],
        ranks[1],
        row["role_name"],
        assignment_type,
        slot,
        row["volunteer_key"],
    )
    return [(key is None, key) for key in keys]


def clusters(nodes, is_linked) -> set[frozenset]:
    cluster_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(cluster_by_node, 2):
        if cluster_by_node[a] is not cluster_by_node[b] and is_linked(a, b):
            merged = cluster_by_node[a] | cluster_by_node[b]
            cluster_by_node.update(dict.fromkeys(merged, merged))
    return set(cluster_by_node.values())


def allocate_greedily(claims, get_person, get_site, get_capacity) -> list:
    """Greedily accept claims in order, at most one per person and up to each site's capacity."""
    assigned = set()
    site_counts = Counter()
    accepted = []
    for claim in claims:
        if get_person(claim) not in assigned and site_counts[
            get_site(claim)
        ] < get_capacity(claim):
            assigned.add(get_person(claim))
            site_counts[get_site(claim)] += 1
            accepted.append(claim)
    return accepted


def csv_records(text: str) -> list[list[str]]:
    text_without_bom = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    return [
        record
        for record in csv.reader(io.StringIO(text_without_bom, newline=""))
        if record
    ]


def load_exports(files: list[dict]) -> tuple[list, list, list]:
    """Parse `signup_files` rows into valid records, overlong records and per-file validation results."""
    valid, overlong, checks = [], [], []
    for file in files:
        file_id, name = file["file_id"], file["file_name"]
        skipped = (
            not name.lower().endswith(".csv") or name == "upcoming_Assignments.csv"
        )
        if skipped or not csv_records(file["csv_text"]):
            checks.append(
                (file_id, name, "skipped" if skipped else "empty", None, None, None)
            )
            continue
        header, *records = csv_records(file["csv_text"])
        header_to_field = {
            title.lower(): field
            for field, titles in EXPORT_HEADERS.items()
            for title in titles
        }
        fields = [header_to_field.get(title.strip().lower()) for title in header]
        for record_no, cells in enumerate(records, start=1):
            if len(cells) > len(header):
                overlong.append((file_id, name, record_no, cells))
            else:
                values = {
                    field: cell
                    for field, cell in reversed(list(zip(fields, cells)))
                    if cell
                }
                valid.append(
                    (file_id, record_no, name, *map(values.get, EXPORT_HEADERS))
                )
        missing = [field for field in list(EXPORT_HEADERS)[:7] if field not in fields]
        overlong_count = sum(len(cells) > len(header) for cells in records)
        checks.append(
            (
                file_id,
                name,
                "incomplete" if missing else "ok",
                missing,
                len(records),
                overlong_count,
            )
        )
    return valid, overlong, checks
