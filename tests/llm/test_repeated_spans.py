import re

import pytest

from pollcrew.llm.queries import documents_without_repeats
from pollcrew.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_dataframe,
)
from tests.support import to_multiset, read_table


def reference_kept_words(rows, rule: SpanRule) -> dict[int, list[bytes]]:
    """Scan documents in ID order, drop previously seen spans and return the remaining words per document."""
    seen_spans, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        parts = re.split(rb"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text.encode())
        sentences, duplicate_indices = [
            part.split() for part in parts if part.split()
        ], set()
        for first in range(len(sentences)):
            words = []
            for last in range(first, len(sentences)):
                words += sentences[last]
                length = sum(-(-len(word) // 24) for word in words)
                if length >= rule.enough_words or (
                    last - first + 1 >= rule.sentences and length >= rule.min_words
                ):
                    if (span := b" ".join(words).lower()) in seen_spans:
                        duplicate_indices.update(range(first, last + 1))
                    seen_spans.add(span)
                    break
        kept_words[doc_id] = [
            word
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
            for word in sentence
        ]
    return kept_words


def collect_kept_words(result_df) -> dict[int, list[bytes]]:
    return {row.doc_id: row.text.encode().split() for row in result_df.collect()}


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000)], ids=str)
def test_span_removal_matches_sequential_reference(unbroadcast, rule):
    generator = TextGenerator()
    boilerplate = [generator.text(generator.randint(1, 7)) for _ in range(30)] + [
        'He said "Stop." Then (quietly!) left?',
        "Yes. No. Ok.",
    ]
    texts = []
    for n in range(300):
        parts = [
            generator.choice(
                [generator.text(2), generator.choice(boilerplate), "no stop"]
            )
            for _ in range(generator.randint(0, 8))
        ]
        texts.append(
            "".join(
                part + generator.choice([" ", "\n", " \t", "\r\n\n"])
                for part in parts + boilerplate[:1] * (n % 3 == 0)
            )
        )
    rows = list(enumerate(texts))
    assert collect_kept_words(
        remove_repeated_spans(make_dataframe(unbroadcast, "documents", rows), rule)
    ) == reference_kept_words(rows, rule)


def test_removes_expected_spans_and_handles_edge_cases(spark):
    generator = TextGenerator(5)
    passage = generator.text(8)
    other_passage = generator.text(8)
    long_sentence = generator.sentence(55)
    long_text = generator.text(20_000)
    cjk_text = "".join(f"第{n}番目の文はここで静かに終わります。" for n in range(12))
    cases = [
        (1, f"Opening.  {passage}\n", f"Opening.  {passage}\n"),
        (2, f"Ähead. {passage.upper().replace('Ä', 'ä')} Behind.", "Ähead. Behind."),
        (3, f"Above. {passage}\nBelow.", "Above.\nBelow."),
        (4, passage, ""),
        (None, f"{passage} No id.", "No id."),
        (5, f"{other_passage}\n{other_passage}", other_passage),
        (5, f"{other_passage}\n{other_passage}", other_passage),
        (
            6,
            f"Yes. No. Thanks. One. {long_sentence}",
            f"Yes. No. Thanks. One. {long_sentence}",
        ),
        (7, f"Yes. No. Thanks. Two. {long_sentence}", "Yes. No. Thanks. Two."),
        (8, cjk_text, cjk_text),
        (9, f"前。{cjk_text}", "前。"),
        (10, f"{long_text} {passage}", long_text),
        (
            11,
            f"  if a:\n    {passage}\n    b()\n\n  c()\n",
            "  if a:\n    b()\n\n  c()\n",
        ),
        (12, f"\tFirst.\r\n{passage}\r\n\r\n\tLast. ", "\tFirst.\r\n\r\n\tLast. "),
        (13, f"\n  {passage}  Indented.  Twice.\n", "\n  Indented.  Twice.\n"),
        (14, "Left. " + passage.replace(". ", ".\n", 1) + " Right.", "Left.\nRight."),
        (15, f" {passage}\n\n", ""),
        *((100 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
    ]
    result = remove_repeated_spans(
        make_dataframe(spark, "documents", [case[:2] for case in cases])
    ).collect()
    expected = [
        (doc_id, expected_text, len(text or "") - len(expected_text or ""))
        for doc_id, text, expected_text in cases
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.removed_chars) for row in result
    ) == to_multiset(expected)
    assert all(result[0][name] == name for name in CONFLICTING_COLUMNS)


def test_handles_sample_documents_and_empty_input(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert collect_kept_words(
        documents_without_repeats(spark, sample_dir)
    ) == reference_kept_words(rows, SpanRule())
    assert remove_repeated_spans(make_dataframe(spark, "documents", [])).collect() == []
