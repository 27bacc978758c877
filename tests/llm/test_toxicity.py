"""Tests for the toxicity classifier. The insults are made-up words."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pollcrew.llm import toxicity
from pollcrew.llm.queries import toxicity_scores
from pollcrew.llm.toxicity import STEM_BYTES, Discounting, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_dataframe,
    write_corpus,
)
from tests.support import to_multiset, read_table

INSULTS = ["zwoggle", "quixxer", "vrexling", "vrexish", "vrexor", "vrexed"]


def make_corpus(generator: TextGenerator, count: int) -> list[tuple]:
    """Generate documents where one in eight is toxic, containing insults or a bigram of individually benign words."""
    rows = []
    for n in range(count):
        words = generator.words(generator.randint(30, 200))
        for _ in range(2 + len(words) // 30):
            injected_term = (
                generator.choice(["wet", "yak"])
                if n % 8
                else generator.choice(INSULTS) if n % 16 else "wet yak"
            )
            words.insert(
                generator.randrange(len(words)),
                f"{injected_term} {generator.words(1)[0]}",
            )
        rows.append((n, " ".join(words)))
    return rows


class ReferenceKneserNey:
    """Dictionary-based Kneser-Ney model for one class that computes each probability from its definition."""

    def __init__(self, examples: list[tuple[str, int]], label: int):
        self.label = label
        self.share = (sum(doc_label == label for _, doc_label in examples) + 0.5) / (
            len(examples) + 1
        )
        bigram_counts = Counter()
        bigram_doc_freq = Counter()
        word_doc_freq = Counter()
        for text, doc_label in examples:
            bigrams = self.pairs(text)
            bigram_counts.update((doc_label, bigram) for bigram in bigrams)
            bigram_doc_freq.update((doc_label, bigram) for bigram in set(bigrams))
            word_doc_freq.update({(doc_label, word) for _, word in bigrams})
        continuation_counts = Counter(
            (doc_label, word) for doc_label, (_, word) in bigram_counts
        )
        self.pooled = Counter(
            word for _, word in {bigram for _, bigram in bigram_counts}
        )
        self.types = self.pooled.total()
        self.total = sum(
            count
            for (doc_label, _), count in continuation_counts.items()
            if doc_label == label
        )

        self.levels = []
        for stem_length in (*STEM_BYTES, None):
            stem_counts = Counter()
            support = Counter()
            pooled_counts = Counter()
            for (doc_label, word), count in continuation_counts.items():
                stem_counts[doc_label, word[:stem_length]] += count
                support[doc_label, word[:stem_length]] += min(
                    count, word_doc_freq[doc_label, word]
                )
            for word, count in self.pooled.items():
                pooled_counts[word[:stem_length]] += count - 0.75
            discounted = self.discounted(stem_counts, support)
            self.levels.append(
                (stem_length, discounted, discounted.total(), pooled_counts)
            )

        self.kept_pairs = self.discounted(bigram_counts, bigram_doc_freq)
        self.followers = Counter()
        self.kept_after = Counter()
        for bigram, discounted in self.kept_pairs.items():
            self.followers[bigram[0]] += bigram_counts[label, bigram]
            self.kept_after[bigram[0]] += discounted

    @staticmethod
    def pairs(text: str) -> list[tuple[bytes, bytes]]:
        return list(pairwise([b"", *text.encode().split(), b""]))

    def discounted(self, counts: Counter, support: Counter) -> Counter:
        config = Discounting()
        discounted_counts = Counter()
        expected_share = (
            config.neutral_odds
            * self.share
            / (config.neutral_odds * self.share + 1 - self.share)
        )
        for (doc_label, key), count in counts.items():
            if doc_label == self.label:
                total_support = support[0, key] + support[1, key]
                threshold = (
                    total_support * expected_share
                    + config.deviations
                    * math.sqrt(total_support * expected_share * (1 - expected_share))
                    + config.spare
                )
                discounted_counts[key] = count * max(
                    1 - threshold / support[doc_label, key], 0
                )
        return discounted_counts

    def shared(self, discounted_count: float, num_symbols: int) -> float:
        return (
            discounted_count + 0.75 * len(self.pooled) / 257**num_symbols
        ) / self.types

    def probability(self, previous: bytes, word: bytes) -> float:
        probability = pooled_prob = self.shared(
            max(self.pooled[word] - 0.75, 0), len(word) + 1
        )
        for (
            stem_length,
            discounted_counts,
            discounted_total,
            pooled_counts,
        ) in self.levels:
            prob_given_stem = pooled_prob / self.shared(
                pooled_counts[word[:stem_length]], len((word + b"$")[:stem_length])
            )
            probability = (
                discounted_counts[word[:stem_length]] * prob_given_stem
                + (self.total - discounted_total) * probability
            ) / self.total
        if not (count := self.followers[previous]):
            return probability
        return (
            self.kept_pairs[previous, word]
            + (count - self.kept_after[previous]) * probability
        ) / count

    def mean_log_probability(self, text: str) -> float:
        return np.mean(
            [math.log(self.probability(*bigram)) for bigram in self.pairs(text)]
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    generator = TextGenerator()
    duplicate_text = " ".join(["zwoggle", "uncommon", "wording", *generator.words(40)])
    return make_corpus(generator, 1600) + [
        (2000 + 8 * n, duplicate_text) for n in range(100)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(n, int(n % 8 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (8, 0),
        (99_999, 1),
    ]
    return fit_toxicity(
        make_dataframe(spark, "documents", rows),
        make_dataframe(spark, "labels", labels),
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = make_dataframe(spark, "documents", enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_filters_unseen_toxic_documents_and_preserves_columns(spark, model):
    generator = TextGenerator()
    generator.seed(99)
    clean_rows = model.without_toxic(
        make_dataframe(spark, "documents", make_corpus(generator, 400))
    ).collect()
    assert (
        len({row.doc_id for row in clean_rows} ^ {n for n in range(400) if n % 8}) <= 4
    )
    assert all(clean_rows[0][name] == name for name in CONFLICTING_COLUMNS)


def test_unseen_inflections_back_off_to_stems_and_duplicates_do_not_bias_scores(
    spark, model
):
    inflected_score, uppercase_score, duplicate_score = score_texts(
        spark,
        model,
        ["ba vrexiest do vrexing", "“ZWOGGLE”—Quixxer!", "uncommon wording"],
    )
    assert inflected_score > 0.7 and uppercase_score > 0.7 and duplicate_score < 0.3


def test_score_uses_full_text_and_is_length_normalized(spark, model):
    clean_text = TextGenerator().text(10_000)
    toxic_text = "zwoggle ba quixxer do " * 4000
    assert [
        score > 0.7
        for score in score_texts(
            spark,
            model,
            [clean_text, f"{clean_text} {toxic_text}", toxic_text[:21], toxic_text],
        )
    ] == [False, *[True] * 3]


def test_edge_case_scores_are_independent_of_row_order(spark, model):
    forward = score_texts(spark, model, EDGE_CASE_TEXTS)
    backward = score_texts(spark, model, EDGE_CASE_TEXTS[::-1])
    assert forward == backward[::-1] and forward[0] == forward[1]
    assert all(0 <= score < 0.7 for score in forward)


def test_log_likelihoods_match_reference_for_both_classes(spark, rows, model):
    generator = TextGenerator()
    generator.seed(7)
    texts = ["", "wet yak", "yak wet", "vrexiest vr unheardofbefore"]
    texts += [text for _, text in rows[:17] + make_corpus(generator, 17)]
    examples = list({(text, int(n % 8 == 0)) for n, text in rows})
    actual = (
        make_dataframe(spark, "documents", enumerate(texts))
        .select("doc_id", model.log_likelihoods(F.col("text")))
        .collect()
    )
    for label in (0, 1):
        expected = list(
            map(ReferenceKneserNey(examples, label).mean_log_probability, texts)
        )
        assert [
            log_likelihoods[label] for _, log_likelihoods in sorted(actual)
        ] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("context", ["wet", "zwoggle", "ba", "unheard"])
def test_next_word_probabilities_sum_to_one(rows, model, context):
    vocabulary = ["", *{word for _, text in rows for word in text.split()}]
    tokens = toxicity._Tokens.of(
        pa.array(f"{context} {word}" for word in [*vocabulary, "0"])
    )
    *vocabulary_probs, oov_prob = np.exp(
        toxicity._token_log_probs(model.tables.value, tokens)[tokens.offsets[:-1] + 1]
    )
    oov_base_mass = 1 - sum(257.0 ** -(len(word.encode()) + 1) for word in vocabulary)
    assert sum(vocabulary_probs) + oov_prob * 257**2 * oov_base_mass == pytest.approx(
        [1, 1], abs=1e-6
    )


def test_sample_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")}
    rows = toxicity_scores(spark, sample_dir).collect()
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in rows
        if row.doc_id in labels
    ]
    docs = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    rescored_rows = toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    ).collect()
    assert [row.score for row in sorted(rescored_rows)] == pytest.approx(
        [row.score for row in sorted(rows)], abs=1e-4
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "some text"), (None, None)]], ids=["no documents", "no labels"]
)
def test_scores_are_neutral_without_training_examples(spark, tmp_path, docs):
    scores_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=[])
    )
    assert to_multiset(scores_df.select("score", "predicted")) == to_multiset(
        [(0.5, 0)] * len(docs)
    )
