"""Toxicity classifier based on two interpolated Kneser-Ney language models, for toxic and ordinary text.

Each class has its own bigram counts, which back off to continuation counts of words and then of
progressively shorter prefixes, so an unseen inflection is scored by its stem. The probability mass
discounted at each level goes to the next, and finally to a backoff distribution shared by both classes:
the pooled continuation counts of all examples, interpolated with a uniform byte-level model.

With a single fixed discount, sampling noise between the classes would outweigh the few toxic words in
a text. Each count is therefore discounted by the amount attributable to chance; see `Discounting`. Rare
and neutral n-grams then depend only on the shared counts, and cancel out in the likelihood ratio.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.llm.batches import (
    LOW_BYTE_MASKS,
    Words,
    mix64,
    to_byte_buffer,
    slice_batches,
)
from pollcrew.llm.frames import select_id_and_text, limit_arrow_batch_size, materialize
from pollcrew.relational.grouping import top_n_per_group
from pollcrew.session import temporary_results_scope

THRESHOLD = 0.7
# Maximum number of labelled training documents. This is the only bound on model size.
MAX_EXAMPLES = 20_000

CLASSES = ("ordinary", "toxic")
SHARED_DISCOUNT = 0.75
STEM_BYTES = (3, 4, 5, 6, 7)
# Alphabet size of the byte-level model: 256 byte values plus end-of-word.
SPELLING_CHOICES = 257.0

_SLOPE_REGULARIZATION = 5e-5
_LABEL_NOISE_RATE = 0.02
# Shingle size in words. Examples with the same minimum or maximum shingle hash are near-duplicates.
_DEDUP_SHINGLE_WORDS = 8

_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class Discounting:
    """Parameters that bound how much of an n-gram's document frequency in a class is attributed to chance.

    Topic and language alone can shift a class's odds by a factor of up to `neutral_odds`. The bound adds
    `deviations` binomial standard deviations and a constant margin of `spare` documents.
    """

    neutral_odds: float = 3.0
    deviations: float = 2.0
    spare: float = 1.0

    def allowance(self, total_doc_freq, class_prior):
        """Return the highest document frequency attributable to chance in a class, given the total for both."""
        odds = self.neutral_odds * class_prior / (1 - class_prior)
        expected = total_doc_freq * (odds / (1 + odds))
        return expected + self.deviations * (expected / (1 + odds)) ** 0.5 + self.spare

    def kept(
        self, counts: np.ndarray, doc_freqs: np.ndarray, class_priors: np.ndarray
    ) -> np.ndarray:
        """Scale the counts (one column per class) by the fraction of document frequency above the allowance."""
        allowed = self.allowance(doc_freqs.sum(axis=1, keepdims=True), class_priors)
        return counts * np.maximum(doc_freqs - allowed, 0) / np.maximum(doc_freqs, 1)


def _words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    word_mask = _IS_WORD_BYTE[data]
    # Treat Latin-1 symbols and the General Punctuation block as word delimiters, like ASCII punctuation.
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    word_mask[c2_starts[:, None] + np.arange(2)] = False
    word_mask[e2_starts[data[e2_starts + 1] <= 0x81, None] + np.arange(3)] = False
    return Words(data, offsets, word_mask)


class _Tokens(NamedTuple):
    """Lowercased tokens for a batch of texts, each ending in an empty token. `head` holds a token's leading bytes."""

    word: np.ndarray
    head: np.ndarray
    length: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = _words(texts)
        features = words.hashes(), words.heads(), words.ends - words.starts
        terminated = (np.insert(values, words.bounds[1:], 0) for values in features)
        return cls(*terminated, words.bounds + np.arange(len(texts) + 1))

    @property
    def previous(self) -> np.ndarray:
        return np.roll(self.word, 1)

    @property
    def pair(self) -> np.ndarray:
        return _pair_keys(self.previous, self.word)


def _pair_keys(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(previous + 1) ^ words


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)


def _stack_class_columns(table: pa.Table, suffix: str) -> np.ndarray:
    return np.stack(
        [table[f"{class_name}_{suffix}"].to_numpy() for class_name in CLASSES], axis=1
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )


def _table(
    keys: np.ndarray, values: np.ndarray, default: float
) -> tuple[pd.Index, np.ndarray]:
    """Build a sparse lookup table of per-class values. All-default keys are omitted and resolve to the last row."""
    non_default = (values != default).any(axis=1)
    return pd.Index(keys[non_default]), np.vstack(
        [values[non_default], [default, default]]
    )


def _look_up(table: tuple[pd.Index, np.ndarray], keys: np.ndarray) -> np.ndarray:
    return table[1].take(table[0].get_indexer(keys), axis=0)


def _estimate_model_tables(
    unigrams: pa.Table,
    bigrams: pa.Table,
    class_priors: np.ndarray,
    discounting: Discounting,
) -> dict:
    """Estimate both models' lookup tables, storing class probabilities as lift over the word's shared probability."""
    word, head = (unigrams[name].to_numpy().view("uint64") for name in ("word", "head"))
    length = unigrams["length"].to_numpy()
    pooled_counts = unigrams["contexts"].to_numpy()
    seen_probs = (pooled_counts - SHARED_DISCOUNT) / max(pooled_counts.sum(), 1)
    vocabulary = pd.Index(word)
    unseen_mass = 1 - seen_probs.sum()
    shared_probs = seen_probs + unseen_mass * SPELLING_CHOICES ** -(length + 1)

    context_counts = _stack_class_columns(unigrams, "contexts")
    totals = np.maximum(context_counts.sum(axis=0), 1)
    # Take the minimum so that neither repetition in one document nor a widely quoted passage ties a word to a class.
    doc_freqs = np.minimum(_stack_class_columns(unigrams, "documents"), context_counts)

    def estimate_level(keys: np.ndarray, key_lengths: np.ndarray) -> tuple:
        unique_keys, first_indices, group_ids, _ = np.unique_all(keys)
        discounted = discounting.kept(
            *(
                _sum_by_group(group_ids, values, len(unique_keys))
                for values in (context_counts, doc_freqs)
            ),
            class_priors,
        )
        mass = (
            np.bincount(group_ids, seen_probs)
            + unseen_mass * SPELLING_CHOICES ** -key_lengths[first_indices]
        )
        return (
            _table(unique_keys, discounted / totals / mass[:, None], 0),
            1 - discounted.sum(axis=0) / totals,
        )

    stem_levels = [
        estimate_level(
            head & LOW_BYTE_MASKS[stem_bytes], np.minimum(length + 1, stem_bytes)
        )
        for stem_bytes in STEM_BYTES
    ]
    previous_ids, word_ids = (
        vocabulary.get_indexer(bigrams[name].to_numpy().view("uint64"))
        for name in ("previous", "word")
    )
    bigram_probs = discounting.kept(
        _stack_class_columns(bigrams, "count"),
        _stack_class_columns(bigrams, "documents"),
        class_priors,
    )
    bigram_probs /= np.maximum(_stack_class_columns(unigrams, "count"), 1)[previous_ids]
    return {
        "vocabulary": vocabulary,
        "shared_logs": np.append(np.log(shared_probs), np.nan),
        "unseen": unseen_mass,
        "levels": [*stem_levels, estimate_level(word, length + 1)],
        "pair_lifts": _table(
            _pair_keys(word[previous_ids], word[word_ids]),
            bigram_probs / shared_probs[word_ids, None],
            0,
        ),
        "pair_backoffs": _table(
            word, 1 - _sum_by_group(previous_ids, bigram_probs, len(word)), 1
        ),
    }


def _token_log_probs(tables: dict, tokens: _Tokens) -> np.ndarray:
    """Return each token's log-probability given the previous token, under the ordinary and toxic models."""
    word_ids, unique_words = pd.factorize(tokens.word)
    token_indices = np.empty(len(unique_words), dtype="int64")
    token_indices[word_ids] = np.arange(len(word_ids))
    vocab_ids = tables["vocabulary"].get_indexer(unique_words)
    oov_log_probs = np.log(tables["unseen"]) - (
        tokens.length[token_indices] + 1
    ) * np.log(SPELLING_CHOICES)
    shared_log_probs = np.where(
        vocab_ids >= 0, tables["shared_logs"][vocab_ids], oov_log_probs
    )

    lift = np.ones((len(unique_words), 2))
    stems = (
        tokens.head[token_indices] & LOW_BYTE_MASKS[stem_bytes]
        for stem_bytes in STEM_BYTES
    )
    for keys, (lift_table, backoff) in zip([*stems, unique_words], tables["levels"]):
        lift = _look_up(lift_table, keys) + backoff * lift
    backoff = _look_up(tables["pair_backoffs"], unique_words).take(
        np.roll(word_ids, 1), axis=0
    )
    lift = _look_up(tables["pair_lifts"], tokens.pair) + backoff * lift.take(
        word_ids, axis=0
    )
    return shared_log_probs[word_ids, None] + np.log(lift)


def _log_likelihoods(tables: dict, texts: pa.Array) -> np.ndarray:
    tokens = _Tokens.of(texts)
    return (
        np.add.reduceat(_token_log_probs(tables, tokens), tokens.offsets[:-1])
        / np.diff(tokens.offsets)[:, None]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and a logistic calibration that maps their log-likelihood ratio to a probability.

    Texts are scored without truncation. Null text is treated as empty, so only its end token is scored.
    """

    tables: Broadcast
    slope: float = 1.0
    intercept: float = 0.0

    def log_likelihoods(self, text: Column) -> Column:
        """Return the mean log-probability per token under each model, as a struct (`ordinary`, `toxic`)."""
        tables = self.tables

        @F.arrow_udf("struct<ordinary: double, toxic: double>")
        def mean_log_probabilities(texts: pa.Array) -> pa.Array:
            batch_results = [
                _log_likelihoods(tables.value, batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
            return pa.StructArray.from_arrays(
                list(np.vstack([np.empty((0, 2)), *batch_results]).T), CLASSES
            )

        return mean_log_probabilities(F.make_valid_utf8(text))

    def margin(self, text: Column) -> Column:
        """Return the per-token log-likelihood ratio of the toxic model to the ordinary model."""
        likelihoods = self.log_likelihoods(text)
        return likelihoods["toxic"] - likelihoods["ordinary"]

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic."""
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.margin(text)))

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose `text` scores below the threshold, preserving all columns."""
        return docs.where(self.score(F.col("text")) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    discounting: Discounting = Discounting(),
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents in `labels` (`doc_id`, `toxic` 0 or 1), sampled by hash.

    All unigrams and bigrams in the sample are counted, so only the sample bounds the broadcast model's size.
    Null labels and ids are ignored, conflicting labels resolve to toxic, and near-duplicates count once.
    With no training examples (e.g. an empty table), every text scores 0.5.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    sampled_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            (F.col("toxic").cast("int") > 0).cast("int").alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with temporary_results_scope(spark):
        examples = materialize(
            _deduplicate_examples(
                select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
            )
        )
        model = ToxicityModel(
            spark.sparkContext.broadcast(_fit_model_tables(examples, discounting))
        )
        margins = examples.withColumn("margin", model.margin(F.col("text")))
        margins = (
            margins.groupBy("doc_id", "toxic")
            .agg(F.max("margin").alias("margin"))
            .toArrow()
            .sort_by("doc_id")
        )
    return ToxicityModel(
        model.tables,
        *_calibrate(margins["margin"].to_numpy(), margins["toxic"].to_numpy()),
    )


def _fit_model_tables(examples: DataFrame, discounting: Discounting) -> dict:
    """Count n-grams in Spark and estimate the model tables on the driver.

    Bigrams that are fully discounted in both classes contribute only through unigram counts, so are not collected.
    """
    toxic_prior = examples.agg(
        (F.count_if(F.col("toxic") == 1) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    class_priors = dict(zip(CLASSES, (1 - toxic_prior, toxic_prior)))
    bigrams = materialize(_count_by_class(examples, "pair", ["previous", "word"]))
    context_counts = bigrams.groupBy("word").agg(
        F.count("*").alias("contexts"),
        *(
            F.count_if(F.col(f"{class_name}_count") > 0).alias(f"{class_name}_contexts")
            for class_name in CLASSES
        ),
    )
    unigrams = _count_by_class(examples, "word", ["word", "head", "length"]).join(
        context_counts, "word"
    )
    doc_freqs = {class_name: F.col(f"{class_name}_documents") for class_name in CLASSES}
    excess = (
        doc_freqs[class_name]
        - discounting.allowance(sum(doc_freqs.values()), class_priors[class_name])
        for class_name in CLASSES
    )
    return _estimate_model_tables(
        unigrams.toArrow().sort_by("word"),
        bigrams.where(F.greatest(*excess) > 0).toArrow().sort_by("word"),
        np.array(list(class_priors.values())),
        discounting,
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicate examples within each label, using two MinHash values."""

    def add_min_hashes(batches):
        for batch in slice_batches(batches):
            shingles, offsets = _words(batch["text"]).shingle_hashes(
                _DEDUP_SHINGLE_WORDS
            )
            shingles = np.split(shingles.view("int64"), offsets[1:-1])
            min_hashes, max_hashes = zip(
                *(
                    (hashes.min(), hashes.max()) if len(hashes) else (0, 0)
                    for hashes in shingles
                )
            )
            yield batch.append_column("least", pa.array(min_hashes)).append_column(
                "greatest", pa.array(max_hashes)
            )

    examples = examples.mapInArrow(
        add_min_hashes, "doc_id long, text string, toxic int, least long, greatest long"
    )
    for hash_col in ("least", "greatest"):
        examples = top_n_per_group(
            examples, ["toxic", hash_col], ["doc_id", "text"], 1, "place"
        )
    return examples.select("doc_id", "text", "toxic")


def _first_occurrence_mask(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype="uint64"), np.diff(offsets)
    )
    return ~pd.Index(_pair_keys(doc_indices, keys)).duplicated()


def _count_by_class(examples: DataFrame, ngram_attr: str, keys: list[str]) -> DataFrame:
    """Compute per-class n-gram frequency (`count`) and document frequency (`documents`), grouped by `keys`."""

    def tokenize_batches(batches):
        for batch in slice_batches(batches):
            tokens = _Tokens.of(batch["text"])
            toxic = np.repeat(batch["toxic"].to_numpy(), np.diff(tokens.offsets))
            key_columns = {name: getattr(tokens, name).view("int64") for name in keys}
            is_first = _first_occurrence_mask(
                getattr(tokens, ngram_attr), tokens.offsets
            )
            yield pa.record_batch(key_columns | {"is_first": is_first, "toxic": toxic})

    aggregations = (
        F.count_if((F.col("toxic") == label) & is_counted).alias(f"{class_name}_{name}")
        for label, class_name in enumerate(CLASSES)
        for name, is_counted in (
            ("count", F.lit(True)),
            ("documents", F.col("is_first")),
        )
    )
    schema = ", ".join(
        [*(f"{name} long" for name in keys), "is_first boolean", "toxic int"]
    )
    return (
        examples.mapInArrow(tokenize_batches, schema).groupBy(*keys).agg(*aggregations)
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a weakly regularised logistic regression that allows for label noise, and return (slope, intercept).

    Each Newton step targets the posterior probability that an example is toxic, given its label and the current fit.
    """
    features = np.stack([margins, np.ones_like(margins)], axis=1)
    penalty = np.diag([_SLOPE_REGULARIZATION, 1e-2])
    sign = 2 * labels - 1

    def loss(weights: np.ndarray) -> float:
        likelihood = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * _logistic(
            sign * (features @ weights)
        )
        return weights @ penalty @ weights / 2 - np.log(likelihood).sum()

    weights = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(features @ weights)
        posterior = _logistic(features @ weights - sign * _logit(_LABEL_NOISE_RATE))
        hessian = (features.T * fitted * (1 - fitted)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (posterior - fitted) - penalty @ weights
        )
        weights = min(
            (weights + step * step_size for step_size in (4, 1, 0.25, 0.05, 0)),
            key=loss,
        )
    return float(weights[0]), float(weights[1])
