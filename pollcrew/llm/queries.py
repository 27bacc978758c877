"""Predefined jobs over a directory of corpus tables: `documents`, `labels`, `pages` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.llm import bpe, token_files, toxicity, warc
from pollcrew.llm.jaccard import JaccardJoin
from pollcrew.llm.minhash import near_duplicate_groups
from pollcrew.llm.mixing import mix_sources
from pollcrew.llm.neighbours import NeighbourIndex
from pollcrew.llm.repeated_spans import remove_repeated_spans
from pollcrew.session import new_scratch_path
from pollcrew.sources.tables import Tables

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return Tables(spark, data_dir).required("documents")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return an inventory."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_pages(Tables(spark, data_dir).required("pages"), output_dir)
    return warc.page_inventory(warc.read_records(spark, output_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(load_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, linking pairs whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return JaccardJoin(
        load_documents(spark, data_dir), width=4, threshold=0.85
    ).groups()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (word bigram Jaccard similarity of at least 0.8) and flag the one to keep in each group."""
    return near_duplicate_groups(
        load_documents(spark, data_dir), width=2, threshold=0.8
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20, with the calibrated recall."""
    vectors = Tables(spark, data_dir).required("embeddings")
    index = NeighbourIndex(vectors)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    calibration = index.calibrate(queries, 20)
    return index.search(queries, 20, calibration.widths).withColumn(
        "calibrated_recall", F.lit(calibration.recall)
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` third."""
    docs = load_documents(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, Tables(spark, data_dir).required("labels").filter(~_is_held_out())
    )
    scored = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        load_documents(spark, data_dir),
        bpe.tokenizer_file(WORD_TOKENIZER),
        with_decoded=True,
    )
    digests = (
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document, and report how much was removed."""
    return remove_repeated_spans(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        load_documents(spark, data_dir), bpe.tokenizer_file(BYTE_TOKENIZER), output_dir
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
