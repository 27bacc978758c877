"""Pipeline stages from raw documents to token ids. Each takes the session, current documents and input directory.

Every stage reads only `DOCUMENT_COLUMNS` and drops all other columns, regardless of their names.
Empty input gives empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.llm import bpe
from pollcrew.llm.frames import apply_preserving_order, materialize
from pollcrew.llm.jaccard import JaccardJoin
from pollcrew.llm.mixing import mix_sources
from pollcrew.llm.queries import WORD_TOKENIZER, load_documents
from pollcrew.llm.repeated_spans import remove_repeated_spans
from pollcrew.llm.toxicity import fit_toxicity
from pollcrew.session import persistent_results_scope, temporary_results_scope
from pollcrew.sources.tables import Tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `data_dir`.

    Scores depend only on the text, so duplicate rows get the same result. Null and empty texts are scored too.
    """
    model = fit_toxicity(
        load_documents(spark, data_dir), Tables(spark, data_dir).required("labels")
    )
    return model.without_toxic(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each group of exact or near duplicates, including identical rows.

    Null, empty and blank texts are never treated as duplicates and are all kept.
    """
    return JaccardJoin(docs.select(*DOCUMENT_COLUMNS)).without_near_duplicates()


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, recompute `n_chars`, and drop documents that become empty.

    Null and empty input texts are kept unchanged. Duplicate rows count as one document and are not
    deduplicated against each other.
    """
    deduplicated = remove_repeated_spans(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("removed_chars") == 0
    recounted = deduplicated.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    return recounted.filter(is_unchanged | (F.col("text") != "")).select(
        *DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Copies of a document keep its id.

    A null or empty text is weighted as one character, a null source counts as its own source, and
    duplicate rows get the same number of copies.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, the packed `ids` and a SHA-256 digest of the decoded text.

    Row order is preserved, which retains the shuffle from `mix`. A null or empty text produces no token ids.
    """

    def encode(df: DataFrame) -> DataFrame:
        tokenizer = bpe.tokenizer_file(WORD_TOKENIZER)
        encoded = bpe.encode_documents(
            df, tokenizer, with_decoded=True, carried=["position"]
        )
        return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
            "decoded"
        )

    return apply_preserving_order(docs.select("doc_id", "text"), encode)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the documents in `data_dir`, materializing each result as Parquet for the next stage.

    A stage's intermediate tables are deleted once its result is written, so they don't accumulate across stages.
    """
    docs = load_documents(spark, data_dir)
    for _, stage in stages:
        with temporary_results_scope(spark):
            result = stage(spark, docs, data_dir)
            with persistent_results_scope():
                docs = materialize(result)
    return docs
