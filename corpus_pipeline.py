"""Build a cleaned, deduplicated, mixed and tokenized training corpus from raw documents."""

from pyspark.sql import DataFrame, SparkSession

from pollcrew.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("substring_dedup", stages.drop_repeated_passages),
    ("mix_sources", stages.mix),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the token ids."""
    return stages.run_stages(spark, sf_dir, STAGES)
