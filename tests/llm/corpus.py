"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "messages": pa.schema(
        {"message_id": pa.int64(), "role": pa.string(), "text": pa.string()}
    ),
}

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "hash",
    "order",
    "copies",
    "draw",
    "text_key",
    "payload",
    "leaf",
    "rank",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "?!",
    "Ünïcode ẞ İstanbul ΟΔΟΣ é ạ̇",
    "no break wide　space\u0085 next   line\x1c \x00 end",
    "山の上に家があります。川は海へ流れます！",
    "🙂🙂 👩‍👩‍👧 it's they'll ''s 12345",
    "<|endoftext|> between <|startoftext|>markers<|endoftext|>",
    "  leading and   trailing \n\n \n",
]


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples using the named schema. Missing trailing columns are null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, table_name: str, rows):
    """Build a multi-partition DataFrame using the named schema, with extra columns to expose name collisions."""
    table = make_arrow_table(table_name, rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def write_corpus(folder: Path, **tables) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


class TextGenerator(random.Random):
    """Seeded random text generator with a synthetic vocabulary."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000):
        super().__init__(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"
        ]
        self.vocabulary = [
            "".join(self.choices(syllables, k=self.randint(1, 4)))
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, k=count)

    def sentence(self, num_words: int | None = None) -> str:
        return " ".join(self.words(num_words or self.randint(3, 14))).capitalize() + "."

    def text(self, num_sentences: int) -> str:
        return " ".join(self.sentence() for _ in range(num_sentences))

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            index = self.randrange(len(words) + 1)
            words[index : index + self.randint(0, 1)] = self.words(self.randint(0, 2))
        return words
