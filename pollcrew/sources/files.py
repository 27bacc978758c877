"""Represent a folder as a DataFrame of files. Only metadata is joined and shuffled; tasks open the files last."""

import io
from collections.abc import Callable, Iterable
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollcrew.relational.lookup import repartition_evenly
from pollcrew.relational.numbering import with_row_number
from pollcrew.session import checkpoint_dataframe
from pollcrew.sources.storage import (
    FileState,
    iter_files,
    create_folder,
    open_file,
    qualify_path,
    open_atomic_output,
)

FILE_COLUMNS = ("file_id", "file_name")

ORDER_BY_ARRIVAL = ("modified_at", "path")
ORDER_BY_NAME = ("path",)

STATE_SCHEMA = pa.schema(
    zip(
        FileState._fields,
        [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()],
    )
)

_BATCH_BYTES = 4 << 20
_STATES_PER_BATCH = 10_000


class UnreadableFileError(ValueError):
    """Raised when a file's content is invalid for its extension. The message explains why to the file's sender."""


def file_states(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Return the `FileState` of each file that `iter_files` finds at `path`, with `name` copied to `file_name`.

    A task streams the listing each time the result is evaluated, so the listing is never held on the driver.
    """
    path = qualify_path(spark, path)

    def list_on_executor(_):
        states = iter_files(path, recursive)
        while chunk := list(islice(states, _STATES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                [state._asdict() for state in chunk], STATE_SCHEMA
            )

    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        list_on_executor, from_arrow_schema(STATE_SCHEMA)
    )
    return listing_df.withColumn("file_name", F.col("name"))


def list_files(
    spark: SparkSession,
    path: str,
    deliveries_df: DataFrame | None = None,
    order: tuple[str, ...] = ORDER_BY_ARRIVAL,
) -> DataFrame:
    """List the file at `path`, or the files directly under it, as `file_id`, `file_name`, `path` and `length`.

    Files are numbered from 1 in `order`, unless a delivery log is given; see `join_delivery_log`.
    """
    states_df = file_states(spark, path)
    if deliveries_df is None:
        files_df = with_row_number(
            checkpoint_dataframe(repartition_evenly(states_df, "name")),
            order,
            "file_id",
        )
    else:
        files_df = checkpoint_dataframe(join_delivery_log(states_df, deliveries_df))
    return files_df.select(*FILE_COLUMNS, "path", "length")


def join_delivery_log(states_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Look up each file's ID and original name in an upload service's delivery log, joining on the stored `name`.

    The log has `stored_name`, `file_id` and `file_name`. A file missing from the log fails the job.
    """
    log_df = deliveries_df.select(F.col("stored_name").alias("name"), *FILE_COLUMNS)
    missing_entry_error = F.raise_error(
        F.concat(F.lit("the delivery log lacks "), "path")
    )
    joined_df = states_df.drop(*FILE_COLUMNS).join(log_df, "name", "left")
    return joined_df.withColumns(
        {column: F.coalesce(column, missing_entry_error) for column in FILE_COLUMNS}
    )


def has_suffix(name: Column | str, *suffixes: str) -> Column:
    """Check whether a file name has one of the given extensions, ignoring case."""
    return F.rlike(name, F.lit(rf"(?i)\.(?:{'|'.join(suffixes)})\z"))


def flat_map_files(
    files_df: DataFrame,
    read_fn: Callable[[BinaryIO, dict], Iterable[dict]],
    columns: dict[str, pa.DataType],
) -> DataFrame:
    """Apply `read_fn` to each open file and its row, returning `file_id`, `file_name`, `columns` and `problem`.

    Each file is specified by its `path` or its `content`. An unreadable file produces a row with only
    the `problem`. Other storage errors propagate so that Spark retries the task.
    """
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            **columns,
            "problem": pa.string(),
        }
    )

    def read_file_rows(file_row: dict):
        try:
            source = (
                io.BytesIO(file_row["content"])
                if "content" in file_row
                else open_file(file_row["path"])
            )
            with io.BufferedReader(source) as stream:
                yield from read_fn(stream, file_row)
        except (FileNotFoundError, PermissionError):
            yield {"problem": "it cannot be opened"}
        except UnreadableFileError as error:
            yield {"problem": str(error)}

    def read_partition(batches):
        buffer, buffered_bytes = [], 0
        for file_row in (
            file_row for batch in batches for file_row in batch.to_pylist()
        ):
            for row in read_file_rows(file_row):
                buffer.append(pa.RecordBatch.from_pylist([file_row | row], schema))
                if (
                    buffered_bytes := buffered_bytes
                    + buffer[-1].get_total_buffer_size()
                ) >= _BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = (
        files_df
        if "content" in files_df.columns
        else repartition_evenly(files_df, *files_df.columns)
    )
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(schema))


def write_parts(
    texts_df: DataFrame,
    folder: str,
    suffix: str,
    head: str,
    separator: str,
    foot: str,
    when_empty: str,
) -> None:
    """Write a single-column DataFrame to a new folder, one file per non-empty partition, wrapped in `head` and `foot`.

    File name order preserves row order. An empty DataFrame produces one file containing `when_empty`.
    """
    folder = create_folder(texts_df.sparkSession, folder)

    def write_part_file(partition_id: int, chunks: Iterable[str]) -> None:
        with open_atomic_output(
            f"{folder}/part-{partition_id:07d}{suffix}"
        ) as part_file:
            for chunk in chunks:
                part_file.write(chunk.encode())

    def write_partition(batches):
        chunks = (
            separator.join(batch["text"].to_pylist()) for batch in batches if len(batch)
        )
        if (first_chunk := next(chunks, None)) is not None:
            partition_id = TaskContext.get().partitionId()
            write_part_file(
                partition_id,
                chain(
                    [head, first_chunk], (separator + chunk for chunk in chunks), [foot]
                ),
            )
            yield pa.record_batch({"part": [partition_id]})

    if not texts_df.toDF("text").mapInArrow(write_partition, "part long").collect():
        write_part_file(0, [when_empty])
