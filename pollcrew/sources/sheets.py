"""Read files that each have their own header into one DataFrame with a fixed schema.

The readers return sheet rows: `file_id`, `file_name`, `record_no`, one string column per requested
field, `overlong_cells` (null unless a record has more cells than its header) and `problem`.
The header is record 0, where a field is non-null if and only if the file has that column.
A row with a null `record_no` represents unreadable input: `problem` holds the reason, or is null
if the file is just empty.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import trim_whitespace
from pollcrew.sources import csv_text, workbook_cells, workbooks
from pollcrew.sources.files import FILE_COLUMNS

# Maps each requested field to its accepted header names.
Headers = Mapping[str, Sequence[str]]


def read_csv_texts(texts_df: DataFrame, headers: Headers) -> DataFrame:
    """Parse a DataFrame of `file_id`, `file_name` and `csv_text` into sheet rows."""
    return _to_sheet_rows(
        csv_text.read_records_from_texts(texts_df), csv_text.cells, headers
    )


def read_csv_files(
    files_df: DataFrame, headers: Headers, block_bytes: int = csv_text.BLOCK_BYTES
) -> DataFrame:
    """Read the listed CSV files into sheet rows. `block_bytes` affects only parallelism, not the result."""
    return _to_sheet_rows(
        csv_text.read_records_from_files(files_df, block_bytes), csv_text.cells, headers
    )


def read_workbooks(files_df: DataFrame, headers: Headers) -> DataFrame:
    """Read the first sheet of each listed Excel workbook into sheet rows."""
    return _to_sheet_rows(
        workbooks.records_of_files(files_df), workbook_cells.cells, headers
    )


def filter_valid_records(sheet_df: DataFrame) -> DataFrame:
    """Return valid data records, excluding headers, overlong records and unreadable input."""
    return sheet_df.filter(
        (F.col("record_no") > 0) & F.col("overlong_cells").isNull()
    ).drop("overlong_cells", "problem")


def overlong_records(sheet_df: DataFrame) -> DataFrame:
    """Return records with more `cells` than their header. Their values may be in the wrong columns."""
    return sheet_df.filter(F.col("overlong_cells").isNotNull()).select(
        *FILE_COLUMNS, "record_no", F.col("overlong_cells").alias("cells")
    )


def unreadable_files(sheet_df: DataFrame) -> DataFrame:
    """Return files that are empty or could not be fully read, each with a `reason`."""
    reason = F.coalesce("problem", F.lit("it is empty"))
    return sheet_df.filter(F.col("record_no").isNull()).select(
        *FILE_COLUMNS, reason.alias("reason")
    )


def _resolve_header_layout(header_col: str, headers: Headers) -> Column:
    """Build a struct with the header's width and the matching column indices for each field."""

    def find_indices(aliases: Sequence[str]) -> Column:
        accepted_names = [alias.lower() for alias in aliases]
        return F.array_compact(
            F.transform(
                header_col, lambda name, index: F.when(name.isin(accepted_names), index)
            )
        )

    return F.struct(
        F.size(header_col).alias("width"),
        *(find_indices(headers[field]).alias(field) for field in headers),
    )


def _to_sheet_rows(
    batches_df: DataFrame, parse_cells: Callable[[str], Column], headers: Headers
) -> DataFrame:
    """Explode batches of `records` into sheet rows. `parse_cells` converts one record to an array of strings."""

    def get_first_non_empty(field: str) -> Column:
        values = F.transform(f"layout.{field}", lambda index: F.get("cells", index))
        return F.get(F.array_compact(F.array_remove(values, "")), 0)

    return (
        batches_df.withColumn(
            "titles",
            F.transform(
                parse_cells("header"), lambda name: F.lower(trim_whitespace(name))
            ),
        )
        .withColumn("layout", _resolve_header_layout("titles", headers))
        .select(
            *FILE_COLUMNS,
            "layout",
            "first_no",
            "problem",
            F.posexplode_outer("records").alias("place", "record"),
        )
        .filter(F.col("record").isNotNull() | F.col("place").isNull())
        .withColumn("cells", parse_cells("record"))
        .select(
            *FILE_COLUMNS,
            (F.col("first_no") + F.col("place")).alias("record_no"),
            *(get_first_non_empty(field).alias(field) for field in headers),
            F.when(F.size("cells") > F.col("layout.width"), F.col("cells")).alias(
                "overlong_cells"
            ),
            "problem",
        )
    )
