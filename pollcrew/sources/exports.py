"""Read and validate sign-up exports: the CSV files and workbooks that organisers drop into a folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.errors import MissingColumnsError, MissingInputError
from pollcrew.model import REQUIRED_SIGNUP_FIELDS, SIGNUP_FIELDS
from pollcrew.sources import sheets
from pollcrew.sources.csv_text import BLOCK_BYTES
from pollcrew.sources.files import has_suffix

# Accepted export headers for each sign-up field.
EXPORT_HEADERS = {
    "sign_up": ["Sign Up"],
    "start_datetime": ["Start Date/Time", "Start Date/Time (mm/dd/yyyy)"],
    "end_datetime": ["End Date/Time", "End Date/Time (mm/dd/yyyy)"],
    "location_text": ["Location"],
    "item_text": ["Item"],
    "first_name": ["First Name"],
    "last_name": ["Last Name"],
    "email": ["Email"],
    "phone": ["Phone"],
    "phone_type": ["PhoneType"],
    "sign_up_timestamp": ["Sign Up Timestamp"],
}

# Copies of the roster appear among the exports under this name and must be skipped.
ROSTER_COPY_NAME = "upcoming_Assignments.csv"

SHEET_ROW_SCHEMA = (
    f"file_id long, file_name string, record_no long, {', '.join(f'{field} string' for field in EXPORT_HEADERS)}, "
    "overlong_cells array<string>, problem string"
)

_RECORDS_PER_FILE = 10**15


def is_csv_export() -> Column:
    """Check whether `file_name` identifies a CSV export."""
    return has_suffix("file_name", "csv") & (F.col("file_name") != ROSTER_COPY_NAME)


def is_workbook() -> Column:
    """Check whether `file_name` identifies an Excel workbook."""
    return has_suffix("file_name", "xlsx", "xls")


def is_export() -> Column:
    """Check whether `file_name` identifies a CSV export or an Excel workbook."""
    return is_csv_export() | is_workbook()


def read_exports(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read sheet rows from the exports among the listed files."""
    csv_rows_df = sheets.read_csv_files(
        files_df.filter(is_csv_export()), EXPORT_HEADERS, block_bytes
    )
    workbooks_df = files_df.filter(is_workbook())
    return (
        csv_rows_df
        if workbooks_df.isEmpty()
        else csv_rows_df.unionByName(
            sheets.read_workbooks(workbooks_df, EXPORT_HEADERS)
        )
    )


def read_export_texts(texts_df: DataFrame) -> DataFrame:
    """Read sheet rows from the exports in a DataFrame of `file_id`, `file_name` and `csv_text`."""
    return sheets.read_csv_texts(texts_df.filter(is_csv_export()), EXPORT_HEADERS)


def get_valid_export_records(rows_df: DataFrame) -> DataFrame:
    """Return the valid export records, each with its file name as `source_file`."""
    return sheets.filter_valid_records(rows_df).select(
        "file_id", "record_no", F.col("file_name").alias("source_file"), *SIGNUP_FIELDS
    )


def to_signups(records_df: DataFrame) -> DataFrame:
    """Convert export records to a sign-up table whose `row_id` orders them by file and then by record."""
    row_id = F.col("file_id").cast("decimal(19,0)") * _RECORDS_PER_FILE + F.col(
        "record_no"
    )
    return records_df.select(row_id.alias("row_id"), *SIGNUP_FIELDS, "source_file")


def _missing_required_fields() -> Column:
    """Return an aggregate expression listing the required fields missing from every header in the group."""
    is_header = F.col("record_no") == 0
    missing_fields = (
        F.when(F.count_if(is_header & F.col(name).isNotNull()) == 0, name)
        for name in REQUIRED_SIGNUP_FIELDS
    )
    return F.array_compact(F.array(*missing_fields))


def validate_exports(rows_df: DataFrame, folder: str) -> None:
    """Raise if there are no exports, or if a required column is missing from all of them."""
    first_rows_df = rows_df.filter(F.coalesce("record_no", F.lit(0)) == 0)
    export_count, missing_fields = first_rows_df.agg(
        F.count("*"), _missing_required_fields()
    ).first()
    if not export_count:
        raise MissingInputError(f"{folder} holds no sign-up export")
    if missing_fields:
        raise MissingColumnsError(f"every export in {folder}", missing_fields)


def check_files(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Derive each file's status from the export rows: 'skipped', 'unreadable', 'empty', 'incomplete' or 'ok'."""
    has_header = F.max("record_no").isNotNull()
    file_stats_df = rows_df.groupBy("file_id").agg(
        has_header.alias("has_header"),
        F.count("problem").alias("problems"),
        F.when(has_header, _missing_required_fields()).alias("missing_columns"),
        F.max("record_no").alias("records"),
        F.when(has_header, F.count("overlong_cells")).alias("overlong_records"),
    )
    status = (
        F.when(F.col("has_header").isNull(), "skipped")
        .when(F.col("problems") > 0, "unreadable")
        .when(~F.col("has_header"), "empty")
        .when(F.size("missing_columns") > 0, "incomplete")
        .otherwise("ok")
    )
    return files_df.join(file_stats_df, "file_id", "left").select(
        "file_id",
        "file_name",
        status.alias("status"),
        "missing_columns",
        "records",
        "overlong_records",
    )
