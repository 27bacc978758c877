"""Read input tables from a directory of Parquet data or manually maintained CSV and JSON files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.errors import MalformedInputError, MissingColumnsError, MissingInputError
from pollcrew.model import MASTER_IDENTITY, ROSTER_COLUMNS
from pollcrew.session import checkpoint_dataframe
from pollcrew.sources import alias_json, sheets, storage
from pollcrew.sources.files import ORDER_BY_NAME, has_suffix, list_files

SIGNUPS = "signups"
SIGNUP_FILES = "signup_files"
PRECINCTS = "precincts"
ALIASES = "location_aliases"
ALIAS_EDITS = "alias_edits"
ROLE_ASSIGNMENTS = "role_assignments"
VOLUNTEER_MASTER = "volunteer_master"
SAVED_ROSTER = "saved_roster"

# Expected columns of each table that can be maintained manually.
COLUMNS = {
    PRECINCTS: ("line_no", "number_name", "district", "polling_place", "address"),
    ALIASES: ("line_no", "alias_key", "precinct"),
    ALIAS_EDITS: ("edit_id", "location_text", "precinct"),
    ROLE_ASSIGNMENTS: ("line_no", "district", "precinct", "role_name", "volunteer_key"),
    VOLUNTEER_MASTER: (
        "line_no",
        *MASTER_IDENTITY,
        "past_volunteer_count",
        "first_signup_date",
        "last_signup_date",
    ),
    SAVED_ROSTER: ROSTER_COLUMNS,
}

# For CSV input, these columns are derived from row order rather than stored in the file.
_ORDER_COLUMNS = ("line_no", "edit_id")
_NUMBER_COLUMNS = (*_ORDER_COLUMNS, "past_volunteer_count", "past_count")
# These columns are never null after cleaning, so empty cells are read as ''.
_NON_NULL_COLUMNS = ("first_name", "last_name", "phone")
# Headers accepted in addition to the column's own name, which may use spaces or underscores.
_HEADER_ALIASES = {
    "number_name": "Number & Name",
    "role_name": "Role",
    "location_text": "Location",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of tables stored as `<name>.parquet` or `<name>.csv`. Aliases may also be `.json`."""

    spark: SparkSession
    folder: str

    def optional(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        readers = {"parquet": read_parquet_table}
        if name in COLUMNS:
            readers["csv"] = read_csv_table
        if name == ALIASES:
            readers["json"] = read_json_aliases
        for suffix, read in readers.items():
            if storage.exists(self.spark, path := f"{self.folder}/{name}.{suffix}"):
                return read(self.spark, path, name)
        return None

    def required(self, name: str) -> DataFrame:
        """Read the table, or raise MissingInputError if it does not exist."""
        if (df := self.optional(name)) is None:
            raise MissingInputError(f"{self.folder} holds no table '{name}'")
        return df

    def or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        if (df := self.optional(name)) is None:
            return self.spark.range(0).select(
                *(F.lit(None).cast(_column_type(c)).alias(c) for c in COLUMNS[name])
            )
        return df


def _column_type(column: str) -> str:
    return "long" if column in _NUMBER_COLUMNS else "string"


def _line_number() -> Column:
    """Build a sort key that orders records across files. For a single file it equals `record_no`."""
    return F.shiftleft(F.col("file_id") - 1, 40) + F.col("record_no")


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table and validate that it has the required columns."""
    df = spark.read.parquet(storage.escape_glob(path))
    if missing_columns := [
        column for column in COLUMNS.get(name, ()) if column not in df.columns
    ]:
        raise MissingColumnsError(path, missing_columns)
    return df


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read and validate a table from a CSV file or a directory of them, numbering its rows in order."""
    if not storage.exists(spark, path):
        raise MissingInputError(f"there is nothing at {path}")
    fields = [column for column in COLUMNS[name] if column not in _ORDER_COLUMNS]
    headers = {
        field: [field, field.replace("_", " "), _HEADER_ALIASES.get(field, field)]
        for field in fields
    }
    files_df = list_files(spark, path, order=ORDER_BY_NAME)
    files_df = files_df.filter(
        has_suffix("file_name", "csv")
        | (F.col("path") == storage.qualify_path(spark, path))
    )
    sheet_df = checkpoint_dataframe(sheets.read_csv_files(files_df, headers))

    is_header = F.col("record_no") == 0
    errors = sheet_df.agg(
        F.min(F.when(F.col("overlong_cells").isNotNull(), F.col("record_no"))).alias(
            "first_overlong"
        ),
        F.min("problem").alias("problem"),
        *(F.some(is_header & F.col(field).isNull()).alias(field) for field in fields),
    ).first()
    if errors.problem:
        raise MalformedInputError(f"{path} cannot be read: {errors.problem}")
    if missing_columns := [field for field in fields if errors[field]]:
        raise MissingColumnsError(path, missing_columns)
    if errors.first_overlong:
        raise MalformedInputError(
            f"record {errors.first_overlong} of {path} has more fields than its header"
        )

    column_exprs = {
        column: _line_number() if column in _ORDER_COLUMNS else F.col(column)
        for column in COLUMNS[name]
    }
    df = sheets.filter_valid_records(sheet_df).select(
        *(expr.try_cast(_column_type(c)).alias(c) for c, expr in column_exprs.items())
    )
    return df.fillna("", [column for column in _NON_NULL_COLUMNS if column in fields])


def read_json_aliases(spark: SparkSession, path: str, name: str = ALIASES) -> DataFrame:
    """Read aliases from a JSON file or a directory of them, where later files override earlier ones."""
    parsed_df = checkpoint_dataframe(
        alias_json.parse_alias_files(list_files(spark, path, order=ORDER_BY_NAME))
    )
    if unreadable_file := alias_json.unreadable_files(parsed_df).first():
        raise MalformedInputError(
            f"{unreadable_file.file_name} in {path} cannot be read: {unreadable_file.reason}"
        )
    return (
        alias_json.extract_alias_rows(parsed_df)
        .withColumn("line_no", _line_number())
        .select(*COLUMNS[name])
    )
