"""Write DataFrames as human-readable documents. Each task writes a part file, and file name order preserves row order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollcrew.functions.text import null_to_empty, collapse_whitespace
from pollcrew.sources import storage
from pollcrew.sources.files import write_parts
from pollcrew.sources.storage import open_atomic_output

PAGE_FILE = "index.html"
_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# RFC 4180 in UTF-8, without trimming values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Characters that would be interpreted as markup in an HTML or Markdown table.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "|": "&#124;"}

# Spreadsheet headers that differ from the title-cased column name.
_HEADER_OVERRIDES = {"maps_url": "Maps_URL", "role_name": "Role"}


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files, each with a header row."""
    frame.write.options(**_CSV_OPTIONS).csv(path)


def format_spreadsheet_header(frame: DataFrame) -> str:
    """Return the header line, prefixed with a byte order mark so spreadsheet programs detect UTF-8."""
    return _BOM + ",".join(
        _HEADER_OVERRIDES.get(name, name.title()) for name in frame.columns
    )


def format_spreadsheet_record(frame: DataFrame) -> Column:
    """Format a row as a CSV line, quoting only fields that contain a comma, quote or line break."""

    def format_field(name: str, dtype: str) -> Column:
        text = null_to_empty(F.col(name).cast("string"))
        if dtype == "timestamp":
            text = F.to_csv(
                F.struct(name),
                {option: str(value) for option, value in _CSV_OPTIONS.items()},
            )
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *(format_field(*column) for column in frame.dtypes))


def write_spreadsheet(frame: DataFrame, path: str) -> None:
    """Write CSV files for spreadsheet programs, each with the header from `format_spreadsheet_header`."""
    _write_records(frame, path, format_spreadsheet_header(frame))


def write_csv_with_bom(frame: DataFrame, path: str) -> None:
    """Like `write_spreadsheet`, but use the original column names as headers."""
    _write_records(frame, path, _BOM + ",".join(frame.columns))


def _write_records(frame: DataFrame, path: str, header: str) -> None:
    records_df = frame.select(format_spreadsheet_record(frame))
    write_parts(
        records_df,
        path,
        ".csv",
        f"{header}\n",
        separator="\n",
        foot="\n",
        when_empty=f"{header}\n",
    )


def write_markdown(frame: DataFrame, path: str) -> None:
    """Write text files that form a Markdown table when concatenated."""
    header = f"| {' | '.join(frame.columns)} |\n|{'---|' * len(frame.columns)}"
    _write_lines(
        frame,
        path,
        header,
        F.concat(F.lit("| "), _join_escaped_cells(frame, " | "), F.lit(" |")),
        foot="",
    )


def write_html(frame: DataFrame, path: str) -> None:
    """Write text files that form an HTML page with one table when concatenated."""
    header = f'<!DOCTYPE html>\n<meta charset="utf-8">\n<table>\n<tr><th>{"</th><th>".join(frame.columns)}</th></tr>'
    row = F.concat(
        F.lit("<tr><td>"), _join_escaped_cells(frame, "</td><td>"), F.lit("</td></tr>")
    )
    _write_lines(frame, path, header, row, foot="</table>")


def write_page(lines_df: DataFrame, path: str) -> None:
    """Stream a single-column DataFrame of sorted lines into `PAGE_FILE` using one task."""
    page_path = f"{storage.create_folder(lines_df.sparkSession, path)}/{PAGE_FILE}"

    def write_partition(batches):
        with open_atomic_output(page_path) as file:
            for batch in batches:
                file.write(
                    "".join(f"{line}\n" for line in batch[0].to_pylist()).encode()
                )
        yield from ()

    lines_df.coalesce(1).mapInArrow(write_partition, "nothing long").collect()


WRITERS = {
    "csv": write_csv,
    "csv-bom": write_csv_with_bom,
    "spreadsheet": write_spreadsheet,
    "markdown": write_markdown,
    "html": write_html,
}


def read_document(spark: SparkSession, document_format: str, path: str) -> DataFrame:
    """Read a document back as rows of strings, independent of how it was split into part files."""
    if document_format in ("csv", "csv-bom", "spreadsheet"):
        return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
            storage.escape_glob(path)
        )
    return spark.read.text(storage.escape_glob(path))


def _join_escaped_cells(frame: DataFrame, separator: str) -> Column:
    def escape_cell(name: str) -> Column:
        text = collapse_whitespace(null_to_empty(F.col(name).cast("string")))
        for character, entity in _HTML_ENTITIES.items():
            text = F.replace(text, F.lit(character), F.lit(entity))
        return text

    return F.concat_ws(separator, *map(escape_cell, frame.columns))


def _write_lines(
    frame: DataFrame, path: str, header: str, row: Column, foot: str
) -> None:
    def create_literal_df(text: str) -> DataFrame:
        return frame.sparkSession.range(1, numPartitions=1).select(
            F.lit(text).alias("line")
        )

    create_literal_df(header).union(frame.select(row)).union(
        create_literal_df(foot)
    ).write.text(path)
