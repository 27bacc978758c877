"""Test the file readers. The corrupt and malformed files used here are synthetic."""

import io
import random
import zipfile

import pytest

from pollcrew.errors import (
    MalformedInputError,
    MissingColumnsError,
    MissingInputError,
    StampReusedError,
)
from pollcrew.plans import ingest
from pollcrew.plans.run import Run
from pollcrew.sources import csv_text, exports, sheets, workbook_cells, workbooks
from pollcrew.sources.files import list_files
from pollcrew.sources.snapshots import Snapshots
from pollcrew.sources.tables import Tables
from tests import brute_force
from tests.support import (
    EXPORT_HEADER,
    to_multiset,
    read_csv_rows,
    drop,
    frame,
    get_executed_plan,
    read_table,
    table,
)

EDGE_CASE_FILE_NAMES = ("a", "_a", ".b", "x 18:00", "[1] 100% {sure}")


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(Tables(spark, str(tmp_path / "in")), str(tmp_path / "out"))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "block_bytes", [csv_text.BLOCK_BYTES, 61], ids=["whole", "in blocks"]
)
def test_export_reader_matches_reference_csv_parser(
    request, spark, tmp_path, tables, block_bytes
):
    files = read_table(request.getfixturevalue(tables), "signup_files")
    files_by_stored_name = {
        f"{file['file_id']} {file['file_name']}": file for file in files
    }
    folder = drop(
        tmp_path,
        {name: file["csv_text"] for name, file in files_by_stored_name.items()},
    )
    log_columns = {
        column: [file[column] for file in files] for column in ("file_id", "file_name")
    }
    files_df = list_files(
        spark,
        folder,
        frame(spark, stored_name=list(files_by_stored_name), **log_columns),
    )
    exports_df = exports.read_exports(files_df, block_bytes)
    expected_valid, expected_overlong, expected_checks = brute_force.load_exports(files)
    assert to_multiset(exports.check_files(files_df, exports_df)) == to_multiset(
        expected_checks
    )
    assert to_multiset(exports.get_valid_export_records(exports_df)) == to_multiset(
        expected_valid
    )
    assert to_multiset(sheets.overlong_records(exports_df)) == to_multiset(
        expected_overlong
    )


def test_block_boundaries_do_not_affect_values_or_statuses(spark, tmp_path):
    rng = random.Random(1)
    values = [
        "plain",
        "",
        '5" nail',
        '"a,b"',
        '"say ""hi"""',
        '"two\nlines"',
        '"\n\n,\n"',
        '"x\r\n""\r\n"',
        "é🏫",
    ]
    values.append('"' + "a long, long note\n" * 300 + '"')
    line_endings = ["\n", "\r\n", "\n\n", "\r\r\n"]
    body = "".join(
        ",".join(rng.choices(values, [9] * 9 + [1], k=3)) + rng.choice(line_endings)
        for _ in range(60)
    )
    valid_texts = [
        f"\N{ZERO WIDTH NO-BREAK SPACE}\n\nItem,Location,Email\n{body}",
        "",
        "\n\r\n" * 50,
        "Item\r\r\nB\r\r\n",
    ]
    fuzzed_texts = [
        "Item,Location\n" * rng.randint(0, 1)
        + "".join(rng.choices('a,,"""\r\n\né', k=n))
        for n in range(80)
    ]
    files = [
        {"file_id": n, "file_name": f"{n}.csv", "csv_text": text}
        for n, text in enumerate(valid_texts + fuzzed_texts, 1)
    ]
    files_df = list_files(
        spark, drop(tmp_path, {file["file_name"]: file["csv_text"] for file in files})
    )

    def collect_rows_and_checks(exports_df):
        return to_multiset(exports_df), to_multiset(
            exports.check_files(files_df, exports_df)
        )

    single_block_df = exports.read_exports(files_df)
    expected = collect_rows_and_checks(single_block_df)
    assert (
        collect_rows_and_checks(
            exports.read_export_texts(table(spark, "signup_files", files))
        )
        == expected
    )
    for block_bytes in (1, 7, 97):
        assert (
            collect_rows_and_checks(exports.read_exports(files_df, block_bytes))
            == expected
        )
    expected_valid, _, expected_checks = brute_force.load_exports(
        files[: len(valid_texts)]
    )
    assert to_multiset(
        exports.get_valid_export_records(single_block_df).filter(
            f"file_id <= {len(valid_texts)}"
        )
    ) == to_multiset(expected_valid)
    assert to_multiset(expected_checks) < expected[1]


def test_unterminated_quote_is_reported_and_long_quoted_field_is_parsed(
    spark, tmp_path
):
    quoted_value = "Oak\n" + "Ash\n" * 50_000
    unterminated_csv = f'Location\nElm\n"{quoted_value}'
    files_df = list_files(
        spark,
        drop(
            tmp_path,
            {
                "open.csv": unterminated_csv,
                "closed late.csv": unterminated_csv + '"\nFir',
            },
        ),
    )
    for block_bytes in (csv_text.BLOCK_BYTES, 9000):
        exports_df = exports.read_exports(files_df, block_bytes)
        valid_df = exports.get_valid_export_records(exports_df).select(
            "file_id", "record_no", "location_text"
        )
        assert to_multiset(valid_df) == to_multiset(
            [(1, 1, "Elm"), (2, 1, "Elm"), (2, 2, quoted_value), (2, 3, "Fir")]
        )
        assert to_multiset(sheets.unreadable_files(exports_df)) == to_multiset(
            [(1, "open.csv", "record 2 has a quote that is never closed")]
        )


def test_valid_record_longer_than_a_block_is_loaded(spark, tmp_path):
    length = csv_text.BLOCK_BYTES + (1 << 20)
    exports_df = exports.read_exports(
        list_files(
            spark, drop(tmp_path, {"long.csv": f"Location\n{'x' * length}\nFir"})
        )
    )
    lengths_df = exports.get_valid_export_records(exports_df).selectExpr(
        "record_no", "length(location_text)"
    )
    assert to_multiset(lengths_df) == to_multiset([(1, length), (2, 3)])


@pytest.fixture
def awkward_folder(tmp_path):
    """Return a factory for a folder with edge-case file names, an empty file and a partition-style subfolder."""

    def make_folder(suffix: str, text: str) -> str:
        folder = drop(
            tmp_path / "drop",
            {f"{name}.{suffix}": text for name in EDGE_CASE_FILE_NAMES}
            | {f"zero.{suffix}": ""},
        )
        drop(tmp_path / "drop" / "year=2023", {f"old.{suffix}": text})
        return folder

    return make_folder


def test_alias_files_are_read_regardless_of_name_or_size(run, awkward_folder):
    assert ingest.load_alias_folder(
        run, awkward_folder("json", '{"a": "b"}')
    ).count() == len(EDGE_CASE_FILE_NAMES)
    assert [
        row["file_name"]
        for row in read_csv_rows(
            run.snapshots(ingest.UNREADABLE_ALIAS_FILES).newest_path()
        )
    ] == ["zero.json"]


def test_no_shuffle_after_files_are_read(spark, tmp_path):
    plan = get_executed_plan(
        exports.read_exports(
            list_files(spark, drop(tmp_path, {"a.csv": EXPORT_HEADER}))
        )
    )
    assert "content" not in plan and "Exchange" not in plan.partition("MapInArrow")[0]


def test_drop_folder_is_loaded_in_arrival_order(run, tmp_path):
    files = {
        "z [first] 100%.csv": f"{EXPORT_HEADER}\nNorth 2024\n{',' * 11}\nSouth 2024",
        "second.CSV": "Location\nOld Mill",
        "broken.xlsx": "not a workbook",
        "upcoming_Assignments.csv": "Location\nRoster copy",
        "backup.bak": "Location\nBackup",
    }
    signups_df = ingest.load_signups(run, drop(tmp_path / "drop", files)).orderBy(
        "row_id"
    )
    assert signups_df.select("source_file", "sign_up", "location_text").collect() == [
        ("z [first] 100%.csv", "North 2024", None),
        ("z [first] 100%.csv", "South 2024", None),
        ("second.CSV", None, "Old Mill"),
    ]
    assert run.snapshots(ingest.OVERLONG_RECORDS).newest_table().collect() == [
        (1, "z [first] 100%.csv", 2, [""] * 12)
    ]
    unreadable_files = read_csv_rows(
        run.snapshots(ingest.UNREADABLE_EXPORTS).newest_path()
    )
    assert unreadable_files == [
        {
            "file_id": "3",
            "file_name": "broken.xlsx",
            "reason": "it is damaged or no workbook",
        }
    ]


def test_drop_folder_without_exports_or_required_columns_raises(run, tmp_path):
    with pytest.raises(MissingInputError):
        ingest.load_drop_folder(run, str(tmp_path / "drop"))
    with pytest.raises(MissingInputError):
        ingest.load_drop_folder(
            run, drop(tmp_path / "drop", {"notes.txt": EXPORT_HEADER})
        )
    partial_schema_files = {
        "a.csv": "Sign Up,Start Date/Time,End Date/Time\n",
        "b.csv": "Location,First Name\n",
    }
    with pytest.raises(MissingColumnsError) as exc_info:
        ingest.load_drop_folder(run, drop(tmp_path / "drop", partial_schema_files))
    assert exc_info.value.columns == ["item_text", "last_name"]
    assert not (tmp_path / "out").exists()


def make_workbook(rows_xml: str, properties: str = "") -> bytes:
    """Build an Excel-style workbook with shared strings, date styles and a first sheet that isn't sheet1."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts = {
        "xl/workbook.xml": (
            f'<workbook {xmlns} xmlns:r="urn:r">{properties}<sheets><sheet r:id="b"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": '<R><L Id="a" Target="sheet1.xml"/><L Id="b" Target="worksheets/two.xml"/></R>',
        "xl/sharedStrings.xml": (
            f"<sst {xmlns}><si><t>Location</t></si><si><t>start date/time</t></si><si><t>Phone</t></si>"
            "<si><r><t>Old </t></r><r><t>Mill_x000D_ &amp; Co</t></r></si></sst>"
        ),
        "xl/styles.xml": (
            f'<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy h:mm"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;home&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="22"/></cellXfs>'
            "</styleSheet>"
        ),
        "xl/worksheets/two.xml": f"<worksheet {xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_workbooks_are_loaded_into_the_same_table_as_csv_exports(run, tmp_path):
    rows_xml = (
        '<row><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="AA1" t="s"><v>2</v></c></row><row/>'
        '<row><c r="A3" t="s"><v>3</v></c><c r="B3" s="1"><v>45356.25</v></c><c r="AA3" s="2"><v>5.5501E6</v></c></row>'
        '<row><c r="A4" t="inlineStr"><is><t>Elm</t></is></c><c r="AZ4" t="str"><v>a note in the margin</v></c></row>'
    )
    folder = drop(
        tmp_path / "drop",
        {"a.csv": f"{EXPORT_HEADER}\n,,,Oak", "b.XLSX": make_workbook(rows_xml)},
    )
    loaded_df = ingest.load_drop_folder(run, folder)
    assert to_multiset(
        loaded_df.select(
            "source_file", "record_no", "location_text", "start_datetime", "phone"
        )
    ) == to_multiset(
        [
            ("a.csv", 1, "Oak", None, None),
            ("b.XLSX", 1, "Old Mill\r & Co", "2024-03-05 06:00:00", "5550100"),
            ("b.XLSX", 2, "Elm", None, None),
        ]
    )


def first_sheet(spark, folder, content: bytes):
    return workbooks.records_of_files(
        list_files(spark, drop(folder, {"book.xlsx": content}))
    )


@pytest.mark.parametrize(
    ("properties", "noon"),
    [("", "1900-03-01"), ('<workbookPr date1904="1"/>', "1904-03-02")],
)
def test_typed_cells_are_converted_to_export_strings(spark, tmp_path, properties, noon):
    expected_by_cell = {
        '<c s="3"><v>61.5</v></c>': f"{noon} 12:00:00",
        '<c s="3"><v>1E300</v></c>': "1" + "0" * 300,
        "<c><v>2.5</v></c>": "2.5",
        "<c><f>A1</f><v>7.0355501E9</v></c>": "7035550100",
        '<c t="d"><v>2024-03-05T06:00:00.000Z</v></c>': "2024-03-05 06:00:00",
        '<c t="b"><v>1</v></c>': "True",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c t="str"><v>0042</v></c>': "0042",
    }
    header_xml = '<c t="s"><v>0</v></c>' * len(expected_by_cell)
    sheet_df = first_sheet(
        spark,
        tmp_path,
        make_workbook(
            f"<row>{header_xml}</row><row>{''.join(expected_by_cell)}</row>", properties
        ),
    )
    assert sheet_df.select(workbook_cells.cells(sheet_df["records"][1])).first()[
        0
    ] == list(expected_by_cell.values())


def test_styled_blank_cell_in_the_last_column_does_not_add_columns(spark, tmp_path):
    rows_xml = (
        '<row><c r="A1" t="s"><v>0</v></c><c r="XFD1" s="1"/></row>'
        + '<row><c t="s"><v>3</v></c></row>' * 2500
    )
    batches = first_sheet(spark, tmp_path, make_workbook(rows_xml)).collect()
    assert [(batch.first_no, sum(map(len, batch.records))) for batch in batches] == [
        (0, 1000),
        (1000, 1000),
        (2000, 501),
    ]


def test_alias_loader_keeps_string_entries_and_reports_malformed_files(run, tmp_path):
    files = {
        "1.json": '{\n "caf\\u00e9": "1 - Elm",\n " Twice ": "first",\n " Twice ": "last",\n "": ""\n}',
        "2.json": '{"a": "text", "a": null, "b": 7, "c": ["x"], "d": {"e": "f"}, "g": 1, "g": "7"}',
        "3.json": "{}",
        "4.json": '{"cut": "off',
        "5.json": '[{"a": "b"}]',
        "6.json": '{"a": "b"} trailing',
        "7.json": '{"a": "b", "c": NaN}',
        "8.json": "{'a': 'b'}",
        "9.txt": '{"a": "b"}',
    }
    entries_df = ingest.load_alias_folder(run, drop(tmp_path / "aliases", files))
    assert to_multiset(entries_df) == to_multiset(
        [(1, "café", "1 - Elm"), (1, " Twice ", "last"), (1, "", ""), (2, "g", "7")]
    )
    unreadable_files = read_csv_rows(
        run.snapshots(ingest.UNREADABLE_ALIAS_FILES).newest_path()
    )
    assert sorted(row["file_name"] for row in unreadable_files) == [
        f"{n}.json" for n in range(4, 9)
    ]


def test_missing_alias_folder_returns_no_aliases(run, tmp_path):
    assert ingest.load_alias_folder(run, str(tmp_path / "absent")).collect() == []


def test_manually_maintained_tables_are_numbered_in_file_order(spark, tmp_path):
    files = {
        "precincts.csv": 'Number & Name,District,Polling Place,Address\n2 - Oak,N,Gym,"1 Main St, Town"\n1 - Elm,N,,\n',
        "location_aliases.json": '{"the barn": "2 - Oak", "the mill": "1 - Elm"}',
        "volunteer_master.csv": (
            "Volunteer_Key,First_Name,Last_Name,Email,Phone,Past_Volunteer_Count,First_Signup_Date,Last_Signup_Date\n"
            "ADA_QUILL_,Ada,Quill,ada@example.com,,3,,2023-01-01 08:00:00\n"
        ),
    }
    tables = Tables(spark, drop(tmp_path, files))
    assert to_multiset(tables.required("precincts")) == to_multiset(
        [(1, "2 - Oak", "N", "Gym", "1 Main St, Town"), (2, "1 - Elm", "N", None, None)]
    )
    assert to_multiset(tables.required("location_aliases")) == to_multiset(
        [(1, "the barn", "2 - Oak"), (2, "the mill", "1 - Elm")]
    )
    assert tables.required("volunteer_master").collect() == [
        (
            1,
            "ADA_QUILL_",
            "Ada",
            "Quill",
            "ada@example.com",
            "",
            3,
            None,
            "2023-01-01 08:00:00",
        )
    ]
    assert tables.or_empty("role_assignments").isEmpty()


@pytest.mark.parametrize(
    "file_name, text, error",
    [
        (
            "precincts.csv",
            "Number & Name,District\n1 - Elm,North\n",
            MissingColumnsError,
        ),
        (
            "alias_edits.csv",
            "Location,Precinct\n1 Main St, Town,1 - Elm\n",
            MalformedInputError,
        ),
        ("location_aliases.json", '{"cut": "off', MalformedInputError),
    ],
)
def test_malformed_manually_maintained_table_raises(
    spark, tmp_path, file_name, text, error
):
    with pytest.raises(error):
        Tables(spark, drop(tmp_path, {file_name: text})).required(
            file_name.partition(".")[0]
        )


def test_partially_written_snapshot_is_not_visible_and_its_stamp_can_be_retried(
    spark, tmp_path
):
    snapshots = Snapshots(spark, str(tmp_path / "results [2025]"))
    assert snapshots.newest_table() is None
    snapshots.publish_table("1", spark.range(1))
    with pytest.raises(Exception, match="stopped midway"):
        snapshots.publish_table(
            "2", spark.range(8).filter("assert_true(id < 7, 'stopped midway') is null")
        )
    assert snapshots.newest_table().collect() == [(0,)]

    snapshots.publish_table("2", spark.range(5, 6))
    assert snapshots.publish_table("2", spark.range(5, 6)).collect() == [(5,)]
    with pytest.raises(StampReusedError):
        snapshots.publish_table("2", spark.range(100))
    assert to_multiset(snapshots.history()) == to_multiset(
        [("1", 0, False), ("2", 5, True)]
    )
    assert snapshots.newest_table(as_of="1").collect() == [(0,)]
