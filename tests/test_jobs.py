"""End-to-end tests for job outputs, failure handling and recovery."""

import csv
import html
import io
import json
import re
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest

from pollcrew import cli
from pollcrew.model import ROSTER_COLUMNS
from pollcrew.plans.run import Run
from pollcrew.queries import locations
from pollcrew.sources.tables import Tables
from tests import brute_force
from tests.support import (
    EXPORT_HEADER,
    TWO_PRECINCTS,
    to_multiset,
    read_csv_rows,
    drop,
    precinct,
    read_table,
    make_seat,
    make_signup,
    stop,
    table,
    write_tables,
)

STAMP = "20250101_000000"
LATER = "20250601_000000"
NEXT_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)
ADA, BO = "ADA_QUILL_5550100", "BO_STONE_5550199"

SIGNUPS = [
    make_signup("Ada Quill"),
    make_signup("Bo Stone", phone="555-0199", sign_up_timestamp="2024-01-15 11:00:00"),
    make_signup(
        "Ada Quill", email="ada2@example.com", sign_up_timestamp="2024-01-16 09:00:00"
    ),
]
UNMATCHED_SIGNUP = make_signup("Cy Marsh", location_text="The Barn")
ROSTER = [
    make_seat("Precinct Captain", volunteer_key=ADA),
    make_seat("Opener", "5:30 AM", precinct="9 - R&D | <LAB>"),
]


def to_export_csv(signups: list[dict]) -> str:
    return "\n".join(
        [EXPORT_HEADER, *(",".join(list(row.values())[:-1]) for row in signups)]
    )


class Project:
    """Test harness that runs the CLI and the library against an input and an output folder."""

    def __init__(self, spark, folder: Path):
        self.inputs = folder / "in"
        self.outputs = folder / "out"
        self.run = Run(
            Tables(spark, str(self.inputs)),
            str(self.outputs),
            datetime(2025, 1, 1, tzinfo=timezone.utc),
        )

    def has(self, **tables) -> "Project":
        write_tables(self.inputs, **tables)
        return self

    def command(self, *args: str, stamp: str = STAMP) -> int:
        common_args = [
            "--inputs",
            str(self.inputs),
            "--outputs",
            str(self.outputs),
            "--stamp",
            stamp,
        ]
        return cli.main([*args, *common_args], self.run.spark)

    def exported(self, name: str) -> list[dict]:
        return read_csv_rows(self.run.snapshots(name).newest_path())

    def stored(self, name: str):
        return self.run.snapshots(name).newest_table()

    def written(self) -> set[str]:
        return {path.name for path in self.outputs.glob("*")}


@pytest.fixture
def project(spark, tmp_path) -> Project:
    return Project(spark, tmp_path)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_with_missing_inputs_fails_and_writes_nothing(project, command):
    assert project.has(signups=SIGNUPS).command(command) == 1
    assert project.written() == set()


def test_validation_fails_until_alias_resolves_last_unmatched_location(project):
    correction = {"location_text": " THE *Barn", "precinct": "808 - Old Mill"}
    project.has(
        precincts=TWO_PRECINCTS,
        signups=[*SIGNUPS, UNMATCHED_SIGNUP],
        alias_edits=[correction],
    )
    assert project.command("validate") == 1
    assert project.exported("validation_summary")[0]["match_rate"] == "50.0"
    assert project.exported("validation_top_unmatched") == [
        {"list_rank": "1", "location_text": "The Barn", "signups": "1"}
    ]
    assert [
        row["match_type"] for row in project.exported("validation_review_lists")
    ] == ["substring"]
    assert not project.written() & {"volunteer_master", "roster"}

    assert project.command("apply-aliases") == 0
    assert project.command("validate", stamp=LATER) == 0


def test_empty_suggestions_supersede_previous_snapshot(project):
    project.has(saved_roster=ROSTER[:1] * 5, volunteer_master=[])
    assert project.command("report") == 0 and len(project.exported("suggestions")) == 1
    assert project.has(saved_roster=ROSTER).command("report", stamp=LATER) == 0
    assert project.run.snapshots("suggestions").newest_path() is None
    assert len(project.exported("review_needed")) == 1
    assert (
        len(read_csv_rows(project.run.snapshots("suggestions").newest_path(STAMP))) == 1
    )


def test_report_without_volunteer_master_writes_only_needs_report(project, caplog):
    assert project.has(saved_roster=ROSTER).command("report") == 0
    assert (
        project.written() == {"needs_report"} and "no volunteer master" in caplog.text
    )


def test_aliases_are_saved_as_json_and_next_run_reads_manual_edits(project):
    assert (
        project.command(
            "add-alias", "--location", ' Café "Elm"', "--precinct", "1 - Elm"
        )
        == 0
    )
    (alias_file,) = (project.outputs / "location_aliases" / STAMP).glob("*.json")
    assert (
        alias_file.read_text() == json.dumps({'café "elm"': "1 - Elm"}, indent=2) + "\n"
    )

    alias_file.write_text(alias_file.read_text().replace("1 - Elm", "3 - Ash"))
    assert (
        project.command(
            "add-alias", "--location", "Barn", "--precinct", "2 - Oak", stamp=LATER
        )
        == 0
    )
    aliases_df = replace(project.run, started_at=NEXT_YEAR).carried_over(
        "location_aliases"
    )
    assert aliases_df.orderBy("line_no").drop("line_no").collect() == [
        ('café "elm"', "3 - Ash"),
        ("barn", "2 - Oak"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_exported_aliases_match_sequential_dict_upserts(request, spark, tables):
    folder = request.getfixturevalue(tables)
    alias_rows = sorted(
        read_table(folder, "location_aliases"), key=lambda row: row["line_no"]
    )
    expected = {
        row["alias_key"]: row["precinct"]
        for row in alias_rows
        if row["precinct"] is not None
    }
    for edit in sorted(
        read_table(folder, "alias_edits"), key=lambda edit: edit["edit_id"]
    ):
        if None not in edit.values():
            expected[brute_force.normalize_location(edit["location_text"])] = edit[
                "precinct"
            ]
    entries = [
        (*pair, n, json.dumps(dict([pair]))[1:-1])
        for n, pair in enumerate(expected.items(), start=1)
    ]
    assert to_multiset(locations.export_alias_json(spark, folder)) == to_multiset(
        entries
    )


def test_next_run_uses_generated_roles_unless_role_assignments_override_them(project):
    vacant_captain = {
        "district": "Elmwood",
        "precinct": "808 - Old Mill",
        "role_name": "Captain",
        "volunteer_key": "__",
    }
    master = [{"volunteer_key": key} for key in (ADA, BO)]
    project.has(
        precincts=TWO_PRECINCTS,
        signups=[],
        volunteer_master=master,
        role_assignments=[vacant_captain],
    )
    assert [project.command("deal-roles"), project.command(stamp=LATER)] == [0, 0]
    assert [row["health_score"] for row in project.exported("needs_report")] == [
        "20",
        "30",
    ]


def test_unplaced_signups_are_stored_with_their_reason(project):
    assert (
        project.has(
            precincts=TWO_PRECINCTS, signups=[*SIGNUPS, UNMATCHED_SIGNUP]
        ).command("explain")
        == 0
    )
    assert to_multiset(
        project.stored("unplaced_signups").select("first_name", "outcome")
    ) == to_multiset([("Ada", "superseded"), ("Cy", "unmatched")])


def test_check_files_reports_missing_columns(project, tmp_path):
    (tmp_path / "short.csv").write_text(
        "Sign Up,Start Date/Time,End Date/Time,Location,Item\nNorth 2024\n"
    )
    assert project.command("check-files", "--drop-folder", str(tmp_path)) == 0
    (check,) = project.exported("file_checks")
    assert (check["status"], check["missing_columns"], check["records"]) == (
        "incomplete",
        "first_name last_name",
        "1",
    )


def test_watch_ingests_files_from_drop_folder(spark, project, tmp_path_factory):
    drop_folder = tmp_path_factory.mktemp("drop")
    (drop_folder / "a.csv").write_text("Location\nOld Mill\n")
    assert project.command("watch", "--drop-folder", str(drop_folder)) == 0
    loaded_df = spark.read.parquet(f"{project.outputs}/watched_exports/records/*")
    assert loaded_df.select("source_file", "location_text").collect() == [
        ("a.csv", "Old Mill")
    ]


def test_daily_placement_is_partitioned_by_election_day(project):
    project.has(
        precincts=TWO_PRECINCTS,
        signups=[make_signup(), make_signup(start_datetime="11/05/2024 06:00")],
    )
    assert project.command("seat-days") == 0
    partitions = {
        folder.name
        for folder in (project.outputs / "daily_placement" / STAMP).glob(
            "election_day=*"
        )
    }
    assert partitions == {"election_day=2024-03-05", "election_day=2024-11-05"}


def test_reporting_commands_leave_saved_roster_unchanged(project):
    project.has(
        saved_roster=ROSTER,
        volunteer_master=[{"volunteer_key": ADA}, {"volunteer_key": BO}],
    )
    before = (project.inputs / "saved_roster.parquet").read_bytes()
    assert [project.command("dashboard"), project.command("blank-template")] == [0, 0]
    assert project.command("history", "--volunteer", ADA) == 0

    assert project.exported("dashboard_tiles")[0]["critical"] == "2"
    assert [
        row["need_score"] for row in project.exported("dashboard_neediest_precincts")
    ] == ["100.0", "66.7"]
    assert project.exported("dashboard_district_health")[0]["avg_health"] == "16.65"
    assert [row["captain"] for row in project.exported("dashboard_detail")] == [
        "✅",
        "❌",
    ]
    assert [
        row["volunteer_key"] for row in project.exported("blank_signup_template")
    ] == ["__", "__"]
    assert [row["role_name"] for row in project.exported("volunteer_history")] == [
        "Precinct Captain"
    ]
    assert (project.inputs / "saved_roster.parquet").read_bytes() == before


@pytest.mark.parametrize(
    "document_format, first_line, last_line",
    [
        ("markdown", "| district | precinct |", "| ELMWOOD | 808 - OLD MILL | 10 |"),
        ("html", "<!DOCTYPE", "</table>"),
    ],
)
def test_document_part_files_concatenate_in_order(
    project, document_format, first_line, last_line
):
    assert (
        project.has(saved_roster=ROSTER).command("report", "--format", document_format)
        == 0
    )
    parts = sorted((project.outputs / "needs_report" / STAMP).glob("part-*"))
    lines = (
        "".join(part.read_text(encoding="utf-8") for part in parts).strip().splitlines()
    )
    assert lines[0].startswith(first_line) and lines[-1].startswith(last_line)
    assert sum("9 - R&amp;D &#124; &lt;LAB&gt;" in line for line in lines) == 1
