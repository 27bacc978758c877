"""Command-line interface: `python -m pollcrew [command] --inputs FOLDER --outputs FOLDER`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pollcrew.errors import ConfigurationError, PollcrewError, ValidationFailedError
from pollcrew.operators.schedules import volunteer_history
from pollcrew.plans import ingest, process, reports, upkeep, validate
from pollcrew.plans.run import TIMESTAMP_FORMAT, Run
from pollcrew.session import build_session
from pollcrew.sources.documents import WRITERS
from pollcrew.sources.tables import (
    ALIAS_EDITS,
    SAVED_ROSTER,
    VOLUNTEER_MASTER,
    Tables,
    read_csv_table,
)
from pollcrew.streaming.drop_folder import watch_drop_folder
from pollcrew.streaming.job import Target

log = logging.getLogger(__name__)


def _load_signups(run: Run, args: argparse.Namespace) -> DataFrame:
    return ingest.load_signups(
        run, _get_drop_folder(args) if args.sync else args.drop_folder, sync=args.sync
    )


def _get_drop_folder(args: argparse.Namespace) -> str:
    if args.drop_folder is None:
        raise ConfigurationError(f"{args.command} needs --drop-folder")
    return args.drop_folder


def _load_roster(run: Run, args: argparse.Namespace) -> DataFrame:
    return (
        read_csv_table(run.spark, args.roster, SAVED_ROSTER)
        if args.roster
        else reports.current_roster(run)
    )


def _process(run: Run, args: argparse.Namespace) -> None:
    """update the master, build the roster and report on it (the default)"""
    options = process.Options(
        include_backups=not args.no_backups,
        fuzzy_threshold=args.fuzzy_threshold,
        suggestion_threshold=args.suggestion_threshold,
        document_format=args.format,
        use_role_list=not args.no_role_list,
        reuse_matches=args.reuse_matches,
    )
    process.process_and_report(run, _load_signups(run, args), options)


def _validate(run: Run, args: argparse.Namespace) -> None:
    """check that every location resolves to a precinct; fails if one doesn't"""
    validate.parse_precinct_list(run)
    summary = validate.validate_locations(
        run, _load_signups(run, args), args.fuzzy_threshold
    ).summary.first()
    if not summary.passed:
        raise ValidationFailedError(
            f"{summary.unmatched} of {summary.locations} locations match no precinct"
        )


def _check_files(run: Run, args: argparse.Namespace) -> None:
    """check each file of the drop folder for the required columns"""
    ingest.check_drop_folder(run, _get_drop_folder(args))


def _watch(run: Run, args: argparse.Namespace) -> None:
    """load the exports that are new in the drop folder; with --interval, keep doing so"""
    target = Target(f"{run.output_folder}/watched_exports", args.interval)
    watch_drop_folder(run.spark, _get_drop_folder(args), target).result()


def _sync(run: Run, args: argparse.Namespace) -> None:
    """bring the stored sign-ups in step with the drop folder, withdrawing replaced and removed exports"""
    ingest.sync_drop_folder(run, _get_drop_folder(args))


def _explain(run: Run, args: argparse.Namespace) -> None:
    """store the sign-ups that win no seat, with the reason"""
    validate.explain_signups(run, _load_signups(run, args), args.fuzzy_threshold)


def _assign_daily_seats(run: Run, args: argparse.Namespace) -> None:
    """seat greeters for each election day from all shifts, not only each person's latest"""
    upkeep.seat_election_days(run, _load_signups(run, args), args.fuzzy_threshold)


def _report(run: Run, args: argparse.Namespace) -> None:
    """write the needs report and suggestion lists of the stored roster"""
    reports.report(run, _load_roster(run, args), args.suggestion_threshold, args.format)


def _dashboard(run: Run, args: argparse.Namespace) -> None:
    """write the dashboard of the stored roster as one page, and the data of its panels"""
    roster = _load_roster(run, args)
    reports.dashboard(run, roster, args.format)
    reports.export_dashboard_page(run, roster)


def _write_blank_template(run: Run, args: argparse.Namespace) -> None:
    """write the stored roster with every seat open"""
    reports.export_blank_template(run, _load_roster(run, args), args.format)


def _export_spreadsheets(run: Run, args: argparse.Namespace) -> None:
    """write the needs report and the blank template for spreadsheet programs"""
    reports.export_spreadsheets(run, _load_roster(run, args))


def _history(run: Run, args: argparse.Namespace) -> None:
    """write the details and seats of all volunteers, or of --volunteer"""
    history = volunteer_history(
        run.carried_over(VOLUNTEER_MASTER, required=True),
        _load_roster(run, args),
        args.volunteer,
    )
    run.export("volunteer_history", history, args.format)


def _apply_aliases(run: Run, args: argparse.Namespace) -> None:
    """apply the pending corrections to the alias list"""
    upkeep.update_aliases(run, run.tables.required(ALIAS_EDITS))


def _add_alias(run: Run, args: argparse.Namespace) -> None:
    """make --location resolve to --precinct from now on"""
    if args.location is None or args.precinct is None:
        raise ConfigurationError("add-alias needs --location and --precinct")
    upkeep.add_alias(run, args.location, args.precinct)


def _assign_roles(run: Run, args: argparse.Namespace) -> None:
    """deal the master's volunteers to all special roles, for later runs to seat"""
    upkeep.deal_special_roles(run)


COMMANDS = {
    "process": _process,
    "validate": _validate,
    "check-files": _check_files,
    "watch": _watch,
    "sync": _sync,
    "explain": _explain,
    "seat-days": _assign_daily_seats,
    "report": _report,
    "dashboard": _dashboard,
    "blank-template": _write_blank_template,
    "spreadsheets": _export_spreadsheets,
    "history": _history,
    "apply-aliases": _apply_aliases,
    "add-alias": _add_alias,
    "deal-roles": _assign_roles,
}


def _parse_run_time(stamp: str) -> datetime:
    return datetime.strptime(stamp, TIMESTAMP_FORMAT).replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    defaults = process.Options()
    parser = argparse.ArgumentParser(
        prog="pollcrew",
        description="Staff polling places from volunteer sign-ups.",
        epilog="commands:\n"
        + "\n".join(
            f"  {name:<16}{command.__doc__}" for name, command in COMMANDS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("command", nargs="?", default="process", choices=COMMANDS, metavar="command")
    add("--inputs", required=True, help="the folder of input tables")
    add(
        "--outputs",
        required=True,
        help="the folder that keeps the stamped results of all runs",
    )
    add(
        "--drop-folder",
        help="read the sign-ups from the exports in this folder instead of the input table",
    )
    add(
        "--sync",
        action="store_true",
        help="read only the exports that have changed since the last sync",
    )
    add(
        "--reuse-matches",
        action="store_true",
        help="match only the locations that no earlier run has resolved",
    )
    add(
        "--roster",
        help="a roster as CSV, such as a hand-edited one, to use instead of the stored roster",
    )
    add("--volunteer", help="the volunteer key that history is limited to")
    add("--location", help="the location, as people type it, that add-alias is for")
    add(
        "--precinct",
        help="the precinct that add-alias resolves it to, such as '808 - Old Mill'",
    )
    add(
        "--no-role-list",
        action="store_true",
        help="ignore the hand-kept role list, which overrides dealt roles",
    )
    add(
        "--no-backups",
        action="store_true",
        help="build the roster with proposed seats only",
    )
    add(
        "--fuzzy-threshold",
        type=float,
        default=defaults.fuzzy_threshold,
        help="the score, of 100, a match must beat",
    )
    add(
        "--suggestion-threshold",
        type=int,
        default=defaults.suggestion_threshold,
        help="the seats at a precinct from which a volunteer is suggested for it; 0 skips the lists",
    )
    add(
        "--format",
        choices=WRITERS,
        default=defaults.document_format,
        help="the format of reports",
    )
    add("--interval", help="how often watch looks for new files, such as '1 minute'")
    add(
        "--stamp",
        type=_parse_run_time,
        help="resume the run with this stamp, such as 20250101_093000",
    )
    add("--verbose", "-v", action="store_true", help="also log what Spark is doing")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 for bad input or failed validation. Other errors propagate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pollcrew").setLevel(logging.INFO)
    spark = spark or build_session(
        settings={"spark.log.level": "INFO" if args.verbose else "ERROR"}
    )
    run = Run(
        Tables(spark, args.inputs),
        args.outputs,
        args.stamp or datetime.now(timezone.utc),
    )
    log.info("%s starts under stamp %s", args.command, run.stamp)
    try:
        COMMANDS[args.command](run, args)
    except PollcrewError as error:
        log.error("%s", error)
        return 1
    return 0
