"""Queries on the precinct list and special role assignments."""

from pyspark.sql import DataFrame, SparkSession

from pollcrew.model import PRECINCT_IDENTITY
from pollcrew.operators import precincts, roles, roster
from pollcrew.plans import upkeep, validate
from pollcrew.plans.run import Run
from pollcrew.queries import inputs
from pollcrew.sources.tables import ROLE_ASSIGNMENTS, VOLUNTEER_MASTER

_SEAT_COLUMNS = ("line_no", *PRECINCT_IDENTITY, *roster.Seat._fields)


def _load_precinct_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return precincts.precinct_master(inputs.precincts(spark, data_dir))


def precinct_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed precinct list and export malformed entries separately."""
    master = validate.parse_precinct_list(Run.one_off(spark, data_dir))
    return master.select(
        "line_no", "precinct_number", "precinct_name", *PRECINCT_IDENTITY
    )


def precinct_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each row of the precinct list for data quality issues."""
    return precincts.audit_precincts(inputs.precincts(spark, data_dir))


def precinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's polling place, address and map link."""
    return precincts.get_precinct_addresses(inputs.precincts(spark, data_dir)).drop(
        "district"
    )


def precinct_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name-to-precinct lookup table used for matching."""
    return precincts.build_name_lookup(_load_precinct_master(spark, data_dir))


def roster_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per precinct and seat."""
    return roster.with_seats(_load_precinct_master(spark, data_dir)).select(
        *_SEAT_COLUMNS
    )


def current_role_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current assignment for each special role."""
    return roles.current_assignments(inputs.table(spark, data_dir, ROLE_ASSIGNMENTS))


def role_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each role assignment will place a known volunteer on the roster."""
    return roles.audit_assignments(
        inputs.table(spark, data_dir, ROLE_ASSIGNMENTS),
        _load_precinct_master(spark, data_dir),
        inputs.load_table_or_empty(spark, data_dir, VOLUNTEER_MASTER),
    )


def preassigned_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's special seats, filled from the role assignments and the stored volunteer master."""
    raw_precincts = inputs.precincts(spark, data_dir)
    assignments = roster.build_seat_assignments(
        raw_precincts, inputs.load_table_or_empty(spark, data_dir, ROLE_ASSIGNMENTS)
    )
    master = inputs.load_table_or_empty(spark, data_dir, VOLUNTEER_MASTER)
    seats = roster.build_staffed_roster(
        raw_precincts, assignments, master, roster.SPECIAL_SEATS
    )
    return seats.select(*_SEAT_COLUMNS, *roster.OPEN_SEAT_DEFAULTS)


def deal_special_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the master's volunteers to all special roles round-robin and write the result as a role list."""
    return upkeep.deal_special_roles(Run.one_off(spark, data_dir))
