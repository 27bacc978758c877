"""Queries on the saved roster's precinct coverage."""

from pyspark.sql import DataFrame, SparkSession

from pollcrew.operators import coverage, schedules
from pollcrew.plans import reports
from pollcrew.plans.run import Run
from pollcrew.queries import inputs


def needs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's staffing score and priority, and export them with the suggestion lists."""
    run = Run.one_off(spark, data_dir)
    return reports.report(run, reports.current_roster(run))


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return the tiles and histogram."""
    run = Run.one_off(spark, data_dir)
    return reports.dashboard(run, reports.current_roster(run))["tiles"]


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard as a static page and return its tiles, bars and table rows."""
    run = Run.one_off(spark, data_dir)
    return reports.export_dashboard_page(run, reports.current_roster(run))


def dashboard_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's detail panel: the first page of the needs report, by district and precinct."""
    return coverage.build_detail_panel(
        coverage.needs_report(inputs.saved_roster(spark, data_dir))
    )


def neediest_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten precincts with the lowest staffing health."""
    return coverage.get_lowest_health_precincts(
        coverage.needs_report(inputs.saved_roster(spark, data_dir))
    )


def district_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean staffing health of each district."""
    return coverage.compute_district_health(
        coverage.needs_report(inputs.saved_roster(spark, data_dir))
    )


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each half-hour slot at each precinct has a greeter and a backup."""
    return coverage.compute_slot_coverage(inputs.saved_roster(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges with no proposed greeter."""
    return schedules.find_coverage_gaps(inputs.saved_roster(spark, data_dir))


def role_fill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and filled seats per role."""
    return coverage.count_seats_by_role(inputs.saved_roster(spark, data_dir))


def fill_rate_by_district_and_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates by district and role, with subtotals."""
    return coverage.compute_fill_rates(inputs.saved_roster(spark, data_dir))


def blank_signup_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the saved roster as a sign-up sheet with every seat open."""
    run = Run.one_off(spark, data_dir)
    return reports.export_blank_template(run, reports.current_roster(run))


def export_spreadsheet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the needs report and blank template as spreadsheet-compatible CSV and return their lines."""
    run = Run.one_off(spark, data_dir)
    return reports.export_spreadsheets(run, reports.current_roster(run))


def roster_print_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the saved roster's seats in print order and export them in that order."""
    run = Run.one_off(spark, data_dir)
    return reports.export_numbered_roster(run, reports.current_roster(run)).select(
        "print_position",
        "assignment_type",
        "district",
        "precinct",
        "slot_time",
        "role_name",
        "volunteer_key",
    )
