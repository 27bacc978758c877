"""Precinct staffing coverage scores and the summary reports derived from them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew import model
from pollcrew.functions.numbers import percent, rounded_percent
from pollcrew.model import BACKUP, UNASSIGNED, PRECINCT_IDENTITY, PROPOSED
from pollcrew.operators.roster import is_greeter
from pollcrew.relational.grouping import top_n_overall


class ScoredRole(NamedTuple):
    role_name: str
    points: int
    proposed_only: bool = False


# Scoring weights for special roles (keyed by report column) and greeter slots (keyed by assignment type).
SCORED_ROLES = {
    "captain": ScoredRole(model.CAPTAIN, 10),
    "equipment_drop": ScoredRole(model.EQUIPMENT_DROP, 5),
    "equipment_pickup": ScoredRole(model.EQUIPMENT_PICKUP, 5),
    "opener": ScoredRole(model.OPENER, 5, proposed_only=True),
    "closer": ScoredRole(model.CLOSER, 5, proposed_only=True),
}
SLOT_SCORE_WEIGHTS = {PROPOSED: 2, BACKUP: 1}

# Report status icons, priority labels and the health percentage thresholds between priorities.
STAFFED, VACANT = "✅", "❌"
CRITICAL = "🔴 Critical"
NEEDS_ATTENTION = "🟡 Needs Attention"
GOOD = "🟢 Good"
CRITICAL_HEALTH_THRESHOLD = 50
GOOD_HEALTH_THRESHOLD = 75

LOWEST_HEALTH_LIMIT = 10
DETAIL_PANEL_LIMIT = 50
SUBTOTAL_LABEL = "(all)"

# Fact types emitted regardless of whether the seat is filled.
_SLOT, _OTHER_SEAT = "slot", "other seat"


def is_filled() -> Column:
    """Return a predicate that is true unless the volunteer key is `UNASSIGNED`. Null keys count as filled."""
    return ~F.col("volunteer_key").eqNullSafe(UNASSIGNED)


def extract_coverage_facts(roster: DataFrame) -> DataFrame:
    """Explode each roster row into up to two (`slot_time`, `fact`) rows for its precinct.

    A greeter row emits one fact for the slot and, if filled, another for its assignment type (proposed
    or backup). A filled special role emits a fact named after its report column, with a null `slot_time`.
    """
    assignment_type = F.col("assignment_type")
    role = F.col("role_name")
    is_greeter_slot = is_greeter() & (F.col("slot_time") != "")
    staffing_fact = F.when(
        is_greeter_slot & assignment_type.isin(*SLOT_SCORE_WEIGHTS), assignment_type
    )
    for name, scored_role in SCORED_ROLES.items():
        is_eligible = (
            assignment_type == PROPOSED if scored_role.proposed_only else F.lit(True)
        )
        staffing_fact = staffing_fact.when(
            (role == scored_role.role_name) & is_eligible, name
        )
    facts = F.array(
        F.when(is_greeter_slot, _SLOT).otherwise(_OTHER_SEAT),
        F.when(is_filled(), staffing_fact),
    )
    return roster.select(
        *PRECINCT_IDENTITY,
        F.when(is_greeter_slot, F.col("slot_time")).alias("slot_time"),
        F.explode(facts).alias("fact"),
    ).filter(
        F.col("district").isNotNull()
        & F.col("precinct").isNotNull()
        & F.col("fact").isNotNull()
    )


def _has_fact(fact: str) -> Column:
    """Return an aggregate expression that is true if any row in the group has the given fact."""
    return F.some(F.col("fact") == fact)


def compute_slot_coverage(roster: DataFrame) -> DataFrame:
    """Compute the proposed and backup coverage flags and the resulting points for each greeter slot."""
    points = sum(
        _has_fact(assignment_type).cast("int") * weight
        for assignment_type, weight in SLOT_SCORE_WEIGHTS.items()
    )
    return (
        extract_coverage_facts(roster)
        .filter(F.col("slot_time").isNotNull())
        .groupBy(*PRECINCT_IDENTITY, "slot_time")
        .agg(
            _has_fact(PROPOSED).alias("has_proposed"),
            _has_fact(BACKUP).alias("has_backup"),
            points.alias("points"),
        )
    )


def score_precincts(facts: DataFrame) -> DataFrame:
    """Aggregate the already deduplicated output of `extract_coverage_facts` into the needs report."""
    fact = F.col("fact")
    totals = facts.groupBy(*PRECINCT_IDENTITY).agg(
        sum(
            F.count_if(fact == assignment_type) * weight
            for assignment_type, weight in SLOT_SCORE_WEIGHTS.items()
        ).alias("slot_points"),
        F.count_if(fact == _SLOT).alias("slots"),
        *(_has_fact(name).alias(name) for name in SCORED_ROLES),
    )
    score = F.col("slot_points") + sum(
        F.col(name).cast("int") * role.points for name, role in SCORED_ROLES.items()
    )
    max_score = F.col("slots") * sum(SLOT_SCORE_WEIGHTS.values()) + sum(
        role.points for role in SCORED_ROLES.values()
    )
    health = F.col("health_percent")
    return totals.select(
        *PRECINCT_IDENTITY,
        score.alias("health_score"),
        max_score.alias("max_score"),
        rounded_percent(score, max_score).alias("health_percent"),
        rounded_percent(max_score - score, max_score).alias("need_score"),
        *(
            F.when(F.col(name), STAFFED).otherwise(VACANT).alias(name)
            for name in SCORED_ROLES
        ),
        (F.col("slot_points") / SLOT_SCORE_WEIGHTS[PROPOSED]).alias("slot_coverage"),
    ).withColumn(
        "priority",
        F.when(health < CRITICAL_HEALTH_THRESHOLD, CRITICAL)
        .when(health < GOOD_HEALTH_THRESHOLD, NEEDS_ATTENTION)
        .otherwise(GOOD),
    )


def needs_report(roster: DataFrame) -> DataFrame:
    """Build a report of each precinct's staffing score, vacant roles and recruiting priority."""
    return score_precincts(extract_coverage_facts(roster).distinct())


def needs_report_sort_order() -> list[Column]:
    """Return the sort expressions used to export the needs report."""
    return [F.desc("need_score"), *map(F.col, PRECINCT_IDENTITY)]


def find_vacant_roles(report: DataFrame) -> DataFrame:
    """Return one row per vacant special role in the needs report. `role_rank` is 0 for the captain."""
    roles = F.array(
        *(
            F.when(F.col(name) == VACANT, role.role_name)
            for name, role in SCORED_ROLES.items()
        )
    )
    return report.select(
        *PRECINCT_IDENTITY, F.posexplode(roles).alias("role_rank", "role_name")
    ).dropna()


def dashboard_tiles(report: DataFrame) -> DataFrame:
    """Return a single row of precinct counts: total, per priority and per 25-point health bucket."""
    health = F.col("health_percent")
    priority = F.col("priority")
    conditions = {
        "critical": priority == CRITICAL,
        "needs_attention": priority == NEEDS_ATTENTION,
        "good": priority == GOOD,
        "health_0_25": health <= 25,
        "health_25_50": (health > 25) & (health <= 50),
        "health_50_75": (health > 50) & (health <= 75),
        "health_75_100": health > 75,
    }
    return report.agg(
        F.count("*").alias("total_precincts"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def get_lowest_health_precincts(
    report: DataFrame, limit: int = LOWEST_HEALTH_LIMIT
) -> DataFrame:
    """Return the `limit` precincts with the lowest health percentage."""
    ranked = top_n_overall(
        report, ["health_percent", *PRECINCT_IDENTITY], limit, "need_rank"
    )
    return ranked.select(
        "need_rank", *PRECINCT_IDENTITY, "health_percent", "need_score"
    )


def compute_district_health(report: DataFrame) -> DataFrame:
    """Compute the unweighted mean precinct health for each district."""
    return report.groupBy("district").agg(
        F.avg("health_percent").alias("avg_health"),
        F.count("*").alias("precinct_count"),
    )


def build_detail_panel(report: DataFrame, limit: int = DETAIL_PANEL_LIMIT) -> DataFrame:
    """Return the first `limit` rows of the needs report, ordered by district and precinct."""
    return report.orderBy(*PRECINCT_IDENTITY).limit(limit)


def _seat_counts() -> list[Column]:
    return [
        F.count("*").alias("total_seats"),
        F.count_if(is_filled()).alias("filled_seats"),
    ]


def count_seats_by_role(roster: DataFrame) -> DataFrame:
    """Count total and filled seats for each role."""
    return (
        roster.filter(F.col("role_name").isNotNull())
        .groupBy("role_name")
        .agg(*_seat_counts())
    )


def compute_fill_rates(roster: DataFrame) -> DataFrame:
    """Compute seat fill rates by district and role, with subtotals for each and a grand total."""
    has_district = F.col("district").isNotNull()
    has_role = F.col("role_name").isNotNull()
    seat_counts = (
        roster.filter(has_district & has_role)
        .groupBy("district", "role_name")
        .agg(*_seat_counts())
    )
    totals = seat_counts.cube("district", "role_name").agg(
        F.sum("total_seats").alias("total_seats"),
        F.sum("filled_seats").alias("filled_seats"),
    )
    breakdown = (
        F.when(has_district & has_role, "both")
        .when(has_district, "district")
        .when(has_role, "role")
        .otherwise("total")
    )
    return totals.select(
        breakdown.alias("breakdown"),
        "*",
        percent(F.col("filled_seats"), F.col("total_seats")).alias("fill_percent"),
    ).fillna(SUBTOTAL_LABEL, ["district", "role_name"])
