"""The hand-kept precinct list, parsed and indexed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import (
    maps_url,
    null_to_empty,
    trim_whitespace,
    normalize_name,
)
from pollcrew.model import PRECINCT_IDENTITY
from pollcrew.relational.grouping import first_row_per_group
from pollcrew.relational.lookup import lookup_join

# An entry is a number, a hyphen and a one-line name: '808 - Old Mill'.
_NUMBER_NAME_PATTERN = r"(?U)^([0-9]++)\s*+-\s*+([^\n]++)\z"


def _is_well_formed() -> Column:
    return null_to_empty(trim_whitespace("number_name")).rlike(_NUMBER_NAME_PATTERN)


def precinct_master(precincts: DataFrame) -> DataFrame:
    """The well-formed entries, with number, name and `precinct`, the label used everywhere else."""
    entry = trim_whitespace("number_name")
    parsed = precincts.filter(_is_well_formed()).select(
        "line_no",
        F.regexp_extract(entry, _NUMBER_NAME_PATTERN, 1).alias("precinct_number"),
        F.upper(F.regexp_extract(entry, _NUMBER_NAME_PATTERN, 2)).alias(
            "precinct_name"
        ),
        normalize_name("district").alias("district"),
        "polling_place",
        "address",
    )
    return parsed.withColumn(
        "precinct", F.concat_ws(" - ", "precinct_number", "precinct_name")
    )


def get_rejected_precincts(precincts: DataFrame) -> DataFrame:
    """The entries that `precinct_master` leaves out, as they were typed."""
    return precincts.filter(~_is_well_formed())


def build_name_lookup(master: DataFrame) -> DataFrame:
    """One entry per precinct name. A repeated name keeps its first place and takes its last label."""
    return master.groupBy("precinct_name").agg(
        F.min("line_no").alias("first_line"),
        F.max_by("precinct", "line_no").alias("precinct"),
        F.count("*").alias("entries"),
    )


def get_distinct_precincts(master: DataFrame) -> DataFrame:
    """Each district and precinct once, with `precinct_line`, the first line that lists it."""
    return (
        master.filter(F.col("district").isNotNull())
        .groupBy(*PRECINCT_IDENTITY)
        .agg(F.min("line_no").alias("precinct_line"))
    )


def get_precinct_addresses(precincts: DataFrame) -> DataFrame:
    """The precinct master with the building and map link of the first entry spelt like each label."""
    entries = precincts.select(
        normalize_name("number_name").alias("precinct"),
        "line_no",
        "polling_place",
        "address",
    )
    buildings = first_row_per_group(entries, ["precinct"], ["line_no"]).drop("line_no")
    return lookup_join(
        precinct_master(precincts).drop("polling_place", "address"),
        buildings,
        ["precinct"],
    ).select(
        "line_no",
        *PRECINCT_IDENTITY,
        null_to_empty("polling_place").alias("polling_place"),
        null_to_empty("address").alias("address"),
        maps_url("address").alias("maps_url"),
    )


def audit_precincts(precincts: DataFrame) -> DataFrame:
    """Give each line of the precinct list a status: 'ok', or the first flaw that will show on the roster.

    'name_taken' means that a later line has the same name under another number, and so receives
    every location that is matched by that name.
    """
    master = precinct_master(precincts)
    owners = build_name_lookup(master).select(
        "precinct_name", F.col("precinct").alias("name_owner")
    )
    entries = lookup_join(
        lookup_join(master, owners, ["precinct_name"]),
        get_distinct_precincts(master),
        PRECINCT_IDENTITY,
    )
    flaw = (
        F.when(F.col("precinct").isNull(), "malformed")
        .when(F.col("district").isNull(), "no_district")
        .when(F.col("line_no") != F.col("precinct_line"), "repeated")
        .when(F.col("precinct") != F.col("name_owner"), "name_taken")
        .when(F.col("maps_url") == "", "no_address")
    )
    return (
        precincts.select("line_no", "number_name")
        .join(entries, "line_no", "left")
        .join(
            get_precinct_addresses(precincts).select("line_no", "maps_url"),
            "line_no",
            "left",
        )
        .select("line_no", "number_name", flaw.otherwise("ok").alias("status"))
    )
