"""Transformations for the alias list, a manually maintained mapping of locations to precincts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import normalize_location
from pollcrew.relational.grouping import last_row_per_group, union_all
from pollcrew.relational.numbering import with_row_number


def get_active_aliases(aliases: DataFrame) -> DataFrame:
    """Return the last row with a non-null precinct per alias key. Without `line_no`, keys are assumed unique."""
    valid_aliases = aliases.filter(F.col("precinct").isNotNull())
    return (
        last_row_per_group(valid_aliases, ["alias_key"], ["line_no"])
        if "line_no" in aliases.columns
        else valid_aliases
    )


def edits_as_aliases(edits: DataFrame) -> DataFrame:
    """Convert edits to aliases keyed by normalised location, dropping rows with a null location or precinct."""
    return edits.dropna(subset=["location_text", "precinct"]).select(
        normalize_location("location_text").alias("alias_key"), "precinct", "edit_id"
    )


def as_unedited_entries(aliases: DataFrame) -> DataFrame:
    """Return the active aliases in the `edits_as_aliases` schema, with a null `edit_id`."""
    return get_active_aliases(aliases).select(
        "alias_key", "precinct", F.lit(None).cast("long").alias("edit_id")
    )


def get_latest_edits(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest `edit_id` per alias key. Edits take precedence over unedited entries."""
    return last_row_per_group(entries, ["alias_key"], ["edit_id"])


def apply_edits(aliases: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into the alias list, setting `change` to 'added', 'replaced' or 'kept'.

    The result is sorted and numbered by `entry_no`: existing keys stay in order of first occurrence,
    followed by new keys in order of their first edit.
    """
    is_unedited = F.col("edit_id").isNull()
    if "line_no" not in aliases.columns:
        aliases = aliases.withColumn("line_no", F.lit(0))
    valid_aliases = aliases.filter(F.col("precinct").isNotNull()).select(
        "alias_key", "precinct", "line_no"
    )
    merged = last_row_per_group(
        union_all([valid_aliases, edits_as_aliases(edits)]),
        ["alias_key"],
        ["edit_id", "line_no"],
        first_line=F.min("line_no"),
        first_edit=F.min("edit_id"),
    )
    change_type = (
        F.when(is_unedited, "kept")
        .when(F.col("first_line").isNotNull(), "replaced")
        .otherwise("added")
    )
    numbered = with_row_number(
        merged, [F.asc_nulls_last("first_line"), "first_edit", "alias_key"], "entry_no"
    )
    return numbered.select(
        "alias_key", "precinct", change_type.alias("change"), "entry_no"
    )
