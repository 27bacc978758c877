"""Recruitment metrics: volunteer retention, booking lead times and sign-up volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollcrew.functions.numbers import percent
from pollcrew.functions.times import utc_date
from pollcrew.operators.signups import has_volunteer_name

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14

_LEAD_PERCENTILES = (10, 50, 90)
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

MIN_FREQUENT_SHARE = 0.001
# Per-partition sketches are merged in two stages so that no single task receives them all.
_SKETCH_MERGE_GROUPS = 512


def compute_retention(cleaned: DataFrame) -> DataFrame:
    """Compute retention per election day, with volunteers grouped into cohorts by their first election day.

    Partitions of both windows have at most one row per calendar day, regardless of sign-up volume.
    """
    volunteer_days = cleaned.select(
        "volunteer_key", utc_date("start_at").alias("election_day")
    ).filter(has_volunteer_name())
    return (
        volunteer_days.dropna()
        .distinct()
        .withColumn(
            "cohort_day",
            F.min("election_day").over(Window.partitionBy("volunteer_key")),
        )
        .groupBy("cohort_day", "election_day")
        .agg(F.count("*").alias("volunteers"))
        .withColumn(
            "cohort_size", F.max("volunteers").over(Window.partitionBy("cohort_day"))
        )
        .withColumn(
            "retained_percent", percent(F.col("volunteers"), F.col("cohort_size"))
        )
    )


def extract_daily_activity(cleaned: DataFrame) -> DataFrame:
    """Return the district, sign-up date and volunteer key of each sign-up with a named volunteer and a timestamp."""
    valid_signups = cleaned.filter(
        has_volunteer_name() & F.col("signed_up_at").isNotNull()
    )
    return valid_signups.select(
        "district", utc_date("signed_up_at").alias("signup_day"), "volunteer_key"
    )


def compute_daily_totals(
    activity: DataFrame, distinct_activity: DataFrame
) -> DataFrame:
    """Count sign-ups and distinct volunteers per district and day, from raw and deduplicated `extract_daily_activity` rows.

    Structured Streaming does not support distinct aggregations, but it can deduplicate and then count.
    """
    metric = F.col("counted")
    return (
        activity.withColumn("counted", F.lit("signups"))
        .union(distinct_activity.withColumn("counted", F.lit("volunteers")))
        .groupBy("district", "signup_day")
        .agg(
            *(
                F.count_if(metric == name).alias(name)
                for name in ("signups", "volunteers")
            )
        )
    )


def _estimate_distinct(column: str, condition: Column) -> Column:
    """Estimate the distinct count over rows matching `condition`, independent of row order and partitioning.

    Values are hashed first because the sketch ignores empty strings. Unioning the sketch with itself
    forces a register-based estimate instead of one that depends on insertion order.
    """
    sketch = F.hll_sketch_agg(F.when(condition, F.xxhash64(column)), _SKETCH_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_district_reach(cleaned: DataFrame) -> DataFrame:
    """Return each district's sign-up count and approximate distinct counts of volunteers and locations."""
    return cleaned.groupBy("district").agg(
        F.count("*").alias("signups"),
        _estimate_distinct("volunteer_key", has_volunteer_name()).alias("volunteers"),
        _estimate_distinct("location_text", F.col("location_text").isNotNull()).alias(
            "locations"
        ),
    )


def find_frequent_locations(
    signups: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the locations with at least `min_share` of the sign-ups, in one pass with bounded memory.

    The frequent-items sketch is sized to keep its error below 25% of `min_share`. Filtering at 75%
    of `min_share` therefore gives no false negatives, and no false positives below 50% of it.
    """
    max_items_tracked = F.lit(int(12 / min_share))
    top_k = F.lit(int(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", "location_text", max_items_tracked
    )
    top_locations = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked),
        top_k,
    )
    return (
        signups.filter(F.col("location_text").isNotNull())
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant so that empty input yields no groups; Spark fails to combine an empty group.
        .groupBy(F.lit("all"))
        .agg(top_locations.alias("top"), F.sum("total").alias("total"))
        .select("total", F.inline("top").alias("location_text", "signups"))
        .filter(F.col("signups") >= F.col("total") * (0.75 * min_share))
        .drop("total")
    )


def estimate_lead_time_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate per-district quantiles of the lead time from sign-up to shift start, in seconds."""
    lead_seconds = F.when(
        has_volunteer_name(),
        F.unix_seconds("start_at") - F.unix_seconds("signed_up_at"),
    )
    quantiles = F.percentile_approx(
        "lead", [p / 100 for p in _LEAD_PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        cleaned.select("district", lead_seconds.alias("lead"))
        .groupBy("district")
        .agg(F.count("lead").alias("signups"), quantiles.alias("quantiles"))
        .filter(F.col("signups") > 0)
        .select(
            "district",
            "signups",
            *(
                F.col("quantiles")[i].alias(f"p{p}_seconds")
                for i, p in enumerate(_LEAD_PERCENTILES)
            ),
        )
    )
