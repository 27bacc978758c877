"""Entity resolution: find distinct volunteer keys that likely belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.text import trim_whitespace
from pollcrew.operators.signups import has_volunteer_name
from pollcrew.relational.components import connected_components
from pollcrew.relational.edit_distance import find_close_pairs_among
from pollcrew.relational.lookup import lookup_join
from pollcrew.session import checkpoint_dataframe

MAX_EDIT_DISTANCE = 2

# A phone or email shared by more keys than this is treated as a placeholder (e.g. none@example.org).
MAX_KEYS_PER_CONTACT = 20


def find_near_duplicates(
    cleaned_signups: DataFrame, max_edit_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return pairs of keys that share a phone number and have names within `max_edit_distance`.

    Empty and all-zero phone numbers are ignored.
    """
    volunteers = cleaned_signups.select("volunteer_key", "phone").distinct()
    name = F.left("volunteer_key", F.length("volunteer_key") - F.length("phone") - 1)
    names = checkpoint_dataframe(volunteers.select("phone", name.alias("text"))).filter(
        F.col("phone").rlike("[1-9]")
    )
    shared_phones = (
        names.groupBy("phone").count().filter(F.col("count") > 1).select("phone")
    )
    pairs = find_close_pairs_among(
        lookup_join(names, shared_phones, ["phone"], "left_semi"),
        max_edit_distance,
        within=["phone"],
    )
    keys = [F.concat_ws("_", name, "phone") for name in ("left_text", "right_text")]
    return pairs.select(
        F.least(*keys).alias("key_a"), F.greatest(*keys).alias("key_b"), "distance"
    )


def cluster_by_contact(
    cleaned_signups: DataFrame, max_keys_per_contact: int = MAX_KEYS_PER_CONTACT
) -> DataFrame:
    """Cluster keys connected by a shared phone or email. Each cluster represents a person or household."""
    volunteers = cleaned_signups.select(
        "volunteer_key", "phone", F.lower(trim_whitespace("email")).alias("email")
    )
    contacts = checkpoint_dataframe(
        volunteers.unpivot(
            "volunteer_key", ["phone", "email"], "kind", "contact"
        ).distinct()
    )
    contacts = contacts.filter(has_volunteer_name())

    # Linking a contact's keys to a single hub key gives the same connected components as pairwise edges.
    hubs = (
        contacts.filter(F.col("contact") != "")
        .groupBy("kind", "contact")
        .agg(F.min("volunteer_key").alias("hub"), F.count("*").alias("users"))
        .filter(F.col("users").between(2, max_keys_per_contact))
    )
    edges = lookup_join(contacts, hubs, ["kind", "contact"], "inner").select(
        "volunteer_key", "hub"
    )
    members = checkpoint_dataframe(
        connected_components(edges).toDF("volunteer_key", "component")
    )
    clusters = members.groupBy("component").agg(
        F.min("volunteer_key").alias("cluster_key"), F.count("*").alias("cluster_size")
    )

    # The phone is part of the key, so every key has exactly one phone row.
    all_keys = contacts.filter(F.col("kind") == "phone").select("volunteer_key")
    return all_keys.join(
        lookup_join(members, clusters, ["component"]), "volunteer_key", "left"
    ).select(
        "volunteer_key",
        F.coalesce("cluster_key", "volunteer_key").alias("cluster_key"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
