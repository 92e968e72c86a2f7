"""Detect PII in payment metadata and link records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from settlebook.functions.documents import (
    has_top_level_key,
    is_object,
    has_key_at_any_depth,
)
from settlebook.functions.text import extract_digits, normalize_text
from settlebook.operators.graph import connected_components
from settlebook.operators.skew import salted_join
from settlebook.plans.privacy.register import PII_METADATA_KEYS
from settlebook.sources.folders import materialize


def find_metadata_pii(payments: DataFrame) -> DataFrame:
    """Count payments with PII keys, and those that scrubbing would catch, per source institution."""
    flagged = payments.withColumn("is_object", is_object("metadata"))
    has_pii = col("is_object") & has_key_at_any_depth("metadata", PII_METADATA_KEYS)
    return flagged.groupBy("source_institution").agg(
        count("*").alias("tx_count"),
        count_if(~col("is_object")).alias("not_object"),
        count_if(has_pii).alias("leaking"),
        count_if(has_top_level_key("metadata", PII_METADATA_KEYS)).alias("scrubbable"),
        F.max(when(has_pii, col("created_at"))).alias("last_leak_at"),
    )


def cluster_identities(users: DataFrame) -> DataFrame:
    """Cluster users that are transitively linked by a shared document number or email.

    Returns (user_id, cluster_id, cluster_size). Users sharing an identifier are linked to the
    lowest user ID among them instead of pairwise, so the edge count stays linear rather than
    quadratic even when millions of users share a placeholder value.
    """
    identifier_key = ["kind", "value"]
    identifiers = users.select(
        col("id").alias("node"),
        posexplode(array(extract_digits("document"), normalize_text("email"))).alias(
            *identifier_key
        ),
    ).filter(col("value") != "")
    shared_identifiers = (
        identifiers.groupBy(*identifier_key)
        .agg(F.min("node").alias("neighbour"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = salted_join(
        identifiers, shared_identifiers, identifier_key, spread_by=["node"]
    )
    members = materialize(
        connected_components(edges.select("node", "neighbour")), "members"
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = salted_join(members, clusters, ["component"], spread_by=["node"])
    return users.join(assignments, col("id") == col("node"), "left").select(
        col("id").alias("user_id"),
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_linked_legacy_users(
    accounts: DataFrame, legacy_accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the `user_id` of each legacy user in the identity cluster of an owner of `accounts`."""
    join_keys = ["institution_code", "account_number"]
    owners = (
        legacy_accounts.join(accounts, join_keys, "left_semi")
        .select("user_id")
        .distinct()
    )
    clusters = materialize(cluster_identities(users), "clusters")
    owner_clusters = (
        clusters.join(owners, "user_id", "left_semi").select("cluster_id").distinct()
    )
    linked_users = salted_join(
        clusters, owner_clusters, ["cluster_id"], "left_semi", spread_by=["user_id"]
    )
    return linked_users.select("user_id")
