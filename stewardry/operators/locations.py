"""Graph operations on tables that share storage locations: alias clusters and nearest stewards.

Pairwise links between tables are never enumerated. All operations use placements, the distinct
(table key, location) pairs, so a location shared by n tables needs only n rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.components import connected_components
from stewardry.operators.grouping import get_mode_per_key
from stewardry.operators.routes import (
    find_shortest_location_routes,
    find_shortest_table_routes,
)
from stewardry.operators.skew import join_lookup, get_max_group_size
from stewardry.schema import TABLE_KEY
from stewardry.sources.scratch import materialize, materialize_counting

# Placeholder that source systems report for tables with no assigned location.
UNASSIGNED_LOCATION = "/lake/_unassigned"


def _nullify_placeholder_location(placeholder: str) -> Column:
    return F.nullif("location", F.lit(placeholder)).alias("location")


def find_alias_clusters(
    silver_df: DataFrame, placeholder: str = UNASSIGNED_LOCATION
) -> DataFrame:
    """Assign each table key to its connected component in the graph of shared locations."""
    placements_df, row_count = materialize_counting(
        silver_df.groupBy(TABLE_KEY, _nullify_placeholder_location(placeholder)).count()
    )
    located_df = placements_df.filter("location IS NOT NULL")
    shared_locations_df = (
        located_df.groupBy("location")
        .agg(F.min(TABLE_KEY).alias("a"), F.count("*").alias("tables"))
        .filter("tables > 1")
    )
    linked_df = join_lookup(
        located_df, shared_locations_df, ["location"], [TABLE_KEY], "inner", row_count
    )
    edges_df = linked_df.select("a", F.col(TABLE_KEY).alias("b")).filter("a != b")
    components_df = connected_components(edges_df)

    members_df, row_count = materialize_counting(
        placements_df.groupBy(TABLE_KEY)
        .agg(F.sum("count").alias("columns"))
        .join(components_df.withColumnRenamed("node", TABLE_KEY), TABLE_KEY, "left")
        .withColumn("component", F.coalesce("component", TABLE_KEY))
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min(TABLE_KEY).alias("cluster_key"),
        F.count("*").alias("cluster_size"),
        F.sum("columns").alias("cluster_columns"),
    )
    clustered_df = join_lookup(
        members_df, clusters_df, ["component"], [TABLE_KEY], "inner", row_count
    )
    return clustered_df.drop("component", "columns")


def _get_placements_with_contacts(silver_df: DataFrame, placeholder: str) -> DataFrame:
    """Return placements with the table's most frequent steward, or null, as `contact_steward`."""
    counts_df, row_count = materialize_counting(
        silver_df.groupBy(
            TABLE_KEY, _nullify_placeholder_location(placeholder), "data_steward"
        ).count()
    )
    contacts_df = get_mode_per_key(
        counts_df, [TABLE_KEY], "data_steward", weight="count"
    ).select(TABLE_KEY, F.col("data_steward").alias("contact_steward"))
    placements_df = counts_df.select(TABLE_KEY, "location").distinct()
    return join_lookup(
        placements_df,
        contacts_df,
        [TABLE_KEY],
        ["location"],
        "left",
        row_count,
        probe=counts_df,
    )


def _find_seed_locations(placements_df: DataFrame) -> DataFrame:
    """Return zero-hop routes for locations shared by tables with and without a steward."""
    seed_route = F.struct(
        F.lit(0).alias("hops"), F.struct(TABLE_KEY, "contact_steward").alias("nearest")
    )
    has_steward = F.isnotnull("contact_steward")
    return (
        placements_df.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(
            F.when(
                F.bool_or(~has_steward), F.min(F.when(has_steward, seed_route))
            ).alias("route")
        )
        .filter("route IS NOT NULL")
    )


def find_nearest_stewarded_tables(
    silver_df: DataFrame, placeholder: str = UNASSIGNED_LOCATION
) -> DataFrame:
    """Find the nearest stewarded table and its most frequent steward for each orphan table.

    An orphan is a table with no steward. Shortest paths pass only through relays (orphans with
    multiple locations), so the search skips the rest of the catalog.
    """
    placements_df = materialize(_get_placements_with_contacts(silver_df, placeholder))
    orphans_df = placements_df.filter("contact_steward IS NULL").drop("contact_steward")
    located_df = orphans_df.filter("location IS NOT NULL")
    max_group_size = get_max_group_size(located_df, TABLE_KEY, "location")

    multi_location_df = located_df.groupBy(TABLE_KEY).count().filter("count > 1")
    relays_df = join_lookup(
        located_df,
        multi_location_df,
        [TABLE_KEY],
        ["location"],
        "left_semi",
        max_group_size,
    )
    routes_df = find_shortest_location_routes(
        _find_seed_locations(placements_df), relays_df, max_group_size
    )
    return (
        orphans_df.select(TABLE_KEY)
        .distinct()
        .join(
            find_shortest_table_routes(located_df, routes_df, max_group_size),
            TABLE_KEY,
            "left",
        )
        .select(
            TABLE_KEY,
            "route.hops",
            F.col(f"route.nearest.{TABLE_KEY}").alias("nearest_key"),
            "route.nearest.contact_steward",
        )
    )
