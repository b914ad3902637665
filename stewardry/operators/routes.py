"""Shortest routes from tables to their nearest target, through shared storage locations.

A `route` is a struct of `hops` and the `nearest` target, so the minimum route is the shortest,
with ties broken by the smallest target. A relay table connects one location to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.grouping import union_by_name
from stewardry.operators.skew import join_lookup
from stewardry.schema import TABLE_KEY
from stewardry.sources.scratch import materialize, materialize_counting

# Compact the accumulated routes after this many iterations to keep each query plan small.
PASSES_PER_MERGE = 16


def _extend_route(hops: Column | int) -> Column:
    """Return the `route` struct with `hops` added to its hop count."""
    return F.struct((F.col("route.hops") + hops).alias("hops"), "route.nearest").alias(
        "route"
    )


def find_shortest_table_routes(
    table_locations: DataFrame, routes: DataFrame, most_per_key: int
) -> DataFrame:
    """Return the shortest `route` for each table, given the routes of its locations."""
    candidates = join_lookup(
        table_locations, routes, ["location"], [TABLE_KEY], "inner", most_per_key
    )
    return candidates.groupBy(TABLE_KEY).agg(F.min(_extend_route(1)).alias("route"))


def _build_bidirectional_pairs(
    rows: DataFrame, group_col: str, value_col: str, aliases: tuple[str, str]
) -> DataFrame:
    """For each group with exactly two rows, return its `value_col` pair in both orders."""
    return (
        rows.groupBy(group_col)
        .agg(
            F.min(value_col).alias("one"),
            F.max(value_col).alias("two"),
            F.count("*").alias("sides"),
        )
        .filter("sides = 2")
        .select(
            group_col, F.stack(F.lit(2), "one", "two", "two", "one").alias(*aliases)
        )
    )


def _build_initial_jumps(relays: DataFrame, most_per_key: int) -> DataFrame:
    """Build single-edge jumps along chains, between locations that each have exactly two edges.

    All relay tables between the same two shared locations count as one edge. A jump goes from
    `location` to `end` over the `via` edge, and `onward` is the next edge in the chain.
    """
    shared_locations = relays.groupBy("location").count().filter("count > 1")
    edges = (
        join_lookup(
            relays,
            shared_locations,
            ["location"],
            [TABLE_KEY],
            "left_semi",
            most_per_key,
        )
        .groupBy(TABLE_KEY)
        .agg(
            F.array(F.min("location"), F.max("location")).alias("link"),
            F.count("*").alias("ends"),
        )
        .filter("ends = 2")
        .select("link", F.explode("link").alias("location"))
        .distinct()
    )
    edge_pairs = materialize(
        _build_bidirectional_pairs(edges, "location", "link", ("via", "onward"))
    )
    location_pairs = _build_bidirectional_pairs(
        edge_pairs, "via", "location", ("location", "end")
    )
    return location_pairs.join(
        edge_pairs.withColumnRenamed("location", "end"), ["end", "via"]
    )


def _double_jumps(strides: DataFrame) -> DataFrame:
    """Double the jump length by joining each jump to its successor; there is at most one."""
    next_jumps = strides.select("location", "via", "end", "onward").toDF(
        "end", "onward", "to", "then"
    )
    return strides.join(next_jumps, ["end", "onward"]).select(
        "location", "via", F.col("to").alias("end"), F.col("then").alias("onward")
    )


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("location").agg(F.min("route").alias("route"))


def _improvements(offers: DataFrame, known: DataFrame) -> DataFrame:
    """Return each location's best candidate route, unless an equal or better one is known."""
    known_routes = known.select(
        F.col("location").alias("place"), F.col("route").alias("rival")
    )
    is_dominated = F.equal_null("location", "place") & (
        F.col("rival") <= F.col("route")
    )
    return _select_shortest_routes(offers).join(known_routes, is_dominated, "left_anti")


def find_shortest_location_routes(
    seeds: DataFrame, relays: DataFrame, most_per_key: int
) -> DataFrame:
    """Return the shortest `route` for every location reachable from the seeds via relay tables.

    Each iteration propagates newly improved routes to neighbouring locations and along jumps that
    double in length (pointer jumping), so a long chain of table moves takes O(log n) iterations.
    An iteration writes only the routes that it improves.
    """
    relays, relay_count = materialize_counting(relays)
    most_per_key = min(most_per_key, relay_count)
    frontier, frontier_count = materialize_counting(seeds)
    route_batches = [frontier]
    jumps = _build_initial_jumps(relays, most_per_key)
    jump_count = relay_count
    jump_length = 1
    shortcuts: list[DataFrame] = []
    while frontier_count and relay_count:
        # Jumps in a cycle can double forever, but no route is longer than the relay count.
        if jump_count and jump_length < relay_count:
            jumps, jump_count = materialize_counting(_double_jumps(jumps))
            jump_length *= 2
            shortcuts.append(
                jumps.select("location", "end", F.lit(jump_length).alias("length"))
            )
        table_routes = find_shortest_table_routes(relays, frontier, most_per_key)
        adjacent_routes = join_lookup(
            relays, table_routes, [TABLE_KEY], ["location"], "inner", most_per_key
        )
        # At most two jumps of each length start at a location, so this join has no hot key.
        jump_routes = union_by_name(shortcuts).join(frontier, "location")
        candidates = adjacent_routes.select("location", "route").union(
            jump_routes.select("end", _extend_route(F.col("length")))
        )
        frontier, frontier_count = materialize_counting(
            _improvements(candidates, union_by_name(route_batches))
        )
        route_batches.append(frontier)
        if len(route_batches) > PASSES_PER_MERGE:
            route_batches = [
                materialize(_select_shortest_routes(union_by_name(route_batches)))
            ]
    return _select_shortest_routes(union_by_name(route_batches))
