"""Tests for shortest-path search on a mesh of locations, where no shortcuts can skip hops."""

from stewardry.operators import routes
from stewardry.schema import TABLE_KEY
from stewardry.sources.scratch import materialize_counting


def test_each_iteration_writes_only_improved_routes(spark, monkeypatch):
    written_row_counts = []

    def materialize_spy(df):
        materialized_df, count = materialize_counting(df)
        if "route" in df.columns:
            written_row_counts.append(count)
        return materialized_df, count

    monkeypatch.setattr(routes, "materialize_counting", materialize_spy)
    monkeypatch.setattr(routes, "PASSES_PER_MERGE", 2)
    # Each table links three consecutive locations in 0..12. Locations 0 and 12 are the seed nodes.
    edges_df = spark.range(11, numPartitions=1).selectExpr(
        f"string(id) AS {TABLE_KEY}", "explode(sequence(id, id + 2)) AS location"
    )
    seeds_df = spark.sql(
        "VALUES (0L, 'west'), (12L, 'east') AS seeds(location, nearest)"
    ).selectExpr("location", "struct(0 AS hops, nearest) AS route")

    shortest_routes = dict(
        routes.find_shortest_location_routes(
            seeds_df, edges_df, most_per_key=3
        ).collect()
    )
    assert [shortest_routes[location].hops for location in range(13)] == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        3,
        2,
        2,
        1,
        1,
        0,
    ]
    assert [shortest_routes[location].nearest for location in range(13)] == [
        "west"
    ] * 6 + ["east"] * 7
    assert written_row_counts == [2, 4, 4, 3, 0]
