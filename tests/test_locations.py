"""Tests for alias clusters and nearest stewarded tables on chain, star and random location graphs."""

import random
from unittest.mock import patch

import pytest

from stewardry.jobs import JOBS
from stewardry.operators import routes
from tests.catalogs import make_record, write_sources

CHAIN_LENGTH = 300


@pytest.fixture(scope="module")
def linked(tmp_path_factory):
    rng = random.Random(3)
    chain = [f"chain_{i}" for i in rng.sample(range(CHAIN_LENGTH), CHAIN_LENGTH)]
    table_locations = [
        *(
            (name, f"/chain/{i + offset}")
            for i, name in enumerate(chain)
            for offset in (0, 1)
        ),
        *((name, f"/own/{name}") for name in chain[::3]),
        *((f"leaf_{i}", f"/chain/{i}") for i in range(0, CHAIN_LENGTH, 7)),
        *(
            (f"ring_{i}", f"/ring/{(i + offset) % 9}")
            for i in range(9)
            for offset in (0, 1)
        ),
        *((f"star_{i}", "/star") for i in range(60)),
        *(
            (f"tangle_{rng.randrange(90)}", f"/tangle/{rng.randrange(70)}")
            for _ in range(150)
        ),
        *((f"alone_{i}", "/lake/_unassigned") for i in range(3)),
        ("nowhere", None),
    ]
    stewarded_tables = {
        chain[0],
        chain[40],
        "star_9",
        "star_10",
        "tangle_1",
        "tangle_2",
        "alone_0",
    }
    records = [
        make_record(
            i,
            table_name=name,
            location=location,
            data_steward=f"Team {i}" if name in stewarded_tables else None,
        )
        for i, (name, location) in enumerate(table_locations)
    ]
    return write_sources(tmp_path_factory.mktemp("linked"), raw_metadata=records)


def test_chain_with_two_tables_per_hop_converges_in_few_iterations(spark, tmp_path):
    records = [make_record(0, table_name="start", location="/0")] + [
        make_record(
            f"{name}{hop}-{endpoint}",
            table_name=f"{name}{hop}",
            location=f"/{endpoint}",
            data_steward=None,
        )
        for hop in range(1, 257)
        for name in "ab"
        for endpoint in (hop - 1, hop)
    ]
    source_dir = write_sources(tmp_path, raw_metadata=records)
    with patch.object(
        routes, "_improvements", wraps=routes._improvements
    ) as improvements_spy:
        rows = JOBS["nearest_stewarded_table"](spark, source_dir).collect()
    assert {row.logical_table_key: row.hops for row in rows} == {
        f"crm.sales.core.{name}{hop}": hop for hop in range(1, 257) for name in "ab"
    }
    assert improvements_spy.call_count < 20


def test_placeholder_location_is_configurable(spark, tmp_path):
    records = [
        make_record(n, table_name=f"t{n}", location="/lake/tbd") for n in range(2)
    ]
    source_dir = write_sources(tmp_path, raw_metadata=records)
    clusters_df = JOBS["table_alias_clusters"](
        spark, source_dir, placeholder="/lake/tbd"
    )
    assert [row.cluster_size for row in clusters_df.collect()] == [1, 1]
