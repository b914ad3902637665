"""Tests for assigning edits to nightly refresh dates across both DST transitions."""

import pytest
from pyspark.sql import functions as F

from stewardry.functions.clock import next_refresh_date

REFRESH_DATE_BY_TIMESTAMP = {
    "2026-03-07T07:00:00Z": "2026-03-07",
    "2026-03-07T07:00:00.000001Z": "2026-03-08",
    "2026-03-08T06:59:59Z": "2026-03-08",
    "2026-03-08T07:00:00Z": "2026-03-08",
    "2026-03-08T07:00:01Z": "2026-03-09",
    "2026-03-09T06:00:01Z": "2026-03-10",
    "2026-11-01T03:00:00Z": "2026-11-01",
    "2026-11-01T06:30:00Z": "2026-11-01",
    "2026-11-01T07:00:01Z": "2026-11-02",
    "1969-12-31T06:00:00Z": "1969-12-31",
}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edit_maps_to_first_refresh_at_or_after_its_timestamp(spark):
    timestamps_df = spark.createDataFrame(
        [(text,) for text in REFRESH_DATE_BY_TIMESTAMP], "instant string"
    )
    result_df = timestamps_df.select(
        "instant", next_refresh_date(F.to_timestamp("instant")).cast("string")
    )
    assert dict(result_df.collect()) == REFRESH_DATE_BY_TIMESTAMP
