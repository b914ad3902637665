"""Bloom filters have no false negatives and few false positives, and do not affect results."""

from stewardry.operators import sieve, silver
from stewardry.schema import TABLE_KEY


def test_false_positive_rate_is_low_at_four_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MOST_WORDS", 1000)
    matched_df = sieve.BloomFilter.of(spark.range(4000), ["id"]).caught(
        spark.range(104_000)
    )
    assert matched_df.filter("id < 4000").count() == 4000
    assert matched_df.filter("id >= 4000").count() < 1000


def test_table_width_counts_distinct_column_ids(spark):
    ids = [
        ("a", "1"),
        ("a", "1"),
        ("a", "2"),
        ("b", "1"),
        ("c", ""),
        ("c", ""),
        ("d", None),
    ]
    records = spark.createDataFrame(ids, [TABLE_KEY, "column_id"])
    widths = silver.compute_table_widths(
        records, silver.build_duplicate_column_filter(records)
    )
    assert dict(widths.collect()) == {"a": 2, "b": 1, "c": 1, "d": 0}
