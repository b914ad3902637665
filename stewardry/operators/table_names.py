"""Avoid shuffling a table's four name columns when they can be derived from its key.

The key cannot distinguish a missing name from its placeholder, or a dot in a name from a
delimiter. Only rows with such ambiguous names carry them through the shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.schema import TABLE_KEY, TABLE_NAMES

# A struct of a row's four names, or null if they can be parsed from the key.
AMBIGUOUS_NAMES_COLUMN = "_odd_names"


@cache
def name_in_key(field: str) -> Column:
    """Extract the segment of the table key that normally holds `field`."""
    position = len(TABLE_NAMES) - TABLE_NAMES.index(field)
    return F.substring_index(F.substring_index(TABLE_KEY, ".", position), ".", -1)


@cache
def odd_names() -> Column:
    """Build the `AMBIGUOUS_NAMES_COLUMN` value from the table key and the four name columns."""
    is_ambiguous = F.array(*TABLE_NAMES) != F.array(*map(name_in_key, TABLE_NAMES))
    return F.when(is_ambiguous, F.struct(*TABLE_NAMES))


def restore_table_names(df: DataFrame) -> DataFrame:
    """Restore the four name columns and drop `AMBIGUOUS_NAMES_COLUMN`."""
    ambiguous_names = F.col(AMBIGUOUS_NAMES_COLUMN)
    name_cols = {
        field: F.when(ambiguous_names.isNull(), name_in_key(field)).otherwise(
            ambiguous_names[field]
        )
        for field in TABLE_NAMES
    }
    return df.withColumns(name_cols).drop(AMBIGUOUS_NAMES_COLUMN)
