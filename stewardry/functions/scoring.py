"""Expressions that evaluate the governance rules on cleaned column records."""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.rounding import percentage
from stewardry.rules import OFFICIAL_RULES, Rules


@cache
def filled_count(rules: Rules = OFFICIAL_RULES) -> Column:
    """Count the non-null scored fields in a record."""
    return reduce(
        operator.add, (F.isnotnull(field).cast("int") for field in rules.scored_fields)
    )


def missing_fields(rules: Rules = OFFICIAL_RULES) -> Column:
    """Return the comma-separated names of the scored fields that are null."""
    return F.concat_ws(
        ",", *(F.when(F.isnull(field), field) for field in rules.scored_fields)
    )


def row_score(non_null_count: Column, rules: Rules = OFFICIAL_RULES) -> Column:
    """Return a record's unrounded completeness percentage."""
    return non_null_count * 100.0 / len(rules.scored_fields)


def mean_row_score(
    non_null_count: Column, record_count: Column, rules: Rules = OFFICIAL_RULES
) -> Column:
    """Return the mean completeness percentage, to two decimals, from a group's total counts."""
    return percentage(non_null_count, record_count * len(rules.scored_fields), 2)


def maturity_tier(
    score: Column, high_min: Column | float, medium_min: Column | float
) -> Column:
    """Map a rounded table score to its maturity tier. A null score maps to Low."""
    return (
        F.when(score >= high_min, "High")
        .when(score >= medium_min, "Medium")
        .otherwise("Low")
    )


def unlabeled_pii() -> Column:
    """Check for PII without a security classification. A null PII flag is not a violation."""
    return F.col("pii_flag").eqNullSafe(True) & F.isnull("security_classification")


def violation_conditions() -> dict[str, Column]:
    """Return each rule's violation condition, keyed by flag name. Conditions are never null."""
    return {
        "pii_non_compliant": unlabeled_pii(),
        "unowned": F.isnull("data_steward"),
        "uncertified": F.isnull("certification_level"),
    }
