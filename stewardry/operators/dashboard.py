"""Executive dashboard datasets, built from the Gold table summary and column detail tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_or_zero
from stewardry.functions.cleaning import or_placeholder
from stewardry.functions.rounding import to_hundredths, percentage, rounded_ratio
from stewardry.operators.ordering import with_global_position
from stewardry.rules import FLAG_COUNTS
from stewardry.schema import TABLE_IDENTITY, TABLE_KEY

# Tie-breakers for tables with the same primary sort value in a worklist.
TIE_BREAK_COLUMNS = (
    TABLE_KEY,
    "system_name",
    "database_name",
    "schema_name",
    "table_name",
)


def build_kpi_components() -> dict[str, Column]:
    """Build the additive measures that each scored table contributes to the KPIs."""
    return {
        "total_tables": F.lit(1),
        "score_hundredths": to_hundredths(F.col("table_completeness_pct")),
        **{name: F.col(name) for name in ("total_columns", *FLAG_COUNTS)},
    }


def build_kpi_sums() -> list[Column]:
    """Build aggregate expressions that sum `build_kpi_components` over a group of tables."""
    return [
        sum_or_zero(component).alias(name)
        for name, component in build_kpi_components().items()
    ]


def compute_compliance_pct(violation_count_col: str, decimals: int = 1) -> Column:
    """Compute the percentage of `total_columns` without the given violation."""
    total_columns = F.col("total_columns")
    return percentage(
        total_columns - F.col(violation_count_col), total_columns, decimals
    )


def build_kpi_columns() -> list[Column]:
    """Build the six KPI columns from the output of `build_kpi_sums`."""
    mean_score = rounded_ratio(
        F.col("score_hundredths"), F.col("total_tables") * 100, 1
    )
    return [
        F.col("total_tables"),
        F.col("total_columns"),
        mean_score.alias("completeness_pct"),
        compute_compliance_pct("uncertified_count").alias("certified_pct"),
        compute_compliance_pct("unowned_count").alias("owned_pct"),
        F.col("pii_non_compliant_count").alias("unlabeled_risk"),
    ]


def kpi_row(tables: DataFrame) -> DataFrame:
    """Compute catalog-wide KPIs. Table-level counts are additive, so no column records are read."""
    return tables.agg(*build_kpi_sums()).select(*build_kpi_columns())


def _compute_distribution(df: DataFrame, group_col: Column, prefix: str) -> DataFrame:
    count_col = f"{prefix}_count"
    counts = df.groupBy(group_col).agg(F.count("*").alias(count_col))
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(f"{prefix}_pct", percentage(F.col(count_col), total))


def tier_distribution(tables: DataFrame) -> DataFrame:
    """Compute the count and percentage of tables in each maturity tier."""
    return _compute_distribution(tables, F.col("maturity_tier"), "table")


def compute_certification_distribution(column_records: DataFrame) -> DataFrame:
    """Compute the count and percentage of columns at each certification level."""
    label = or_placeholder("certification_level").alias("certification_label")
    return _compute_distribution(column_records, label, "column")


def worst_first(tables: DataFrame) -> DataFrame:
    """Rank all tables by completeness, ascending."""
    table_scores = tables.select(
        *TABLE_IDENTITY, "table_completeness_pct", "maturity_tier", "total_columns"
    )
    return with_global_position(
        table_scores, ["table_completeness_pct", *TIE_BREAK_COLUMNS]
    )


def riskiest_first(tables: DataFrame) -> DataFrame:
    """Rank tables that contain unlabeled PII by their non-compliant column count, descending."""
    metric_cols = (*FLAG_COUNTS, "total_columns", "maturity_tier")
    at_risk = tables.filter("pii_non_compliant_count > 0").select(
        *TABLE_IDENTITY, *metric_cols
    )
    sort_order = [F.desc("pii_non_compliant_count"), *TIE_BREAK_COLUMNS]
    return with_global_position(at_risk, sort_order).select(
        "position", TABLE_KEY, *metric_cols
    )


def find_largest_table(tables: DataFrame) -> DataFrame:
    """Return the table with the most columns, breaking ties by the smallest key."""
    sorted_tables = tables.orderBy(F.desc("total_columns"), TABLE_KEY)
    return sorted_tables.select(TABLE_KEY, "total_columns").limit(1)


def drilldown(
    detail: DataFrame, tables: DataFrame, key: str | None = None
) -> DataFrame:
    """Return the column records for the table `key`, defaulting to the largest table."""
    selected_key = (
        find_largest_table(tables).select(TABLE_KEY).scalar() if key is None else key
    )
    return detail.filter(F.col(TABLE_KEY) == selected_key)


def selectable_keys(tables: DataFrame) -> DataFrame:
    """Return the distinct table keys available in the drill-down filter."""
    return tables.select(TABLE_KEY).distinct()
