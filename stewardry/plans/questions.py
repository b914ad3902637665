"""Reports that answer the standard governance questions from the two main Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.assistant import answers, wording
from stewardry.functions.rounding import mean_table_score, percentage
from stewardry.operators import dashboard, findings, gold
from stewardry.plans.layers import open_layers
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import COLUMN_KEY, TABLE_IDENTITY, TABLE_KEY
from stewardry.sources.tables import read_table

DEFAULT_TABLE_NAME = "transactions"


def assistant_benchmark_answers(
    spark: SparkSession, folder: str, table_name: str = DEFAULT_TABLE_NAME
) -> DataFrame:
    """Return one row of ground-truth answers to the standard questions, to test an assistant."""
    return findings.compute_standard_answers(
        open_layers(spark, folder).table_scores, table_name
    )


def low_maturity_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tables in the Low maturity tier."""
    low_tier_tables = open_layers(spark, folder).table_scores.filter(
        "maturity_tier = 'Low'"
    )
    return low_tier_tables.agg(F.count("*").alias("low_tables"))


def pii_non_compliant_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the PII columns without a security classification."""
    violations = open_layers(spark, folder).column_detail.filter("pii_non_compliant")
    return violations.agg(F.count("*").alias("pii_non_compliant_columns"))


def avg_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean table completeness."""
    tables = open_layers(spark, folder).table_scores
    return tables.agg(mean_table_score().alias("avg_completeness_pct"))


def ownership_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both ownership metrics: columns with a steward, and fully stewarded tables."""
    return findings.compute_ownership_metrics(open_layers(spark, folder).table_scores)


def column_ownership_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the official ownership metric: the percentage of columns with a steward."""
    owned_pct = percentage(F.count_if(~F.col("unowned")), F.count("*"), 2)
    return open_layers(spark, folder).column_detail.agg(owned_pct.alias("pct_owned"))


def table_full_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stricter ownership metric: tables in which every column has a steward."""
    metric_cols = (
        "total_tables",
        "fully_owned_tables",
        "tables_with_unowned",
        "fully_owned_pct",
    )
    return ownership_metrics(spark, folder).select(*metric_cols)


def largest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logical table with the most columns."""
    return dashboard.find_largest_table(open_layers(spark, folder).table_scores)


def maturity_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's completeness score and maturity tier."""
    tables = open_layers(spark, folder).table_scores
    return tables.select(*TABLE_IDENTITY, "table_completeness_pct", "maturity_tier")


def column_completeness(
    spark: SparkSession, folder: str, rules: Rules = OFFICIAL_RULES
) -> DataFrame:
    """Return each column's count of populated governance fields and its completeness score."""
    scored = gold.with_completeness(open_layers(spark, folder).silver, rules)
    return scored.select(
        *COLUMN_KEY, TABLE_KEY, "tier2_filled_count", "row_completeness_pct"
    )


def _get_flagged_columns(spark: SparkSession, folder: str, flag: str) -> DataFrame:
    flagged = open_layers(spark, folder).column_detail.filter(flag)
    return flagged.select(*COLUMN_KEY, TABLE_KEY, "column_name", "row_completeness_pct")


def pii_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PII columns without a security classification."""
    return _get_flagged_columns(spark, folder, "pii_non_compliant")


def unowned_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns without a steward."""
    return _get_flagged_columns(spark, folder, "unowned")


def uncertified_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns without a certification level."""
    return _get_flagged_columns(spark, folder, "uncertified")


def non_compliant_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables that violate any of the three governance rules."""
    return findings.find_non_compliant_tables(open_layers(spark, folder).table_scores)


def remediation_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each violation as a finding: what is affected, why it matters, and how to fix it."""
    return findings.build_remediation_findings(open_layers(spark, folder).column_detail)


def tables_per_name(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tables that share each name, and aggregate their metrics."""
    return findings.count_tables_per_name(open_layers(spark, folder).table_scores)


def resolve_table_name(
    spark: SparkSession, folder: str, table_name: str = DEFAULT_TABLE_NAME
) -> DataFrame:
    """Return all candidate keys for an unqualified table name, leaving the choice to the user."""
    return findings.find_candidates_for_name(
        open_layers(spark, folder).table_scores, table_name
    )


def resolve_table_lookups(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Resolve all `table_lookups` by key or name, aggregating the matches of ambiguous names."""
    lookups = read_table(spark, source_dir or folder, "table_lookups")
    return findings.resolve_lookups(open_layers(spark, folder).table_scores, lookups)


def duplicate_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate column names within each table, along with the spread of their scores."""
    return findings.find_duplicate_column_names(
        open_layers(spark, folder).column_detail
    )


def unknown_database_finding(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tables and columns with no recorded database."""
    return findings.summarize_unknown_databases(open_layers(spark, folder).table_scores)


def _parse_questions(
    spark: SparkSession, source_dir: str, tables: DataFrame
) -> DataFrame:
    questions, terms = (
        read_table(spark, source_dir, name) for name in ("questions", "question_terms")
    )
    return wording.parse_questions(questions, terms, tables)


def assistant_question_readings(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Parse the `questions`, and flag whether the assistant understood each or must decline it."""
    parsed = _parse_questions(
        spark, source_dir or folder, open_layers(spark, folder).table_scores
    )
    return parsed.select("question_id", "understood", *wording.PARSED_FIELDS)


def _load_answer_inputs(
    spark: SparkSession, folder: str, source_dir: str | None
) -> tuple[DataFrame, ...]:
    """Return the parsed questions and the two Gold tables needed to answer them."""
    tables, columns = open_layers(spark, folder).gold_for_reuse()
    return _parse_questions(spark, source_dir or folder, tables), tables, columns


def assistant_free_text_answers(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Answer the natural-language `questions` and follow-ups with a finding, rationale and fix."""
    return answers.answer_questions(*_load_answer_inputs(spark, folder, source_dir))


def assistant_answer_evidence(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Return every table and column that supports an answer, so users can act on them."""
    return answers.get_answer_evidence(*_load_answer_inputs(spark, folder, source_dir))
