"""Parse a question's conditions into clauses and evaluate them against tables or columns.

Conditions are in conjunctive normal form: all clauses must hold, and a clause holds if any of its
literals does. A literal is a predicate or a score threshold, prefixed with `+`, or with `-` if
negated: `+maturity_tier=Low`, `-unowned`, `+<60`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.assistant.wording import NAME_FIELDS
from stewardry.rules import FLAGS, TIERS

# Ordered regex rewrites that turn parsed conditions into literals. Each token has a leading space.
_REWRITE_RULES = (
    (r" not not(?= )", ""),
    (rf" ({'|'.join(TIERS)})(?!\S)", " maturity_tier=$1"),
    (r" (?!(?:not|or)(?!\S))(?=\S)", " +"),
    (r" not \+", " -"),
    # A table has only one tier or system, so "High and Medium tables" is treated as an OR.
    (r"(?<= )(\+(\w+)=\S+) (?=\+\2=)", "$1 or "),
)

_BOOLEAN_PREDICATES = (*FLAGS, "non_compliant", "unknown_database")
_LITERAL_PATTERN = rf"(?:{'|'.join(_BOOLEAN_PREDICATES)}|\w+=\S+|[<>]=?[0-9]+)"
# "Not High or Medium" is not a valid clause because the scope of the negation is ambiguous.
_CLAUSE_PATTERN = rf" (?:\+{_LITERAL_PATTERN}(?: or \+{_LITERAL_PATTERN})*|-{_LITERAL_PATTERN})(?: or -{_LITERAL_PATTERN})*"


def normalize_conditions(conditions: Column) -> Column:
    """Rewrite conditions as signed literals, with `or` between literals of the same clause."""
    text = F.rtrim(F.concat(F.lit(" "), conditions))
    for pattern, replacement in _REWRITE_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def is_well_formed(normalized_text: Column) -> Column:
    """Check that all predicates are recognized and that `not` and `or` are unambiguous."""
    return normalized_text.rlike(rf"\A(?:{_CLAUSE_PATTERN})*\z")


def parse_clauses(normalized_text: Column) -> Column:
    """Parse normalized conditions into an array of clauses, each an array of literals."""
    clauses = F.regexp_extract_all(normalized_text, F.lit(r"\S+(?: or \S+)*"), 0)
    return F.transform(clauses, lambda clause: F.split(clause, " or "))


def name_predicates() -> Column:
    """Return a `field=value` predicate for each name field, or null where the name is null."""
    return F.array(*(F.concat(F.lit(f"{field}="), field) for field in NAME_FIELDS))


def table_predicates() -> Column:
    """Return the predicates that hold for a table and all of its columns."""
    tier = F.concat(F.lit("maturity_tier="), "maturity_tier")
    unknown_database = F.when(F.isnull("database_name"), "unknown_database")
    return F.array_compact(F.concat(name_predicates(), F.array(tier, unknown_database)))


def violation_predicates(flags: dict[str, Column]) -> Column:
    """Return the names of the violated rules, plus `non_compliant` if there are any."""
    predicates = {**flags, "non_compliant": F.greatest(*flags.values())}
    return F.split(
        F.concat_ws(
            " ", *(F.when(condition, name) for name, condition in predicates.items())
        ),
        " ",
    )


def satisfies_clauses(
    clauses: Column, predicates: Column, violations: Column, score: Column
) -> Column:
    """Evaluate the clauses against the given `table_predicates`, `violation_predicates` and score."""

    def evaluate_literal(literal: Column) -> Column:
        predicate = F.substr(literal, F.lit(2))
        score_diff = F.round(
            score - F.ltrim(predicate, F.lit("<>=")).try_cast("double"), 6
        )
        is_true = (
            F.when(
                ~F.left(predicate, F.lit(1)).isin("<", ">"),
                F.array_contains(F.concat(violations, predicates), predicate),
            )
            .when(score_diff == 0, predicate.contains("="))
            .otherwise((score_diff > 0) == predicate.startswith(">"))
        )
        return is_true == literal.startswith("+")

    return F.forall(clauses, lambda clause: F.exists(clause, evaluate_literal))
