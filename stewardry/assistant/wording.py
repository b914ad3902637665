"""Parse natural-language questions into a subject, measure and conditions.

Every word must belong to a phrase in the term mapping or match a name in the catalog. A question
with an unrecognized word is marked as not understood, because ignoring that word would change the
meaning of the question.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.windows import LastNonNull, Lag
from stewardry.operators.ordering import partition_if_skewed, apply_window_functions
from stewardry.operators.skew import join_lookup
from stewardry.schema import TABLE_KEY
from stewardry.sources.scratch import materialize_counting

# Fields whose values a question can reference. A token matching several resolves to the first.
NAME_FIELDS = (TABLE_KEY, "table_name", "database_name", "system_name")

QUESTION_FIELDS = ("question_id", "conversation_id", "turn", "question")
QUESTION_ORDER = ("turn", "question_id")
PARSED_FIELDS = ("previous_id", "subject", "measure", "conditions")

# The mapping is maintained by hand and embedded in the query plan. Larger mappings are rejected.
MAX_TERMS = 10_000

_THRESHOLD_PATTERN = " ([0-9]+)%"


def _collect_term_mapping(terms: DataFrame) -> dict[str, dict[str, str]]:
    rows = terms.take(MAX_TERMS + 1)
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the term mapping has over {MAX_TERMS} phrases")
    return {
        row.phrase: {"role": row.role, "meaning": row.meaning}
        for row in rows
        if row.phrase
    }


def _tokenize_question(mapping: dict[str, dict[str, str]]) -> Column:
    """Tokenize the question left to right by longest phrase match, falling back to single words."""
    stripped_text = F.regexp_replace(
        "question", r'(?<!\S)[?!.,"]++|(?<![?!.,"])[?!.,"]++(?!\S)', ""
    )
    phrase_patterns = (
        re.escape(phrase)
        + (
            f"(?:{_THRESHOLD_PATTERN})?"
            if mapping[phrase]["role"] == "comparison"
            else ""
        )
        for phrase in sorted(mapping, key=len, reverse=True)
    )
    token_pattern = f"(?iu)(?:{'|'.join([*phrase_patterns, '[^ ]+'])})(?![^ ])"
    return F.regexp_extract_all(
        F.regexp_replace(stripped_text, r"\s+", " "), F.lit(token_pattern), 0
    )


def _lookup_term(mapping: dict[str, dict[str, str]]) -> Column:
    """Look up the role and meaning of the token in `piece`; null if it is not a known phrase.

    A comparison without a threshold gets a null meaning.
    """
    term_map = F.from_json(
        F.lit(json.dumps(mapping)), "map<string, struct<role string, meaning string>>"
    )
    phrase = F.lower("piece")
    threshold = F.regexp_extract("piece", rf"{_THRESHOLD_PATTERN}\z", 1)
    term = F.coalesce(
        term_map[phrase],
        term_map[F.regexp_replace(phrase, rf"{_THRESHOLD_PATTERN}\z", "")],
    )
    comparison_term = term.withField(
        "meaning", F.concat(term["meaning"], F.nullif(threshold, F.lit("")))
    )
    return F.when(term["role"] == "comparison", comparison_term).otherwise(term)


def _build_catalog_terms(tables: DataFrame) -> DataFrame:
    """Build a lookup from each catalog name (`piece`) to its `field=value` condition (`term`)."""
    field = F.lit(list(NAME_FIELDS))[F.min("field")]
    term = F.struct(
        F.lit("name").alias("role"), F.concat_ws("=", field, "piece").alias("meaning")
    )
    names = tables.select(F.posexplode(F.array(*NAME_FIELDS)).alias("field", "piece"))
    return names.groupBy("piece").agg(term.alias("term"))


def _parse_without_context(
    questions: DataFrame, terms: DataFrame, tables: DataFrame
) -> DataFrame:
    """Parse each question in isolation, flagging valid ones (`is_sound`) and follow-ups (`follows`)."""
    mapping = _collect_term_mapping(terms)
    tokens, token_count = materialize_counting(
        questions.select(
            *QUESTION_FIELDS,
            F.posexplode_outer(_tokenize_question(mapping)).alias("place", "piece"),
        ).withColumn("term", _lookup_term(mapping))
    )
    is_unmapped = F.isnull("term") & F.isnotnull("piece")
    unmapped_tokens = tokens.filter(is_unmapped).drop("term")
    name_tokens = join_lookup(
        unmapped_tokens,
        _build_catalog_terms(tables),
        ["piece"],
        ["question_id"],
        "left",
        token_count,
    )
    indexed_term = F.when(
        ~F.col("term.role").eqNullSafe("filler"), F.struct("place", "term.*")
    )
    question_terms = (
        tokens.filter(~is_unmapped)
        .unionByName(name_tokens)
        .groupBy(*QUESTION_FIELDS)
        .agg(F.sort_array(F.collect_list(indexed_term)).alias("parts"))
    )

    def get_meanings(*roles: str) -> Column:
        return F.filter("parts", lambda term: term["role"].isin(*roles))["meaning"]

    is_valid = (F.size("parts") > 0) & F.forall(
        "parts", lambda term: term["meaning"].isNotNull()
    )
    return question_terms.select(
        *QUESTION_FIELDS,
        is_valid.alias("is_sound"),
        (F.size(get_meanings("follow_up")) > 0).alias("follows"),
        F.get(get_meanings("subject"), 0).alias("subject"),
        F.try_element_at(get_meanings("measure"), F.lit(-1)).alias("measure"),
        F.array_join(
            get_meanings("name", "comparison", "condition", "operator"), " "
        ).alias("conditions"),
    )


def parse_questions(
    questions: DataFrame, terms: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return each question with an `understood` flag and, if true, its `PARSED_FIELDS` and `thread`.

    A follow-up is understood only if the previous question is, and inherits its subject and measure
    unless it specifies its own. A thread is an initial question plus its follow-ups, identified by
    the initial question's id.
    """
    partition_keys = ["conversation_id"]
    is_thread_start = ~F.col("follows")
    turns = partition_if_skewed(
        _parse_without_context(questions, terms, tables),
        partition_keys,
        QUESTION_ORDER,
        questions,
    )
    turns_with_context = apply_window_functions(
        turns,
        partition_keys,
        QUESTION_ORDER,
        understood=LastNonNull(
            F.when(is_thread_start | ~F.col("is_sound"), F.col("is_sound"))
        ),
        thread=LastNonNull(F.when(is_thread_start, F.col("question_id"))),
        previous_id=Lag(F.col("question_id")),
        subject=LastNonNull(F.coalesce("subject", F.when(is_thread_start, "tables"))),
        measure=LastNonNull(F.coalesce("measure", F.when(is_thread_start, "count"))),
    )
    understood = F.col("understood").eqNullSafe(True)
    return turns_with_context.withColumn(
        "previous_id", F.when(~is_thread_start, F.col("previous_id"))
    ).select(
        *QUESTION_FIELDS,
        understood.alias("understood"),
        *(
            F.when(understood, F.col(name)).alias(name)
            for name in (*PARSED_FIELDS, "thread")
        ),
    )
