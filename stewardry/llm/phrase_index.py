"""Positional inverted index with phrase and proximity search, built on DataFrame operations.

Phrases are looked up by their rarest terms. Each term's offset in the phrase is subtracted from its
posting positions, the postings are intersected, and the few remaining candidates are verified word
by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.tables import DOCUMENT_KEY, join_documents, with_document_key
from stewardry.llm.words import extract_alphanumeric_words
from stewardry.operators.lookup import LookupTable
from stewardry.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = ""
_POSITION_COLUMNS = ("doc_id", "position")


@dataclass(frozen=True)
class PhraseIndex:
    """Documents and their materialized postings (`term` hash, document key and `position`)."""

    documents: DataFrame
    postings: DataFrame

    def lengths(self) -> DataFrame:
        """Return the document key and `n_words` for each indexed row."""
        end_postings = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_TOKEN))
        )
        return end_postings.select(
            *DOCUMENT_KEY, F.col("position").cast("long").alias("n_words")
        )


def _append_end_token(words: Column) -> Column:
    return F.concat(words, F.array(F.lit(_END_TOKEN)))


def build_index(docs: DataFrame, only_for: DataFrame | None = None) -> PhraseIndex:
    """Build a full-text index using `extract_alphanumeric_words`; null texts have no words.

    If `only_for` is given, index only the terms that appear in its `words` column.
    """
    documents = with_document_key(docs).drop("document")
    exploded_words = F.posexplode(
        _append_end_token(extract_alphanumeric_words(F.col("text")))
    ).alias("position", "word")
    term = F.xxhash64("word").alias("term")
    postings = documents.select(*DOCUMENT_KEY, exploded_words).select(
        term, *DOCUMENT_KEY, "position"
    )
    if only_for is not None:
        end_token_df = docs.sparkSession.range(1, numPartitions=1).select(
            F.lit(_END_TOKEN)
        )
        words = only_for.select(F.explode("words").alias("word")).union(end_token_df)
        terms = LookupTable.of(words.select(term).distinct())
        postings = terms.join_to(postings, ["term"], _POSITION_COLUMNS, "semi")
    return PhraseIndex(documents, materialize(postings))


def _select_rarest_terms(
    index: PhraseIndex, phrases: DataFrame, n_terms: int
) -> LookupTable:
    """Return each phrase's rarest terms as `term_0`, `offset_0`, etc., by ascending frequency.

    Phrases containing a term that is missing from the index are dropped.
    """
    frequencies = LookupTable.of(index.postings.groupBy("term").count())
    terms = phrases.select(
        "phrase", F.posexplode("words").alias("offset", "word")
    ).select("phrase", "offset", F.xxhash64("word").alias("term"))
    ranked = (
        frequencies.join_to(terms, ["term"], ["phrase"], "left")
        .groupBy("phrase")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                "terms"
            )
        )
        .filter(F.col("terms")[0]["count"].isNotNull())
    )
    length = F.size("terms")
    term_columns = (
        F.col("terms")[F.least(F.lit(rank), length - 1)][field].alias(f"{field}_{rank}")
        for rank in range(n_terms)
        for field in ("term", "offset")
    )
    return LookupTable.of(
        ranked.select("phrase", length.alias("length"), *term_columns)
    )


def _find_candidate_matches(
    index: PhraseIndex, rarest_terms: LookupTable, n_terms: int, slop: int
) -> DataFrame:
    """Find documents and start positions where all of a phrase's rarest terms match within `slop`."""
    postings = index.postings
    if slop:
        slop_positions = F.sequence(F.col("position") - slop, F.col("position") + slop)
        postings = postings.withColumn("position", F.explode(slop_positions))
    candidates = (
        rarest_terms.join_to(
            postings.withColumnRenamed("term", "term_0"), ["term_0"], _POSITION_COLUMNS
        )
        .withColumn("start", F.col("position") - F.col("offset_0"))
        .filter("start >= 0")
    )
    for rank in range(1, n_terms):
        term_column = f"term_{rank}"
        term_postings = rarest_terms.select(term_column).join_to(
            postings.withColumnRenamed("term", term_column),
            [term_column],
            _POSITION_COLUMNS,
            "semi",
        )
        expected_positions = candidates.withColumn(
            "position", F.col("start") + F.col(f"offset_{rank}")
        )
        candidates = join_documents(
            expected_positions, term_postings, "semi", "position", term_column
        )
    return candidates


def _matches_phrase(slop: int) -> Column:
    """Check whether `passage`, which begins `lead` words before the match start, matches `words`."""
    if not slop:
        return F.col("passage") == F.col("words")

    def is_within_slop(word: Column, offset: Column) -> Column:
        max_distance = F.when(offset == 0, 0).otherwise(slop)
        expected_position = F.col("lead") + offset
        start = F.greatest(expected_position - max_distance, F.lit(0))
        return F.array_contains(
            F.slice("passage", start + 1, expected_position + max_distance + 1 - start),
            word,
        )

    return ~F.array_contains(F.transform("words", is_within_slop), False)


def find_phrases(
    index: PhraseIndex, phrases: DataFrame, slop: int = 0, intersected_terms: int = 2
) -> DataFrame:
    """Return the document key, zero-based `start` and `words` for every phrase match.

    The first word must be at `start`, and every other word within `slop` positions of its expected
    position, so `slop=0` requires an exact match. Null and empty phrases match nothing. Duplicate
    phrases and documents do not produce duplicate matches.
    """
    distinct_phrases = phrases.filter(F.size("words") > 0).select("words").distinct()
    queries = LookupTable.of(distinct_phrases.withColumn("phrase", F.xxhash64("words")))
    rarest_terms = _select_rarest_terms(index, queries.rows, intersected_terms)
    candidates = (
        _find_candidate_matches(index, rarest_terms, intersected_terms, slop)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("phrase", "start", "length")).alias("places"))
    )
    n_leading_words = F.least("start", F.lit(slop))
    passage = F.slice(
        "text_words",
        F.col("start") - n_leading_words + 1,
        n_leading_words + F.col("length") + slop,
    )
    passages = (
        join_documents(index.documents, candidates, "inner")
        .select(
            *DOCUMENT_KEY,
            "places",
            extract_alphanumeric_words(F.col("text")).alias("text_words"),
        )
        .select(*DOCUMENT_KEY, "text_words", F.inline("places"))
        .select(
            *DOCUMENT_KEY,
            "phrase",
            "start",
            n_leading_words.alias("lead"),
            passage.alias("passage"),
        )
    )
    matches = queries.join_to(passages, ["phrase"], ["doc_id", "start"]).filter(
        _matches_phrase(slop)
    )
    return matches.select(*DOCUMENT_KEY, "start", "words").distinct()
