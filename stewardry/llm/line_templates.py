"""Removal of lines whose template recurs across documents, using DataFrame operations.

Lines are parsed with a fixed-depth tree (He, Zhu, Zheng and Lyu, "Drain: an online log parsing
approach with fixed depth tree", 2017). Tokens containing a digit are masked, and each line is
assigned to a leaf by its token count and leading tokens. Within a leaf, lines that match a seed
line at enough positions share its template, and the differing positions are its variable fields.

Seeds are selected by frequency rather than arrival order: for each token that is frequent at a
position in a leaf, the most frequent line with that token at that position becomes a seed. The
result is therefore independent of line order, and a leaf of any size needs only aggregations.

The first round finds the dominant templates of each leaf. Later rounds recompute frequencies over
the unassigned lines and select more seeds, with `min_documents` as the only threshold, until no
remaining line has enough frequent tokens to belong to a recurring template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm.tables import (
    DOCUMENT_KEY,
    intermediate_tables,
    join_documents,
    with_document_key,
    evaluate_once,
)
from stewardry.llm.words import split_on_whitespace
from stewardry.operators.grouping import union_by_name
from stewardry.operators.lookup import LookupTable
from stewardry.sources.scratch import materialize, materialize_with_metrics

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

# The seed limit grows by this factor each round, so lines that have frequent tokens but no shared
# template need only a logarithmic number of rounds.
_SEED_LIMIT_GROWTH = 8


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for clustering lines into templates and detecting recurring templates.

    A template is recurring if it appears in at least `min_documents` documents. The first
    `leading_tokens` tokens form the path to a leaf, and a line matches a seed if at least a
    `min_similarity` fraction of its remaining tokens equal the seed's. A token is frequent at a
    position if at least `min_documents` lines in the leaf have it there. Frequent tokens found in
    at least a `min_share` fraction of the leaf's lines determine the initial seeds.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    min_similarity: float = 0.5
    min_share: float = 0.1


@dataclass(frozen=True)
class _ParsedCorpus:
    """A parsed corpus. A `shape` is the hash of a masked line; a template id is its seed's shape."""

    lines: DataFrame
    shapes: DataFrame
    members: LookupTable
    recurring: LookupTable


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _masked_tokens(line: Column) -> Column:
    masked = F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    return split_on_whitespace(F.when(line.rlike("[0-9]"), masked).otherwise(line))


def _has_unmasked_tokens(tokens: Column) -> Column:
    return F.exists(tokens, lambda token: token != WILDCARD)


def _display_tokens(line: Column) -> Column:
    """Return the masked tokens, or the original tokens if every token would be masked."""
    return evaluate_once(
        _masked_tokens(line),
        lambda tokens: F.when(_has_unmasked_tokens(tokens), tokens).otherwise(
            split_on_whitespace(line)
        ),
    )


def _assign_lines_to_leaves(texts: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Return the document key, line number, `leaf` and `shape` of each non-blank line.

    A fully masked line shares its leaf only with lines that have the same original tokens.
    """
    path_hash = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, rules.leading_tokens))
    unmasked_hash = F.xxhash64(split_on_whitespace(F.col("content")))
    leaf = F.when(_has_unmasked_tokens(F.col("tokens")), path_hash).when(
        F.size("tokens") > 0, unmasked_hash
    )
    leaf_assignments = (
        texts.select(
            *DOCUMENT_KEY,
            F.posexplode(_split_lines(F.col("text"))).alias("line", "content"),
        )
        .select(
            *DOCUMENT_KEY,
            "line",
            "content",
            _masked_tokens(F.col("content")).alias("tokens"),
        )
        .select(
            *DOCUMENT_KEY,
            "line",
            leaf.alias("leaf"),
            F.xxhash64("tokens").alias("shape"),
        )
    )
    return materialize(leaf_assignments).filter("leaf IS NOT NULL")


def _get_candidate_shapes(
    texts: DataFrame, leaf_assignments: DataFrame, rules: TemplateConfig
) -> DataFrame:
    """Return distinct shapes and their `tokens` for leaves with at least `min_documents` lines."""
    sample = F.min(F.struct(*DOCUMENT_KEY, "line")).alias("sample")
    shapes = materialize(
        leaf_assignments.groupBy("leaf", "shape").agg(
            F.count("*").alias("n_lines"), sample
        )
    )
    leaves = shapes.groupBy("leaf").agg(F.sum("n_lines").alias("leaf_lines"))
    candidate_leaves = LookupTable.of(
        leaves.filter(F.col("leaf_lines") >= rules.min_documents)
    )
    shape_cols = ("leaf", "shape", "n_lines", "leaf_lines")
    samples_by_doc = (
        candidate_leaves.join_to(shapes, ["leaf"], ["shape"])
        .select("sample.*", *shape_cols)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("line", *shape_cols)).alias("wanted"))
    )
    return materialize(
        join_documents(texts, samples_by_doc, "inner")
        .select(_split_lines(F.col("text")).alias("lines"), "wanted")
        .select("lines", F.inline("wanted"))
        .select(*shape_cols, F.col("lines")[F.col("line")].alias("content"))
        .distinct()
        .select(*shape_cols, _display_tokens(F.col("content")).alias("tokens"))
    )


def _select_initial_seed_ranks(shapes: DataFrame, rules: TemplateConfig) -> LookupTable:
    """Return the ranks of each leaf's initial seeds in the `elected` column.

    There are at most 1 / `min_share` seeds per position, and usually just one. `is_open` marks
    leaves with enough frequent tokens for a line to become a seed in a later round.
    """
    is_dominant = F.col("support") >= F.col("leaf_lines") * rules.min_share
    return LookupTable.of(
        shapes.withColumn("quorum", _min_shared_features(rules))
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .filter(F.col("place") >= rules.leading_tokens)
        .groupBy("leaf", "leaf_lines", "quorum", F.xxhash64("place", "token"))
        .agg(F.sum("n_lines").alias("support"), F.max(_shape_rank()).alias("standing"))
        .filter(F.col("support") >= rules.min_documents)
        .groupBy("leaf")
        .agg(
            F.collect_set(F.when(is_dominant, F.col("standing"))).alias("elected"),
            (F.count("*") >= F.min("quorum")).alias("is_open"),
        )
    )


def _build_initial_seeds(shapes: DataFrame, seed_ranks: LookupTable) -> LookupTable:
    selected_ranks = seed_ranks.rows.select(
        "leaf", F.explode("elected").alias("standing")
    )
    ranked_shapes = shapes.withColumn("standing", _shape_rank())
    seeds = ranked_shapes.join(selected_ranks.hint("merge"), ["leaf", "standing"])
    return LookupTable.of(
        seeds.select(
            "leaf",
            "standing",
            F.col("shape").alias("template"),
            F.col("tokens").alias("seed"),
        )
    )


def _shape_rank() -> Column:
    """Return a sort key that ranks a leaf's shapes by line count, breaking ties by hash."""
    return F.col("n_lines").cast("decimal(16)") * F.lit(str(2**64)).cast(
        "decimal(20)"
    ) + F.col("shape")


def _token_features(rules: TemplateConfig) -> Column:
    """Return a (leaf, position, token) feature hash for each token after the leading tokens."""
    hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64("leaf", position, token)
    )
    return F.slice(hashes, rules.leading_tokens + 1, F.size("tokens"))


def _min_shared_features(rules: TemplateConfig) -> Column:
    """Return the minimum number of features a shape must share with a seed to match it."""
    n_compared = F.size("tokens") - rules.leading_tokens
    return F.greatest(F.ceil(n_compared * rules.min_similarity), F.lit(1)).cast("int")


def _with_frequent_features(
    shapes: DataFrame, rules: TemplateConfig
) -> DataFrame | None:
    """Add each shape's frequent features as `common`, in ascending order of support.

    `decisive` is the shape's k-th most frequent feature, where k is `_min_shared_features`. Its
    support is an upper bound on the line count of any template for the shape, so a shape without
    one has no recurring template. Returns None if no shape can be a seed.
    """
    features = shapes.select(
        "leaf", "shape", "n_lines", F.explode(_token_features(rules)).alias("vote")
    )
    feature_support = features.groupBy("vote").agg(F.sum("n_lines").alias("support"))
    frequent_features = LookupTable.of(
        feature_support.filter(F.col("support") >= rules.min_documents)
    )
    if not frequent_features.size:
        return None
    features_by_shape = (
        frequent_features.join_to(features, ["vote"], ["shape"])
        .groupBy("leaf", "shape")
        .agg(F.sort_array(F.collect_list(F.struct("support", "vote"))).alias("ballot"))
    )
    featurized = shapes.join(
        features_by_shape.hint("merge"), ["leaf", "shape"], "left"
    ).select(
        "leaf",
        "shape",
        "n_lines",
        "tokens",
        F.coalesce("ballot.vote", F.array()).alias("common"),
        F.try_element_at("ballot", -_min_shared_features(rules)).alias("decisive"),
    )
    materialized, n_candidates = materialize_with_metrics(
        featurized, F.count("decisive")
    )
    return materialized if n_candidates else None


def _prefix_features(rules: TemplateConfig) -> Column:
    """Return a shape's rarest features for prefix filtering.

    The prefix is long enough that any two similar shapes share a feature in it. Requires the
    `common` column from `_with_frequent_features`.
    """
    ordered = F.concat(
        F.sort_array(F.array_except(_token_features(rules), "common")), "common"
    )
    return evaluate_once(
        ordered,
        lambda features: F.slice(
            features, 1, F.size(features) - _min_shared_features(rules) + 1
        ),
    )


def _select_additional_seeds(
    shapes: DataFrame, rules: TemplateConfig, seed_limit: int
) -> LookupTable:
    """Select up to `seed_limit` seeds per `decisive` feature. Higher support ranks higher."""
    candidate = F.struct(
        F.struct("decisive.support", _shape_rank().alias("own")).alias("standing"),
        F.col("shape").alias("template"),
        F.col("tokens").alias("seed"),
        _prefix_features(rules).alias("rarest"),
    )
    return LookupTable.of(
        shapes.filter("decisive IS NOT NULL")
        .groupBy("leaf", "decisive.vote", F.pmod("shape", F.lit(seed_limit)))
        .agg(F.max(candidate).alias("elected"))
        .select("leaf", "elected.*")
    )


def _find_candidate_pairs(
    shapes: DataFrame, seeds: LookupTable, rules: TemplateConfig
) -> DataFrame:
    """Pair shapes only with seeds that share a prefix feature, since a leaf may have many seeds."""
    features = shapes.select(
        "leaf", "shape", F.explode(_prefix_features(rules)).alias("vote")
    )
    pairs = (
        seeds.select("template", F.explode("rarest").alias("vote"))
        .join_to(features, ["vote"], ["shape"])
        .groupBy("leaf", "shape")
        .agg(F.collect_set("template").alias("templates"))
        .join(shapes.hint("merge"), ["leaf", "shape"])
        .select("leaf", "shape", "tokens", F.explode("templates").alias("template"))
    )
    seed_lookup = seeds.select("leaf", "template", "standing", "seed")
    return seed_lookup.join_to(pairs, ["leaf", "template"], ["shape"])


def _match_best_seeds(pairs: DataFrame, rules: TemplateConfig) -> LookupTable:
    """Match each shape to its highest-ranked seed that meets `min_similarity`, if any.

    Each result row has the seed's `template` and the token positions that differ (`vary`).
    """
    mismatches = F.zip_with(
        "tokens", "seed", lambda token, seed_token: token != seed_token
    )
    variable_positions = F.array_compact(
        F.transform(mismatches, lambda differs, position: F.when(differs, position))
    )
    n_compared = F.size("tokens") - rules.leading_tokens
    best_matches = (
        pairs.withColumn("vary", variable_positions)
        .filter(n_compared - F.size("vary") >= n_compared * rules.min_similarity)
        .groupBy("leaf", "shape")
        .agg(F.max(F.struct("standing", "template", "vary")).alias("best"))
    )
    return LookupTable.of(
        best_matches.select("leaf", "shape", "best.template", "best.vary")
    )


def _get_unassigned_shapes(
    shapes: DataFrame, members: LookupTable, active_leaves: LookupTable
) -> DataFrame:
    """Return the shapes in `active_leaves` that did not match a seed."""
    leaves = LookupTable(
        active_leaves.rows.select("leaf").distinct(), active_leaves.size
    )
    active_shapes = leaves.join_to(shapes, ["leaf"], ["shape"])
    return active_shapes.join(members.rows.hint("merge"), ["leaf", "shape"], "anti")


def _cluster_shapes(shapes: DataFrame, rules: TemplateConfig) -> LookupTable:
    """Cluster shapes iteratively and union the `_match_best_seeds` results of all rounds.

    The loop terminates because every seed matches itself.
    """
    seed_ranks = _select_initial_seed_ranks(shapes, rules)
    seeds = _build_initial_seeds(shapes, seed_ranks)
    matches = [_match_best_seeds(seeds.join_to(shapes, ["leaf"], ["shape"]), rules)]
    unassigned = _get_unassigned_shapes(
        shapes,
        matches[-1],
        LookupTable(seed_ranks.rows.filter("is_open"), seed_ranks.size),
    )
    seed_limit = 1
    while (featurized := _with_frequent_features(unassigned, rules)) is not None:
        seeds = _select_additional_seeds(featurized, rules, seed_limit)
        matches.append(
            _match_best_seeds(_find_candidate_pairs(featurized, seeds, rules), rules)
        )
        unassigned = _get_unassigned_shapes(featurized, matches[-1], seeds)
        seed_limit *= _SEED_LIMIT_GROWTH
    return LookupTable(
        union_by_name([table.rows for table in matches]),
        sum(table.size for table in matches),
    )


def _parse_corpus(docs: DataFrame, rules: TemplateConfig) -> _ParsedCorpus:
    texts = with_document_key(docs).drop("document")
    leaf_assignments = _assign_lines_to_leaves(texts, rules)
    shapes = _get_candidate_shapes(texts, leaf_assignments, rules)
    members = _cluster_shapes(shapes, rules)
    lines = members.join_to(
        leaf_assignments, ["leaf", "shape"], ["doc_id", "line"], "left"
    ).select(
        *DOCUMENT_KEY, "line", "leaf", F.coalesce("template", "shape").alias("template")
    )
    recurring = (
        lines.groupBy("leaf", "template")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("n_documents") >= rules.min_documents)
    )
    return _ParsedCorpus(lines, shapes, members, LookupTable.of(recurring))


def find_recurring_templates(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the templates that `drop_recurring_lines` removes.

    The output columns are `template`, `n_documents` and `first_doc_id`.
    """
    with intermediate_tables(docs.sparkSession):
        corpus = _parse_corpus(docs, rules)
        variable_positions = (
            corpus.members.rows.select(
                "leaf", "template", F.explode("vary").alias("place")
            )
            .groupBy("leaf", "template")
            .agg(F.collect_set("place").alias("places"))
        )
        seeds = corpus.shapes.select("leaf", F.col("shape").alias("template"), "tokens")
        pattern = F.transform(
            "tokens",
            lambda token, position: F.when(
                F.array_contains("places", position), WILDCARD
            ).otherwise(token),
        )
        return materialize(
            corpus.recurring.rows.join(seeds, ["leaf", "template"])
            .join(variable_positions, ["leaf", "template"], "left")
            .select(
                F.array_join(pattern, " ").alias("template"),
                "n_documents",
                "first_doc_id",
            )
        )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines, returning a `document` struct, `n_lines` and `n_dropped` per row.

    Text is split on line feeds. With `keep_first`, a template's lines are kept in the document with
    the smallest id, so that heavily duplicated text is not removed entirely.

    Blank lines are always kept, and a line with a digit in every token only matches lines with
    identical tokens. Null text stays null and has no lines; text with all lines removed becomes
    empty. Rows that share an id count as one document and rows with a null id are not counted, but
    recurring lines are removed from all of them.
    """
    with intermediate_tables(docs.sparkSession):
        corpus = _parse_corpus(docs, rules)
        lines_to_drop = corpus.recurring.join_to(
            corpus.lines, ["leaf", "template"], ["doc_id", "line"]
        )
        if keep_first:
            lines_to_drop = lines_to_drop.filter(
                ~F.equal_null("doc_id", "first_doc_id")
            )
        dropped_by_doc = lines_to_drop.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line").alias("dropped")
        )
        dropped_lines = materialize(dropped_by_doc)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = F.col("document.text").cast("string")
    cleaned_text = F.when(F.col("dropped").isNull(), text).otherwise(
        evaluate_once(_split_lines(text), join_remaining_lines)
    )
    return join_documents(
        with_document_key(docs).drop("text"), dropped_lines, "left"
    ).select(
        F.col("document").withField("text", cleaned_text).alias("document"),
        F.coalesce(F.array_size(_split_lines(text)), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
