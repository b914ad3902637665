"""Predict a column record's missing label from its names and descriptions.

A record's features (the `clue` column) are the word and number tokens of each text field, each full
text value, and the flags. Each feature votes for its most frequent training label, weighted by its
support and precision. The model is a lookup table of these votes and is applied with a join, so it
scales to any number of names and labels. Votes for the most frequent features are broadcast, so
only rare features are shuffled. Votes for recurring texts are pre-aggregated, and records whose
prediction is determined by those texts are not shuffled at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.aggregates import max_by_weight, sum_or_zero
from stewardry.operators.lookup import LookupTable, get_broadcast_threshold
from stewardry.operators.skew import join_lookup
from stewardry.schema import COLUMN_KEY
from stewardry.sources.scratch import materialize, materialize_counting

# Additive smoothing: a feature's precision is computed as if this many extra rows had other labels.
_SMOOTHING = 2
# A vote is the precision raised to this power, so one strong feature outweighs many weak ones.
_VOTE_EXPONENT = 16
# Vote multiplier for the baseline key.
_KEY_WEIGHT = 8

_TEST_SPLIT_MODULUS = 5

# Approximate maximum number of records per task, so that vote aggregation fits in memory.
_RECORDS_PER_TASK = 200_000
# In-memory size of a vote and of a text's tally, excluding the label.
_VOTE_BYTES = 48
_TALLY_BYTES = 64
# Minimum number of training rows for a text's votes to be pre-aggregated. Does not affect results.
_MIN_RECURRING_SUPPORT = 2


@dataclass(frozen=True)
class LabelTask:
    """The target label and input fields of a classification task."""

    label: str
    texts: tuple[str, ...]
    flags: tuple[str, ...]
    baseline_key: str

    @property
    def fields(self) -> tuple[str, ...]:
        """All Silver fields that the task reads."""
        return (*COLUMN_KEY, self.label, *self.texts, *self.flags)

    @property
    def label_text(self) -> Column:
        """The label column cast to string."""
        return F.col(self.label).cast("string")

    def split(self) -> Column:
        """Assign `train` or `test` by a deterministic key hash, or `unlabelled` for null labels."""
        is_test = F.pmod(F.xxhash64(*COLUMN_KEY), F.lit(_TEST_SPLIT_MODULUS)) == 0
        return (
            F.when(F.isnull(self.label), "unlabelled")
            .when(is_test, "test")
            .otherwise("train")
        )

    def parts(self) -> list[tuple[Column, Column, Column]]:
        """Return (field name, text, full-value hash) expressions for the text fields and flags.

        Flags have empty text. A null or empty text field has a null hash and yields no features.
        """
        feature_fields = [
            (F.lit(field), F.col(field), _hash_field_value(field))
            for field in self.texts
        ]
        if self.flags:
            flags_json = F.to_json(F.struct(*self.flags))
            empty_string = F.lit("")
            key_hash = _hash_field_value(self.baseline_key)
            flag_hashes = (
                F.xxhash64(flags_json),
                F.when(key_hash.isNotNull(), F.xxhash64(flags_json, key_hash)),
            )
            feature_fields += [
                (empty_string, empty_string, flag_hash) for flag_hash in flag_hashes
            ]
        return feature_fields


def _hash_field_value(field: str) -> Column:
    return F.when(F.col(field) != "", F.xxhash64(F.lit(f"{field}="), field))


def _explode_feature_fields(
    task: LabelTask, df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return one row per non-empty feature field: its `field`, `text` and value hash (`whole`)."""
    field_structs = (
        F.struct(field.alias("field"), text.alias("text"), value_hash.alias("whole"))
        for field, text, value_hash in task.parts()
    )
    return df.select(*keep_cols, F.inline(F.array(*field_structs))).filter(
        "whole IS NOT NULL"
    )


def _extract_features(fields_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each field into its distinct features (`clue`). Token hashes are field-specific."""
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|\p{N}+"), 0)
    )
    # Tokens are never empty, so the empty string is a safe sentinel for the full-value feature.
    feature_hash = F.when(F.col("word") == "", F.col("whole")).otherwise(
        F.xxhash64("field", "word")
    )
    tokens_df = fields_df.withColumn(
        "word", F.explode(F.concat(F.array(F.lit("")), tokens))
    )
    return tokens_df.select(*keep_cols, feature_hash.alias("clue"))


def _split_broadcast_lookup(
    lookup: LookupTable, row_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split votes into the highest-support rows that fit in a broadcast and the rest, if any."""
    votes_df = lookup.rows
    if "support" not in votes_df.columns:
        votes_df = votes_df.withColumn("support", F.lit(1))
    remaining_bytes = get_broadcast_threshold(votes_df.sparkSession)
    if lookup.size <= remaining_bytes:
        return votes_df, None
    support_bucket = F.floor(F.log2("support") * 4)
    bucket_sizes_df = votes_df.groupBy(support_bucket).agg(
        F.sum(F.octet_length("label") + row_bytes)
    )
    for bucket, bucket_bytes in sorted(bucket_sizes_df.collect(), reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return votes_df.filter(support_bucket > bucket), votes_df.filter(
                support_bucket <= bucket
            )
    return votes_df, None


def _precompute_text_tallies(fields_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Pre-aggregate votes into a `tally` for as many recurring texts as fit in a broadcast.

    The struct holds the `share` and `label` of the text's highest-confidence feature, the total
    `votes` for that label, and the total votes across all labels (`turnout`).
    """
    # The tokens of a recurring text also recur, so this filter drops none of its votes.
    recurring_df = frequent_df.filter(F.col("support") >= _MIN_RECURRING_SUPPORT)
    hashes_df = recurring_df.select(F.col("clue").alias("whole"), "support")
    texts_df = fields_df.join(F.broadcast(hashes_df), "whole").distinct()
    top_candidate = F.max(F.struct("share", "label", "votes"))
    tallies_df = (
        _extract_features(texts_df, "whole", "support")
        .join(F.broadcast(recurring_df.drop("support")), "clue")
        .groupBy("whole", "support", "label")
        .agg(F.sum("vote").alias("votes"), F.max("share").alias("share"))
        .groupBy("whole", "support")
        .agg(top_candidate.withField("turnout", F.sum("votes")).alias("tally"))
    )
    broadcastable_df, _ = _split_broadcast_lookup(
        LookupTable.of(tallies_df.select("whole", "support", "tally.*")), _TALLY_BYTES
    )
    return broadcastable_df.select(
        "whole", F.struct("share", "label", "votes", "turnout").alias("tally")
    )


def _with_majority_label(
    task: LabelTask, df: DataFrame, tallies_df: DataFrame
) -> DataFrame:
    """Set `winner` if all texts have a tally and the top feature's label has a provable majority."""
    value_hashes = {
        f"_tally_{index}": value_hash
        for index, (_, _, value_hash) in enumerate(task.parts())
    }
    joined_df, has_all_tallies = df, F.lit(True)
    for name, value_hash in value_hashes.items():
        lookup_df = F.broadcast(tallies_df.toDF("_whole", name))
        joined_df = joined_df.join(
            lookup_df, value_hash == F.col("_whole"), "left"
        ).drop("_whole")
        has_all_tallies &= F.isnotnull(name) | value_hash.isNull()
    # A generator is evaluated only once; Spark would recompute a plain column at each reference.
    joined_df = joined_df.withColumn(
        "_best", F.explode(F.array(F.greatest(F.lit(None), *value_hashes)))
    )
    label_votes = sum(
        F.expr(f"if({name}.label = _best.label, {name}.votes, 0)")
        for name in value_hashes
    )
    total_votes = sum(F.zeroifnull(f"{name}.turnout") for name in value_hashes)
    prediction = F.when(
        has_all_tallies & (label_votes > total_votes - label_votes), F.col("_best")
    )
    return joined_df.select(*df.columns, prediction.alias("winner"))


@dataclass(frozen=True)
class LabelModel:
    """A trained model: each feature's `label`, `vote` and `support`, plus the most frequent label.

    A newly trained model also has `known_parts`, which saves a pass over the records when scoring.
    """

    task: LabelTask
    votes: LookupTable
    usual_label: str | None
    usual_share: float | None
    known_parts: DataFrame | None = None

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add a string `suggestion` and its `confidence`; both are null without training data.

        The confidence is the smoothed training precision of the strongest feature for the suggested
        label. Records with no known features fall back to the most frequent label.
        """
        frequent_df, rare_df = _split_broadcast_lookup(self.votes, _VOTE_BYTES)
        fields_df = (
            _explode_feature_fields(self.task, df)
            if self.known_parts is None
            else self.known_parts
        )
        tallies_df = _precompute_text_tallies(fields_df, frequent_df)
        majority_df = _with_majority_label(self.task, df, tallies_df)
        unresolved_df = majority_df.filter("winner IS NULL").drop("winner")
        return self._suggested(majority_df.filter("winner IS NOT NULL")).unionByName(
            self._suggested(self._with_winner(unresolved_df, frequent_df, rare_df))
        )

    def _suggested(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.coalesce("winner.label", F.lit(self.usual_label)).alias("suggestion"),
            F.coalesce("winner.share", F.lit(self.usual_share)).alias("confidence"),
        ).drop("winner")

    def _with_winner(
        self, df: DataFrame, frequent_df: DataFrame, rare_df: DataFrame | None
    ) -> DataFrame:
        """Add `winner` by summing per-feature votes; null for records with no known features."""
        df, record_count = materialize_counting(df)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, record_count // _RECORDS_PER_TASK + 1)
        predictions_df = (
            self._ballots(df, frequent_df, rare_df, n_partitions)
            .groupBy(*COLUMN_KEY, "label")
            .agg(F.sum("vote").alias("votes"), F.max("share").alias("share"))
            .groupBy(*COLUMN_KEY)
            .agg(F.min(F.struct(F.negative("votes"), "label", "share")).alias("winner"))
        )
        repartitioned_df = df.repartition(n_partitions, *COLUMN_KEY)
        return repartitioned_df.join(predictions_df.hint("merge"), COLUMN_KEY, "left")

    def _ballots(
        self,
        df: DataFrame,
        frequent_df: DataFrame,
        rare_df: DataFrame | None,
        n_partitions: int,
    ) -> DataFrame:
        """Return one vote per known feature of each record, partitioned by record key."""
        vote_cols = (*COLUMN_KEY, "label", "vote", "share")
        fields_df = _explode_feature_fields(
            self.task, df.repartition(n_partitions, *COLUMN_KEY), *COLUMN_KEY
        )
        votes_df = (
            _extract_features(fields_df, *COLUMN_KEY)
            .join(F.broadcast(frequent_df), "clue")
            .select(*vote_cols)
        )
        if rare_df is None:
            return votes_df
        # The tokens of a frequent text are at least as frequent, so tokenize only the other texts.
        frequent_keys_df = F.broadcast(frequent_df.select(F.col("clue").alias("known")))
        fields_df = _explode_feature_fields(self.task, df, *COLUMN_KEY)
        features_df = _extract_features(
            fields_df.join(frequent_keys_df, F.expr("whole = known"), "left_anti"),
            *COLUMN_KEY,
        )
        features_df, feature_count = materialize_counting(
            features_df.join(frequent_keys_df, F.expr("clue = known"), "left_anti")
        )
        rare_votes_df = join_lookup(
            features_df, rare_df, ["clue"], COLUMN_KEY, "inner", feature_count
        )
        return votes_df.union(
            rare_votes_df.select(*vote_cols).repartition(n_partitions, *COLUMN_KEY)
        )


def train_label_model(task: LabelTask, df: DataFrame) -> LabelModel:
    """Train a label model on the task's `train` split."""
    train_df = df.filter(task.split() == "train").withColumn("label", task.label_text)
    fallback_aggs = (max_by_weight("label", "count"), F.max("count") / F.sum("count"))
    fallback_label, fallback_share = (
        train_df.groupBy("label").count().agg(*fallback_aggs).first()
    )
    precision = F.max("count") / (F.sum("count") + _SMOOTHING)
    weight = F.when(F.col("is_key"), _KEY_WEIGHT).otherwise(1)
    # Use integer votes so that totals do not depend on summation order.
    vote = F.ceil(precision**_VOTE_EXPONENT * 1e12) * weight
    confidence = (F.max("count") + _SMOOTHING * (fallback_share or 0)) / (
        F.sum("count") + _SMOOTHING
    )
    # Aggregate identical texts first so that each is tokenized only once per label.
    counts_df = (
        _explode_feature_fields(task, train_df, "label")
        .groupBy("whole", "field", "text", "label")
        .count()
    )
    fields_df = materialize(counts_df)
    is_key = (F.col("field") == task.baseline_key) & (F.col("clue") == F.col("whole"))
    votes_df = (
        _extract_features(fields_df, "whole", "field", "label", "count")
        .groupBy("clue", is_key.alias("is_key"), "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue", "is_key")
        .agg(
            max_by_weight("label", "count").alias("label"),
            vote.alias("vote"),
            confidence.alias("share"),
            F.sum("count").alias("support"),
        )
    )
    known_fields_df = fields_df.drop("label", "count")
    return LabelModel(
        task,
        LookupTable.of(votes_df.drop("is_key")),
        fallback_label,
        fallback_share,
        known_fields_df,
    )


def evaluate_accuracy(model: LabelModel, predictions_df: DataFrame) -> DataFrame:
    """Return one row comparing model and baseline accuracy on the `test` split.

    The baseline predicts the most frequent training label for each baseline key, falling back to
    the most frequent label overall for null or unseen keys.
    """
    task = model.task
    is_train, is_test = (F.col("split") == split for split in ("train", "test"))
    label_counts_df = predictions_df.groupBy(
        task.baseline_key, task.label_text.alias("known")
    ).agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & (F.col("suggestion") == task.label_text)).alias("hits"),
    )
    lookup_hits = F.min(F.struct(F.negative("train_rows"), "known", "test_rows"))[
        "test_rows"
    ]
    fallback_hits = sum_or_zero(
        F.when(F.col("known") == F.lit(model.usual_label), F.col("test_rows"))
    )
    is_seen = F.isnotnull(task.baseline_key) & (F.max("train_rows") > 0)
    key_counts_df = label_counts_df.groupBy(task.baseline_key).agg(
        *(F.sum(name).alias(name) for name in ("train_rows", "test_rows", "hits")),
        F.when(is_seen, lookup_hits).otherwise(fallback_hits).alias("baseline_hits"),
    )
    return key_counts_df.agg(
        sum_or_zero("train_rows").alias("train_rows"),
        sum_or_zero("test_rows").alias("test_rows"),
        F.try_divide(F.sum("hits"), F.sum("test_rows")).alias("test_accuracy"),
        F.try_divide(F.sum("baseline_hits"), F.sum("test_rows")).alias(
            "baseline_accuracy"
        ),
    )
