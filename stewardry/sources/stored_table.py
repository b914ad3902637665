"""Versioned tables in plain Parquet folders, with idempotent writes so any job can be retried.

Spark's built-in overwrite deletes a table before its replacement is written, and its append
duplicates rows when a job is rerun. Instead, each write goes to a new numbered folder and is
committed only once Spark adds the `_SUCCESS` marker. Each commit carries the label of its run or
micro-batch, and a write whose label is already committed is skipped. This module never deletes
files. A table supports one writer at a time.

A large table of column records is not shuffled when merged with its changes: it is either bucketed
by its key, or prefiltered with a Bloom filter to find the rows that the changes may replace.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stewardry.operators.grouping import (
    get_first_per_key,
    union_by_name,
    anti_join_null_safe,
)
from stewardry.operators.sieve import BloomFilter
from stewardry.schema import COLUMN_KEY, DELETED_COLUMN, REGISTRATION_KEY
from stewardry.sources import buckets, folders

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_PATTERN = rf"(\d+)-(full|compacted|append|gathered|changes)-({_LABEL_PATTERN})-[0-9a-f]+(?:_(\d+))?"
_SNAPSHOT_KINDS = ("full", "compacted")


class Commit(NamedTuple):
    """A completed write to a table."""

    number: int
    kind: str
    label: str
    path: str
    buckets: int


def new_label() -> str:
    """Generate a unique commit label."""
    return uuid.uuid4().hex


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the deletion flag, if present."""
    return (
        df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)
        if DELETED_COLUMN in df.columns
        else df
    )


def _get_active_commits(
    history: list[Commit], as_of: str | None = None
) -> list[Commit]:
    """Return the commits that make up the table as of a label, excluding superseded ones."""
    end_positions = [
        position
        for position, commit in enumerate(history, 1)
        if as_of in (None, commit.label)
    ]
    commits: list[Commit] = []
    for commit in history[: max(end_positions, default=0)]:
        if commit.kind in _SNAPSHOT_KINDS:
            commits = []
        elif commit.kind == "gathered":
            commits = [previous for previous in commits if previous.kind != "append"]
        commits.append(commit)
    return commits


class Table:
    """A versioned table at `<root>/<layer>/<name>`. Upserts require a key."""

    # Compact the table once pending upserts reach this fraction of its size or this count, so a
    # long-running stream does not slow down reads. Appends are compacted only with other appends.
    COMPACTION_SHARE = 0.25
    COMPACTION_COUNT = 200

    # Bloom filtering needs a second scan, which is only worthwhile for tables above this size.
    SIFTING_BYTES = 16 << 20

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layer: str,
        name: str,
        key: Sequence[str],
        write_options: Mapping[str, int | str] | None = None,
    ):
        self.spark = spark
        self.layer = layer
        self.name = name
        self.key = list(key)
        self.path = folders.join_path(root, layer, name)
        self.write_options = dict(write_options or {})
        self._holds_columns = self.key in (COLUMN_KEY, REGISTRATION_KEY)
        self._schemas: dict[str, StructType] = {}
        self._size_of = cache(partial(folders.size_in_bytes, spark))

    def history(self) -> list[Commit]:
        """Return the table's commits, oldest first."""
        success_markers = folders.list_matching_paths(
            self.spark, self.path, "*/_SUCCESS"
        )
        return sorted(
            Commit(int(match[1]), match[2], match[3], path, int(match[4] or 1))
            for path in map(posixpath.dirname, success_markers)
            if (match := re.fullmatch(_FOLDER_PATTERN, posixpath.basename(path)))
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.history())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.history())

    def last_label(self, kind: str | None = None) -> str | None:
        """Return the label of the latest commit, optionally filtered by kind."""
        labels = [
            commit.label for commit in self.history() if kind in (None, commit.kind)
        ]
        return labels[-1] if labels else None

    def read(self, as_of: str | None = None, with_deleted: bool = False) -> DataFrame:
        """Read the current version of the table, or the version at the commit labelled `as_of`."""
        commits = _get_active_commits(self.history(), as_of)
        if not commits:
            raise LookupError(
                f"{self.path} has no finished write {as_of or ''}".rstrip()
            )
        df = self._scan([commit for commit in commits if commit.kind != "changes"])
        if change_commits := [commit for commit in commits if commit.kind == "changes"]:
            changes_df = self._net_changes(change_commits)
            unchanged_df = (
                self._untouched_columns(commits[0], df, changes_df)
                if self._holds_columns
                else anti_join_null_safe(df, changes_df, self.key)
            )
            df = union_by_name([unchanged_df, changes_df])
        return df if with_deleted else exclude_deleted(df)

    def read_as_loaded(self) -> DataFrame:
        """Read the table as of its last overwrite, ignoring later upserts."""
        return self.read(self.last_label("full"))

    def written_by(self, label: str) -> DataFrame:
        """Read only the rows written by the first commit with this label."""
        return self._scan(
            [commit for commit in self.history() if commit.label == label][:1]
        )

    def changes_since(self, label: str | None) -> DataFrame | None:
        """Return net upserts and deletes since a commit; None without a complete change log."""
        history = self.history()
        start_version = max(
            (commit.number for commit in history if commit.label == label), default=0
        )
        later_commits = [commit for commit in history if commit.number > start_version]
        change_commits = [
            commit for commit in later_commits if commit.kind != "compacted"
        ]
        is_contiguous = (
            start_version
            and later_commits
            and later_commits[-1].number == start_version + len(later_commits)
        )
        if is_contiguous and {commit.kind for commit in change_commits} == {"changes"}:
            return self._net_changes(change_commits)
        return None

    def overwrite(
        self, df: DataFrame, label: str | None = None, bucketed: bool = True
    ) -> None:
        """Replace the table's rows and schema. If not `bucketed`, keep the input partitioning."""
        if not (label and self.has(label)):
            self._write("full", df, label or new_label(), bucketed)
        elif self._is_overwritten(label):
            raise RuntimeError(
                f"run {label} cannot resume: a later run has replaced {self.path}"
            )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, which must match the table's schema."""
        if not (label and self.has(label)):
            self._write("append", df, label or new_label())
        append_commits = [
            commit
            for commit in _get_active_commits(self.history())
            if commit.kind == "append"
        ]
        if len(append_commits) > self.COMPACTION_COUNT:
            self._write("gathered", self._scan(append_commits), self.last_label())

    def upsert(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert rows by key, deleting those where `_deleted` is true.

        `changes_df` must have at most one row per key. Only the changes are written, so the cost
        scales with their size rather than the table's.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to match changes by")
        if not (label and self.has(label)):
            self._write(
                "changes" if self.exists() else "full", changes_df, label or new_label()
            )
        base_size, *change_sizes = map(self._size_of, self.current_paths())
        if (
            len(change_sizes) >= self.COMPACTION_COUNT
            or sum(change_sizes) > self.COMPACTION_SHARE * base_size
        ):
            self._compact()

    def settle(self) -> None:
        """Compact any pending upserts into the table so that reads need no join."""
        if self.history()[-1].kind == "changes":
            self._compact()

    def current_paths(self) -> list[str]:
        """Return the folders that make up the current version of the table."""
        return [commit.path for commit in _get_active_commits(self.history())]

    def superseded(self, keep: str | None = None) -> list[str]:
        """Return the folders that a retention job can safely delete.

        Four versions stay readable: the current one, the previous one (which a replayed batch
        starts from), the last overwrite, and the one labelled `keep`.
        """
        history = self.history()
        labels = list(dict.fromkeys(commit.label for commit in history))
        retained_labels = {*labels[-2:], self.last_label("full"), keep}
        required_commits = {
            commit
            for label in retained_labels
            for commit in _get_active_commits(history, label)
        }
        return [
            commit.path
            for commit in history
            if commit not in required_commits and commit.label not in retained_labels
        ]

    def _is_overwritten(self, label: str) -> bool:
        history = self.history()
        version = _get_active_commits(history, label)[-1].number
        return any(
            commit.kind == "full" and commit.number > version for commit in history
        )

    def _is_sifted(self, base_commit: Commit) -> bool:
        return (
            base_commit.buckets == 1
            and self._size_of(base_commit.path) > self.SIFTING_BYTES
        )

    def _untouched_columns(
        self, base_commit: Commit, df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        if not self._is_sifted(base_commit):
            # Ids are never null, and only a plain (not null-safe) equi-join can use bucketing.
            return df.join(changes_df, self.key, "left_anti").select(*df.columns)
        bloom_filter = BloomFilter.of(changes_df, self.key)
        # Use an outer join because Spark would push an anti join below the Bloom filter.
        changed_keys_df = changes_df.select(*self.key, F.lit(True).alias("_is_changed"))
        false_positives_df = (
            bloom_filter.caught(df)
            .join(changed_keys_df, self.key, "left")
            .filter("_is_changed IS NULL")
        )
        return bloom_filter.passed(df).union(false_positives_df.select(*df.columns))

    def _compact(self) -> None:
        base_commit = _get_active_commits(self.history())[0]
        bucketed = (
            base_commit.buckets > 1
            or self._size_of(base_commit.path) <= buckets.BUCKET_BYTES
        )
        self._write(
            "compacted", self.read(with_deleted=True), self.last_label(), bucketed
        )

    def _write(
        self, kind: str, df: DataFrame, label: str, bucketed: bool = True
    ) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        version = max((commit.number for commit in self.history()), default=0) + 1
        folder_name = f"{version:08d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.options(**self.write_options)
        can_bucket = bucketed and self._holds_columns and kind in _SNAPSHOT_KINDS
        if can_bucket and (bucket_count := buckets.estimate_bucket_count(df)) > 1:
            folder_name += f"_{bucket_count}"
            buckets.write(
                df.sparkSession,
                writer,
                folders.join_path(self.path, folder_name),
                self.key,
                bucket_count,
            )
        else:
            writer.parquet(folders.join_path(self.path, folder_name))
        self._schemas[folder_name] = df.schema

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits using the schema of the last one."""
        last_commit = commits[-1]
        folder_name = posixpath.basename(last_commit.path)
        if folder_name not in self._schemas:
            self._schemas[folder_name] = self.spark.read.parquet(
                last_commit.path
            ).schema
        if last_commit.buckets > 1:
            return buckets.read(
                self.spark,
                self._schemas[folder_name],
                last_commit.path,
                self.key,
                last_commit.buckets,
            )
        paths = [commit.path for commit in commits]
        return self.spark.read.schema(self._schemas[folder_name]).parquet(*paths)

    def _net_changes(self, change_commits: Sequence[Commit]) -> DataFrame:
        changes_df = self._scan(change_commits)
        if len(change_commits) == 1:
            return changes_df
        version = F.regexp_extract(
            "_metadata.file_path", f"/{_FOLDER_PATTERN}/[^/]+$", 1
        ).cast("bigint")
        versioned_df = changes_df.withColumn("_write", version)
        return get_first_per_key(versioned_df, self.key, [F.desc("_write")]).drop(
            "_write"
        )
