"""The stored tables of one environment: Bronze, Silver, Gold and their downstream layers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stewardry.rules import Rules
from stewardry.schema import COLUMN_KEY, REGISTRATION_KEY, TABLE_IDENTITY, TABLE_KEY
from stewardry.sources import folders
from stewardry.sources.scratch import new_scratch_path
from stewardry.sources.stored_table import Table

TARGETS = ("dev", "prod")

LAYERS = (
    "bronze",
    "quarantine",
    "silver",
    "gold",
    "dashboard",
    "alerts",
    "monitoring",
    "models",
    "suggestions",
)

# Merge key for each table that supports upserts.
UPSERT_KEYS = {
    "rejected_updates": ["update_id"],
    "silver_metadata_columns": COLUMN_KEY,
    "silver_table_profile": [TABLE_KEY],
    "live_column_flags": COLUMN_KEY,
    "live_registrations": REGISTRATION_KEY,
    "column_governance_detail": COLUMN_KEY,
    "table_governance_summary": TABLE_IDENTITY,
    "live_table_summary": TABLE_IDENTITY,
    "hourly_changes": ["hour_start"],
}

# The data is mostly ids, paths and descriptions, which zstd compresses far better than Snappy.
COMPRESSION = "zstd"

# Tasks read whole row groups, so Silver needs small row groups to allow small input splits.
WRITE_OPTIONS = {"silver_metadata_columns": {"parquet.block.size": 8 << 20}}


class Warehouse:
    """A collection of tables stored under `<path>/<layer>/<table>`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._tables: dict[tuple[str, str], Table] = {}
        self.bronze = self.table("bronze", "raw_metadata")
        self.log = self.table("bronze", "ingestion_log")
        self.rejected_uploads = self.table("quarantine", "rejected_uploads")
        self.rejected_records = self.table("quarantine", "rejected_records")
        self.rejected_updates = self.table("quarantine", "rejected_updates")
        self.silver = self.table("silver", "silver_metadata_columns")
        self.profile = self.table("silver", "silver_table_profile")
        self.column_detail = self.table("gold", "column_governance_detail")
        self.table_summary = self.table("gold", "table_governance_summary")
        self.table_id_summary = self.table("gold", "table_governance_by_table_id")
        self.database_summary = self.table("gold", "database_governance_summary")

    @classmethod
    def open(
        cls, spark: SparkSession, target: str = "dev", root: str | None = None
    ) -> Warehouse:
        """Open the warehouse at `<root>/<target>`. `root` defaults to a new scratch folder."""
        if target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
        return cls(spark, folders.join_path(root or new_scratch_path(spark), target))

    def table(self, layer: str, name: str) -> Table:
        """Return the named table, whether or not it has been written."""
        if (layer, name) not in self._tables:
            key = UPSERT_KEYS.get(name, ())
            options = {"compression": COMPRESSION, **WRITE_OPTIONS.get(name, {})}
            self._tables[layer, name] = Table(
                self.spark, self.path, layer, name, key, options
            )
        return self._tables[layer, name]

    def tables(self) -> list[Table]:
        """Return all tables that have at least one commit."""
        paths = folders.list_matching_paths(
            self.spark, self.path, f"{folders.build_names_glob(LAYERS)}/*"
        )
        candidates = (self.table(*path.split("/")[-2:]) for path in sorted(paths))
        return [table for table in candidates if table.exists()]

    def published_build(self) -> str | None:
        """Return the label of the last run to commit the table summary. Reports read this build."""
        return self.table_summary.last_label()

    def _rules_path(self, label: str | None) -> str:
        return folders.join_path(self.path, "rules", f"{label}.json")

    def record_rules(self, label: str, rules: Rules) -> None:
        """Save the rules for the upcoming rebuild of the table summary under this label."""
        if not self.table_summary.has(label):
            folders.write_text(self.spark, self._rules_path(label), rules.to_json())

    def published_rules(self) -> Rules | None:
        """Return the rules used to score the table summary, or None if none were saved."""
        path = self._rules_path(self.table_summary.last_label("full"))
        if not folders.exists(self.spark, path):
            return None
        return Rules.from_json(folders.read_text(self.spark, path))

    def require_rules(self, rules: Rules) -> None:
        """Raise ValueError if `rules` differ from the published ones, to keep scores consistent."""
        if (stored_rules := self.published_rules()) not in (None, rules):
            raise ValueError(
                f"{self.path} was built with other rules: {stored_rules.to_json()}"
            )

    def unfinished_run(self) -> str | None:
        """Return the id of the refresh that last overwrote Bronze, if it did not complete Gold."""
        run_id = self.bronze.last_label("full")
        return None if self.database_summary.has(run_id) else run_id

    def superseded(self) -> list[str]:
        """Return the folders, across all tables, that jobs and reports no longer need."""
        published_label = self.published_build()
        return [
            path
            for table in self.tables()
            for path in table.superseded(keep=published_label)
        ]
