"""Access to the Bronze, Silver and Gold tables for reports.

Every report takes one folder. If a refresh has built a warehouse there, the report scans only the
stored columns that it needs. If the folder contains only the source tables, the layers are derived
from the extract as part of the report's query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import gold, silver
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import (
    COLUMN_KEY,
    RECORD_FIELDS,
    SILVER_FIELDS,
    STREAMED_COLUMN,
    TABLE_IDENTITY,
    TABLE_KEY,
)
from stewardry.sources import folders
from stewardry.sources.scratch import materialize
from stewardry.sources.stored_table import Table
from stewardry.sources.tables import read_table, table_path
from stewardry.sources.warehouse import Warehouse


class Layers:
    """Medallion layers derived from an extract as lazily evaluated DataFrames."""

    def __init__(self, bronze: DataFrame, rules: Rules = OFFICIAL_RULES):
        self.bronze = bronze
        self.rules = rules

    @cached_property
    def silver(self) -> DataFrame:
        """Cleaned and deduplicated records, one per catalog column."""
        return silver.to_silver(self.bronze)

    @cached_property
    def extracted_silver(self) -> DataFrame:
        """Silver as loaded from the extract, excluding any edits merged since."""
        return self.silver

    @cached_property
    def column_ids(self) -> DataFrame:
        """Silver record ids, which require shuffling far fewer columns than the full records."""
        return silver.get_registered_ids(self.bronze)

    @cached_property
    def extracted_ids(self) -> DataFrame:
        """The ids of `extracted_silver`."""
        return self.column_ids

    @cached_property
    def structure(self) -> DataFrame:
        """The column count per table key, compared with the catalog standard."""
        return silver.compute_table_structure(self.silver)

    @cached_property
    def column_detail(self) -> DataFrame:
        """Each column's score and flags."""
        return gold.column_detail(self.silver, self.rules)

    @cached_property
    def table_scores(self) -> DataFrame:
        """The table summary without its structural columns, which few reports need."""
        return gold.score_tables(self.silver, self.rules)

    @cached_property
    def table_summary(self) -> DataFrame:
        """Each table's score, violations, tier and structural check."""
        return gold.table_summary(self.table_scores, self.structure)

    def extracted_for_storing(self) -> DataFrame:
        """Return `extracted_silver` rows using a plan that scans more but shuffles far less."""
        return silver.to_silver(
            self.bronze, silver.build_duplicate_id_filter(self.bronze)
        )

    def silver_for_reuse(self, *fields: str) -> DataFrame:
        """Return the given Silver fields, materialized for repeated scans."""
        return materialize(self.extracted_for_storing().select(*fields))

    def gold_for_reuse(self) -> tuple[DataFrame, DataFrame]:
        """Return table scores and column detail, backed by materialized data for repeated scans."""
        required_fields = {*gold.DETAIL_FIELDS, *self.rules.scored_fields}
        records = self.silver_for_reuse(
            *(field for field in SILVER_FIELDS if field in required_fields)
        )
        table_scores = materialize(gold.score_tables(records, self.rules))
        return table_scores, gold.column_detail(records, self.rules)


class StoredLayers(Layers):
    """A consistent snapshot of a warehouse's layers as of its last published table summary.

    In-progress and failed refreshes are therefore not visible. A table missing from the build is
    derived from that build's Silver, and never read from another build.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.build = warehouse.published_build()

    def _read(self, table: Table) -> DataFrame:
        return table.read(self.build if table.has(self.build) else None)

    @cached_property
    def rules(self) -> Rules:
        return self._warehouse.published_rules() or OFFICIAL_RULES

    @cached_property
    def bronze(self) -> DataFrame:
        return self._read(self._warehouse.bronze).select(*RECORD_FIELDS)

    @cached_property
    def silver(self) -> DataFrame:
        return self._read(self._warehouse.silver).select(*SILVER_FIELDS)

    @cached_property
    def extracted_silver(self) -> DataFrame:
        return self._warehouse.silver.read_as_loaded().select(*SILVER_FIELDS)

    @cached_property
    def column_ids(self) -> DataFrame:
        return self.silver.select(*COLUMN_KEY)

    @cached_property
    def extracted_ids(self) -> DataFrame:
        return self.extracted_silver.select(*COLUMN_KEY)

    @cached_property
    def structure(self) -> DataFrame:
        if not self._warehouse.profile.has(self.build):
            return silver.compute_table_structure(self.silver)
        return self._read(self._warehouse.profile).select(
            TABLE_KEY, *silver.STRUCTURE_FIELDS
        )

    @cached_property
    def column_detail(self) -> DataFrame:
        if not self._warehouse.column_detail.has(self.build):
            return gold.column_detail(self.silver, self.rules)
        return self._read(self._warehouse.column_detail)

    @cached_property
    def table_scores(self) -> DataFrame:
        return self.table_summary.select(*TABLE_IDENTITY, *gold.SCORE_FIELDS)

    @cached_property
    def table_summary(self) -> DataFrame:
        return self._read(self._warehouse.table_summary)

    def extracted_for_storing(self) -> DataFrame:
        return self.extracted_silver

    def silver_for_reuse(self, *fields: str) -> DataFrame:
        return self.silver.select(*fields)

    def gold_for_reuse(self) -> tuple[DataFrame, DataFrame]:
        return self.table_scores, self.column_detail


def open_layers(spark: SparkSession, folder: str, rules: Rules | None = None) -> Layers:
    """Open the warehouse layers in `folder`, falling back to layers derived from its extract.

    If `rules` is given, the warehouse must have been built with the same rules.
    """
    if folders.exists(spark, folders.join_path(folder, "gold")):
        warehouse = Warehouse(spark, folder)
        if rules:
            warehouse.require_rules(rules)
        return StoredLayers(warehouse)
    if folders.exists(spark, table_path(folder, "raw_metadata")):
        return Layers(
            read_table(spark, folder, "raw_metadata"), rules or OFFICIAL_RULES
        )
    raise FileNotFoundError(
        f"{folder} holds neither a warehouse with Gold tables nor an extract"
    )


def open_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the warehouse log in `folder`, falling back to the `ingestion_log` source table."""
    if folders.exists(spark, folders.join_path(folder, "bronze")):
        return Warehouse(spark, folder).log.read().drop(STREAMED_COLUMN)
    return read_table(spark, folder, "ingestion_log")


def resolve_layers(warehouse: Warehouse, source_dir: str) -> Layers:
    """Return the warehouse's layers if Silver exists, otherwise derive them from the extract."""
    if warehouse.silver.exists():
        return StoredLayers(warehouse)
    return Layers(read_table(warehouse.spark, source_dir, "raw_metadata"))
