"""Warehouse build steps. Each step reads stored tables and overwrites one table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.aggregates import sum_or_zero
from stewardry.operators import gold, loads, silver
from stewardry.rules import OFFICIAL_RULES, Rules
from stewardry.schema import STREAMED_COLUMN, TABLE_KEY
from stewardry.session import run_concurrently, with_settings
from stewardry.sources import folders
from stewardry.sources.scratch import is_scratch, temporary_scratch
from stewardry.sources.stored_table import new_label
from stewardry.sources.tables import read_table
from stewardry.sources.views import publish_views
from stewardry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Target on-disk bytes of Silver per sort task. The rows are several times larger in memory.
SORTED_BYTES = 16 << 20


def with_load_time(records: DataFrame) -> DataFrame:
    """Add the `_silver_loaded_at` audit timestamp to Silver records."""
    return records.withColumn("_silver_loaded_at", F.current_timestamp())


@dataclass(frozen=True)
class Build:
    """A single pipeline run against a warehouse.

    Every write is labelled with the run id. Restarting with the same id skips completed tables,
    so the run can resume from stored state alone.
    """

    warehouse: Warehouse
    rules: Rules = OFFICIAL_RULES
    run_id: str = field(default_factory=new_label)
    view_prefix: str | None = None

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        target: str = "dev",
        root: str | None = None,
        run_id: str | None = None,
        rules: Rules = OFFICIAL_RULES,
        resume: bool = False,
        view_prefix: str | None = None,
    ) -> Build:
        """Start a run on the warehouse at `<root>/<target>`. All jobs share these options.

        With `resume`, reuse the run id of the warehouse's unfinished refresh, if there is one.
        A refresh publishes its tables as `<view_prefix><layer>.<table>`. By default `prod` has no
        prefix, `dev` has `dev_`, and a warehouse in scratch space is not published.
        """
        warehouse = Warehouse.open(spark, target, root)
        if resume:
            run_id = run_id or warehouse.unfinished_run()
        if view_prefix is None and not is_scratch(spark, warehouse.path):
            view_prefix = "" if target == "prod" else f"{target}_"
        build = cls(warehouse, rules, run_id or new_label(), view_prefix)
        logger.info("run %s on %s", build.run_id, warehouse.path)
        return build

    def store_bronze(self, extract: DataFrame, source_file: str) -> None:
        """Write the raw extract to Bronze, adding the same `source_file` column as uploads."""
        bronze_records = extract.select(F.lit(source_file).alias("source_file"), "*")
        self.warehouse.bronze.overwrite(bronze_records, self.run_id)

    def log_load(self, source_file: str) -> None:
        """Log the Bronze row count as a single-file load. Counting reads only Parquet footers."""
        count = self.warehouse.bronze.read().agg(F.count("*").alias("record_count"))
        entry = loads.build_log_entries(
            count.withColumn("source_file", F.lit(source_file))
        )
        self.warehouse.log.append(
            entry.withColumn(STREAMED_COLUMN, F.lit(False)), self.run_id
        )

    def store_silver(self, raw: DataFrame | None = None) -> None:
        """Clean and deduplicate Bronze, or the given raw records, and write the result to Silver.

        Silver is bucketed only if deduplication already requires a full shuffle.
        """
        raw = self.warehouse.bronze.read() if raw is None else raw
        silver_table = self.warehouse.silver
        with temporary_scratch(self.warehouse.spark):
            duplicate_filter = (
                None
                if silver_table.has(self.run_id)
                else silver.build_duplicate_id_filter(raw)
            )
            records = with_load_time(silver.to_silver(raw, duplicate_filter))
            silver_table.overwrite(
                records, self.run_id, bucketed=duplicate_filter is None
            )

    def ensure_silver(self, source_dir: str) -> None:
        """Build the Silver table directly from the extract if it does not exist."""
        if not self.warehouse.silver.exists():
            self.store_silver(
                read_table(self.warehouse.spark, source_dir, "raw_metadata")
            )

    def report_counts(self) -> None:
        """Log this run's ingested and Silver row counts. A mismatch only logs a warning."""
        log_total = self.warehouse.log.written_by(self.run_id).agg(
            sum_or_zero("record_count")
        )
        silver_total = self.warehouse.silver.written_by(self.run_id).agg(F.count("*"))
        logged_count, silver_count = log_total.select(
            "*", silver_total.scalar()
        ).first()
        level = logging.INFO if silver_count == logged_count else logging.WARNING
        logger.log(
            level,
            "run %s logged %d records; Silver holds %d",
            self.run_id,
            logged_count,
            silver_count,
        )

    def _silver_for_sorting(self) -> DataFrame:
        """Read Silver with enough input and shuffle partitions to keep sorts from spilling."""
        spark = self.warehouse.spark
        silver_table = self.warehouse.silver
        size_bytes = sum(
            folders.size_in_bytes(spark, path) for path in silver_table.current_paths()
        )
        num_tasks = size_bytes // SORTED_BYTES + 1
        if num_tasks <= spark.sparkContext.defaultParallelism:
            return silver_table.read()
        # If records are not clustered by table, nearly all are sorted again after the shuffle.
        num_partitions = max(
            num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        settings = {
            "spark.sql.files.minPartitionNum": str(num_tasks),
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        return Warehouse(
            with_settings(spark, settings), self.warehouse.path
        ).silver.read()

    def store_profile(self) -> None:
        """Write table profiles from Silver. Spark uses a sort aggregate for `min` on strings."""
        records = self._silver_for_sorting()
        profile_table = self.warehouse.profile
        with temporary_scratch(self.warehouse.spark):
            duplicate_filter = (
                None
                if profile_table.has(self.run_id)
                else silver.build_duplicate_column_filter(records)
            )
            profile_table.overwrite(
                silver.profile_tables(records, duplicate_filter), self.run_id
            )

    def store_column_detail(self) -> None:
        """Write column scores, sorted by table key so drill-downs can skip most Parquet pages."""
        detail = gold.column_detail(self._silver_for_sorting(), self.rules)
        sorted_detail = detail.sortWithinPartitions(TABLE_KEY)
        # Bucketing by column id would spread a table's rows across one file per task and bucket.
        self.warehouse.column_detail.overwrite(
            sorted_detail, self.run_id, bucketed=False
        )

    def store_table_summary(self) -> None:
        """Write Silver aggregated by logical table, with the stored profile's structural check."""
        scores = gold.score_tables(self.warehouse.silver.read(), self.rules)
        summary = gold.table_summary(scores, self.warehouse.profile.read())
        self.warehouse.record_rules(self.run_id, self.rules)
        self.warehouse.table_summary.overwrite(summary, self.run_id)

    def store_table_id_summary(self) -> None:
        """Aggregate Silver by source table id and write the result."""
        scores = gold.score_table_ids(self.warehouse.silver.read(), self.rules)
        self.warehouse.table_id_summary.overwrite(scores, self.run_id)

    def store_database_summary(self) -> None:
        """Aggregate the stored table summary by database and schema and write the result."""
        summary = gold.database_summary(self.warehouse.table_summary.read())
        self.warehouse.database_summary.overwrite(summary, self.run_id)

    def silver_layer(self) -> None:
        """Rebuild both Silver tables from the Bronze table."""
        self.store_silver()
        run_concurrently(self.warehouse.spark, self.report_counts, self.store_profile)

    def gold_layer(self) -> None:
        """Rebuild the three Gold tables from the Silver tables."""
        self.store_column_detail()
        self.store_table_summary()
        self.store_database_summary()

    def rebuild_and_publish(self) -> None:
        """Rebuild Silver and Gold from Bronze, then publish this run's catalog views if enabled."""
        self.silver_layer()
        self.gold_layer()
        if self.view_prefix is not None:
            publish_views(self.warehouse, self.view_prefix, written_by=self.run_id)
