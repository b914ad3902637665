"""Expose stored tables as SQL views for ad-hoc queries, dashboards and BI tools."""

from __future__ import annotations

import posixpath

from stewardry.schema import DELETED_COLUMN
from stewardry.sources import folders
from stewardry.sources.stored_table import Table
from stewardry.sources.warehouse import Warehouse

# Alias that dashboards use for the official rollup.
_ALIASES = {"table_governance_summary": ["table_governance_summary_logical"]}


def _get_view_names(table: Table) -> list[str]:
    return [table.name, *_ALIASES.get(table.name, [])]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_views(warehouse: Warehouse) -> list[str]:
    """Create a temporary view of each stored table's current version and return the view names."""
    view_names = []
    for table in warehouse.tables():
        df = table.read()
        for name in _get_view_names(table):
            df.createOrReplaceTempView(name)
            view_names.append(name)
    return view_names


def _build_scan_sql(table: Table) -> str:
    """Build the SQL query that reads a table. The table must have no pending upserts."""
    path, *appended_paths = table.current_paths()
    if appended_paths:
        folder_names = map(posixpath.basename, (path, *appended_paths))
        path = folders.join_path(
            posixpath.dirname(path), folders.build_names_glob(folder_names)
        )
    relation = f"parquet.{_quote_identifier(path)}"
    if DELETED_COLUMN not in table.read(with_deleted=True).columns:
        return f"SELECT * FROM {relation}"
    return f"SELECT * EXCEPT ({DELETED_COLUMN}) FROM {relation} WHERE {DELETED_COLUMN} IS NOT TRUE"


def publish_views(
    warehouse: Warehouse, prefix: str = "", written_by: str | None = None
) -> list[str]:
    """Publish each table's current version as the catalog view `<prefix><layer>.<table>`.

    With a shared metastore, other sessions and BI tools can query the tables by name. The views
    stay pinned to this version until they are republished. `written_by` limits publishing to the
    tables written by one run. Returns the view names.
    """
    spark, view_names = warehouse.spark, []
    for table in warehouse.tables():
        if written_by and not table.has(written_by):
            continue
        table.settle()
        schema = f"{prefix}{table.layer}"
        query = _build_scan_sql(table)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
        for name in _get_view_names(table):
            spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{_quote_identifier(name)} AS {query}"
            )
            view_names.append(f"{schema}.{name}")
    return view_names
