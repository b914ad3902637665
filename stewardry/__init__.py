"""Governance scoring for data catalogs, on Apache Spark."""

from stewardry.rules import OFFICIAL_RULES, Rules

__all__ = ["OFFICIAL_RULES", "Rules"]
