"""The governance policy: scored fields, maturity tier thresholds, and remediation guidance."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from stewardry.schema import RECORD_FIELDS

# Tier 1 fields. A record missing any of them is invalid, so they are audited but not scored.
STRUCTURAL_FIELDS = (
    "column_id",
    "column_name",
    "table_id",
    "table_name",
    "schema_name",
    "database_name",
    "system_name",
)

# Tier 2 fields, each mapped to its expected percentage of missing values.
BASELINE_MISSING_PCT = {
    "column_desc": 9.8,
    "table_desc": 39.4,
    "data_steward": 26.6,
    "security_classification": 23.3,
    "term_subdomain": 32.1,
    "certification_level": 18.5,
}
GOVERNANCE_FIELDS = tuple(BASELINE_MISSING_PCT)

# Placeholders for missing values in keys and reports.
PLACEHOLDERS = {
    "system_name": "unknown_system",
    "database_name": "unknown_database",
    "schema_name": "unknown_schema",
    "certification_level": "Uncertified",
}

# The maturity tiers, from highest to lowest.
TIERS = ("High", "Medium", "Low")


class Remedy(NamedTuple):
    """Why a rule violation matters and how to fix it."""

    why: str
    fix: str


# The three governance rules, keyed by violation flag name.
REMEDIES = {
    "pii_non_compliant": Remedy(
        why="Personal data without a security classification gets no access controls.",
        fix="add a security classification",
    ),
    "unowned": Remedy(
        why="Without a data steward, nobody answers for the column's meaning and quality.",
        fix="assign a steward",
    ),
    "uncertified": Remedy(
        why="Without a certification level, users cannot tell whether to trust the column.",
        fix="set a certification level",
    ),
}
FLAGS = tuple(REMEDIES)
FLAG_COUNTS = tuple(f"{flag}_count" for flag in FLAGS)


@dataclass(frozen=True)
class Rules:
    """The fields scored for completeness, and the minimum scores for the High and Medium tiers."""

    scored_fields: tuple[str, ...] = GOVERNANCE_FIELDS
    high_min: float = 90
    medium_min: float = 50

    def __post_init__(self) -> None:
        fields = tuple(dict.fromkeys(self.scored_fields))
        object.__setattr__(self, "scored_fields", fields)
        if not fields:
            raise ValueError("at least one field must be scored")
        if unknown_fields := [field for field in fields if field not in RECORD_FIELDS]:
            raise ValueError(f"not fields of a column record: {unknown_fields}")
        if not 0 <= self.medium_min <= self.high_min <= 100:
            raise ValueError(
                "thresholds must satisfy 0 <= medium_min <= high_min <= 100"
            )

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object. Omitted settings default to their official values."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the rules to the JSON format that `from_json` accepts."""
        return json.dumps(asdict(self))


OFFICIAL_RULES = Rules()
