"""DataFrame checks for column defaults, allowed values, primary keys and foreign keys.

Parquet enforces none of these, so every load applies them before it writes.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from footfall import schema
from footfall.functions.properties import empty_properties
from footfall.functions.times import instant
from footfall.operators.frames import skew_join, prepare_shuffle_reuse
from footfall.operators.validation import SEPARATOR

DEFAULTED = "defaulted"


@dataclass(frozen=True)
class Rules:
    """Column constraints for one table.

    ``defaults`` maps a column to a function that builds its default from the current time.
    ``ranges`` maps a column to its allowed time range, ``[start, end)``.
    """

    key: list[str]
    required: list[str]
    defaults: dict[str, Callable[[datetime], Column]]
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: dict[str, tuple[datetime, datetime]] = field(default_factory=dict)

    def limited_to(self, column: str, start: datetime, end: datetime) -> "Rules":
        """Return a copy of the rules that restricts a timestamp column to ``[start, end)``."""
        return replace(self, ranges=self.ranges | {column: (start, end)})

    def with_defaults(self, rows: DataFrame, now: datetime) -> DataFrame:
        """Fill nulls in the columns that have a default."""
        return rows.withColumns(
            {c: coalesce(c, factory(now)) for c, factory in self.defaults.items()}
        )

    def violations(self) -> dict[tuple[str, str], Column]:
        """Map each (column, finding) pair to a predicate that is true for violating rows."""
        checks = {(name, "null"): col(name).isNull() for name in self.required}
        for name, values in self.allowed.items():
            checks[name, "not_allowed"] = ~col(name).isin(*values)
        for name, (start, end) in self.ranges.items():
            ts = col(name)
            checks[name, "out_of_range"] = (ts < instant(start)) | (ts >= instant(end))
        return checks


USER_RULES = Rules(
    key=["user_id"],
    required=["user_id", "platform"],
    defaults={
        "country": lambda now: lit(schema.DEFAULT_COUNTRY),
        "created_at": instant,
    },
    allowed={"platform": schema.PLATFORMS},
)
SESSION_RULES = Rules(
    key=["session_id"],
    required=["session_id", "user_id"],
    defaults={"started_at": instant},
)
EVENT_RULES = Rules(
    key=schema.EVENT_KEY,
    required=schema.ENVELOPE.names,
    defaults={"properties": lambda now: empty_properties()},
    allowed={"event_type": schema.EVENT_TYPES},
)


def validate_rows(
    rows: DataFrame, rules: Rules, now: datetime, **parents: DataFrame
) -> DataFrame:
    """Apply defaults and add a rejection ``reason`` column, which is null for valid rows.

    A reason lists ``column:finding`` pairs. ``parents`` maps each foreign key column to its parent
    table. A key that is missing from its parent is reported as ``unknown``.
    """
    checks = rules.violations()
    for name, parent in parents.items():
        rows = with_exists_flag(rows, parent, [name], f"_has_{name}")
        checks[name, "unknown"] = col(name).isNotNull() & ~col(f"_has_{name}")
    reasons = (when(checks[finding], ":".join(finding)) for finding in sorted(checks))
    validated = rows.withColumn(
        "reason", nullif(concat_ws(SEPARATOR, *reasons), lit(""))
    )
    return rules.with_defaults(validated, now).drop(
        *(f"_has_{name}" for name in parents)
    )


def with_exists_flag(
    rows: DataFrame, table: DataFrame, key: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``table``.

    ``table`` must be unique on ``key``. It is first filtered to the incoming keys with a semi
    join, so for a relatively small load Spark can broadcast the keys and avoid shuffling the table.
    """
    matched_keys = table.select(*key).join(
        rows.select(*key).distinct(), key, "left_semi"
    )
    return skew_join(
        rows, matched_keys.withColumn(flag_col, lit(True)), key, "left"
    ).fillna(False, [flag_col])


def count_findings(rows: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that violate each constraint and the rows that use each default."""
    default_checks = {(name, DEFAULTED): col(name).isNull() for name in rules.defaults}
    checks = rules.violations() | default_checks
    findings = [
        struct(
            lit(name).alias("column_name"),
            lit(finding).alias("finding"),
            lit(finding != DEFAULTED).alias("is_violation"),
            count_if(condition).alias("row_count"),
        )
        for (name, finding), condition in checks.items()
    ]
    counts = rows.agg(array(*findings).alias("findings")).select(inline("findings"))
    return counts.filter(col("row_count") > 0)


def find_duplicate_keys(
    rows: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Return incoming keys that are duplicated or already stored. Null keys are ignored."""
    incoming = (
        rows.dropna(subset=key).groupBy(*key).agg(count("*").alias("incoming_rows"))
    )
    flagged = with_exists_flag(
        prepare_shuffle_reuse(incoming), existing, key, "already_stored"
    )
    return flagged.filter((col("incoming_rows") > 1) | col("already_stored"))


def find_missing_parent_keys(
    rows: DataFrame, key: str, parent: DataFrame, pending_parents: DataFrame
) -> DataFrame:
    """Return foreign keys missing from ``parent``, marked ``pending`` if in ``pending_parents``."""
    referenced_keys = (
        rows.dropna(subset=[key]).groupBy(key).agg(count("*").alias("orphan_rows"))
    )
    pending_keys = pending_parents.select(key, lit(True).alias("pending")).distinct()
    return (
        referenced_keys.join(parent, key, "left_anti")
        .join(pending_keys, key, "left")
        .fillna(False, ["pending"])
        .withColumnRenamed(key, "missing_id")
    )
