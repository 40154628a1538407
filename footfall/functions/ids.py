"""UUIDs and deterministic pseudo-random values.

All generated values are hashes of their inputs. ``rand`` and ``uuid`` depend on partitioning, so a
task retry or job restart would assign a different value to the same row.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    md5,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

_HEX = r"\p{XDigit}"
_UNHYPHENATED_UUID = rf"\A{_HEX}{{32}}\z"
_HYPHENATED_UUID = rf"\A{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\z"


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID, with or without hyphens, to lowercase hyphenated form. Null if invalid."""
    hyphenated = regexp_replace(
        text, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return lower(
        when(text.rlike(_HYPHENATED_UUID), text).when(
            text.rlike(_UNHYPHENATED_UUID), hyphenated
        )
    )


def derive_uuid(*keys: Column | str | int) -> Column:
    """Derive a name-based (version 3) UUID from ``keys``. Non-Column keys are used as literals."""
    name = concat_ws("/", *(lit(key).cast("string") for key in keys))
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def deterministic_randint(low: int, high: int, *keys: Column | str | int) -> Column:
    """Hash ``keys`` to a uniformly distributed integer from ``low`` to ``high`` inclusive."""
    return pmod(xxhash64(*map(lit, keys)), lit(high - low + 1)) + low


def deterministic_choice(
    values: Sequence[str | None], *keys: Column | str | int
) -> Column:
    """Pick uniformly from ``values`` by hashing ``keys``. Repeat a value to increase its weight."""
    return get(
        lit(list(values)), deterministic_randint(0, len(values) - 1, *keys).cast("int")
    )
