"""Small tables embedded in the query plan as literals."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant_array(rows, f"struct<{schema}>"))
    )


def constant_lookup(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``entries``, returning null for missing keys.

    Unlike a join, the lookup can be applied to array elements without exploding the array. Entries are
    stored in an array of hash buckets. A map literal would require a linear scan, and two copies of the
    same map never compare equal, which prevents Spark from reusing a shuffle that depends on it.
    """
    buckets: list[list[dict[str, Any]]] = [[] for _ in range(2 * len(entries) + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)].append(
            {"key": key, "value": value}
        )
    hash_table = constant_array(
        [bucket or None for bucket in buckets],
        f"array<struct<key: string, value: {value_type}>>",
    )

    def look_up(key: Column) -> Column:
        bucket = F.get(
            hash_table, (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
        )
        return F.get(F.filter(bucket, lambda entry: entry.key == key), 0).value

    return look_up
