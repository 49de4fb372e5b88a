"""Map-column functions: merge with the right side winning, drop keys, entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_attributes(base: Column, patch: Column, drop: tuple[str, ...] = ()) -> Column:
    """``base`` overlaid with ``patch`` (patch wins on a shared key), minus ``drop`` keys.

    Unlike ``map_concat`` this never fails on a repeated key; a null side counts as empty.
    """
    empty = F.create_map().cast("map<string,string>")
    patch = F.coalesce(patch, empty)
    kept = F.map_filter(F.coalesce(base, empty), lambda k, _v: ~F.array_contains(F.map_keys(patch), k))
    merged = F.map_concat(kept, patch)
    if drop:
        dropped = F.array(*[F.lit(k) for k in drop])
        merged = F.map_filter(merged, lambda k, _v: ~F.array_contains(dropped, k))
    return merged
