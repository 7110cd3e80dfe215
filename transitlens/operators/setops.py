"""Set unions with SQL ``UNION`` semantics.

``DataFrame.union`` keeps duplicates; a SQL ``UNION`` merges rows equal in
every column, nulls counting as equal. ``distinct_union`` merges on the visible
columns only, so helper columns (exact totals and day counts) ride along with
one surviving row of each merged set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def distinct_union(frames: list[DataFrame], visible: list[str]) -> DataFrame:
    """Union by name, then one row per distinct combination of ``visible`` columns.

    The deduplication is one hash aggregate with map-side combining, so a
    combination repeated many times is merged before the shuffle.
    """
    combined = reduce(lambda a, b: a.unionByName(b), frames)
    extra = [c for c in combined.columns if c not in visible]
    if not extra:
        return combined.distinct()
    return combined.dropDuplicates(visible)
