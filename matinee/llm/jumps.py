"""Distributed traversal of forward-jump paths that are too long for one task, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.sources.scratch import materialize

STRETCHES_PER_LEVEL = 256


def _follow_jump(at: Column, step: Column) -> Column:
    return F.when(step["position"] == at, step["target"]).otherwise(at)


def trace_path_segments(
    jumps: DataFrame, origins: DataFrame, key: str, size: int, max_length: int
) -> DataFrame:
    """Trace each key's path from its origin, returning the entry ``position`` and exit ``target`` of each segment.

    A segment spans ``size`` positions. ``jumps`` must be materialized and map every ``position`` below ``max_length``
    to a later ``target``. Each segment is traversed from all of its possible entry points. This produces longer jumps,
    to which the same algorithm is applied recursively to find those on the actual path.
    """
    segment = F.floor(F.col("position") / size).alias("stretch")
    steps = F.sort_array(F.collect_list(F.struct("position", "target"))).alias("steps")
    boundary_crossings = jumps.where(F.floor(F.col("target") / size) > segment).select(
        key, "target"
    )
    entry_points = (
        origins.select(key, "position")
        .union(boundary_crossings)
        .distinct()
        .select("*", segment)
    )
    traversals = entry_points.join(
        jumps.groupBy(key, segment).agg(steps), [key, "stretch"]
    )
    traversals = traversals.withColumn(
        "target", F.aggregate("steps", F.col("position"), _follow_jump)
    )
    segment_jumps = materialize(
        traversals.select(key, "position", "target").where("target > position")
    )
    if max_length <= size:
        return segment_jumps

    size *= STRETCHES_PER_LEVEL
    segment = F.floor(F.col("position") / size).alias("stretch")
    path_entries = (
        trace_path_segments(segment_jumps, origins, key, size, max_length)
        if max_length > size
        else origins
    )
    traversals = path_entries.select(key, "position", segment).join(
        segment_jumps.groupBy(key, segment).agg(steps), [key, "stretch"]
    )

    def extend_path(path: Column, step: Column) -> Column:
        current_position = F.coalesce(
            F.try_element_at(path, F.lit(-1))["target"], "position"
        )
        return F.when(
            step["position"] == current_position, F.array_append(path, step)
        ).otherwise(path)

    return traversals.select(
        key, F.inline(F.aggregate("steps", F.slice("steps", 1, 0), extend_path))
    )
