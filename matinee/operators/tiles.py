"""Distributed probing of a large blocked index, where each query is matched only against the blocks it is routed to.

No index or probe rows pass through the driver. To handle skew, a hot block is replicated to several tiles and its
probes are split among them, so that a task holds one block at a time and a bounded number of probes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.operators.blocks import union_sides
from matinee.operators.partitioning import index_sequence
from matinee.sources.scratch import materialize

MAX_TASKS = 100_000

TileKernel = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]
StreamingTileKernel = Callable[
    [pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


class StreamingOptions(NamedTuple):
    """Options for streaming probes to the kernel in batches sorted by ``order``, so a tile can take any number of them.

    Once there are ``max_waves`` tiles per core, tiles grow in size rather than number, which caps block replication.
    """

    order: str
    max_waves: int


def _allocate_tiles(
    probes: DataFrame, work: Column, tile_work: int, max_waves: int | None
) -> DataFrame:
    """Return ``n_tiles`` and the ``first`` tile id per probed block. Tiles are sized to fill whole waves of tasks."""
    n_cores = probes.sparkSession.sparkContext.defaultParallelism
    block_loads = probes.groupBy("block").agg(F.sum(work).alias("work"))
    total_work = F.sum("work").over(Window.partitionBy())
    n_waves = F.ceil(total_work / (tile_work * n_cores))
    target_tiles = (
        F.least(n_waves, F.lit(max_waves)) if max_waves else n_waves
    ) * n_cores
    tiles = block_loads.select(
        "block",
        F.greatest(F.round(F.col("work") / total_work * target_tiles), F.lit(1)).cast(
            "int"
        ),
    )
    first_tile = F.sum("n_tiles").over(Window.orderBy("block")) - F.col("n_tiles")
    return materialize(tiles.toDF("block", "n_tiles").withColumn("first", first_tile))


def _split_by_tile_and_side(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``tile`` or ``side`` changes."""
    for batch in batches:
        tile_diff, side_diff = (
            np.diff(np.asarray(batch[name]), prepend=-1) for name in ("tile", "side")
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise(
                [*np.flatnonzero(tile_diff | side_diff), batch.num_rows]
            )
        )


def _apply_streaming_kernel(
    kernel: StreamingTileKernel,
    member_columns: list[str],
    visit_columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, tile_batches in groupby(
        _split_by_tile_and_side(batches), lambda batch: batch["tile"][0].as_py()
    ):
        block = None
        for is_probe_side, side_batches in groupby(
            tile_batches, lambda batch: batch["side"][0].as_py()
        ):
            if not is_probe_side:
                block = pa.Table.from_batches(
                    [batch.select(member_columns) for batch in side_batches]
                )
            elif block is not None:
                yield from kernel(
                    block, (batch.select(visit_columns) for batch in side_batches)
                )


def visit_blocks(
    members: DataFrame,
    probes: DataFrame,
    work: Column,
    tile_work: int,
    kernel: TileKernel | StreamingTileKernel,
    schema: StructType | str,
    streaming: StreamingOptions | None = None,
) -> DataFrame:
    """Apply ``kernel`` to the ``members`` and ``probes`` of each ``block``, in tiles of up to about ``tile_work``.

    ``probes`` is read twice, so it should be materialized. Blocks without probes are never shuffled, and probes of a
    block without members produce no rows.
    """
    allocation = _allocate_tiles(
        probes, work, tile_work, streaming and streaming.max_waves
    )
    # Tiles are compute-heavy for their size, so each gets its own task instead of relying on adaptive query execution.
    n_tasks = min(allocation.agg(F.sum("n_tiles")).first()[0] or 1, MAX_TASKS)

    def assign_tiles(df: DataFrame, replica: Column) -> DataFrame:
        tiled = (
            df.join(allocation, "block")
            .withColumn("tile", replica)
            .withColumn("tile", F.col("first") + F.col("tile"))
        )
        return tiled.select(
            *df.columns, "tile", (F.col("tile") % n_tasks).cast("int").alias("task")
        )

    # Include the partition id in the salt so that even identical probes are spread across tiles.
    salted = probes.withColumn(
        "lot", F.xxhash64(F.spark_partition_id(), *probes.columns)
    )
    sides = [
        assign_tiles(members, F.explode(index_sequence(F.col("n_tiles")))),
        assign_tiles(salted, F.pmod("lot", "n_tiles")),
    ]
    if streaming:
        partitioned = union_sides(sides).drop("lot").repartitionById(n_tasks, "task")
        ordered = partitioned.sortWithinPartitions(
            F.col("tile") * 2 + F.col("side"), streaming.order
        )
        return ordered.mapInArrow(
            partial(_apply_streaming_kernel, kernel, members.columns, probes.columns),
            schema,
        )

    result_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def apply_kernel(block: pa.Table, tile_probes: pa.Table) -> pa.Table:
        batches = (
            list(kernel(block, tile_probes))
            if block.num_rows and tile_probes.num_rows
            else []
        )
        return (
            pa.Table.from_batches(batches) if batches else result_schema.empty_table()
        )

    member_groups, probe_groups = (
        df.repartitionById(n_tasks, "task").groupBy("task", "tile") for df in sides
    )
    return member_groups.cogroup(probe_groups).applyInArrow(apply_kernel, schema)
