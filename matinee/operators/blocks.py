"""Apply a kernel to any number of query rows against a table that must be held in memory, such as a model.

The table is partitioned into blocks of bounded size. A single block can be broadcast, so the queries do not need to be
co-located with it. Otherwise both are shuffled into tiles, each holding a replica of one block and a subset of its
queries: a task loads the block first and then streams the queries. Both strategies use the same kernel.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.functions.arrays import row_slices
from matinee.limits import TILE_QUERIES
from matinee.operators.partitioning import (
    index_sequence,
    splits_per_task,
    repartition_across_cores,
    tasks_for_input,
)

Kernel = Callable[[Any, pa.RecordBatch], Iterator[pa.RecordBatch]]
Schema = StructType | str


@dataclass(frozen=True)
class Blocks:
    """A set of ``tables`` partitioned into ``count`` blocks by ``placement``; ``load`` converts a block to arrays.

    The caller derives ``count`` from the table sizes, so a single block is known to be small. It is broadcast if
    ``may_broadcast`` is set, in which case ``load`` must return plain containers of arrays. Each query is sent to the
    blocks in its ``route``, an array of block indices, or to all blocks if ``route`` is None.
    """

    tables: Mapping[str, DataFrame]
    count: int
    placement: Column
    load: Callable[[dict[str, pa.Table]], Any]
    may_broadcast: bool = False
    route: Column | None = None

    def apply(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        schema: Schema,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``kernel`` on each block and each batch of ``queries`` and return the rows it yields.

        When tiling, queries are hash-partitioned by ``keys`` and sorted by ``order`` within each tile.
        """
        if self.may_broadcast and self.count == 1:
            return self._apply_broadcast(queries, kernel, schema)
        return self._apply_in_tiles(queries, keys, kernel, schema, order)

    def preload(self) -> None:
        """Warm up the workers by loading the block on every core. Does nothing unless the block is broadcast."""
        if self.may_broadcast and self.count == 1:
            spark = next(iter(self.tables.values())).sparkSession
            warmup_df = spark.range(64 * spark.sparkContext.defaultParallelism)
            self._apply_broadcast(
                warmup_df, lambda block, batch: iter([batch]), warmup_df.schema
            ).count()

    @cached_property
    def _shared_block(self) -> Broadcast:
        sc = next(iter(self.tables.values())).sparkSession.sparkContext
        return sc.broadcast(
            self.load({name: table.toArrow() for name, table in self.tables.items()})
        )

    def _apply_broadcast(
        self, queries: DataFrame, kernel: Kernel, schema: Schema
    ) -> DataFrame:
        broadcast_block = self._shared_block

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from kernel(broadcast_block.value, batch)

        return repartition_across_cores(queries).mapInArrow(process_partition, schema)

    def _apply_in_tiles(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        schema: Schema,
        order: Sequence[str],
    ) -> DataFrame:
        table_columns = {name: df.columns for name, df in self.tables.items()}
        query_columns, load = queries.columns, self.load

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffers = {name: [] for name in table_columns}
            block = None
            for batch in batches:
                *table_batches, query_batch = (
                    batch[span]
                    for span in row_slices(
                        np.asarray(batch["side"]), len(table_columns) + 1
                    )
                )
                for name, table_batch in zip(buffers, table_batches):
                    buffers[name].append(table_batch.select(table_columns[name]))
                if query_batch.num_rows:
                    if block is None:
                        block = load(
                            {
                                name: pa.Table.from_batches(buffers.pop(name))
                                for name in table_columns
                            }
                        )
                    yield from kernel(block, query_batch.select(query_columns))

        tile_counts = self._tiles_per_block(queries)
        n_tiles = _lookup_by_block(tile_counts)
        tile_offset = _lookup_by_block(accumulate(tile_counts, initial=0))
        route = index_sequence(self.count) if self.route is None else self.route
        sides = [
            _with_block_and_tile(df, self.placement, F.explode(index_sequence(n_tiles)))
            for df in self.tables.values()
        ]
        sides.append(
            _with_block_and_tile(
                queries,
                F.explode(route),
                F.pmod(F.xxhash64(*keys), n_tiles).cast("int"),
            )
        )
        tiles = union_sides(sides).repartitionById(
            sum(tile_counts), tile_offset + F.col("tile")
        )
        return tiles.sortWithinPartitions("side", *order).mapInArrow(
            process_tile, schema
        )

    def _tiles_per_block(self, queries: DataFrame) -> list[int]:
        """Return each block's tile count, scaled by its query count so that blocks with hot keys get more tiles."""
        min_tiles = splits_per_task(queries, self.count)
        if self.route is None:
            return [max(min_tiles, tasks_for_input(queries))] * self.count
        query_counts = dict(
            queries.select(F.explode(self.route).alias("block"))
            .groupBy("block")
            .count()
            .collect()
        )
        required_tiles = (
            TILE_QUERIES.pieces(queries.sparkSession, query_counts.get(block, 0))
            for block in range(self.count)
        )
        return [max(min_tiles, n_tiles) for n_tiles in required_tiles]


def _lookup_by_block(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[block]")


def _with_block_and_tile(df: DataFrame, block: Column, tile: Column) -> DataFrame:
    return df.withColumn("block", block).withColumn("tile", tile)


def union_sides(sides: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, tagging each row with the index of its source in ``side``."""
    tagged_dfs = (df.withColumn("side", F.lit(index)) for index, df in enumerate(sides))
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    # Spark converts consecutive null arrays to Arrow in quadratic time, so replace them with empty arrays.
    array_columns = [
        name for name, dtype in union_df.dtypes if dtype.startswith("array")
    ]
    return union_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )
