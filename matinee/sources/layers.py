"""A merge-on-read table stored as a base plus delta layers, so write cost scales with the size of the change."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import top_k_per_group
from matinee.limits import BUCKET_BYTES
from matinee.operators.partitioning import bucket, input_bytes
from matinee.schemas import conform_to_schema
from matinee.sources.outputs import BUCKET, MAIN_TABLE, Output, Version

# Metadata keys for a version's layout: its underlying versions, its bucket count, and whether it has tombstones.
BELOW, N_BUCKETS, DELETES = LAYOUT_FACTS = ("layers_below", "n_buckets", "deletes")
MAX_LAYERS = 16


@dataclass(frozen=True)
class LayeredTable:
    """A table whose later layers upsert or delete rows by ``keys``. Each manifest lists its underlying versions.

    A large base is bucketed by the first key column, so looking up a few key values reads only a few files.
    """

    output: Output
    schema: str
    keys: Sequence[str]
    table: str = MAIN_TABLE

    def _stack(self, version: Version) -> list[Version]:
        return [
            *map(self.output.stored_version, version.facts.get(BELOW, [])),
            self.output.version(version.name),
        ]

    def _buckets_of(self, keys_df: DataFrame, n_buckets: int) -> list[int]:
        return [
            bucket_id
            for (bucket_id,) in keys_df.select(bucket(n_buckets, self.keys[0]))
            .distinct()
            .collect()
        ]

    def _own_rows(
        self, version: Version, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a single version's rows with an ``is_deleted`` flag, pruning buckets by ``keys_df`` where possible."""
        if version.facts.get(DELETES):
            return version.read(f"{self.schema}, is_deleted boolean", self.table)
        if n_buckets := version.facts.get(N_BUCKETS):
            bucket_ids = (
                None if keys_df is None else self._buckets_of(keys_df, n_buckets)
            )
            return version.read_buckets(self.schema, self.table, bucket_ids).withColumn(
                "is_deleted", F.lit(False)
            )
        return version.read(self.schema, self.table).withColumn(
            "is_deleted", F.lit(False)
        )

    def _changed(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = df.join(changes_df, list(self.keys), "left_anti")
        return conform_to_schema(unchanged_df, self.schema).union(
            conform_to_schema(changes_df.where("NOT is_deleted"), self.schema)
        )

    def _newest(self, layers: Sequence[Version]) -> DataFrame:
        layer_dfs = (
            self._own_rows(layer).withColumn("layer", F.lit(layer.number))
            for layer in layers
        )
        df = reduce(DataFrame.union, layer_dfs)
        return (
            top_k_per_group(df, self.keys, [F.desc("layer")], 1)
            if len(layers) > 1
            else df
        ).drop("layer", "rank")

    def read(self, version: Version, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of ``version``, optionally only rows whose first key is in the materialized ``keys_df``.

        Only the delta layers are deduplicated; the base is not shuffled as long as they can be broadcast.
        """
        base, *layers = self._stack(version)
        df = self._own_rows(base, keys_df).drop("is_deleted")
        df = self._changed(df, self._newest(layers)) if layers else df
        return (
            df
            if keys_df is None
            else df.join(keys_df.select(self.keys[0]), self.keys[0], "left_semi")
        )

    def changed_since(self, version: Version, number: int) -> DataFrame:
        """Return the keys written or deleted after version ``number``. The result may also include unchanged keys."""
        newer_dfs = [
            self._own_rows(layer)
            for layer in self._stack(version)
            if layer.number > number
        ]
        return (
            reduce(DataFrame.union, newer_dfs)
            if newer_dfs
            else self._own_rows(version).limit(0)
        ).select(*self.keys)

    def write_base(self, version: Version, df: DataFrame) -> DataFrame:
        """Write a full snapshot of the table to a new version and return the stored copy."""
        if (n_buckets := BUCKET_BYTES.pieces(version.spark, input_bytes(df))) == 1:
            return version.write(df, self.table)
        version.facts[N_BUCKETS] = n_buckets
        bucketed_df = df.withColumn(
            BUCKET, bucket(n_buckets, self.keys[0])
        ).repartitionById(n_buckets, BUCKET)
        return version.write_buckets(
            bucketed_df.sortWithinPartitions(BUCKET, *self.keys), self.table
        )

    def write(
        self,
        version: Version,
        upserts_df: DataFrame,
        onto: Version,
        deleted: DataFrame | None = None,
    ) -> None:
        """Write ``upserts_df`` and the ``deleted`` keys, which must not overlap, as a delta layer in a new version.

        Compact into a new base instead once there are ``MAX_LAYERS`` layers or their total size exceeds the base's.
        """
        changes_df = upserts_df.withColumn("is_deleted", F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        base, *layers = stack = self._stack(onto)
        layer_bytes = sum(layer.table_bytes[self.table] for layer in layers)
        if len(layers) >= MAX_LAYERS or layer_bytes > base.table_bytes[self.table]:
            self.write_base(version, self._changed(self.read(onto), changes_df))
        else:
            version.write(upserts_df if deleted is None else changes_df, self.table)
            version.facts.update(
                {BELOW: [layer.name for layer in stack], DELETES: deleted is not None}
            )
