"""Merge-on-read storage that applies small upserts to a large table without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokehouse.sources.folders import Folder
from spokehouse.sources.stored import WriteDistribution, StoredTable

LAYER_COLUMN = "layer"
BASE, RECENT = "base", "recent"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Changed keys are scattered across a dimension table, so no partitioning would limit a batch to a few
    files. Instead, changed rows go to a small recent layer that overrides matching keys in
    the base layer. Each batch rewrites the recent layer. Once the total bytes rewritten exceed ``fold_at``
    times the size of the base, it is cheaper to compact both layers into a new base.

    The base is sorted by key, so a lookup skips files outside its key range. Keys must not be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], fold_at: float = 1.0
    ):
        self.stored = StoredTable(
            spark, path, partition_by=LAYER_COLUMN, spread=WriteDistribution.AS_IS
        )
        self.keys = list(keys)
        self.fold_at = fold_at

    def start(self, df: DataFrame) -> None:
        """Initialize the table from ``df``. Does nothing if the table already exists."""
        if not self.stored.exists():
            self.stored.replace(self._as_base(df), properties={"keys": self.keys})

    def read(self) -> DataFrame:
        return self._overlay(self._layer(BASE), self._layer(RECENT))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df``, which must include the first key column. Filters each layer before merging."""
        leading_key = col(self.keys[0])
        in_range = leading_key.between(
            *(keys_df.agg(agg_fn(leading_key)).scalar() for agg_fn in (F.min, F.max))
        )
        base_df, recent_df = (self._layer(layer) for layer in (BASE, RECENT))
        filtered_dfs = (
            df.join(keys_df, keys_df.columns, "semi")
            for df in (base_df.where(in_range), recent_df)
        )
        return self._overlay(*filtered_dfs).select(base_df.columns)

    def put(
        self,
        updates_df: DataFrame,
        batch: str | None = None,
        keys_df: DataFrame | None = None,
    ) -> None:
        """Upsert rows atomically. Pass their keys as ``keys_df`` if those are cheaper to compute separately."""
        changed_keys_df = updates_df.select(*self.keys) if keys_df is None else keys_df
        rewritten_bytes = self.stored.properties.get("rewritten", 0) + self._size(
            RECENT
        )
        should_compact = rewritten_bytes > self.fold_at * self._size(BASE)
        existing_df = self.read() if should_compact else self._layer(RECENT)
        merged_df = (
            existing_df.join(changed_keys_df, self.keys, "anti")
            .select(existing_df.columns)
            .unionByName(updates_df)
        )
        if should_compact:
            self.stored.replace(self._as_base(merged_df), batch, {"rewritten": 0})
        else:
            self.stored.replace_partitions(
                [RECENT],
                _with_layer(merged_df, RECENT),
                batch,
                {"rewritten": rewritten_bytes},
            )

    def _as_base(self, df: DataFrame) -> DataFrame:
        return (
            _with_layer(df, BASE)
            .repartitionByRange(*self.keys)
            .sortWithinPartitions(LAYER_COLUMN, *self.keys)
        )

    def _layer(self, layer: str) -> DataFrame:
        return self.stored.read_partitions([layer]).drop(LAYER_COLUMN)

    def _overlay(self, base_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        return (
            base_df.join(recent_df, self.keys, "anti")
            .select(base_df.columns)
            .unionByName(recent_df)
        )

    def _size(self, layer: str) -> int:
        folders = (
            path
            for path in self.stored.folders()
            if path.endswith(f"/{LAYER_COLUMN}={layer}")
        )
        return sum(Folder(self.stored.spark, path).size() for path in folders)


def _with_layer(df: DataFrame, layer: str) -> DataFrame:
    return df.withColumn(LAYER_COLUMN, lit(layer))


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the ``KeyedTable``, ``StoredTable`` or plain Parquet dataset at ``path``."""
    table = StoredTable(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    keys = table.properties.get("keys")
    return KeyedTable(spark, path, keys).read() if keys else table.read()
