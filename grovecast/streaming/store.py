"""Idempotent Parquet table and model storage, so streams can safely retry writes after a crash."""

import math
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from grovecast.models.forest import Forest
from grovecast.sources.tables import create_small_dataframe
from grovecast.storage import CheckpointStore, list_names

FOLDERS_PER_MERGE = 64
# Range IDs are taken modulo this value, which caps the partitions per batch regardless of its keys.
N_RANGES = 4096

_BATCH, _RANGE = "_batch", "key_range"


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Return a min/max predicate for the keys in ``df``, suitable for Parquet pushdown."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(F.lit(min_key), F.lit(max_key))


class StoredTable:
    """A Parquet table that commits one directory per micro-batch, at most once.

    Without a ``key``, rows are appended. With one, they are upserted: ``read`` returns the latest
    row per key, so a batch only writes changed rows. Every ``FOLDERS_PER_MERGE`` directories are
    compacted into one, recursively, to limit the number of directories read. If ``range_width`` is
    set, each directory is partitioned by the first column into ranges of that width.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        range_width: int | None = None,
    ):
        self._spark = spark
        self._journal = CheckpointStore(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._sort_column = self._schema.names[0]
        self._key = key
        range_expr = f"`{self._sort_column}` div {range_width}" if range_width else "0"
        self._range = F.expr(f"pmod({range_expr}, {N_RANGES})").alias(_RANGE)
        # Committed directories are immutable, so their listings can be cached.
        self._names_in = cache(partial(list_names, spark))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return f"batches-{batch_id}-{batch_id}" in self._journal.entries()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless an earlier attempt has already committed it."""
        if self.has(batch_id):
            return
        self._store(df, batch_id, batch_id)
        n_batches, span = batch_id + 1, FOLDERS_PER_MERGE
        while n_batches % span == 0:
            merged_df = self._load(self._parts(n_batches - span, n_batches))
            self._store(
                merged_df.repartitionByRange(self._sort_column),
                n_batches - span,
                batch_id,
            )
            span *= FOLDERS_PER_MERGE

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._load(self._parts(batch_id, batch_id + 1))

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the snapshot before a given batch, or by default the latest from any writer."""
        if before == math.inf:
            self._journal.refresh()
        return self._load(self._parts(0, before))

    def read_around(self, df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return a superset of the stored rows that match ``df`` on the table's first column.

        Only range partitions covering the keys in ``df`` are read, so a late row adds one range
        to the scan rather than all the intervening history.
        """
        if not (paths := self._parts(0, before)):
            return self._load(paths)
        key = F.col(self._sort_column)
        min_key, max_key, range_ids = df.agg(
            F.min(key), F.max(key), F.collect_set(self._range)
        ).first()
        partition_names = {f"{_RANGE}={range_id}" for range_id in range_ids}
        paths = [path for path in paths if path.rpartition("/")[2] in partition_names]
        return self._load(paths, key.between(F.lit(min_key), F.lit(max_key)))

    def _store(self, df: DataFrame, first: int, last: int) -> None:
        batch_col = F.lit(last).cast("bigint").alias(_BATCH)
        output_df = df.select(*self._schema.names, batch_col, self._range)
        with self._journal.writing(f"batches-{first}-{last}") as batch_dir:
            sorted_df = output_df.sortWithinPartitions(_RANGE, self._sort_column)
            sorted_df.write.partitionBy(_RANGE).parquet(batch_dir)

    def _parts(self, start: int, stop: float) -> list[str]:
        """List partition paths in the fewest directories that cover batches ``[start, stop)``."""
        spans = [
            (*map(int, name.split("-")[1:]), batch_dir)
            for name, batch_dir in self._journal.entries().items()
        ]
        paths = []
        for first, last, batch_dir in sorted(
            spans, key=lambda span: (span[0], -span[1])
        ):
            if start <= first and last < stop:
                paths += [
                    f"{batch_dir}/{n}"
                    for n in self._names_in(batch_dir)
                    if n.startswith(_RANGE)
                ]
                start = last + 1
        return paths

    def _load(self, paths: Sequence[str], condition: Column | None = None) -> DataFrame:
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        file_schema = StructType([*self._schema, StructField(_BATCH, LongType())])
        df = self._spark.read.schema(file_schema).parquet(*paths)
        if condition is not None:
            df = df.filter(condition)
        if self._key and len({path.rpartition("/")[0] for path in paths}) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc(_BATCH))
            )
            df = df.withColumn("_age", row_number).filter(F.col("_age") == 1)
        return df.select(*self._schema.names)


def load_or_fit_forest(
    spark: SparkSession, path: str, fit: Callable[[], Forest]
) -> Forest:
    """Load the forest saved under ``path``, or fit and save one if none exists."""
    checkpoints = CheckpointStore(spark, path)
    if model_dir := checkpoints.entries().get("forest"):
        return Forest.load(spark, model_dir)
    forest = fit()
    with checkpoints.writing("forest") as model_dir:
        forest.save(spark, model_dir)
    return forest
