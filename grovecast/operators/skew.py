"""Skew-resistant joins and per-group operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from grovecast.sources.tables import create_small_dataframe
from grovecast.storage import materialize

# Maximum table size for a broadcast join.
BROADCAST_BYTES = 64 * 2**20
# Join keys with more rows than this are hot keys. Only the top MAX_SALTED_KEYS are salted.
JOIN_ROWS_PER_TASK = 1_000_000
MAX_SALTED_KEYS = 1_000
# Maximum size of a group that a task may hold in memory.
SMALL_GROUP_ROWS = 50_000


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed 8-byte slot in the row."""
    if isinstance(kind, StructType):
        return sum(
            (8 + _value_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(8),
        )
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    if isinstance(kind, ArrayType):
        return F.coalesce(F.array_size(value), F.lit(0)).cast("bigint") * 8
    return F.lit(0)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame of numbers, strings, binary, structs and numeric arrays."""
    return df.agg(F.sum(_value_bytes(F.struct("*"), df.schema))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if it is small; its size is estimated unless ``table_bytes`` is
    given. Otherwise both sides are shuffled, with the hot keys salted. ``how`` is ``left``,
    ``inner``, ``left_semi`` or ``left_anti``. The lookup table is read twice, so materialize it
    first if it is expensive to compute.
    """
    if table_bytes is None:
        table_bytes = size_in_bytes(lookup_df)
    if table_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    # Salting by partition ID distributes even identical rows and, unlike a random number or row
    # position, is stable across task retries.
    return salted_join(
        df, lookup_df, keys, how, F.spark_partition_id(), JOIN_ROWS_PER_TASK
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_source: Column,
    rows_per_task: int,
) -> DataFrame:
    """Join with the hottest keys salted, using one salt per ``rows_per_task`` rows of each key.

    ``salt_source`` must be a deterministic integer expression that varies within a key. Hot keys
    beyond the cap each hold under ``1 / MAX_SALTED_KEYS`` of the rows and are not salted.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*[F.col(key).cast(dtypes[key]) for key in keys])
    hot_keys = (
        df.groupBy(key_hash.alias("_hash"))
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"))
        .take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)

    salt_counts = F.broadcast(
        create_small_dataframe(df.sparkSession, hot_keys, "_hash bigint, _n_salts int")
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.withColumn("_hash", key_hash).join(
            salt_counts, "_hash", "left"
        )
        return joined.select(*side_df.columns, salt.alias("_salt"))

    left = with_salt(df, F.pmod(salt_source, n_salts).cast("int"))
    right = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def split_by_group_size(
    df: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and larger groups (None if none exist).

    Requires one pre-aggregated pass over the key column, which must not be null.
    """
    large_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > limit).select(key)
    )
    n_bytes = size_in_bytes(large_keys)
    if not n_bytes:
        return df, None
    return (
        lookup_join(df, large_keys, [key], "left_anti", table_bytes=n_bytes),
        lookup_join(df, large_keys, [key], "left_semi", table_bytes=n_bytes),
    )


def apply_by_group_size(
    df: DataFrame,
    key: str,
    *,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply separate transformations to small and large groups, and union the results.

    ``small`` receives the groups of at most ``SMALL_GROUP_ROWS`` rows, already partitioned by key,
    so it can collect each group without another shuffle. ``large`` receives the remaining groups,
    still distributed across the cluster, and must compute the same result without collecting them.
    """
    small_groups, large_groups = split_by_group_size(df, key, SMALL_GROUP_ROWS)
    result = small(small_groups.repartition(key))
    return result if large_groups is None else result.unionByName(large(large_groups))
