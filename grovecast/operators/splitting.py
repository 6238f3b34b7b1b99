"""Deterministic train/holdout splits and cross-validation folds.

Rows are assigned by a hash of their key rather than a random number generator. Assignments are
therefore stable across partitionings and task retries, and rows that share a key stay together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
N_FOLDS = 3
HOLDOUT_SHARE = 0.1
TRAIN, HOLDOUT = "train", "holdout"

_N_HASH_BUCKETS = 1_000_000


def _hash_bucket(key: str, namespace: str, seed: int, n_buckets: int) -> Column:
    """Hash the key into ``[0, n_buckets)``, independently per namespace. Nulls share a bucket."""
    return F.pmod(F.xxhash64(F.lit(f"{namespace}:{seed}"), key), F.lit(n_buckets)).cast(
        "int"
    )


def in_holdout(
    key: str, seed: int = DEFAULT_SEED, holdout_share: float = HOLDOUT_SHARE
) -> Column:
    """Return whether the key is in the holdout set, true with probability ``holdout_share``."""
    return _hash_bucket(key, "holdout", seed, _N_HASH_BUCKETS) < round(
        holdout_share * _N_HASH_BUCKETS
    )


def assign_role(
    key: str, seed: int = DEFAULT_SEED, holdout_share: float = HOLDOUT_SHARE
) -> Column:
    """Return ``holdout`` or ``train`` for the key."""
    return F.when(in_holdout(key, seed, holdout_share), HOLDOUT).otherwise(TRAIN)


def assign_fold(key: str, seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS) -> Column:
    """Assign the key to one of ``n_folds`` folds with equal probability."""
    return _hash_bucket(key, "fold", seed, n_folds)


def with_role_and_fold(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    holdout_share: float = HOLDOUT_SHARE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add ``role`` and ``fold`` columns. ``fold`` is null for holdout rows."""
    fold = F.when(
        ~in_holdout(key, seed, holdout_share), assign_fold(key, seed, n_folds)
    )
    return df.withColumns({"role": assign_role(key, seed, holdout_share), "fold": fold})


def split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and holdout sets by its ``role`` column."""
    return df.filter(F.col("role") == TRAIN), df.filter(F.col("role") == HOLDOUT)
