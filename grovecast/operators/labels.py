"""Join and validate binary labels from a separate table that may have missing or duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecast.operators.skew import lookup_join, split_by_group_size
from grovecast.storage import materialize

# Keys with more label rows than this are treated as skewed.
FEW_LABEL_ROWS = 100


def attach_labels(df: DataFrame, labels_df: DataFrame, key: str) -> DataFrame:
    """Left-join each row to all label rows with the same key, without deduplicating.

    The join sides are swapped for skewed keys, so that their output is spread across all the tasks
    that hold their labels.
    """
    unskewed_labels_df, skewed_labels_df = split_by_group_size(
        labels_df, key, FEW_LABEL_ROWS
    )
    if skewed_labels_df is None:
        return lookup_join(df, labels_df, [key])
    skewed_keys_df = materialize(skewed_labels_df.select(key).distinct())
    unskewed_df = lookup_join(
        lookup_join(df, skewed_keys_df, [key], "left_anti"), unskewed_labels_df, [key]
    )
    skewed_df = lookup_join(
        skewed_labels_df,
        lookup_join(df, skewed_keys_df, [key], "left_semi"),
        [key],
        "inner",
    )
    return unskewed_df.unionByName(skewed_df)


def validate_labels(labels_df: DataFrame, key: str, label: str) -> DataFrame:
    """Validate each key's label rows, setting the label to null unless ``status`` is ``ok``.

    The status is ``unlabelled`` without a non-null label, ``conflict`` with several distinct ones,
    ``invalid`` if the only one is neither 0 nor 1, and otherwise ``ok``.
    """
    min_label, max_label = F.min(label), F.max(label)
    status = (
        F.when(min_label.isNull(), "unlabelled")
        .when(min_label != max_label, "conflict")
        .when(~min_label.isin(0, 1), "invalid")
        .otherwise("ok")
    )
    return labels_df.groupBy(key).agg(
        F.count("*").alias("n_label_rows"),
        status.alias("status"),
        F.when(status == "ok", min_label).alias(label),
    )


def get_valid_labels(labels_df: DataFrame, key: str, label: str) -> DataFrame:
    """Return one row for each key whose only distinct non-null label is 0 or 1."""
    return (
        validate_labels(labels_df, key, label)
        .filter(F.col(label).isNotNull())
        .select(key, label)
    )


def join_by_key(
    df: DataFrame, labels_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames with unique keys using a shuffle hash join instead of a broadcast.

    Labels take only a few bytes each on disk, so Spark would otherwise broadcast millions of them.
    """
    return df.join(labels_df.hint("shuffle_hash"), key, how)


def audit_labels(
    df: DataFrame, labels_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Report the label status of every key in either table; ``orphan`` if it has no data rows."""
    counts_df = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    has_rows = F.col("n_rows").isNotNull()
    status = F.when(has_rows, F.coalesce("status", F.lit("unlabelled"))).otherwise(
        "orphan"
    )
    return counts_df.join(validate_labels(labels_df, key, label), key, "full").select(
        key,
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_rows", "n_label_rows")
        ],
        status.alias("status"),
        F.when(has_rows, F.col(label)).alias(label),
    )
