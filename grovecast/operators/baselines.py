"""Group-mean predictors: cheap baselines that a forest should outperform."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.functions.numeric import total, weighted_comoment, weighted_mean
from grovecast.operators.ordering import prefix_sum
from grovecast.operators.skew import lookup_join
from grovecast.storage import materialize


def _roll_up_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(total("_n").alias("_n"), F.sum("_sum").alias("_sum"))


def _aggregate_by_key(
    df: DataFrame, keys: Sequence[str], target: str, *extra_aggs: Column
) -> DataFrame:
    """Materialize the row count and target sum per key, so the input is scanned only once."""
    aggs = F.count("*").alias("_n"), F.sum(F.col(target).cast("double")).alias("_sum")
    return materialize(df.groupBy(*keys).agg(*aggs, *extra_aggs))


def predict_by_means(
    history_df: DataFrame,
    df: DataFrame,
    target: str,
    levels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Predict each row using the target mean at the first of ``levels`` where it has history.

    ``levels`` maps level names to key columns, with ``overall`` as the final fallback. Adds
    ``prediction``, ``basis`` (the level used) and ``n_history``. Rows with a null or empty key get
    no prediction. ``history_df`` must not contain nulls.
    """
    all_keys = list(dict.fromkeys(key for keys in levels.values() for key in keys))
    agg_df = _aggregate_by_key(history_df, all_keys, target)

    def build_candidate(basis: str, n: Column, target_sum: Column) -> Column:
        fields = F.try_divide(target_sum, n).alias("prediction"), F.lit(basis).alias(
            "basis"
        )
        return F.when(n > 0, F.struct(*fields, n.cast("bigint").alias("n_history")))

    joined_df, candidates = df, []
    for basis, keys in levels.items():
        renames = {"_n": f"_{basis}_n", "_sum": f"_{basis}_sum"}
        level_df = (
            agg_df if set(keys) == set(all_keys) else _roll_up_totals(agg_df, keys)
        )
        joined_df = lookup_join(joined_df, level_df.withColumnsRenamed(renames), keys)
        candidates.append(build_candidate(basis, *map(F.col, renames.values())))
    candidates.append(
        build_candidate("overall", *map(F.lit, _roll_up_totals(agg_df, []).first()))
    )

    has_keys = F.expr(" AND ".join(f"string(`{key}`) != ''" for key in all_keys))
    return joined_df.withColumn(
        "_choice", F.when(has_keys, F.coalesce(*candidates))
    ).select(
        *df.columns,
        "_choice.prediction",
        "_choice.basis",
        F.coalesce("_choice.n_history", F.lit(0)).alias("n_history"),
    )


def predict_from_earlier_years(
    df: DataFrame, target: str, keys: Sequence[str]
) -> DataFrame:
    """Predict each ``year`` after the first using the per-key target mean of earlier years.

    Keys without history fall back to the mean of all earlier years (``is_fallback``). Duplicate
    rows are merged and counted in ``n_rows``. Each window partition, and the only broadcast table,
    holds at most one row per year.
    """
    agg_df = _aggregate_by_key(df, [*keys, "year", target], target)

    def compute_prior_means(group_keys: Sequence[str], output_col: str) -> DataFrame:
        n, target_sum = (
            prefix_sum(column, group_keys, ["year"]) for column in ("_n", "_sum")
        )
        yearly_df = _roll_up_totals(agg_df, [*group_keys, "year"])
        return yearly_df.select(
            *group_keys, "year", F.try_divide(target_sum, n).alias(output_col)
        )

    overall_df = compute_prior_means([], "_overall").filter(
        F.col("_overall").isNotNull()
    )
    return (
        agg_df.join(compute_prior_means(keys, "_own"), [*keys, "year"])
        .join(F.broadcast(overall_df), "year")
        .select(
            *keys,
            "year",
            target,
            F.col("_n").alias("n_rows"),
            F.coalesce("_own", "_overall").alias("prediction"),
            F.col("_own").isNull().alias("is_fallback"),
        )
    )


def evaluate_feature_subsets(
    df: DataFrame, target: str, subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Evaluate the group means of each feature subset, holding out the last ``year``.

    All subsets are grouping sets in one aggregation. Each group has both its training mean and its
    holdout moments, which avoids joining predictions to rows. Returns, per ``subset_no``,
    ``n_groups`` in training, ``n_unmatched`` holdout rows given the overall mean, and ``rmse``.
    """
    features = list(dict.fromkeys(name for subset in subsets for name in subset))
    sum_sq_dev = (F.var_pop(target) * F.count("*")).alias("_spread")
    agg_df = _aggregate_by_key(df, [*features, "year"], target, sum_sq_dev)

    is_holdout = F.col("year") == F.lit(agg_df.agg(F.max("year")).first()[0])
    train_mean = (
        agg_df.filter(~is_holdout)
        .agg(F.try_divide(F.sum("_sum"), F.sum("_n")))
        .first()[0]
    )

    n, mean = F.col("_n"), F.col("_sum") / F.col("_n")
    holdout_mean = F.when(is_holdout, mean)
    holdout_sum_sq_dev = F.sum(
        F.when(is_holdout, F.col("_spread"))
    ) + weighted_comoment(holdout_mean, holdout_mean, n)
    # grouping_id() sets a bit for each excluded feature; the first feature is the highest bit.
    set_ids = [
        int("".join("01"[name not in subset] for name in features), 2)
        for subset in subsets
    ]
    groups_df = agg_df.groupingSets(
        [list(subset) for subset in subsets], *features
    ).agg(
        (F.array_position(F.lit(set_ids), F.grouping_id().cast("int")) - 1).alias(
            "subset_no"
        ),
        weighted_mean(F.when(~is_holdout, mean), n).alias("fitted"),
        total(F.when(is_holdout, n)).alias("n_held"),
        weighted_mean(holdout_mean, n).alias("held_mean"),
        holdout_sum_sq_dev.alias("held_spread"),
    )
    bias = F.col("held_mean") - F.coalesce("fitted", F.lit(train_mean))
    squared_error = (
        F.greatest("held_spread", F.lit(0.0)) + F.col("n_held") * bias * bias
    )
    return (
        groups_df.groupBy("subset_no")
        .agg(
            F.count("fitted").alias("n_groups"),
            total(F.when(F.col("fitted").isNull(), F.col("n_held"))).alias(
                "n_unmatched"
            ),
            F.sqrt(F.try_divide(F.sum(squared_error), F.sum("n_held"))).alias("rmse"),
        )
        .filter(F.col("n_groups") > 0)
    )
