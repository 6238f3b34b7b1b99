"""Data quality rules that an input must pass before a job can run in strict mode.

Each rule builds a DataFrame with one row per checked record: its ``key`` and a ``failed`` flag.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grovecast.operators.reshape import union_with_tag
from grovecast.operators.skew import lookup_join
from grovecast.sources.quarantine import OK
from grovecast.storage import materialize

Rules = Mapping[str, Callable[[], DataFrame]]


class RuleViolation(ValueError):
    """Raised when an input fails an enforced data quality rule."""


def checked(df: DataFrame, key: str, failed: Column) -> DataFrame:
    """Select the ``key`` and ``failed`` columns that make up a rule's result."""
    return df.select(F.col(key).alias("key"), failed.alias("failed"))


def build_row_rules(
    training_df: DataFrame,
    scoring_df: DataFrame,
    key: str,
    categorical_columns: Sequence[str],
) -> Rules:
    """Build the row-level rules for training and scoring data with a ``status`` column.

    Every row must be ``ok``, and ``ok`` scoring rows may only contain categories seen in ``ok``
    training rows.
    """
    is_ok = F.col("status") == OK

    def check_unseen_categories() -> DataFrame:
        df = scoring_df.filter(is_ok).select(key, *categorical_columns)
        failed = F.lit(False)
        for name in categorical_columns:
            seen_df = training_df.filter(is_ok).select(
                name, F.lit(True).alias(f"_seen_{name}")
            )
            df = lookup_join(df, materialize(seen_df.distinct()), [name])
            failed |= F.col(f"_seen_{name}").isNull()
        return checked(df, key, failed)

    return {
        "invalid_train": lambda: checked(training_df, key, ~is_ok),
        "invalid_score": lambda: checked(scoring_df, key, ~is_ok),
        "unseen_category": check_unseen_categories,
    }


def _summarize_rule(result_df: DataFrame) -> DataFrame:
    return result_df.agg(
        F.count("*").alias("n_checked"),
        F.count_if("failed").alias("n_failed"),
        F.min(F.when(F.col("failed"), F.col("key"))).alias("first_failed"),
    )


def evaluate_rules(rules: Rules) -> DataFrame:
    """Count checked and failed records per ``rule``; ``may_run`` is true if all rules pass."""
    summary_df = union_with_tag(
        "rule", {name: _summarize_rule(rule()) for name, rule in rules.items()}
    )
    return summary_df.withColumn(
        "may_run", F.max("n_failed").over(Window.partitionBy()) == 0
    )


def enforce_rules(rules: Rules, rule_names: Sequence[str]) -> None:
    """Check only the named rules, and raise ``RuleViolation`` for the first that fails."""
    if unknown := [name for name in rule_names if name not in rules]:
        raise ValueError(f"Unknown rules {unknown}; there are {list(rules)}")
    for name in rule_names:
        n_checked, n_failed, first_failed = _summarize_rule(rules[name]()).first()
        if n_failed:
            raise RuleViolation(
                f"Rule {name} fails {n_failed} of {n_checked}, first at {first_failed!r}"
            )
