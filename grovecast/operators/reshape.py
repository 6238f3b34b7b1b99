"""Shared helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.sources.tables import create_small_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(tag_column: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``tag_column`` to identify the source of each row."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def union_datasets(
    training_df: DataFrame, scoring_df: DataFrame, target: str
) -> DataFrame:
    """Union training and scoring rows, tagged by ``dataset``, with a null target in scoring rows."""
    unlabelled_df = scoring_df.withColumn(
        target, F.lit(None).cast(training_df.schema[target].dataType)
    )
    return union_with_tag("dataset", {"train": training_df, "score": unlabelled_df})


def stack_columns(
    tag_column: str, groups: Mapping[str | int, Sequence[Column]]
) -> Column:
    """Return an expression that generates one row per column group, named in ``tag_column``.

    The columns may be aggregates.
    """
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias(tag_column), *columns)
                for name, columns in groups.items()
            ]
        )
    )


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into (``column_name``, ``value``) rows, casting values to string."""
    values = [F.col(name).cast("string").alias(name) for name in columns]
    return df.select(*keep, *values).unpivot(
        list(keep), list(columns), "column_name", "value"
    )


def unpivot_as_doubles(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into (``column_no``, ``value``) rows, casting values to double.

    One small aggregation over this format stays within whole-stage codegen limits, unlike separate
    aggregates for many columns. Indices are cheaper to group by than names; see ``literal_at``.
    """
    values = F.array(*[F.col(name).cast("double") for name in columns])
    return df.select(*keep, F.posexplode(values).alias("column_no", "value"))


def literal_at(values: Sequence, index_column: str) -> Column:
    """Look up a value in a short list of literals by the zero-based index in ``index_column``."""
    return F.get(F.lit(list(values)), F.col(index_column).cast("int"))


def with_placeholder_rows(df: DataFrame, **keys: Iterable) -> DataFrame:
    """Add a row for every combination of key values, with all other columns null.

    Grouping by the keys then returns every group, including those without data.
    """
    placeholders_df = create_small_dataframe(
        df.sparkSession, product(*keys.values()), df.select(*keys).schema
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
