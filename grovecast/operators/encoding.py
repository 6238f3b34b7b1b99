"""Category lookup tables and join-based one-hot encoding.

Vocabularies are never collected to the driver, so columns can have any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from grovecast.operators.ordering import with_row_index
from grovecast.operators.reshape import unpivot_as_strings, stack_columns
from grovecast.operators.skew import lookup_join, size_in_bytes
from grovecast.storage import materialize

_KEYS = ["column_name", "value"]


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns, dropping nulls and empty strings as missing values."""
    return unpivot_as_strings(df, columns, keep).filter(F.col("value") != "")


def _with_code(counts_df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    indexed_df = with_row_index(counts_df, "code", keys, [F.desc(count_col), "value"])
    return indexed_df.withColumn("code", F.col("code").cast("int"))


def _build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = (
        _unpivot_categories(df, columns)
        .groupBy(*_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    return materialize(_with_code(counts_df, ["column_name"], "n_rows"))


def _one_hot_widths(codes_df: DataFrame) -> DataFrame:
    return codes_df.groupBy("column_name").agg(F.max("code").alias("n_slots"))


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's k values from 0 by descending frequency, breaking ties by code point.

    The one-hot encoding has ``n_slots`` = k - 1 slots. A value's ``hot_slot`` is its code, except
    for the last value, which is encoded as all zeros and has a null ``hot_slot``.
    """
    codes_df = _build_dictionaries(df, columns)
    hot_slot = F.when(F.col("code") < F.col("n_slots"), F.col("code"))
    # The broadcast side has one row per column.
    return codes_df.join(
        F.broadcast(_one_hot_widths(codes_df)), "column_name"
    ).withColumn("hot_slot", hot_slot)


def build_fold_category_codes(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Index each column's values per ``fold``, using the other folds as training data.

    Values absent from the training folds get a null code, as they are unseen by that fold's model.
    """

    def build_count_aggs(fold: int) -> list[Column]:
        return [
            F.count("*").alias("n_rows"),
            F.count_if(F.col("fold") != fold).alias("n_train"),
            F.count_if(F.col("fold") == fold).alias("n_validation"),
        ]

    fold_counts_df = (
        _unpivot_categories(df, columns, keep=["fold"])
        .groupBy(*_KEYS)
        .agg(
            stack_columns(
                "fold", {fold: build_count_aggs(fold) for fold in range(n_folds)}
            )
        )
        .select("fold", *_KEYS, "n_rows", "n_train", "n_validation")
    )
    codes_df = _with_code(fold_counts_df, ["fold", "column_name"], "n_train")
    return codes_df.withColumn("code", F.when(F.col("n_train") > 0, F.col("code")))


def find_unseen_values(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return scoring values absent from the training data, with their row count and minimum key."""
    counts_df = (
        _unpivot_categories(scoring_df, columns, keep=[key])
        .groupBy(*_KEYS)
        .agg(F.count("*").alias("n_rows"), F.min(key).alias(f"first_{key}"))
    )
    return counts_df.join(
        _unpivot_categories(train_df, columns).distinct(), _KEYS, "left_anti"
    )


@dataclass(frozen=True)
class FeatureVectors:
    """Rows joined to their category codes, with expressions that build their feature vectors.

    ``widths`` lists the inputs in vector order. ``codes`` maps each categorical input to its code
    column, which is null for unseen values.
    """

    rows: DataFrame
    widths: dict[str, int]
    codes: dict[str, Column]

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return sum(self.widths.values())

    def has_unseen(self) -> Column:
        """Return whether the row has any category value not seen in training."""
        return reduce(
            or_, [code.isNull() for code in self.codes.values()], F.lit(False)
        )

    def dense(self) -> Column:
        """Return the dense feature vector as an array column."""

        def encode_column(name: str, width: int) -> Column:
            if name not in self.codes:
                return F.array(F.col(name).cast("double"))
            # Each one-hot block is a slice of a constant array with a single 1 in the middle.
            zeros = F.array_repeat(F.lit(0.0), width)
            start = width + 1 - F.coalesce(self.codes[name], F.lit(width))
            return F.slice(F.concat(zeros, F.lit([1.0]), zeros), start, width)

        return F.concat(*starmap(encode_column, self.widths.items()))

    def sparse(self) -> tuple[Column, Column]:
        """Return the indices (ascending) and values of the non-zero entries."""
        slots, values, start = [], [], 0
        for name, width in self.widths.items():
            if name in self.codes:
                slot = self.codes[name] + start
                value = F.lit(1.0)
                is_set = self.codes[name] < width
            else:
                slot = F.lit(start)
                value = F.col(name).cast("double")
                is_set = value != 0
            slots.append(F.when(is_set, F.array(slot)).otherwise(F.array()))
            values.append(F.when(is_set, F.array(value)).otherwise(F.array()))
            start += width
        return F.concat(*slots), F.concat(*values)


def build_feature_vectors(
    df: DataFrame, train_df: DataFrame, input_cols: Sequence[str]
) -> FeatureVectors:
    """Assemble non-null ``input_cols``, one-hot encoding strings with codes from ``train_df``.

    Values not seen in training are encoded as all zeros, the same as the last category.
    """
    string_cols = [
        name for name in input_cols if isinstance(df.schema[name].dataType, StringType)
    ]
    codes_df = _build_dictionaries(train_df, string_cols)
    n_slots = dict(_one_hot_widths(codes_df).collect())
    n_bytes = size_in_bytes(codes_df)
    for name in string_cols:
        lookup_df = codes_df.filter(F.col("column_name") == name).select(
            F.col("value").alias(name), F.col("code").alias(f"_{name}_code")
        )
        df = lookup_join(df, lookup_df, [name], table_bytes=n_bytes)
    return FeatureVectors(
        df,
        widths={
            name: n_slots.get(name, 0) if name in string_cols else 1
            for name in input_cols
        },
        codes={name: F.col(f"_{name}_code") for name in string_cols},
    )
