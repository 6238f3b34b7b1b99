"""Encodes a design's input columns as a feature vector for MLlib estimators."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from grovecast.models.design import MAX_CATEGORIES
from grovecast.operators.reshape import unpivot_as_strings

FEATURES = "features"

_ONE_HOT = "one_hot"


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder holding category labels and each input's slot count, in order.

    A categorical input with k values, sorted by descending frequency and then by code point, uses
    k - 1 one-hot slots. The last value is encoded as all zeros. Unseen values are also encoded as
    zeros, or raise an error if ``refuse_unseen`` is set.
    """

    widths: dict[str, int]
    categories: dict[str, list[str]]
    refuse_unseen: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        max_categories: int = MAX_CATEGORIES,
        refuse_unseen: bool = False,
    ) -> "Encoder":
        """Collect the categories of all string inputs in one pass and infer array input lengths."""
        types = {name: df.schema[name].dataType for name in inputs}
        string_columns = [
            name for name in inputs if isinstance(types[name], StringType)
        ]
        array_columns = [name for name in inputs if isinstance(types[name], ArrayType)]

        categories = (
            _collect_categories_by_frequency(df, string_columns, max_categories)
            if string_columns
            else {}
        )
        widths = dict.fromkeys(inputs, 1)
        widths |= {name: max(len(values) - 1, 0) for name, values in categories.items()}
        if array_columns:
            lengths = df.select(*map(F.array_size, array_columns)).first() or [0] * len(
                array_columns
            )
            widths |= dict(zip(array_columns, lengths))
        return cls(widths, categories, refuse_unseen)

    def using(self, inputs: Sequence[str]) -> "Encoder":
        """Return an encoder for the selected inputs, in the given order."""
        widths = {name: self.widths[name] for name in inputs}
        categories = {
            name: values for name, values in self.categories.items() if name in inputs
        }
        return replace(self, widths=widths, categories=categories)

    def columns_of(self, inputs: Sequence[str]) -> list[int]:
        """Return the encoded column indices of ``inputs``. A one-hot block counts as one column."""
        source_names = [
            name
            for name, width in self.widths.items()
            for _ in range(min(width, 1) if name in self.categories else width)
        ]
        return [
            i
            for name in inputs
            for i, source in enumerate(source_names)
            if source == name
        ]

    def has_every_input(self) -> Column:
        """Return a predicate for encodable rows: no null inputs and no empty category strings."""
        conditions = [
            f"`{name}` != ''" if name in self.categories else f"`{name}` IS NOT NULL"
            for name in self.widths
        ]
        return F.expr(" AND ".join(conditions))

    def checked(self, df: DataFrame) -> DataFrame:
        """Add a lazy check that raises on unseen categories if ``refuse_unseen`` is set."""
        for name, values in self.categories.items() if self.refuse_unseen else ():
            error = F.raise_error(F.concat(F.lit(f"Unseen {name}: "), name))
            df = df.filter(
                F.when(~F.col(name).isin("", *values), error).otherwise(True)
            )
        return df

    @property
    def blocks(self) -> dict[int, int]:
        """A mapping from the start slot of each non-empty one-hot block to its width."""
        starts = accumulate(self.widths.values(), initial=0)
        layout = zip(starts, self.widths.items())
        return {
            start: width
            for start, (name, width) in layout
            if width and name in self.categories
        }

    def sources(self, df: DataFrame) -> list[Column]:
        """Return the inputs with nonzero width, cast to the types that ``by_column`` expects."""

        def cast_input(name: str, width: int) -> Column:
            if name in self.categories:
                return F.col(f"`{name}`").cast("string")
            if isinstance(df.schema[name].dataType, ArrayType):
                return _require_array_length(name, width).cast("array<double>")
            return F.expr(f"coalesce(double(`{name}`), 0D)")

        return [cast_input(*item) for item in self.widths.items() if item[1]] or [
            F.lit(0.0)
        ]

    def by_column(self, *arrays: pa.Array) -> list[np.ndarray]:
        """Encode a batch column by column, which is much cheaper than building a vector per row.

        Each categorical input becomes one column holding the index of its active slot, or its
        width if all slots are zero.
        """
        names = [name for name, width in self.widths.items() if width]
        columns = []
        for name, values in zip(names or [None], arrays):
            if name in self.categories:
                slots = pc.index_in(
                    values, pa.array(self.categories[name][:-1], values.type)
                )
                columns.append(slots.fill_null(self.widths[name]).to_numpy())
            elif pa.types.is_floating(values.type):
                columns.append(values.to_numpy())
                if np.isnan(columns[-1]).any():
                    raise ValueError(f"No {name} may be NaN")
            elif (flat_values := values.flatten()).null_count:
                raise ValueError(f"No {name} may hold a null")
            else:
                columns.extend(flat_values.to_numpy().reshape(-1, self.widths[name]).T)
        return columns

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Its value is unspecified for rows with missing inputs."""
        df = self.checked(df)
        output_columns = {
            name: f"_{name}_slots" for name, width in self.widths.items() if width
        }
        input_exprs, stages = [], []
        for name, output_column in output_columns.items():
            width = self.widths[name]
            if name in self.categories:
                # Omit the last label so that it maps to the same dropped slot as unseen values.
                indexer = StringIndexerModel.from_labels(
                    self.categories[name][:-1],
                    name,
                    f"_{name}_code",
                    handleInvalid="keep",
                )
                stages += [
                    indexer,
                    OneHotEncoder(inputCol=f"_{name}_code", outputCol=output_column),
                ]
            elif isinstance(df.schema[name].dataType, ArrayType):
                input_exprs.append(_to_sized_vector(name, width, output_column))
            else:
                input_exprs.append(
                    F.expr(f"coalesce(double(`{name}`), 0D) AS `{output_column}`")
                )

        assembler_inputs = list(output_columns.values())
        if not assembler_inputs:
            # The estimator needs at least one feature, even if all inputs are constant.
            assembler_inputs = ["_constant"]
            input_exprs = [F.lit(0.0).alias("_constant")]
        stages.append(VectorAssembler(inputCols=assembler_inputs, outputCol=FEATURES))
        prepared_df = df.select("*", *input_exprs)
        # All sizes are known from column metadata, so fitting the stages reads no rows.
        encoded_df = Pipeline(stages=stages).fit(prepared_df).transform(prepared_df)
        blocks = {str(start): width for start, width in self.blocks.items()}
        metadata = {**encoded_df.schema[FEATURES].metadata, _ONE_HOT: blocks}
        return encoded_df.select(
            *df.columns, F.col(FEATURES).alias(FEATURES, metadata=metadata)
        )


def get_one_hot_blocks(df: DataFrame, features_column: str) -> dict[int, int]:
    """Return ``{start slot: width}`` for the one-hot blocks in the column's metadata, if any."""
    blocks = df.schema[features_column].metadata.get(_ONE_HOT, {})
    return {int(start): width for start, width in blocks.items()}


def _require_array_length(name: str, width: int) -> Column:
    """Return the array column, or zeros if null. A length mismatch raises instead of padding."""
    return F.expr(f"""
        CASE WHEN `{name}` IS NULL THEN array_repeat(0D, {width})
             WHEN array_size(`{name}`) = {width} THEN `{name}`
             ELSE raise_error('Every {name} must hold {width} values') END
    """)


def _to_sized_vector(name: str, width: int, output_column: str) -> Column:
    """Convert an array column to a vector and record its size in the column metadata."""
    vector = array_to_vector(_require_array_length(name, width))
    return vector.alias(output_column, metadata={"ml_attr": {"num_attrs": width}})


def _collect_categories_by_frequency(
    df: DataFrame, columns: Sequence[str], max_categories: int
) -> dict[str, list[str]]:
    counts = (
        unpivot_as_strings(df, columns)
        .filter(F.col("value") != "")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
        .take(max_categories + 1)
    )
    if len(counts) > max_categories:
        raise ValueError(
            f"{columns} hold over {max_categories} values, too many for one-hot"
        )
    counts.sort(key=lambda row: (-row.n_rows, row.value))
    return {
        name: [row.value for row in counts if row.column_name == name]
        for name in columns
    }
