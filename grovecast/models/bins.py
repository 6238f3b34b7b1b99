"""Discretizes feature vectors into compact bin codes for tree models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.models.encoder import Encoder, get_one_hot_blocks

CODES = "_codes"

# Sample size for computing bin edges, as in MLlib. Binning and training still use all rows.
_EDGE_SAMPLE_ROWS = 10_000
_LINEAR_SCAN_MAX_EDGES = 64


@dataclass(frozen=True)
class Bins:
    """Binning for a vector's columns, each a numeric feature with bin ``edges`` or a one-hot block.

    A numeric column's code is its bin index. A categorical column's code is the index of its
    active slot, or its width if all slots are zero.
    """

    widths: list[int]
    edges: list[list[float] | None]

    @classmethod
    def fit(
        cls, df: DataFrame, features: str | Encoder, n_rows: int, max_bins: int
    ) -> "Bins":
        """Fit at most ``max_bins`` approximate quantile bins for each numeric slot.

        ``features`` is a vector column name, or an encoder if ``df`` has no vector column. Edges
        are computed on an executor so that concurrent fits do not accumulate samples on the driver.
        """
        fraction = min(max(max_bins**2, _EDGE_SAMPLE_ROWS) / n_rows, 1.0)
        sample_df = df.sample(fraction=fraction, seed=0).select(
            *_get_feature_columns(df, features)
        )
        has_encoder = isinstance(features, Encoder)
        blocks = features.blocks if has_encoder else get_one_hot_blocks(df, features)

        def compute_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays = pa.concat_batches(list(batches)).columns
            bins = cls._placed(features, arrays, blocks, max_bins)
            edges = pa.array(bins.edges, pa.list_(pa.float64()))
            yield pa.record_batch({"width": bins.widths, "edges": edges})

        single_partition_df = sample_df.toDF(
            *map(str, range(len(sample_df.columns)))
        ).repartition(1)
        bin_rows = single_partition_df.mapInArrow(
            compute_bins, "width bigint, edges array<double>"
        ).collect()
        return cls(*map(list, zip(*bin_rows)))

    @classmethod
    def _placed(
        cls,
        features: str | Encoder,
        arrays: list[pa.Array],
        blocks: dict,
        max_bins: int,
    ) -> "Bins":
        if isinstance(features, Encoder):
            n_slots = max(sum(features.widths.values()), 1)
        else:
            n_slots = arrays[0][0].as_py() or len(arrays[2][0])
        inner_slots = {
            slot
            for start, width in blocks.items()
            for slot in range(start + 1, start + width)
        }
        starts = [slot for slot in range(n_slots) if slot not in inner_slots]
        widths = [blocks.get(slot, 1) for slot in starts]
        unfitted_bins = cls(widths, [None if slot in blocks else [] for slot in starts])
        columns = zip(starts, unfitted_bins._read(features, arrays))
        return cls(
            widths,
            [
                None if start in blocks else _compute_bin_edges(v, max_bins)
                for start, v in columns
            ],
        )

    def using(self, column_indices: Sequence[int]) -> "Bins":
        """Return the bins for the selected columns, in the given order."""
        return Bins(
            [self.widths[i] for i in column_indices],
            [self.edges[i] for i in column_indices],
        )

    @cached_property
    def is_category(self) -> np.ndarray:
        """A boolean mask of the categorical columns."""
        return np.array([edges is None for edges in self.edges])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of possible codes for each column."""
        return (
            np.array(
                [w if e is None else len(e) for w, e in zip(self.widths, self.edges)]
            )
            + 1
        )

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The start offset of each column in the vector."""
        return np.cumsum(self.widths) - self.widths

    @cached_property
    def slot_columns(self) -> np.ndarray:
        """The column index of each vector slot."""
        return np.repeat(np.arange(len(self.widths)), self.widths)

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest dtype that holds every code."""
        return np.min_scalar_type(self.sizes.max() - 1)

    @property
    def row_bytes(self) -> int:
        """The size of one row's codes, in bytes."""
        return len(self.widths) * self.dtype.itemsize

    def coded(self, df: DataFrame, features: str | Encoder) -> DataFrame:
        """Add a binary column containing each row's packed bin codes."""

        @F.arrow_udf("binary")
        def bin_features(*arrays: pa.Array) -> pa.Array:
            columns = zip(self.edges, self._read(features, arrays))
            codes = [
                v if edges is None else _compute_bin_indices(edges, v)
                for edges, v in columns
            ]
            return self.to_binary(np.array(codes, self.dtype).T.tobytes())

        if isinstance(features, Encoder):
            df = features.checked(df)
        return df.withColumn(CODES, bin_features(*_get_feature_columns(df, features)))

    def to_binary(self, codes: bytes) -> pa.Array:
        """Split a buffer of packed codes into one binary value per row."""
        row_type = pa.binary(self.row_bytes)
        n_rows = len(codes) // self.row_bytes
        return pa.Array.from_buffers(
            row_type, n_rows, [None, pa.py_buffer(codes)]
        ).cast(pa.binary())

    def to_matrix(self, codes: pa.Array) -> np.ndarray:
        """Unpack codes into a matrix with one row per binary value."""
        fixed_width = codes.cast(pa.binary(self.row_bytes))
        n_columns = len(self.widths)
        byte_offset = fixed_width.offset * self.row_bytes
        flat = np.frombuffer(
            fixed_width.buffers()[1],
            self.dtype,
            len(fixed_width) * n_columns,
            byte_offset,
        )
        return flat.reshape(-1, n_columns)

    def _read(
        self, features: str | Encoder, arrays: Sequence[pa.Array]
    ) -> Sequence[np.ndarray]:
        if isinstance(features, Encoder):
            return features.by_column(*arrays)
        return self._columns(*arrays[1:])

    def _columns(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        """Convert sparse and dense vectors to columnar form, collapsing one-hot blocks to codes."""
        lengths = values.value_lengths().to_numpy()
        flat_values = values.flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        slots = np.arange(len(flat_values)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)
        slots[np.repeat(is_sparse, lengths)] = indices.flatten().to_numpy()

        matrix = np.empty((len(self.widths), len(lengths)))
        matrix[:] = (self.is_category * self.widths)[:, None]
        column_indices = self.slot_columns[slots]
        is_nonzero = flat_values != 0
        flat_values = np.where(
            self.is_category[column_indices],
            slots - self.first_slots[column_indices],
            flat_values,
        )
        matrix[column_indices[is_nonzero], row_indices[is_nonzero]] = flat_values[
            is_nonzero
        ]
        return matrix


def _get_feature_columns(df: DataFrame, features: str | Encoder) -> list[Column]:
    if isinstance(features, Encoder):
        return features.sources(df)
    return [F.unwrap_udt(features)[field] for field in ("size", "indices", "values")]


def _compute_bin_indices(edges: list[float], values: np.ndarray) -> np.ndarray:
    """Count the edges below each value. For few edges, a linear scan outperforms binary search."""
    if len(edges) > _LINEAR_SCAN_MAX_EDGES:
        return np.searchsorted(edges, values)
    at_or_below_edge = np.ascontiguousarray(values) <= np.array(edges)[:, None]
    return len(edges) - at_or_below_edge.view(np.uint8).sum(axis=0, dtype=np.uint8)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    distinct_values, counts = np.unique(values, return_counts=True)
    if not np.isfinite(distinct_values).all():
        raise ValueError("Features must be finite")
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(distinct_values) <= max_bins:
        return midpoints.tolist()
    steps = np.arange(max_bins - 1)
    ranks = (np.cumsum(counts) - counts / 2)[1:]
    indices = np.searchsorted(ranks, (steps + 1) * len(values) / max_bins)
    # A frequent value can produce duplicate edges, so shift duplicates to the following midpoints.
    indices = np.maximum.accumulate(indices - steps) + steps
    return midpoints[indices[indices < len(midpoints)]].tolist()
