"""Apply Python functions to text in Arrow batches of similar byte size to bound task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from grovecast.llm.corpus import text_or_empty
from grovecast.llm.words import lengths_to_offsets, find_run_starts

BATCH_BYTES = 4 * 2**20
# Fixed per-row overhead, so that batches of empty texts are also bounded.
ROW_BYTES = 256


def balanced_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split texts into the fewest contiguous slices of similar size, up to ``batch_bytes`` each.

    Individual texts are never split, so a slice may exceed the limit by the size of its last text.
    """
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)) + ROW_BYTES)
    n_batches = -(-offsets[-1] // batch_bytes)
    starts = find_run_starts(offsets[:-1] * n_batches // max(offsets[-1], 1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rebalance_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into smaller ones with similar ``text`` byte sizes."""
    for batch in batches:
        yield from (batch[rows] for rows in balanced_slices(batch["text"], batch_bytes))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        slices = balanced_slices(texts, batch_bytes)
        values = pa.concat_arrays([pa.array(func(texts[rows])) for rows in slices])
        pa.default_memory_pool().release_unused()
        return values

    return apply_in_batches(text_or_empty())
