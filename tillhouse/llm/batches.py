"""Run NumPy code over texts in size-limited slices, so that task memory doesn't grow with input size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sanitize_text

SLICE_BYTES = 2**20

# Added to each row's text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32


def _cuts(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    return pairwise(
        [
            *np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1)),
            len(texts),
        ]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with less than ``slice_bytes`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        for start, end in _cuts(batch["text"], slice_bytes):
            yield batch[start:end]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each slice of a DataFrame with a ``text`` column."""

    def apply(batches):
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(func(batch))

    return df.mapInArrow(apply, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF that returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in _cuts(texts, SLICE_BYTES)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into a binary array, with one element per pair of consecutive offsets."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * width).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a column produced by :func:`to_binary`, concatenating all rows into one array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
