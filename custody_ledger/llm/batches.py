"""Apply vectorized functions to a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    text: Column,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to lists of texts as an Arrow UDF, returning one value per row. Nulls are passed as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            yield pa.concat_arrays(
                [
                    func(decode_texts(texts[row_slice]))
                    for row_slice in iter_slices(texts, slice_bytes)
                ]
            )

    # Marked nondeterministic only to prevent the optimizer from evaluating the UDF more than once per row.
    return arrow_udf(process_batches, return_type).asNondeterministic()(text)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 bytes."""
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]


def records(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning a dense code per value and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(values))
    return codes, positions
