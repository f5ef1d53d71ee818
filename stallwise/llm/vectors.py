"""Convert Arrow list arrays to double-precision unit vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_vector_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch by ``vector`` length, preserving row order within each group."""
    for batch in batches:
        lengths = batch["vector"].value_lengths()
        for length in lengths.unique():
            yield batch.filter(pc.equal(lengths, length))


def normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of L2-normalised vectors. Zero or non-finite vectors become rows of NaN."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    with np.errstate(invalid="ignore"):
        # Scale by the largest component first to avoid overflow or underflow when squaring.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
