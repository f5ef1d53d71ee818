"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from stallwise.session import set_conf_defaults

# An odd 64-bit multiplier for rolling hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, and the default limit is 64 MB.
    """
    set_conf_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so each output bit depends on all 64 input bits."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return [
        slice(*bounds)
        for bounds in pairwise([0, *boundaries.tolist(), len(keys)])
        if len(keys)
    ]


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``max_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    for row_slice in find_key_runs((np.cumsum(sizes) - sizes) // max_bytes):
        yield row_slice
        # Otherwise Arrow's pool retains freed memory while NumPy allocates for the next slice.
        pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit offsets and data bytes of a string array, which must not be a slice."""
    _, offsets_buffer, data_buffer = texts.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return offsets, np.frombuffer(data_buffer, np.uint8, offsets[-1])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a list of batch slices for each group. The input must be sorted by ``key``."""
    chunks = (
        batch[run] for batch in batches for run in find_key_runs(batch[key].to_numpy())
    )
    return (
        list(group) for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py())
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Return the vocabulary, each word's index into it, and the word count of each text.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return words.dictionary, words.indices.to_numpy(), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
