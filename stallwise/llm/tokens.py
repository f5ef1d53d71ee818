"""Tokenize documents and split them into pieces of token ids.

A byte-level tokenizer never merges across certain boundaries, such as the space before a word.
Texts are split at these boundaries, and each worker caches ids per word to avoid re-encoding.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stallwise.llm.batches import (
    limit_batch_bytes,
    get_text_buffers,
    slice_texts_by_bytes,
)
from stallwise.llm.expressions import sanitised_text

# Token ids are stored in the binary format that the trainer reads: little-endian uint32.
ID_TYPE = np.dtype("<u4")
# A record batch and the serialised token ids of each of its rows.
EncodedBatch = tuple[pa.RecordBatch, list[bytes]]

_SLICE_BYTES = 2**23
_WORDS_PER_CALL = 256
# Bytes of word text cached per worker. The first words seen are kept, as they tend to be common.
_MAX_CACHE_BYTES = 2**22
# Leading bytes of characters that cannot be whitespace or the "<" of a special token.
_WORD_START_BYTES = [
    *range(0x21, 0x3C),
    *range(0x3D, 0x7F),
    *range(0xC3, 0xE1),
    *range(0xE4, 0xF5),
]
_LETTER_BYTES = list(string.ascii_letters.encode())
_WORD_END_BYTES = list(b"\n!,.:;?")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null or empty text
    yields only the EOS id. Rows with null or duplicate ids are encoded too, since mixing repeats
    documents on purpose. Other columns are ignored, and empty input returns no rows.
    ``tokenizer_file`` is in the ``tokenizers`` library's format and need only exist on the driver.
    """
    encode_batches = make_batch_encoder(docs.sparkSession, tokenizer_file, eos_id)
    itemsize = ID_TYPE.itemsize

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, encoded in encode_batches(batches):
            pieces = [
                (
                    row_index,
                    offset // itemsize,
                    len(ids) // itemsize,
                    ids[offset : offset + max_length * itemsize],
                )
                for row_index, ids in enumerate(encoded)
                for offset in range(0, len(ids), max_length * itemsize)
            ]
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "start", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    length = (F.octet_length("ids") / itemsize).cast("long").alias("length")
    return (
        docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))
        .mapInArrow(
            split_into_pieces, "doc_id long, start long, doc_tokens long, ids binary"
        )
        .select("doc_id", "start", length, "doc_tokens", "ids")
    )


def make_batch_encoder(
    spark: SparkSession, tokenizer_file: str, eos_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Broadcast a tokenizer and return a function that encodes the ``text`` column of batches.

    The function processes rows in size-limited slices and appends ``eos_id`` to each text's ids.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"parts": (tokenizer_json, _bytes_per_id(tokenizer_json))}
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    limit_batch_bytes(spark)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in batches:
            # A worker retains a broadcast value while its tasks need it. Storing the encoder there
            # loads it once per stage and lets later tasks reuse its word cache.
            state = tokenizer_broadcast.value
            encoder = state["encoder"] = state.get("encoder") or _CachingEncoder(
                *state["parts"]
            )
            for row_slice in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
                yield batch[row_slice], [
                    ids + eos_bytes for ids in encoder.encode(batch["text"][row_slice])
                ]

    return encode_batches


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 offsets where a byte-level tokenizer always starts a new token."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = np.isin(data[spaces + 1], _WORD_START_BYTES)
    before_delimiters = np.flatnonzero(np.isin(data[1:], _WORD_END_BYTES, kind="sort"))
    is_boundary[before_delimiters + 1] = np.isin(data[before_delimiters], _LETTER_BYTES)
    return is_boundary


def _bytes_per_id(tokenizer_json: str) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id.

    Returns None if :func:`_find_safe_token_boundaries` is not valid for this tokenizer.
    """
    tokenizer = _load_tokenizer(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(byte in vocabulary for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, tokenizer_json: str, bytes_per_id: np.ndarray | None):
        self._tokenizer = _load_tokenizer(tokenizer_json)
        self._id_bytes = bytes_per_id
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(ID_TYPE)))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the serialised token ids of each text."""
        if self._id_bytes is None:
            return (
                _encode_text(self._tokenizer, text).tobytes()
                for text in texts.to_pylist()
            )
        text_offsets, data = get_text_buffers(pa.concat_arrays([texts]))
        is_boundary = _find_safe_token_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )

        encoded = self._look_up(words)
        text_ends = encoded.offsets.to_numpy()[
            boundaries.searchsorted(text_offsets[1:-1])
        ]
        return (ids.tobytes() for ids in np.split(encoded.values.to_numpy(), text_ends))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses.

        Dictionary encoding preserves first-seen order, so uncached words come last.
        """
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = _encode_words(
            self._tokenizer,
            pa.concat_arrays([dict_array.dictionary[num_cached:]]),
            self._id_bytes,
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])

        offsets, _ = get_text_buffers(dict_array.dictionary)
        cache_size = offsets.searchsorted(_MAX_CACHE_BYTES, "right") - 1
        self._words, self._word_ids = (
            dict_array.dictionary[:cache_size],
            word_ids[:cache_size],
        )
        return word_ids.take(dict_array.indices[num_cached:])


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, bytes_per_id: np.ndarray
) -> pa.ListArray:
    """Batch words that cannot merge into one tokenizer call, then split the ids by byte offset."""
    offsets, data = get_text_buffers(words)
    continues_batch = _find_safe_token_boundaries(data)[offsets[:-1]] & (
        np.diff(offsets) > 1
    )
    continues_batch[::_WORDS_PER_CALL] = False
    batch_ranges = pairwise([*offsets[:-1][~continues_batch], len(data)])
    batch_ids = [
        _encode_text(tokenizer, data[start:stop].tobytes().decode())
        for start, stop in batch_ranges
    ]
    ids = np.concatenate([np.empty(0, ID_TYPE), *batch_ids])
    return pa.ListArray.from_arrays(
        np.cumsum(bytes_per_id[ids]).searchsorted(offsets, "right"), ids
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )
