"""Vectorized word splitting that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. A longer text gets its own batch.
STEP_BYTES = 2**24


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Word i is ``spellings[codes[i]]`` and starts at byte ``starts[i]`` of the concatenated texts.
    Text k contains the words from ``firsts[k]`` up to, but excluding, ``firsts[k + 1]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return balanced index ranges, each within ``limit`` in total size excluding its last item."""
    offsets = np.cumsum(sizes) - sizes
    total = int(sizes.sum()) + 1
    chunk_ids = offsets * -(-total // limit) // total
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``STEP_BYTES`` of ``text``."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), STEP_BYTES
        ):
            yield batch.slice(start, end - start)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_byte: np.ndarray,
    split_before: np.ndarray | bool = False,
) -> WordBatch:
    """Extract runs of UTF-8 word bytes, also splitting at text ``offsets`` and ``split_before``."""
    is_start = np.append(True, ~is_word_byte)
    is_start[offsets] = True
    is_start = (is_start[:-1] | split_before) & is_word_byte
    word_bytes = data[is_word_byte]
    word_offsets = np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, word_bytes))
    )
    encoded = words.dictionary_encode()
    starts = np.flatnonzero(is_start)
    distinct_words = encoded.dictionary.cast(pa.string())
    return WordBatch(
        distinct_words, encoded.indices.to_numpy(), starts, starts.searchsorted(offsets)
    )


def count_distinct_pairs(
    major: np.ndarray, minor: np.ndarray, minor_bits: int = 32
) -> list[np.ndarray]:
    """Return the sorted distinct pairs from two non-negative integer arrays, with their counts."""
    packed = major.astype(np.int64)
    packed <<= minor_bits
    packed |= minor
    packed.sort()
    run_starts = np.flatnonzero(np.diff(packed, prepend=-1))
    distinct = packed[run_starts]
    counts = np.diff(run_starts, append=len(packed))
    return [distinct >> minor_bits, distinct & ((1 << minor_bits) - 1), counts]
