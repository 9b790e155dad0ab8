"""Content-defined text segmentation with minimizers, so equal windows get equal partition keys.

See Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

_PASSAGE_COLUMNS = ["doc_id", "checksum", "base"]
_SEGMENT_COLUMNS = [
    *_PASSAGE_COLUMNS,
    "start",
    "end",
    "anchor",
    "digest_high",
    "digest_low",
]
SEGMENT_SCHEMA = ", ".join(f"{name} long" for name in _SEGMENT_COLUMNS)

# Base of the polynomial rolling hash modulo 2**64. Collisions only group more segments together.
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 2**16
_SEGMENTS_PER_BATCH = 2**17

# Maps the decimal digits to ten bytes that never occur in UTF-8.
_DIGIT_TRANSLATION_TABLE = bytes.maketrans(b"0123456789", bytes(range(0xF5, 0xFF)))


class AnchorExtractor:
    """Extract anchors (minimizers) of ``window - slack`` bytes from windows of ``window`` bytes.

    A window's anchor is its leftmost substring of that length with the smallest hash. A segment is
    a maximal run of overlapping windows that share one occurrence of their anchor. Duplicate
    windows therefore fall in different segments with equal anchors.
    """

    def __init__(self, window: int, slack: int):
        self.window, self.slack = window, slack

    def cut(self, passages: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split passages (``doc_id``, ``checksum``, ``base``, ``text``) into segment batches."""
        buffer, n_buffered = [], 0
        for passage_key, offset, chunk in self._steps(passages):
            starts, ends, *hash_columns = self._segments(chunk)
            buffer.append((passage_key, offset + starts, offset + ends, *hash_columns))
            n_buffered += len(starts)
            if n_buffered >= _SEGMENTS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    def abridge(self, segments: list[bytes]) -> tuple[list[bytes], int]:
        """Dictionary-encode anchors as short ids; return the segments and the new window length.

        Window offsets are preserved, and encoded windows are equal if and only if they were before.
        """
        n_digits = len(str(len(segments)))
        anchor_ids = {}
        encoded = []
        for segment in segments:
            start = self._hashes(segment).argmin()
            end = start + self.window - self.slack
            anchor_id = b"%0*d" % (
                n_digits,
                anchor_ids.setdefault(segment[start:end], len(anchor_ids)),
            )
            encoded.append(
                segment[:start]
                + anchor_id.translate(_DIGIT_TRANSLATION_TABLE)
                + segment[end:]
            )
        return encoded, self.slack + n_digits

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        """Powers of the hash base and of its modular inverse."""
        return [
            np.cumprod(np.full(_WINDOWS_PER_STEP + self.window, base, np.uint64)).view(
                np.int64
            )
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        ]

    def _hashes(self, text: bytes) -> np.ndarray:
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(text) + 1, np.int64)
        (np.frombuffer(text, np.uint8) * inverse_powers[: len(text)]).cumsum(
            out=prefix_sums[1:]
        )
        length = self.window - self.slack
        return (prefix_sums[length:] - prefix_sums[:-length]) * powers[
            length : len(prefix_sums)
        ]

    def _steps(
        self, passages: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, int, bytes]]:
        """Yield ``(passage key, byte offset, chunk)`` for overlapping chunks of bounded size."""
        for batch in passages:
            keys = zip(*(batch[name].to_pylist() for name in _PASSAGE_COLUMNS))
            for (doc_id, checksum, base_offset), value in zip(keys, batch["text"]):
                text = value.as_py()
                for start in range(0, len(text) - self.window + 1, _WINDOWS_PER_STEP):
                    chunk = text[start : start + _WINDOWS_PER_STEP + self.window - 1]
                    yield (doc_id, checksum, base_offset), base_offset + start, chunk

    def _segments(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return the start, end, anchor hash and two 64-bit digest halves of each segment."""
        hashes = self._hashes(text)
        anchors = _sliding_minima(hashes, self.slack + 1)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] < anchors[:-1]) | (
            hashes[: len(anchors) - 1] == anchors[:-1]
        )
        (boundaries,) = is_boundary.nonzero()
        starts = boundaries[:-1]
        ends = boundaries[1:] + (self.window - 1)
        segments = (
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        digest_halves = np.frombuffer(
            b"".join(map(xxh3_128_digest, segments)), np.int64
        )
        return starts, ends, anchors[starts], digest_halves[::2], digest_halves[1::2]


def _to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
    passage_keys, *columns = zip(*buffer)
    key_columns = np.repeat(
        np.array(passage_keys).T, [len(starts) for starts in columns[0]], axis=1
    )
    return pa.record_batch(
        [*key_columns, *map(np.concatenate, columns)], _SEGMENT_COLUMNS
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
