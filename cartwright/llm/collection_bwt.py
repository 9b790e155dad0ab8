"""Build the suffix array of a string collection column by column, using sequential file I/O.

See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets", WABI 2012.

The files hold one row per suffix, in sorted order: the preceding symbol, which forms the
Burrows-Wheeler transform (BWT), and the length of the longest common prefix (LCP) with the previous
row. They start with each string's empty suffix. Each pass copies them sequentially, inserts every
string's next longer suffix, and computes the insert positions for the following pass.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_ROWS = 2**18

# Symbols are bytes plus one, modulo 256, so this byte, which never occurs in UTF-8, sorts first.
_SEPARATOR = b"\xff"
_PREFIX_TYPE = np.dtype(np.int16)
_MAX_PREFIX_LENGTH = np.iinfo(_PREFIX_TYPE).max

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SuffixIndex(NamedTuple):
    """Generalised suffix array with LCP values. Equal suffixes are ordered by string index."""

    strings: np.ndarray
    offsets: np.ndarray
    common_prefixes: np.ndarray


class _PassUpdates(NamedTuple):
    """Inserts and LCP updates for one pass, sorted by output row.

    The pass inserts the suffixes starting at ``cursors`` at ``rows``, and sets the LCP values at
    ``prefix_rows`` to ``prefixes``.
    """

    rows: np.ndarray
    cursors: np.ndarray
    prefix_rows: np.ndarray
    prefixes: np.ndarray


class _DiskColumn:
    """A disk-backed column that is read sequentially while its next version is written."""

    def __init__(self, fs: FileSystem, path: str, dtype: np.dtype):
        self._system = fs
        self._path = path
        self._dtype = np.dtype(dtype)
        self._version = 0
        self._reader = pa.BufferReader(b"")
        self._writer = fs.open_output_stream(f"{path}-0")

    def read(self, n_rows: int) -> np.ndarray:
        return np.frombuffer(
            self._reader.read_buffer(n_rows * self._dtype.itemsize), self._dtype
        )

    def write(self, values: np.ndarray) -> None:
        self._writer.write(values.data)

    def turn(self) -> None:
        """Rotate files: delete the old version, read the one just written, and start the next."""
        self.close()
        if self._version:
            self._system.delete_file(f"{self._path}-{self._version - 1}")
        self._reader = self._system.open_input_stream(f"{self._path}-{self._version}")
        self._version += 1
        self._writer = self._system.open_output_stream(f"{self._path}-{self._version}")

    def close(self) -> None:
        self._reader.close()
        self._writer.close()


def build_suffix_index(
    strings: Sequence[bytes], folder: str, block_rows: int = BLOCK_ROWS
) -> SuffixIndex:
    """Build a suffix index of UTF-8 fragments, each under 32 KiB. LCPs stop at string boundaries.

    Runs in O(total length * maximum length), so the strings should be short. Temporary files are
    written to a new directory under ``folder``, a path or URI, and are deleted afterwards.
    """
    lengths = np.array([len(string) for string in strings], np.int64)
    if lengths.max(initial=0) >= _MAX_PREFIX_LENGTH:
        raise ValueError(f"strings must be shorter than {_MAX_PREFIX_LENGTH} bytes")
    text = (
        np.frombuffer(b"".join(_SEPARATOR + string for string in strings), np.uint8) + 1
    )
    initial_rows = np.arange(len(strings))
    updates = _PassUpdates(
        initial_rows, np.cumsum(lengths + 1), initial_rows, np.zeros_like(initial_rows)
    )
    symbol_counts = np.zeros(256, np.int64)

    fs, parent_dir = FileSystem.from_uri(to_arrow_uri(folder))
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    columns = (
        _DiskColumn(fs, f"{temp_dir}/symbols", np.uint8),
        _DiskColumn(fs, f"{temp_dir}/prefixes", _PREFIX_TYPE),
    )
    try:
        while len(updates.rows):
            symbol_counts += np.bincount(text[updates.cursors - 1], minlength=256)
            blocks = _apply_pass_updates(
                columns, updates, text, int(symbol_counts.sum()), block_rows
            )
            updates = _plan_next_pass(blocks, symbol_counts, len(strings))
            for column in columns:
                column.turn()
        symbols, lcps = (column.read(len(text)) for column in columns)
    finally:
        for column in columns:
            column.close()
        fs.delete_dir(temp_dir)
    return SuffixIndex(*_locate_suffixes(symbols, lengths), lcps)


def to_arrow_uri(location: str) -> str:
    """Convert a path or Hadoop URI to its PyArrow equivalent."""
    scheme, colon, rest = location.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest if colon else location


def _apply_pass_updates(
    columns: tuple[_DiskColumn, _DiskColumn],
    updates: _PassUpdates,
    text: np.ndarray,
    n_rows: int,
    block_rows: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Apply updates; yield each block's symbols, LCPs, existing-row mask, new rows and cursors."""
    symbol_column, lcp_column = columns
    for block_start in range(0, n_rows, block_rows):
        size = min(block_rows, n_rows - block_start)
        insert_slice = slice(
            *updates.rows.searchsorted((block_start, block_start + size))
        )
        update_slice = slice(
            *updates.prefix_rows.searchsorted((block_start, block_start + size))
        )
        new_rows = updates.rows[insert_slice] - block_start
        cursors = updates.cursors[insert_slice]
        is_existing = np.ones(size, bool)
        is_existing[new_rows] = False

        symbols = np.empty(size, np.uint8)
        lcps = np.empty(size + 1, _PREFIX_TYPE)
        symbols[is_existing] = symbol_column.read(size - len(new_rows))
        symbols[new_rows] = text[cursors - 1]
        lcps[:size][is_existing] = lcp_column.read(size - len(new_rows))
        lcps[updates.prefix_rows[update_slice] - block_start] = updates.prefixes[
            update_slice
        ]
        lcps[size] = _MAX_PREFIX_LENGTH
        symbol_column.write(symbols)
        lcp_column.write(lcps[:size])
        yield symbols, lcps, is_existing, new_rows, cursors


def _plan_next_pass(
    blocks: Iterator[tuple[np.ndarray, ...]], symbol_counts: np.ndarray, n_strings: int
) -> _PassUpdates:
    """Compute the next pass's updates by extending each new suffix with its preceding symbol.

    By LF mapping, the k-th row with symbol c maps to the k-th suffix that starts with c. That
    suffix's LCP is one more than the minimum LCP since the previous occurrence of c.
    """
    next_row = n_strings + np.cumsum(symbol_counts) - symbol_counts - symbol_counts[0]
    running_min_lcp = np.full(256, -1, _PREFIX_TYPE)
    n_rows_left = symbol_counts.sum()
    block_updates = []
    for symbols, lcps, is_existing, new_rows, cursors in blocks:
        symbol_order = symbols.argsort(kind="stable")
        ends = symbols.searchsorted(
            np.arange(256, dtype=np.uint8), "right", symbol_order
        )
        starts = np.concatenate([[0], ends[:-1]])
        present_symbols = np.flatnonzero(ends[1:] > starts[1:]) + 1
        new_ranks = ends[0] + np.flatnonzero(
            ~is_existing.take(symbol_order[ends[0] :], mode="wrap")
        )

        # The LCP changes at a new suffix and at its successor, which may be in a later block.
        candidate_ranks = np.sort(
            np.concatenate([new_ranks, new_ranks + 1, starts[present_symbols]]),
            kind="stable",
        )
        changed_ranks = candidate_ranks[
            np.diff(candidate_ranks, append=len(symbols)) > 0
        ]
        rows = symbol_order[changed_ranks]
        is_first = changed_ranks == starts[symbols[rows]]
        range_starts = symbol_order[changed_ranks - 1] + 1
        range_starts[is_first] = np.where(
            running_min_lcp[present_symbols] > 0, 0, rows[is_first]
        )
        min_lcps = _range_minima(lcps, range_starts, rows + 1)
        min_lcps[is_first] = np.minimum(
            min_lcps[is_first], running_min_lcp[present_symbols]
        )

        lf_offsets = next_row - starts
        source_rows = symbol_order[new_ranks]
        insertions = (
            new_ranks + lf_offsets[symbols[source_rows]],
            cursors[new_rows.searchsorted(source_rows)] - 1,
        )
        block_updates.append(
            (*insertions, changed_ranks + lf_offsets[symbols[rows]], min_lcps + 1)
        )

        if n_rows_left := n_rows_left - len(symbols):
            next_row += ends - starts
            tail_starts = symbol_order[ends[present_symbols] - 1] + 1
            block_ends = np.full_like(tail_starts, len(symbols))
            np.minimum(running_min_lcp, lcps.min(), out=running_min_lcp)
            running_min_lcp[present_symbols] = _range_minima(
                lcps, tail_starts, block_ends
            )

    rows, cursors, lcp_rows, lcps = map(np.concatenate, zip(*block_updates))
    insert_order = rows.argsort(kind="stable")
    lcp_order = lcp_rows.argsort(kind="stable")
    return _PassUpdates(
        rows[insert_order], cursors[insert_order], lcp_rows[lcp_order], lcps[lcp_order]
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each range's minimum. Descending order lets ``reduceat`` skip gaps between ranges."""
    descending_order = starts.argsort()[::-1]
    boundaries = np.empty(2 * len(starts), np.intp)
    boundaries[::2], boundaries[1::2] = starts[descending_order], ends[descending_order]
    minima = np.empty(len(starts), values.dtype)
    minima[descending_order] = np.minimum.reduceat(values, boundaries)[::2]
    return minima


def _locate_suffixes(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's string id and offset by following the LF mapping from each string end."""
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[symbols.argsort(kind="stable")] = np.arange(len(symbols))
    string_ids = np.empty_like(lf_mapping)
    offsets = np.empty_like(lf_mapping)
    rows = active_ids = np.arange(len(lengths))
    for suffix_length in range(lengths.max(initial=0) + 1):
        string_ids[rows], offsets[rows] = (
            active_ids,
            lengths[active_ids] - suffix_length,
        )
        has_longer_suffix = lengths[active_ids] > suffix_length
        rows = lf_mapping[rows[has_longer_suffix]]
        active_ids = active_ids[has_longer_suffix]
    return string_ids, offsets
