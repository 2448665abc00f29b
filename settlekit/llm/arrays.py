"""Words and hashes of whole text columns as numpy arrays.

Text arrives in Arrow batches and is handled as UTF-8 bytes, many documents at
a time, so that no Python code runs per word. Every function here works inside
a task on one slice of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_PIECE = 1 << 16
_RANDOM = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15 | 5
_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLDED_CODES = _CODES[_LOWER]
_GRAM_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of words that end at white space.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[32, *range(9, 14)]] = False
#: Bytes of words made of ASCII letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, 2 * _PIECE)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, dtype=np.uint64)], dtype=np.uint64)
        inverse = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, dtype=np.uint64)], dtype=np.uint64)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about `limit` bytes.

    Null texts count as empty. A text longer than the limit is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more at the end)."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end); both bounds ascend. A-Z count as a-z if `fold_case`."""
    codes = _FOLDED_CODES if fold_case else _CODES
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, base + _PIECE)))
        piece = data[base : ends[to - 1]]
        powers, inverses = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(codes[piece] * powers[: len(piece)], out=sums[1:])
        low = starts[at:to] - base
        out[at:to] = (sums[ends[at:to] - base] - sums[low]) * inverses[low]
        at = to
    return mix(out)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` consecutive words, whatever text they belong to."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total += words[place : place + count] * _GRAM_FACTORS[place % 64] + np.uint64(place // 64)
    return mix(total)


def slice_words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, word hashes, index of each text's first word) per slice."""
    for row, end, data, offsets in text_slices(column):
        starts, ends, bounds = word_spans(data, offsets, word_bytes)
        yield row, end, span_hashes(data, starts, ends), bounds


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables that hold only complete groups, with the groups' bounds.

    The batches must come from a partition sorted by `keys`. Memory is bounded
    by one batch and the largest group.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = group_bounds(table, keys)[-2]
        if held and (last or held[-1].select(keys).slice(held[-1].num_rows - 1) != table.select(keys).slice(0, 1)):
            full = pa.concat_tables([*held, table.slice(0, last)])
            yield full, group_bounds(full, keys)
            held = []
        elif last:
            yield table.slice(0, last), group_bounds(table.slice(0, last), keys)
        held.append(table.slice(last))
    if held:
        full = pa.concat_tables(held)
        yield full, group_bounds(full, keys)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows at which a new combination of the sorted `keys` begins, and the row count."""
    change = np.zeros(table.num_rows, dtype=bool)
    change[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(change), table.num_rows)


class Tally:
    """Counts of 64-bit keys, merged in memory and handed over when many are held."""

    def __init__(self, limit: int = 1 << 21):
        self.limit = limit
        self.keys, self.counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
        self._new.append((keys[bounds], np.diff(np.append(bounds, len(keys)))))
        self._waiting += len(bounds)
        if self._waiting > max(1 << 18, len(self.keys)):
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._new)])
        counts = np.concatenate([self.counts, *(c for _, c in self._new)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
        self.keys = keys[bounds]
        self.counts = np.add.reduceat(counts[order], bounds) if len(bounds) else self.counts[:0]
        self._new, self._waiting = [], 0

    def take(self, final: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        """The held keys and counts, once there are many or at the end."""
        if final or len(self.keys) > self.limit:
            self._merge()
            out = self.keys, self.counts
            self.keys, self.counts = self.keys[:0], self.counts[:0]
            return out
        return None
