"""Removing every passage that occurs more than once, by sorting suffixes.

A passage of SPAN bytes is a repeat if the suffix that starts with it shares at
least SPAN bytes with a neighbour in the sorted order of all suffixes. Only a
sample of the suffixes is sorted outright: each window of SPAN bytes contains
one start that its content alone selects, so equal windows select equal starts.

1. Every text gives its selected starts and, for each, the run of windows that
   selected it. Runs that occur again as a whole need no further work.
2. For the other selected starts that share their first bytes with another one,
   Spark sorts the suffixes (spilling to disk where needed), and the length that
   neighbours have in common is taken from their bytes.
3. The order of the suffixes one byte earlier follows from the order just found
   and that byte, and so do the common lengths. This induction runs byte by byte
   to the left until it has passed all windows.

Starts that too many different passages share for one task are compared by a
distributed count of window hashes instead.

Passages can also be measured in words. Then every text is a string over words
instead of bytes, each word given by its hash, and the same steps run on that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.arrays import VISIBLE, span_hashes, text_slices, whole_groups, word_spans
from settlekit.llm.lineage import settled

SPAN = 400
CORE = 160
LARGEST_GROUP = 20_000


def _least_of_each(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of every `reach` consecutive values."""
    count, width = len(values) - reach + 1, 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[reach - width : reach - width + count])


@dataclass(frozen=True)
class Symbols:
    """What texts are strings of: `read` yields (first row, end row, bytes, offsets in symbols), with `width` bytes a symbol."""

    read: Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]
    width: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"u{self.width}")


def passage_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word.

    Words end at white space. Han, kana and Thai are written without it, so each
    of their characters counts as a word.
    """
    starts, ends, bounds = word_spans(data, offsets, VISIBLE)
    alone = (data >= 0xE3) & (data <= 0xE9)
    alone[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    if alone.any():
        at = np.flatnonzero(alone)
        edges = np.r_[at, at + 3]
        edges = edges[edges < len(data)]
        split = np.union1d(starts, edges[VISIBLE[data[edges]]])
        ends = np.minimum(ends[np.searchsorted(starts, split, side="right") - 1], np.append(split[1:], len(data)))
        starts, bounds = split, np.searchsorted(split, offsets)
    return starts, ends, bounds


def _hashed_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for row, end, data, offsets in text_slices(column):
        starts, ends, bounds = passage_words(data, offsets)
        yield row, end, span_hashes(data, starts, ends, fold_case=False).view(np.uint8), bounds


BYTES = Symbols(text_slices, 1)
WORDS = Symbols(_hashed_words, 8)


def selected_starts(data: np.ndarray, offsets: np.ndarray, span: int, core: int, width: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that select the same start: first window, last window, start and its hash.

    A window selects its `core` symbols with the smallest hash, the leftmost on ties.
    All places count symbols of `width` bytes.
    """
    length = len(data) // width
    count = length - core + 1
    windows = length - span + 1
    if windows <= 0:
        return (np.empty(0, dtype=np.int64),) * 3 + (np.empty(0, dtype=np.uint64),)
    hashes = span_hashes(data, np.arange(count) * width, (np.arange(count) + core) * width, fold_case=False)
    place_bits = np.uint64(max(21, int(count).bit_length()))
    least = (hashes >> place_bits << place_bits) | np.arange(count, dtype=np.uint64)
    least = _least_of_each(least, span - core + 1)
    starts = (least & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    change = np.zeros(length + 1, dtype=np.int32)
    long = np.diff(offsets) >= span
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - span + 1, -1)
    inside = np.cumsum(change)[:windows] > 0
    new = np.r_[True, starts[1:] != starts[:-1]]
    new[1:] |= ~inside[:-1]
    new[offsets[offsets < windows]] = True
    new[~inside] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], windows) - 1
    real = inside[first]
    first, last = first[real], last[real]
    return first, last, starts[first], hashes[starts[first]]


def _runs(span: int, core: int, symbols: Symbols):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in symbols.read(batch["text"]):
                first, last, start, hashes = selected_starts(data, offsets, span, core, symbols.width)
                owner = np.searchsorted(offsets, first, side="right") - 1
                base = offsets[owner]
                at = pa.array(owner + row)
                whole = span_hashes(data, first * symbols.width, (last + span) * symbols.width, fold_case=False)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(hashes.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32)), pa.array((start - base).astype(np.int32))],
                    names=["doc_id", "text_key", "core", "whole", "first", "last", "start"],
                )

    return run


def _cut_out(span: int, symbols: Symbols):
    """The symbols before and after each wanted start, as far as its windows reach."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            keys, wanted = batch["text_key"].to_pylist(), batch["wanted"].to_pylist()
            for row, end, data, offsets in symbols.read(batch["text"]):
                data = data.view(symbols.dtype)
                for at in range(row, end):
                    text = data[offsets[at - row] : offsets[at - row + 1]]
                    for w in wanted[at]:
                        before, after = text[w["first"] : w["start"]], text[w["start"] : w["last"] + span]
                        out.append((w["core"], keys[at], w["first"], w["last"], w["start"], before.tobytes(), after.tobytes()))
            columns = list(zip(*out)) or [()] * 7
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["core", "text_key", "first", "last", "start", "before", "after"])

    return run


def _matrix(column: pa.ChunkedArray, length: int, dtype: np.dtype, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Strings of symbols as the rows of a matrix, and their lengths."""
    values = [np.frombuffer(v, dtype=dtype) for v in column.to_pylist()]
    joined = b"".join((v[::-1] if backwards else v).tobytes().ljust(length * dtype.itemsize, b"\0") for v in values)
    return np.frombuffer(joined, dtype=dtype).reshape(len(values), length), np.array([len(v) for v in values])


def induced_repeats(group: np.ndarray, before: np.ndarray, lengths: np.ndarray, common: np.ndarray, span: int) -> np.ndarray:
    """Which windows share `span` symbols with another one: [row, symbols between window and selected start].

    The rows are selected suffixes in sorted order within each `group`.
    `before` has the preceding symbols of each as small numbers, nearest first, `lengths` their
    number, and `common` the length that each row shares with the one above it.
    """
    repeated = np.zeros((len(group), before.shape[1] + 1), dtype=bool)
    order, common = np.arange(len(group)), np.append(common, 0)
    kinds = int(before.max(initial=0)) + 1
    for step in range(before.shape[1] + 1):
        if step:
            alive = np.flatnonzero(lengths[order] >= step)
            if not len(alive):
                break
            rows = order[alive]
            key = group[rows] * kinds + before[rows, step - 1]
            sort = np.argsort(key, kind="stable")
            place, key = alive[sort], key[sort]
            # The common length of two suffixes is the least one between them in the former order.
            pairs = np.column_stack([place[:-1] + 1, place[1:] + 1]).ravel()
            between = np.minimum.reduceat(common, pairs)[::2] if len(pairs) else np.empty(0, dtype=np.int64)
            common = np.r_[0, np.where(key[1:] == key[:-1], between + 1, 0), 0]
            order = order[place]
        near = np.maximum(common[:-1], common[1:])
        repeated[order[near >= span], step] = True
    return repeated


def _repeats(span: int, core: int, symbols: Symbols):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["core"]):
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            after, sizes = _matrix(table["after"], span, symbols.dtype)
            common = np.zeros(table.num_rows, dtype=np.int64)
            if table.num_rows > 1:
                differ = np.column_stack([after[1:] != after[:-1], np.ones(table.num_rows - 1, dtype=bool)])
                common[1:] = np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
                common[bounds[1:-1]] = 0
            before, lengths = _matrix(table["before"], span - core, symbols.dtype, backwards=True)
            if symbols.width > 1:
                before = np.unique(before, return_inverse=True)[1].reshape(before.shape)
            found = induced_repeats(group, before, lengths, common, span)
            row, step = np.nonzero(found)
            yield pa.RecordBatch.from_arrays(
                [table["text_key"].combine_chunks().take(pa.array(row)), pa.array(table["start"].to_numpy()[row] - step.astype(np.int32))], names=["text_key", "window"]
            )

    return run


def _window_hashes(span: int, symbols: Symbols):
    """Hashes of all windows around the selected starts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, hashes = [], [], []
            for key, first, last, before, after in zip(*(batch[c].to_pylist() for c in ("text_key", "first", "last", "before", "after"))):
                data = np.frombuffer(before + after, dtype=np.uint8)
                at = np.arange(last - first + 1)
                hashes.append(span_hashes(data, at * symbols.width, (at + span) * symbols.width, fold_case=False))
                places.append((first + at).astype(np.int32))
                keys.append(np.full(len(at), key))
            if keys:
                yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(places), np.concatenate(hashes).view(np.int64)], names=["text_key", "window", "hash"])

    return run


def _merged(symbols: Symbols):
    """Disjoint spans of each text from overlapping ones. Spans of words that only touch keep the white space between them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for found in batch["spans"]:
                values = np.sort(np.asarray(found.values.field("start")).astype(np.int64) << 32 | np.asarray(found.values.field("end")))
                start, end = values >> 32, np.maximum.accumulate(values & 0xFFFFFFFF)
                new = np.r_[True, start[1:] + (symbols.width > 1) > end[:-1]]
                last = np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[last])])
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(spans, _SPANS)], names=["text_key", "spans"])

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def repeated_spans(texts: DataFrame, span: int = SPAN, core: int = CORE, symbols: Symbols = BYTES) -> DataFrame:
    """(text_key, spans) of every text (doc_id, text_key, text) that holds a repeated passage. Places count symbols."""
    runs = texts.select("doc_id", "text_key", "text").mapInArrow(_runs(span, core, symbols), "doc_id {}, text_key long, core long, whole long, first int, last int, start int".format(dict(texts.dtypes)["doc_id"]))
    # Most starts occur once. Counting bare hashes first and finding the runs again costs less than storing them all.
    shared = settled(runs.groupBy("core").agg(F.count("*").alias("times")).where("times > 1").select("core"))
    runs = settled(runs.join(shared, "core", "left_semi"))
    shape = [F.col("last") - F.col("first"), F.col("start") - F.col("first")]
    kinds = runs.groupBy("core", "whole", shape[0].alias("length"), shape[1].alias("lead")).agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "first", "last", "start")).alias("example")
    )
    kinds = settled(kinds)
    again = kinds.where("times > 1").select("core", "whole", "length", "lead")
    full = runs.withColumn("length", shape[0]).withColumn("lead", shape[1]).join(again, ["core", "whole", "length", "lead"], "left_semi")
    full = full.select("text_key", F.col("first").alias("start"), (F.col("last") + span).alias("end"))

    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "core").select("core", "kinds", "example.*")
    wanted = wanted.groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("key")).agg(F.collect_list(F.struct("core", "first", "last", "start")).alias("wanted"))
    holders = texts.join(wanted, (texts.text_key == wanted.key) & texts.doc_id.eqNullSafe(wanted.of)).select("text", "text_key", "wanted")
    around = holders.mapInArrow(_cut_out(span, symbols), "core long, text_key long, first int, last int, start int, before binary, after binary")
    around = settled(around.join(mixed, "core"))
    columns = ["core", "text_key", "first", "last", "start", "before", "after"]
    sorted_suffixes = around.where(F.col("kinds") <= LARGEST_GROUP).select(columns).repartition("core").sortWithinPartitions("core", "after")
    windows = sorted_suffixes.mapInArrow(_repeats(span, core, symbols), "text_key long, window int")
    hashed = around.where(F.col("kinds") > LARGEST_GROUP).select(columns).mapInArrow(_window_hashes(span, symbols), "text_key long, window int, hash long")
    common = hashed.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    windows = windows.unionByName(hashed.join(common, "hash", "left_semi").select("text_key", "window"))
    part = windows.select("text_key", F.col("window").alias("start"), (F.col("window") + span).alias("end"))
    return (
        full.unionByName(part).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .mapInArrow(_merged(symbols), "text_key long, spans array<struct<start: int, end: int>>")
    )


def _character_edges(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The largest span within start and end that cuts no UTF-8 character."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _word_edges(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """Runs of words as bytes, without the white space around them."""
    starts, ends, _ = passage_words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
    return [(int(starts[s["start"]]), int(ends[s["end"] - 1])) for s in spans]


def _without_spans(whole_characters: bool, symbols: Symbols):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch["text"].cast(pa.large_binary()), batch["spans"].to_pylist()):
                data = text.as_py() or b""
                if spans:
                    edges = [(s["start"], s["end"]) for s in spans] if symbols.width == 1 else _word_edges(data, spans)
                    removed.append([{"start": a, "end": b} for a, b in edges])
                    if whole_characters:
                        edges = [_character_edges(data, *e) for e in edges]
                    cuts = [0, *(x for e in edges for x in e), len(data)]
                    data = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                else:
                    removed.append(None)
                kept.append(data)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(removed, _SPANS), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return run


def _without(texts: DataFrame, found: DataFrame, whole_characters: bool = False, symbols: Symbols = BYTES) -> DataFrame:
    """Every text without its spans in `found`."""
    rows = texts.join(found, "text_key", "left").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "spans", "text")
    shape = f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return rows.mapInArrow(_without_spans(whole_characters, symbols), shape)


def remove_repeated_passages(documents: DataFrame, span: int = SPAN, core: int = CORE, whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a string of `span` bytes that also starts elsewhere.

    `documents` has doc_id and text; other columns are ignored. Texts are taken
    as UTF-8 bytes and matches never cross documents, but a string may repeat
    within one, overlapping itself. All occurrences go, judged on the input.

    Returns one row per document: doc_id, n_bytes, spans (removed runs as byte
    positions, disjoint and maximal) and kept (the remaining bytes, binary). A
    null text counts as empty. Repeated rows are repeats of each other. With
    `whole_characters`, a character that a removed run would cut stays in `kept`.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return _without(texts, repeated_spans(texts, span, core), whole_characters)


def remove_repeated_wording(documents: DataFrame, words: int) -> DataFrame:
    """Remove each run of `words` words that occurs more than once, and so all longer ones.

    Words are compared as they are written, whatever white space stands between
    them. Otherwise this works like `remove_repeated_passages` and returns the
    same columns.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Rows are told apart by a short hash of their identity, which may be wide.
    short = texts.select(F.xxhash64("doc_id").alias("doc_id"), "text_key", "text")
    return _without(texts, repeated_spans(short, words, (words + 1) // 2, WORDS), symbols=WORDS)
