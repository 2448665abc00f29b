"""Finding passages of benchmark items in documents by winnowed fingerprints.

Both sides keep the smallest hash of every run of seven word 7-grams. Two texts
that share 13 consecutive words therefore keep the same fingerprint at the same
place, and growing each joined fingerprint to both sides finds every shared
run. Items of fewer than 13 words are looked up whole at every position.

Only fingerprints that also occur in the benchmark leave the scan of the
documents. They are recognised by a bitmap of fixed size, so what is broadcast
doesn't grow with either table; the bitmap only saves shuffling, the join
decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.arrays import ALPHANUMERIC, gram_hashes, slice_words

SPAN = 13
GRAM = 7
REACH = SPAN - GRAM
BITMAP_BITS = 1 << 26

_FOUND = "array<struct<print: long, words: int, at: int, before: array<long>, after: array<long>>>"
_FOUND_ARROW = pa.list_(pa.struct([("print", pa.int64()), ("words", pa.int32()), ("at", pa.int32()), ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))]))


def winnowed(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the kept 7-grams; each 13 consecutive words of a text contain one."""
    grams = gram_hashes(words, GRAM)
    count = len(words) - SPAN + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    least, at = grams[:count].copy(), np.zeros(count, dtype=np.int8)
    for step in range(1, REACH + 1):
        later = grams[step : step + count]
        lower = later < least
        np.minimum(least, later, out=least)
        at[lower] = step
    inside = np.zeros(len(words) + 1, dtype=np.int32)
    long = bounds[1:] - bounds[:-1] >= SPAN
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - SPAN + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:count] > 0)
    places = np.unique(starts + at[starts])
    return places, grams[places]


def _fingerprints(lengths: list[int], bitmap: np.ndarray | None):
    """Per text: its word count and its fingerprints with the words around them.

    `lengths` are the short item lengths to look for at every place. Without a
    `bitmap` the texts are items: all fingerprints are kept, and a text shorter
    than the span gives itself.
    """

    def known(prints: np.ndarray) -> np.ndarray:
        bits = prints & np.uint64(BITMAP_BITS - 1)
        return (bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for row, end, words, bounds in slice_words(batch["text"], ALPHANUMERIC):
                places, prints = winnowed(words, bounds)
                if bitmap is not None:
                    hit = known(prints)
                    places, prints = places[hit], prints[hit]
                per_text: list[list] = [[] for _ in range(end - row)]
                signed = words.view(np.int64)
                owner = np.searchsorted(bounds, places, side="right") - 1
                for text, place, value in zip(owner.tolist(), places.tolist(), prints.view(np.int64).tolist()):
                    low, high = int(bounds[text]), int(bounds[text + 1])
                    per_text[text].append((value, SPAN, place - low, signed[max(low, place - REACH) : place].tolist(), signed[place : min(high, place + SPAN)].tolist()))
                for length in lengths:
                    values = gram_hashes(words, length) + np.uint64(length)
                    if bitmap is None:
                        places = bounds[:-1][bounds[1:] - bounds[:-1] == length]
                    else:
                        places = np.flatnonzero(known(values))
                    owner = np.searchsorted(bounds, places, side="right") - 1
                    whole = places + length <= bounds[owner + 1]
                    for text, place in zip(owner[whole].tolist(), places[whole].tolist()):
                        per_text[text].append((int(values.view(np.int64)[place]), length, place - int(bounds[text]), [], signed[place : place + length].tolist()))
                counts += np.diff(bounds).tolist()
                found += [[dict(zip(("print", "words", "at", "before", "after"), x)) for x in xs] for xs in per_text]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(counts, pa.int64()), pa.array(found, _FOUND_ARROW)], names=["id", "n_words", "found"])

    return run


def _bitmap(items: DataFrame) -> np.ndarray:
    """Which of BITMAP_BITS remainders the items' fingerprints have: at most 8 MB, whatever the table's size."""
    slots = items.select(F.explode("found.print").alias("p")).select(F.expr(f"p & {BITMAP_BITS - 1}").alias("bit"))
    parts = slots.groupBy(F.expr("bit div 64").alias("part")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    words = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    words[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return words.view(np.uint8)


def _equal_start(a: str, b: str) -> str:
    """SQL: how many first elements of two arrays are equal."""
    return f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> coalesce(x = y, false)), false), 0) - 1, least(size({a}), size({b})))"


def find_contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of each document lie in a passage shared with a benchmark item.

    `documents` has doc_id and text, `items` has item_id and text; other columns
    are ignored. A passage is 13 consecutive words of an item, or a whole
    shorter item. Words are runs of ASCII letters and digits and of anything
    outside ASCII, with A-Z lower-cased.

    Returns one row per document: doc_id, n_words, n_hit (words in a passage),
    items (ids of the items, sorted as text), n_items, items_sha256 (of the
    comma-joined ids) and contaminated (at least one word in twenty is hit).
    Null and wordless texts have no words and no hits. Repeated rows are judged
    one by one; of repeated items with one id, each text counts. Passages of items
    without an id are hits too, but add nothing to the ids.
    """
    spark = documents.sparkSession
    shape = "id {}, n_words long, found " + _FOUND
    item_type = dict(items.dtypes)["item_id"]
    texts = items.select("item_id", "text")
    prints = texts.mapInArrow(_fingerprints(list(range(1, SPAN)), None), shape.format(item_type))
    short = [r[0] for r in prints.where(f"n_words between 1 and {SPAN - 1}").select(F.col("n_words").cast("int")).distinct().collect()]
    shared = spark.sparkContext.broadcast(_bitmap(prints))

    def scan(batches):
        yield from _fingerprints(short, shared.value)(batches)

    passages = (
        prints.select(F.col("id").cast("string").alias("item"), F.explode("found").alias("i"))
        .groupBy("i.print", "i.words", F.col("i.before").alias("item_before"), F.col("i.after").alias("item_after"))
        .agg(F.array_sort(F.collect_set("item")).alias("in_items"))
    )
    scanned = documents.select("doc_id", "text").mapInArrow(scan, shape.format(dict(documents.dtypes)["doc_id"]))
    # A row number that only has to keep repeated documents apart; rows without fingerprints get keys that match nothing.
    rows = scanned.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "n_words", F.explode_outer("found").alias("d"))
    rows = rows.withColumn("print", F.coalesce("d.print", F.xxhash64("row"))).withColumn("words", F.coalesce("d.words", F.lit(0)))
    left = _equal_start("reverse(d.before)", "reverse(item_before)")
    right = _equal_start("d.after", "item_after")
    joined = (
        rows.join(passages, ["print", "words"], "left")
        .withColumn("left", F.expr(left)).withColumn("right", F.expr(right))
        .withColumn("hit", F.expr("`left` + `right` >= words and in_items is not null"))
    )
    span = F.when(F.col("hit"), F.struct((F.col("d.at") - F.col("left")).cast("int").alias("start"), (F.col("d.at") + F.col("right")).cast("int").alias("end")))
    per_document = joined.groupBy("row").agg(
        F.first("id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set(span)).alias("spans"), F.collect_set(F.when(F.col("hit"), F.col("in_items"))).alias("in_items"),
    )
    hit = F.expr(
        "aggregate(spans, struct(0L as hit, 0 as reached), (a, s) -> struct("
        "a.hit + greatest(0, s.end - greatest(s.start, a.reached)) as hit, greatest(a.reached, s.end) as reached), a -> a.hit)"
    )
    return (
        per_document.withColumn("n_hit", hit).withColumn("items", F.array_sort(F.array_distinct(F.flatten("in_items"))))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "items",
        )
    )
