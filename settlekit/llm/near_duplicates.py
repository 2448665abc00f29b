"""Near-duplicate documents from SetSketch registers.

A text's word shingles are summarised by registers that hold the exponentially
spaced, truncated minimum of one random order each. Equal registers are as
likely as the sets are similar, so texts that share a band of registers become
candidates. What is linked is decided on the full shingle sets.

The work avoids listing all pairs of a group of copies:

1. texts with equal shingle sets count as one from the start;
2. in every bucket the most central text is compared with all others;
3. only buckets that still hold unconnected texts are searched further, in
   blocks of bounded size: the registers' joint likelihood picks the texts that
   may have a partner, and those are compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.arrays import VISIBLE, gram_hashes, mix, slice_words, whole_groups
from settlekit.llm.components import connected_components
from settlekit.llm.lineage import settled

ROWS_PER_BAND = 4
MISSED_AT_THRESHOLD = 1e-5
BLOCK = 1000
_STEP = 1.001
_RATE = 0.05
_TOP = 65535
_DOUBT = 12.5

_random = np.random.default_rng(77)
_FACTORS = _random.integers(0, 1 << 31, 512, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 1 << 32, 512, dtype=np.uint32)


def band_count(similarity: float) -> int:
    """Bands needed so that a pair exactly at the threshold is missed about once in 100,000 times."""
    return min(128, math.ceil(math.log(MISSED_AT_THRESHOLD) / math.log(1 - similarity**ROWS_PER_BAND)))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for row, end, hashes, bounds in slice_words(column, VISIBLE):
        grams = gram_hashes(hashes, words)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= words:
                yield np.unique(grams[low : high - words + 1])
            else:
                yield gram_hashes(hashes[low:high], high - low) if high > low else grams[:0]


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    low = shingles.astype(np.uint32)
    smallest = np.full(count, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        part = low[None, at : at + 4096]
        np.minimum(smallest, ((part ^ _MASKS[:count, None]) * _FACTORS[:count, None]).min(axis=1), out=smallest)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(_RATE * exponential) / math.log(_STEP)), 0, _TOP).astype(np.uint16)


def may_be_similar(sketches: np.ndarray, sizes: np.ndarray, one: int, similarity: float) -> np.ndarray:
    """Which sets may reach `similarity` with set `one`, by the joint likelihood of their registers.

    A set is ruled out only if some lower similarity explains the registers
    better by a factor of exp(12.5), five standard deviations.
    """
    above = (sketches[one] > sketches).sum(axis=1)[:, None]
    below = (sketches[one] < sketches).sum(axis=1)[:, None]
    equal = sketches.shape[1] - above - below
    share = (sizes[one] / (sizes[one] + sizes))[:, None]
    tried = np.linspace(0, similarity, 12)[None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (_STEP - 1) / _STEP) / math.log(_STEP)

    up, down = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    likelihood = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))
    close = np.minimum(sizes, sizes[one]) >= similarity * np.maximum(sizes, sizes[one]) - 1e-9
    return close & (likelihood[:, -1] >= likelihood.max(axis=1) - _DOUBT)


def _sketched(words: int, bands: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, sketches = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                if len(shingles):
                    both = np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles))], dtype=np.uint64)
                    classes.append(int(mix(both * np.array([3, 5], dtype=np.uint64)).sum().view(np.int64)))
                    sketches.append(registers(shingles, bands * ROWS_PER_BAND).tobytes())
                else:
                    classes.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "class", "sketch"],
            )

    return run


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), dtype=np.uint64).reshape(batch.num_rows, -1)
            keys = mix(sketches + np.arange(1, sketches.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch["class"].to_numpy(), keys.shape[1]))], names=["bucket", "class"]
            )


def _possible(similarity: float):
    """Per block of a bucket, the texts that may have a partner in another component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint16).reshape(table.num_rows, -1)
            packed = sketches.view(np.uint64)
            sizes, component = table["n_shingles"].to_numpy(), table["component"].to_numpy()
            keep = np.zeros(table.num_rows, dtype=bool)
            for start, end in zip(bounds[:-1], bounds[1:]):
                group, parts = sketches[start:end], component[start:end]
                # A pair that shares several buckets is left to the first band that it shares.
                band = int(np.argmax((packed[start:end] == packed[start]).all(axis=0)))
                for one in range(end - start):
                    other = parts != parts[one]
                    if other.any():
                        other &= ~(packed[start:end, :band] == packed[start + one, :band]).any(axis=1)
                        rows = np.flatnonzero(other)
                        at = np.r_[one, rows]
                        found = rows[may_be_similar(group[at], sizes[start:end][at], 0, similarity)[1:]]
                        keep[start + found] = True
                        keep[start + one] |= len(found) > 0
            yield from table.select(["bucket", "low", "high", "class"]).filter(pa.array(keep)).combine_chunks().to_batches()

    return run


def linked_pairs(sets: list[np.ndarray], similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that join all sets of at least the given similarity (a fraction) into components.

    A pair that earlier links connect already isn't compared again.
    """
    top, bottom = similarity
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        shared = int(sizes.sum()) - len(np.union1d(*sets))
        return [(0, 1)] if bottom * shared >= top * (int(sizes.sum()) - shared) else []
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    component, found = np.arange(len(sets)), []
    for one in range(len(sets)):
        if (component == component[one]).all():
            break
        marked = np.zeros(len(names), dtype=bool)
        marked[codes[starts[one] : starts[one] + sizes[one]]] = True
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        for other in np.flatnonzero(bottom * shared >= top * (sizes + sizes[one] - shared)):
            if component[other] != component[one]:
                found.append((one, int(other)))
                component[component == component[other]] = component[one]
    return found


def _links(words: int, similarity: tuple[int, int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            classes = table["class"].to_numpy()
            pairs: list[tuple[int, int]] = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                _, first = np.unique(classes[start:end], return_index=True)
                if len(first) > 1:
                    rows = start + np.sort(first)
                    sets = list(shingle_sets(table["text"].take(pa.array(rows)), words))
                    pairs += [(classes[rows[a]], classes[rows[b]]) for a, b in linked_pairs(sets, similarity)]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

    return run


def _compared(groups: DataFrame, texts: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Links among the texts of each group (bucket, low, high), found on their full shingle sets."""
    return (
        groups.join(texts, "class")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", F.col("lead").desc())
        .select("bucket", "low", "high", "class", "text").mapInArrow(_links(words, similarity), "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Group documents whose sets of `words`-word shingles are similar, directly or through others.

    Returns one row per row of `documents` (doc_id, text; other columns are
    ignored): doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (this is that document). `similarity` is an exact fraction
    of shared to all shingles. Texts are split at ASCII white space, with A-Z
    lower-cased. A null or wordless text has no shingles and is alone. Rows
    without a doc_id take part, but lend no id to their group unless it has no
    other. Repeated rows share their group.
    """
    threshold = similarity[0] / similarity[1]
    bands = band_count(threshold)
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = settled(keyed.mapInArrow(_sketched(words, bands), f"doc_id {dict(keyed.dtypes)['doc_id']}, text_key long, n_shingles long, class long, sketch binary"))
    classes = settled(
        rows.where("class is not null").groupBy("class")
        .agg(F.min_by(F.struct("doc_id", "text_key", "n_shingles", "sketch"), F.struct("doc_id", "text_key")).alias("x"), F.min("doc_id").alias("first_id"))
        .select("class", "first_id", "x.*")
    )
    members = classes.select("class", "sketch").mapInArrow(_bands, "bucket long, class long")
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = settled(members.join(shared, "bucket"))

    central = members.groupBy("class").agg(F.sum("size").alias("degree"))
    ranked = members.join(central, "class")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("degree", "class")).alias("top")).select("bucket", F.col("top.class").alias("centre"))
    wanted = classes.join(central, "class", "left_semi").select("class", "text_key", F.col("doc_id").alias("of"))
    texts = settled(keyed.join(wanted, (keyed.text_key == wanted.text_key) & keyed.doc_id.eqNullSafe(F.col("of"))).select("class", "text"))
    stars = members.join(centres, "bucket").where("class <> centre").select("centre", "class").distinct()
    blocks = stars.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    stars = stars.join(blocks, "centre").select(F.col("centre").alias("bucket"), F.pmod("class", "blocks").cast("int").alias("low"), F.lit(0).alias("high"), "class", F.lit(False).alias("lead"))
    leads = blocks.select(F.col("centre").alias("bucket"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"), F.lit(0).alias("high"), F.col("centre").alias("class"), F.lit(True).alias("lead"))
    links = settled(_compared(stars.unionByName(leads), texts, words, similarity))

    component = connected_components(links).withColumnRenamed("node", "class")
    members = members.join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    members = settled(members.select("bucket", "class", "size", "component"))
    open_buckets = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("bucket")
    count = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod("class", count).cast("int")
    others = F.sequence(F.lit(0), count - 1)
    blocked = (
        members.join(open_buckets, "bucket").withColumn("own", own).withColumn("other", F.explode(others))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "class", "component")
        .join(classes.select("class", "n_shingles", "sketch"), "class")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .select("bucket", "low", "high", "class", "component", "n_shingles", "sketch")
    )
    possible = settled(blocked.mapInArrow(_possible(threshold), "bucket long, low int, high int, class long"))
    more = settled(_compared(possible.withColumn("lead", F.lit(False)), texts, words, similarity))
    component = connected_components(links.unionByName(more)).withColumnRenamed("node", "class")

    placed = classes.select("class", "first_id").join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(named, "component").select("class", "component_id")
    # Wordless rows spread over their own ids instead of meeting in one null key.
    alone = F.col("class").isNull()
    joined = rows.select("doc_id", "n_shingles", "class").where(~alone).join(placed, "class").select("doc_id", "n_shingles", "component_id")
    lone = rows.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.unionByName(lone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
