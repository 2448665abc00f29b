"""Documents with similar n-gram sets, by an exact join over prefix trees.

All n-grams have one order, from common to rare. Two sets of at least the wanted
similarity share an n-gram among the rarest few of both (their signatures), so
texts meet in groups by signature n-gram. Most groups hold the same texts as
another one and are left out. A histogram of each set's hashes bounds how much two
sets can share, which spares most texts that only have a passage in common.

Inside a group, the sets are stored in a tree, common n-grams first, so that sets
with the same beginning share a path. A set that looks for partners walks down the
tree with the overlap reached so far, and leaves a branch as soon as the n-grams
that are left can't lift it to the similarity. Many sets walk at once.

No group is compared all with all: each text of a fitting size is first compared
with its group's most central one, which is then done with; of the others, only
texts outside the group's largest component look for partners, in blocks of bounded
size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.arrays import VISIBLE, gram_hashes, mix, slice_words, whole_groups
from settlekit.llm.components import connected_components
from settlekit.llm.lineage import settled
from settlekit.llm.near_duplicates import shingle_sets

#: N-grams are counted in so many slots; the order of n-grams with one count is that of their hashes.
SLOT_BITS = 20
_SLOTS_PER_ROW = 1 << 12
#: N-grams of all sets of a block, about.
BLOCK_GRAMS = 1 << 19
#: Bits of the map of wanted texts; the map is broadcast, so its size is fixed.
MAP_BITS = 1 << 27


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def gram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many n-grams of the column `text` fall into each slot; the result's size is fixed."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, hashes, _ in slice_words(batch["text"], VISIBLE):
                counts += np.bincount(_slots(gram_hashes(hashes, words)), minlength=len(counts))
        yield from _rows({place: part for place, part in enumerate(counts.reshape(-1, _SLOTS_PER_ROW))})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, part in zip(batch["place"].to_pylist(), batch["counts"].to_pylist()):
                sums[place] = sums.get(place, 0) + np.frombuffer(zlib.decompress(part), dtype=np.int64)
        yield from _rows(sums)

    def _rows(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([zlib.compress(p.tobytes(), 1) for p in parts.values()], pa.binary())], names=["place", "counts"])

    schema = "place int, counts binary"
    total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, schema).repartition("place").mapInArrow(add, schema).collect():
        total[row.place * _SLOTS_PER_ROW : (row.place + 1) * _SLOTS_PER_ROW] = np.frombuffer(zlib.decompress(row.counts), dtype=np.int64)
    return np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)


def signature_size(size: int, similarity: tuple[int, int]) -> int:
    """How many of its rarest n-grams a set must show to meet every set of at least the similarity."""
    top, bottom = similarity
    return size - -(-top * size // bottom) + 1


def histogram(grams: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall into each bin, up to 255; there are two to four hashes per bin."""
    bins = 1 << max(len(grams).bit_length() - 2, 3)
    return np.minimum(np.bincount((grams % np.uint64(bins)).astype(np.int64), minlength=bins), 255).astype(np.uint8)


def _signed(words: int, similarity: tuple[int, int], counts: np.ndarray):
    """Size, class (equal for equal sets), signature and histogram of each text's n-gram set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for grams in shingle_sets(batch["text"], words):
                sizes.append(len(grams))
                if len(grams):
                    both = np.array([grams.sum(), np.bitwise_xor.reduce(mix(grams))], dtype=np.uint64)
                    name = int(mix(both * np.array([3, 5], dtype=np.uint64)).sum().view(np.int64))
                    rarest = np.argsort(counts[_slots(grams)], kind="stable")[: signature_size(len(grams), similarity)]
                    found.append((name, grams[rarest].tobytes(), histogram(grams).tobytes()))
                else:
                    found.append((None, None, None))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), *columns], names=["doc_id", "text_key", "n_shingles", "class", "signature", "histogram"]
            )

    return run


def _signature_grams(counts: np.ndarray):
    """One row per n-gram of each signature; `frequent` ones lie in slots far above the average."""
    limit = 4 * counts.mean() + 1000

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths = pc.binary_length(batch["signature"]).to_numpy() // 8
                grams = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(np.repeat(batch["class"].to_numpy(), lengths)), pa.array(counts[_slots(grams)] > limit)], names=["gram", "class", "frequent"]
                )

    return run


def different_groups(members: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """`members` of only one of all groups (by `keys`) that hold the same `values`, with the group's size; single rows go."""
    groups = members.groupBy(*keys).agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64(*values)).alias("x"), F.bit_xor(F.xxhash64(F.lit("again"), *values)).alias("y")
    )
    one = groups.where("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct(*keys)).alias("one")).select("one.*", "size")
    return members.join(one, keys)


def signature_groups(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """(bucket, class): classes that share an n-gram of their signatures, each different group once.

    Most n-grams have one class only. They are dropped right where equal n-grams
    meet; the frequent ones, which would overload a task there, are grouped with
    partial sums instead.
    """
    grams = rows.where("class is not null").select("class", "signature").mapInArrow(_signature_grams(counts), "gram long, class long, frequent boolean")
    rare = grams.where("not frequent").select("gram", "class").repartition("gram").distinct()
    rare = rare.withColumn("size", F.count("*").over(Window.partitionBy("gram"))).where("size > 1").select("gram", "class")
    members = settled(rare.unionByName(grams.where("frequent").select("gram", "class").distinct()))
    return different_groups(members, ["gram"], ["class"]).withColumnRenamed("gram", "bucket")


class PrefixTree:
    """Sets of n-grams as paths of a tree, and sets that look for partners in it.

    `sets` are stored, `seekers` look; both are arrays of distinct hashes.
    """

    def __init__(self, sets: list[np.ndarray], seekers: list[np.ndarray]):
        grams, codes = np.unique(np.concatenate([*sets, *seekers]), return_inverse=True)
        stored = codes[: sum(map(len, sets))]
        rank = np.empty(len(grams), dtype=np.int64)
        rank[np.argsort(-np.bincount(stored, minlength=len(grams)), kind="stable")] = np.arange(len(grams))
        codes = rank[codes]
        bounds = np.cumsum([0, *map(len, sets), *map(len, seekers)])
        paths = [np.sort(codes[a:b]).astype(">u4") for a, b in zip(bounds[: len(sets)], bounds[1:])]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].tobytes())
        self.paths = [paths[i].astype(np.int64) for i in self.order]
        self.lengths = np.array([len(p) for p in self.paths])
        self.shared = np.array([0, *map(self._shared, self.paths, self.paths[1:])])
        # Which seekers hold each n-gram.
        held = codes[bounds[len(sets)] :]
        self.sizes = np.array([len(s) for s in seekers])
        by_gram = np.argsort(held, kind="stable")
        self.holders = np.repeat(np.arange(len(seekers)), self.sizes)[by_gram]
        self.first = np.searchsorted(held[by_gram], np.arange(len(grams) + 1))

    @staticmethod
    def _shared(one: np.ndarray, other: np.ndarray) -> int:
        """Length of the common beginning of two paths."""
        length = min(len(one), len(other))
        differ = one[:length] != other[:length]
        return int(differ.argmax()) if differ.any() else length

    def _matches(self, grams: np.ndarray) -> np.ndarray:
        """How many of `grams` each seeker holds."""
        start, count = self.first[grams], self.first[grams + 1] - self.first[grams]
        places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.holders[places], minlength=len(self.sizes))

    def partners(self, similarity: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set, seekers similar to it) by walking the tree depth first."""
        top, bottom = similarity
        # Paths [start, end) share their first `depth` n-grams, of which each seeker in `alive` holds `overlap`.
        waiting = [(0, len(self.paths), 0, np.arange(len(self.sizes)), np.zeros(len(self.sizes), dtype=np.int64))]
        while waiting:
            start, end, depth, alive, overlap = waiting.pop()
            lengths = self.lengths[start:end]
            best = overlap + np.minimum(self.sizes[alive] - overlap, lengths.max() - depth)
            hopeful = best * (top + bottom) >= top * (self.sizes[alive] + lengths.min())
            alive, overlap = alive[hopeful], overlap[hopeful]
            if not len(alive):
                continue
            if self.lengths[start] == depth:
                found = alive[overlap * (top + bottom) >= top * (self.sizes[alive] + depth)]
                if len(found):
                    yield self.order[start], found
                start += 1
            if start == end:
                continue
            branches = [start, *(start + 1 + np.flatnonzero(self.shared[start + 1 : end] == depth)), end]
            for low, high in zip(branches[:-1], branches[1:]):
                below = int(self.shared[low + 1 : high].min()) if high - low > 1 else int(self.lengths[low])
                waiting.append((low, high, below, alive, overlap + self._matches(self.paths[low][depth:below])[alive]))


def linked(sets: list[np.ndarray], seekers: list[int], component: np.ndarray, similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """Links between `seekers` (positions in `sets`) and sets of other components, as few as connect them."""
    component, places, found = component.copy(), np.array(seekers), []
    for one, partners in PrefixTree(sets, [sets[s] for s in seekers]).partners(similarity):
        others = places[partners]
        for other in others[component[others] != component[one]].tolist():
            if component[other] != component[one]:
                found.append((one, other))
                component[component == component[other]] = component[one]
    return found


def may_share_enough(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Which of `others` can reach the similarity with set `one`, as far as their histograms and sizes tell.

    Two sets share no more than the smaller count of each bin; bins that are full hide the rest.
    """
    top, bottom = similarity
    hidden = np.minimum(size - one.sum(dtype=np.int64), sizes - others.sum(axis=1, dtype=np.int64))
    shared = np.minimum(one, others).sum(axis=1, dtype=np.int64) + hidden
    return np.minimum(shared, np.minimum(size, sizes)) * (top + bottom) >= top * (size + sizes)


def folded(histograms: np.ndarray, bins: int) -> np.ndarray:
    """The same histograms (last axis) with fewer bins."""
    shape = (*histograms.shape[:-1], -1, bins)
    return np.minimum(histograms.reshape(shape).sum(axis=-2, dtype=np.int64), 255).astype(np.uint8)


def possible_partners(histograms: list[np.ndarray], sizes: np.ndarray, component: np.ndarray, seeks: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Which sets of a block may have a partner in another component, the one seeking and the other not."""
    top, bottom = similarity
    keep = np.zeros(len(sizes), dtype=bool)
    stored = np.flatnonzero(~seeks)
    stored = stored[np.argsort(sizes[stored], kind="stable")]
    bins = np.array([len(h) for h in histograms])
    # Per number of bins that seekers have: the stored histograms, brought to it where they have more.
    for count in np.unique(bins[seeks]):
        for other_count in np.unique(bins[stored]):
            common = min(count, other_count)
            rows = stored[bins[stored] == other_count]
            matrix = folded(np.array([histograms[r] for r in rows]), common)
            for one in np.flatnonzero(seeks & (bins == count)):
                # Stored sets are in order of size, and similar sets differ little in it.
                low = np.searchsorted(sizes[rows] * bottom, top * sizes[one])
                high = np.searchsorted(sizes[rows] * top, bottom * sizes[one], side="right")
                found = may_share_enough(folded(histograms[one], common), sizes[one], matrix[low:high], sizes[rows[low:high]], similarity)
                found = rows[low:high][found & (component[rows[low:high]] != component[one])]
                keep[found] = True
                keep[one] |= len(found) > 0
    return keep


def _possible(similarity: tuple[int, int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            histograms = [np.frombuffer(h, dtype=np.uint8) for h in table["histogram"].to_pylist()]
            sizes, component, seeks = (table[name].to_numpy() for name in ("n_shingles", "component", "seeks"))
            keep = [possible_partners(histograms[a:b], sizes[a:b], component[a:b], seeks[a:b], similarity) for a, b in zip(bounds[:-1], bounds[1:])]
            yield from table.select(["bucket", "low", "high", "class", "component", "seeks"]).filter(pa.array(np.concatenate(keep))).combine_chunks().to_batches()

    return run


def with_texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `wanted` with the text of the documents that have their text_key and, as doc_id, their `of`.

    A broadcast map of 2**27 bits tells most unwanted texts before they are
    shuffled. With very many wanted texts it lets more pass; the join decides.
    """
    slot = F.pmod(F.col("text_key"), F.lit(MAP_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = keyed.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("page")).where(F.call_function("getbit", byte, place % 8) == 1)
    wanted = wanted.withColumnRenamed("text_key", "key")
    return marked.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("of"))).drop("doc_id", "text_key", "key", "of", "page", "bits")


def _links(words: int, similarity: tuple[int, int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            classes, component, seeks = (table[name].to_numpy() for name in ("class", "component", "seeks"))
            pairs: list[tuple[int, int]] = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                names, first, place = np.unique(classes[start:end], return_index=True, return_inverse=True)
                seekers = np.unique(place[seeks[start:end]]).tolist()
                sets = list(shingle_sets(table["text"].take(pa.array(start + first)), words))
                pairs += [(names[a], names[b]) for a, b in linked(sets, seekers, component[start + first], similarity)]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

    return run


def sizes_fit(one: str, other: str, similarity: tuple[int, int]) -> Column:
    """Whether sets of the sizes in two columns can have the similarity at all."""
    top, bottom = similarity
    return F.least(one, other) * bottom >= F.greatest(one, other) * top


def _compared(seekers: DataFrame, stored: DataFrame, classes: DataFrame, histograms: DataFrame, keyed: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Links between the `seekers` and the `stored` classes of each bucket (both: bucket, class, component, n_shingles).

    Both sides are dealt into blocks by the size of their sets; each block of seekers meets each stored one.
    """

    def sized(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK_GRAMS).cast("int").alias(name))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("class"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    blocks = settled(sized(seekers, "lows").join(sized(stored, "highs"), "bucket"))
    low = seekers.join(blocks, "bucket").select("bucket", block("lows").alias("low"), each("highs").alias("high"), "class", "component", F.lit(True).alias("seeks"))
    high = stored.join(blocks, "bucket").select("bucket", each("lows").alias("low"), block("highs").alias("high"), "class", "component", F.lit(False).alias("seeks"))
    known = low.unionByName(high).join(histograms, "class")
    possible = settled(dealt(known).mapInArrow(_possible(similarity), "bucket long, low int, high int, class long, component long, seeks boolean"))
    possible = settled(different_groups(possible, ["bucket", "low", "high"], ["class", "seeks"]).drop("size"))
    wanted = settled(possible.join(classes.select("class", "text_key", F.col("doc_id").alias("of")), "class"))
    return settled(dealt(with_texts(keyed, wanted)).mapInArrow(_links(words, similarity), "a long, b long"))


def join_similar(documents: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Link documents whose sets of `words`-word n-grams have at least the given similarity.

    Returns one row per row of `documents` (doc_id, text; other columns are
    ignored): doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to. `similarity` is an exact fraction of shared to all n-grams. Texts are
    split at ASCII white space, with A-Z lower-cased; a text of fewer words is one
    n-gram. A null or wordless text has none and is alone. Rows without a doc_id
    take part, but lend no id to their component unless it has no other.
    Repeated rows share their component. No pair of similar texts is missed.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    counts = gram_counts(keyed, words)
    schema = f"doc_id {dict(keyed.dtypes)['doc_id']}, text_key long, n_shingles long, class long, signature binary, histogram binary"
    rows = settled(keyed.mapInArrow(_signed(words, similarity, counts), schema))
    classes = settled(
        rows.where("class is not null").groupBy("class")
        .agg(F.min_by(F.struct("doc_id", "text_key", "n_shingles"), F.struct("doc_id", "text_key")).alias("x"), F.min("doc_id").alias("first_id"))
        .select("class", "first_id", "x.*")
    )
    members = settled(signature_groups(rows, counts).join(classes.select("class", "n_shingles"), "class"))
    histograms = settled(rows.select("class", "n_shingles", "histogram").join(members, "class", "left_semi").dropDuplicates(["class"]))

    central = members.groupBy("class").agg(F.sum("size").alias("degree"))
    centres = members.join(central, "class").groupBy("bucket").agg(F.max(F.struct("degree", "class", "n_shingles")).alias("top"))
    centres = settled(centres.select("bucket", F.col("top.class").alias("centre"), F.col("top.n_shingles").alias("centre_shingles")))
    others = members.join(centres, "bucket").where("class <> centre")
    stars = others.where(sizes_fit("n_shingles", "centre_shingles", similarity)).select(F.col("centre").alias("bucket"), "class", F.col("class").alias("component"), "n_shingles")
    seekers = centres.select(F.col("centre").alias("bucket"), F.col("centre").alias("class"), F.col("centre").alias("component"), F.col("centre_shingles").alias("n_shingles"))
    links = _compared(seekers.distinct(), stars.distinct(), classes, histograms, keyed, words, similarity)

    component = connected_components(links).withColumnRenamed("node", "class")
    # The centres have met every text of their groups; only the others may still have partners among each other.
    others = settled(others.join(component, "class", "left").select("bucket", "class", "n_shingles", F.coalesce("component", "class").alias("component")))
    parts = others.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
    still = others.join(parts.where("parts > 1").select("bucket", F.col("top.component").alias("largest")), "bucket")
    more = _compared(still.where("component <> largest").drop("largest"), still.drop("largest"), classes, histograms, keyed, words, similarity)
    component = connected_components(links.unionByName(more)).withColumnRenamed("node", "class")

    placed = classes.select("class", "first_id").join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    placed = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("class", "component_id")
    # Wordless rows spread over their own ids instead of meeting in one null key.
    joined = rows.where("class is not null").select("doc_id", "n_shingles", "class").join(placed, "class").select("doc_id", "n_shingles", "component_id")
    return joined.unionByName(rows.where("class is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
