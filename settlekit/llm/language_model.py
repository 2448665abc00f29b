"""Scoring texts with a context-tree mixture over bytes.

Every byte is predicted bit by bit. For each run of up to five preceding bytes
a Krichevsky-Trofimov estimator holds how often each bit was 0 or 1, and the
context-tree weights say how far longer contexts explained the training texts
better than shorter ones.

All nodes count. The distinct runs of six bytes are a table, and a task computes
the nodes of those that have the two bytes before the last in common. Only the
nodes of the two shortest context lengths, at most 65,790, are summed over all
tasks and shared. Texts are scored in blocks: the distinct runs of a block are
joined with their scores and meet its texts again.

A word-frequency score with add-one smoothing is returned beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.arrays import VISIBLE, Tally, mix, slice_words, text_slices, whole_groups
from settlekit.llm.lineage import settled

DEPTH = 5
#: Bytes of text that are scored together.
BLOCK_BYTES = 1 << 25
COMMON_WORDS = 1 << 17
_EDGE = 255
_MEMO = 1 << 21
END_OF_TEXT = np.uint64(0x1F3D5B79A2C4E687)


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and every text's end, each with the DEPTH bytes before it, packed into integers.

    Returns them in text order with the index of each text's first one. The
    byte 255, which UTF-8 never uses, stands before the start and for the end.
    """
    texts = len(offsets) - 1
    lengths = np.diff(offsets)
    padded = np.full(len(data) + (DEPTH + 1) * texts, _EDGE, dtype=np.uint8)
    owner = np.repeat(np.arange(texts), lengths)
    padded[np.arange(len(data)) + DEPTH + (DEPTH + 1) * owner] = data
    grams = np.zeros(len(padded) - DEPTH if texts else 0, dtype=np.uint64)
    for place in range(DEPTH + 1):
        grams <<= np.uint64(8)
        grams |= padded[place : place + len(grams)]
    real = np.ones(len(grams), dtype=bool)
    bounds = offsets + np.arange(texts + 1)
    for place in range(DEPTH):
        gaps = offsets[1:-1] + (DEPTH + 1) * np.arange(1, texts) - DEPTH + place
        real[gaps] = False
    return grams[real], bounds


def next_bits(grams: np.ndarray, bit: int) -> np.ndarray:
    return (grams >> np.uint64(7 - bit)) & np.uint64(1) > 0


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts in training texts of words (kind 0) and of byte grams (kind 1), and 0 for the grams of other texts (kind 2), merged within the task."""
    tallies = [Tally(), Tally(), Tally()]

    def out(final: bool) -> Iterator[pa.RecordBatch]:
        for kind, tally in enumerate(tallies):
            if taken := tally.take(final):
                for at in range(0, len(taken[0]), 1 << 17):
                    keys, counts = (x[at : at + (1 << 17)] for x in taken)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), min(kind, 1), np.int32)), pa.array(keys.view(np.int64)), pa.array(counts * (kind < 2))], names=["kind", "key", "n"]
                    )

    for batch in batches:
        train = batch.filter(pc.invert(batch["held_out"]))
        for row, end, words, _ in slice_words(train["text"], VISIBLE):
            tallies[0].add(np.append(words, np.full(end - row, END_OF_TEXT)))
        for kind, part in ((1, train), (2, batch.filter(batch["held_out"]))):
            for _, _, data, offsets in text_slices(part["text"]):
                tallies[kind].add(byte_grams(data, offsets)[0])
        yield from out(False)
    yield from out(True)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _estimate(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-probability of the counted bits under one Krichevsky-Trofimov estimator."""
    return _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - _log_gamma(total + 1) - math.log(math.pi)


def _weighted(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the bits under a node and all below it, and the node's own weight in it."""
    both = np.logaddexp(own, below) - math.log(2)
    return both, np.exp(np.minimum(0, own - math.log(2) - both))


def _mixed(one: np.ndarray, known: np.ndarray, ones: np.ndarray, total: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the chance of a 1 from longer contexts with that of the next shorter one."""
    weight = np.where(known, weight, 1)
    return np.where(total > 0, weight * (ones + 0.5) / (total + 1) + (1 - weight) * one, one), known | (total > 0)


def subtrees(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per bit, what contexts of two and more bytes say about distinct grams.

    Yields, in the order of `grams`, the chance that the bit is 1, whether any such
    context was seen and the node one byte above; then, for each node with two bytes
    of context, the node above it, its log-probability, ones and total. All grams
    with the same two bytes before the last must be given together.
    """
    # The nearest byte comes first, so that a shorter context is a prefix.
    keys = grams & np.uint64(255)
    for place in range(1, DEPTH + 1):
        keys |= (grams >> np.uint64(8 * place) & np.uint64(255)) << np.uint64(8 * (DEPTH + 1 - place))
    levels, held = [], counts.astype(float)
    for depth in range(DEPTH, 1, -1):
        keys, up = np.unique(keys, return_inverse=True)
        held = np.bincount(up, held, len(keys))
        levels.append((keys, up, held))
        keys = keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)
    for bit in range(8):
        one, known = np.full(len(grams), 0.5), np.zeros(len(grams), dtype=bool)
        place, below = np.arange(len(grams)), None
        for keys, up, held in levels:
            node = keys >> np.uint64(8 - bit)
            first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(node))))
            total, ones = np.add.reduceat(held, first), np.add.reduceat(held * next_bits(keys, bit), first)
            own = _estimate(ones, total)
            if below is None:
                both, weight = own, np.ones(len(own))
            else:
                both, weight = _weighted(own, np.bincount(owner[up[below[0]]], below[1], len(first)))
            below = first, both
            place = up[place]
            at = owner[place]
            one, known = _mixed(one, known, ones[at], total[at], weight[at])
        above = (keys >> np.uint64(16) << np.uint64(8) | np.uint64(1 << bit) | (keys & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64)
        yield one, known, above[place], above[first], both, ones, total


def _tops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for the nodes with one byte of context."""
    sums = np.zeros((3, 1 << 16))
    for table, _ in whole_groups(batches, ["near"]):
        for *_, above, both, ones, total in subtrees(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()):
            for row, values in zip(sums, (both, ones, total)):
                row += np.bincount(above, values, 1 << 16)
    seen = np.flatnonzero(sums[2])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *sums[:, seen])], names=["node", "below", "ones", "total"])


def top_levels(node: np.ndarray, *sums: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ones, totals and weights of all nodes with one byte of context and with none."""
    below, ones, total = (np.bincount(node, x, 1 << 16) for x in sums)
    levels = []
    for _ in range(2):
        both, weight = _weighted(_estimate(ones, total), below)
        levels.append((ones, total, weight))
        below, ones, total = (x.reshape(-1, 256).sum(axis=0) for x in (both, ones, total))
    return levels


def gram_scores(grams: np.ndarray, counts: np.ndarray, top: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Natural log-probabilities of the last bytes of distinct grams; for what must be given together see `subtrees`."""
    score = np.zeros(len(grams))
    for bit, (one, known, above, *_) in enumerate(subtrees(grams, counts)):
        for ones, total, weight in top:
            at = above & (len(ones) - 1)
            one, known = _mixed(one, known, ones[at], total[at], weight[at])
        score += np.log(np.where(next_bits(grams, bit), one, 1 - one))
    return score


def _scored(top: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["near"]):
            keys = table["key"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(gram_scores(keys.view(np.uint64), table["n"].to_numpy(), top))], names=["gram", "value"])

    return run


def _by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of the batches that belong to one block each; the rows are sorted by block."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high > low:
                yield int(blocks[low]), batch.slice(low, high - low)


def _block_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct grams of each block."""
    for block, parts in groupby(_by_block(batches), key=lambda x: x[0]):
        tally = Tally()
        for _, part in parts:
            for _, _, data, offsets in text_slices(part["text"]):
                tally.add(byte_grams(data, offsets)[0])
        keys = tally.take(final=True)[0].view(np.int64)
        for at in range(0, len(keys), 1 << 17):
            some = keys[at : at + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block, np.int32)), pa.array(some)], names=["block", "gram"])


class Scores:
    """Scores of the distinct grams of a block, given in ascending order; most are found by their hash."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.grams, self.values = grams, values
        self._places = np.zeros(_MEMO, dtype=np.int32)
        self._places[self._slots(grams)] = np.arange(len(grams))

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (mix(grams) & np.uint64(_MEMO - 1)).astype(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        places = self._places[self._slots(grams)]
        missed = np.flatnonzero(self.grams[places] != grams)
        places[missed] = np.searchsorted(self.grams, grams[missed])
        return self.values[places]


def score_texts(documents: DataFrame, held_out) -> DataFrame:
    """Score all `documents` (doc_id, text) with what those outside `held_out` teach.

    `held_out` is a boolean Column over the documents. Returns one row per
    document: doc_id, held_out, n_tokens (words split at ASCII white space, A-Z
    lower-cased, and one end), n_known (tokens that occur in training texts),
    train_tokens, base_score (log10 probability by word frequencies with
    add-one smoothing) and score (log10 probability of the text's bytes and end
    under the context-tree model). A null text counts as empty. Repeated rows
    are scored one by one. Without training texts every bit has probability
    one half.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = settled(rows.select("text", "held_out").mapInArrow(_counted, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counted.where("kind = 0").select(F.col("key").alias("word"), F.col("n").alias("seen"))
    total, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    # At most COMMON_WORDS rows; all other words are looked up by a join.
    common = words.orderBy(F.desc("seen"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    near = F.expr("key & 16776960").alias("near")
    grams = counted.where("kind = 1").select(near, "key", "n").repartition("near").sortWithinPartitions("near")
    tops = grams.mapInArrow(_tops, "node long, below double, ones double, total double").groupBy("node").agg(*(F.sum(c).alias(c) for c in ("below", "ones", "total"))).toArrow()
    scores = grams.mapInArrow(_scored(top_levels(*(tops[c].to_numpy() for c in ("node", "below", "ones", "total")))), "gram long, value double")

    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int"))
    # Read twice in this form, so that Spark moves the texts to their blocks only once.
    blocks = rows.repartition("block")
    asked = blocks.sortWithinPartitions("block").mapInArrow(_block_grams, "block int, gram long")
    answered = asked.join(scores, "gram").select("block", "gram", F.col("value").cast("float").alias("value"))
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(), common["seen"].to_numpy()))
    floor = math.log10(total + distinct + 1)

    def scan(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores of one block's texts."""
        known, seen = shared.value
        gain = np.append(np.log10(seen + 1.0), 0)
        answers = answers.sort_by("gram")
        scorer = Scores(answers["gram"].to_numpy().view(np.uint64), answers["value"].to_numpy())
        scanned = []
        for batch in texts.to_batches():
            tokens, found, base, scores, rare = [], [], [], [], []
            for row, end, words, bounds in slice_words(batch["text"], VISIBLE):
                ends = bounds + np.arange(end - row + 1)
                all_tokens = np.insert(words, bounds[1:], END_OF_TEXT)
                at = np.searchsorted(known.view(np.int64), all_tokens.view(np.int64))
                hit = np.append(known, 0)[at].view(np.int64) == all_tokens.view(np.int64)
                hit &= at < len(known)
                tokens.append(np.diff(ends))
                found.append(np.add.reduceat(hit, ends[:-1], dtype=np.int64))
                base.append(np.add.reduceat(np.where(hit, gain[at], 0), ends[:-1]))
                owner = np.repeat(np.arange(end - row), np.diff(ends))[~hit]
                rare.append((np.bincount(owner, minlength=end - row), all_tokens[~hit].view(np.int64)))
            for _, _, data, offsets in text_slices(batch["text"]):
                grams, bounds = byte_grams(data, offsets)
                scores.append(np.add.reduceat(scorer(grams), bounds[:-1], dtype=np.float64) / math.log(10))
            if batch.num_rows:
                tokens_all = np.concatenate(tokens)
                sizes = np.concatenate([r[0] for r in rare])
                values = np.concatenate([r[1] for r in rare])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()),
                    pa.array(values, pa.int64()),
                )
                scanned.append(pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["held_out"], pa.array(tokens_all), pa.array(np.concatenate(found)),
                     pa.array(np.concatenate(base)), pa.array(np.concatenate(scores)), lists],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
                ))
        return pa.Table.from_batches(scanned)

    shape = f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"
    together = blocks.groupBy("block").cogroup(answered.groupBy("block"))
    scanned = settled(together.applyInArrow(scan, shape).withColumn("row", F.monotonically_increasing_id()))
    rare = scanned.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("seen") + 1)).alias("gain"))
    return scanned.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * F.lit(floor)).alias("base_score"), "score",
    )
