"""A document quality classifier: averaged subword embeddings with a softmax output.

Words, word pairs and runs of three bytes are hashed into a table of learned
vectors. A document is the mean of its vectors, and a softmax layer turns that
into the chance of good quality. Training is stochastic gradient descent in
numpy on a bounded sample of labelled documents; every document is then scored
in full. As all steps but the last are linear, the trained model is one number
per table row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.arrays import VISIBLE, gram_hashes, slice_words, text_slices

BUCKETS = 1 << 16
TRAINING_DOCUMENTS = 4000
WIDTH = 8
EPOCHS = 6
RATE = 0.3


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Table rows of each text's words, word pairs and three-byte runs, with repeats."""
    for (row, end, words, bounds), (_, _, data, offsets) in zip(slice_words(column, VISIBLE), text_slices(column)):
        single = (words & np.uint64(BUCKETS - 1)).astype(np.int32)
        pairs = (gram_hashes(words, 2) & np.uint64(BUCKETS - 1)).astype(np.int32)
        codes = data.astype(np.uint32)
        runs = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
        runs = ((runs * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
        for i in range(end - row):
            low, high, first, last = bounds[i], bounds[i + 1], offsets[i], offsets[i + 1]
            yield np.concatenate([single[low:high], pairs[low : max(low, high - 1)], runs[first : max(first, last - 2)]])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(f, return_counts=True) for f in text_features(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array([f for f, _ in found], pa.list_(pa.int32())), pa.array([(c / c.sum()).astype(np.float32) if len(c) else c.astype(np.float32) for _, c in found], pa.list_(pa.float32()))],
            names=["label", "rows", "shares"],
        )


def train(rows: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Per table row its pull towards label 1, and the pull of no text at all."""
    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = random.normal(0, 0.1, (2, WIDTH)).astype(np.float32)
    prior = np.log((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)).astype(np.float32)
    for epoch in range(EPOCHS):
        for i in random.permutation(len(labels)):
            hidden = shares[i] @ vectors[rows[i]]
            scores = np.exp(output @ hidden + prior)
            error = scores / scores.sum()
            error[labels[i]] -= 1
            step = RATE * (1 - epoch / EPOCHS)
            back = error @ output
            output -= step * np.outer(error, hidden)
            # A row's share of the mean is small, so the vectors take longer steps.
            vectors[rows[i]] -= step * 20 * shares[i][:, None] * back
    return vectors @ (output[1] - output[0]), float(prior[1] - prior[0])


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of `documents` (doc_id, text) as `labels` (doc_id, quality) marks them.

    Learns only from labelled documents outside `held_out`, a boolean Column
    over doc_id, and from at most TRAINING_DOCUMENTS of them, picked by a hash
    of the id. Returns one row per document: doc_id, held_out, score (chance of
    label 1) and predicted (1 from a score of 0.5). Only the text decides the
    score. A null or empty text gets the share of label 1 in training. Labels that
    are null are ignored, contradicting ones of an id count by their majority.
    Without labels all scores are 0.5.
    """
    spark = documents.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    marked = labels.where("doc_id is not null and quality is not null").where(~held)
    marked = marked.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    table = known.mapInArrow(_counted, "label int, rows array<int>, shares array<float>").toArrow()
    shared = spark.sparkContext.broadcast(train(*([np.asarray(v.values) for v in table[c]] for c in ("rows", "shares")), table["label"].to_numpy()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pull, prior = shared.value
        for batch in batches:
            means = np.array([pull[f].mean() if len(f) else 0.0 for f in text_features(batch["text"])], dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(1 / (1 + np.exp(-means - prior)))], names=["doc_id", "held_out", "score"])

    rows = documents.select("doc_id", held.alias("held_out"), "text")
    scored = rows.mapInArrow(score, f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
