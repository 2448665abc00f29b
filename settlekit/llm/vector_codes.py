"""Vectors compressed to short codes, by exact k-means on each of their parts.

Every vector is cut into equal parts, and every part position has a codebook of
a few entries. Assignment uses balls instead of comparing each part with each
entry. A part is first measured against its home entry, the one that it chose
at the start. By the triangle inequality an entry can only be as near if it lies
within twice that distance of the home entry, so

* entries beyond twice the ball's radius (its farthest part) are no neighbours,
* parts in the stable core, nearer than half way to the nearest neighbour, stay,
* the ring between half ways k and k+1 has just the k nearest neighbours as
  candidates.

All tests and distances are in whole numbers, so they lose no tie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.lineage import settled

#: Whole components up to this size keep all squared distances within 64 bits.
LARGEST_COMPONENT = 1 << 26
_STEP_ROWS = 1 << 14


class VectorCodes(NamedTuple):
    codes: DataFrame  #: vec_id, label, code, error
    codebooks: np.ndarray  #: whole components by part, entry and place within the part


def whole_components(vectors: pa.Array, scale: int, positions: int) -> np.ndarray:
    """floor(scale * component) of equally long vectors, by vector, part and place within the part."""
    flat = np.floor(np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64) * scale)
    if np.abs(flat).max() > LARGEST_COMPONENT:
        raise ValueError(f"a vector component is beyond {LARGEST_COMPONENT / scale}; use a smaller scale")
    whole = flat.astype(np.int64).reshape(len(vectors), -1)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % positions)))
    return whole.reshape(len(vectors), positions, -1)


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def nearest_entries(parts: np.ndarray, home: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of `entries` to each of `parts` and its squared distance; ties go to the lower index.

    `home` is any first guess; the closer it is, the fewer distances are computed.
    """
    best, distance = home.copy(), squared(parts - entries[home])
    order = np.argsort(home, kind="stable")
    bounds = np.searchsorted(home[order], np.arange(len(entries) + 1))
    for entry, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if start == end:
            continue
        ball = order[start:end]
        apart = squared(entries - entries[entry])
        others = np.argsort(apart, kind="stable")
        others = others[others != entry]
        reach = 4 * distance[ball]
        neighbours = others[apart[others] <= reach.max()]
        ring = np.searchsorted(apart[neighbours], reach, side="right")
        for rank, neighbour in enumerate(neighbours):
            members = ball[ring > rank]
            away = squared(parts[members] - entries[neighbour])
            nearer = (away < distance[members]) | ((away == distance[members]) & (neighbour < best[members]))
            best[members[nearer]], distance[members[nearer]] = neighbour, away[nearer]
    return best, distance


def _coded(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, parts, codes, squared distances) of slices of a batch; parts come first in the last three."""
    positions, _, width = codebooks.shape
    for at in range(0, batch.num_rows, _STEP_ROWS):
        rows = batch.slice(at, _STEP_ROWS)
        parts = np.frombuffer(b"".join(rows["whole"].to_pylist()), dtype=np.int64).reshape(rows.num_rows, positions, width).transpose(1, 0, 2)
        homes = np.frombuffer(b"".join(rows["home"].to_pylist()), dtype=np.uint8).reshape(rows.num_rows, positions).T.astype(np.int64)
        found = [nearest_entries(*one) for one in zip(parts, homes, codebooks)]
        yield rows, parts, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def _homes(codebooks: np.ndarray, scale: int):
    """Whole components, and each part's first entry; all start in the ball of entry 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = whole_components(batch["vector"], scale, len(codebooks))
            start = np.zeros(len(whole), dtype=np.int64)
            codes = np.array([nearest_entries(whole[:, position], start, entries)[0] for position, entries in enumerate(codebooks)], dtype=np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], pa.array([row.tobytes() for row in whole], pa.binary()), pa.array([row.tobytes() for row in codes], pa.binary())],
                names=["id", "label", "whole", "home"],
            )

    return run


def _sums(codebooks: np.ndarray):
    """Per task: how many parts each entry has, and their sums by component."""
    positions, count, _ = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, used = np.zeros(codebooks.shape, dtype=np.int64), np.zeros((positions, count), dtype=np.int64)
            for _, parts, codes, _ in _coded(batch, codebooks):
                for position, entry in np.ndindex(positions, count):
                    chosen = codes[position] == entry
                    sums[position, entry] += parts[position, chosen].sum(axis=0)
                    used[position, entry] += chosen.sum()
            position, entry = np.nonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(used[position, entry]), pa.array(list(sums[position, entry]), pa.list_(pa.int64()))],
                names=["position", "entry", "used", "sums"],
            )

    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, distances in _coded(batch, codebooks):
                texts = [row.tobytes().hex() for row in codes.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([rows["id"], rows["label"], pa.array(texts, pa.string()), pa.array(distances.sum(axis=0))], names=["id", "label", "code", "error"])

    return run


def moved_entries(homes: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the floored mean of its parts; unused ones stay."""
    width = codebooks.shape[2]
    # Sums over a whole corpus may pass 64 bits, so they are added up as decimals.
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"sum{i}") for i in range(width)]
    rows = homes.mapInArrow(_sums(codebooks), "position int, entry int, used long, sums array<long>").groupBy("position", "entry").agg(F.sum("used").alias("used"), *totals)
    moved = codebooks.copy()
    for row in rows.collect():
        moved[row.position, row.entry] = [int(row[f"sum{i}"]) // row.used for i in range(width)]
    return moved


def first_entries(vectors: DataFrame, positions: int, entries: int, scale: int) -> np.ndarray:
    """Codebooks from the parts of the vectors with the smallest ids, a missing id being the largest."""
    ids = [row.id for row in vectors.select("id").distinct().orderBy(F.col("id").asc_nulls_last()).limit(entries).collect()]
    if not ids:
        return np.zeros((positions, 0, 1), dtype=np.int64)
    wanted = F.col("id").isin([i for i in ids if i is not None]) | (F.col("id").isNull() & F.lit(None in ids))
    rows = vectors.where(wanted).groupBy("id").agg(F.min("vector").alias("vector")).orderBy(F.col("id").asc_nulls_last()).collect()
    whole = whole_components(pa.array([row.vector for row in rows], pa.list_(pa.float64())), scale, positions)
    return np.ascontiguousarray(whole.transpose(1, 0, 2))


def compress_vectors(embeddings: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> VectorCodes:
    """Code every vector of `embeddings` (vec_id, embedding, label) by the nearest codebook entry of each part.

    Components are used as floor(scale * x). The codebooks start from the
    vectors with the smallest ids (of several with one id, the smallest vector)
    and move `rounds` times to the floored means of the parts that chose them.
    A code is two hex digits per part; its error is the squared distance between
    the whole components and the chosen entries.

    Vectors that are null or empty, hold null or non-finite components, or are not as
    long as the one with the smallest id are left out. Where the length isn't a
    multiple of `positions`, zeros fill the last part. Repeated rows get a code
    each; rows without vec_id or label are coded like others.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    length = vectors.agg(F.coalesce(F.min_by(F.size("vector"), "id"), F.min(F.size("vector")))).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(length))
    codebooks = first_entries(vectors, positions, entries, scale)
    types = dict(vectors.dtypes)
    keys = f"id {types['id']}, label {types['label']}"
    homes = settled(vectors.mapInArrow(_homes(codebooks, scale), f"{keys}, whole binary, home binary"))
    for _ in range(rounds):
        codebooks = moved_entries(homes, codebooks)
    codes = homes.mapInArrow(_codes(codebooks), f"{keys}, code string, error long")
    return VectorCodes(codes.withColumnRenamed("id", "vec_id"), codebooks)


def restore_vectors(codes: DataFrame, codebooks: np.ndarray, scale: int = 4096) -> DataFrame:
    """(vec_id, embedding): the vectors that the codes stand for, without the zeros that filled the last part."""
    books = F.array(*[F.array(*[F.array(*[F.lit(float(x) / scale) for x in entry]) for entry in book]) for book in codebooks])
    parts = [books[i][F.conv(F.substring("code", 2 * i + 1, 2), 16, 10).cast("int")] for i in range(len(codebooks))]
    return codes.select("vec_id", F.concat(*parts).alias("embedding"))
