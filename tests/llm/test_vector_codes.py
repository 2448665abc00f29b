"""Vector codes against plain k-means that compares every part with every entry."""

import math

import numpy as np

from settlekit.llm.vector_codes import compress_vectors, nearest_entries, restore_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, home string"


def plain_codes(rows, positions=8, entries=16, rounds=6):
    rows = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    if not rows:
        return [], []
    width = len(rows[0][1]) // positions
    first = {i: v for i, v, _ in sorted(rows, key=lambda r: (r[0], r[1]), reverse=True)}
    start = [first[i] for i in sorted(first)[:entries]]
    books = [[v[p * width : (p + 1) * width] for v in start] for p in range(positions)]

    def assigned():
        for vec_id, v, label in rows:
            found = [min((sum((a - b) ** 2 for a, b in zip(v[p * width :], entry)), at) for at, entry in enumerate(books[p])) for p in range(positions)]
            yield vec_id, label, v, [at for _, at in found], sum(d for d, _ in found)

    for _ in range(rounds):
        members = {}
        for _, _, v, code, _ in assigned():
            for p, at in enumerate(code):
                members.setdefault((p, at), []).append(v[p * width : (p + 1) * width])
        for (p, at), parts in members.items():
            books[p][at] = [sum(column) // len(parts) for column in zip(*parts)]
    return sorted((i, label or -1, "".join(f"{at:02x}" for at in code), error) for i, label, _, code, error in assigned()), books


def found_codes(spark, rows):
    result = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    return sorted((r.vec_id, r.label or -1, r.code, r.error) for r in result.codes.collect()), result


def vectors(rng, count, length=16, step=64):
    """Made-up vectors on a coarse grid, so that many parts lie equally far from two entries."""
    return [[rng.randint(-6, 6) * step / 4096 for _ in range(length)] for _ in range(count)]


def test_codes_match_plain_k_means(spark, rng):
    rows = [(i * 3, v, rng.choice([1, 2, None]), "x") for i, v in enumerate(vectors(rng, 400) + vectors(rng, 300, step=1))]
    rows += [rows[0], rows[0], rows[5]] + [(5000 + i, rows[7][1], 3, "copy") for i in range(300)]
    rows += [(1, None, 1, None), (2, [], 1, None), (4, [None] * 16, 1, None), (5, [float("nan")] * 16, 1, None), (7, [float("inf")] * 16, 1, None)]
    expected, books = plain_codes(rows)
    found, result = found_codes(spark, rows)
    assert found == expected
    assert result.codebooks.tolist() == books


def test_few_or_no_vectors(spark, rng):
    few = [(i, v, None, None) for i, v in enumerate(vectors(rng, 3))]
    assert found_codes(spark, few)[0] == plain_codes(few)[0]
    assert found_codes(spark, [(1, None, 1, None)])[0] == found_codes(spark, [])[0] == []


def test_rows_without_id_are_coded_and_other_lengths_left_out(spark, rng):
    rows = [(None, v, 1, None) for v in vectors(rng, 30)] + [(9, [0.5] * 16, 1, None), (10, [0.5] * 24, 1, None)]
    codes = compress_vectors(spark.createDataFrame(rows, SCHEMA)).codes.collect()
    assert len(codes) == 31 and sum(r.vec_id is None for r in codes) == 30


def test_restored_vectors_are_as_far_away_as_the_error_says(spark, rng):
    rows = [(i, v, 1, None) for i, v in enumerate(vectors(rng, 100, length=13))]
    result = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    errors = {r.vec_id: r.error for r in result.codes.collect()}
    for row in restore_vectors(result.codes, result.codebooks).collect():
        padded = np.array([*rows[row.vec_id][1], 0, 0, 0])
        assert round(float((((np.array(row.embedding) - padded) * 4096) ** 2).sum())) == errors[row.vec_id]


def test_any_home_gives_the_nearest_entry():
    random = np.random.default_rng(3)
    parts, entries = random.integers(-4, 5, (2000, 3)), random.integers(-4, 5, (16, 3))
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, distance = nearest_entries(parts, random.integers(0, 16, 2000), entries)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
