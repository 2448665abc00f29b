"""What each filter of a cleaning run removes, in every order the filters can be applied in.

Documents are reduced to counts of each combination of failed filters, by part
of the corpus. Those counts fill a tensor with one axis of length two (passed,
failed) per filter. The outcome of any step of any order is a contraction of
that tensor that takes "passed", "failed" or both along each axis, so the texts
are read once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.lineage import settled

MEASURES = ("documents", "good", "toxic")
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
PASSED, FAILED, BOTH = (1, 0), (0, 1), (1, 1)


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters that judge a text by itself: each is true where the text fails.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % of
    the characters are capital letters A-Z. D: holds a character of `#$%&*|`.
    """
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failures, documents, good, toxic): how many documents fail each combination of filters A to E.

    `failures` has bit i set if filter number i fails; E, the last, fails if a
    smaller doc_id has the same text. A document counts as good or toxic if any
    row of `labels` says so.
    """
    text = F.coalesce("text", F.lit(""))
    worded = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    failures = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(text_failures(F.col("text"), F.col("words")).values())), F.lit(0))
    facts = settled(worded.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failures.alias("failures")))

    # Repeated rows become one before the joins, so that no doc_id is a hot key.
    rows = facts.groupBy("doc_id", "digest", "part", "failures").agg(F.count("*").alias("n"))
    first = facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .groupBy("part", (F.col("failures") + F.when(copy, 16).otherwise(0)).alias("failures"))
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"))
    )


def contract(tensor: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of `tensor` (measure, then one axis per filter) for each row of `choices` (step, filter, passed/failed)."""
    filters = range(1, tensor.ndim)
    operands: list = [tensor, [0, *filters]]
    for axis in filters:
        operands += [choices[:, axis - 1], [tensor.ndim, axis]]
    return np.einsum(*operands, [tensor.ndim, 0])


def order_outcomes(tensor: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters `names` and step, from the counts of one part."""
    steps = [(order, step, order[step], order[:step]) for order in permutations(range(len(names))) for step in range(len(names))]

    def chosen(now: tuple[int, int], earlier: tuple[int, int], later: tuple[int, int]) -> np.ndarray:
        return contract(tensor, np.array([[now if f == this else earlier if f in before else later for f in range(len(names))] for _, _, this, before in steps]))

    removed = chosen(FAILED, PASSED, BOTH)
    out = pd.DataFrame({"filter_order": ["".join(names[f] for f in order) for order, *_ in steps], "step": [step + 1 for _, step, *_ in steps]})
    out["kept"] = chosen(PASSED, PASSED, BOTH)[:, 0]
    out["removed"], out["good_lost"], out["toxic_lost"] = removed.T
    out["redundant"] = chosen(FAILED, BOTH, BOTH)[:, 0] - out["removed"]
    out["unique_fails"] = chosen(FAILED, PASSED, PASSED)[:, 0]
    out["shapley"] = out.groupby([this for _, _, this, _ in steps])["removed"].transform("sum")
    return out


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How filters A to E act on `documents` (doc_id, text, lang) in all 120 orders.

    Returns one row per part (a language; null and '' are one), filter_order and
    step: documents kept after the step and removed by it, redundant (fail this
    filter, but an earlier one removed them), unique_fails (fail no other
    filter), good_lost and toxic_lost (removed here, by `labels`), and shapley
    (removed by this filter, summed over all orders). Zeros are included.

    A null text counts as empty. A row without doc_id is no copy of another one
    and has no labels; rows that repeat a doc_id with the same text aren't copies
    either. Other columns are ignored. Without documents there are no rows.
    """
    names = "ABCDE"

    def outcomes(cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(MEASURES), 1 << len(names)), dtype=np.int64)
        counts[:, cells["failures"]] = cells[list(MEASURES)].to_numpy().T
        # Bit 0 of a combination is its fastest axis, so the axes come out from last filter to first.
        tensor = counts.reshape(len(MEASURES), *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        return order_outcomes(tensor, names).assign(part=cells["part"].iloc[0])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in STEP_COLUMNS)
    return failure_counts(documents, labels).groupBy("part").applyInPandas(outcomes, schema)
