"""Token totals for every context limit from one exact length histogram."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space too long for the pattern's lookahead; the characters are those that `\s` means in it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANKS = re.compile(f"(?<![{_BLANK}])[{_BLANK}]{{10000,}}")


def token_count(text: str, words, pieces) -> int:
    """Tokens of `text` under the encoding `words`.

    The pattern makes a run of white space one piece, except for its last
    character where text follows. `pieces`, the same vocabulary without a
    pattern, encodes such a piece where the run is long.
    """
    total, at = 0, 0
    for run in LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
        end = run.end() - (run.end() < len(text))
        total += len(words.encode_ordinary(text[at : run.start()])) + len(pieces.encode_ordinary(text[run.start() : end]))
        at = end
    return total + len(words.encode_ordinary(text[at:]))


def _lengths(file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(SparkFiles.get(file), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        words, pieces = (tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (PATTERN, r"[\s\S]+"))
        for batch in batches:
            lengths = np.array([token_count(t.as_py() or "", words, pieces) for t in batch["text"]], dtype=np.int64)
            found, documents = np.unique(lengths, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(documents)], names=["n_tokens", "documents"])

    return run


def length_histogram(documents: DataFrame, ranks_path: str) -> DataFrame:
    """How many texts of `documents` encode to each number of tokens: n_tokens, documents.

    Every row counts, repeated ones too. A null text has no tokens. `ranks_path`
    names a byte-pair vocabulary as lines of base64 token and rank.
    """
    documents.sparkSession.sparkContext.addFile(ranks_path)
    lengths = documents.select("text").mapInArrow(_lengths(ranks_path.rsplit("/", 1)[-1]), "n_tokens long, documents long")
    return lengths.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each document length means as a context limit.

    Returns, per n_tokens in `histogram`: documents (of that length),
    documents_longer, share_within (of all documents, those not longer: the
    limit is that quantile), tokens_within (total of the documents not longer)
    and tokens_truncated (total if every document is cut to the limit). Between two
    listed limits, tokens_truncated grows by documents_longer per token. The
    table has a row per distinct length, so one task orders it.
    """
    within = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        histogram.withColumn("up_to", F.sum("documents").over(within))
        .withColumn("tokens_within", F.sum(F.col("documents") * F.col("n_tokens")).over(within))
        .withColumn("documents_longer", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .select(
            "n_tokens", "documents", "documents_longer", (F.col("up_to") / (F.col("up_to") + F.col("documents_longer"))).alias("share_within"),
            "tokens_within", (F.col("tokens_within") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_truncated"),
        )
    )
