"""Encoders against the tokenizer libraries, decoding round trips and totals by hand."""

import base64
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from settlekit.llm.pieces import Pieces, decode_pieces, encode_and_decode, encode_texts
from settlekit.llm.token_counts import PATTERN, context_totals, length_histogram, token_count

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no vocabularies")
ODD = [None, "", " ", "   ", "a", "\n\n", " lead and trail ", "tab\tand  many     blanks", "日本語 ✓ 🙂🙂", "ﬁ É\u0000x", "x" * 3000, "aaaa aaaaa\n aaaaaa", "▁ mark"]


@needs_vocabulary
def test_pieces_equal_the_library_and_decode_back(spark, prose):
    import sentencepiece

    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text")
    extra = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate([*ODD, prose(20000)])], "doc_id long, text string")
    rows = documents.unionByName(extra).withColumn("ids", F.lit(1))
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = sorted((r.doc_id or 0, model.encode(r.text) if r.text else []) for r in rows.collect())
    decoded = decode_pieces(encode_texts(rows, MODEL), MODEL).collect()
    assert sorted((r.doc_id or 0, r.ids) for r in decoded) == expected
    assert all(r.decoded == model.decode(r.ids) and r.n_pieces == len(r.ids) for r in decoded)
    at_once = encode_and_decode(rows, MODEL)
    assert sorted(map(str, at_once.collect())) == sorted(map(str, decoded))
    assert encode_and_decode(rows.limit(0), MODEL).collect() == []


def test_log_probabilities_take_the_best_segmentation(rng):
    # A made-up vocabulary with random scores.
    pieces = {"".join(rng.choice("abc") for _ in range(n)): 0.0 for n in (1, 1, 1, 2, 2, 2, 3, 3, 4)} | dict.fromkeys("abc", 0.0)
    pieces = {p: (i + 1, -rng.random() * 9 - 0.01) for i, p in enumerate(sorted(pieces))}
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(200)})
    for word, ids in zip(words, Pieces(pieces, [], 0, by_rank=False).encode_sorted(words)):
        score = {i: s for i, s in pieces.values()}
        splits = (
            [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))] for n in range(len(word)) for cuts in combinations(range(1, len(word)), n)
        )
        best = max(sum(pieces[p][1] for p in split) for split in splits if all(p in pieces for p in split))
        assert abs(sum(score[i] for i in ids) - best) < 1e-9


@needs_vocabulary
def test_totals_for_every_limit(spark, prose):
    import tiktoken

    texts = [*ODD, *(prose(n) for n in (1, 5, 5, 40, 3000))]
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths = [len(encoding.encode_ordinary(t or "")) for t in texts]
    got = context_totals(length_histogram(spark.createDataFrame([(t, 1) for t in texts], "text string, documents int"), RANKS)).collect()
    assert {r.n_tokens for r in got} == set(lengths)
    for r in got:
        assert r.documents == lengths.count(r.n_tokens) and r.documents_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths) and r.tokens_within == sum(n for n in lengths if n <= r.n_tokens)
        assert abs(r.share_within - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12
    assert context_totals(length_histogram(spark.createDataFrame([], "text string"), RANKS)).count() == 0


@needs_vocabulary
def test_long_blanks_count_like_short_ones(spark):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, open(RANKS, "rb"))}
    words, pieces = (tiktoken.Encoding("x", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, r"[\s\S]+"))
    for blanks in (" " * 10_000, " " * 30_001, "\n \t" * 7000, "\u3000" * 12_000 + "\n"):
        for text in (blanks, f"one{blanks}two", f"{blanks}. {blanks}", f"a\x1c{blanks}\x1cb", f"é {blanks}7"):
            assert token_count(text, words, pieces) == len(words.encode_ordinary(text))
    documents = spark.createDataFrame([("a" + " " * 1_500_000 + "b",)], "text string")
    assert length_histogram(documents, RANKS).count() == 1
