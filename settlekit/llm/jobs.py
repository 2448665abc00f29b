"""The corpus operators applied to a folder of tables (`documents`, `pages`, `embeddings`, ...)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.decontamination import find_contamination
from settlekit.llm.filter_audit import audit_filters
from settlekit.llm.language_model import score_texts
from settlekit.llm.lineage import settled
from settlekit.llm.near_duplicates import near_duplicates
from settlekit.llm.ngram_join import join_similar
from settlekit.llm.page_text import extract_main_text
from settlekit.llm.pieces import encode_and_decode
from settlekit.llm.quality import score_quality
from settlekit.llm.repeated_passages import remove_repeated_passages
from settlekit.llm.token_counts import context_totals, length_histogram
from settlekit.llm.url_filter import judge_urls
from settlekit.llm.vector_codes import compress_vectors
from settlekit.llm.vector_search import nearest_neighbours
from settlekit.sources.tables import table_path

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(file: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def id_remainder(divisor: int) -> Column:
    """A stable split of documents: the checksum of doc_id as text modulo `divisor`; no id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def piece_ids(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text that they decode to."""
    return encode_and_decode(table(spark, folder, "documents"), model_path or vocabulary("piece_bpe_32k.model"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=3, similarity=(85, 100))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by host rules and learned URL features."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    spans = F.coalesce("spans", F.array())
    # A removed passage may cut a character; its remaining bytes show as a replacement character in the text.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        text.alias("text"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, taught by two thirds of the labels."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), id_remainder(3) == 1)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a byte model taught by six sevenths of them."""
    return score_texts(table(spark, folder, "documents"), id_remainder(7) == 2)


def tokens_by_context_limit(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return context_totals(length_histogram(table(spark, folder, "documents"), ranks_path or vocabulary("byte_bpe_multi_50k.tiktoken")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of eight entries, with the error by vector and by label, and a checksum of the codebooks."""
    result = compress_vectors(table(spark, folder, "embeddings"))
    codes = settled(result.codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, result.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their five-word n-grams."""
    return join_similar(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five common corpus filters remove, keep and lose in all orders, by language."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
