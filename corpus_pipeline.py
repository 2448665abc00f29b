"""A corpus pipeline: from raw documents to piece ids of clean, unrepeated text.

Each stage takes the documents that the one before it kept and returns the
documents that it keeps, with the same columns; the last returns piece ids. A row is
identified by its doc_id and text, so documents without an id or with a
repeated one are treated like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.decontamination import find_contamination
from settlekit.llm.jobs import table, vocabulary
from settlekit.llm.near_duplicates import near_duplicates
from settlekit.llm.pieces import encode_and_decode
from settlekit.llm.quality import score_quality
from settlekit.llm.repeated_passages import remove_repeated_wording
from settlekit.session import new_run_dir

#: Passages of at least so many words may occur only once.
PASSAGE_WORDS = 51


def _keyed(docs: DataFrame) -> DataFrame:
    """Add `row`, which orders and identifies rows by doc_id and text."""
    return docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text")))


def _texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("row").alias("doc_id"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    keyed = _keyed(docs)
    labels = table(spark, sf_dir, "labels")
    marked = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text")).join(labels.select("doc_id", "quality"), "doc_id")
    scored = score_quality(_texts(keyed), marked.select(F.struct("doc_id", "text").alias("doc_id"), "quality"), F.lit(False))
    rejected = scored.where("predicted = 0").select(F.col("doc_id").alias("row"))
    return keyed.join(rejected, "row", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    keyed = _keyed(docs)
    kept = near_duplicates(_texts(keyed)).where("kept").select(F.col("doc_id").alias("row"))
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once out of the texts; every document stays."""
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    # The other columns travel as the identity of each text, so no join has to bring them back.
    identity = F.struct(*(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(others)))
    cut = remove_repeated_wording(docs.select(identity.alias("doc_id"), "text"), PASSAGE_WORDS)
    text = F.decode("kept", "UTF-8")
    made = {"text": text, "n_chars": F.length(text).cast("long")} | {name: F.col(f"doc_id.c{i}") for i, name in enumerate(others)}
    return cut.select(*(made[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    keyed = _keyed(docs)
    found = find_contamination(_texts(keyed), table(spark, sf_dir, "benchmark"))
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids, with the text that they decode to."""
    return encode_and_decode(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written to the shared folder and read back."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
