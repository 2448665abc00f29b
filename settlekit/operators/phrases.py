"""Token-sequence phrase matching of catalog names inside sales-report titles.

Texts and phrases are tokenised the same way (letter/digit runs, every other
non-blank character alone). Instead of pairing each title with every phrase,
each title gives one row per token. Rows whose token begins a phrase of the
tenant meet the lengths of just those phrases; the token sequences of these
lengths are then equi-joined with the phrases. Rows grow with the titles'
tokens, not with the number or the lengths of the phrases, and a row carries
no more tokens than the longest phrase has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import tokens

_SEP = "\u0001"


def phrase_matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``texts(tenant_id, text)`` x ``phrases(tenant_id, phrase)`` -> (tenant_id, text, phrase, start, span)."""
    p = (phrases.distinct().withColumn("ptok", tokens(F.col("phrase")))
         .withColumn("n", F.size("ptok")).where(F.col("n") > 0))
    longest = p.agg(F.max("n")).scalar()
    lengths = p.groupBy("tenant_id", F.get("ptok", F.lit(0)).alias("first")).agg(F.collect_set("n").alias("lengths"))
    named = p.select("tenant_id", "n", F.array_join("ptok", _SEP).alias("key"), "phrase")

    starts = (texts.distinct().withColumn("tok", tokens(F.col("text")))
              .select("tenant_id", "text", "tok", F.posexplode("tok").alias("start", "first"))
              .withColumn("tok", F.slice("tok", F.col("start") + 1, longest)))
    grams = (starts.join(lengths, ["tenant_id", "first"]).withColumn("n", F.explode("lengths"))
             .where(F.size("tok") >= F.col("n")).withColumn("span", F.slice("tok", F.lit(1), F.col("n")))
             .withColumn("key", F.array_join("span", _SEP)))
    return grams.join(named, ["tenant_id", "n", "key"]).select(
        "tenant_id", "text", "phrase", "start", F.array_join("span", " ").alias("span"))
