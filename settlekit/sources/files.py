"""File sources: statement CSVs and nested product JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Within one JSON document a closing bracket is never followed by an opening one without a comma.
_NEXT_DOCUMENT = r"(?<=[}\]])\s*\n\s*(?=[{\[])"


def read_statement_csv(spark: SparkSession, path: str, schema: T.StructType,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """A header-bearing statement CSV with a declared schema; ``columns`` keeps a subset (pruned at the scan)."""
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select(*columns) if columns else df


def read_product_json(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """Nested product documents to one row per record.

    Two document shapes are accepted: a bare JSON array of records, and an
    envelope ``{iso_code, channel, asin, data: [record, ...]}``. A file holds one
    document of any number of lines, or several documents that each start on a
    line of their own. Files are spread over the executors and each is read
    whole, so a writer should bound their size.
    """
    records = T.ArrayType(record_schema)
    envelope = T.StructType([T.StructField("iso_code", T.StringType()), T.StructField("channel", T.StringType()),
                             T.StructField("asin", T.StringType()), T.StructField("data", records)])
    docs = spark.read.text(path, wholetext=True).select(F.explode(F.split("value", _NEXT_DOCUMENT)).alias("value"))
    trimmed = F.ltrim(F.col("value"))
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    as_array = F.when(trimmed.startswith("["), F.from_json(F.col("value"), records, opts))
    as_envelope = F.when(trimmed.startswith("{"), F.from_json(F.col("value"), envelope, opts))
    parsed = docs.select(F.coalesce(as_envelope["data"], as_array).alias("data"))
    return parsed.select(F.explode("data").alias("r")).select("r.*")


def read_brand_list(spark: SparkSession, path: str) -> DataFrame:
    """JSON brand lists ``{page: [brand, ...]}`` (one document per file) to one row per page and brand."""
    from settlekit.operators.pages import flatten_brand_list

    docs = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("source"))
    return flatten_brand_list(docs, ["source"], "value")
