"""File sources round trips, keyed upserts and the optional rule variants."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions import rates, text
from settlekit.operators import content
from settlekit.operators.upsert import upsert
from settlekit.sources import files
from settlekit.sources.tables import PAYTM_ORDERS, Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_product_documents_round_trip(spark, sf001):
    records = content.product_records(Tables(spark, sf001).product_records)
    folder = tempfile.mkdtemp(prefix="docs-", dir="/tmp")
    content.write_product_documents(records, folder)
    back = files.read_product_json(spark, os.path.join(folder, "*", "*", "*.json"), records.schema)
    assert _rows(back) == _rows(records)


def test_bare_array_documents(spark):
    folder = tempfile.mkdtemp(prefix="arr-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"asin": "X1", "price": 1.5}, {"asin": "X2"}]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"iso_code": "IN", "channel": "amazon", "asin": "X3", "data": [{"asin": "X3", "price": 2}]}')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("asin", T.StringType()), T.StructField("price", T.DoubleType())])
    df = files.read_product_json(spark, folder, schema)
    assert sorted((r.asin, r.price) for r in df.collect()) == [("X1", 1.5), ("X2", None), ("X3", 2.0)]


def test_statement_csv_subset(spark, sf001):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    orders = Tables(spark, sf001).paytm_orders
    orders.write.mode("overwrite").option("header", True).csv(folder)
    back = files.read_statement_csv(spark, folder, PAYTM_ORDERS, ["order_id", "total_price"])
    assert _rows(back) == _rows(orders.select("order_id", "total_price"))


def test_upsert_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k int, v string, w int")
    source = spark.createDataFrame([(2, "B", 21), (3, "c", 30), (None, "N", 1)], "k int, v string, w int")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert _rows(once) == _rows(twice) == sorted([(1, "a", 10), (2, "B", 21), (3, "c", 30), (None, "N", 1)], key=repr)


def test_partial_update_keeps_other_columns(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, w int")
    source = spark.createDataFrame([(2, "B", 99), (3, "c", 30)], "k int, v string, w int")
    out = upsert(target, source, ["k"], update_cols=["v"])
    assert _rows(out) == [(1, "a", 10), (2, "B", 20), (3, "c", 30)]


def test_strict_relative_units(spark):
    as_of = F.lit("2020-03-31").cast("date")
    row = spark.range(1).select(
        text.review_date(F.lit("3 days ago"), as_of, strict_units=True).alias("d"),
        text.review_date(F.lit("2 weeks ago"), as_of, strict_units=True).alias("w"),
        text.review_date(F.lit("1 year ago"), as_of, strict_units=True).alias("y")).first()
    assert (row.d, row.w, row.y) == (dt.date(2020, 3, 28), dt.date(2020, 3, 17), dt.date(2019, 3, 31))


def test_amazon_slab_labels(spark):
    got = spark.createDataFrame([(w,) for w in (0.0, 0.4, 0.5, 0.9, 1.0, 4.9, 5.0, 9.0)], "w double").select(
        rates.amazon_slab_label(F.col("w")).alias("l")).collect()
    assert [r.l for r in got] == ["0.0-0.5", "0.0-0.5", ">5.0", ">5.0", "1.0-5.0", "1.0-5.0", ">5.0", ">5.0"]


def test_brand_list_documents(spark):
    folder = tempfile.mkdtemp(prefix="brands-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{"1": ["Acme", " Zeta "], "2": ["Beta"]}')
    rows = files.read_brand_list(spark, folder).collect()
    assert sorted((r.page, r.pos, r.brand) for r in rows) == [("1", 1, "Acme"), ("1", 2, "Zeta"), ("2", 1, "Beta")]


def test_documents_of_many_lines(spark):
    """Made-up documents: an indented array, an indented envelope, and two envelopes in one file."""
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    texts = {
        "a.json": '[\n  {\n    "asin": "X1",\n    "price": 1.5\n  },\n  {"asin": "X2"}\n]\n',
        "b.json": '{\n  "asin": "X3",\n  "data": [\n    {"asin": "X3", "price": 2}\n  ]\n}',
        "c.json": '{"data": [{"asin": "X4"}]}\n{"data": [{"asin": "X5"}]}\n',
    }
    for name, text_ in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text_)
    df = files.read_product_json(spark, folder, T._parse_datatype_string("asin string, price double"))
    assert sorted((r.asin, r.price) for r in df.collect()) == [("X1", 1.5), ("X2", None), ("X3", 2.0), ("X4", None), ("X5", None)]


def test_brand_list_of_many_lines(spark):
    folder = tempfile.mkdtemp(prefix="brand-lines-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{\n  "1": [\n    "Acme",\n    "Zeta"\n  ],\n  "2": ["Beta"]\n}\n')
    rows = files.read_brand_list(spark, folder).collect()
    assert sorted((r.page, r.pos, r.brand) for r in rows) == [("1", 1, "Acme"), ("1", 2, "Zeta"), ("2", 1, "Beta")]
