"""Product page captures to clean fields, offers, specifications, reviews and records.

A capture row holds the raw page text plus positional lists (offer sellers,
prices, rating counts; review headings, texts, dates, ratings). Everything
per capture is computed with array and map functions inside the row - the
nested product record, its offers and reviews are assembled without any
shuffle - and row forms (one row per offer or review) are produced by
``inline`` over those arrays.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions import text
from settlekit.session import settled

OFFER_TYPE = "array<struct<pos:int,seller:string,price:decimal(18,2),rating_count:bigint>>"
REVIEW_TYPE = "array<struct<pos:int,heading:string,text:string,review_date:date,rating:double>>"
# Timestamps in written documents keep microseconds.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
GALLERY_SCHEMA = ("array<struct<hiRes:string,thumb:string,large:string,"
                  "main:map<string,array<int>>,variant:string,lowRes:string>>")


# --------------------------------------------------------------------------- scalar fields

def field_columns() -> list[Column]:
    """The cleaned scalar fields of a capture, as named columns."""
    crumbs = text.crumbs(F.col("breadcrumb_text"))
    return [
        text.squeeze_blanks(F.col("title")).alias("title"),
        text.parse_money(F.col("price_text")).alias("price"),
        text.parse_money(F.col("mrp_text")).alias("mrp"),
        text.clean_seller(F.col("seller_text")).alias("seller"),
        text.clean_brand(F.col("brand_text")).alias("brand"),
        F.try_element_at(crumbs, F.lit(1)).alias("category"),
        F.try_element_at(crumbs, F.lit(2)).alias("sub_category"),
        text.bullets(F.col("bullet_text")).alias("bullets"),
        text.digits_as_long(F.col("rating_count_text")).alias("ratings_count"),
        text.first_number(F.col("rating_avg_text")).alias("rating_avg"),
    ]


def product_fields(captures: DataFrame) -> DataFrame:
    return captures.select("capture_id", *field_columns())


# --------------------------------------------------------------------------- specifications

def _stride3_entries(cells: Column) -> Column:
    body = F.when(F.coalesce(F.try_element_at(cells, F.lit(1)).contains("Product details"), F.lit(False)),
                  F.slice(cells, 2, 1 << 30)).otherwise(cells)
    n = F.size(body)
    idx = F.when(n >= 4, F.sequence(F.lit(0), n - 4, F.lit(3))).otherwise(F.array().cast("array<int>"))
    pairs = F.transform(idx, lambda i: F.struct(F.element_at(body, i + 1).alias("key"),
                                                F.element_at(body, i + 3).alias("value")))
    return F.filter(pairs, lambda p: p["key"].isNotNull())


def _zip_entries(names: Column, values: Column) -> Column:
    m = F.least(F.size(names), F.size(values))
    idx = F.when(m > 0, F.sequence(F.lit(1), m)).otherwise(F.array().cast("array<int>"))
    pairs = F.transform(idx, lambda i: F.struct(
        F.element_at(names, i).alias("key"),
        text.strip_blanks(F.regexp_replace(F.element_at(values, i), r"[\r\n]", "")).alias("value")))
    return F.filter(pairs, lambda p: p["key"].isNotNull())


def _last_per_key(entries: Column) -> Column:
    """Keep only the last entry of each repeated key, so a later label replaces an earlier one."""
    return F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, 1 << 30),
                                                     lambda x: x["key"] == e["key"]))


def spec_columns() -> list[Column]:
    stride = _stride3_entries(F.coalesce(F.col("spec_cells"), F.array().cast("array<string>")))
    zipped = _zip_entries(F.coalesce(F.col("detail_names"), F.array().cast("array<string>")),
                          F.coalesce(F.col("detail_values"), F.array().cast("array<string>")))
    empty = F.create_map().cast("map<string,string>")
    specs = (F.when(F.size(stride) > 0, F.map_from_entries(_last_per_key(stride)))
             .when(F.size(zipped) > 0, F.map_from_entries(_last_per_key(zipped))).otherwise(empty))
    source = (F.when(F.size(stride) > 0, F.lit("stride3")).when(F.size(zipped) > 0, F.lit("zip"))
              .otherwise(F.lit("none")))
    return [specs.alias("specs"), source.alias("source")]


def spec_pairs(captures: DataFrame) -> DataFrame:
    return captures.select(
        "capture_id", *spec_columns(),
        F.size("detail_names").alias("names_count"), F.size("detail_values").alias("values_count"),
        (F.size("detail_names") == F.size("detail_values")).alias("aligned"))


# --------------------------------------------------------------------------- offers

def offers_array(seller: Column) -> Column:
    """Offers of a capture as array<struct<pos, seller, price, rating_count, buy_box>>.

    Positional lists are zipped to the longest; for IN captures the first
    (pinned) offer is dropped; ``pos`` counts from 1 after the drop.
    """
    zipped = F.arrays_zip(F.col("offer_sellers").alias("s"), F.col("offer_prices").alias("p"),
                          F.col("offer_rating_counts").alias("r"))
    kept = F.when(F.col("iso_code") == "IN", F.slice(zipped, 2, 1 << 30)).otherwise(zipped)
    kept = F.coalesce(kept, F.array().cast("array<struct<s:string,p:string,r:string>>"))

    def offer(o: Column, i: Column) -> Column:
        s = F.trim(o["s"])
        own = F.when(seller.isNull() | (seller == "") | s.isNull() | (s == ""), F.lit(0)).otherwise(
            F.when(s.contains(seller), F.lit(1)).otherwise(F.lit(0)))
        return F.struct((i + 1).cast("int").alias("pos"), s.alias("seller"),
                        text.parse_money(o["p"]).alias("price"),
                        text.digits_as_long(o["r"]).alias("rating_count"), own.cast("int").alias("buy_box"))
    return F.transform(kept, offer)


def offer_buy_box(captures: DataFrame) -> DataFrame:
    seller = text.clean_seller(F.col("seller_text"))
    return captures.select("capture_id", F.inline(offers_array(seller)))


def cheapest_offer(captures: DataFrame) -> DataFrame:
    """Lowest-price offer per capture (ties to the smaller pos), chosen inside each row."""
    seller = text.clean_seller(F.col("seller_text"))
    df = captures.select("capture_id", offers_array(seller).alias("offers"),
                         text.parse_money(F.col("price_text")).alias("page_price"))
    priced = F.filter(F.col("offers"), lambda o: o["price"].isNotNull())
    best = F.array_min(F.transform(priced, lambda o: F.struct(o["price"].alias("price"), o["pos"].alias("pos"),
                                                              o["seller"].alias("seller"))))
    return (
        df.where(F.size(priced) > 0)
        .select("capture_id", best["seller"].alias("best_seller"), best["price"].alias("best_price"),
                F.size("offers").cast("bigint").alias("offers"), "page_price",
                (F.col("page_price") - best["price"]).cast("decimal(18,2)").alias("premium"))
    )


# --------------------------------------------------------------------------- reviews

def reviews_array() -> Column:
    """Reviews of a capture as array<struct<pos, heading, text, review_date, rating>> by review_texts."""
    as_of = F.to_date(F.col("fetched_at"))
    texts = F.coalesce(F.col("review_texts"), F.array().cast("array<string>"))

    def review(t: Column, i: Column) -> Column:
        j = i + 1
        return F.struct(
            j.cast("int").alias("pos"),
            F.try_element_at(F.col("review_headings"), j).alias("heading"),
            t.alias("text"),
            text.review_date(F.try_element_at(F.col("review_dates"), j), as_of).alias("review_date"),
            text.first_number(F.try_element_at(F.col("review_ratings"), j)).alias("rating"))
    return F.transform(texts, review)


def review_rows(captures: DataFrame) -> DataFrame:
    return captures.select("capture_id", F.inline(reviews_array()))


def clean_reviews_array() -> Column:
    """Reviews with their clean text and sentiment class."""
    return F.transform(reviews_array(), lambda r: F.struct(
        r["pos"].alias("pos"), r["text"].alias("text"), r["rating"].alias("rating"),
        text.clean_review(r["text"]).alias("clean"), text.sentiment_of(r["rating"]).alias("sentiment")))


def review_clean_text(captures: DataFrame) -> DataFrame:
    return captures.select("capture_id", F.inline(clean_reviews_array())).select("capture_id", "pos", "clean")


SENTIMENTS = ("positive", "neutral", "negative")


def review_sentiment_text(captures: DataFrame) -> DataFrame:
    """Three rows per capture: each class's clean texts joined in pos order, or NoSentiments."""
    df = captures.select("capture_id", clean_reviews_array().alias("r"))

    def per_class(name: str) -> Column:
        mine = F.filter(F.col("r"), lambda x: x["sentiment"] == name)
        joined = F.array_join(F.filter(F.transform(mine, lambda x: x["clean"]), lambda c: c != ""), " ")
        return F.struct(F.lit(name).alias("sentiment"),
                        F.when(joined == "", F.lit("NoSentiments")).otherwise(joined).alias("text"),
                        F.size(mine).cast("bigint").alias("reviews"))
    return df.select("capture_id", F.inline(F.array(*[per_class(s) for s in SENTIMENTS])))


def review_stats(captures: DataFrame) -> DataFrame:
    df = captures.select("capture_id", clean_reviews_array().alias("r"))
    lengths = F.filter(F.transform(F.col("r"), lambda x: F.length(x["text"])), lambda v: v.isNotNull())
    ratings = F.filter(F.transform(F.col("r"), lambda x: x["rating"]), lambda v: v.isNotNull())

    def mean(arr: Column) -> Column:
        total = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
        return F.when(F.size(arr) > 0, total / F.size(arr))

    def n_of(name: str) -> Column:
        return F.size(F.filter(F.col("r"), lambda x: x["sentiment"] == name)).cast("bigint")
    return df.select(
        "capture_id", F.size("r").cast("bigint").alias("reviews_count"), mean(lengths).alias("avg_length"),
        mean(ratings).alias("avg_rating"), n_of("positive").alias("positive"), n_of("neutral").alias("neutral"),
        n_of("negative").alias("negative"))


def review_words_by_class(captures: DataFrame) -> DataFrame:
    """(capture_id, sentiment, term) rows: every word of every classed review."""
    rows = captures.select("capture_id", F.inline(clean_reviews_array())).where(F.col("sentiment").isNotNull())
    return rows.select("capture_id", "sentiment", F.explode(text.review_words(F.col("clean"))).alias("term"))


# --------------------------------------------------------------------------- gallery and linked data

def gallery_images(captures: DataFrame) -> DataFrame:
    # from_json also takes a single object for an array; such text gives no images.
    listed = F.when(F.col("gallery_json").rlike(r"^\s*\["), F.col("gallery_json"))
    imgs = captures.select("capture_id", F.from_json(listed, GALLERY_SCHEMA).alias("g"))
    imgs = imgs.select("capture_id", F.posexplode("g").alias("i", "img")).where(F.col("img").isNotNull())
    return imgs.select(
        "capture_id", (F.col("i") + 1).cast("int").alias("image_pos"),
        F.col("img.variant").alias("variant"), F.col("img.hiRes").alias("hi_res"), F.col("img.thumb").alias("thumb"),
        F.col("img.large").alias("large"), F.explode_outer("img.main").alias("main_url", "wh"),
    ).select("capture_id", "image_pos", "variant", "hi_res", "thumb", "large", "main_url",
             F.col("wh")[0].alias("width"), F.col("wh")[1].alias("height"))


def ld_json_attributes(captures: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("ld_json"))
    df = captures.select("capture_id", v.alias("v")).where(F.col("v").isNotNull())
    is_array = F.try_variant_get(F.col("v"), "$", "array<variant>").isNotNull()
    node = F.when(is_array, F.try_variant_get(F.col("v"), "$[0]", "variant")).otherwise(F.col("v"))
    df = df.select("capture_id", node.alias("n"))
    attrs = F.try_variant_get(F.col("n"), "$.attributes", "array<variant>")
    return df.select(
        "capture_id",
        F.try_variant_get(F.col("n"), "$.name", "string").alias("ld_name"),
        F.try_variant_get(F.col("n"), "$.brand.name", "string").alias("ld_brand"),
        F.try_variant_get(F.col("n"), "$.offers.price", "decimal(18,2)").alias("ld_price"),
        F.coalesce(F.size(attrs), F.lit(0)).cast("int").alias("ld_attributes"),
    )


def json_key_search(captures: DataFrame, key: str = "name") -> DataFrame:
    """Every value of ``key`` at any depth of the linked-data JSON, in pre-order document order.

    Unbounded nesting has no built-in equivalent, so the walk runs as an
    Arrow-batched pandas UDF (one JSON parse per row, no per-row JVM round trip).
    The walk is defined inside the UDF so executors need nothing but the stdlib.
    """
    def find_key(doc):
        import json as _json

        if doc is None:
            return None
        try:
            root = _json.loads(doc)
        except ValueError:
            return None
        found = []
        # Iterative pre-order walk; ("hit", v) emits v, ("walk", v) descends into v.
        stack = [("walk", root)]
        while stack:
            kind, node = stack.pop()
            if kind == "hit":
                found.append(node if isinstance(node, str)
                             else _json.dumps(node, separators=(",", ":"), ensure_ascii=False))
            elif isinstance(node, dict):
                todo = []
                for k, v in node.items():
                    if k == key:
                        todo.append(("hit", v))
                    todo.append(("walk", v))
                stack.extend(reversed(todo))
            elif isinstance(node, list):
                stack.extend(("walk", v) for v in reversed(node))
        return found

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def find(docs: pd.Series) -> pd.Series:
        return docs.map(find_key)

    out = captures.select("capture_id", find(F.col("ld_json")).alias("values"))
    return out.where(F.col("values").isNotNull())


# --------------------------------------------------------------------------- links

def linked_products(captures: DataFrame, *carried: str) -> DataFrame:
    """One row per product id in a captured link (amazon /dp/ID/, flipkart ?pid=ID), with ``carried`` columns."""
    links = captures.select(F.col("iso_code").alias("country_iso"), *carried, F.explode("page_links").alias("link"))
    amazon = F.regexp_extract(F.col("link"), r"/dp/([^/]*)/", 1)
    flipkart = F.regexp_extract(F.col("link"), r"[?&]pid=([^&]*)", 1)
    ids = links.select("country_iso", *carried, F.inline(F.array(
        F.struct(F.lit("amazon").alias("channel"), amazon.alias("item_id")),
        F.struct(F.lit("flipkart").alias("channel"), flipkart.alias("item_id")))))
    return ids.where(F.col("item_id") != "")


def link_ids(captures: DataFrame, created_at) -> DataFrame:
    """New listing rows from the product ids in captured links."""
    return (
        linked_products(captures, "user_id").select("country_iso", "channel", "item_id", "user_id").distinct()
        .select("country_iso", "channel", "item_id", "user_id", F.lit(0).alias("sync_flag"),
                F.lit(str(created_at)).cast("timestamp_ntz").alias("created_date"))
    )


def recrawl_queue(captures: DataFrame, as_of, days: int) -> DataFrame:
    """Known products that were never captured, or last captured more than ``days`` days before ``as_of``.

    A product is known from a capture of its own or from a link on another
    page; ``linked_by`` counts the captures that link to it. Captures without
    a product id name no product. Links and captures meet in one grouping.
    """
    product = ["country_iso", "channel", "item_id"]
    linked = linked_products(captures, "capture_id").select(*product, "capture_id", F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
    own = captures.where(F.col("asin").isNotNull()).select(
        F.col("iso_code").alias("country_iso"), "channel", F.col("asin").alias("item_id"),
        F.lit(None).cast("bigint").alias("capture_id"), "fetched_at")
    known = linked.unionByName(own).groupBy(*product).agg(
        F.max("fetched_at").alias("last_fetched"), F.countDistinct("capture_id").alias("linked_by"))
    due = F.lit(str(as_of)).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    state = F.when(F.col("last_fetched").isNull(), F.lit("new")).when(F.col("last_fetched") < due, F.lit("stale"))
    return known.withColumn("state", state).where(F.col("state").isNotNull()).select(*product, "state", "last_fetched", "linked_by")


# --------------------------------------------------------------------------- records

def product_records(captures: DataFrame) -> DataFrame:
    """One nested clean record per capture (no 'NA' sentinels; missing is null)."""
    seller = text.clean_seller(F.col("seller_text"))
    offers = offers_array(seller)
    df = captures.select("capture_id", "asin", "iso_code", "channel", "fetched_at", *field_columns(),
                         spec_columns()[0], offers.alias("_offers"), reviews_array().alias("reviews"))
    return df.select(
        "capture_id", "asin", "iso_code", "channel", "fetched_at", "title", "price", "mrp", "seller", "brand",
        "category", "sub_category", "bullets", "specs",
        F.transform("_offers", lambda o: F.struct(o["pos"].alias("pos"), o["seller"].alias("seller"),
                                                  o["price"].alias("price"),
                                                  o["rating_count"].alias("rating_count"))).alias("offers"),
        F.transform("_offers", lambda o: o["buy_box"]).alias("buy_box"),
        "reviews", F.size("reviews").alias("reviews_count"), "ratings_count", "rating_avg",
    )


DOCUMENTS_PER_FILE = 20_000


def write_product_documents(records: DataFrame, path: str) -> None:
    """One JSON document per capture, foldered by iso_code and channel.

    The envelope is ``{iso_code, channel, asin, data: [record]}``. Documents of
    captures in ``records`` are replaced and all others stay: only the folders
    that ``records`` touches are rewritten, with their other documents merged in.
    """
    folder = ["p_iso_code", "p_channel"]
    docs = records.select(
        F.col("iso_code").alias("p_iso_code"), F.col("channel").alias("p_channel"), "iso_code", "channel", "asin",
        F.array(F.struct(*[F.col(c) for c in records.columns])).alias("data"))
    try:
        written = docs.sparkSession.read.schema(docs.schema).option("timestampNTZFormat", JSON_TIMESTAMP).json(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        capture = F.col("data")[0]["capture_id"].alias("capture_id")
        others = written.join(docs.select(*folder).distinct(), folder, "left_semi").withColumn("capture_id", capture)
        others = others.join(docs.select(capture), "capture_id", "left_anti").select(*docs.columns)
        docs = settled(docs.unionByName(others))
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", DOCUMENTS_PER_FILE)
     .option("timestampNTZFormat", JSON_TIMESTAMP).partitionBy(*folder).json(path))


LISTING_KEYS = ["country_iso", "channel", "item_id", "user_id"]


def append_new_listings(spark, rows: DataFrame, table_path: str) -> None:
    """Append listing rows whose (country, channel, id, user) is not yet in the listing table.

    The existing keys are read from the table (an anti join, null user ids
    compared as values) and only new rows are appended, so harvesting the same
    captures twice adds nothing.
    """
    try:
        existing = spark.read.schema(rows.schema).parquet(table_path).select(*LISTING_KEYS)
    except Exception as err:  # first harvest: no table yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        existing = None
    new = rows
    if existing is not None:
        cond = None
        for k in LISTING_KEYS:
            c = rows[k].eqNullSafe(existing[k])
            cond = c if cond is None else cond & c
        new = rows.join(existing, cond, "left_anti")
    new.write.mode("append").parquet(table_path)
