"""Product capture jobs: fields, specifications, offers, reviews, records and crawl helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions import text
from settlekit.functions.dates import DEFAULT_DAY
from settlekit.operators import content
from settlekit.plans.physical import ordered_row_number
from settlekit.session import new_run_dir, settled
from settlekit.sources.tables import Tables

KEYWORD_BATCH = 700


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).product_records


def product_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.product_fields(_captures(spark, base_dir))


def spec_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.spec_pairs(_captures(spark, base_dir))


def offer_buy_box(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.offer_buy_box(_captures(spark, base_dir))


def cheapest_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.cheapest_offer(_captures(spark, base_dir))


def review_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.review_rows(_captures(spark, base_dir))


def gallery_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.gallery_images(_captures(spark, base_dir))


def ld_json_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.ld_json_attributes(_captures(spark, base_dir))


def json_key_search(spark: SparkSession, base_dir: str, key: str = "name") -> DataFrame:
    return content.json_key_search(_captures(spark, base_dir), key)


def link_id_harvest(spark: SparkSession, base_dir: str, created_at: str = f"{DEFAULT_DAY} 00:00:00",
                    path: str | None = None) -> DataFrame:
    """Append the products linked from captures to the listing table at ``path``, unless it has them already.

    Returns all linked products. Without a path the table is a new one below the shared folder.
    """
    rows = settled(content.link_ids(_captures(spark, base_dir), created_at))
    content.append_new_listings(spark, rows, path or new_run_dir(spark, "listings"))
    return rows


def product_record_build(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write one JSON document per capture below ``path``, replacing those of the same captures.

    Returns the records. Without a path they go to a new folder below the shared one.
    """
    records = settled(content.product_records(_captures(spark, base_dir)))
    content.write_product_documents(records, path or new_run_dir(spark, "product_documents"))
    return records


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asin and country: capture span and latest/lowest/highest page price.

    A hot asin is fine here: the aggregation is partial (map-side) before the
    shuffle, so each task ships one small buffer per asin it saw.
    """
    caps = _captures(spark, base_dir).select("asin", "iso_code", "fetched_at", "capture_id",
                                             text.parse_money(F.col("price_text")).alias("price"))
    latest = F.max_by(F.col("price"), F.when(F.col("price").isNotNull(), F.struct("fetched_at", "capture_id")))
    return caps.groupBy("asin", "iso_code").agg(
        F.count(F.lit(1)).alias("captures"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"), latest.alias("latest_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def review_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.review_clean_text(_captures(spark, base_dir))


def review_sentiment_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.review_sentiment_text(_captures(spark, base_dir))


def review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return content.review_stats(_captures(spark, base_dir))


def review_term_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k words per capture and sentiment class; ties ordered by word."""
    counts = content.review_words_by_class(_captures(spark, base_dir)).groupBy(
        "capture_id", "sentiment", "term").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("capture_id", "sentiment").orderBy(F.col("count").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("capture_id", "sentiment", F.col("rank").cast("int").alias("rank"), "term", "count"))


def approx_top_terms(spark: SparkSession, base_dir: str, top: int = 50) -> DataFrame:
    """Most frequent clean review words over all captures.

    Word counts are combined map-side (one buffer per distinct word and task),
    so the shuffle carries at most vocabulary-size rows per task and the counts
    are exact - within any error bound asked of an estimate. The top rows come
    from a bounded top-k merge (TakeOrderedAndProject), not a global sort.
    """
    words = content.review_clean_text(_captures(spark, base_dir)).select(
        F.explode(text.review_words(F.col("clean"))).alias("term"))
    counts = words.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("count_est"))
    return counts.orderBy(F.col("count_est").desc(), F.col("term").asc()).limit(top)


def keyword_batches(spark: SparkSession, base_dir: str, batch_size: int = KEYWORD_BATCH) -> DataFrame:
    """Distinct brand keywords, sorted, in numbered batches of ``batch_size``.

    Global numbering uses a range-partitioned sort with per-partition offsets
    (no single-partition window), then each batch is collected - at most
    ``batch_size`` values per group.
    """
    brands = content.product_fields(_captures(spark, base_dir)).select(
        F.lower(F.trim(F.col("brand"))).alias("keyword")).where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()
    numbered = ordered_row_number(brands, [], ["keyword"], "n")
    batched = numbered.withColumn("batch", F.floor((F.col("n") - 1) / batch_size).cast("int"))
    return batched.groupBy("batch").agg(F.sort_array(F.collect_list("keyword")).alias("keywords")).select(
        "batch", "keywords", F.size("keywords").alias("size"))


def _answered_volumes(volumes: DataFrame) -> DataFrame:
    """The volume last received for each keyword and month; a later null replaces an earlier number."""
    order = F.struct("received_at", "pull_id", "search_volume")
    return volumes.where(F.col("volume_month").isNotNull()).groupBy(
        F.lower(text.strip_blanks(F.col("keyword"))).alias("answered"), "volume_month").agg(
        F.max_by("search_volume", order).alias("search_volume"))


def keyword_search_volume(spark: SparkSession, base_dir: str, batch_size: int = KEYWORD_BATCH) -> DataFrame:
    """Brand keywords of all batches with the search volume of every month answered; null without an answer."""
    keywords = keyword_batches(spark, base_dir, batch_size).select("batch", F.explode("keywords").alias("keyword"))
    answers = _answered_volumes(Tables(spark, base_dir).search_volumes)
    return keywords.join(answers, keywords["keyword"] == answers["answered"], "left").select(
        "batch", "keyword", "volume_month", "search_volume")


def brand_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, prices, ratings, review sentiment and search volume per brand, country and month.

    A product counts once per brand, country and month, with its latest capture.
    """
    sentiments = F.transform(content.clean_reviews_array(), lambda r: r["sentiment"])
    caps = _captures(spark, base_dir).select(
        "asin", "iso_code", "fetched_at", "capture_id", *content.field_columns(), sentiments.alias("sentiments")).select(
        F.lower(text.strip_blanks(F.col("brand"))).alias("brand"), "iso_code", F.trunc("fetched_at", "month").alias("month"),
        "asin", "fetched_at", "capture_id", "price", "rating_avg",
        F.size(F.filter("sentiments", lambda s: s.isNotNull())).alias("classed"),
        F.size(F.filter("sentiments", lambda s: s == "positive")).alias("positive")).where(F.col("brand") != "")
    latest = F.max_by(F.struct("price", "rating_avg", "classed", "positive"), F.struct("fetched_at", "capture_id"))
    products = caps.groupBy("brand", "iso_code", "month", "asin").agg(latest.alias("p")).select("brand", "iso_code", "month", "p.*")
    report = products.groupBy("brand", "iso_code", "month").agg(
        F.count(F.lit(1)).alias("products"), F.min("price").cast("decimal(18,2)").alias("min_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"), F.avg(F.col("rating_avg").cast("double")).alias("avg_rating"),
        F.sum("classed").alias("reviews"), F.sum("positive").alias("positive"))
    volumes = _answered_volumes(Tables(spark, base_dir).search_volumes)
    report = report.join(volumes, (report["brand"] == volumes["answered"]) & (report["month"] == volumes["volume_month"]), "left")
    share = F.when(F.col("reviews") > 0, F.col("positive") / F.col("reviews"))
    return report.select("brand", "iso_code", "month", "products", "min_price", "avg_price", "avg_rating", "reviews",
                         share.alias("positive_share"), "search_volume")


def recrawl_queue(spark: SparkSession, base_dir: str, as_of: str = f"{DEFAULT_DAY} 00:00:00", days: int = 30) -> DataFrame:
    """Products to crawl next: known but never captured, or captured too long ago."""
    return content.recrawl_queue(_captures(spark, base_dir), as_of, days)


def link_pattern_count(spark: SparkSession, base_dir: str, pattern: str = "%/dp/%") -> DataFrame:
    caps = _captures(spark, base_dir)
    return caps.groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(F.col("page_url").like(pattern), 1)).alias("matching"))


ROWS_PER_FOLDER = 100_000
CAPTURE_ORDER = (T.StructType().add("iso_code", "string").add("block", "long").add("row_number", "long")
                 .add("capture_id", "long").add("page_url", "string"))


def write_capture_order(captures: DataFrame, path: str, rows_per_folder: int = ROWS_PER_FOLDER) -> None:
    """Number the captures of each country by capture_id and store them in this order, replacing what was at ``path``.

    A folder holds ``rows_per_folder`` consecutive numbers of a country, so a
    crawl cursor finds any page, of any size, without sorting again.
    Numbering is done by a range-partitioned sort and per-partition offsets,
    so a country holding most captures is still spread over many tasks.
    """
    numbered = ordered_row_number(captures.select("iso_code", "capture_id", "page_url"), ["iso_code"], ["capture_id"], "row_number")
    block = F.floor((F.col("row_number") - 1) / rows_per_folder)
    numbered.withColumn("block", block).write.mode("overwrite").partitionBy("iso_code", "block").parquet(path)


def read_capture_page(spark: SparkSession, path: str, iso_code: str, page: int, n: int,
                      rows_per_folder: int = ROWS_PER_FOLDER) -> DataFrame:
    """Page ``page`` (from 1) of ``n`` captures of a country, in order; opens only the folders that hold it."""
    first, last = (page - 1) * n + 1, page * n
    order = spark.read.schema(CAPTURE_ORDER).parquet(path).where(F.col("iso_code") == iso_code)
    rows = order.where(F.col("block").between((first - 1) // rows_per_folder, (last - 1) // rows_per_folder))
    return rows.where(F.col("row_number").between(first, last)).orderBy("row_number").drop("block")


def store_paging(spark: SparkSession, base_dir: str, n: int = 1, path: str | None = None) -> DataFrame:
    """Store the captures in page order (see ``write_capture_order``) and return all with their page of ``n`` rows.

    Without a path they go to a new folder below the shared one.
    """
    path = path or new_run_dir(spark, "capture_order")
    write_capture_order(_captures(spark, base_dir), path)
    return spark.read.schema(CAPTURE_ORDER).parquet(path).select(
        "iso_code", F.ceil(F.col("row_number") / F.lit(n)).cast("bigint").alias("page"), "row_number", "capture_id", "page_url")
