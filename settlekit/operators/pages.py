"""Crawl helpers over captured page text: id lists in store scripts, search result paging,
and page-keyed brand lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULTS_PER_PAGE = 40


def ids_from_script(script: Column, start: str = "ASINList", end: str = "includeOutOfStock") -> Column:
    """Ids listed between two markers of a page script: punctuation stripped, split on commas."""
    between = F.regexp_extract(script, f"(?s){start}(.*?){end}", 1)
    cleaned = F.regexp_replace(between, r"[^A-Za-z0-9,]", "")
    return F.filter(F.split(cleaned, ","), lambda x: x != "")


def script_ids(pages: DataFrame, key_cols: list[str], script_col: str) -> DataFrame:
    return pages.select(*key_cols, F.posexplode(ids_from_script(F.col(script_col))).alias("pos", "item_id")).select(
        *key_cols, (F.col("pos") + 1).cast("int").alias("pos"), "item_id")


def result_pages(count_text: Column, per_page: int = RESULTS_PER_PAGE) -> Column:
    """Pages to visit for a result count text ('... of 1,234 results ...'): count // per_page + 1."""
    n = F.regexp_replace(F.regexp_extract(count_text, r"of\s+([0-9,]+)", 1), ",", "").try_cast("bigint")
    return (F.floor(n / F.lit(per_page)) + 1).cast("int")


def expand_search_urls(brands: DataFrame, brand_col: str, count_col: str, template: str) -> DataFrame:
    """One URL per brand and result page; ``template`` takes the brand then the page number."""
    pages = brands.withColumn("pages", result_pages(F.col(count_col))).where(F.col("pages").isNotNull())
    return pages.select(brand_col, "pages", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")).select(
        brand_col, "pages", "page",
        F.format_string(template, F.regexp_replace(F.col(brand_col), " ", "+"), F.col("page")).alias("url"))


def flatten_brand_list(docs: DataFrame, key_cols: list[str], json_col: str) -> DataFrame:
    """``{page: [brand, ...]}`` JSON documents to one row per (page, brand)."""
    parsed = docs.select(*key_cols, F.from_json(F.col(json_col), "map<string,array<string>>").alias("m"))
    return parsed.select(*key_cols, F.explode("m").alias("page", "brands")).select(
        *key_cols, "page", F.posexplode("brands").alias("pos", "brand")).select(
        *key_cols, "page", (F.col("pos") + 1).cast("int").alias("pos"), F.trim(F.col("brand")).alias("brand"))
