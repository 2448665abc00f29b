"""Text cleaning and parsing expressions for captured product pages and reviews.

All functions return Columns built from Spark's regex, array and datetime
functions; ANSI-safe ``try_*`` forms are used wherever input text may not
parse, so a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review words left out of word statistics (a fixed list, lower case).
STOPWORDS = (
    "a an and are as at be been but by for from had has have i in is it its me my not of on or so "
    "that the this to very was were with"
).split()

BULLET_BOILERPLATE = ("›", "See more product details")
_BLANK_EDGES = r"^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """Remove outer blanks (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _BLANK_EDGES, "")


def squeeze_blanks(c: Column) -> Column:
    """Blank runs become one space; outer blanks removed."""
    return F.trim(F.regexp_replace(c, r"[ \t\r\n]+", " "))


def parse_money(c: Column) -> Column:
    """Digits and '.' kept, as decimal(18,2); null when nothing numeric remains."""
    return F.nullif(F.regexp_replace(c, r"[^0-9.]", ""), F.lit("")).try_cast("decimal(18,2)")


def digits_as_long(c: Column) -> Column:
    return F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit("")).try_cast("bigint")


def first_number(c: Column) -> Column:
    return F.nullif(F.regexp_extract(c, r"([0-9]+(?:\.[0-9]+)?)", 1), F.lit("")).try_cast("double")


def clean_seller(c: Column) -> Column:
    """Keep ASCII letters, '-', '+' and blanks; outer blanks trimmed."""
    return strip_blanks(F.regexp_replace(c, r"[^A-Za-z\-+\s]", ""))


def clean_brand(c: Column) -> Column:
    """X from 'Visit the X Store' or 'Brand: X', else the text; trimmed."""
    visit = F.regexp_extract(c, r"^\s*Visit the (.*) Store\s*$", 1)
    brand = F.regexp_extract(c, r"^\s*Brand:(.*)$", 1)
    picked = F.when(visit != "", visit).when(brand != "", brand).otherwise(c)
    return strip_blanks(picked)


def lines(c: Column) -> Column:
    return F.split(c, r"\r?\n")


def crumbs(c: Column) -> Column:
    """Breadcrumb pieces: lines trimmed, pieces longer than two characters."""
    return F.filter(F.transform(lines(c), strip_blanks), lambda x: F.length(x) > 2)


def bullets(c: Column) -> Column:
    return F.filter(F.split(c, "\n"), lambda x: (x != "") & ~x.isin(*BULLET_BOILERPLATE))


def clean_review(c: Column) -> Column:
    """Letters only, lower case, stopwords removed, single-spaced ('' when nothing remains)."""
    words = F.split(F.trim(F.lower(F.regexp_replace(c, r"[^A-Za-z]", " "))), " +")
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    kept = F.filter(words, lambda w: (w != "") & ~F.array_contains(stop, w))
    return F.array_join(kept, " ")


def review_words(clean: Column) -> Column:
    return F.filter(F.split(clean, " "), lambda w: w != "")


def sentiment_of(rating: Column) -> Column:
    """negative for 1-2, neutral for 3, positive for 4-5 (integer part of the rating)."""
    r = F.floor(rating)
    return (F.when(r.isin(1, 2), F.lit("negative")).when(r == 3, F.lit("neutral"))
            .when(r.isin(4, 5), F.lit("positive")))


def review_date(text: Column, as_of: Column, strict_units: bool = False) -> Column:
    """Review date from the page's date text; relative forms count months back from ``as_of``.

    Pages write relative dates as 'N <unit> ago'; by default N counts months
    whatever the unit, as the captured pages were read historically. With
    ``strict_units`` days, weeks, months and years are honoured.
    """
    india = F.regexp_extract(text, r"Reviewed in India on (\d{1,2} [A-Za-z]+ \d{4})\s*$", 1)
    us = F.regexp_extract(text, r"Reviewed in the United States on ([A-Za-z]+ \d{1,2}, \d{4})\s*$", 1)
    ago = F.regexp_extract(text, r"^\s*(\d+)\s+\S.*\bago\s*$", 1)
    month = F.regexp_extract(text, r"^\s*([A-Za-z]{3}, \d{4})\s*$", 1)
    n = ago.try_cast("int")
    if strict_units:
        unit = F.lower(F.regexp_extract(text, r"^\s*\d+\s+([A-Za-z]+)", 1))
        back = (F.when(unit.startswith("day"), F.date_sub(as_of, n))
                .when(unit.startswith("week"), F.date_sub(as_of, n * 7))
                .when(unit.startswith("year"), F.add_months(as_of, -n * 12))
                .otherwise(F.add_months(as_of, -n)))
    else:
        back = F.add_months(as_of, -n)
    return (
        F.when(india != "", F.try_to_date(india, "d MMMM yyyy"))
        .when(us != "", F.try_to_date(us, "MMMM d, yyyy"))
        .when(ago != "", back)
        .when(F.trim(text) == "Today", as_of)
        .when(month != "", F.try_to_date(month, "MMM, yyyy"))
    )


def tokens(c: Column) -> Column:
    """Runs of ASCII letters and digits, and every other non-blank character on its own."""
    return F.regexp_extract_all(c, F.lit(r"([A-Za-z0-9]+|[^A-Za-z0-9\s])"), 1)
