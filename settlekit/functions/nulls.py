"""Column helpers for the null rules of spreadsheet-style reconciliation.

Statements and ledgers were historically compared with dataframe semantics,
which differ from SQL three-valued logic. These helpers state each rule once:

* ``not_in_keep_null`` - excluding status values keeps rows whose status is null.
* ``collapsed_sum`` - a key with several rows sums its amounts with nulls as 0;
  a key with exactly one row keeps that row's amount, even when it is null.
* ``null_safe_key`` - an equality key under which null matches null, usable
  as a plain hash-join / grouping key so both sides share one partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_in_keep_null(col: Column, values: Iterable[str]) -> Column:
    """True when ``col`` is null or not one of ``values``."""
    return col.isNull() | ~col.isin(list(values))


def collapsed_sum(amount_sum: Column, row_count: Column) -> Column:
    """Sum of a collapsed group: null only for a single row holding null."""
    return F.when(row_count == 1, amount_sum).otherwise(F.coalesce(amount_sum, F.lit(0)))


def sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def null_safe_key(col: Column) -> Column:
    """Encode a nullable string so null is one distinct value: ``'='||v`` or ``''`` for null."""
    return F.coalesce(F.concat(F.lit("="), col.cast("string")), F.lit(""))


def missing(col: Column) -> Column:
    """Spreadsheet truthiness for measures: null or 0 count as missing."""
    return col.isNull() | (col == 0)
