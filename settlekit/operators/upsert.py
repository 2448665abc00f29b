"""Keyed upsert (insert or replace by key) as a DataFrame operation.

``upsert(target, source, keys)`` returns the target with every key present in
the source replaced by the source row; within the source the last row per key
(by ``order``) wins. Keys compare null-safely. The plan is an anti join of the
target against the source keys plus a union, so the work is one shuffle of
each side on the key; applying the same source twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(source: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    if order is None:
        return source.dropDuplicates(list(keys))
    cols = [c for c in source.columns if c not in keys]
    picked = source.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           order: Column | None = None, update_cols: Sequence[str] | None = None) -> DataFrame:
    """Insert or replace by ``keys``; with ``update_cols`` an existing row changes only those columns."""
    src = last_per_key(source, keys, order)
    if target is None:
        return src
    if update_cols is not None:
        return _partial_upsert(target, src, keys, update_cols)
    src_keys = src.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(src_keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(src.select(*target.columns))



def _partial_upsert(target: DataFrame, src: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Full outer join on the keys: matched rows take ``update_cols`` from the source and keep the rest;
    unmatched source rows are inserted whole."""
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in src.columns], F.lit(True).alias("_s_present"))
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    t = target.withColumn("_t_present", F.lit(True))
    j = t.join(s, cond, "full_outer")
    in_target = F.col("_t_present").isNotNull()
    in_source = F.col("_s_present").isNotNull()
    out = []
    for c in target.columns:
        src_col = F.col(f"_s_{c}") if c in src.columns else F.lit(None).cast(target.schema[c].dataType)
        if c in keys:
            out.append(F.when(in_target, F.col(c)).otherwise(src_col).alias(c))
        elif c in update_cols:
            out.append(F.when(in_source, src_col).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_target, F.col(c)).otherwise(src_col).alias(c))
    return j.select(*out)
