"""Joins of a large order table to small per-key lookup tables.

A lookup keyed by a low-cardinality value (platform, weekday-hour cell) must never be
joined by shuffling the orders on that key: one platform would land in one task. Lookups
with a proven size bound are broadcast. Lookups whose size depends on the data are
joined on (key, salt): the orders get a salt from their own id and the lookup is
replicated once per salt, so a hot key spreads over ``salts`` tasks. When the lookup
turns out small at run time, adaptive execution broadcasts it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_lookup(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Null-safe join to a lookup whose row count is bounded by construction."""
    return _null_safe_join(big, F.broadcast(small), keys, how)


def salted_lookup(
    big: DataFrame, small: DataFrame, keys: list[str], salt_of: str, how: str = "left", salts: int = 64
) -> DataFrame:
    """Null-safe join to a lookup of data-dependent size, spread over ``salts`` tasks per key."""
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return _null_safe_join(salted_big, salted_small, [*keys, "_salt"], how).drop("_salt")


def hot_keys(rows: DataFrame, key: str, share: int = 1000) -> list:
    """The keys that more than one in ``share`` rows carry; there are fewer than ``share``."""
    limit = rows.count() / share
    heavy = rows.groupBy(key).count().where((F.col("count") > limit) & (F.col("count") > 1)).where(F.col(key).isNotNull())
    return [r[0] for r in heavy.select(key).collect()]


def skewed_lookup(rows: DataFrame, table: DataFrame, key: str, share: int = 1000, hot: list | None = None) -> DataFrame:
    """Inner join of stored rows to a table with one row per key, when any key may hold a
    large part of the rows.

    Keys that more than one in ``share`` rows carry number fewer than ``share``: their table
    rows are broadcast, so their rows stay where they are. All other rows are shuffled by
    key. ``rows`` and ``table`` are read more than once and should be stored. Loops over the
    same rows can find their ``hot`` keys once, with ``hot_keys``."""
    hot = hot_keys(rows, key, share) if hot is None else hot
    if not hot:
        return rows.join(table, key)
    of_hot = F.col(key).isin(hot)
    return (
        rows.where(of_hot).join(F.broadcast(table.where(of_hot)), key)
        .unionByName(rows.where(~of_hot).join(table.where(~of_hot), key))
    )


def _null_safe_join(big: DataFrame, small: DataFrame, keys: list[str], how: str) -> DataFrame:
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])
