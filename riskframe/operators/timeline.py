"""Running totals along an entity's timeline that stay balanced when one entity is huge.

A plain window partitioned by entity puts all of an entity's rows into one task. That is the
cheapest way for almost all entities, but an aggregator account or a shared device would stall
the job. Entities with more than ``WHOLE_ROWS`` rows are therefore found first, and their
timelines are cut into time chunks (hours by default): running totals are computed inside each
(entity, chunk) window, and each chunk is offset by the totals of the entity's earlier chunks,
taken from a per-(entity, chunk) aggregate. Of such an entity, a task holds an hour of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most rows of an entity that one window takes whole.
WHOLE_ROWS = 10_000

#: The rows that a task takes, about, when a table is large.
TASK_ROWS = 250_000


def by_size(
    keys: list[str], *tables: DataFrame, also: DataFrame | None = None
) -> tuple[list[DataFrame], list[DataFrame] | None, int]:
    """Splits each table into the rows of entities with at most ``WHOLE_ROWS`` rows, over all
    tables together, and the rows of larger entities or with a null key (None without any).
    The number of all rows comes last. ``also`` is split too, as the last table, but not counted.

    The large entities number fewer than the rows by that factor, so they are broadcast. The
    tables are read for the count and again by the results, and should be cheap to read."""
    rows = reduce(DataFrame.unionByName, [t.select(*keys) for t in tables])
    some_null = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    apart = F.when(some_null | (F.col("count") > WHOLE_ROWS), F.struct(*[F.col(k).alias(f"_large_{k}") for k in keys]))
    sizes = rows.groupBy(*keys).count().agg(F.sum("count").alias("rows"), F.collect_list(apart).alias("large"))
    found = sizes.first()
    tables = tables if also is None else (*tables, also)
    if not found.large:
        return list(tables), None, found.rows or 0
    large = rows.sparkSession.createDataFrame(found.large, sizes.schema["large"].dataType.elementType)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_large_{k}")) for k in keys])
    whole, apart = ([t.join(F.broadcast(large), same, how) for t in tables] for how in ("left_anti", "left_semi"))
    return whole, apart, found.rows


def gathered(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Brings rows of the same keys together. Many rows are dealt to so many tasks that each sorts
    about ``TASK_ROWS``, however large the table is."""
    parts = count // TASK_ROWS + 1
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(parts, *keys)


def chunk_of(ts: Column, unit: str = "hour") -> Column:
    """The time chunk a timestamp belongs to."""
    return F.date_trunc(unit, ts)


def keyed_running_sums(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    sums: dict[str, Column],
    ts: str,
    next_of: str | None = None,
    row_id: str = "delivery_id",
) -> DataFrame:
    """Adds, per row, the inclusive running sum of each ``sums`` value over the rows of the
    same ``keys`` ordered by ``order_by``, as ``chunked_running_sums`` does, which takes the
    large entities and the rows with a null key."""
    (whole,), large, count = by_size(keys, df)
    whole = gathered(whole, keys, count)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    out = {n: F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)) for n, c in sums.items()}
    if next_of:
        out[f"_next_{next_of}"] = F.lead(next_of).over(w)
    done = whole.withColumns(out)
    if large:
        done = done.unionByName(chunked_running_sums(large[0], keys, order_by, sums, ts, next_of, row_id=row_id))
    return done


def chunked_running_sums(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    sums: dict[str, Column],
    ts: str,
    next_of: str | None = None,
    key_min: dict[str, Column] | None = None,
    unit: str = "hour",
    row_id: str = "delivery_id",
) -> DataFrame:
    """Adds, per row, the inclusive running sum of each ``sums`` value over the rows of the
    same ``keys`` ordered by ``order_by`` (which must start with ``ts``).

    ``next_of`` adds ``_next_<ts>``: the ``ts`` of the following row of the same keys.
    ``key_min`` adds, per key, the minimum of each given expression over all its rows.
    Rows must have a non-null ``ts``. A row with a null key is its own timeline (its sums
    are its own values), so null keys never gather into one window; callers null the
    results they do not want for such rows. ``row_id`` names a unique column for that.
    """
    key_min = key_min or {}
    names = list(sums)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    # Null-free surrogate keys: a row with a null key gets its own id as a solo key.
    surrogate = {f"_p{i}": F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType)) for i, k in enumerate(keys)}
    surrogate["_pnull"] = any_null
    surrogate["_solo"] = F.when(any_null, F.col(row_id)).otherwise(F.lit(0).cast(df.schema[row_id].dataType))
    pkeys = list(surrogate)
    tmp = df.withColumns(surrogate).withColumn("_chunk", chunk_of(F.col(ts), unit)).withColumns(
        {f"_v_{n}": c for n, c in sums.items()} | {f"_m_{n}": c for n, c in key_min.items()}
    )
    w = Window.partitionBy(*pkeys, "_chunk").orderBy(*order_by)
    local_cols = {f"_l_{n}": F.sum(f"_v_{n}").over(w.rowsBetween(Window.unboundedPreceding, 0)) for n in names}
    if next_of:
        local_cols["_lead"] = F.lead(F.col(next_of)).over(w)
    local = tmp.withColumns(local_cols)

    tot_aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names]
    tot_aggs += [F.min(f"_m_{n}").alias(f"_tm_{n}") for n in key_min]
    if next_of:
        tot_aggs.append(F.min(next_of).alias("_first"))
    tot = tmp.groupBy(*pkeys, "_chunk").agg(*tot_aggs)
    wk = Window.partitionBy(*pkeys).orderBy("_chunk")
    off_cols = [F.coalesce(F.sum(f"_t_{n}").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_o_{n}") for n in names]
    off_cols += [F.min(f"_tm_{n}").over(Window.partitionBy(*pkeys)).alias(n) for n in key_min]
    if next_of:
        off_cols.append(F.lead("_first").over(wk).alias("_next_chunk_first"))
    # Co-partition the per-chunk offsets with the windowed rows so the join does not
    # reshuffle the rows by entity alone.
    off = tot.select(*pkeys, "_chunk", *off_cols).repartition(*pkeys, "_chunk")
    out = local.join(off, [*pkeys, "_chunk"])
    out = out.withColumns({n: F.col(f"_l_{n}") + F.col(f"_o_{n}") for n in names})
    if next_of:
        out = out.withColumn(f"_next_{next_of}", F.coalesce(F.col("_lead"), F.col("_next_chunk_first")))
    helpers = ["_chunk", "_lead", "_next_chunk_first", *pkeys]
    helpers += [f"_{p}_{n}" for n in names for p in ("v", "l", "o")]
    helpers += [f"_m_{n}" for n in key_min]
    return out.drop(*helpers)
