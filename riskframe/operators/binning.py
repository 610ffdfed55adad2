"""Equal-frequency order-value bins.

Edges are exact linearly interpolated deciles (position q·(n−1)) computed by one
aggregation. Spark's exact ``percentile`` buffers one count per distinct value, which is
bounded by the value domain (cents), not by the row count. The resulting edge list has
at most 11 entries and reaches the order rows as a one-row broadcast cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.stats import format_decimal, safe_rate
from riskframe.operators.prepare import PREPARED_ORDER_SHEET_SQL

DECILES = [round(i / 10, 1) for i in range(11)]


def decile_edge_array(prepared: DataFrame, value: str = "gov_dollars", quantiles=DECILES) -> DataFrame:
    """One row, one column ``edges``: distinct rounded quantile edges, ascending."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    edges = F.percentile(F.col(value).cast("double"), qs)
    rounded = F.transform(edges, lambda e: F.round(e, 6))
    return prepared.agg(F.array_distinct(rounded).alias("edges"))


def value_decile_edges(prepared: DataFrame) -> DataFrame:
    """Decile edges of order dollars with repeated edges dropped: edge_index, edge_dollars."""
    return decile_edge_array(prepared).select(
        F.posexplode("edges").alias("edge_index", "edge_dollars")
    ).select(F.col("edge_index").cast("int"), "edge_dollars")


def bin_of(x: Column, edges: Column) -> Column:
    """Bin number of a value: the least b >= 1 with x <= edges[b] (edges 0-based here),
    the lowest edge falling in bin 1; null with a single edge or above the top edge."""
    below = F.size(F.filter(edges, lambda e: e < x))
    nbins = F.size(edges) - 1
    b = F.greatest(F.lit(1), below)
    return F.when((nbins >= 1) & x.isNotNull() & (b <= nbins), b).cast("int")


def with_value_bin(prepared: DataFrame, value: str = "gov_dollars", edges: DataFrame | None = None) -> DataFrame:
    """Adds ``bin``, the decile bin of each row's value."""
    edges = decile_edge_array(prepared, value) if edges is None else edges
    return prepared.crossJoin(F.broadcast(edges)).withColumn("bin", bin_of(F.col(value), F.col("edges"))).drop("edges")


def bin_label(lo: Column, hi: Column, first: Column) -> Column:
    """Interval label '(lo, hi]' with edges rounded to 3 decimals and the first lowered by 0.001."""
    lo3 = F.round(lo, 3).cast("decimal(38,3)")
    lo3 = F.when(first, lo3 - F.lit(0.001).cast("decimal(38,3)")).otherwise(lo3)
    return F.concat(F.lit("("), format_decimal(lo3), F.lit(", "), format_decimal(F.round(hi, 3)), F.lit("]"))


def rate_by_value_decile(prepared: DataFrame) -> DataFrame:
    """Fraud rate per order-value decile bin with the bin's edges and interval label."""
    edges = decile_edge_array(prepared)
    binned = with_value_bin(prepared, edges=edges)
    agg = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("fraud_flag").cast("bigint").alias("fraudulent"),
    )
    e = F.col("edges")
    lo = F.try_element_at(e, F.col("bin"))
    hi = F.try_element_at(e, F.col("bin") + 1)
    return agg.crossJoin(F.broadcast(edges)).select(
        "bin",
        lo.alias("bin_lo"),
        hi.alias("bin_hi"),
        F.when(F.col("bin").isNotNull(), bin_label(lo, hi, F.col("bin") == 1)).alias("bin_label"),
        "orders",
        "fraudulent",
        safe_rate("fraudulent", "orders").alias("fraud_rate"),
    )


def rate_by_platform_value_decile(prepared: DataFrame) -> DataFrame:
    """Fraud rate per (platform as stored, order-value bin)."""
    binned = with_value_bin(prepared)
    agg = binned.groupBy("platform", "bin").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("fraud_flag").cast("bigint").alias("fraudulent"),
    )
    return agg.withColumn("fraud_rate", safe_rate("fraudulent", "orders"))


_P = f"WITH prepared AS ({PREPARED_ORDER_SHEET_SQL})"

_EDGES_CTE = """
q AS (SELECT quantile_cont(gov_dollars, [0.0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]) AS qs FROM prepared),
e AS (SELECT DISTINCT round(CAST(v AS DOUBLE), 6) AS edge FROM (SELECT unnest(qs) AS v FROM q) WHERE v IS NOT NULL),
edges AS (SELECT CAST(row_number() OVER (ORDER BY edge) - 1 AS INTEGER) AS edge_index, edge FROM e),
m AS (SELECT count(*) - 1 AS nb FROM edges)"""

VALUE_DECILE_EDGES_SQL = f"""{_P}, {_EDGES_CTE}
SELECT edge_index, edge AS edge_dollars FROM edges
"""

_BINNED = f"""{_P}, {_EDGES_CTE},
binned AS (
  SELECT p.*, CASE WHEN m.nb >= 1 AND p.gov_dollars IS NOT NULL
                    AND greatest(1, (SELECT count(*) FROM edges WHERE edge < p.gov_dollars)) <= m.nb
                   THEN CAST(greatest(1, (SELECT count(*) FROM edges WHERE edge < p.gov_dollars)) AS INTEGER) END AS bin
  FROM prepared p, m)"""


def _label_sql(lo: str, hi: str, first: str) -> str:
    def fmt(x: str) -> str:
        s = f"CAST(CAST({x} AS DECIMAL(38,3)) AS VARCHAR)"
        s = f"regexp_replace(regexp_replace({s}, '0+$', ''), '\\.$', '.0')"
        return f"CASE WHEN {s} = '-0.0' THEN '0.0' ELSE {s} END"

    lo3 = f"(CAST(round({lo}, 3) AS DECIMAL(38,3)) - CASE WHEN {first} THEN 0.001 ELSE 0 END)"
    return f"'(' || {fmt(lo3)} || ', ' || {fmt(f'round({hi}, 3)')} || ']'"


RATE_BY_VALUE_DECILE_SQL = f"""{_BINNED}
SELECT g.bin, lo.edge AS bin_lo, hi.edge AS bin_hi,
       CASE WHEN g.bin IS NOT NULL THEN {_label_sql("lo.edge", "hi.edge", "g.bin = 1")} END AS bin_label,
       g.orders, g.fraudulent, g.fraudulent / g.orders AS fraud_rate
FROM (SELECT bin, count(*) AS orders, CAST(sum(fraud_flag) AS BIGINT) AS fraudulent FROM binned GROUP BY bin) g
LEFT JOIN edges lo ON lo.edge_index = g.bin - 1
LEFT JOIN edges hi ON hi.edge_index = g.bin
"""

RATE_BY_PLATFORM_VALUE_DECILE_SQL = f"""{_BINNED}
SELECT platform, bin, count(*) AS orders, CAST(sum(fraud_flag) AS BIGINT) AS fraudulent,
       sum(fraud_flag) / count(*) AS fraud_rate
FROM binned GROUP BY platform, bin
"""
