"""Checks on the raw spreadsheet export: how its text parses, how complete each field is,
and which rows cannot be placed in time or identified.

These read the raw export (before ``prepare_orders``) and apply exactly the same parsing
expressions, so a profile always agrees with what the reports see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.text import parse_flag, parse_number, parse_timestamp, trim_text
from riskframe.operators.prepare import (
    EXPECTED_FIELDS,
    FLAG_FIELDS,
    ID_FIELDS,
    NUMERIC_FIELDS,
    PREPARED_ORDER_SHEET_SQL,
    _number_sql,
    _timestamp_sql,
    _flag_sql,
    require_created_at,
)


def _lower_names(raw: DataFrame) -> DataFrame:
    return raw.toDF(*[c.strip().lower() for c in raw.columns])


def parse_timestamp_values(raw: DataFrame) -> DataFrame:
    """One row per distinct order-time text (null included): the text, the timestamp it
    parses to (or null) and how many rows carry it. Grouping comes first, so each distinct
    text is parsed once."""
    raw = _lower_names(raw)
    counts = raw.groupBy(F.col("created_at").cast("string").alias("raw")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw", parse_timestamp("raw").alias("parsed"), "row_count")


def flag_text_values(raw: DataFrame) -> DataFrame:
    """One row per distinct text of the two chargeback flags taken together: the text, the
    0/1 it maps to, and its occurrences over both columns."""
    raw = _lower_names(raw)
    present = [c for c in FLAG_FIELDS if c in raw.columns]
    if not present:
        return raw.sparkSession.createDataFrame([], "raw string, flag int, row_count bigint")
    values = raw.select(F.explode(F.array(*[F.col(c).cast("string") for c in present])).alias("raw"))
    counts = values.groupBy("raw").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw", parse_flag("raw").alias("flag"), "row_count")


def numeric_text_values(raw: DataFrame) -> DataFrame:
    """Per numeric text field: rows, nulls, values that parse as numbers, junk (non-null
    values that do not), and the least and greatest parsed number."""
    raw = _lower_names(raw)
    fields = [c for c in NUMERIC_FIELDS if c in raw.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in fields:
        num = parse_number(c)
        aggs += [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"z_{c}"),
            F.count(num).alias(f"p_{c}"),
            F.count(F.when(F.col(c).isNotNull() & num.isNull(), F.lit(1))).alias(f"j_{c}"),
            F.min(num).alias(f"lo_{c}"),
            F.max(num).alias(f"hi_{c}"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col("rows").alias("row_count"),
                F.col(f"z_{c}").alias("nulls"),
                F.col(f"p_{c}").alias("parsed"),
                F.col(f"j_{c}").alias("junk"),
                F.col(f"lo_{c}").alias("min_value"),
                F.col(f"hi_{c}").alias("max_value"),
            )
            for c in fields
        ]
    )
    return wide.select(F.inline(rows))


def _unusable(raw: DataFrame, name: str) -> Column:
    """Non-null values that preparation turns into null (0 for flags and pass-through text)."""
    c = F.col(name)
    dt = raw.schema[name].dataType
    if name == "created_at":
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            return F.lit(0)
        return F.count(F.when(c.isNotNull() & parse_timestamp(name).isNull(), F.lit(1)))
    if name in NUMERIC_FIELDS and not isinstance(dt, T.NumericType):
        return F.count(F.when(c.isNotNull() & parse_number(name).isNull(), F.lit(1)))
    if name in NUMERIC_FIELDS:
        return F.count(F.when(c.isNotNull() & F.isnan(c.cast("double")), F.lit(1)))
    if name in ID_FIELDS and not isinstance(dt, T.IntegralType):
        t = trim_text(name)
        return F.count(F.when(c.isNotNull() & ~t.rlike(r"^[+-]?[0-9]{1,18}$"), F.lit(1)))
    return F.lit(0)


def order_sheet_field_profile(raw: DataFrame) -> DataFrame:
    """One row per expected field and per extra column: whether it is expected and present,
    row count, non-null values and values preparation cannot use. Missing fields have zero
    counts. Fails when the order-time column is absent."""
    raw = _lower_names(raw)
    require_created_at(raw)
    extras = [c for c in raw.columns if c not in EXPECTED_FIELDS]
    fields = [*EXPECTED_FIELDS, *extras]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in fields:
        if c in raw.columns:
            aggs += [F.count(c).alias(f"n_{c}"), _unusable(raw, c).alias(f"u_{c}")]
    wide = raw.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = []
    for c in fields:
        present = c in raw.columns
        rows.append(
            F.struct(
                F.lit(c).alias("field"),
                F.lit(c in EXPECTED_FIELDS).alias("expected"),
                F.lit(present).alias("present"),
                (F.col("rows") if present else zero).cast("bigint").alias("row_count"),
                (F.col(f"n_{c}") if present else zero).cast("bigint").alias("non_null"),
                (F.col(f"u_{c}") if present else zero).cast("bigint").alias("unusable"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def order_sheet_quarantine(raw: DataFrame) -> DataFrame:
    """Rows with no delivery id or an order time that does not parse, with the reasons.
    The reports keep these rows; this table sets them aside for repair."""
    raw = _lower_names(raw)
    require_created_at(raw)

    def col(name: str, typ: str) -> Column:
        return F.col(name).cast(typ) if name in raw.columns else F.lit(None).cast(typ)

    ids = {n: col(n, "string") for n in ID_FIELDS}
    for n in ID_FIELDS:
        if n in raw.columns and isinstance(raw.schema[n].dataType, T.IntegralType):
            ids[n] = F.col(n).cast("bigint")
        elif n in raw.columns:
            t = trim_text(n)
            ids[n] = F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast("bigint"))
        else:
            ids[n] = F.lit(None).cast("bigint")
    missing_id = ids["delivery_id"].isNull()
    bad_time = parse_timestamp("created_at").isNull()
    if isinstance(raw.schema["created_at"].dataType, (T.TimestampType, T.TimestampNTZType)):
        bad_time = F.col("created_at").isNull()
    return raw.where(missing_id | bad_time).select(
        ids["delivery_id"].alias("delivery_id"),
        ids["consumer_id"].alias("consumer_id"),
        F.col("created_at").cast("string").alias("raw_created_at"),
        missing_id.alias("missing_id"),
        bad_time.alias("bad_time"),
        col("gov", "string").alias("gov"),
        col("platform", "string").alias("platform"),
    )


PARSE_TIMESTAMP_VALUES_SQL = f"""
SELECT created_at AS raw, {_timestamp_sql("created_at")} AS parsed, count(*) AS row_count
FROM order_sheet GROUP BY created_at
"""

FLAG_TEXT_VALUES_SQL = f"""
WITH v AS (SELECT received_chargeback AS raw FROM order_sheet
           UNION ALL SELECT is_fraudulent_chargeback FROM order_sheet)
SELECT raw, CAST({_flag_sql("raw")} AS INTEGER) AS flag, count(*) AS row_count FROM v GROUP BY raw
"""

NUMERIC_TEXT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) AS row_count, count(*) - count({c}) AS nulls, "
    f"count({_number_sql(c)}) AS parsed, count({c}) - count({_number_sql(c)}) AS junk, "
    f"min({_number_sql(c)}) AS min_value, max({_number_sql(c)}) AS max_value FROM order_sheet"
    for c in NUMERIC_FIELDS
)

ORDER_SHEET_QUARANTINE_SQL = f"""
SELECT delivery_id, consumer_id, created_at AS raw_created_at, delivery_id IS NULL AS missing_id,
       ({_timestamp_sql("created_at")}) IS NULL AS bad_time, gov, platform
FROM order_sheet
WHERE delivery_id IS NULL OR ({_timestamp_sql("created_at")}) IS NULL
"""

ORDER_SHEET_CLEAN_SQL = PREPARED_ORDER_SHEET_SQL
