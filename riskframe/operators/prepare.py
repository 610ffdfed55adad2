"""Preparation of the spreadsheet export into the typed order table the reports read.

The export is text typed by hand. Preparation trims, parses and derives calendar parts in
one projection, keeping every row (repeats and null ids included) and passing unknown
columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.calendar import calendar_parts
from riskframe.functions.text import field_names, parse_flag, parse_number, parse_timestamp, quoted, trim_text

# The fifteen history count and ratio fields of the export, in export order.
HISTORY_FIELDS = [
    "cx_device_order_num",
    "cx_address_order_num",
    "cx_card_order_num",
    "cx_order_num",
    "cx_unique_addresses",
    "unique_address_past_1day",
    "unique_address_past_7day",
    "fail_charges_1hr",
    "fail_charges_1d",
    "fail_charges_7d",
    "device_deliveries",
    "device_pct_chargeback",
    "ccr_past_deliveries",
    "ccr_chargeback_deliveries",
    "cx_pct_chargeback",
]

# Numeric text fields coerced to double.
NUMERIC_FIELDS = ["gov", "consumer_age_days", "chargeback_cost", "risk_score", *HISTORY_FIELDS]

FLAG_FIELDS = ["received_chargeback", "is_fraudulent_chargeback"]
ID_FIELDS = ["delivery_id", "consumer_id"]

# The 25 fields the export is expected to carry, in the order the report documents them.
EXPECTED_FIELDS = [
    "delivery_id",
    "created_at",
    "consumer_id",
    "gov",
    "consumer_age_days",
    "platform",
    "received_chargeback",
    "is_fraudulent_chargeback",
    "chargeback_cost",
    *HISTORY_FIELDS[:7],
    "risk_score",
    *HISTORY_FIELDS[7:],
]

# Output column order of the prepared table (extra columns follow).
PREPARED_COLUMNS = [
    "delivery_id",
    "created_at",
    "consumer_id",
    "gov",
    "gov_dollars",
    "consumer_age_days",
    "platform",
    "received_chargeback",
    "is_fraudulent_chargeback",
    "fraud_flag",
    "chargeback_cost",
    *HISTORY_FIELDS[:7],
    "risk_score",
    *HISTORY_FIELDS[7:],
    "date",
    "hour",
    "dow",
    "dow_label",
    "analyst_note",
]


def require_created_at(df: DataFrame) -> None:
    """Raises a clear error when the export has no order-time column."""
    if "created_at" not in [c.lower() for c in df.columns]:
        raise ValueError("the order export has no created_at column; order times are required")


def _id(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast("bigint")
    if isinstance(df.schema[name].dataType, T.IntegralType):
        return F.col(name).cast("bigint")
    t = _trimmed(df, name)
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast("bigint"))


def _trimmed(df: DataFrame, name: str) -> Column:
    pre = f"{_TRIMMED}{name}"
    return F.col(pre) if pre in df.columns else trim_text(name)


def _number(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast("double")
    if isinstance(df.schema[name].dataType, T.NumericType):
        c = F.col(name).cast("double")
        return F.when(~F.isnan(c), c)
    return parse_number(_trimmed(df, name), trimmed=True)


def _flag(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(0)
    return parse_flag(_trimmed(df, name), trimmed=True)


def _timestamp(df: DataFrame) -> Column:
    dt = df.schema["created_at"].dataType
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return F.col("created_at").cast("timestamp_ntz")
    return parse_timestamp(_trimmed(df, "created_at"), trimmed=True)


_TRIMMED = "__trimmed_"


# What preparation derives. An export's own columns of these names get a prefix.
DERIVED_FIELDS = ["gov_dollars", "fraud_flag", "date", "hour", "dow", "dow_label"]
EXPORT_PREFIX = "export_"


# Fields that orders are grouped by, and the column metadata that marks one the export lacks.
SEGMENT_FIELDS = ["platform", "cx_unique_addresses", "fail_charges_1d"]
ABSENT = "absent"


def _pretrim(raw: DataFrame) -> DataFrame:
    """Adds each parsed text field trimmed once, so parsing does not trim it again per
    branch. The trimmed copies are dropped by ``prepare_orders``."""
    fields = [*ID_FIELDS, "created_at", *NUMERIC_FIELDS, *FLAG_FIELDS]
    text = [n for n in fields if n in raw.columns and isinstance(raw.schema[n].dataType, T.StringType)]
    return raw.withColumns({f"{_TRIMMED}{n}": trim_text(n) for n in text})


def prepare_orders(raw: DataFrame) -> DataFrame:
    """Types and enriches the raw export (one output row per input row).

    An export without delivery ids counts each row as a delivery. Segment fields that the
    export lacks are null and marked as absent, so their segment tables stay empty.
    Adds gov_dollars (null gov counted as 0), fraud_flag (the fraud-chargeback flag) and
    the calendar parts date, hour, dow and dow_label, null when the time is unparseable.
    Extra columns follow unchanged; one named like a column added here becomes
    ``export_<name>``.
    """
    names = field_names(raw.columns)
    raw = raw.toDF(*field_names(EXPORT_PREFIX + n if n in DERIVED_FIELDS else n for n in names))
    require_created_at(raw)
    raw = _pretrim(raw)
    typed: dict[str, Column] = {n: _id(raw, n) for n in ID_FIELDS}
    if "delivery_id" not in raw.columns:
        typed["delivery_id"] = F.monotonically_increasing_id()
    typed["created_at"] = _timestamp(raw)
    for n in NUMERIC_FIELDS:
        typed[n] = _number(raw, n)
    typed["gov"] = F.coalesce(typed["gov"], F.lit(0.0))
    typed["gov_dollars"] = typed["gov"] / 100.0
    for n in FLAG_FIELDS:
        typed[n] = _flag(raw, n).cast("int")
    typed["fraud_flag"] = typed["is_fraudulent_chargeback"]
    for n in ("platform", "analyst_note"):
        typed[n] = F.col(n).cast("string") if n in raw.columns else F.lit(None).cast("string")
    extras = [quoted(c) for c in raw.columns if c not in typed and not c.startswith(_TRIMMED)]
    absent = {ABSENT: True}
    staged = raw.select(
        *[typed[n].alias(n) if n in raw.columns or n not in SEGMENT_FIELDS else typed[n].alias(n, metadata=absent) for n in typed],
        *extras,
    )
    out = calendar_parts(staged, "created_at")
    return out.select(*PREPARED_COLUMNS, *extras)


# Reference SQL (DuckDB) for the prepared export, over a view named order_sheet. Other
# report queries build on it as a common table expression named prepared.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim_sql(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


_NUM_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _number_sql(col: str) -> str:
    t = _trim_sql(col)
    return f"CASE WHEN regexp_full_match({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


def _flag_sql(col: str) -> str:
    t = f"lower({_trim_sql(col)})"
    return (
        f"CASE WHEN {t} IN ('1','true','t','yes','y') THEN 1 "
        f"WHEN {t} IN ('0','false','f','no','n') THEN 0 "
        f"WHEN regexp_full_match({t}, '{_NUM_RE}') THEN CASE WHEN TRY_CAST({t} AS DOUBLE) <> 0 THEN 1 ELSE 0 END "
        f"ELSE 0 END"
    )


def _timestamp_sql(col: str) -> str:
    t = _trim_sql(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}') "
        f"THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%f') "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M') END"
    )


PREPARED_ORDER_SHEET_SQL = f"""
SELECT delivery_id, created_at, consumer_id, gov, gov / 100.0 AS gov_dollars, consumer_age_days,
       platform, received_chargeback, is_fraudulent_chargeback,
       is_fraudulent_chargeback AS fraud_flag, chargeback_cost,
       {", ".join(HISTORY_FIELDS[:7])}, risk_score, {", ".join(HISTORY_FIELDS[7:])},
       CAST(created_at AS DATE) AS date, CAST(hour(created_at) AS INTEGER) AS hour,
       CAST(isodow(created_at) - 1 AS INTEGER) AS dow, strftime(created_at, '%a') AS dow_label,
       analyst_note
FROM (
  SELECT CAST(delivery_id AS BIGINT) AS delivery_id, CAST(consumer_id AS BIGINT) AS consumer_id,
         {_timestamp_sql("created_at")} AS created_at,
         coalesce({_number_sql("gov")}, 0.0) AS gov,
         {", ".join(f"{_number_sql(c)} AS {c}" for c in NUMERIC_FIELDS if c != "gov")},
         CAST({_flag_sql("received_chargeback")} AS INTEGER) AS received_chargeback,
         CAST({_flag_sql("is_fraudulent_chargeback")} AS INTEGER) AS is_fraudulent_chargeback,
         platform, analyst_note
  FROM order_sheet
) typed
"""
