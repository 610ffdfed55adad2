"""History features of each current order: consumer, address, card, device and
failed-charge history, derived from the order log, failed charges and dispute labels.

Orders are placed on each entity's timeline in (created_at, delivery_id) order. Orders
without a time get null features and are not counted for others; a null entity key gives
null for that entity's features only.

All features of a consumer come from one shuffle by consumer, as windows over the consumer's
orders and failed charges. Consumers with very many rows, such as an aggregator account, would
stall a task that way. Theirs go through ``chunked_running_sums``, which splits them by time.
There, sliding-window counts use a sweep over timeline events instead of a range window:

* distinct addresses in (t − Δ, t]: each use of an address at s keeps the address active
  from s until its next use or s + Δ, whichever comes first. These intervals are
  disjoint per address, so the number of active intervals at t is the number of distinct
  addresses used in (t − Δ, t]; a +1 at each start and a −1 at each end, summed up to t
  (events at t counted), gives it.
* failed charges in [t − Δ, t): a +1 at each attempt and a −1 at attempt + Δ, summed
  strictly before t.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.stats import safe_rate
from riskframe.operators.timeline import by_size, chunked_running_sums, gathered, keyed_running_sums
from riskframe.session import store_rows


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def _order_key() -> list[Column]:
    return [F.col("created_at"), F.col("delivery_id")]


def address_sequence(timed: DataFrame) -> DataFrame:
    """Adds cx_address_order_num (position among the consumer's orders to that address)
    and the time of the consumer's next order to the same address."""
    numbered = {"cx_address_order_num": F.lit(1)}
    done = chunked_running_sums(timed, ["consumer_id", "address_id"], _order_key(), numbered, "created_at", next_of="created_at")
    known = F.col("address_id").isNotNull()
    return done.withColumns({
        "cx_address_order_num": F.when(known, F.col("cx_address_order_num")).cast("bigint"),
        "_next_address_use": F.when(known, F.col("_next_created_at")),
    }).drop("_next_created_at")


def order_numbers(timed: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """delivery_id and, for each of ``keys``, the order's position among the consumer's orders
    with the same value (null for a null one). All are counted in one pass, in which an order
    has a row for each key."""
    uses = F.array(*[F.struct(F.lit(name).alias("number"), value.cast("bigint").alias("value")) for name, value in keys.items()])
    uses = timed.select("delivery_id", "consumer_id", "created_at", F.inline(uses)).where(F.col("value").isNotNull())
    placed = chunked_running_sums(uses, ["consumer_id", "number", "value"], _order_key(), {"place": F.lit(1)}, "created_at")
    return placed.groupBy("delivery_id").agg(
        *[F.max(F.when(F.col("number") == name, F.col("place"))).cast("bigint").alias(name) for name in keys]
    )


def with_device_history(orders: DataFrame) -> DataFrame:
    """Adds device_deliveries (device orders to date, this one included) and
    device_prior_chargebacks (earlier disputed orders on the device, any consumer). Both are null
    for orders without a time or device."""
    placed = F.col("created_at").isNotNull() & F.col("device_id").isNotNull()
    done = keyed_running_sums(
        orders.where(placed), ["device_id"], _order_key(),
        {"_dev_n": F.lit(1), "_dev_cb": F.col("received_chargeback")}, "created_at",
    )
    done = done.select(
        *orders.columns,
        F.col("_dev_n").cast("bigint").alias("device_deliveries"),
        (F.col("_dev_cb") - F.col("received_chargeback")).cast("bigint").alias("device_prior_chargebacks"),
    )
    return done.unionByName(orders.where(~placed), allowMissingColumns=True)


def _device_share() -> Column:
    """device_pct_chargeback: the disputed share of the device's earlier orders, 0 without any."""
    known = F.col("device_deliveries").isNotNull()
    return F.when(known, safe_rate("device_prior_chargebacks", F.col("device_deliveries") - 1)).alias("device_pct_chargeback")


def _address_events(timed: DataFrame) -> DataFrame:
    """Start and end events of each address's active interval (kind 0: counted at t)."""
    used = timed.where(F.col("address_id").isNotNull())
    s = F.col("created_at")
    nxt = F.col("_next_address_use")
    end1 = F.least(F.coalesce(nxt, s + _hours(24)), s + _hours(24))
    end7 = F.least(F.coalesce(nxt, s + _hours(168)), s + _hours(168))
    ev = F.array(
        F.struct(s.alias("ts"), F.lit(1).alias("a1"), F.lit(1).alias("a7")),
        F.struct(end1.alias("ts"), F.lit(-1).alias("a1"), F.lit(0).alias("a7")),
        F.struct(end7.alias("ts"), F.lit(0).alias("a1"), F.lit(-1).alias("a7")),
    )
    return used.select("consumer_id", F.inline(ev)).withColumn("kind", F.lit(0))


def distinct_attempts(failures: DataFrame) -> DataFrame:
    """Failed charge attempts of known consumers, repeated rows counted once."""
    return (
        failures.where(F.col("consumer_id").isNotNull())
        .select("attempt_id", "consumer_id", F.col("attempted_at").cast("timestamp_ntz").alias("attempted_at"))
        .dropDuplicates()
    )


def _failure_events(failures: DataFrame) -> DataFrame:
    """+1 at each attempt, −1 when it leaves each look-back window (kind 2: counted
    strictly before t)."""
    a = F.col("attempted_at")
    ev = F.array(
        F.struct(a.alias("ts"), F.lit(1).alias("f1"), F.lit(1).alias("f24"), F.lit(1).alias("f168")),
        F.struct((a + _hours(1)).alias("ts"), F.lit(-1).alias("f1"), F.lit(0).alias("f24"), F.lit(0).alias("f168")),
        F.struct((a + _hours(24)).alias("ts"), F.lit(0).alias("f1"), F.lit(-1).alias("f24"), F.lit(0).alias("f168")),
        F.struct((a + _hours(168)).alias("ts"), F.lit(0).alias("f1"), F.lit(0).alias("f24"), F.lit(-1).alias("f168")),
    )
    return distinct_attempts(failures).select("consumer_id", F.inline(ev)).withColumn("kind", F.lit(2))


def with_consumer_timeline(timed: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Adds the consumer-timeline features that the input allows:

    always cx_order_num and consumer_age_days; ccr_past_deliveries,
    ccr_chargeback_deliveries and cx_pct_chargeback when received_chargeback is present;
    cx_unique_addresses and unique_address_past_1day/7day when cx_address_order_num and
    _next_address_use are present (``address_sequence``); fail_charges_1hr/1d/7d
    when ``failures`` is given.
    """
    has_cb = "received_chargeback" in timed.columns
    has_addr = "_next_address_use" in timed.columns
    base_cols = timed.columns
    zero = F.lit(0)
    q = timed.withColumns({"ts": F.col("created_at"), "kind": F.lit(1)})
    sums: dict[str, Column] = {"_n": F.when(F.col("kind") == 1, 1).otherwise(0)}
    parts = [q]
    if has_cb:
        sums["_cb"] = F.coalesce(F.when(F.col("kind") == 1, F.col("received_chargeback")), zero)
    if has_addr:
        sums["_new"] = F.when((F.col("kind") == 1) & (F.col("cx_address_order_num") == 1), 1).otherwise(0)
        sums["_a1"] = F.coalesce(F.col("a1"), zero)
        sums["_a7"] = F.coalesce(F.col("a7"), zero)
        parts.append(_address_events(timed))
    if failures is not None:
        for n in ("f1", "f24", "f168"):
            sums[f"_{n}"] = F.coalesce(F.col(n), zero)
        parts.append(_failure_events(failures))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p, allowMissingColumns=True)
    order = [F.col("ts"), F.col("kind"), F.col("delivery_id")]
    first_date = {"_first_date": F.when(F.col("kind") == 1, F.to_date("ts"))}
    done = chunked_running_sums(events, ["consumer_id"], order, sums, "ts", key_min=first_date)
    done = done.where(F.col("kind") == 1)
    out = {
        "consumer_age_days": F.datediff(F.to_date("created_at"), F.col("_first_date")).cast("int"),
        "cx_order_num": F.col("_n").cast("bigint"),
    }
    if has_cb:
        out["ccr_past_deliveries"] = (F.col("_n") - 1).cast("bigint")
        out["ccr_chargeback_deliveries"] = (F.col("_cb") - F.col("received_chargeback")).cast("bigint")
        out["cx_pct_chargeback"] = safe_rate(F.col("_cb") - F.col("received_chargeback"), F.col("_n") - 1)
    if has_addr:
        out["cx_unique_addresses"] = F.col("_new").cast("bigint")
        out["unique_address_past_1day"] = F.col("_a1").cast("bigint")
        out["unique_address_past_7day"] = F.col("_a7").cast("bigint")
    if failures is not None:
        out["fail_charges_1hr"] = F.col("_f1").cast("bigint")
        out["fail_charges_1d"] = F.col("_f24").cast("bigint")
        out["fail_charges_7d"] = F.col("_f168").cast("bigint")
    return done.select(*base_cols, *[c.alias(n) for n, c in out.items()])


HISTORY_COLUMNS = [
    "delivery_id", "created_at", "consumer_id", "platform", "device_id", "address_id", "card_id", "gov",
    "risk_score", "received_chargeback", "is_fraudulent_chargeback", "chargeback_cost", "consumer_age_days",
    "cx_order_num", "cx_device_order_num", "cx_address_order_num", "cx_card_order_num", "cx_unique_addresses",
    "unique_address_past_1day", "unique_address_past_7day", "fail_charges_1hr", "fail_charges_1d",
    "fail_charges_7d", "device_deliveries", "device_prior_chargebacks", "device_pct_chargeback",
    "ccr_past_deliveries", "ccr_chargeback_deliveries", "cx_pct_chargeback",
]

#: The position among the consumer's orders with the same value of a column.
_PLACES = {"cx_device_order_num": "device_id", "cx_address_order_num": "address_id", "cx_card_order_num": "card_id"}


def _whole_timelines(timed: DataFrame, attempts: DataFrame | None, count: int) -> DataFrame:
    """``consumer_features`` of consumers whose rows fit into one task."""
    rows = timed.withColumns({"ts": F.col("created_at"), "kind": F.lit(1)}).drop("created_at")
    if attempts is not None:
        tried = attempts.select("consumer_id", F.col("attempted_at").alias("ts"), F.lit(2).alias("kind"))
        rows = rows.unionByName(tried, allowMissingColumns=True)
    rows = gathered(rows, ["consumer_id"], count)  # serves every window below
    placed = {name: key for name, key in _PLACES.items() if key in timed.columns}
    for name, key in placed.items():
        same = Window.partitionBy("consumer_id", key).orderBy("ts", "delivery_id")
        rows = rows.withColumn(name, F.when(F.col(key).isNotNull(), F.row_number().over(same)).cast("bigint"))
    upto = Window.partitionBy("consumer_id").orderBy("ts", "kind", "delivery_id").rowsBetween(Window.unboundedPreceding, 0)
    is_order = F.col("kind") == 1
    rows = rows.withColumns({
        "cx_order_num": F.count(F.when(is_order, 1)).over(upto),
        "_first": F.min(F.when(is_order, F.col("ts"))).over(upto),
    })
    out = {
        "consumer_age_days": F.datediff(F.to_date("ts"), F.to_date("_first")).cast("int"),
        "cx_order_num": F.col("cx_order_num"),
    } | {name: F.col(name) for name in placed}
    if "received_chargeback" in timed.columns:
        rows = rows.withColumn("_cb", F.sum(F.coalesce("received_chargeback", F.lit(0))).over(upto))
        before, bad = F.col("cx_order_num") - 1, F.col("_cb") - F.col("received_chargeback")
        out |= {"ccr_past_deliveries": before, "ccr_chargeback_deliveries": bad.cast("bigint"), "cx_pct_chargeback": safe_rate(bad, before)}
    past = "OVER (PARTITION BY consumer_id ORDER BY ts RANGE BETWEEN INTERVAL '{}' DAY TO SECOND PRECEDING AND {})"
    recent = {}
    if "address_id" in timed.columns:
        rows = rows.withColumn("cx_unique_addresses", F.count(F.when(F.col("cx_address_order_num") == 1, 1)).over(upto))
        out["cx_unique_addresses"] = F.col("cx_unique_addresses")
        for name, span in {"unique_address_past_1day": "0 23:59:59.999999", "unique_address_past_7day": "6 23:59:59.999999"}.items():
            recent[name] = F.expr(f"size(collect_set(address_id) {past.format(span, 'CURRENT ROW')})").cast("bigint")
    if attempts is not None:
        for name, span in {"fail_charges_1hr": "0 01:00:00", "fail_charges_1d": "1 00:00:00", "fail_charges_7d": "7 00:00:00"}.items():
            until = "INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING"
            recent[name] = F.expr(f"count(CASE WHEN kind = 2 THEN 1 END) {past.format(span, until)}")
    rows = rows.withColumns(recent).where(is_order)
    kept = [F.col("ts").alias(c) if c == "created_at" else F.col(c) for c in timed.columns]
    return rows.select(*kept, *[c.alias(n) for n, c in out.items()], *recent)


def _split_timelines(timed: DataFrame, attempts: DataFrame | None) -> DataFrame:
    """``consumer_features`` of consumers with too many rows for one task."""
    rows = address_sequence(timed) if "address_id" in timed.columns else timed
    done = with_consumer_timeline(rows, attempts).drop(*[c for c in timed.columns if c != "delivery_id"], "_next_address_use")
    others = {name: F.col(key) for name, key in _PLACES.items() if key in timed.columns and key != "address_id"}
    return done.join(order_numbers(timed, others), "delivery_id", "left") if others else done


def consumer_features(orders: DataFrame, failures: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Adds the consumer's history at each order, as far as the input allows:

    always cx_order_num and consumer_age_days; the order numbers of the address_id, device_id
    and card_id present; with address_id also the counts of distinct addresses; with
    received_chargeback the consumer's earlier chargebacks; with ``failures`` the failed charges
    before the order. Orders without a time get nulls.

    The orders keep their columns on the way, so nothing is joined back to them. Consumers are
    counted, and large ones worked out, from ``stored``: the same orders where they are cheap to
    read, by default ``orders``."""
    stored = orders if stored is None else stored
    timed = F.col("created_at").isNotNull()
    attempts = [] if failures is None else [distinct_attempts(failures)]
    read = [c for c in ("delivery_id", "consumer_id", "created_at", *_PLACES.values(), "received_chargeback") if c in stored.columns]
    tables = [stored.where(timed).select(*read), *attempts]
    whole, large, count = by_size(["consumer_id"], *tables, also=orders.where(timed))
    done = _whole_timelines(whole[-1], whole[1] if attempts else None, count)
    if large:
        features = _split_timelines(large[0], large[1] if attempts else None)
        done = done.unionByName(large[-1].join(features, "delivery_id", "left"))
    return done.unionByName(orders.where(~timed), allowMissingColumns=True)


def _consumer_columns(orders: DataFrame, keep: list[str], read: list[str], names: list[str], failures: DataFrame | None = None) -> DataFrame:
    """Per order, the columns in ``keep`` and the consumer features in ``names``, worked out from
    the columns in ``read``."""
    orders = store_rows(orders.select("delivery_id", "consumer_id", "created_at", *read))
    return consumer_features(orders, failures).select(*keep, *names)


def history_features(labeled: DataFrame, failures: DataFrame) -> DataFrame:
    """The enriched order table: each labeled current order with all history features.

    ``labeled`` is read by several passes and should be stored. The orders are shuffled by device
    and then by consumer, and take each step's features along.
    """
    orders = with_device_history(labeled.select(*[c for c in HISTORY_COLUMNS if c in labeled.columns]))
    done = consumer_features(orders, failures, stored=labeled)
    return done.withColumn("device_pct_chargeback", _device_share()).select(*HISTORY_COLUMNS)


def consumer_age(current: DataFrame) -> DataFrame:
    """Days from the consumer's first order date to each order's date."""
    return _consumer_columns(current, ["delivery_id", "consumer_id"], [], ["consumer_age_days"])


def order_sequences(current: DataFrame) -> DataFrame:
    """The order's position among the consumer's orders overall and on its device,
    address and card."""
    names = ["cx_order_num", "cx_device_order_num", "cx_address_order_num", "cx_card_order_num"]
    return _consumer_columns(current, ["delivery_id"], ["device_id", "address_id", "card_id"], names)


def lifetime_addresses(current: DataFrame) -> DataFrame:
    """Distinct addresses the consumer used up to and including each order."""
    return _consumer_columns(current, ["delivery_id"], ["address_id"], ["cx_unique_addresses"])


def address_velocity(current: DataFrame) -> DataFrame:
    """Distinct addresses the consumer used in the 24 hours and 7 days up to each order."""
    return _consumer_columns(current, ["delivery_id"], ["address_id"], ["unique_address_past_1day", "unique_address_past_7day"])


def address_features(current: DataFrame) -> DataFrame:
    """Lifetime and windowed distinct-address counts together, from one timeline pass."""
    names = ["cx_unique_addresses", "unique_address_past_1day", "unique_address_past_7day"]
    return _consumer_columns(current, ["delivery_id"], ["address_id"], names)


def failed_charge_velocity(current: DataFrame, failures: DataFrame) -> DataFrame:
    """Failed charges of the consumer in the hour, day and week before each order."""
    return _consumer_columns(current, ["delivery_id"], [], ["fail_charges_1hr", "fail_charges_1d", "fail_charges_7d"], failures)


def device_history(labeled: DataFrame) -> DataFrame:
    """The device's deliveries to date and its prior chargeback count and share."""
    orders = store_rows(labeled.select("delivery_id", "created_at", "device_id", "received_chargeback"))
    return with_device_history(orders).select("delivery_id", "device_deliveries", "device_prior_chargebacks", _device_share())


def consumer_history(labeled: DataFrame) -> DataFrame:
    """The consumer's earlier deliveries, earlier chargebacks and their ratio."""
    names = ["ccr_past_deliveries", "ccr_chargeback_deliveries", "cx_pct_chargeback"]
    return _consumer_columns(labeled, ["delivery_id"], ["received_chargeback"], names)


def _reference_sql() -> dict[str, str]:
    """Brute-force reference SQL (DuckDB): every feature by a self-join over the timeline,
    written independently of the chunked sweep above."""
    from riskframe.operators.disputes import CHARGEBACK_LABELS_SQL
    from riskframe.operators.order_log import CURRENT_ORDERS_SQL

    base = f"""WITH cur AS ({CURRENT_ORDERS_SQL}),
lab AS ({CHARGEBACK_LABELS_SQL}),
t AS (SELECT cur.*, lab.received_chargeback, lab.is_fraudulent_chargeback, lab.chargeback_cost
      FROM cur JOIN lab USING (delivery_id) WHERE cur.created_at IS NOT NULL),
att AS (SELECT DISTINCT attempt_id, consumer_id, attempted_at FROM failed_charges WHERE consumer_id IS NOT NULL),
before_eq AS (SELECT o.delivery_id AS id, p.* FROM t o JOIN t p ON p.consumer_id = o.consumer_id
              AND (p.created_at < o.created_at OR (p.created_at = o.created_at AND p.delivery_id <= o.delivery_id))),
age AS (SELECT delivery_id, CAST(date_diff('day', min(CAST(created_at AS DATE)) OVER (PARTITION BY consumer_id),
               CAST(created_at AS DATE)) AS INTEGER) AS consumer_age_days FROM t),
seq AS (SELECT delivery_id,
          row_number() OVER (PARTITION BY consumer_id ORDER BY created_at, delivery_id) AS cx_order_num,
          CASE WHEN device_id IS NOT NULL THEN row_number() OVER (PARTITION BY consumer_id, device_id ORDER BY created_at, delivery_id) END AS cx_device_order_num,
          CASE WHEN address_id IS NOT NULL THEN row_number() OVER (PARTITION BY consumer_id, address_id ORDER BY created_at, delivery_id) END AS cx_address_order_num,
          CASE WHEN card_id IS NOT NULL THEN row_number() OVER (PARTITION BY consumer_id, card_id ORDER BY created_at, delivery_id) END AS cx_card_order_num
        FROM t),
life AS (SELECT id AS delivery_id, count(DISTINCT address_id) AS cx_unique_addresses FROM before_eq GROUP BY id),
vel AS (SELECT o.delivery_id,
          count(DISTINCT p.address_id) FILTER (WHERE p.created_at > o.created_at - INTERVAL 24 HOUR) AS unique_address_past_1day,
          count(DISTINCT p.address_id) AS unique_address_past_7day
        FROM t o JOIN t p ON p.consumer_id = o.consumer_id AND p.created_at <= o.created_at
             AND p.created_at > o.created_at - INTERVAL 168 HOUR
        GROUP BY o.delivery_id),
fails AS (SELECT o.delivery_id,
          count(a.attempt_id) FILTER (WHERE a.attempted_at >= o.created_at - INTERVAL 1 HOUR) AS fail_charges_1hr,
          count(a.attempt_id) FILTER (WHERE a.attempted_at >= o.created_at - INTERVAL 24 HOUR) AS fail_charges_1d,
          count(a.attempt_id) AS fail_charges_7d
        FROM t o LEFT JOIN att a ON a.consumer_id = o.consumer_id AND a.attempted_at < o.created_at
             AND a.attempted_at >= o.created_at - INTERVAL 168 HOUR
        GROUP BY o.delivery_id),
dev AS (SELECT o.delivery_id, count(*) AS device_deliveries,
          CAST(coalesce(sum(p.received_chargeback) FILTER (WHERE p.delivery_id <> o.delivery_id), 0) AS BIGINT) AS device_prior_chargebacks
        FROM t o JOIN t p ON p.device_id = o.device_id
             AND (p.created_at < o.created_at OR (p.created_at = o.created_at AND p.delivery_id <= o.delivery_id))
        GROUP BY o.delivery_id),
hist AS (SELECT id AS delivery_id, count(*) - 1 AS ccr_past_deliveries,
           CAST(coalesce(sum(received_chargeback) FILTER (WHERE delivery_id <> id), 0) AS BIGINT) AS ccr_chargeback_deliveries
         FROM before_eq GROUP BY id)"""
    cols = {
        "consumer_age": ("consumer_id, age.consumer_age_days", "LEFT JOIN age USING (delivery_id)"),
        "order_sequences": ("seq.cx_order_num, seq.cx_device_order_num, seq.cx_address_order_num, seq.cx_card_order_num",
                            "LEFT JOIN seq USING (delivery_id)"),
        "lifetime_addresses": ("life.cx_unique_addresses", "LEFT JOIN life USING (delivery_id)"),
        "address_velocity": ("vel.unique_address_past_1day, vel.unique_address_past_7day",
                             "LEFT JOIN vel USING (delivery_id)"),
        "failed_charge_velocity": ("fails.fail_charges_1hr, fails.fail_charges_1d, fails.fail_charges_7d",
                                   "LEFT JOIN fails USING (delivery_id)"),
        "device_history": ("dev.device_deliveries, dev.device_prior_chargebacks, "
                           "CASE WHEN dev.device_deliveries > 1 THEN dev.device_prior_chargebacks / (dev.device_deliveries - 1) "
                           "WHEN dev.device_deliveries = 1 THEN 0.0 END AS device_pct_chargeback",
                           "LEFT JOIN dev USING (delivery_id)"),
        "consumer_history": ("hist.ccr_past_deliveries, hist.ccr_chargeback_deliveries, "
                             "CASE WHEN hist.ccr_past_deliveries > 0 THEN hist.ccr_chargeback_deliveries / hist.ccr_past_deliveries "
                             "WHEN hist.ccr_past_deliveries = 0 THEN 0.0 END AS cx_pct_chargeback",
                             "LEFT JOIN hist USING (delivery_id)"),
    }
    out = {name: f"{base}\nSELECT cur.delivery_id, {sel} FROM cur {join}" for name, (sel, join) in cols.items()}
    out["history_features_build"] = f"""{base}
SELECT cur.delivery_id, cur.created_at, cur.consumer_id, cur.platform, cur.device_id, cur.address_id, cur.card_id,
       cur.gov, cur.risk_score, lab.received_chargeback, lab.is_fraudulent_chargeback, lab.chargeback_cost,
       age.consumer_age_days, seq.cx_order_num, seq.cx_device_order_num, seq.cx_address_order_num,
       seq.cx_card_order_num, life.cx_unique_addresses, vel.unique_address_past_1day, vel.unique_address_past_7day,
       fails.fail_charges_1hr, fails.fail_charges_1d, fails.fail_charges_7d, dev.device_deliveries,
       dev.device_prior_chargebacks,
       CASE WHEN dev.device_deliveries > 1 THEN dev.device_prior_chargebacks / (dev.device_deliveries - 1)
            WHEN dev.device_deliveries = 1 THEN 0.0 END AS device_pct_chargeback,
       hist.ccr_past_deliveries, hist.ccr_chargeback_deliveries,
       CASE WHEN hist.ccr_past_deliveries > 0 THEN hist.ccr_chargeback_deliveries / hist.ccr_past_deliveries
            WHEN hist.ccr_past_deliveries = 0 THEN 0.0 END AS cx_pct_chargeback
FROM cur JOIN lab USING (delivery_id) LEFT JOIN age USING (delivery_id) LEFT JOIN seq USING (delivery_id)
LEFT JOIN life USING (delivery_id) LEFT JOIN vel USING (delivery_id) LEFT JOIN fails USING (delivery_id)
LEFT JOIN dev USING (delivery_id) LEFT JOIN hist USING (delivery_id)"""
    return out


_REF = _reference_sql()
CONSUMER_AGE_SQL = _REF["consumer_age"]
ORDER_SEQUENCES_SQL = _REF["order_sequences"]
LIFETIME_ADDRESSES_SQL = _REF["lifetime_addresses"]
ADDRESS_VELOCITY_SQL = _REF["address_velocity"]
FAILED_CHARGE_VELOCITY_SQL = _REF["failed_charge_velocity"]
DEVICE_HISTORY_SQL = _REF["device_history"]
CONSUMER_HISTORY_SQL = _REF["consumer_history"]
HISTORY_FEATURES_BUILD_SQL = _REF["history_features_build"]
