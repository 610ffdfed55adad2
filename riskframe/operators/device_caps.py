"""What a cap on a device's orders per day would have stopped.

A blocked order doesn't count towards the cap, so each decision depends on the ones before it.
Devices are replayed in two ways with the same result:

* Most devices: their orders stream through tasks in time order. A task remembers only the last
  accepted orders of one device.
* Devices with a large part of all orders: Spark numbers their orders and finds, for each one,
  the first order a day later. An order is accepted if it is the next one, or the first a day
  after the order accepted ``cap`` places earlier, whichever is later. So only accepted
  orders need looking up, at most ``cap`` a day, however many the device placed.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.calendar import microseconds
from riskframe.operators.joins import hot_keys
from riskframe.operators.timeline import keyed_running_sums
from riskframe.session import cut_lineage, scratch_path, ship_package

CAPS = (1, 2, 3, 5, 10, 20)
DAY = 24 * 3_600_000_000
SUMS = ["orders", "fraudulent", "saved", "lost"]
BLOCKED = "cap int, devices long, " + ", ".join(f"{s} long" for s in SUMS)


def _replay(caps):
    def run(batches):
        """Sums of blocked orders per cap over rows sorted by device and time."""
        device, recent, hit = None, {}, {}
        blocked = {cap: [0] * (1 + len(SUMS)) for cap in caps}
        for batch in batches:
            for row in zip(*(batch[c].tolist() for c in ["device_id", "at", *SUMS])):
                if row[0] != device:
                    device, recent, hit = row[0], {cap: deque(maxlen=cap) for cap in caps}, dict.fromkeys(caps, False)
                for cap, accepted in recent.items():
                    if len(accepted) < cap or accepted[0] <= row[1] - DAY:
                        accepted.append(row[1])
                        continue
                    sums = blocked[cap]
                    sums[0] += not hit[cap]
                    hit[cap] = True
                    for i, value in enumerate(row[2:], 1):
                        sums[i] += value
        yield pd.DataFrame([(cap, *sums) for cap, sums in blocked.items()], columns=["cap", "devices", *SUMS])

    return run


def streamed_blocks(orders: DataFrame, caps=CAPS) -> DataFrame:
    """Sums of blocked orders, several rows per cap. A device's orders pass through one task."""
    ship_package(orders.sparkSession)
    rows = orders.select("device_id", "at", "delivery_id", *SUMS).repartition("device_id")
    return rows.sortWithinPartitions("device_id", "at", "delivery_id").mapInPandas(_replay(caps), BLOCKED)


def numbered_orders(orders: DataFrame) -> DataFrame:
    """Adds ``place``, the order's number on its device, and ``day_later``, the number of the
    first order at least 24 hours later (one past the last, if none)."""
    moments = F.array(
        F.struct(F.col("created_at").alias("moment"), F.lit(1).alias("placed")),
        F.struct((F.col("created_at") + F.make_dt_interval(days=F.lit(1))).alias("moment"), F.lit(0).alias("placed")),
    )
    events = orders.select("device_id", "delivery_id", *SUMS, F.inline(moments))
    order = [F.col("moment"), F.col("placed"), F.col("delivery_id")]
    counted = keyed_running_sums(events, ["device_id"], order, {"n": F.col("placed")}, "moment")
    return counted.groupBy("device_id", "delivery_id", *SUMS).agg(
        F.max(F.when(F.col("placed") == 1, F.col("n"))).alias("place"),
        (F.max(F.when(F.col("placed") == 0, F.col("n"))) + 1).alias("day_later"),
    )


def looked_up_blocks(spark: SparkSession, orders: DataFrame, caps=CAPS) -> DataFrame:
    """Sums of blocked orders, one row per device and cap, for few devices of any size.

    Every round looks up the last accepted orders of each device and cap, which settles as many
    more, and moves on by at least a day."""
    path = scratch_path(spark, "numbered-orders")
    numbered_orders(orders).repartitionByRange("device_id", "place").sortWithinPartitions("device_id", "place").write.parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("device_id").agg(*[F.sum(s).alias(s) for s in SUMS]).collect()
    size = {r.device_id: r.orders for r in totals}
    blocked = {(r.device_id, cap): [r[s] for s in SUMS] for r in totals for cap in caps}
    pending = {(device, cap): list(range(1, min(cap, size[device]) + 1)) for device, cap in blocked}
    while pending:
        wanted: dict[int, set[int]] = {}
        for (device, _), places in pending.items():
            wanted.setdefault(device, set()).update(places)
        match = F.lit(False)
        for device, places in wanted.items():
            match = match | ((F.col("device_id") == device) & F.col("place").isin(sorted(places)))
        found = {(r.device_id, r.place): r for r in stored.where(match).collect()}
        following = {}
        for (device, cap), places in pending.items():
            last, more = places[-1], []
            for place in places:
                row = found[device, place]
                blocked[device, cap] = [b - row[s] for b, s in zip(blocked[device, cap], SUMS)]
                last = max(last + 1, row.day_later)
                more.append(last)
            more = [place for place in more if place <= size[device]]
            if more:
                following[device, cap] = more
        pending = following
    return spark.createDataFrame([(cap, int(sums[0] > 0), *sums) for (_, cap), sums in blocked.items()], BLOCKED)


def device_cap_simulation(labeled: DataFrame, caps=CAPS, share: int = 200) -> DataFrame:
    """Per cap: orders replayed, blocked orders, fraudulent ones among them, devices with a
    blocked order, money_saved (chargeback cost of blocked fraud) and revenue_lost (value of
    blocked good orders), in cents.

    An order is blocked if ``cap`` accepted orders of its device lie in the 24 hours up to it.
    Orders of one instant go by delivery_id; those without a device or time are left out.
    Devices with more than one in ``share`` orders, fewer than ``share``, are looked up."""
    spark = labeled.sparkSession
    fraud = F.col("is_fraudulent_chargeback") == 1
    orders = cut_lineage(labeled.where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "device_id", "delivery_id", "created_at", microseconds("created_at").alias("at"), F.lit(1).cast("bigint").alias("orders"),
        fraud.cast("bigint").alias("fraudulent"),
        F.when(fraud, F.coalesce("chargeback_cost", F.lit(0))).otherwise(0).cast("bigint").alias("saved"),
        F.when(fraud, 0).otherwise(F.coalesce("gov", F.lit(0))).cast("bigint").alias("lost"),
    ))
    hot = hot_keys(orders, "device_id", share)
    blocked = streamed_blocks(orders.where(~F.col("device_id").isin(hot)) if hot else orders, caps)
    if hot:
        blocked = blocked.unionByName(looked_up_blocks(spark, orders.where(F.col("device_id").isin(hot)), caps))
    every = spark.createDataFrame([(cap, 0, 0, 0, 0, 0) for cap in caps], BLOCKED)
    replayed = orders.count()
    return blocked.unionByName(every).groupBy("cap").agg(
        F.lit(replayed).cast("bigint").alias("orders"),
        F.sum("orders").alias("blocked"),
        F.sum("fraudulent").alias("blocked_fraudulent"),
        F.sum("devices").alias("devices"),
        F.sum("saved").alias("money_saved"),
        F.sum("lost").alias("revenue_lost"),
    )
