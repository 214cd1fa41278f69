"""Alerts for orders that pass their estimated delivery date undelivered, while order rows arrive.

The clock is the latest purchase time that has arrived: the stream's watermark
without delay. An order that may become overdue waits in streaming state with a
timer on its estimate, so the alert comes when the clock passes it, without any
new row of that order. Orders delivered in time never enter the state. Orders
with the same estimate share timers, since Python is called once for each timer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemart.functions.timestamps import parse_order_time, wallclock_seconds_sql

ALERT = "order_id string, customer_id string, order_estimated_delivery_date timestamp_ntz"
NEVER_OVERDUE = ("canceled", "unavailable")
_ROW = "order_id string, customer_id string, due long"
_WATCHED = "alerted array<string>, order_ids array<string>, customer_ids array<string>"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
#: Orders with the same estimate are dealt to so many timers, which spreads a busy day over all tasks.
TIMERS = 32


def _watch(key: tuple[Any, ...], rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alert for all orders of one timer when the clock has passed their estimate, ``key[0]`` in seconds.

    The state holds the orders alerted, so that later copies add nothing, and those that wait with their customers.
    Rows without an estimate only ticked the clock, with an unreadable time.
    """
    if pd.isna(key[0]):
        return
    due = int(key[0])
    alerted, orders, customers = map(list, state.get) if state.exists else ([], [], [])
    if not state.hasTimedOut:
        known = {*alerted, *orders}
        for arrived in rows:
            for order, customer in zip(arrived["order_id"], arrived["customer_id"]):
                if order not in known:
                    known.add(order)
                    orders.append(order)
                    customers.append(customer)
    if due * 1000 >= state.getCurrentWatermarkMs():
        # Spark clears the timer whenever rows arrive, so each arrival sets it again.
        state.update((alerted, orders, customers))
        state.setTimeoutTimestamp(due * 1000)
        return
    state.update((alerted + orders, [], []))
    if orders:
        yield pd.DataFrame({"order_id": orders, "customer_id": customers, "due": due})


def overdue_orders(orders: DataFrame) -> DataFrame:
    """Alerts (columns of ``ALERT``) for a stream of raw order rows.

    An order is overdue once the clock is later than its estimate, unless it was
    delivered by then. Orders without a readable estimate and those canceled or
    unavailable never are. Rows of one order are copies and alert once. Rows
    may arrive in any order and however late.
    """
    estimate, delivered = parse_order_time("order_estimated_delivery_date"), parse_order_time("order_delivered_customer_date")
    status = F.lower(F.trim("order_status"))
    may_be_late = F.coalesce(delivered > estimate, F.lit(True)) & ~F.coalesce(status.isin(*NEVER_OVERDUE), F.lit(False))
    read = orders.select("order_id", "customer_id", may_be_late.alias("may_be_late"), estimate.alias("estimate"),
                         parse_order_time("order_purchase_timestamp").alias("purchase"))
    clock, due = (f"CAST({wallclock_seconds_sql(c)} AS BIGINT)" for c in ("purchase", "estimate"))
    # Each row ticks the clock. Orders to watch follow without a time, since Spark drops rows behind the watermark as late.
    tick = f"named_struct('clock', timestamp_seconds({clock}), 'order_id', order_id, 'customer_id', NULL, 'due', NULL)"
    order = f"named_struct('clock', NULL, 'order_id', order_id, 'customer_id', customer_id, 'due', {due})"
    ticks = read.select(F.expr(f"inline(if(may_be_late AND estimate IS NOT NULL, array({tick}, {order}), array({tick})))"))
    waiting = ticks.withWatermark("clock", "0 seconds").where("clock IS NULL")
    timed = waiting.withColumn("timer", F.expr(f"pmod(xxhash64(order_id), {TIMERS})"))
    alerts = timed.groupBy("due", "timer").applyInPandasWithState(
        _watch, _ROW, _WATCHED, "append", GroupStateTimeout.EventTimeTimeout
    )
    when = F.expr(f"timestampadd(SECOND, due, {_EPOCH})").alias("order_estimated_delivery_date")
    return alerts.select("order_id", "customer_id", when)


def start_overdue_stream(orders: DataFrame, alerts_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each alert once to Parquet files; with the same checkpoint a restart goes on."""
    return (
        overdue_orders(orders)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts_dir)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


# Reference statement in DuckDB SQL of the alerts given once every order row has arrived.
STREAM_OVERDUE_ORDERS_SQL = r"""
WITH timed AS (
    SELECT DISTINCT order_id, customer_id, lower(trim(order_status)) AS status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9-]{10} [0-9:]{8}')
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9-]{10} [0-9:]{8}')
            THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9-]{10} [0-9:]{8}')
            THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
    FROM shop_orders
)
SELECT order_id, customer_id, estimated AS order_estimated_delivery_date FROM timed
WHERE estimated < (SELECT max(purchased) FROM timed) AND coalesce(delivered > estimated, true)
    AND coalesce(status NOT IN ('canceled', 'unavailable'), true)"""
