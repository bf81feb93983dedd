"""Encoding typed orders into wire messages and text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions import wire
from ordertally.functions.timecols import format_wire_time


def encode_orders(orders: DataFrame) -> DataFrame:
    """seq and the UTF-8 JSON wire payload of every order."""
    return orders.select(
        "seq",
        wire.order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time")).alias("payload"),
    )


def format_event_time(orders: DataFrame) -> DataFrame:
    return orders.select("seq", format_wire_time(F.col("event_time")).alias("event_text"))


def project_ids(orders: DataFrame) -> DataFrame:
    """The id as a base-10 integer when it is an optional '-' and ASCII digits fitting 64 bits."""
    return orders.select(
        "seq", F.when(F.col("id").rlike(wire.INTEGER_TEXT), F.col("id").try_cast("bigint")).alias("id_number")
    )


def order_messages_out(orders: DataFrame) -> DataFrame:
    """Orders as topic messages keyed by id: key and value are UTF-8 bytes."""
    payload = wire.order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time"))
    return orders.select("seq", F.col("id").cast("binary").alias("key"), payload.cast("binary").alias("value"))


def routed_orders(messages: DataFrame, counted: bool) -> DataFrame:
    """Accepted messages of one flag value as routed wire messages keyed by id."""
    flag = F.col("revenue_counted") if counted else ~F.col("revenue_counted")
    return messages.where(flag).select(
        "partition",
        "offset",
        F.col("id").cast("binary").alias("key"),
        wire.order_payload(F.col("id"), F.col("revenue"), F.col("revenue_counted"), F.col("event_time")).alias("payload"),
    )


def id_messages(messages: DataFrame, *kept: Column | str) -> DataFrame:
    """Every message's id as a JSON string, quotes included, as the relay publishes it; with the ``kept`` columns, if any."""
    return messages.select("partition", "offset", wire.json_quote(F.col("id")).alias("payload"), *kept)
