"""Topics: Kafka when its connector is on the classpath, else folders of Parquet envelope files.

An envelope has the columns of a topic record: key, value (BINARY), topic,
partition, offset and timestamp. Writing to a Parquet topic assigns each
message a partition from a hash of its key (messages of one key keep their
order in one partition) and dense offsets after the partition's current end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.operators.joins import broadcast_if_small
from ordertally.operators.sequence import running_totals

from ordertally.sinks import files

ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def topic_envelopes(
    messages: DataFrame,
    topic: str,
    key: Column,
    value: Column,
    order: list[Column],
    partitions: int,
    start_offsets: DataFrame | None = None,
    landed: bool = False,
) -> DataFrame:
    """Envelopes of messages for one topic: partition by key hash, dense offsets in ``order`` per partition.

    Offsets are running counts per topic partition (split into ranges when a
    partition is large, see :func:`ordertally.operators.sequence.running_totals`)
    and continue from ``start_offsets`` (partition, end_offset) when given.
    ``landed=True`` says that the messages are a stored table, so they are not
    written again before they are numbered.
    """
    keyed = messages.select(
        key.alias("key"),
        value.alias("value"),
        F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int").alias("partition"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.lit(1).cast("bigint").alias("_one"),
    )
    numbered = running_totals(keyed, [f"_o{i}" for i in range(len(order))], ["_one"], key_cols=["partition"], landed=landed)
    if start_offsets is not None:
        numbered = numbered.join(broadcast_if_small(start_offsets), "partition", "left")
        base = F.coalesce(F.col("end_offset"), F.lit(0))
    else:
        base = F.lit(0)
    return numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (base + F.col("cum__one") - 1).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def kafka_available(spark) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def in_key_order(messages: DataFrame, key: Column, value: Column, order: list[Column]) -> DataFrame:
    """Rows for the Kafka sink: all messages of a key in one task, in the given order.

    The broker keeps the order in which one writer sends, so each key's
    messages stay in sequence. Messages without a key form one sequence.
    """
    names = [f"_order{i}" for i in range(len(order))]
    return (
        messages.select(
            key.cast("binary").alias("key"), value.cast("binary").alias("value"),
            *[column.alias(name) for column, name in zip(order, names)],
        )
        .repartition("key")
        .sortWithinPartitions(*names)
        .select("key", "value")
    )


def publish(
    messages: DataFrame,
    location: str,
    topic: str,
    key: Column,
    value: Column,
    order: list[Column],
    partitions: int = 8,
    kafka_options: dict | None = None,
    landed: bool = False,
) -> None:
    """Append messages to a topic. ``landed=True`` says that they are a stored table.

    With ``kafka_options`` (bootstrap servers and so on) the Kafka sink is
    used and the broker assigns partitions and offsets; otherwise envelopes
    are appended as Parquet files under ``location``.
    """
    spark = messages.sparkSession
    if kafka_options is not None:
        (
            in_key_order(messages, key, value, order)
            .write.format("kafka")
            .options(**kafka_options)
            .option("topic", topic)
            .save()
        )
        return
    ends = None
    if files.exists(spark, location):
        ends = (
            spark.read.schema(ENVELOPE_SCHEMA)
            .parquet(location)
            .where(F.col("topic") == topic)
            .groupBy("partition")
            .agg((F.max("offset") + 1).alias("end_offset"))
        )
    envelopes = topic_envelopes(messages, topic, key.cast("binary"), value.cast("binary"), order, partitions, ends, landed)
    envelopes.write.mode("append").parquet(location)


def read_topic(spark, location: str, topic: str | None = None) -> DataFrame:
    """A Parquet topic folder as a table of envelopes."""
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(location)
    return df if topic is None else df.where(F.col("topic") == topic)


def publish_ids(messages: DataFrame, location: str, topic: str = "order-results", kafka_options: dict | None = None) -> None:
    """Publish every message's order id as a JSON string (quotes included), duplicates kept, in arrival order."""
    from ordertally.functions.wire import json_quote

    publish(
        messages, location, topic, F.lit(None).cast("binary"), json_quote(F.col("id")),
        [F.col("_arrival_us"), F.col("partition"), F.col("offset")], 1, kafka_options,
    )
