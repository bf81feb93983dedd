"""Order revisions in Spark's keyed state.

The state of an order holds its latest versions in arrival order. A message
that arrives is placed among them: it gets a change row, and so does the
message after it, whose predecessor it became. Rows say by how much they move
the totals, so sums over them are right however the topic is cut into
micro-batches and however unevenly its partitions are read.

Orders share groups of state by the hash of their id, because handing a group
to Python takes milliseconds, and placing an order's versions takes microseconds.
"""

from __future__ import annotations

import pickle
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordertally.functions.timecols import format_wire_time
from ordertally.operators.decode import accepted, decode_envelopes

#: Versions kept per order. Messages older than all of them are handed on without a change, to be placed from the recorded changes.
RECENT = 1000
#: New versions of one order that a task collects before it hands the older ones on in the same way.
HELD = 20_000
#: Groups of state that all orders share. A checkpoint depends on this number.
GROUPS = 2048
#: Arrival of versions that the store held before the first message.
STORED = -1

VERSION_SCHEMA = "id string, _arrival_us bigint, partition int, offset bigint, revenue bigint, revenue_counted boolean, event_text string"
#: ``change`` is NULL for a message older than the kept versions. ``newest`` marks an order's current version.
#: ``*_final`` is what the order's current version adds to the totals, compared with the one before this micro-batch.
CHANGE_SCHEMA = VERSION_SCHEMA + (
    ", change string, newest boolean, orders_delta bigint, revenue_delta bigint, orders_moved bigint, revenue_moved bigint, "
    "orders_final bigint, revenue_final bigint"
)
COLUMNS = [column.split()[0] for column in CHANGE_SCHEMA.split(", ")]
ARRAYS = {"string": "object", "bigint": "int64", "int": "int32", "boolean": "bool"}
KINDS = [ARRAYS[column.split()[1]] for column in CHANGE_SCHEMA.split(", ")]
#: For each order of the group, its packed versions, and whether these are all that it ever had.
STATE_SCHEMA = "orders binary"
LAYOUT = "<qiqq?"


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of this session's streams in RocksDB, so that it may outgrow the executors' memory."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )


def stream_versions(envelopes: DataFrame) -> DataFrame:
    """Accepted messages of a stream of envelopes, in the form that the state takes."""
    return accepted(decode_envelopes(envelopes)).select(
        "id", F.unix_micros("arrival").alias("_arrival_us"), "partition", "offset", "revenue", "revenue_counted",
        format_wire_time(F.col("event_time")).alias("event_text"),
    )


def stored_versions(entries: DataFrame) -> DataFrame:
    """Store entries (id, revenue, revenue_counted, stored_time) as the versions that the first messages replace.

    An entry whose flag or revenue is unknown adds nothing to the totals.
    """
    return entries.select(
        "id", F.lit(STORED).cast("bigint").alias("_arrival_us"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        (F.coalesce("revenue_counted", F.lit(False)) & F.col("revenue").isNotNull()).alias("revenue_counted"),
        format_wire_time(F.col("stored_time")).alias("event_text"),
    )


def _adds(version: tuple | None) -> tuple[int, int]:
    """What a version adds to the numbers of orders and revenue."""
    return (1, version[3]) if version is not None and version[4] else (0, 0)


def _append_versions(known: list[tuple], new: dict[tuple, tuple]) -> tuple[list[tuple], list[tuple]]:
    """What :func:`place_versions` returns where all new versions follow the known ones, as nearly all do."""
    merged, rows, change = list(known), [], "update" if known else "create"
    orders, revenue = first = _adds(known[-1] if known else None)
    for at in sorted(new):
        amount, counted, event_text = new[at]
        merged.append((*at, amount, counted))
        now = (1, amount) if counted else (0, 0)
        if at[0] == STORED:
            first = now
        else:
            delta = now[0] - orders, now[1] - revenue
            rows.append((*at, amount, counted, event_text, change, False, *delta, *delta, 0, 0))
        orders, revenue = now
        change = "update"
    if rows:
        rows[-1] = (*rows[-1][:7], True, *rows[-1][8:12], orders - first[0], revenue - first[1])
    return merged, rows


def place_versions(known: list[tuple], complete: bool, new: dict[tuple, tuple]) -> tuple[list[tuple], list[tuple]]:
    """Merge new versions into the known ones; returns all versions and the change rows, both without ``id``.

    Versions are (arrival, partition, offset, revenue, counted). ``new`` maps their first three values to the rest and the event
    time. ``complete`` says that no older versions than the known ones exist.
    """
    if not known or not new or min(new) > known[-1][:3]:
        return _append_versions(known, new)
    early = set() if complete else {at for at in new if at < known[0][:3]}
    merged = sorted(known + [(*at, *new[at][:2]) for at in new if at not in early])
    before = dict(zip((v[:3] for v in known), [None, *known]))
    moved = [a - b for a, b in zip(_adds(merged[-1]), _adds(known[-1]))]
    rows = [(*at, *new[at], None, False, 0, 0, 0, 0, 0, 0) for at in early]
    for place, version in enumerate(merged):
        at = version[:3]
        previous = merged[place - 1] if place else None
        fresh = at in new
        if version[0] == STORED or not fresh and (previous == before[at] or not place):
            continue
        now, old = _adds(version), _adds(previous)
        delta = now[0] - old[0], now[1] - old[1]
        was = (0, 0) if fresh else tuple(a - b for a, b in zip(now, _adds(before[at])))
        newest = fresh and place == len(merged) - 1
        rows.append((
            *version, new[at][2] if fresh else None, "create" if previous is None else "update", newest, *delta,
            delta[0] - was[0], delta[1] - was[1], *(moved if newest else (0, 0)),
        ))
    return merged, rows


def _frame(rows: list[tuple]) -> pd.DataFrame:
    """Change rows as a frame. Pandas would take several times longer to find out the types by itself."""
    return pd.DataFrame({name: np.array(values, kind) for name, kind, values in zip(COLUMNS, KINDS, zip(*rows))}, copy=False)


def _waiting(order: str, at: tuple, values: tuple) -> tuple:
    """The row of a message that is handed on without a change."""
    return (order, *at, *values, None, False, 0, 0, 0, 0, 0, 0)


def _hand_on_older(order: str, new: dict[tuple, tuple], held: int) -> list[tuple]:
    """Take all but the newest ``held`` versions out of ``new`` and return their rows. A version from the store stays."""
    older = [at for at in sorted(new)[:-held] if at[0] != STORED]
    return [_waiting(order, at, new.pop(at)) for at in older]


def version_changes(versions: DataFrame, recent: int = RECENT, held: int = HELD) -> DataFrame:
    """Change rows of a stream of versions. Copies of a message among an order's ``recent`` kept versions give none.

    However many messages a micro-batch brings for one order, a task holds at most twice ``held`` of them.
    """

    def revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = pickle.loads(state.get[0]) if state.exists else {}
        new, cut = {}, set()
        for rows in batches:
            older = []
            order_ids, *columns = (rows[c].tolist() for c in COLUMNS[:7])
            for order, at, values in zip(order_ids, zip(*columns[:3]), zip(*columns[3:])):
                mine = new.get(order)
                if mine is None:
                    mine = new[order] = {}
                mine[at] = values
                if len(mine) > 2 * held:
                    older += _hand_on_older(order, mine, held)
                    cut.add(order)
            if older:
                yield _frame(older)
        changes = []
        for order, mine in new.items():
            packed, complete = orders.get(order, (b"", True))
            known = list(struct.iter_unpack(LAYOUT, packed))
            for version in known:
                mine.pop(version[:3], None)
            if mine:
                merged, rows = place_versions(known, complete, mine)
                orders[order] = b"".join(struct.pack(LAYOUT, *version) for version in merged[-recent:]), complete and order not in cut and len(merged) <= recent
                changes += [(order, *row) for row in rows]
        state.update((pickle.dumps(orders),))
        if changes:
            yield _frame(changes)

    use_disk_state(versions.sparkSession)
    grouped = versions.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).groupBy("_group")
    return grouped.applyInPandasWithState(revise, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def running_totals(changes: DataFrame) -> DataFrame:
    """All-time totals as a streaming sum over change rows; one row, for the complete output mode."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return changes.groupBy().agg(total("orders_final").alias("total_orders"), total("revenue_final").alias("total_revenue"))


def current_versions(versions: DataFrame) -> DataFrame:
    """The latest version of every order as a streaming aggregate; in the update output mode, only changed orders leave a micro-batch."""
    use_disk_state(versions.sparkSession)
    latest = F.max(F.struct("_arrival_us", "partition", "offset", "revenue", "revenue_counted", "event_text"))
    return versions.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")


__all__ = ["CHANGE_SCHEMA", "current_versions", "place_versions", "running_totals", "stored_versions", "stream_versions", "version_changes"]
