"""Ordered, per-key sequence operators that stay balanced when one key is huge.

Spark's window functions need every row of a window partition in one task. A
per-order window (previous version of each order id) therefore puts a hot id,
which may hold a large share of all messages, into a single task. These
operators split hot keys first:

1. A uniform Bernoulli sample of about ``n`` rows (the fraction comes from a
   row count, which stored Parquet inputs answer cheaply; the collect is
   capped at ``2n``) finds keys whose share of rows exceeds a quarter of one
   task's fair share ("hot" keys).
2. Each hot key's first order column (an integer: an offset, a sequence
   number or epoch microseconds) is cut into equal-width ranges over the span
   the sample saw, twice as many as its share asks for, so bursts still leave
   parts small. A table with one row per hot key (lower end, width, number of
   ranges), bounded by the sample size, is broadcast; a row's ``part`` is
   plain arithmetic on its order value (0 for all other keys). The window then
   partitions by (key, part). Ranges are contiguous in the key's order, so
   order within a key is kept.
3. The first row of every later part of a hot key needs the last row of the
   previous part. Those carries form a table with one row per part of a hot
   key, so it is broadcast too.

Order columns must be integer or string typed (timestamps and dates are
turned into epoch integers first), the first one an integer. Together they
must give a total order within a key.

When no splits are given, the input is first written to the shared working
folder (:func:`ordertally.session.materialize`), because it is read three
times: by the sample, by the window and by the carry.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.session import default_parallelism, materialize

SAMPLE_ROWS = 50_000
# Most ranges one hot key is cut into; each costs one carry row.
MAX_PARTS_PER_KEY = 100_000
PART = "_part"
HOT = "_hot"


def sortable(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Integer stand-ins for timestamp and date order columns (epoch microseconds or days).

    Split boundaries are sampled to the driver and written back as literals;
    integers and strings survive that round trip exactly, timestamps may not.
    """
    out, names = df, []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.TimestampType):
            name = f"_sk{i}"
            out = out.withColumn(name, F.unix_micros(F.col(c)))
        elif isinstance(dtype, T.TimestampNTZType):
            name = f"_sk{i}"
            day = F.unix_date(F.col(c).cast("date")).cast("bigint")
            micros = F.timestamp_diff("MICROSECOND", F.col(c).cast("date").cast("timestamp_ntz"), F.col(c))
            out = out.withColumn(name, day * F.lit(86_400_000_000) + micros)
        elif isinstance(dtype, T.DateType):
            name = f"_sk{i}"
            out = out.withColumn(name, F.unix_date(F.col(c)))
        else:
            name = c
        names.append(name)
    return out, names


@dataclass
class KeySplits:
    """Equal-width ranges of the first order column for each hot key: (lower end, width, ranges)."""

    key_cols: list[str]
    order_cols: list[str]
    ranges: dict[tuple, tuple[int, int, int]] = field(default_factory=dict)

    @property
    def parts(self) -> int:
        return sum(n for _, _, n in self.ranges.values())


def plan_key_splits(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    target_share: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 17,
) -> KeySplits:
    """Sample the data and choose ranges for keys above ``target_share`` of rows.

    ``target_share`` defaults to a quarter of one task's fair share of rows,
    1 / (4 * default parallelism). The sample is collected to the driver and
    is bounded by ``sample_rows`` whatever the input size.
    """
    key_cols, order_cols = list(key_cols), list(order_cols)
    spark = df.sparkSession
    if target_share is None:
        target_share = 1.0 / (4 * default_parallelism(spark))
    splits = KeySplits(key_cols, order_cols)
    if not isinstance(df.schema[order_cols[0]].dataType, T.IntegralType):
        return splits
    rows = df.select(*key_cols, order_cols[0]).where(F.col(order_cols[0]).isNotNull())
    total = rows.count()
    if total == 0:
        return splits
    # A Bernoulli sample of about sample_rows rows: every task keeps its own
    # share, so no task ever receives more than the sample; the limit is a
    # hard cap on what reaches the driver.
    fraction = min(1.0, sample_rows / total)
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed).limit(2 * sample_rows).collect()
    if not sample:
        return splits
    n = len(sample)
    by_key: dict[tuple, list[int]] = {}
    nk = len(key_cols)
    for row in sample:
        by_key.setdefault(tuple(row[:nk]), []).append(int(row[nk]))
    for key, values in by_key.items():
        share = len(values) / n
        if share <= target_share or any(v is None for v in key):
            continue
        want = min(2 * math.ceil(share / target_share), MAX_PARTS_PER_KEY)
        lo, hi = min(values), max(values)
        if want < 2 or hi <= lo:
            continue
        width = max(1, math.ceil((hi - lo + 1) / want))
        splits.ranges[key] = (lo, width, math.ceil((hi - lo + 1) / width))
    return splits


def with_parts(df: DataFrame, splits: KeySplits) -> DataFrame:
    """Add ``_part`` (0 unless the key is hot) and ``_hot`` by a broadcast join with the range table."""
    if not splits.ranges:
        return df.withColumn(PART, F.lit(0)).withColumn(HOT, F.lit(False))
    spark = df.sparkSession
    key_fields = [df.schema[c] for c in splits.key_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(n, T.LongType(), False) for n in ("_lo", "_width", "_n")]
    )
    table = spark.createDataFrame([(*k, lo, w, n) for k, (lo, w, n) in splits.ranges.items()], schema)
    joined = df.join(F.broadcast(table), on=splits.key_cols, how="left")
    v = F.col(splits.order_cols[0])
    raw = F.floor((v - F.col("_lo")) / F.col("_width"))
    clamped = F.least(F.greatest(raw, F.lit(0)), F.col("_n") - 1)
    return (
        joined.withColumn(PART, F.when(F.col("_lo").isNull(), F.lit(0)).otherwise(clamped).cast("int"))
        .withColumn(HOT, F.col("_lo").isNotNull())
        .drop("_lo", "_width", "_n")
    )


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    prefix: str = "prev_",
    splits: KeySplits | None = None,
    has_previous: str = "has_previous",
    landed: bool = False,
) -> DataFrame:
    """Add, for each row, the values of the row just before it with the same key.

    Adds ``prefix + v`` for each value column and a boolean ``has_previous``.
    Balanced for skewed keys (see the module notes). ``landed=True`` says the
    input is already a stored table, so it is not written again.
    """
    key_cols, order_cols, value_cols = list(key_cols), list(order_cols), list(value_cols)
    original_columns = df.columns
    if splits is None and not landed:
        df = materialize(df, "sequence-input")
    df, order_cols = sortable(df, order_cols)
    if splits is None:
        splits = plan_key_splits(df, key_cols, order_cols)
    parted = with_parts(df, splits)
    w = Window.partitionBy(*key_cols, PART).orderBy(*order_cols)
    out = parted
    for v in value_cols:
        out = out.withColumn(prefix + v, F.lag(v).over(w))
    out = out.withColumn("_first_in_part", F.row_number().over(w) == 1)
    if not splits.ranges:
        return out.withColumn(has_previous, ~F.col("_first_in_part")).select(
            *original_columns, *[prefix + v for v in value_cols], has_previous
        )

    # Last row of every part of a hot key; bounded by the number of boundaries.
    hot = parted.where(F.col(HOT))
    lasts = hot.groupBy(*key_cols, PART).agg(
        F.max(
            F.struct(
                *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                *[F.col(v).alias(f"_v{j}") for j, v in enumerate(value_cols)],
            )
        ).alias("_last")
    )
    wk = Window.partitionBy(*key_cols).orderBy(PART)
    carry = (
        lasts.select(*key_cols, PART, F.lag("_last").over(wk).alias("_carry"))
        .where(F.col("_carry").isNotNull())
        .select(
            *key_cols,
            PART,
            F.lit(True).alias("_carried"),
            *[F.col("_carry")[f"_v{j}"].alias("_c_" + v) for j, v in enumerate(value_cols)],
        )
    )
    joined = out.join(F.broadcast(carry), on=[*key_cols, PART], how="left")
    carried = F.col("_first_in_part") & F.col("_carried").isNotNull()
    return joined.select(
        *original_columns,
        *[F.when(carried, F.col("_c_" + v)).otherwise(F.col(prefix + v)).alias(prefix + v) for v in value_cols],
        (~F.col("_first_in_part") | carried).alias(has_previous),
    )


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    *,
    key_cols: Sequence[str] = (),
    prefix: str = "cum_",
    splits: KeySplits | None = None,
    landed: bool = False,
) -> DataFrame:
    """Running sums of ``sum_cols`` in the order of ``order_cols``, per key (or over all rows).

    Each key's sequence is cut into ranges at sampled boundaries when the key
    is large (without keys, the whole sequence is one large key); every
    range is summed in its own window partition and shifted by the totals of
    the key's earlier ranges. Only split keys have more than one range, so
    the table of shifts has one row per range of a split key and is
    broadcast.
    """
    order_cols, sum_cols, key_cols = list(order_cols), list(sum_cols), list(key_cols)
    original_columns = df.columns
    if splits is None and not landed:
        df = materialize(df, "running-input")
    df, order_cols = sortable(df, order_cols)
    if not key_cols:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    else:
        keys = key_cols
    if splits is None:
        # About four ranges per core for a large key.
        share = 1.0 / (4 * default_parallelism(df.sparkSession))
        splits = plan_key_splits(df, keys, order_cols, target_share=share)
    parted = with_parts(df, splits)
    w = Window.partitionBy(*keys, PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = parted
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.sum(c).over(w))
    if not splits.ranges:
        return out.select(*original_columns, *[prefix + c for c in sum_cols])
    part_totals = (
        parted.where(F.col(HOT))
        .groupBy(*keys, PART)
        .agg(*[F.sum(c).alias("_t_" + c) for c in sum_cols])
    )
    wp = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        *keys, PART, *[F.coalesce(F.sum("_t_" + c).over(wp), F.lit(0)).alias("_o_" + c) for c in sum_cols]
    )
    joined = out.join(F.broadcast(offsets), on=[*keys, PART], how="left")
    return joined.select(
        *original_columns,
        *[(F.col(prefix + c) + F.coalesce(F.col("_o_" + c), F.lit(0))).alias(prefix + c) for c in sum_cols],
    )
