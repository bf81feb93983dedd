"""Console output of records, results or stored values as they arrive.

Rows are printed by the executors that hold them (each task prints its own
rows), so nothing is gathered on the driver; in local mode that is the
process's standard output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df``, one line each, from the executors.

    The printing function is defined here so that it is shipped to the
    executors by value and needs no import of this package there.
    """

    def print_partition(rows) -> None:
        for row in rows:
            print(" | ".join("" if v is None else str(v) for v in row))

    df.foreachPartition(print_partition)


def preview(stream: DataFrame, num_rows: int = 20, checkpoint: str | None = None):
    """Start a console sink that shows up to ``num_rows`` rows of every micro-batch."""
    writer = stream.writeStream.format("console").option("numRows", num_rows).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def watch(stream: DataFrame, name: str, num_rows: int = 20):
    """Keep the first ``num_rows`` rows of a stream in the in-memory table ``name``, which can be queried while it runs."""
    return stream.limit(num_rows).writeStream.format("memory").queryName(name).outputMode("append").start()
