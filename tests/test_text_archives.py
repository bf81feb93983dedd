"""Text archives of busy batches, and streams watched in memory."""

from pathlib import Path

from ordertally.sinks.console import watch


def archived(folder):
    return [line for file in sorted(folder.glob("part-*")) for line in file.read_text().splitlines()]


def test_watched_stream_shows_every_row_up_to_its_limit(spark, scratch):
    spark.range(30).repartition(3).write.parquet(f"{scratch}/rows")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/rows")
    for name, limit, count in (("watched_whole", 100, 30), ("watched_head", 12, 12)):
        query = watch(stream, name, limit)
        query.processAllAvailable()
        query.stop()
        assert len({r.id for r in spark.table(name).collect()}) == count
