"""Small file-system helpers over the Hadoop FileSystem API, so paths may be HDFS, object stores or local."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted file system, which tasks can open as such; None for other stores."""
    fs, p = _fs_and_path(spark, path)
    return str(p.toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def write_empty(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_json(spark: SparkSession, path: str, value: dict, overwrite: bool = False) -> bool:
    """Write a small JSON document; False if it exists and ``overwrite`` is off.

    It is written under another name and then renamed, so a crash never leaves half of it.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p) and not overwrite:
        return False
    jvm = spark.sparkContext._jvm
    unfinished = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(json.dumps(value, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace = getattr(jvm, "org.apache.hadoop.fs.Options$Rename").OVERWRITE if overwrite else getattr(jvm, "org.apache.hadoop.fs.Options$Rename").NONE
    options = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 1)
    options[0] = replace
    names.rename(fs.makeQualified(unfinished), fs.makeQualified(p), options)
    return True


def read_json(spark: SparkSession, path: str) -> dict | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)
