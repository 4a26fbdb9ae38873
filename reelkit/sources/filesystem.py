"""File system helpers built on the Hadoop FileSystem API, so they work on both HDFS and object stores."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_OPEN_FILES = 16


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, path = resolve_path(spark, pattern)
    return bool(fs.globStatus(path))


def modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a glob pattern to its modification time in epoch milliseconds."""
    fs, path = resolve_path(spark, pattern)
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in fs.globStatus(path) or ()
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or overwrite an existing one to update its modification time."""
    fs, marker = resolve_path(spark, path)
    fs.create(marker, True).close()


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files Spark would read for a glob pattern, sorted by path."""
    return sorted(
        map(unquote, spark.read.text(pattern, recursiveFileLookup=True).inputFiles())
    )


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_first_lines(spark: SparkSession, files: list[str]) -> list[str | None]:
    """Read the first non-blank line of each UTF-8 text file, decompressing it if needed."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    class_names = (
        "org.apache.hadoop.fs.Path",
        "java.io.InputStreamReader",
        "java.io.BufferedReader",
    )
    path_cls, reader_cls, buffer_cls = (
        getattr(spark._jvm, name) for name in class_names
    )

    def read_first_line(file: str) -> str | None:
        path = path_cls(file)
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        with closing(
            buffer_cls(
                reader_cls(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
        ) as reader:
            return next(filter(str.strip, iter(reader.readLine, None)), None)

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, files))
