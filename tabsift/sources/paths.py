"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import string
from urllib.parse import quote

from pyspark.sql import SparkSession

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_UNSAFE_SEGMENT_PATTERN = re.compile(r"[%:\\\x00-\x1f]|\A\.(?=\.?\Z)")

# Files and directories that Spark's writers create in an output directory.
_RESULT_FILES_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc,.spark-staging-*,*=*}"


def is_inside(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return _qualify_path(spark, path).startswith(_qualify_path(spark, directory))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_METACHARACTERS.sub(lambda match: "\\" + match.group(), path)


def requires_ascii_names(spark: SparkSession, directory: str) -> bool:
    """Return whether file names must be ASCII because ``directory`` is local and the JVM locale is not UTF-8."""
    is_local_disk = _qualify_path(spark, directory).startswith("file:")
    return (
        is_local_disk
        and spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") != "UTF-8"
    )


def safe_join_path(directory: str, name: str, ascii_only: bool = False) -> str:
    """Join an untrusted ``name`` to ``directory``.

    Slashes denote subdirectories. Anything that could allow path traversal, such as ``..``, is percent-encoded.
    """
    segments = [
        _UNSAFE_SEGMENT_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", segment)
        for segment in name.split("/")
        if segment
    ]
    if ascii_only:
        segments = [quote(segment, safe=string.printable) for segment in segments]
    if not segments:
        raise ValueError(f"{name!r} does not name anything inside {directory}")
    return "/".join([directory.rstrip("/"), *segments])


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than complete or partial Spark output."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return

    def count_matches(pattern: str) -> int:
        return len(
            file_system.globStatus(
                _get_filesystem_and_path(spark, f"{escape_glob(path)}/{pattern}")[1]
            )
            or []
        )

    if not file_system.getFileStatus(hadoop_path).isDirectory() or count_matches(
        "*"
    ) > count_matches(_RESULT_FILES_GLOB):
        raise FileExistsError(f"{path} holds something other than an earlier result")


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it according to its extension."""
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_streams = spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    stream = codec_streams.createInputStream(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    try:
        return bytes(spark._jvm.java.io.BufferedInputStream(stream).readNBytes(n_bytes))
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"
