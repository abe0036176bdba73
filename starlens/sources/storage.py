"""Hadoop file system operations and shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Storage:
    """A wrapper around the Hadoop file system for `location`: local disk, HDFS or cloud storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names, if it exists, fetching them from the JVM in one call."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        entries = file_util.stat2Paths(self._fs.listStatus(path))
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(entries).mkString("\0")
        )
        return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]

    def numbered(self, folder: str, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of a folder's entries named `<prefix><number>`."""
        pattern = re.compile(re.escape(prefix) + r"(-?\d+)")
        matches = map(pattern.fullmatch, self.names(folder))
        return sorted(int(match[1]) for match in matches if match)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder with a single rename. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically write a new, small file."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str | None:
        """Return the content of a small UTF-8 file, or None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def first_line(self, uri: str) -> str | None:
        """Return the first line of a plain or compressed UTF-8 file, or None if it is empty."""
        java = self._jvm.java
        path = self._path(java.net.URI(uri))
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._conf).getCodec(path)
        with closing(self._fs.open(path)) as raw_stream:
            stream_reader = java.io.InputStreamReader(
                codec.createInputStream(raw_stream) if codec else raw_stream, "UTF-8"
            )
            with closing(java.io.BufferedReader(stream_reader)) as reader:
                return reader.readLine()


class StagingFolder(Storage):
    """A unique staging folder under `parent`, either published by a single rename or dropped."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._folder = f"{parent}/_drafts/{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._folder

    def publish(self, target: str) -> None:
        self.move(self._folder, target)

    def drop(self) -> None:
        self._fs.delete(self._path(self._folder), True)


def without_wildcards(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A temporary folder stands in only for a local session; on a cluster the setting is required.
    """
    context = spark.sparkContext
    configured_dir = (spark.conf.get(CHECKPOINT_DIR_KEY, None) or "").rstrip("/")
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if f"{urlparse(configured_dir).path}/" not in (current_dir or ""):
            context.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so that later steps can reread them cheaply.

    Unlike a cache, a checkpoint survives executor loss and truncates the lineage.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so that Spark has accurate size statistics. Use this in loops.

    A checkpoint inherits the size estimate of its plan. Joins multiply those estimates, so after a
    dozen iterations they have millions of digits and planning takes longer than execution.
    """
    folder = new_scratch_path(rows.sparkSession, "spill")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
