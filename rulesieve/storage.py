"""Shared storage utilities for intermediate results, scratch databases and small text files."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_TEXT_FILE_BYTES = 64 * 1024 * 1024

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_created_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _local_temp_folder()
    return qualify_path(spark, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and return a DataFrame that reads it back.

    The result survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    Its files are deleted by :func:`release_materialized`, or otherwise when the application exits.
    """
    spark = frame.sparkSession
    folder = f"{get_shared_folder(spark)}/intermediate_{uuid4().hex}"
    frame.write.parquet(folder)
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(path)
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            fs, path = _get_filesystem_and_path(df.sparkSession, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


class Workspace:
    """A unique folder and database in shared storage for the tables and files of one run."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.database = f"{purpose}_{uuid4().hex[:12]}"
        self.folder = f"{get_shared_folder(spark)}/{self.database}"
        log.info("working in %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table, creating the database if needed."""
        location = self.path("tables").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'"
        )
        return f"{self.database}.{name}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder and rename it to ``folder`` on success. Do nothing if ``folder`` exists."""
    if not exists(spark, folder):
        staging_folder = f"{folder}_{uuid4().hex}"
        write(staging_folder)
        move(spark, staging_folder, folder)
        _created_folders.add(folder)


def delete_created_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` only if :func:`write_once` created it in this process."""
    if folder in _created_folders:
        _created_folders.remove(folder)
        fs, path = _get_filesystem_and_path(spark, folder)
        fs.delete(path, True)


def move(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder within one file system. An existing destination is never overwritten."""
    (fs, path), (_, new_path) = _get_filesystem_and_path(
        spark, location
    ), _get_filesystem_and_path(spark, new_location)
    fs.mkdirs(new_path.getParent())
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise OSError(f"cannot move {location} to {new_location}")


def list_data_files(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the relative paths of the Spark data files ``depth`` partition levels below ``folder``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/{'*=*/' * depth}part-*")
    paths = (status.getPath().toString() for status in fs.globStatus(pattern))
    return ["/".join(path.split("/")[-depth - 1 :]) for path in paths]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a config file, from any file system that Spark can access."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.isFile(path):
        raise FileNotFoundError(f"no such file: {location}")
    if fs.getFileStatus(path).getLen() > MAX_TEXT_FILE_BYTES:
        raise ValueError(f"{location} is too large for a configuration file")
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a new UTF-8 file. An existing file is never overwritten and must have identical content."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path):
        if read_text(spark, location) != text:
            raise FileExistsError(f"{location} exists with other content")
        return
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


@cache
def _local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='rulesieve-')}"


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
