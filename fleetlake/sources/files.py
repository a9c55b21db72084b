"""Listing and moving files on whatever file system a path names, as Spark itself sees it."""

from __future__ import annotations

from functools import cache

from pyspark.sql import SparkSession


@cache
def _path_class(jvm):
    """Looked up once, as that takes as long as several calls."""
    return jvm.org.apache.hadoop.fs.Path


def _at(spark: SparkSession, path: str):
    where = _path_class(spark._jvm)(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of a folder's entries in order; none if there is no such folder."""
    fs, where = _at(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(where)) if fs.exists(where) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, where = _at(spark, folder)
    fs.mkdirs(where)


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; a target left by an earlier try of the same step is the same file and stays."""
    fs, where = _at(spark, source)
    to = _at(spark, target)[1]
    if not fs.exists(to) and not fs.rename(where, to):
        raise OSError(f"can't move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    fs, where = _at(spark, folder)
    fs.delete(where, True)
