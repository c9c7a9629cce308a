"""Shared storage for the training-data jobs.

Everything that another task or the driver reads again lies under the session's
``spark.checkpoint.dir``, which all executors share. Only where that setting is
missing (a plain local session) does the warehouse folder take its place.
"""

from __future__ import annotations

import pickle
import posixpath
import sys
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder of this run's own in the shared storage; tasks create it on first use."""
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """The rows written as Parquet and read back: cuts the lineage and survives lost executors."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship(*names: str) -> None:
    """Send these modules along with the tasks, so that executors need no install of the library."""
    for name in (__name__, *names):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def shared_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of the library's own classes; tasks get it by calling the result."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_new_file(folder: str, name: str, data: bytes) -> str:
    """Write one file under a name no other attempt of the task uses; returns its URI."""
    uri = f"{folder}/{name}-{uuid.uuid4().hex}"
    store, path = _located(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    with store.open_output_stream(path) as out:
        out.write(data)
    return uri


def open_file(uri: str):
    """A seekable input file."""
    store, path = _located(uri)
    return store.open_input_file(path)
