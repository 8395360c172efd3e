"""Helpers for checkpointing, caching and running independent Spark jobs concurrently."""

import atexit
import pickle
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from patronage.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _is_in_folder(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(temporary_folder(sc.master))
        return sc.getCheckpointDir()


def temporary_folder(master: str) -> str:
    """Create a local temporary directory that is deleted at exit; raise on a cluster."""
    if not master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="patronage-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory so it survives executor loss."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for reuse within the context and unpersist it on exit."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class _PickledPayload:
    """Wrapper for serialized bytes that unpickles directly to the original object."""

    def __init__(self, payload: bytes):
        self._packed = payload

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self._packed,)


def _is_in_folder(checkpoint_dir: str, folder: str) -> bool:
    parent = posixpath.dirname(urlparse(checkpoint_dir).path)
    return parent.endswith(posixpath.normpath(urlparse(folder).path))
