"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the planner an accurate
size, so Spark only broadcasts tables that are actually small. Each application uses its own
scratch directory, which is deleted on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marketmart.errors import WarehouseError
from marketmart.filesystem import get_filesystem_and_path
from marketmart.session import parquet_codec

_RUN_FOLDER = f"marketmart-{uuid.uuid4().hex}"
_LOCK = threading.Lock()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise WarehouseError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    with _LOCK:
        scratch_dir = f"{_checkpoint_root(spark).rstrip('/')}/{_RUN_FOLDER}"
        fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    rows.write.parquet(
        path, partitionBy=partition_by, compression=parquet_codec(rows.sparkSession)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and return the stored copy, valid until the application ends."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, label), partition_by)


class Staging:
    """Materializes successive results, such as iteration steps, retaining only the latest.

    When used as a context manager, it also deletes the latest result on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._paths: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove_all_but(0)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows``, then delete the previous result, which ``rows`` may depend on."""
        self._paths.append(scratch_path(self._spark, self._label))
        staged_df = _write_and_read(rows, self._paths[-1], partition_by)
        self._remove_all_but(1)
        return staged_df

    def _remove_all_but(self, num_to_keep: int) -> None:
        while len(self._paths) > num_to_keep:
            fs, hadoop_path = get_filesystem_and_path(self._spark, self._paths.pop(0))
            fs.delete(hadoop_path, True)


@contextmanager
def staged(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the copy is deleted when the context exits."""
    with Staging(rows.sparkSession, label) as staging:
        yield staging.store(rows, partition_by)
