"""Helpers for running vectorised Python functions on executors over small slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import marketmart
from marketmart.filesystem import get_filesystem_and_path
from marketmart.scratch import scratch_path

# Intermediate arrays are tens of times larger than the input text, so this bounds worker memory.
SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    package_dir = Path(marketmart.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if package_dir.is_dir() and spark.sparkContext not in _prepared_contexts:
        spark.sparkContext.addPyFile(_write_archive(spark, package_dir))
        _prepared_contexts.add(spark.sparkContext)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch by row into slices of about ``SLICE_BYTES``. Nulls become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice from :func:`iter_text_slices`."""
    prepare_workers(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_slices(texts)])

    return arrow_udf(apply_to_slices, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the workers, then apply ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def _write_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs, archive_path = get_filesystem_and_path(
        spark, f"{scratch_path(spark, package_dir.name)}.zip"
    )
    stream = fs.create(archive_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(archive_path).toUri().toString()
