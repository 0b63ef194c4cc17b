"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import is_single_node
from comptoir.storage.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Skip _SUCCESS markers: nothing here reads them, and each one costs a file system request.
# Zstandard files are about 25% smaller than with the default codec, and no slower to write.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": "zstd",
}

# A Parquet dictionary that exceeds the CPU cache slows down encoding and decoding of every value.
FAST_WRITE_OPTIONS = {
    **WRITE_OPTIONS,
    "parquet.dictionary.page.size": str(16 * 2**10),
    "parquet.compression.codec.zstd.level": "1",
    "parquet.size.statistics.enabled": "false",
}

_run_folders: dict[str, str] = {}
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)
_write_options: ContextVar[dict[str, str]] = ContextVar(
    "write_options", default=WRITE_OPTIONS
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_node(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = Folder(spark, parent).create_for_this_run("comptoir")
    return _run_folders[parent]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when the application exits."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that `materialize` wrote in this context, so streams do not accumulate it."""
    with Folder(spark, _get_run_folder(spark)).temporary("stages") as folder:
        token = _stage_folder.set(folder)
        try:
            yield
        finally:
            _stage_folder.reset(token)


@contextmanager
def quick_writes() -> Iterator[None]:
    """Within this context, favour write and read speed over file size."""
    token = _write_options.set(FAST_WRITE_OPTIONS)
    try:
        yield
    finally:
        _write_options.reset(token)


def write_options() -> dict[str, str]:
    """Return the Parquet write options for the current context."""
    return _write_options.get()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage like `checkpoint`. The Parquet copy also provides
    accurate size statistics for join planning and allows column pruning on later reads.
    """
    spark = df.sparkSession
    folder = _stage_folder.get()
    location = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "stage")
    )
    df.write.options(**write_options()).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
