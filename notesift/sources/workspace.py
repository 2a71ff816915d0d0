"""Intermediate results in the shared checkpoint directory, where they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from notesift.session import setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="notesift-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, so later steps get size statistics and column pruning.

    Upstream shuffle files are no longer needed, so Spark may delete them immediately.
    """
    return _write_and_reload(df, make_temp_path(df.sparkSession, "intermediate"))


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist `df` within the block, spilling to disk if needed. An existing cache is preserved."""
    if df.is_cached:
        yield
        return
    df.persist()
    try:
        yield
    finally:
        df.unpersist()


@contextmanager
def short_lived(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` to temporary files that are deleted when the block succeeds.

    Any derived results must therefore be written before the block exits.
    """
    with short_lived_folder(df.sparkSession) as temp_path:
        yield _write_and_reload(df, temp_path)


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path that is deleted on success and retained if the block raises."""
    temp_path = make_temp_path(spark, "short-lived")
    yield temp_path
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, True):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
