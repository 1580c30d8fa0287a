"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a result there truncates its lineage and lets it survive executor loss. It also gives the
planner accurate size statistics for choosing between a broadcast and a shuffle.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from grantloom.errors import GrantloomError
from grantloom.sources.files import OwnedFolder

# Scratch tables are read only by the job that wrote them, so no _SUCCESS marker is needed.
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Spark's default codec does not compress random string IDs; zstd roughly halves their size.
COMPRESSION = "zstd"

_active_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise GrantloomError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grantloom-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the checkpoint directory."""
    return str(path) if path else f"{shared_folder(spark)}/grantloom-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and return the stored copy.

    The copy is deleted when the enclosing :class:`Scratch` block exits. Outside such a block it
    is retained, because a lazily evaluated result may still read it.
    """
    return _store(df, _active_scratch.get())


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count from the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


class Scratch:
    """Context manager that deletes everything materialized in its scope on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> "Scratch":
        self.folder = OwnedFolder(self.spark, shared_folder(self.spark))
        self._outer = _active_scratch.get()
        _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scratch.set(self._outer)
        self.folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result in the outer scope so that it survives this block's cleanup."""
        return _store(df, self._outer)


def keeps_only_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query function to materialize its result and delete its intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with Scratch(spark) as scratch:
            return scratch.keep(query(spark, *args, **kwargs))

    return wrapper


def _store(df: DataFrame, scratch: Scratch | None) -> DataFrame:
    spark = scratch.spark if scratch else df.sparkSession
    path = f"{scratch.folder.path}/{uuid4().hex}" if scratch else output_folder(spark)
    df.write.option(_SUCCESS_MARKER, False).parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
