"""The shared directory for checkpoints, scratch tables and outputs without an explicit path."""

import io
import logging
import tempfile
import uuid
import zipfile
from pathlib import Path
from typing import Self
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import MissingSharedFolderError
from loanloom.sources.folders import get_filesystem_and_path, write_bytes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Without that setting, a session that runs in a single process gets a temporary folder. Any
    other is refused, because a machine-local folder would not be there for its executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise MissingSharedFolderError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given; otherwise log and return a new path in the shared directory."""
    if output:
        return output.rstrip("/")
    path = _new_unique_path(spark, "output")
    _log.warning("No output folder was named; writing to %s", path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``checkpoint`` for loops and repeated reads.

    A checkpoint keeps the optimizer's size estimate, which every join multiplies. Across iterations
    the estimate grows until query planning stalls, whereas a table reports its actual size.
    """
    return _stored(df, _new_unique_path(df.sparkSession, "scratch"))


class ScratchSpace:
    """Context manager for scratch tables in a dedicated directory that is deleted on exit.

    Results used after the block must not read them lazily: collect them or use ``scratch_table``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = _new_unique_path(spark, "scratch")

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that is deleted on exit."""
        return _stored(df, self.path())

    def path(self) -> str:
        """Return a unique scratch path that is deleted on exit."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = get_filesystem_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the application's Python tasks.

    Skipped if it was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    root = Path(__file__).parent
    if sc in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    path = f"{_new_unique_path(spark, root.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def _new_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
