"""Write-once output directories.

Each output is written to a staging directory and renamed into place on success. Any published
directory is therefore complete, and nothing is ever overwritten or deleted. Like Structured
Streaming checkpoints, this requires a single writer per output and a file system with atomic
directory renames.
"""

import json
import posixpath
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import WriteError

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 256

_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_lock = threading.Lock()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    # Using the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that start with ``prefix``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's ``file_name``, ``size`` and ``modified`` time without opening it."""
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    files_df = spark.read.format("binaryFile").load(path).select(*metadata_columns)
    return files_df.toDF("file_name", "size", "modified")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, failing if it already exists."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json_file(spark: SparkSession, path: str, note: dict) -> None:
    """Write ``note`` to a small JSON file, failing if it already exists."""
    write_bytes(spark, path, json.dumps(note, indent=2, sort_keys=True).encode())


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_json_file``, or return None if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def new_staging_path(parent_dir: str) -> str:
    """Return a unique staging path under ``parent_dir`` that readers of ``parent_dir`` ignore."""
    return posixpath.join(parent_dir, "_staging", uuid.uuid4().hex)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a completed staging directory to ``path``, which must not exist yet."""
    file_system, target = get_filesystem_and_path(spark, path)
    _, source = get_filesystem_and_path(spark, staged)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise WriteError(f"could not publish {staged} as {path}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory and publish it as ``path`` if the block succeeds."""
    staging_dir = new_staging_path(posixpath.dirname(path.rstrip("/")))
    try:
        make_dirs(spark, staging_dir)
        yield staging_dir
    except (Py4JJavaError, PySparkException) as error:
        raise WriteError(f"writing {path} failed; nothing was published") from error
    publish(spark, staging_dir, path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless already configured in the session.

    By default, each task sorts its rows by the partition columns, which spills an entire large
    split to disk. The setting is session-wide, so it is reference-counted and unset when the last
    overlapping context exits.
    """
    with _unsorted_lock:
        owns_setting = (
            spark in _unsorted_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def write_table(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as a new Parquet table, partitioned by ``folder_per``, and read it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_dir:
        df.write.parquet(
            staging_dir, mode="append", partitionBy=list(folder_per) or None
        )
    return spark.read.schema(df.schema).parquet(path)


def write_table_if_absent(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    folder_per: Sequence[str] = (),
) -> DataFrame:
    """Return the table at ``path``, building it only if no earlier run published it."""
    if exists(spark, path):
        return spark.read.parquet(path)
    return write_table(build(), path, folder_per)
