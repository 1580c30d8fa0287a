"""Hadoop FileSystem helpers for any storage Spark can read: local, HDFS or S3."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from grantloom.errors import GrantloomError, MissingInputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path. Raise if it exists and is not empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if len(fs.listStatus(hadoop_path)):
        raise GrantloomError(f"{path} is not empty. Choose a new folder.")
    return qualify_path(spark, path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of all paths matching a glob pattern, in name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [match.getPath().getName() for match in fs.globStatus(hadoop_path) or ()]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in name order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``MissingInputError`` listing any paths that do not exist."""
    if missing := [path for path in paths if not exists(spark, path)]:
        raise MissingInputError(f"This input does not exist: {', '.join(missing)}.")


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``file_name``, ``path``, ``bytes`` and ``modified`` for each non-empty input file."""
    require_paths(spark, *paths)
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(
            "_metadata.file_name",
            "path",
            col("length").alias("bytes"),
            unix_millis("modificationTime").alias("modified"),
        )
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> "OwnPath | None":
    """Atomically create a small UTF-8 file. Return None if the path already exists."""
    fs, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    created = not fs.exists(target) and fs.rename(temp_path, target)
    return OwnPath(spark, path) if created else None


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to ``target``, overwriting any existing file."""
    delete_source, overwrite = False, True
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


class OwnPath:
    """A file or directory created by this run. The library only ever deletes paths it owns."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._system.delete(self._location, True)


class OwnedFolder(OwnPath):
    """A uniquely named directory created under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/grantloom-{uuid4().hex}")
        self._system.mkdirs(self._location)
