"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers that do not know Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist."""
    raise_if_exists(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file atomically."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class OwnedPaths:
    """Tracks the paths that one writer created in this run. The library never deletes any other paths."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def new_path(self, parent: str, prefix: str) -> str:
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._made.add(path)
        return path

    def write_note(self, path: str, text: str) -> None:
        write_note(self._spark, path, text)
        self._made.add(path)

    def remove(self, keeping: Collection[str] = ()) -> None:
        for path in self._made.difference(keeping):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


@contextmanager
def temporary(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path under `parent`, and delete anything left at that path on exit."""
    owned_paths = OwnedPaths(spark)
    try:
        yield owned_paths.new_path(parent, prefix)
    finally:
        owned_paths.remove()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to `target` on success.

    Readers never see a partial write. Fails fast if the target already exists.
    """
    raise_if_exists(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    with temporary(
        spark, fs.makeQualified(hadoop_path).getParent().toString(), "_draft"
    ) as staging_path:
        yield staging_path
        move(spark, staging_path, target)
