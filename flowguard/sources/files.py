"""File utilities for any Hadoop-compatible file system that Spark can access."""

from contextlib import closing

from pyspark.sql import SparkSession

# Deliberately kept in memory, so that nothing read from storage can mark a path as deletable.
_made_in_this_run: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def register_owned_paths(*paths: str) -> None:
    """Record that these paths were created by the current application run."""
    _made_in_this_run.update(paths)


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a path only if it was created by the current application run."""
    if path in _made_in_this_run:
        delete_owned_folder(spark, path)
        descendants = [
            owned_path
            for owned_path in tuple(_made_in_this_run)
            if owned_path.startswith(f"{path}/")
        ]
        _made_in_this_run.difference_update([path, *descendants])


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the URI with scheme and host, for readers unaware of Spark's default file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or directory to its final path, which must not exist."""
    fs, source = _resolve_path(spark, draft)
    target = _resolve_path(spark, path)[1]
    # If the target directory is created concurrently, the rename moves the source inside it.
    if (
        fs.exists(target)
        or not fs.rename(source, target)
        or exists(spark, f"{path}/{source.getName()}")
    ):
        raise FileExistsError(f"{path} already exists")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
