"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def list_dir(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of the entries directly under ``directory``, or nothing if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if fs.exists(path):
        for status in fs.listStatus(path):
            yield status.getPath().getName()


def list_files_recursive(spark: SparkSession, location: str) -> Iterator[str]:
    """Recursively yield all file paths, including hidden files that Spark's readers ignore."""
    fs, path = _get_fs_and_path(spark, location)
    for status in fs.listStatus(path):
        child_path = status.getPath().toString()
        yield from (
            list_files_recursive(spark, child_path)
            if status.isDirectory()
            else [child_path]
        )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def find_existing_paths(
    spark: SparkSession, directory: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``directory``, without listing the directory."""
    fs, path = _get_fs_and_path(spark, directory)
    return [
        f"{directory}/{name}" for name in names if fs.exists(path.suffix(f"/{name}"))
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_marker_file(spark: SparkSession, directory: str, name: str) -> None:
    """Create an empty marker file in ``directory``."""
    fs, path = _get_fs_and_path(spark, f"{directory}/{name}")
    fs.createNewFile(path)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically, so that readers never see a partial write."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path.suffix(".draft"), True)) as file:
        file.write(text.encode())
    rename_options = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename"), 1
    )
    rename_options[0] = getattr(
        spark._jvm, "org.apache.hadoop.fs.Options$Rename"
    ).OVERWRITE
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(path.suffix(".draft"), path, rename_options)


def move(spark: SparkSession, source: str, target_dir: str) -> None:
    """Move ``source``, if it exists, into ``target_dir``, creating the directory if needed."""
    fs, target_path = _get_fs_and_path(spark, target_dir)
    _, source_path = _get_fs_and_path(spark, source)
    fs.mkdirs(target_path)
    if fs.exists(source_path) and not fs.rename(
        source_path, _get_fs_and_path(spark, f"{target_dir}/{source_path.getName()}")[1]
    ):
        raise OSError(f"could not move {source} into {target_dir}")


def create_temp_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a temporary directory under ``parent``. It is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory under ``parent``. It is deleted on success and kept for recovery on failure."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(path)
    yield staging_dir
    fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
