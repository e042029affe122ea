"""Path helpers for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# On a local disk Hadoop would write a checksum file for every file. Parquet pages already have their own checksums.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def join(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders directly under ``folder``."""
    file_system, path = resolve_path(spark, folder)
    return sorted(child.getPath().getName() for child in file_system.listStatus(path))


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is non-empty, ignoring hidden files and temporary output from incomplete writes."""
    file_system, path = resolve_path(spark, folder)
    return any(
        not child.getPath().getName().startswith(("_", "."))
        for child in file_system.listStatus(path)
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, path = resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.create(path, True)) as output:
        output.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or folder. ``target`` must not already exist."""
    file_system, path = resolve_path(spark, source)
    if not file_system.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"Cannot rename {source} to {target}.")


def get_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the absolute URI of ``location``. The catalog resolves relative paths against the database folder."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it is missing, and return its absolute URI."""
    file_system, path = resolve_path(spark, location)
    file_system.mkdirs(path)
    return get_absolute_uri(spark, location)
