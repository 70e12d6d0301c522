"""Path utilities backed by the same file systems that Spark uses for reads and writes."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def has_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains anything other than Spark part and marker files."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    spark_glob = spark._jvm.org.apache.hadoop.fs.GlobFilter("{part-*,_*,.*.crc}")
    return len(file_system.listStatus(hadoop_path)) > len(
        file_system.listStatus(hadoop_path, spark_glob)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `qualify_path` URI, for use on executors."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
