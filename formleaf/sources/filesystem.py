"""Path and progress file helpers for any Hadoop file system configured on the cluster."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formleaf.functions.quoting import identifier

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "365000d"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_entries(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return file_system.listStatus(hadoop_path, name_filter)


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the entries in ``folder`` that match a glob, or return 0 if the folder is missing."""
    return len(_list_entries(spark, folder, pattern))


def list_entry_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in ``folder`` that match a glob."""
    return [
        entry.getPath().getName() for entry in _list_entries(spark, folder, pattern)
    ]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, including subfolders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme, so it resolves the same way everywhere."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def sql_relation(spark: SparkSession, path: str) -> str:
    """Return a SQL reference to a Parquet path. Each query relists it, so appends are visible."""
    return f"parquet.{identifier(qualify_path(spark, path))}"


def write_progress(spark: SparkSession, path: str, progress: dict) -> None:
    """Write a job's progress to a small JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(progress).encode())
    finally:
        stream.close()


def read_progress(spark: SparkSession, path: str) -> dict:
    """Read a progress file. Return ``{}`` if it is missing or truncated, so the work is redone."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with the given schema, or return an empty DataFrame if the path is missing."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    return create_empty_df(spark, schema)
