"""Storage backends for the core tables: Parquet folders or tables in a catalog schema."""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from formleaf.functions.quoting import quote_qualified_name, literal
from formleaf.operators.skew import skew_safe_join, materialize_for_join
from formleaf.schemas import (
    ERRORS,
    LEAVES,
    LEDGER_SCHEMAS,
    RECORDS,
    RUN_ID_PATTERN,
    TABLE_SCHEMAS,
    CoreTables,
)
from formleaf.sources import filesystem
from formleaf.sources.ledger import RunLedger, normalize_run_ids
from formleaf.sources.tables import replace_table

ROWS_PER_FILE = 5_000_000

_SCHEMAS = TABLE_SCHEMAS | LEDGER_SCHEMAS
_RUN_PARTITION_DESCRIPTION = ["# Partition Information", "# col_name", "run_id"]


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog schema if it does not exist."""
    location_clause = (
        f" LOCATION {literal(filesystem.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(name)}{location_clause}"
    )


def is_in_runs(run_ids: Collection[str]) -> Column:
    """Return a null-safe predicate for rows that belong to one of the given runs."""
    return F.isnotnull("run_id") & F.col("run_id").isin(
        sorted(normalize_run_ids(run_ids))
    )


def _repartition_for_write(table: str, df: DataFrame, buckets: int = 0) -> DataFrame:
    """Repartition by run and bucket, splitting large runs across tasks based on row count."""
    num_files = F.ceil(F.count("*") / (ROWS_PER_FILE * max(1, buckets))).alias("files")
    file_counts_df = materialize_for_join(df.groupBy("run_id").agg(num_files))
    hash_columns = ["doc_key"] if table in (RECORDS, LEAVES) else df.columns
    bucket = F.pmod(F.hash(*hash_columns), max(1, buckets))
    shard = F.pmod(F.xxhash64(*hash_columns), "files")
    # Set the partition count explicitly, or adaptive query execution coalesces a run's shards.
    num_partitions = (file_counts_df.agg(F.sum("files")).first()[0] or 1) * max(
        1, buckets
    )
    return (
        skew_safe_join(df, file_counts_df, ["run_id"])
        .repartition(num_partitions, "run_id", bucket, shard)
        .drop("files")
    )


class ChangedInputError(RuntimeError):
    """An append-only table holds rows from a run whose input no longer produces them."""


class CoreStore(ABC):
    """Append-only tables with idempotent writes, so retrying a run never duplicates its rows.

    A run is visible to readers from when it finishes until it is withdrawn; see :class:`RunLedger`.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def place(self, table: str) -> str:
        """Return the path or the catalog name of a table."""

    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether a table exists."""

    @abstractmethod
    def _scan(self, table: str, run_ids: Collection[str] | None) -> DataFrame:
        """Read an existing table. Implementations may prune runs that are not in ``run_ids``."""

    @abstractmethod
    def _append(self, table: str, df: DataFrame) -> None:
        """Append to an unpartitioned table, creating it if needed."""

    @abstractmethod
    def keeps_runs_apart(self, table: str) -> bool:
        """Return whether the table is partitioned by run, so a retry can overwrite its partition."""

    @abstractmethod
    def _write(self, table: str, df: DataFrame, run_id: str, is_new: bool) -> None:
        """Overwrite the partition from an earlier attempt if there is one, otherwise append."""

    @abstractmethod
    def fill(self, table: str, df: DataFrame) -> None:
        """Create a table from the rows of many runs, partitioned by run with evenly sized files."""

    @cached_property
    def ledger(self) -> RunLedger:
        """The run ledger for this store."""
        return RunLedger(self)

    def stored(self, table: str, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read a table including hidden runs, optionally filtered to ``run_ids``.

        The result has the declared schema, and is empty if the table does not exist yet.
        """
        if not self.has(table):
            return filesystem.create_empty_df(self.spark, _SCHEMAS[table])
        df = self._scan(table, run_ids).select(_SCHEMAS[table].names)
        return df if run_ids is None else df.where(is_in_runs(run_ids))

    def read(self, table: str, run_ids: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`stored`, but excludes hidden runs. Filters on ``run_id`` prune partitions."""
        return self._visible([table], run_ids)[0]

    def tables(self, run_ids: Collection[str] | None = None) -> CoreTables:
        """Read a consistent snapshot of the three core tables, optionally filtered to ``run_ids``."""
        return CoreTables(*self._visible([RECORDS, LEAVES, ERRORS], run_ids))

    def _visible(
        self, tables: list[str], run_ids: Collection[str] | None
    ) -> list[DataFrame]:
        # Check before and after listing: a run that opens or finishes meanwhile may be incomplete.
        hidden_runs = self.ledger.hidden()
        scans = [self.stored(table, run_ids) for table in tables]
        hidden_runs |= self.ledger.hidden()
        return [
            scan.where(~is_in_runs(hidden_runs)) if hidden_runs else scan
            for scan in scans
        ]

    def append(self, table: str, df: DataFrame) -> None:
        """Append to one of the ledger tables. Columns missing from ``df`` are set to null."""
        empty_df = filesystem.create_empty_df(df.sparkSession, LEDGER_SCHEMAS[table])
        self._append(table, empty_df.unionByName(df, allowMissingColumns=True))

    def write_run(
        self, table: str, df: DataFrame, run_id: str, is_new: bool = False
    ) -> None:
        """Write one run's rows without duplicating those from an earlier attempt.

        Set ``is_new`` only if there was no earlier attempt; it skips the scan for existing rows.
        """
        if not (is_new or self.keeps_runs_apart(table)):
            existing_df = self.stored(table, [run_id])
            df = df if existing_df.isEmpty() else df.exceptAll(existing_df)
        self._write(table, df, run_id, is_new)

    def check_restart(self, table: str, df: DataFrame, run_id: str) -> None:
        """Raise if :meth:`write_run` would leave stale rows from an earlier attempt."""
        if (
            self.keeps_runs_apart(table)
            or self.stored(table, [run_id]).exceptAll(df).isEmpty()
        ):
            return
        raise ChangedInputError(
            f"The input of run {run_id} has changed since it wrote to {self.place(table)}. "
            "Restore the input, or load it as a new run."
        )

    def note(self, name: str) -> dict:
        """Read a progress file stored alongside the tables."""
        return filesystem.read_progress(self.spark, self._note_path(name))

    def has_note(self, name: str) -> bool:
        """Return whether a progress file exists, even if it is truncated."""
        return filesystem.exists(self.spark, self._note_path(name))

    def save_note(self, name: str, progress: dict) -> None:
        """Write a progress file alongside the tables."""
        filesystem.write_progress(self.spark, self._note_path(name), progress)

    def _note_path(self, name: str) -> str:
        return f"{self.folder}/_progress/{name}.json"


class FolderStore(CoreStore):
    """Parquet tables at ``<folder>/<table>``, with a ``run=<id>`` partition for each run.

    Existing unpartitioned tables keep their layout and are appended to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, str(folder))

    def place(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.place(table))

    def _scan(self, table: str, run_ids: Collection[str] | None) -> DataFrame:
        table_path = self.place(table)
        schema = _SCHEMAS[table]
        if not filesystem.count_entries(self.spark, table_path, "run=*"):
            return self.spark.read.schema(schema).parquet(table_path)
        paths = [table_path]
        # Reading partition paths directly avoids listing the files of other runs. Ids with special
        # characters have escaped folder names, so they fall back to the partition filter.
        if run_ids is not None and all(
            map(re.compile(RUN_ID_PATTERN).fullmatch, normalize_run_ids(run_ids))
        ):
            partition_paths = (
                f"{table_path}/run={run_id}" for run_id in normalize_run_ids(run_ids)
            )
            if not (
                paths := [
                    path
                    for path in partition_paths
                    if filesystem.exists(self.spark, path)
                ]
            ):
                return filesystem.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("run", StringType())])
        )
        return (
            reader.option("basePath", table_path)
            .parquet(*paths)
            .withColumn("run_id", F.col("run"))
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.place(table))

    def keeps_runs_apart(self, table: str) -> bool:
        return not filesystem.count_entries(self.spark, self.place(table), "*.parquet")

    def _write(self, table: str, df: DataFrame, run_id: str, is_new: bool) -> None:
        if self.keeps_runs_apart(table):
            replace_table(df, f"{self.place(table)}/run={run_id}")
        else:
            self._append(table, df)

    def fill(self, table: str, df: DataFrame) -> None:
        partitioned_df = _repartition_for_write(table, df).withColumn(
            "run", F.col("run_id")
        )
        partitioned_df.write.partitionBy("run").parquet(self.place(table))
        # Views infer their schema from a data file, so even an empty table needs one.
        if not filesystem.count_entries(self.spark, self.place(table), "run=*"):
            replace_table(df.limit(0), f"{self.place(table)}/run=none")


class CatalogStore(CoreStore):
    """Catalog tables named ``<schema>.<table>``, in any format that the session can write.

    Existing tables keep their layout and format. New ones are partitioned by run. With
    ``buckets``, records and leaves are also bucketed by ``doc_key``: each run shuffles its rows
    once on write, and pivots that link by position do not need to shuffle the leaves again.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        table_format: str = "parquet",
        buckets: int = 0,
    ):
        self.spark, self.schema = spark, schema
        self.table_format = table_format
        self.buckets = buckets

    @cached_property
    def folder(self) -> str:
        create_schema(self.spark, self.schema)
        return self.spark.catalog.getDatabase(self.schema).locationUri

    def place(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(quote_qualified_name(self.place(table)))

    def _scan(self, table: str, run_ids: Collection[str] | None) -> DataFrame:
        name = quote_qualified_name(self.place(table))
        # Another session, such as a streaming query's, may have added files since the last read.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _create(self, table: str, layout_clause: str = "") -> None:
        create_schema(self.spark, self.schema)
        name = quote_qualified_name(self.place(table))
        columns = _SCHEMAS[table].toDDL()
        table_format = quote_qualified_name(self.table_format)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING {table_format} {layout_clause}"
        )

    def _append(self, table: str, df: DataFrame) -> None:
        if not self.has(table):
            self._create(table)
        df.write.insertInto(quote_qualified_name(self.place(table)))

    def keeps_runs_apart(self, table: str) -> bool:
        if not self.has(table):
            return True
        # For a partitioned table, DESCRIBE output ends with a header and the partition columns.
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE {quote_qualified_name(self.place(table))}"
        ).collect()
        return [
            row.col_name for row in describe_rows[-3:]
        ] == _RUN_PARTITION_DESCRIPTION

    def _buckets_of(self, table: str) -> int:
        return self.buckets if table in (RECORDS, LEAVES) else 0

    def _create_by_run(self, table: str) -> None:
        layout_clause = "PARTITIONED BY (run_id)"
        if buckets := self._buckets_of(table):
            layout_clause += f" CLUSTERED BY (doc_key) INTO {buckets:d} BUCKETS"
        self._create(table, layout_clause)

    def fill(self, table: str, df: DataFrame) -> None:
        self._create_by_run(table)
        name = quote_qualified_name(self.place(table))
        partitioned_df = _repartition_for_write(table, df, self._buckets_of(table))
        partitioned_df.select(self.spark.table(name).columns).write.insertInto(name)

    def _write(self, table: str, df: DataFrame, run_id: str, is_new: bool) -> None:
        name = quote_qualified_name(self.place(table))
        if not self.has(table):
            self._create_by_run(table)
        if buckets := self._buckets_of(table):
            df = df.repartition(buckets, "doc_key")
        df = df.select(self.spark.table(name).columns)
        if not is_new and self.keeps_runs_apart(table):
            target = f"{name} PARTITION (run_id = {literal(run_id)})"
            statement = f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}"
            df.sparkSession.sql(statement, rows=df.drop("run_id"))
        else:
            df.write.insertInto(name)


def open_store(
    spark: SparkSession, location: str, table_format: str = "parquet"
) -> CoreStore:
    """Open ``location`` as a folder store if it contains a slash, otherwise as a catalog store."""
    return (
        FolderStore(spark, location)
        if "/" in location
        else CatalogStore(spark, location, table_format)
    )
