"""Parquet tables that support full overwrites and upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from formleaf.functions.quoting import quote_qualified_name, identifier
from formleaf.sources import filesystem

# A keyed table is compacted when its change files exceed both its base size and this threshold.
MIN_COMPACTION_BYTES = 64 << 20
# Each merge adds files to open, so it counts as at least this many bytes towards compaction.
MIN_CHANGE_BYTES = 1 << 20

_CHANGES_DIR = "_changes"
# Matches the files created by Spark's writer and a keyed table's changes directory.
_MANAGED_FILES_GLOB = (
    f"{{part-*,.part-*,_SUCCESS,._SUCCESS.crc,_temporary,{_CHANGES_DIR}}}"
)


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Mark an unused folder as job output, or raise if it contains anything but earlier output."""
    parent, _, name = filesystem.qualify_path(spark, folder).rpartition("/")
    # Store the marker file next to the folder so that an overwrite does not delete it.
    marker_path = f"{parent}/.{name}.formleaf"
    entry_count = filesystem.count_entries(spark, folder)
    is_marked = filesystem.exists(spark, marker_path)
    if not entry_count and not is_marked:
        filesystem.write_progress(spark, marker_path, {})
    elif not is_marked or entry_count != filesystem.count_entries(
        spark, folder, _MANAGED_FILES_GLOB
    ):
        raise FileExistsError(f"{folder} holds files that are not earlier output.")


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the output in ``folder`` with ``rows`` and return the written table.

    Raises if the folder contains unmanaged files, so that a mistyped path cannot cause data loss.
    """
    claim_output_folder(rows.sparkSession, folder)
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table that replaces all rows of a key, such as a document, together.

    A merge appends the new rows and the replaced keys without reading the table, so its cost is
    proportional to the change. Reads filter out superseded rows. Periodic compaction alternates
    between two base folders. Writes never modify files in use and only take effect once committed,
    so an interrupted write leaves the table unchanged. Concurrent writers are not supported.

    The folder is not a plain Parquet table. Set ``view`` to maintain a catalog view for SQL access.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    view: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._state())

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been committed."""
        if not (state := self._state()):
            return filesystem.create_empty_df(self.spark, self.schema)
        base_df = self.spark.read.schema(self.schema).parquet(self._base(state["side"]))
        if not state["change_bytes"]:
            return base_df
        rows = base_df.withColumn("merge", F.lit(0)).union(
            self._changes(state, "rows", base_df.columns)
        )
        replaced_keys = self._changes(state, "keys", self.keys)
        key_conditions = [rows[key] == replaced_keys[key] for key in self.keys]
        is_superseded = rows["merge"] < replaced_keys["merge"]
        return rows.join(
            replaced_keys, [*key_conditions, is_superseded], "left_anti"
        ).drop("merge")

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, or raise if it already exists."""
        if self.exists():
            raise FileExistsError(f"There is already a table at {self.folder}.")
        self.rewrite(rows)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from :meth:`read`."""
        state = self._state() or {"merge": 0, "side": 1}
        side = 1 - state["side"]
        replace_table(rows.select(self.schema.names), self._base(side))
        size = filesystem.size(self.spark, self._base(side))
        self._finish(
            merge=state["merge"] + 1, side=side, base_bytes=size, change_bytes=0
        )

    def replace(self, changed_keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows whose key is in ``changed_keys`` and insert ``rows``. Idempotent.

        ``changed_keys`` must be unique by key and include every key in ``rows``.
        """
        if not (state := self._state()):
            self.rewrite(rows)
            return
        state["merge"] += 1
        changes = {
            "rows": rows.select(self.schema.names),
            "keys": changed_keys.select(*self.keys),
        }
        size = 0
        for name, change_df in changes.items():
            folder = f"{self._base(state['side'])}/{_CHANGES_DIR}/{name}/merge={state['merge']}"
            replace_table(change_df, folder)
            size += filesystem.size(self.spark, folder)
        state["change_bytes"] += max(size, MIN_CHANGE_BYTES)
        self._finish(**state)
        if state["change_bytes"] > max(state["base_bytes"], MIN_COMPACTION_BYTES):
            self.rewrite(self.read())

    def publish(self) -> None:
        """Update the view, if configured, to the current snapshot. Called on every commit."""
        if not self.view or not (state := self._state()):
            return
        base_path = self._base(state["side"])
        columns = ", ".join(map(identifier, self.schema.names))
        query = (
            f"SELECT {columns} FROM {filesystem.sql_relation(self.spark, base_path)}"
        )
        if state["change_bytes"]:
            rows_sql, keys_sql = (
                f"{filesystem.sql_relation(self.spark, f'{base_path}/{_CHANGES_DIR}/{name}')} "
                f"WHERE merge <= {state['merge']}"
                for name in ("rows", "keys")
            )
            key_condition = " AND ".join(
                f"kept.{key} = gone.{key}" for key in map(identifier, self.keys)
            )
            query = f"""
                SELECT {columns}
                FROM (SELECT *, 0 AS merge FROM ({query})
                      UNION ALL SELECT {columns}, merge FROM {rows_sql}) AS kept
                ANTI JOIN (SELECT * FROM {keys_sql}) AS gone
                ON {key_condition} AND kept.merge < gone.merge"""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_qualified_name(self.view)} AS {query}"
        )

    def _base(self, side: int) -> str:
        return f"{self.folder}/base-{side}"

    def _changes(self, state: dict, name: str, columns: Sequence[str]) -> DataFrame:
        schema = StructType([self.schema[column] for column in columns]).add(
            "merge", LongType()
        )
        folder = f"{self._base(state['side'])}/{_CHANGES_DIR}/{name}"
        changes_df = self.spark.read.schema(schema).parquet(folder)
        return changes_df.where(F.col("merge") <= state["merge"])

    def _note_path(self, merge: int) -> str:
        """Return the commit file path. Commits alternate between two files so one stays intact."""
        return f"{self.folder}/_merge-{merge % 2}.json"

    def _state(self) -> dict:
        commits = (
            filesystem.read_progress(self.spark, self._note_path(slot))
            for slot in (0, 1)
        )
        return max(commits, key=lambda commit: commit.get("merge", 0))

    def _finish(self, **state: int) -> None:
        filesystem.write_progress(self.spark, self._note_path(state["merge"]), state)
        self.publish()
