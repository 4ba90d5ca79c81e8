"""Read a data folder that stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from formleaf import schemas
from formleaf.operators.parse import ensure_parallelism
from formleaf.sources.payloads import union_forms

FORM_TABLES = {"va": "va_forms", "vc": "vc_forms"}

_DECLARED_SCHEMAS = {
    **schemas.TABLE_SCHEMAS,
    **dict.fromkeys(FORM_TABLES.values(), schemas.FORM_SCHEMA),
    "structure_baseline": schemas.BASELINE_SCHEMA,
    "field_map": schemas.FIELD_MAP_SCHEMA,
    "pick_lists": schemas.PICK_LIST_SCHEMA,
}


class Dataset:
    """Read-only access to the tables in one folder. Tables are loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, with its declared schema if it has one."""
        reader = (
            self.spark.read.schema(_DECLARED_SCHEMAS[name])
            if name in _DECLARED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    @property
    def forms(self) -> DataFrame:
        """The union of all form tables, without repartitioning."""
        return union_forms(
            {source: self.table(name) for source, name in FORM_TABLES.items()}
        )

    @property
    def payloads(self) -> DataFrame:
        """The union of all form tables, partitioned for parallel parsing."""
        return ensure_parallelism(self.forms)

    @property
    def records(self) -> DataFrame:
        return self.table(schemas.RECORDS)

    @property
    def leaves(self) -> DataFrame:
        return self.table(schemas.LEAVES)

    @property
    def errors(self) -> DataFrame:
        return self.table(schemas.ERRORS)

    @property
    def core(self) -> schemas.CoreTables:
        return schemas.CoreTables(self.records, self.leaves, self.errors)
