"""Read form tables into a common schema: source, key, XML bytes and submission time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formleaf.functions.transport import TRANSPORTS, decode_payload


@dataclass(frozen=True)
class PayloadLayout:
    """The column names and payload transport encoding of the source tables.

    Set ``time_column`` to ``None`` for tables without a submission timestamp.
    """

    key_column: str = "record_key"
    payload_column: str = "payload"
    time_column: str | None = "submitted_at"
    transport: str = "plain"

    def __post_init__(self):
        if self.transport not in TRANSPORTS:
            raise ValueError(
                f"Unknown transport {self.transport!r}; use one of {TRANSPORTS}."
            )


DEFAULT_LAYOUT = PayloadLayout()


class SourceRowCounter:
    """Counts rows per source using observed metrics, which avoids an extra scan."""

    def __init__(self, sources: Sequence[str]):
        self._sources = list(sources)
        self._observation = Observation()

    def watch(self, payloads_df: DataFrame) -> DataFrame:
        """Return ``payloads_df`` with the row count metrics attached.

        Do not shuffle between this call and the write: Spark only counts a retried task exactly
        once in a job's final stage.
        """
        if not self._sources:
            return payloads_df
        counts = [
            F.count_if(F.col("source_table") == source) for source in self._sources
        ]
        return payloads_df.observe(self._observation, F.array(counts).alias("rows"))

    def counts(self) -> dict[str, int]:
        """Wait for the first action on the observed DataFrame and return row counts by source."""
        return (
            dict(zip(self._sources, self._observation.get["rows"]))
            if self._sources
            else {}
        )


def union_forms(
    tables: Mapping[str, DataFrame],
    layout: PayloadLayout = DEFAULT_LAYOUT,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tag each table's rows with its source name and union them. Also supports streams.

    The ``carried`` columns are passed through unchanged.
    """
    if not tables:
        raise ValueError("Name at least one source table.")
    submitted_at = F.col(layout.time_column) if layout.time_column else F.lit(None)
    columns = [
        F.col(layout.key_column).cast("string").alias("source_record_key"),
        decode_payload(F.col(layout.payload_column), F.lit(layout.transport)).alias(
            "payload"
        ),
        submitted_at.cast("timestamp").alias("submitted_at"),
        *carried,
    ]
    tagged_dfs = [
        df.select(F.lit(source).alias("source_table"), *columns)
        for source, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def decode_feed(feed_df: DataFrame, prefix: str = "") -> DataFrame:
    """Decode a feed in which each row specifies its own ``source_table`` and ``transport``.

    ``prefix`` is prepended to each source name. Payloads that cannot be decoded become null and
    are quarantined by the load.
    """
    return feed_df.select(
        F.concat(F.lit(prefix), "source_table").alias("source_table"),
        F.col("record_key").cast("string").alias("source_record_key"),
        decode_payload(F.col("payload"), F.col("transport")).alias("payload"),
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read ``location`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def read_forms(
    spark: SparkSession,
    sources: Mapping[str, str],
    layout: PayloadLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Read the payloads of ``sources``, which maps source names to catalog tables or paths."""
    tables = {
        source: read_table(spark, location) for source, location in sources.items()
    }
    return union_forms(tables, layout)
