"""Build run *manifests*: row counts and a digest for each source that a run wrote.

A manifest can be computed from shredded documents before the write or from the stored rows, with
the same result. The digest sums the hashed load key of every record and leaf, so it changes when
rows are lost, duplicated or replaced by rows from other payloads. It does not cover field values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions import ids
from formleaf.operators.skew import sum_by_key
from formleaf.schemas import DOCUMENT_KEY, MANIFEST_COUNTS, RUN_KEY, CoreTables

DIGEST_MODULUS = 2**61 - 1

_MANIFEST_METRICS = [*MANIFEST_COUNTS, "digest"]


def _manifest_aggregates() -> list[Column]:
    """Return the count and digest aggregates over rows of per-load counts or error counts."""
    load_hash = F.conv(F.substring(F.md5("doc_key"), 1, 8), 16, 10).cast(
        "decimal(10, 0)"
    )
    weighted_sum = F.sum(load_hash * (F.col("record_rows") + F.col("attribute_rows")))
    digest = F.coalesce((weighted_sum % DIGEST_MODULUS).cast("long"), F.lit(0)).alias(
        "digest"
    )
    return [*(F.sum(name).alias(name) for name in MANIFEST_COUNTS), digest]


def build_document_manifests(
    documents: DataFrame, run_id: str, *extra_aggs: Column
) -> DataFrame:
    """Return the per-source manifest for writing ``documents`` as a run, plus ``extra_aggs``."""
    leaf_counts = F.coalesce("leaf_counts", F.array())
    counts = {
        "doc_key": ids.load_key(),
        "parsed_rows": F.isnull("error_message").cast("long"),
        "errored_rows": F.isnotnull("error_message").cast("long"),
        "record_rows": F.size(leaf_counts).cast("long"),
        "attribute_rows": F.reduce(
            leaf_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
    }
    loads = documents.withColumn("run_id", F.lit(run_id)).withColumns(counts)
    return loads.groupBy("source_table").agg(*_manifest_aggregates(), *extra_aggs)


def build_table_manifests(tables: CoreTables) -> DataFrame:
    """Compute the manifest of each run and source from the stored rows, including duplicates."""
    load_key = [*RUN_KEY, "doc_key"]
    is_root = "int(parent_record_id IS NULL) AS parsed_rows"
    loads = sum_by_key(
        load_key,
        tables.records.selectExpr(*load_key, is_root, "1 AS record_rows"),
        tables.leaves.selectExpr(*load_key, "1 AS attribute_rows"),
        tables.errors.selectExpr(*RUN_KEY, "1 AS errored_rows"),
    )
    return loads.groupBy(RUN_KEY).agg(*_manifest_aggregates())


def group_manifests_by_run(manifests: DataFrame) -> DataFrame:
    """Collect the rows of :func:`build_table_manifests` into one ``manifest`` array per run."""
    entries = F.collect_list(F.struct("source_table", *_MANIFEST_METRICS))
    return manifests.groupBy("run_id").agg(F.sort_array(entries).alias("manifest"))


def compare_manifests(runs: DataFrame, tables: CoreTables) -> DataFrame:
    """Reconcile the ``stored`` metrics of each run and source with those ``listed`` in its manifest.

    ``status`` is ``intact`` or ``changed``, or ``unlisted`` for a run without a manifest.
    """
    runs = runs.where(F.isnotnull("manifest"))
    metrics = F.struct(*_MANIFEST_METRICS)
    listed = runs.select("run_id", F.inline("manifest")).select(
        *RUN_KEY, metrics.alias("listed")
    )
    stored = build_table_manifests(tables).select(*RUN_KEY, metrics.alias("stored"))
    aggs = [F.max(name).alias(name) for name in ("listed", "stored")]
    combined = (
        listed.unionByName(stored, allowMissingColumns=True).groupBy(RUN_KEY).agg(*aggs)
    )
    status = (
        F.when(F.isnull("manifest"), "unlisted")
        .when(F.col("listed") == F.col("stored"), "intact")
        .otherwise("changed")
    )
    joined = combined.join(runs.select("run_id", "manifest"), "run_id", "left")
    return joined.select(*RUN_KEY, status.alias("status"), "listed", "stored")


def compute_withdrawal_impact(
    remaining: CoreTables, withdrawn: CoreTables
) -> DataFrame:
    """Report how removing the ``withdrawn`` rows affects each document in either input.

    ``doc_key_before`` and ``doc_key_after`` identify its latest load, or are null if it has no
    records. ``effect`` is ``same_load``, ``gone`` or ``reverted``. Counts cover remaining rows only.
    """

    def count_rows(
        df: DataFrame, keys: list[str], name: str, retained: bool
    ) -> DataFrame:
        retained_count = (F.count("*") * int(retained)).alias(name)
        return df.groupBy(*DOCUMENT_KEY, *keys).agg(
            retained_count, F.lit(retained).alias("stays")
        )

    def union_counts(tables: CoreTables, retained: bool) -> DataFrame:
        record_counts = count_rows(
            tables.records, ["ingest_ts", "doc_key"], "record_rows", retained
        )
        leaf_counts = count_rows(tables.leaves, [], "attribute_rows", retained)
        return record_counts.unionByName(leaf_counts, allowMissingColumns=True)

    load_order = F.struct("ingest_ts", "doc_key")
    count_cols = ["record_rows", "attribute_rows"]
    documents = (
        union_counts(remaining, True)
        .unionByName(union_counts(withdrawn, False))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.max(load_order)["doc_key"].alias("doc_key_before"),
            F.max(F.when(F.col("stays"), load_order))["doc_key"].alias("doc_key_after"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        )
    )
    effect = (
        F.when(F.expr("doc_key_before <=> doc_key_after"), "same_load")
        .when(F.isnull("doc_key_after"), "gone")
        .otherwise("reverted")
        .alias("effect")
    )
    return documents.select(
        *DOCUMENT_KEY, "doc_key_before", "doc_key_after", effect, *count_cols
    )
