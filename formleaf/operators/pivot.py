"""Pivot the current version of each document into columns, joining records by position.

The join key is ``(doc_key, node_seq)``, never ``record_id``, so values cannot leak from another
person, another document or an older version.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.operators.copies import union_distinct_by_load
from formleaf.operators.skew import bloom_prefilter
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY

ANCHOR_COLUMNS = [*DOCUMENT_KEY, "record_id", "tag", "field", "ingest_ts"]
DEPTHS = (0, 1)


@dataclass(frozen=True)
class PivotColumn:
    """A pivot output column: the maximum value, by code point, of the leaves named ``field``.

    ``depth`` 0 reads the record's own leaves and 1 those of its direct child records. If ``among``
    is given, other values are ignored. A missing field yields null, while ``''`` is preserved.
    """

    name: str
    field: str
    depth: int = 0
    among: tuple[str, ...] = ()

    def value(self) -> Column:
        """Return the leaf's value if it matches this column, otherwise null."""
        is_match = F.col("field") == self.field
        if self.among:
            is_match &= F.col("value").isin(*self.among)
        return F.when(is_match, F.col("value"))


def current_loads(records: DataFrame) -> DataFrame:
    """Return the ``doc_key`` of each document's latest load by load time, breaking ties by key."""
    latest = F.max(F.struct("ingest_ts", "doc_key"))
    # A join would infer this filter on one branch only; applying it here lets all reuse one shuffle.
    keyed_records = records.where("source_table IS NOT NULL AND doc_id IS NOT NULL")
    return keyed_records.groupBy(DOCUMENT_KEY).agg(latest["doc_key"].alias("doc_key"))


def current_records(
    records: DataFrame, where: Column | None = None, loads: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated records of each document's latest load that satisfy ``where``.

    Pass precomputed current ``loads`` to avoid an extra scan.
    """
    filtered = records if where is None else records.where(where)
    loads = current_loads(records) if loads is None else loads
    # Including doc_key in the join key spreads a hot document's loads across tasks, avoiding skew.
    current = filtered.join(loads, ["doc_key", *DOCUMENT_KEY], "left_semi")
    return current.dropDuplicates(NODE_KEY).select(records.columns)


def filter_to_pivot_fields(
    leaves: DataFrame, pivot_cols: Sequence[PivotColumn]
) -> DataFrame:
    """Filter the scan to the pivoted fields, for pivots that do not depend on other leaves."""
    return leaves.where(F.col("field").isin([col.field for col in pivot_cols]))


def _pivot_direct_leaves(
    records: DataFrame,
    leaves: DataFrame,
    is_anchor: Column,
    pivot_cols: Sequence[PivotColumn],
) -> DataFrame:
    """Pivot each record's own leaves, adding ``has_leaves`` and, for anchor records, ``anchor``."""
    # Leaves of other fields are still needed for has_leaves, but their text can be nulled out.
    is_pivot_field = F.col("field").isin([col.field for col in pivot_cols])
    leaf_cols = [
        F.when(is_pivot_field, F.col(name)).alias(name) for name in ("field", "value")
    ]
    anchor_struct = F.when(is_anchor, F.struct(*ANCHOR_COLUMNS)).alias("anchor")
    combined = union_distinct_by_load(
        records.select(
            *NODE_KEY, F.struct("parent_node_seq", anchor_struct).alias("record")
        ),
        leaves.select(*NODE_KEY, *leaf_cols),
    )
    pivoted = combined.groupBy(NODE_KEY).agg(
        F.first("record", ignorenulls=True).alias("record"),
        F.bool_or(F.isnull("record")).alias("has_leaves"),
        *(F.max(col.value()).alias(col.name) for col in pivot_cols),
    )
    return pivoted.where(F.isnotnull("record")).select("*", "record.*")


def pivot_current(
    records: DataFrame,
    leaves: DataFrame,
    is_anchor: Column,
    pivot_cols: Sequence[PivotColumn],
    loads: DataFrame | None = None,
) -> DataFrame:
    """Return one row per current record that satisfies ``is_anchor`` and has leaves to pivot.

    A record is kept if it has any leaf, pivoted or not, at a depth used by ``pivot_cols``. The
    result has the record's key, ``ANCHOR_COLUMNS``, the pivot columns, and the ``leaves_at_0`` and
    ``leaves_at_1`` flags, which show the depths where such leaves exist. Leaves are scanned once
    regardless of the number of columns, and superseded loads are filtered out at the scan.
    ``loads`` may be a subset of the current loads.
    """
    depths = {col.depth for col in pivot_cols} or {0}
    if not depths <= set(DEPTHS):
        raise ValueError(f"The depth of an answer must be one of {DEPTHS}.")
    loads = current_loads(records) if loads is None else loads
    depth = F.col("depth")
    has_leaves = F.col("has_leaves")
    target_seqs = F.array(
        F.when(F.isnotnull("anchor"), F.col("node_seq")),
        F.when(has_leaves & F.lit(1 in depths), F.col("parent_node_seq")),
    )
    records, leaves = (
        bloom_prefilter(table, loads, ["doc_key"]) for table in (records, leaves)
    )
    direct_values = _pivot_direct_leaves(records, leaves, is_anchor, pivot_cols)
    exploded = direct_values.select(
        "*", F.posexplode(target_seqs).alias("depth", "taker")
    ).dropna(subset="taker")
    is_eligible = has_leaves & depth.isin(*depths)
    leaf_flags = [
        F.bool_or(is_eligible & (depth == level)).alias(f"leaves_at_{level}")
        for level in DEPTHS
    ]
    value_aggs = [
        F.max(F.when(depth == c.depth, F.col(c.name))).alias(c.name) for c in pivot_cols
    ]
    anchor_agg = F.first(F.when(depth == 0, F.col("anchor")), ignorenulls=True).alias(
        "anchor"
    )
    grouped = exploded.groupBy("doc_key", F.col("taker").alias("node_seq"))
    pivoted = grouped.agg(anchor_agg, *leaf_flags, *value_aggs).where(
        "leaves_at_0 OR leaves_at_1"
    )
    # Join on doc_key alone to reuse the existing partitioning and avoid a shuffle.
    document = F.struct(*DOCUMENT_KEY)
    documents_by_load = loads.groupBy("doc_key").agg(
        F.collect_set(document).alias("documents")
    )
    joined = pivoted.select("anchor.*", "*").join(documents_by_load, "doc_key")
    return joined.where(F.array_contains("documents", document)).drop(
        "anchor", "documents"
    )
