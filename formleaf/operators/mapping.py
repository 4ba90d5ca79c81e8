"""Reporting driven by a field map, where each row maps one field to one output column."""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions import values
from formleaf.functions.quoting import identifier
from formleaf.operators.copies import without_copies
from formleaf.operators.pivot import DEPTHS, PivotColumn, current_records, pivot_current
from formleaf.operators.skew import collect_config_rows
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY

ENTITY_KEY = [*DOCUMENT_KEY, "node_seq"]
VALUE_COLUMNS = ["anchor_field", *ENTITY_KEY, "column_name", "value"]
VALUE_SCHEMA = """anchor_field string, source_table string, doc_id string, node_seq bigint,
    column_name string, value string"""


@dataclass(frozen=True)
class Entity:
    """A reporting entity: the records matching ``anchor_field`` and their pivot columns by name."""

    anchor_field: str
    columns: dict[str, PivotColumn]

    @property
    def headings(self) -> list[str]:
        """The wide table's column names, with underscores appended to resolve collisions."""
        used_names, headings = set(ENTITY_KEY), []
        for name in self.columns:
            while not name or name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            headings.append(name)
        return headings

    def owns_row(self) -> Column:
        """Return a predicate matching this entity's anchors that have leaves at a mapped depth."""
        mapped_depths = {col.depth for col in self.columns.values()}
        leaf_flags = [
            F.col(f"leaves_at_{depth}") for depth in DEPTHS if depth in mapped_depths
        ]
        return (F.col("field") == self.anchor_field) & reduce(
            or_, leaf_flags, F.lit(False)
        )

    def cells(self) -> list[Column]:
        """Return each column's value expression, or null if its depth is not 0 or 1."""
        null_value = F.lit(None).cast("string")
        return [
            F.col(c.name) if c.depth in DEPTHS else null_value
            for c in self.columns.values()
        ]


def read_entities(field_map: DataFrame) -> list[Entity]:
    """Read the entities that a field map defines."""
    columns_by_anchor = defaultdict(dict)
    for i, row in enumerate(collect_config_rows(field_map)):
        columns_by_anchor[row.anchor_field][row.column_name] = PivotColumn(
            f"c{i}", row.field, row.leaf_depth
        )
    return [
        Entity(anchor_field, columns)
        for anchor_field, columns in columns_by_anchor.items()
    ]


def pivot_entities(
    entities: list[Entity], records: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Pivot the current anchor records of all entities in a single scan of the leaves."""
    pivot_cols = [
        c for entity in entities for c in entity.columns.values() if c.depth in DEPTHS
    ]
    is_anchor = F.col("field").isin([entity.anchor_field for entity in entities])
    return pivot_current(records, leaves, is_anchor, pivot_cols)


def build_wide_table(entity: Entity, pivoted: DataFrame) -> DataFrame:
    """Select an entity's wide table from :func:`pivot_entities`, one column per field map row."""
    columns = [col.alias(name) for col, name in zip(entity.cells(), entity.headings)]
    return pivoted.where(entity.owns_row()).select(*ENTITY_KEY, *columns)


def _build_cell_map(entity: Entity, cells: list[Column]) -> Column:
    return F.map_from_arrays(F.lit(list(entity.columns)), F.array(*cells))


def unpivot_table(entity: Entity, table: DataFrame) -> DataFrame:
    """Unpivot an entity's wide table to long format, with one row per cell."""
    cell_map = _build_cell_map(
        entity, [F.col(identifier(name)) for name in entity.headings]
    )
    unpivoted = table.select(
        F.lit(entity.anchor_field), *ENTITY_KEY, F.explode(cell_map)
    )
    return unpivoted.toDF(*VALUE_COLUMNS)


def extract_entity_values(
    entities: list[Entity], records: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return the values of all entities in long format, without materializing the wide tables."""
    entity_maps = [
        F.when(e.owns_row(), _build_cell_map(e, e.cells())) for e in entities
    ]
    cell_map = F.coalesce(*entity_maps, F.lit(None).cast("map<string, string>"))
    pivoted = pivot_entities(entities, records, leaves)
    return pivoted.select("field", *ENTITY_KEY, F.explode(cell_map)).toDF(
        *VALUE_COLUMNS
    )


def find_rule_violations(
    records: DataFrame, leaves: DataFrame, field_map: DataFrame, pick_lists: DataFrame
) -> DataFrame:
    """Return the reporting values that fail required, date, integer or pick-list validation."""
    value = F.col("value")
    value_type = F.col("value_type")
    allowed_labels = pick_lists.groupBy("field").agg(
        F.collect_set("label").alias("labels")
    )
    rules = field_map.drop("anchor_field").join(allowed_labels, "field", "left")
    in_pick_list = F.coalesce(F.array_contains("labels", value), F.lit(False))
    violation = (
        F.when(
            values.null_if_empty(value).isNull(),
            F.when(F.col("is_required"), "missing"),
        )
        .when(
            (value_type == "date") & values.parse_iso_date(value).isNull(), "bad_date"
        )
        .when((value_type == "integer") & ~values.is_integer(value), "bad_integer")
        .when((value_type == "pick") & ~in_pick_list, "not_in_list")
    )
    cells = extract_entity_values(read_entities(field_map), records, leaves)
    validated = cells.join(rules, "column_name").select(
        *VALUE_COLUMNS, violation.alias("rule")
    )
    return validated.where(F.isnotnull("rule"))


def count_unmapped_fields(
    records: DataFrame, leaves: DataFrame, field_map: DataFrame
) -> DataFrame:
    """Count the current leaves not covered by the field map, grouped by containing section."""

    def get_mappings_at_depth(depth: int, anchor_alias: str) -> DataFrame:
        mappings = field_map.where(F.col("leaf_depth") == depth)
        return mappings.select(F.col("anchor_field").alias(anchor_alias), "field")

    parent_mappings = get_mappings_at_depth(1, "parent_field")
    parents = (
        records.selectExpr(
            "doc_key", "node_seq AS parent_node_seq", "field AS parent_field"
        )
        .join(parent_mappings, "parent_field", "left_semi")
        .distinct()
    )
    owners = (
        current_records(records)
        .join(parents, ["doc_key", "parent_node_seq"], "left")
        .select(
            *NODE_KEY,
            *DOCUMENT_KEY,
            F.col("field").alias("owner_field"),
            "parent_field",
        )
    )
    is_filled = (F.col("value") != "").alias("is_filled")
    unmapped = (
        without_copies(
            leaves.select("run_id", *NODE_KEY, "leaf_seq", "field", is_filled)
        )
        .join(owners, NODE_KEY)
        .join(
            get_mappings_at_depth(0, "owner_field"),
            ["owner_field", "field"],
            "left_anti",
        )
        .join(parent_mappings, ["parent_field", "field"], "left_anti")
    )
    return unmapped.groupBy("source_table", "owner_field", "field").agg(
        F.count("*").alias("leaf_count"),
        F.count_if("is_filled").alias("filled_count"),
        F.count_distinct("doc_id").alias("document_count"),
    )


def find_pivot_conflicts(
    records: DataFrame, leaves: DataFrame, field_map: DataFrame
) -> DataFrame:
    """Find entities with multiple distinct values for a column, of which the pivot keeps one."""
    mappings = collect_config_rows(field_map)
    mapped_leaves = leaves.where(F.col("field").isin([row.field for row in mappings]))
    deduped = without_copies(
        mapped_leaves.select("run_id", *NODE_KEY, "leaf_seq", "field", "value")
    )
    parents = records.groupBy(NODE_KEY).agg(
        F.max("parent_node_seq").alias("parent_node_seq")
    )
    anchor_seq = F.get(F.array("node_seq", "parent_node_seq"), F.col("leaf_depth"))
    aggs = {
        "leaf_count": F.count("*"),
        "distinct_values": F.count_distinct("value"),
        "shown_value": F.max("value"),
        "first_value": F.min_by("value", "leaf_seq"),
    }
    # Each record has few values, so a single shuffle on the record key serves all the aggregates.
    cell_stats = (
        deduped.join(parents, NODE_KEY)
        .join(field_map, "field")
        .withColumn("node_seq", anchor_seq)
        .repartition(*NODE_KEY)
        .groupBy(*NODE_KEY, "anchor_field", "column_name")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    anchors = current_records(
        records, F.col("field").isin([row.anchor_field for row in mappings])
    )
    anchors = anchors.select(
        *NODE_KEY, *DOCUMENT_KEY, F.col("field").alias("anchor_field")
    )
    conflicts = cell_stats.where("distinct_values > 1").join(
        anchors, [*NODE_KEY, "anchor_field"]
    )
    return conflicts.select(*ENTITY_KEY, "column_name", *aggs)
