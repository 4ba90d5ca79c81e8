"""Reports on the XML markup that shredding discards: wrappers, attributes and pick-list codes.

Each job extracts only the few strings it needs per payload and does the remaining work in Spark.
"""

from collections import Counter
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.functions.outline import (
    LEAF,
    RECORD,
    get_display_value,
    walk_elements,
    get_trimmed_text,
)
from formleaf.functions.values import parse_iso_timestamp
from formleaf.operators.parse import parse_payloads, filter_parseable
from formleaf.operators.reports import SECTION_TAG
from formleaf.operators.skew import skew_safe_join
from formleaf.schemas import SOURCE_ROW_KEY

UNREAD_ROLE = "unread"

# Header column name -> source attribute on the root element.
HEADER_TEXT_ATTRIBUTES = {
    "base_id": "baseID",
    "form_type": "type",
    "use_type": "useType",
    "updated_user": "updatedUser",
    "source_document_type": "sourceDocumentType",
    "source_base_document_id": "sourceBaseDocumentID",
    "source_exported_document_id": "sourceExportedDocumentID",
}
HEADER_TIMESTAMP_ATTRIBUTES = {
    "created_at": "creationDate",
    "updated_at": "updatedDate",
}

# Attributes that describe a section's state, and the two XML boolean literals for true.
SECTION_ATTRIBUTES = ("field", "content", "status", "hidden", "highlight")
XML_TRUE_VALUES = ("true", "1")


def _read_markup(root: Element) -> dict:
    element_counts = Counter()
    for role, element, _, _ in walk_elements(root):
        element_counts[element.tag, role, tuple(element.keys())] += 1
        if role == LEAF:
            for child in element:
                for descendant in child.iter():
                    element_counts[
                        descendant.tag, UNREAD_ROLE, tuple(descendant.keys())
                    ] += 1
    attribute_counts = Counter()
    for (tag, role, attribute_names), count in element_counts.items():
        for name in ("", *attribute_names):
            attribute_counts[tag, role, name] += count
    return {"markup": [(*key, count) for key, count in attribute_counts.items()]}


def profile_markup(payloads: DataFrame) -> DataFrame:
    """Count elements and payloads by source, tag, role and attribute name.

    Every element also counts under the name ``''``. Elements inside a leaf have role ``unread``.
    """
    schema = "markup array<struct<tag: string, role: string, attribute_name: string, n: bigint>>"
    markup = parse_payloads(payloads, _read_markup, schema).select(
        "source_table", F.inline("markup")
    )
    return markup.groupBy("source_table", "tag", "role", "attribute_name").agg(
        F.sum("n").alias("element_count"), F.count("*").alias("payload_count")
    )


def extract_report_headers(payloads: DataFrame) -> DataFrame:
    """Return each parseable payload's root attributes, with created and updated timestamps parsed."""
    header = F.col("root_attributes")
    return filter_parseable(parse_payloads(payloads)).select(
        *SOURCE_ROW_KEY,
        "doc_id",
        *[
            header[attribute].alias(name)
            for name, attribute in HEADER_TEXT_ATTRIBUTES.items()
        ],
        *[
            parse_iso_timestamp(header[attribute]).alias(name)
            for name, attribute in HEADER_TIMESTAMP_ATTRIBUTES.items()
        ],
    )


def _read_pick_list_values(root: Element) -> dict:
    picks = []
    for role, leaf, _, _ in walk_elements(root):
        if role == LEAF and (item := leaf.find("StructuredPickItem")) is not None:
            # Iterate in reverse so that the first value is kept when a name is duplicated.
            by_name = {
                el.get("name"): get_trimmed_text(el)
                for el in item.findall("PickValue")[::-1]
            }
            picks.append(
                (
                    leaf.get("field"),
                    by_name.get("Code"),
                    by_name.get("Value"),
                    get_display_value(leaf),
                )
            )
    return {"picks": picks}


def count_pick_list_codes(payloads: DataFrame, pick_lists: DataFrame) -> DataFrame:
    """Count pick-list values by code and display text, and validate both against ``pick_lists``."""
    schema = "picks array<struct<field: string, code: string, pick_label: string, value: string>>"
    picks = parse_payloads(payloads, _read_pick_list_values, schema).select(
        "source_table", F.inline("picks")
    )
    pick_counts = picks.groupBy(picks.columns).agg(F.count("*").alias("leaf_count"))
    label_lookup = pick_lists.groupBy("field").agg(
        F.map_from_entries(F.collect_set(F.struct("code", "label"))).alias("labels")
    )
    expected_label = F.try_element_at("labels", "code")
    status = (
        F.when(F.isnull("code"), "no_code")
        .when(F.isnull("labels"), "no_list")
        .when(expected_label.isNull(), "unknown_code")
        .when(expected_label != F.col("value"), "label_differs")
        .otherwise("ok")
    )
    joined = skew_safe_join(pick_counts, label_lookup, ["field"], "left")
    return joined.select(*pick_counts.columns, status.alias("status"))


def _read_sections(root: Element) -> dict:
    records = []
    filled_counts = Counter()
    blank_counts = Counter()
    for role, element, owner_seq, _ in walk_elements(root):
        if role == RECORD:
            records.append(element)
        elif role == LEAF:
            (filled_counts if get_display_value(element) else blank_counts)[
                owner_seq
            ] += 1
    sections = [
        (
            *map(record.get, SECTION_ATTRIBUTES),
            filled_counts[node_seq],
            blank_counts[node_seq],
        )
        for node_seq, record in enumerate(records, start=1)
        if record.tag == SECTION_TAG
    ]
    return {"sections": sections}


def section_status_summary(payloads: DataFrame) -> DataFrame:
    """Count sections by name and state, with hidden, highlighted and empty-leaf counts."""
    attribute_ddl = ", ".join(f"{name}: string" for name in SECTION_ATTRIBUTES)
    schema = f"sections array<struct<{attribute_ddl}, answered: bigint, blank: bigint>>"
    sections = parse_payloads(payloads, _read_sections, schema).select(
        "source_table", F.inline("sections")
    )
    return sections.groupBy("source_table", "field", "content", "status").agg(
        F.count("*").alias("section_count"),
        F.count_if(F.col("hidden").isin(*XML_TRUE_VALUES)).alias("hidden_count"),
        F.count_if(F.col("highlight").isin(*XML_TRUE_VALUES)).alias(
            "highlighted_count"
        ),
        F.sum(F.col("answered") + F.col("blank")).alias("leaf_count"),
        F.sum("blank").alias("empty_leaf_count"),
    )
