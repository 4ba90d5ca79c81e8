"""Validate form structure against a baseline. New tags are reported; new field names are not."""

import json
from collections import Counter, defaultdict
from functools import partial
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formleaf.operators.parse import parse_payloads, filter_parseable
from formleaf.operators.skew import collect_config_rows, materialize_for_join
from formleaf.schemas import DOCUMENT_KEY

ROOT_TAG = "StoredReport"

_FINDING_COLUMNS = ["rule", "parent_tag", "child_tag"]


def _read_child_sequences(
    root: Element, root_tag: str, checked_pairs: frozenset
) -> dict:
    """Count each distinct sequence of child tags under the elements to be validated."""
    sequence_counts = Counter()
    queue = [root] if root.tag == root_tag else []
    for element in queue:
        sequence_counts[element.tag, tuple([child.tag for child in element])] += 1
        queue += [
            child for child in element if (element.tag, child.tag) in checked_pairs
        ]
    return {
        "root_tag": root.tag,
        "families": [(*key, count) for key, count in sequence_counts.items()],
    }


def _rules_by_parent(baseline: list[Row]) -> Column:
    """Convert the baseline to a constant map from each parent tag to the rules for its children."""
    rules = defaultdict(list)
    for row in baseline:
        rules[row.parent_tag].append(row.asDict())
    rule_schema = (
        "child_tag: string, child_order: int, min_occurs: int, max_occurs: int"
    )
    return F.from_json(
        F.lit(json.dumps(rules)), f"map<string, array<struct<{rule_schema}>>>"
    )


def _build_finding(
    rule_name: str, parent_tag: Column, child_tag: Column, count: Column
) -> Column:
    key_columns = [F.lit(rule_name), parent_tag, child_tag]
    aliased = [
        column.alias(name) for column, name in zip(key_columns, _FINDING_COLUMNS)
    ]
    return F.struct(F.struct(*aliased).alias("about"), count.alias("times"))


def _check_child_sequence(sequence: Column, rules: Column) -> Column:
    """Return the findings for one sequence of child tags, given its parent's rules."""
    children = sequence["children"]
    allowed_tags = rules["child_tag"]

    def count_occurrences(rule: Column) -> Column:
        return F.size(children) - F.size(F.array_remove(children, rule["child_tag"]))

    def is_out_of_order(rule: Column) -> Column:
        position_from_end = F.array_position(
            F.reverse(children), rule["child_tag"]
        ).cast("int")
        later_rules = F.filter(
            rules, lambda other: other["child_order"] > rule["child_order"]
        )
        preceding_tags = F.slice(children, 1, F.size(children) - position_from_end)
        return (position_from_end > 0) & F.arrays_overlap(
            preceding_tags, later_rules["child_tag"]
        )

    def find_violating_tags(predicate) -> Column:
        return F.filter(rules, predicate)["child_tag"]

    violations = {
        "unexpected": F.array_except(children, allowed_tags),
        "too_few": find_violating_tags(
            lambda rule: rule["min_occurs"] > count_occurrences(rule)
        ),
        "too_many": find_violating_tags(
            lambda rule: rule["max_occurs"] < count_occurrences(rule)
        ),
        "out_of_order": find_violating_tags(is_out_of_order),
    }

    def build_rule_findings(rule_name: str) -> Column:
        return F.transform(
            violations[rule_name],
            lambda tag: _build_finding(
                rule_name, sequence["tag"], tag, sequence["times"]
            ),
        )

    return F.concat(*map(build_rule_findings, violations))


def validate_structure(
    payloads: DataFrame, baseline: DataFrame, root_tag: str = ROOT_TAG
) -> DataFrame:
    """Count unexpected, missing, excess and out-of-order elements, without rejecting any form.

    Validation starts at the root and descends into each child that the baseline both allows under
    its parent and has rules for. Rules are applied per payload row, so only counts are shuffled.
    """
    pairs = collect_config_rows(baseline)
    parent_tags = {pair.parent_tag for pair in pairs}
    checked_pairs = frozenset(
        (pair.parent_tag, pair.child_tag)
        for pair in pairs
        if pair.child_tag in parent_tags
    )
    documents = parse_payloads(
        payloads,
        partial(_read_child_sequences, root_tag=root_tag, checked_pairs=checked_pairs),
        "root_tag string, families array<struct<tag: string, children: array<string>, times: int>>",
    )
    rules = _rules_by_parent(pairs)
    sequence_findings = F.transform(
        "families",
        lambda seq: _check_child_sequence(
            seq, F.coalesce(rules[seq["tag"]], F.array())
        ),
    )
    bad_root = F.array(
        _build_finding("bad_root", F.lit(""), F.col("root_tag"), F.lit(1))
    )
    findings = F.when(
        F.col("root_tag") == root_tag, F.flatten(sequence_findings)
    ).otherwise(bad_root)
    # Exploding a one-element array stops Spark from re-evaluating the rules for each use below.
    checked_forms = filter_parseable(documents).select(
        "source_table", F.explode(F.array(findings)).alias("findings")
    )
    exploded = checked_forms.select(
        "*", F.posexplode("findings").alias("place", "finding")
    )
    first_index = F.array_position("findings.about", F.col("finding.about")) - 1
    return exploded.groupBy(
        "source_table", *[f"finding.about.{name}" for name in _FINDING_COLUMNS]
    ).agg(
        F.sum("finding.times").alias("finding_count"),
        F.count_if(F.col("place") == first_index).alias("payload_count"),
    )


def detect_structure_drift(
    records: DataFrame, leaves: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Count the stored documents containing each parent-child tag pair missing from the baseline.

    Each path is checked only up to its first open element (``child_open``). Only branches that lead
    to a record or a leaf are covered, since nothing else is stored.
    """
    pairs = collect_config_rows(baseline)
    known_edges = [f"{pair.parent_tag}/{pair.child_tag}" for pair in pairs]
    open_tags = [pair.child_tag for pair in pairs if pair.child_open]
    document_paths = records.select(*DOCUMENT_KEY, "path").unionByName(
        leaves.select(*DOCUMENT_KEY, "path")
    )
    tags = F.col("tags")
    first_open = F.array_position(
        F.transform(tags, lambda tag: tag.isin(open_tags)), True
    )
    max_depth = F.when(first_open > 0, first_open.cast("int")).otherwise(F.size(tags))
    edges = F.transform(
        F.slice(tags, 2, max_depth - 1),
        lambda child, i: F.concat_ws("/", F.get(tags, i), child),
    )
    unknown_edges = F.array_distinct(
        F.filter(edges, lambda edge: ~edge.isin(known_edges))
    )
    # Paths have low cardinality, so check each once and shuffle only the rows that have drifted.
    paths = (
        document_paths.select("path")
        .distinct()
        .withColumn("tags", F.split("path", "/"))
    )
    drifted_paths = materialize_for_join(
        paths.select("path", F.explode(unknown_edges).alias("step"))
    )
    return (
        document_paths.join(drifted_paths, "path")
        .groupBy(
            "source_table",
            F.substring_index("step", "/", 1).alias("parent_tag"),
            F.substring_index("step", "/", -1).alias("child_tag"),
        )
        .agg(F.count_distinct("doc_id").alias("document_count"))
    )
