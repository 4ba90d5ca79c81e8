"""Traverse stored parent links to any depth to compute ancestry, subtree totals and rebuilt XML.

Iterative self-joins would shuffle the record table once per level of its deepest form. Instead, one
shuffle groups each load's distinct records, and one linear pass propagates values down the tree or
aggregates totals up it. A load's distinct records come from one payload, which a single task has
already parsed, so that bounds the group size. Duplicates are removed before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formleaf.functions.outline import LEAF_TAG
from formleaf.functions.transport import format_xml_attributes
from formleaf.operators.copies import union_distinct_by_load
from formleaf.operators.pivot import current_loads
from formleaf.operators.reports import PERSON
from formleaf.operators.skew import bloom_prefilter
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY

_MAX_TEXT_PER_BATCH = 16 << 20
# Loads are traversed in chunks of at most this many bytes to bound the number of live Python
# objects. A load that exceeds the limit is traversed on its own.
_MAX_TRAVERSAL_BYTES = 1 << 20


class _RecordForest:
    """The record trees of a batch of loads, indexed by row number. Missing parents are None."""

    def __init__(self, loads: pa.RecordBatch, schema: pa.Schema):
        self._nodes = loads["nodes"].flatten()
        self._schema = schema
        load_sizes = loads["nodes"].value_lengths().to_pylist()
        load_indices = [
            load_index
            for load_index, size in enumerate(load_sizes)
            for _ in range(size)
        ]
        self._doc_keys = loads["doc_key"].take(load_indices)
        self.rows = range(len(load_indices))
        row_by_key = dict(zip(zip(load_indices, self.column("node_seq")), self.rows))
        parent_seqs = self.column("parent_node_seq")
        self.parents = list(map(row_by_key.get, zip(load_indices, parent_seqs)))
        self.roots = [row for row in self.rows if parent_seqs[row] is None]

    def column(self, name: str) -> list:
        return self._nodes.field(name).to_pylist()

    def descend(self, start_rows: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield each row at or below ``start_rows`` once, with its depth, in DFS preorder."""
        children: dict[int | None, list[int]] = {}
        for row in reversed(self.rows):
            children.setdefault(self.parents[row], []).append(row)
        visited = bytearray(len(self.rows))
        stack = [(start_row, 0) for start_row in start_rows]
        while stack:
            row, depth = stack.pop()
            if not visited[row]:
                visited[row] = True
                yield row, depth
                stack += [(child, depth + 1) for child in children.get(row, ())]

    def results(self, rows: Iterable[int], *columns: Iterable) -> pa.RecordBatch:
        """Build a record batch from the node keys of ``rows``, followed by ``columns``."""
        indices = pa.array(rows, pa.int64())
        keys = self._doc_keys.take(indices), self._nodes.field("node_seq").take(indices)
        values = map(pa.array, columns, self._schema.types[len(keys) :])
        return pa.record_batch([*keys, *values], schema=self._schema)

    def text_results(self, entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """Like :meth:`results`, but yield size-bounded batches from ``(row, text, ...)`` tuples."""
        buffer, text_size = [], 0
        for entry in entries:
            buffer.append(entry)
            text_size += len(entry[1] or "")
            if text_size >= _MAX_TEXT_PER_BATCH:
                yield self.results(*zip(*buffer))
                buffer, text_size = [], 0
        if buffer:
            yield self.results(*zip(*buffer))


def _split_batch(loads: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits the size limit or holds a single load."""
    if len(loads) > 1 and loads.nbytes > _MAX_TRAVERSAL_BYTES:
        yield from _split_batch(loads[: len(loads) // 2])
        yield from _split_batch(loads[len(loads) // 2 :])
    else:
        yield loads


def _traverse_loads(
    nodes: DataFrame, traverse: Callable[[_RecordForest], Iterable], *output_ddl: str
) -> DataFrame:
    """Apply ``traverse`` to the distinct ``nodes`` of each load, ordered by ``node_seq``."""
    schema = StructType.fromDDL(
        ", ".join(["doc_key string, node_seq long", *output_ddl])
    )
    build_forest = partial(_RecordForest, schema=to_arrow_schema(schema))

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(map(_split_batch, batches)):
            yield from traverse(build_forest(chunk))

    node_struct = F.struct("node_seq", *nodes.drop(*NODE_KEY).columns)
    loads = nodes.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(node_struct)).alias("nodes")
    )
    return loads.mapInArrow(traverse_batches, schema)


def _compute_ancestry(links: _RecordForest) -> Iterator[tuple]:
    labels = links.column("label")
    person_seqs = links.column("person")
    path, path_lengths = "", [None] * len(links.rows)
    for row, depth in links.descend(links.roots):
        parent = links.parents[row]
        # The parent's path is a prefix of the previous path, so only one path has to be stored.
        path = f"{path[: path_lengths[parent]]}/{labels[row]}" if depth else labels[row]
        path_lengths[row] = len(path)
        if depth and person_seqs[row] is None:
            person_seqs[row] = person_seqs[parent]
        yield row, path, depth, person_seqs[row]
    yield from (
        (row, None, None, None) for row in links.rows if path_lengths[row] is None
    )


def record_ancestry(records: DataFrame) -> DataFrame:
    """Return each record's depth, field path and nearest person record at or above it.

    All three are null, and ``rooted`` is false, if an ancestor is missing or the links are cyclic.
    """
    nodes = records.select(
        *NODE_KEY,
        "parent_node_seq",
        F.coalesce("field", "tag").alias("label"),
        F.when(F.col("field") == PERSON, F.col("node_seq")).alias("person"),
    )
    output_ddl = "field_path string, depth int, person_node_seq long"
    ancestry = _traverse_loads(
        nodes, lambda links: links.text_results(_compute_ancestry(links)), output_ddl
    )
    rooted = F.isnotnull("depth").alias("rooted")
    return ancestry.select(*NODE_KEY, rooted, "depth", "field_path", "person_node_seq")


def _propagate_cycle_heights(heights: list[int]) -> list[int]:
    """Propagate subtree heights around a cycle whose records are listed from child to parent."""
    offsets = [height - index for index, height in enumerate(heights)]
    prefix_max = accumulate(offsets, max)
    suffix_max = [
        *accumulate(
            (offset + len(offsets) for offset in offsets[:0:-1]), max, initial=0
        )
    ][::-1]
    return [index + max(pair) for index, pair in enumerate(zip(prefix_max, suffix_max))]


def _compute_subtree_totals(links: _RecordForest) -> Iterator[pa.RecordBatch]:
    parents = links.parents
    own_leaf_counts = links.column("owned")
    heights = [0] * len(parents)
    pending_children = [0] * len(parents)
    totals = [1] * len(parents), list(own_leaf_counts), links.column("filled")
    for parent in parents:
        if parent is not None:
            pending_children[parent] += 1
    queue = [row for row in links.rows if not pending_children[row]]
    for row in queue:
        if (parent := parents[row]) is not None:
            for total in totals:
                total[parent] += total[row]
            heights[parent] = max(heights[parent], heights[row] + 1)
            pending_children[parent] -= 1
            if not pending_children[parent]:
                queue.append(parent)

    # Rows that still have pending children are on a cycle, where each descends from all the others.
    for row in filter(pending_children.__getitem__, links.rows):
        cycle = [row]
        while parents[cycle[-1]] != row:
            cycle.append(parents[cycle[-1]])
        cycle_totals = [sum(total[node] for node in cycle) for total in totals]
        for member, height in zip(
            cycle, _propagate_cycle_heights([heights[node] for node in cycle])
        ):
            heights[member], pending_children[member] = height, 0
            for total, value in zip(totals, cycle_totals):
                total[member] = value
    subtree_sizes, *leaf_totals = totals
    yield links.results(
        links.rows,
        [size - 1 for size in subtree_sizes],
        heights,
        own_leaf_counts,
        *leaf_totals,
    )


def subtree_totals(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the height and the descendant, leaf and non-empty leaf counts of each subtree."""
    combined = union_distinct_by_load(
        records.select(*NODE_KEY, "parent_node_seq"),
        leaves.select(*NODE_KEY, "leaf_seq", (F.col("value") != "").alias("is_filled")),
    )
    nodes = combined.groupBy(NODE_KEY).agg(
        F.max("parent_node_seq").alias("parent_node_seq"),
        F.bool_or(F.isnull("leaf_seq")).alias("is_stored"),
        F.count("leaf_seq").alias("owned"),
        F.count_if("is_filled").alias("filled"),
    )
    output_ddl = """descendant_count long, height int,
        own_leaves long, subtree_leaves long, filled_leaves long"""
    return _traverse_loads(
        nodes.where("is_stored").drop("is_stored"), _compute_subtree_totals, output_ddl
    )


def _collect_enclosing_sections(links: _RecordForest) -> Iterator[pa.RecordBatch]:
    is_section = links.column("is_section")
    sections = []
    visited = {None}
    for row in filter(links.column("is_marked").__getitem__, links.rows):
        while row not in visited:
            visited.add(row)
            if is_section[row]:
                sections.append(row)
            else:
                row = links.parents[row]
    yield links.results([row for row, _ in links.descend(sections)])


def find_enclosing_sections(
    records: DataFrame, marked_nodes: DataFrame, field: str
) -> DataFrame:
    """Return the subtree of the nearest record named ``field`` at or above each marked node.

    Both ``marked_nodes`` and the result contain only ``doc_key`` and ``node_seq``.
    """
    flagged = marked_nodes.select(*NODE_KEY, F.lit(True).alias("is_marked"))
    nodes = bloom_prefilter(records, marked_nodes, ["doc_key"]).select(
        *NODE_KEY, "parent_node_seq", (F.col("field") == field).alias("is_section")
    )
    return _traverse_loads(
        nodes.join(flagged, NODE_KEY, "left"), _collect_enclosing_sections
    )


def _serialize_documents(links: _RecordForest) -> Iterator[tuple]:
    openings, closings, document_keys = map(
        links.column, ("opening", "closing", "document")
    )
    buffers_by_root: dict[int, tuple[list[str], list[str]]] = {}
    for row, depth in links.descend(links.roots):
        if not depth:
            fragments, closing_stack = buffers_by_root[row] = [], []
        while len(closing_stack) > depth:
            fragments.append(closing_stack.pop())
        fragments.append(openings[row])
        closing_stack.append(closings[row])
    for root, (fragments, closing_stack) in buffers_by_root.items():
        yield root, "".join([*fragments, *reversed(closing_stack)]), *document_keys[
            root
        ]


def rebuild_documents(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Serialize each current root as compact XML, omitting rows unreachable from any root."""
    current = current_loads(records)
    records, leaves = (
        bloom_prefilter(table, current, ["doc_key"]) for table in (records, leaves)
    )
    leaf_attributes = format_xml_attributes(
        field=F.col("field"), kind=F.col("kind"), text=F.col("value")
    )
    leaf_xml = F.concat(F.lit(f"<{LEAF_TAG}"), leaf_attributes, F.lit("/>")).alias(
        "xml"
    )
    sorted_leaves = F.sort_array(F.collect_set(F.struct("leaf_seq", leaf_xml)))
    contents = leaves.groupBy(NODE_KEY).agg(
        F.array_join(sorted_leaves["xml"], "").alias("content")
    )

    tag_name = F.regexp_replace("tag", r"\A\{[^}]*\}", "")
    record_attributes = format_xml_attributes(
        ID=F.col("record_id"), field=F.col("field"), type=F.col("record_type")
    )
    with_content = records.dropDuplicates(NODE_KEY).join(contents, NODE_KEY, "left")
    nodes = with_content.select(
        *NODE_KEY,
        "parent_node_seq",
        F.when(F.isnull("parent_node_seq"), F.array(*DOCUMENT_KEY)).alias("document"),
        F.concat_ws(
            "", F.lit("<"), tag_name, record_attributes, F.lit(">"), "content"
        ).alias("opening"),
        F.concat(F.lit("</"), tag_name, F.lit(">")).alias("closing"),
    )
    output_ddl = "xml string, source_table string, doc_id string"
    rebuilt = _traverse_loads(
        nodes, lambda links: links.text_results(_serialize_documents(links)), output_ddl
    )
    current_documents = rebuilt.join(current, [*DOCUMENT_KEY, "doc_key"], "left_semi")
    return current_documents.select(*DOCUMENT_KEY, "node_seq", "xml")
