"""A slow, simple reference implementation of XML shredding that shares no code with the library.

It parses elements into a flat list with parent pointers and derives expected values from each
element's ancestors.
"""

import base64
import binascii
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from hashlib import md5, sha256
from xml.parsers import expat
from xml.sax.saxutils import unescape

from tests.support.compare import read_table_rows

RECORD_TAGS = ("CompoundRecord", "SimpleRecord", "CompoundList", "SimpleList", "List")


@dataclass(eq=False, repr=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)
    text: str = ""

    @property
    def ancestors(self):
        ancestors, node = [], self
        while node := node.parent:
            ancestors.append(node)
        return ancestors

    @property
    def path(self):
        return "/".join(node.tag for node in [*reversed(self.ancestors), self])

    @property
    def value(self):
        return (
            self.attributes["text"] if "text" in self.attributes else self.text.strip()
        )

    def role(self, record_tags=RECORD_TAGS, skipped=()):
        non_root_ancestors = self.ancestors[:-1]
        if self.parent is None:
            return "record"
        if any(node.tag in skipped for node in [self, *non_root_ancestors]):
            return "skipped"
        if any(node.tag == "Primitive" for node in non_root_ancestors):
            return "unread"
        if self.tag == "Primitive":
            return "leaf"
        return "record" if self.tag in record_tags else "wrapper"


def parse_elements(payload):
    """Return all elements in document order, or an empty list if the payload is not XML."""
    nodes, stack = [], [None]

    def qualify_name(raw_name):
        return "{" + raw_name if "}" in raw_name else raw_name

    def handle_start(tag, attributes):
        node = Node(
            qualify_name(tag),
            {qualify_name(k): v for k, v in attributes.items()},
            stack[-1],
        )
        if node.parent:
            node.parent.children.append(node)
        nodes.append(node)
        stack.append(node)

    def handle_text(chunk):
        if not stack[-1].children:
            stack[-1].text += chunk

    def reject_external_entity(*_):
        raise ValueError("entity declared elsewhere")

    parser = expat.ParserCreate(namespace_separator="}")
    parser.StartElementHandler, parser.CharacterDataHandler = handle_start, handle_text
    parser.EndElementHandler = lambda _: stack.pop()
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = (
        reject_external_entity
    )
    try:
        parser.Parse(payload or b"", True)
    except (expat.ExpatError, LookupError, ValueError):
        return []
    return nodes


class Form:
    """A source row with its expected records and leaves."""

    def __init__(self, source, key, payload, submitted_at=None, **rules):
        payload = payload.encode() if isinstance(payload, str) else payload
        self.nodes = parse_elements(payload)
        self.roles = {node: node.role(**rules) for node in self.nodes}
        self.record_nodes = [
            node for node in self.nodes if self.roles[node] == "record"
        ]
        self.leaf_nodes = [node for node in self.nodes if self.roles[node] == "leaf"]
        self.numbers = {node: seq for seq, node in enumerate(self.record_nodes, 1)}
        self.key, self.source, self.parsed = key, source, bool(self.nodes)
        self.facts = {
            "source_table": source,
            "source_record_key": key,
            "submitted_at": submitted_at,
            "content_hash": None if payload is None else sha256(payload).hexdigest(),
            "byte_count": None if payload is None else len(payload),
            "parsed": self.parsed,
            "doc_id": self._id(self.nodes[0], f"{key}") if self.parsed else None,
            "record_count": len(self.record_nodes),
            "leaf_count": len(self.leaf_nodes),
        }
        self.leaves = [
            self._leaf(node, seq) for seq, node in enumerate(self.leaf_nodes, 1)
        ]
        self.records = [self._record(node) for node in self.record_nodes]

    @property
    def version(self):
        """A sort key that orders versions from oldest to latest, with nulls first."""
        parts = [
            self.facts[name]
            for name in ("submitted_at", "content_hash", "source_record_key")
        ]
        return [(part is not None, part) for part in parts]

    def owner(self, node):
        return next(
            (ancestor for ancestor in node.ancestors if ancestor in self.numbers), None
        )

    @staticmethod
    def _id(node, fallback):
        return node.attributes.get("ID") or md5(fallback.encode()).hexdigest()[:16]

    def _sibling_index(self, node):
        if node.parent not in self.numbers:
            return 1
        field_name = node.attributes.get("field")
        siblings = [child for child in node.parent.children if child.tag == node.tag]
        return [
            sib for sib in siblings if sib.attributes.get("field") == field_name
        ].index(node) + 1

    def _record_id(self, node):
        return node and self._id(
            node, f"{self.key}|{node.path}|{self._sibling_index(node)}"
        )

    def _record(self, node):
        return self.facts | {
            "record_id": self._record_id(node),
            "parent_record_id": self._record_id(self.owner(node)),
            "tag": node.tag,
            "field": node.attributes.get("field"),
            "record_type": node.attributes.get("type"),
            "path": node.path,
            "sibling_index": self._sibling_index(node),
            "node_seq": self.numbers[node],
            "parent_node_seq": self.numbers.get(self.owner(node)),
            "leaf_count": sum(
                leaf["node_seq"] == self.numbers[node] for leaf in self.leaves
            ),
        }

    def _leaf(self, node, leaf_seq):
        owner = self.owner(node)
        return self.facts | {
            "record_id": self._record_id(owner),
            "node_seq": self.numbers[owner],
            "owner_tag": owner.tag,
            "leaf_seq": leaf_seq,
            "field": node.attributes.get("field"),
            "kind": node.attributes.get("kind"),
            "value": node.value,
            "path": node.path,
        }


@cache
def forms_in(data_dir, **rules):
    return [
        Form(source, row["record_key"], row["payload"], row["submitted_at"], **rules)
        for source in ("va", "vc")
        for row in read_table_rows(data_dir, f"{source}_forms")
    ]


def deduplicate_forms(forms):
    """Deduplicate forms by source, key and content hash."""
    return list(
        {
            (form.source, form.key, form.facts["content_hash"]): form for form in forms
        }.values()
    )


def get_latest_versions(forms):
    """Return the latest parseable version of each document."""
    sorted_forms = sorted(
        (form for form in forms if form.parsed), key=lambda form: form.version
    )
    return list(
        {(form.source, form.facts["doc_id"]): form for form in sorted_forms}.values()
    )


def read_xml_file_forms(data_dir):
    """Return a form for each uploaded ``.xml`` file, excluding hidden files."""
    return [
        Form("va", file["file_name"], file["content"])
        for file in read_table_rows(data_dir, "upload_files")
        if file["file_name"].endswith(".xml") and not file["file_name"].startswith(".")
    ]


def expected_incidents(data_dir):
    """Yield an incident row for each document whose latest version has an IncidentDate field."""
    fields = {
        "incident_date": "IncidentDate",
        "storm_urn": "StormURN",
        "force": "IncidentForce",
    }
    for form in get_latest_versions(forms_in(data_dir)):
        leaves = [leaf for leaf in form.leaves if leaf["owner_tag"] == "CompoundRecord"]
        answers = {
            column: max(
                (leaf["value"] for leaf in leaves if leaf["field"] == field_name),
                default=None,
            )
            for column, field_name in fields.items()
        }
        if answers["incident_date"] is not None:
            yield form.facts | {"incident_id": form.facts["doc_id"]} | answers


def expected_daily_metrics(data_dir):
    """Yield row counts and the error rate per source and submission date."""
    forms_by_source_day = defaultdict(list)
    for form in forms_in(data_dir):
        submitted_at = form.facts["submitted_at"]
        forms_by_source_day[form.source, submitted_at and submitted_at.date()].append(
            form
        )
    for (source, day), forms in forms_by_source_day.items():
        error_count = sum(not form.parsed for form in forms)
        yield {
            "source_table": source,
            "day": day,
            "source_rows": len(forms),
            "parsed_rows": len(forms) - error_count,
            "errored_rows": error_count,
            "leaf_rows": sum(len(form.leaves) for form in forms),
            "error_rate": error_count / len(forms),
        }


def decode_payload(transport, text):
    if text is None or transport not in ("plain", "escaped", "base64"):
        return None
    if transport != "base64":
        return (
            text
            if transport == "plain"
            else unescape(text, {"&quot;": '"', "&apos;": "'"})
        )
    try:
        return base64.b64decode(re.sub(r"[ \t\r\n]", "", text), validate=True)
    except binascii.Error:
        return None
