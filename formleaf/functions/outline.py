"""Traverse a form and classify each element as a record, leaf or wrapper."""

from collections.abc import Iterator
from dataclasses import dataclass
from xml.etree.ElementTree import Element

RECORD = "record"
LEAF = "leaf"
WRAPPER = "wrapper"

# Tags of the export format: the container tags, and the leaf tag that holds a field value.
RECORD_TAGS = frozenset(
    {"CompoundRecord", "SimpleRecord", "CompoundList", "SimpleList", "List"}
)
LEAF_TAG = "Primitive"


@dataclass(frozen=True)
class TagRules:
    """Defines the record tags, the leaf tag, and the tags whose entire subtree is skipped.

    The root is always a record. Any other tag is a wrapper: it appears in the path, and its
    children belong to the nearest ancestor record.
    """

    record_tags: frozenset[str] = RECORD_TAGS
    leaf_tag: str = LEAF_TAG
    skipped_tags: frozenset[str] = frozenset()

    def __post_init__(self):
        if self.leaf_tag in self.record_tags:
            raise ValueError(f"{self.leaf_tag!r} cannot be both a record and a leaf.")


DEFAULT_RULES = TagRules()

TraversalEntry = tuple[str, Element, int | None, list[str]]


def walk_elements(
    root: Element, rules: TagRules = DEFAULT_RULES
) -> Iterator[TraversalEntry]:
    """Yield ``(role, element, parent_index, path)`` in document order, without entering leaves.

    ``parent_index`` is the 1-based index of the nearest enclosing record. ``path`` holds the
    ancestor tags and is mutated in place, so it is valid only until the next iteration. The
    traversal is iterative, so the recursion limit does not apply.
    """
    record_tags = rules.record_tags
    leaf_tag = rules.leaf_tag
    skipped_tags = rules.skipped_tags
    yield RECORD, root, None, []
    record_count = 1
    path, stack = [root.tag], [(iter(root), 1)]
    while stack:
        children, parent_index = stack[-1]
        for element in children:
            if (tag := element.tag) in skipped_tags:
                continue
            if tag == leaf_tag:
                yield LEAF, element, parent_index, path
                continue
            is_record = tag in record_tags
            yield (RECORD if is_record else WRAPPER), element, parent_index, path
            record_count += is_record
            stack.append((iter(element), record_count if is_record else parent_index))
            path.append(tag)
            break
        else:
            stack.pop()
            path.pop()


def get_display_value(leaf: Element) -> str:
    """Return a leaf's ``text`` attribute unchanged, falling back to its trimmed leading text."""
    label = leaf.get("text")
    return get_trimmed_text(leaf) if label is None else label


def get_trimmed_text(element: Element) -> str:
    """Return the text before an element's first child, stripped of surrounding whitespace."""
    return element.text.strip() if element.text else ""
