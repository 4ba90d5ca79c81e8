"""The structure baseline table used in tests."""

# The expected form structure: the children of each element, in order. "?" marks an optional child,
# "*" zero or more and "+" one or more.
KNOWN_STRUCTURE = {
    "StoredReport": "UserDetails* ExportedAsset? DefaultPoleReportData",
    "DefaultPoleReportData": "ExportedDocument+ List*",
    "ExportedDocument": "UserDetails? AssetDetails? Properties? Document",
    "Document": "DocumentInfo? DocumentBody",
    "DocumentBody": "CompoundRecord* CompoundList*",
    "CompoundRecord": "Primitive* SimpleRecord* SimpleList* CompoundRecord* CompoundList*",
    "CompoundList": "CompoundRecord*",
    "Primitive": "StructuredPickItem? KCXML?",
    "StructuredPickItem": "PickValue+",
}

# Elements that allow arbitrary content.
OPEN_TAGS = frozenset(
    "UserDetails ExportedAsset List AssetDetails Properties DocumentInfo SimpleRecord SimpleList "
    "KCXML".split()
)

_CARDINALITIES = {"?": (0, 1), "*": (0, None), "+": (1, None)}


def known_baseline_rows() -> list[tuple]:
    """Return ``KNOWN_STRUCTURE`` as rows matching ``BASELINE_SCHEMA``."""
    rows = []
    for parent, children in KNOWN_STRUCTURE.items():
        for position, child in enumerate(children.split(), start=1):
            tag = child.rstrip("?*+")
            cardinality = _CARDINALITIES.get(child[-1], (1, 1))
            rows.append((parent, tag, position, *cardinality, tag in OPEN_TAGS))
    return rows
