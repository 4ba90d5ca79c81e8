"""Quote identifiers and literals from configuration for use in Spark SQL."""


def identifier(name: str) -> str:
    """Quote a single identifier, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote a multipart identifier, such as ``catalog.schema.table``."""
    return ".".join(identifier(part) for part in name.split("."))


def literal(text: str) -> str:
    """Quote a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
