"""Restore the content of WARC "not modified" revisit records.

A revisit resolves to the latest earlier full response for the same URL, provided their validators
match. Its headers then update the stored headers, as in an HTTP cache (RFC 9111, 4.3.4).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formleaf.operators.skew import SLICE_COLUMN, skew_safe_join, assign_range_slices
from formleaf.workspace import pin

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
FULL_RESPONSE_STATUSES = (200, 203)

# Query parameters that track the traffic source and do not affect the content.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Hop-by-hop headers and headers that describe the stored body. A revisit must not update either.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
BODY_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*"
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a single-element array so that ``value`` is evaluated once per row."""
    return F.transform(F.array(value), func)[0]


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode unreserved characters and uppercase other percent escapes (RFC 3986, 6.2.2)."""

    def normalize_part(part: Column) -> Column:
        decoded = F.when(
            part.rlike(_UNRESERVED_ESCAPE_PATTERN),
            F.unhex(part.substr(2, 2)).cast("string"),
        )
        return decoded.when(
            part.rlike(_PERCENT_ESCAPE_PATTERN), F.upper(part)
        ).otherwise(part)

    parts = F.split(
        url, f"(?={_PERCENT_ESCAPE_PATTERN})|(?<={_PERCENT_ESCAPE_PATTERN})"
    )
    return F.when(
        url.contains("%"), F.array_join(F.transform(parts, normalize_part), "")
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` in an absolute path, stopping at the root (RFC 3986, 5.2.4)."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        levels_up = (
            F.when(segment == "..", 1).when(segment == ".", 0).otherwise(-1)
            + acc["climbs"]
        )
        extended_path = F.when(
            levels_up < 0, F.concat(F.lit("/"), segment, acc["path"])
        )
        return F.struct(
            F.greatest(levels_up, F.lit(0)), extended_path.otherwise(acc["path"])
        ).cast(acc_schema)

    acc_schema = "struct<climbs: int, path: string>"
    segments = F.split(
        F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)\.\.?$", "$0/"), "/"
    )
    initial_acc = F.struct(F.lit(0), F.lit("")).cast(acc_schema)
    resolved_path = F.aggregate(F.reverse(segments), initial_acc, prepend_segment)[
        "path"
    ]
    return F.when(path.startswith("/") & path.contains("/."), resolved_path).otherwise(
        path
    )


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Lowercases the scheme and host, and strips angle brackets, user info, default ports, the fragment
    and tracking parameters. Remaining parameters are sorted, and an empty path becomes ``/``.
    Unnecessary percent escapes and dot segments are resolved. Returns null for a null or blank URL.
    """
    bare = F.regexp_replace(url, r"(?s)^[\s<]+|#.*|(?<![\s>])[\s>]++$", "")
    return _evaluate_once(_normalize_percent_encoding(bare), _normalize_bare_url)


def _normalize_bare_url(bare: Column) -> Column:
    origin = F.regexp_replace(
        F.lower(F.regexp_extract(bare, _ORIGIN_PATTERN, 0)), r"//.*@", "//"
    )
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_replace(F.substring_index(bare, "?", 1), _ORIGIN_PATTERN, "")
    query_params = F.filter(
        F.split(F.regexp_extract(bare, r"(?s)\?(.*)", 1), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    base_url = F.concat(
        origin, _evaluate_once(F.regexp_replace(path, "^$", "/"), _remove_dot_segments)
    )
    query = F.array_join(F.sort_array(query_params), "&")
    return F.when(
        bare != "", F.regexp_replace(F.concat_ws("?", base_url, query), r"\?$", "")
    )


def _header_name(header: Column) -> Column:
    return F.lower(header["name"])


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _header_name(header) == name)["value"]


def _extract_validators() -> Column:
    """Extract the validators that identify a record's content. ETags use weak comparison."""
    etag, last_modified = (
        F.get(_values(F.col("headers"), name), 0) for name in ("etag", "last-modified")
    )
    return F.struct(
        F.regexp_replace(etag, '^W/|"', "").alias("etag"),
        F.lower(last_modified).alias("last_modified"),
        F.lower("payload_digest").alias("payload_digest"),
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert a revisit's updatable headers, replacing all stored headers with the same name."""
    connection_options = F.split(
        F.lower(F.array_join(_values(revisit_headers, "connection"), ",")), r"\s*,\s*"
    )
    updates = F.filter(
        revisit_headers,
        lambda header: ~_header_name(header).isin(*CONNECTION_HEADERS, *BODY_HEADERS)
        & ~F.array_contains(connection_options, _header_name(header)),
    )

    def apply_updates(new_headers: Column) -> Column:
        updated_names = F.transform(new_headers, _header_name)
        return F.concat(
            F.filter(
                stored_headers,
                lambda header: ~F.array_contains(updated_names, _header_name(header)),
            ),
            new_headers,
        )

    return _evaluate_once(updates, apply_updates)


def _find_latest_responses(events: DataFrame) -> DataFrame:
    """Map each revisit's ``row`` to the row ID of the latest earlier response, as ``original``.

    Events are range-partitioned into equal-sized slices, so frequently crawled URLs cause no skew.
    """
    events = events.select(
        "url", "warc_date", "is_response", "tie_break", "row"
    ).dropna()
    order_cols = ["warc_date", "is_response", "tie_break", "row"]
    sliced_df = assign_range_slices(events, ["url"], order_cols)
    response_key = F.when(F.col("is_response"), F.struct("url", *order_cols))

    # Only a slice's last response can carry over, and only to the first URL of a later slice.
    slice_bounds = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.min("url").alias("url"), F.max(response_key).alias("last")
    )
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = slice_bounds.withColumn(
        "last", F.max("last").over(preceding_window)
    ).where("last.url = url")
    carryover_df = carryover_df.select(
        SLICE_COLUMN, "url", F.col("last.row").alias("carried")
    )

    url_window = Window.partitionBy(SLICE_COLUMN, "url").orderBy(*order_cols)
    latest_response = F.last(
        F.when(F.col("is_response"), F.col("row")), ignorenulls=True
    ).over(url_window)
    joined_df = sliced_df.join(F.broadcast(carryover_df), [SLICE_COLUMN, "url"], "left")
    matched_df = joined_df.withColumn(
        "original", F.coalesce(latest_response, "carried")
    )
    return matched_df.where("NOT is_response AND original IS NOT NULL").select(
        "row", "original"
    )


def _events(records: DataFrame) -> DataFrame:
    """Filter to full responses and not-modified revisits, and assign each a unique ``row`` ID."""
    record_type = F.lower("warc_type")
    status = F.col("status")
    is_complete = ~F.col("truncated").eqNullSafe(True) & F.isnotnull("payload")
    is_response = (
        (record_type == "response") & status.isin(*FULL_RESPONSE_STATUSES) & is_complete
    )
    is_not_modified = F.col("profile").endswith(NOT_MODIFIED_PROFILE) | (status == 304)
    empty_headers = F.array().cast(records.schema["headers"].dataType)
    return records.where(
        is_response | ((record_type == "revisit") & is_not_modified)
    ).select(
        F.monotonically_increasing_id().alias("row"),
        (record_type == "response").alias("is_response"),
        canonicalize_url(F.col("target_uri")).alias("url"),
        "warc_date",
        "record_id",
        F.xxhash64("record_id", "headers", "payload").alias("tie_break"),
        _extract_validators().alias("validators"),
        "status",
        F.coalesce("headers", empty_headers).alias("headers"),
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in records read by :mod:`formleaf.llm.warc`.

    Each row has ``record_id``, ``url`` and ``warc_date``; the ``original_id`` and ``original_date``
    of the latest strictly earlier full response; and an ``outcome``:

    - ``resolved``: the highest-priority ``validator`` present in both records matches. The priority
      order is ETag, Last-Modified, then a payload digest using the same algorithm. Only these rows
      include the response's ``status`` and full ``payload``, and the merged ``headers``.
    - ``validator_mismatch`` or ``no_validator``: that validator differs, or the records share none.
    - ``no_earlier_response``: no such response exists, or the revisit's URL or date is null.

    Truncated responses and those with a null URL, date or payload are never used as originals, but
    empty payloads are allowed. Timestamp ties between responses are broken by a content hash.
    Duplicate revisits are all returned, duplicate responses add no rows, and other columns are
    ignored. Input without revisits, including empty input, returns no rows.
    """
    events = pin(_events(records), codec="zstd")
    revisits = events.where("NOT is_response").drop("status", "payload")
    response_struct = F.struct(
        "record_id", "warc_date", "validators", "status", "headers", "payload"
    )
    responses = (
        events.where("is_response")
        .select("row", response_struct)
        .toDF("original", "old")
    )
    # Unmatched revisits use their own row ID as the join key. It matches nothing and avoids null skew.
    matched_df = revisits.join(_find_latest_responses(events), "row", "left")
    matched_df = matched_df.withColumn("original", F.coalesce("original", "row"))
    joined_df = skew_safe_join(matched_df, responses, ["original"], "left")

    revisit_validators = F.col("validators")
    original_validators = F.col("old.validators")
    matches = {
        name: revisit_validators[name] == original_validators[name]
        for name in ("etag", "last_modified")
    }
    algorithms = [
        F.substring_index(v["payload_digest"], ":", 1)
        for v in (revisit_validators, original_validators)
    ]
    same_digest = (
        revisit_validators["payload_digest"] == original_validators["payload_digest"]
    )
    matches["payload_digest"] = F.when(algorithms[0] == algorithms[1], same_digest)
    is_valid = F.coalesce(*matches.values())
    outcome = (
        F.when(F.isnull("old"), "no_earlier_response")
        .when(is_valid, "resolved")
        .when(~is_valid, "validator_mismatch")
        .otherwise("no_validator")
    )
    validator = F.coalesce(
        *(F.when(F.isnotnull(is_match), name) for name, is_match in matches.items())
    )
    return joined_df.select(
        "record_id",
        "url",
        "warc_date",
        outcome.alias("outcome"),
        validator.alias("validator"),
        F.col("old.record_id").alias("original_id"),
        F.col("old.warc_date").alias("original_date"),
        F.when(is_valid, F.col("old.status")).alias("status"),
        F.when(is_valid, merge_headers(F.col("old.headers"), F.col("headers"))).alias(
            "headers"
        ),
        F.when(is_valid, F.col("old.payload")).alias("payload"),
    )
