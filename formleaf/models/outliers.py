"""Rank incoming forms by anomaly score against the stored history, to catch broken exports early.

Each form is described by binary features (the ``trait`` column): its sections and their paths, its
fields, and the format of each answer. The history gives the share of a source's loads with each
feature. A form's score is its surprisal in bits, from both the rare features it has and the common
features it lacks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions.outline import RECORD_TAGS
from formleaf.functions.values import is_full_match
from formleaf.operators.shred import shred
from formleaf.operators.skew import (
    skew_safe_join,
    add_row_numbers,
    materialize_for_join,
    assign_range_slices,
)
from formleaf.schemas import SOURCE_ROW_KEY, SUBMISSION_KEY
from formleaf.workspace import pin

COMMON_FEATURE_MIN_SHARE = 0.9
LARGE_FORM_RECORDS = 32
LONG_ANSWER_BYTES = 5000
PICK_LIST_KIND = "Structured"

# Formats of free-text answers, matched in this order. Anything else is classified as text.
ANSWER_PATTERNS = {
    "empty": "",
    "a date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "a time": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.+Z-]+",
    "a number": r"-?[0-9]+(\.[0-9]+)?",
    "digits and marks": r"[^\p{L}]*+",
}

# Character sequences produced by decoding bytes with the wrong encoding.
_MOJIBAKE_PATTERN = r"[ÂÃ][\u0080-¿]|�"


def _record_features(record: Column) -> Column:
    """Return a section-and-path feature, plus a size feature at each power of two in large forms.

    Tags in the path are deduplicated, so a long chain of follow-ups yields one feature, not dozens.
    """
    deduped_path = F.array_join(F.array_distinct(F.split(record["path"], "/")), "/")
    section_feature = F.concat_ws(
        " ", F.lit("section"), record["field"], F.lit("at"), deduped_path
    )
    node_seq = record["node_seq"]
    size_feature = F.concat_ws(" ", node_seq, F.lit("or more records"))
    is_size_threshold = (node_seq >= LARGE_FORM_RECORDS) & (F.bit_count(node_seq) == 1)
    return F.when(is_size_threshold, F.array(section_feature, size_feature)).otherwise(
        F.array(section_feature)
    )


def _leaf_features(leaf: Column) -> Column:
    """Return features for a leaf's field name and for its answer format and wrapper element.

    Answers longer than ``LONG_ANSWER_BYTES`` get an additional feature.
    """
    value = leaf["value"]
    answer_format = F.when(
        leaf["kind"] == PICK_LIST_KIND, F.concat(F.lit("'"), value, F.lit("'"))
    )
    for name, pattern in ANSWER_PATTERNS.items():
        answer_format = answer_format.when(is_full_match(value, pattern), name)
    answer_format = answer_format.when(
        value.rlike(_MOJIBAKE_PATTERN), "garbled text"
    ).otherwise("text")
    parent_tag = F.substring_index(F.substring_index(leaf["path"], "/", -2), "/", 1)
    wrapper = F.when(
        ~parent_tag.isin(sorted(RECORD_TAGS)), F.concat(F.lit("in "), parent_tag)
    )
    field_feature = F.concat(
        F.lit("field "), F.coalesce(leaf["field"], F.lit("without a name"))
    )
    format_feature = F.concat_ws(
        " ", field_feature, F.lit("is"), answer_format, wrapper
    )
    length_feature = F.concat(field_feature, F.lit(" is very long"))
    is_long = F.octet_length(value) > LONG_ANSWER_BYTES
    return F.when(
        is_long, F.array(field_feature, format_feature, length_feature)
    ).otherwise(F.array(field_feature, format_feature))


def _compute_feature_shares(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each feature's smoothed ``share`` of its source's ``loads``."""
    row = F.struct("*")
    feature_dfs = [
        table.select(
            "source_table", "doc_key", F.explode(extract_features(row)).alias("trait")
        )
        for table, extract_features in (
            (records, _record_features),
            (leaves, _leaf_features),
        )
    ]
    load_key = ["source_table", "doc_key"]
    load_counts = (
        records.select(load_key)
        .union(leaves.select(load_key))
        .groupBy("source_table")
        .agg(F.count_distinct("doc_key").alias("loads"))
    )
    feature_counts = (
        feature_dfs[0]
        .union(feature_dfs[1])
        .groupBy("source_table", F.xxhash64("trait").alias("trait_id"))
        .agg(F.count_distinct("doc_key").alias("holders"))
    )
    share = (F.col("holders") + 0.5) / (F.col("loads") + 1)
    return pin(
        skew_safe_join(feature_counts, load_counts, ["source_table"]).withColumn(
            "share", share
        )
    )


def _surprisal_bits(probability: Column) -> Column:
    """Return the surprisal in bits as a decimal, so that sums do not depend on row order."""
    return (-F.log2(probability)).cast("decimal(12, 8)")


def rank_unusual_documents(
    payloads: DataFrame, records: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Score and rank every distinct parseable submission; ``rank`` 1 is the most anomalous.

    ``unseen_traits`` counts features absent from the history, ``missing_traits`` counts common
    features that the form lacks, and ``rarest_trait`` describes the form's least frequent feature.
    """
    shares = _compute_feature_shares(records, leaves)
    share = F.col("share")
    baselines = shares.groupBy("source_table").agg(
        F.sum(_surprisal_bits(1 - share)).alias("bits_if_blank"),
        _surprisal_bits(0.5 / (F.max("loads") + 1)).alias("bits_if_unseen"),
        F.count_if(share >= COMMON_FEATURE_MIN_SHARE).alias("usual_traits"),
    )
    features = F.concat(
        F.transform("records", _record_features), F.transform("leaves", _leaf_features)
    )
    incoming = (
        shred(payloads)
        .select(
            "*",
            F.posexplode(F.array_distinct(F.flatten(features))).alias("place", "trait"),
        )
        .select(
            *SUBMISSION_KEY,
            "doc_id",
            "place",
            "trait",
            F.xxhash64("trait").alias("trait_id"),
        )
    )
    share_lookup = materialize_for_join(
        shares.select("source_table", "trait_id", "share")
    )
    copy_count = F.count_if(F.col("place") == 0)
    form_stats = (
        skew_safe_join(incoming, share_lookup, ["source_table", "trait_id"], "left")
        .groupBy("content_hash", *SOURCE_ROW_KEY, "doc_id")
        .agg(
            copy_count.alias("copies"),
            (
                F.sum(_surprisal_bits(share) - _surprisal_bits(1 - share)) / copy_count
            ).alias("bits"),
            (F.count_if(share.isNull()) / copy_count)
            .cast("long")
            .alias("unseen_traits"),
            (F.count_if(share >= COMMON_FEATURE_MIN_SHARE) / copy_count)
            .cast("long")
            .alias("usual_present"),
            F.min(F.struct(share, "trait"))["trait"].alias("rarest_trait"),
        )
    )
    score = F.expr("bits_if_blank + coalesce(bits, 0) + unseen_traits * bits_if_unseen")
    scored = skew_safe_join(form_stats, baselines, ["source_table"], "left").select(
        *SUBMISSION_KEY,
        "doc_id",
        "copies",
        F.coalesce(score.cast("double"), F.lit(0.0)).alias("score"),
        "unseen_traits",
        F.coalesce(F.expr("usual_traits - usual_present"), F.lit(0)).alias(
            "missing_traits"
        ),
        "rarest_trait",
    )
    sort_cols = ["ordinariness", *SUBMISSION_KEY]
    sliced = assign_range_slices(
        scored.withColumn("ordinariness", -F.col("score")), [], sort_cols
    )
    ranked = add_row_numbers(sliced, [], sort_cols)
    return ranked.select(F.col("position").alias("rank"), *scored.columns)
