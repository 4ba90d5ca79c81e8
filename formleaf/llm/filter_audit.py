"""Report what each filter in a cascade removes, for every possible filter order.

The corpus is evaluated once and aggregated to a count per *mask*, a bitmask of the filters that a
document fails. An order removes a mask at its first failed filter, regardless of later filters.
Orders with a common prefix are lexicographically contiguous, so each prefix covers an interval of
Lehmer ranks. A difference array adds a mask's count at the start of each interval and subtracts it
at the end, and a cumulative sum over the ranks gives the removal counts for all orders.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formleaf.functions.quoting import identifier
from formleaf.operators.skew import sum_by_key, skew_safe_join
from formleaf.workspace import pin

# The output has one row per order and step: 35,280 rows per part with seven filters.
MAX_FILTERS = 7

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#$%&*|]"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPERCASE_PERCENT = 5


def lehmer_rank(prefix: Sequence[int], size: int) -> int:
    """Return the rank of the first permutation of ``range(size)`` that starts with ``prefix``."""
    return sum(
        (item - sum(earlier < item for earlier in prefix[:i]))
        * math.factorial(size - 1 - i)
        for i, item in enumerate(prefix)
    )


def removal_intervals(mask: int, num_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(step, start, end)``: orders ranked in ``[start, end)`` remove ``mask`` at ``step``."""
    failed = [i for i in range(num_filters) if mask >> i & 1]
    passed = [i for i in range(num_filters) if i not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix in permutations(passed, step - 1):
            for first_failed in failed:
                start = lehmer_rank((*passed_prefix, first_failed), num_filters)
                yield step, start, start + math.factorial(num_filters - step)


def _aggregate_removals(
    mask_counts: DataFrame, num_filters: int, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over the masks removed at each step of each order, including zero totals."""
    endpoints = [
        {"mask": mask, "step": step, "rank": rank, "sign": sign}
        for mask in range(1 << num_filters)
        for step, start, end in removal_intervals(mask, num_filters)
        for rank, sign in ((start, 1), (end, -1))
        if rank < math.factorial(num_filters)
    ]
    endpoints_df = F.broadcast(
        mask_counts.sparkSession.createDataFrame(pa.Table.from_pylist(endpoints))
    )
    key_cols = ["part", "step", "rank"]
    signed_measures = [(F.col(name) * F.col("sign")).alias(name) for name in measures]
    deltas = mask_counts.join(endpoints_df, "mask").select(*key_cols, *signed_measures)
    all_keys = (
        mask_counts.dropDuplicates(["part"])
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(num_filters))))
        .withColumn(
            "rank",
            F.explode(F.sequence(F.lit(0), F.lit(math.factorial(num_filters) - 1))),
        )
    )
    cumulative_window = Window.partitionBy("part", "step").orderBy("rank")
    dense_deltas = sum_by_key(key_cols, deltas, all_keys.select(key_cols))
    return dense_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )


def _count_failures(mask_counts: DataFrame, num_filters: int) -> DataFrame:
    """Count documents per part: in total, failing each filter, and failing only that filter."""
    mask = F.col("mask")
    bits = [1 << i for i in range(num_filters)]

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    return mask_counts.groupBy("part").agg(
        F.sum("documents").alias("total"),
        F.array([count_documents(mask.bitwiseAND(bit) > 0) for bit in bits]).alias(
            "failing"
        ),
        F.array([count_documents(mask == bit) for bit in bits]).alias("failing_only"),
    )


def audit_filter_orders(
    filter_results: DataFrame,
    filters: Mapping[str, str],
    part_col: str = "source",
    watched: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    Rows are grouped by ``part_col``, which is returned as ``part``. ``filters`` maps each filter
    name to a boolean column that is true when a row fails the filter. ``filter_order`` is the filter
    names joined by ``separator``. The following row counts are reported for each part:

    - ``kept`` and ``removed``: rows remaining after this step, and rows removed by it;
    - ``redundant``: rows that fail this step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - ``<name>_lost`` for each boolean column in ``watched``: rows removed here where it is true;
    - ``shapley``: this filter's removals summed over all orders, which equals its Shapley value
      times the number of orders.

    Null filter results and labels are treated as false, and a null part as ``''``. Duplicate rows
    are all counted, other columns are ignored, and empty input produces empty output. Only per-mask
    counts are shuffled, regardless of the size of a part.
    """
    if not 1 <= (num_filters := len(filters)) <= MAX_FILTERS:
        raise ValueError(f"There must be 1 to {MAX_FILTERS} filters.")

    def is_true(column: str) -> Column:
        return F.col(identifier(column)).eqNullSafe(True)

    mask = sum(
        is_true(column).cast("long") * (1 << i)
        for i, column in enumerate(filters.values())
    )
    part_key = F.coalesce(F.col(identifier(part_col)).cast("string"), F.lit(""))
    loss_cols = [f"lost_{i}" for i in range(len(watched))]
    indicators = [F.lit(1), *(is_true(column).cast("int") for column in watched)]
    row_masks = filter_results.select(part_key, mask, *indicators).toDF(
        "part", "mask", "documents", *loss_cols
    )
    mask_counts = pin(sum_by_key(["part", "mask"], row_masks))

    filter_names = list(filters)
    orders = [
        {
            "rank": rank,
            "order": order,
            "filter_order": separator.join(filter_names[i] for i in order),
        }
        for rank, order in enumerate(permutations(range(num_filters)))
    ]
    steps = (
        _aggregate_removals(mask_counts, num_filters, ["documents", *loss_cols])
        .join(
            F.broadcast(
                mask_counts.sparkSession.createDataFrame(pa.Table.from_pylist(orders))
            ),
            "rank",
        )
        .join(_count_failures(mask_counts, num_filters), "part")
        .withColumn(
            "filter", F.element_at("order", F.col("step").cast("int")).cast("int")
        )
    )
    cumulative_removed = F.sum("documents").over(
        Window.partitionBy("part", "rank").orderBy("step")
    )
    return steps.select(
        "part",
        "filter_order",
        F.col("step").cast("int"),
        (F.col("total") - cumulative_removed).alias("kept"),
        F.col("documents").alias("removed"),
        (F.get("failing", "filter") - F.col("documents")).alias("redundant"),
        F.get("failing_only", "filter").alias("unique_fails"),
        *(
            F.col(loss_col).alias(f"{name}_lost")
            for name, loss_col in zip(watched, loss_cols)
        ),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def find_cheapest_orders(
    audit: DataFrame, costs: Mapping[str, int], separator: str = ""
) -> DataFrame:
    """Return the lowest-cost ``filter_order`` for each ``part`` of an audit.

    All orders keep the same rows, but a filter incurs cost only for the rows that reach it. ``costs``
    maps every audited filter to an integer cost per row, such as microseconds. The output includes
    the order's ``cost`` and the ``worst_cost`` across all orders. Ties are broken by order name. An
    empty audit produces empty output, and the job fails if the audited filters do not match ``costs``.
    """
    if not 1 <= len(costs) <= MAX_FILTERS or min(costs.values()) < 0:
        raise ValueError(f"Give 1 to {MAX_FILTERS} costs, and no negative one.")
    orders = [
        {
            "filter_order": separator.join(order),
            "prices": [costs[name] for name in order],
        }
        for order in permutations(costs)
    ]
    costs_df = F.broadcast(
        audit.sparkSession.createDataFrame(pa.Table.from_pylist(orders))
    )
    missing_cost_error = F.raise_error(
        "The costs do not name the filters of the audit."
    )
    cost_per_row = F.coalesce(F.element_at("prices", F.col("step")), missing_cost_error)
    steps = audit.selectExpr(
        "part", "filter_order", "step", "kept + removed AS reaching"
    )
    totals = (
        steps.join(costs_df, "filter_order", "left")
        .groupBy("part", "filter_order")
        .agg(F.sum(cost_per_row * F.col("reaching")).alias("cost"))
    )
    cheapest = F.min(F.struct("cost", "filter_order"))
    cheapest_cols = (cheapest[name].alias(name) for name in ("filter_order", "cost"))
    return totals.groupBy("part").agg(*cheapest_cols, F.max("cost").alias("worst_cost"))


def evaluate_quality_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, five quality filter flags, and labels.

    Words are split on ASCII whitespace and compared without normalization. The flags are
    ``too_short``, ``repetitive`` (low ratio of distinct words), ``shouting`` (high ratio of ASCII
    uppercase letters), ``has_symbols``, and ``is_copy`` (a document with a smaller ID, from any
    source, has the same text). A document is ``good`` or ``toxic`` if any of its ``labels`` rows has
    ``quality = 1`` or ``toxic = 1``, respectively.

    Null text is treated as empty, and long texts are not truncated. Rows with the same ID are not
    duplicates of each other. Null IDs are excluded from ID comparisons and have no labels. Empty
    input produces empty output. Texts are read once, and only their SHA-256 digests are shuffled.
    """
    text = F.col("text")
    num_words = F.size("words").cast("long")
    tokenized_df = docs.select(
        "doc_id", "source", F.coalesce(text, F.lit("")).alias("text")
    )
    tokenized_df = tokenized_df.withColumn(
        "words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    num_distinct = F.size(F.array_distinct("words")).cast("long")
    num_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    flags_df = pin(
        tokenized_df.select(
            "doc_id",
            "source",
            (num_words < MIN_WORDS).alias("too_short"),
            (100 * num_distinct < MIN_DISTINCT_PERCENT * num_words).alias("repetitive"),
            (
                100 * num_uppercase
                > MAX_UPPERCASE_PERCENT * F.length(text).cast("long")
            ).alias("shouting"),
            text.rlike(SYMBOL_PATTERN).alias("has_symbols"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    duplicate_groups = (
        flags_df.groupBy("digest").agg(*id_bounds).where("first < last").drop("last")
    )
    result_df = skew_safe_join(flags_df, duplicate_groups, ["digest"], "left")
    result_df = result_df.withColumn("is_copy", F.col("first") < F.col("doc_id")).drop(
        "digest", "first"
    )

    positive_labels = labels.where(
        F.isnotnull("doc_id") & F.expr("quality = 1 OR toxic = 1")
    )
    doc_labels = positive_labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1)").alias("good"),
        F.expr("bool_or(toxic = 1)").alias("toxic"),
    )
    return skew_safe_join(result_df, doc_labels, ["doc_id"], "left").fillna(
        False, ["is_copy", "good", "toxic"]
    )
