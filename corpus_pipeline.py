"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. Empty input produces empty output; see each stage's
underlying operator for how it handles nulls, ties and duplicate rows.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.llm import exact_dedup, language_id, simhash, substrings
from formleaf.llm.batches import read_documents
from formleaf.llm.queries import build_packing_report
from formleaf.session import ARROW_BATCH_SETTINGS, apply_default_settings, filled_in
from formleaf.workspace import pin_result, relay

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Set the session's Arrow batch size limit if unset, since all stages share the executors.

    A stage's result is evaluated lazily after it returns, so only :func:`run` can reset the limit.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_default_settings(spark, ARROW_BATCH_SETTINGS)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a model on the labelled languages and drop documents not mainly in one of them."""
    return language_id.filter_by_language_score(docs, language_id.train(docs))


@_with_arrow_batch_limit
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest", fold_case=True)


@_with_arrow_batch_limit
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash distance, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_arrow_batch_limit
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document, and drop documents that lose all words."""
    deduped_df = substrings.drop_repeated_substrings(docs)
    text_length = F.length("text").cast("long")
    return (
        deduped_df.withColumn("n_chars", text_length)
        if "n_chars" in docs.columns
        else deduped_df
    )


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence."""
    return build_packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's ``documents``, checkpointing to Parquet in shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with filled_in(spark, ARROW_BATCH_SETTINGS), relay() as run_stage:
        for _, stage in cleaning_stages:
            docs = run_stage(stage, spark, docs, sf_dir)
        return pin_result(lambda: final_stage(spark, docs, sf_dir))
