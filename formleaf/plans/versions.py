"""Deduplicate a batch of forms to the latest version of each document."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.parse import filter_parseable
from formleaf.operators.shred import shred
from formleaf.operators.skew import top_row_per_key, materialize_for_join
from formleaf.schemas import DOCUMENT_KEY
from formleaf.workspace import pin

VERSION_ORDER = ["submitted_at", "content_hash", "source_record_key"]


@contextmanager
def newest_versions(payloads: DataFrame) -> Iterator[DataFrame]:
    """Shred the payloads once, and yield each document's latest version plus all parse failures.

    A null ``submitted_at`` sorts as oldest. Versions are ranked on a narrow projection and the
    full rows are then fetched by row id, so documents with many versions do not cause skew.
    """
    shredded_df = shred(payloads).withColumn("row_no", F.monotonically_increasing_id())
    with ExitStack() as scope:
        documents = pin(shredded_df, scope)
        versions = filter_parseable(documents).select(
            *DOCUMENT_KEY, *VERSION_ORDER, "row_no"
        )
        latest_ids = top_row_per_key(versions, DOCUMENT_KEY, VERSION_ORDER).select(
            "row_no"
        )
        failed_ids = documents.where(F.isnotnull("error_message")).select("row_no")
        selected_ids = materialize_for_join(latest_ids.union(failed_ids), scope=scope)
        yield documents.join(selected_ids, "row_no", "left_semi")
