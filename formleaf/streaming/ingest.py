"""Shred forms into the core tables as they arrive, exactly once across restarts."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formleaf.functions import ids
from formleaf.functions.outline import DEFAULT_RULES, TagRules
from formleaf.operators.shred import Run, shred
from formleaf.operators.skew import bloom_prefilter
from formleaf.plans.incremental import load_or_resume
from formleaf.plans.load import write_run
from formleaf.schemas import SUBMISSION_KEY, SUBMISSIONS
from formleaf.sources import filesystem
from formleaf.sources.listing import MATCH_ALL_PREFIXES, descend, watch_xml_files
from formleaf.sources.stores import CoreStore
from formleaf.sources.xml_files import DEFAULT_SOURCE, open_xml_files
from formleaf.streaming.base import deduplicate_stream, start
from formleaf.workspace import pin, staged


def _make_batch_loader(
    store: CoreStore, checkpoint: str, rules: TagRules
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent batch loader that names each run after the stream and batch ID.

    The stream name is stored in the checkpoint. A new checkpoint restarts batch IDs at 0, so it
    needs a new name to keep its batches from being mistaken for completed runs.
    """
    metadata_path = f"{checkpoint}/stream-name.json"
    if not (
        stream_name := filesystem.read_progress(store.spark, metadata_path).get("name")
    ):
        stream_name = f"stream-{uuid.uuid4().hex[:12]}"
        filesystem.write_progress(store.spark, metadata_path, {"name": stream_name})

    def load_batch(payloads: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even on replay, because Spark only commits its state then.
        with staged(shred(payloads, rules)) as documents:
            write_run(store, documents, Run(f"{stream_name}-{batch_id}"))

    return load_batch


def ingest_forms(
    payloads: DataFrame,
    store: CoreStore,
    checkpoint: str,
    interval: str | None = None,
    rules: TagRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load or quarantine each distinct (source, key, payload) once. Duplicates are never parsed."""
    hashed_df = payloads.withColumn("content_hash", ids.content_hash(F.col("payload")))
    load_batch = _make_batch_loader(store, checkpoint, rules)
    return start(
        deduplicate_stream(hashed_df, SUBMISSION_KEY), load_batch, checkpoint, interval
    )


def ingest_folder(
    folder: str,
    store: CoreStore,
    checkpoint: str,
    interval: str | None = None,
    source: str = DEFAULT_SOURCE,
    rules: TagRules = DEFAULT_RULES,
    prefixes: Sequence[str] = MATCH_ALL_PREFIXES,
    recursive: bool = False,
) -> StreamingQuery:
    """Watch a drop folder and load or quarantine each XML file once.

    Files are identified by name. Names already processed in ``store`` for this source are filtered
    out before any file is opened, so a file is never reread, even if it has been modified. Only a
    file deleted before it could be read is retried if it reappears. A trigger that finds no new
    files does not start a run.

    With ``recursive``, existing and new subfolders are also watched, and a file's name is its path
    relative to ``folder``. All subfolders are then listed on every trigger.
    """

    def load_files(listing_df: DataFrame, _batch_id: int) -> None:
        current_files = pin(descend(listing_df, folder) if recursive else listing_df)
        submissions = store.read(SUBMISSIONS)
        was_read = (F.col("source_table") == source) & F.isnotnull("content_hash")
        processed_files = submissions.where(was_read).select(
            F.col("source_record_key").alias("name")
        )
        new_files = pin(
            current_files.join(
                bloom_prefilter(processed_files, current_files, ["name"]),
                "name",
                "left_anti",
            )
        )
        if not new_files.isEmpty():
            load_or_resume(
                store, open_xml_files(new_files, folder, source), None, rules, [source]
            )

    listings = watch_xml_files(store.spark, folder, prefixes, recursive)
    return start(listings, load_files, checkpoint, interval)
