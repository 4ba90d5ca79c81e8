"""Load growing sources incrementally, processing only new data in each run.

Two tracking tables alongside the core tables record what has been processed. One lists the source
files already read, which are not reopened. The other lists the submissions, so that a form resent
in a new file is not parsed again.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.functions import ids
from formleaf.functions.outline import DEFAULT_RULES, TagRules
from formleaf.operators.shred import Run
from formleaf.operators.skew import semi_join, bloom_prefilter
from formleaf.plans.load import (
    LoadReport,
    WithdrawnRunError,
    already_loaded,
    get_finished_run_report,
    load,
)
from formleaf.schemas import SOURCE_FILES, SUBMISSIONS
from formleaf.sources.payloads import (
    DEFAULT_LAYOUT,
    PayloadLayout,
    union_forms,
    read_table,
)
from formleaf.sources.source_files import filter_unread_files
from formleaf.sources.stores import ChangedInputError, CoreStore
from formleaf.workspace import pin, pin_scope

_log = logging.getLogger(__name__)

_LAST_RUN_STATE_KEY = "last-incremental-run"


def load_or_resume(
    store: CoreStore,
    payloads: DataFrame,
    run: Run | None = None,
    rules: TagRules = DEFAULT_RULES,
    sources: Sequence[str] = (),
) -> LoadReport:
    """Load ``payloads``. If the last incremental run was interrupted, resume it under its id.

    Resuming leaves no hidden rows behind. If the interrupted run cannot be resumed, it stays hidden.
    """

    def attempt_load(run: Run) -> LoadReport:
        store.save_note(_LAST_RUN_STATE_KEY, {"run_id": run.run_id})
        return load(store, payloads, run, rules, sources)

    run, last_run_id = run or Run(), store.note(_LAST_RUN_STATE_KEY).get("run_id")
    if last_run_id and not get_finished_run_report(store, last_run_id):
        try:
            return attempt_load(replace(run, run_id=last_run_id))
        except (ChangedInputError, WithdrawnRunError) as exc:
            _log.warning("%s Going on as run %s.", exc, run.run_id)
    return attempt_load(run)


def _add_submission_key(payloads: DataFrame) -> DataFrame:
    hashed = payloads.withColumn("content_hash", ids.content_hash(F.col("payload")))
    return hashed.withColumn("submission", ids.submission_key())


def _filter_unprocessed(
    keyed_payloads: DataFrame, incoming_keys: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return one payload row for each submission in ``incoming_keys`` but not in ``processed``."""
    key = ["submission"]
    processed_keys = bloom_prefilter(
        processed.select(ids.submission_key().alias("submission")), incoming_keys, key
    )
    new_payloads = semi_join(
        keyed_payloads,
        incoming_keys.select(key).distinct().join(processed_keys, key, "left_anti"),
        key,
    )
    return new_payloads.dropDuplicates(key).drop(*key)


def find_new_submissions(payloads: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the submissions not in ``processed``, deduplicated by source, key and payload.

    Submissions are compared by key and hash only, so only new payloads are shuffled.
    """
    keyed_payloads = _add_submission_key(payloads)
    return _filter_unprocessed(
        keyed_payloads, pin(keyed_payloads.select("submission")), processed
    )


def load_new_submissions(
    store: CoreStore,
    payloads: DataFrame,
    run: Run | None = None,
    rules: TagRules = DEFAULT_RULES,
) -> LoadReport:
    """Load or quarantine each distinct source, key and payload that no earlier run has processed.

    All ``payloads`` are read and hashed. For stored tables, :func:`load_new_files` avoids that scan.
    """
    with pin_scope():
        return load_or_resume(
            store, find_new_submissions(payloads, store.read(SUBMISSIONS)), run, rules
        )


def _checkpoint_fingerprint(store: CoreStore, layout: PayloadLayout) -> str:
    """Hash the layout and the withdrawn run ids, since changing either invalidates file checkpoints.

    Different columns yield different submissions, and a form may have been processed by a run that
    has since been withdrawn.
    """
    read_config = layout.key_column, layout.payload_column, layout.transport
    return hashlib.sha256(
        repr((read_config, sorted(store.ledger.withdrawn()))).encode()
    ).hexdigest()


def load_new_files(
    store: CoreStore,
    sources: Mapping[str, str],
    layout: PayloadLayout = DEFAULT_LAYOUT,
    run: Run | None = None,
    rules: TagRules = DEFAULT_RULES,
) -> LoadReport:
    """Like :func:`load_new_submissions`, but read only new and rewritten source files.

    ``sources`` maps source names to catalog tables or Parquet paths. Files are checkpointed only
    after the run finishes, so a failure can cause a file to be reread but never skipped. After a
    withdrawal, all files are reread once. For a plain Parquet path, Spark reads one footer to infer
    the schema.
    """
    if run and (report := already_loaded(store, run)):
        return report
    fingerprint = _checkpoint_fingerprint(store, layout)
    processed_files = store.read(SOURCE_FILES).where(F.col("basis") == fingerprint)
    tables = {
        name: filter_unread_files(
            read_table(store.spark, location),
            processed_files.where(processed_files.source_table == name),
        )
        for name, location in sources.items()
    }
    keyed_payloads = _add_submission_key(
        union_forms(tables, layout, carried=["source_file"])
    )
    with pin_scope():
        incoming_keys = pin(
            keyed_payloads.select("source_table", "source_file", "submission")
        )
        new_payloads = _filter_unprocessed(
            keyed_payloads.drop("source_file"), incoming_keys, store.read(SUBMISSIONS)
        )
        report = load_or_resume(store, new_payloads, run, rules, list(sources))
        by_file = incoming_keys.dropna(subset="source_file").groupBy(
            "source_table", "source_file"
        )
        file_counts = by_file.agg(
            F.count("*").alias("source_rows"), F.lit(fingerprint).alias("basis")
        )
        store.append(
            SOURCE_FILES, file_counts.withColumn("run_id", F.lit(report.run_id))
        )
    return report
