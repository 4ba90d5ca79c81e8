"""Validation views that engineers and subject matter experts use to check the loaded data.

Each is a SQL template over ``{records}``, ``{leaves}``, ``{errors}`` and, for the run ledger,
``{runs}``, so the same query can be run on DataFrames or published to a catalog.
"""

from pyspark.sql import DataFrame

from formleaf.schemas import LEAVES, RECORDS, TABLE_SCHEMAS

RECENT_LEAF_COUNT = 1000

PARSE_ERRORS_SQL = """
    SELECT run_id, source_table, source_record_key, error_message, processed_utc FROM {errors}"""

FIELD_COVERAGE_SQL = """
    SELECT source_table, field, sum(uses) AS field_count, count(*) AS document_count
    FROM (SELECT source_table, field, doc_id, count(*) AS uses FROM {leaves} GROUP BY ALL)
    GROUP BY ALL"""

# A single-column scan finds the cutoff load time, so full rows are read and sorted only for the
# latest runs. The other sort columns are tie-breakers that make the result deterministic.
_SAMPLE_COLUMNS = "source_table, doc_id, record_id, path, field, value, kind"
RECENT_LEAVES_SQL = f"""
    WITH newest_times AS (
        SELECT explode(array_repeat(ingest_ts, int(least(count(*), {RECENT_LEAF_COUNT})))) AS loaded
        FROM {{leaves}} GROUP BY ingest_ts
        ORDER BY loaded DESC LIMIT {RECENT_LEAF_COUNT})
    SELECT {_SAMPLE_COLUMNS}, ingest_ts FROM {{leaves}}
    WHERE ingest_ts >= (SELECT min(loaded) FROM newest_times)
    ORDER BY ingest_ts DESC, {_SAMPLE_COLUMNS} LIMIT {RECENT_LEAF_COUNT}"""

_RUN_TOTALS_SQL = """
    SELECT run_id, source_table,
           count_if(parsed) AS documents_parsed, count_if(NOT parsed) AS documents_errored
    FROM (SELECT run_id, source_table, true AS parsed
          FROM {records} GROUP BY run_id, source_table, doc_id
          UNION ALL
          SELECT run_id, source_table, false FROM {errors})
    GROUP BY run_id, source_table"""
RUN_RECONCILIATION_SQL = _RUN_TOTALS_SQL + " HAVING documents_parsed > 0"

# An interrupted run has read rows but has no visible output, so it is unbalanced until resolved.
SOURCE_RECONCILIATION_SQL = """
    SELECT *, source_rows - parsed_rows - errored_rows AS missing_rows,
           source_rows = parsed_rows + errored_rows AS balanced
    FROM (
        SELECT run_id, source_table, sum(rows_read) AS source_rows, sum(roots) AS parsed_rows,
               sum(failures) AS errored_rows, count(doc_id) AS documents_parsed
        FROM (SELECT run_id, source_table, doc_id, NULL AS rows_read,
                     count_if(parent_record_id IS NULL) AS roots, 0 AS failures
              FROM {records} GROUP BY run_id, source_table, doc_id
              UNION ALL
              SELECT run_id, source_table, NULL, NULL, 0, 1 FROM {errors}
              UNION ALL
              SELECT run_id, source_table, NULL, source_rows, 0, 0
              FROM (SELECT run_id, inline(sources_read) FROM {runs} WHERE state != 'withdrawn'))
        GROUP BY run_id, source_table)"""

VALIDATION_VIEWS = {
    "xml_parse_errors": PARSE_ERRORS_SQL,
    "xml_field_coverage": FIELD_COVERAGE_SQL,
    "xml_sample_primitives": RECENT_LEAVES_SQL,
    "xml_run_reconciliation": RUN_RECONCILIATION_SQL,
}

# Additional views for tables with a run ledger. The last two expose the rows it marks as visible.
LEDGER_VIEWS = {
    "xml_source_reconciliation": SOURCE_RECONCILIATION_SQL,
    "xml_runs": "SELECT * FROM {runs}",
    RECORDS: f"SELECT {', '.join(TABLE_SCHEMAS[RECORDS].names)} FROM {{records}}",
    LEAVES: f"SELECT {', '.join(TABLE_SCHEMAS[LEAVES].names)} FROM {{leaves}}",
}


def parse_errors(errors: DataFrame) -> DataFrame:
    """Return the parse errors from all runs."""
    return errors.sparkSession.sql(PARSE_ERRORS_SQL, errors=errors)


def field_coverage(leaves: DataFrame) -> DataFrame:
    """Count the stored rows and distinct documents for each source and field."""
    return leaves.sparkSession.sql(FIELD_COVERAGE_SQL, leaves=leaves)


def recent_leaves(leaves: DataFrame) -> DataFrame:
    """Return the most recently loaded leaves. Each task keeps only its local top N rows."""
    return leaves.sparkSession.sql(RECENT_LEAVES_SQL, leaves=leaves)


def run_reconciliation(
    records: DataFrame, errors: DataFrame, include_failed_runs: bool = False
) -> DataFrame:
    """Count the parsed documents and error rows for each run and source.

    A run and source with no parsed documents is omitted unless ``include_failed_runs`` is set.
    """
    query = _RUN_TOTALS_SQL if include_failed_runs else RUN_RECONCILIATION_SQL
    return records.sparkSession.sql(query, records=records, errors=errors)


def source_reconciliation(
    records: DataFrame, errors: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile source row counts against stored root records and errors, per run and source.

    Source row counts come from ``runs``, the ledger. If it has no count for a run,
    ``source_rows``, ``missing_rows`` and ``balanced`` are null.
    """
    tables = {"records": records, "errors": errors, "runs": runs}
    return records.sparkSession.sql(SOURCE_RECONCILIATION_SQL, **tables)
