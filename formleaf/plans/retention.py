"""Data retention jobs: archive superseded loads and erase expired personal data.

Both jobs write new tables and leave their input unchanged. Check the returned summary before
pointing readers at the new tables and retiring the old ones.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.hierarchy import find_enclosing_sections
from formleaf.operators.reports import PERSON, PERSON_FIELDS
from formleaf.operators.skew import sum_by_key, anti_join, semi_join, skew_safe_join
from formleaf.schemas import DOCUMENT_KEY, LEAVES, NODE_KEY, RECORDS
from formleaf.sources import filesystem
from formleaf.sources.tables import replace_table
from formleaf.workspace import run_concurrently, pin, pin_scope


def _check_no_input_overwrite(inputs: Mapping[str, DataFrame], output_dir: str) -> None:
    for table, df in inputs.items():
        file_system, path = filesystem.resolve_hadoop_path(
            df.sparkSession, f"{output_dir}/{table}"
        )
        target_path = file_system.makeQualified(path).toUri().getRawPath()
        for (input_file,) in df.select(F.input_file_name()).head(1):
            if f"{target_path}/" in input_file:
                raise ValueError(
                    f"{output_dir} holds the input; write the new tables somewhere else."
                )


def find_superseded_loads(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``doc_key`` of each load that was superseded before ``cutoff``.

    A load is superseded by a newer load of the same document and source record key. Loads with
    any record ingested at or after the cutoff are excluded.
    """
    old_records = records.where(F.col("ingest_ts") < F.lit(cutoff))
    latest_doc_key = F.max(F.struct("ingest_ts", "doc_key"))["doc_key"].alias("doc_key")
    latest_at_cutoff = old_records.groupBy(*DOCUMENT_KEY, "source_record_key").agg(
        latest_doc_key
    )
    retain_flags = records.select(
        "doc_key", (F.col("ingest_ts") >= F.lit(cutoff)).alias("stays")
    )
    flags_by_load = retain_flags.union(
        latest_at_cutoff.select("doc_key", F.lit(True))
    ).groupBy("doc_key")
    return (
        flags_by_load.agg(F.bool_or("stays").alias("stays"))
        .where("NOT stays")
        .drop("stays")
    )


def archive_loads(
    records: DataFrame,
    leaves: DataFrame,
    cutoff: datetime,
    live_dir: str,
    archive_dir: str,
) -> DataFrame:
    """Archive the loads from :func:`find_superseded_loads`, and write the rest as live tables.

    The archive is append-only and receives only missing rows, so the job is safe to rerun on the
    same input or on its own output. Returns each load's ``place`` (archive or live) and its size
    as written.
    """
    spark = records.sparkSession
    inputs = {RECORDS: records, LEAVES: leaves}
    _check_no_input_overwrite(inputs, live_dir)
    superseded_loads = pin(find_superseded_loads(records, cutoff))

    def append_to_archive(table: str) -> DataFrame:
        path = f"{archive_dir}/{table}"
        schema = inputs[table].schema

        def read_archived_rows() -> DataFrame:
            archive_df = filesystem.read_parquet_or_empty(spark, path, schema)
            return semi_join(archive_df, superseded_loads, ["doc_key"])

        superseded_df = semi_join(inputs[table], superseded_loads, ["doc_key"])
        existing_df = read_archived_rows()
        missing_df = (
            superseded_df
            if existing_df.isEmpty()
            else superseded_df.exceptAll(existing_df)
        )
        missing_df.write.mode("append").parquet(path)
        return read_archived_rows()

    def write_live_table(table: str) -> DataFrame:
        live_df = anti_join(inputs[table], superseded_loads, ["doc_key"])
        return replace_table(live_df, f"{live_dir}/{table}")

    count_dfs = []
    for destination, write_table in (
        ("archive", append_to_archive),
        ("live", write_live_table),
    ):
        written_records, written_leaves = run_concurrently(spark, write_table, inputs)
        key_exprs = ["doc_key", f"'{destination}' AS place"]
        count_dfs += [
            written_records.selectExpr(*key_exprs, "1 AS record_rows"),
            written_leaves.selectExpr(
                *key_exprs, "1 AS attribute_rows", "length(value) AS value_chars"
            ),
        ]
    return sum_by_key(["doc_key", "place"], *count_dfs)


def find_expired_references(leaves: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the keys of nodes that reference a person last seen in a load before ``cutoff``.

    Person ids are hashed before comparison so that raw ids are never written to shuffle files.
    """
    person_id = F.trim("value")
    references = leaves.where(
        (F.col("field") == PERSON_FIELDS["person_id"]) & (person_id != "")
    )
    references = references.select(
        *NODE_KEY, "ingest_ts", F.sha2(person_id, 256).alias("person")
    )
    people = references.groupBy("person").agg(F.max("ingest_ts").alias("last_named"))
    expired_people = people.where(F.col("last_named") < F.lit(cutoff))
    return (
        skew_safe_join(references, expired_people, ["person"], "left_semi")
        .select(NODE_KEY)
        .distinct()
    )


def erase_expired_people(
    records: DataFrame, leaves: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Write the full history to ``output_dir`` with expired people removed.

    For each node from :func:`find_expired_references`, removes its leaves and the enclosing
    person section with all descendants. Intermediate tables hold only the keys of these rows.
    Returns the erased and retained row counts per load.
    """
    inputs = {RECORDS: records, LEAVES: leaves}
    _check_no_input_overwrite(inputs, output_dir)
    with pin_scope():
        references = pin(find_expired_references(leaves, cutoff))
        sections = pin(find_enclosing_sections(records, references, PERSON))
        keys_to_erase = {RECORDS: sections, LEAVES: sections.union(references)}

        def write_retained_rows(table: str) -> DataFrame:
            retained_df = anti_join(inputs[table], keys_to_erase[table], NODE_KEY)
            return replace_table(retained_df, f"{output_dir}/{table}")

        retained_records, retained_leaves = run_concurrently(
            records.sparkSession, write_retained_rows, inputs
        )
    return sum_by_key(
        ["doc_key"],
        records.selectExpr("doc_key", "1 AS records_erased"),
        leaves.selectExpr("doc_key", "1 AS leaves_erased"),
        retained_records.selectExpr(
            "doc_key", "-1 AS records_erased", "1 AS records_kept"
        ),
        retained_leaves.selectExpr(
            "doc_key", "-1 AS leaves_erased", "1 AS leaves_kept"
        ),
    )
