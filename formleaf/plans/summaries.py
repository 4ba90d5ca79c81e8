"""Maintain compact per-run leaf summaries so that coverage queries avoid a full history scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.sketches import summarise_runs
from formleaf.operators.skew import sum_by_key, materialize_for_join
from formleaf.sources.tables import KeyedTable
from formleaf.workspace import pin_scope


def update_run_summaries(leaves: DataFrame, summary_dir: str) -> DataFrame:
    """Upsert summaries for runs that are new or whose row count changed; return all summaries.

    ``leaves`` may be the full table or a subset of its runs. Runs that already have a summary
    are checked by row count only.
    """
    schema = summarise_runs(leaves).schema
    table = KeyedTable(leaves.sparkSession, summary_dir, schema, ["run_id"])
    if not table.exists():
        table.create(summarise_runs(leaves))
        return table.read()
    row_counts = sum_by_key(
        ["run_id"],
        leaves.select("run_id", F.lit(1).alias("present")),
        table.read().select("run_id", F.col("field_count").alias("summarised")),
    )
    with pin_scope():
        stale_runs = materialize_for_join(
            row_counts.where("present > 0 AND present != summarised").select("run_id")
        )
        table.replace(
            stale_runs, summarise_runs(leaves.join(stale_runs, "run_id", "left_semi"))
        )
    return table.read()
