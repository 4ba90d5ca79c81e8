"""Predict the missing ``field`` attribute of sections, without which reports cannot find them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.models import holdout
from formleaf.operators.pivot import current_records
from formleaf.operators.reports import SECTION_TAG
from formleaf.operators.skew import top_row_per_key, skew_safe_join
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY
from formleaf.workspace import pin


def predict_section_fields(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Predict the field of each current untyped section from the names of its leaves.

    Each leaf name votes for the fields it appeared under in training, weighted by relative
    frequency. Each distinct set of names is scored once. Sections with no known name fall back to
    the most common field.
    """
    untyped = current_records(
        records, (F.col("tag") == SECTION_TAG) & F.isnull("record_type")
    )
    leaf_names = leaves.groupBy(NODE_KEY).agg(
        F.sort_array(F.collect_set(F.lower("field"))).alias("names")
    )
    sections = pin(
        untyped.join(leaf_names, NODE_KEY).select(
            *DOCUMENT_KEY,
            "node_seq",
            "field",
            holdout.split(F.col("doc_id")).alias("split"),
            "names"
        )
    )
    train_label = F.when(F.col("split") == holdout.TRAIN, F.col("field")).alias(
        "predicted_field"
    )
    name_sets = pin(sections.groupBy("names", train_label).count())
    examples = name_sets.where(F.isnotnull("predicted_field"))
    class_counts = examples.groupBy("predicted_field").agg(
        F.sum("count").alias("count")
    )
    top_class = F.max(F.struct("count", "predicted_field"))
    most_common_field = class_counts.agg(top_class["predicted_field"]).first()[0]

    exploded_name = F.explode("names").alias("name")
    occurrences = examples.select(exploded_name, "predicted_field", "count")
    votes = skew_safe_join(
        occurrences.groupBy("name", "predicted_field").agg(
            F.sum("count").alias("count")
        ),
        occurrences.groupBy("name").agg(F.sum("count").alias("total")),
        ["name"],
    )
    # Decimal sums do not depend on row order, so a retried task breaks ties the same way.
    weight = (F.col("count") / (F.col("total") + 1)).cast("decimal(10, 9)")
    vote_totals = (
        skew_safe_join(
            name_sets.select("names").distinct().select("names", exploded_name),
            votes,
            ["name"],
        )
        .groupBy("names", "predicted_field")
        .agg(F.sum(weight).alias("votes"))
    )
    top_fields = top_row_per_key(vote_totals, ["names"], ["votes", "predicted_field"])
    predictions = skew_safe_join(sections, top_fields, ["names"], "left").drop(
        "names", "votes"
    )
    return predictions.withColumn(
        "predicted_field", F.coalesce("predicted_field", F.lit(most_common_field))
    )
