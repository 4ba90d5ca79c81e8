"""Predict a questionnaire's missing vulnerability flag from its other answers."""

from contextlib import ExitStack

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.models import holdout
from formleaf.operators.pivot import current_records
from formleaf.operators.reports import QUESTIONNAIRE, RISK_FIELDS
from formleaf.operators.skew import skew_safe_join, bloom_prefilter
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY
from formleaf.workspace import pin, create_scratch_folder

FLAG_FIELD = RISK_FIELDS["vulnerability_flag"]
NUM_HASH_FEATURES = 2**13

# Precision of the Gaussian (L2) prior on the weights; its effect shrinks as training data grows.
PRIOR_STRENGTH = 4.0


def _build_questionnaire_examples(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each current questionnaire with its label, and its other answers as ``terms``."""
    questionnaires = current_records(records, F.col("field") == QUESTIONNAIRE)
    questionnaires = pin(questionnaires.select(*DOCUMENT_KEY, *NODE_KEY))
    is_flag = F.col("field").eqNullSafe(FLAG_FIELD)
    answer = F.struct("field", F.lower(F.trim("value")).alias("value"))
    # Union the questionnaires back in, so those without answers are not lost in the inner join.
    grouped = (
        skew_safe_join(
            bloom_prefilter(leaves, questionnaires, NODE_KEY).select(
                *NODE_KEY, "field", "value"
            ),
            questionnaires,
            NODE_KEY,
        )
        .unionByName(questionnaires, allowMissingColumns=True)
        .groupBy(*NODE_KEY, *DOCUMENT_KEY)
        .agg(
            F.max(F.when(is_flag, F.col("value"))).alias("flag"),
            F.collect_set(F.when(~is_flag & F.isnotnull("value"), answer)).alias(
                "answers"
            ),
        )
    )
    # Values alone are also used as terms, so a "yes" carries signal even for a rare question.
    field_value_terms = F.transform(
        "answers", lambda x: F.concat_ws("=", x["field"], x["value"])
    )
    return grouped.select(
        *DOCUMENT_KEY,
        "node_seq",
        F.when(F.col("flag") == "Yes", 1).when(F.col("flag") == "No", 0).alias("label"),
        holdout.split(F.col("doc_id")).alias("split"),
        F.sort_array(F.concat(field_value_terms, "answers.value")).alias("terms"),
    )


def _fit_model(
    estimator: LogisticRegression, examples: DataFrame
) -> LogisticRegressionModel:
    """Fit a model, then save and reload it to drop its training summary.

    The summary references the session, which cannot be serialized into a task once it has observed
    a metric, as happens when a load counts its source rows.
    """
    spark = examples.sparkSession
    with ExitStack() as stack:
        model_path = f"{create_scratch_folder(spark, 'model', stack)}/fitted"
        estimator.fit(examples).write().session(spark).save(model_path)
        return LogisticRegressionModel.read().session(spark).load(model_path)


def predict_vulnerability(records: DataFrame, leaves: DataFrame) -> DataFrame:
    """Score every current questionnaire with the ``probability`` that its flag is "Yes".

    A logistic regression is fitted on the labelled training rows. Identical rows are first
    aggregated into one weighted example, so training iterations never scan the large table.
    """
    dataset = pin(_build_questionnaire_examples(records, leaves))
    train_df = dataset.where(F.isnotnull("label") & (F.col("split") == holdout.TRAIN))
    examples = pin(train_df.groupBy("terms", "label").count())
    class_counts = dict(examples.groupBy("label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        base_rate = (class_counts.get(1, 0) + 1) / (total + 2)
        return dataset.drop("terms").withColumn("probability", F.lit(base_rate))

    encoder = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / total,
        standardization=False,
        tol=1e-4,
    )
    scored = _fit_model(estimator, encoder.transform(examples)).transform(
        encoder.transform(dataset)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *dataset.drop("terms").columns, probability.alias("probability")
    )
