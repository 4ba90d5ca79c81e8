"""Machine learning jobs over the stored forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formleaf.models import (
    holdout,
    matching,
    outliers,
    sections,
    variants,
    vulnerability,
)
from formleaf.operators.people import current_people
from formleaf.sources.dataset import Dataset


def predict_vulnerability_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each questionnaire's vulnerability flag from its other answers."""
    data = Dataset(spark, data_dir)
    return vulnerability.predict_vulnerability(data.records, data.leaves)


def predict_section_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the missing ``field`` attribute of sections from the field names of their leaves."""
    data = Dataset(spark, data_dir)
    return sections.predict_section_fields(data.records, data.leaves)


def match_unreferenced_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ids for people without one, and for a holdout set used to evaluate the matching."""
    data = Dataset(spark, data_dir)
    people = current_people(data.records, data.leaves)
    return matching.match_people(
        people, is_known=~holdout.is_held_out(F.col("incident_id"))
    )


def cluster_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover form variants by clustering documents with similar sets of fields."""
    data = Dataset(spark, data_dir)
    return variants.cluster_form_variants(data.records, data.leaves)


def unusual_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pending forms by how anomalous they are relative to the stored history."""
    data = Dataset(spark, data_dir)
    return outliers.rank_unusual_documents(data.payloads, data.records, data.leaves)
