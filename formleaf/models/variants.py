"""Discover form variants by clustering documents on the fields that they use."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formleaf.operators.pivot import current_records
from formleaf.operators.skew import skew_safe_join, add_row_numbers, assign_range_slices
from formleaf.schemas import DOCUMENT_KEY, NODE_KEY
from formleaf.workspace import pin

NUM_CLUSTERS = 8
SEEDS = (1, 2, 3, 4, 5)


def vectorize_fields(field_sets: DataFrame) -> DataFrame:
    """Multi-hot encode distinct sets of ``fields`` into a sparse ``features`` vector column."""
    keyed = field_sets.withColumn("pattern", F.sha2(F.to_json("fields"), 256))
    exploded = keyed.select("pattern", F.explode("fields").alias("field"))
    sliced = assign_range_slices(exploded.select("field").distinct(), [], ["field"])
    vocabulary = add_row_numbers(sliced, [], ["field"])
    indices = F.sort_array(F.collect_list(F.col("position") - 1))
    # Build Spark's internal sparse vector struct; a JSON round trip converts it to VectorUDT.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.max("group_size").alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("features")))
    features = F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    vectors = (
        skew_safe_join(exploded, vocabulary, ["field"])
        .groupBy("pattern")
        .agg(features.alias("features"))
    )
    return keyed.join(vectors, "pattern").drop("pattern")


def _run_kmeans(field_sets: DataFrame, num_clusters: int) -> DataFrame:
    num_clusters = min(num_clusters, field_sets.count())
    if num_clusters < 2:
        return field_sets.withColumn("cluster", F.lit(0))
    # A fixed row order makes the seeded initialization, and therefore the clusters, reproducible.
    vectors = pin(vectorize_fields(field_sets).sortWithinPartitions("fields"))
    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster", maxIter=50, tol=0.01
    )
    # A poor initialization can leave a cluster empty; if so, retry with the next seed.
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(vectors)


def cluster_form_variants(
    records: DataFrame, leaves: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each current document to a ``cluster`` of documents with similar sets of fields.

    K-means runs on the distinct field sets, weighted by document count. This has the same objective
    as running it on all documents, and keeps identical sets in the same cluster.
    """
    record_keys = current_records(records).select(*NODE_KEY, *DOCUMENT_KEY)
    named_leaves = leaves.where(F.isnotnull("field")).select(*NODE_KEY, "field")
    documents = pin(
        skew_safe_join(named_leaves, record_keys, NODE_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("field")).alias("fields"))
    )
    field_sets = pin(documents.groupBy("fields").count())
    assignments = _run_kmeans(field_sets, num_clusters).select("fields", "cluster")
    return skew_safe_join(documents, assignments, ["fields"]).select(
        *DOCUMENT_KEY, F.size("fields").cast("long").alias("field_count"), "cluster"
    )
