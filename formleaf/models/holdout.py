"""Deterministic train/test split of documents, so every model can be evaluated on unseen data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 25% of documents whose id has an MD5 hash starting with 0 to 3."""
    return F.md5(doc_id) < "4"


def split(doc_id: Column) -> Column:
    """Assign a document to the ``train`` or ``test`` split."""
    return F.when(is_held_out(doc_id), TEST).otherwise(TRAIN)
