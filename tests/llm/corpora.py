"""Small test corpora and helpers. All texts defined here are synthetic."""

import random

from tests.support.compare import read_table_rows

# Null, empty and blank texts; null, duplicate and extreme IDs; duplicate rows; unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "One two\xa0three FOUR É é İ 😀 \x00 é"),
    (None, "a row without an id"),
    (None, None),
    (7, "the same row twice"),
    (7, "the same row twice"),
    (7, "the same id with other words"),
    (-(2**63), "The SAME row twice"),
    (2**63 - 1, "12 345 !?"),
]

# Finnish, which no test model is trained on, and deliberate gibberish.
FOREIGN_TEXTS = [
    "Hyvää huomenta kaikille, tänään käymme yhdessä järvellä kalastamassa ja syömme myöhään",
    "xqzt vbnk wrrp jjkq zzxv pqwk fkjx",
]


def make_corpus(spark, rows, partitions=2):
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def add_conflicting_columns(docs, *names):
    """Add the named columns, one that needs quoting and one that clashes with an internal name."""
    names = [*names, "odd.`name`", "c0"]
    return docs.selectExpr("*", *["'extra'"] * len(names)).toDF(*docs.columns, *names)


def generate_text(seed, num_words, vocab_size=5000):
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size):x}" for _ in range(num_words))


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
