"""Compare results as multisets of Python rows, ignoring row order."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_rows(df):
    """Return a DataFrame's rows as dicts, with time-zone-aware timestamps."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_store_rows(store, run_id=None):
    """Count the records, leaves and errors visible to readers of a store."""
    tables = store.tables(run_id)
    return tables.records.count(), tables.leaves.count(), tables.errors.count()


def to_multiset(rows, columns):
    def normalize(value):
        return f"{value:.9f}" if isinstance(value, float) else value

    return Counter(tuple(normalize(row[column]) for column in columns) for row in rows)


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` dicts, comparing only its columns."""
    actual_rows = to_multiset(collect_rows(df), df.columns)
    expected_rows = to_multiset(expected, df.columns)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not extra and not missing
    ), f"{df.columns}\nsurplus: {extra}\nmissing: {missing}"


def run_sql(text, data_dir=None, **tables):
    """Run DuckDB SQL over the tables in a data directory, or over the given Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(text).to_arrow_table()


def assert_matches_sql(df, text, data_dir):
    expected = run_sql(text, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, expected.to_pylist())


def get_final_plan(df):
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    total = 0
    queue = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in queue:
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        queue += map(children.apply, range(children.size()))
        if node.nodeName().endswith("QueryStage"):
            queue.append(node.plan())
    return total


def with_read_counter(df):
    """Return a pass-through of ``df`` and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
