"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from formleaf.llm.arrays import byte_view, sizes_to_offsets, run_offsets
from formleaf.operators.parse import ensure_parallelism
from formleaf.sources.dataset import Dataset

BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read some or all columns of a folder's ``documents`` table, partitioned to use every core."""
    return ensure_parallelism(
        Dataset(spark, data_dir).table("documents").select(*columns or "*")
    )


def alias_passthrough_columns(rows: DataFrame, *required: str) -> DataFrame:
    """Give all but the ``required`` columns positional aliases to avoid name collisions."""
    names = (
        name if name.lower() in required else f"c{i}"
        for i, name in enumerate(rows.columns)
    )
    return rows.toDF(*names)


def _get_byte_offsets(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return sizes_to_offsets(lengths) * column.type.value_type.byte_width
    return byte_view(column)[1]


def release_memory() -> None:
    """Release a worker's unused memory to the OS and switch Arrow to the system allocator.

    Workers are reused across stages. If Arrow and NumPy used separate allocators, each would retain
    its own peak allocation.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: int | str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that ``column`` holds at most ``batch_bytes`` plus one row."""
    for batch in batches:
        offsets = _get_byte_offsets(batch.column(column))
        num_slices = offsets[-1] // batch_bytes + 1
        for start, end in pairwise(
            run_offsets(offsets[:-1] * num_slices // (offsets[-1] + 1))
        ):
            release_memory()
            yield batch.slice(start, end - start)
    release_memory()


class ColumnAppender:
    """Passes a DataFrame's columns through a Python UDF that appends the columns in ``added_ddl``.

    Columns use positional aliases inside the UDF, so special characters and duplicate names are safe.
    """

    def __init__(self, rows: DataFrame, added_ddl: str, dropped: Sequence[str] = ()):
        added_schema = StructType.fromDDL(added_ddl)
        self._known = [name.lower() for name in rows.columns]
        excluded = {name.lower() for name in (*added_schema.names, *dropped)}
        self._kept = [i for i, name in enumerate(self._known) if name not in excluded]
        fields = [*(rows.schema[i] for i in self._kept), *added_schema]
        self._names = [field.name for field in fields]
        self.schema = StructType(
            [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
        )

    def place(self, name: str) -> int:
        """Return the index of an input column, ignoring case."""
        if name.lower() not in self._known:
            raise ValueError(f"The table has no column {name!r}.")
        return self._known.index(name.lower())

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Rename the UDF's input columns to positional aliases."""
        return rows.toDF(*(f"c{i}" for i in range(len(self._known))))

    def extend(self, batch: pa.RecordBatch, added_arrays: Sequence) -> pa.RecordBatch:
        """Build an output batch from an input batch and one array per added column."""
        columns = [*(batch.column(i) for i in self._kept), *added_arrays]
        return pa.record_batch(columns, names=self.schema.names).cast(
            to_arrow_schema(self.schema)
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """Restore the column names on the UDF's output."""
        return rows.toDF(*self._names)


def add_batch_columns(
    rows: DataFrame,
    added_ddl: str,
    compute: Callable[..., Sequence],
    input_columns: Sequence[str] = ("text",),
    dropped: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns that ``compute`` returns for each batch of ``input_columns``."""
    appender = ColumnAppender(rows, added_ddl, dropped)
    input_indices = [appender.place(name) for name in input_columns]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, input_indices[0], batch_bytes):
            yield appender.extend(batch, compute(*map(batch.column, input_indices)))

    return appender.named(
        appender.numbered(rows).mapInArrow(process_batches, appender.schema)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], object]
) -> Callable[[], object]:
    """Return a getter that caches the result of ``factory`` across the tasks of a Python worker.

    Intended for lazily populated lookup tables. The cache lives in a broadcast variable, so it is
    released when the worker moves on to other work, and a new worker simply rebuilds it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> object:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def sum_batch_counts(
    rows: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], num_cells: int
):
    """Sum the arrays of ``num_cells`` counts that ``count_fn`` returns for each batch."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(num_cells, np.int64))
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    cell_counts = (
        rows.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(num_cells, np.int64)
    totals[cell_counts.column(0).to_numpy()] = cell_counts.column(1).to_numpy()
    return totals
