"""Materialize intermediate results to survive executor loss, and run Spark jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from formleaf.sources import filesystem

CONCURRENT_JOBS = 8

_PIN_SCOPE: ContextVar[ExitStack | None] = ContextVar("pin_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder that the session names in ``spark.checkpoint.dir``.

    A local session that names none has all its executors on this machine, so the temporary folder
    serves. The session's settings are never changed.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(
    spark: SparkSession, purpose: str, scope: ExitStack | None = None
) -> str:
    """Create a folder under the shared root, deleted when ``scope`` or the application ends."""
    folder = f"{shared_root(spark).rstrip('/')}/formleaf-{purpose}-{uuid.uuid4().hex}"
    file_system, path = filesystem.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if scope:
        scope.callback(file_system.cancelDeleteOnExit, path)
        scope.callback(file_system.delete, path, True)
    return folder


def pin(
    rows: DataFrame, scope: ExitStack | None = None, codec: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and return a scan of the result.

    Unlike caching, this survives executor loss. Unlike ``checkpoint()``, it gives downstream steps
    column pruning and accurate size statistics. The table is deleted when ``scope`` closes. Without
    a scope, it is deleted when the innermost :func:`pin_scope` exits, or else on application exit.
    """
    folder = create_scratch_folder(
        rows.sparkSession, "pinned", scope or _PIN_SCOPE.get()
    )
    rows.write.mode("append").parquet(folder, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def pin_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`pin` materialized in this scope."""
    with ExitStack() as scope:
        scope.callback(_PIN_SCOPE.reset, _PIN_SCOPE.set(scope))
        yield


def pin_result(
    build_df: Callable[[], DataFrame], scope: ExitStack | None = None
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it pinned."""
    outer_scope = scope or _PIN_SCOPE.get() or ExitStack()
    with pin_scope():
        return pin(build_df(), outer_scope)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`pin`, but delete the table on exit. Suits large results."""
    with ExitStack() as scope:
        yield pin(rows, scope)


@contextmanager
def relay() -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes ``step(*args)`` and then deletes the previous result.

    A loop or multi-stage pipeline therefore stores at most two results at a time. The last result
    is deleted on exit.
    """
    with ExitStack() as result_scope:

        def run_step(step: Callable[..., DataFrame], *args) -> DataFrame:
            with result_scope.pop_all():
                return pin_result(lambda: step(*args), result_scope)

        yield run_step


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
