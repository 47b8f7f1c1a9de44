"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

They outlive any executor. Each application works in a folder of its own making, which is removed
when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_local_mode, setting
from tillwise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[tuple[str, str], str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a one-machine session may leave it unset."""
    configured = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_dir(spark: SparkSession) -> str:
    parent = get_shared_dir(spark)
    application = spark.sparkContext.applicationId
    if (parent, application) not in _application_dirs:
        folder = f"{parent}/tillwise-{application}-{uuid4().hex}"
        files.create_dir_deleted_on_exit(spark, folder)
        _application_dirs[parent, application] = folder
    return _application_dirs[parent, application]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing else uses, with ``label`` in its name for whoever looks at the folder."""
    return f"{_scoped_scratch_dir.get() or _get_application_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables of a block as it ends, so that a long-running job piles up none.

    DataFrames built in the block may depend on them, so save what is needed before leaving it.
    """
    with files.temporary_folder(spark, new_scratch_path(spark, "block")) as folder:
        token = _scoped_scratch_dir.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    remove = files.create_dir_with_cleanup(spark, path)
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path, mode="append")
    table = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[table] = remove
    return table


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and continue from the stored copy.

    Unlike a checkpoint, a Parquet table lets each later pass read only the columns it needs, and
    tells the planner its true size. The shuffle files behind the table are freed once it is written.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, label))


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator on a DataFrame store its result, and remove all intermediate tables behind it."""

    @wraps(operator)
    def tidy(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, operator.__name__)
        with short_lived_scratch(rows.sparkSession):
            return _store(operator(rows, *arguments, **options), path)

    return tidy


def drop_materialized(*tables: DataFrame) -> None:
    """Remove spent tables that ``materialize`` returned. Any other DataFrame is left alone."""
    for table in tables:
        if remove := _cleanup_callbacks.pop(table, None):
            remove()


def replace_materialized(spent: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows``, then discard the table that they were computed from."""
    table = materialize(rows, label)
    drop_materialized(spent)
    return table
