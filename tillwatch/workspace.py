"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Whatever cuts a lineage is written there, so that losing an executor loses no data.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import fallback_settings
from tillwatch.sources.storage import Folder

# Shuffle files are not reused after `stash`, but would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# (parent, name) of each directory created in this thread's innermost `scratch_space`.
_scratch: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch", default=None
)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tillwatch-")


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory, which must be configured except in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared workspace."""
    scratch_dirs = _scratch.get()
    if scratch_dirs is None:
        return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    root = Folder(spark, shared_root(spark))
    name = root.reserve(prefix)
    scratch_dirs.append((root, name))
    return f"{root.path}/{name}"


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the workspace directories and stashes created inside the ``with`` block."""
    scratch_dirs: list[tuple[Folder, str]] = []
    token = _scratch.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch.reset(token)
        for root, name in scratch_dirs:
            root.discard_own(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared workspace, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stash(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to the shared workspace as Parquet and read it back.

    Iterative jobs use this instead of ``checkpoint``: the planner sees actual file sizes, whereas
    a checkpoint propagates a size estimate that compounds with every join in every iteration. For
    a result that must outlive a scratch space, set ``output_dir`` to a ``new_workspace_path``
    created outside it.
    """
    path = output_dir or new_workspace_path(df.sparkSession, "stash")
    with fallback_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
