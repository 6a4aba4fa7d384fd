"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.files import Folder

_scope_folders: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


class ScratchFolder(Folder):
    """A new, randomly named subfolder of the shared folder. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{shared_folder(spark)}/tiffin/{prefix}-{uuid.uuid4().hex}"
        )
        tracked_folders = _scope_folders.get()
        if tracked_folders is not None:
            tracked_folders.append(self)

    def remove(self) -> None:
        self._files.delete(self._at(""), True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    Every micro-batch and every command runs in a scope. DataFrames built inside it must not be used
    after it exits. Folders created outside any scope are not cleaned up.
    """
    tracked_folders: list[ScratchFolder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back to truncate its lineage.

    Unlike a checkpoint, the folder is deleted with its ``scratch_scope``, and the result has accurate size
    statistics. Spark then chooses join strategies from the actual size instead of an estimate.
    """
    return _write_and_read_back(df, ScratchFolder(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_fn``, then immediately delete the scratch folders used to build it."""
    folder = ScratchFolder(spark, prefix)
    with scratch_scope():
        return _write_and_read_back(build_fn(), folder)


def _write_and_read_back(df: DataFrame, folder: ScratchFolder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
