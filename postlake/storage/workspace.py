"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postlake.storage import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class ManagedFolder:
    """A newly created folder with a random name. These are the only folders the library ever deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, label: str, until_exit: bool = True
    ):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        folders.create_new_folder(spark, self.path)
        self._file_system, self._location = folders.resolve_hadoop_path(
            spark, self.path
        )
        if until_exit:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(
            configured_dir
            or ManagedFolder(spark, f"file:{tempfile.gettempdir()}", "postlake").path
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, so long-running jobs do not leak storage."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder for a trial run."""
    return output or create_scratch_folder(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but materialize as Parquet. Use this for wide DataFrames and join inputs.

    Readers can prune unused columns, and Spark plans joins from the actual data size before it
    shuffles the other side.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
