"""Read and write files by object key on any file system that Spark is configured for.

All data goes through Spark's readers and writers; this module only manages paths. Each write goes through
Spark's committer into its own staging directory, and a commit step then renames each file to its key. As a
result, writers never share a working directory and readers never see a partially written file.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import percent_decode
from postlake.schemas import Fields, to_ddl
from postlake.storage import folders
from postlake.storage.workspace import ManagedFolder
from postlake.tables import empty_table, create_small_df

FILE_ENTRY_FIELDS = {"object_key": "string", "size": "bigint", "modified": "bigint"}
# Schema of Spark's ``binaryFile`` source.
BINARY_FILE_FIELDS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Hadoop's default local file system writes a checksum file next to each file and rejects names with a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_FILE_FIELDS = {
    "file_key": "string",
    "file_size": "bigint",
    "split_start": "bigint",
    "in_place": "boolean",
}
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}


class FileEntry(NamedTuple):
    object_key: str
    size: int
    modified: int


class PartitionSpec(NamedTuple):
    """Partition columns encoded in the directories under the key prefix ``below``."""

    below: str
    fields: Fields


def entries_to_df(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    return create_small_df(spark, files, FILE_ENTRY_FIELDS)


def collect_entries(entries_df: DataFrame) -> list[FileEntry]:
    return [FileEntry(*row) for row in entries_df.select(*FILE_ENTRY_FIELDS).collect()]


class FileStore:
    """Key-based access to the files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root).rstrip("/")
        # The OS path of the root if it is on a local or mounted file system, otherwise None.
        self.mount = (
            self.root.removeprefix("file:") if self.root.startswith("file:") else None
        )

    @staticmethod
    def admit(key: str) -> None:
        """Validate an object key, raising ``ValueError`` if it is absolute or has a ``..`` segment."""
        if key.startswith("/") or ".." in key.split("/"):
            raise ValueError(f"The object key {key!r} leads out of its folder.")

    def entries(self, prefixes: Sequence[str] = ("",)) -> list[FileEntry]:
        """Recursively list files at or under ``prefixes``, including the empty and hidden files that Spark omits."""
        files = []
        pending = [f"{self.root}/{key}" for key in prefixes]
        while pending:
            children, key_start = (
                folders.children(self.spark, pending),
                len(self.root) + 1,
            )
            pending = [child.path for child in children if child.is_folder]
            files += (
                FileEntry(child.path[key_start:], child.size, child.modified)
                for child in children
                if not child.is_folder
            )
        return sorted(files)

    def scan(
        self,
        files: Sequence[FileEntry],
        file_format: str,
        fields: Fields,
        partitions: PartitionSpec | None = None,
        **options,
    ) -> DataFrame:
        """Read exactly these files, adding ``file_key``, ``file_size`` and ``split_start`` to each row.

        Spark ignores files whose names start with ``_`` or ``.``, so those are read through a ViewFs alias.
        Their rows have ``in_place`` set to false and null partition columns.
        """
        columns = fields | (partitions.fields if partitions else {})

        def load(
            paths: list[str], key: Column, in_place: bool, extra_options: dict[str, str]
        ) -> DataFrame:
            schema = columns if in_place else fields
            reader = self.spark.read.schema(to_ddl(schema)).options(
                **RAW_LOCAL_FS_OPTIONS, **_NO_GLOB_OPTIONS, **extra_options, **options
            )
            data_cols = (
                name if name in schema else F.lit(None).cast(data_type)
                for name, data_type in columns.items()
            )
            metadata_cols = [
                key,
                "_metadata.file_size",
                "_metadata.file_block_start",
                F.lit(in_place),
            ]
            return (
                reader.load(paths, file_format)
                .select(*data_cols, *metadata_cols)
                .toDF(*columns, *_FILE_FIELDS)
            )

        keys = [file.object_key for file in files if file.size]
        scans = []
        if paths := [f"{self.root}/{key}" for key in keys if not _is_hidden(key)]:
            relative_key = F.substr(
                percent_decode("_metadata.file_path"), F.lit(len(self.root) + 2)
            )
            partition_options = (
                {"basePath": f"{self.root}/{partitions.below}"} if partitions else {}
            )
            scans.append(load(paths, relative_key, True, partition_options))
        if hidden_keys := [*filter(_is_hidden, keys)]:
            mount_table = (
                f"v{hashlib.sha1(repr([self.root, hidden_keys]).encode()).hexdigest()}"
            )
            target_uris = (
                folders.resolve_hadoop_path(self.spark, f"{self.root}/{key}")[1]
                .toUri()
                .toString()
                for key in hidden_keys
            )
            links = {
                f"fs.viewfs.mounttable.{mount_table}.link./{index}": uri
                for index, uri in enumerate(target_uris)
            }
            aliased_key = F.lit(hidden_keys)[F.col("_metadata.file_name").cast("int")]
            scans.append(
                load(
                    [f"viewfs://{mount_table}/{index}" for index in range(len(links))],
                    aliased_key,
                    False,
                    links,
                )
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_table(self.spark, columns | _FILE_FIELDS)
        )

    @contextmanager
    def draft(self) -> Iterator["FileStore"]:
        """Yield a private staging directory on the same file system, hidden from readers of the root."""
        staging_dir = ManagedFolder(self.spark, self.root, "_draft", until_exit=False)
        try:
            yield FileStore(self.spark, staging_dir.path)
        except IncompleteCommitError:
            raise
        except BaseException:
            staging_dir.remove()
            raise
        staging_dir.remove()

    def save(self, writer: DataFrameWriter, subdir: str = "") -> list[FileEntry]:
        """Write to this staging directory, or to its ``subdir``, and return the output files."""
        writer.options(**RAW_LOCAL_FS_OPTIONS).mode("append").save(
            f"{self.root}/{subdir}"
        )
        return self.data_files(subdir)

    def data_files(self, subdir: str = "") -> list[FileEntry]:
        """List the files visible to a Spark reader of the root, or of ``subdir``."""
        candidates = (
            (file, file.object_key[len(subdir) :].split("/"))
            for file in self.entries([subdir])
        )
        return [
            file for file, segments in candidates if not any(map(_is_hidden, segments))
        ]

    def path(self, file: FileEntry) -> str:
        return f"{self.root}/{file.object_key}"

    def append(self, writer: DataFrameWriter) -> None:
        """Append a writer's output files. Unlike Spark's append mode, this is safe with concurrent writers."""
        with self.draft() as staging:
            self.place_all(
                {file.object_key: staging.path(file) for file in staging.save(writer)}
            )

    def place_all(self, staged_paths: dict[str, str]) -> None:
        """Commit staged files, given a mapping from object key to staged path."""
        for key in staged_paths:
            self.admit(key)
        self.each(lambda key: self.place(key, staged_paths[key]), list(staged_paths))

    def each(self, func: Callable, items: Sequence) -> list:
        return folders.each(func, items, self.mount is None)

    def place(self, key: str, staged_path: str) -> None:
        """Move a staged file to its key, overwriting any existing file."""
        self.admit(key)
        if self.mount is not None:
            return self._place_mounted(
                Path(staged_path.removeprefix("file:")), Path(f"{self.mount}/{key}")
            )
        file_system, target = folders.resolve_hadoop_path(
            self.spark, f"{self.root}/{key}"
        )
        source = folders.resolve_hadoop_path(self.spark, staged_path)[1]
        if file_system.exists(target):
            return self._overwrite(file_system, source, target)
        if not (
            file_system.mkdirs(target.getParent())
            and file_system.rename(source, target)
        ):
            raise OSError(f"The file {key} could not be stored.")

    def _place_mounted(self, staged_path: Path, target: Path) -> None:
        """Move a staged file locally. If the target has a checksum file, have Hadoop regenerate it."""
        target.parent.mkdir(parents=True, exist_ok=True)
        if _checksum_path(target).exists():
            file_system, source = folders.resolve_hadoop_path(
                self.spark, f"file:{staged_path}"
            )
            staged_path = staged_path.with_name(uuid.uuid4().hex)
            file_system.copyFromLocalFile(
                False,
                source,
                folders.resolve_hadoop_path(self.spark, f"file:{staged_path}")[1],
            )
            # Readers ignore empty checksum files, so the file stays readable between the two renames.
            _checksum_path(target).write_bytes(b"")
        staged_path.replace(target)
        with suppress(FileNotFoundError):
            _checksum_path(staged_path).replace(_checksum_path(target))

    def _overwrite(self, file_system, source, target) -> None:
        rename_enum = folders.get_java_class(
            self.spark, "org.apache.hadoop.fs.Options$Rename"
        )
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = folders.get_java_class(
            self.spark, "org.apache.hadoop.fs.FileContext"
        )
        try:
            file_context_class.getFileContext(
                target.toUri(), file_system.getConf()
            ).rename(source, target, rename_options)
        except BaseException as error:
            if file_system.exists(target):
                raise
            raise IncompleteCommitError(
                f"Move {source} to {target}; the store stopped halfway through that."
            ) from error


class IncompleteCommitError(OSError):
    """A non-atomic rename deleted the target but failed to replace it. The staged file is kept for recovery."""


def _checksum_path(file: Path) -> Path:
    return file.with_name(f".{file.name}.crc")


def _is_hidden(key: str) -> bool:
    return posixpath.basename(key).startswith(("_", ".")) or key.endswith("._COPYING_")
