"""Write and rewrite files with exact names, which Spark's writers do not support.

A file replaces an existing one only once it is complete, so task retries and reruns are idempotent.
Contents are streamed rather than held in memory, and no file is ever deleted.
"""

import hashlib
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.operators.joins import skew_join
from postlake.schemas import Fields, to_ddl
from postlake.storage import folders
from postlake.storage.files import FileEntry, FileStore
from postlake.storage.workspace import stage
from postlake.tables import create_small_df

_ERROR_FIELDS = {"object_key": "string", "write_error": "string"}


def write_lines(
    store: FileStore,
    df: DataFrame,
    order_by: list[str],
    line: Column,
    part: Column | None = None,
    isolate_errors: bool = False,
) -> DataFrame:
    """Write each row's ``line``, sorted by ``order_by``, to the UTF-8 file named by its ``object_key``.

    A key with only null lines gets an empty file. A ``part`` number that increases with the sort order lets
    several tasks write one file, if the store supports concatenation. With ``isolate_errors``, a failed write
    does not affect other files; its key is returned with the ``write_error``.
    """
    df = df.withColumnRenamed("object_key", "file_key")
    if part is None and store.mount is not None:
        # On a mounted folder, tasks can write named files directly, which is many times faster than using Hadoop.
        sorted_df = df.repartition("file_key").sortWithinPartitions(
            "file_key", *order_by
        )
        encoded_line = (
            F.coalesce(F.concat(line, F.lit("\n")), F.lit(""))
            .cast("binary")
            .alias("line")
        )
        write_partition = partial(
            _write_on_executor, store.mount, store.admit, isolate_errors
        )
        return stage(
            sorted_df.select("file_key", encoded_line).mapInArrow(
                write_partition, to_ddl(_ERROR_FIELDS)
            )
        )

    with store.draft() as staging:
        file_system, hadoop_path = folders.resolve_hadoop_path(
            store.spark, staging.root
        )
        supports_concat = store.mount is not None or file_system.hasPathCapability(
            hadoop_path, "fs.capability.paths.concat"
        )
        lines_df = df.withColumn("line", line).dropna(subset="line")
        get_staged_path = _stage_files(
            staging,
            lines_df,
            order_by,
            ["line"],
            "text",
            part if supports_concat else None,
            compression="none",
        )

        def commit(key: str) -> tuple[str, str | None]:
            return key, _try_write(
                lambda: store.place(key, get_staged_path(key)), isolate_errors
            )

        results = store.each(
            commit, [key for (key,) in df.select("file_key").distinct().collect()]
        )
    return create_small_df(
        store.spark, [*filter(itemgetter(1), results)], _ERROR_FIELDS
    )


def rewrite_files(
    store: FileStore,
    files: Sequence[FileEntry],
    df: DataFrame,
    file_format: str,
    order_by: Sequence[str] = (),
    **options,
) -> None:
    """Overwrite each file with the rows of ``df`` that have its ``file_key``. ``df`` may read from these files.

    Text files contain the ``line`` column; other formats contain all data columns. All files are staged before
    any is replaced, and the rewrite fails if another writer has modified one since it was listed.
    """
    if not files:
        return
    value_columns = ["line"] if file_format == "text" else df.drop("file_key").columns
    with store.draft() as staging:
        get_staged_path = _stage_files(
            staging, df, order_by, value_columns, file_format, **options
        )
        keys = [file.object_key for file in files]
        paths = store.each(get_staged_path, keys)
        if modified_files := set(files) - set(store.entries(keys)):
            raise OSError(
                f"Another writer has changed {min(modified_files).object_key}. Run this again."
            )
        store.place_all(dict(zip(keys, paths)))


def delete_matching_rows(
    store: FileStore,
    files: Sequence[FileEntry],
    fields: Fields,
    unwanted: DataFrame,
    order_by: Sequence[str] = (),
    **options,
) -> int:
    """Delete the rows matching ``unwanted`` from Parquet files and return the number of files rewritten."""

    def join_delete_keys(source_files: Sequence[FileEntry], how: str) -> DataFrame:
        return skew_join(
            store.scan(source_files, "parquet", fields), unwanted, unwanted.columns, how
        )

    affected_keys = {
        key
        for (key,) in join_delete_keys(files, "left_semi")
        .select("file_key")
        .distinct()
        .collect()
    }
    affected_files = [file for file in files if file.object_key in affected_keys]
    rewrite_files(
        store,
        affected_files,
        join_delete_keys(affected_files, "left_anti").select("file_key", *fields),
        "parquet",
        order_by,
        **options,
    )
    return len(affected_files)


def create_empty_file(staging: FileStore, schema: StructType | None = None) -> str:
    """Stage an empty file and return its path. The file is Parquet if ``schema`` is given, otherwise zero bytes."""
    buffer = pa.BufferOutputStream()
    if schema:
        pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    path = f"{staging.root}/{uuid.uuid4().hex}"
    folders.write_small_file(staging.spark, path, buffer.getvalue().to_pybytes())
    return path


def format_error_message(error: BaseException) -> str:
    """Return the error message without any Java stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n\tat ")[0].strip() or type(error).__name__


def _try_write(write_fn: Callable[[], None], isolate_errors: bool) -> str | None:
    try:
        return write_fn()
    except Exception as error:
        if not isolate_errors:
            raise
        return format_error_message(error)


def _stage_files(
    staging: FileStore,
    df: DataFrame,
    order_by: Sequence[str],
    values: list[str],
    file_format: str,
    part: Column | None = None,
    **options,
) -> Callable[[str], str]:
    """Write the rows partitioned by file key and return a function that maps any key to its staged file."""
    partition_exprs = {
        "key_digest": F.sha2("file_key", 256),
        "key_part": F.lit(0) if part is None else part,
    }
    sorted_df = (
        df.withColumns(partition_exprs)
        .repartition(*partition_exprs)
        .sortWithinPartitions(*partition_exprs, *order_by)
    )
    partition_columns = ["key_digest"] if part is None else list(partition_exprs)
    writer = (
        sorted_df.select(*partition_columns, *values)
        .write.partitionBy(*partition_columns)
        .format(file_format)
    )
    parts_by_digest = defaultdict(dict)
    for file in staging.save(writer.options(maxRecordsPerFile=0, **options)):
        partition_values = dict(
            folder.split("=") for folder in file.object_key.split("/")[:-1]
        )
        parts_by_digest[partition_values["key_digest"]][
            int(partition_values.get("key_part", 0))
        ] = staging.path(file)

    def get_staged_path(key: str) -> str:
        part_paths = [
            path
            for _, path in sorted(
                parts_by_digest[hashlib.sha256(key.encode()).hexdigest()].items()
            )
        ]
        if len(part_paths) == 1:
            return part_paths[0]
        target_path = create_empty_file(
            staging, df.select(*values).schema if file_format == "parquet" else None
        )
        if part_paths:
            _concat_files(staging, part_paths, target_path)
        return target_path

    return get_staged_path


def _concat_files(staging: FileStore, part_paths: list[str], target_path: str) -> None:
    """Concatenate part files into the target. HDFS does this without copying data for files in the same folder."""
    names = [uuid.uuid4().hex for _ in part_paths]
    staging.place_all(dict(zip(names, part_paths)))
    file_system, target = folders.resolve_hadoop_path(staging.spark, target_path)
    path_class = folders.get_java_class(staging.spark, "org.apache.hadoop.fs.Path")
    sources = staging.spark.sparkContext._gateway.new_array(path_class, len(part_paths))
    for index, name in enumerate(names):
        sources[index] = path_class(f"{staging.root}/{name}")
    if staging.mount is not None:
        hadoop_conf = file_system.getConf()
        file_system = folders.get_java_class(
            staging.spark, "org.apache.hadoop.fs.RawLocalFileSystem"
        )()
        file_system.initialize(target.toUri(), hadoop_conf)
    file_system.concat(target, sources)


def _write_on_executor(
    mount: str,
    admit: Callable[[str], None],
    isolate_errors: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_key_chunks() -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch["file_key"])
            for key, (start, end) in zip(
                key_runs.values.to_pylist(),
                pairwise([0, *key_runs.run_ends.to_pylist()]),
            ):
                yield key, batch["line"][start:end]

    def write_file(key: str, chunks: Iterator[tuple[str, pa.Array]]) -> None:
        admit(key)
        path = Path(f"{mount}/{key}")
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{uuid.uuid4().hex}.tmp")
        try:
            with temp_path.open("xb") as file:
                for _, lines in chunks:
                    file.writelines(lines.to_numpy(zero_copy_only=False))
            os.replace(temp_path, path)
        finally:
            temp_path.unlink(missing_ok=True)

    for key, chunks in groupby(iter_key_chunks(), itemgetter(0)):
        if error := _try_write(partial(write_file, key, chunks), isolate_errors):
            yield pa.record_batch({"object_key": [key], "write_error": [error]})
