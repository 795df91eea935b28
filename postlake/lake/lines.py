"""Read the lines of lake files, validate them against the post schema and quarantine invalid ones."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.json_values import (
    NO_LENGTH_LIMIT,
    with_column_evaluated_once,
    with_json_object,
)
from postlake.functions.text import has_content
from postlake.functions.times import parse_iso_time
from postlake.lake import layout
from postlake.lake.layout import (
    BULK,
    DATE_FIELDS,
    DEFAULT_PREFIX,
    PARTITION_FIELDS,
    LINEAGE_FIELDS,
)
from postlake.schemas import POST_FIELDS, REQUIRED_POST_FIELDS, to_ddl
from postlake.storage.file_tables import with_contents
from postlake.storage.files import FileEntry, FileStore, PartitionSpec, entries_to_df
from postlake.storage.stored_table import StoredTable

# Files up to this size are read as a single value, so their lines can be numbered without a shuffle.
MAX_WHOLE_FILE_BYTES = 16 << 20
# The text scan tracks every input file on the driver, so cap the number of small files passed to it.
MAX_SCANNED_FILES = 10_000

QUARANTINE_FIELDS = {
    "object_key": "string",
    "pos": "int",
    "problem": "string",
    "line": "string",
}

# The type name ``schema_of_variant`` reports for the JSON representation of each column type.
_JSON_TYPE_BY_SQL_TYPE = {
    "string": "STRING",
    "timestamp": "STRING",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}


def explode_lines(objects: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per ``line``, including blanks, numbered by ``pos``. Splits on LF only."""
    flagged = objects.withColumn(
        "unterminated", F.expr(r"body <> '' AND NOT endswith(body, '\n')")
    )
    lines = flagged.select(
        "*", F.posexplode(F.split("body", "\n")).alias("pos", "line")
    )
    return lines.withColumn("pos", F.col("pos") + 1).drop("body")


def explode_non_blank_lines(objects: DataFrame) -> DataFrame:
    """Apply ``explode_lines`` and drop blank lines."""
    return explode_lines(objects).where(has_content("line"))


def with_bodies(store: FileStore, files: DataFrame) -> DataFrame:
    """Add each file's content as a ``body`` string column. Empty files have no body."""
    return (
        with_contents(store, files)
        .withColumn("body", F.col("content").cast("string"))
        .drop("content")
    )


def read_lines(
    store: FileStore,
    files: Sequence[FileEntry],
    base_key: str | None = None,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    **options,
) -> DataFrame:
    """Read files with Spark's text scan, as in ``explode_lines``. Bulk file lines are unordered and have no ``pos``.

    With ``base_key``, the source and date directories below it become partition columns. Above ``MAX_SCANNED_FILES``,
    small files on a mounted store are read by key instead, with ``in_place`` false, unless scan ``options`` are given.
    """
    partitions = PartitionSpec(base_key, PARTITION_FIELDS) if base_key else None

    def scan_text(
        entries: list[FileEntry], column_name: str, **read_options
    ) -> DataFrame:
        rows = store.scan(
            entries,
            "text",
            {column_name: "string"},
            partitions,
            **read_options,
            **options,
        )
        return rows.withColumnRenamed("file_key", "object_key")

    bulk_files, small_files, large_files = [], [], []
    for file in files:
        (
            bulk_files
            if layout.is_bulk_file(file.object_key)
            else small_files if file.size <= whole_bytes else large_files
        ).append(file)
    read_by_key = (
        len(small_files) > MAX_SCANNED_FILES and store.mount is not None and not options
    )
    bodies = scan_text([] if read_by_key else small_files, "body", wholetext=True)
    if read_by_key:
        fetched_bodies = with_bodies(store, entries_to_df(store.spark, small_files))
        fetched_bodies = fetched_bodies.selectExpr(
            "body",
            "object_key",
            "size AS file_size",
            "0L AS split_start",
            "false AS in_place",
        )
        bodies = bodies.unionByName(fetched_bodies, allowMissingColumns=True)
    scans = [explode_lines(bodies)]
    if bulk_files:
        scans.append(scan_text(bulk_files, "line", lineSep="\n"))
    if large_files:
        scans.append(_with_line_numbers(scan_text(large_files, "line", lineSep="\n")))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines within each file split, offset by the line count of the preceding splits."""
    split_key = ["object_key", "split_start"]
    file_window = Window.partitionBy("object_key")
    split_stats = lines.groupBy(*split_key, "file_size").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    line_offset = F.sum("lines").over(file_window.orderBy("split_start")) - F.col(
        "lines"
    )
    # The scan strips a byte order mark (BOM), so detect one from the file size exceeding the total line bytes.
    has_bom = F.col("file_size") > F.sum("bytes").over(file_window)
    split_offsets = split_stats.select(
        *split_key, line_offset.alias("before"), has_bom.alias("had_mark")
    )
    rows = lines.withColumn("arrival", F.monotonically_increasing_id()).join(
        split_offsets, split_key
    )
    pos = F.col("before") + F.row_number().over(
        Window.partitionBy(*split_key).orderBy("arrival")
    )
    line = F.concat(
        F.when(F.expr("had_mark AND pos = 1"), "\ufeff").otherwise(""),
        F.make_valid_utf8("line"),
    )
    return (
        rows.withColumn("pos", pos.cast("int"))
        .withColumn("line", line)
        .drop("arrival", "before", "had_mark")
    )


def extract_lake_lines(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Extract lake file lines from a table of ``object_key`` and ``body``, as ``RawLake.lines`` does for a directory."""
    return with_origin(
        explode_non_blank_lines(layout.filter_lake_objects(objects, prefix))
    )


def with_origin(lines: DataFrame) -> DataFrame:
    """Add an ``origin`` struct of ``LINEAGE_FIELDS``, parsed from a bulk line or else built from file name and ``pos``."""
    named_origin = F.expr(
        f"CAST(struct(NULL, NULL, file_name, pos) AS struct<{to_ddl(LINEAGE_FIELDS)}>)"
    )
    bulk_origin = F.from_json("line", to_ddl(LINEAGE_FIELDS), NO_LENGTH_LIMIT)
    return lines.withColumn(
        "origin", F.when(F.col("layout") == BULK, bulk_origin).otherwise(named_origin)
    )


def load_posts(lines: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Return the valid lines as typed posts. Invalid lines are upserted into ``quarantine`` without failing the load."""
    parsed = parse_lines(lines)
    quarantine.upsert(
        parsed.where("problem IS NOT NULL").select(*QUARANTINE_FIELDS).distinct()
    )
    location_columns = [
        "object_key",
        "origin.pos",
        "origin.extraction_name",
        "folder_source",
        *DATE_FIELDS,
    ]
    return parsed.where("problem IS NULL").selectExpr(*location_columns, *POST_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into post columns and add ``problem``, the validation error or null for a valid line.

    A typed JSON reader would silently coerce a number to a string or a malformed count to null. Here a
    line is valid only if every post field has its declared JSON type. Unknown keys are ignored, and a
    ``created_at`` that is not an ISO timestamp becomes null. ``line`` is kept only for invalid rows.
    """
    variant_fields = ", ".join(f"{name}: variant" for name in POST_FIELDS)
    values = F.try_variant_get("document", "$", f"struct<{variant_fields}>")
    parsed = with_column_evaluated_once(
        with_json_object(lines, "line", "document"), "value", values
    )

    columns = {
        name: F.expr(f"try_cast(value.{name} AS {data_type})")
        for name, data_type in POST_FIELDS.items()
    }
    for name in ("created_at", "collected_at"):
        columns[name] = parse_iso_time(F.expr(f"string(value.{name})"))
    type_checks = " ".join(
        f"WHEN {_type_mismatch_expr(name)} THEN 'bad_{name}'" for name in POST_FIELDS
    )
    validation_error = F.expr(
        f"CASE WHEN value IS NULL THEN 'not_an_object' {type_checks} END"
    )
    validated = with_column_evaluated_once(
        parsed.withColumns(columns), "problem", validation_error
    )
    return validated.withColumn("line", F.expr("if(problem IS NULL, NULL, line)")).drop(
        "document", "value"
    )


def _type_mismatch_expr(name: str) -> str:
    if name == "collected_at":
        return "collected_at IS NULL"
    nullable = name == "created_at" or name not in REQUIRED_POST_FIELDS
    allowed_types = f"'{_JSON_TYPE_BY_SQL_TYPE[POST_FIELDS[name]]}'" + (
        ", 'VOID'" if nullable else ""
    )
    return f"coalesce(schema_of_variant(value.{name}), 'VOID') NOT IN ({allowed_types})"


def get_quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of invalid lines, keyed by file, line number and text so that reloading a file is idempotent."""
    return StoredTable(spark, path, QUARANTINE_FIELDS, ["object_key", "pos", "line"])
