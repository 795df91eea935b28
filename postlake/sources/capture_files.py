"""Read captures stored as one file per X page or API response, with a listing (manifest) that maps them to tasks.

::

    FOLDER/listing.jsonl                or any number of files in FOLDER/listing/
    FOLDER/payloads/NAME.ROUND.html     one scroll round of an X page, numbered from 0
    FOLDER/payloads/NAME.0.json         the response from any other source

``NAME`` is the attempt's ``extraction_name``, percent-encoded where necessary. Slashes in it are ignored, so
files may be spread across subfolders. Each listing line is a JSON object with the ``extraction_name``,
``job_id``, ``source`` and ``keyword`` of an attempt. It may also set ``scroll_round`` (default 0), and an ISO
``collected_at`` and an ``error_message`` for that round. One line per attempt is enough; a round without
``collected_at`` uses its file's modification time.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.json_values import json_text, with_json_object
from postlake.functions.text import encode_file_name, has_content, percent_decode
from postlake.functions.times import parse_iso_time
from postlake.operators.groups import first_per_key
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.schemas import TABLE_SCHEMAS, TASK_KEY
from postlake.session import apply_defaults
from postlake.sources.captures import CAPTURE_KEY
from postlake.storage.file_tables import list_files, with_contents
from postlake.storage.files import FileEntry, FileStore, collect_entries, entries_to_df
from postlake.storage.workspace import stage

LISTING_FIELDS = [name for name in TABLE_SCHEMAS["responses"] if name != "payload"]

_LISTING_KEY_PATTERN = r"listing(\.jsonl\z|/)"
_PAYLOAD_KEY_PATTERN = r"payloads/(.*)\.(-?[0-9]+)\.(html|json)\z"
_FILE_EXTENSION_SQL = "if(source = 'x', 'html', 'json')"

logger = logging.getLogger(__name__)


def load_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the captures in a folder, logging one warning per type of validation problem."""
    folder = CaptureFolder(spark, root)
    problem_summary = (
        folder.problems().groupBy("problem").agg(F.count("*"), F.min("object_key"))
    )
    for problem, file_count, example_key in problem_summary.collect():
        logger.warning(
            "%d file(s) of %s do not fit (%s), such as %s.",
            file_count,
            root,
            problem,
            example_key,
        )
    return folder.captures()


def payload_key() -> Column:
    """Return the object key for a ``responses`` row's payload, relative to the capture folder."""
    return F.format_string(
        "payloads/%s.%d.%s",
        encode_file_name("extraction_name"),
        "scroll_round",
        F.expr(_FILE_EXTENSION_SQL),
    )


class CaptureFolder:
    """A snapshot of a capture folder, taken at construction. Invalid files are reported and skipped without raising.

    If ``deliveries`` is given, only those subfolders are listed. Each follows the layout, and they are read as one dataset.
    """

    def __init__(
        self, spark: SparkSession, root: str, deliveries: Sequence[str] | None = None
    ):
        self._store = FileStore(apply_defaults(spark), root)
        self._key_start = r"(?s)\A" if deliveries is None else r"(?s)\A[^/]+/"
        files = list_files(self._store, [""] if deliveries is None else deliveries)
        is_listing = F.col("object_key").rlike(self._key_start + _LISTING_KEY_PATTERN)
        self._lines = stage(
            self._listing_lines(collect_entries(files.where(is_listing)))
        )
        order_by = ["object_key", "collected_at", *TASK_KEY, "error_message"]
        self._listed = first_per_key(self._lines.where("usable"), CAPTURE_KEY, order_by)
        self._files = stage(self._judged(files.where(~is_listing)))

    def captures(self) -> DataFrame:
        """Return one row per capture with the ``responses`` columns, ``file_type`` and ``byte_count``.

        Files are read in full without parsing; an empty file yields an empty payload. A listed round with no file
        has a null payload, type and size. File metadata is joined to the listing by name before contents are read,
        so payloads are not shuffled when the folder is mounted.
        """
        valid_files = self._files.where("problem IS NULL")
        file_metadata = valid_files.select(
            *CAPTURE_KEY, F.struct(*TASK_KEY).alias("task"), "file"
        )
        collected_at = F.coalesce(
            "collected_at", F.timestamp_millis(F.coalesce("file.modified", "modified"))
        )
        coalesced_columns = {
            name: F.coalesce(name, f"task.{name}") for name in TASK_KEY
        } | {"collected_at": collected_at}
        capture_metadata = stage(
            self._listed.join(file_metadata, CAPTURE_KEY, "full").withColumns(
                coalesced_columns
            )
        )
        loaded_captures = with_contents(
            self._store, capture_metadata.select(*LISTING_FIELDS, "file.*")
        )
        payload = F.when(F.col("size") == 0, "").otherwise(
            F.make_valid_utf8(F.col("content").cast("string"))
        )
        return loaded_captures.withColumn("payload", payload).selectExpr(
            *TABLE_SCHEMAS["responses"], "type AS file_type", "size AS byte_count"
        )

    def problems(self) -> DataFrame:
        """Return the ``object_key`` and ``problem`` of each skipped file and each listing file with invalid lines."""
        listing_problems = (
            self._lines.where("NOT usable")
            .selectExpr("object_key", "'bad_listing_line' AS problem")
            .distinct()
        )
        return (
            self._files.select("object_key", "problem").dropna().union(listing_problems)
        )

    def _listing_lines(self, files: list[FileEntry]) -> DataFrame:
        lines = self._store.scan(files, "text", {"line": "string"}, lineSep="\n").where(
            has_content("line")
        )
        field_columns = (
            json_text("entry", f"$.{name}").alias(name) for name in LISTING_FIELDS
        )
        parsed_lines = with_json_object(lines, "line", "entry").select(
            F.col("file_key").alias("object_key"), *field_columns
        )
        lines_with_metadata = parsed_lines.join(
            F.broadcast(entries_to_df(self._store.spark, files)), "object_key"
        )
        scroll_round = F.expr("try_cast(coalesce(scroll_round, '0') AS int)")
        collected_at = parse_iso_time("collected_at")
        has_required_keys = F.expr(
            " AND ".join(
                f"{name} IS NOT NULL" for name in ["extraction_name", *TASK_KEY]
            )
        )
        is_valid = (
            has_required_keys
            & scroll_round.isNotNull()
            & (collected_at.isNotNull() | F.isnull("collected_at"))
        )
        return lines_with_metadata.withColumns(
            {
                "scroll_round": scroll_round,
                "collected_at": collected_at,
                "usable": is_valid,
            }
        )

    def _judged(self, files: DataFrame) -> DataFrame:
        pattern = self._key_start + _PAYLOAD_KEY_PATTERN
        encoded_name, scroll_round, file_type = (
            F.regexp_extract("object_key", pattern, group) for group in (1, 2, 3)
        )
        extraction_name = F.when(
            file_type != "", percent_decode(F.replace(encoded_name, F.lit("/")))
        ).otherwise(F.col("object_key"))
        keyed_files = files.withColumns(
            {
                "extraction_name": extraction_name,
                "scroll_round": scroll_round.try_cast("int"),
                "file": F.struct(
                    "object_key", "size", "modified", file_type.alias("type")
                ),
            }
        )
        tasks = first_per_key(
            self._listed, ["extraction_name"], ["scroll_round"]
        ).select("extraction_name", *TASK_KEY)
        is_wrong_type = F.expr(f"file.type <> {_FILE_EXTENSION_SQL}")
        row_number = F.row_number().over(
            Window.partitionBy(*CAPTURE_KEY).orderBy(is_wrong_type, "object_key")
        )
        problem = (
            F.when(F.isnull("scroll_round"), "bad_path")
            .when(F.isnull("job_id"), "unlisted")
            .when(is_wrong_type, "wrong_type")
            .when(row_number > 1, "second_file")
        )
        return skew_join(
            keyed_files, hint_shuffle_join(tasks), ["extraction_name"], "left"
        ).withColumn("problem", problem)
