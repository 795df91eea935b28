"""Index from tasks and extractions to the files containing their lines, used for file pruning in per-job work."""

from pyspark.sql import DataFrame

from postlake.storage.files import FileEntry, FileStore
from postlake.storage.stored_table import StoredTable

INDEX_FIELDS = dict.fromkeys(
    ["extraction_name", "source", "layout", "job_id", "keyword", "object_key"], "string"
)


class FileIndex:
    """A store's ``_index`` table, with one row per file and extraction in that file.

    Writers add index rows before committing files to their final keys. A row may therefore reference a file that
    was never committed or no longer contains its lines, but every file they commit is indexed.
    """

    def __init__(self, store: FileStore):
        self._store = store
        self.table = StoredTable(
            store.spark,
            f"{store.root}/_index",
            INDEX_FIELDS,
            list(INDEX_FIELDS),
            find_by=["extraction_name", "job_id"],
        )

    def add(self, lines: DataFrame) -> None:
        """Upsert the file locations of ``lines``, which can be any DataFrame with the index columns."""
        self.table.upsert(lines.select(*INDEX_FIELDS).distinct())

    def files_of(self, lookup_keys: DataFrame) -> list[FileEntry]:
        """Return the existing files of the tasks or extractions in ``lookup_keys``, a subset of the index columns."""
        if not self.table.exists():
            return []
        object_keys = (
            self.table.matching(lookup_keys).select("object_key").distinct().collect()
        )
        return self._store.entries([key for (key,) in object_keys])

    def forget(self, lookup_keys: DataFrame, erase: bool = False) -> None:
        """Delete the index rows of removed extractions. With ``erase``, also remove them from older index files."""
        if not self.table.matching(lookup_keys).isEmpty():
            self.table.delete(lookup_keys)
        if erase:
            self.table.erase(lookup_keys)
