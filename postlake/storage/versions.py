"""Version subfolders in write order, so no write overwrites data that another job has stored or is reading."""

import re
import uuid

from pyspark.sql import SparkSession

from postlake.storage import folders

_VERSION_NAME_PATTERN = re.compile(r"\d{10}-.+")


class VersionedFolder:
    """A folder of ``NUMBER-RANDOM-tag`` version subfolders that supports concurrent writers.

    A new version name sorts after all existing ones, regardless of clock skew. A version is published
    once it contains a ``_SUCCESS`` marker, so partial writes are never visible.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def names(self) -> list[str]:
        """Return all version names, published or not, newest first."""
        return [
            *filter(
                _VERSION_NAME_PATTERN.fullmatch,
                reversed(folders.list_child_names(self.spark, self.path)),
            )
        ]

    def next_path(self, tag: str) -> str:
        version_number = max((int(name[:10]) for name in self.names()), default=0) + 1
        return f"{self.path}/{version_number:010d}-{uuid.uuid4().hex[:12]}-{tag}"

    def publish(self, version_path: str) -> None:
        folders.touch(self.spark, f"{version_path}/_SUCCESS")

    def is_published(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def newest(self) -> str:
        for name in filter(self.is_published, self.names()):
            return f"{self.path}/{name}"
        raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
