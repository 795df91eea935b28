"""Directory and file utilities built on the Hadoop FileSystem API, so any path that Spark can read works."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from pathlib import Path
from stat import S_ISDIR
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_REQUESTS_AT_ONCE = 32
_COLLECTIONS = "org.apache.commons.collections4"


class DirectoryEntry(NamedTuple):
    path: str
    is_folder: bool
    size: int
    modified: int


def get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A path with no scheme resolves against the cluster's default file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def each(func: Callable, items: Sequence, remote: bool) -> list:
    """Apply ``func`` to each item and return the results. Calls to a remote store run concurrently."""
    if not remote or len(items) < 2:
        return [*map(func, items)]
    with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
        return [*pool.map(func, items)]


def children(spark: SparkSession, paths: Sequence[str]) -> list[DirectoryEntry]:
    """List the direct children of fully qualified paths. A file returns its own entry; missing paths are skipped."""
    if paths[0].startswith("file:"):
        return [
            child
            for path in paths
            for child in _list_mounted_children(Path(path.removeprefix("file:")))
        ]
    file_system, _ = resolve_hadoop_path(spark, paths[0])
    path_class = get_java_class(spark, "org.apache.hadoop.fs.Path")
    statuses = get_java_class(spark, "java.util.Vector")()
    add_all = get_java_class(spark, f"{_COLLECTIONS}.CollectionUtils").addAll
    get_iterator = get_java_class(spark, f"{_COLLECTIONS}.IteratorUtils").getIterator

    def collect_statuses(path: str) -> None:
        try:
            add_all(statuses, get_iterator(file_system.listStatus(path_class(path))))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileNotFoundException"
            ):
                raise

    each(collect_statuses, paths, remote=True)
    columns = (
        _get_status_values(spark, statuses, name)
        for name in ("getPath", "isDirectory", "getLen", "getModificationTime")
    )
    return [
        DirectoryEntry(path, is_dir == "true", int(size), int(mtime))
        for path, is_dir, size, mtime in zip(*columns)
        if path
    ]


def _list_mounted_children(path: Path) -> Iterator[DirectoryEntry]:
    """Like Hadoop, this passes over checksum files. Another writer's draft may vanish at any moment."""
    with suppress(FileNotFoundError):
        for child in path.iterdir() if path.is_dir() else [path]:
            if child.name.startswith(".") and child.suffix == ".crc":
                continue
            with suppress(FileNotFoundError, NotADirectoryError):
                status = child.stat()
                yield DirectoryEntry(
                    f"file:{child}",
                    S_ISDIR(status.st_mode),
                    status.st_size,
                    status.st_mtime_ns // 10**6,
                )


def _get_status_values(spark: SparkSession, statuses, getter: str) -> list[str]:
    """Call ``getter`` on every status in the JVM, fetching the results as one string to avoid slow per-entry Py4J calls."""
    method = (
        get_java_class(spark, "org.apache.hadoop.fs.FileStatus")()
        .getClass()
        .getMethod(getter, None)
    )
    handle = (
        get_java_class(spark, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(method)
    )
    interface = get_java_class(spark, "java.lang.Class").forName(
        f"{_COLLECTIONS}.Transformer"
    )
    transformer = get_java_class(
        spark, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance(interface, handle)
    values = get_java_class(spark, f"{_COLLECTIONS}.CollectionUtils").collect(
        statuses, transformer
    )
    return (
        get_java_class(spark, "org.apache.hadoop.util.StringUtils")
        .join("\0", values)
        .split("\0")
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    return sorted(
        child.path.rpartition("/")[2]
        for child in children(spark, [qualify_path(spark, path)])
    )


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Read a small file as text, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_new_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, raising ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
