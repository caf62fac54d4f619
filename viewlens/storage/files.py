"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Folder paths generated by this run. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a new UTF-8 text file atomically."""
    create_file(spark, path, text.encode())


def generate_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as safe for this run to delete."""
    folder = join_path(parent, f"{prefix}{uuid4().hex}")
    _own_folders.add(folder)
    return folder


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = generate_unique_path(parent, "scratch-")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if this run owns it or its direct parent. Return whether it was deleted."""
    if _own_folders.isdisjoint((folder, folder.rpartition("/")[0])):
        return False
    _own_folders.discard(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    return fs.delete(hadoop_path, True)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()
