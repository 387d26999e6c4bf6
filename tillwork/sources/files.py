"""Directory operations using the Hadoop FileSystem API, so that any cluster path works."""

from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Raise if the file system is unreachable."""
    hadoop_path = _hadoop_path(spark, path)
    return _get_file_system(spark, hadoop_path).exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    if not exists(spark, directory):
        return []
    hadoop_path = _hadoop_path(spark, directory)
    children = _get_file_system(spark, hadoop_path).listStatus(hadoop_path)
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(children)
    # Fetch all paths as one string to avoid several Py4J calls per entry.
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(children).mkString("//\n")
    )
    return sorted(
        path.rpartition("/")[2] for path in joined_paths.split("//\n") if path
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty directory as a marker, which cannot be partially written."""
    hadoop_path = _hadoop_path(spark, path)
    if not _get_file_system(spark, hadoop_path).mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def create_owned_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory that this run owns and may delete. It must not already exist."""
    if exists(spark, directory):
        raise FileExistsError(directory)
    create_marker(spark, directory)
    _own_folders.add(directory)


def create_temp_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit, unless removed earlier."""
    create_owned_dir(spark, directory)
    hadoop_path = _hadoop_path(spark, directory)
    _get_file_system(spark, hadoop_path).deleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory to ``target``, which must not already exist."""
    source_path = _hadoop_path(spark, path)
    target_path = _hadoop_path(spark, target)
    if exists(spark, target) or not _get_file_system(spark, source_path).rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {path} to {target}")


def is_owned_dir(directory: str) -> bool:
    """Return whether this run created the directory and has not yet removed it."""
    return directory in _own_folders


def remove_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory created by this run. Raise for any other path."""
    if not is_owned_dir(directory):
        raise PermissionError(f"{directory} was not created by this run")
    hadoop_path = _hadoop_path(spark, directory)
    _get_file_system(spark, hadoop_path).delete(hadoop_path, True)
    _own_folders.remove(directory)


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _hadoop_path(spark: SparkSession, path: str):
    return _java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, hadoop_path):
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
