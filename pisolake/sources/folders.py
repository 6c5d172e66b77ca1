"""Folder operations on any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, since a Py4J call per path would be far slower.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(
        entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
    )


def count_names(spark: SparkSession, path: str, pattern: str) -> int:
    """Count the entries in a folder that match a glob pattern, using a single listing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter)) if fs.exists(hadoop_path) else 0


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent and its base name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return parent, name


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, overwriting any existing file at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def claim(spark: SparkSession, path: str, name: str) -> str:
    """Try to claim `path` with a unique `name`, and return the name that claimed it first.

    The folder is staged and then renamed into place, so only one concurrent writer can succeed.
    """
    staging_path = f"{path.rpartition('/')[0]}/_{name}"
    create_marker(spark, f"{staging_path}/{name}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.rename(_get_filesystem_and_path(spark, staging_path)[1], hadoop_path)
    return next(entry for entry in list_names(spark, path) if not entry.startswith("_"))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder in a single operation. Fails if the target already exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _get_filesystem_and_path(spark, target)
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        _get_filesystem_and_path(spark, source)[1], target_path, no_options
    )


def remove_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a randomly named folder the caller just created, or a path inside it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
