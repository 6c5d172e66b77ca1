"""Read and write declared tables as Parquet, JSON Lines or CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from pisolake.sources import folders
from pisolake.sources.tables import Table

_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# CSV escapes quotes by doubling them, and writes null as an empty field and an empty string as "".
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        # This defaults to the NUL character, which would then be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Spark reads any field equal to this value as null, quoted or not. A random sentinel never
        # matches real data, so only unquoted empty fields are read as null.
        "nullValue": uuid.uuid4().hex,
    },
}

# Size Bloom filters per row group, with a false positive rate low enough for 1,000-key lookups.
_BLOOM_FILTER_OPTIONS = {"adaptive.enabled": True, "max.bytes": 4 * 2**20}
_BLOOM_FILTER_COLUMN_OPTIONS = {"enabled": True, "fpp": 1e-5, "candidates.number": 10}


def read_files(
    spark: SparkSession,
    table: Table,
    path: str | list[str],
    file_format: str | None = None,
) -> DataFrame:
    """Read a file, a folder or several folders in one scan, using the table's declared schema."""
    file_format = _validate_format(file_format or table.file_format)
    # Spark would otherwise require all partitions to share the same base path.
    reader = spark.read.option("ignoreInvalidPartitionPaths", isinstance(path, list))
    df = reader.load(path, file_format, table.schema, **_READ_OPTIONS[file_format])
    return df.select(table.columns) if table.partition_by else df


def stream_files(
    spark: SparkSession,
    table: Table,
    path: str,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file or a folder as a stream, by default with all pending files in one micro-batch."""
    file_format = _validate_format(file_format or table.file_format)
    if not folders.exists(spark, path):
        raise FileNotFoundError(
            f"There is no file or folder {path} to read {table.name} from."
        )
    reader = spark.readStream.schema(table.schema).options(**_READ_OPTIONS[file_format])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path has to be a folder, whereas a glob pattern can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}", file_format)


def write_files(
    df: DataFrame,
    table: Table,
    path: str,
    file_format: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write the table's columns to a new folder. Fails if the folder already exists."""
    file_format = _validate_format(file_format or table.file_format)
    output_df = df.select(table.columns)
    partition_by = list(table.partition_by)
    if partition_by:
        output_df = output_df.hint("rebalance", *partition_by)
    if table.sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *table.sort_by)
    writer = output_df.write.partitionBy(partition_by).options(
        **_WRITE_OPTIONS[file_format]
    )
    if rows_per_file:
        writer.option("maxRecordsPerFile", rows_per_file)
    for column in table.probed_by:
        bloom_options = _BLOOM_FILTER_OPTIONS | {
            f"{key}#{column}": value
            for key, value in _BLOOM_FILTER_COLUMN_OPTIONS.items()
        }
        writer.options(
            **{
                f"parquet.bloom.filter.{key}": value
                for key, value in bloom_options.items()
            }
        )
    writer.save(path, file_format)


def repartition_small_scan(df: DataFrame, table: Table) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row processing.

    A scan that already has enough partitions is returned unchanged, so large inputs aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *table.key)


def _validate_format(file_format: str) -> str:
    if file_format not in _READ_OPTIONS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {list(_READ_OPTIONS)}."
        )
    return file_format
