"""Plain file exports for consumers that don't read the lake format.

    <folder>                       the current export and a hidden marker file identifying it
    _<folder>.editions/<edition>   in a sibling folder: a staged export or a backup of an old one

An export is written to a staging folder and published by renaming that folder, so the work outside
Spark is independent of the number of files.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pisolake.sources import folders
from pisolake.sources.files import read_files, write_files
from pisolake.sources.tables import Table

# The spreadsheet row limit, excluding the header row.
MAX_SPREADSHEET_ROWS = 2**20 - 1

_DRAFT, _REPLACED = ".draft", ".replaced"


def export_files(
    df: DataFrame,
    table: Table,
    folder: str,
    file_format: str,
    rows_per_file: int = MAX_SPREADSHEET_ROWS,
) -> DataFrame:
    """Replace the export in `folder` with `df`, split into files as needed, and read it back.

    The folder never mixes two exports. A failure leaves the previous export in place, unless the
    process is killed between the two renames. The folder is then missing until the next run, which
    completes the second rename first. The previous export is backed up in the editions folder. A
    folder that contains anything else is rejected and left unchanged.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1.")
    spark = df.sparkSession
    parent, name = folders.split_path(spark, folder)
    folder = f"{parent}/{name}"
    editions_dir = f"{parent}/_{name}.editions"
    edition_path = (
        f"{editions_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    )
    staging_path = edition_path + _DRAFT
    _recover_interrupted_export(spark, editions_dir, folder)
    _validate_export_folder(spark, table, folder)
    try:
        write_files(df, table, staging_path, file_format, rows_per_file)
        # Downstream consumers would mistake Spark's _SUCCESS marker for a data file.
        folders.remove_temp_path(spark, f"{staging_path}/_SUCCESS")
        folders.create_marker(spark, f"{staging_path}/{_marker_filename(table)}")
        _validate_export_folder(spark, table, folder)
        _publish_staged_export(spark, staging_path, folder, edition_path + _REPLACED)
    finally:
        folders.remove_temp_path(spark, staging_path)
    return read_files(spark, table, folder, file_format)


def _publish_staged_export(
    spark: SparkSession, staging_path: str, folder: str, backup_path: str
) -> None:
    if not folders.exists(spark, folder):
        folders.move(spark, staging_path, folder)
        return
    folders.move(spark, folder, backup_path)
    try:
        folders.move(spark, staging_path, folder)
    except BaseException:
        folders.move(spark, backup_path, folder)
        raise


def _recover_interrupted_export(
    spark: SparkSession, editions_dir: str, folder: str
) -> None:
    """Finish an interrupted publish. A staged export is complete if its run created a backup."""
    if folders.exists(spark, folder):
        return
    names = folders.list_names(spark, editions_dir)
    backup_ids = [
        name.removesuffix(_REPLACED) for name in names if name.endswith(_REPLACED)
    ]
    if backup_ids and backup_ids[-1] + _DRAFT in names:
        folders.move(spark, f"{editions_dir}/{backup_ids[-1]}{_DRAFT}", folder)


def _validate_export_folder(spark: SparkSession, table: Table, folder: str) -> None:
    export_patterns = [f"{table.name}-[0-9][0-9][0-9][0-9][0-9]*.*"]
    if folders.exists(spark, f"{folder}/{_marker_filename(table)}"):
        export_patterns += [_marker_filename(table), "part-*"]
    export_file_count = sum(
        folders.count_names(spark, folder, pattern) for pattern in export_patterns
    )
    if export_file_count < folders.count_names(spark, folder, "*"):
        raise FileExistsError(
            f"{folder} holds more than an export of {table.name}. Give the export its own folder."
        )


def _marker_filename(table: Table) -> str:
    return f".export-{table.name}"
