"""Tests for lake versioning, upserts, compaction and file formats."""

import csv
import math
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from pisolake.scaling import probes
from pisolake.sources import folders, layers, tables
from pisolake.sources.lake import ConcurrentWriteError, Lake
from pisolake.sources.scratch import CHECKPOINT_SETTING, scratch_path
from pisolake.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.samples import DST_GAP_TIMESTAMP, EDGE_CASE_TEXTS, make_listing

COUNTS = Table("counts", "id bigint, n bigint", key=("id",))
TOTALS = Table("totals", "id bigint, n bigint", key=("id",))


def make_counts_df(spark, start, end, n):
    return spark.range(start, end, numPartitions=1).withColumn(
        "n", lit(n).cast("bigint")
    )


def test_failed_commit_never_exposes_partial_writes(spark, tmp_path):
    path = str(tmp_path)
    Lake(spark, path, path).commit({COUNTS: make_counts_df(spark, 0, 1, 1)})
    failing_df = make_counts_df(spark, 0, 1, raise_error(lit("disk full")))
    with pytest.raises(Exception, match="disk full"):
        Lake(spark, path, path).commit(
            {COUNTS: make_counts_df(spark, 0, 1, 2), TOTALS: failing_df}
        )
    Lake(spark, path, path).commit({TOTALS: make_counts_df(spark, 0, 1, 3)})
    assert Lake(spark, path).read(COUNTS).collect() == [(0, 1)]


def test_open_lake_reads_snapshot_and_rejects_conflicting_writes(spark, tmp_path):
    path = str(tmp_path)
    Lake(spark, path, path).commit({COUNTS: make_counts_df(spark, 0, 1, 1)})
    stale_lake = Lake(spark, path, path)
    Lake(spark, path, path).commit({COUNTS: make_counts_df(spark, 0, 1, 2)})
    assert stale_lake.read(COUNTS).collect() == [(0, 1)]
    with pytest.raises(ConcurrentWriteError):
        stale_lake.commit({COUNTS: make_counts_df(spark, 0, 1, 3)})
    stale_lake.commit({TOTALS: make_counts_df(spark, 0, 1, 4)})
    assert Lake(spark, path).read(COUNTS).collect() == [(0, 2)]


@pytest.mark.parametrize("rival_table", [COUNTS, TOTALS])
def test_concurrent_write_between_conflict_check_and_commit_is_not_lost(
    spark, tmp_path, monkeypatch, rival_table
):
    path = str(tmp_path)
    original_claim = folders.claim

    def claim_after_concurrent_commit(*args):
        monkeypatch.undo()
        Lake(spark, path, path).commit({rival_table: make_counts_df(spark, 0, 1, 1)})
        return original_claim(*args)

    monkeypatch.setattr(folders, "claim", claim_after_concurrent_commit)
    with (
        pytest.raises(ConcurrentWriteError) if rival_table is COUNTS else nullcontext()
    ):
        assert Lake(spark, path, path).publish(
            COUNTS, make_counts_df(spark, 0, 1, 2)
        ).first() == (0, 2)
    assert Lake(spark, path).read(rival_table).collect() == [(0, 1)]


def test_crash_after_claim_does_not_block_next_commit(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    original_claim = folders.claim

    def claim_then_crash(*args):
        original_claim(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "claim", claim_then_crash)
        Lake(spark, path, path).commit({COUNTS: make_counts_df(spark, 0, 1, 1)})
    Lake(spark, path, path).commit({TOTALS: make_counts_df(spark, 0, 1, 2)})
    assert [Lake(spark, path).read(table).first() for table in (COUNTS, TOTALS)] == [
        (0, 1),
        (0, 2),
    ]


def test_upserts_replace_rows_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "MIN_REWRITE_ROWS", 15)
    lake = Lake(spark, str(tmp_path), str(tmp_path))
    expected = {}
    layer_counts = []
    for step in range(12):
        lake.commit(upsert={COUNTS: make_counts_df(spark, step, step + 3, step)})
        expected |= dict.fromkeys(range(step, step + 3), step)
        layer_counts.append(len(lake.locations(COUNTS)))
        assert_same_rows(Lake(spark, str(tmp_path)).read(COUNTS), expected.items())
    assert layer_counts == [1, 2, 3, 4, 2, 3, 4, 5, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "batches",
    [
        [1] * 5000,
        [0, 900, 1] * 1000,
        [*range(2000, 0, -1)],
        [2 ** (n % 17) for n in range(2000)],
    ],
    ids=["even", "alternating", "shrinking", "waves"],
)
def test_compaction_write_amplification_is_logarithmic(batches):
    sizes = [1_000_000]
    rows_written = 0
    max_layers = 0
    for batch_size in batches:
        num_retained = len(sizes) - layers.count_layers_to_compact(
            range(len(sizes)), sizes.__getitem__
        )
        sizes[num_retained:] = [batch_size + sum(sizes[num_retained:])]
        rows_written = rows_written + sizes[-1]
        max_layers = max(max_layers, len(sizes))
    assert rows_written <= math.log2(len(batches)) * sum(batches)
    assert max_layers <= 2 * math.log2(len(batches))


def test_compaction_in_separate_output_does_not_hide_source_rows(spark, tmp_path):
    path = str(tmp_path / "lake")
    output = str(tmp_path / "apart")
    for key, target in enumerate([path] * 3 + [output] * 2 + [path]):
        Lake(spark, path, target).commit(
            upsert={COUNTS: make_counts_df(spark, key, key + 1, 1)}
        )
    assert_same_rows(
        Lake(spark, path, output).read(COUNTS), [(key, 1) for key in range(6)]
    )


def test_upsert_keys_above_threshold_are_not_broadcast(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(probes, "MAX_BROADCAST_KEYS", 5)
    lake = Lake(spark, str(tmp_path), str(tmp_path))
    uses_broadcast = []
    for step in range(3):
        lake.commit(upsert={COUNTS: make_counts_df(spark, 0, 4, step)})
        lake.read(COUNTS).explain()
        uses_broadcast.append("Broadcast" in capsys.readouterr().out)
    assert uses_broadcast == [False, True, False]


def test_small_key_lookup_skips_files_without_matches(spark, tmp_path):
    table = Table("probed", "id bigint, n bigint", key=("id",), probed_by=("id",))
    # Every file spans nearly the full ID range, so min/max statistics cannot prune any of them.
    stored_df = Lake(spark, str(tmp_path)).publish(
        table, make_counts_df(spark, 0, 80_000, 1).repartition(8)
    )
    keys_df = spark.createDataFrame(
        [(n,) for n in (40_000, None, *range(-50, 0))], "id bigint"
    )
    matched_df = probes.filter_by_keys(stored_df, keys_df)
    assert matched_df.collect() == [(40_000, 1)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 10_000


def test_dry_run_writes_only_to_checkpoint_directory(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert lake.publish(COUNTS, make_counts_df(spark, 0, 2, 1)).count() == 2
    assert not list(tmp_path.iterdir())
    assert spark.conf.get(CHECKPOINT_SETTING) in lake.output
    assert scratch_path(spark, "lake") != lake.output
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path)).read(COUNTS)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(spark, make_lake, file_format):
    texts = [
        *EDGE_CASE_TEXTS,
        *(a + b for a in EDGE_CASE_TEXTS[:-1] for b in EDGE_CASE_TEXTS[:-1]),
    ]
    rows = [
        make_listing(p_id, nombre=text, estatus=text, fecha_crawl=DST_GAP_TIMESTAMP)
        for p_id, text in enumerate(texts)
    ]
    lake = Lake(spark, make_lake({tables.LISTINGS: rows}))
    reloaded_df = lake.publish(
        tables.LISTINGS.stored_as(file_format), lake.read(tables.LISTINGS)
    )
    assert_same_rows(reloaded_df, [tuple(row.values()) for row in rows])


def test_csv_output_is_readable_by_standard_parser(spark, make_lake):
    rows = [
        make_listing(p_id, nombre=text) for p_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    path = make_lake({tables.LISTINGS: rows})
    table = tables.LISTINGS.stored_as("csv")
    lake = Lake(spark, path, path)
    lake.publish(table, lake.read(tables.LISTINGS))
    (csv_path,) = Path(*lake.locations(table)).glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        names = [row["nombre"] for row in csv.DictReader(csv_file, strict=True)]
    assert names == [text or "" for text in EDGE_CASE_TEXTS]
