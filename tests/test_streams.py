"""Test that streams match batch results despite restarts and split, duplicate or reordered input."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from pisolake.streaming import jobs
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    SITE_URL,
    START_TIME,
    make_arrow_table,
    make_card,
    make_listing,
    read_rows,
    make_result_page,
)


class FileStreamHarness:
    """Write files to a source directory and run or restart a streaming job on it."""

    def __init__(self, spark, job, lake, table, base_dir):
        self.spark = spark
        self.job = job
        self.lake = lake
        self.table = table
        self.arrivals = base_dir / "arrivals"
        self.output = str(base_dir / "output")
        self.arrivals.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.arrivals.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.arrivals / f"{file_index}.parquet"
        )

    def run(self):
        paths = {"arrivals": str(self.arrivals), "output": self.output}
        return self.job(self.spark, self.lake, files_per_batch=1, **paths)

    def run_roughly(self, monkeypatch):
        """Stream the table in shuffled, overlapping batches, injecting a crash after one commit."""
        rows = read_rows(self.lake, self.table)
        random.Random(1).shuffle(rows)
        chunk_size = len(rows) // 3
        original_commit = Lake.commit

        def commit_and_crash(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("power cut")

        self.deliver(rows[:chunk_size])
        self.run()
        self.deliver(rows[chunk_size // 2 : 2 * chunk_size])
        with monkeypatch.context() as patch:
            patch.setattr(Lake, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run()
        self.deliver(rows[2 * chunk_size :] + rows[:20])
        return self.run()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_deal_alerts, tables.CARDS),
        (jobs.stream_price_cuts, tables.CARDS),
        (jobs.stream_daily_activity, tables.CARDS),
        (jobs.stream_calculator_demand, tables.CALCULATOR_REQUESTS),
    ],
)
def test_stream_matches_sql_under_fault_injection(
    spark, awkward_lake, tmp_path, monkeypatch, job, table
):
    result_df = FileStreamHarness(
        spark, job, awkward_lake, table, tmp_path
    ).run_roughly(monkeypatch)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, job.__name__, awkward_lake)


def test_small_batches_are_compacted_into_table(
    spark, awkward_lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("pisolake.sources.layers.MIN_REWRITE_ROWS", 1)
    harness = FileStreamHarness(
        spark, jobs.stream_price_cuts, awkward_lake, tables.CARDS, tmp_path
    )
    rows = read_rows(awkward_lake, tables.CARDS)
    for batch_index in range(4):
        harness.deliver(rows[batch_index::4])
    assert_matches_sql(harness.run(), "stream_price_cuts", awkward_lake)
    assert len(Lake(spark, harness.output).locations(tables.PRICE_LEVELS)) == 2


def test_single_listing_batches_do_not_rewrite_base_table(spark, make_lake, tmp_path):
    lake = make_lake({tables.LISTINGS: [make_listing(p_id) for p_id in range(3000)]})
    harness = FileStreamHarness(
        spark, jobs.ingest_pages_stream, lake, tables.RESULT_PAGES, tmp_path
    )
    # The last page is an older record of the first listing, arriving after its row is compacted.
    for p_id, seconds in [*((p_id, 0.75) for p_id in range(20)), (0, 0.25)]:
        card = make_card(p_id, price_text=f"{seconds * 100:.0f}")
        time_offset = timedelta(seconds=seconds)
        harness.deliver(
            [
                make_result_page(
                    f"{SITE_URL}/{p_id}", [card], fetched_at=START_TIME + time_offset
                )
            ]
        )
    assert_same_rows(
        harness.run().groupBy("precio").count(), [(75, 20), (100_000, 2980)]
    )
    files = Path(harness.output).glob(f"{tables.LISTINGS.name}.versions/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) <= 3 * 20
    base, *change_sets = Lake(spark, lake, harness.output).locations(tables.LISTINGS)
    assert base.startswith(lake) and len(change_sets) <= 4


def test_late_page_within_same_second_does_not_overwrite_newer_row(
    spark, empty_lake, tmp_path
):
    harness = FileStreamHarness(
        spark, jobs.ingest_pages_stream, empty_lake, tables.RESULT_PAGES, tmp_path
    )
    for price, seconds in (("90.000", 0.75), ("95.000", 0.25)):
        fetched_at = START_TIME + timedelta(seconds=seconds)
        harness.deliver(
            [
                make_result_page(
                    SITE_URL, [make_card(price_text=price)], fetched_at=fetched_at
                )
            ]
        )
        assert harness.run().select("precio").collect() == [(90_000,)]


def test_price_cut_is_removed_when_price_returns_to_peak(spark, empty_lake, tmp_path):
    harness = FileStreamHarness(
        spark, jobs.stream_price_cuts, empty_lake, tables.CARDS, tmp_path
    )
    cuts = []
    for price, day in (("90.000", 2), ("100.000", 1), ("100.000", 3)):
        harness.deliver(
            [make_card(price_text=price, fetched_at=START_TIME + timedelta(days=day))]
        )
        cuts.append([row.cut for row in harness.run().collect()])
    assert cuts == [[], [10_000], []]


def make_lookup_request(request_id, p_id, requested_at=START_TIME):
    """Build a synthetic request to look up a listing by ID."""
    return dict(
        request_id=request_id, requested_at=requested_at, http_method="GET", p_id=p_id
    )


def test_small_batch_writes_one_file_per_daily_partition(spark, empty_lake, tmp_path):
    job = jobs.stream_calculator_demand
    table = tables.CALCULATOR_REQUESTS
    harness = FileStreamHarness(spark, job, empty_lake, table, tmp_path)
    harness.deliver(
        [
            make_lookup_request(n, n, START_TIME + timedelta(days=n % 3))
            for n in range(120)
        ]
    )
    harness.run()
    files = Path(harness.output).glob(
        f"{tables.DAILY_LOOKUPS.name}.versions/*/*/*.parquet"
    )
    assert [pq.read_metadata(file).num_rows for file in files] == [40, 40, 40]


def test_demand_ignores_empty_batches_and_incomplete_or_duplicate_requests(
    spark, make_lake, tmp_path
):
    lake = make_lake(
        {tables.LISTINGS: [make_listing(1), make_listing(2, poblacion=None)]}
    )
    harness = FileStreamHarness(
        spark, jobs.stream_calculator_demand, lake, tables.CALCULATOR_REQUESTS, tmp_path
    )
    harness.deliver([])
    harness.deliver(
        [
            make_lookup_request(1, 1),
            make_lookup_request(1, 1),
            make_lookup_request(2, None),
            make_lookup_request(3, 1, None),
            make_lookup_request(4, 2),
        ]
    )
    harness.deliver([make_lookup_request(1, 1)])
    assert harness.run().select("requests", "listings").collect() == [(1, 1)] * 7


def test_missing_source_directory_raises(spark, empty_lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_price_cuts(spark, empty_lake, arrivals=str(tmp_path / "missing"))
