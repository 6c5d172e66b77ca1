"""Test jobs that write sequentially to a shared lake, as they do in production."""

import json

import pytest
from pisolake.sources import tables
from pisolake.sources.lake import Lake
from pisolake.streaming.jobs import ingest_pages_stream
from tests.comparison import assert_same_rows
from tests.samples import SITE_URL, make_card, make_result_page

SEARCH_URL = f"{SITE_URL}/venta/"


def make_page_json_line(card, fetched_at="2025-03-01T07:00:00", **overrides):
    return json.dumps(
        make_result_page(SEARCH_URL, [card], fetched_at=fetched_at) | overrides
    )


@pytest.mark.parametrize(("job", "option"), [(ingest_pages_stream, "arrivals")])
def test_malformed_pages_are_quarantined_once(spark, make_lake, tmp_path, job, option):
    # These pages are synthetic and deliberately malformed.
    bad_lines = [
        "{broken",
        make_page_json_line(make_card(8), "never"),
        make_page_json_line(make_card(9), None),
    ]
    lake = make_lake({})
    lines = [
        make_page_json_line(make_card(7)),
        *bad_lines,
        make_page_json_line(make_card(10), url=None),
    ]
    for file_stem in ("first", "again"):
        (tmp_path / f"{file_stem}.json").write_text("\n".join(lines * 2))
        listings_df = job(
            spark, lake, file_format="json", output=lake, **{option: str(tmp_path)}
        )
        assert [row.p_id for row in listings_df.collect()] == [7]
    rejected_df = Lake(spark, lake).read(tables.REFUSED_PAGES)[
        "reject_reason", "source_line"
    ]
    expected = [("unreadable", bad_lines[0]), ("unreadable", bad_lines[1])]
    assert_same_rows(rejected_df, [*expected, ("no_time", None), ("no_url", None)])
