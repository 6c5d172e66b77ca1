"""Tests comparing inspection findings with advertised statuses, using hand-computed results."""

from datetime import datetime

from pisolake.plans import market
from pisolake.sources import tables
from tests.comparison import assert_same_rows
from tests.samples import make_listing

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


def test_returns_latest_finding_with_supporting_check_count(spark, make_lake):
    listings = [
        make_listing(1),
        make_listing(2, estatus=None),
        make_listing(3, estatus="Subasta"),
        make_listing(4),
    ]
    checks = [
        # Checks are ordered by timestamp before ID, and redelivered checks are deduplicated.
        (9, 1, MONDAY, "Libre"),
        (1, 1, MONDAY, "Ocupado"),
        (2, 1, TUESDAY, "Ocupado"),
        (2, 1, TUESDAY, "Ocupado"),
        # An inconclusive (null) finding does not overwrite the previous one.
        (3, 2, MONDAY, "Libre"),
        (4, 2, TUESDAY, None),
        # The check ID breaks timestamp ties.
        (5, 3, MONDAY, "Subasta"),
        (6, 3, MONDAY, "Libre"),
        # Listings with only null findings and checks with no matching listing are excluded.
        (7, 4, MONDAY, None),
        (8, 99, MONDAY, "Ocupado"),
    ]
    rows = [
        dict(zip(tables.STATUS_CHECKS.columns, check, strict=True)) for check in checks
    ]
    lake = make_lake({tables.LISTINGS: listings, tables.STATUS_CHECKS: rows})
    assert_same_rows(
        market.verified_statuses(spark, lake),
        [
            (1, "", "Ocupado", TUESDAY, 3, 2, True),
            (2, "", "", MONDAY, 1, 1, False),
            (3, "Subasta", "", MONDAY, 2, 1, True),
        ],
    )
