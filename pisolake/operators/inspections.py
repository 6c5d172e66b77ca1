"""Reconcile on-site inspection findings from buyers' agents with advertised statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from pisolake.functions.adverts import DEFAULT_STATUS
from pisolake.operators.listings import stored_status

# Agents label vacant homes explicitly, whereas listings use an empty status. All other values match.
FREE_FINDING = "Libre"


def get_verified_statuses(listings: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each stored listing that has a finding, with the latest one as `found_status`.

    The highest `check_id` breaks timestamp ties. Agents can be wrong, so `n_agreeing` counts how
    many of the listing's `n_findings` match that status. Checks with no finding or for unknown
    listings are ignored, and redelivered checks are deduplicated.
    """
    status = when(col("finding") == FREE_FINDING, DEFAULT_STATUS).otherwise(
        col("finding")
    )
    by_status = (
        checks.dropna(subset="finding")
        .distinct()
        .groupBy("p_id", status.alias("found_status"))
        .agg(
            F.max(struct("checked_at", "check_id")).alias("check"),
            count("*").alias("n_agreeing"),
        )
    )
    by_listing = by_status.groupBy("p_id").agg(
        F.max(struct("check", "found_status", "n_agreeing")).alias("last"),
        F.sum("n_agreeing").alias("n_findings"),
    )
    return listings.join(by_listing, "p_id").select(
        "p_id",
        stored_status().alias("advertised_status"),
        "last.found_status",
        "last.check.checked_at",
        "n_findings",
        "last.n_agreeing",
        (col("last.found_status") != stored_status()).alias("contradicts_advert"),
    )
