"""Column expressions that extract listing ids from URLs and match their hosts."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    split_part,
    substring_index,
)

from pisolake.functions.text import extract_integer, to_integer

PORTAL_HOST = "listings.example"


def extract_last_segment_id(url: Column) -> Column:
    """Extract the listing id from the last segment of a card URL, ignoring trailing slashes."""
    return to_integer(substring_index(btrim(url, lit("/")), "/", -1))


def extract_second_last_segment_id(url: Column) -> Column:
    """Extract the id from the segment before the last slash, which handles `/123/?page=2`."""
    return to_integer(split_part(url, lit("/"), lit(-2)))


def extract_detail_page_id(url: Column, host: str = PORTAL_HOST) -> Column:
    """Extract the nine-digit id from a detail page URL on `host`, or null for any other URL."""
    pattern = (
        rf"\Ahttps://{re.escape(host)}/inmueble/([0-9]{{9}})/[^\n\r\u2028\u2029]*+\z"
    )
    return extract_integer(url, pattern)


def matches_any_domain(url: Column, domains: Sequence[str]) -> Column:
    """Check whether an HTTP(S) URL's host is one of `domains` or a subdomain of one."""
    # `parse_url` rejects characters that browsers accept, such as a space in the path.
    host = regexp_extract(url, r"(?i)\Ahttps?://(?:[^/?#]*@)?([^/?#:]*)", 1)
    domain_pattern = "|".join(re.escape(domain) for domain in domains)
    return host.rlike(rf"(?i)(?:\A|\.)(?=.)(?:{domain_pattern})\z")
