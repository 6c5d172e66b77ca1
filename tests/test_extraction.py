"""Tests for card and detail extraction. All HTML is synthetic, and much of it is malformed."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pisolake.functions.dates import MONTH_NAMES
from pisolake.operators import markup
from pisolake.operators.extraction import extract_cards
from pisolake.operators.markup import (
    read_detail_page,
    read_next_link,
    read_result_page,
    resolve_link,
)
from pisolake.plans import cards
from pisolake.sources import tables
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import SITE_URL, read_rows, make_result_page

PAGE_URL = f"{SITE_URL}/venta/mataro/pagina-1.htm"
FRAGMENTS = [
    '<div class="item-info-container">',
    "<DIV data-note='a > b' CLASS='wide\titem-info-container'>",
    '<div class="item-info-container-ad">',
    '<section class="item-info-container">',
    '<a class="item-link" href="/inmueble/1/?a=1&amp;b=2">',
    "<a href=../2/ class=item-link>",
    '<a class="item-link" href="">',
    '<a class="item-link icon-arrow-right-after">',
    '<a class="icon-arrow-right-after" href="pagina-2.htm" href="other.htm">',
    '<span class="item-price">',
    '<span class="item-detail">',
    '<span class="item-detail item-price"/>',
    '<p class="ellipsis">',
    "<article>",
    *("</div>", "</A >", "</span>", "</p>", "</article>", "</section>"),
    *("<br>", "<br/>", '<img src="x.jpg" alt="<b>">'),
    '<!-- <span class="item-price">1</span> -->',
    "<script>if (a < b) write('</div><p class=\"ellipsis\">x');</script>",
    *("70 m&sup2;", " a &lt; b ", "1 < 2", "\n", "Matar&oacute;"),
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_malformed_html_parsing_matches_standard_parser(fragments):
    html = FRAGMENTS[0] + "".join(fragments)
    fields = ("href", "title", "price_text", "details", "description")
    expected = brute_force.cards_of(make_result_page(PAGE_URL, html=html))
    next_url = brute_force.find_first_link(
        brute_force.parse_html(html), "a.icon-arrow-right-after", PAGE_URL
    )
    assert read_result_page(PAGE_URL, html) == (
        [tuple(card[name] for name in fields) for card in expected],
        next_url,
    )
    assert read_next_link(PAGE_URL, html) == (next_url,)


def test_splits_text_at_child_elements_and_parses_truncated_page():
    html = (
        '<div class="featured item-info-container">'
        '<a class="item-link" href="/inmueble/7/">Piso</a>'
        '<span class="item-price">100.000<span>€</span></span>'
        '<p class="ellipsis">Sale a  subasta.<br>Segunda línea.</p>'
        '<span class="item-detail">Planta 5ª <small>exterior</small> con ascensor<span cla'
    )
    details = ["Planta 5ª ", " con ascensor"]
    card = (f"{SITE_URL}/inmueble/7/", "Piso", "100.000", details, "Sale a  subasta.")
    assert read_result_page(PAGE_URL, html) == ([card], None)


PATHOLOGICAL_HTML = {
    "deep nesting": "<b>" * 60_000 + "</i>" * 60_000,
    "open quotes": "<a x='" * 60_000,
    "bare brackets": "<" * 200_000,
    "endless script": "<script>" + "</script " * 60_000,
    "endless entity": "&#" + "9" * 5_000 + ";",
}


@pytest.mark.parametrize("filler", PATHOLOGICAL_HTML.values(), ids=PATHOLOGICAL_HTML)
def test_pathological_html_does_not_hang_or_fail(filler):
    html = f'<div class="item-info-container"><p class="ellipsis update-note">x{filler}'
    assert len(read_result_page(PAGE_URL, html)[0]) == 1
    assert read_detail_page(PAGE_URL, html)[-1].startswith("x")


# Examples from RFC 3986, section 5.4, and links that can't be resolved.
@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("g/./h/../i", "http://a/b/c/g/i"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("g//h/?", "http://a/b/c/g//h/?"),
        ("//[::1]:80/g", "http://[::1]:80/g"),
        ("//[broken/g", None),
        ("", None),
        (None, None),
    ],
)
def test_link_resolution_follows_rfc_3986(href, expected):
    assert resolve_link("http://a/b/c/d;p?q", href) == expected


@pytest.mark.parametrize(
    ("base", "expected"),
    [
        ("https://a", "https://a/g?y#s"),
        ("http://u@a:80?q/r", "http://u@a:80/g?y#s"),
        ("HTTP://a/b", "HTTP://a/g?y#s"),
        ("http://[::1]/b", "http://[::1]/g?y#s"),
        ("http://a]/b", None),
        ("/b", None),
        ("", None),
    ],
)
def test_root_relative_link_preserves_base_scheme_and_authority(base, expected):
    assert resolve_link(base, "/g?y#s") == expected


def test_fast_path_skips_entity_decoding_and_url_parsing(monkeypatch):
    for attr_name in ("unescape", "_NAMED_REFERENCE", "_URL"):
        monkeypatch.setattr(markup, attr_name, None)
    html = '<div class="item-info-container"><a class="item-link" href="/inmueble/8/">Piso</a>'
    card = (f"{SITE_URL}/inmueble/8/", "Piso", None, [], "")
    assert read_result_page(PAGE_URL, html) == ([card], None)


def test_extract_cards_handles_null_empty_and_duplicate_pages(spark):
    empty_card = FRAGMENTS[0]
    pages = [
        {**make_result_page(PAGE_URL), "html": html}
        for html in (None, "", empty_card, empty_card)
    ]
    cards_df = extract_cards(spark.createDataFrame(pages, tables.RESULT_PAGES.schema))
    result = cards_df.select("href", "title", "price_text", "details", "description")
    assert result.collect() == [(None, None, None, [], "")] * 2


def test_extract_cards_replaces_invalid_utf8(spark):
    html = '<div class="item-info-container"><a class="item-link">Mataró'.encode(
        "latin-1"
    )
    pages_df = spark.createDataFrame(
        [make_result_page(PAGE_URL)], tables.RESULT_PAGES.schema
    )
    cards_df = extract_cards(pages_df.withColumn("html", lit(html).cast("string")))
    assert cards_df.first().title == "Matar\N{REPLACEMENT CHARACTER}"


def test_cards_match_brute_force(spark, lake):
    pages = read_rows(lake, tables.RESULT_PAGES)
    expected = [
        tuple(card.values()) for page in pages for card in brute_force.cards_of(page)
    ]
    assert_same_rows(cards.extract_cards(spark, lake), expected)


def test_details_match_brute_force(spark, lake):
    details = map(brute_force.details_of, read_rows(lake, tables.DETAIL_PAGES))
    assert_same_rows(
        cards.extract_details(spark, lake), [(*row.values(),)[:-1] for row in details]
    )


def test_update_dates_match_brute_force(spark, lake):
    def parse_update_date(note, fetched_at):
        year = fetched_at.year
        try:
            day, word, month = (
                (note or "").removeprefix("Anuncio actualizado el ").lower().split()
            )
            is_well_formed = word == "de" and re.fullmatch("[0-9]{1,2}", day)
            return (
                date(year, MONTH_NAMES.index(month) + 1, int(day))
                if is_well_formed
                else None
            )
        except ValueError:
            return None

    expected = [
        (
            row["url"],
            row["fetched_at"],
            row["note"],
            parse_update_date(row["note"], row["fetched_at"]),
        )
        for row in map(brute_force.details_of, read_rows(lake, tables.DETAIL_PAGES))
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(cards.parse_update_dates(spark, lake), expected)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        (
            "pagina=2&region=5&currency=eur&copy=1",
            "pagina=2&region=5&currency=eur&copy=1",
        ),
        ("a=1&amp;region=5&#38;b=2&amp;amp;", "a=1&region=5&b=2&amp;"),
        ("a=&copy;&b=&copy&c=&notit;&d=&reg", "a=©&b=©&c=&notit;&d=®"),
    ],
)
def test_entities_in_links_are_decoded_with_html_attribute_rules(written, meant):
    link = f'<a class="item-link icon-arrow-right-after" href="?{written}">'
    html = f'<div class="item-info-container">{link}'
    ((href, *_),), next_url = read_result_page("https://listings.example/", html)
    assert href == next_url == f"https://listings.example/?{meant}"
