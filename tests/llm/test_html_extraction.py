"""Round-trip tests that render synthetic articles into page templates and extract them again."""

import html
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pisolake.llm import dom, jobs, tree_matching
from pisolake.llm.corpus import PAGES
from pisolake.llm.html_extraction import extract_main_text
from pisolake.llm.wrappers import Wrapper
from pisolake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import make_dataframe, prose
from tests.samples import read_rows

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
FRAGMENTS = "<p> </p> <div> </div> <li> <a> <nav> <article> x < &#; <!--".split()
NESTED_TAGS_STRATEGY = st.lists(
    st.sampled_from("<div> <div> </div> <ul> </ul> <p> x x".split()), min_size=9
)
BOILERPLATE = prose(random.Random(0), 400)

# Nothing in this template's markup distinguishes the article from the longer surrounding text.
NON_SEMANTIC_TEMPLATE = (
    "<div><p>{boilerplate}</p></div>{optional}<div><div><h1>{title}</h1>{body}"
    "<p>Thank you for reading us.</p></div><div><a href=/>{teaser}</a></div></div>"
    "<div>{boilerplate}</div>"
)
LONG_COMMENTS_TEMPLATE = (
    "<div>{teaser}</div><div><div><h1>{title}</h1><div>{body}</div></div>"
    "<div><div><b>A reader</b><p>{comment}</p></div></div></div>{optional}"
)
DISTANT_HEADLINE_TEMPLATE = (
    "<div><h1>The site</h1></div><div><h1>{title}</h1></div>{optional}<div><a href=/>{teaser}</a>"
    "</div><table><tr><td>{body}</td><td>{boilerplate}</td></tr></table><div>{teaser:.30}</div>"
)
SEMANTIC_TEMPLATE = (
    "<!DOCTYPE html><head><title>{teaser}</title><style>p{{}}</style></head><body class=menu>"
    "<header><h1>{teaser}</h1></header><nav>{teaser}</nav><div id=cookieNotice>{teaser}</div>"
    "<form><div class='layout sidebar-left'><main><article class='post tag-cookies'>"
    "<header><h1>{title}</h1></header><div class=ad>{teaser}</div><div>{body}</div>"
    "<script>'</p>'</script><section id=comments><article><p>{comment}</article></section>"
    "</article></main><aside><article>{comment}</article></aside></div></form>{optional}"
    "<footer>{teaser}"
)


def make_site_pages(template, num_pages, seed=1):
    """Yield (page HTML, expected article text) pairs rendered from the template."""
    rng = random.Random(seed)
    for page_index in range(num_pages):
        title, *lines = (prose(rng, 12) + " <&>" for _ in range(rng.randint(2, 6)))
        page = template.format(
            title=html.escape(title),
            body="".join(
                f"<p>\n{html.escape(line)}" + "</p>" * (page_index % 2)
                for line in lines
            ),
            optional="<table><tr><td>Sale!<td>Today</table>" * (page_index % 3 > 0),
            teaser=prose(rng, 30),
            comment=prose(rng, 300),
            boilerplate=BOILERPLATE,
        )
        yield page, "\n".join([title, *lines])


def extract_main_texts(*pages):
    trees = [dom.parse_html(page) for page in pages]
    wrapper = Wrapper()
    return list(map(wrapper.main_text, trees, list(map(wrapper.add, trees))))


@pytest.mark.parametrize(
    ("template", "count"),
    [
        (NON_SEMANTIC_TEMPLATE, 6),
        (LONG_COMMENTS_TEMPLATE, 12),
        (DISTANT_HEADLINE_TEMPLATE, 12),
        (SEMANTIC_TEMPLATE, 6),
        (SEMANTIC_TEMPLATE, 1),
    ],
    ids=["anonymous", "long comments", "distant headline", "semantic", "one page"],
)
def test_round_trip(template, count):
    pages, articles = zip(*make_site_pages(template, count), strict=True)
    assert extract_main_texts(*pages) == list(articles)


MISLEADING_TEMPLATES = {
    "layout class": "<div class='layout sidebar-left'><div><h1>{title}</h1>{body}</div></div>",
    "plain mark": "<div class=widget><div><h1>{title}</h1>{body}</div></div>",
    "plain mark without h1": "<div class=sidebar><div><h2>{title}</h2>{body}</div></div>",
    "blog of widgets": (
        "<div class=header><h1>The site</h1></div>"
        "<div><div class='widget Blog'><h3>{title}</h3>{body}</div></div>"
        "<div class=sidebar><h3>About</h3><p>{boilerplate}<p>Write to us.<p>Thank you.</div>"
    ),
    "long sidebar": (
        "<form><div><h1>{title}</h1>{body}</div>"
        "<div class=sidebar><h3>More</h3><p>{comment}<p>{teaser}<p>{teaser:.30}</div></form>"
    ),
    "page-wide form": "<form><div><h1>{title}</h1>{body}</div></form><div>{teaser:.40}</div>",
    "form without h1": "<form><div><h2>{title}</h2>{body}</div></form><form>{teaser:.40}</form>",
    "section id": "<article><h1>{title}</h1><section id=social-policy>{body}</section></article>",
    "teaser": "<article>{teaser}</article><div><h1>{title}</h1>{body}</div>",
    "headed teaser": (
        "<article><h1>{teaser:.20}</h1><p>{teaser:.90}</article><div><h2>{title}</h2>{body}</div>"
    ),
    "header": "<div><header><h1>{title}</h1></header>{body}<div class=ad-slot>{teaser}</div></div>",
    "linked heading": "<div><h2><a href=#>{title}</a></h2>{body}<ul><li><a>{teaser}</a></ul></div>",
    "linked headline": "<div><h1><a href=/>{title}</a></h1><div>{body}</div></div>",
    "long promotion": "<div><h1>{title}</h1><div class=promo-box><p>{comment}</div>{body}</div>",
    "headed aside": "<div><h1>{title}</h1>{body}</div><aside><h1>{teaser}</h1>{body}{body}</aside>",
    "headed comments": (
        "<article><h1>{title}</h1>{body}<div id=comments><h1>Comments</h1><p>{comment}</article>"
    ),
    "deep": "<div>" * 3000
    + "<nav>{teaser}</nav><h1>{title}</h1>{body}<footer>{teaser}</footer>",
}


@pytest.mark.parametrize(
    "middle", MISLEADING_TEMPLATES.values(), ids=MISLEADING_TEMPLATES
)
def test_template_slots_override_misleading_markup(middle):
    template = (
        "<nav>{teaser}</nav>{optional}"
        + middle
        + "<div class=comment-list><p>{comment}"
    )
    pages, articles = zip(*make_site_pages(template, 8), strict=True)
    assert extract_main_texts(*pages) == list(articles)


@pytest.mark.parametrize(
    "box", ["<div class=comments>", "<div class=sponsored>", "<aside>"]
)
def test_missing_article_does_not_fall_back_to_comments_ads_or_asides(box):
    pages, _ = zip(*make_site_pages(box + "<h2>{title}</h2>{body}", 8), strict=True)
    assert extract_main_texts(*pages) == [""] * 8


def test_keeps_section_whose_id_matches_its_heading():
    pages, articles = map(
        list, zip(*make_site_pages("<div><h1>{title}</h1>{body}", 8), strict=True)
    )
    pages[3] += "<section id=social-policy><h2>Social policy</h2><p>It changed."
    articles[3] += "\nSocial policy\nIt changed."
    assert extract_main_texts(*pages) == articles


def test_keeps_short_section_next_to_long_section():
    page = f"<header><h1>Title</h1>Lead</header><section><p>{BOILERPLATE}</section><section><p>End"
    assert extract_main_texts(page) == [f"Title\nLead\n{BOILERPLATE}\nEnd"]


def test_selects_first_candidate_on_tie():
    articles = [
        f"<div><h1>{name}</h1><p>{name}1<p>{name}2<p>{name}3</div>" for name in "ba"
    ]
    assert extract_main_texts("".join(articles)) == ["b\nb1\nb2\nb3"]


@settings(deadline=None)
@given(NESTED_TAGS_STRATEGY, NESTED_TAGS_STRATEGY)
def test_tree_matching_size_matches_brute_force(page_tags, template_tags):
    page = dom.parse_html("".join(page_tags))
    template = dom.parse_html("".join(template_tags))
    child_indices, node_mapping = tree_matching.TreeMatcher().match(page, template), {
        page: template
    }
    for node in page.walk(node_mapping.__contains__):
        matched = [child for child in node.children if child in child_indices]
        node_mapping |= {
            child: node_mapping[node].children[child_indices[child]]
            for child in matched
        }
        assert all(child_indices[a] < child_indices[b] for a, b in pairwise(matched))
    assert all(
        node.label == template_node.label
        for node, template_node in node_mapping.items()
    )
    assert (
        len(node_mapping)
        == len(child_indices) + 1
        == brute_force.tree_matching_size(page, template)
    )


def test_template_detection_requires_multiple_pages():
    ((page, article),) = make_site_pages(NON_SEMANTIC_TEMPLATE, 1)
    assert extract_main_texts(page) == [f"{article}\nThank you for reading us."]


@pytest.mark.parametrize("cells", [None, 500], ids=["whole table", "halved table"])
def test_detects_template_after_any_number_of_siblings(cells, monkeypatch):
    if cells:
        monkeypatch.setattr(tree_matching, "_TABLE_CELLS", cells)
    rng, pages, articles = random.Random(3), [], []
    for page_index, num_sections in enumerate([5, 40, 150, 20, 75, 300]):
        tags = ["h1", *["pre"] * (page_index % 2), *["h2", "p"] * num_sections]
        lines = [prose(rng, 6) for _ in tags]
        body = "".join(
            f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines, strict=True)
        )
        pages.append(f"<div>{body}<div>Thank you for reading us.</div></div>")
        articles.append("\n".join(lines))
    assert extract_main_texts(*pages) == articles


def test_near_duplicate_articles_are_not_treated_as_template():
    articles = [f"{BOILERPLATE}\nEdition {edition}" for edition in range(6)]
    pages = ["<article><p>" + article.replace("\n", "<p>") for article in articles]
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<P>un<B>bro</B>ken <i>a</i> <i>b</i><br>c&nbsp;&#x64;<!-- e -->",
            "unbroken a b c d",
        ),
        (
            "<article>a<p>b</p>c<hr>d<ul><li>e<li><a href=x>f</a></ul>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p>a <span class=ad>no</span><button>no</button>b <b hidden>no</b>1 < 2",
            "a b 1 < 2",
        ),
        ("<p>&amp;lt; stays</p><p> </p><p>&amp;lt; stays", "&lt; stays\n&lt; stays"),
        (
            "<p>It rose to <span class=share-price>40 EUR</span> today.",
            "It rose to 40 EUR today.",
        ),
        ("<nav>only a menu</nav><script>never closed <p>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h2>a</h2><p>b</p>" * 3000, "\n".join("ab" * 3000)),
    ],
    ids=lambda value: value[:20],
)
def test_converts_markup_to_text(page, text):
    assert extract_main_texts(page, page + "<p>other")[0] == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    page = "".join(fragments)
    assert all(
        "\n\n" not in text for text in extract_main_texts(page, page[::-1], page + page)
    )


def test_handles_skewed_hosts_and_edge_case_rows(spark, many_partitions):
    cases = [
        *(
            (f"https://Big.example:80/{n}", *pair)
            for n, pair in enumerate(make_site_pages(NON_SEMANTIC_TEMPLATE, 600))
        ),
        *(
            (url, *pair)
            for url, pair in zip(
                [None, "nonsense", "//b"], make_site_pages(SEMANTIC_TEMPLATE, 3)
            )
        ),
        *(("https://c.example/", "<p>the same</p>", "the same") for _ in range(9)),
        ("https://big.example/none", None, ""),
        (None, "", ""),
    ]
    rows = [
        (None, *cases[0]),
        (0, *cases[0]),
        *((n, *case) for n, case in enumerate(cases)),
    ]
    pages_df = make_dataframe(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    result = (
        extract_main_text(pages_df, 20)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in result], [(n, url, text) for n, url, _, text in rows]
    )
    assert max(Counter(row[3] for row in result).values()) < 0.4 * len(rows)


def test_pages_with_null_id_and_url_are_spread_across_partitions(
    spark, many_partitions
):
    pages_df = make_dataframe(
        spark, [{"html": f"<p>{page_index}"} for page_index in range(400)], SCHEMA
    )
    result = (
        extract_main_text(pages_df, 10)
        .selectExpr("text", "spark_partition_id()")
        .collect()
    )
    assert sorted(int(text) for text, _ in result) == list(range(400))
    assert max(
        Counter(partition_id for _, partition_id in result).values()
    ) < 0.4 * len(result)


def test_large_pages_share_one_wrapper_per_cohort(spark):
    script = f"<script>{'0' * 2**20}</script>"
    rows = [
        {
            "page_id": n,
            "url": "//a.example/",
            "html": script * (n % 7 > 0) + page,
            "text": article,
        }
        for n, (page, article) in enumerate(make_site_pages(NON_SEMANTIC_TEMPLATE, 21))
    ]
    rows += rows[:2]
    result_df = extract_main_text(make_dataframe(spark, rows, SCHEMA)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, [(row["page_id"], row["text"]) for row in rows])


def test_handles_empty_input(spark):
    assert extract_main_text(make_dataframe(spark, [], SCHEMA)).collect() == []


def test_job_extracts_article_from_each_page(spark, sample_lake):
    expected = []
    for page in read_rows(sample_lake, PAGES):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_lake), expected)
    article_to_div_expr = "replace(html, 'article>', 'div>') AS html"
    pages_df = (
        Lake(spark, sample_lake)
        .read(PAGES)
        .selectExpr("page_id", "url", article_to_div_expr)
    )
    assert_same_rows(extract_main_text(pages_df), [row[:3] for row in expected])
