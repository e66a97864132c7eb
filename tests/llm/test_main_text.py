"""All pages in this file are synthetic test data. Some are intentionally malformed."""

import html
import re

import pytest

from playtally.llm import page_templates, queries
from playtally.llm.main_text import extract_main_text, extract_article_text
from playtally.llm.page_outline import parse_outline
from tests.llm.corpora import make_dataframe, prose, read_sample_rows, normalize_rows

SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(page_number):
    """Return a page with non-semantic markup and its article text. On page 0 the teaser is longer than the article."""
    lines = [
        prose(3, page_number),
        *(
            prose(80 if page_number else 4, 10 * page_number + n)
            for n in range(1 + page_number % 3)
        ),
    ]
    paragraphs = "".join(f"<p>{line}" for line in lines[1:])
    page = (
        '<body><div class="a">The Daily Example, since 1901</div><div class="b">'
        f'<div class="c"><h2>{lines[0]}</h2>{paragraphs}<div class="d">Tell a friend about this story</div></div>'
        f'<div class="e">{prose(25, 900 + page_number)}</div></div><div class="f">All rights reserved</div></body>'
    )
    return page, "\n".join(lines)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "plain &amp; <b>sim</b>ple\n text &#x41;&lt;p&gt; 1 < 2",
            "plain & simple text A<p> 1 < 2",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>x --><p>a<br>b<p>c",
            "a\nb\nc",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>a</p><footer>f</footer></article>",
            "T\na",
        ),
        (
            "<main><p>a</p><div class='cookieNotice'>n</div><form>f</form><p hidden>h<p title='a > b'>b</main>",
            "a\nb",
        ),
        (
            "<article><h1>T</h1></article><div id=comments><article><p>"
            + "long comment " * 50,
            "T",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>body text</p></div><aside>s</aside></form>",
            "T\nbody text",
        ),
        (
            "<p>a <a href=x>link</a><ul><li>one<li>two<li><a href=y>menu entry</a></ul>",
            "a link\none\ntwo",
        ),
        ("<nav>only furniture</nav>", ""),
        ("<p>a</div></p></p><p>b<script>never closed <p>c", "a\nb"),
    ],
)
def test_extracts_article_text_without_template(page, text):
    assert extract_article_text(parse_outline(page), {}) == text


@pytest.mark.parametrize(
    "piece", ["<div>", '<a b="', "<!--", "<", "</p>", "<a ='", "&"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    assert extract_article_text(
        parse_outline(f"<p>kept</p>{piece * 50_000}"), {}
    ).startswith("kept")


@pytest.mark.parametrize("broadcast_tokens", [10**6, 0])
def test_inferred_template_extracts_article_from_non_semantic_markup(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(page_templates, "BROADCAST_TOKENS", broadcast_tokens)
    assert (
        extract_article_text(parse_outline(make_non_semantic_page(0)[0]), {})
        != make_non_semantic_page(0)[1]
    )
    mirrored_page = "<div class=ad>{}</div><div><h2>Same</h2><p>One article at many addresses</p></div>"
    signed_page = "<article><p>{}</p><p>Yours truly</p></article>"
    cases = [
        *(
            (n, f"http://news.example/{n}", *make_non_semantic_page(n))
            for n in range(12)
        ),
        *(
            (
                20 + n,
                "http://mirror.example/",
                mirrored_page.format(n),
                "Same\nOne article at many addresses",
            )
            for n in range(6)
        ),
        *(
            (30 + n, "http://blog.example/", signed_page.format(n), f"{n}\nYours truly")
            for n in range(6)
        ),
        *[(None, None, None, ""), (40, "http://news.example/", "", "")],
        *[(41, None, "<p>a", "a")] * 2,
        (42, "?", "<div>" * 5000 + prose(50_000, 1), prose(50_000, 1)),
    ]
    actual = extract_main_text(make_dataframe(spark, cases, SCHEMA)).collect()
    assert normalize_rows(actual) == normalize_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_infer_templates_nests_equivalence_classes_and_rejects_inconsistent_order(
    spark,
):
    swapped_layouts = ["<h2>{}</h2><h3>x</h3>", "<h3>x</h3><h2>{}</h2>"]
    rows = [(n, "http://news.example/", make_non_semantic_page(n)[0]) for n in range(9)]
    rows += [
        (n, "http://muddle.example/", swapped_layouts[n % 2].format(n))
        for n in range(9)
    ]
    classes = page_templates.infer_templates(
        make_dataframe(spark, rows, SCHEMA)
    ).collect()
    paragraph, layout = sorted(classes, key=lambda row: len(row.tokens))
    assert (len(paragraph.tokens), len(layout.tokens), layout.slot) == (2, 19, 0)
    assert paragraph.slot == layout.tokens[7].token


def test_empty_input(spark):
    assert extract_main_text(make_dataframe(spark, [], SCHEMA)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, large_dir):
    def extract_reference_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    rows = read_sample_rows(large_dir, "pages", "page_id", "url", "html")
    expected = (
        (page_id, url, extract_reference_text(page), len(extract_reference_text(page)))
        for page_id, url, page in rows
    )
    assert normalize_rows(
        queries.page_texts(spark, large_dir).collect()
    ) == normalize_rows(expected)
