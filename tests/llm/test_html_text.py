"""Tests for HTML text extraction, using synthetic pages with hand-written expected layouts."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtally.llm.html_text import extract_text, render_visible_text
from jobtally.llm.queries import page_text
from tests.building import make_df, read_rows, values

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  <b>two </b> three<p>four<br>five<div>six</div><div>seven": (
        "Title\n\none two three\n\nfour\nfive\n\nsix\nseven"
    ),
    "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c -->x &amp; y&nbsp;&#65; < z": "x & y A < z",
    "<p hidden>a<p style='color:red; DISPLAY : none'>b<p>c<dialog>d</dialog><template><p>e</template>": "c",
    "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i></div>": "b",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li hidden>e<li>f</ul>g": "* a\n  9. b\n  10. c\n      d\n* f\n\ng",
    "a<pre>x  y\n\n z</pre><blockquote>q</blockquote><dl><dt>t<dd>d": "a\n\nx  y\n\n z\n\n  q\n\nt\n  d",
    "<table><caption>c<td>name<td>n<tr><td>東京都<td>1<br>2<tr><td><td>3</table>": (
        "c\nname    n\n東京都  1\n        2\n        3"
    ),
    "<table>lost<tr><th colspan=2>wide one<th>x<tr><td rowspan=2>a<td>b<td>y<tr><td>c<td>z": (
        "lost\nwide one  x\na  b      y\n   c      z"
    ),
    "<b><p>one</b> two</p></p>three<a title='a>b' href=x>!</a></span>": "one two\n\nthree!",
    "<svg/>a<span style='display:block'>b</span><div style='display:inline'>c</div>d<a href='": "a\nb\ncd",
}
STYLED_HTML = "<div class='x ad'>a</div><div id=n class=x>b</div><nav>c</nav><div class=ad style='display:block'>d</div>"
VISIBLE_TEXT_BY_CSS = {
    ".ad{display:none}": "bcd",
    "@import 'x'; #n, NAV { color: red; DISPLAY: none !important": "ad",
    "div{display:block} .x{display:none}": "cd",
    ".x{display:none} main > .x.ad:not(.y){display:flex}": "acd",
    ".x{display:none} @media (min-width: 9em){#n{display:block}}": "bcd",
    ".x{display:none} main > [id]{display:block}": "abcd",
    "nav{display:none} nav{display:block}": "abcd",
    "@media print{.ad{display:none}} /* nav{display:none} */ p .x{display:none} .AD{display:none}": "abcd",
    ".x:hover{display:none} .ad{display:none;display:block} }} {": "abcd",
}
TAGS = "p b a div ul ol li table tbody tr td caption pre h1 h2 dl dd br select option button".split()


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_layout(page):
    assert render_visible_text(page) == LAYOUT_CASES[page]


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_CSS)
def test_stylesheet_hides_only_unconditionally_hidden_elements(sheet):
    assert (
        render_visible_text(f"{STYLED_HTML}<style>{sheet}</style>").replace("\n", "")
        == VISIBLE_TEXT_BY_CSS[sheet]
    )


@pytest.mark.parametrize(
    "opening", ["<style media=print>", "<template><style>", "<noscript><style>"]
)
def test_ignores_inactive_stylesheet(opening):
    assert render_visible_text(f"<p>a</p>{opening}p{{display:none}}</style>") == "a"


@pytest.mark.parametrize(
    "piece", ["{", "}", "/*", "[", "(", " ", ";", "a,", ".a{display:none}"]
)
def test_tolerates_large_malformed_stylesheet(piece):
    assert (
        render_visible_text(f"<p>a</p><style>{piece * 50_000}{{display:block}}") == "a"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_arbitrary_visible_tags_never_drop_or_duplicate_text(tags):
    page = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_visible_text(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<td colspan=999999999>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_visible_text("<table>" + f"{opening}x" * 1_500).count("x") == 1_500


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>word" * 30_000),
        (4, f"&#{'9' * 5_000};"),
        (None, "<i>a"),
        (None, "<i>a"),
    ]
    pages = make_df(spark, "page_id bigint, html string", rows).withColumn(
        "text", lit(0)
    )
    expected = [
        "",
        "",
        "\n\n".join(["word"] * 30_000),
        "\N{REPLACEMENT CHARACTER}",
        "a",
        "a",
    ]
    assert [
        text for _, text in values(extract_text(pages), "page_id", "text")
    ] == expected
    assert extract_text(pages.limit(0)).collect() == []


def test_preserves_paragraphs_and_strips_markup_in_sample(spark, sample):
    text_by_page_id = dict(values(page_text(spark, sample), "page_id", "text"))
    for page in read_rows(sample, "pages"):
        text = " ".join(text_by_page_id[page["page_id"]].split())
        assert all(
            " ".join(paragraph.split()) in text
            for paragraph in re.findall("<p>([^<&]*)</p>", page["html"] or "")
        )
        assert not re.search(r"</\w+>|margin:0", text)
