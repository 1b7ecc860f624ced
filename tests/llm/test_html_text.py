import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import queries
from spokecast.llm.html_text import extract_text, render_visible_text
from spokecast.operators.frames import create_small_dataframe
from tests.llm import corpus

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div><div>five</div>": (
        "Title\n\none two\n\nthree\n\nfour\nfive"
    ),
    "in<b>li</b>ne <i> and </i> <a href='a>b'>link</a><br>next<br><br>last": (
        "inline and link\nnext\n\nlast"
    ),
    "<pre>\n a  b\n\n\tc\n</pre>d": " a  b\n\n\tc\n\nd",
    "1 < 2 &amp;&lt; &copy &#x41;&nosuch; a&nbsp;b": "1 < 2 &< © A&nosuch; a\xa0b",
    "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<li value=3>f</ol><li>g</ul>h": (
        "- a\n- b\n  c\n  9. d\n  10. e\n  3. f\n- g\n\nh"
    ),
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quote": "term\n  meaning\nnext\n\n  quote",
    "<table><tr><th>name<th>n<tr><td>x<td>10<tr><td>漢字漢<td>2</table>": (
        "name    n\nx       10\n漢字漢  2"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>e</table>": (
        "a  wide cell  z\n   b  c       e\n      d"
    ),
    "<table><tfoot><tr><td>sum<tbody><tr>stray<td>row<tr hidden><td>x<caption>cap</table>": (
        "stray\ncap\nrow\nsum"
    ),
    "<table><tr><td><table><tr><td>a<td>b<tr><td>c</table><td>outer</table>": "a  b  outer\nc",
    "<head><title>x</title><style>p{}</style><script>'</p><p>x'</script>a<!-- <p>x -->": "a",
    "<p hidden>x<p>a<span style='DISPLAY: none !important'>x</span><template><p>x</template>": "a",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b>x</div>": "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>": "a\nb",
    "<div style='display:inline'>a</div>b<span style='display:block'>c</span>": "ab\nc",
    '<svg><title/><desc>x</desc><text>a</text></svg></div></p>b<p class="cut': "a\n\nb",
}


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_renders_expected_layout(html):
    assert render_visible_text(html) == LAYOUT_CASES[html]


TAGS = "p div b a li ul ol dd table caption tbody thead tr td th pre h1 h2 br select option".split()
fragments = st.sampled_from(
    [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + ["word"] * 9
)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(fragments, max_size=40))
def test_preserves_all_text_in_malformed_html(parts):
    numbered_parts = [
        f"w{i}w" if part == "word" else part for i, part in enumerate(parts)
    ]
    html = "".join(numbered_parts)
    assert sorted(re.findall(r"w\d+w", render_visible_text(html))) == sorted(
        re.findall(r"w\d+w", html)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999 rowspan=0>x",
        "<tr><td>x",
        "x<a b='",
    ],
)
def test_output_size_is_bounded_for_pathological_html(unit):
    text = render_visible_text(f"&#{'9' * 5_000};<table>" + unit * 3_000)
    assert len(text) < 3_000 * 500
    assert text.count("x") == (1 if unit.endswith("'") else 3_000)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>word " * 100_000),
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, html string")
    pages = corpus.with_conflicting_columns(pages, "text")
    result = corpus.records(extract_text(pages))
    long_text = "\n\n".join(["word"] * 100_000)
    assert [row["text"] for row in result] == ["", "", "a", "b", "b", long_text]
    corpus.assert_conflicting_columns_preserved(result)
    assert extract_text(pages.limit(0)).collect() == []


class TextCollector(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.text, self._is_hidden = "", False
        self.feed(html + "<i>")
        self.close()

    def handle_starttag(self, tag, attrs):
        self._is_hidden = tag in ("script", "style", "title")
        self.text += "-" * (tag == "li")

    def handle_data(self, data):
        self.text += "" if self._is_hidden else "".join(data.split())


def test_page_texts_match_stdlib_parser_ignoring_whitespace(spark, small_tables):
    report = queries.page_texts(spark, small_tables).collect()
    assert {row.page_id: "".join(row.text.split()) for row in report} == {
        page["page_id"]: TextCollector(page["html"]).text
        for page in corpus.read_table_rows(small_tables, "pages")
    }
