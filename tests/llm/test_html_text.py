"""Tests that extracted text matches browser rendering, even for malformed HTML. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from washline.llm.html_text import extract_text, render_page
from washline.llm.jobs import extract_text_job

CASES = {
    "inline": ("a <b>b</b>c\n\t <i> d</i>", "a bc d"),
    "blocks": (
        "<h1>a</h1><p>b</p><div>c</div><div><div>d</div></div>e",
        "a\n\nb\n\nc\nd\ne",
    ),
    "implied paragraph ends": ("<p>a<p><b>b<div>c</div></p>d", "a\n\nb\n\nc\n\nd"),
    "line breaks": ("a<br>b<br><br>c", "a\nb\n\nc"),
    "references": (
        "a&amp;b &lt;p&gt; &copy 1&nbsp;&nbsp;2 &#x41;&#00066; &no; 1 < 2",
        "a&b <p> © 1  2 AB &no; 1 < 2",
    ),
    "head without an end": ("<head><title>t</title><meta charset=x><p>a", "a"),
    "raw text": (
        '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y -->a<textarea><b></textarea>',
        "a\n\n<b>",
    ),
    "bracket in an attribute": ('<a title="x > y" href=z>a</a>', "a"),
    "preformatted": ("a<pre>\n b  c\n\n  <b>d</b></pre>", "a\n\n b  c\n\n  d"),
    "quotation": ("<blockquote><p>a<p>b</blockquote>", "  a\n\n  b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "- a\n  9. b\n  10. c\n      d\n- e",
    ),
    "counting down": (
        "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>",
        "3. a\n2. b\n7. c",
    ),
    "hidden": (
        '<p hidden>x<p style="DISPLAY: none">y<p aria-hidden=true>a<template><p>z</template>',
        "a",
    ),
    "visible again": (
        '<div style="visibility:hidden">x<b style="visibility:visible">a</b></div>',
        "a",
    ),
    "style sheet": (
        "<p class='u v'>x<p id=w>y<p class=m>a<p class=v style='display:block'>b"
        "<style>.v, p#w { display: none } @media print { .m { display: none } }</style>",
        "a\n\nb",
    ),
    "folded": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "table": (
        "<table><caption>c<tr><th>name<th>n<tr><td>ab<td>1<tr><td><td>22</table>",
        "c\nname | n\nab   | 1\n     | 22",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f</table>",
        "a | b    | c\n  | d    | e\nwide one | f",
    ),
    "tall and wide cells": (
        "<table><td>東京<br>a<td>b<br>c</table>",
        "東京 | b\na    | c",
    ),
    "nested table": (
        "<table><tr><td><table><td>a<td>b</table><td>c<tr><td>d<td>e</table>",
        "a | b | c\nd     | e",
    ),
    "text astray in a table": ("<table>a<tr><td>b</td>c</table><td>d", "ac\nb\n\nd"),
    "ends out of order": (
        "<b><p>a</b>b</p><template><table><td>x</template>c",
        "ab\n\nc",
    ),
    "stray and missing ends": ("</div></b>a<div><span>b</div>c<a href='", "a\nb\nc"),
}


@pytest.mark.parametrize("case", CASES)
def test_renders_expected_text(case):
    page, expected = CASES[case]
    assert render_page(page)[1] == expected


TAGS = "p div b a ul ol li dl dd table tbody tr td caption form pre br h1 h2 blockquote select option button".split()


@given(
    st.lists(
        st.sampled_from(
            [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *[None] * 15]
        )
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(parts):
    page = "".join(part or f" w{i} " for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render_page(page)[1])) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<b></p>w ",
        "w &#" + "9" * 50,
        "<td colspan=999999999>w ",
    ],
)
def test_pathological_pages_render_completely_within_time_limit(piece):
    start_time = time.process_time()
    assert render_page("<table><td>" + piece * 5000)[1].count("w") == 5000
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = spark.createDataFrame(
        [(None,), ("",), *[("<title> a &amp;\nb</title>c",)] * 2], "html string"
    )
    assert [row[1:] for row in extract_text(pages_df).collect()] == [
        (None, ""),
        (None, ""),
        ("a & b", "c"),
        ("a & b", "c"),
    ]


def test_sample_extraction_preserves_all_body_words_in_order(spark, sample):
    text_by_page_id = {
        row.page_id: row.text for row in extract_text_job(spark, sample).collect()
    }
    for page in pq.read_table(sample / "pages.parquet").to_pylist():
        stripped = re.sub(
            r"<head>.*?</head>|<[^>]*>?", " ", page["html"], flags=re.DOTALL
        )
        assert (
            re.sub(r"(?m)^- ", "", text_by_page_id[page["page_id"]]).split()
            == html.unescape(stripped).split()
        )
