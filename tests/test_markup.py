"""Test parsing of malformed HTML. All markup here is synthetic and intentionally invalid."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledeline.operators.markup import scan_page
from tests import awkward, page_model


def anchors(source: str | bytes) -> list[tuple]:
    return scan_page(
        source.encode() if isinstance(source, str) else source, "box", "+7"
    )[0]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<A HREF=x>One</A><a name=y></a><a href>z</a>",
            [("x", "One"), (None, ""), ("", "z")],
        ),
        ("<a href = 'x' href=y\ntitle='a>b'> A <b>B</b>\r\n</a>", [("x", " A B\r\n")]),
        ("<a href=x>One<a href=y>Two", [("x", "One"), ("y", "Two")]),
        ("<b><a href=x>One</b> rest</a>", [("x", "One")]),
        ("<a href=x>One</i></br> more<br>still</a>", [("x", "One morestill")]),
        (
            "<a href=x><b>One<a href=y>Two</b>Three</a>",
            [("x", "One"), ("y", "TwoThree")],
        ),
        (
            "<script>'<a href=x>'</SCRIPT ><style><a href=y></style><noscript><a href=z>n</a>",
            [("z", "n")],
        ),
        ("<a href=x>A<script>var b</script><!-- c -->D</a>", [("x", "AD")]),
        (
            "<!-- <a href=x> --!><a href=y>1</a><!doctype <a href=z></html><a href=w>2</a>",
            [("y", "1"), ("w", "2")],
        ),
        ('<a href=x>One</a><a href="cut > off', [("x", "One")]),
        ("<a href=x>One<!-- never closed <a href=y>", [("x", "One")]),
        (
            "<a href='?a&copy=2&amp;b'>&lt;&copy &notit;&#x41;&#66;&amp;lt;</a>",
            [("?a&copy=2&b", "<&copy &notit;AB&lt;")],
        ),
        ("<a href=/x/?a=b>1 < 2 <3</a>", [("/x/?a=b", "1 < 2 <3")]),
        ("<abbr href=x>no</abbr><scripted><a href=it's>y</a>", [("it's", "y")]),
        (b"<a href=\xff>caf\xe9</a>", [("\ufffd", "caf\ufffd")]),
        ("", []),
    ],
)
def test_anchor_parsing_rules(source, expected):
    assert [(href, text) for _, href, text, *_ in anchors(source)] == expected


def test_equivalent_anchors_share_a_markup_id():
    source = """<a href=x class=k><b>T</b></a><A CLASS='k' HREF="x"><B>&#84;</B></A>
                <a href=x><b>T</b></a><a href=x class=k><i>T</i></a><a href=x class=k><b></b>T</a>
                <a href=y>One two</a><a href=y>One</p> two</a>"""
    assert [markup_id for *_, markup_id, _ in anchors(source)] == [0, 0, 2, 3, 4, 5, 5]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(awkward.MARKUP), max_size=25))
def test_anchors_match_reference_parser(fragments):
    source = "".join(fragments)
    expected = [
        (anchor.pos, anchor.href, anchor.text)
        for anchor in page_model.parse(source).all("a")
    ]
    assert [anchor[:3] for anchor in anchors(source)] == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-=\"' &#;aA9x",
                "<a ",
                "&#xD800;",
                "&#99999999999;",
                "<font size=+7>",
            ]
        )
    ),
    st.binary(),
)
def test_scanner_handles_arbitrary_input(fragments, random_bytes):
    for _, _, text, *_ in anchors("".join(fragments).encode() + random_bytes):
        text.encode()


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a x='", "<!--", "<script>", "<", "<a href=x>y", "<p></q>", "<script "],
)
def test_pathological_input_is_parsed_in_linear_time(piece):
    start_time = time.perf_counter()
    anchors(piece * 100_000)
    assert time.perf_counter() - start_time < 20


def test_long_tags_do_not_leak_memory_across_pages():
    tracemalloc.start()
    try:
        for i in range(400):
            image = f"data:image/png;base64,{i}{'A' * 50_000}"
            assert anchors(f'<a href=x><img src="{image}"></a>') == [
                (0, "x", "", 0, image)
            ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8_000_000
