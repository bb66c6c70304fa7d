"""Tests for HTML text extraction. All snippets, including the malformed ones, are synthetic."""

from html import unescape

from shelfcast.functions import markup


def test_degree_sign_fast_path_does_not_affect_other_entities(spark):
    snippets = [
        "55&#176;",
        "4&nbsp;&deg;",
        "&amp;deg;",
        "&#49&#176;7",
        "&no&deg;t;",
        "&&deg;&#176",
    ]
    df = spark.createDataFrame([(snippet,) for snippet in snippets], ["html"])
    actual = df.select(
        markup.extract_text(df.html), markup._split_on_entities(df.html)
    ).collect()
    assert [text for text, _ in actual] == [
        " ".join(unescape(snippet).split()) for snippet in snippets
    ]
    assert [len(segments) for _, segments in actual[:3]] == [1, 1, 2]
