"""All sites and pages here are made up for the tests."""

import html
import re

import pytest
from pyspark.sql.functions import col, lit

from pitlens.llm import html_extraction, jobs
from pitlens.llm.html_extraction import extract_main_text, extract_host, learn_templates
from tests.llm.texts import query_corpus, generate_text
from tests.support.compare import values

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    extracted_df = extract_main_text(pages_df, learn_templates(pages_df))
    return [text for _, text in values(extracted_df, "page_id", "text")]


def test_extracts_full_article_text_from_sample_pages(spark, small_corpus):
    expected = []
    for page in query_corpus(small_corpus, "FROM pages ORDER BY page_id"):
        article = re.search("(?s)<article>.*</article>", page["html"])[0]
        blocks = (re.sub("<.*?>", "", block) for block in article.split("<p>"))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = jobs.page_texts(spark, small_corpus)
    assert values(result_df, "page_id", "url", "text", "n_chars") == expected


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_removes_unlabelled_template_only_on_its_own_host(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(html_extraction, "_MAX_BROADCAST_HASHES", broadcast_limit)

    def make_page(page_id: int) -> str:
        offer = '<div class="q7"><p>Spring sale</p></div>' * (page_id < 3)
        quote = "<p>A well-known saying.</p>" * (page_id < 6)
        story = f"<div><p>Story {page_id}</p>{quote}<p>Tell your friends!</p></div>"
        return f'<table id="t{page_id}"><tr><td>Acme News<td>Since 1901</table>{offer}{story}'

    pages = [
        (f"https://ACME.example:8080/{page_id}", make_page(page_id))
        for page_id in range(10)
    ]
    texts = extract_page_texts(
        spark, [*pages, ("https://other.example/", make_page(9)), (None, make_page(9))]
    )
    assert texts[:10] == [
        f"Story {n}" + "\nA well-known saying." * (n < 6) for n in range(10)
    ]
    assert texts[10:] == ["Acme News\nSince 1901\nStory 9\nTell your friends!"] * 2


def test_duplicated_article_is_not_treated_as_template(spark):
    duplicates = [
        f'<div class="ad">Offer {n}</div><section><p>Scoop</p></section>'
        for n in range(20)
    ]
    pages = [
        ("http://a.example/", markup)
        for markup in [*duplicates, *duplicates, "<p>Other</p>"]
    ]
    assert extract_page_texts(spark, pages) == ["Scoop"] * 40 + ["Other"]


def test_extracts_main_text_using_markup_heuristics_only(spark):
    long_text = generate_text(200_000, "long")
    cases = {
        None: "",
        "": "",
        "just\n text": "just text",
        "<P>a &lt;b&gt; &amp;amp; &#233;&nbsp;x<b>y</b>z<br>1 < 2": "a <b> &amp; é xyz\n1 < 2",
        '<title>t</title><script>s="</p>"</SCRIPT ><p title="a>b">x<!-- <p>no --> y': "x y",
        "<ul><li>a<li>b<ul><li>c</ul></ul></div>d<style>open": "a\nb\nc\nd",
        "<header>h</header><nav>n</nav>text<form>f</form><aside>s</aside><footer>f": "text",
        '<div id="cookieNotice">c</div><p>text<div class="x user-comments"><p>first!': "text",
        '<p hidden>h<p style="display: none">d<p class="download shadow">text': "text",
        '<p><a href="/">Home</a> | <a href="/b">Blog</a><p>See <a href="/c">it</a>!': "See it!",
        '<form class="sidebar-left"><h1>Title</h1><p>text</p></form>': "Title\ntext",
        '<div class="page-with-sidebar"><article class="tag-cookies">Recipe</article>': "Recipe",
        "out<main>near<article><header>Title</header>text<footer>f</article>": "Title\ntext",
        '<div class="fixed-header"><nav>unclosed<article><h1>Title</h1>text': "Title\ntext",
        "<article>teaser</article><article>the real story</article>": "the real story",
        "<div>" * 20_000 + "deep" + "</p>" * 20_000: "deep",
        "x" + '<a b="' * 20_000: "x",
        f"<p>{long_text}": long_text,
    }
    assert extract_page_texts(spark, [(None, markup) for markup in cases]) == list(
        cases.values()
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTP://user:pw@A.example:80/x?y=//b": "a.example",
        "//a.example#top": "a.example",
        "https://[::1]:8/": "[::1]",
        "/path//x": None,
        "not a url %": None,
    }
    urls_df = spark.createDataFrame(zip(expected_hosts), "url string")
    assert (
        dict(values(urls_df.withColumn("host", extract_host(col("url"))), "*"))
        == expected_hosts
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages_df = spark.createDataFrame([(None, "http://a.example", "<p>𝄞é")], PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "template_0", "text"], lit("mine"))
    )
    result_df = extract_main_text(pages_df, learn_templates(pages_df))
    assert values(result_df, "host", "template_0", "text", "n_chars") == [
        ("mine", "mine", "𝄞é", 2)
    ]
    assert extract_page_texts(spark, []) == []
