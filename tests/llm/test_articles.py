"""All pages were made up for the tests."""

import pytest

from roadledger.llm import articles
from tests.llm.helpers import rows


def page(i, body, menu=3):
    links = "".join(f"<li><a href='/{k}'>Part {k}</a>" for k in range(menu))
    return (f"<!DOCTYPE html><html><head><title>Page {i}</title><style>p {{}}</style></head><body class='no-sidebar'>"
            f"<div id=top><p>Welcome to our site<ul>{links}</ul></div><!-- <p>no --><div class=text>{body}</div>"
            f"<div><p>All rights reserved</div></body></html>")


def paragraphs(i):
    return f"<h1>Title {i}</h1>" + "".join(f"<p>Line {i}.{k} has <b>some</b>\n text" for k in range(1 + i % 3))


def lines(i):
    return "\n".join([f"Title {i}", *(f"Line {i}.{k} has some text" for k in range(1 + i % 3))])


def test_wrapper_has_optional_and_repeated_groups():
    trees = [articles.page_tree(html)[0] for html in (
        "<article><h1>A</h1><div>1</div></article>",
        "<article><h1>B</h1><figure>x</figure><div>1</div><div>2</div></article>",
        "<article><h1>B</h1><div>1</div><section>s</section><address>t</address><section>u</section><address>v</address></article>")]
    pattern = articles.wrapper_of(iter(trees)).pattern()
    assert pattern == "page([article([h1([#])][flow([#])]?[div([#])]+[section([#]) address([#])]*)])"


def test_texts_of_the_template_and_menus_go(spark):
    pages = [(i, f"https://a.example/{i}", page(i, paragraphs(i), menu=3 + i % 4)) for i in range(30)]
    got = articles.extract_articles(spark.createDataFrame(pages, "id int, url string, html string").repartition(4))
    assert got.columns == ["id", "url", "text"]
    assert {r.id: r.text for r in got.collect()} == {i: lines(i) for i in range(30)}


def test_copies_of_one_page_are_no_template(spark):
    pages = [(i, "https://a.example/", "<h1>Same</h1><p>text") for i in range(30)]
    got = articles.extract_articles(spark.createDataFrame(pages, "id int, url string, html string"))
    assert {r.text for r in got.collect()} == {"Same\ntext"}


@pytest.mark.parametrize("html, text", {
    "plain &amp; simple&nbsp;&lt;text&gt; &copy": "plain & simple <text> ©",
    "<p>a<b>b</b>c<br>d\n\t e<p><p>f": "abc d e\nf",
    "<header>Site</header><article><header><h1>T</h1></header><p>x<footer>by</footer></article><p>y": "T\nx",
    "<nav><ul><li>menu<article><p>x</article>": "x",
    "<p>x<div class='side-bar sidebar'>s</div><div id=cookieNotice>c</div><div class=has-sidebar>y</div>": "x\ny",
    "<article><p>x</article><section class=comments><article><p>me too</article></section>": "x",
    "<p>x<form><p>name<input></form><script>if (a < b) '</p>'</script>y<textarea><p></textarea>": "x\ny",
    "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>1<td>2<tr><td>3</table>": "a\nb\nc\n1\n2\n3",
    "a < b and <3 <p title='1 > 0'>ok</p title=it's>!": "a < b and <3\nok\n!",
    "<p>cut of": "cut of", "<script>x": "", "<!-- open": "<!-- open", "": ""}.items())
def test_single_pages(html, text):
    assert articles.article_text(html) == text


def test_odd_and_empty_tables(spark):
    odd = [(1, None, None, "a"), (1, None, None, "a"), (2, "no host", "<p>x", None), (3, "http://B.example", "", "b"),
           (None, "http://b.example/x?y", "<div>" * 3000 + "deep", "c"), (4, "http://b.example", "<p>word " * 50_000, "c")]
    schema = "page_id long, url string, html string, host string"
    got = {(r.page_id, r.host): r.text for r in articles.extract_articles(spark.createDataFrame(odd, schema)).collect()}
    assert got[1, "a"] == got[3, "b"] == "" and got[2, None] == "x" and got[None, "c"] == "deep"
    assert got[4, "c"] == "\n".join(["word"] * 50_000)
    assert rows(articles.extract_articles(spark.createDataFrame([], schema))) == []
    with pytest.raises(ValueError):
        articles.extract_articles(spark.createDataFrame(odd, schema), into="host")
