"""Articles come out whole and without the furniture of their pages."""

import pytest

from waitlens.llm.html_template import article_slots, article_text, extract_articles

# Made-up pages.
FURNITURE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="<p>no</p>";</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>no</p> --><aside>More</aside>%s
<form><p>Search</p></form><section id="comments"><p>First!</p></section><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("body,text", [
    ("<article><h1>A  &amp; B</h1><p><b>one<br><p>two\n  three</p></article>", "A & B\none\ntwo three"),
    ("<article><p>a<i>b</i>c &lt;p&gt; &#233;&nbsp;x</article>", "abc <p> é x"),
    ("<article><p>a</p><div class='ad'>buy</div><p>b</p><div class=userComments><p>hm</div></article>", "a\nb"),
    ("<main><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></main>", "x\ny\n1\n2"),
    ("<article><p>kept<span class='share'>Share</span> too", "kept\ntoo"),
    ("<article><header><h1>Title</h1></header><p>2 < 3 and 5 > 4</article>", "Title\n2 < 3 and 5 > 4"),
    ("<article></article>", ""),
    ("<div class='body'><p>plain</p></div>", "plain"),
])
def test_article_text(body, text):
    assert article_text(FURNITURE % body, None) == text


def test_a_host_without_article_elements_gets_its_slot_from_the_template(spark):
    page = ("<html><body><div class='top'>Host {i}</div><div class='content'><p>{t}</p><p>{t}</p></div>"
            "<div class='end'>by {i}</div></body></html>")
    pages = [(i, f"http://h.example/{i}", page.format(i=i, t=f"long text {i} " * 20)) for i in range(6)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    slots = article_slots(frame.selectExpr("'h' as host", "page_id as page", "html")).collect()
    assert [r.slot for r in slots] == ["html > body > div.content"]
    got = {r.page_id: r.text for r in extract_articles(frame).collect()}
    assert got == {i: "\n".join([f"long text {i} " * 19 + f"long text {i}"] * 2) for i in range(6)}


@pytest.mark.parametrize("wrapper", ["<div class='page has-sidebar'>%s</div>", "<div id='with-comments'>%s</div>",
                                     "<form action='/'>%s</form>", "<form><div class='page has-sidebar'>%s</div></form>"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_an_element_around_the_article_is_not_furniture(wrapper, tag):
    text = "what the article says " * 20 + "at last"
    page = (f"<nav>Home</nav><{tag}><p>{text}</p><div class='share'>Share</div></{tag}>"
            "<section id='comments'><article>First!</article></section>")
    assert article_text(f"<html><body>{wrapper % page}<p>by me</p></body></html>", None).split("\n")[0] == text
    if tag != "div":
        assert article_text(f"<html><body>{wrapper % page}<p>by me</p></body></html>", None) == text


@pytest.mark.parametrize("count", [3, 6])
@pytest.mark.parametrize("tag", ["article", "div class='recipe'"])
def test_subheadings_that_all_pages_of_a_host_share_stay(spark, count, tag):
    page = (f"<html><body><{tag}><h1>Dish {{i}}</h1><h2>Ingredients</h2><p>{{i}} eggs and {{i}} onions</p><h2>Method</h2>"
            f"<p>Stir {{i}} times</p></{tag.split()[0]}></body></html>")
    pages = [(i, f"http://h.example/{i}", page.format(i=i)) for i in range(count)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Dish {i}\nIngredients\n{i} eggs and {i} onions\nMethod\nStir {i} times" for i in range(count)}


def test_long_text_of_the_template_does_not_hide_the_article(spark):
    terms = "all rights stay with the owner of this site " * 20
    page = f"<html><body><div class='terms'>{terms}</div><div class='story'><p>Story {{i}}</p></div></body></html>"
    pages = [(i, f"http://h.example/{i}", page.format(i=i)) for i in range(5)]
    pages += [(10 + i, f"http://copies.example/{i}", "<html><body><div class='story'><p>Same</p></div></body></html>") for i in range(3)]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(5)} | {10 + i: "Same" for i in range(3)}


def test_odd_rows(spark):
    rows = [(1, None, None, 5), (2, "not a url", "", 5), (2, "not a url", "", 5), (None, "http://a/", "just text", 5),
            (3, "http://a/", "<div " * 300 + "<p>x" * 3000, 5)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_articles(frame).collect()
    assert len(got) == 5 and {r.text for r in got if r.page_id in (1, 2)} == {""}
    assert [r.n_chars for r in got if r.page_id is None] == [9]
    assert extract_articles(frame.limit(0)).count() == 0
