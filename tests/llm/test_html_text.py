"""Main text of small pages, with weights learned from pages that mark their article."""

import time

import pytest

from pricelens.llm import html_text

FRAME = ("<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body>"
         "<nav><ul><li><a href='/x'>Home</a></li><li><a href='/y'>News now</a></li></ul></nav>"
         "<div class=\"ad top\">Buy this now</div>{}<div id=comments><p>I liked it a lot, thanks</p></div>"
         "<footer>&copy; all rights</footer></body></html>")
BODY = "<h1>A&amp;B</h1><p>Some  <b>bo</b>ld words\n here<br>and there.</p><p>The end.</p>"
TEXT = "A&B Some bold words here and there. The end."


@pytest.fixture(scope="module")
def weights():
    return html_text.learn_weights([FRAME.format(f"<article>{BODY * n}</article>") for n in (1, 2, 5)])


def test_article_without_furniture(weights):
    assert html_text.main_text(FRAME.format(f"<article>{BODY}</article>"), weights) == TEXT
    assert html_text.main_text(FRAME.format(f"<div>{BODY}</div>"), weights) == TEXT
    inner = BODY.replace("<p>The", "<aside>Read <p>more</p></aside><form><input class=ad>Mail</form><p>The")
    assert html_text.main_text(FRAME.format(f"<article>{inner}</article>"), weights) == TEXT


@pytest.mark.parametrize("page", [
    "<article class='post has-comments'>{}</article>", "<article class=widget>{}</article>",
    "<main id=comments>{}</main>", "<article><div class='content no-sidebar'>{}</div></article>",
    "<article><section id='related-work'>{}</section></article>"])
def test_content_is_kept_whatever_its_layout_names(weights, page):
    assert html_text.main_text(FRAME.format(page.format(BODY)), weights) == TEXT
    framed = FRAME.replace("<body>", "<body class='has-sidebar widget'>")
    assert html_text.main_text(framed.format(f"<div>{BODY}</div>"), weights) == TEXT
    titled = BODY.replace("<h1>", "<h1 class='banner'>")
    assert html_text.main_text(FRAME.format(page.format(titled)), weights) == TEXT


@pytest.mark.parametrize("names", ["class='box ad'", "id=cookie-banner", "class=comment-list", "class=related_posts"])
def test_named_furniture_in_an_article_is_left_out(weights, names):
    inner = BODY.replace("<p>The", f"<div {names}>Read <article><p>more</p></article> here</div><p>The")
    assert html_text.main_text(FRAME.format(f"<article>{inner}</article>"), weights) == TEXT


def test_the_whole_article_is_kept(weights):
    links = "".join(f"<li><a href=/{i}>link number {i} of many</a></li>" for i in range(80))
    listed = " ".join(f"link number {i} of many" for i in range(80))
    for inner, text in [
        ("<p><a>The ministry of finance</a> said so in <a>its yearly report</a></p>",
         "The ministry of finance said so in its yearly report"),
        (f"<p>Thirty words come first.</p><ul>{links}</ul><p>The end.</p>",
         f"Thirty words come first. {listed} The end."),
        ("<p>A <dfn>term</dfn>, un<img src=x>broken</p>", "A term, unbroken"),
    ]:
        assert html_text.main_text(FRAME.format(f"<article>{inner}</article>"), weights) == text
        plain = f"<div>Some plain words before it</div><article>{BODY}{inner}</article><p>and some after it.</p>"
        assert html_text.main_text(FRAME.format(plain), weights) == f"{TEXT} {text}"


@pytest.mark.parametrize("around", ["<div>{}</div>", "<section><div>{}</div></section>", "{}"])
def test_text_after_a_long_advert_is_kept_without_an_article(weights, around):
    advert = f"<div class=ad>{'Buy this now! ' * 60}</div>"
    page = FRAME.format(around.format(f"{BODY * 3}{advert}<p>And <a>this</a> came last.</p>"))
    assert html_text.main_text(page, weights) == f"{TEXT} {TEXT} {TEXT} And this came last."


def test_unmarked_menus_beside_the_text_are_left_out(weights):
    menu = "<ul><li><a href=/a>First shop</a></li><li><a href=/b>Other shop</a></li></ul>"
    assert html_text.main_text(f"<body>{menu}{BODY}{menu}</body>", weights) == TEXT


def test_weights_counted_by_spark_are_those_of_the_pages(spark, weights):
    pages = [FRAME.format(f"<article>{BODY * n}</article>") for n in (1, 2, 5)]
    rows = spark.createDataFrame([*enumerate(pages), (8, None), (9, "<p>x")], "page_id long, html string")
    assert html_text.fit_weights(rows) == weights
    assert html_text.fit_weights(rows.where("page_id > 7"))["word"] > 0


def test_odd_pages(weights):
    for page, text in [(None, ""), ("", ""), ("<p", ""), ("plain words", "plain words"),
                       ("<article>cut &am", "cut &am"), ("<!-- open <p>x", ""), ("<p title='a>b'>x</p>", "x")]:
        assert html_text.main_text(page, weights) == text


def test_unclosed_tags_read_in_linear_time(weights):
    start = time.perf_counter()
    for part in ("<a ", "<a b='", "<script ", "<!-- ", "<div class=ad>", "< "):
        html_text.main_text(part * 100_000, weights)
    assert time.perf_counter() - start < 20
