"""Main text of made-up pages of two sites."""

from __future__ import annotations

import pytest

from blotter.llm.page_text import extract_main_text, main_text, read_page

ARTICLE = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
           "<div class=\"ad\">Buy</div>{open}<h1>Head {n}</h1><p>One <b>t</b>wo &amp; three.<br><p>Fo\n  ur"
           "<!-- no --><script>var x = '</p>' + {n};</script><aside>See also</aside>"
           "<div class='comments'>First!</div>{close}<footer>&copy; site</footer></body></html>")


def test_articles_without_their_surroundings(spark):
    rows = []
    for n in range(6):
        site, marks = (("a.example", ("<article>", "</article>")), ("b.example", ("<div id=text>", "</div>")))[n % 2]
        page = ARTICLE.replace("{open}", marks[0]).replace("{close}", marks[1]).replace("{n}", str(n))
        rows.append((n, f"https://{site}/{n}", page, "x"))
    rows += [(6, "https://a.example/6", None, "x"), (7, None, "", "x"), (8, None, "plain &lt;text", "x"),
             (9, "nohost", "<p>" + "long " * 100_000, "x"), (9, "nohost", "<p>a</p><p>b", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, token string")
    found = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert found == [*((n, f"Head {n} One two & three. Fo ur") for n in range(6)),
                     (6, ""), (7, ""), (8, "plain <text"), (9, "a b"), (9, ("long " * 100_000).strip())]


def test_all_parts_of_an_article_stay(spark):
    pages = [(f"https://a.example/{n}", "<body><p>Our site</p><article><h1>Head {0}</h1><div class=lead>Lead {0} is the "
              "longest part of it all</div><div class=rest>Rest {0}</div></article></body>".format(n)) for n in range(4)]
    found = extract_main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.text for r in found) == [
        f"Head {n} Lead {n} is the longest part of it all Rest {n}" for n in range(4)]


@pytest.mark.parametrize("page", [
    "<html class=navbar-fixed><body><nav>Home</nav>{}</body></html>",
    "<main class='has-sidebar'>{}<div class=sidebar>More</div></main>",
    "<form action=/><div class=menu>Home</div>{}</form>",
    "<head><title>T</title><body>{}",
    "<div class=related><article>Other</article></div><form>{}</form>",
    "<article>{}</article><div class=comments>" + "First! " * 50 + "</div>"])
def test_names_do_not_hide_an_article(page):
    text = "The whole article, which is most of the page."
    assert main_text(read_page(page.replace("{}", f"<p>{text}</p>")), set()) == text


def test_repeated_blocks_go_under_any_name(spark):
    page = ("<body><article><h2>Summary</h2><p>Text {0}</p><div class=legal>All rights reserved</div></article>"
            "<ul class=recommended><li>Best of<li>Last week</ul></body>")
    rows = [(f"https://a.example/{n}", page.format(n // 2)) for n in range(8)]
    rows += [(f"https://b.example/{n}", page.format("copied")) for n in range(5)]
    found = extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in found if "a.example" in r.url) == [f"Summary Text {n // 2}" for n in range(8)]
    assert all("Text copied" in r.text for r in found if "b.example" in r.url)


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_names_and_drawings_inside_an_article_hide_nothing_else():
    # Made-up page parts.
    assert [b.text for b in read_page("<p>Before <svg/> after.</p><p>Second paragraph.</p>")] == [
        "Before after.", "Second paragraph."]
    page = ("<body><nav>Menu</nav><p>A long first paragraph of the article.</p><div class='share-prices'><p>Prices rose.</p></div>"
            "<div class='share'>Tell others</div><div class='site-nav top'>More</div></body>")
    assert [b.text for b in read_page(page)] == ["A long first paragraph of the article.", "Prices rose."]
