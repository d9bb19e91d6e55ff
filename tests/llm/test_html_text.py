from __future__ import annotations

import time

from pyspark.sql import functions as F

from cohortlearn.llm.html_text import extract_text, main_text

BODY = "<p>One &amp; two.</p><p>Short.</p><p><b>Third\n  line<br>goes on</p>"
TEXT = "One & two. Short. Third line goes on"


def test_marked_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
      <body><header><p>Site name</p></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>old</p> -->
      <div class="cookie-notice">We use cookies on this site, please accept all of them now.</div>
      <article><h1>Head</h1>{BODY}<aside>See also this</aside><div class='ad box'>Buy</div><p>Last &lt;p&gt;</p>
      <form><input name=q>Search</form><section id=comments><p>First comment!</p></section></article>
      <div class="sidebar"><p>{'Popular story. ' * 30}</p></div><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page) == f"Head {TEXT} Last <p>"


def test_the_window_ends_a_marked_article_at_a_list_of_links():
    links = "".join(f'<li><a href="/{i}">Another story {i}</a></li>' for i in range(5))
    page = (f'<article><h1>Head</h1>{BODY}<p><a href="/x">One link</a></p><p>Then</p><ul>{links}</ul><p>After it.</p>'
            f'<p><a href="/y">Source</a></p></article>')
    assert main_text(page) == f"Head {TEXT} One link Then After it. Source"


def test_names_made_of_furniture_words():
    dropped = ["comment-list", "site-footer", "share-buttons", "related-posts", "commentList", "cookie_notice-2"]
    kept = ["search-methods", "social-effects", "advert-free", "note"]
    page = "".join(f'<div class="x {name}"><p>{name}</p></div>' for name in dropped + kept)
    assert main_text(f"<article>{page}</article>") == " ".join(kept)


def test_broken_markup_is_read_in_linear_time():
    start = time.process_time()
    for piece in ("<svg ", "<a ", '<a "', "<a '<b \"", "<!", "<!-- ", "</", "<script ", "<p x=\"<\" "):
        main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_unmarked_text_is_found_by_its_length():
    long = "A sentence that is long enough to be part of the text itself, not of a menu. " * 3
    page = (f"<div>Home</div><div>News</div><div>About</div><div>x</div><hr><div><p>{long}</p><p>Yes.</p><p>{long}</p>"
            "</div><nav>a</nav><nav>b</nav><nav>c</nav><div>Imprint</div>")
    text = main_text(page)
    assert " ".join(long.split()) + " Yes. " + " ".join(long.split()) in text
    assert "Home" not in text and "Imprint" not in text


def test_names_that_only_contain_a_furniture_word():
    page = """<div class="layout with-sidebar"><div class="sidebar"><form><article><h2 id="social-effects">Effects</h2>
      <h2 id="search">Search</h2><section id="search-methods"><p>Methods</p></section>
      <div class="comments"><article>First!</article></div></article></form></div></div>"""
    assert main_text(page) == "Effects Search Methods"


def test_short_parts_of_an_unmarked_text_are_kept():
    long = "<p>" + "A sentence of the text. " * 40 + "</p>"
    advert = "<div class=ad><p>Buy</p><p>this</p><p>now</p><p>!</p></div>"
    page = f"<div>Menu</div><div><p>By A.</p><p>May</p><p>Rome</p><p>x</p>{advert}{long * 3}{advert}<p>The end.</p></div>"
    text = main_text(page)
    assert text.startswith("By A. May Rome x A sentence") and text.endswith("of the text. The end.")
    assert "Menu" not in text and "Buy" not in text


def test_text_after_a_self_closing_drawing():
    page = '<article><p>One <svg class="icon"/>two</p><math/><p>three <svg><path d="M0"/>x</svg>four</p></article>'
    assert main_text(page) == "One two three four"


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "<p", 4: "plain text", 5: "<nav>only menu</nav>", 6: "<article></article>",
             7: "<article>" + "<p>word " * 200_000, 8: "<script>never closed <p>x", 9: "<article><p>a</article> tail",
             10: "<div>" * 20_000 + "deep"}
    frame = spark.createDataFrame(list(pages.items()), "page_id long, html string").withColumn("id", F.lit(1))
    found = {r.page_id: r.text for r in extract_text(frame).collect()}
    assert found == {1: "", 2: "", 3: "<p", 4: "plain text", 5: "", 6: "", 7: " ".join(["word"] * 200_000), 8: "",
                     9: "a", 10: "deep"}
    assert extract_text(frame.where("false")).count() == 0
