from __future__ import annotations

from playtrail.llm.html_blocks import text_blocks
from playtrail.llm.main_text import extract_main_text


def text(html: str | None) -> str:
    return "\n".join(t for _, t in text_blocks(html))


def test_only_the_article_is_kept():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
      <header><h2>Site</h2></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>
        line.<br>Same&nbsp;block<p>Two<script>var a = "</p><p>no";</script>
        <!-- <p>hidden</p> --><div class="ad">Buy</div><form><p>Name</p></form><ul><li>a<li>b</ul>
        <section id="comments"><article class="comment"><p>First!</p></article></section></article>
      <aside>Related</aside><footer>&copy; me</footer></body></html>"""
    assert text(page) == "Title & more\nOne bold line. Same block\nTwo\na\nb"


def test_pages_without_an_article_element_and_broken_markup():
    assert text("<body><ul><li><a href=x>Menu</a></ul><div><p>Some text with a <a>link</a></div></body>") == "Some text with a link"
    assert text(None) == text("") == text("<p></p>") == text("<script>x") == ""
    assert text("<article><p>1 < 2 and cut <b") == "1 < 2 and cut"
    assert text("plain &lt;words&gt;") == "plain <words>"
    assert text("<article>" + "<div>" * 3000 + "deep") == "deep"


def test_frames_of_an_article_are_not_taken_for_its_surroundings():
    for mark in ('style="overflow:hidden"', 'aria-hidden="false"', 'data-id="ad"', 'class="page with-sidebar"',
                 'class="no-sidebar"', 'class="layout_has-banner"'):
        assert text(f"<body><div {mark}><article><p>Story</p></article></div></body>") == "Story", mark
    assert text('<div class="sidebar-left"><main><p>Story</p></main></div>') == "Story"
    for mark in ("hidden", 'HIDDEN=""', 'class="sidebar"', 'class="no-print related"'):
        assert text(f"<div {mark}><p>Other</p></div><p>Story</p>") == "Story", mark


def test_headings_and_sections_are_not_judged_by_ids_built_from_their_text():
    page = """<article><h1 id="search-engines">Search engines</h1><p>One</p><h2 id="related-work">Related work</h2><p>Two</p>
      <h2 id="comments">Comments</h2><p>Three</p></article><div id="comments"><p>First!</p></div>"""
    assert text(page) == "Search engines\nOne\nRelated work\nTwo\nComments\nThree"
    assert text('<article><section id="social-media"><h2>Social media</h2><p>All of it</p></section></article>') == \
        "Social media\nAll of it"
    for mark in ("comments", "sidebar", "cookie-banner", "left_menu", "ad-slot-3", "site-footer"):
        assert text(f'<div id="{mark}"><p>Other</p></div><p>Story</p>') == "Story", mark


def test_a_teaser_does_not_replace_the_article():
    story = "<div class='story'><h1>Title</h1><p>A long story that no element marks as an article.</p></div>"
    assert "A long story" in text(f"{story}<article><p>Also new</p></article>")
    assert text("<p>Hi</p><article><p>A marked story</p></article>") == "A marked story"


def test_a_paragraph_that_is_one_link_stays():
    assert text("<p>Before</p><p><a href=x>The full report</a></p><p><a>Home</a> | <a>News</a></p><ul><li><a>Menu</a></ul>") == \
        "Before\nThe full report"


def test_shared_headings_stay_inside_articles_and_repeated_rows_change_nothing(spark):
    page = ("<article><h3 class='site'>Our site</h3><h1>Story {0}</h1><p>Text {0}</p><h2>Summary</h2><p>End {0}</p>"
            "<h4>More</h4><div>Read more here</div></article>")
    rows = [(i, f"https://a.org/{i}", page.format(i)) for i in range(30)]
    for table in (rows, rows + rows):
        got = extract_main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()
        assert len(got) == len(table)
        assert {(r["page_id"], r["text"]) for r in got} == {(i, f"Story {i}\nText {i}\nSummary\nEnd {i}") for i in range(30)}


def test_constant_texts_of_a_host_are_template(spark):
    page = "<article><h1>Story {0}</h1><p class='x7'>Read more on our site</p><p>Text {0}</p><p>Shared line</p></article>"
    rows = [(i, f"https://a.org/{i}", page.format(i)) for i in range(40)]
    rows += [(100 + i, f"https://copies.org/{i}", page.format("same")) for i in range(40)]
    rows += [(200, "https://few.org/", page.format(1)), (201, None, None), (202, "https://a.org/x", "")]
    got = {r["page_id"]: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert len(got) == len(rows)
    assert got[3]["text"] == "Story 3\nText 3\nShared line" and got[3]["n_chars"] == len(got[3]["text"])
    assert "Story same" in got[105]["text"] and "Shared line" in got[105]["text"]
    assert got[200]["text"] == "Story 1\nRead more on our site\nText 1\nShared line"
    assert got[201]["text"] == got[202]["text"] == ""
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
