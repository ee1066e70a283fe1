"""Main text of made-up pages."""

from __future__ import annotations

from starforge.llm.html_text import extract, main_text

FIRST = "The council met on Tuesday &amp; agreed to repair the old stone bridge\n   before the winter floods arrive in the valley."
SECOND = "Work begins in <a href='/may'>May</a> and should last about six weeks, said the engineer who leads the project for the town."
PAGE = f"""<!doctype html><html><head><title>Bridge</title><style>p {{}}</style><script>var x = "<p>no</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for every reader who visits us today.</p></div>
<article><h1>Bridge to be repaired</h1><p>{FIRST}</p><p>{SECOND}</p>
<div class="advert"><p>Buy these wonderful shoes now, they are cheaper than ever before in our shop.</p></div></article>
<section id="comments"><p>I have walked over this bridge for forty years and it never looked so bad.</p></section>
<aside><p>Related stories from the same valley that other readers liked this week.</p></aside>
<footer><p>All rights reserved by the people who run this page.</p></footer></body></html>"""
TEXT = "\n\n".join([
    "Bridge to be repaired",
    "The council met on Tuesday & agreed to repair the old stone bridge before the winter floods arrive in the valley.",
    "Work begins in May and should last about six weeks, said the engineer who leads the project for the town."])


def test_article_without_the_rest_of_the_page():
    assert main_text(PAGE) == TEXT


def test_head_without_end_tag():
    assert main_text(PAGE.replace("</head>", "")) == TEXT
    assert main_text(PAGE.replace("</head>", "").replace("<body>", "")) == TEXT
    assert main_text(f"<head><meta charset=utf-8><title>Bridge</title>{FIRST}") == TEXT.split("\n\n")[1]


def test_layout_names_do_not_exclude_an_article():
    built = PAGE.replace("<h1>", '<div class="entry-header"><h1>').replace("</h1>", "</h1></div>")
    built = built.replace("<p>", '<div class="elementor-widget"><p>').replace("</p>", "</p></div>")
    assert main_text(built) == TEXT
    assert main_text(PAGE.replace("<article>", '<article class="post comments-open">')) == TEXT


def test_layout_names_outside_articles():
    side = "<p>This page is run by three friends who like old bridges, long walks and the quiet hills around the valley.</p>"
    page = (f'<div class="content-sidebar"><div class="entry"><p>{FIRST}</p><p>{SECOND}</p></div>'
            f'<div class="left-sidebar">{side}</div></div>')
    assert main_text(page).split("\n\n") == TEXT.split("\n\n")[1:]
    widgets = "".join(f'<div class="elementor-widget"><p>{text}</p></div>' for text in (FIRST, SECOND))
    assert main_text(widgets).split("\n\n") == TEXT.split("\n\n")[1:]


def test_unmarked_page_is_classified_by_its_blocks():
    page = ("<div><a href=1>Home</a></div><div><a href=2>News</a></div><div><a href=3>About</a></div>"
            f"<div>{FIRST}</div><div>{SECOND}</div><div>{FIRST}</div><div><a href=4>Terms</a></div><div><a href=5>Jobs</a></div>")
    assert main_text(page).split("\n\n") == [*TEXT.split("\n\n")[1:], TEXT.split("\n\n")[1]]


def test_broken_and_odd_pages(spark):
    long = "<article>" + f"<p>{FIRST}</p>" * 2000 + "</article>"
    pages = [None, "", "<", "<<>><p", "<p></div></p></ul>", long, PAGE, PAGE]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    texts = {r.page_id: r.text for r in table.select("page_id", extract("html").alias("text")).collect()}
    assert texts[0] == texts[1] == texts[4] == ""
    assert texts[5].count("\n\n") == 1999
    assert texts[6] == texts[7] == TEXT


def test_malformed_and_deeply_nested_pages():
    for broken in ("<![foo[bar]]>", "<![ x", "<![CDATA[x]]>"):
        assert main_text(PAGE.replace("<h1>", broken + "<h1>" if broken.endswith(">") else "<h1>") + broken) == TEXT
    assert main_text("<div>" * 100_000 + "</span></p></section>" * 100_000 + FIRST) == TEXT.split("\n\n")[1]


def test_formulas_and_inline_parts_stay_in_their_paragraph():
    for part, text in (("<math><mi>x</mi><mo>+</mo><mn>1</mn></math>", "x+1"), ("<ruby>漢<rt>kan</rt></ruby>", "漢kan"),
                       ("<nobr>so</nobr>", "so"), ("<svg><g><title>no</title></g></svg>", ""),
                       ("<button><div>no</div><p>no</p></button>", ""), ("<button>no", "")):
        page = PAGE.replace("old stone bridge", f"old{part} stone bridge" if part != "<button>no" else "old stone bridge")
        assert main_text(page) == TEXT.replace("old stone", f"old{text} stone")
    # A container's end also ends a button left open inside it.
    assert main_text(PAGE.replace("</p></div></article>", "</p><button>no</div></article>")) == TEXT


def test_short_paragraphs_stay_and_menus_go_within_articles():
    tags = "<p>It will cost nine million.</p><p><a href='/t'>Bridges</a> <a href='/u'>Valley</a></p></article>"
    assert "It will cost nine million." in main_text(PAGE.replace("</article>", tags))
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport</a></li></ul>"
    assert main_text(PAGE.replace("<article>", f"<article>{menu}")) == TEXT
    assert main_text(PAGE.replace("<article>", f"<main>{menu}<article>").replace("</article>", "</article></main>")) == TEXT
