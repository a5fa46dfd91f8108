from pyspark.sql import functions as F

from quayside.llm.html_text import extracted_text, main_text

LONG = "The first part of the story is long enough for the rules, and it has many of the words that are in all texts."
NEXT = "And this is the second part of it, which was as long as the first one, so that it is decided by the same rules."


def page(*parts: str) -> str:
    return f"<html><head><title>t</title><style>p {{}}</style></head><body>{''.join(parts)}</body></html>"


def test_short_blocks_follow_their_neighbours():
    text = main_text(page(f"<div id='content'><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{NEXT}</p></div>"))
    assert text.split("\n") == ["Title", LONG, "Short.", NEXT]


def test_other_parts_of_a_page_are_left_out():
    others = [f"<nav><a href=x>{LONG}</a></nav>", f"<header><p>{LONG}</p></header>", f"<footer>{LONG}</footer>", f"<aside><p>{LONG}</p></aside>",
              f"<form><p>{LONG}</p></form>", f"<script>var a = '<p>{LONG}</p>';</script>", f"<div class='cookie-notice'>{LONG}</div>",
              f"<div class=\"ad\">{LONG}</div>", f"<section id=comments><p>{LONG}</p></section>", f"<!-- <p>{LONG}</p> -->", f"<p><a href=x>{LONG}</a></p>"]
    for other in others:
        assert main_text(page(other, f"<article><h1>Title</h1><p>{NEXT}</p></article>", other)) == f"Title\n{NEXT}", other


def test_wrappers_with_layout_classes_keep_the_main_text():
    for wrapper in ("class='overflow-hidden'", "class='page has-sidebar'", "class=no-comments", "data-menu=hidden", "id=sidebar-wrapper", "style='display: none'"):
        assert main_text(page(f"<div {wrapper}><article><h1>Title</h1><p>{NEXT}</p></article></div>")) == f"Title\n{NEXT}", wrapper
    for wrapper in ("class='overflow-hidden'", "class='page has-sidebar'", "class=no-comments"):
        assert main_text(page(f"<div {wrapper}><p>{NEXT}</p></div>")) == NEXT, wrapper
    for part in ("hidden", "aria-hidden='true'", "class='comments-area'", "class='site-footer'"):
        assert main_text(page(f"<article><p>{NEXT}</p></article><div {part}><p>{LONG}</p></div>")) == NEXT, part


ITALIAN = ["La prima parte del racconto era abbastanza lunga, e il vecchio pescatore la conosceva a memoria da molti anni.",
           "Nessuno sapeva quando sarebbe tornata la barca, ma tutti aspettavano sul molo con le lanterne accese."]
RUSSIAN = ["Старый рыбак каждое утро выходил к морю, чтобы посмотреть, не вернулась ли лодка его брата.",
           "Никто в деревне не знал, когда закончится буря, и все ждали на берегу с зажжёнными фонарями."]


def test_linked_titles_and_paragraphs_of_an_article_stay_and_lists_of_links_go():
    linked = "<p>See <a href=x>the report on the harbour and its long history</a>.</p>"
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul>"
    related = "<p><a href=c>Another story</a></p>" * 3
    text = main_text(page(menu, f"<article><h1><a href=x>Title</a></h1><p>{LONG}</p>{linked}<p>{NEXT}</p>{menu}{related}</article>", menu))
    assert text == f"Title\n{LONG}\nSee the report on the harbour and its long history.\n{NEXT}"


def test_pages_in_other_languages():
    menu = "<div><a href=a>Uno</a></div><div><a href=b>Due</a></div><div><a href=c>Tre</a></div>"
    for first, second in (ITALIAN, RUSSIAN):
        text = main_text(page(menu, f"<div><h1>Titolo</h1><p>{first}</p><p>{second}</p></div>", menu, f"<footer>{first}</footer>"))
        assert text == f"Titolo\n{first}\n{second}"


def test_references_white_space_and_open_tags():
    assert main_text(f"<article><p>{LONG} &lt;b&gt; &eacute;\n\t &amp;amp;<br>x<p><b>{NEXT}") == f"{LONG} <b> é &amp; x\n{NEXT}"


def test_odd_pages(spark):
    pages = [None, "", "no markup", "<", "<p", "<a title=\"x>" * 2000, "</p>" * 10, f"<article>{LONG * 5000}</article>"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    texts = {r.page_id: r.text for r in frame.select("page_id", extracted_text(F.col("html")).alias("text")).collect()}
    assert texts[0] == texts[1] == "" and texts[7] == LONG * 5000 and all(t is not None for t in texts.values())
    assert frame.limit(0).select(extracted_text(F.col("html"))).count() == 0
