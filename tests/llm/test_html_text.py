"""Tests for article extraction on synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given, settings, strategies

from curbcast.llm.html_text import extract_article, extract_main_text
from tests.support import create_df, collect_sorted_rows

FIRST_PARAGRAPH = "The river rose all night, and by dawn the lower town, mill and all, stood in water."
SECOND_PARAGRAPH = (
    "Nobody was hurt, the mayor said, but the bridge, built in 1850, must be closed."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Damage</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Mill<li>Bridge</ul>"
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Damage {SECOND_PARAGRAPH} Mill Bridge"
MENU = "<ul>" + "<li><a href='/'>Some other section of the site</a></li>" * 9 + "</ul>"
COMMENT = "<div class=c7><b>Reader</b><p>Terrible, just terrible. I was there, you know.</p></div>"
HTML_FRAGMENTS = """<p> </p> <div <div> </div> <a> <![ <!-- & x x. > <li> <h1> </h1> <h2> Comments <td>
    <article> </article> <form> <nav> <br>""".split() + [
    "<a href=/>",
    "<div class=ad>",
]

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><header><h1>Flood</h1></header>{BODY}<footer>Tags, more.</footer></article>
        <section id=comments>{COMMENT * 30}</section></main><aside><p>{FIRST_PARAGRAPH * 9}</p></aside>""",
    "named boxes": f"""<body class=has-sidebar><div class=cookieNotice>We use cookies, OK?</div>
        <div class=content><h1>Flood</h1><div class=text>{BODY}<div class=ad-slot>Buy, now!</div>
        </div></div><div class=sidebar><p>{SECOND_PARAGRAPH * 9}</p></div>
        <form><p>Sign up, today.</p></form>""",
    "meaningless names": f"""<div class=a1>{MENU}</div><div class=b2><h1>Flood</h1>{BODY}
        <div class=x>Buy now!</div></div><div class=k>{COMMENT * 8}</div>
        <div class=z>© Site.</div>""",
    "table": f"""<table><tr><td class=l>{MENU}<td class=m><h1>Flood</h1>{BODY}
        <tr><td>Imprint.</table>""",
    "wrapped in a form": f"""<form><div class=with-ads>{MENU}
        <div><h1>Flood</h1>{BODY}</div></div></form>""",
    "boxes as paragraphs": f"""<div class=m>{MENU}</div><div class=t><h1>Flood</h1>
        <div>{FIRST_PARAGRAPH}</div><h2>Damage</h2><div>{SECOND_PARAGRAPH}</div><div>Mill</div><div>Bridge</div></div>
        <div>Imprint.</div>""",
    "a boxed lead": f"<article><div class=a>Flood</div><div class=b>{BODY}</div>{COMMENT * 2}",
    "hidden parts": f"""<article><h1>Flood</h1><script>let a = "<p>x, y.</p>";</script>{BODY}
        <p hidden>No, no.</p><p style="display: none">No.</p><!-- <p>No.</p> -->
        <style>p{{}}</style>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE_TEXT


TEXTS = [
    f"Part {n}. " + " ".join([FIRST_PARAGRAPH] * size)
    for n, size in enumerate((2, 1, 3, 1, 2))
]
LONG_COMMENT = (
    f"<div class=q><span>Reader, 3 May:</span><p>{SECOND_PARAGRAPH * 3}</p></div>"
)


def render_paragraphs(start=0, stop=None):
    return "".join(f"<p>{text}</p>" for text in TEXTS[start:stop])


STORY = f"<h1>Flood</h1>{render_paragraphs()}"
STORY_LAYOUTS = {
    "in boxes of different names": f"""<div>{MENU}</div><div class=k><h1>Flood</h1>
        <div class=intro>{render_paragraphs(0, 2)}</div><div class=x>Buy now!</div>
        <div class=more>{render_paragraphs(2)}</div></div><div>Imprint.</div>""",
    "partly nested": f"""<article><h1>Flood</h1>{render_paragraphs(0, 3)}
        <div class=a><div class=b>{render_paragraphs(3, 4)}</div></div>{render_paragraphs(4)}</article>""",
    "with a bare lead": f"""<main><h1>Flood</h1><div class=lead>{TEXTS[0]}</div>
        <div class=body>{render_paragraphs(1)}</div></main>""",
    "in lines": f"""<div>{MENU}</div><div><h1>Flood</h1>{'<br>'.join(TEXTS)}</div>
        <div>Imprint.</div>""",
    "below a logo and a lesser heading": f"""<div><h1><a href=/>Site</a></h1></div>
        <div class=post><h2>Flood</h2><div class=entry>{render_paragraphs()}</div></div>{COMMENT * 3}""",
    "above longer comments": f"<div class=a>{STORY}</div><div class=z>{LONG_COMMENT * 200}</div>",
    "above announced comments": f"""<article>{STORY}<section><h3>3 Comments</h3>
        <p>{SECOND_PARAGRAPH * 50}</p></section></article>""",
    "among boxes that look the same": f"""<div><div>{MENU}</div><div>{STORY}</div>
        <div><p>About us, really.</p></div><div><p>All rights reserved.</p></div></div>""",
    "among cells that look the same": f"""<table><tr><td>{MENU}<td>{STORY}<td>News, and more.
        <tr><td>Imprint.</table>""",
    "beside a teaser": f"""<main><article>{STORY}</article>
        <article><h2><a href=x>Other</a></h2><p>{SECOND_PARAGRAPH}</p></article></main>""",
    "named after its comments": f"""<article class='post comments-open'>{STORY}</article>
        <div class=comments>{LONG_COMMENT * 30}</div>""",
    "ending in links": f"""<article>{STORY}<p><a href=x>Next story</a> | <a href=y>Back</a></p>
        <div><h3>More</h3>{MENU}</div></article>""",
    "after an unclosed anchor": f"<div><a name=top>{STORY}</div>",
    "marked by its role": f"<div role=main>{STORY}</div><div class=x><p>{SECOND_PARAGRAPH * 40}</p></div>",
}


@pytest.mark.parametrize("layout", STORY_LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article(STORY_LAYOUTS[layout]) == " ".join(["Flood", *TEXTS])


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\tchips&#33; <b>un</b>broken<br>line,"
    page += " <a href=x>linked</a> &lt;p&gt;<p>Next."
    assert extract_article(page) == "Fish & chips! unbroken line, linked <p> Next."


def test_preserves_content_with_boilerplate_like_ids_and_classes():
    page = f"<h2 id=side-effects>Effects</h2><p>{FIRST_PARAGRAPH}<pre>x <i class=comment># y</i></pre>"
    assert extract_article(f"<form>{page}</form>") == f"Effects {FIRST_PARAGRAPH} x # y"


@settings(max_examples=1000, deadline=None, database=None)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert extract_article("".join(fragments)) == " ".join(
        extract_article("".join(fragments)).split()
    )


def test_handles_null_empty_large_deeply_nested_and_duplicate_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><article></article><footer>All, rights.</footer>", ""),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, " ".join([FIRST_PARAGRAPH] * 20_000)),
        ("<div><b>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ] * 2
    rows = [(page_id, html, "old") for page_id, (html, _) in enumerate(cases)]
    pages_df = create_df(spark, "page_id int, html string, text string", rows)
    extracted_df = pages_df.withColumn("text", extract_main_text("html"))
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")
    ] == [text for _, text in cases]
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []
