"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.extraction import (
    NON_CONTENT_KEYWORDS,
    LAYOUT_KEYWORDS,
    COMMENT_KEYWORDS,
    extract_articles,
    extract_main_text,
)
from tests.llm.corpora import collect_by_id, table

FIRST_PARAGRAPH = "The first paragraph runs on, with a comma or two, for long enough to read like the prose of an article."
SECOND_PARAGRAPH = "The second one, too, has something to say, and takes its time over it, as paragraphs in articles do."
BODY = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another page, with a long, long, long title</a></li>" * 9
    + "</ul>"
)
HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <td> <a href=x> </a> <![ <!-- & < a, b".split(),
    "&#" + "9" * 5000,
]
COMMENT_HTML = (
    "<p>Well, I think, and I have said so before, that this is, frankly, quite, quite wrong.</p>"
    * 9
)
POSTS_HTML = (
    f"<div><div>Sam, on Monday <a href=#r>Reply</a></div>{COMMENT_HTML}</div>" * 2
)


@pytest.mark.parametrize(
    "page",
    [
        f"<title>No</title><header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{BODY}</article><footer>{FIRST_PARAGRAPH}",
        f"<div><div>{LINK_LIST_HTML}</div><div>{BODY}</div><div>Copyright us</div></div>",
        f"<div class='cookieNotice'><p>{FIRST_PARAGRAPH}</p></div><div id=post>{BODY}</div><div id=comments>{COMMENT_HTML}</div>",
        f"<main><article>{BODY}</article><section class='user-comments'><article>{COMMENT_HTML}</article></section></main>",
        f"<form><div class='page has-sidebar'>{BODY}<aside>{SECOND_PARAGRAPH}</aside></div></form>",
        f"<article><header><h1>Title</h1><span>by someone</span></header><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></article>",
        f"<div><h1>Title</h1><div>{FIRST_PARAGRAPH}</div><div class=ad>Buy, buy, buy</div><div>{SECOND_PARAGRAPH}</div>{LINK_LIST_HTML}</div>",
        f"<article>{BODY}<form><p>Sign up</p><button>Go</button></form><p hidden>x</p><script>a='</p>'</script>",
        f"<table><tr><td>{LINK_LIST_HTML}<td><h1>Title</h1>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</table>",
        f"<div><h1>Title</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><p>{SECOND_PARAGRAPH}</p></section></div><!-- <p>x</p> -->",
        f"<article class='post share-enabled'>{BODY}</article><div><h3>What you say</h3>{COMMENT_HTML}</div>",
        f"<article><div class=entry-header><h1>Title</h1></div><div class=entry-content><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
        f"<div>{BODY}</div><div>"
        + "<a href=x><div><p>A teaser, with commas, commas, commas</p></div></a>" * 9,
        f"<div class=content>{BODY}</div><div class=responses>{COMMENT_HTML}</div><div id=discussion>{COMMENT_HTML}</div>",
        f"<div class=post><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><div id=discussion><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<div id=cookiebar><p>{SECOND_PARAGRAPH}</p></div><div>{BODY}</div><ol class=commentlist><li>{COMMENT_HTML}</ol>",
        f"<div>{BODY}</div><div itemprop=comment>{COMMENT_HTML}</div><div class=side-bar>{COMMENT_HTML}</div>",
        f"<article>{BODY}<ins class=adsbygoogle>Buy</ins><div aria-label=Advertisement>Buy</div></article>",
        f"<main>{BODY}</main><div>{COMMENT_HTML}</div>",
        f"<article>{BODY}<h2>12 Comments</h2>{COMMENT_HTML}<h3>Sam</h3>{COMMENT_HTML}<h2>Leave a reply</h2></article>",
        f"<article>{BODY}<section><h2>Comments <b>(9)</b></h2>{COMMENT_HTML}</section><aside><h2>More</h2></aside>",
        f"<div>{BODY}</div><div><h3>3 responses to Title</h3>{COMMENT_HTML}</div>",
        f"<article>{BODY}<div>{POSTS_HTML}</div></article>",
        f"<div><div>{BODY}</div><div>{POSTS_HTML}</div></div>",
        f"<article>{BODY}<section><article>{COMMENT_HTML}</article></section></article>",
        f"<article><h1>Title</h1><article><p>{FIRST_PARAGRAPH}</p></article><article><p>{SECOND_PARAGRAPH}</p></article>",
        f"<article>{BODY}<p aria-hidden=true>{FIRST_PARAGRAPH}</p></article>",
        f"<div aria-hidden=true><article>{BODY}</article></div><div role=dialog>{COMMENT_HTML}</div>",
        "<div>" * 5000 + BODY,
    ],
)
def test_extracts_article_from_surrounding_boilerplate(page):
    assert extract_main_text(page) == TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<div class=content-sidebar-wrap><article>{BODY.replace('h1', 'h2')}</article></div><p>Copyright</p>",
            TEXT,
        ),
        (
            f"<div><h2>Our blog</h2></div><div><div class='widget Blog'>{BODY.replace('h1', 'h3')}</div></div>",
            TEXT,
        ),
        (
            f"<article><h1>Title</h1><div class=a-widget><div class=a-widget-container><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
            TEXT,
        ),
        (
            f"<article>{BODY}<section id=related-work><h2>Others</h2><p>Few.</p></section>",
            f"{TEXT}\nOthers\nFew.",
        ),
        (
            f"<div>{BODY}<table><tr class=header><th>Year<tr><td>1999</table></div>",
            f"{TEXT}\nYear\n1999",
        ),
        (
            f"<article><header><h1>Title</h1><p>{FIRST_PARAGRAPH}</p></header><p>{SECOND_PARAGRAPH}</p></article>",
            TEXT,
        ),
        (
            f"<article>{BODY}<ul><li><a href=a>A study</a><li><a href=b>A book</a></ul>",
            f"{TEXT}\nA study\nA book",
        ),
        (
            f"<article>{BODY}<h2>3 thoughts on pricing</h2><p>Few.</p>",
            f"{TEXT}\n3 thoughts on pricing\nFew.",
        ),
        (
            f"<article>{BODY}<div class=related-posts><h3>More</h3>{LINK_LIST_HTML}</div><div class=ad-slot>{COMMENT_HTML}</div>",
            TEXT,
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}</p></div><div id=comments><h3>What you say</h3>{COMMENT_HTML}</div>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<div class=sidebar><h3>About us</h3><p>{SECOND_PARAGRAPH}</p></div><article><p>Hi.</p></article>",
            "Hi.",
        ),
        (
            f"<div class=cookie-notice><h2>Privacy</h2>{COMMENT_HTML}</div><div>{BODY.replace('h1', 'h2')}</div>",
            TEXT,
        ),
        (
            f"<div id=main>{LINK_LIST_HTML}<div class=post>{BODY}</div>{LINK_LIST_HTML}</div>",
            TEXT,
        ),
        (
            f"<article>{BODY}<div><a href=a>Previous</a> | <a href=b>Next</a></div></article>",
            TEXT,
        ),
        (
            f"<div id=main><div class=post>{BODY}</div><div class=sidebar-left><h3>About</h3><p>{FIRST_PARAGRAPH}</div></div>",
            TEXT,
        ),
        (
            f"<div><div>{BODY}</div><div class=footer-inner><p>{FIRST_PARAGRAPH}</p></div></div>",
            TEXT,
        ),
        (
            f"<article>{BODY}<div class=share-buttons>Share this with your friends: <a href=a>Mail</a></div>",
            TEXT,
        ),
        (
            "<div><div><p>First.</p></div></div><div><div><p>Later.</p></div></div>",
            "First.",
        ),
    ],
)
def test_selects_content_by_score_and_link_density_not_only_class_or_id(page, text):
    assert extract_main_text(page) == text


def names(keywords):
    word_strategy = st.sampled_from(
        sorted({*keywords, "widget", "wrap", "work", "blog"})
    )
    return st.lists(word_strategy, min_size=1, max_size=3).map("-".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(names(NON_CONTENT_KEYWORDS | LAYOUT_KEYWORDS), max_size=3),
    names((NON_CONTENT_KEYWORDS | LAYOUT_KEYWORDS) - COMMENT_KEYWORDS),
    st.sampled_from(["article", "div"]),
    st.sampled_from(["h1", "h2"]),
)
def test_wrapper_classes_and_section_ids_do_not_affect_extraction(
    wrapper_classes, section_id, tag, heading
):
    article = f"<{tag}>{BODY.replace('h1', heading)}<section id={section_id}><h3>More</h3><p>{FIRST_PARAGRAPH}</p></section></{tag}>"
    wrapped = (
        "".join(f"<div class={name}>" for name in wrapper_classes)
        + article
        + "</div>" * len(wrapper_classes)
    )
    page = f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav>{wrapped}<div id=comments>{COMMENT_HTML}</div><footer>{SECOND_PARAGRAPH}"
    assert extract_main_text(page) == f"{TEXT}\nMore\n{FIRST_PARAGRAPH}"


def test_preserves_block_order_inline_text_and_duplicates():
    page = """<article><h2>A &amp; B</h2><p><b>un<i>closed<br><p> one \n\t two&#x21; <a href=x>link</a>s &lt;p&gt;</p>
        <ul><li>a<li>a</ul>loose<blockquote><p>quoted</p></blockquote><p><a href=y>Only a link</a></p></article>"""
    assert (
        extract_main_text(page)
        == "A & B\nunclosed\none two! links <p>\na\na\nloose\nquoted\nOnly a link"
    )


def test_preserves_comments_in_code_blocks():
    page = f"<article>{BODY}<pre>x = 1 <span class='token comment'># one</span></pre></article>"
    assert extract_main_text(page) == f"{TEXT}\nx = 1 # one"


@pytest.mark.parametrize("section", ["{}", "<section>{}</section>"])
def test_preserves_article_section_about_comments(section):
    sections = section.format(
        f"<h2>Comments</h2><p>{FIRST_PARAGRAPH}</p>"
    ) + section.format(f"<h2>Loops</h2><p>{SECOND_PARAGRAPH}</p>")
    assert (
        extract_main_text(f"<article>{BODY}{sections}</article>")
        == f"{TEXT}\nComments\n{FIRST_PARAGRAPH}\nLoops\n{SECOND_PARAGRAPH}"
    )


def test_keeps_page_wrapper_form_and_drops_input_form():
    assert (
        extract_main_text(
            f"<form><nav>Home</nav><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div></form>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_main_text(f"<p>Hi.</p><form><p>{FIRST_PARAGRAPH}</p><input></form>")
        == "Hi."
    )


def test_cjk_commas_increase_content_score():
    without_commas = "字" * 99
    with_commas = "字，字、" * 10
    page = f"<div><div><p>{without_commas}</p></div>字</div><div><div><p>{with_commas}</p></div></div>"
    assert extract_main_text(page) == with_commas


def test_ignores_boilerplate_when_article_is_short_or_missing():
    boilerplate = f"<nav>{LINK_LIST_HTML}</nav><div class=ad>{FIRST_PARAGRAPH}</div><footer>{SECOND_PARAGRAPH}</footer>"
    assert extract_main_text(f"{boilerplate}<article><p>Hi.</p></article>") == "Hi."
    assert (
        extract_main_text(f"{boilerplate}<article></article>")
        == extract_main_text(f"<div>{LINK_LIST_HTML}</div>")
        == ""
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_produces_trimmed_non_empty_lines(page):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_text(page).splitlines()
    )


def test_extract_articles_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "plain text"),
        (None, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000),
        (2, "u", ""),
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    articles = extract_articles(pages)
    texts = {page_id: row.text for page_id, row in collect_by_id(articles).items()}
    assert (
        texts
        == {1: "", 2: "", 3: "plain text", None: "\n".join([FIRST_PARAGRAPH] * 20_000)}
        and articles.count() == 5
    )
    assert extract_articles(pages.filter("false")).isEmpty()
