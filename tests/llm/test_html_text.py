import html
import math
import re
from statistics import pvariance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pixelmill.llm import html_text, jobs
from pixelmill.llm.html_outline import Outline
from pixelmill.llm.html_text import main_text
from tests.llm.texts import LONG_TEXT, make_pages_df, generate_text
from tests.support import collect_column, read_rows, collect_rows

BLOCKS = [
    generate_text(1, 28),
    "Short.",
    generate_text(2, 25),
    generate_text(3, 29),
    "The end.",
]
EXPECTED = "\n".join(["A headline", *BLOCKS])
H1 = "<h1>A headline</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
DIVS = "".join(f"<div class=t>{block}</div>" for block in BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
ASIDE = f"<h3>More</h3><p>{generate_text(4, 20)}</p>{MENU}"
REMARK = generate_text(5, 29)
COMMENT_THREAD = "".join(
    f"<li><b>Reader {n}</b><p>{generate_text(20 + n, 70)}</p></li>" for n in range(6)
)
TEASERS = "".join(
    f"<article><h3><a href=x>Story {n}</a></h3><p>{generate_text(30 + n, 50)}</p></article>"
    for n in range(3)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{H1}<p>By A</p>
        </header>{BODY}<footer>Filed under x</footer></article><section id="comments"><article><p>{REMARK * 9}</p>
        </article></section></main><aside>{ASIDE}</aside><footer>{REMARK}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">{REMARK}</div><div class="page with-sidebar">
        <div class="post tag-ads">{H1}<div class="ad-slot">{REMARK}</div>{BODY}<form><p>Sign up</p></form></div>
        <div class="user-comments"><p>{REMARK * 9}</p></div><div id="sidebar">{ASIDE}</div></div>""",
    "no hints": f"""<div class="a">{MENU}</div><div class="b">{H1}{BODY}</div><div class="c">{ASIDE}</div>
        <div class="d"><div><b>Ann</b><p>{REMARK}</p><a href="#">Reply</a></div></div><div class="e">Imprint</div>""",
    "no attributes": f"<div>{MENU}</div><div>{H1}{BODY}</div><div>{ASIDE}</div><div><p>Imprint</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{H1}{BODY}<td>{ASIDE}<tr><td colspan=3>Imprint</table>",
    "flat": f'<body><div class="x">{MENU}</div>{H1}{BODY}<div class="y">Imprint and contact</div></body>',
    "flat with a column": f"<body>{H1}{BODY}<div>{ASIDE}</div></body>",
    "joined names": f'<article>{H1}<p class="cookiebar">{REMARK}</p>{BODY}<ol id="commentlist"><li>{REMARK}</ol>',
    "divs as paragraphs": f'<div>{MENU}</div><div id="s">{H1}{DIVS}</div>',
    "line breaks": f"<div>{MENU}</div><div class=x>{H1}{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "headline outside": f'<div class="a">{MENU}</div><div class="w">{H1}<div class="b">{BODY}</div></div><p>Imprint',
    "in two parts": f"""{MENU}{H1}<div class="part"><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div><div class="x">{MENU}</div>
        <div class="part">{"".join(f"<p>{block}" for block in BLOCKS[2:])}</div>""",
    "nested articles": f"<article>{H1}{BODY}<section><article><p>{REMARK}</p></article></section></article>",
    "own header": f'<header><h1>Site</h1></header><div class="post"><header>{H1}By A</header>{BODY}</div>',
    "inside a form": f"<form><div>{MENU}</div><div class=x>{H1}{BODY}</div></form>",
    "inside a misnamed section": f'<section class="content-sidebar"><div>{H1}{BODY}</div><aside>{ASIDE}</aside>',
    "captioned comments inside": f"<article>{H1}{BODY}<section><h2>6 comments</h2><ol>{COMMENT_THREAD}</ol></section>",
    "captioned comments beside": f"<div class=a>{H1}{BODY}</div><div class=b><h3>Comments (6)</h3><ol>{COMMENT_THREAD}</ol>",
    "captioned links": f"<article>{H1}{BODY}<h3>Related articles</h3>{MENU}</article>",
    "caption before the article": f"<h3>Popular posts</h3>{MENU}<div>{H1}{BODY}</div>",
    "labelled advert": f"<article>{H1}<div><span>Advertisement</span><p>{REMARK}</p></div>{BODY}</article>",
    "other attributes": f"""<article>{H1}<div data-ad-slot=3>{REMARK}</div>{BODY}<p itemprop=comment>{REMARK}</p>
        <ol aria-label="Comments">{COMMENT_THREAD}</ol></article>""",
    "wrapped paragraphs": f"<div>{MENU}</div><div>{H1}{''.join(f'<div><p>{b}</p></div>' for b in BLOCKS)}</div>",
    "a row per paragraph": f"<table><tr><td>{MENU}<tr><td>{H1}{''.join(f'<tr><td>{b}' for b in BLOCKS)}</table>",
    "teasers": f"<main><div class=a>{H1}{BODY}</div><div class=b>{TEASERS}</div></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def make_paragraphs(*seeds: int) -> str:
    return "".join(f"<p>{generate_text(seed, 29)}</p>" for seed in seeds)


H2 = "<h2>A headline</h2>"
COLUMN = f"<div>{MENU}</div>"
FACTS = "".join(f"<p>Fact {n}</p>" for n in range(9))
INLINE_LINKS = "".join(
    f"<a href=/{n}><b>the study of {n}</b></a> and " for n in range(9)
)
COMMENT_CARDS = "".join(
    f"<div><div>Reader {n}</div>{make_paragraphs(40 + n, 50 + n)}<a href=#>Reply</a></div>"
    for n in range(7)
)
BYLINE = "<div><span>Filed</span> <i>today</i></div><div><b>Print</b> <b>Mail</b></div>"
PROMOTION = (
    f"<div><a href=/shop>Shop</a>{make_paragraphs(60)}<a href=/more>More</a></div>"
)
NEWS = "<div>" + "".join(
    f"<p>{generate_text(70 + n, 8)}</p>{'<div><a href=x>More</a></div>' * (n < 3)}"
    for n in range(4)
)
LIST = "<ul><li>Flour<li>Two eggs<li>Salt</ul>"
TABLE = "<table><tr><th>Year<th>Crop<tr><td>1900<td>Rye</table>"
OPENING_HOURS = "".join(f"<p><b>Day {n}:</b> <i>open</i>.</p>" for n in range(7))
INTERVIEW = f"<div class=talk><h3>Asked</h3>{make_paragraphs(7)}<p>Why?</p>{make_paragraphs(8)}<p>So?</p>{make_paragraphs(9)}</div>"

# In each page, the expected article content is delimited by « and ».
ANNOTATED_PAGES = {
    **{
        f"a section on {title}": f"{COLUMN}<article>«{H1}{BODY}<section id={title.replace(' ', '-')}><h2>{title}</h2>"
        f"{make_paragraphs(6)}</section>»</article>"
        for title in (
            "discussion",
            "related work",
            "side effects",
            "social history",
            "binary search",
            "cookie dough",
        )
    },
    **{
        f"a last chapter on {title}": f"{COLUMN}<main>«{H1}{BODY}<div class=part id={title}><h2>{title}</h2>"
        f"{make_paragraphs(6, 7)}</div>»</main>"
        for title in ("cookies", "navigation", "headers")
    },
    "a misnamed chapter": f"<article>«{H1}{BODY}<section class=tasting-menu>{H2}{make_paragraphs(6, 7)}</section>{BODY}»",
    "comments as a last chapter": f"<article>«{H1}{BODY}»<section id=comments><h2>2 thoughts</h2>{make_paragraphs(6, 7)}",
    "comments under their name": f"<article>«{H1}{BODY}»<section id=comments><h2>Comments</h2>{make_paragraphs(6, 7)}",
    "names inside a paragraph": f"""<article>«{H1}<p>Open the <span class=menu>File</span> list.»
        <span class=ad>Buy now</span></p>«<br>{BODY}»</article>""",
    "a lead in the header": f"<article><header>«{H1}{make_paragraphs(6)}»<p>By A</p></header>«{BODY}»</article>",
    "parts between adverts": f"""{COLUMN}<div class=a>«{H1}{make_paragraphs(1, 2)}»</div><div class=advert>{REMARK}</div>
        <div class=a>«{make_paragraphs(3, 4)}»</div><aside>{ASIDE}</aside><div class=a>«{make_paragraphs(5)}»</div>
        <div class=a>{ASIDE}</div>""",
    "a section with a doubtful name": f"<div>«{H1}{BODY}<div class=related-work>{make_paragraphs(6, 7)}</div>{BODY}»</div>",
    "boxes with doubtful names": f"""<div>«{H1}»<div class=notice>{REMARK}</div>«{BODY}»<div class=share>Share it.</div>
        «{BODY}»<div class=related>{ASIDE}</div></div><div class=side><h3>About</h3>{make_paragraphs(6, 7)}</div>""",
    "a misnamed article": f'{COLUMN}<article class="post comments-open">«{H2}{BODY}»</article><ol id=comments>{COMMENT_THREAD}',
    "a misnamed post": f'<div class="post comments-open">«{H2}{BODY}»</div><div id=comments>{COMMENT_CARDS}</div>',
    "a form without a main headline": f"<form>{COLUMN}<div>«{H2}{BODY}»</div><div class=ad>{REMARK}</div></form>",
    "a misnamed wrapper": f"«{H1}<div class=content-sidebar-wrap><div>{BODY}</div>»<aside>{ASIDE}</aside></div>",
    "three parts": f"""{COLUMN}<main>«{H1}<div class=intro>{make_paragraphs(6)}</div><div class=body>{BODY * 3}</div>
        <div class=ending><p>Thanks.</p></div>»</main><div>Imprint</div>""",
    "three parts in a column": f"""{COLUMN}<div>«<div class=intro>{H1}{make_paragraphs(6)}</div><div class=body>{BODY * 3}
        </div><div class=ending>{make_paragraphs(7, 8)}</div>»{PROMOTION}<div>{ASIDE}</div></div>""",
    "an interview goes on": f"{COLUMN}<div>«<div class=story>{H1}{make_paragraphs(*range(5))}</div>{INTERVIEW}»</div>",
    "a news ticker beside": f"{COLUMN}<div><div>«{H1}{make_paragraphs(*range(5))}»</div>{COLUMN}{NEWS}</div>{COLUMN}</div>",
    "opening hours beside": f"{COLUMN}<div><div>«{H1}{make_paragraphs(*range(5))}»</div><div>{OPENING_HOURS}</div></div>{COLUMN}",
    "unnamed trimmings": f"{COLUMN}<div>«{H1}{make_paragraphs(6, 7, 8)}»{BYLINE}</div>",
    "linked headings and sources": f'<article>«{H1}{BODY}<h2><a href="#m">Methods used</a></h2><p>{INLINE_LINKS}ours.</p>»',
    "a table and code": f"""<div>«{H1}{BODY}<table><tr class=header><th>Year<th>Crop<tr><td>1900<td>Rye</table>
        <pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>{BODY}»</div>""",
    "a long thread beside": f"{COLUMN}<div>«{H2}{BODY}»</div><div><ol>{COMMENT_THREAD}</ol></div>",
    "long plain comments beside": f"{COLUMN}<div>«{H2}{BODY}»</div><div>{make_paragraphs(*range(20, 32))}</div>",
    "comment cards in the same column": f"{COLUMN}<main><div>«{H2}{BODY}»</div><div>{COMMENT_CARDS}</div></main>",
    "many lines under the headline": f"{COLUMN}«{H1}{FACTS}<div class=b>{BODY}</div>»",
    "a long labelled advert": f"<article>«{H1}{BODY}»<div><span>Advertisement</span>{FACTS}</div>«{BODY}»</article>",
    "a blog": f"""<div id=page><header class=site-header><p><a href=/>Blog</a></p><nav>{MENU}</nav></header><main>
        <article class="post hentry"><header class=entry-header>«{H1}»<div>Posted on May 3</div></header><div>
        «{make_paragraphs(1)}<h2>Part</h2>{LIST}<blockquote>{make_paragraphs(2)}</blockquote>»<div><h3>Share this:</h3>{MENU}
        </div></div></article><div id=comments><h2>3 thoughts</h2><ol>{COMMENT_THREAD}</ol></div></main>
        <div class=widget-area><section><h2>About</h2>{make_paragraphs(9, 10)}</section></div></div>""",
    "an encyclopedia": f"""{COLUMN}<div id=content>«{H1}<div><div>{make_paragraphs(1)}»<div id=toc>{MENU}</div>«<h2>Past</h2>
        {make_paragraphs(2, 3)}{TABLE}<h2>Use</h2>{make_paragraphs(4)}{LIST}»</div><div><a href=x>Kinds</a>: <a href=y>Crops</a>
        </div></div></div>{COLUMN}<div id=footer>{make_paragraphs(8)}</div>""",
    "a manual": f"""{COLUMN}<div class=section id=guide>«{H1}{make_paragraphs(1)}<div class=section id=install><h2>Install
        </h2><p>Run:</p><div><pre>make</pre></div></div><div class=section id=search><h2>Search</h2>{make_paragraphs(2)}
        <div><pre>find()</pre></div>»</div></div><div class=x>Built by hand</div>""",
    "a newspaper": f"""{COLUMN}<div class=row><div class=col-8><div>«{H1}</div><div><p>{generate_text(1, 14)}</p></div><div>
        {make_paragraphs(2, 3)}»<div class=top-ad>Buy now</div>«{make_paragraphs(4)}</div>»<div><a href=a>one</a> <a href=b>two
        </a></div></div><div class=col-4><h3>Most read</h3>{MENU}</div></div><div><p>© 2020 News Ltd.</p></div>""",
    "a poem": f"{COLUMN}<div class=a>«{H1}<p>one line here<br>two lines there</p>»</div><div class=b>Imprint</div>",
    "a list alone": f"{COLUMN}<article>«{H1}{LIST}»</article><footer>{make_paragraphs(1)}</footer>",
    "no headings": f"{COLUMN}<div>«{make_paragraphs(1, 2, 3)}»</div><div>{ASIDE}</div>",
    "a brief between notices": f"<div>{REMARK}</div>{COLUMN}<div>«{H1}{make_paragraphs(1)}»</div>{COLUMN}<p>{REMARK}",
    "dense boxes": f"<article>«{H1}{BODY}»<div class=related><h3>Next</h3>{make_paragraphs(9)}</div></article>",
    "a comment in each box": f"{COLUMN}<div><div>«{H2}{BODY}»</div><div>{f'<div>{make_paragraphs(9)}</div>' * 6}</div>",
    "a brief with endless comments": f"<article>«{H2}{make_paragraphs(1)}»</article><div>{make_paragraphs(*range(90))}</div>",
    "the name of the site": f"<div><h1>Site</h1>{MENU}</div><div>«{H2}{BODY}»</div><div><p>Imprint</p></div>",
}


def find_extraction_failures() -> list[str]:
    def matches_annotation(page: str) -> bool:
        article = re.sub(
            "</?(?:a|b|span|code)\\b[^>]*>",
            "",
            "".join(re.findall("(?s)«(.*?)»", page)),
        )
        expected = filter(None, map(str.strip, re.split("<[^>]*>", article)))
        return main_text(re.sub("[«»]", "", page)) == "\n".join(expected)

    return [
        name for name, page in ANNOTATED_PAGES.items() if not matches_annotation(page)
    ]


def test_extracts_full_article_regardless_of_section_names():
    assert find_extraction_failures() == []


def test_extraction_fails_without_smoothing(monkeypatch):
    monkeypatch.setattr(html_text, "smooth", lambda values, sigma: values)
    assert "an interview goes on" in find_extraction_failures()


def test_extraction_fails_without_cluster_threshold(monkeypatch):
    monkeypatch.setattr(html_text, "cluster_threshold", lambda values: -math.inf)
    assert "opening hours beside" in find_extraction_failures()


@given(
    st.lists(
        st.tuples(st.integers(1, 400), st.integers(0, 9)), min_size=2, max_size=25
    ),
    st.floats(0.3, 3),
)
def test_ratios_smoothing_and_clustering_match_brute_force(lines, sigma):
    page = Outline(
        "".join(f"<p>{'<b>' * n_inline}{'x' * n_chars}" for n_chars, n_inline in lines)
    )
    ratios = [math.log(1 + n_chars / (1 + n_inline)) for n_chars, n_inline in lines]
    assert html_text.line_ratios(page) == pytest.approx(ratios)

    def gaussian_weighted_mean(i: int) -> float:
        window = [j for j in range(len(ratios)) if abs(i - j) <= math.ceil(3 * sigma)]
        weights = [math.exp(-(((i - j) / sigma) ** 2) / 2) for j in window]
        return sum(weight * ratios[j] for weight, j in zip(weights, window)) / sum(
            weights
        )

    smoothed = html_text.smooth(np.array(ratios), sigma)
    assert smoothed == pytest.approx(
        [gaussian_weighted_mean(i) for i in range(len(ratios))]
    )

    def sum_squared_errors(threshold: float) -> float:
        low = smoothed[smoothed < threshold].tolist()
        high = smoothed[smoothed >= threshold].tolist()
        return sum(value**2 for value in low) + len(high) * pvariance(high)

    assert sum_squared_errors(html_text.cluster_threshold(smoothed)) == pytest.approx(
        min(map(sum_squared_errors, smoothed)), abs=1e-9
    )


def test_excludes_unlabelled_siblings_without_h1():
    assert main_text(LAYOUTS["no attributes"].replace("h1>", "h2>")) == EXPECTED


def test_boilerplate_section_ends_at_next_heading_of_same_level():
    page = f"<article>{H1}<h2>Related posts</h2><h3>One</h3><p>{REMARK}</p><h2>Comments on the law</h2>{BODY}"
    assert main_text(page) == "\n".join(["A headline", "Comments on the law", *BLOCKS])


def test_ad_label_does_not_remove_enclosing_article():
    assert (
        main_text(
            f'{H1}<div class=a aria-label="Comments on ads"><p>Advertisement</p>{BODY}</div>'
        )
        == EXPECTED
    )


def test_uses_text_to_tag_ratio_without_markup_hints():
    dense = generate_text(1, 29)
    tagged = "".join(
        f"<span><b>{word}</b></span> " for word in generate_text(2, 29).split()
    )
    page = f"<div class=a>{f'<p>{tagged}</p>' * 6}</div><div class=b>{f'<p>{dense}</p>' * 3}</div>"
    assert main_text(page) == "\n".join([dense] * 3)


def test_handles_entities_whitespace_and_inline_markup():
    page = """<title>No</title><script>x = "</p><p>no"</script><style>p {}</style><article><p>  Fish &amp;\n chips
        &#233;&#x1F600; <b>bo</b>ld <a href=x>link</a><!-- no --><span hidden>no <span>no</span> no</span> &lt;p&gt;
        <ul><li>One<li>Two</ul><p style="display: none">no<p><a href=y>Just a link</a><p> </p><button>No</button>"""
    assert main_text(page) == "Fish & chips é😀 bold link <p>\nOne\nTwo\nJust a link"


def test_smoothing_and_clustering():
    assert html_text.smooth(np.full(3, 2.0), 1.5) == pytest.approx([2, 2, 2])
    impulse_response = html_text.smooth(np.eye(15)[7], 1)
    assert impulse_response.sum() == pytest.approx(1) and impulse_response[
        8
    ] / impulse_response[7] == pytest.approx(np.exp(-0.5))
    assert html_text.cluster_threshold(np.array([9.0, 1, 0, 8, 2, 11])) == 8


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a\thref=x> </a> <article> </article> <h1> <nav> </html> <br/> <svg> "
            "<script> <span\thidden> <!-- <![x <? < & &#xD800; word <header> <i\tclass=ad> </i> <h2> Comments".split(
                " "
            )
        )
    )
)
def test_extraction_tolerates_malformed_markup(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).encode().splitlines()
    )


def test_extract_text_handles_edge_case_pages(spark):
    markup = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "bare text",
        "<div>" * 20_000 + "deep",
        f"<p>{LONG_TEXT}",
    ]
    markup += ["a &#" + "9" * 5000, "<p>cut off" + "<a " * 50_000]
    pages_df = make_pages_df(
        spark, [(i, None, page) for i, page in enumerate(markup)]
    ).withColumn("text", lit(1))
    expected = [
        "",
        "",
        "",
        "bare text",
        "deep",
        LONG_TEXT.replace("\n", " "),
        "a \N{REPLACEMENT CHARACTER}",
        "cut off",
    ]
    assert (
        collect_column(html_text.extract_text(pages_df), "text", "page_id") == expected
    )


def test_job_extracts_article_from_every_stored_page(spark, medium_dir):
    for page, row in zip(
        read_rows(medium_dir, "pages"),
        collect_rows(jobs.extract_main_text(spark, medium_dir), "page_id"),
    ):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
