"""Tests for HTML main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from functools import reduce
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.functions.expressions import create_local_df
from botsieve.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from botsieve.llm.page_outline import TextBlock, parse_outline
from botsieve.llm.queries import main_texts
from botsieve.llm.wrappers import from_json, generalise, match, build_page_term, to_json
from tests.llm.corpus import generate_text, read_sample_rows
from tests.support import collect_by_key, collect_tuples

PAGES_DDL = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{noise}</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        <p>By {noise}</header>{body}<div class="ad-slot">{noise}</div><div>Tell your friends!</div>
        <footer>{noise}</footer></article><section id="comments"><article>{talk}</article></section></main>
        <aside><article>{talk}</article></aside><form><label>Mail</label><p>{noise}</p></form>""",
    "named": """<form id="all"><div class="page has-sidebar"><div id="siteHeader">{noise}</div><div class="cookie-bar">
        Cookies!</div><div class="post-{number}"><div class="title"><h1>{title}</h1></div><div class="body">{body}</div>
        </div><div class="sidebar">{talk}</div><div class="userComments">{talk}</div></div></form>""",
    "nameless": """<div>{menu}</div><div><h4>Notice</h4><p>{legal}</p></div><div><div><h1>{title}</h1>{body}
        <div>{legal}</div></div><div>{noise}</div></div><div><span>All of this is ours.</span></div>""",
    "coded": """<div class="c1">{menu}</div><div class="c2"><p>{noise}</p></div><div class="c3"><div class="c4">
        <h1>{title}</h1>{body}</div><div class="c5">{talk}</div></div><div class="c6"><p>{legal}</p></div>""",
    "captioned": """<p>{noise}</p><main><div class="tag-social"><h2>{title}</h2>{body}<span class="ad">{noise}</span>
        <div><h3>Comments ({number})</h3>{talk}</div></div><div><h3>{noise}</h3></div></main>""",
    "tables": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{legal}</table>""",
    "roles": """<main><div role="alert">{noise}</div><h1>{title}</h1><ins class="adsbygoogle">{noise}</ins>{body}
        <div role="dialog">{noise}</div><div id="disqus_thread">{talk}</div></main>""",
    "entries": """<div id="page"><div class="blog-header"><h1>Site</h1></div><div class="entry">
        <div class="entry-header"><h1>{title}</h1>{noise}</div><div class="entry-content">{body}</div></div>
        <div id="respond">{talk}</div></div>""",
    "headers": """<header><h1>Site</h1>{menu}</header><div><header><h1>{title}</h1><p>{noise}</header>{body}</div>""",
    "discussed": """<article><h1>{title}</h1>{body}<section class="discussion">{talk}</section>
        <div><h3>Related articles</h3><p>{noise}</p></div><section><h2>Reader comments</h2>{talk}</section>""",
    "nested": """<article><h1>{title}</h1>{body}<section><article><p>{noise}</article><article>{talk}</article>""",
    "doubled": """<article><h1>{title}</h1><article>{body}</article></article>""",
    "scholarly": """<article class="comments-open"><h2>{title}</h2><section id="discussion">{body}</section>""",
    "framed": """<div class="content-sidebar-wrap"><div><h2>{title}</h2>{body}</div><div class="sidebar">{talk}""",
    "posted-back": """<form><div>{menu}</div><div id="story"><h2>{title}</h2>{body}</div><div>{legal}</div></form>""",
    "widgets": """<div class="widget Blog"><div><h3>{title}</h3><div>{body}</div></div></div>
        <div class="widget Archive">{menu}</div>""",
    "inline": """<article><h1>{title}</h1><a class="sponsored" href=/>{noise}</a><amp-ad>{noise}</amp-ad>
        <img class="ad"><small hidden>{noise}</small>{body}<b style="display: none">{noise}</b></article>""",
    "flat": """<a href="#top">Skip to content</a><p>{legal}</p><h1>{title}</h1>{body}<a href=/>Home</a>
        <h3>{number} comments</h3><h4>{noise}</h4>{talk}""",
    "compounds": """<main><div class="topnav">{noise}</div><h1>{title}</h1><div role="search">{noise}</div>{body}
        <div class="cookiebanner">{noise}</div><div class="usercomments">{talk}</div></main>""",
    "outtalked": """<div class="a">{menu}</div><div class="b"><h2>{title}</h2>{body}</div><div class="c">{talk}""",
    "teasers-first": """<h2>Recent posts</h2><p>{noise}</p><div><h1>{title}</h1>{body}</div>""",
}


def generate_site_pages(layout: str, count: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs for the given layout."""
    rng, pages = random.Random(layout), []
    for page_number in range(count):
        title, paragraphs = generate_text(rng, 5), [
            generate_text(rng, 30) for _ in range(rng.randint(1, 5))
        ] + ["The end."]
        page = LAYOUTS[layout].format(
            number=page_number,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu="<ul>"
            + "".join(
                f"<li><a href=/>{generate_text(rng, 9)}</a>"
                for _ in range(rng.randint(9, 30))
            )
            + "</ul>",
            noise=generate_text(rng, 8),
            talk="".join(
                f"<div><p>{generate_text(rng, 90)}</p></div>"
                for _ in range(rng.randrange(4))
            ),
            legal="We accept no blame whatever. " * 60,
        )
        pages.append((page, "\n".join([title, *paragraphs])))
    return pages


def induce_wrapper(*pages: str):
    return reduce(generalise, (build_page_term(parse_outline(page)) for page in pages))


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (
            ["<h1>A</h1><div>Hi</div>", "<h1>B</h1><div>Hi</div>"],
            "<h1> #slot </h1> <div> #text </div>",
        ),
        (
            ["<h1>A</h1>", "<h2>New</h2><h1>B</h1>"],
            "(<h2> #text </h2>)? <h1> #slot </h1>",
        ),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div> #slot </div>)+",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", ""],
            "(<dt> #slot </dt> <dd> #slot </dd>)*",
        ),
        (
            ["<h2>a</h2><p>b", "<h2>c</h2><p>d<p>e<h2>f</h2><p>g"],
            "(<h2> #slot </h2> (<p> #slot </p>)+)+",
        ),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repetitions(pages, expected):
    assert (
        induce_wrapper(*pages).expression()
        == induce_wrapper(*pages[::-1]).expression()
        == f"<body> {expected} </body>"
    )


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <li> <h2> </h2> <td> <tr> <br> <a> </a> <article> x y <! &".split()
    ),
    max_size=40,
).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4), TAG_SOUP, st.integers(1, 60))
def test_wrapper_match_covers_every_text_block_once(training_pages, page, max_terms):
    wrapper = from_json(to_json(induce_wrapper(*training_pages), max_terms))
    body = parse_outline(page)
    matched_blocks = [
        block
        for _, page_term in match(wrapper, build_page_term(body))
        for block in page_term.blocks
    ]
    assert sorted(map(id, matched_blocks)) == sorted(
        id(node) for node in body.descendants() if isinstance(node, TextBlock)
    )
    main_text(page, wrapper)


def test_extracts_articles_from_every_layout(spark):
    pages = [
        (layout, *page)
        for layout in LAYOUTS
        for page in generate_site_pages(layout, 25)
    ]
    rows = [
        (page_id, f"https://{layout}.example/{page_id}", page)
        for page_id, (layout, page, _) in enumerate(pages)
    ]
    pages_df = create_local_df(spark, rows, PAGES_DDL)

    assert sorted(
        collect_tuples(extract_main_text(pages_df), "page_id", "text")
    ) == list(enumerate(text for *_, text in pages))
    assert sorted(collect_tuples(infer_wrappers(pages_df.coalesce(1)))) == sorted(
        collect_tuples(infer_wrappers(pages_df.repartition(7)))
    )


def test_detects_template_when_wrapper_grows_with_every_page(spark):
    pages = generate_site_pages("nameless", 400)
    unique_tags = (
        f'<div id="post-{"".join(slug)}"><h1>' for slug in product("bcdfghjk", repeat=3)
    )
    rows = [
        (page_id, "https://a.example/", page.replace("<div><h1>", next(unique_tags)))
        for page_id, (page, _) in enumerate(pages)
    ]
    extracted = collect_tuples(
        extract_main_text(create_local_df(spark, [*rows, rows[0]], PAGES_DDL)),
        "page_id",
        "text",
    )

    assert len(extracted) == 401
    assert sum(text != pages[page_id][1] for page_id, text in extracted) == 0


def test_multi_row_wrappers_extract_seen_and_unseen_pages_in_every_layout(spark):
    pages = [
        (layout, *page)
        for layout in LAYOUTS
        for page in generate_site_pages(layout, 25)
    ]
    rows = [
        (page_id, f"https://{layout}.example/{page_id}", page)
        for page_id, (layout, page, _) in enumerate(pages)
    ]
    pages_df = create_local_df(spark, rows, PAGES_DDL)
    wrappers_df = infer_wrappers(pages_df.filter("page_id % 25 > 0"), max_terms=1)

    extracted = sorted(
        collect_tuples(extract_main_text(pages_df, wrappers_df), "page_id", "text")
    )
    assert extracted == list(enumerate(text for *_, text in pages))


def test_wrapper_json_round_trip_is_lossless_regardless_of_max_terms():
    wrapper = induce_wrapper(*(page for page, _ in generate_site_pages("nameless", 5)))
    assert from_json(to_json(wrapper, 3)) == from_json(to_json(wrapper, 1500))
    assert from_json(to_json(wrapper, 3)).expression() == wrapper.expression()


def test_extraction_is_independent_of_wrapper_row_count(spark):
    rng = random.Random(0)
    disclaimer = "We accept no blame whatever. " * 5
    rows = []
    articles = []
    for page_id in range(12):
        title = generate_text(rng, 5)
        body = generate_text(rng, 60)
        note = generate_text(rng, 12)
        ending = (
            f"<div><div><h4>{note}</h4></div></div>"
            if page_id % 2
            else f"<div><div><p>{disclaimer}</p></div></div>"
        )
        quote = f"<div><div class=quote><p>{note}</p></div></div>"
        rows.append(
            (
                page_id,
                "https://a.example/",
                f"<article><h1>{title}</h1><p>{body}</p>{ending}{quote}</article>",
            )
        )
        articles.append("\n".join([title, body, *[note] * (1 + page_id % 2)]))
    pages_df = create_local_df(spark, [*rows, rows[0]], PAGES_DDL)

    for max_terms in (1500, 4):
        extracted = collect_tuples(
            extract_main_text(pages_df, infer_wrappers(pages_df, max_terms)),
            "page_id",
            "text",
        )
        assert sorted(extracted) == [(0, articles[0]), *enumerate(articles)]


def test_removing_unlabelled_boilerplate_requires_wrapper():
    (first_page, article), (second_page, _) = generate_site_pages("nameless", 2)
    assert "no blame" in main_text(first_page)
    assert main_text(first_page, induce_wrapper(first_page, second_page)) == article


@pytest.mark.parametrize(
    ("layout", "undeclared_box"), [("semantic", "\nTell your friends!"), ("named", "")]
)
def test_wrapper_induced_from_duplicate_pages_preserves_article(layout, undeclared_box):
    [(page, article)] = generate_site_pages(layout, 1)
    assert (
        main_text(page)
        == main_text(page, induce_wrapper(page, page, page))
        == article + undeclared_box
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>T</title><p title='a>b'>1 &lt; 2\n &amp;amp; <B>bo</b>ld<br>&#x41;&nbsp;b",
            "1 < 2 &amp; bold\nA b",
        ),
        (
            "<p>a<script>'</p><p>no'</SCRIPT><!-- <p>no --><style>p{}</style>b<button>no</button>c <3",
            "abc <3",
        ),
        (
            "<p>a<span hidden><span>no</span>no</span>b</p><p style='display: none'>no</p><p>c<a href='open",
            "ab\nc",
        ),
        (
            "<nav>no</nav><div class=ad>no</div><article><h1></h1></article><footer>no",
            "",
        ),
        (
            "<main><section><h1>Title</h1><p>The first part.</section><section><p>More.",
            "Title\nThe first part.\nMore.",
        ),
        (
            "<div><h1>A</h1><h2 id=side-effects>B</h2><p>Some text</div><article>Nice!</article>",
            "A\nB\nSome text",
        ),
        ("<div>" * 5000 + "deep" + "</b></p>" * 5000, "deep"),
        ("&#" + "1" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<article>" + "<p>word</p>" * 50_000, "\n".join(["word"] * 50_000)),
    ],
    ids=[
        "references",
        "raw text",
        "hidden",
        "no article",
        "sections",
        "comment",
        "deep",
        "huge number",
        "long",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class=sidebar><h3>About</h3><p>Nothing but a sidebar", ""),
        (
            "<div><h1>A</h1><p>Brief.</div><div class=post-comments><h3>Ann</h3><p>"
            + "word " * 99,
            "A\nBrief.",
        ),
        (
            "<div><h2>A</h2><p>Brief.</div><div class=post-comments><h2>Ann</h2><p>"
            + "word " * 99,
            "A\nBrief.",
        ),
    ],
    ids=["no article", "first rank", "second rank"],
)
def test_dominant_boilerplate_is_not_treated_as_layout_container(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("depth", [70, 3000])
def test_handles_boilerplate_and_end_tags_at_any_depth(depth):
    nested_divs = "<div>" * depth
    article = (
        "<article><h1>Title</h1><p>Text.<div hidden>no</div><div class=ad>no</div>"
    )
    assert (
        main_text(f"{nested_divs}<nav>no</nav>{article}</article><footer>no")
        == "Title\nText."
    )
    assert main_text(f"<nav>{nested_divs}no</nav>{article}") == "Title\nText."


def test_wrapper_induction_and_matching_handle_deeply_nested_pages():
    (first_page, article), (second_page, _) = generate_site_pages("nameless", 2)
    nested_divs = "<div>" * 1200
    nested_thread = "<div>a<div>a</div>" * 1200
    assert (
        main_text(
            nested_divs + first_page,
            from_json(
                to_json(
                    induce_wrapper(nested_divs + first_page, nested_divs + second_page),
                    1500,
                )
            ),
        )
        == article
    )
    assert (
        sum(
            len(page_term.blocks)
            for _, page_term in match(
                induce_wrapper("<div>b"), build_page_term(parse_outline(nested_thread))
            )
        )
        == 2400
    )


def test_handles_null_html_urls_and_page_ids(spark):
    rows = [
        (1, "http://a.example/", None),
        (2, None, "<p>kept</p>"),
        (None, "http://a.example/", ""),
    ]
    extracted_df = extract_main_text(create_local_df(spark, rows, PAGES_DDL))
    assert dict(collect_tuples(extracted_df, "page_id", "text")) == {
        1: "",
        2: "kept",
        None: "",
    }


def test_main_texts_extracts_every_article_in_sample_data(spark, data_dir):
    report = collect_by_key(main_texts(spark, str(data_dir / "sf0.1")), "page_id")
    for page in read_sample_rows(data_dir / "sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        assert tuple(report[page["page_id"]].values()) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
