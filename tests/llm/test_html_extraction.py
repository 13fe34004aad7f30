"""Test that articles embedded in synthetic site templates are extracted exactly."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.frames import create_small_df
from assayer.llm.html_extraction import infer_templates, extract_main_text
from assayer.llm.markup import Page
from assayer.llm.page_layout import fit_template, extract_article
from tests.llm.corpus import sort_rows, prose, add_conflicting_columns

SITE_TEMPLATES = {
    "semantic": (
        "<!DOCTYPE html><html><head><title>{title}</title><script>w('</p>')</script></head><body>"
        "<header><h1>Site</h1></header><nav>{menu}</nav><div class=ad>{advert}</div><main><article>"
        "<header><h1>{title}</h1></header>{body}<aside>{advert}</aside><form><p>Join</p></form>"
        "</article><section id='comments'>{comments}</section></main><footer>{advert}</footer>"
    ),
    "named": (
        "<div class='top-bar'>{menu}</div><div class='page has-sidebar'><div class='post post-{n}'>"
        "<h1>{title}</h1><div class='entry'>{body}<div class='shareButtons'>{advert}</div></div>"
        "</div><div class='comment-list'>{comments}</div><div id='sidebar'><p>{advert}</div></div>"
    ),
    "opaque": (
        "<div class=c1>{menu}</div><div class=c2><p>{terms}</p></div><div class=c3>{advert}</div>"
        "<div class=c4><h1>{title}</h1>{body}<p>Thanks for reading.</p>{menu}</div>"
        "<div class=c5>{comments}</div>"
    ),
    "bare": (
        "<div><div>{menu}</div><div><p>{terms}</div><div><h2>{title}</h2>{body}</div>"
        "<div>{comments}</div><div>{advert}</div></div>"
    ),
    "flat": (
        "<div>{menu}</div><div>{advert}</div><h1>{title}</h1>{body}<div><h3>Said</h3>"
        "{comments}</div><div>{advert}</div>"
    ),
    "teasers": (
        "<div class=x><h1>{title}</h1>{body}</div><div class=y><article>{advert}</article></div>"
    ),
    "replies": "<article><h1>{title}</h1>{body}<article>{comments}</article></article>",
    "lead": (
        "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{lead}<div class=text>{rest}</div>"
        "<div class=c>{advert}</div></div><div class=d>{comments}</div>"
    ),
    "interrupted": (
        "<div role=main><h1>{title}</h1><div>{lead}</div><div class=promo>{advert}</div>"
        "<div>{rest}</div><div>{advert}</div><div id=disqus_thread>{comments}</div></div>"
    ),
    "blog": (
        "<div class=masthead><h1>Site</h1><p>{advert}</div><div class='wrap sidebar-right'>"
        "<div class=post><div class=entry-header><div><h1>{title}</h1></div><p>By {n}</div>"
        "<div class=entry-content>{body}</div></div></div><div class=responses>{comments}</div>"
    ),
    "table": (
        "<form><TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{advert}<TR><TD>{terms}</TABLE>"
    ),
}


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def make_article_page(site, n):
    """Return a page's HTML and expected article text. Page 0 has a very short article."""
    rng = random.Random(n)
    paragraphs = [
        prose(100 * n + i, 60 if n else 2) for i in range(rng.randint(1, 5) if n else 1)
    ]
    title = prose(n + 7000, 4)
    links = "".join(
        f"<li><a href='/'>{word}</a>" for word in prose(n + 8000, 5).split()
    )
    comments = (prose(n + 9000 + i, 40) for i in range(rng.randint(0, 9)))
    html = SITE_TEMPLATES[site].format(
        n=n + 1000,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        lead=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        menu=f"<ul>{links}</ul>",
        advert=prose(n + 6000, 25),
        terms=prose(5000, 400),
        comments="".join(
            f"<div><b>reader</b><p>{comment}</p></div>" for comment in comments
        ),
    )
    return html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_extracts_exact_article_text(
    spark, monkeypatch, small_hot_keys, broadcast_bytes
):
    monkeypatch.setattr(
        "assayer.llm.html_extraction.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    cases = [
        (n, f"http://{s}.test/{n}", *make_article_page(s, n))
        for s in SITE_TEMPLATES
        for n in range(12)
    ]
    result = extract_main_text(
        add_conflicting_columns(pages(spark, [row[:3] for row in cases]))
    )
    assert sort_rows(result) == sort_rows((n, url, text) for n, url, _, text in cases)


@pytest.mark.parametrize("stored", [False, True])
def test_handles_multiple_layouts_on_one_host(spark, stored):
    cases = [
        (n, f"http://one.test/{s}/{n}", *make_article_page(s, n))
        for s in SITE_TEMPLATES
        for n in range(12)
    ]
    pages_df = pages(spark, [row[:3] for row in cases])
    result = extract_main_text(pages_df, infer_templates(pages_df) if stored else None)
    assert sort_rows(result) == sort_rows((n, url, text) for n, url, _, text in cases)


def test_rare_layouts_are_unaffected_by_dominant_layout(spark):
    page_counts = dict.fromkeys(SITE_TEMPLATES, 12) | {"semantic": 1000}
    cases = [
        (n, f"x://h/{s}", *make_article_page(s, n))
        for s, count in page_counts.items()
        for n in range(count)
    ]
    result = extract_main_text(pages(spark, [row[:3] for row in cases]))
    assert sort_rows(result) == sort_rows((n, url, text) for n, url, _, text in cases)


def test_duplicate_articles_with_custom_markup_are_not_treated_as_template(spark):
    cases = [(n, *make_article_page("teasers", n)) for n in range(80)]
    html, text = make_article_page("teasers", 80)
    html = html.replace("<p>", "<p class=opening>", 1)
    cases += [
        (n, html.replace(prose(6080, 25), prose(n, 25)), text) for n in range(80, 86)
    ]
    result = extract_main_text(
        pages(spark, [(n, "x://h", html) for n, html, _ in cases])
    )
    assert sort_rows(result.drop("url")) == sort_rows((n, text) for n, _, text in cases)


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    html_pages = [make_article_page("opaque", n)[0] for n in range(12)]
    parsed_pages = [Page(html) for html in html_pages]
    tokens_by_vector = {}
    for token in {token for page in parsed_pages for token in page.tokens}:
        tokens_by_vector.setdefault(
            tuple(page.tokens.count(token) for page in parsed_pages), set()
        ).add(token)
    roles = {element.role for page in parsed_pages for element in page.elements}
    expected = [
        t
        for vector, t in tokens_by_vector.items()
        if t & roles and sum(map(bool, vector)) > 1
    ]
    template = infer_templates(
        pages(spark, [(1, "x://h", html) for html in html_pages])
    ).first()
    assert {frozenset(token_class.tokens) for token_class in template.classes} == set(
        map(frozenset, expected)
    )


def test_equivalence_classes_must_be_ordered_and_nested():
    def get_template_positions(tokens, *classes):
        template_classes = [
            {"tokens": group, "pages": 9, "prose": [0] * len(group)}
            for group in classes
        ]
        return sorted(fit_template(tokens, template_classes))

    assert get_template_positions([1, 3, 9, 4, 3, 4, 2], [1, 2], [3, 4]) == [
        0,
        1,
        3,
        4,
        5,
        6,
    ]
    assert get_template_positions([1, 4, 3, 2], [1, 2], [3, 4]) == [0, 3]
    assert get_template_positions([1, 3, 2, 4], [1, 2], [3, 4]) == [0, 2]


def test_handles_edge_case_pages(spark):
    html, text = make_article_page("semantic", 3)
    paragraphs = [prose(n, 30) for n in range(300)] * 20
    cases = [
        *[(1, "http://copies.test/", html, text)] * 8,
        (2, None, html, text),
        (None, "no scheme", html, text),
        (3, "http://copies.test/", None, ""),
        (3, "http://alone.test/", "", ""),
        (4, "http://long.test/", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    result = extract_main_text(pages(spark, [row[:3] for row in cases]))
    assert sort_rows(result) == sort_rows((n, url, text) for n, url, _, text in cases)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_preserves_line_shared_by_many_articles(spark):
    texts = [
        f"{prose(n, 30)}\nA familiar line." if n % 4 else prose(n, 30)
        for n in range(16)
    ]
    rows = [
        (n, "x://h", "<div><p>" + text.replace("\n", "<p>"))
        for n, text in enumerate(texts)
    ]
    assert sort_rows(extract_main_text(pages(spark, rows)).drop("url")) == sort_rows(
        enumerate(texts)
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text\n1 < 2", "plain text 1 < 2"),
        (
            "<p>a&amp;b&nbsp;&#x1F600; &lt;p&gt; un<b>bro</b>ken<br>next",
            "a&b 😀 <p> unbroken\nnext",
        ),
        (
            "<p title='a>b'>x<!-- <p>y --><style>p{}</style><span hidden style=''>y</span>z",
            "xz",
        ),
        (
            "<p>x<span hidden>y</span><span class=ad>buy</p><p>z<script>never closed",
            "x\nz",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            "<div class=t><div>one</div><div>two</div></div><div class=u>3</div>",
            "one\ntwo",
        ),
        ("<div class=a><p>tie</p></div><div class=b><p>too</p></div>", "tie"),
        (
            "<div><p>a<section><h2>b</h2><p>long</section><section>c<br>d",
            "a\nb\nlong\nc\nd",
        ),
        ("<div><p>the story<ul><li><a href=/>more</a></ul></div>", "the story"),
        (
            "<h1><a href=/>Site</a></h1><div>buy this now</div><article>story</article>",
            "story",
        ),
        (
            "<div class=a><h1>T</h1><p>lead<div class=b><p>the body</div></div>",
            "T\nlead\nthe body",
        ),
        (
            "<div><h1>T</h1><p>story<table><tr><td>a<tr><td>b</table></div>",
            "T\nstory\na\nb",
        ),
        ("<div class=a><p>a longer notice</div><div role=main><p>story</div>", "story"),
        (
            "<div class=with-sidebar><div><p>story</div><div class=sidebar>much more</div>",
            "story",
        ),
        (
            "<article><header><div><h1>T</h1></div>by me</header><p>story</article>",
            "T\nstory",
        ),
        (
            "<div class=header><h1>Site</h1><p>slogan</div><footer>a long legal text</footer>",
            "",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
    ],
    ids=range(18),
)
def test_extracts_article_without_template(html, text):
    assert extract_article(html, []) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <article> <header> <h1> </h1> <li> <td> <svg> <a|href> "
            "< > ' = x "
            "&#; &# <!-- --> <script> </body> <main> <nav> </nav> <p|hidden> <b|class=ad>".split()
        )
    )
)
def test_handles_malformed_html(parts):
    for line in extract_article("".join(parts).replace("|", " "), []).splitlines():
        assert line and line == " ".join(line.split())
