"""Tests for HTML template inference on synthetic sites with known article text."""

import random
from collections import Counter, defaultdict
from html import escape

import pytest

from quillgauge.llm.html_templates import (
    TemplateEntry,
    infer_templates,
    extract_main_text,
    main_text,
    valid_classes,
)
from quillgauge.llm.html_tokens import TEXT, tokenize
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

SCHEMA = "page_id long, url string, html string"

# Only the first layout uses semantic markup. The others need a template to separate content from boilerplate.
LAYOUTS = [
    """<header><h1>Site</h1></header><nav>{menu}</nav><div class="ad">{advert}</div><main><article><header>
    <h1>{title}</h1></header>{body}<aside>{advert}</aside></article><section id="comments">{comments}</section></main>
    <footer>Imprint</footer>""",
    """<div class=q><p>We use biscuits, and this notice about them is long enough to outweigh a short article.</p></div>
    <div class=w>{menu}</div><div class=e><div class=r><h1>{title}</h1>{body}<p>Thanks for reading!</p>
    <div class=t><h3>What readers say</h3>{comments}</div></div><div class=z>{advert}</div></div><div>Imprint</div>""",
    """<table><tr><td class=l>{menu}<td class=m><h1>{title}</h1><div class=b>{body}</div><div class=c>{comments}</div>
    <td class=r><b>Offers</b><br>{advert}</table>""",
    """<div><div>{menu}</div><div><h2>{title}</h2>{body}</div><div><h3>Offers</h3><p>{advert}</p></div></div>
    <div><p>Imprint</p></div>""",
    "<div class=all><h1>Site</h1><ul>{menu}</ul><h2>{title}</h2>{body}<p>Imprint</div>",
]


def site(rng: random.Random, layout: str, n_pages: int) -> list[tuple[str, str]]:
    pages = []
    for _ in range(n_pages):
        title, n_words = made_up.prose(rng, 4), rng.choice([2, 40, 90])
        blocks = [
            f"{made_up.prose(rng, n_words)} <&>" for _ in range(rng.randint(1, 6))
        ]
        blocks += ["A line that many articles share."] * (rng.random() < 0.5)
        comment = "<div class=k><div class=n>{}</div><p>{}</p><div class=y><a href=#>Reply</a></div></div>"
        comments = (
            comment.format(made_up.word(rng), made_up.prose(rng, 12))
            for _ in range(rng.randrange(4))
        )
        menu_items = made_up.words(rng, rng.randint(3, 9))
        html = layout.format(
            title=title,
            body="".join(
                f"<p>{escape(block)}" + rng.choice(["</p>", ""]) for block in blocks
            ),
            menu="".join(
                f"<li><a href='/{word}'>{word}</a></li>" for word in menu_items
            ),
            advert=made_up.prose(rng, 15),
            comments="".join(comments),
        )
        pages.append(
            (
                f"<html><head><title>{title}</title></head><body>{html}",
                "\n".join([title, *blocks]),
            )
        )
    return pages


def test_extracts_exact_article_text(spark):
    rng = random.Random(0)
    pages = [
        (f"site{n}.example", *page)
        for n, layout in enumerate(LAYOUTS)
        for page in site(rng, layout, 30)
    ]
    rows = [
        (n, f"https://{host.upper() if n % 2 else host}:80/{n}", html)
        for n, (host, html, _) in enumerate(pages)
    ]
    result = extract_main_text(create_df(spark, SCHEMA, rows).repartition(4))
    assert_same_rows(
        result.select("page_id", "text"),
        [(n, text) for n, (*_, text) in enumerate(pages)],
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text\n here", "just text here"),
        (
            "<p>a<b>b</b>&nbsp;&amp;amp; &#233;&eacute; 1 < 2<br>c<p>d",
            "ab &amp; éé 1 < 2\nc\nd",
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>x --><P title="a>b">y</P></div>',
            "y",
        ),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>All <button>Go</button>of it</p></div></form>",
            "T\nAll of it",
        ),
        (
            "<article><p>a <a href=x>link</a><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a link\nb\nc\nd\ne",
        ),
        (
            "<div><section><p>one two three four</section><section><p>five</section></div>",
            "one two three four\nfive",
        ),
        (
            "<ul><li><a href=a>Home</a></ul><p>Flat page.<p><a href=c>Source</a>",
            "Flat page.\nSource",
        ),
        (
            "<div class='post tag-social'><h2>T</h2><p>Body</p></div><div class=social>Follow us</div>",
            "T\nBody",
        ),
        ("<p>kept<p hidden>not<p>too<!-- never closed <p>lost", "kept\ntoo"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};", "\ufffd A \ufffd"),
        (
            '<p title="display:none">See <a title="the hidden cost" href="/?id=comments">this</a>.',
            "See this.",
        ),
        (
            '<p>a<p STYLE="color: red; DISPLAY : none">b<p aria-hidden=true>c<p class="x hidden">d',
            "a",
        ),
        (
            '<h2 id="related-work">Related work</h2><p>Body<h2 class=related>Read next</h2>',
            "Related work\nBody",
        ),
        (
            "<p>Before <span class=ad><span>Buy</span> this now</span> after",
            "Before after",
        ),
        (
            "<article><p>a</p><button><div>Like</div><div>Share</div></button><p>b</article>",
            "a\nb",
        ),
        (
            "<div class=a><p>one two</div><div class=b><p>six ten</div>",
            "one two\nsix ten",
        ),
        (
            "<article><p>a<section id=social-impact><p>b</section><div class=share-buttons>c</div></article>",
            "a\nb",
        ),
        (
            "<div class=x><h1>T</h1><p>a<div class=menu-plan>b</div></div><div class=cookie-law>c</div>",
            "T\na\nb",
        ),
        (
            "<pre>x <span class=hljs-comment>#y</span> <span class=comment>#z</span></pre>",
            "x #y #z",
        ),
        (
            "<p><code><i class='token comment'>//x</i></code> y <span class=comment>z</span>",
            "//x y",
        ),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<p>a" + "<" * 100_000 + '<a b="' * 50_000, "a" + "<" * 100_000),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_template(html, text):
    assert main_text(tokenize(html, host=0), {}) == text


def test_random_markup_yields_nonempty_trimmed_blocks():
    rng = random.Random(0)
    tags = "a article button div form h1 header li main nav p section span table td tr ul".split()
    fragments = [
        fmt.format(tag)
        for tag in tags
        for fmt in ("<{}>", "</{}>", "<{} class=ad>", "<{} id='", "<{}/>")
    ]
    fragments += ["word ", "some more words", "\n", "&#", "&amp", "<", ">", '"'] * 10
    for _ in range(2000):
        text = main_text(
            tokenize("".join(rng.choices(fragments, k=rng.randrange(40))), host=0), {}
        )
        assert all(block and block == block.strip() for block in text.splitlines())


@pytest.mark.parametrize(
    ("page", "valid"),
    [
        ("a x y x y b c", "abc xy"),
        ("x a b c y", "abc xy"),
        ("a x y y x b c", "abc"),
        ("a x b y c", "abc"),
        ("x a y b c", "abc"),
    ],
)
def test_equivalence_classes_must_be_ordered_and_nested(page, valid):
    tokens = tokenize(page.replace(" ", "<br>"), host=0)
    template = {
        t.key: TemplateEntry("abc" if t.text in "abc" else "xy", False, 0)
        for t in tokens
        if t.kind == TEXT
    }
    assert valid_classes(tokens, template) == set(valid.split())


def test_handles_nulls_duplicates_and_very_long_pages(spark):
    duplicate_html = (
        "<nav>Home</nav><article><h1>Title</h1><p>The only article.</p></article>"
    )
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "not a url", "<p>x"),
        (4, None, "<p>" + "word<p>" * 100_000),
    ]
    rows += [(5, "http://copies.example/", duplicate_html)] * 5
    pages = made_up.with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "text", "host", "template", "_work1_host"
    )
    result = extract_main_text(pages)
    assert result.columns == [
        "page_id",
        "url",
        "html",
        "a.b",
        "_work0",
        "host",
        "template",
        "_work1_host",
        "text",
    ]
    expected = [(1, ""), (2, ""), (None, "x"), (4, "\n".join(["word"] * 100_000))]
    expected += [(5, "Title\nThe only article.")] * 5
    assert_same_rows(result.select("page_id", "text"), expected)


def test_short_article_duplicated_on_a_third_of_host_pages_is_not_boilerplate(spark):
    duplicate_html = LAYOUTS[1].format(
        title="Brief", body="<ul><li>One<li>Two</ul>", menu="", advert="", comments=""
    )
    pages = [
        *site(random.Random(1), LAYOUTS[1], 20),
        *[(duplicate_html, "Brief\nOne\nTwo")] * 10,
    ]
    result = extract_main_text(
        create_df(
            spark,
            SCHEMA,
            [(n, "//a.example", html) for n, (html, _) in enumerate(pages)],
        )
    )
    assert_same_rows(
        result.select("page_id", "text"),
        [(n, text) for n, (_, text) in enumerate(pages)],
    )


def test_infers_templates_for_rare_layouts_of_large_host(spark):
    rng = random.Random(2)
    pages = [
        *site(rng, LAYOUTS[1], 300),
        *site(rng, LAYOUTS[4], 30),
        *site(rng, LAYOUTS[3], 20),
    ]
    df = create_df(
        spark, SCHEMA, [(n, "//a.example", html) for n, (html, _) in enumerate(pages)]
    ).repartition(4)
    result = extract_main_text(df, infer_templates(df))
    assert_same_rows(
        result.select("page_id", "text"),
        [(n, text) for n, (_, text) in enumerate(pages)],
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_keeps_recurring_headings_quotes_and_table_headers_in_article(spark, wrapper):
    rng, pages = random.Random(3), []
    for n in range(200):
        texts = [made_up.prose(rng, 20) for _ in range(10)]
        title, lead, methods, results, impact, code, value, advert, *comment_texts = (
            texts
        )
        shared = [
            "To be is to be quoted.",
            "Background",
            "A paragraph from an agency.",
        ] * (n < 3)
        quoted = (
            "<blockquote>{}</blockquote><h4>{}</h4><p class=wire>{}</p>".format(*shared)
            if shared
            else ""
        )
        comments = "".join(
            f"<div class=k><b>{n}</b><p>{comment}</p></div>"
            for comment in comment_texts[: n % 3]
        )
        html = f"""<nav>Home</nav><{wrapper} class=w><h1>{title}</h1><p>{lead}</p>{quoted}
        <section><h2>Methods</h2><h3>Data</h3><p>{methods}</p></section><div class=x><b>Paid for</b><p>{advert}</div>
        <section><h2>Results</h2><p>{results}</p><table><tr><th>Mean<td>{value}</table></section>
        <section id="social-impact"><p>{impact}</p></section><h2>Code</h2>
        <pre><code>run() <span class="hljs-comment"># {code}</span></code></pre><h2>Follow us</h2><p>Thanks!</p>
        <section class=t><h2>What readers say</h2>{comments}</section></{wrapper}><footer>Imprint</footer>"""
        sections = [
            "Methods",
            "Data",
            methods,
            "Results",
            results,
            "Mean",
            value,
            impact,
            "Code",
            f"run() # {code}",
        ]
        pages.append((html, "\n".join([title, lead, *shared, *sections])))
    result = extract_main_text(
        create_df(
            spark,
            SCHEMA,
            [(n, "//a.example", html) for n, (html, _) in enumerate(pages)],
        )
    )
    assert_same_rows(
        result.select("page_id", "text"),
        [(n, text) for n, (_, text) in enumerate(pages)],
    )


def test_equivalence_classes_match_reference_occurrence_vectors(spark):
    rng = random.Random(4)
    html_pages = [
        html
        for layout, n in zip(LAYOUTS, (60, 5, 3, 2))
        for html, _ in site(rng, layout, n)
    ]
    pages = create_df(
        spark, SCHEMA, [(n, "//a.example", html) for n, html in enumerate(html_pages)]
    ).repartition(4)
    template_rows = infer_templates(pages).collect()
    actual = defaultdict(set)
    expected = defaultdict(set)
    for entry in (entry for row in template_rows for entry in row.template):
        actual[entry.vector].add((entry.token, entry.n_pages, entry.repeats))

    tokenized_pages = [tokenize(html, template_rows[0].host) for html in html_pages]
    counts = [Counter(token.key for token in tokens) for tokens in tokenized_pages]
    markup_keys = {
        token.key
        for tokens in tokenized_pages
        for token in tokens
        if token.kind != TEXT
    }
    for key in set().union(*counts):
        vector = tuple(page_counts[key] for page_counts in counts)
        expected[vector].add((key, len(vector) - vector.count(0), max(vector) > 1))
    frequent = [
        group
        for group in expected.values()
        if any(key in markup_keys and n_pages >= 3 for key, n_pages, _ in group)
    ]
    assert len(frequent) > 10 and sorted(map(sorted, actual.values())) == sorted(
        map(sorted, frequent)
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(extract_main_text(create_df(spark, SCHEMA, []))) == []
