"""Tests for wrapper induction, article extraction and boilerplate removal. All pages are synthetic."""

import html
import random
import re
import string
import time
from collections import Counter
from functools import reduce
from itertools import batched, islice

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paygauge.llm.articles import ArticleExtractor
from paygauge.llm.html_extraction import (
    WRAPPERS_PER_BUCKET,
    extract_articles,
    infer_wrappers,
    extract_page_text,
)
from paygauge.llm.html_tokens import ElementKind, parse_page
from paygauge.llm.queries import page_articles
from paygauge.llm.wrappers import MAX_RARE_NODES, Node
from tests.compare import create_dataframe, to_sorted_tuples
from tests.llm.corpus import SCHEMAS, generate_text, write_table

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}</header>{body}"
        "<div class='ad-slot'>{advert}</div><footer>{advert}</footer></article><section>{comments}</section></main>"
        "<aside>{advert}</aside><form><p>{notice}</p><button>Go</button></form>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div id=topMenu>{menu}</div><div class='post post-{number}'>{title}"
        "<div class=entry>{body}</div><div class=share>{advert}</div></div><div id=comments>{comments}</div>"
        "</div></form>"
    ),
    "meaningless names": (
        "<div class=x>{menu}</div><div class=y><p>{notice}</p></div><div class=z><div class=q>{title}{body}"
        "<div class=n>{notice}</div>{menu}</div><div class=r>{advert}</div><div class=s>{comments}</div></div>"
    ),
    "no names": "<div>{menu}</div><div>{advert}</div><div>{title}{body}</div><div>{comments}</div><div><p>{notice}",
    "table": "<table><tr><td>{menu}<td>{title}{body}<td>{advert}<tr><td>{notice}</table>",
    "divs": "<div class=with-sidebar><div class=post-header>{title}</div><div class=text>{divs}</div></div>{menu}",
    "sections": "<div><section>{title}{first}</section><section>{rest}</section></div><div class=q>{advert}</div>",
    "flat": "{menu}<div>{advert}</div>{title}{body}<div>{comments}</div><p class=small>{notice}</p>",
}


def make_page(layout, seed):
    blocks = [
        generate_text(seed, 5),
        *(generate_text(10 * seed + n, 25) for n in range(1 + seed % 4)),
    ]
    comments = (
        f"<div><div>{generate_text(n, 1)}</div><p>{generate_text(seed + n, 30, 'de')}</p></div>"
        for n in range(seed % 7)
    )
    links = (
        f"<li><a href=/>{generate_text(seed + n, 2, 'de')}</a>"
        for n in range(3 + seed % 3)
    )
    source = LAYOUTS[layout].format(
        number=seed,
        title=f"<h1>{blocks[0]}</h1>",
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        divs="".join(f"<div>{block}</div>" for block in blocks[1:]),
        first=f"<p>{blocks[1]}",
        rest="".join(f"<p>{block}" for block in blocks[2:]),
        menu=f"<ul>{''.join(links)}</ul>",
        advert=generate_text(seed, 8, "ru"),
        comments="".join(comments),
        notice=generate_text(0, 150, "ru"),
    )
    return source, blocks


def induce_wrapper(*pages):
    return reduce(
        Node.absorb, (Node.loads(Node.of(parse_page(page)).dumps()) for page in pages)
    )


def induce_wrapper_by_level(pages):
    """Build a serialized wrapper by tree reduction, merging and serializing at each level as for a large host."""
    wrappers = [Node.of(parse_page(page)).dumps() for page in pages]
    while len(wrappers) > 1:
        wrappers = [
            reduce(Node.absorb, map(Node.loads, bucket)).dumps()
            for bucket in batched(wrappers, WRAPPERS_PER_BUCKET)
        ]
    return wrappers[0]


def make_page_with_ids(seed, tag="p", extra_html=""):
    rng = random.Random(seed)
    element_ids = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(4)]
    blocks = [
        generate_text(seed, 5),
        *(generate_text(10 * seed + n, 80) for n in range(3)),
    ]
    first, *rest = (
        f"<{tag} id={element_id}>{block}</{tag}>"
        for element_id, block in zip(element_ids, blocks[1:])
    )
    source = (
        f"<div class=post-header><h1>{blocks[0]}</h1></div>"
        f"<div class=text>{first}{extra_html.format(name=element_ids[3])}{''.join(rest)}</div>"
        f"<div class=teaser>{generate_text(seed, 17, 'de')}</div>"
    )
    return source, "\n\n".join(blocks)


def read(page, *other_pages):
    return ArticleExtractor(induce_wrapper(page, *other_pages)).read(parse_page(page))


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (
            ["<h1>a</h1><h2>same</h2>", "<h1>b</h1><h2>same</h2>"],
            "<h1>#slot</><h2>#fixed</>",
        ),
        (
            ["<h1>a</h1><h2>b</h2><p>c", "<h1>a</h1><p>d"],
            "<h1>#fixed</>(<h2>#fixed</>)?<p>#slot</>",
        ),
        (["<pre>a</pre>", "<pre>b</pre><pre>c</pre><pre>d</pre>"], "(<pre>#slot</>)+"),
        (
            ["<dl><dt>a<dd>b", "<dl><dt>c<dd>d<dt>e<dd>f<dt>g<dd>h"],
            "<dl>((<dt>#slot</>)?(<dd>#slot</>)?)+</>",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "<div>#fixed</><div>#slot</>",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optional_nodes_and_repeated_groups(
    pages, pattern
):
    assert (
        induce_wrapper(*pages).pattern()
        == induce_wrapper(*pages[::-1]).pattern()
        == f"<>{pattern}</>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_separates_article_from_boilerplate(layout):
    pages = [make_page(layout, seed) for seed in range(1, 15)]
    extractor = ArticleExtractor(induce_wrapper(*(source for source, _ in pages)))
    for source, blocks in pages:
        assert extractor.read(parse_page(source)) == blocks


@pytest.mark.parametrize("layout", ["semantic", "named", "divs", "sections"])
@pytest.mark.parametrize("copies", [0, 5])
def test_extracts_single_or_duplicated_page_from_markup_alone(layout, copies):
    source, blocks = make_page(layout, 6)
    assert read(source, *[source] * copies) == blocks


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("copies", [1, 4, 1000])
def test_duplicate_pages_keep_own_blocks_and_drop_host_notice(tag, copies):
    def build_page(seed, fetch_id, lead="", section=""):
        blocks = [
            generate_text(seed, 5),
            lead,
            generate_text(100 + seed, 25),
            section,
            generate_text(200 + seed, 25),
        ]
        source = (
            f"<{tag} class=x><h1>{blocks[0]}</h1><p class=lead>{lead}</p><p>{blocks[2]}</p>"
            f"<section id=history><p>{section}</section><div class=n>{generate_text(0, 30, 'ru')}</div>"
            f"<div class=ad>offer {fetch_id}</div><ul><li><a href=/>link {fetch_id}</a></ul><p>{blocks[4]}</p></{tag}>"
            f"<div class=y>teaser {fetch_id}</div>"
        )
        return source, "\n\n".join(filter(None, blocks))

    pages = [build_page(seed, seed) for seed in range(1, 15)]
    pages += [
        build_page(0, fetch_id, generate_text(300, 20), generate_text(301, 900))
        for fetch_id in range(copies)
    ]
    wrapper = induce_wrapper_by_level(source for source, _ in pages)
    assert (
        sum(extract_page_text(source, wrapper) != text for source, text in pages) == 0
    )


@pytest.mark.parametrize("copies", [1, 4, 1000])
def test_duplicate_pages_keep_own_trailing_section(copies):
    pages = [
        f"<div class=text><h1>{generate_text(n, 5)}</h1><p>{generate_text(100 + n, 25)}</p>"
        for n in range(15)
    ]
    source = f"{pages[0]}<section id=history><p>long ago</section>"
    assert read(source, *[source] * (copies - 1), *pages[1:]) == [
        generate_text(0, 5),
        generate_text(100, 25),
        "long ago",
    ]


def test_duplicate_error_pages_do_not_dominate_wrapper():
    error_page = "<div class=post-header><h1>Not found</h1></div><p class=error>This page does not exist."
    pages = [make_page("divs", seed) for seed in range(1, 15)]
    wrapper = induce_wrapper_by_level(
        [*(source for source, _ in pages), *[error_page] * 1000]
    )
    assert [extract_page_text(source, wrapper) for source, _ in pages] == [
        "\n\n".join(blocks) for _, blocks in pages
    ]


def test_block_repeated_within_one_article_is_not_boilerplate():
    verses = [generate_text(seed, 12) for seed in range(40)]
    source = "<article>" + "".join(
        f"<section><p>{verse}<p class=refrain>la la</section>" for verse in verses
    )
    assert read(source, "<article><p>another") == [
        block for verse in verses for block in (verse, "la la")
    ]


def test_supports_multiple_layouts_per_host():
    pages = [
        make_page(["semantic", "named", "divs", "sections"][seed % 4], seed)
        for seed in range(1, 25)
    ]
    wrapper = induce_wrapper(*(source for source, _ in pages)).dumps()
    assert [extract_page_text(source, wrapper) for source, _ in pages] == [
        "\n\n".join(blocks) for _, blocks in pages
    ]


def test_handles_html_entities_whitespace_and_malformed_markup():
    source = (
        "<title>t</title><script>let end = '</p><p>x'</script><ARTICLE><h1>A &amp;amp; B&#33;</h1><!-- <p>no -->"
        "<p> in<b>line</b>\n\t<a title='a > b' href=x>link</a><br>1 < 2<span hidden>no</span><p>&lt;p&gt;&nbsp;z"
        f"</div><ul><li>one<li>two</ul><svg><text>no</text></svg>loose &#{'9' * 5000};"
    )
    assert read(source) == [
        "A &amp; B!",
        "inline link 1 < 2",
        "<p> z",
        "one",
        "two",
        "loose �",
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from("p h2 pre blockquote div".split()), max_size=45),
        min_size=1,
        max_size=5,
    )
)
def test_keeps_all_article_blocks_for_any_tag_sequence(tag_sequences):
    texts = [
        [f"page {page} block {n}" for n in range(len(tags))]
        for page, tags in enumerate(tag_sequences)
    ]
    bodies = (
        "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(*page))
        for page in zip(tag_sequences, texts)
    )
    pages = [f"<nav>menu</nav><article>{body}</article>" for body in bodies]
    extractor = ArticleExtractor(induce_wrapper(*pages))
    assert [extractor.read(parse_page(page)) for page in pages] == texts


def test_wrapper_size_is_bounded_without_losing_text():
    texts = [generate_text(seed, 1 + seed % 50) for seed in range(2000)]
    source = "<article>" + "".join(
        f"<p class={generate_text(n, 3).replace(' ', 'x')}>{text}"
        for n, text in enumerate(texts)
    )
    wrapper = induce_wrapper_by_level(
        [source, "<article><p>one", "<article><p>another"]
    )
    assert sum(node.count == 1 for node in Node.loads(wrapper).walk()) <= MAX_RARE_NODES
    assert read(source) == extract_page_text(source, wrapper).split("\n\n") == texts


@pytest.mark.parametrize("size", [20, 5000])
def test_extracts_paragraphs_with_unique_ids_at_any_host_size(spark, size):
    pages = [make_page_with_ids(seed) for seed in range(size)]
    pages_df = create_dataframe(
        spark,
        [(n, f"http://a.test/{n}", source) for n, (source, _) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    actual = dict(extract_articles(pages_df).select("page_id", "text").collect())
    assert sum(actual[page_id] != text for page_id, (_, text) in enumerate(pages)) == 0


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("size", [5, 20, 300])
def test_extracts_containers_with_unique_ids_at_any_host_size(tag, size):
    pages = [make_page_with_ids(seed, tag) for seed in range(size)]
    wrapper = induce_wrapper_by_level(source for source, _ in pages)
    assert (
        sum(extract_page_text(source, wrapper) != text for source, text in pages) == 0
    )


def test_separates_menus_from_text_within_repeated_group():
    menu = f"<div id={{name}}><a href=/>{generate_text(0, 900, 'ru')}</a></div>"
    pages = [make_page_with_ids(seed, "div", menu) for seed in range(260)]
    wrapper = induce_wrapper_by_level(source for source, _ in pages)
    assert (
        sum(extract_page_text(source, wrapper) != text for source, text in pages) == 0
    )


@pytest.mark.parametrize(
    ("tags", "depth"),
    [(["div"] * 2, 11), (["div", "section", "blockquote", "figure"], 6)],
)
def test_wrapper_preserves_text_totals_for_branching_page(tags, depth):
    source = "some <a href=/>words</a>"
    for _ in range(depth):
        source = "".join(f"<{tag}>{source}</{tag}>" for tag in tags)
    nodes = list(induce_wrapper(f"<article>{source}").walk())
    num_blocks = len(tags) ** depth
    text_stats = [
        (node.count, node.chars, node.link_chars)
        for node in nodes
        if node.kind == ElementKind.TEXT
    ]
    assert list(map(sum, zip(*text_stats))) == [
        num_blocks,
        10 * num_blocks,
        5 * num_blocks,
    ]
    assert read(f"<article>{source}") == ["some words"] * num_blocks


@pytest.mark.parametrize("depth", [3, 70, 200])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_deep_nesting_does_not_truncate_article_or_leak_boilerplate(tag, depth):
    boilerplate = "<nav><div>menu</div>more</nav><aside><p>side</aside><form>field</form><div class=ad>offer</div>"
    nested = (
        f"<{tag}>" * depth
        + f"<p>deep{boilerplate}<p>deeper<svg>shape</p>last"
        + f"</{tag}>" * depth
    )
    source = f"<div class=page><article><h1>title</h1><p>a</p>{nested}<p>rest</p></article></div>"
    assert read(source) == ["title", "a", "deep", "deeper", "last", "rest"]


def test_extracts_deeply_nested_article():
    page = "<form><nav>menu</nav><article><header><h1>title</h1></header><p>the whole story</article><div>teaser</div>"
    assert read("<div>" * 200 + page) == read(page) == ["title", "the whole story"]


@pytest.mark.parametrize("tags", ["<div>", "<nav><article>"])
def test_deeply_nested_unmatched_tags_take_linear_time(tags):
    start = time.process_time()
    read(tags * 30_000 + "</section><li>x" * 30_000)
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    "unit",
    ["<", "<a b='", "<div>x", "<!--", "<script ", "</p>", "<h2>x</h2><p>y", "&#"],
)
def test_pathological_pages_take_linear_time(unit):
    start = time.process_time()
    read(unit * 30_000)
    assert time.process_time() - start < 10


def find_extraction_mismatches(pages):
    """Extract the pages as a single host and return the texts that differ from their expected blocks."""
    wrapper = induce_wrapper_by_level(source for source, _ in pages)
    return [
        text
        for source, blocks in pages
        if (text := extract_page_text(source, wrapper)) != "\n\n".join(blocks)
    ]


def make_article_blocks(seed, num_paragraphs=3):
    return [
        generate_text(seed, 5),
        *(generate_text(1000 + 10 * seed + n, 40) for n in range(num_paragraphs)),
    ]


def wrap_in_tags(tag, texts):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


@pytest.mark.parametrize("size", [1, 2, 3, 8, 10, 5000])
@pytest.mark.parametrize("attribute", ["id", "class"])
def test_extracts_flat_page_with_paragraph_ids_or_classes_at_any_host_size(
    size, attribute
):
    def build_page(seed):
        title, *texts = blocks = make_article_blocks(seed)
        body = "".join(
            f"<p {attribute}={text[:30].replace(' ', 'x')}>{text}</p>" for text in texts
        )
        advert = generate_text(seed, 12, "ru")
        teaser = generate_text(seed, 17, "de")
        return (
            f"<div class=k>{advert}</div><h1>{title}</h1>{body}<div class=w>{teaser}</div>",
            blocks,
        )

    assert find_extraction_mismatches([build_page(seed) for seed in range(size)]) == []


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("depth", [5, 61, 200, 3000])
def test_extraction_is_independent_of_nesting_depth(layout, depth):
    pages = [make_page(layout, seed) for seed in range(1, 9)]
    assert (
        find_extraction_mismatches(
            [("<div>" * depth + source, blocks) for source, blocks in pages]
        )
        == []
    )


@pytest.mark.parametrize("copies", [2, 3, 4, 300])
@pytest.mark.parametrize("paragraphs", [1, 3])
@pytest.mark.parametrize("changing", ["{n} views", "{words}"])
def test_near_duplicates_differing_in_counter_or_advert_keep_full_article(
    copies, paragraphs, changing
):
    title, *texts = blocks = make_article_blocks(0, paragraphs)
    variants = (
        changing.format(n=7 * n, words=generate_text(n, 6, "de")) for n in range(copies)
    )
    template = f"<div class=q><h1>{title}</h1><div class=t>{wrap_in_tags('p', texts)}</div><div class=v>{{}}</div></div>"
    assert (
        find_extraction_mismatches(
            [(template.format(variant), blocks) for variant in variants]
        )
        == []
    )


@pytest.mark.parametrize("size", [1, 20])
@pytest.mark.parametrize(
    "name",
    ["post tag-social-media", "category-social", "related-work", "comments", "ad"],
)
@pytest.mark.parametrize(
    "layout",
    [
        "<article class='{name}'><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article><div>{comments}</div>",
        "<article class='{name}'><h1>{0}</h1><p>{1}<p>{2}<p>{3}</article><div id=comments>{comments}</div>",
        "<div class='{name}'><h1>{0}</h1><div class='{name}'><p>{1}<p>{2}<p>{3}</div></div><div>{comments}</div>",
        "<div class=q><h2>{0}</h2><div class='{name}'><div>{1}</div><div>{2}</div><div>{3}</div></div></div>",
        "<article><h1>{0}</h1><p>{1}<section id='{name}'><p>{2}</section><p>{3}</article>",
        "<article><h1>{0}</h1><p>{1}<p class='{name}'>{2}<div class='{name}'><p>{3}</div></article>",
        "<div><h1 class='{name}'>{0}</h1><p>{1}<p>{2}</p><section id='{name}'>{3}</section></div>",
    ],
)
def test_boilerplate_class_or_id_does_not_drop_article_text(layout, name, size):
    def build_page(seed):
        records = (
            f"<div>{generate_text(n, 1)}</div><p>{generate_text(seed + n, 90, 'de')}"
            for n in range(6 - seed % 3)
        )
        source = layout.format(
            *make_article_blocks(seed), name=name, comments=wrap_in_tags("div", records)
        )
        return f"<nav><a href=/>home</a></nav>{source}", make_article_blocks(seed)

    assert find_extraction_mismatches([build_page(seed) for seed in range(size)]) == []


@pytest.mark.parametrize(
    ("around", "record"),
    [
        (
            "<section><h2>Comments</h2>{}</section>",
            "<article><footer>{name}</footer><p>{text}</article>",
        ),
        ("<h2>Comments</h2>{}", "<article><h3>{name}</h3><p>{text}</article>"),
        ("{}", "<article><p>{text}</article>"),
        (
            "<div class=z>{}</div>",
            "<div class=y><div class=x>{name}</div><p>{text}</div>",
        ),
        (
            "<div id=comments><h3>Comments</h3><ol>{}</ol></div>",
            "<li class=comment>{name}: {text}",
        ),
    ],
)
def test_drops_comments_inside_article_and_keeps_sections(around, record):
    def build_page(seed):
        sections = [
            (generate_text(seed + n, 3), generate_text(50 * seed + n, 30))
            for n in range(seed % 3)
        ]
        records = (
            record.format(
                name=generate_text(n, 2), text=generate_text(seed + n, 60, "de")
            )
            for n in range(seed % 5)
        )
        body = "".join(
            f"<section><h2>{heading}</h2><p>{text}</section>"
            for heading, text in sections
        )
        title, *texts = blocks = make_article_blocks(seed)
        source = f"<article><h1>{title}</h1>{wrap_in_tags('p', texts)}{body}{around.format(''.join(records))}</article>"
        return source, [*blocks, *(block for section in sections for block in section)]

    assert find_extraction_mismatches([build_page(seed) for seed in range(20)]) == []


@pytest.mark.parametrize("size", [2, 20, 400])
@pytest.mark.parametrize(
    "layout",
    [
        "<h1>{0}</h1><div class=t><div class={name}a>{1}</div><div class={name}b>{2}</div><p>{3}<p>{4}</div>",
        "<h1>{0}</h1><div class=t><div class={name}a>{1}</div><div class={name}b>{2}</div>"
        "<div class={name}c>{3}</div><div class={name}d>{4}</div></div>",
        "<h1>{0}</h1><div class=a><p>{1}</div><div class=b><p>{2}<p>{3}<p>{4}</div><div class=w>{other}</div>",
        "<h1>{0}</h1><div class=a><p>{1}<p>{2}</div><div class=ad>{name}</div><div class=b><p>{3}<p>{4}</div>",
        "<div class=q><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class=c><pre>{4}</pre></div><div class=w>{other}</div></div>",
        "<div class=s><article><p>{other}</article></div><div class=q><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div>",
        "<main><div class=a><h1>{0}</h1><p>{1}</div><article><p>{2}<p>{3}<p>{4}</article></main><div>{other}</div>",
        "<div class=top><h1>Site</h1></div><div class=q><h2>{0}</h2><div class=t><p>{1}<p>{2}<p>{3}<p>{4}</div></div>",
    ],
)
def test_extracts_full_article_split_across_dissimilar_containers(layout, size):
    def build_page(seed):
        boilerplate = generate_text(seed, 30, "de")
        return layout.format(
            *make_article_blocks(seed, 4),
            name=boilerplate[:36].replace(" ", "x"),
            other=boilerplate,
        ), make_article_blocks(seed, 4)

    assert find_extraction_mismatches([build_page(seed) for seed in range(size)]) == []


@pytest.mark.parametrize("size", [1, 3, 20, 300])
@pytest.mark.parametrize(
    ("around", "record"),
    [
        ("<ul>{}</ul>", "<li>{}<ul><li>{}</ul>"),
        ("<ol>{}</ol>", "<li><b>{}</b><p>{}"),
        ("{}", "<div class=qa><div>{}</div><div>{}</div></div>"),
        ("{}", "<div class=code><div>{}</div><pre>{}</pre></div>"),
        ("<div class=l>{}</div>", "<div class=code><div>{}</div><pre>{}</pre></div>"),
        ("<dl>{}</dl>", "<div><dt>{}</dt><dd>{}</dd></div>"),
        ("<table>{}</table>", "<tr><td><a href=/x>{}</a><td>{}"),
        ("{}", "<div class=h><h2><a href=#part>{}</a></h2></div><p>{}</p>"),
        ("{}", "<h2>{}</h2><div><a name=part>{}</a></div>"),
    ],
)
def test_keeps_trailing_lists_code_blocks_and_tables(around, record, size):
    def build_page(seed):
        entries = [
            (generate_text(seed + n, 2), generate_text(50 * seed + n, 30))
            for n in range((seed + 2) % 4)
        ]
        title, *texts = blocks = make_article_blocks(seed)
        trailing_html = around.format(
            "".join(record.format(*entry) for entry in entries)
        )
        return (
            f"<article><h1>{title}</h1>{wrap_in_tags('p', texts)}{trailing_html}</article>",
            [*blocks, *sum(entries, ())],
        )

    assert find_extraction_mismatches([build_page(seed) for seed in range(size)]) == []


@pytest.mark.parametrize("size", [1, 3, 20, 300])
@pytest.mark.parametrize(
    "layout",
    [
        "<article><header><h2><a href=/self>{0}</a></h2></header><div class=c><p>{1}<p>{2}<p>{3}<p>{4}</div></article>",
        "<main><article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</article>{teasers}</main>",
        "<div class=m><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div><div class=k>{cards}</div>",
        "<article><h1>{0}</h1><p>{1}<p>{2}<div class=k>{cards}</div><p>{3}<p>{4}</article>",
        "<a href=/><div class=m><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div>",
        "<main><h1>{0}</h1><article><h2>{1}</h2><p>{2}</article><article><h2>{3}</h2><p>{4}</article></main>",
    ],
)
def test_keeps_linked_titles_and_entries_but_drops_teasers(layout, size):
    def build_page(seed):
        teasers = (
            f"<h3><a href=/x>{generate_text(n, 4, 'de')}</a></h3><p>{generate_text(n, 20, 'de')}"
            for n in range(seed, 99)
        )
        teasers_html = wrap_in_tags("article", islice(teasers, (seed + 2) % 4))
        cards = (
            f"<a href=/x><h3>{generate_text(n, 4, 'de')}</h3><p>{generate_text(seed + n, 150, 'de')}</p></a>"
            for n in range(3)
        )
        return layout.format(
            *make_article_blocks(seed, 4), teasers=teasers_html, cards="".join(cards)
        ), make_article_blocks(seed, 4)

    assert find_extraction_mismatches([build_page(seed) for seed in range(size)]) == []


@pytest.mark.parametrize("fewest", [0, 1])
def test_drops_trailing_comments_section_only_if_empty_on_some_pages(fewest):
    def build_page(seed):
        title, *texts = blocks = make_article_blocks(seed)
        entries = [generate_text(50 * seed + n, 30) for n in range(fewest + seed % 3)]
        section = f"<section id=comments><h3>Comments</h3>{wrap_in_tags('p', entries)}</section>"
        return (
            f"<article><h1>{title}</h1>{wrap_in_tags('p', texts)}{section}",
            blocks + ["Comments", *entries] * fewest,
        )

    assert find_extraction_mismatches([build_page(seed) for seed in range(20)]) == []


def test_template_ids_distinguish_similar_containers():
    def build_page(seed):
        title, *texts = blocks = make_article_blocks(seed)
        sidebar = f"<div id=left><p>{generate_text(seed, 30, 'de')}</div>" * (
            seed % 3 > 0
        )
        return (
            f"<header><h1>{title}</h1><p>{seed}</header>{sidebar}<div id=middle>{wrap_in_tags('p', texts)}</div>",
            blocks,
        )

    assert find_extraction_mismatches([build_page(seed) for seed in range(20)]) == []


def test_distinguishes_long_class_names_with_common_prefix():
    def build_page(seed):
        teaser = f"<div class={'n' * 50}a>{generate_text(seed, 30, 'de')}</div>"
        text = generate_text(seed, 90)
        return f"{teaser}<div class={'n' * 50}b>{text}</div>", [text]

    assert find_extraction_mismatches([build_page(seed) for seed in range(5)]) == []


def test_selects_first_region_on_tie():
    assert read("<div class=a><p>one text</div><div class=b><p>two text</div>") == [
        "one text"
    ]


def test_separating_long_notice_from_article_requires_host_wrapper():
    pages = [make_page("meaningless names", seed) for seed in range(1, 15)]
    assert (
        find_extraction_mismatches(pages) == find_extraction_mismatches(pages[:2]) == []
    )
    assert all(
        extract_page_text(source, None) != "\n\n".join(blocks)
        for source, blocks in pages
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in to_sorted_tuples(
        pq.read_table(f"{sample_dir}/pages.parquet")
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(page_articles(spark, sample_dir)) == expected


def test_returns_text_for_every_edge_case_row(spark, tmp_path):
    long_text = generate_text(0, 200_000)
    cases = [
        *[(1, "http://a.test/1", "<article><p>twice 🚀</article>", "twice 🚀")] * 2,
        (2, "http://A.test/2", "<div><p>another layout</div>", "another layout"),
        (3, "http://a.test/3", None, ""),
        (4, "http://a.test/4", "<nav>menu</nav>", ""),
        (5, "no host", "", ""),
        (None, None, "bare text", "bare text"),
        (6, "http://a.test/6", f"<article><p>{long_text}", long_text),
    ]
    articles_df = page_articles(
        spark, write_table(tmp_path, "pages", [case[:3] for case in cases])
    )
    assert Counter(to_sorted_tuples(articles_df)) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_bucketed_wrapper_induction_is_independent_of_partitioning(
    spark, large_corpus_plans
):
    pages = {page_id: make_page("no names", page_id) for page_id in range(1, 60)}
    pages_df = create_dataframe(
        spark,
        [(n, f"http://a.test/{n}", source) for n, (source, _) in pages.items()],
        SCHEMAS["pages"],
    )
    wrappers_df = infer_wrappers(pages_df, lane_wrappers=4)
    assert to_sorted_tuples(wrappers_df) == to_sorted_tuples(
        infer_wrappers(pages_df.repartition(5), lane_wrappers=4)
    )
    assert Node.loads(wrappers_df.first().wrapper).count == len(pages)
    actual = dict(
        extract_articles(pages_df, wrappers_df).select("page_id", "text").collect()
    )
    assert actual == {
        page_id: "\n\n".join(blocks) for page_id, (_, blocks) in pages.items()
    }
