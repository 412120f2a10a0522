"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens generated by the same template fragment
have equal vectors, and so form an equivalence class. The frequent classes that contain markup make up the host's
template. A class is valid on a page if its tokens appear in a consistent order and it nests properly with the other
classes. All other text fills the template's slots, and the article is the slot that holds most of the host's prose
(non-link text).

Each vector is represented by a single additive hash, so even the largest host needs only aggregations.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    flatten,
    lower,
    regexp_extract,
    shiftrightunsigned,
    struct,
    trim,
    when,
    xxhash64,
)

from quillgauge.functions.basics import named
from quillgauge.llm.frames import chunk_slices, stored, utf8
from quillgauge.llm.html_tokens import (
    CONTAINERS,
    HEADINGS,
    START,
    TEXT,
    Element,
    Token,
    hash_token,
    names_furniture,
    tokenize,
)
from quillgauge.operators.relational import skew_join, make_temp_column_name

_HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_VECTOR_MODULUS = 2**62
# Classes on at least this fraction of a host's pages total at most ten average pages of tokens, so they are joined to
# all its pages as a single row. Rarer classes are unbounded in number, so each is joined only to pages that contain it.
_MIN_BOILERPLATE_SHARE = 0.1
# Elements whose text is quoted, and so identical wherever it appears, and elements whose items belong together.
_QUOTE_TAGS = frozenset({"blockquote", "pre"})
_LIST_TAGS = frozenset({"dl", "figure", "ol", "table", "ul"})
_ITEM_TAGS = frozenset(
    {"caption", "dd", "dt", "figcaption", "li", "tbody", "td", "th", "tr"}
)


class TemplateEntry(NamedTuple):
    """A template token's class, whether it repeats within a page, its mean prose length, and its page count."""

    vector: int
    repeats: bool
    prose: float
    n_pages: int = 0


@dataclass
class _TokenStats:
    """Partial aggregates for a token over a set of pages. `vector` is the sum of its (page, count) hashes."""

    token: int
    host: int
    is_markup: int
    n_pages: int = 0
    n_occurrences: int = 0
    prose: int = 0
    vector: int = 0


def infer_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Infer the `template` fragments for each `host` hash from the `page_id`, `url` and `html` of all pages.

    A class is frequent if it appears on at least `min_pages` pages, regardless of host size. A fragment applies to
    the pages that contain its `anchor` token. A host's widespread classes share one fragment anchored at the root
    token, whose key is the host hash. Every other class is a separate fragment anchored at one of its tags. Hosts
    without a frequent class are omitted.
    """
    page_hash = xxhash64("page_id", "url").alias("page")
    keyed_pages = pages.select(
        _host_hash().alias("host"), page_hash, utf8("html").alias("html")
    )
    partial_stats = keyed_pages.mapInArrow(
        _count_tokens, ", ".join(f"{field.name} long" for field in fields(_TokenStats))
    )
    token_stats = partial_stats.groupBy("host", "token", "is_markup").agg(
        *(F.sum(name).alias(name) for name in ("n_pages", "n_occurrences", "prose")),
        xxhash64(F.sum(col("vector").cast("decimal(20, 0)")) % _VECTOR_MODULUS).alias(
            "vector"
        ),
    )
    frequent_tokens = stored(token_stats.where(col("n_pages") >= min_pages))
    host_page_counts = frequent_tokens.where("token = host").select(
        "host", col("n_pages").alias("host_pages")
    )
    joined_df = skew_join(frequent_tokens, host_page_counts, "host")
    entry = struct(
        "token",
        "vector",
        (col("n_occurrences") > col("n_pages")).alias("repeats"),
        (col("prose") / col("n_pages")).alias("prose"),
        "n_pages",
    )
    classes = joined_df.groupBy("host", "vector").agg(
        collect_list(entry).alias("entries"),
        F.min(when(col("is_markup") > 0, col("token"))).alias("tag"),
        F.max(col("n_pages") >= _MIN_BOILERPLATE_SHARE * col("host_pages")).alias(
            "is_widespread"
        ),
    )
    # Text shared by many pages that has no markup of its own, such as a syndicated article, is still content.
    markup_classes = classes.where("tag IS NOT NULL").withColumn(
        "anchor", expr("IF(is_widespread, host, tag)")
    )
    return stored(
        markup_classes.groupBy("host", "anchor").agg(
            flatten(collect_list("entries")).alias("template")
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with each page's article text, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    If `templates` is not provided, it is inferred from `pages`.

    Null or empty `html` yields an empty string, and pages are parsed in full regardless of length or depth. Pages
    without a `url` are treated as one host. If a host has no template, only the page's own markup and prose are used.
    Duplicate pages each get their text, even if the host has no other pages. Containers that tie for the most prose
    are all kept. Empty input produces empty output.
    """

    @arrow_udf("string")
    def extract_text(
        htmls: pa.Array,
        hosts: pa.Array,
        host_fragments: pa.Array,
        page_fragments: pa.Array,
    ) -> pa.Array:
        template_cache, texts = {}, []
        for html, host, host_fragment, page_fragment in zip(
            htmls, hosts.to_pylist(), host_fragments, page_fragments
        ):
            if host not in template_cache:
                template_cache[host] = _parse_entries(host_fragment)
            tokens = tokenize(html.as_py().decode(errors="replace"), host)
            texts.append(
                main_text(tokens, template_cache[host] | _parse_entries(page_fragment))
            )
        return pa.array(texts, pa.string())

    host_col, content_col, host_template_col, page_template_col = (
        f"{make_temp_column_name(pages)}_{name}"
        for name in ("host", "content", "shared", "own")
    )
    templates = infer_templates(pages) if templates is None else templates
    host_templates = templates.where("anchor = host").select("host", "template")
    joined_df = skew_join(
        pages.withColumn(host_col, _host_hash()),
        host_templates.toDF(host_col, host_template_col),
        host_col,
        "left",
    )
    page_templates = _match_page_templates(pages, templates.where("anchor != host"))
    joined_df = skew_join(
        joined_df.withColumn(content_col, _content_hash()),
        page_templates.toDF(content_col, page_template_col),
        content_col,
        "left",
    )
    passthrough_cols = (named(name) for name in pages.columns if name.lower() != "text")
    return joined_df.select(
        *passthrough_cols,
        extract_text(
            utf8("html"), host_col, host_template_col, page_template_col
        ).alias("text"),
    )


def main_text(tokens: list[Token], template: dict[int, TemplateEntry]) -> str:
    """Return the article text in a page's main element, including the title if it precedes that element."""
    valid = valid_classes(tokens, template)
    template = {key: entry for key, entry in template.items() if entry.vector in valid}
    blocks = _filter_boilerplate(tokens, template)
    main = _find_main_element(tokens, blocks, template)
    if main.parent and any(
        token.element.is_suspect for token in tokens[main.first : main.last]
    ):
        blocks = _filter_boilerplate(tokens, template, trusted=main)
    main_blocks = [
        token for token in blocks if main.first <= token.element.first <= main.last
    ]
    layout_classes = {
        template[key].vector for key in (tokens[0].key, main.path) if key in template
    }
    duplicate_classes = _find_duplicate_article_classes(
        main_blocks, template, layout_classes, _expected_prose_length(main, template)
    )
    static_template = {
        key: entry
        for key, entry in template.items()
        if entry.vector not in duplicate_classes
    }
    article_blocks = _select_article_blocks(tokens, main, main_blocks, static_template)
    if article_blocks and not any(
        token.element.tag == "h1" for token in article_blocks
    ):
        titles = [
            token
            for token in blocks
            if token.element.tag == "h1" and token.element.last < main.first
        ]
        article_blocks = [token for token in titles if token.key not in template][
            -1:
        ] + article_blocks
    return "\n".join(token.text for token in article_blocks)


def valid_classes(tokens: list[Token], template: dict[int, TemplateEntry]) -> set[int]:
    """Return the classes whose tokens repeat in a consistent order on this page and nest properly with all others.

    An occurrence is properly nested if it lies between two adjacent tokens of the enclosing occurrence. When two
    classes interleave, the smaller one is dropped.
    """
    matches = [
        (token.key, template[token.key].vector)
        for token in tokens
        if token.key in template
    ]
    sequences = defaultdict(list)
    for key, vector in matches:
        sequences[vector].append(key)
    sizes = {vector: len(set(keys)) for vector, keys in sequences.items()}
    valid = {
        v
        for v, keys in sequences.items()
        if keys == keys[: sizes[v]] * (len(keys) // sizes[v])
    }

    open_classes, n_seen = [], Counter()
    for _, vector in matches:
        if vector not in valid:
            continue
        if n_seen[vector] % sizes[vector] == 0:
            open_classes.append(vector)
        while vector in valid and open_classes[-1] != vector:
            smaller_class = min(open_classes[-1], vector, key=sizes.get)
            valid.remove(smaller_class)
            open_classes.remove(smaller_class)
        n_seen[vector] += 1
        if vector in valid and n_seen[vector] % sizes[vector] == 0:
            open_classes.pop()
    return valid


def _host_hash() -> Column:
    return shiftrightunsigned(xxhash64(lower(regexp_extract(trim("url"), _HOST, 1))), 2)


def _content_hash() -> Column:
    return xxhash64(_host_hash(), utf8("html"))


def _parse_entries(fragment: pa.ListScalar) -> dict[int, TemplateEntry]:
    return {
        entry.pop("token"): TemplateEntry(**entry) for entry in fragment.as_py() or ()
    }


def _match_page_templates(pages: DataFrame, fragments: DataFrame) -> DataFrame:
    """Join pages to fragments on anchor tokens, returning each matched page's `content` hash and merged `template`."""

    @arrow_udf("array<long>")
    def extract_tag_keys(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        parsed = (
            tokenize(html.as_py().decode(errors="replace"), host)
            for html, host in zip(htmls, hosts.to_pylist())
        )
        keys = [
            list({token.key for token in tokens if token.kind != TEXT})
            for tokens in parsed
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    keyed_pages = pages.select(
        _host_hash().alias("host"),
        _content_hash().alias("content"),
        utf8("html").alias("html"),
    )
    candidate_pages = skew_join(
        keyed_pages, stored(fragments.select("host").distinct()), "host", "left_semi"
    )
    anchors = candidate_pages.select(
        "content", explode_outer(extract_tag_keys("html", "host")).alias("anchor")
    )
    matched_df = skew_join(anchors, fragments, "anchor")
    return stored(
        matched_df.groupBy("content").agg(
            flatten(collect_set("template")).alias("template")
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["html"])
    ):
        stats_by_key = {}
        for host, page_hash, html in zip(*chunk.to_pydict().values()):
            tokens = tokenize(html.decode(errors="replace"), host)
            counts = Counter(token.key for token in tokens)
            count_hashes = {
                count: hash_token(f"{page_hash} {count}")
                for count in set(counts.values())
            }
            for token in tokens:
                if not (stats := stats_by_key.get(token.key)):
                    stats = stats_by_key[token.key] = _TokenStats(
                        token.key, host, int(token.kind != TEXT)
                    )
                if token.kind == START:
                    stats.prose += token.element.prose
                if count := counts.pop(token.key, 0):
                    stats.n_pages += 1
                    stats.n_occurrences += count
                    stats.vector = (
                        stats.vector + count_hashes[count]
                    ) % _VECTOR_MODULUS
        yield pa.RecordBatch.from_pylist(list(map(vars, stats_by_key.values())))


def _filter_boilerplate(
    tokens: list[Token],
    template: dict[int, TemplateEntry],
    trusted: Element | None = None,
) -> list[Token]:
    """Return the text blocks that are not marked up as boilerplate, such as menus, ads or comments.

    Some pages wrap everything in a form, so an element with a title and most of the prose is not boilerplate. A title
    in a header is kept if the header belongs to an article or the title fills a template slot. Within the `trusted`
    element, a partial name match (`is_suspect`) is not enough to drop an element.
    """
    title_ancestors = set()
    for element in (
        token.element
        for token in tokens
        if token.kind == START and token.element.tag in ("h1", "main")
    ):
        while element and element not in title_ancestors:
            title_ancestors.add(element)
            element = element.parent
    blocks, boilerplate = [], None
    for index, token in enumerate(tokens):
        element = token.element
        if boilerplate and index > boilerplate.last:
            boilerplate = None
        if token.kind == TEXT:
            is_slot = element.path in template and token.key not in template
            if not boilerplate or (
                element.tag == "h1"
                and (is_slot or boilerplate.parent.tag in ("article", "main"))
            ):
                blocks.append(token)
        elif (
            token.kind == START
            and (element.is_furniture or element.is_suspect)
            and not boilerplate
        ):
            is_wrapper = (
                element.tag in CONTAINERS
                and 2 * element.prose > tokens[0].element.prose
            )
            is_exempt = (
                trusted
                and not element.is_furniture
                and trusted.first < index < trusted.last
            )
            boilerplate = (
                None
                if is_exempt or is_wrapper and element in title_ancestors
                else element
            )
    return blocks


def _expected_prose_length(
    element: Element, template: dict[int, TemplateEntry]
) -> float:
    entry = template.get(element.path)
    return entry.prose if entry and not entry.repeats else element.prose


def _find_main_element(
    tokens: list[Token], blocks: list[Token], template: dict[int, TemplateEntry]
) -> Element:
    """Find the main content element by descending from the root.

    The descent continues while one container holds most of the non-template prose and little lies outside containers.
    Containers are weighted by their mean prose length on the host, so a short article isn't outweighed by surrounding
    content. A container that is marked up as the article or holds its title takes precedence, unless it is a repeating
    record such as a comment.
    """
    total_prose, static_prose, children, article_ancestors = (
        Counter(),
        Counter(),
        defaultdict(list),
        set(),
    )
    for token in blocks:
        total_prose[token.element] += token.prose
        static_prose[token.element] += token.prose * (token.key in template)
    direct_prose = total_prose - static_prose
    for element in (token.element for token in reversed(tokens) if token.kind == START):
        if total_prose[element] and element.parent:
            total_prose[element.parent] += total_prose[element]
            static_prose[element.parent] += static_prose[element]
            children[element.parent].append(element)
            is_record = element.path in template and template[element.path].repeats
            is_title = (
                element.tag == "h1" and total_prose[element] > static_prose[element]
            )
            if not is_record and (
                element.tag in ("article", "main")
                or is_title
                or element in article_ancestors
            ):
                article_ancestors |= {element, element.parent}

    def compute_weight(element: Element) -> float:
        return max(
            _expected_prose_length(element, template)
            * total_prose[element]
            / element.prose
            - static_prose[element],
            0,
        )

    def is_container(element: Element) -> bool:
        is_paragraph = (
            element.tag == "div"
            and element.is_anonymous
            and element.last == element.first + 2
        )
        return element.tag in CONTAINERS and not is_paragraph

    main = tokens[0].element
    while main.tag != "article" and children[main]:
        weights = {child: compute_weight(child) for child in reversed(children[main])}
        total = sum(weights.values()) + direct_prose[main]
        containers = list(filter(is_container, weights))
        non_container_weight = total - sum(map(weights.get, containers))
        preferred = [
            c
            for c in containers
            if c in article_ancestors
            and (c.tag in ("article", "main") or 4 * weights[c] > total)
        ]
        best = max(preferred or containers, key=weights.get, default=None)
        if (
            not best
            or best.tag == "section"
            and sum(child.tag == "section" for child in containers) > 1
        ):
            break
        if len(preferred) != 1 and (
            2 * weights[best] <= total or 5 * non_container_weight > total
        ):
            break
        main = best
    return main


def _find_duplicate_article_classes(
    blocks: list[Token],
    template: dict[int, TemplateEntry],
    layout_classes: set[int],
    expected_prose: float,
) -> set[int]:
    """Return the classes that represent a single article duplicated across pages.

    Such a class holds more than half of `expected_prose`, or a title outside `layout_classes` (the classes of the root
    and the main element). A site title, by contrast, appears on every page with that layout.
    """
    prose_by_class = Counter()
    for token in (token for token in blocks if token.key in template):
        vector = template[token.key].vector
        prose_by_class[vector] += (
            expected_prose
            if token.element.tag == "h1" and vector not in layout_classes
            else token.prose
        )
    return {
        vector for vector, prose in prose_by_class.items() if 2 * prose > expected_prose
    }


def _select_article_blocks(
    tokens: list[Token],
    main: Element,
    blocks: list[Token],
    template: dict[int, TemplateEntry],
) -> list[Token]:
    """Return the main element's content blocks and any template headings that introduce them.

    A container that starts with template text is an article section, like "Methods", unless it is side content. A
    container that is almost entirely links is treated as a menu, as is such a list outside an `<article>`.
    """
    content_blocks = _select_content_blocks(blocks, main, template)
    eligible = set(blocks)
    selected, headings, new_containers, skip_to = [], [], [], 0
    menu_tags = (
        {"div", "section"} if main.tag == "article" else {"div", "section", "ul", "ol"}
    )
    for index in range(main.first + 1, main.last):
        token = tokens[index]
        element = token.element
        if (
            token.kind == START
            and element.tag in menu_tags
            and 5 * element.prose < element.length
        ):
            skip_to = max(skip_to, element.last)
        elif token.kind == START and element.tag in CONTAINERS:
            new_containers.append(element)
        elif token in eligible and index > skip_to:
            # A heading's scope ends with its container, or at the next heading of the same or a higher level.
            level = element.tag if element.tag in HEADINGS else "h7"
            headings = [
                (heading, end)
                for heading, end in headings
                if index < end and heading.element.tag < level
            ]
            containers, new_containers = [
                c for c in new_containers if index < c.last
            ], []
            if token in content_blocks:
                selected += [*(heading for heading, _ in headings), token]
                headings = []
            elif selected and (
                side_content := [
                    c
                    for c in containers
                    if _is_side_content(c, token, tokens, main, template)
                ]
            ):
                skip_to = side_content[0].last
            elif element.tag in HEADINGS and (
                selected or main.tag == "article" or containers and element.tag != "h1"
            ):
                headings.append(
                    (token, (containers[0] if containers else element.parent).last)
                )
    return selected


def _select_content_blocks(
    blocks: list[Token], main: Element, template: dict[int, TemplateEntry]
) -> set[Token]:
    """Return the blocks that fill template slots, plus recurring blocks that still belong to the article.

    Recurring blocks are kept if they are quotations, paragraphs shared by few pages with this layout, or static items
    of a list or table in which other items vary.
    """
    content_blocks = {token for token in blocks if token.key not in template}
    if len(content_blocks) < len(blocks):
        content_lists = set(map(_find_enclosing_list, content_blocks)) - {None}
        page_threshold = (
            _MIN_BOILERPLATE_SHARE * template[main.path].n_pages
            if main.path in template
            else 0
        )
        for token in set(blocks) - content_blocks:
            enclosing_tags = (
                token.element.tag,
                token.element.parent and token.element.parent.tag,
            )
            is_rare = (
                template[token.key].n_pages < page_threshold
                and token.element.tag not in CONTAINERS
                and main.parent
            )
            if (
                is_rare
                or not _QUOTE_TAGS.isdisjoint(enclosing_tags)
                or _find_enclosing_list(token) in content_lists
            ):
                content_blocks.add(token)
    return content_blocks


def _find_enclosing_list(block: Token) -> Element | None:
    """Return the list, table or figure that contains the block as an item, if any."""
    element = block.element
    while element.tag in _ITEM_TAGS:
        element = element.parent
    return element if element.tag in _LIST_TAGS else None


def _is_side_content(
    container: Element,
    first_block: Token,
    tokens: list[Token],
    main: Element,
    template: dict[int, TemplateEntry],
) -> bool:
    """Return whether a container that starts with template text should be excluded from the article.

    It is excluded if that text is not a heading or is a boilerplate name, if the rest is mostly links, or if it holds
    repeating multi-block records such as comments or teasers. A container with the bulk of the article is always kept.
    """
    if 2 * _expected_prose_length(container, template) >= _expected_prose_length(
        main, template
    ):
        return False
    if first_block.element.tag not in HEADINGS or names_furniture(first_block.text):
        return True
    if 2 * (container.prose - first_block.prose) < container.length - len(
        first_block.text
    ):
        return True
    descendants = (
        token.element
        for token in tokens[container.first + 1 : container.last]
        if token.kind == START
    )
    records = (
        node
        for node in descendants
        if node.tag in ("article", "div", "li") and node.last > node.first + 4
    )
    return any(
        record.path in template and template[record.path].repeats for record in records
    )
