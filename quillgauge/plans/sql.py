"""Building blocks for the DuckDB statements beside the queries. They favour plainness over speed."""

import re

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_QUOTED_STRING_PATTERN = r"""''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*\""""


def tidy(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '{SPACE}+', ' ', 'g'), ' '), '')"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({tidy(text)}, '{pattern}') THEN CAST({tidy(text)} AS DOUBLE) END)"


def without_html(text: str) -> str:
    return f"regexp_replace(regexp_replace({text}, '<br */?>', ' ', 'g'), '<[^>]*>', '', 'g')"


def tokens(rule: str = "ascii", text: str = "review_text") -> str:
    def runs(characters: str) -> str:
        return f"regexp_extract_all(lower({text}), '[{characters}]+')"

    def chosen(characters: str, pattern: str) -> str:
        return f"list_filter({runs(characters)}, lambda run: regexp_full_match(run, '{pattern}'))"

    return {
        "ascii": runs("a-z0-9_"),
        "unicode": runs(r"\pL\pN_"),
        "alpha": chosen(r"\pL\pN", r"\pL{2,}"),
        "ascii_whole": chosen(r"\pL\pN_", "[a-z0-9_]+"),
    }[rule]


def word_counts(rule: str = "ascii", source: str = "reviews") -> str:
    return f"SELECT word, count(*) AS n FROM (SELECT unnest({tokens(rule)}) AS word FROM {source}) GROUP BY word"


def top(rows: str, order: str, per: str = "", k: int = 10) -> str:
    """The first `k` rows, overall or per group, with their place in the first column."""
    window = f"PARTITION BY {per} ORDER BY {order}" if per else f"ORDER BY {order}"
    return f"SELECT CAST(row_number() OVER ({window}) AS INT) AS place, * FROM ({rows}) QUALIFY place <= {k}"


def total(value: str) -> str:
    return f"CAST(coalesce(sum({value}), 0) AS BIGINT)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def score(pos: str = "pos", neg: str = "neg") -> str:
    return f"coalesce((({pos}) - ({neg})) / nullif(({pos}) + ({neg}), 0), 0)"


def mean(value: str) -> str:
    """Adding zero turns DuckDB's negative zero into a plain one."""
    return f"(round(avg({value}), 12) + 0.0)"


def label(value: str = "score") -> str:
    return f"(CASE WHEN {value} > 0 THEN 'good' WHEN {value} < 0 THEN 'bad' ELSE 'neutral' END)"


def rounded_quotient(dividend: str, divisor: str, decimals: int = 2) -> str:
    """A quotient of counts with halves going up, worked out in whole numbers."""
    scale = 10**decimals
    return f"(((2 * {scale} * ({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)) / {scale})"


def percentage(part: str, whole: str, decimals: int = 2) -> str:
    return f"coalesce({rounded_quotient(f'100 * {part}', whole, decimals)}, 0)"


def labelled(credits: str = "credits", titles: str = "scored_titles") -> str:
    """Score and label every author of a table of credits."""
    return f"""
        SELECT author, score, n_books, {label()} AS label FROM (
            SELECT author, coalesce({mean("t.score")}, 0) AS score, count(t.score) AS n_books
            FROM {credits} c LEFT JOIN {titles} t USING (title) GROUP BY author)"""


def match_report(authors: str = "labelled_authors") -> str:
    """Authors and matched authors for each label and for all."""
    return f"""
        SELECT *, {percentage("n_matched", "n_authors")} AS match_pct FROM (
            SELECT l.label, count(a.author) AS n_authors, count(p.author_name) AS n_matched
            FROM (VALUES ('good'), ('bad'), ('neutral'), ('all')) l(label)
            LEFT JOIN {authors} a ON l.label IN (a.label, 'all')
            LEFT JOIN profile_names p ON p.author_name = a.author GROUP BY l.label)"""


def credits(rule: str = "literal") -> str:
    return f"""
        SELECT row_id, CAST(generate_subscripts({rule}_names, 1) AS INT) AS author_no, title,
               unnest({rule}_names) AS author
        FROM book_names"""


def list_entries(names: str, column: str) -> str:
    """What reading a comma-separated list of these names gives."""
    entry = r"regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    pieces = f"SELECT unnest(string_split({column}, ',')) AS piece FROM {names}"
    return f"SELECT DISTINCT {entry} AS entry FROM ({pieces}) WHERE entry <> ''"


def _items(cell: str) -> str:
    unescaped = r"""
        CASE WHEN regexp_full_match(piece, '\\[xuU][0-9a-fA-F]+') THEN chr(CAST('0x' || piece[3:] AS INT))
             WHEN piece IN ('\\', '\''', '\"', '\t', '\n', '\r') THEN translate(piece[2:], 'tnr', E'\t\n\r')
             ELSE piece END"""
    pieces = r"regexp_extract_all(item[2:-2], '\\x.{2}|\\u.{4}|\\U.{8}|\\.|[^\\]+')"
    return rf"""
        CASE WHEN regexp_full_match({cell}, '\[ ?(({_QUOTED_STRING_PATTERN}) ?(, ?({_QUOTED_STRING_PATTERN}) ?)*(, ?)?)?\]')
             THEN list_transform(regexp_extract_all({cell}, '{_QUOTED_STRING_PATTERN}'), lambda item:
                  coalesce(array_to_string(list_transform({pieces}, lambda piece: {unescaped}), ''), ''))
             WHEN contains({cell}, '[') AND contains({cell}, ']')
             THEN list_transform(string_split(trim({cell}, '[]'), ','), lambda item: trim(trim(item, ' '), '''"'))
        END"""


def _repair_list(cell: str) -> str:
    escaped = r"""
        CASE WHEN c = '\' OR (c = '''' AND contains(item, '"')) THEN '\' || c
             WHEN c = ' ' OR NOT regexp_full_match(c, '[\pC\pZ]') THEN c
             WHEN unicode(c) IN (9, 10, 13) THEN '\' || translate(c, E'\t\n\r', 'tnr')
             WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c)) ELSE printf('\U%08x', unicode(c)) END"""
    mark = """(CASE WHEN contains(item, '''') AND NOT contains(item, '"') THEN '"' ELSE '''' END)"""
    quoted = f"concat({mark}, array_to_string(list_transform(string_split(item, ''), lambda c: {escaped}), ''), {mark})"
    joined = (
        f"array_to_string(list_transform({cell}_items, lambda item: {quoted}), ', ')"
    )
    return f"CASE WHEN {cell}_items IS NULL THEN {cell} ELSE concat('[', {joined}, ']') END"


def _names(pieces: str, cleaned: str) -> str:
    return f"coalesce(list_filter(list_transform({pieces}, lambda piece: {cleaned}), lambda name: name <> ''), [])"


def split_names(cell: str) -> str:
    return _names(f"string_split(trim({cell}, '[]'''), ''',''')", "trim(piece, ''' ')")


def _toggle_names(cell: str) -> str:
    pieces = rf"regexp_extract_all(regexp_extract({cell}, '\[(.*)\]', 1), '(?:[^,'']|''[^'']*(?:''|$))+')"
    return _names(pieces, """trim(translate(piece, '''"', ''), ' ')""")


# Common table expressions, each of which may use those above it.
_CTES = {
    "review_tokens": f"""
        SELECT row_id, CAST(generate_subscripts(words, 1) AS INT) AS position, unnest(words) AS word
        FROM (SELECT row_id, {tokens()} AS words FROM reviews)""",
    "review_hits": f"""
        SELECT row_id, count(word) AS n_tokens,
               {count_if("polarity = 'positive'")} AS pos, {count_if("polarity = 'negative'")} AS neg
        FROM reviews LEFT JOIN review_tokens USING (row_id) LEFT JOIN lexicon USING (word) GROUP BY row_id""",
    "titled_reviews": f"""
        SELECT * REPLACE ({tidy("title")} AS title) FROM reviews
        WHERE {tidy("title")} IS NOT NULL AND {tidy("review_text")} IS NOT NULL""",
    "scored_titles": f"""
        SELECT *, pos + neg AS total, {score()} AS score FROM (
            SELECT title, count(*) AS n_reviews, {total("pos")} AS pos, {total("neg")} AS neg
            FROM titled_reviews JOIN review_hits USING (row_id) GROUP BY title)""",
    "book_items": f"""
        SELECT *, {_items("authors")} AS authors_items, {_items("categories")} AS categories_items FROM (
            SELECT row_id, {tidy("title")} AS title, {tidy("authors")} AS authors, {tidy("categories")} AS categories
            FROM books)""",
    "repaired_books": f"""
        SELECT * REPLACE ({_repair_list("authors")} AS authors, {_repair_list("categories")} AS categories)
        FROM book_items""",
    "book_names": f"""
        SELECT row_id, title, {_names("authors_items", tidy("piece"))} AS literal_names,
               {_toggle_names("authors")} AS toggle_names, {split_names("authors")} AS split_names,
               {_names("categories_items", tidy("piece"))} AS category_names
        FROM repaired_books""",
    "credits": credits(),
    "book_categories": "SELECT row_id, title, unnest(category_names) AS category FROM book_names",
    "latest_books": """
        SELECT title, row_id, authors, categories FROM book_items
        WHERE title IS NOT NULL AND authors_items IS NOT NULL AND authors <> '[]'
        QUALIFY row_id = max(row_id) OVER (PARTITION BY title)""",
    "labelled_authors": labelled(),
    "named_profiles": f"""
        SELECT * REPLACE ({tidy("author_name")} AS author_name) FROM author_profiles
        WHERE {tidy("author_name")} IS NOT NULL""",
    "profile_names": "SELECT DISTINCT author_name FROM named_profiles",
    "flagged_authors": "SELECT *, author IN (SELECT author_name FROM profile_names) AS matched FROM labelled_authors",
}


def statement(select: str, **own_steps: str) -> str:
    """A complete statement: the shared steps that it mentions, then its own steps, then the final select."""
    used: list[str] = []
    for name, step in reversed((_CTES | own_steps).items()):
        if re.search(rf"\b{name}\b", " ".join([*used, select])):
            used.insert(0, f"{name} AS ({step})")
    return "WITH " + ",\n".join(used) + f"\n{select}" if used else select
