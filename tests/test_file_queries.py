"""Test queries over delivered files against a reference implementation based on Python's csv module."""

import re
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest

from tests import plain
from tests.helpers import assert_same_rows


@pytest.mark.query("clean_csv_files")
def test_clean_records(result, tables):
    assert_same_rows(
        result,
        [
            record.values()
            for file in plain.csv_files(tables)
            for record in file.cleaned()
        ],
    )


@pytest.mark.query("record_counts")
def test_record_counts(result, tables):
    by_dataset = defaultdict(list)
    for file in plain.csv_files(tables):
        by_dataset[file.dataset].append(len(file.records))
    assert_same_rows(
        result,
        [(dataset, len(counts), sum(counts)) for dataset, counts in by_dataset.items()],
    )


@pytest.mark.query("file_record_counts")
def test_record_counts_per_file(result, tables):
    files = plain.csv_files(tables)
    assert_same_rows(
        result,
        [
            (file.file_id, file.file_name, len(file.records), len(file.kept()))
            for file in files
        ],
    )


@pytest.mark.query("chain_record_outcomes")
def test_every_record_has_an_outcome(result, tables):
    books = [
        (book["title"], plain.names(book["authors"]))
        for book in plain.read_delivered_records(tables, "books")
    ]
    titles = {title for title, _ in books}
    authored = {title for title, names in books if names}
    authors = {name for _, names in books for name in names}
    reviewed = {
        review["title"]
        for review in plain.read_delivered_records(tables, "reviews")
        if review["review_text"]
    }

    def get_outcome(record: dict) -> str:
        title = record["title"]
        name = record["author_name"]
        text = record["review_text"]
        checks = {
            "reviews": {
                "no_title": title,
                "no_text": text,
                "no_book": title in titles,
                "no_author": title in authored,
            },
            "books": {
                "no_author": plain.names(record["authors"]),
                "no_title": title,
                "unreviewed": title in reviewed,
            },
            "profiles": {"no_name": name, "unmatched": name in authors},
        }
        return next(
            (
                failure
                for failure, passed in checks[record["dataset"]].items()
                if not passed
            ),
            "used",
        )

    file_ids = defaultdict(list)
    for file in plain.csv_files(tables):
        cleaned = {record["record_no"]: record for record in file.cleaned()}
        file_error = (
            "unassigned_file"
            if file.dataset not in plain.REQUIRED_HEADERS
            else file.missing and "refused_file"
        )
        for record_no, record in enumerate(file.records, 1):
            skip_reason = (
                "repeated_header"
                if record == file.header
                else record_no not in cleaned and "too_many_fields"
            )
            file_ids[
                file.dataset,
                file_error or skip_reason or get_outcome(cleaned[record_no]),
            ].append(file.file_id)
    assert_same_rows(
        result, [(*key, len(ids), len(set(ids))) for key, ids in file_ids.items()]
    )


@pytest.mark.query("sentiment_report_from_files")
def test_sentiment_report(result, tables):
    def ratio(dividend: int, divisor: int) -> float | None:
        return (200 * dividend + divisor) // (2 * divisor) / 100 if divisor else None

    reviews = plain.read_delivered_records(tables, "reviews")
    expected = []
    totals = {}
    counts = Counter(
        token for review in reviews for token in plain.tokens(review["review_text"])
    )
    for polarity in ("positive", "negative"):
        lexicon_words = [
            row["word"]
            for row in plain.table(tables, "lexicon")
            if row["polarity"] == polarity
        ]
        ranked_words = sorted((-counts[word], word) for word in lexicon_words)
        expected += [
            (polarity, rank, word, None, None, -n, None)
            for rank, (n, word) in enumerate(ranked_words, 1)
        ]
        totals[polarity] = -sum(n for n, _ in ranked_words)
    low, high = sorted(totals.values())
    dominant = max(totals, key=totals.get) if low < high else "tie"
    expected.append(
        ("totals", 1, dominant, *totals.values(), low + high, ratio(high, low))
    )
    titles = sorted(
        (-pos - neg, title, pos, neg)
        for title, (_, pos, neg) in plain.title_counts(reviews).items()
    )
    expected += [
        ("titles", n, *row[1:], -row[0], ratio(*row[2:]))
        for n, row in enumerate(titles[:10], 1)
        if row[0]
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("csv_file_check")
def test_file_check(result, tables):
    def build_expected_row(file: plain.CsvFile) -> tuple:
        required = plain.REQUIRED_HEADERS.get(file.dataset, [])
        positions = [
            -1 if name in file.missing else file.header.index(name) for name in required
        ]
        return (
            file.file_id,
            file.dataset,
            file.encoding,
            len(file.header),
            positions,
            file.missing,
            not file.missing,
        )

    assert_same_rows(result, map(build_expected_row, plain.csv_files(tables)))


@pytest.mark.query("csv_bad_records")
def test_bad_records(result, tables):
    expected = []
    for file in plain.csv_files(tables):
        for record_no, record in enumerate(file.records, 1):
            n_fields = len(record)
            n_expected = len(file.header)
            if n_fields != n_expected or record == file.header:
                mismatch_reason = (
                    "too_many_fields" if n_fields > n_expected else "too_few_fields"
                )
                reason = (
                    "repeated_header" if n_fields == n_expected else mismatch_reason
                )
                expected.append(
                    (
                        file.file_id,
                        record_no,
                        reason,
                        n_fields,
                        n_expected,
                        n_fields < n_expected,
                    )
                )
    assert_same_rows(result, expected)


@pytest.mark.query("csv_column_types")
def test_column_types(result, tables):
    columns = defaultdict(list)
    for file in plain.csv_files(tables):
        for name in set(file.header):
            columns[file.dataset, name] += [
                plain.tidy(record[name]) for record in file.kept().values()
            ]

    def profile_column(cells: list[str | None]) -> tuple:
        values = [cell for cell in cells if cell]
        numbers = [value for value in values if plain.number(value) is not None]
        integers = [
            value
            for value in values
            if re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        ]
        data_type = (
            "string"
            if not values or numbers != values
            else "bigint" if integers == values else "double"
        )
        return len(values), len(cells) - len(values), len(numbers), data_type

    assert_same_rows(
        result, [(*key, *profile_column(cells)) for key, cells in columns.items()]
    )


@pytest.mark.query("csv_scan_multiline")
def test_raw_fields(result, tables):
    files = plain.csv_files(tables)
    assert_same_rows(
        result,
        [
            (file.file_id, *record)
            for file in files
            for record in enumerate(file.records, 1)
        ],
    )


@pytest.mark.query("csv_scan_encoding")
def test_raw_columns(result, tables):
    expected = [
        (
            file.file_id,
            record_no,
            file.dataset,
            *map(record.get, ["Title", "review/text", "authors", "name"]),
        )
        for file in plain.csv_files(tables)
        for record_no, record in file.kept().items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("csv_scan_malformed")
def test_padded_records(result, tables):
    expected = [
        (
            file.file_id,
            record_no,
            [
                value
                for _, value in zip_longest(file.header, file.records[record_no - 1])
            ],
        )
        for file in plain.csv_files(tables)
        for record_no in file.kept()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("drop_header_rows")
def test_header_rows_are_dropped(result, tables):
    headers = plain.REQUIRED_HEADERS["reviews"]
    valid_files = [
        file for file in plain.csv_files(tables, "reviews") if not file.missing
    ]
    records = [
        dict(zip(file.header, record))
        for file in valid_files
        for record in file.records
    ]
    rows = [list(map(record.get, headers)) for record in records]
    assert_same_rows(result, [row for row in rows if row != headers])


@pytest.mark.query("reputation_from_files")
def test_report_from_files(result, tables):
    labelled = plain.classify(
        plain.read_delivered_records(tables, "books"),
        plain.read_delivered_records(tables, "reviews"),
    )
    names = {
        record["author_name"]
        for record in plain.read_delivered_records(tables, "profiles")
    } - {None}
    assert_same_rows(result, plain.match_summary(labelled, names))


@pytest.mark.query("merge_delivered_reviews")
def test_merged_title_counts_match_full_recompute(result, tables):
    old = plain.table(tables, "reviews")
    new = plain.read_delivered_records(tables, "reviews")
    stored = plain.title_counts(old)
    delivered = plain.title_counts(new)

    def get_change_type(title: str) -> str:
        return (
            "inserted"
            if title not in stored
            else "updated" if title in delivered else "unchanged"
        )

    merged = plain.title_counts(old + new).items()
    expected = [
        (title, n, pos, neg, float(plain.score(pos, neg)), get_change_type(title))
        for title, (n, pos, neg) in merged
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("relabel_after_delivery")
def test_relabelled_authors(result, tables):
    books = plain.table(tables, "books")
    reviews = plain.table(tables, "reviews")
    old = defaultdict(lambda: (None, 0, None), plain.classify(books, reviews))
    new = plain.classify(
        books + plain.read_delivered_records(tables, "books"),
        reviews + plain.read_delivered_records(tables, "reviews"),
    )
    changes = [
        (name, old[name][2], label, old[name][0], score)
        for name, (score, _, label) in new.items()
    ]
    assert_same_rows(result, [change for change in changes if change[1] != change[2]])


@pytest.mark.query("stream_review_files")
def test_streamed_records(result, tables):
    columns = ("file_id", "record_no", "title", "review_score", "review_text")
    records = plain.read_delivered_records(tables, "reviews")
    assert_same_rows(
        result,
        [
            (*map(record.get, columns), *plain.hits(record["review_text"]))
            for record in records
        ],
    )
