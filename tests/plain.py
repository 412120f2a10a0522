"""Simple, unoptimized single-machine reference implementations used to verify the library's Spark results."""

import ast
import csv
import io
import re
import warnings
from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq

from quillgauge import DEFAULT_LEXICON

REQUIRED_HEADERS = {
    "reviews": ["Title", "review/text"],
    "books": ["Title", "authors"],
    "profiles": ["name"],
}

csv.field_size_limit(2**30)


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def tidy(text: str | None) -> str | None:
    return " ".join((text or "").split()) or None


def number(text: str | None) -> float | None:
    try:
        return (
            float(text.strip()) if set(text.strip()) <= set("0123456789+-.eE") else None
        )
    except (AttributeError, ValueError):
        return None


def tokens(text: str | None) -> list[str]:
    return re.findall("[a-z0-9_]+", (text or "").lower())


def hits(text: str | None, lexicon=DEFAULT_LEXICON) -> tuple[int, int]:
    counts = Counter(tokens(text))
    return sum(counts[word] for word in lexicon.positive), sum(
        counts[word] for word in lexicon.negative
    )


def items(cell: str | None) -> list[str] | None:
    cell = tidy(cell) or ""
    if not set("[]") <= set(cell):
        return None
    parsed = _parse_string_list(cell)
    return (
        parsed
        if parsed is not None
        else [item.strip(" ").strip("\"'") for item in cell.strip("][").split(",")]
    )


def _parse_string_list(source: str) -> list[str] | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            node = ast.parse(source, mode="eval").body
    except (SyntaxError, ValueError):
        return None
    values = (
        [getattr(element, "value", None) for element in node.elts]
        if isinstance(node, ast.List)
        else [None]
    )
    return values if all(isinstance(value, str) for value in values) else None


def repaired(cell: str | None) -> str | None:
    return tidy(cell) if items(cell) is None else repr(items(cell))


def names(cell: str | None) -> list[str]:
    return [name for name in map(tidy, items(cell) or []) if name]


def title_counts(reviews: list[dict]) -> dict[str, tuple[int, int, int]]:
    """Count reviews, positive hits and negative hits per title."""
    counts_by_title = defaultdict(list)
    for review in reviews:
        if tidy(review["title"]) and tidy(review["review_text"]):
            counts_by_title[tidy(review["title"])].append(
                (1, *hits(review["review_text"]))
            )
    return {
        title: tuple(map(sum, zip(*rows))) for title, rows in counts_by_title.items()
    }


def score(pos: int, neg: int) -> Fraction:
    return Fraction(pos - neg, pos + neg or 1)


def label(value: float, margin: float = 0) -> str:
    return "good" if value > margin else "bad" if value < -margin else "neutral"


def classify(
    books: list[dict], reviews: list[dict], parse_names=names
) -> dict[str, tuple[float, int, str]]:
    """Return the mean score, number of scored book credits and label for each author."""
    counts = title_counts(reviews)
    scores = defaultdict(list)
    for book in books:
        title = tidy(book["title"])
        for name in parse_names(book["authors"]):
            scores[name] += [score(*counts[title][1:])] if title in counts else []
    means = {
        name: float(round(sum(values, Fraction()) / (len(values) or 1), 12))
        for name, values in scores.items()
    }
    return {
        name: (mean, len(scores[name]), label(mean)) for name, mean in means.items()
    }


def match_summary(
    labelled_authors: dict[str, tuple], profile_names: set[str]
) -> list[tuple]:
    rows = []
    for group in ("good", "bad", "neutral", "all"):
        authors = {
            name
            for name, (*_, author_label) in labelled_authors.items()
            if group in (author_label, "all")
        }
        n_matched = len(authors & profile_names)
        basis_points = int(
            Fraction(10_000 * n_matched, len(authors) or 1) + Fraction(1, 2)
        )
        rows.append(
            (group, len(authors), n_matched, basis_points / 100, len(profile_names))
        )
    return rows


def authors(folder: str) -> set[str]:
    return {name for book in table(folder, "books") for name in names(book["authors"])}


def profile_names(folder: str) -> set[str]:
    return {
        tidy(profile["author_name"]) for profile in table(folder, "author_profiles")
    } - {None}


@dataclass
class CsvFile:
    file_id: int
    dataset: str
    file_name: str
    encoding: str
    header: list[str]
    records: list[list[str]]

    @classmethod
    def parse(
        cls, file_id: int, dataset: str, file_name: str, file_bytes: bytes
    ) -> "CsvFile":
        is_utf8 = file_bytes.decode(errors="replace").encode() == file_bytes
        text = file_bytes.decode("utf-8-sig" if is_utf8 else "latin-1")
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="\n")) if record
        ] or [[]]
        return cls(
            file_id,
            dataset,
            file_name,
            "utf-8" if is_utf8 else "latin-1",
            header,
            records,
        )

    @property
    def missing(self) -> list[str]:
        return [
            name
            for name in REQUIRED_HEADERS.get(self.dataset, [])
            if name not in self.header
        ]

    def kept(self) -> dict[int, dict[str, str | None]]:
        """Return valid records as dicts, keyed by record number. Duplicate header names use the first column."""
        n_columns = len(self.header)
        return {
            record_no: {
                name: (record + [None] * n_columns)[self.header.index(name)]
                for name in self.header
            }
            for record_no, record in enumerate(self.records, 1)
            if record != self.header and len(record) <= n_columns
        }

    def cleaned(self) -> list[dict]:
        return [
            {
                "file_id": self.file_id,
                "record_no": record_no,
                "dataset": self.dataset,
                "title": tidy(cells.get("Title")),
                "review_score": number(cells.get("review/score")),
                "review_text": tidy((cells.get("review/text") or "").replace('"', "'")),
                "authors": repaired(cells.get("authors")),
                "categories": repaired(cells.get("categories")),
                "author_name": tidy(cells.get("name")),
                "about": re.sub(
                    "<[^>]*>",
                    "",
                    re.sub("<br */?>", " ", tidy(cells.get("about")) or ""),
                )
                or None,
            }
            for record_no, cells in self.kept().items()
        ]


def csv_files(folder: str, dataset: str | None = None) -> list[CsvFile]:
    return [
        CsvFile.parse(**row)
        for row in table(folder, "csv_files")
        if dataset in (None, row["dataset"])
    ]


def read_delivered_records(folder: str, dataset: str) -> list[dict]:
    """Return a dataset's cleaned records, skipping files that lack required headers."""
    return [
        record
        for file in csv_files(folder, dataset)
        if not file.missing
        for record in file.cleaned()
    ]
