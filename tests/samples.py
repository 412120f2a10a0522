"""Small test tables. All books, people, reviews and data quality issues are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quillgauge import DEFAULT_LEXICON
from quillgauge.sources.schemas import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LEXICON = [{"word": word, "polarity": "positive"} for word in DEFAULT_LEXICON.positive]
LEXICON += [{"word": word, "polarity": "negative"} for word in DEFAULT_LEXICON.negative]

TITLES = [
    "Alpha",
    " Alpha\xa0",
    "ALPHA",
    "Beta",
    'Gamma, "Vol." 1',
    "Delta\nRising",
    "É" * 57,
    "📚" * 58,
    "Orphan",
]
TITLES += ["", " ", None]
TEXTS = [
    "Good, GOOD and great!",
    "...not bad",
    "It isn't\r\nboring; never, ever poor. No love.",
    'An "awful" waste \\',
    "good but boring",
    "Sinbad at the café_2 FORBADE b2b ébest good_bad",
    "the best\u2028the worst\x1fthe end\tN/A",
    "Очень хорошо 物語 👍 ٣ x² e\u0301",
    "loved " * 30,
    "hate\u3000" * 20 + "good",
    "!!!",
    "null",
    "",
    " \x85 ",
    None,
]
SCORES = [
    "5.0",
    "4",
    " 4.0\xa0",
    "+4.",
    "4e0",
    "3.0",
    "2.0",
    "1.0",
    "4.5",
    ".5",
    "1e1",
    "-1",
]
SCORES += ["five", "4d", "NaN", "", None]
AUTHOR_CELLS = [
    "['Ann Lee', 'Bo Chan']",
    "['Ann Lee', 'Ann Lee', '']",
    "['Cy King, Jr.','Ed Poe']",
    """["Di O'Neil", 'Bo Chan']""",
    r"""['Flo "F" O\'Ray', 'Ann\xa0Lee']""",
    " [Gus Orr,\tHal Ix ]\n",
    "['ANN LEE']",
    "['Zoë Ménard', 'Ида Бах', '...']",
    "['Ivy Unclosed]",
    "['Jo Half'",
    "Bare Name",
    "[]",
    "[ ]",
    "",
    None,
]
CATEGORY_CELLS = [
    "['Fiction']",
    "['Fiction', 'fiction', 'Fiction']",
    "[Children's Stories, Travel]",
    "[]",
    None,
]
PROFILE_NAMES = [
    *(
        "Ann Lee",
        "Ann\tLee ",
        "bo chan",
        "BO CHAN",
        "Cy King, Jr.",
        "Di O'Neil",
        "Gus Or",
        "us Orr",
        "Hal Ix",
    ),
    *("Zoe Menard", "Ида Бах", "Ed Pie", "Ed Peo", "Bare Name", "???", " ", "", None),
]
ABOUT_TEXTS = [
    "a <br/> <i>b</i><BR>c",
    "<br />",
    "<p></p>",
    "1 < 2 &amp;\n3 > 2 <",
    None,
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2019, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2020, 1, 1, tzinfo=UTC),
    datetime(2020, 6, 30, 18, 0, 0, 1, tzinfo=UTC),
    datetime(2023, 3, 1, tzinfo=UTC),
]
CSV_FILES = [
    (
        "reviews",
        b'Title,review/score,review/text\nAlpha,4.0,"bad,\n""very"" bad"\n\nBeta,five\nNew,1,good,\nNew,,worst',
    ),
    (
        "reviews",
        b'\xef\xbb\xbf"review/text","Title"\r\n\r\ngood \\,Beta\r\nreview/text,Title\r\n \r\n"",""\r\n',
    ),
    (
        "reviews",
        b"Title,review/text\nCaf\xe9,tr\xe8s good\x85\nCaf\xe9,tr\xe8s good\x85\n",
    ),
    ("reviews", b"title,review/text\nAlpha,awful\n"),
    ("reviews", b"Title,review/text"),
    ("reviews", b""),
    (
        "books",
        b"Title,authors,authors\nNew,\"['Ann Lee', 'Kit New']\",x\nCaf\xc3\xa9,[Lu Mo]\n,['No Title']\nBeta,Bare\n",
    ),
    (
        "books",
        b"\n\nTitle,categories,ratings_count\nAlpha,[Travel],9223372036854775808\n",
    ),
    (
        "profiles",
        b'author_id,name,about\n1,Kit  New,<b>hi</b><br>\n+2,Lu Mo,5" tall\n-3,,\n',
    ),
    ("notes", b"a.b,`c`\n1,2.5\n"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables that randomly combine the edge cases above, with duplicates and sparse and extreme IDs."""
    rng = random.Random(seed)
    choice = rng.choice
    delays = [
        timedelta(0),
        timedelta(hours=720),
        timedelta(hours=720, microseconds=1),
        timedelta(days=-3),
    ]

    def make_review(row_id: int) -> dict:
        review_time = choice(TIMESTAMPS)
        return {
            "row_id": row_id,
            "title": choice(TITLES + ["Alpha"] * 4),
            "price": choice([None, 9.99, 1e-7]),
            "user_id": choice(["u1", "u1", "u2", "u3", "u4", "", None]),
            "user_name": choice(['"', '""', "#x", "a\\", None]),
            "helpfulness": choice(["3/5", " 0/9 ", "0/0", "7/2", "many", None]),
            "review_score": choice(SCORES),
            "review_time": choice([review_time] * 9 + [None]),
            "review_text": choice(TEXTS),
            "loaded_at": review_time + choice(delays),
        }

    def make_book(row_id: int, authors: str | None) -> dict:
        return {
            "row_id": row_id,
            "title": choice(
                [title for title in TITLES if title not in ("Orphan", "ALPHA")]
                + ["Unread"]
            ),
            "description": choice(TEXTS),
            "authors": authors,
            "categories": choice(CATEGORY_CELLS),
            "published_date": choice(["1998-04-07", "199?", None]),
        }

    def make_profile(name: str | None) -> dict:
        return {
            "author_id": rng.randrange(25),
            "author_name": name,
            "about": choice(ABOUT_TEXTS),
            "average_rating": choice([None, 0.0, 1.0, 3.49, 3.5, 4.2, 5.0, 5.5]),
            "rating_count": choice([None, 0, 7, 7]),
        }

    coauthor_cells = [f"['Chain {n}', 'Chain {n + 1}']" for n in range(3)] + [
        "['Chain 0', 'Ann Lee', 'Ed Poe']",
        "['X', 'Y']",
    ]
    return {
        "reviews": [
            make_review(row_id)
            for row_id in [
                -(2**63),
                2**63 - 1,
                *rng.sample(range(-(10**15), 10**15), 1200),
            ]
        ]
        + [make_review(0) | {"title": "Mute", "review_text": "!!!"}],
        "books": [
            make_book(7 * n - 50, cell) for n, cell in enumerate(AUTHOR_CELLS * 2)
        ]
        + [
            {"row_id": 1000 + n, "authors": cell}
            for n, cell in enumerate(coauthor_cells)
        ]
        + [{"row_id": 2000, "title": "Mute", "authors": "['Ed Poe', 'Mo Mute']"}],
        "lexicon": [
            *LEXICON,
            {"word": "ever", "polarity": "neutral"},
            {"word": "not bad", "polarity": "positive"},
        ],
        "author_profiles": [make_profile(name) for name in PROFILE_NAMES * 2],
        "csv_files": [
            {
                "file_id": 10**12 - 3 * n,
                "dataset": dataset,
                "file_name": f"{dataset}_{n}.csv",
                "file_bytes": content,
            }
            for n, (dataset, content) in enumerate(CSV_FILES)
        ],
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of an input table to one Parquet file, filling missing columns with null."""
    schema = pa.schema(
        (column, _TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all five tables. Omitted tables are empty, except the lexicon, which falls back to the default."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            ({"lexicon": LEXICON} | tables).get(name, []),
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
