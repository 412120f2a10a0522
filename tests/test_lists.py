"""Test parsing and repair of list literals. All names and malformed values are synthetic."""

import random
from functools import partial

import pytest

from quillgauge.functions.lists import list_names, repair_list
from tests import plain, samples
from tests.helpers import evaluate

PARSE_CASES = {
    "['Ann Lee', 'Bo Chan']": (
        ["Ann Lee", "Bo Chan"],
        ["Ann Lee", "Bo Chan"],
        ["Ann Lee', 'Bo Chan"],
    ),
    "['King, Jr.']": (["King, Jr."], ["King, Jr."], ["King, Jr."]),
    """["O'Vex", 'Ann Lee']""": (
        ["O'Vex", "Ann Lee"],
        ["OVex, Ann Lee"],
        [""""O'Vex", 'Ann Lee"""],
    ),
    """['Ann Lee', "O'Vex"]""": (
        ["Ann Lee", "O'Vex"],
        ["Ann Lee", "OVex"],
        ["""Ann Lee', "O'Vex\""""],
    ),
    r"['Ann\xa0Lee']": (["Ann Lee"], [r"Ann\xa0Lee"], [r"Ann\xa0Lee"]),
    "Ann Lee": ([], [], ["Ann Lee"]),
    "[]": ([], [], []),
    None: ([], [], []),
}


@pytest.mark.parametrize(
    ("index", "rule"), [(0, "literal"), (1, "toggle"), (2, "split")]
)
def test_rules_parse_names_as_documented(spark, index, rule):
    assert evaluate(spark, partial(list_names, rule=rule), list(PARSE_CASES)) == [
        row[index] for row in PARSE_CASES.values()
    ]


def generate_list_literals() -> list[str]:
    rng = random.Random(0)
    characters = "ab ,[]'\"\\é\xa0\t\n\x00\x7f\xad\u200b\ufeff📚\U000e0001"
    lists = [
        ["".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(n % 4)]
        for n in range(400)
    ]
    return [rng.choice([repr, ascii])(items) for items in lists]


CELLS = [
    *samples.AUTHOR_CELLS,
    *generate_list_literals(),
    *(
        repr(["a", name])
        for name in ["b c", "b,", ", ", "[b]", '"b"', "b ", "b\\", "~!"]
    ),
    *(
        "['a',]",
        "[ 'a' , \"b\" ]",
        "[,]",
        "['a',,'b']",
        "[['a']]",
        "] a, b [",
        "x ['a']",
        "['a'] y",
        "[1, 2]",
    ),
    *(
        r"['\101\7\a\v\q']",
        r"['\xZZ']",
        r"['\U00110000']",
        "['zero\u200bwidth']",
        "['O'Vex']",
        "[' a ', 'b  c']",
    ),
]


def test_parsing_and_repair_match_python_reference(spark):
    assert evaluate(spark, list_names, CELLS) == list(map(plain.names, CELLS))
    assert evaluate(spark, repair_list, CELLS) == list(map(plain.repaired, CELLS))


def test_repair_is_idempotent_and_preserves_names(spark):
    repaired = evaluate(spark, repair_list, CELLS)
    assert evaluate(spark, repair_list, repaired) == repaired
    assert evaluate(spark, list_names, repaired) == evaluate(spark, list_names, CELLS)


def test_escaped_surrogate_becomes_replacement_character(spark):
    assert evaluate(spark, list_names, [r"['a\ud83d']"]) == [["a\ufffd"]]


@pytest.mark.parametrize("rule", ["literal", "toggle"])
def test_parses_large_lists_and_long_names_without_truncation(spark, rule):
    names = [f"Name {n}" for n in range(20_000)] + ["x" * 100_000]
    assert evaluate(spark, partial(list_names, rule=rule), [repr(names)]) == [names]


def test_rejects_unknown_list_rule():
    with pytest.raises(ValueError, match="Unknown list rule"):
        list_names("authors", "guess")
