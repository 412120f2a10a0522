"""Tests for normalized and fuzzy name matching, checked against brute-force pairwise comparison."""

import itertools
import unicodedata

import pytest

from quillgauge.operators.name_variants import find_single_edit_pairs
from tests import plain
from tests.helpers import assert_same_rows, create_df


def is_one_edit(a: str, b: str) -> bool:
    a, b = sorted([a.lower(), b.lower()], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def loose(name: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", name.lower())
        if unicodedata.category(c)[0] in "LN"
    )


@pytest.mark.query("author_match_gaps")
def test_reports_strictest_match_level(result, tables):
    normalizers = {"exact": str, "case": str.lower, "loose": loose}
    profile_keys = {
        level: {name: normalize(name) for name in plain.profile_names(tables)}
        for level, normalize in normalizers.items()
    }

    def find_strictest_match(author: str) -> tuple:
        for level, normalize in normalizers.items():
            author_key = normalize(author)
            if matches := [
                name
                for name, key in profile_keys[level].items()
                if author_key and key == author_key
            ]:
                return author, level, len(matches), min(matches)
        return author, "none", 0, None

    assert_same_rows(result, map(find_strictest_match, plain.authors(tables)))


@pytest.mark.query("fuzzy_author_matches")
def test_finds_profiles_at_edit_distance_one_from_unmatched_authors(result, tables):
    profile_names = plain.profile_names(tables)
    lowercase_names = {name.lower() for name in profile_names}
    candidates = {
        author: [name for name in profile_names if is_one_edit(author, name)]
        for author in plain.authors(tables)
        if author.lower() not in lowercase_names
    }
    assert_same_rows(
        result,
        [
            (author, name, len(names))
            for author, names in candidates.items()
            for name in names
        ],
    )


def test_finds_each_single_edit_pair_exactly_once(spark):
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product("aAb📚", repeat=length)
    ]
    pairs_df = find_single_edit_pairs(
        create_df(spark, "left string", names),
        "left",
        create_df(spark, "right string", names),
        "right",
    )
    assert_same_rows(
        pairs_df,
        [pair for pair in itertools.product(names, names) if is_one_edit(*pair)],
    )
