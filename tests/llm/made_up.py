"""Synthetic texts in artificial languages, and single-machine reference implementations of tokenizing and shingling."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

SYLLABLES = {
    "aa": "ka lo mi ne ta ru so pe".split(),
    "bb": "schö ung der ach keit zu über ein".split(),
    "cc": "да не ко ли ст ра по ме".split(),
    "dd": "ke la mu ni to ra si po".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "one",
    "a\x00b",
    "a b",
    "É é 😀",
    "x" * 5000,
    "a a a a a a a a",
]


def word(rng: random.Random, language: str = "aa") -> str:
    return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))


def words(rng: random.Random, n: int, language: str = "aa") -> list[str]:
    return [word(rng, language) for _ in range(n)]


def prose(rng: random.Random, n: int, language: str = "aa") -> str:
    return " ".join(words(rng, n, language))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a three-partition documents DataFrame, using list indices or dict keys as document ids."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need quoting or collide with those used by the code under test."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in ("a.b", "_work0", *names))
    )


def split(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = split(text)
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def generate_near_duplicates(seed: int, n_groups: int = 40) -> list[str | None]:
    """Generate groups of edited, truncated and exact copies of varied size, some sharing a passage, plus edge cases."""
    rng = random.Random(seed)
    shared_passage = words(rng, 60)
    texts = list(EDGE_CASE_TEXTS) * 2
    for _ in range(n_groups):
        base = words(
            rng, rng.choice([1, 3, 5, 7, 8, 9, 12, 20, 36, 68, 75, 133, 150, 400])
        )
        base += shared_passage * (rng.random() < 0.3)
        for _ in range(rng.choice([1, 2, 4, 12])):
            variant = base[
                : len(base) - int(len(base) * rng.choice([0, 0, 0.1, 0.2, 0.25]))
            ]
            for _ in range(rng.choice([0, 1, len(variant) // 40, len(variant) // 25])):
                variant[rng.randrange(len(variant))] = word(rng)
            texts.append(rng.choice([" ", "\n "]).join(variant))
    rng.shuffle(texts)
    return texts


def links(
    texts: list[str | None], threshold_percent: int = 75
) -> dict[tuple[int, int], float]:
    shingle_sets = list(map(shingles, texts))
    return {
        (i, j): len(left & right) / len(left | right)
        for i, left in enumerate(shingle_sets)
        for j, right in enumerate(shingle_sets[:i])
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def components(nodes, edges) -> dict:
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            members[left] |= members[right]
            members.update(dict.fromkeys(members[right], members[left]))
    return {node: min(component) for node, component in members.items()}


def expected_clusters(
    texts: list[str | None], threshold_percent: int = 75
) -> list[tuple]:
    cluster_ids = components(range(len(texts)), links(texts, threshold_percent))
    return [
        (doc_id, len(shingles(text)), cluster_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_tokenizer_edge_cases(seed: int, n: int) -> list[str]:
    """Generate texts of space runs, special tokens, rare scripts and code to test merge ties, overlaps and byte fallback."""
    rng = random.Random(seed)
    fragments = [
        *"aaeeinst    \n\r\t.,;-=*'\"01▁éßя梦😀\x00\xa0　�\U0010ffff",
        "the",
        "ing",
        "'ll",
        ");\r",
        " " * 17,
    ]
    fragments += [
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "-" * 9,
        "ъ ",
        "é",
        "international",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 3, 8, 40, 300])))
        for _ in range(n)
    ]
