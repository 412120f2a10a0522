"""Sentiment lexicons and word matching.

A `Lexicon` is compiled into the query plan and matches text without a join. A `LexiconTable` is backed by a
DataFrame of any size, which is joined to the tokens. Operators accept either and produce the same results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    bit_xor,
    col,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    lower,
    replace,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from quillgauge.functions.basics import ColumnOrName, literal_array, matches, once
from quillgauge.functions.tokens import tokenize
from quillgauge.operators.relational import skew_join

# The default sentiment words.
POSITIVE_WORDS = """
    good great excellent amazing wonderful positive better best outstanding fantastic
    brilliant enjoyable favorite loved love impressive perfect superb delightful beautiful
""".split()
NEGATIVE_WORDS = """
    bad poor terrible awful horrible negative worse worst disappointing disappointment
    mediocre failure failed useless boring waste dislike hate dreadful lousy
""".split()

# A compiled lexicon is serialized with every task, so lexicons above this size use a LexiconTable instead.
MAX_WORDS = 20_000

# These lowercase to "k" and to "i" followed by a combining dot, respectively.
_KELVIN = "\N{KELVIN SIGN}"
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


@dataclass(frozen=True)
class Lexicon:
    """An in-memory lexicon of positive and negative words. A *hit* is a whole `ascii` token that matches one.

    `unscored` holds (word, polarity) pairs for any other polarity, such as "neutral". These words are listed and
    counted in lexicon reports but do not affect sentiment scores.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    unscored: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if len(set(self.words)) < len(self.words):
            raise ValueError("A lexicon may list each word only once")

    @property
    def entries(self) -> list[tuple[str, str]]:
        """All (word, polarity) pairs."""
        scored = [(word, "positive") for word in self.positive] + [
            (word, "negative") for word in self.negative
        ]
        return [*scored, *self.unscored]

    @property
    def words(self) -> list[str]:
        return [word for word, _ in self.entries]

    @classmethod
    def from_table(cls, table: DataFrame) -> AnyLexicon:
        """Load a table of `word` and `polarity`, falling back to a `LexiconTable` if it is too large to compile."""
        rows = table.select("word", "polarity").take(MAX_WORDS + 1)
        if len(rows) > MAX_WORDS:
            return LexiconTable(table)
        if any(None in tuple(row) for row in rows):
            raise ValueError("Every lexicon entry needs a word and a polarity")
        entries = sorted(map(tuple, rows))
        return cls(
            positive=tuple(
                word for word, polarity in entries if polarity == "positive"
            ),
            negative=tuple(
                word for word, polarity in entries if polarity == "negative"
            ),
            unscored=tuple(
                entry for entry in entries if entry[1] not in ("positive", "negative")
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row of `word` and `polarity` per entry."""
        entries = (
            {"word": word, "polarity": polarity} for word, polarity in self.entries
        )
        entries_array = literal_array(entries, "struct<word: string, polarity: string>")
        return spark.range(1, numPartitions=1).select(inline(entries_array))

    def digest(self) -> str:
        """Return a short content hash that identifies the lexicon."""
        return hashlib.sha256(repr(sorted(self.entries)).encode()).hexdigest()[:16]

    def with_polarity(self, df: DataFrame) -> DataFrame:
        """Add the `polarity` of each row's `word`, or null if the word is not in the lexicon."""
        polarity = lit(None).cast("string")
        for label, entries in groupby(
            sorted(self.entries, key=lambda entry: entry[1]), key=lambda entry: entry[1]
        ):
            polarity = when(
                col("word").isin(*(word for word, _ in entries)), label
            ).otherwise(polarity)
        return df.withColumn("polarity", polarity)

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add each row's positive and negative hit counts as `pos` and `neg`."""
        hits_df = df.withColumn("_hits", once(self.signed_hits(text_col)))
        pos_count = size(array_remove("_hits", "")).cast("bigint")
        return hits_df.withColumns(
            {"pos": pos_count, "neg": size("_hits") - pos_count}
        ).drop("_hits")

    def summands(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return partial `n_texts`, `pos` and `neg` counts for aggregation.

        Each input row yields one or more rows that sum to its totals. Supports streaming DataFrames.
        """
        return self.with_hits(df, text_col).withColumn("n_texts", lit(1))

    def hit_rows(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode each row into one row per hit with its `word` and `polarity`, plus one row where both are null."""
        hits_df = df.withColumn("word", explode(_append_null(self.hits(text_col))))
        return self.with_polarity(hits_df.withColumn("word", lower("word")))

    def words_within(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode each row into one row per lexicon `word` that is a substring of its text."""
        return df.withColumn(
            "word",
            explode(
                F.filter(literal_array(self.words), lambda w: contains(text_col, w))
            ),
        )

    def hits(self, text: ColumnOrName) -> Column:
        """Return the hits in order of occurrence, preserving case. Null text yields an empty array."""
        return self._find(text, spelled_out=self.words)

    def signed_hits(self, text: ColumnOrName) -> Column:
        """Return one array element per hit: the word if positive, or an empty string if negative.

        Both polarities can be counted from this array after a single pass over the text.
        """
        return Lexicon(self.positive, self.negative)._find(
            text, spelled_out=self.positive
        )

    def _find(self, text: ColumnOrName, spelled_out: Iterable[str]) -> Column:
        """Return one array element per lexicon match: the token if it is in `spelled_out`, otherwise an empty string.

        This is the hot path for most jobs, so it avoids materializing non-matching tokens or a lowercase copy
        of the text. Instead, the regex is ASCII case-insensitive, with special handling for the only two
        non-ASCII characters whose lowercase form contains an ASCII letter.
        """
        tokens = _filter_valid_tokens(self.words)
        padded = concat_ws("", lit(" "), text)
        if any(token.endswith("i") for token in tokens):
            padded = replace(padded, lit(_DOTTED_I), lit(_DOTTED_I.lower()))
        # Use two lookaheads: a single character class that includes \w slows the whole Java regex search by half.
        end = rf"(?!\w)(?![{_KELVIN}{_DOTTED_I}])"
        start = rf"\W(?={_build_prefix_pattern(tokens)})(?={_build_trie_pattern(tokens)}{end})(?<!{_KELVIN})"
        pattern = f"(?i){start}({_build_trie_pattern(_filter_valid_tokens(spelled_out))}{end})?"
        return matches(padded, pattern.replace("k", f"[k{_KELVIN}]"), 1)


class LexiconTable:
    """A lexicon backed by a table of `word` and `polarity`, with the same DataFrame operations as `Lexicon`."""

    def __init__(self, table: DataFrame):
        self._table = table.select("word", "polarity")
        n_rows, n_words, n_polarities = table.agg(
            count("*"), count_distinct("word"), count("polarity")
        ).first()
        if not n_rows == n_words == n_polarities:
            raise ValueError(
                "A lexicon may list each word only once, and every entry needs a word and a polarity"
            )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self._table

    def digest(self) -> str:
        return f"{(self._table.agg(bit_xor(xxhash64('word', 'polarity'))).first()[0] or 0) % 2**64:016x}"

    def with_polarity(self, df: DataFrame) -> DataFrame:
        return skew_join(df, self._table, "word", "left")

    def with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        hashed_df = df.withColumn("_digest", unhex(sha2(concat_ws("", text_col), 256)))
        hits_per_row = (
            expr(f"sum({name}) div sum(n_texts)").alias(name) for name in ("pos", "neg")
        )
        counts_df = (
            self.summands(hashed_df.select("_digest", text_col), text_col)
            .groupBy("_digest")
            .agg(*hits_per_row)
        )
        return skew_join(hashed_df, counts_df, "_digest").drop("_digest")

    def summands(self, df: DataFrame, text_col: str) -> DataFrame:
        polarities = {"n_texts": None, "pos": "positive", "neg": "negative"}
        indicators = {
            name: col("polarity").eqNullSafe(label).cast("bigint")
            for name, label in polarities.items()
        }
        return (
            self.hit_rows(df, text_col).withColumns(indicators).drop("word", "polarity")
        )

    def hit_rows(self, df: DataFrame, text_col: str) -> DataFrame:
        tokens_df = df.withColumn(
            "word", explode(_append_null(tokenize(concat_ws("", text_col))))
        )
        return self.with_polarity(tokens_df).where(
            col("word").isNull() | col("polarity").isNotNull()
        )

    def words_within(self, df: DataFrame, text_col: str) -> DataFrame:
        lengths = [
            length
            for (length,) in self._table.select(F.length("word")).distinct().collect()
        ]
        substrings = (
            matches(text_col, f"(?s)(?=(.{{{length}}}))", 1)
            for length in lengths or [0]
        )
        candidates_df = df.withColumn(
            "word", explode(array_distinct(concat(*substrings)))
        )
        return skew_join(candidates_df, self._table, "word", "left_semi")


AnyLexicon = Lexicon | LexiconTable

DEFAULT_LEXICON = Lexicon(tuple(POSITIVE_WORDS), tuple(NEGATIVE_WORDS))


def _append_null(words: Column) -> Column:
    return array_append(words, lit(None).cast("string"))


def _filter_valid_tokens(words: Iterable[str]) -> list[str]:
    return sorted(word for word in words if re.fullmatch("[a-z0-9_]+", word))


def _build_prefix_pattern(words: list[str]) -> str:
    """Build a cheap regex prefilter that rejects most non-matching tokens.

    Uses one character class per position, up to one position past the end of the shortest word.
    """

    def build_char_classes(word_subset: Iterable[str]) -> list[str]:
        return [f"[{''.join(sorted(set(chars)))}]" for chars in zip(*word_subset)]

    prefix_classes = build_char_classes(words)
    shortest_word_classes = build_char_classes(
        word for word in words if len(word) == len(prefix_classes)
    )
    next_char_classes = build_char_classes(
        word[len(prefix_classes)] for word in words if len(word) > len(prefix_classes)
    )
    shortest_word_lookbehind = f"(?<={''.join(shortest_word_classes)})"
    return f"{''.join(prefix_classes)}(?:{'|'.join([*next_char_classes, shortest_word_lookbehind])})"


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie regex from sorted words, so each token is compared against only a few candidates."""
    if len(words) <= 1:
        return words[0] if words else "(?!)"
    branches = groupby(words, key=lambda word: word[:1])
    return (
        "(?:"
        + "|".join(
            char + _build_trie_pattern([word[1:] for word in group])
            for char, group in branches
        )
        + ")"
    )
