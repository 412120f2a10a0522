"""Shared tokenizer utilities: batches of token ids and the mapping from ids to bytes."""

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from quillgauge.llm.arrays import lists, lengths_to_offsets
from quillgauge.llm.words import SPACE

# Pre-tokenization pattern for byte-level BPE. Consuming long runs of whitespace in blocks gives the same matches
# while keeping the regex engine's stack small.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{512})*\s+(?!\S)|\s+"""
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@dataclass(frozen=True)
class Tokens:
    """Flattened token ids for a batch of texts. The ids of text i are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, id_lists: pa.ListArray) -> "Tokens":
        """Build a batch from an Arrow list array, treating null lists as empty and null ids as -1."""
        return cls(
            id_lists.flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_lists(self) -> pa.ListArray:
        return lists(self.ids, self.offsets)

    def only(self, mask: np.ndarray) -> "Tokens":
        """Return a batch of the same size in which texts not selected by `mask` have no tokens."""
        return Tokens(
            self.ids[np.repeat(mask, self.counts)],
            lengths_to_offsets(self.counts * mask),
        )


class Vocabulary(ABC):
    """Base tokenizer. It is loaded on the driver and serialized with tasks, so executors don't need its file.

    `spellings` maps each token id to its bytes, and `prefix` is prepended to every non-empty text.
    """

    def __init__(self, token_bytes: list[bytes], prefix: bytes):
        self.spellings = pa.array(token_bytes, pa.binary())
        self.prefix = prefix
        self.lengths = pc.binary_length(self.spellings).to_numpy()

    def __len__(self) -> int:
        return len(self.spellings)

    def encode(self, texts: list[bytes]) -> Tokens:
        return self._encode([self.prefix + text if text else text for text in texts])

    def spell(self, tokens: Tokens) -> pa.Array:
        """Decode each text by concatenating the bytes of its tokens."""
        return pc.binary_join(
            lists(self.spellings.take(tokens.ids), tokens.offsets), b""
        )

    @abstractmethod
    def _encode(self, texts: list[bytes]) -> Tokens:
        """Tokenize texts that already include the prefix."""


class ByteLevelVocabulary(Vocabulary):
    """Byte-level BPE loaded from a `tokenizers` file. Special token strings are encoded as ordinary text.

    A trained vocabulary lists its entries in merge order. Using ids as merge ranks therefore gives the same tokens as
    applying the merge list, and `tiktoken` does this several times faster.
    """

    def __init__(self, path: str | Path, prefix: bytes = b" "):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                f"{path} isn't a byte-level tokenizer that leaves its text as it is"
            )
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        entries = sorted(model["vocab"], key=model["vocab"].get)[
            : 256 + len(merged_tokens)
        ]
        if entries[256:] != merged_tokens:
            raise ValueError(
                f"{path} doesn't list the bytes first and then the entries in the order of their merges"
            )
        byte_decoder = _build_byte_decoder()
        token_bytes = [bytes(map(byte_decoder.get, entry)) for entry in entries]
        super().__init__(token_bytes, prefix)
        ranks = dict(zip(token_bytes, count()))
        self._encoding = tiktoken.Encoding(
            str(path), pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode(self, texts: list[bytes]) -> Tokens:
        ids = [
            self._encoding.encode_to_numpy(decode_utf8(text)).view(np.int32)
            for text in texts
        ]
        return Tokens(
            np.concatenate([np.empty(0, np.int32), *ids]),
            lengths_to_offsets([len(row) for row in ids]),
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes use their own code point; the rest use U+0100 on."""
    extra_code_points = count(256)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != SPACE
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }
