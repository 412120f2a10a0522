"""SentencePiece BPE encoding and decoding that matches the output of the SentencePiece library.

No shuffle is needed. Each task splits its texts into words between characters that are never adjacent in a piece, and
`backtracking` encodes each distinct word once. User-defined pieces are matched whole and never merged.
Out-of-vocabulary characters are encoded as UTF-8 bytes if the model has byte fallback; otherwise each run of them
becomes one unknown piece.
"""

import re
import struct
from collections.abc import Callable, Iterator
from enum import IntEnum
from io import BytesIO
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_prepend, arrow_udf
from sentencepiece import SentencePieceProcessor

from quillgauge.functions.basics import ColumnOrName, as_column
from quillgauge.llm.arrays import lengths_to_offsets, records, run_start_mask
from quillgauge.llm.backtracking import BacktrackingEncoder
from quillgauge.llm.frames import chunk_slices_by_size, utf8, with_struct_fields
from quillgauge.llm.vocabularies import Tokens, Vocabulary, decode_utf8

# Protobuf field numbers in the model file, for the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec
# messages respectively.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE = 2

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
# A task clears its cache of encoded words once it exceeds this size.
_CACHE_BYTES = 32 * 2**20
_ID_LISTS = pa.list_(pa.int32())


class _PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Piece types that decode to their literal text.
_TEXT_KINDS = (_PieceType.NORMAL.value, _PieceType.USER_DEFINED.value)


class PieceModel(Vocabulary):
    """A SentencePiece BPE model. Unsupported settings raise `ValueError` rather than produce incorrect ids.

    If the model remaps characters or collapses whitespace, its own normaliser is applied before encoding.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_bytes()
        fields = list(_fields(content))
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECES]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self._kinds = np.array(
            [piece.get(_KIND, _PieceType.NORMAL) for piece in pieces], np.int8
        )
        if unsupported := _find_unsupported_settings(
            self._kinds, trainer, normalizer, denormalizer
        ):
            raise ValueError(f"{path} isn't supported: it {' and '.join(unsupported)}")
        self.begin_id = trainer.get(_BEGIN_ID, 1)
        self.end_id = trainer.get(_END_ID, 2)

        unk_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _decode_piece(piece[_SPELLING], piece_type, unk_surface)
            for piece, piece_type in zip(pieces, self._kinds.tolist())
        ]
        super().__init__(surfaces, b" " if normalizer.get(_ADDS_SPACE, True) else b"")
        self._squeezes_spaces = normalizer.get(_SQUEEZES_SPACES, True)
        needs_normalizer = self._squeezes_spaces or normalizer.get(_CHARACTER_MAP)
        self._normalizer = (
            SentencePieceProcessor(model_proto=content) if needs_normalizer else None
        )
        (self._unknown_id,) = self._ids_of(_PieceType.UNKNOWN)
        self._byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id in self._ids_of(_PieceType.BYTE)
        }
        ids = {
            surfaces[piece_id].decode(): piece_id
            for piece_id in self._ids_of(_PieceType.NORMAL)
        }
        self._alphabet = frozenset(piece for piece in ids if len(piece) == 1)
        if not self._alphabet.issuperset("".join([" ", *ids])):
            raise ValueError(
                f"{path} isn't supported: a piece has a character that is no piece itself"
            )
        ranks = {
            piece: -struct.unpack("<f", pieces[piece_id].get(_SCORE, bytes(4)))[0]
            for piece, piece_id in ids.items()
        }
        self._backtracker = BacktrackingEncoder(ids, ranks)
        self._user_ids = {
            surfaces[piece_id].decode(): piece_id
            for piece_id in self._ids_of(_PieceType.USER_DEFINED)
        }
        longest_first = sorted(self._user_ids, key=len, reverse=True)
        self._user_pieces = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self._is_border = _build_boundary_table(
            [piece.encode() for piece in ids | self._user_ids]
        )
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LISTS)

    def encode(self, texts: list[bytes]) -> Tokens:
        if self._normalizer is None:
            return super().encode(texts)
        return self._encode([self._normalizer.normalize(text) for text in texts])

    def decode(self, tokens: Tokens) -> list[str | None]:
        """Decode each list of ids to text, or to None if it contains an out-of-range id."""
        is_valid = (tokens.ids >= 0) & (tokens.ids < len(self))
        ids = np.where(is_valid, tokens.ids, 0)
        piece_types = self._kinds[ids]
        offsets = tokens.offsets.tolist()
        raw_texts = self.spell(Tokens(ids, tokens.offsets)).to_pylist()
        return [
            (
                self._text(data, ids[start:end], piece_types[start:end])
                if is_valid[start:end].all()
                else None
            )
            for data, start, end in zip(raw_texts, offsets, offsets[1:])
        ]

    def _encode(self, texts: list[bytes]) -> Tokens:
        words, first_word_indices = self._words(
            [text.replace(_SPACE_MARK, b" ") for text in texts]
        )
        dict_encoded = words.dictionary_encode()
        word_tokens = Tokens.from_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        tokens = Tokens(word_tokens.ids, word_tokens.offsets[first_word_indices])
        return (
            tokens
            if self._byte_ids
            else _collapse_repeated_id(tokens, self._unknown_id)
        )

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts into words, returning all words and the index of each text's first word."""
        buffer = pa.py_buffer(b"".join(texts))
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_border.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), buffer],
        )
        return words, np.searchsorted(boundaries, text_offsets)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only those missing from the task's cache."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known_words, self._known_ids = (
                self._known_words[:0],
                self._known_ids[:0],
            )
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached)
        )
        encode = self._with_user_pieces if self._user_ids else self._with_fallback
        ids = pa.array(
            [
                encode(decode_utf8(word))
                for word in uncached.to_numpy(zero_copy_only=False)
            ],
            _ID_LISTS,
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, ids])
        return self._known_ids.take(cache_indices)

    def _text(self, data: bytes, ids: np.ndarray, piece_types: np.ndarray) -> str:
        """Decode each segment between control tokens separately, and strip the prefix space added by encoding."""
        is_control = piece_types == _PieceType.CONTROL.value
        splits = (
            np.cumsum(self.lengths[ids])[is_control].tolist()
            if is_control.any()
            else []
        )
        text = "".join(
            decode_utf8(data[start:end])
            for start, end in zip([0, *splits], [*splits, len(data)])
        )
        if self._squeezes_spaces:
            return text[self._n_opening_spaces(ids[~is_control]) :]
        starts_with_text_piece = (
            text and piece_types[is_control.argmin()] in _TEXT_KINDS
        )
        return (
            text.removeprefix(self.prefix.decode()) if starts_with_text_piece else text
        )

    def _n_opening_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip when collapsing whitespace: one per piece while the output is empty."""
        for i, piece_id in enumerate(ids):
            surface = (
                self.spellings[piece_id].as_py()
                if self._kinds[piece_id] in _TEXT_KINDS
                else b""
            )
            if surface != b" ":
                return i + surface.startswith(b" ")
        return len(ids)

    def _with_user_pieces(self, word: str) -> list[int]:
        """Encode a word, resolving overlapping user-defined pieces by leftmost-longest match."""
        ids = []
        for i, part in enumerate(self._user_pieces.split(word)):
            ids += [self._user_ids[part]] if i % 2 else self._with_fallback(part)
        return ids

    def _with_fallback(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return self._backtracker.encode(word)
        ids = []
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            fallback = (
                self._byte_ids.get(byte, self._unknown_id) for byte in run.encode()
            )
            ids += self._backtracker.encode(run) if is_known else fallback
        return ids

    def _ids_of(self, piece_type: _PieceType) -> list[int]:
        return np.flatnonzero(self._kinds == piece_type).tolist()


def encode_text(model: PieceModel, text: ColumnOrName = "text") -> Column:
    """Encode the full text to token ids, without BOS or EOS ids."""
    return _apply_chunked_kernel(
        lambda texts: model.encode(texts.to_pylist()).as_lists(),
        "array<int>",
        utf8(text),
    )


def decoded(model: PieceModel, ids: ColumnOrName = "ids") -> Column:
    """Decode an array of token ids to text."""

    def decode(rows: pa.ListArray) -> pa.Array:
        return pc.if_else(
            rows.is_valid(),
            pa.array(model.decode(Tokens.from_lists(rows)), pa.string()),
            None,
        )

    return _apply_chunked_kernel(decode, "string", as_column(ids), pc.list_value_length)


def encode_documents(
    documents: DataFrame, model: PieceModel, begin: bool = False, end: bool = False
) -> DataFrame:
    """Encode `text` into an `ids` column, replacing any existing one. `begin` and `end` add the BOS and EOS ids.

    Null or empty text produces no content tokens. Text is never truncated, and encoding takes linear time even for a
    single long word. Merges with equal scores are applied leftmost first. Invalid UTF-8 bytes are read as U+FFFD, and
    a literal `<s>` is treated as ordinary text. Duplicate rows get identical ids, and empty input gives empty output.
    """
    if begin and model.begin_id >= len(model) or end and model.end_id >= len(model):
        raise ValueError("The model has no id to mark that")
    ids = encode_text(model)
    ids = array_prepend(ids, model.begin_id) if begin else ids
    return _with_column(
        documents, "ids", array_append(ids, model.end_id) if end else ids
    )


def decode_documents(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` arrays of any length into a `text` column, replacing any existing one.

    The result is the original text after normalisation, with U+2581 as a space. BOS and EOS ids are skipped, the
    unknown id decodes to the model's placeholder, and each byte id that isn't part of valid UTF-8 decodes to U+FFFD.
    An empty array gives an empty string. A null array, or one containing a null or out-of-range id, gives null.
    Duplicate rows get identical text, and empty input gives empty output.
    """
    return _with_column(rows, "text", decoded(model))


def with_round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token `ids` and their `decoded` text, replacing any existing columns with these names.

    Behaves like `encode_documents` followed by `decode_documents`, but uses one Python worker per task instead of two.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        tokens = model.encode(texts.to_pylist())
        return records(
            ids=tokens.as_lists(), decoded=pa.array(model.decode(tokens), pa.string())
        )

    return with_struct_fields(
        documents,
        _apply_chunked_kernel(
            encode_and_decode, "ids array<int>, decoded string", utf8()
        ),
    )


def _apply_chunked_kernel(
    kernel: Callable,
    return_type: str,
    values: Column,
    size_fn: Callable = pc.binary_length,
) -> Column:
    """Apply a kernel in chunks, yielding each result immediately because token ids use more memory than their text."""

    @arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                kernel(batch[rows])
                for rows in chunk_slices_by_size(size_fn(batch).fill_null(0).to_numpy())
            )

    return process_chunks(values)


def _with_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    return with_struct_fields(rows, F.struct(value.alias(name)))


def _find_unsupported_settings(
    piece_types: np.ndarray, trainer: dict, normalizer: dict, denormalizer: dict
) -> list[str]:
    checks = {
        "isn't of the BPE kind": trainer.get(_MODEL_TYPE) != _BPE,
        "hasn't exactly one unknown piece": np.sum(piece_types == _PieceType.UNKNOWN)
        != 1,
        "has the wrong number of byte pieces": np.sum(piece_types == _PieceType.BYTE)
        != 256 * trainer.get(_BYTE_FALLBACK, 0),
        "has unused pieces": np.any(piece_types == _PieceType.UNUSED),
        "rewrites decoded text": denormalizer.get(_CHARACTER_MAP),
        "doesn't mark the starts of words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_MARKS_SPACES, True),
    }
    return [reason for reason, failed in checks.items() if failed]


def _collapse_repeated_id(tokens: Tokens, repeated_id: int) -> Tokens:
    """Collapse consecutive occurrences of `repeated_id` within each text into one."""
    keep_mask = run_start_mask(tokens.ids) | (tokens.ids != repeated_id)
    keep_mask[tokens.offsets[:-1][tokens.counts > 0]] = True
    return Tokens(tokens.ids[keep_mask], lengths_to_offsets(keep_mask)[tokens.offsets])


def _build_boundary_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table flagging byte pairs that occur in no piece and whose second byte starts a character."""
    is_boundary = np.tile(np.arange(256) >> 6 != 0b10, 256)
    is_boundary[
        [first << 8 | second for piece in pieces for first, second in pairwise(piece)]
    ] = False
    return is_boundary


def _decode_piece(piece: bytes, piece_type: int, unk_surface: bytes) -> bytes:
    if piece_type == _PieceType.BYTE:
        return bytes([int(piece.strip(b"<>"), 16)])
    return {_PieceType.CONTROL: b"", _PieceType.UNKNOWN: unk_surface}.get(
        piece_type, piece.replace(_SPACE_MARK, b" ")
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Only varints are decoded."""
    stream = BytesIO(message)

    def read_varint() -> int:
        value = shift = 0
        while byte := stream.read(1):
            value = value | (byte[0] & 127) << shift
            shift = shift + 7
            if byte[0] < 128:
                return value
        raise ValueError("This isn't a SentencePiece model: it ends within a field")

    readers = {
        0: read_varint,
        1: lambda: stream.read(8),
        2: lambda: stream.read(read_varint()),
        5: lambda: stream.read(4),
    }
    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError(
                "This isn't a SentencePiece model: it has a field of an unknown type"
            )
        yield number, readers[wire_type]()
