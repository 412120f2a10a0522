"""Test SentencePiece encoding and decoding against a reference BPE and the library. All texts are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quillgauge.llm import backtracking, queries, sentence_pieces
from quillgauge.llm.backtracking import BacktrackingEncoder
from quillgauge.llm.sentence_pieces import (
    PieceModel,
    decode_documents,
    encode_documents,
)
from quillgauge.llm.vocabularies import Tokens, resolve_tokenizer_path
from tests.helpers import create_df, to_tuples
from tests.llm import made_up

# User-defined pieces that overlap, contain one another, span a space, or include an out-of-vocabulary character.
SPECIAL_TOKENS = [
    "<|turn|>",
    "<|turn|>>",
    "|><",
    "▁[CUT]",
    "q▁q",
    "\U0001d11e\U0001d11e",
]


def merged(text: str, ranks: dict[str, float]) -> list[str]:
    symbols = list(text)
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


def field(number: int, value: int | bytes) -> bytes:
    """Encode a protobuf field. Settings appended to a model file override earlier ones."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def model_with_overrides(*overrides: str) -> bytes:
    """Return the serialized public model with settings overridden to mimic other models."""
    content = resolve_tokenizer_path(queries.PIECE_MODEL_FILE).read_bytes()
    if "no bytes" in overrides:
        is_byte = re.compile(rb"\n\x06<0x[0-9A-F]{2}>").match
        content = b"".join(
            field(n, value)
            for n, value in sentence_pieces._fields(content)
            if not is_byte(value)
        )
    # The normalization rules include whitespace settings, so restore the model's original values after them.
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    override_fields = {
        "no bytes": field(2, field(35, 0)),
        "folding": normalizer_proto + field(3, field(3, 1) + field(4, 0) + field(5, 1)),
        "squeezing": field(3, field(4, 1)),
        "no prefix": field(3, field(3, 0)),
        "markers": b"".join(
            field(1, field(1, token.encode()) + field(3, 4)) for token in SPECIAL_TOKENS
        ),
        "unigram": field(2, field(3, 1)),
        "suffix": field(2, field(24, 1)),
        "unused": field(1, field(1, b"qqqq") + field(3, 5)),
    }
    return content + b"".join(override_fields[override] for override in overrides)


@pytest.fixture
def load(tmp_path):
    """Return a function that loads a serialized model as both a PieceModel and a SentencePieceProcessor."""

    def load_models(content: bytes) -> tuple[PieceModel, SentencePieceProcessor]:
        (tmp_path / "altered.model").write_bytes(content)
        return PieceModel(tmp_path / "altered.model"), SentencePieceProcessor(
            model_proto=content
        )

    return load_models


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_reference_bpe_with_tied_and_unordered_ranks(seed):
    rng = random.Random(seed)
    ngrams = [
        "".join(letters)
        for n in range(2, 6)
        for letters in product("abc", repeat=n)
        if rng.random() < 1 / n
    ]
    vocab = [*"abc", *ngrams]
    ranks = {piece: rng.randrange(rng.choice([1, 4, 100])) for piece in vocab}
    encoder = BacktrackingEncoder({piece: n for n, piece in enumerate(vocab)}, ranks)
    for _ in range(100):
        text = "".join(rng.choices("aabc", k=rng.randrange(40)))
        assert [vocab[n] for n in encoder.encode(text)] == merged(text, ranks)


def test_encode_matches_library_when_caches_overflow(
    pieces, piece_library, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_CACHE_BYTES", 50_000)
    monkeypatch.setattr(backtracking, "_CACHED_PAIRS", 500)
    rng = random.Random(0)
    random_texts = [
        piece_library.decode(rng.choices(range(259, len(pieces)), k=20))
        for _ in range(1000)
    ]
    runs = [f"a{char * n}b" for char in " -=x" for n in range(70)]
    for texts in (
        made_up.generate_tokenizer_edge_cases(1, 1000),
        random_texts,
        runs,
        made_up.generate_tokenizer_edge_cases(2, 300),
    ):
        assert pieces.encode(
            [text.encode() for text in texts]
        ).as_lists().to_pylist() == piece_library.encode(texts)


def test_encode_matches_library_for_invalid_utf8(pieces, piece_library):
    texts = [
        b"a\xffb",
        b"\xe2\x96 x",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc3\xc3\xa9\x80",
        b"\xe2\xe2\x96\x81a",
    ]
    assert pieces.encode(texts).as_lists().to_pylist() == list(
        map(piece_library.encode, texts)
    )


def test_decode_matches_library_for_random_ids(pieces, piece_library):
    rng = random.Random(0)
    token_ids = [
        0,
        1,
        2,
        *(3 + byte for byte in " A▁é".encode()),
        *map(piece_library.piece_to_id, ["▁", "▁▁", "▁the", "s"]),
    ]
    rows = [rng.choices(token_ids, k=rng.randrange(7)) for _ in range(5000)]
    assert pieces.decode(Tokens.from_lists(pa.array(rows))) == list(
        map(piece_library.decode, rows)
    )


def test_round_trip_handles_edge_case_long_and_duplicate_texts(
    spark, pieces, piece_library
):
    texts = [
        *made_up.EDGE_CASE_TEXTS * 2,
        " a ",
        "a▁b",
        "ab" * 100_000,
        made_up.prose(random.Random(0), 400_000),
    ]
    df = made_up.with_conflicting_columns(made_up.documents(spark, texts), "IDS")
    decoded_df = decode_documents(encode_documents(df, pieces), pieces)
    assert decoded_df.columns == ["doc_id", "a.b", "_work0", "ids", "text"]
    expected = [
        (n, piece_library.encode(text or ""), (text or "").replace("▁", " "))
        for n, text in enumerate(texts)
    ]
    assert sorted(to_tuples(decoded_df.select("doc_id", "ids", "text"))) == expected
    assert (
        decode_documents(encode_documents(df.limit(0), pieces), pieces).collect() == []
    )


def test_bos_and_eos_ids_are_added_on_encode_and_dropped_on_decode(
    spark, pieces, piece_library
):
    encoded_df = encode_documents(
        made_up.documents(spark, [" one", None]), pieces, begin=True, end=True
    )
    expected = [(0, [1, *piece_library.encode(" one"), 2], " one"), (1, [1, 2], "")]
    assert sorted(to_tuples(decode_documents(encoded_df, pieces))) == expected


def test_invalid_ids_decode_to_null(spark, pieces):
    df = create_df(
        spark,
        "n int, ids array<long>",
        enumerate([None, [], [272, None], [-1], [2**40], [272]]),
    )
    assert [text for *_, text in sorted(to_tuples(decode_documents(df, pieces)))] == [
        None,
        "",
        None,
        None,
        None,
        "the",
    ]


@pytest.mark.parametrize(
    "changes",
    [
        ["markers"],
        ["squeezing"],
        ["folding"],
        ["no bytes", "no prefix"],
        ["squeezing", "no prefix"],
        ["no bytes", "folding", "squeezing", "markers"],
    ],
    ids=", ".join,
)
def test_encode_and_decode_match_library_with_model_overrides(load, changes):
    (model, library), rng = load(model_with_overrides(*changes)), random.Random(0)
    parts = [
        *SPECIAL_TOKENS,
        " [CUT]",
        "q q",
        "<|",
        "turn",
        "  ",
        "The",
        "e\u0301",
        *"> ▁\t\nﬁＡ\U0001d11e",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(2000)]
    texts = [
        *map(str.encode, texts + made_up.generate_tokenizer_edge_cases(3, 300)),
        b"a\xff\xffb",
        b"\xe2\x96 x",
    ]
    assert model.encode(texts).as_lists().to_pylist() == list(
        map(library.encode, texts)
    )

    token_ids = [
        0,
        1,
        2,
        *map(
            library.piece_to_id,
            ["▁", "▁", "▁▁", "▁the", "s", "<0x20>", "<0xC3>", *SPECIAL_TOKENS[2:5]],
        ),
    ]
    rows = [rng.choices(token_ids, k=rng.randrange(7)) for _ in range(2000)]
    assert model.decode(Tokens.from_lists(pa.array(rows))) == list(
        map(library.decode, rows)
    )


def test_model_with_normalizer_is_serialized_to_executors(spark, load):
    model, library = load(
        model_with_overrides("no bytes", "folding", "squeezing", "markers")
    )
    texts = [*made_up.EDGE_CASE_TEXTS, "<|turn|>  Ｈello [CUT] ", "\U0001d11f" * 50_000]
    result_df = sentence_pieces.with_round_trip(
        made_up.documents(spark, texts), model
    ).select("doc_id", "ids", "decoded")
    encoded = library.encode([text or "" for text in texts])
    assert sorted(to_tuples(result_df)) == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(encoded)
    ]


@pytest.mark.parametrize(
    ("change", "message"),
    [("unigram", "BPE kind"), ("suffix", "starts"), ("unused", "unused")],
)
def test_rejects_unsupported_models(load, change, message):
    with pytest.raises(ValueError, match=f"isn't supported: .*{message}"):
        load(model_with_overrides(change))


def test_query_digests_match_library_without_shuffle(
    spark, data_folder, piece_library, capsys
):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    table = pq.read_table(data_folder / "sf0.01" / "documents.parquet").to_pydict()
    encoded = zip(
        table["doc_id"], piece_library.encode([text or "" for text in table["text"]])
    )
    expected = [
        (
            n,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(piece_library.decode(ids)),
        )
        for n, ids in encoded
    ]
    result_df = queries.piece_round_trip(spark, str(data_folder / "sf0.01"))
    expected_schema = (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert sorted(to_tuples(result_df)) == sorted(expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("by_chunk(") == 1
