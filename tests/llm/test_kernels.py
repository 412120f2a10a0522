"""Property tests on random bytes: the result for a text must not depend on the batch it is in."""

import random

import numpy as np
import pytest

from quillgauge.llm import html_templates, quality
from quillgauge.llm.deobfuscation import CharacterModel, count_grams
from quillgauge.llm.html_tokens import tokenize
from quillgauge.llm.language_id import LanguageNetwork
from quillgauge.llm.minhash import MinHash
from quillgauge.llm.words import TokenizedTexts, build_shingle_sets

BYTE_FRAGMENTS = [
    *(bytes([byte]) for byte in b"aabiA1$!.-   \n\t\x00\xff\xc3"),
    "é".encode(),
    "İ😀".encode(),
    b"abcdefgh",
]
MARKUP = "<p> </p> <div> </div> <h1> </h1> <article> <nav> </nav> <li> <td> <tr> <form> <a> </a> <br> <!-- --> < & x y"


def batches() -> list[list[bytes]]:
    rng = random.Random(0)

    def generate_text() -> bytes:
        return b"".join(
            rng.choices(BYTE_FRAGMENTS, k=rng.choice([0, 1, 2, 5, 30, 200]))
        )

    return [[generate_text() for _ in range(rng.randint(1, 6))] for _ in range(100)]


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [text for batch in batches() for text in batch]
    words = [word for text in texts for word in text.lower().split()]
    tokenized = TokenizedTexts(texts)
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert tokenized.spelled(np.arange(len(words))).to_pylist() == words
    assert (
        len(set(zip(words, tokenized.hashes())))
        == len(set(words))
        == len(set(tokenized.hashes()))
    )


def test_numeric_kernels_are_batch_independent():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 2)) for width in (2, 5)]
    network = LanguageNetwork(
        ["a", "b"], 16, filters, rng.normal(size=(4, 2)), np.zeros(2)
    )
    kernels = [
        network.predict,
        lambda texts: quality.line_features(texts)[0],
        lambda texts: MinHash(8).signatures(build_shingle_sets(texts)).astype(float),
    ]
    for kernel in kernels:
        for batch in batches():
            assert kernel(batch) == pytest.approx(
                np.concatenate([kernel([text]) for text in batch])
            )


def test_deobfuscation_is_batch_independent():
    model = CharacterModel.from_counts(count_grams([b"a bias in abba"]))
    for batch in batches():
        assert model.restore(batch) == [model.restore([text])[0] for text in batch]


def test_malformed_html_yields_only_input_blocks_with_any_template():
    rng = random.Random(0)
    for _ in range(2000):
        tokens = tokenize(
            "".join(rng.choices(MARKUP.split(), k=rng.randrange(40))), host=0
        )
        sampled = rng.sample(tokens, rng.randrange(len(tokens)))
        template = {
            t.key: html_templates.TemplateEntry(
                rng.randrange(4), rng.random() < 0.5, 3.0
            )
            for t in sampled
        }
        assert set(html_templates.main_text(tokens, template).split("\n")) <= {
            token.text for token in tokens
        }
