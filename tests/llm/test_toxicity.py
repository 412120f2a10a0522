"""Test deobfuscation and toxicity scoring. All texts, insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from quillgauge.llm import deobfuscation, toxicity
from quillgauge.llm.words import TokenizedTexts
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "stupid", "worthless", "dümmling"]


def generate_corpus(
    seed: int, n_docs: int, insults: list[str] = INSULTS
) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    texts = []
    labels = [int(rng.random() < 0.25) for _ in range(n_docs)]
    for label in labels:
        words = [*made_up.words(rng, rng.randint(5, 150)), "well", "a", "good", "book"]
        words += rng.choices(insults, k=label * rng.randint(2, 3))
        rng.shuffle(words)
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_corpus(0, 500)
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, [*texts, None, ""]), "label", "cues"
    )
    rows = [
        *enumerate(labels),
        (0, labels[0]),
        (1, None),
        (500, 1),
        (501, 0),
        (None, 1),
        (999, 0),
    ]
    return toxicity.fit_toxicity_model(
        documents.union(documents), create_df(spark, LABELS_SCHEMA, rows)
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = toxicity.score_toxicity(
        made_up.with_conflicting_columns(made_up.documents(spark, texts), "score"),
        model,
    )
    return [
        score for _, score in sorted(to_tuples(scored_df.select("doc_id", "score")))
    ]


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "you idiot!"),
        ("1o$er, $tup!d", "loser, stupid"),
        ("w0rthl355", "worthless"),
        ("st*pid", "stupid"),
        ("kalo l o s e r. mine", "kalo loser. mine"),
        ("a s t u p i d book", "a stupid book"),
        ("i.d.i.o.t l-o-s-e-r stu_pid", "idiot loser stupid"),
        ("STUUUUPIIID looser worthlessssss", "stupid loser worthless"),
        ("5 7 u u u p 1 d", "stupid"),
        ("D Ü M M L I N G", "dümmling"),
        ("gooooood book", "good book"),
        (
            "well, a good book!!! 2024 | 3 + 4 = $7",
            "well, a good book!!! 2024 | 3 + 4 = $7",
        ),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert model.characters.restore([b"i", written.encode(), b"d"]) == [
        b"i",
        meant.encode(),
        b"d",
    ]


@pytest.mark.parametrize("separator", " .")
def test_restores_insult_at_any_offset_in_long_run(model, separator):
    # Vary the number of spaced-out insults so that each letter of the last one is tested at many byte offsets.
    rows = [
        " ".join(["stupid"] * (n % 5) + ["loser"] * (n // 5) + ["idiot"])
        for n in range(200)
    ]
    obfuscated = [separator.join(row.replace(" ", "")).encode() for row in rows]
    for row, restored in zip(rows, model.characters.restore(obfuscated)):
        assert [restored.decode().count(word) for word in INSULTS] == [
            row.count(word) for word in INSULTS
        ]


def test_batched_and_unbatched_lattice_decoding_match(model, monkeypatch):
    # Random sequences of letters, look-alike characters and separators.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("sstooidü01$!*.-", k=rng.randint(1, 200))).encode()
        for _ in range(200)
    ]
    batched = model.characters.restore(texts)
    monkeypatch.setattr(deobfuscation, "_BATCHED_BYTES", 0)
    assert model.characters.restore(texts) == batched


def test_viterbi_finds_minimum_cost_path(model):
    char_model = model.characters
    rng = random.Random(0)

    def path_cost(path: tuple) -> float:
        total = sum(arc_cost for _, arc_cost in path)
        state = np.zeros(1, np.int64)
        for byte in [*(byte for byte, _ in path), ord(" ")]:
            state, (step_cost,) = char_model._step(
                state, deobfuscation._SYMBOL_OF[byte]
            )
            total += step_cost
        return total

    segments = [
        "".join(rng.choices("sstoo01$!*.", k=rng.randint(1, 6))).encode()
        for _ in range(80)
    ]
    contexts = deobfuscation._byte_contexts(
        np.frombuffer(b"".join(segments), np.uint8), np.array(list(map(len, segments)))
    )
    decoded = char_model._viterbi(contexts, np.array(list(map(len, segments))))
    for indices in np.split(
        np.arange(len(decoded)), np.cumsum(list(map(len, segments)))[:-1]
    ):
        lattice = [
            deobfuscation.get_lattice_arcs(context) for context in contexts[indices]
        ]
        viterbi_path = [
            (byte, dict(arcs)[byte]) for byte, arcs in zip(decoded[indices], lattice)
        ]
        assert path_cost(viterbi_path) == pytest.approx(
            min(map(path_cost, product(*lattice)))
        )


@pytest.mark.parametrize(
    "insults",
    [INSULTS, ["1d10t", "l o s e r", "stuuuupid", "w.o.r.t.h.l.e.s.s", "L0$3R"]],
)
def test_classifies_held_out_documents_with_and_without_obfuscation(
    spark, model, insults
):
    texts, labels = generate_corpus(1, 300, insults)
    assert (
        np.mean(
            [
                (score >= 0.3) == label
                for score, label in zip(score_texts(spark, model, texts), labels)
            ]
        )
        > 0.98
    )


def test_long_text_neither_masks_insults_nor_causes_false_positives(spark, model):
    padding = made_up.prose(random.Random(2), 400_000)
    clean, padded, no_spaces = score_texts(
        spark, model, [padding, f"{padding} stupid idiot", "a1!" * 100_000]
    )
    assert clean < 0.3 <= padded and no_spaces < 0.3


def test_learns_every_labelled_insult_in_large_vocabulary(spark):
    rng = random.Random(3)
    insults = ["".join(rng.sample("bcdfghjqvwxyz", 9)) for _ in range(1000)]
    # Each benign word must be common enough to occur in clean documents, or it is indistinguishable from an insult.
    benign_words = made_up.words(rng, 500)
    texts = [
        " ".join([*rng.choices(benign_words, k=12), insult])
        for insult in [*insults * 3, *[""] * 9000]
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(n < 3000)) for n in range(len(texts))]
    )
    model = toxicity.fit_toxicity_model(made_up.documents(spark, texts), labels)
    held_out = [
        " ".join([insult, *rng.choices(benign_words, k=12)])
        for insult in [*insults, *[""] * 1000]
    ]
    scores = score_texts(spark, model, held_out)
    assert min(scores[:1000]) >= 0.3 > max(scores[1000:])


def test_score_is_maximum_over_sliding_word_windows(model):
    def get_feature(word: str, n_bytes: int = 0) -> int:
        return toxicity._extract_features(TokenizedTexts([word.encode()]))[1][
            0, n_bytes and n_bytes - 3
        ]

    def reference_score(words: list[str]) -> float:
        weights = [
            0.5 * (word == "ka")
            + 0.25 * word.startswith("kalo")
            + word.startswith("mineta")
            for word in words
        ]
        max_window_sum = max(
            (sum(weights[start : start + 200]) for start in range(0, len(words), 100)),
            default=0,
        )
        return 1 / (1 + np.exp(4 - max_window_sum))

    features = np.array(
        [get_feature("ka"), get_feature("kalo", 4), get_feature("mineta", 6)]
    )
    rng = random.Random(4)
    texts = [
        made_up.words(rng, n)
        for n in (0, 1, 99, 100, 101, 200, 201, 950, 5000)
        for _ in range(5)
    ]
    scorer = toxicity.ToxicityModel(
        model.characters, features, np.array([0.5, 0.25, 1]), -4
    )
    assert scorer.scores(
        [", ".join(words).encode() for words in texts]
    ) == pytest.approx(list(map(reference_score, texts)))


def test_handles_edge_case_and_duplicate_texts(spark, model):
    scores = score_texts(spark, model, made_up.EDGE_CASE_TEXTS * 2)
    assert (
        scores[:10] == scores[10:]
        and scores[0] == scores[1] == min(scores)
        and max(scores) < 0.3
    )
    documents = made_up.with_conflicting_columns(
        made_up.documents(spark, [None, "stupid 1diot", "a good book"]), "score"
    )
    assert_same_rows(
        toxicity.drop_toxic(documents, model), documents.where("doc_id != 1")
    )
    assert_same_rows(
        documents.select(toxicity.restore_text(model)),
        [("",), ("stupid idiot",), ("a good book",)],
    )


def test_model_fitted_without_labels_flags_nothing_as_toxic(spark):
    model = toxicity.fit_toxicity_model(
        made_up.documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_texts(spark, model, ["stupid 1diot"])[0] < 0.3
        and score_texts(spark, model, []) == []
    )
