"""Pipeline tests on a synthetic corpus with injected toxic, low-quality, duplicate and benchmark text."""

import random

import corpus_pipeline
from tests.helpers import assert_same_rows, create_df, to_tuples
from tests.llm import made_up

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, folder, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        df = create_df(spark, schema, tables.get(name, []))
        made_up.with_conflicting_columns(
            df, "score", "n_hit", "component_id", "size"
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_exactly_its_injected_documents(spark, tmp_path):
    rng = random.Random(0)

    def make_clean_text() -> str:
        return "\n".join(f"{made_up.prose(rng, 30).capitalize()}." for _ in range(3))

    benchmark_text = made_up.prose(rng, 15)
    clean_texts = dict(enumerate(make_clean_text() for _ in range(100)))
    injected = {
        "toxicity": {
            n: f"{make_clean_text()} Stupid {'idiot' if n < 130 else '1d10t'}."
            for n in range(100, 140)
        },
        "quality": {n: make_clean_text().replace(" ", " | ") for n in range(200, 240)}
        | {240: None, 241: ""},
        "near_duplicates": {
            300: clean_texts[1],
            301: f"{clean_texts[1]} More.",
            302: f"{clean_texts[2]} More.",
        },
        "decontamination": {400: f"{make_clean_text()} {benchmark_text.capitalize()}."},
    }
    all_texts = clean_texts | {
        n: text for stage_texts in injected.values() for n, text in stage_texts.items()
    }
    documents = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in all_texts.items()
    ]
    labels = [
        (n, int(n < 200), int(100 <= n < 200))
        for n in [*range(80), *range(100, 130), *range(200, 230)]
    ]
    folder = write_tables(
        spark,
        tmp_path,
        documents=documents + documents[:1],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    original_df = df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, df, folder).write.parquet(f"{folder}/{name}")
        previous_df, df = df, spark.read.parquet(f"{folder}/{name}")
        assert {row[0] for row in to_tuples(previous_df)} - {
            row[0] for row in to_tuples(df)
        } == set(injected[name])
    assert_same_rows(df, original_df.where("doc_id < 100").distinct())
    words_by_source = mix_stage(spark, df, folder).groupBy("source").sum("n_words")
    assert_same_rows(words_by_source, [("a", 1500), ("b", 3000), (None, 4500)])


def test_no_stage_truncates_very_long_texts(spark, tmp_path):
    rng = random.Random(1)

    def make_clean_text(n_lines: int) -> str:
        return "\n".join(
            f"{made_up.prose(rng, 30).capitalize()}." for _ in range(n_lines)
        )

    benchmark_text = made_up.prose(rng, 15)
    clean_text = make_clean_text(12_000)
    examples = [make_clean_text(3) for _ in range(40)]
    examples += [
        *(f"{make_clean_text(3)} Stupid idiot." for _ in range(20)),
        *(make_clean_text(3).replace(" ", " | ") for _ in range(20)),
    ]
    low_quality_text = (
        f"{make_clean_text(3000)}\n{make_clean_text(9000).replace(' ', ' | ')}"
    )
    long_texts = [
        clean_text,
        f"{make_clean_text(12_000)} Stupid idiot.",
        low_quality_text,
        f"{make_clean_text(500)}\n{clean_text}",
        f"{make_clean_text(12_000)} {benchmark_text}.",
    ]
    documents = [
        (n, text, None, "a", None) for n, text in enumerate([*examples, *long_texts])
    ]
    labels = [(n, int(n < 60), int(40 <= n < 60)) for n in range(80)]
    folder = write_tables(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, folder)
    assert_same_rows(
        result.groupBy("doc_id").sum("n_words"),
        [*((n, 90) for n in range(40)), (80, 360_000)],
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert to_tuples(corpus_pipeline.run(spark, write_tables(spark, tmp_path))) == []
