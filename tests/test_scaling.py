"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from quillgauge.operators import authors
from quillgauge.plans import all_queries
from quillgauge.sources.quoted_csv import read_columns
from tests import samples
from tests.helpers import to_tuples


@pytest.fixture(params=["sf0.01", "sf0.1"])
def plan_of(request, spark, data_folder, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, str(data_folder / request.param)).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def test_match_summary_scans_each_table_once_with_column_pruning(plan_of):
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan_of("match_summary"))) == [
        "author_name:string",
        "title:string,authors:string",
        "title:string,review_text:string",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "match_summary",
        "title_rankings",
        "pooled_author_labels",
        "author_label_history",
        "lexicon_word_leverage",
        "reputation_by_list_rule",
        "repeated_review_effect",
        "sampled_title_scores",
    ],
)
def test_review_text_is_searched_once_in_jvm_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count(r"(?i)\W") == 1
    assert not re.search(r"Exchange\nInput .*review_text", plan)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_words")
    for name in (
        "title_rankings",
        "best_titles_per_category",
        "lexicon_word_contexts",
        "sampled_title_scores",
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["review_sentiment", "book_authors", "keyword_filter", "csv_file_check"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan_multiline",
        "csv_scan_malformed",
        "record_counts",
        "file_record_counts",
        "csv_column_types",
    ],
)
def test_raw_bytes_are_scanned_once(plan_of, name):
    assert len(re.findall("ReadSchema: .*file_bytes", plan_of(name))) == 1


def test_csv_cleaning_reuses_materialized_parse_results(plan_of):
    assert "file_bytes" not in plan_of("clean_csv_files")


def test_csv_read_prunes_columns_and_keeps_values_matching_header(
    spark, tmp_path, capsys
):
    header = b"description,Id,Title,Price,User,review/text\n"
    input_dir = samples.write_files(
        tmp_path, {"reviews.csv": header + b"d,1,Title,2,u,review/text\n" + header}
    )
    df = read_columns(spark, input_dir, ["title", "review_text"])
    df.explain("formatted")
    assert (
        "ReadSchema: struct<Id:string,Title:string,review/text:string>"
        in capsys.readouterr().out
    )
    assert to_tuples(df) == [("Title", "review/text")]


def test_ordered_limit_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(row_id", plan_of("first_n_rows")
    )


def test_skewed_title_triggers_adaptive_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    credits_df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, 'Hot', string(id)) AS title", "md5(string(id)) AS author"
    )
    scores_df = authors.compute_author_scores(
        credits_df, credits_df.groupBy("title").agg(avg(lit(0.5)).alias("score"))
    )
    summary_df = scores_df.agg(count("*"), F.min("score"))
    assert tuple(summary_df.collect()[0]) == (150_000, 0.5)
    summary_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
