"""Jobs that write author labels, matched authors and the match summary."""

from pyspark.sql import DataFrame, Observation

from quillgauge.jobs.outcome import Outcome, finish_job
from quillgauge.operators import matching
from quillgauge.operators.authors import summarize_labels
from quillgauge.sources.quoted_csv import write_csv
from quillgauge.sources.storage import save
from quillgauge.sources.text_files import read_label_lists, write_label_lists

SUMMARY_SCHEMA = "label string, n_authors bigint, n_matched bigint, match_pct double, n_profiles bigint"


def publish_labels(labelled_df: DataFrame, output: str) -> Outcome:
    """Write author scores to `<output>/authors` and one name list per label to `<output>/lists`."""
    saved_df = save(labelled_df, f"{output}/authors")
    write_label_lists(saved_df, f"{output}/lists")
    return finish_job(
        "label authors", saved_df, **summarize_labels(saved_df).first().asDict()
    )


def publish_matches(lists_path: str, profiles: DataFrame, output: str) -> DataFrame:
    """Write the authors in the three label lists that match a profile to `<output>/matched`, and read them back."""
    spark = profiles.sparkSession
    write_label_lists(
        matching.match_authors(read_label_lists(spark, lists_path), profiles),
        f"{output}/matched",
    )
    return read_label_lists(spark, f"{output}/matched")


def publish_match_report(
    lists_path: str, profiles: DataFrame, output: str
) -> DataFrame:
    """Write the matched lists and the summary with one input scan, one shuffle and no intermediate materialization.

    Names are deduplicated within each list for the per-label counts, and across lists for the overall count.

    The counts are observed metrics collected while the lists are written. The write is the job's final stage, where
    Spark records metrics once per partition, so task retries don't inflate them.
    """
    spark = profiles.sparkSession
    observation = Observation()
    memberships = matching.build_name_memberships(
        read_label_lists(spark, lists_path), profiles
    )
    write_label_lists(
        matching.get_matched_labels(
            memberships.observe(observation, *matching.match_total_aggregates())
        ),
        f"{output}/matched",
    )
    totals = spark.sql(
        "SELECT " + ", ".join(f"{n}L AS {name}" for name, n in observation.get.items())
    )
    return publish_summary(matching.summarize_match_totals(totals), output)


def publish_summary(summary: DataFrame, output: str) -> DataFrame:
    """Write the match summary to `<output>/summary` as one CSV file, and read it back."""
    return write_csv(summary, f"{output}/summary")
