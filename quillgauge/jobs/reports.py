"""Job that builds the sentiment report directly from delivered review files."""

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.jobs.cleaning import report_skipped_files
from quillgauge.jobs.outcome import Outcome, finish_job
from quillgauge.operators.deliveries import get_usable_records
from quillgauge.operators.sentiment import sentiment_report
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.quoted_csv import write_csv
from quillgauge.sources.storage import save


def publish_sentiment_report(
    delivery: Delivery, output: str, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> Outcome:
    """Write the report to `<output>/report` and the list of skipped review files to `<output>/left_out`."""
    skipped_files = save(delivery.of("reviews").left_out(), f"{output}/left_out")
    report_df = sentiment_report(
        get_usable_records(delivery, "reviews"), lexicon
    ).orderBy("section", "place")
    return finish_job(
        "sentiment report",
        write_csv(report_df, f"{output}/report"),
        **report_skipped_files(skipped_files),
    )
