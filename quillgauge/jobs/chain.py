"""End-to-end pipeline from raw files to the match summary. Stages are persisted so an interrupted run can resume."""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.jobs.cleaning import report_skipped_files, write_cleaned_dataset
from quillgauge.jobs.labelling import (
    SUMMARY_SCHEMA,
    publish_labels,
    publish_match_report,
)
from quillgauge.jobs.outcome import Outcome, finish_job, log
from quillgauge.operators.authors import classify_authors
from quillgauge.operators.deliveries import collect_header_names, count_record_outcomes
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.files import FileSet
from quillgauge.sources.quoted_csv import read_columns, read_csv, write_csv
from quillgauge.sources.schemas import DATASETS, REQUIRED_COLUMNS
from quillgauge.sources.storage import Location, literal_reader, save


def run_pipeline(
    spark: SparkSession,
    source: str | Mapping[str, str],
    output: str,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
) -> Outcome:
    """Run `process_raw_files` on one path per dataset, or on a directory of files named after their datasets.

    Raises `ValueError` if a dataset has no usable file, since the report would otherwise be silently wrong.
    """

    def read_delivery() -> Delivery:
        delivery = Delivery.from_datasets(file_sets)
        found = {
            row.dataset
            for row in delivery.of(*DATASETS)
            .accepted()
            .files.select("dataset")
            .distinct()
            .collect()
        }
        if missing := [dataset for dataset in DATASETS if dataset not in found]:
            skip_report = report_skipped_files(delivery.left_out())
            raise ValueError(
                f"There is no usable file of {' or '.join(missing)}. {skip_report or ''}"
            )
        return delivery

    paths = [(None, source)] if isinstance(source, str) else sorted(source.items())
    file_sets = {dataset: FileSet.at(spark, path) for dataset, path in paths}
    return process_raw_files(
        spark,
        read_delivery,
        "".join(files.fingerprint() for files in file_sets.values()),
        output,
        lexicon,
    )


def process_raw_files(
    spark: SparkSession,
    read_delivery: Callable[[], Delivery],
    fingerprint: str,
    output: str,
    lexicon: AnyLexicon,
) -> Outcome:
    """Clean a delivery, label and match its authors, and summarize, writing all results under `output`.

    `fingerprint` identifies the input files. `<output>/left_out` lists the skipped files, and `<output>/outcomes`
    accounts for every record. Labelling and matching read only the persisted output of earlier stages.
    """
    # Load lazily, so a run that resumes after cleaning doesn't read the raw files.
    get_delivery = cache(read_delivery)
    get_headers = cache(lambda: collect_header_names(get_delivery().accepted()))

    def audit_delivery() -> None:
        save(get_delivery().left_out(), f"{output}/left_out")
        write_csv(count_record_outcomes(get_delivery()), f"{output}/outcomes")

    def clean(dataset: str) -> None:
        write_cleaned_dataset(
            get_delivery().accepted(),
            dataset,
            get_headers()[dataset],
            f"{output}/clean",
        )

    def read_cleaned(dataset: str) -> DataFrame:
        return read_columns(
            spark, f"{output}/clean/{dataset}", REQUIRED_COLUMNS[dataset]
        )

    stages = {
        "check": audit_delivery,
        **{f"clean-{dataset}": partial(clean, dataset) for dataset in DATASETS},
        "classify": lambda: publish_labels(
            classify_authors(read_cleaned("books"), read_cleaned("reviews"), lexicon),
            output,
        ),
        "match": lambda: publish_match_report(
            f"{output}/lists", read_cleaned("profiles"), output
        ),
    }
    stages_run = run_stages(
        Location(spark, output) / "progress", fingerprint + lexicon.digest(), stages
    )
    summary = read_csv(spark, f"{output}/summary", SUMMARY_SCHEMA)
    skipped_files = literal_reader(spark).parquet(f"{output}/left_out")
    return finish_job(
        "run chain",
        summary,
        stages_run=stages_run,
        **report_skipped_files(skipped_files),
    )


def run_stages(
    progress_dir: Location, fingerprint: str, stages: dict[str, Callable[[], object]]
) -> list[str]:
    """Run the stages not yet completed for this input fingerprint, in order, and return their names.

    A completion marker is written only after a stage returns. An interrupted stage is therefore rerun, and
    overwrites its partial output before any downstream stage reads it.
    """
    if progress_dir.names() not in ([], [fingerprint]):
        raise ValueError(
            f"{progress_dir.path} belongs to a run over other files or another lexicon; use a new folder"
        )
    completed = (progress_dir / fingerprint).names()
    pending = [name for name in stages if name not in completed]
    for name in pending:
        log.info("stage %s", name)
        stages[name]()
        (progress_dir / fingerprint / name).touch()
    return pending
