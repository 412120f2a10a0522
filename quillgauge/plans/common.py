"""Intermediate results shared by most queries: title scores and author labels."""

from pyspark.sql import DataFrame

from quillgauge.operators.authors import classify_authors
from quillgauge.operators.sentiment import title_scores
from quillgauge.sources.tables import Tables


def scored_titles(tables: Tables) -> DataFrame:
    return title_scores(tables.reviews, tables.lexicon)


def labelled_authors(tables: Tables, **options) -> DataFrame:
    return classify_authors(tables.books, tables.reviews, tables.lexicon, **options)
