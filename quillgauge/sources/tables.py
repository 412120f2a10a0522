"""Read the five input tables from a folder of Parquet data using their declared schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quillgauge.functions.lexicon import AnyLexicon, Lexicon
from quillgauge.sources.delivery import Delivery
from quillgauge.sources.schemas import SCHEMAS
from quillgauge.sources.storage import literal_reader


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or folder per table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return literal_reader(self.spark).schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @cached_property
    def books(self) -> DataFrame:
        return self.read("books")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.read("author_profiles")

    @cached_property
    def delivery(self) -> Delivery:
        return Delivery.from_table(self.read("csv_files"))

    @cached_property
    def lexicon(self) -> AnyLexicon:
        return Lexicon.from_table(self.read("lexicon"))
