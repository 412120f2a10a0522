"""Join keys for matching spelling variants of a name."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    overlay,
    pandas_udf,
    regexp_replace,
    sequence,
    transform,
    xxhash64,
)

from quillgauge.functions.basics import ColumnOrName


def normalized_name_key(name: ColumnOrName) -> Column:
    """Lowercase a name and keep only letters and digits, removing accents, whitespace and punctuation."""

    # Spark has no built-in function for Unicode normalization.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFD")

    return regexp_replace(decompose(lower(name)), r"[^\p{L}\p{N}]+", "")


def deletion_hashes(name: ColumnOrName) -> Column:
    """Hash a name and its single-character deletions: index 0 is the full name, and index i omits character i.

    Two distinct names differ by one substitution if their hashes match at the same index, and by one insertion
    if the shorter name's hash at index 0 appears among the longer name's hashes.
    """
    variant_hashes = transform(
        sequence(lit(1), length(name)),
        lambda position: xxhash64(overlay(name, lit(""), position, 1)),
    )
    return concat(array(xxhash64(name)), variant_hashes)
