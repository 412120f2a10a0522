"""Training utilities for small models: bounded sampling of labelled documents, and gradient descent."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from quillgauge.functions.basics import deterministic_uniform
from quillgauge.llm.frames import stored, utf8

Parameters = list[np.ndarray]


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents labelled 0 or 1, returning `doc_id`, `text` and `label`.

    Sampling is deterministic and depends only on the IDs. An ID with multiple labels gets their mean, and an ID with
    multiple texts gets the lexicographically greatest one.
    """
    label_value = col(label_col).cast("double")
    mean_labels = (
        labels.where(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_value).alias("label"))
    )
    matched_labels = stored(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter to the rows likely to be sampled, so the sort stays small regardless of the number of labels.
    candidates = matched_labels.where(
        deterministic_uniform("doc_id") * matched_labels.count() <= 2 * max_examples
    )
    sampled_labels = candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", utf8().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return stored(examples.groupBy("doc_id", "label").agg(F.max("text").alias("text")))


def collect_within_budget(sample: DataFrame, row_size: Column, budget: int) -> pa.Table:
    """Collect whole rows from `sample_labelled_documents` while their cumulative size fits within `budget`.

    Rows are selected deterministically, in order of their `doc_id` hash.
    """
    cumulative_size = F.sum(row_size).over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    within_budget = (
        sample.where(row_size <= budget)
        .withColumn("so_far", cumulative_size)
        .where(col("so_far") <= budget)
    )
    return within_budget.drop("so_far").toArrow().sort_by("doc_id")


def descend(
    gradient_fn: Callable[[Parameters], Parameters],
    initial_parameters: Parameters,
    steps: int,
    rate: float,
    project: Callable[[Parameters], Parameters] = list,
) -> Parameters:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly from `rate` to zero.

    `project` is applied after each step to enforce any constraints.
    """
    parameters = initial_parameters
    first_moments, second_moments = (
        [np.zeros_like(values) for values in initial_parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        for first_moment, second_moment, gradient in zip(
            first_moments, second_moments, gradient_fn(parameters)
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        updates = (
            step_size * m / (np.sqrt(v) + 1e-8)
            for m, v in zip(first_moments, second_moments)
        )
        parameters = project(
            [values - update for values, update in zip(parameters, updates)]
        )
    return parameters


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
