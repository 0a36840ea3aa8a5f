"""Shared training utilities for text classifiers: labelled document sampling and an optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored, and conflicting labels resolve
    to the maximum. Ids duplicated in ``docs`` are excluded because their labels are ambiguous.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1")
    candidates = doc_labels.join(unique_ids, "doc_id", "semi").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    return docs.select("doc_id", "text").join(
        broadcast(candidates.limit(max_examples)), "doc_id"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns a value and its gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (
            not (trial := objective(x + direction))[0]
            <= value + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if value - trial[0] < 1e-9:
            break
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
