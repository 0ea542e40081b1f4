"""Training utilities shared by the two classifiers: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.texts import select_id_and_text
from pricelake.storage.scratch import materialize

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    size: Column,
    max_size: int,
) -> pa.Table:
    """Return a deterministic random sample of whole documents: `doc_id`, `text`, boolean `label`.

    `labels` has `doc_id` and a `label` of 0 or 1; other values and conflicting labels are ignored.
    The sample has at most `max_documents` rows, with a total `size` of at most `max_size`. Documents
    larger than a tenth of `max_size` are excluded.
    """
    documents = select_id_and_text(documents)
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    sample = documents.join(F.broadcast(sampled_labels), "doc_id").filter(
        size <= max_size / 10
    )
    sample = materialize(sample.dropDuplicates(["doc_id"]))
    sizes = sorted(sample.select(sample_key, size).collect())
    n_within_limit = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_size, "right"
    )
    if n_within_limit < len(sizes):
        sample = sample.filter(sample_key < sizes[n_within_limit][0])
    return sample.withColumn("label", F.col("label") == 1).toArrow().sort_by("doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dimensions: int,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex `objective` that returns (loss, gradient), using L-BFGS starting at zero."""
    params = np.zeros(dimensions)
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (step @ gradient):
                break
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
