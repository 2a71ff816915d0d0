"""The tuning job: fit the intent model under a grid of settings, and publish the best."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from notesift.functions.scores import arg_max, log_softmax
from notesift.models.classifier import ModelStore
from notesift.models.term_pipeline import GridPoint, TermModel, TermTable
from notesift.operators.examples import compute_token_length_cap
from notesift.schemas import INTENTS

log = logging.getLogger(__name__)

PARAM_GRID = tuple(GridPoint(*point) for point in product((1, 2), (1.0, 0.1, 0.01)))


class EvalMetrics(NamedTuple):
    """How a model does on a set of examples. The means of an empty set are None."""

    size: int = 0
    loss: float | None = None
    accuracy: float | None = None


class Trial(NamedTuple):
    """One point of the grid. Only the best one is measured on `validation`."""

    point: GridPoint
    train: EvalMetrics
    test: EvalMetrics
    validation: EvalMetrics | None = None


def run_tuning(
    splits: DataFrame,
    store: ModelStore,
    name: str = "intent",
    grid: Sequence[GridPoint] = PARAM_GRID,
    concurrency: int = 6,
) -> list[Trial]:
    """Fit every point on 'train', and publish the earliest with the highest accuracy on 'test'.

    The texts are cut and counted once for all points, and `concurrency` fits share the cluster, as
    each waits for a small job after every step. The published model is reloaded by its name and
    measured on the raw texts of 'validation', which have no part in fitting or choosing.
    """
    if not grid or any(point.max_ngram < 1 or point.penalty < 0 for point in grid):
        raise ValueError("a grid needs points with n-grams from 1 and penalties from 0")
    max_length = (
        compute_token_length_cap(splits.filter("split = 'train'")).first().max_length
    )
    max_ngrams = sorted({point.max_ngram for point in grid})
    table = TermTable(
        splits.filter("split IN ('train', 'test')"), INTENTS, max_ngrams, max_length
    )

    @inheritable_thread_target(splits.sparkSession)
    def attempt(point: GridPoint) -> tuple[Trial, TermModel]:
        model = table.fit(point)
        trial = Trial(
            point, *_compute_split_metrics(table.scored(model), "train", "test")
        )
        log.info("%s", trial)
        return trial, model

    with ThreadPoolExecutor(concurrency) as pool:
        trials, models = map(list, zip(*pool.map(attempt, grid)))
    best = max(range(len(grid)), key=lambda place: trials[place].test.accuracy or 0)
    store.save_pipeline(name, models[best])
    unseen = store.load_pipeline(name).with_logits(
        splits.filter("split = 'validation'"), "logits"
    )
    trials[best] = trials[best]._replace(
        validation=_compute_split_metrics(unseen, "validation")[0]
    )
    return trials


def _compute_split_metrics(scored: DataFrame, *splits: str) -> list[EvalMetrics]:
    logits = col("logits")
    label_id = col("label_id")
    means = avg(-log_softmax(logits, label_id)), avg(
        (arg_max(logits) == label_id).cast("int")
    )
    found = {
        row[0]: row[1:]
        for row in scored.groupBy("split").agg(count("*"), *means).collect()
    }
    return [EvalMetrics(*found.get(split, ())) for split in splits]
