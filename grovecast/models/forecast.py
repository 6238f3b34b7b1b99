"""The shared workflow for prediction jobs: split, tune, fit, evaluate and score."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecast.models.design import Design
from grovecast.models.forest import Forest, ForestSettings, fit_forest
from grovecast.models.parallel import PARALLELISM, run_in_parallel
from grovecast.models.tuning import Trial, best_trial, search_grid
from grovecast.operators.splitting import (
    DEFAULT_SEED,
    HOLDOUT_SHARE,
    N_FOLDS,
    split_train_holdout,
    with_role_and_fold,
)
from grovecast.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """A tuned forest with its evaluation results and predictions."""

    forest: Forest
    trials: Sequence[Trial]
    holdout_metric: float | None
    holdout: DataFrame
    predictions: DataFrame

    def with_metric(self, column_name: str) -> DataFrame:
        """Return the predictions with the holdout metric as an additional column."""
        return self.predictions.withColumn(
            column_name, F.lit(self.holdout_metric).cast("double")
        )


@dataclass(frozen=True)
class JobResult:
    """The forecast, row counts and output paths of a prediction job."""

    forecast: Forecast
    row_counts: dict[str, int]
    export_path: str
    inputs_path: str


def format_submission(scored_df: DataFrame, key: str, target: str) -> DataFrame:
    """Select the key and the unrounded prediction, aliased as ``target``."""
    return scored_df.select(key, F.col("prediction").alias(target))


def tune_and_score(
    training_df: DataFrame,
    scoring_df: DataFrame,
    key: str,
    design: Design,
    grid: Sequence[ForestSettings],
    *,
    holdout_share: float = HOLDOUT_SHARE,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    journal_path: str | None = None,
    cross_validate: bool = True,
    parallelism: int = PARALLELISM,
) -> Forecast:
    """Split a holdout from ``training_df`` by key, cross-validate the grid on the rest, and score.

    The best candidate is refitted on the training split, evaluated on the holdout, and applied to
    ``scoring_df``. Scoring rows with missing inputs get a null prediction. If ``cross_validate`` is
    false, the first candidate is used without tuning. ``training_df`` is read more than once. At
    most ``parallelism`` forests are fitted concurrently.
    """
    fit_df, holdout_df = split_train_holdout(
        with_role_and_fold(training_df, key, seed, holdout_share, n_folds)
    )
    examples = design.examples(fit_df, "fold")
    if examples.isEmpty():
        log.warning("No usable training rows: every prediction will be null")

    fit = partial(fit_forest, examples, design, seed=seed)
    search = partial(
        search_grid,
        examples,
        design,
        grid,
        n_folds=n_folds,
        seed=seed,
        journal_path=journal_path,
    )
    if not cross_validate:
        forest, trials = fit(grid[0]), []
    elif len(grid) == 1 and parallelism > 1:
        # With one candidate, the final fit can run alongside cross-validation, using one worker.
        tasks = [partial(fit, grid[0]), partial(search, parallelism=parallelism - 1)]
        forest, trials = run_in_parallel(
            training_df.sparkSession, lambda task: task(), tasks, 2
        )
    else:
        trials = search(parallelism=parallelism)
        forest = fit(best_trial(trials, design).settings)
    for trial in trials:
        log.info("%s: fold metrics %s", trial.settings, trial.fold_metrics)

    # Score both sets in a single pass so that the trees are sent to the executors only once.
    combined_df = holdout_df.select(key, *design.inputs, design.label).unionByName(
        scoring_df.select(key, *design.inputs), allowMissingColumns=True
    )
    scored_df = materialize(forest.predict(combined_df).drop(*design.inputs))
    is_holdout = F.col(design.label).isNotNull()
    return Forecast(
        forest=forest,
        trials=trials,
        holdout_metric=design.metric(scored_df.filter(is_holdout)),
        holdout=scored_df.filter(is_holdout),
        predictions=format_submission(scored_df.filter(~is_holdout), key, design.label),
    )
