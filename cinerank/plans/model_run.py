"""One fitted model per session, data set and configuration.

Fitting ALS is the expensive step of every model-based job; jobs that share a configuration share
one fit instead of refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.plans.inputs import Inputs
from cinerank.session import session_key


@dataclass
class ModelRun:
    model: ALSModel
    split: DataFrame
    rank: int

    @property
    def train(self) -> DataFrame:
        return als.training_rows(self.split)

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("side") == "test")


_RUNS: dict[tuple, ModelRun] = {}


def model_run(inputs: Inputs, rank: int = 64, max_iter: int = 10, reg: float = 0.08,
              seed: int = 42, train_fraction: float = 0.8, split_seed: int = 42,
              refit: bool = False) -> ModelRun:
    """The split and the model fitted on its training side.

    A session keeps the fit of each folder and configuration until a call with ``refit`` replaces it,
    as the retrain does, since the tables in the folder may have changed.
    """
    key = (session_key(inputs.spark), inputs.root, rank, max_iter, reg, seed,
           train_fraction, split_seed)
    run = _RUNS.get(key)
    if run is None or refit:
        split = als.split_ratings(inputs.ratings, train_fraction, split_seed)
        model = als.train_als(als.training_rows(split), rank, max_iter, reg, seed)
        run = ModelRun(model=model, split=split, rank=rank)
        _RUNS[key] = run
    return run


def holdout_errors(run: ModelRun) -> tuple[float | None, float | None]:
    """(rmse, mae) of the run on its hold-out side; None when no held-out rating can be predicted."""
    row = als.evaluate_predictions(als.predict_ratings(run.model, run.test)).first()
    return row["rmse"], row["mae"]
