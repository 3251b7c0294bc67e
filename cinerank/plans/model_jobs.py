"""Model jobs: split, fit, evaluate, recommend, persist, and the daily retrain that publishes views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.lineage import written
from cinerank.operators import als
from cinerank.operators import catalog as C
from cinerank.operators.fold_in import fold_in_users
from cinerank.operators.pruned_search import pruned_top_n
from cinerank.operators.scoring import recommend_among_popular as score_among_popular
from cinerank.plans.feed_jobs import land_topic_ratings
from cinerank.plans.inputs import Inputs
from cinerank.plans.model_run import ModelRun, holdout_errors, model_run
from cinerank.session import work_dir
from cinerank.sources.views import ViewStore, stored_view

# Parameters of the daily retrain.
RANK, MAX_ITER, REG = 64, 10, 0.08


def _run(spark: SparkSession, root: str) -> ModelRun:
    return model_run(Inputs(spark, root), RANK, MAX_ITER, REG)


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating log with its reproducible 80/20 side."""
    return als.split_ratings(Inputs(spark, root).ratings, 0.8, 42)


def train_als(spark: SparkSession, root: str) -> DataFrame:
    """The fitted factors, one row per trained user and film."""
    return als.factors(_run(spark, root).model)


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out predictions for pairs whose user and film were trained."""
    run = _run(spark, root)
    return als.predict_ratings(run.model, run.test)


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and row count of the hold-out predictions."""
    run = _run(spark, root)
    return als.evaluate_predictions(als.predict_ratings(run.model, run.test))


def holdout_evaluation(spark: SparkSession, root: str, rank: int = RANK, max_iter: int = MAX_ITER,
                       reg: float = REG) -> DataFrame:
    """``(rank, rmse, mae, n_train, n_test)`` of one configuration on the hold-out side."""
    run = model_run(Inputs(spark, root), rank, max_iter, reg)
    errors = als.evaluate_predictions(
        als.predict_ratings(run.model, run.test.filter(F.col("rating").isNotNull())))
    n_train = run.train.agg(F.count(F.lit(1))).scalar()
    return errors.select(F.lit(rank).cast("int").alias("rank"), "rmse", "mae",
                         n_train.alias("n_train"), F.col("n").alias("n_test"))


def backtest_model(spark: SparkSession, root: str, cut_at: str | None = None) -> DataFrame:
    """The model's errors and hits on ratings after ``cut_at`` (an ISO time; by default the last fifth),
    when trained on those before."""
    cut = datetime.fromisoformat(cut_at) if cut_at else None
    return als.backtest(Inputs(spark, root).rating_log, cut, RANK, MAX_ITER, REG)


def select_users(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    """Distinct users; the ``n`` smallest ids when ``n > 0``."""
    return als.select_users(Inputs(spark, root).ratings, n)


def recommend_all_users(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Top ``n`` films by predicted rating for every trained user."""
    return als.recommend_all_users(_run(spark, root).model, n)


def recommend_user_subset(spark: SparkSession, root: str, users: int = 0, n: int = 20) -> DataFrame:
    """Top ``n`` films for the users of ``select_users(users)`` (all users by default)."""
    inputs = Inputs(spark, root)
    return als.recommend_user_subset(_run(spark, root).model, als.select_users(inputs.ratings, users), n)


def recommend_among_popular(spark: SparkSession, root: str, min_ratings: int = 1000,
                            max_users: int = 0, top_n: int = 20) -> DataFrame:
    """Exact top-N over films with at least ``min_ratings`` ratings, for every user or for the
    ``max_users`` smallest ids."""
    inputs = Inputs(spark, root)
    run = _run(spark, root)
    return score_among_popular(als.user_factors(run.model), als.item_factors(run.model),
                               C.item_rating_stats(inputs.ratings), min_ratings,
                               als.select_users(inputs.ratings, max_users), top_n)


def approx_recommend_among_popular(spark: SparkSession, root: str, min_ratings: int = 1000,
                                   top_n: int = 20) -> DataFrame:
    """Top-N over eligible films for every user with factors, by the blocked scorer.

    Candidates are screened in single precision and the kept ones scored exactly, which is the
    cheap way to cover every user at full scale; the returned set equals the exact top-N.
    """
    inputs = Inputs(spark, root)
    run = _run(spark, root)
    return score_among_popular(als.user_factors(run.model), als.item_factors(run.model),
                               C.item_rating_stats(inputs.ratings), min_ratings, None, top_n,
                               screen="float32")


def refresh_active_users(spark: SparkSession, root: str, top_n: int = 20, reg: float = REG,
                         lake_dir: str | None = None) -> DataFrame:
    """New recommendations for everyone with new ratings on the topic, without refitting the model.

    The topic's new ratings are landed in the rating log of ``lake_dir``. Their users, known to the model or
    not, get a vector from all their ratings; films keep the vectors they were trained with.
    """
    store = ViewStore(lake_dir or work_dir(spark, "lake"))
    landed = land_topic_ratings(spark, root, lake_dir=store.root)
    active = landed.select("user_id").distinct()
    ratings = store.read(spark, "film_ratings", schemas.RATINGS).join(active, "user_id", "left_semi")
    films = als.item_factors(_run(spark, root).model)
    return pruned_top_n(written(fold_in_users(ratings, films, reg), "folded-in"), films, top_n)


def batch_picks(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The batch run's picks, one row per user and rank."""
    return als.flatten_recommendations(als.recommend_all_users(_run(spark, root).model, n))


def flatten_recommendations(spark: SparkSession, root: str, store: ViewStore | None = None) -> DataFrame:
    """Writes the ``user_recommendations`` view: a row per user and rank, score to 4 places."""
    return stored_view(batch_picks(spark, root), "user_recommendations", store)


def save_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the fitted model (twice, to show the overwrite) and return the reloaded factors."""
    path = path or work_dir(spark, "model")
    model = _run(spark, root).model
    als.save_model(model, path)
    return als.factors(als.save_model(model, path))


def run_stats(spark: SparkSession, root: str, approximate_users: bool = False,
              store: ViewStore | None = None) -> DataFrame:
    """Writes the ``stats`` view: counts, hold-out errors and rank as strings."""
    inputs = Inputs(spark, root)
    rmse, mae = holdout_errors(_run(spark, root))
    stats = C.run_stats(inputs.rating_log, inputs.catalog, rmse, mae, RANK, approximate_users)
    return stored_view(stats, "stats", store)


def approx_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """The stats view with the distinct user count estimated (within 2%)."""
    return run_stats(spark, root, approximate_users=True)


def batch_refresh(spark: SparkSession, root: str, out_dir: str | None = None, *,
                  rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG, top_n: int = 20,
                  m: int = 1000, max_users: int = 0, min_rec_ratings: int = 0,
                  model_path: str | None = None, store: ViewStore | None = None) -> DataFrame:
    """The daily retrain. Writes the ``movies``, ``popular_movies``, ``user_recommendations`` and
    ``stats`` views (each overwritten), optionally saves the model, and returns the stats view.

    Both inputs are read in full before anything is written, so an unreadable input fails the job
    with the earlier views intact. The model is always fitted anew. Recommendations come from the model fitted on the training
    side: for every user, for the ``max_users`` smallest ids, or (both options positive) scored
    only over films with at least ``min_rec_ratings`` ratings.
    """
    inputs = Inputs(spark, root)
    log, catalog = inputs.rating_log, inputs.catalog
    store = store or ViewStore(out_dir or work_dir(spark, "views"))

    ratings = inputs.ratings
    # One row per film: small, and read by the catalog view, the prior and the chart.
    stats = C.item_rating_stats(ratings).persist()
    movies = C.enrich_catalog(catalog, stats).persist()
    movies.count()
    popular = C.popular_items(C.weighted_rating(movies, C.prior_mean(stats), m))

    run = model_run(inputs, rank, max_iter, reg, refit=True)
    rmse, mae = holdout_errors(run)
    if max_users > 0 and min_rec_ratings > 0:
        picks = score_among_popular(als.user_factors(run.model), als.item_factors(run.model), stats,
                                    min_rec_ratings, als.select_users(ratings, max_users), top_n)
    else:
        nested = (als.recommend_user_subset(run.model, als.select_users(ratings, max_users), top_n)
                  if max_users > 0 else als.recommend_all_users(run.model, top_n))
        picks = als.flatten_recommendations(nested)

    store.write(movies, "movies")
    store.write(popular, "popular_movies")
    store.write(picks, "user_recommendations")
    store.write(C.run_stats(log, catalog, rmse, mae, rank), "stats")
    if model_path:
        als.save_model(run.model, model_path)
    stats.unpersist()
    movies.unpersist()
    return store.read(spark, "stats")
