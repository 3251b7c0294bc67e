"""Collaborative filtering by alternating least squares, as a model of MLlib.

The split is a keyed hash rather than ``randomSplit``: the side of a row depends only on its
values and the seed, never on partitioning, so reruns and restarts give the same split.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime
from fractions import Fraction

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import first_n
from cinerank.lineage import written
from cinerank.operators.fold_in import deal, discard, dot_products, fold_in, read_vectors
from cinerank.operators.pruned_search import pruned_top_n

_MASK53 = (1 << 53) - 1

BACKTEST = ("cut_at timestamp, n_train bigint, n_test bigint, n_scored bigint, rmse double, mae double, "
            "baseline_rmse double, users_judged bigint, hit_rate double")


def split_ratings(ratings: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """``ratings`` plus ``side`` ('train' or 'test'), decided by a seeded hash of the row."""
    h = F.xxhash64(F.lit(seed), "user_id", "film_id", "rating")
    u = F.col("_h").bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)
    return (ratings.withColumn("_h", h)
            .withColumn("side", F.when(u < train_fraction, "train").otherwise("test"))
            .drop("_h"))


def time_at_share(ratings: DataFrame, share: float = 0.8) -> datetime | None:
    """The earliest ``rated_at`` at or before which at least ``share`` of the rows lie.

    Found by counting rows per day, then per second of that day, then per microsecond of that second, so
    no step sorts the log or holds more groups than a day has seconds or a second has microseconds.
    """
    times = ratings.select(F.unix_micros("rated_at").alias("at"), "rated_at")
    needed = math.ceil(Fraction(str(share)) * times.count())
    if not needed:
        return None
    for width in (86_400_000_000, 1_000_000, 1):
        counts = times.groupBy(F.floor(F.col("at") / F.lit(width)).alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min("rated_at").alias("rated_at"))
        up_to = counts.withColumn("up_to", F.sum("n").over(Window.orderBy("part")))
        part = up_to.filter(F.col("up_to") >= needed).orderBy("part").first()
        needed -= part["up_to"] - part["n"]
        times = times.filter(F.floor(F.col("at") / F.lit(width)) == part["part"])
    return part["rated_at"]


def backtest(ratings: DataFrame, cut_at: datetime | None = None, rank: int = 64, max_iter: int = 10,
             reg: float = 0.08, top_n: int = 20, liked: float = 4.0) -> DataFrame:
    """Train on ratings up to ``cut_at``, test on later ones; one row of counts, errors and hits.

    ``cut_at`` defaults to the time that 80% of the ratings do not exceed. Errors are over the test rows
    whose user and film were both trained, beside those of always predicting the training mean.
    ``hit_rate`` is the share of trained users with a later rating of at least ``liked`` who gave one to a
    film among their ``top_n``. An error or a share over nothing is null.
    """
    rows = ratings.filter(F.col("rating").isNotNull())
    cut_at = cut_at or time_at_share(rows)
    train, test = rows.filter(F.col("rated_at") <= F.lit(cut_at)), rows.filter(F.col("rated_at") > F.lit(cut_at))
    spark = ratings.sparkSession
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
    n_test = test.count()
    figures = [cut_at, n_train, n_test]
    if not n_train:
        return spark.createDataFrame([(*figures, 0, None, None, None, 0, None)], BACKTEST)
    model = train_als(train, rank, max_iter, reg)
    predicted = written(predict_ratings(model, test), "backtest")
    errors = evaluate_predictions(predicted).first()
    baseline = predicted.agg(F.sqrt(F.avg(F.pow(F.col("rating").cast("double") - mean, 2)))).first()[0]
    good = (test.filter(F.col("rating") >= liked).select("user_id", "film_id").distinct()
            .join(user_factors(model).select("user_id"), "user_id", "left_semi"))
    judged = good.select("user_id").distinct()
    picks = flatten_recommendations(recommend_user_subset(model, judged, top_n)).select("user_id", "film_id")
    n_judged = judged.count()
    hits = good.join(picks, ["user_id", "film_id"], "left_semi").select("user_id").distinct().count() if n_judged else 0
    return spark.createDataFrame([(*figures, errors["n"], errors["rmse"], errors["mae"], baseline, n_judged,
                                   hits / n_judged if n_judged else None)], BACKTEST)


def training_rows(split: DataFrame) -> DataFrame:
    """The training side with ratings present."""
    return split.filter((F.col("side") == "train") & F.col("rating").isNotNull())


def _id(name: str) -> Column:
    missing = F.raise_error(F.lit(f"{name} is null")).cast("int")
    return F.coalesce(F.col(name).cast("int"), missing).alias(name)


def train_als(train: DataFrame, rank: int = 64, max_iter: int = 10, reg: float = 0.08,
              seed: int = 42, nonnegative: bool = True) -> ALSModel:
    """Fit explicit-feedback ALS on ``(user_id, film_id, rating)``; null ratings are dropped.

    Each iteration solves all films with the users' vectors fixed, then all users with the films' fixed.
    ``reg`` counts once per rating of a user or film. Vectors are written after each step, so the plan does
    not grow with the iterations. The same rows and seed give the same model.
    """
    spark = train.sparkSession
    rows = train.filter(F.col("rating").isNotNull()).select(
        _id("user_id"), _id("film_id"), F.col("rating").cast("float").alias("rating"))
    if rows.isEmpty():
        raise ValueError("there are no ratings to train on")
    by_film, by_user = deal(rows, "film_id", "user_id"), deal(rows, "user_id", "film_id")
    users = films = None
    for _ in range(max_iter):
        former = [folder for folder in (users, films) if folder]
        films = fold_in(spark, by_film, users, rank, reg, True, nonnegative, "f4", seed)
        users = fold_in(spark, by_user, films, rank, reg, True, nonnegative, "f4")
        for folder in former:
            discard(folder)
    found = [written(read_vectors(spark, folder, nonnegative, "f4").withColumn("id", F.col("id").cast("int")), "factors")
             for folder in (users, films)]
    for folder in (users, films, by_film.folder, by_user.folder):
        discard(folder)
    fitted = spark._jvm.org.apache.spark.ml.recommendation.ALSModel(
        f"ALS_{uuid.uuid4().hex[:12]}", rank, *(side._jdf for side in found))
    return ALSModel(fitted).setUserCol("user_id").setItemCol("film_id").setColdStartStrategy("drop")


def factors(model: ALSModel) -> DataFrame:
    """``(side, id, features)`` for every trained user ('user') and film ('item')."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    return users.unionByName(items)


def user_factors(model: ALSModel) -> DataFrame:
    """``(user_id, features)`` of the fitted model."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")


def item_factors(model: ALSModel) -> DataFrame:
    """``(film_id, features)`` of the fitted model."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("film_id"), "features")


def predict_ratings(model: ALSModel, test: DataFrame) -> DataFrame:
    """Predictions for test rows whose user and film both have factors; others are dropped."""
    rows = test.select(F.col("user_id").cast("bigint"), F.col("film_id").cast("bigint"), "rating")
    return dot_products(rows, user_factors(model), item_factors(model), model.rank)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """One row ``(rmse, mae, n)`` over rows with both a rating and a prediction."""
    e = F.col("prediction").cast("double") - F.col("rating").cast("double")
    used = predictions.filter(F.col("rating").isNotNull() & F.col("prediction").isNotNull()
                              & ~F.isnan("prediction"))
    return used.agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
                    F.count(F.lit(1)).alias("n"))


def select_users(ratings: DataFrame, n: int = 0) -> DataFrame:
    """Distinct users; with ``n > 0`` the ``n`` smallest ids."""
    users = ratings.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return first_n(users, [F.col("user_id")], n) if n and n > 0 else users


def _nested_picks(users: DataFrame, model: ALSModel, n: int) -> DataFrame:
    picks = pruned_top_n(users, item_factors(model), n, digits=7)
    pick = F.struct("rank_pos", "film_id", F.col("score").cast("float").alias("rating"))
    return picks.groupBy("user_id").agg(F.sort_array(F.collect_list(pick)).alias("picks")).select(
        "user_id", F.transform("picks", lambda p: F.struct(p["film_id"].alias("film_id"), p["rating"].alias("rating")))
        .alias("recommendations"))


def recommend_all_users(model: ALSModel, n: int = 20) -> DataFrame:
    """``(user_id, recommendations)``: top ``n`` films by predicted rating for every user."""
    return _nested_picks(user_factors(model), model, n)


def recommend_user_subset(model: ALSModel, users: DataFrame, n: int = 20) -> DataFrame:
    """The same for the users in ``users``; users without factors give no row."""
    return _nested_picks(user_factors(model).join(users.select("user_id"), "user_id", "left_semi"), model, n)


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """One row per pick: ``(user_id, rank_pos, film_id, score)``, score rounded to 4 places."""
    picks = nested.select("user_id", F.posexplode("recommendations").alias("pos", "rec"))
    return picks.select("user_id", (F.col("pos") + 1).cast("int").alias("rank_pos"),
                        F.col("rec.film_id").alias("film_id"),
                        F.round(F.col("rec.rating").cast("double"), 4).alias("score"))


def save_model(model: ALSModel, path: str) -> ALSModel:
    """Write the model to ``path`` (replacing an earlier one) and load it back."""
    model.write().overwrite().save(path)
    return ALSModel.load(path)
