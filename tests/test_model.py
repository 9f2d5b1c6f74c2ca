"""Rating model: held-out accuracy against the mean-rating baseline, and learning where a signal exists."""

import random

from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import model


def test_never_worse_than_the_mean_on_catalogue(spark, sf_dir):
    b = spark.read.parquet(sf_dir + "/title_basics.parquet")
    p = spark.read.parquet(sf_dir + "/title_principals.parquet")
    r = spark.read.parquet(sf_dir + "/title_ratings.parquet")
    rmse, base = model.holdout_rmse(model.title_features(b, p, r))
    assert rmse <= base * 1.01


def test_learns_a_real_signal(spark):
    # Invented titles whose rating depends on genre and cast; the model must beat the mean clearly.
    rng = random.Random(3)
    basics, ratings, principals = [], [], []
    for i in range(1500):
        t = f"tt{i:07d}"
        genre = rng.choice(["Drama", "Horror", "Comedy"])
        basics.append((t, "movie", f"T{i}", f"T{i}", 0, 1990 + i % 30, None, 90, genre))
        star = f"nm{rng.randrange(40):07d}"
        principals.append((t, 1, star, "actor", None, None))
        if i % 10:
            base = {"Drama": 8.0, "Horror": 4.0, "Comedy": 6.0}[genre] + (int(star[2:]) % 4 - 1.5) * 0.5
            ratings.append((t, round(min(10.0, max(1.0, base + rng.gauss(0, 0.3))), 1), 10))
    b = spark.createDataFrame(basics, "tconst string, titleType string, primaryTitle string, originalTitle string, "
                              "isAdult int, startYear int, endYear int, runtimeMinutes int, genres string")
    r = spark.createDataFrame(ratings, "tconst string, averageRating double, numVotes long")
    p = spark.createDataFrame(principals, "tconst string, ordering int, nconst string, category string, job string, characters string")
    rmse, base = model.holdout_rmse(model.title_features(b, p, r))
    assert rmse < 0.6 * base


def test_rare_genres_and_long_runtimes_count(spark):
    # Invented titles: only one has the genre Noir, and one runs for 900 minutes.
    b = spark.createDataFrame([(f"tt{i}", "movie", 0, 2000 + i, 900 if i == 3 else 90, "Noir" if i == 5 else "Drama") for i in range(30)],
                              "tconst string, titleType string, isAdult int, startYear int, runtimeMinutes int, genres string")
    r = spark.createDataFrame([(f"tt{i}", 5.0 + i % 3) for i in range(30)], "tconst string, averageRating double")
    p = spark.createDataFrame([(f"tt{i}", f"nm{i % 4}", "actor") for i in range(30)], "tconst string, nconst string, category string")
    fitted = model.fit_rating_model(model.title_features(b, p, r))
    assert set(next(s for s in fitted.stages if hasattr(s, "vocabulary")).vocabulary) == {"Drama", "Noir"}
    longest = lambda **given: model.title_features(b, p, r, **given).agg(F.max("runtime")).first()[0]
    assert longest() == 90 and longest(runtime_range=(1, 1000)) == 900


def test_scores_every_unrated_title(spark, small_dir):
    got = jobs.predict_average_rating(spark, small_dir)
    b = spark.read.parquet(small_dir + "/title_basics.parquet")
    r = spark.read.parquet(small_dir + "/title_ratings.parquet")
    unrated = b.join(r, "tconst", "left_anti").select("tconst")
    assert got.select("tconst").exceptAll(unrated).isEmpty() and unrated.exceptAll(got.select("tconst")).isEmpty()
    assert got.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 10)).isEmpty()
