"""Predict a title's average rating from its catalogue attributes and its cast, and score unrated titles.

Features are built with DataFrame aggregates and joins (no per-row Python):

* title type (one-hot), adult flag, start year and runtime (within a range; missing values imputed, with flags);
* genre elements as a binary bag;
* credit counts (all rows, acting rows);
* cast prior: for each credited person, the mean rating of their *other* rated titles (leave-one-out, so a
  training title's own rating never leaks into its features), averaged over the title's persons.

The regressor is an elastic-net linear regression whose regularisation strength is chosen on a
validation split of the rated titles (``TrainValidationSplit``): when the attributes carry little signal
the chosen model shrinks toward the mean rating instead of fitting noise.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import list_elements_or_empty

NUMERIC = ["isAdult", "startYear", "runtime", "has_year", "has_runtime", "n_credits", "n_acting",
           "cast_prior", "cast_known"]


def cast_prior(principals: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tconst, cast_prior, cast_known): mean leave-one-out rating of the title's persons."""
    credited = principals.select("tconst", "nconst").distinct()
    rated = credited.join(ratings.select("tconst", "averageRating"), "tconst", "left")
    person = rated.groupBy("nconst").agg(
        F.sum("averageRating").alias("p_sum"), F.count("averageRating").alias("p_cnt")
    )
    own = F.coalesce(F.col("averageRating"), F.lit(0.0))
    own_n = F.when(F.col("averageRating").isNotNull(), 1).otherwise(0)
    loo = rated.join(person, "nconst").select(
        "tconst",
        F.when(F.col("p_cnt") - own_n > 0, (F.col("p_sum") - own) / (F.col("p_cnt") - own_n)).alias("loo"),
    )
    return loo.groupBy("tconst").agg(F.avg("loo").alias("cast_prior"), F.count("loo").cast("double").alias("cast_known"))


def title_features(basics: DataFrame, principals: DataFrame, ratings: DataFrame,
                   runtime_range: tuple[int, int] = (1, 600)) -> DataFrame:
    """One row per catalogued title with raw feature columns and its rating (null when unrated).

    ``runtime_range`` is the least and the greatest number of minutes taken as a runtime.  Others count as missing: a
    few titles of many hours would otherwise decide how runtime weighs for all.
    """
    counts = principals.groupBy("tconst").agg(
        F.count(F.lit(1)).cast("double").alias("n_credits"),
        F.count(F.when(F.col("category").isin("actor", "actress"), 1)).cast("double").alias("n_acting"),
    )
    runtime = F.when(F.col("runtimeMinutes").between(*runtime_range), F.col("runtimeMinutes"))
    return (
        basics.select(
            "tconst",
            F.coalesce("titleType", F.lit("unknown")).alias("titleType"),
            F.coalesce("isAdult", F.lit(0)).cast("double").alias("isAdult"),
            F.col("startYear").cast("double").alias("startYear"),
            runtime.cast("double").alias("runtime"),
            F.col("startYear").isNotNull().cast("double").alias("has_year"),
            runtime.isNotNull().cast("double").alias("has_runtime"),
            F.array_distinct(list_elements_or_empty("genres")).alias("genre_list"),
        )
        .join(counts, "tconst", "left")
        .join(cast_prior(principals, ratings), "tconst", "left")
        .join(ratings.select("tconst", F.col("averageRating").alias("label")), "tconst", "left")
        .fillna(0.0, subset=["n_credits", "n_acting", "cast_known"])
    )


def rating_pipeline(seed: int = 7) -> Pipeline:
    imputer = Imputer(inputCols=["startYear", "runtime", "cast_prior"],
                      outputCols=["startYear_i", "runtime_i", "cast_prior_i"], strategy="median")
    type_index = StringIndexer(inputCol="titleType", outputCol="type_idx", handleInvalid="keep")
    type_vec = OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep")
    genres = CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0)
    numeric = [c if c not in ("startYear", "runtime", "cast_prior") else f"{c}_i" for c in NUMERIC]
    assemble = VectorAssembler(inputCols=numeric + ["type_vec", "genre_vec"], outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    regression = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.5)
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.001, 0.01, 0.03, 0.1, 0.3, 1.0]).build()
    tuned = TrainValidationSplit(
        estimator=regression, estimatorParamMaps=grid, trainRatio=0.8, seed=seed,
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
    )
    return Pipeline(stages=[imputer, type_index, type_vec, genres, assemble, scale, tuned])


def fit_rating_model(features: DataFrame, seed: int = 7) -> PipelineModel:
    train = features.where(F.col("label").isNotNull()).checkpoint(eager=True)
    return rating_pipeline(seed).fit(train)


def predict_unrated(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(tconst, predicted_rating) for catalogued titles without a rating, clipped to the 1..10 scale."""
    unrated = features.where(F.col("label").isNull())
    scored = model.transform(unrated)
    return scored.select("tconst", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0)).alias("predicted_rating"))


def holdout_rmse(features: DataFrame, fraction: float = 0.2, seed: int = 11) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) on a held-out share of the rated titles."""
    rated = features.where(F.col("label").isNotNull())
    train, test = rated.randomSplit([1.0 - fraction, fraction], seed)
    model = rating_pipeline().fit(train.checkpoint(eager=True))
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(model.transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    return rmse, base
