"""Jobs that fit models: similar movies, rater communities, rating prediction,
recommendations and station climate clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.common import output_dir
from tallyframe.plans import recommend as M
from tallyframe.plans import weather as W
from tallyframe.session import work_root
from tallyframe.sources.tables import movies, ratings, users, weather_lines


def movie_similarity_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.movie_similarity_top_k(ratings(spark, data_dir))


def rater_components(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    return M.rater_components(ratings(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on current ratings before 2023, save the model, write and return the predictions
    for the later ones."""
    out = output_dir(spark, "rating_prediction", out_dir)
    pred = M.rating_prediction(ratings(spark, data_dir), users(spark, data_dir), movies(spark, data_dir),
                               model_dir=f"{out}/model")
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def top_n_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on all current ratings, save the model, write and return ten recommendations per
    active user."""
    out = output_dir(spark, "top_n_recommendations", out_dir)
    recs = M.top_n_recommendations(ratings(spark, data_dir), users(spark, data_dir), movies(spark, data_dir),
                                   model_dir=f"{out}/model")
    recs.write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    return W.station_climate_clusters(weather_lines(spark, data_dir))
