"""Impute missing track genres with naive Bayes over albums, composers and title words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import folded
from starloom.model.shops import MUSIC, ShopTables
from starloom.operators.joins import enrich
from starloom.sources.scratch import materialize_with_metrics

# Per feature type, the number of tracks at which a feature weighs as much as the genre priors.
FEATURE_SMOOTHING = {"album": 0.2, "composer": 3.0, "word": 20.0}

HOLDOUT_MODULUS = 5


def missing_genre_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every track without a known one.

    A fifth of the labelled tracks are held out from training and also scored. They are returned
    with their ``actual_genreid`` so that accuracy can be evaluated.
    """
    tables = ShopTables.open(spark, data_dir)
    genres = tables[MUSIC.groups]
    tracks = enrich(
        tables[MUSIC.products], genres, "genreid", {"actual_genreid": "genreid"}
    )
    is_train = F.expr(
        f"actual_genreid IS NOT NULL AND trackid % {HOLDOUT_MODULUS} <> 0"
    )
    predictions = predict_genres(tracks.filter(~is_train), tracks.filter(is_train))
    return predictions.select("trackid", "actual_genreid", "predicted_genreid")


def predict_genres(tracks: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_genreid``: the most likely genre, or the most common if no feature matches.

    The model is a table of feature weights that is joined to the tracks, because the number of
    albums and composers grows with the catalogue.
    """
    genre_counts, metrics = materialize_with_metrics(
        train_df.groupBy("genreid").agg(F.count("*").alias("genre_tracks")),
        tracks=F.sum("genre_tracks"),
        commonest=F.expr("min_by(genreid, struct(-genre_tracks, genreid))"),
    )
    counts = (
        _extract_features(train_df, "genreid")
        .groupBy("clue", "smoothing", "genreid")
        .count()
    )
    with_priors = counts.join(genre_counts, "genreid").withColumn(
        "base_rate", F.col("genre_tracks") / F.lit(metrics["tracks"])
    )
    weights = with_priors.selectExpr(
        "clue",
        "genreid",
        "base_rate",
        "log1p(count / (smoothing * base_rate)) AS weight",
    )

    weighted_features = _extract_features(tracks, "trackid").join(weights, "clue")
    scores = weighted_features.groupBy("trackid", "genreid").agg(
        F.expr("round(sum(weight) + ln(first(base_rate)), 9) AS score")
    )
    best = scores.groupBy("trackid").agg(
        F.expr("min_by(genreid, struct(-score, genreid)) AS best")
    )
    prediction = F.coalesce("best", F.lit(metrics["commonest"]))
    joined = tracks.join(best, "trackid", "left")
    return joined.select(*tracks.columns, prediction.alias("predicted_genreid"))


def _extract_features(tracks: DataFrame, id_col: str) -> DataFrame:
    """Return ``id_col``, the feature hash (``clue``) and ``smoothing`` per track and feature."""
    values = {
        "album": F.array(F.col("albumid").cast("string")),
        "composer": F.array(folded("composer")),
        "word": F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0),
    }

    def hash_features(feature_type: str) -> Column:
        smoothing = F.lit(FEATURE_SMOOTHING[feature_type]).alias("smoothing")
        return F.transform(
            F.array_distinct(
                F.array_compact(F.coalesce(values[feature_type], F.array()))
            ),
            lambda value: F.struct(
                F.xxhash64(F.lit(feature_type), value).alias("clue"), smoothing
            ),
        )

    return tracks.select(
        id_col, F.inline(F.concat(*map(hash_features, FEATURE_SMOOTHING)))
    )
