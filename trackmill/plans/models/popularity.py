"""Regression models for explaining and predicting track popularity."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.tracks import (
    HAS_DURATION,
    HAS_POPULARITY,
    IS_HELD_OUT,
    artist_uris,
    markets,
)
from trackmill.operators.joins import join_skewed
from trackmill.operators.regression import fit_least_squares
from trackmill.registry import query
from trackmill.sources.tables import read_table
from trackmill.workspace import Metrics, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_MS_PER_MINUTE = 60_000
# Fallback values for missing data.
_MIDDLE_POPULARITY = 50.0
_TYPICAL_DURATION_SECONDS = 210


def fit_popularity_regression(tracks: DataFrame) -> DataFrame:
    """Fit a least-squares regression of popularity on minutes, artist count and market count; return a row per term."""
    valid_tracks = tracks.filter(f"{HAS_POPULARITY} AND {HAS_DURATION}").withColumns(
        {"n_artists": F.size(artist_uris()), "n_markets": F.size(markets())}
    )
    fit = fit_least_squares(
        valid_tracks, ["duration_ms", "n_artists", "n_markets"], "popularity"
    )
    scale_factors = {
        "intercept": 1,
        "minutes": _MS_PER_MINUTE,
        "n_artists": 1,
        "n_markets": 1,
    }
    terms = [
        F.struct(
            F.lit(term),
            F.lit(
                None if fit.r_squared is None else fit.coefficients[index] * scale
            ).cast("double"),
        )
        for index, (term, scale) in enumerate(scale_factors.items())
    ]
    return tracks.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*terms)).alias("term", "coefficient"),
        F.lit(fit.n_rows).cast("bigint").alias("n_tracks"),
        F.lit(fit.r_squared).cast("double").alias("r_squared"),
    )


@query
def popularity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress track popularity on duration, artist count and market count."""
    return fit_popularity_regression(read_table(spark, data_dir, "track_catalog"))


def _build_features(tracks: DataFrame) -> DataFrame:
    """Build each track's data split, grouping keys and base features. Only training tracks have a target ``label``."""
    enriched = tracks.withColumns(
        {"credited": artist_uris(), "n_markets": F.size(markets())}
    )
    return enriched.selectExpr(
        "uri AS track_uri",
        f"if({HAS_POPULARITY}, if({IS_HELD_OUT}, 'test', 'train'), 'unlabeled') AS data_split",
        "popularity",
        f"if({HAS_POPULARITY} AND NOT {IS_HELD_OUT}, popularity, NULL) AS label",
        "credited",
        "album.uri AS album",
        f"int(1000 * ln(if({HAS_DURATION}, duration_ms / 1000, {_TYPICAL_DURATION_SECONDS}))) AS log_seconds",
        "int(size(credited) > 1) AS is_shared",
        "int(1000 * log1p(size(credited))) AS log_artists",
        "n_markets",
    )


def _with_target_encoding(
    df: DataFrame, group_col: str, global_mean: float
) -> DataFrame:
    """Add ``<group_col>_effect``, a leave-one-out target encoding centered on the global mean and scaled by 1000.

    Excluding a track's own label prevents target leakage. Smoothing with one pseudo-observation at the global mean
    shrinks small groups towards 0.
    """
    totals = df.groupBy(group_col).agg(
        F.expr("sum(label) AS total"), F.expr("count(label) AS n_labels")
    )
    n_other_labels = "(n_labels - int(label IS NOT NULL))"
    effect = f"(total - coalesce(label, 0) - {global_mean}D * {n_other_labels}) / ({n_other_labels} + 1)"
    return join_skewed(df, totals, [group_col], "left").selectExpr(
        *df.columns, f"coalesce(int(1000 * {effect}), 0) AS {group_col}_effect"
    )


def predict_popularity(tracks: DataFrame) -> tuple[DataFrame, Metrics]:
    """Return popularity predictions for all tracks, and the test RMSE of the model and a training-mean baseline.

    The linear model uses market count, log duration, log artist count, a multi-artist flag, the album's target
    encoding and the mean target encoding of the credited artists.
    """
    base_features, label_stats = materialize_with_metrics(
        _build_features(tracks), mean=f"coalesce(avg(label), {_MIDDLE_POPULARITY})"
    )
    credits = base_features.selectExpr(
        "track_uri", "label", "explode(credited) AS artist"
    )
    artist_effects = (
        _with_target_encoding(credits, "artist", label_stats["mean"])
        .groupBy("track_uri")
        .agg(F.expr("int(avg(artist_effect)) AS artist_effect"))
    )
    album_encoded = _with_target_encoding(
        base_features.drop("credited"), "album", label_stats["mean"]
    ).drop("album")
    features = materialize(
        album_encoded.join(artist_effects, "track_uri", "left").fillna(
            {"artist_effect": 0}
        )
    )

    feature_cols = [
        "artist_effect",
        "album_effect",
        "log_seconds",
        "is_shared",
        "log_artists",
        "n_markets",
    ]
    fit = fit_least_squares(
        features.filter("label IS NOT NULL"), feature_cols, "label", penalty=1
    )
    intercept, *weights = fit.coefficients or [_MIDDLE_POPULARITY]
    model_sql = " + ".join(
        [
            f"{intercept}D",
            *(f"{weight}D * {name}" for weight, name in zip(weights, feature_cols)),
        ]
    )
    predictions = features.selectExpr(
        "track_uri",
        "data_split",
        "popularity",
        f"greatest(0, least(100, {model_sql})) AS predicted",
    )
    errors = predictions.filter("data_split = 'test'").selectExpr(
        "count(*) AS n_test_tracks",
        "sqrt(avg(pow(predicted - popularity, 2))) AS model_rmse",
        f"sqrt(avg(pow({label_stats['mean']}D - popularity, 2))) AS mean_rmse",
    )
    metrics = errors.first().asDict()
    log.info("popularity on held-out tracks: %s", metrics)
    return predictions, metrics


@query
def popularity_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on artist, album, duration and market features, and predict every track's popularity."""
    predictions, _ = predict_popularity(read_table(spark, data_dir, "track_catalog"))
    return predictions
