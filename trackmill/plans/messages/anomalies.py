"""Hourly anomaly detection for topics and bucket lookups, using each source's history as its baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.payloads import with_valid_uri
from trackmill.functions.times import HOUR, period_index
from trackmill.plans.lookup.calls import IS_REFUSED
from trackmill.registry import query
from trackmill.schemas import RECORD_ID
from trackmill.sources.tables import read_calls, read_table
from trackmill.workspace import materialize_with_metrics

# Standard cutoff for a z-score based on the median and median absolute deviation (Iglewicz and Hoaglin, 1993).
THRESHOLD = 3.5

# Widen the spread so a gap is only flagged at about twice the length that the source's own variability explains.
_EXTRA_WAIT_SPREAD = 0.19
_SOURCE_WINDOW = "(PARTITION BY source_kind, source)"
_SERIES_WINDOW = "(PARTITION BY source_kind, source, metric)"


def aggregate_hourly_activity(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Count ``n_rows`` and ``n_bad`` per source and hour. Messages without a valid URI and refused calls are bad."""
    messages = (
        with_valid_uri(records)
        .selectExpr(*RECORD_ID, "msg_time", "uri IS NULL AS is_bad")
        .distinct()
        .selectExpr(
            "'topic' AS source_kind",
            "topic AS source",
            "msg_time AS happened_at",
            "is_bad",
        )
    )
    return (
        messages.union(calls.selectExpr("'bucket'", "bucket", "called_at", IS_REFUSED))
        .groupBy(
            "source_kind", "source", period_index("happened_at", HOUR).alias("hour_no")
        )
        .agg(F.expr("count(*) AS n_rows"), F.expr("count_if(is_bad) AS n_bad"))
    )


def score_hours(activity: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the ``observed`` value, ``expected`` value and robust z-``score`` per source, hour and metric.

    Active hours are scored on volume (two-sided) and failure rate (high values only). Inactive hours, from a source's
    first hour to the last hour of any source, are scored on the length of the gap they belong to.
    """
    activity, metrics = materialize_with_metrics(
        activity, last_hour="coalesce(max(hour_no), 0)"
    )
    scored = _score_active_hours(activity).unionByName(
        _score_inactive_hours(activity, metrics["last_hour"])
    )
    return scored.selectExpr(
        "source_kind",
        "source",
        f"timestamp_seconds(hour_no * {HOUR}) AS hour_start",
        "* EXCEPT (source_kind, source, hour_no)",
        f"if(metric = 'volume', abs(score), score) > {threshold} AS is_anomaly",
    )


def _score_inactive_hours(activity: DataFrame, last_hour: int) -> DataFrame:
    """Score each gap between active hours against the median of the source's longest daily gaps, on a log scale.

    This baseline tolerates bursty sources and is robust to long outages. An ongoing gap is scored but excluded from
    the baseline. Scores are capped by the statistical significance of the estimated number of missed rows.
    """
    intervals = activity.selectExpr(
        "*",
        "lead(hour_no) OVER (PARTITION BY source_kind, source ORDER BY hour_no) - hour_no AS wait",
        f"median(n_rows) OVER {_SOURCE_WINDOW} AS usual_volume",
    )
    baselines = (
        intervals.groupBy("source_kind", "source", F.expr("floor(hour_no / 24)"))
        .agg(F.expr("ln(max(wait)) AS level"))
        .withColumn(
            "usual_level", F.expr(f"coalesce(median(level) OVER {_SOURCE_WINDOW}, 0)")
        )
        .groupBy("source_kind", "source", "usual_level")
        .agg(
            F.expr(
                f"{_EXTRA_WAIT_SPREAD}D + coalesce(1.4826D * median(abs(level - usual_level)), 0) AS spread"
            )
        )
    )
    gaps = intervals.withColumn(
        "n_silent", F.expr(f"coalesce(wait - 1, {last_hour} - hour_no)")
    ).filter("n_silent > 0")
    return gaps.join(baselines, ["source_kind", "source"]).selectExpr(
        "source_kind",
        "source",
        "explode(sequence(hour_no + 1, hour_no + n_silent)) AS hour_no",
        "0L AS n_rows",
        "'silence' AS metric",
        "double(n_silent) AS observed",
        "expm1(usual_level) AS expected",
        "least((ln(n_silent + 1) - usual_level) / spread, sqrt(2 * usual_volume * n_silent)) AS score",
    )


def _score_active_hours(activity: DataFrame) -> DataFrame:
    """Compute robust z-scores for volume and failure rate from each source's median and spread.

    Both metrics are first variance-stabilized so sampling noise has unit variance: twice the square root for counts,
    and the binomial deviance residual for rates. This keeps a few failures in a low-volume hour from being flagged.
    """
    base_rate = f"(sum(n_bad) OVER {_SOURCE_WINDOW} - n_bad + 0.5D) / (sum(n_rows) OVER {_SOURCE_WINDOW} - n_rows + 1)"
    deviance = """2 * (if(n_bad = 0, 0, n_bad * ln(rate / usual_rate))
                     + if(n_bad = n_rows, 0, (n_rows - n_bad) * ln((1 - rate) / (1 - usual_rate))))"""
    measurements = (
        activity.selectExpr(
            "*",
            "try_divide(n_bad, n_rows) AS rate",
            f"{base_rate} AS usual_rate",
            f"median(n_rows) OVER {_SOURCE_WINDOW} AS usual_volume",
        )
        .selectExpr(
            "source_kind",
            "source",
            "hour_no",
            "n_rows",
            f"""stack(2,
                'volume', double(n_rows), usual_volume, 2 * sqrt(n_rows),
                if(source_kind = 'topic', 'bad_payload_rate', 'refusal_rate'), rate, usual_rate,
                    sign(rate - usual_rate) * sqrt(greatest({deviance}, 0))
            ) AS (metric, observed, expected, level)""",
        )
        .filter("observed IS NOT NULL")
    )
    return (
        measurements.withColumn(
            "level", F.expr(f"level - median(level) OVER {_SERIES_WINDOW}")
        )
        .withColumn(
            "score",
            F.expr(
                f"level / greatest(1, 1.4826D * median(abs(level)) OVER {_SERIES_WINDOW})"
            ),
        )
        .drop("level")
    )


def find_anomalies(
    buckets: DataFrame, records: DataFrame, calls: DataFrame
) -> DataFrame:
    """Score hourly activity for all topics and buckets, adding the associated ``bucket`` to correlate the two."""
    topic_buckets = buckets.groupBy(F.expr("topic AS source")).agg(
        F.expr("min_by(bucket, list_order) AS fed_bucket")
    )
    return (
        score_hours(aggregate_hourly_activity(records, calls))
        .join(topic_buckets, "source", "left")
        .selectExpr(
            "source_kind",
            "source",
            "if(source_kind = 'topic', fed_bucket, source) AS bucket",
            "* EXCEPT (source_kind, source, fed_bucket)",
        )
    )


@query
def ingest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline volume and failure rate for each topic and bucket, and flag anomalous hours."""
    return find_anomalies(
        read_table(spark, data_dir, "source_buckets"),
        read_table(spark, data_dir, "topic_records"),
        read_calls(spark, data_dir),
    )
