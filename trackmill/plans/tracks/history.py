"""Track change history, derived from lookup service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.payloads import decode_messages
from trackmill.functions.tracks import distinct_entries, markets
from trackmill.operators.as_of import join_as_of
from trackmill.operators.joins import split_groups
from trackmill.operators.ordered import (
    POSITIONS_PER_SLICE,
    Ordering,
    slice_by_range,
    with_previous_row,
    with_run_number,
)
from trackmill.operators.ranking import latest_per_key, top_k
from trackmill.plans.lookup.calls import IS_ANSWERED
from trackmill.registry import query
from trackmill.schemas import RECORD_ID
from trackmill.sinks.commit import replace_table
from trackmill.sources.tables import read_calls, read_table
from trackmill.workspace import new_scratch_path

VERSIONED_FIELDS = ("name", "popularity", "duration_ms")


def extract_response_tracks(calls: DataFrame, *fields: str) -> DataFrame:
    """Return one row per response entry, with ``called_at``, ``call_id``, ``position``, ``uri`` and ``fields``."""
    exploded = calls.filter(IS_ANSWERED).selectExpr(
        "called_at", "call_id", "posexplode(tracks) AS (position, track)"
    )
    return exploded.select(
        "called_at",
        "call_id",
        "position",
        *(f"track.{field}" for field in ("uri", *fields)),
    )


def build_observations(response_tracks: DataFrame, by_track: bool = False) -> DataFrame:
    """Deduplicate response tracks on ``uri`` and ``called_at``, keeping the last by ``call_id`` and ``position``.

    With ``by_track``, rows are partitioned by ``uri``, so a window over a track's history needs no further
    shuffle or sort.
    """
    tracks = response_tracks.filter("uri IS NOT NULL")
    order_columns = ["call_id", "position"]
    if by_track:
        tracks = tracks.repartition("uri")
    return latest_per_key(
        tracks, ["uri", "called_at"], order_columns, in_key_order=by_track
    ).drop(*order_columns)


def build_versions(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, popularity and duration, with contiguous, non-overlapping periods."""
    observations, ordering = slice_by_range(
        build_observations(extract_response_tracks(calls, *VERSIONED_FIELDS)),
        ["uri"],
        ["called_at"],
    )
    numbered = with_run_number(observations, ordering, *VERSIONED_FIELDS)
    # Emit each observation for its own version and the previous one, so one aggregation yields valid_from and valid_to.
    stacked = numbered.selectExpr(
        "*", "stack(2, run_no, true, run_no - 1, false) AS (version_no, is_own)"
    )
    return (
        stacked.filter("version_no >= 1")
        .groupBy("uri", "version_no")
        .agg(
            *(
                F.expr(f"max(if(is_own, {field}, NULL)) AS {field}")
                for field in VERSIONED_FIELDS
            ),
            F.expr("min(called_at) AS valid_from"),
            F.expr("min(if(is_own, NULL, called_at)) AS valid_to"),
            F.expr("count_if(is_own) AS n_observations"),
        )
    )


def write_history(calls: DataFrame, output: str) -> DataFrame:
    """Write and return the table ``output/track_history``."""
    return replace_table(build_versions(calls), output, "track_history")


@query
def track_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store each track's versions with their validity periods."""
    output = output or new_scratch_path(spark, "history")
    return write_history(read_calls(spark, data_dir, *VERSIONED_FIELDS), output)


def rank_movers(calls: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` tracks in each direction by popularity change between first and last observation."""
    popularity_changes = (
        build_observations(extract_response_tracks(calls, "popularity"))
        .filter("popularity IS NOT NULL")
        .groupBy("uri")
        .agg(
            F.expr("min_by(popularity, called_at) AS first_popularity"),
            F.expr("max_by(popularity, called_at) AS last_popularity"),
            F.expr("min(called_at) AS first_at"),
            F.expr("max(called_at) AS last_at"),
        )
        .withColumn("delta", F.expr("bigint(last_popularity) - first_popularity"))
        .filter("delta != 0")
        .withColumn("direction", F.expr("if(delta > 0, 'up', 'down')"))
    )
    return top_k(popularity_changes, ["direction"], F.abs("delta"), "uri", k).select(
        "direction",
        "rank_no",
        "uri",
        "first_popularity",
        "last_popularity",
        "delta",
        "first_at",
        "last_at",
    )


@query
def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 largest increases and the 100 largest decreases in popularity."""
    return rank_movers(read_calls(spark, data_dir, "popularity"))


def detect_market_changes(calls: DataFrame) -> DataFrame:
    """Return one row per track, timestamp and market added or removed since the previous non-null market list.

    Range slicing shuffles the market arrays several times, so it is only used for hot keys that exceed one slice.
    """
    response_tracks = extract_response_tracks(calls, "available_markets")
    regular_rows, hot_key_rows = split_groups(
        response_tracks, "uri", F.count("uri") > POSITIONS_PER_SLICE
    )
    markets_not_null = "available_markets IS NOT NULL"
    short_histories = build_observations(regular_rows, by_track=True).filter(
        markets_not_null
    )
    long_histories = build_observations(hot_key_rows).filter(markets_not_null)
    changes = _diff_markets(short_histories, Ordering.unsliced(["uri"], ["called_at"]))
    return changes.union(
        _diff_markets(*slice_by_range(long_histories, ["uri"], ["called_at"]))
    )


def _diff_markets(observations: DataFrame, ordering: Ordering) -> DataFrame:
    changed_markets_sql = "concat(array_except(markets, previous_markets), array_except(previous_markets, markets))"
    return (
        with_previous_row(observations, ordering, "called_at", "available_markets")
        .filter("available_markets != previous.available_markets")
        .withColumns(
            {
                "markets": markets(),
                "previous_markets": distinct_entries("previous.available_markets"),
            }
        )
        .selectExpr("*", f"explode({changed_markets_sql}) AS market")
        .selectExpr(
            "uri",
            "called_at AS changed_at",
            "market",
            "if(array_contains(markets, market), 'added', 'removed') AS change_type",
            "previous.called_at AS previous_at",
        )
    )


@query
def market_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when tracks were added to or removed from markets."""
    return detect_market_changes(read_calls(spark, data_dir, "available_markets"))


def join_popularity_as_of(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per message with a track URI, joined to the latest observation at or before ``msg_time``."""
    messages = (
        decode_messages(records)
        .filter("track_uri IS NOT NULL")
        .select(*RECORD_ID, "msg_time", "track_uri")
    )
    observations = build_observations(extract_response_tracks(calls, "popularity"))
    popularity_history = observations.selectExpr(
        "uri AS track_uri", "called_at AS msg_time", "popularity"
    )
    return join_as_of(messages, popularity_history, "track_uri", "msg_time").selectExpr(
        *messages.columns, "known.msg_time AS known_at", "known.popularity"
    )


@query
def message_popularity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each topic message with its track's popularity as of the message time."""
    records = read_table(spark, data_dir, "topic_records")
    return join_popularity_as_of(records, read_calls(spark, data_dir, "popularity"))
