-- Each lookup run's span, calls, URIs, tracks and rate.
SELECT run_id, bucket, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS n_calls,
       count(*) FILTER (http_status = 200) AS n_answered,
       count(*) FILTER (http_status IN (403, 429)) AS n_refused,
       CAST(sum(len(requested)) AS BIGINT) AS n_uris,
       CAST(coalesce(sum(len(list_filter(tracks, lambda track: track IS NOT NULL))) FILTER (http_status = 200), 0)
            AS BIGINT) AS n_tracks,
       n_tracks * 1e6 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0) AS tracks_per_second
FROM lookup_responses
GROUP BY run_id, bucket
