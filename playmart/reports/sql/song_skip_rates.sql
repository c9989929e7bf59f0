WITH listens AS (
    SELECT DISTINCT * FROM stage_logs
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT artist, song, count(*) AS judged, count(*) FILTER (gap < 500 * length::DOUBLE) AS skipped,
    skipped / judged AS skip_rate
FROM (
    SELECT *,
        (SELECT min(b.ts) FROM listens b WHERE b.session_id = a.session_id AND b.ts > a.ts) - ts
            AS gap
    FROM listens a
)
WHERE gap IS NOT NULL AND song IS NOT NULL AND isfinite(length) AND length > 0
GROUP BY artist, song
