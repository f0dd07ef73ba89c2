SELECT country_iso, lag(loaded_at) OVER (PARTITION BY country_iso ORDER BY loaded_at) AS silent_from,
       loaded_at AS resumed_at, date_diff('second', silent_from, loaded_at) AS gap_seconds,
       if(gap_seconds > 48 * 3600, 'fail', 'warn') AS status
FROM (SELECT DISTINCT country_iso, loaded_at FROM ${staged_messages} WHERE country_iso <> '' AND loaded_at IS NOT NULL)
QUALIFY gap_seconds > 24 * 3600
