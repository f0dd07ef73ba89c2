WITH counted AS (
    SELECT 'legacy_securities', 'equal_rowcount', '*', abs(count(*) - (SELECT count(*) FROM securities))
    FROM legacy_securities
)
SELECT *, (SELECT count(*) FROM legacy_securities) AS left_rows, (SELECT count(*) FROM securities) AS right_rows
FROM ${counted_checks}
