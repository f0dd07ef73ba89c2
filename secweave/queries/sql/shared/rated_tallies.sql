-- The rows of `tallies` with their pass rate: percent to one decimal, exact halves to even.
SELECT * EXCLUDE (tenths, excess),
       ((tenths + (excess > 0 OR (excess = 0 AND tenths % 2 = 1))::INTEGER) * 0.1)::DECIMAL(4, 1) AS pass_rate
FROM (SELECT *, 1000 * passed // total AS tenths, 2 * (1000 * passed % total) - total AS excess FROM tallies)
