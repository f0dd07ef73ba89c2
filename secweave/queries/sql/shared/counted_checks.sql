-- The rows of `counted` (relation, kind, subject, failures) with their status.
SELECT relation, kind, subject, if(failures = 0, 'pass', 'fail') AS status, failures::BIGINT AS failures
FROM counted named(relation, kind, subject, failures)
