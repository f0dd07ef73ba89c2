WITH keywords(place, keyword, category) AS (VALUES
    (1, 'unique', 'Uniqueness'), (2, 'not_null', 'Completeness'), (3, 'accepted_values', 'Validity'),
    (4, 'equal_rowcount', 'Reconciliation'), (5, 'reconciliation', 'Reconciliation'),
    (6, 'relationship', 'Referential Integrity'), (7, 'expression', 'Business Rule')
)
SELECT * REPLACE (coalesce(
    results.category,
    (SELECT min_by(category, place) FROM keywords WHERE runner = 'declared' AND contains(lower(check_name), keyword)),
    'Other'
) AS category)
FROM check_results results
