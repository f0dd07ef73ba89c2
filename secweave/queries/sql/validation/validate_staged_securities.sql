WITH checked AS ${stage_securities}, checks(kind, subject, texts, number) AS (
    VALUES ('not_null', 'security_id', [], 0), ('unique', 'security_id', [], 0),
           ('not_null', 'asset_class_code', [], 0),
           ('length', 'currency_iso', [], 3), ('length', 'country_iso', [], 2),
           ('uppercase', 'asset_class_code', [], 0),
           ('equal_rowcount', '*', ['securities'], (SELECT count(*) FROM securities))
)
FROM ${judged_checks}
