WITH counted AS (
    SELECT 'class_crosswalk', 'no_leakage', 'tgt_asset_class', count(*) FROM class_crosswalk
    WHERE regexp_matches(tgt_asset_class, 'EQ.DOM|FI.GOV|ALT.HF|sec.|cls.', 's')
)
FROM ${counted_checks}
