WITH staged AS (SELECT 0 AS scope, false AS fill_unknown, * FROM ${stage_securities}),
     class_map AS ${map_asset_classes}
SELECT * EXCLUDE (scope), TIMESTAMPTZ '2026-03-02 12:00:00+00' AS mapped_at FROM ${chosen_strategies}
