WITH latest AS ${latest_deliveries}, securities AS ${delivered_securities}, asset_classes AS ${delivered_classes},
marts AS (
    SELECT 'nightly' AS phase, * FROM ${securities_mart}
    UNION ALL SELECT unnest(['refresh', 'mart']), * FROM ${crosswalk_refresh}
)
SELECT phase,
       (SELECT count(*) FROM securities) AS source_rows,
       (SELECT count(*) FROM ${stage_securities}) AS staged_rows,
       (SELECT count(*) FROM marts WHERE phase = phases.phase) AS mart_rows,
       (SELECT count(*) FROM securities
        WHERE NOT EXISTS (FROM marts WHERE phase = phases.phase AND SECURITY_ID = sec_id)) AS missing_in_mart,
       (SELECT count(*) FROM marts ANTI JOIN securities ON SECURITY_ID = sec_id
        WHERE phase = phases.phase) AS orphans_in_mart,
       (SELECT count(*) FROM marts WHERE phase = phases.phase AND _L1_MAPPING_METHOD = 'DIRECT') AS direct_rows,
       (SELECT count(STRATEGY_CODE) FROM marts WHERE phase = phases.phase) AS strategy_rows,
       (SELECT max(loaded_at) FROM ${stage_securities}) AS newest_loaded_at
FROM (VALUES ('nightly'), ('refresh'), ('mart')) phases(phase)
