WITH latest AS ${latest_deliveries}, securities AS ${delivered_securities}, asset_classes AS ${delivered_classes}
SELECT * REPLACE (TIMESTAMPTZ '2026-04-06 12:00:00+00' AS _TRANSFORMATION_TS) FROM ${securities_mart}
