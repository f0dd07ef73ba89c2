SELECT security_id, asset_class_code, sub_asset_class_code, asset_class_code AS _SRC_ASSET_CLASS_CODE,
       TIMESTAMPTZ '2026-03-02 12:00:00+00' AS _TRANSFORMATION_TS
FROM ${stage_securities}
