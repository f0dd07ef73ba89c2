-- The best strategy per `scope` and id of `staged`, given `class_map` and the rows' `fill_unknown`.
WITH class_defaults AS (
    SELECT DISTINCT ON (tgt_asset_class_code) * FROM strategy_crosswalk
    ORDER BY tgt_asset_class_code, mapping_priority, tgt_strategy_code, tgt_strategy_desc
), candidates AS (
    SELECT scope, security_id, asset_class_code AS src_asset_class_code, sub_asset_class_code AS src_strategy_code,
           own.src_strategy_code IS NOT NULL AS direct,
           if(direct AND class.mapping_method IS NOT NULL, class.tgt_asset_class_code,
              ifnull(class.tgt_asset_class_code, 'OTHR')) AS tgt_asset_class_code,
           if(direct, own.tgt_strategy_code, ifnull(usual.tgt_strategy_code, 'OTHR_DEF')) AS tgt_strategy_code,
           if(direct, own.tgt_strategy_desc, ifnull(usual.tgt_strategy_desc, 'Other - Unclassified'))
               AS tgt_strategy_desc,
           if(direct, 'DIRECT', if(usual.tgt_strategy_code IS NULL, 'FALLBACK', 'ASSET_CLASS_DEFAULT'))
               AS strategy_mapping_method,
           if(direct, own.mapping_priority, 99) AS mapping_priority
    FROM staged
    LEFT JOIN class_map class ON class.src_asset_class_code = asset_class_code
    LEFT JOIN strategy_crosswalk own ON own.src_strategy_code = sub_asset_class_code
    LEFT JOIN class_defaults usual ON usual.tgt_asset_class_code = class.tgt_asset_class_code
    WHERE NOT direct OR class.mapping_method IS NOT NULL OR fill_unknown
)
SELECT DISTINCT ON (scope, security_id) * EXCLUDE (direct) FROM candidates
ORDER BY scope, security_id, mapping_priority, tgt_strategy_code, tgt_strategy_desc,
         src_asset_class_code, src_strategy_code, tgt_asset_class_code, strategy_mapping_method
