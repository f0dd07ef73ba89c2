SELECT ancestor_code AS asset_class_code, count(DISTINCT closure.asset_class_code) AS subtree_classes,
       count(held.asset_class_code) FILTER (WHERE distance = 0) AS own_securities,
       count(held.asset_class_code) AS subtree_securities, sum(market_cap) AS subtree_market_cap
FROM ${taxonomy_closure} closure
LEFT JOIN ${stage_securities} held ON held.asset_class_code = closure.asset_class_code
GROUP BY ancestor_code
