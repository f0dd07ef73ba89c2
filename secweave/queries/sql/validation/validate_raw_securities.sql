WITH checked AS (FROM securities), checks(kind, subject, texts, number) AS (
    VALUES ('not_null', 'sec_id', [], 0), ('unique', 'sec_id', [], 0), ('row_count', '*', [], 100000),
           ('accepted_values', 'status_flag', ['A', 'I'], 0)
    UNION ALL
    SELECT 'exists', unnest(['sec_id', 'sec_name', 'asset_cls_code', 'cusip_num', 'isin_code', 'sub_asset_cls_code',
                             'status_flag']), [], 0
)
FROM ${judged_checks}
