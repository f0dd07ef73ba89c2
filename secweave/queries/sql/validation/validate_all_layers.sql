WITH suites(suite, status) AS (
    SELECT 'run_declared_tests', status FROM ${run_declared_tests}
    UNION ALL SELECT 'validate_raw_securities', status FROM ${validate_raw_securities}
    UNION ALL SELECT 'validate_raw_classes', status FROM ${validate_raw_classes}
    UNION ALL SELECT 'validate_staged_securities', status FROM ${validate_staged_securities}
    UNION ALL SELECT 'validate_class_map', status FROM ${validate_class_map}
    UNION ALL SELECT 'validate_strategy_map', status FROM ${validate_strategy_map}
    UNION ALL SELECT 'validate_mart', status FROM ${validate_mart}
    UNION ALL SELECT 'reconcile_layers', status FROM ${reconcile_layers}
), statuses AS (SELECT unnest([suite, 'overall']) AS suite, status FROM suites)
FROM ${verdicts}
