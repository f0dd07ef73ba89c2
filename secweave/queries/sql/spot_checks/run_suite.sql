FROM ${run_declared_tests} WHERE relation IN ('securities', 'asset_classes', 'security_classifications')
