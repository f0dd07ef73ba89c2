FROM check_results
