"""Compare each built-in job with its SQL specification on data with nulls, duplicate rows and duplicate keys."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from secweave.session import temporary_settings
from tests.samples import write_low_cardinality_copy, write_empty_copy, write_dirty_copy
from tests.support import JOBS_WITH_SQL_SPEC, assert_meets_specification

# Jobs that must produce a result even on empty input, or that iterate or publish tables.
EMPTY_INPUT_JOBS = """
    full_build upsert_security_master load_raw_feeds results_history_append profile_source_columns source_freshness
    run_rule_catalog custom_sql_checks validate_class_map mapping_coverage golden_security_records stream_feed_ingest
    stream_latest_security staging_follows_loads operate_delivered_build mart_change_extract downstream_mart_copy
""".split()

# Jobs that break ties between candidate rows or depend on row ordering.
TIE_BREAK_JOBS = """
    stage_asset_classes map_asset_classes map_strategies securities_mart upsert_security_master crosswalk_audit
    crosswalk_change_impact map_nearest_ancestor security_attribute_history price_jump_check classifications_as_of
    classification_period_faults classify_updates_as_of golden_security_records check_failure_streaks check_regressions
    mart_change_extract
""".split()

SIZE_DEPENDENT_PLAN_JOBS = """
    securities_mart mart_from_published_maps security_attribute_history check_failure_streaks stream_quality_windows
""".split()

JOBS_BY_DATASET = {
    "untidy": JOBS_WITH_SQL_SPEC,
    "empty": EMPTY_INPUT_JOBS,
    "crowded": TIE_BREAK_JOBS,
}
CASES = [
    (dataset, job_name)
    for dataset, job_names in JOBS_BY_DATASET.items()
    for job_name in job_names
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single small job does not saturate the cores."""
    dataset_dirs = {
        "untidy": write_dirty_copy(
            data_root / "sf0.01", tmp_path_factory.mktemp("untidy")
        ),
        "empty": write_empty_copy(
            data_root / "sf0.01", tmp_path_factory.mktemp("empty")
        ),
        "crowded": write_low_cardinality_copy(
            data_root / "sf0.001", tmp_path_factory.mktemp("crowded")
        ),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (dataset, job_name): pool.submit(
                assert_meets_specification, spark, job_name, dataset_dirs[dataset]
            )
            for dataset, job_name in selected_cases
        }


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLAN_JOBS)
def test_large_table_plans_match_specification(spark, data_root, large_plans, name):
    assert_meets_specification(spark, name, data_root / "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["add_audit_columns", "source_freshness", "results_latest", "stream_feed_silences"],
)
def test_session_time_zone_does_not_affect_results(spark, data_root, name):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_meets_specification(spark, name, data_root / "sf0.001")
