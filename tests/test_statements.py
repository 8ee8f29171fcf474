"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from inspect import signature

import pytest

from tests.compare import assert_tables_equal, run_sql
from washline.catalog import jobs, get_all_job_sql
from washline.operators.running import HOT_KEY_ROWS

STATEMENTS = get_all_job_sql()

# One job of each kind to run on the larger sample dataset, which has dozens of businesses.
SAMPLED_JOBS = [
    "run_all_tenants",
    "record_history",
    "send_calendar",
    "audience_funnel",
    "revenue_attribution",
    "campaign_lift",
    "replay_rejected_events",
    "screen_targets",
    "rfm_scores",
    "message_status_timeline",
    "customer_identity_clusters",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql_on_messy_data(spark, messy, settings, name):
    expected = run_sql(STATEMENTS[name], messy)
    assert expected.num_rows > 0
    with settings({HOT_KEY_ROWS: "10"}):
        assert_tables_equal(jobs()[name](spark, messy), expected)


@pytest.mark.parametrize(
    "name",
    [name for name, job in jobs().items() if "out_dir" in signature(job).parameters],
)
def test_job_with_output_dir_handles_empty_tables(spark, shop, name):
    assert jobs()[name](spark, shop).isEmpty()


@pytest.mark.parametrize("name", SAMPLED_JOBS)
def test_job_matches_reference_sql_on_sample_data(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    assert_tables_equal(
        jobs()[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )
