"""Queries whose result SQL can state, compared with that SQL run by DuckDB over the same tables."""

import pytest

from adsift.operators import delivery, ledger, monitoring, reuse
from adsift.plans import creatives
from tests.helpers import duck, rows_of, sql_rows

CASES = [
    (monitoring.request_state_counts_job, monitoring.REQUEST_STATE_COUNTS_SQL),
    (monitoring.daily_match_rate_job, monitoring.DAILY_MATCH_RATE_SQL),
    (monitoring.domain_fetch_health_job, monitoring.DOMAIN_FETCH_HEALTH_SQL),
    (monitoring.reuse_savings_job, monitoring.REUSE_SAVINGS_SQL),
    (monitoring.top_creatives_by_requests_job, monitoring.TOP_CREATIVES_BY_REQUESTS_SQL),
    (monitoring.identity_consistency_audit_job, monitoring.IDENTITY_CONSISTENCY_AUDIT_SQL),
    (monitoring.distinct_payloads_job, monitoring.DISTINCT_PAYLOADS_SQL),
    (monitoring.index_coverage_report_job, monitoring.INDEX_COVERAGE_REPORT_SQL),
    (monitoring.shared_payload_urls_job, monitoring.SHARED_PAYLOAD_URLS_SQL),
    (ledger.pending_files_job, ledger.PENDING_FILES_SQL),
    (ledger.stage_durations_job, ledger.STAGE_DURATIONS_SQL),
    (ledger.day_cutoffs_job, ledger.DAY_CUTOFFS_SQL),
    (ledger.failure_gate_job, ledger.FAILURE_GATE_SQL),
    (ledger.problem_files_job, ledger.PROBLEM_FILES_SQL),
    (reuse.fetch_payloads_job, reuse.FETCH_PAYLOADS_SQL),
    (reuse.fetch_speed_job, reuse.FETCH_SPEED_SQL),
    (reuse.reuse_by_digest_job, reuse.REUSE_BY_DIGEST_SQL),
    (reuse.skip_cached_job, reuse.SKIP_CACHED_SQL),
    (reuse.digest_to_id_job, reuse.DIGEST_TO_ID_SQL),
    (reuse.storage_paths_job, reuse.STORAGE_PATHS_SQL),
    (delivery.request_report_job, delivery.REQUEST_REPORT_SQL),
    (delivery.exact_identity_report_job, delivery.EXACT_IDENTITY_REPORT_SQL),
    (creatives.creative_report_job, creatives.CREATIVE_REPORT_SQL),
    (monitoring.fetch_failure_reasons_job, monitoring.FETCH_FAILURE_REASONS_SQL),
    (monitoring.creative_match_quality_job, monitoring.CREATIVE_MATCH_QUALITY_SQL),
    (monitoring.creative_placements_job, monitoring.CREATIVE_PLACEMENTS_SQL),
    (monitoring.retry_yield_job, monitoring.RETRY_YIELD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_root, job, sql, scale):
    root = f"{data_root}/{scale}"
    df = job(spark, root)
    assert rows_of(df) == sql_rows(duck(root), sql, df.columns)
