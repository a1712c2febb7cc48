"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from ledgerloom import jobs
from ledgerloom.plans import  star
from oracle import assert_same

FOLDERS = ["sf0.001", "odd"]

INJECT_PAIRS = [
    (jobs.customers_with_duplicates, jobs.INJECT_DUPLICATES_SQL),
    (jobs.customers_with_missing_cities, jobs.INJECT_NULLS_SQL),
    (jobs.customers_with_case_noise, jobs.INJECT_CASE_NOISE_SQL),
    (jobs.transactions_with_orphans, jobs.INJECT_ORPHANS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", INJECT_PAIRS, ids=[p[0].__name__ for p in INJECT_PAIRS])
def test_injection_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)
