"""Results do not depend on how the work is partitioned."""

import os

import pytest

from ledgerloom import jobs
from oracle import multiset


@pytest.mark.parametrize("job", [jobs.dim_customer, jobs.dim_account, jobs.customer_changes_only,
                                 jobs.monthly_volume, jobs.avg_value_by_segment_as_of])
def test_same_result_at_any_partition_count(spark, data_root, job):
    path = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(multiset(job(spark, path).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
