"""Physical plans stay JVM-side, distributed and pruned."""

import contextlib
import io
import os

import pytest

from ledgerloom import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [jobs.monthly_volume, jobs.fact_transactions, jobs.dim_customer,
                                 jobs.fraud_rate, jobs.avg_value_by_segment, jobs.quality_log])
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def single_partition_inputs(text: str) -> list[str]:
    """Input lines of every exchange that gathers rows into one partition."""
    blocks = text.split("\n\n")
    return [line for b in blocks if "Arguments: SinglePartition" in b
            for line in b.splitlines() if line.startswith("Input")]


@pytest.mark.parametrize("job", [jobs.monthly_volume, jobs.fact_transactions, jobs.fraud_rate])
def test_fact_rows_never_gather_into_one_partition(spark, data_root, job):
    # Only small inputs may be gathered: the branch and product lists (numbered
    # in one task) and one partial min/max row per partition for the calendar.
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for line in single_partition_inputs(text):
        assert not any(c in line for c in ("transaction_id", "amount#", "account_id", "txn_date")), line


def test_monthly_volume_prunes_and_pushes_down(spark, data_root):
    text = plan_text(jobs.monthly_volume(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "txn_date" in line]
    assert scans, text
    assert all("channel" not in s and "transaction_id" not in s for s in scans)
    assert "IsNotNull(account_id)" in text
    assert "BroadcastHashJoin" in text
