"""KPIs over a published build: the same figures as from raw tables, and from nothing but the build."""

import datetime as dt

from ledgerloom.plans.build import build_warehouse
from ledgerloom.plans.published import REPORTED_KPIS, StoredStar, executive_report
from ledgerloom.plans.star import Star
from ledgerloom.session import new_work_dir
from ledgerloom.sources.raw import read_all_raw


def test_a_build_gives_the_same_kpis_as_the_raw_tables(spark, data_root):
    raw, root = read_all_raw(spark, f"{data_root}/sf0.001"), new_work_dir(spark, "test-build")
    build_id, _ = build_warehouse(spark, raw, root)
    published = StoredStar(spark, root, build_id)
    star = Star(raw)
    for name, kpi in REPORTED_KPIS.items():
        assert sorted(map(str, kpi(published).collect())) == sorted(map(str, kpi(star).collect())), name
    report = executive_report(published)
    assert {r[0] for r in report.select("kpi").distinct().collect()} == set(REPORTED_KPIS)
    assert report.where("kpi = 'kpi_churn_rate'").count() == 1

    year = published.fact_transactions_for(["amount"], (dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert year.count() == star.fact_transactions_for(["amount"], (dt.date(2024, 1, 1), dt.date(2024, 12, 31))).count()
