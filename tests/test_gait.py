"""Completeness of gait trials."""

from foldwise.plans import gait


def test_completeness_spreads_readings_before_it_combines_them(spark, scratch, monkeypatch):
    """Made-up readings: one trial with a repeated reading and a null angle."""
    rows = [(i, 1, 1, 1, 1 + i % 2, 1, i // 2, None if i == 3 else 1.0) for i in range(20)]
    rows.append(rows[5])
    spark.createDataFrame(rows, gait.DS.schema).write.parquet(f"{scratch}/gait_angles.parquet")
    monkeypatch.setattr(gait, "READINGS_PER_TASK", 4)
    got = gait.trial_completeness(spark, scratch)
    assert [tuple(r) for r in got.collect()] == [(1, 1, 1, 21, 20, 586, 1, 1)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan and "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
