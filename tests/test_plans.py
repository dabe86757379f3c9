"""Plan shape: filters and columns reach the scan, one shuffle per aggregate,
one JSON parse per record, and no Python in the plan."""

from __future__ import annotations

from ordertally.plans import topic_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_minute_totals_plan(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(topic_queries.order_minute_totals(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("JsonToStructs") + plan.count("from_json") >= 1
    assert plan.count("from_json(") <= 1
    # Copies removed and totals summed share one shuffle on the record key plus one on the totals key.
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,order-events)]" in plan
    assert "timestamp_type" not in plan.split("ReadSchema:")[1].split("\n")[0]
