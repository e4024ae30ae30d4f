from __future__ import annotations

from retention.plans import workflow
from retention.plans.common import new_store


def test_workflow_refreshes_trains_scores_and_reports(spark, sf001):
    store = new_store(spark, "workflow_test")
    steps = {r.step: r.rows for r in workflow.run_workflow(spark, sf001, store).collect()}
    assert steps["refresh_tables"] == steps["score_customers"] > 0
    assert steps["train_model"] < steps["feature_table"] <= steps["refresh_tables"]
    for report in ("report_total_mrr", "report_mrr_at_risk", "report_customers_at_risk", "report_customer_tenure",
                   "report_events_by_platform", "report_churn_by_channel", "report_churn_by_country"):
        assert report in steps and store.read(report).count() == steps[report]
    predictions = store.read("churn_prediction")
    assert predictions.filter("churn_prediction IS NULL").count() == 0
