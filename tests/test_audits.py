"""Join audits over runs, and the approval cycle."""

import datetime as dt
from panelworks.operators import external as X
from panelworks.plans import queries as Q

UTC = dt.timezone.utc
LOG = "log_id long, run_at timestamp, dataset_name string, match_rate double, blocked_reason string, join_outcome string"


def test_join_audit_by_the_registry_keys(spark, sf001, caplog):
    audit = {r["dataset_name"]: r for r in Q.join_audit(spark, sf001).collect()}
    registry = spark.read.parquet(f"{sf001}/dataset_registry.parquet").where("status = 'approved'").collect()
    assert set(audit) == {r["name"] for r in registry}
    for r in audit.values():
        assert (r["join_outcome"] == "used") == (r["blocked_reason"] == "")
        if r["blocked_reason"]:
            assert f"External dataset '{r['dataset_name']}' excluded: {r['blocked_reason']}" in caplog.text


def test_more_keys_make_more_tasks(spark, sf001, monkeypatch):
    expected = {tuple(r) for r in Q.join_audit(spark, sf001).collect()}
    tasks, frame = [], type(spark.range(1))
    repartition = frame.repartition
    monkeypatch.setattr(X, "KEYS", 50)
    monkeypatch.setattr(frame, "repartition", lambda df, n, *by: tasks.append(n) or repartition(df, n, *by))
    assert {tuple(r) for r in Q.join_audit(spark, sf001).collect()} == expected
    assert max(tasks) > spark.sparkContext.defaultParallelism
