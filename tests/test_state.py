from datetime import datetime as dt

from ambulo.operators import state


def test_current_marks_follow_latest_not_max(spark):
    # made-up bookmark updates: a reset to 0 comes last for one name
    log = spark.createDataFrame(
        [("A", 10, dt(2024, 1, 1)), ("A", 20, dt(2024, 1, 2)), ("A", 0, dt(2024, 1, 3)), ("B", 5, dt(2024, 1, 1)), ("B", 7, dt(2024, 1, 1))],
        "pipeline_name string, last_bronze_id long, updated_utc timestamp_ntz",
    )
    got = {r["pipeline_name"]: r["last_bronze_id"] for r in state.current_marks(log).collect()}
    assert got == {"A": 0, "B": 7}
    regressions = [(r["previous_mark"], r["new_mark"]) for r in state.mark_regressions(log).collect()]
    assert regressions == [(20, 0)]


def test_audit_status_ties_and_counts(spark):
    # made-up audit events for two runs
    events = spark.createDataFrame(
        [
            ("r1", "f.csv", dt(2024, 1, 1, 0, 0), "RUNNING", None, None),
            ("r1", "f.csv", dt(2024, 1, 1, 1, 0), "SUCCESS", 5, None),
            ("r1", "f.csv", dt(2024, 1, 1, 1, 0), "FAILED", None, "boom"),
            ("r2", "g.csv", dt(2024, 1, 2, 0, 0), "RUNNING", None, None),
        ],
        "run_id string, file_name string, event_utc timestamp_ntz, status string, rows_bronze long, error_message string",
    )
    bronze = spark.createDataFrame([(1, "r1"), (2, "r1")], "bronze_id long, run_id string")
    got = {r["run_id"]: r for r in state.run_audit(events, bronze).collect()}
    assert got["r1"]["status"] == "FAILED" and got["r1"]["error_message"] == "boom" and got["r1"]["rows_bronze"] == 2
    assert got["r2"]["status"] == "RUNNING" and got["r2"]["ended_utc"] is None and got["r2"]["rows_bronze"] == 0


def test_apply_scd2_expires_and_adds(spark):
    from datetime import date

    from ambulo.operators.history import apply_scd2

    # made-up provider members: one current with history, one current unchanged
    dim = spark.createDataFrame(
        [
            (1, "Fire", "911", "EMT", date(1900, 1, 1), date(2023, 1, 1), False, 0),
            (2, "Fire", "911", "Paramedic", date(2023, 1, 1), date(9999, 12, 31), True, 0),
            (3, "Squad", "Transfer", "BLS", date(1900, 1, 1), date(9999, 12, 31), True, 0),
        ],
        "provider_key int, structure string, service string, level string, effective_start date, effective_end date, is_current boolean, unknown_flag int",
    )
    changes = spark.createDataFrame(
        [("FIRE", "911", "ALS"), ("Squad", "Transfer", "bls"), ("Air", "911", "ALS")], "structure string, service string, level string"
    )
    out = {r["provider_key"]: r for r in apply_scd2(dim, changes, "provider_key", ["structure", "service"], ["level"], "2024-06-01").collect()}
    assert out[2]["is_current"] is False and out[2]["effective_end"] == date(2024, 6, 1)
    assert out[3]["is_current"] is True
    new = {(r["structure"], r["level"]) for k, r in out.items() if k > 3}
    assert new == {("FIRE", "ALS"), ("Air", "ALS")}
    assert all(r["effective_start"] == date(2024, 6, 1) and r["is_current"] for k, r in out.items() if k > 3)
