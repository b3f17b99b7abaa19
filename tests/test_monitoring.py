"""Tests for model monitoring decisions and persisted outputs."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from tests.rows import (
    NOW,
    at,
    column,
    collect_records,
    make_request,
    sale,
    table,
    write_tables,
)
from tillwise.ml.learners import Boosting
from tillwise.ml.model_store import ModelBundle
from tillwise.monitoring import (
    data_drift,
    event_log,
    forecast_drift,
    health,
    queries,
    registry,
    shadow,
)
from tillwise.sources import schemas
from tillwise.sources.tables import MissingTableError, Tables, read_table


def event(event_type: str, hours: float, version: str | None = None, **details) -> dict:
    row = {
        "event_time": at(hours=hours),
        "event_type": event_type,
        "model_version": version,
    }
    return row | {"details": json.dumps(details)}


def report(**metrics) -> dict:
    return event(
        "drift_check_ok", 0, metrics={"n_samples": 100, "mae": 10, "mape": 10} | metrics
    )


PROMOTED_EVENT = event("model_promoted", -2, "v1.0")
REJECTED_EVENT = event("retrain_completed", -1, decision="REJECT")


@pytest.mark.parametrize(
    ("events", "reason", "action"),
    [
        ([report()], "no_model", "none"),
        (
            [event("model_promoted", -1.9, "v1.0"), report(mape=80)],
            "grace_period",
            "none",
        ),
        ([PROMOTED_EVENT, report() | {"details": "plain text"}], "no_report", "none"),
        ([PROMOTED_EVENT, report(n_samples=9, mape=80)], "too_few_predictions", "none"),
        (
            [PROMOTED_EVENT, REJECTED_EVENT, REJECTED_EVENT, report()],
            "unstable",
            "rollback",
        ),
        ([PROMOTED_EVENT, report(mae=30, mape=80)], "mape_high", "rollback"),
        ([PROMOTED_EVENT, report(mae=50.1)], "mae_high", "rollback"),
        ([PROMOTED_EVENT, REJECTED_EVENT, report(mae=50, mape=50)], "ok", "none"),
    ],
)
def test_health_check_returns_expected_reason_and_action(spark, events, reason, action):
    result = health.assess_health(table(spark, "monitoring_events", events)).first()
    assert (result.reason, result.action_taken) == (reason, action)


@pytest.fixture
def drifting(spark, tmp_path) -> Tables:
    forecast = {
        "forecast_date": NOW.date(),
        "forecast_hour": 20,
        "store_id": "S01",
        "category": "Beverage",
    }
    forecasts = [forecast | {"predicted_revenue": Decimal(150), "created_at": NOW}] * 24
    return Tables(
        spark,
        write_tables(
            tmp_path,
            sales_transactions=[sale(revenue=100.0)],
            sales_forecasts=forecasts,
        ),
    )


def test_drift_triggers_once_per_cooldown_and_dry_run_does_not_start_cooldown(
    spark, drifting, tmp_path
):
    output_dir = str(tmp_path / "monitor")
    runs = [
        forecast_drift.monitor_drift(drifting, output_dir, dry_run=dry_run).first()
        for dry_run in (True, False, False)
    ]
    assert [(run.triggered, run.in_cooldown) for run in runs] == [
        (True, False),
        (True, False),
        (False, True),
    ]
    assert (runs[0].n_samples, runs[0].mae, runs[0].mape, runs[0].mean_actual) == (
        24,
        50,
        50,
        100,
    )
    events = collect_records(
        read_table(spark, f"{output_dir}/monitoring_events", schemas.MONITORING_EVENTS),
        "monitor_id",
    )
    assert [row["retrain_triggered"] for row in events] == [False, True, False]
    assert json.loads(events[0]["details"])["metrics"] == {
        "n_samples": 24,
        "mae": 50,
        "mape": 50,
    }


def test_drift_skips_retraining_on_dry_run_or_insufficient_samples(
    spark, drifting, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        queries, "retrain_and_promote", lambda _, models, output: calls.append(models)
    )
    queries.drift_monitor_job(
        spark,
        drifting.folder,
        models="few",
        policy=forecast_drift.DriftPolicy(least_samples=25),
    )
    queries.drift_monitor_job(spark, drifting.folder, models="dry", dry_run=True)
    queries.drift_monitor_job(spark, drifting.folder, models="live")
    assert calls == ["live"]


@pytest.fixture
def missed_demand(spark, tmp_path) -> str:
    """Write tables where demand is ``abs(temperature)``, which trees can learn and the linear baseline cannot."""
    temperatures = [i % 41 - 20 for i in range(400)]
    sales = [
        sale(temperature=float(value), revenue=float(abs(value)), units_sold=abs(value))
        for value in temperatures
    ]
    forecast = {
        "forecast_date": NOW.date(),
        "forecast_hour": 20,
        "store_id": "S01",
        "category": "Beverage",
    }
    forecasts = [forecast | {"predicted_revenue": Decimal(1), "created_at": NOW}] * 24
    return write_tables(
        tmp_path / "tables", sales_transactions=sales, sales_forecasts=forecasts
    )


def reference_lifecycle(events: list[dict]) -> list[tuple]:
    """Replay events sequentially. Versions are wrapped in lists to distinguish a null version from no model."""
    live = []
    backup = []
    promoted_at = None
    decisions = []
    checks = []
    for monitor_id, row in sorted(
        enumerate(events, 1), key=lambda pair: (pair[1]["event_time"], pair[0])
    ):
        details = json.loads(row["details"])
        if row["event_type"] == "model_promoted":
            live, backup, promoted_at = (
                [row["model_version"]],
                live or backup,
                row["event_time"],
            )
        elif row["event_type"] == "retrain_completed":
            decisions.append(details["decision"])
        else:
            conditions = {
                "no_model": not live,
                "grace_period": live
                and row["event_time"] - promoted_at < timedelta(hours=2),
                "unstable": decisions[-2:] == ["REJECT"] * 2,
                "mape_high": details["metrics"]["mape"] > 50,
                "ok": True,
            }
            reason = next(filter(conditions.get, conditions))
            checked_model = live
            action = "none"
            if reason in health.UNHEALTHY_REASONS:
                action = "rolled_back" if backup else "rollback_failed"
                live = backup or live
            checks.append(
                (
                    monitor_id,
                    *(checked_model or [None]),
                    reason,
                    action,
                    *(live or [None]),
                )
            )
    return checks


def test_lifecycle_replay_matches_sequential_reference(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(4)

    def make_random_event(hours: int) -> dict:
        promotion = event(
            "model_promoted", hours, rng.choice([None, "v0", f"v{hours}", f"v{hours}"])
        )
        retrain = event(
            "retrain_completed", hours, decision=rng.choice(["REJECT", "PROMOTE"])
        )
        drift_check = report(mape=rng.choice([10] * 6 + [80])) | {
            "event_time": at(hours=hours)
        }
        return rng.choices([promotion, retrain, drift_check], [1, 2, 5])[0]

    events = [report() | {"event_time": at(hours=-3)}, PROMOTED_EVENT, report(mape=80)]
    events += [make_random_event(rng.randint(1, 300)) for _ in range(400)]
    actual_df = health.replay_model_lifecycle(
        table(spark, "monitoring_events", events)
    ).orderBy("checked_at", "monitor_id")
    assert actual_df.drop("checked_at").collect() == reference_lifecycle(events)


def test_rollbacks_are_logged_once_and_persist_after_later_registrations(
    spark, tmp_path
):
    events = [
        *(
            event(event_type, -9, "v1", revenue_r2=0.7)
            for event_type in ("retrain_completed", "model_promoted")
        ),
        *(
            event(event_type, -5, "v2", revenue_r2=0.8)
            for event_type in ("retrain_completed", "model_promoted")
        ),
        report(mape=80),
    ]
    input_dir = write_tables(tmp_path, monitoring_events=events)
    output_dir = tmp_path / "output"
    queries.model_rollback_job(spark, input_dir, str(output_dir), dry_run=True)
    assert not output_dir.exists()
    assert column(
        queries.model_rollback_job(spark, input_dir, str(output_dir)), "live_version"
    ) == ["v1"]
    output_paths = sorted(output_dir.rglob("*"))
    queries.model_rollback_job(spark, input_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == output_paths
    log_df = event_log.get_log_table(spark, str(output_dir)).read()
    assert log_df.filter("monitor_id > 5").select(
        "event_type", "model_version"
    ).collect() == [("model_rollback", "v1")]
    low_r2_df = table(
        spark,
        "monitoring_events",
        [event("retrain_completed", 1, "v3", revenue_r2=0.1)],
    )
    registry_df = registry.register_versions(
        low_r2_df, registry.get_registry_table(spark, f"{output_dir}/registry")
    )
    assert column(registry_df, "status", "model_version") == [
        "production",
        "archived",
        "registered",
    ]


def test_failed_drift_check_is_logged(spark, tmp_path):
    with pytest.raises(MissingTableError):
        forecast_drift.monitor_drift(Tables(spark, str(tmp_path)), str(tmp_path))
    log_df = read_table(
        spark, f"{tmp_path}/monitoring_events", schemas.MONITORING_EVENTS
    )
    assert column(log_df, "event_type") == ["monitor_error"]


def test_registry_upserts_and_archives_versions_idempotently(spark, tmp_path):
    def register(*runs: tuple[str, float]) -> list[str]:
        events = [
            event("retrain_completed", int(version[1]), version, revenue_r2=r2)
            for version, r2 in runs
        ]
        return get_statuses(
            registry.register_versions(
                table(spark, "monitoring_events", events), registry_table
            )
        )

    def get_statuses(df) -> list[str]:
        return column(df, "status", "model_version")

    registry_table = registry.get_registry_table(spark, str(tmp_path))
    assert register(("v1", 0.8), ("v2", 0.7)) == ["production", "registered"]
    assert register(("v3", 0.8)) == ["archived", "registered", "production"]
    assert column(
        registry.get_best_version(registry_table.read()), "model_version"
    ) == ["v3"]
    assert get_statuses(registry.promote_to_production(registry_table, "v1")) == [
        "production",
        "registered",
        "archived",
    ]
    snapshot_dir = registry_table.folder()
    assert register(("v3", 0.8)) == ["production", "registered", "archived"]
    assert registry_table.folder() == snapshot_dir
    assert register(("v4", 0.1)) == [
        "production",
        "registered",
        "archived",
        "registered",
    ]
    assert register(("v5", 0.9))[::4] == ["archived", "production"]
    with pytest.raises(LookupError):
        registry.promote_to_production(registry_table, "v9")


@pytest.mark.parametrize(
    ("pairs", "answer", "decision"),
    [
        (49, lambda primary: primary, "INSUFFICIENT_DATA"),
        (50, lambda primary: primary + 1, "PROMOTE_SHADOW"),
        (50, lambda primary: primary * 1.2, "EXTEND_TESTING"),
        (50, lambda primary: 450 - primary, "REJECT_SHADOW"),
    ],
)
def test_shadow_decisions_from_a_json_log(spark, tmp_path, pairs, answer, decision):
    records = [
        {"primary": {"revenue": value}, "shadow": {"revenue": answer(value)}}
        for value in range(100, 350, 5)
    ]
    lines = map(
        json.dumps, [*records[:pairs], {"primary": {"revenue": 1}, "shadow": None}]
    )
    (tmp_path / "answers.jsonl").write_text("\n".join(lines))
    result = queries.shadow_evaluation_job(
        spark, "", log=str(tmp_path / "answers.jsonl")
    ).first()
    assert (result.total_predictions, result.decision) == (pairs, decision)


def test_shadow_routing_depends_only_on_request_id(spark):
    requests_df = table(
        spark,
        "api_requests",
        [make_request("/api/predict")] * 2000 + [make_request("/api/ingest")],
    )
    routes = dict(shadow.route_requests(requests_df, percent=25).collect())
    assert len(routes) == 2000
    assert abs(sum(routes.values()) - 500) < 78
    assert (
        dict(
            shadow.route_requests(requests_df.limit(300).repartition(3), 25).collect()
        ).items()
        <= routes.items()
    )


def test_retrain_history_merges_both_schema_versions_and_leaves_missing_fields_null(
    spark, tmp_path
):
    legacy_run = {
        "run_id": "a",
        "timestamp": "2026-03-11T03:00:00",
        "new_r2": 0.5,
        "promoted": True,
    }
    current_run = {
        "run_id": "b",
        "timestamp": "2026-03-10T21:00:00Z",
        "decision": "REJECT",
        "quantity_r2": 0.4,
    }
    (tmp_path / "runs.json").write_text(json.dumps([current_run, legacy_run], indent=2))
    history_df = queries.retrain_history(
        spark, "", run_file=str(tmp_path / "runs.json")
    )
    actual_df = history_df.select(
        "run_time", "decision", "revenue_r2", "quantity_r2", "previous_revenue_r2"
    )
    assert [tuple(row.values()) for row in collect_records(actual_df, "run_time")] == [
        (NOW, "PROMOTE", 0.5, None, None),
        (at(hours=1), "REJECT", None, 0.4, 0.5),
    ]


def test_distribution_drift_flags_only_the_shifted_feature(spark):
    rows = [
        sale(event_time=at(days=days), unit_price=float(i + shift), units_sold=i % 5)
        for days, shift in [(-30, 0), (0, 50)]
        for i in range(100)
    ]
    drift_df = data_drift.compute_distribution_drift(
        table(spark, "sales_transactions", rows)
    )
    by_feature = {row["feature"]: row for row in collect_records(drift_df)}
    assert by_feature["unit_price"]["ks_statistic"] == pytest.approx(0.5)
    assert {
        name: (row["ks_drift"], row["psi_drift"]) for name, row in by_feature.items()
    } == {
        "unit_price": (True, True),
        "units_sold": (False, False),
        "revenue": (False, False),
        "temperature": (None, None),
    }
