import pytest

from brandtally.cli import main


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    common_args = [
        f"--tables={data_dir / 'sf0.001'}",
        f"--warehouse={tmp_path_factory.mktemp('warehouse')}",
        "--today=2025-03-30",
        "--catalog=brandtally.queries.agency:CATALOG",
    ]
    assert main([*common_args, "init"]) == 0
    return lambda command: main([*common_args, *command.split()])


@pytest.mark.parametrize(
    ("command", "status", "printed"),
    [
        ("init", 2, "already holds facts"),
        ("sync youtube mailer", 0, "mailer 2025-02-28 to 2025-03-30: success"),
        ("sync youtube --window-days 5", 1, "no complete load"),
        (
            "sync youtube --windows youtube=2",
            0,
            "youtube 2025-03-28 to 2025-03-30: success",
        ),
        ("sync gsc --reports channels", 2, "unknown report"),
        ("backfill youtube --from 2024-04-01 --to 2024-06-29", 0, "success"),
        (
            "query source clicks ctr --brand cycles --compare prev_week",
            0,
            "ctr_change_pct",
        ),
        (
            "query date clicks --filters source=gsc --export search.json",
            0,
            "partial sums",
        ),
        ("export grand_total", 0, "grand_total.csv"),
        ("export mistyped", 1, "unknown fields"),
        ("status", 0, "affiliates"),
        ("status --accounts", 0, "gap_days"),
        ("validate --tolerance 9", 0, "no breakdown exceeds"),
        ("gaps", 1, "first_missing"),
        ("fields ga4 channels", 0, "sessionDefaultChannelGroup"),
        ("job", 0, "device_mix: Every account's"),
        ("--today 2024-06-15 job aggregate_totals", 0, "2024-06-15"),
        ("job unheard_of", 2, "unknown job"),
        ("job forecast_daily_sessions", 0, "baseline_error"),
        ("job score_branded_queries", 0, "held_out_auc"),
        ("funnel page_view=/products/ purchase --account 310000001", 0, "2. purchase"),
        ("funnel page_view purchase --brand nonesuch", 2, "310000001\t"),
        ("collect", 0, ""),
        ("web sessions users --by device --account 310000001", 0, "mobile"),
        ("failures", 0, "no call failed"),
        (
            "sync gsc --reports queries --on-failure spare",
            1,
            "call(s) for queries failed",
        ),
        ("failures", 1, "page_no"),
        ("heal gsc", 1, "rows, "),
        ("reports youtube", 0, "watch_minutes"),
        ("onboard", 0, "2025-01-01 to 2025-03-30: success"),
        ("repair", 1, "overflow bucket"),
    ],
)
def test_commands(run, capsys, command, status, printed):
    assert run(command) == status
    assert printed in "".join(capsys.readouterr())
