from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from minutebook.cli import main
from minutebook.plans.catalog import discover_jobs
from minutebook.plans.sql import list_sql_jobs
from tests.rows import message, payload, request, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_documented_and_listed(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )
    assert set(list_sql_jobs()) <= set(discover_jobs())


def test_job_accepts_parameters_as_cli_options(awkward_dir, tmp_path):
    options = [
        "--now",
        "2026-03-02T11:00Z",
        "--limit",
        "3",
        "--save",
        str(tmp_path / "out"),
    ]
    assert main(["job", "recent_minutes", awkward_dir, *options]) == 0
    assert pq.read_table(tmp_path / "out")["rank"].to_pylist() == [1, 2, 3]


def test_ingest_and_service_commands_report_counters(tmp_path, capsys):
    write_tables(
        tmp_path,
        ingest_requests=[
            request(1, [{"eventId": "a", "type": "view"}] * 2),
            request(2, []),
        ],
    )
    requests_path = str(tmp_path / "ingest_requests.parquet")
    main(["ingest", requests_path, str(tmp_path / "log")])
    assert json.loads(capsys.readouterr().out) == {
        "events_ingested": 2,
        "requests_rejected": 1,
    }

    (tmp_path / "settings.json").write_text(
        json.dumps({"requests": requests_path, "root": str(tmp_path / "service")})
    )
    main(["service", str(tmp_path / "settings.json")])
    assert (
        json.loads(capsys.readouterr().out).items()
        >= {"events_processed": 1, "events_duplicate": 1}.items()
    )

    def run_report(name: str) -> str:
        main(
            [
                "report",
                name,
                str(tmp_path / "settings.json"),
                "--now",
                "2026-03-02T10:05",
            ]
        )
        return capsys.readouterr().out

    assert json.loads(run_report("snapshot"))["totals"] == {
        "events": 1,
        "value": 1.0,
        "buckets": 1,
    }
    assert json.loads(run_report("trend"))["event_count"] == 1
    assert run_report(
        "lag"
    ) == "0\n" and "minutebook_events_duplicate_total 1\n" in run_report("metrics")


def test_store_queries_return_all_rows_and_redrive_reports_outcomes(tmp_path, capsys):
    messages = [
        message(offset, payload(str(offset), type=f"t{offset}")) for offset in range(99)
    ] + [message(99, "{")]
    write_tables(
        tmp_path,
        log_messages=messages,
        dead_letter_fixes=[message(99, payload("x"), fix_id=1)],
    )
    store_path = str(tmp_path / "store")
    main(["count", str(tmp_path / "log_messages.parquet"), store_path])
    main(["redrive", str(tmp_path / "dead_letter_fixes.parquet"), store_path])
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"counted": 1}
    main(["store", "timeseries", store_path, "--now", "2026-03-02T10:30"])
    assert len(capsys.readouterr().out.splitlines()) == 100
    main(
        ["store", "top", store_path, "--limit", "500", "--save", str(tmp_path / "top")]
    )
    assert len(pq.read_table(tmp_path / "top")) == 100


def test_store_query_and_maintenance_commands_work_after_count(tmp_path, capsys):
    write_tables(tmp_path, log_messages=[message(0, payload("a", value=4.25))])
    store_path = str(tmp_path / "store")
    main(
        [
            "count",
            str(tmp_path / "log_messages.parquet"),
            store_path,
            "--gauge",
            str(tmp_path / "gauge"),
        ]
    )
    reading_paths = sorted((tmp_path / "gauge" / "readings").rglob("*.json"))
    assert [
        json.loads(path.read_text())["backlog"]
        for path in (reading_paths[0], reading_paths[-1])
    ] == [1, 0]
    for action in ("compact", "expire", "audit"):
        main(["store", action, store_path])
    for action in ("totals", "top", "timeseries"):
        capsys.readouterr()
        main(["store", action, store_path, "--now", "2026-03-02T10:30"])
        assert "4.25" in capsys.readouterr().out
    main(["store", "reset", store_path])
    main(["store", "totals", store_path])
    assert "4.25" not in capsys.readouterr().out
    main(["store", "unused", store_path])
    assert "table=rollups/day=2026-03-02" in capsys.readouterr().out
    main(["count", str(tmp_path / "log_messages.parquet"), store_path])
    assert json.loads(capsys.readouterr().out)["claims"] == 1
