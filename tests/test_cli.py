"""End-to-end CLI tests covering the project lifecycle."""

import json
import shlex
from pathlib import Path

import pytest

from curbcast import cli
from tests.support import data_dir, get_file_mtimes, collect_sorted_rows


@pytest.fixture
def run(spark, project, capsys):
    """Provide a CLI runner that returns parsed JSON output on success or stderr on failure."""

    def run_command(command):
        path_args = ["--project", project.root.path, "--data", data_dir("sf0.01")]
        exit_code = cli.main([*path_args, *shlex.split(command)], spark)
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out)

    return run_command


def test_workflow_from_raw_trips_to_champion_monitoring(run, project, tmp_path):
    assert "params.json does not exist" in run("train")
    run("init --history-start 2025-01-01 --training-cutoff 2025-01-26")
    assert run("bootstrap --months 2025-01")["statuses"] == {"2025-01": "prepared"}
    run("backfill --start 2025-01-01 --end 2025-01-10")
    resumed = run("backfill --start 2025-01-01 --end 2025-01-26")
    assert resumed["counts"] == {"skipped": 10, "prepared": 16}

    assert run("train")["registration"] == "registered"
    assert "has no champion" in run("replay-predictions --day 2025-01-27")
    assert run("promote --version 1") == run("model-info")
    assert "nothing for 2025-01-27" in run("replay-predictions --day 2025-01-27")
    replay = run("replay-day --day 2025-01-27")
    assert replay["feature_end"] == "2025-01-27T23:00:00"
    assert run("validate --start 2025-01-27 --end 2025-01-28")["counts"] == {
        "valid": 1,
        "missing": 1,
    }

    run("replay-predictions --day 2025-01-27")
    run("replay-predictions --day 2025-01-27")
    assert project.prediction_log.read().count() == 2 * replay["demand_rows"]
    summary = run("monitor --retrain")
    assert summary["evaluation_count"] == replay["demand_rows"]
    assert summary["retraining"]["status"] == "not_needed"
    assert "at least 1" in run("monitor --multiplier 0.5")
    assert run(f"score --from-tables --output {tmp_path}/answers")["counts"]["ok"] > 0

    stages = [
        project.replay_source,
        project.demand,
        project.snapshot("taxi_demand_2025-01-26"),
    ]
    mtimes_before = [get_file_mtimes(stage.location) for stage in stages]
    assert run("lifecycle")["model_version"] == "2"
    assert [get_file_mtimes(stage.location) for stage in stages] == mtimes_before

    run("promote --version 1")
    review = run("review --start 2025-01-27 --end 2025-01-27")
    assert (review["champion_version"], review["challenger_version"]) == ("1", "2")
    assert (
        review["row_count"] == replay["demand_rows"] and not review["challenger_better"]
    )
    assert run("model-info")["model_version"] == "1"


def test_workflow_from_csv_ingestion_to_custom_run_export(spark, run, tmp_path):
    (tmp_path / "feed").mkdir()
    for day in range(1, 11):
        records = [
            f"2025-02-{day:02d} {hour:02d}:30:00,1" for hour in range(0, 24, day)
        ]
        lines = ["tpep_pickup_datetime,PULocationID", *records]
        (tmp_path / "feed" / f"2025-02-{day:02d}.csv").write_text("\r\n".join(lines))
    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone\n1,Queens,Airport\n")

    zone_args = f"--zone-csv {tmp_path}/zones.csv --borough queens"
    assert run(f"{zone_args} csv-demand --files {tmp_path}/feed")["counts"] == {
        "prepared": 10
    }
    assert (
        run("build-features --start 2025-02-01 --end 2025-02-09")["status"] == "rebuilt"
    )
    assert run("append-features --start 2025-02-10")["written"] == ["2025-02-10"]
    snapshot = run("snapshot --cutoff 2025-02-10")
    assert (snapshot["row_count"], snapshot["target_sum"]) == (72, 9)

    train_args = (
        "--config-name tiny --max-iter 2 --max-leaf-nodes 2 --validation-days 1"
    )
    train_result = run(
        f"train --snapshot-name {snapshot['snapshot_name']} {train_args}"
    )
    run(f"chart-data --run-id {train_result['run_id']} --output {tmp_path}/charts")
    run(f"export --table runs --output {tmp_path}/runs --file-format json")
    run(f"export --table demand --output {tmp_path}/demand.csv")
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/runs"), "params.max_iter"
    ) == [(None,), (2,)]
    outputs = ("charts/hourly_totals.csv", "charts/residuals.csv", "demand.csv")
    row_counts = [
        spark.read.csv(f"{tmp_path}/{name}", header=True).count() for name in outputs
    ]
    assert row_counts == [24, 30, 240]


def test_builds_demand_from_source_folder(run, tmp_path):
    files = {
        "zones.csv": 'LocationID,Borough,Zone\n1,Manhattan,"Dock, ""North"""\n',
        "monthly/2025-02.csv": "fare,PULocationID,tpep_pickup_datetime\n9,1,2025-02-01 08:00:00\n",
        "monthly/2025-03.csv": "fare,pickup\n",
        "daily/2025-02-01/a.csv": "tpep_pickup_datetime,PULocationID\n2025-02-01 09:00:00,1\n",
        "daily/2025-02-02/a.csv": "tpep_pickup_datetime,PULocationID\n2025-02-03 00:00:00,1\n",
    }
    for name, content in files.items():
        (tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source" / name).write_text(content)
    command = f"file-demand --folder {tmp_path}/source --start 2025-02-01 --end"
    feeds = run(f"{command} 2025-02-03")
    assert feeds["monthly"]["counts"] == {"prepared": 3}
    assert list(feeds["daily"]["statuses"].values()) == [
        "prepared",
        "wrong_date",
        "missing",
    ]
    assert run(f"{command} 2025-02-01")["daily"]["counts"] == {"skipped": 1}
    assert "lacks the columns: PULocationID, tpep_pickup_datetime" in run(
        f"{command} 2025-03-01"
    )
    assert "monthly/2025-04.csv" in run(f"{command} 2025-04-01")


def test_report_and_stream_commands(spark, run, tmp_path):
    run(f"report --name top_pickup_zones --output {tmp_path}/top --file-format csv")
    assert spark.read.csv(f"{tmp_path}/top", header=True).count() == 10
    assert "top_pickup_zones" in run("report --name nonsense")
    assert Path(run("stream --job latest-predictions")["folder"], "latest").is_dir()
    assert "no streaming job" in run("stream --job nonsense")
    stream_result = run("stream-demand --start 2025-03-31 --end 2025-06-30 --close")
    assert stream_result["closed_until"] == "2025-07-01T00:00:00"
    run("init --history-start 2025-01-01 --training-cutoff 2025-01-26")
    assert run("superseded")["paths"] == []
    assert run("evaluate --from-tables") == run("evaluate --from-tables")
    superseded_paths = run("superseded")["paths"]
    assert superseded_paths and all(
        "/evaluations/" in path for path in superseded_paths
    )


def test_readme_commands_parse():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    lines = [line for line in readme.splitlines() if line.startswith("job ")]
    assert lines
    for line in lines:
        cli.build_parser().parse_args(shlex.split(line, comments=True)[1:])
