"""Tests for the command-line interface."""

from datetime import date

from tests.feed_lines import write_feed_csv
from tillhouse import Warehouse
from tillhouse.cli import main
from tillhouse.plans.audit import count_rows_by_layer
from tillhouse.sources.feeds import OFFLINE, ONLINE


def test_load_command_reports_missing_feed(spark, tmp_path, capsys):
    missing_path = str(tmp_path / "missing")
    assert (
        main(
            [
                "load",
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--offline",
                missing_path,
                "--online",
                missing_path,
            ]
        )
        == 1
    )
    assert "PATH_NOT_FOUND" in capsys.readouterr().err
    assert main(["status", "--warehouse", str(tmp_path / "warehouse")]) == 0
    assert f"{missing_path}. SQLSTATE" in capsys.readouterr().out


def test_refresh_loads_single_layer_only_after_its_dependencies(
    spark, tmp_path, capsys
):
    def run_cli(*command):
        return main(
            [
                *command,
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--run-date",
                "2024-04-01",
            ]
        )

    def run_and_count_rows(*command):
        assert run_cli(*command) == 0
        counts_df = count_rows_by_layer(Warehouse(spark, str(tmp_path / "warehouse")))
        return {
            layer: row_count for layer, row_count in counts_df.collect() if row_count
        }

    def capture_refresh_error(layer):
        paths_before = set((tmp_path / "warehouse").rglob("*"))
        assert (
            run_cli("refresh", layer) == 1
            and set((tmp_path / "warehouse").rglob("*")) == paths_before
        )
        return capsys.readouterr().err

    offline_path = write_feed_csv(
        tmp_path, OFFLINE, date(2024, 4, 1), [{}, {"sale_date": "2021-01-05"}]
    )
    feed_args = (
        "--offline",
        offline_path,
        "--online",
        write_feed_csv(tmp_path, ONLINE, date(2024, 4, 1), []),
    )
    assert run_and_count_rows("stage", *feed_args) == {"staging": 2}
    assert "refresh maps, entities first" in capture_refresh_error("sales")
    assert run_cli("refresh", "maps") == run_cli("refresh", "entities") == 0
    expected_counts = {"staging": 2, "maps": 12, "entities": 16, "sales": 2}
    assert run_and_count_rows("refresh", "sales") == expected_counts
    assert "refresh dimensions first" in capture_refresh_error("fact")
    assert run_cli("refresh", "dimensions") == 0
    assert run_and_count_rows("refresh", "fact") == expected_counts | {
        "dimensions": 8,
        "fact": 1,
    }
    assert run_and_count_rows(
        "refresh", "fact", "--months-back", "38"
    ) == expected_counts | {"dimensions": 8, "fact": 2}

    write_feed_csv(tmp_path, OFFLINE, date(2024, 4, 2), [{"sale_date": "2024-03-06"}])
    assert run_cli(
        "stage", *feed_args
    ) == 0 and "refresh maps, entities first" in capture_refresh_error("sales")


def test_profile_command_writes_findings_for_each_quality_check(
    spark, tmp_path, capsys
):
    offline_path = write_feed_csv(
        tmp_path, OFFLINE, date(2024, 4, 1), [{"quantity": "two"}]
    )
    online_path = write_feed_csv(tmp_path, ONLINE, date(2024, 4, 1), [{}])
    assert (
        main(
            [
                "profile",
                "--offline",
                offline_path,
                "--online",
                online_path,
                "--findings",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        capsys.readouterr().out.count("screen_")
        == len(list((tmp_path / "out").iterdir()))
        == 6
    )
    (finding,) = (
        spark.read.parquet(str(tmp_path / "out" / "screen_types"))
        .filter("invalid_count > 0")
        .collect()
    )
    assert (finding.feed, finding.column_name, finding.least_invalid) == (
        "offline",
        "quantity",
        "two",
    )


def test_job_command_writes_result(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "nulls")
    assert (
        main(
            [
                "job",
                "quality.screen_nulls",
                "--tables",
                data_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 88
