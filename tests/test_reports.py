"""Tests for the three file-based reporting jobs, through the library API and the CLI."""

import json

import pytest
from pytest import approx

from ratecraft import cli
from ratecraft.errors import DataQualityError
from ratecraft.jobs.reporting import (
    report_errors,
    report_recommendations,
    report_statistics,
)
from ratecraft.sources.stores import read_published
from tests.support import (
    TINY_TEST,
    TINY_TRAIN,
    collect_sorted_rows,
    to_tsv_lines,
    write_lines,
)

PERSONAL_LINES = ['10,Dix "é",', "20,Twenty,4", "30,Thirty", "40,Forty,2", "99,Unseen,"]


@pytest.fixture
def files(tmp_path):
    """Write the input files and return their paths. The malformed line is synthetic test data."""
    contents = {
        "train": to_tsv_lines(TINY_TRAIN),
        "test": to_tsv_lines(TINY_TEST),
        "broken": [*to_tsv_lines(TINY_TRAIN), "1\tten\t5"],
        "cold": to_tsv_lines([*TINY_TEST, (9, 10, 4.0)]),
        "personal": PERSONAL_LINES,
        "unrated": ["10,Ten,"],
    }
    return {
        name: write_lines(tmp_path / "in put" / name, lines)
        for name, lines in contents.items()
    }


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_statistics_report(command, files, tmp_path):
    report = tmp_path / "new" / "report.json"
    command("statistics", "--data", files["test"], "--json", report)
    validation_args = ["--data-lines", 10, "--strict"]
    command("statistics", "--data", files["train"], "--json", report, *validation_args)
    assert json.loads(report.read_text()) == {
        "Q3.1.1": {"GlobalAverageRating": 3.2},
        "Q3.1.2": {
            "UsersAverageRating": {"min": 2.0, "max": 4.0, "average": 3.125},
            "AllUsersCloseToGlobalAverageRating": False,
            "RatioUsersCloseToGlobalAverageRating": 0.5,
        },
        "Q3.1.3": {
            "ItemsAverageRating": {"min": 1.5, "max": 5.0, "average": 3.125},
            "AllItemsCloseToGlobalAverageRating": False,
            "RatioItemsCloseToGlobalAverageRating": 0.25,
        },
    }
    assert report.read_text().startswith('{\n  "Q3.1.1"')


def test_close_to_global_flag_uses_individual_ratings(command, files, tmp_path):
    report = tmp_path / "report.json"
    command("statistics", "--data", files["train"], "--json", report, "--threshold", 2)
    assert (
        json.loads(report.read_text())["Q3.1.2"]["AllUsersCloseToGlobalAverageRating"]
        is False
    )


def test_error_report_quarantines_invalid_lines_and_cold_start_users(
    spark, command, files, tmp_path
):
    report = tmp_path / "report.json"
    rejects_dir = tmp_path / "rejects"
    args = ["--train", files["broken"], "--test", files["cold"]]
    command("evaluate", *args, "--json", report, "--rejects", rejects_dir)
    assert json.loads(report.read_text()) == {
        "Q3.1.4": {
            "MaeGlobalMethod": approx(0.92),
            "MaePerUserMethod": approx(1.1),
            "MaePerItemMethod": approx(1.34),
            "MaeBaselineMethod": approx(0.903333),
            "MaeSmoothedMethod": approx(0.900770),
        }
    }
    ((file, reason, line),) = read_published(
        spark, f"{rejects_dir}/train_lines"
    ).collect()
    assert (file.endswith("/broken"), reason, line) == (True, "item", "1\tten\t5")
    assert collect_sorted_rows(
        read_published(spark, f"{rejects_dir}/cold_user_rows")
    ) == [(9, 10, 4.0)]


def test_timed_runs_add_durations_to_report(command, files, tmp_path):
    report = tmp_path / "report.json"
    args = ["--train", files["train"], "--test", files["test"]]
    command("evaluate", *args, "--json", report, "--timed-runs", 2)
    section = json.loads(report.read_text())["Q3.1.5"]
    baseline_timing, global_timing = (
        section[f"DurationInMicrosecFor{name}Method"] for name in ("Baseline", "Global")
    )
    assert baseline_timing["stddev"] == approx(
        (baseline_timing["max"] - baseline_timing["min"]) / 2
    )
    ratio = section["RatioBetweenBaselineMethodAndGlobalMethod"]
    assert ratio == approx(baseline_timing["average"] / global_timing["average"])


def test_recommendation_report(command, files, tmp_path):
    report = tmp_path / "report.json"
    args = ["--data", files["train"], "--json", report, "--personal"]
    command("recommend", *args, files["personal"], "--top", 2)
    expected = [[10, 'Dix "é"', 5.0], [99, "Unseen", approx(19 / 6)]]
    assert json.loads(report.read_text(encoding="utf-8")) == {"Q4.1.1": expected}
    command("recommend", *args, files["unrated"])
    assert json.loads(report.read_text()) == {"Q4.1.1": []}


@pytest.mark.parametrize(
    ("job", "inputs", "counts", "message"),
    [
        (report_statistics, ["broken"], {}, "1 invalid line"),
        (
            report_statistics,
            ["train"],
            {"expected_lines": 11},
            "10 lines instead of 11",
        ),
        (report_errors, ["train", "broken"], {}, "1 invalid line"),
        (report_errors, ["train", "test"], {"expected_train_lines": 0}, "instead of 0"),
        (report_errors, ["train", "test"], {"expected_test_lines": 4}, "instead of 4"),
        (report_errors, ["train", "cold"], {}, "user 9"),
        (report_recommendations, ["train", "train"], {}, "10 invalid lines"),
        (report_recommendations, ["train", "unrated"], {}, "no rated movie"),
        (
            report_recommendations,
            ["train", "personal"],
            {"expected_rating_lines": 3},
            "of 3",
        ),
        (
            report_recommendations,
            ["train", "personal"],
            {"expected_personal_lines": 6},
            "of 6",
        ),
    ],
)
def test_strict_mode_raises_and_preserves_previous_report(
    spark, files, tmp_path, job, inputs, counts, message
):
    report = tmp_path / "report.json"
    report.write_text("earlier")
    with pytest.raises(DataQualityError, match=message):
        job(
            spark, *(files[name] for name in inputs), str(report), strict=True, **counts
        )
    assert report.read_text() == "earlier"


def test_line_count_mismatch_is_only_logged_in_non_strict_mode(spark, files, caplog):
    assert report_statistics(spark, files["train"], expected_lines=3).count() == 2
    assert "10 lines instead of 3" in caplog.text


def test_cli_exits_with_error_message_on_strict_failure(command, files):
    with pytest.raises(SystemExit, match="invalid line"):
        command("statistics", "--data", files["broken"], "--strict")


def test_queries_can_be_listed_and_run(spark, command, data_dir, tmp_path, capsys):
    command("list")
    assert "check_row_count" in capsys.readouterr().out
    command("query", "global_mean", data_dir, "--output", tmp_path)
    assert 1 < read_published(spark, str(tmp_path)).first().global_mean < 5
