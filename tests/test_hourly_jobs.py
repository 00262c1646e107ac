"""Failures of the hourly job."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from barwatch.plans import hourly_jobs as J


def _failing(monkeypatch, error):
    calls = []

    def fail(*args):
        calls.append(args)
        raise error

    monkeypatch.setattr(J, "_detect_run_once", fail)
    return calls


def test_code_errors_reach_the_caller(spark, small_dir, monkeypatch):
    calls = _failing(monkeypatch, ValueError("made up for this test"))
    with pytest.raises(ValueError):
        J.hourly_detect_run(spark, small_dir)
    assert len(calls) == 1


def test_a_job_that_spark_cannot_finish_is_tried_again_then_recorded(spark, small_dir, monkeypatch):
    calls = _failing(monkeypatch, SparkRuntimeException("made up for this test"))
    runs = J.hourly_detect_run(spark, small_dir)
    assert len(calls) == 2
    assert [r.status for r in runs.select("status").distinct().collect()] == ["failed"]


def test_fetched_records_keep_nulls(spark, odd_dir, tmp_path):
    records = J.hourly_fetch_records(spark, odd_dir, output=str(tmp_path / "raw"))
    stored = spark.read.text(str(tmp_path / "raw")).first()[0]
    assert stored.count('"close":') == stored.count('"volume":') == records.count()


def test_fetched_records_are_written_one_by_one_as_an_array(spark, small_dir, tmp_path):
    records = J.hourly_fetch_records(spark, small_dir, output=str(tmp_path / "raw"))
    stored = json.loads(spark.read.text(str(tmp_path / "raw"), wholetext=True).first()[0])
    key = lambda r: (r["ticker"], r["datetime"])
    assert sorted(stored, key=key) == sorted((r.asDict() for r in records.collect()), key=key)
    pieces = spark.read.text(str(tmp_path / "raw"), lineSep="} ")
    assert pieces.count() == len(stored) + 1
    J.hourly_fetch_records(spark, small_dir, run_time=datetime(1990, 1, 1), output=str(tmp_path / "none"))
    assert json.loads(spark.read.text(str(tmp_path / "none")).first()[0]) == []


def test_a_saved_report_is_read_back_and_not_computed_again(spark, small_dir, tmp_path, capsys):
    reports = J.hourly_save_report(spark, small_dir, str(tmp_path))
    written = spark.read.json(str(tmp_path / "reports"))
    capsys.readouterr()
    reports.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "Eval" not in plan
    totals = lambda df: sorted((r.file_id, r.total_data_points, r.anomalies_detected) for r in df.collect())
    assert totals(reports) == totals(written) != []
