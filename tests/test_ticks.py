"""Tick decoding, publishing and the window stream against its batch replay."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwatch.operators import ticks as T
from barwatch.plans import tick_jobs
from barwatch.plans.tick_jobs import published_ticks
from barwatch.schemas import TICK_LOG
from barwatch.sources.tables import load_table
from barwatch.sources.topic import kafka_offsets, next_offsets, topic_stream, write_batches
from barwatch.streaming.publish import start_tick_publish
from barwatch.streaming.window_stats import current_state, emitted, start_window_stats
from frames import assert_frames_match


def _messages(spark, rows):
    """rows: (offset, broker time, value text or None)."""
    data = [("market-ticks", 0, off, ts, None, None if v is None else v.encode()) for off, ts, v in rows]
    return spark.createDataFrame(data, TICK_LOG)


def test_decode_odd_messages(spark):
    t = dt.datetime(2024, 1, 1, 9, 30)
    rows = [
        (1, t, "{bad"),
        (2, t, '{"ticker":"A","close":1,"volume":1.5}'),
        (3, t, '{"ticker":"A","close":NaN,"x":1,"timestamp":"2024-01-01T09:30:00"}'),
        (4, t, '{"ticker":"A","timestamp":"2024-03-08 09:30:00-05:00"}'),
        (5, t, '{"ticker":"A","timestamp":"junk"}'),
        (6, t, '{"ticker":"A","timestamp":"2024-01-01"}'),
        (7, t, '{"ticker":"A","timestamp":"2024-01-01T09:30:00.123456"}'),
        (8, t, '{"ticker":"A","close":1} junk'),
        (9, t, "{'ticker':'A','close':1}"),
        (10, t, '{"ticker":5,"close":1}'),
        (11, t, '{"ticker":"A"},{"ticker":"B"}'),
        (12, t, None),
    ]
    got = {r.offset: r for r in T.tick_decode(_messages(spark, rows)).collect()}
    assert got[1].ticker is None and got[1].close is None
    assert got[2].close == 1.0 and got[2].volume is None
    assert got[3].close != got[3].close and got[3].event_time == dt.datetime(2024, 1, 1, 9, 30)
    assert got[4].event_time == dt.datetime(2024, 3, 8, 14, 30)
    assert got[5].event_time is None and got[6].event_time is None
    assert all(got[i].ticker is None and got[i].close is None for i in (8, 9, 11, 12))
    assert got[10].ticker is None and got[10].close == 1.0
    assert got[7].event_time == dt.datetime(2024, 1, 1, 9, 30, 0, 123456)


def test_a_filter_on_the_event_time_parses_a_message_once(spark, capsys):
    T.tick_decode(_messages(spark, [(1, dt.datetime(2024, 1, 1), "{}")])).where("event_time IS NOT NULL").explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("from_json") == 1


def test_tick_build_round_trip(spark):
    bars = spark.createDataFrame(
        [("A", dt.datetime(2026, 2, 27, 14, 31), 1.23456, float("nan"), 1.0, 2.00005, 1200)],
        "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint",
    )
    value = T.tick_build(bars).first().value
    tick = json.loads(bytes(value).decode("utf-8"))
    assert list(tick) == ["ticker", "timestamp", "open", "high", "low", "close", "volume"]
    assert tick == {"ticker": "A", "timestamp": "2026-02-27T14:31:00", "open": 1.2346, "high": None, "low": 1.0, "close": 2.0001, "volume": 1200}


def test_publish_only_newer_bars(spark):
    f = dt.datetime(2026, 2, 27, 14, 31, 5)
    rows = [
        ("A", "1m", dt.datetime(2026, 2, 27, 14, 30), 1.0, 1.0, 1.0, 1.0, 10, f),
        ("A", "1m", dt.datetime(2026, 2, 27, 14, 30), 1.0, 1.0, 1.0, 1.5, 10, f + dt.timedelta(minutes=1)),
        ("A", "1m", dt.datetime(2026, 2, 27, 14, 31), 1.0, 1.0, 1.0, 2.0, 10, f + dt.timedelta(minutes=2)),
        ("A", "1m", dt.datetime(2026, 2, 27, 14, 29), 1.0, 1.0, 1.0, 3.0, 10, f + dt.timedelta(minutes=3)),
    ]
    bars = spark.createDataFrame(rows, "ticker string, interval string, ts timestamp, open double, high double, low double, close double, volume bigint, fetched_at timestamp")
    got = sorted(r.ts for r in published_ticks(bars).collect())
    assert got == [dt.datetime(2026, 2, 27, 14, 30), dt.datetime(2026, 2, 27, 14, 31)]


def test_publish_stream_equals_replay_and_repeats_nothing(spark, tmp_path):
    start = dt.datetime(2026, 2, 27, 14, 30)
    minute = dt.timedelta(minutes=1)
    # Minute of the bar and of its fetch, for each arriving file: some bars come again, late or revised.
    files = [[(0, 1), (1, 2), (1, 3)], [(0, 4), (3, 4), (2, 5)], [(3, 6), (4, 6), (5, 7)]]
    schema = "ticker string, interval string, ts timestamp, open double, high double, low double, close double, volume bigint, fetched_at timestamp"
    inbox, base = tmp_path / "in", str(tmp_path / "out")
    for i, file in enumerate(files):
        rows = [(t, "1m", start + m * minute, 1.0, 1.0, 1.0, float(f), None, start + f * minute) for m, f in file for t in ("A", "B", None)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(inbox / f"{i}"))
        for _ in range(2):
            stream = spark.readStream.schema(schema).parquet(str(inbox / "*"))
            start_tick_publish(stream, base, available_now=True).awaitTermination()
    sent = spark.read.parquet(f"{base}/messages")
    expected = published_ticks(spark.read.schema(schema).parquet(str(inbox / "*")))
    assert sent.count() == expected.count() == 15
    assert sent.exceptAll(expected).count() == 0


# The late-data script: one micro-batch per broker minute, one ticker.
SCRIPT = [
    [("09:30:00", 10.0), ("09:31:00", 12.0), ("09:35:00", 20.0)],
    [("09:36:30", 22.0)],
    [("09:30:30", 14.0)],
    [("09:38:00", 24.0)],
    [("09:38:30", 26.0)],
    [("09:32:00", 99.0)],
]


def _script_rows():
    rows, off = [], 0
    for b, ticks in enumerate(SCRIPT):
        broker = dt.datetime(2024, 1, 2, 10, b, 0)
        for t, close in ticks:
            off += 1
            value = json.dumps({"ticker": "A", "timestamp": f"2024-01-02T{t}", "close": close, "volume": 1})
            rows.append((off, broker + dt.timedelta(seconds=off), value, b))
    return rows


def test_replay_matches_late_data_script(spark):
    msgs = _messages(spark, [(o, ts, v) for o, ts, v, _ in _script_rows()])
    replayed = T.replay_with_watermarks(T.tick_decode(msgs, keep=["partition", "offset", "ts"]))
    late = {r.offset: r.late for r in replayed.collect()}
    assert [o for o, is_late in late.items() if is_late] == [8]
    stats = T.window_stats_columns(T.window_aggregates(replayed.where(~F.col("late"))))
    got = {r.window_start.strftime("%H:%M"): (r.rolling_avg_close, r.volatility) for r in stats.collect()}
    assert got["09:30"] == pytest.approx((12.0, 2.0))
    assert got["09:35"][0] == pytest.approx(23.0) and got["09:35"][1] == pytest.approx(2.581989, abs=1e-6)


def test_stream_equals_replay_and_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="barwatch-window-")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    rows = _script_rows()
    source = spark.readStream.schema(TICK_LOG).option("maxFilesPerTrigger", "1").parquet(inbox)
    query = None
    for b in range(len(SCRIPT)):
        part = [(o, ts, v) for o, ts, v, batch in rows if batch == b]
        _messages(spark, part).coalesce(1).write.parquet(os.path.join(inbox, f"b{b:03d}"))
        if b == 3 and query is not None:
            query.stop()
            query = None
        if query is None:
            source = spark.readStream.schema(TICK_LOG).option("maxFilesPerTrigger", "1").parquet(os.path.join(inbox, "*"))
            query = start_window_stats(spark, source, base, console=False)
        query.processAllAvailable()
    query.stop()
    state = {r.window_start.strftime("%H:%M"): (r.rolling_avg_close, r.volatility) for r in current_state(spark, base).collect()}
    assert state["09:30"] == pytest.approx((12.0, 2.0))
    assert state["09:35"][0] == pytest.approx(23.0)


def test_window_streams_return_what_they_emit(spark, small_dir):
    replayed = T.replay_with_watermarks(T.tick_decode(load_table(spark, small_dir, "tick_log"), keep=["ts"]))
    expected = T.window_stats_columns(T.window_aggregates(replayed.where(~F.col("late")))).toPandas()
    key = ["window_start", "ticker"]
    assert_frames_match(tick_jobs.stream_window_stats(spark, small_dir), expected, key)
    closed = replayed.agg(F.max("event_time")).toPandas().iloc[0, 0] - pd.Timedelta("2min")
    assert_frames_match(tick_jobs.window_stats_append(spark, small_dir), expected[expected["window_end"] <= closed], key)


@pytest.mark.parametrize("mode", ["update", "append"])
def test_late_ticks_do_not_multiply_the_micro_batches(spark, tmp_path, mode):
    start, rows = dt.datetime(2024, 1, 2, 10), []
    for minute in range(60):
        now = start + dt.timedelta(minutes=minute)
        # Every other minute also brings a tick for a window that has closed, and every other one a message without a time.
        for event in [now, now - dt.timedelta(minutes=20) if minute % 2 else None]:
            value = json.dumps({"ticker": "A", "timestamp": event and event.isoformat(), "close": float(minute)})
            rows.append((len(rows), now + dt.timedelta(seconds=1), value))
    _messages(spark, rows).write.parquet(str(tmp_path / "tick_log.parquet"))
    replayed = T.replay_with_watermarks(T.tick_decode(load_table(spark, str(tmp_path), "tick_log"), keep=["ts"]))
    assert replayed.where("late").count() == 30
    expected = T.window_stats_columns(T.window_aggregates(replayed.where(~F.col("late")))).toPandas()
    if mode == "append":
        expected = expected[expected["window_end"] <= pd.Timestamp("2024-01-02T10:57")]
    base = tick_jobs._stream_windows(spark, str(tmp_path), mode, console=False)
    assert len(os.listdir(f"{base}/updates")) <= 4
    assert spark.read.parquet(f"{base}/topic").count() == len(rows)
    result = current_state(spark, base) if mode == "update" else emitted(spark, base).drop("batch", "batch_id")
    assert_frames_match(result, expected, ["window_start", "ticker"])


def test_small_micro_batches_give_every_tick_the_verdict_of_its_minute(spark, small_dir):
    log = load_table(spark, small_dir, "tick_log")
    dealt = tick_jobs._micro_batches(log, 100)
    assert dealt.count() == log.count()
    ticks = T.tick_decode(dealt, keep=["since", "partition", "offset"]).where("event_time IS NOT NULL").toPandas()
    late = T.replay_with_watermarks(T.tick_decode(log, keep=["ts", "partition", "offset"])).select("partition", "offset", "late").distinct()
    seen = ticks.groupby("since")["event_time"].max().cummax().shift() - pd.Timedelta("2min")
    dropped = ticks["event_time"].dt.floor("5min") + pd.Timedelta("5min") <= ticks["since"].map(seen)
    assert len(seen) > 5
    assert set(zip(ticks["partition"][dropped], ticks["offset"][dropped])) == {(r[0], r[1]) for r in late.where("late").collect()}


@pytest.mark.parametrize("mode", ["update", "append"])
def test_a_restarted_window_stream_neither_recounts_nor_repeats(spark, tmp_path, mode):
    base = str(tmp_path)
    rows = [(o, ts, v, b) for o, ts, v, b in _script_rows()]
    log = _messages(spark, [r[:3] for r in rows]).join(spark.createDataFrame([(r[0], r[3]) for r in rows], "offset long, since int"), "offset")
    write_batches(log, f"{base}/topic", "since")
    stream = lambda: topic_stream(spark, f"{base}/topic", max_files=1)
    first = start_window_stats(spark, stream(), base, mode, console=False)
    while not (first.lastProgress and first.lastProgress["batchId"] >= 2):
        first.awaitTermination(0.05)
    first.stop()
    for _ in range(2):
        start_window_stats(spark, stream(), base, mode, console=False, trigger={"availableNow": True}).awaitTermination()
    got = [(r.window_start.strftime("%H:%M"), round(r.rolling_avg_close, 6)) for r in emitted(spark, base).collect()]
    if mode == "append":
        assert got == [("09:30", 12.0)]
    else:
        state = {r.window_start.strftime("%H:%M"): r.rolling_avg_close for r in current_state(spark, base).collect()}
        assert state == pytest.approx({"09:30": 12.0, "09:35": 23.0})
        assert len(got) == len(set(got))


def test_a_topic_stream_resumes_by_offset(spark, tmp_path):
    path = str(tmp_path / "topic")
    message = lambda p, o: ("t", p, o, dt.datetime(2024, 1, 2), None, b"{}")
    spark.createDataFrame([message(0, 0), message(0, 1), message(1, 5)], TICK_LOG).write.parquet(path)
    reached = next_offsets(spark.read.parquet(path))
    assert reached == {0: 2, 1: 6}
    spark.createDataFrame([message(0, 2), message(1, 6), message(2, 0)], TICK_LOG).write.mode("append").parquet(path)

    def read(name, starting):
        out = str(tmp_path / name)
        writer = topic_stream(spark, path, starting).writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
        writer.trigger(availableNow=True).start(f"{out}/rows").awaitTermination()
        return sorted((r.partition, r.offset) for r in spark.read.parquet(f"{out}/rows").collect())

    assert read("all", "earliest") == [(0, 0), (0, 1), (0, 2), (1, 5), (1, 6), (2, 0)]
    assert read("rest", reached) == [(0, 2), (1, 6), (2, 0)]
    assert kafka_offsets("t", reached) == '{"t": {"0": 2, "1": 6}}'
    with pytest.raises(ValueError):
        topic_stream(spark, path, "latest")
