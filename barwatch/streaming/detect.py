"""Scoring bars as they arrive on a stream, in whatever order they come.

The stream keeps, per ticker, the last bars that features look back on: as many as
the longest frame, and the last known close if it is older. Bars that follow them in
time are scored from that state and their own micro-batch alone. A bar that is late
or revised changes the features of its own time and later ones, so its ticker is
scored again from there on, from the stored bars. A batch writes to folders of its
own, so one that runs again after a failure replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barwatch.functions.numeric import nan_to_null
from barwatch.models.forest import ForestModel, score_column, verdict_columns
from barwatch.operators import features as FE

VERDICTS = (
    "ticker string, ts timestamp, close double, volume bigint, rolling_avg_close double, volatility double, "
    "pct_change double, volume_zscore double, anomaly_score double, anomaly int, is_anomaly boolean"
)
VERDICT_COLUMNS = [column.split()[0] for column in VERDICTS.split(", ")]
#: Bars before a new one that its features look at.
LOOK_BACK = FE.VOLUME_WINDOW - 1

_BAR = ["at", "fetched", "close", "volume"]
_STATE = "at array<long>, fetched array<long>, close array<double>, volume array<double>"
_ARRIVED = "ticker string, at long, fetched long, close double, volume double, role string"


def remembered(bars: pd.DataFrame) -> pd.DataFrame:
    """The bars, given in time order, that later ones look back on."""
    before, last = bars.iloc[:-LOOK_BACK], bars.iloc[-LOOK_BACK:]
    return pd.concat([before[before["close"].notna()].iloc[-1:], last])


def _with_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The ticker's new bars, with the remembered ones before them or marked as late."""
    new = pd.concat(list(batches))[["ticker", *_BAR]]
    kept = pd.DataFrame(dict(zip(_BAR, map(list, state.get))) if state.exists else {c: [] for c in _BAR})
    kept = kept.astype({"at": "int64", "fetched": "int64", "close": "float64", "volume": "float64"}).assign(ticker=key[0])
    late = len(kept) > 0 and new["at"].min() <= kept["at"].max()
    both = pd.concat([kept, new]) if len(kept) else new
    both = both.sort_values(["at", "fetched"]).drop_duplicates("at", keep="last")
    state.update(tuple(remembered(both)[c].tolist() for c in _BAR))
    yield new.assign(role="late" if late else "new")
    if not late and len(kept):
        yield kept.assign(role="known")


def _features(bars: DataFrame) -> DataFrame:
    """Lenient features over the current version of each bar."""
    current = bars.groupBy("ticker", "at").agg(F.max_by(F.struct("close", "volume", "role"), "fetched").alias("bar"))
    return FE.with_lenient_features(current.select("ticker", "at", "bar.*"), ("ticker",), ("at",))


def _score_batch(model: ForestModel, base: str):
    def run(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{base}/bars/batch={batch_id}")
        batch = spark.read.schema(_ARRIVED).parquet(f"{base}/bars/batch={batch_id}")
        changed = _features(batch.where("role <> 'late'")).where("role = 'new'")
        since = batch.where("role = 'late'").groupBy("ticker").agg(F.min("at").alias("since"))
        if not since.isEmpty():
            stored = spark.read.schema(f"{_ARRIVED}, batch long").parquet(f"{base}/bars")
            stored = stored.where((F.col("batch") <= batch_id) & (F.col("role") != "known"))
            again = _features(stored.join(since, "ticker", "left_semi")).join(since, "ticker").where("at >= since")
            changed = changed.unionByName(again.drop("since"))
        changed = changed.withColumns({"ts": F.timestamp_micros("at"), "volume": F.col("volume").cast("long")})
        changed = changed.withColumn("anomaly_score", score_column(spark, model))
        changed = changed.withColumns(verdict_columns(F.col("anomaly_score"), model.cutoff))
        changed.select(*VERDICT_COLUMNS).write.mode("overwrite").parquet(f"{base}/verdicts/batch={batch_id}")

    return run


def start_stream_detect(
    spark: SparkSession, bars: DataFrame, model: ForestModel, base: str, interval: str = "1h", available_now: bool = False
):
    """Score a stream of bars of one interval under the folder ``base``; read results with ``latest_verdicts``."""
    arriving = bars.where((F.col("interval") == interval) & F.col("ts").isNotNull()).select(
        "ticker",
        F.unix_micros("ts").alias("at"),
        F.unix_micros("fetched_at").alias("fetched"),
        nan_to_null("close").alias("close"),
        F.col("volume").cast("double").alias("volume"),
    )
    known = arriving.groupBy("ticker").applyInPandasWithState(_with_state, _ARRIVED, _STATE, "append", GroupStateTimeout.NoTimeout)
    writer = known.writeStream.foreachBatch(_score_batch(model, base)).option("checkpointLocation", f"{base}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The current verdict on each bar: that of the last batch which touched it."""
    verdicts = spark.read.schema(f"{VERDICTS}, batch bigint").parquet(f"{base}/verdicts")
    last = verdicts.groupBy("ticker", "ts").agg(F.max_by(F.struct(*VERDICT_COLUMNS[2:]), "batch").alias("v"))
    return last.select("ticker", "ts", "v.*")
