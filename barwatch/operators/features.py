"""Rolling features per series.

Frames count rows, not time, include the current row and never cross
series. Deviations are sample deviations (n - 1).

* **Strict** features need a full frame of non-missing values; they feed
  model training, where rows with any missing feature are dropped.
* **Lenient** features accept a partial frame and fill defaults; they feed
  scoring, where every bar must get a verdict.

All features of a table are declared in one ``select`` over a shared
partitioning and ordering, so Spark plans a single exchange and sort for
them however many window expressions there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.schemas import FEATURES

MEAN_WINDOW = 5
VOLUME_WINDOW = 20


class SeriesWindows:
    """The window specs shared by every feature of one table."""

    def __init__(self, keys: Sequence[str], order: Sequence[str | Column]):
        self.base = Window.partitionBy(*keys).orderBy(*order)
        self.close_frame = self.base.rowsBetween(-(MEAN_WINDOW - 1), Window.currentRow)
        self.volume_frame = self.base.rowsBetween(-(VOLUME_WINDOW - 1), Window.currentRow)
        self.through_current = self.base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.before_current = self.base.rowsBetween(Window.unboundedPreceding, -1)


def _close_stats(w: SeriesWindows, close: str) -> tuple[Column, Column, Column]:
    c = F.col(close)
    return F.count(c).over(w.close_frame), F.avg(c).over(w.close_frame), F.stddev_samp(c).over(w.close_frame)


def _volume_stats(w: SeriesWindows, volume: str) -> tuple[Column, Column, Column]:
    v = F.col(volume)
    return F.count(v).over(w.volume_frame), F.avg(v).over(w.volume_frame), F.stddev_samp(v).over(w.volume_frame)


def pct_change_strict_col(w: SeriesWindows, close: str = "close") -> Column:
    """close / previous close - 1, both carried forward over missing closes.

    Missing on the first row, while no close has been seen, and when the
    previous carried close is 0.
    """
    current = F.last(F.col(close), ignorenulls=True).over(w.through_current)
    previous = F.last(F.col(close), ignorenulls=True).over(w.before_current)
    return F.try_divide(current, previous) - F.lit(1.0)


def rolling_mean_strict_col(w: SeriesWindows, close: str = "close") -> Column:
    n, mean, _ = _close_stats(w, close)
    return F.when(n == MEAN_WINDOW, mean)


def rolling_std_strict_col(w: SeriesWindows, close: str = "close") -> Column:
    n, _, sd = _close_stats(w, close)
    return F.when(n == MEAN_WINDOW, sd)


def volume_zscore_strict_col(w: SeriesWindows, volume: str = "volume") -> Column:
    n, mean, sd = _volume_stats(w, volume)
    return F.when(n == VOLUME_WINDOW, F.try_divide(F.col(volume) - mean, sd))


def rolling_mean_lenient_col(w: SeriesWindows, close: str = "close") -> Column:
    _, mean, _ = _close_stats(w, close)
    return mean


def rolling_std_lenient_col(w: SeriesWindows, close: str = "close") -> Column:
    _, _, sd = _close_stats(w, close)
    return F.coalesce(sd, F.lit(0.0))


def pct_change_lenient_col(w: SeriesWindows, close: str = "close") -> Column:
    return F.coalesce(pct_change_strict_col(w, close), F.lit(0.0))


def volume_zscore_lenient_col(w: SeriesWindows, volume: str = "volume") -> Column:
    _, mean, sd = _volume_stats(w, volume)
    scale = F.coalesce(sd, F.lit(1.0))
    return F.coalesce(F.try_divide(F.col(volume) - mean, scale), F.lit(0.0))


STRICT = {
    "rolling_avg_close": rolling_mean_strict_col,
    "volatility": rolling_std_strict_col,
    "pct_change": pct_change_strict_col,
    "volume_zscore": volume_zscore_strict_col,
}
LENIENT = {
    "rolling_avg_close": rolling_mean_lenient_col,
    "volatility": rolling_std_lenient_col,
    "pct_change": pct_change_lenient_col,
    "volume_zscore": volume_zscore_lenient_col,
}


def _with_features(df: DataFrame, recipes: dict, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    w = SeriesWindows(keys, order)
    return df.withColumns({name: make(w) for name, make in recipes.items()})


def with_strict_features(df: DataFrame, keys: Sequence[str] = ("ticker", "interval"), order: Sequence = ("ts",)) -> DataFrame:
    """Add the four strict features; no rows are dropped."""
    return _with_features(df, STRICT, keys, order)


def with_lenient_features(df: DataFrame, keys: Sequence[str] = ("ticker", "interval"), order: Sequence = ("ts",)) -> DataFrame:
    """Add the four lenient features; every row keeps a value."""
    return _with_features(df, LENIENT, keys, order)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = ("close", "volume", *FEATURES[1:])) -> DataFrame:
    """Keep rows where the close, the volume and every feature are present."""
    return df.dropna(how="any", subset=list(columns))


def features_strict(bars: DataFrame, keys: Sequence[str] = ("ticker", "interval")) -> DataFrame:
    """Training features: strict features per series, incomplete rows dropped."""
    return drop_incomplete(with_strict_features(bars, keys))


def features_lenient(bars: DataFrame, keys: Sequence[str] = ("ticker", "interval")) -> DataFrame:
    """Scoring features: lenient features per series, every bar kept."""
    return with_lenient_features(bars, keys)


def single_feature(bars: DataFrame, recipe, keys: Sequence[str] = ("ticker", "interval"), order: Sequence = ("ts",)) -> DataFrame:
    """One feature as a ``value`` column next to the series key and time."""
    w = SeriesWindows(keys, order)
    return bars.select(*keys, "ts", recipe(w).alias("value"))


def feature_vector(df: DataFrame, columns: Sequence[str] = FEATURES) -> Column:
    """The model's features packed in model order as ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in columns])
