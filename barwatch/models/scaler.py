"""Feature standardisation: mean and population deviation per feature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.schemas import FEATURES


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")

    @staticmethod
    def from_rows(rows) -> "Scaler":
        ordered = sorted(rows, key=lambda r: r["position"])
        return Scaler(
            tuple(r["feature"] for r in ordered),
            tuple(float(r["mean"]) for r in ordered),
            tuple(float(r["scale"]) for r in ordered),
        )


def scaler_fit(df: DataFrame, features: list[str] = FEATURES) -> Scaler:
    """Mean and population deviation of each feature over all rows (one pass).

    A deviation of 0 becomes 1, so a constant feature is only centred.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    means, scales = [], []
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        if m is None:
            raise ValueError("cannot fit a scaler on no rows")
        means.append(float(m))
        scales.append(1.0 if (s is None or s == 0.0) else float(s))
    return Scaler(tuple(features), tuple(means), tuple(scales))


def scaled_vector(scaler: Scaler) -> Column:
    """``(x - mean) / scale`` per feature in model order; a NULL feature gives a NULL element."""
    return F.array(
        *[
            (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
            for f, m, s in zip(scaler.features, scaler.means, scaler.scales)
        ]
    )
