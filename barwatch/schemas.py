"""Declared schemas of the input tables and of the library's own outputs.

Schemas are always declared rather than inferred, so a malformed file fails
loudly instead of silently changing a column's type.
"""

from __future__ import annotations

INSTRUMENTS = (
    "ticker string, company string, exchange string, currency string, "
    "listed_on date, status string, watch boolean"
)
TRADES = "seq bigint, ticker string, ts timestamp, price double, volume bigint"
BARS = (
    "ticker string, interval string, ts timestamp, open double, high double, "
    "low double, close double, volume bigint, fetched_at timestamp"
)
FETCH_FILES = "file_id bigint, path string, written_at timestamp, body string"
TICK_LOG = (
    "topic string, partition int, offset bigint, ts timestamp, key binary, value binary"
)
SCORE_REQUESTS = "request_id bigint, received_at timestamp, body string"

TABLE_SCHEMAS = {
    "instruments": INSTRUMENTS,
    "trades": TRADES,
    "bars": BARS,
    "fetch_files": FETCH_FILES,
    "tick_log": TICK_LOG,
    "score_requests": SCORE_REQUESTS,
}

# The JSON tick the producer publishes, field order as on the wire.
TICK_JSON = (
    "ticker: variant, timestamp: variant, open: double, high: double, low: double, "
    "close: double, volume: bigint"
)

# Model feature order; scaler rows, node feature indices and request vectors
# all use it.
FEATURES = ["close", "rolling_avg_close", "volatility", "pct_change", "volume_zscore"]

PREDICTION = (
    "struct<instance:int,prediction:string,anomaly_score:double,raw_prediction:int>"
)
REPORT_ANOMALY = "struct<ticker:string,datetime:string,close:double,anomaly_score:double>"
