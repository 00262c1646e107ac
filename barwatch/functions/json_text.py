"""Strict JSON checks for request bodies and raw fetch files.

These bodies need checks Spark's lenient JSON reader cannot make: a body
must parse completely, a quoted number is text rather than a number, and the
bare tokens ``NaN``, ``Infinity`` and ``-Infinity`` are numbers. Python's
``json`` module (C-accelerated) has exactly these rules, so the checks run as
Arrow-batched functions on the executors, one body at a time; everything
after the parse (exploding, scoring, aggregating) stays in Spark.
"""

from __future__ import annotations

import logging
import json
import math
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

NO_INSTANCES = "No instances provided"
VECTOR_WIDTH = 5

PARSED_REQUEST = "struct<status:int,error:string,instances:array<array<double>>>"
PARSED_FETCH_FILE = (
    "struct<status:string,records:bigint,bad_numbers:bigint,"
    "rows:array<struct<pos:int,datetime:string,close:double,volume:double,ticker:string,"
    "close_ok:boolean,volume_ok:boolean>>>"
)
REQUEST_TYPE = pa.struct({"status": pa.int32(), "error": pa.string(), "instances": pa.list_(pa.list_(pa.float64()))})
_RECORD_TYPE = pa.struct(
    {
        "pos": pa.int32(), "datetime": pa.string(), "close": pa.float64(), "volume": pa.float64(), "ticker": pa.string(),
        "close_ok": pa.bool_(), "volume_ok": pa.bool_(),
    }
)
FETCH_FILE_TYPE = pa.struct({"status": pa.string(), "records": pa.int64(), "bad_numbers": pa.int64(), "rows": pa.list_(_RECORD_TYPE)})
#: Bodies that are parsed together.
BLOCK_BODIES = 64

_DECIMAL_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")

log = logging.getLogger(__name__)


def _load(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError, RecursionError):
        return False, None


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _no_instances(v) -> bool:
    if v is None or v is False:
        return True
    if _is_number(v) and v == 0:
        return True
    return (isinstance(v, str) and v == "") or (isinstance(v, list) and len(v) == 0)


def check_request(body: str | None) -> tuple[int, str | None, list | None]:
    """(status, error, vectors) the prediction service gives a request body."""
    ok, obj = _load(body)
    if not ok:
        return 500, "body is not valid JSON", None
    if not isinstance(obj, dict):
        return 400, NO_INSTANCES, None
    instances = obj.get("instances")
    if _no_instances(instances):
        return 400, NO_INSTANCES, None
    if not isinstance(instances, list):
        return 500, "instances must be a list of feature vectors", None
    vectors = []
    for i, vec in enumerate(instances):
        if not isinstance(vec, list) or len(vec) != VECTOR_WIDTH:
            return 500, f"instance {i} must hold {VECTOR_WIDTH} numbers", None
        row = []
        for x in vec:
            if not _is_number(x):
                return 500, f"instance {i} holds a value that is not a number", None
            try:
                fx = float(x)
            except OverflowError:
                return 500, f"instance {i} holds a number out of range", None
            if not math.isfinite(fx):
                return 500, f"instance {i} holds a non-finite number", None
            row.append(fx)
        vectors.append(row)
    return 200, None, vectors


def _numeric_field(v) -> tuple[float | None, bool]:
    """(value as double or None, whether the field counts as numeric)."""
    if v is None:
        return None, True
    if _is_number(v):
        try:
            fx = float(v)
        except OverflowError:
            return None, True
        return (None if math.isnan(fx) else fx), True
    if isinstance(v, str) and _DECIMAL_TEXT.match(v):
        return float(v), True
    return None, False


def check_fetch_file(body: str | None) -> dict:
    """Status, record count, bad-number count and the typed records of a raw fetch file."""
    ok, obj = _load(body)
    if not ok or not isinstance(obj, list):
        return {"status": "invalid_json", "records": None, "bad_numbers": None, "rows": None}
    rows, bad = [], 0
    for pos, rec in enumerate(obj):
        rec = rec if isinstance(rec, dict) else {}
        close, close_ok = _numeric_field(rec.get("close"))
        volume, volume_ok = _numeric_field(rec.get("volume"))
        if not (close_ok and volume_ok):
            bad += 1
        dt_text, ticker = rec.get("datetime"), rec.get("ticker")
        rows.append(
            {
                "pos": pos,
                "datetime": dt_text if isinstance(dt_text, str) else None,
                "close": close,
                "volume": volume,
                "ticker": ticker if isinstance(ticker, str) else None,
                "close_ok": close_ok,
                "volume_ok": volume_ok,
            }
        )
    status = "empty" if not rows else ("bad_number" if bad else "ok")
    return {"status": status, "records": len(rows), "bad_numbers": bad, "rows": rows}


def check_fetch_file_apart(body: str | None, attempts: int = 2) -> dict:
    """The same, with an error confined to its file: it is tried again, and then its status is ``failed``."""
    for attempt in range(attempts):
        try:
            found = check_fetch_file(body)
            if "\\ud" in (body or "").lower():
                # Half a character, written as an escape, cannot be passed on as text.
                "".join([f"{r['ticker']}{r['datetime']}" for r in found["rows"] or ()]).encode()
            return found
        except Exception as error:
            log.warning("attempt %d to read a fetch file failed: %r", attempt + 1, error)
    return {"status": "failed", "records": None, "bad_numbers": None, "rows": None}


def _checked(bodies: pa.Array, check: Callable[[str | None], dict], kind: pa.DataType) -> pa.Array:
    """What ``check`` finds in each body.

    Only a few bodies at a time are Python objects, which take many times the memory of their text.
    """
    starts = range(0, len(bodies), BLOCK_BODIES)
    found = [pa.array([check(b) for b in bodies.slice(at, BLOCK_BODIES).to_pylist()], kind) for at in starts]
    return pa.concat_arrays(found) if found else pa.array([], kind)


def parse_request(body: Column) -> Column:
    """struct<status, error, instances> for each request body."""

    @arrow_udf(PARSED_REQUEST)
    def parsed_request(bodies: pa.Array) -> pa.Array:
        return _checked(bodies, lambda b: dict(zip(REQUEST_TYPE.names, check_request(b))), REQUEST_TYPE)

    return parsed_request(body)


def parse_fetch_file(body: Column) -> Column:
    """struct<status, records, bad_numbers, rows> for each raw fetch file."""

    @arrow_udf(PARSED_FETCH_FILE)
    def parsed_fetch_file(bodies: pa.Array) -> pa.Array:
        return _checked(bodies, check_fetch_file_apart, FETCH_FILE_TYPE)

    return parsed_fetch_file(body)
