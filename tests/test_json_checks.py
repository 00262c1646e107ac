"""Request and raw-file checks; the bodies below are made up for the tests."""

from __future__ import annotations

import pytest

from barwatch.functions.json_text import NO_INSTANCES, check_fetch_file, check_request

GOOD = [97.31, 96.8, 1.25, -0.004, 2.1]


@pytest.mark.parametrize(
    "body,status",
    [
        ('{"instances": [[97.31, 96.8, 1.25, -0.004, 2.1]]}', 200),
        ('{\n  "model": "x",\n  "instances": [[1, 2, 3, 4, 5]]\n}', 200),
        ("{}", 400),
        ('{"instances": []}', 400),
        ('{"instances": null}', 400),
        ('{"instances": 0}', 400),
        ('{"instances": false}', 400),
        ('{"instances": ""}', 400),
        ("[1, 2]", 400),
        ("NaN", 400),
        ('{"instances": [[1, 2, 3, 4]]}', 500),
        ('{"instances": [[1, 2, 3, 4, 5, 6]]}', 500),
        ('{"instances": [[1, 2, 3, 4, "5"]]}', 500),
        ('{"instances": [[1, 2, 3, 4, NaN]]}', 500),
        ('{"instances": [[1, 2, 3, 4, Infinity]]}', 500),
        ('{"instances": [[1, 2, 3, 4, null]]}', 500),
        ('{"instances": [[1, 2, 3, 4, 5]], "x": NaN}', 200),
        ('{"instances": "abc"}', 500),
        ('{"instances": [[1, 2, 3, 4, 5]]', 500),
        ('{"instances": [[1, 2, 3, 4, 5]]} trailing', 500),
    ],
)
def test_request_status(body, status):
    got, error, vectors = check_request(body)
    assert got == status
    if status == 400:
        assert error == NO_INSTANCES
    if status == 200:
        assert error is None and all(len(v) == 5 for v in vectors)


def test_fetch_file_statuses():
    ok = '[{"datetime": "2026-02-10 09:30:00-05:00", "close": NaN, "volume": " 12 ", "ticker": "A"}]'
    assert check_fetch_file(ok)["status"] == "ok"
    bad = '[{"close": "n/a", "volume": 1}, {"close": "1.5", "volume": NaN}]'
    got = check_fetch_file(bad)
    assert (got["status"], got["records"], got["bad_numbers"]) == ("bad_number", 2, 1)
    assert check_fetch_file("[]")["status"] == "empty"
    cut = check_fetch_file('[{"close": 1, "volume"')
    assert cut["status"] == "invalid_json" and cut["records"] is None
    assert check_fetch_file('{"a": 1}')["status"] == "invalid_json"
