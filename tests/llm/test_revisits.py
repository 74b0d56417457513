import datetime as dt
import random

import pytest

from promptframe.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string, own string, day int"


@pytest.mark.parametrize("url, canonical", [
    ("HTTPS://Www.X.com:443/A/?b=2&a=1&utm_source=z#top", "www.x.com/A?a=1&b=2"), ("http://x.com/?ref=1", "x.com"), ("//x.com/a?", "x.com/a"),
    ("x", None), ("", None), (None, None),
])
def test_canonical_url(spark, url, canonical):
    from pyspark.sql import functions as F
    assert spark.createDataFrame([(url,)], "u string").select(canonical_url(F.col("u"))).first()[0] == canonical


def _time(hour):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)


def _resolved(spark, rows):
    rows = [(*r, "own", 1) for r in rows]
    return {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).select("row.record_id", "outcome", "served_by", "headers").collect()}


def test_validators_and_headers(spark):
    found = _resolved(spark, [
        ("a", "http://x/p", _time(1), 200, {"ETag": "1", "etag": "1", "Content-Type": "text", "Age": "5"}, "d"),
        ("b", "https://x/p#f", _time(30), 304, {"ETAG": 'W/1', "Cache-Control": "max", "Content-Type": "no"}, None),
        ("c", "http://x/p", _time(31), 304, {"ETag": "other"}, "d"),
        ("d", "http://x/p", _time(32), 304, None, "d"),
        ("e", "http://x/p", _time(33), 304, None, None),
        ("f", "http://x/p", _time(1), 304, {"ETag": "1"}, None),
        ("g", None, _time(40), 304, {}, None), ("h", "http://x/p", None, 304, {}, None), ("i", None, None, None, None, None),
    ])
    assert {k: (r.outcome, r.served_by) for k, r in found.items()} == {
        "a": ("full", "a"), "b": ("resolved", "a"), "c": ("changed", None), "d": ("resolved", "a"), "e": ("changed", None),
        "f": ("unmatched", None), "g": ("unmatched", None), "h": ("unmatched", None), "i": ("full", "i")}
    assert found["b"].headers == {"etag": "W/1", "content-type": "text", "age": "5", "cache-control": "max"}


def test_only_successful_responses_serve_revisits(spark):
    found = _resolved(spark, [
        ("a", "http://x/p", _time(1), 200, {"ETag": "1"}, "d"), ("b", "http://x/p", _time(2), 503, {}, "e"),
        ("c", "http://x/p", _time(3), 304, {"ETag": "1"}, None), ("d", "http://x/p", _time(30), 404, {"ETag": "2"}, "f"),
        ("e", "http://x/p", _time(60), 304, {"ETag": "1"}, None), ("f", "http://x/q", _time(1), 301, {"ETag": "1"}, "d"),
        ("g", "http://x/q", _time(2), 304, {"ETag": "1"}, None),
    ])
    assert {k: (r.outcome, r.served_by) for k, r in found.items()} == {
        "a": ("full", "a"), "b": ("full", "b"), "c": ("resolved", "a"), "d": ("full", "d"), "e": ("resolved", "a"),
        "f": ("full", "f"), "g": ("unmatched", None)}


def test_latest_earlier_response(spark):
    r = random.Random(2)
    rows = [(str(i), f"http://x/{r.randrange(3)}", _time(r.randrange(200)), r.choice([200, 304, 304]), {}, "d") for i in range(300)]
    found = _resolved(spark, rows)
    for key, url, time, status, *_ in rows:
        if status == 304:
            earlier = [(t, k) for k, u, t, s, *_ in rows if u == url and s == 200 and t < time]
            assert found[key].served_by == (max(earlier)[1] if earlier else None)


def test_empty_table(spark):
    assert _resolved(spark, []) == {}
