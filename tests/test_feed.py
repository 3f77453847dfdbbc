"""Feed ingest against a direct line-by-line parse in plain Python."""

import ast
import json
import math
import re

import duckdb
import pytest

from shelfrank.jobs import ingest

TOKEN = r"[0-9,]+(?:\.[0-9]+)?"
RANGE = r"\$?(" + TOKEN + r")\s*[-–]\s*\$?(" + TOKEN + r")"


def parse_line(line):
    text = line.strip()
    if not text:
        return "blank", None
    try:
        value = json.loads(text)
        return ("json", value) if isinstance(value, dict) else ("rejected", None)
    except ValueError:
        pass
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return "rejected", None
    return ("literal", value) if isinstance(value, dict) else ("rejected", None)


def token_value(token):
    digits = token.replace(",", "")
    return float(digits) if digits else None


def price_of(value):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value) if value > 0 else None
    if not isinstance(value, str):
        return None
    text = value.strip()
    if not text:
        return None
    m = re.search(RANGE, text)
    if m:
        lo, hi = token_value(m.group(1)), token_value(m.group(2))
        return None if lo is None or hi is None else (lo + hi) / 2
    m = re.search(TOKEN, text)
    return token_value(m.group(0)) if m else None


def leaf_of(value):
    if not isinstance(value, list) or not value:
        return "Unknown"
    flat = []
    for e in value:
        flat.extend(e if isinstance(e, list) else [e])
    return flat[-1] if flat and isinstance(flat[-1], str) else "Unknown"


def _lines(path):
    return duckdb.sql(f"SELECT feed, src_file, line_no, line FROM read_parquet('{path}')").fetchall()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    lines = _lines(f"{d}/raw_feed_lines.parquet")
    expected_status, expected_reviews, expected_meta = {}, [], []
    for feed, src, ln, line in lines:
        status, rec = parse_line(line)
        expected_status[(feed, src, ln)] = (status, len(rec) if rec is not None else None)
        if rec is None:
            continue
        if feed == "reviews":
            rating = rec.get("overall")
            ts = rec.get("unixReviewTime")
            expected_reviews.append((src, ln, rec.get("reviewerID") or "", rec.get("asin") or "",
                                     float(rating) if rating is not None else 0.0,
                                     int(ts) if ts is not None else 0, rec.get("reviewText") or ""))
        else:
            brand = rec.get("brand")
            expected_meta.append((src, ln, rec.get("asin") or "", rec.get("title") or "", price_of(rec.get("price")),
                                  brand if brand not in (None, "") else "Unknown", leaf_of(rec.get("category"))))
    got_status = {(r.feed, r.src_file, r.line_no): (r.status, r.keys)
                  for r in ingest.parse_feed_lines(spark, d).collect()}
    assert got_status == expected_status
    got_reviews = sorted(map(tuple, ingest.ingest_feed_reviews(spark, d).collect()))
    assert got_reviews == sorted(expected_reviews)
    got_meta = sorted(map(tuple, ingest.ingest_feed_metadata(spark, d).collect()), key=lambda r: (r[0], r[1]))
    expected_meta.sort(key=lambda r: (r[0], r[1]))
    assert len(got_meta) == len(expected_meta)
    for g, e in zip(got_meta, expected_meta):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)


def test_odd_lines_never_stop_the_job(spark):
    """Made-up broken lines: trailing text, two objects, non-finite numbers, lone surrogates."""
    from shelfrank.sources.feed import classify_feed_lines, review_rows

    lines = {
        '{"asin": "a"} garbage': "rejected",
        '{"asin": "a"} {"asin": "b"}': "rejected",
        '{"asin": "a"}}': "rejected",
        '{"asin": "a"}] x': "rejected",
        '{"asin": "n", "overall": NaN}': "json",
        '{"asin": "s", "reviewText": "\\ud83d"}': "json",
        "{'asin': 'i', 'overall': 1e999}": "literal",
        "{'asin': 'l', 'reviewText': '\\ud83d'}": "literal",
        "[1]": "rejected",
    }
    rows = [("reviews", "f", i, line) for i, line in enumerate(lines)]
    classified = classify_feed_lines(spark.createDataFrame(rows, "feed string, src_file string, line_no long, line string"))
    assert {r["line"]: r["status"] for r in classified.collect()} == lines
    assert {r["asin"] for r in review_rows(classified).collect()} == {"n", "s", "i", "l"}


def test_leaf_category_needs_a_whole_value(spark):
    from shelfrank.functions.categories import leaf_category

    rows = spark.createDataFrame([('["a"] x',), ('["a"]',), ('[["a", "b"]]',)], "raw string")
    assert [r[0] for r in rows.select(leaf_category(rows.raw)).collect()] == ["Unknown", "a", "b"]


def test_null_element_makes_a_vector_invalid(spark):
    from shelfrank.functions.vectors import invalid_reason

    row = spark.sql("select array(1.0d, null) as v")
    assert row.select(invalid_reason(row.v, 2)).first()[0] == "non_finite"
