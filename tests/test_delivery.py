"""Gzip deliveries written by plain Python, then loaded and counted."""

import gzip

from shelfrank.jobs.ingest import load_gzip_delivery
from shelfrank.sources.delivery import delivered_lines
from shelfrank.workspace import VersionedTables

GOOD = '{"reviewerID": "A1", "asin": "B1", "overall": 4, "unixReviewTime": 7, "reviewText": " é "}'
LITERAL = "{'asin': 'B1', 'title': None, 'price': '$3.00', 'category': [['Clothing', 'Hats']]}"


def _write(folder, files):
    """Made-up feed files, some of them damaged on purpose."""
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))


def test_report_and_tables(spark, tmp_path):
    delivery, out = tmp_path / "new files", str(tmp_path / "out")
    _write(delivery, {
        "reviews/a+b/1 %.jsonl.gz": f"{GOOD}\n\n{GOOD}\r\ncut off {{\n",
        "reviews/2.jsonl.gz": GOOD,
        "reviews/empty.jsonl.gz": "",
        "metadata/1 %.jsonl.gz": f"{LITERAL}\n[1]\n \n\n",
    })
    (delivery / "reviews" / "notes.txt").write_text("not delivered")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in load_gzip_delivery(spark, str(delivery), out).collect()}
    assert found == {
        ("reviews", "a+b/1 %.jsonl.gz"): (4, 2, 0, 1, 1), ("reviews", "2.jsonl.gz"): (1, 1, 0, 0, 0),
        ("reviews", "empty.jsonl.gz"): (0, 0, 0, 0, 0), ("metadata", "1 %.jsonl.gz"): (4, 0, 1, 2, 1),
    }
    tables = VersionedTables(spark, out)
    reviews = {tuple(r) for r in tables.read("reviews").select("src_file", "line_no", "reviewer_id", "rating", "review_text").collect()}
    assert reviews == {(f, n, "A1", 4.0, " é ") for f, n in [("a+b/1 %.jsonl.gz", 1), ("a+b/1 %.jsonl.gz", 3), ("2.jsonl.gz", 1)]}
    assert [tuple(r)[1:] for r in tables.read("metadata").collect()] == [(1, "B1", "", 3.0, "Unknown", "Hats")]
    bad = {tuple(r)[:4] for r in tables.read("quarantine").collect()}
    assert bad == {("reviews", "a+b/1 %.jsonl.gz", 4, "cut off {"), ("metadata", "1 %.jsonl.gz", 2, "[1]")}


def test_lines_restart_in_every_file_of_a_task(spark, tmp_path):
    sizes = {f"reviews/{n:03}.gz": n * 7 % 40 for n in range(60)}
    _write(tmp_path, {name: "".join(f"{name} {i + 1}\n" for i in range(n)) for name, n in sizes.items()})
    lines = delivered_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() < len(sizes)
    rows = lines.collect()
    assert len(rows) == sum(sizes.values()) and all(r["line"] == f"reviews/{r['src_file']} {r['line_no']}" for r in rows)
