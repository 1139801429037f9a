"""Streaming jobs over a folder of appended feed files: stopping and
restarting from the checkpoint loses and repeats nothing."""

import datetime as dt
import hashlib
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textenrich.sources.tables import load_table
from textenrich.streaming import jobs

FEED_SCHEMA = "line_id bigint, crawl_id string, site string, received_at timestamp, line string"
T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def _rec(title, url, text):
    return json.dumps({"title": title, "url": url, "cleaned_text": text})


# Made-up feed lines for the test, in arrival order, split over three files.
BATCHES = [
    [(1, "a.example", 0, _rec("One", "https://a.example/1", "Ann Lee met Omar.")),
     (2, "a.example", 5, ""),
     (3, None, 20, "{broken")],
    [(4, "b.example", 70, _rec("Two", "https://b.example/2", None)),
     (5, "a.example", 80, _rec("One", "https://a.example/1", "Ann Lee met Omar.")),
     (6, "b.example", 130, json.dumps({"url": "https://b.example/3", "title": 7, "cleaned_text": "x"}))],
    [(7, "a.example", 200, _rec("Three", "https://a.example/4", "Geneva")),
     (8, None, 201, "   ")],
]


def _write(folder, i, rows):
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "crawl_id": pa.array(["c2026w10"] * len(rows)),
        "site": pa.array([r[1] for r in rows]),
        "received_at": pa.array([T0 + dt.timedelta(minutes=r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
        "line": pa.array([r[3] for r in rows]),
    })
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def _content_key(fields):
    parts = "".join("N" if f is None else f"S{len(f.encode())}:{f}" for f in fields)
    return hashlib.sha256(parts.encode()).hexdigest()


def _expected_cells():
    first = {}
    for rows in BATCHES:
        for line_id, _, minute, line in rows:
            try:
                obj = json.loads(line)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            fields = [None if obj.get(k) is None else (obj[k] if isinstance(obj[k], str) else json.dumps(obj[k]))
                      for k in ("title", "url", "cleaned_text")]
            key = _content_key(fields)
            at = int((T0 + dt.timedelta(minutes=minute)).timestamp() * 1000)
            if key not in first or (at, line_id) < first[key][0]:
                first[key] = ((at, line_id), fields)
    out = set()
    for key, ((at, _), fields) in first.items():
        for name, value in zip(("title", "url", "cleaned_text"), fields):
            if value is not None:
                out.add(("articles", key, "orig", name, value, at))
    return out


def test_streaming_load_survives_restart(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    _write(landing, 0, BATCHES[0])
    stream = jobs.stream_table(spark, landing, FEED_SCHEMA)
    query = jobs.start_load_scrapes(stream, sink, ckpt)
    query.processAllAvailable()
    query.stop()
    first_run = jobs.loaded_cells(spark.read.parquet(sink)).count()
    assert first_run == 3

    _write(landing, 1, BATCHES[1])
    _write(landing, 2, BATCHES[2])
    query = jobs.start_load_scrapes(jobs.stream_table(spark, landing, FEED_SCHEMA), sink, ckpt)
    query.processAllAvailable()
    query.stop()
    rows = [tuple(r) for r in jobs.loaded_cells(spark.read.parquet(sink)).select(
        "store", "row_key", "family", "qualifier", "value", "version").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected_cells()


def test_feed_volume_counts_late_lines_and_replays_once(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    for i, rows in enumerate(reversed(BATCHES)):
        _write(landing, i, rows)
        os.utime(os.path.join(landing, f"part-{i:03d}.parquet"), (i + 1, i + 1))  # files are read from the oldest
    query = jobs.start_feed_volume(jobs.stream_table(spark, landing, FEED_SCHEMA), sink, ckpt)
    query.processAllAvailable()
    query.stop()
    jobs.volume_batch(spark.read.parquet(os.path.join(landing, "part-000.parquet")), 0, sink)
    final = jobs.feed_volume(spark.read.parquet(sink))
    got = [(r["window_start"], r["site"], r["lines"], r["records"]) for r in final.collect()]

    def h(m):
        return (T0 + dt.timedelta(minutes=m)).replace(minute=0, tzinfo=None)

    want = sorted([
        (h(0), "a.example", 2, 1), (h(20), None, 1, 0), (h(70), "b.example", 1, 1), (h(80), "a.example", 1, 1),
        (h(130), "b.example", 1, 1), (h(200), "a.example", 1, 1), (h(201), None, 1, 0),
    ], key=lambda r: (r[0], r[1] or ""))
    got = sorted(got, key=lambda r: (r[0], r[1] or ""))
    assert got == want


def test_streams_do_not_depend_on_the_order_of_files(spark, tmp_path):
    source, base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)
    for name in ("cells", "scrape_feed", "column_families", "gazetteer"):
        table = load_table(spark, source, name)
        files = 6 if name in ("cells", "scrape_feed") else 1
        table.repartition(files, F.rand(7)).write.parquet(f"{base}/{name}.parquet")
    for job in (jobs.stream_feed_volume, jobs.stream_load_scrapes, jobs.stream_extract_feed_entities, jobs.stream_enrich_table):
        one, many = (sorted(map(repr, job(spark, folder).collect())) for folder in (source, base))
        assert one == many, job.__name__


def test_small_files_share_a_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i, rows in enumerate(BATCHES):
        _write(landing, i, rows)
    for start in (jobs.start_load_scrapes, jobs.start_feed_volume):
        sink, ckpt = (str(tmp_path / f"{start.__name__}-{n}") for n in ("sink", "ckpt"))
        query = start(jobs.stream_table(spark, landing, FEED_SCHEMA), sink, ckpt)
        query.processAllAvailable()
        query.stop()
        assert len([f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()]) == 1


def test_tokens_do_not_carry_their_text(spark, tmp_path, monkeypatch):
    keys = []
    find = jobs.extract_entities
    monkeypatch.setattr(jobs, "extract_entities", lambda docs, names, key: keys.append(docs.schema[key].dataType) or find(docs, names, key=key))
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cells, names, families = (load_table(spark, base, t) for t in ("cells", "gazetteer", "column_families"))
    jobs.enrich_batch(cells, names, families, str(tmp_path / "sink"), "articles")
    assert "value" not in keys[0].names
