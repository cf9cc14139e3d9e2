"""Schema validation, snapshots, versioned tables and the send log round trip."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest

from openroles import schemas
from openroles.sinks import snapshot_tables
from openroles.sources import send_log as L
from openroles.sources.tables import SchemaDrift, load, scan_table
from openroles.sources.versions import current_version, read_current, write_version


def test_schema_drift_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="drift-"), "courses.parquet")
    # A made-up course table whose "no" column drifted to text.
    spark.createDataFrame([("1", "x", None, None)], "no string, subject string, start_date string, end_date string") \
        .write.parquet(path)
    with pytest.raises(SchemaDrift):
        scan_table(spark, path, schemas.COURSES)


def test_snapshot_reports_failure_and_replaces_date(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    day = _dt.date(2024, 10, 15)

    def broken():
        raise OSError("made-up failure for the test")

    loaders = {"a": lambda: spark.range(3), "b": broken, "c": lambda: spark.range(2)}
    rows = {r["table_name"]: (r["rows_copied"], r["status"]) for r in snapshot_tables(spark, loaders, root, day).collect()}
    assert rows == {"a": (3, "ok"), "b": (None, "failed"), "c": (2, "ok")}
    other = _dt.date(2024, 10, 22)
    snapshot_tables(spark, {"a": lambda: spark.range(5)}, root, other)
    snapshot_tables(spark, {"a": lambda: spark.range(4)}, root, day)
    stored = spark.read.parquet(os.path.join(root, "a")).groupBy("snapshot_date").count().collect()
    assert {r[0]: r[1] for r in stored} == {day: 4, other: 5}


def test_versions_publish(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="ver-"), "t")
    assert read_current(spark, table) is None
    write_version(spark, spark.range(3), table, "a")
    write_version(spark, spark.range(7), table, "b")
    assert current_version(spark, table) == "b" and read_current(spark, table).count() == 7


def test_send_log_round_trip(spark, root_small):
    runs = load(spark, root_small, "send_runs")
    path = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    L.open_send_log(spark, path, seed=runs)
    got = sorted((r["run_ts"], sorted((k, sorted(v.items())) for k, v in r["data"].items()))
                 for r in L.export_send_log(spark, path).collect())
    want = sorted((r["run_ts"], sorted((k, sorted(v.items())) for k, v in r["data"].items())) for r in runs.collect())
    assert got == want


def test_captured_pages_from_json_and_loose_files(spark):
    from openroles.sources.tables import scan_page_snapshots

    folder = tempfile.mkdtemp(prefix="captures-")
    loose = os.path.join(folder, "loose")
    os.makedirs(loose)
    for i in range(3):
        with open(os.path.join(loose, f"page{i}.html"), "w", encoding="utf-8") as f:
            f.write(f"<html><body><h1>posting {i}</h1>\n<p>line</p></body></html>")
    pages = scan_page_snapshots(spark, loose, "text").collect()
    assert sorted(p["html"].split("</h1>")[0][-9:] for p in pages) == ["posting 0", "posting 1", "posting 2"]
    assert all(p["url"].endswith(".html") and p["captured_at"] is not None for p in pages)

    js = os.path.join(folder, "captures.json")
    with open(js, "w", encoding="utf-8") as f:
        f.write('{"crawl_id": 4, "source": "jumpit", "kind": "detail", "url": "https://x/position/1", '
                '"final_url": "https://x/position/1", "captured_at": "2024-05-01T10:00:00", "html": "<h1>a</h1>"}\n')
    rows = scan_page_snapshots(spark, js, "json").collect()
    assert [(r["crawl_id"], r["kind"], r["page_no"], r["captured_at"]) for r in rows] == [
        (4, "detail", None, _dt.datetime(2024, 5, 1, 10, 0))
    ]


def test_append_send_log_retry_replaces_its_run(spark, root_small):
    from openroles.plans import jobs as J

    path = os.path.join(tempfile.mkdtemp(prefix="send-log-"), "log")
    first = sorted(repr(r) for r in J.append_send_log(spark, root_small, log_path=path).collect())
    again = sorted(repr(r) for r in J.append_send_log(spark, root_small, log_path=path).collect())
    runs = load(spark, root_small, "send_runs").count()
    assert first == again and len(again) == runs + 1


def test_scratch_scope_removes_only_its_own_tables(spark):
    from openroles.session import materialize, scratch_scope

    outside = materialize(spark.range(5), spark, "kept")
    with scratch_scope(spark):
        inside = materialize(spark.range(3), spark, "dropped")
        inside_path = inside.inputFiles()[0]
        assert inside.count() == 3
    assert not os.path.exists(inside_path.removeprefix("file:"))
    assert outside.count() == 5


def test_command_line_runs_a_job(spark, root_small):
    from openroles.__main__ import job_names, main
    from openroles.plans import jobs as J

    assert {"weekly_digest", "candidate_postings", "term_hits"} <= set(job_names())
    assert "digest_run" not in job_names() and "send_log_path" not in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["candidate_postings", "--root", root_small, "--out", out, "--as-of", "2024-10-15"])
    assert spark.read.parquet(out).count() == J.candidate_postings(spark, root_small).count()


def test_rewritten_table_is_checked_again(spark):
    import time

    path = os.path.join(tempfile.mkdtemp(prefix="recheck-"), "courses.parquet")
    # A made-up course table, first as declared, then rewritten with "no" as text.
    spark.createDataFrame([(1, "BIGDATA", None, None)], schemas.COURSES).write.parquet(path)
    assert scan_table(spark, path, schemas.COURSES).count() == 1
    time.sleep(1.1)
    spark.createDataFrame([("1", "BIGDATA", None, None)], "no string, subject string, start_date string, end_date string") \
        .write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaDrift):
        scan_table(spark, path, schemas.COURSES)


def test_one_drifted_file_in_a_folder_fails_the_scan(spark, tmp_path):
    from pyspark.sql.types import StructType

    from openroles.sources.tables import SchemaDrift, scan_table

    path = str(tmp_path / "courses.parquet")
    spark.createDataFrame([(1, "a")], "no int, subject string").write.parquet(path)
    spark.createDataFrame([("x", "b")], "no string, subject string").write.mode("append").parquet(path)
    with pytest.raises(SchemaDrift):
        scan_table(spark, path, StructType.fromDDL("no int, subject string"))


def test_snapshot_of_an_emptied_table_replaces_the_earlier_copy(spark, tmp_path):
    import datetime as dt

    from openroles.sinks import snapshot_table

    day, path = dt.date(2024, 1, 1), str(tmp_path / "snap")
    rows = spark.createDataFrame([(1,), (2,)], "seq bigint")
    assert snapshot_table(rows, path, day) == 2
    assert snapshot_table(rows.filter("seq > 5"), path, day) == 0


def test_outbox_retry_without_mails_leaves_none(spark, tmp_path):
    from openroles.operators.messages import write_outbox

    path = str(tmp_path / "outbox")
    rows = spark.createDataFrame([("7", 1)], "run_id string, member_id bigint")
    write_outbox(rows, path, "7")
    write_outbox(rows.filter("member_id > 5"), path, "7")
    assert spark.read.schema("member_id bigint").parquet(path).count() == 0


def test_runs_added_to_the_exported_log_later_are_not_sent_again(spark, root_mid, tmp_path):
    import os

    from openroles.plans import jobs

    root, log = tmp_path / "tables", str(tmp_path / "log")
    root.mkdir()
    for name in os.listdir(root_mid):
        if name != "send_runs.parquet":
            (root / name).symlink_to(os.path.join(root_mid, name))
    runs = spark.read.parquet(os.path.join(root_mid, "send_runs.parquet"))
    runs.write.parquet(str(root / "send_runs.parquet"))
    first = jobs.digest_run(spark, str(root), log_path=log, record=False).selection.collect()
    assert first
    row = first[0]
    item = [row["company"], row["deadline"], row["title"], row["url"], "2024-01-01 00:00:00"]
    late = spark.createDataFrame([("2024-01-02T00:00:00.000000", {row["profile"]: {"사람인": [item]}})], runs.schema)
    late.write.mode("append").parquet(str(root / "send_runs.parquet"))
    again = jobs.digest_run(spark, str(root), log_path=log, record=False).selection.collect()
    key = (row["profile"], row["company"], row["title"])
    assert key not in {(r["profile"], r["company"], r["title"]) for r in again}
