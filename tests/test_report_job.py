"""The report job's files hold the report in order, and its totals equal the queries that count them."""

import csv
import datetime as dt
import glob
import io

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import merge_requests as mrq
from fleetlens.plans import report_job
from oracle import assert_same_rows


def _text(folder):
    parts = sorted(glob.glob(f"{folder}/part-*"))
    return "".join(open(p, encoding="utf-8", newline="").read() for p in parts)


@pytest.fixture(scope="module")
def run(spark, odd_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("report"))
    return out, report_job.mr_report_job(spark, odd_dir, f"{out}/files", table_root=f"{out}/table",
                                         synced_at=dt.datetime(2027, 1, 10, tzinfo=dt.UTC))


def test_combined_csv_follows_the_report(spark, odd_dir, run):
    expected = [r.line for r in mrq.export_report_csv(spark, odd_dir).orderBy("line_no").collect()]
    assert _text(f"{run[0]}/files/report_csv") == "".join(line + "\r\n" for line in expected)


def test_every_project_gets_its_rows_in_order_without_the_project(spark, odd_dir, run):
    report = {}
    for r in mrq.mr_report(spark, odd_dir).orderBy("report_rank").collect():
        report.setdefault(r.project, []).append(["" if r[c] is None else str(r[c]) for c in report_job.PROJECT_COLUMNS])
    exports = {r.project: r for r in report_job.mr_report_exports(spark, odd_dir).collect()}
    manifest = run[1].manifest.collect()
    assert len(manifest) == len(exports) == len({r.file_name for r in manifest})
    for r in manifest:
        text, rows, found = _text(f"{run[0]}/files/by_project/{r.file_name}"), report.get(r.project, []), exports[r.project]
        assert list(csv.reader(io.StringIO(text, newline=""))) == [report_job.PROJECT_COLUMNS, *rows]
        assert r.rows == len(rows) == found.data_lines and found.bytes == len(text.encode())
        assert found.header + "\r\n" == text[:len(found.header) + 2]
        assert (found.first_iid, found.last_iid) == ((int(rows[0][1]), int(rows[-1][1])) if rows else (None, None))


def test_a_busy_project_stays_in_order_over_several_files(spark, tmp_path):
    columns = {c: F.col("report_rank").cast("string") for c in report_job.REPORT_COLUMNS}
    report = spark.range(1, 200_001).withColumnRenamed("id", "report_rank").withColumns(columns).withColumn(
        "project", F.when(F.col("report_rank") % 3 == 0, "g/ü b").otherwise("g/a")).repartition(7)
    positions = spark.createDataFrame([("g/a", 2), ("g/ü b", 1), ("none", 3)], "project string, project_pos long")
    lines = report_job.project_lines(report, positions).drop("line_no")
    lines.write.option("lineSep", "\r\n").partitionBy("output").text(f"{tmp_path}/out")
    for name, keep in (("00000002-g_a", lambda k: k % 3), ("00000001-g_b", lambda k: k % 3 == 0)):
        rows = _text(f"{tmp_path}/out/output={name}").split("\r\n")[1:-1]
        assert [int(r.split(",")[0]) for r in rows] == [k for k in range(1, 200_001) if keep(k)]
    assert len(glob.glob(f"{tmp_path}/out/output=00000002-g_a/part-*")) > 1
    assert _text(f"{tmp_path}/out/output=00000003-none") == ",".join(report_job.PROJECT_COLUMNS) + "\r\n"


def test_totals_and_monthly_counts_equal_their_queries(spark, odd_dir, run):
    known = mrq.listing(spark, odd_dir).select("project").join(mrq.all_project_positions(spark, odd_dir), "project").distinct()
    assert_same_rows(run[1].totals, [tuple(r) for r in mrq.mr_project_totals(spark, odd_dir).collect()], "totals")
    monthly = mrq.mr_monthly_counts(spark, odd_dir).join(known.select("project"), "project", "left_semi")
    assert_same_rows(run[1].monthly, [tuple(r) for r in monthly.collect()], "monthly counts")


def test_rows_are_upserted_when_asked(spark, odd_dir, run):
    assert mrq.mr_table(spark, f"{run[0]}/table").read().count() == mrq.mr_report(spark, odd_dir).count()
