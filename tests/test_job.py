"""The scheduled run: comparison, CSV exports, digest, summary and a republished snapshot."""

import glob

from pyspark.sql import functions as F

from lanedrift.plans.job import published_table, run_audit
from lanedrift.sources.tables import TableSource

SHEET = "file:/data/hero_config/hero_2026-03-24.tsv"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_run_writes_every_output(spark, data_root, scratch):
    src = TableSource(f"{data_root}/sf0.01")
    days = ["2026-03-24", "2026-03-25", "2026-04-02"]
    out = run_audit(spark, src.plays(spark), src.audit(spark), src.sheet_files(spark), src.published(spark), days, SHEET, scratch + "/run1")
    compared = spark.read.parquet(out.comparison)
    mismatching = compared.where("mismatch").groupBy("logymd").count().collect()
    expected = {r.logymd: r["count"] for r in mismatching}
    for day in days:
        files = glob.glob(out.exports[day] + "/*.csv")
        assert len(files) == 1
        raw = open(files[0], "rb").read()
        assert raw.startswith(b"\xef\xbb\xbfheroid,hero_name,config_roadsort,")
        lines = raw.decode("utf-8-sig").splitlines()
        assert len(lines) - 1 == expected.get(day, 0)
        assert "E-" not in raw.decode("utf-8")
    summary = {r.logymd: r for r in spark.read.parquet(out.summary).collect()}
    assert summary["2026-04-02"].share_rows == 0 and not summary["2026-04-02"].all_clear
    digest = {r.logymd: r for r in spark.read.parquet(out.digest).collect()}
    assert set(digest) == {"2026-03-24", "2026-03-25"}
    assert digest["2026-03-25"]["count"] == expected["2026-03-25"]

    published = published_table(out.published).read(spark)
    old = src.published(spark)
    untouched = old.where(~F.col("logymd").isin(days))
    kept = published.where(~F.col("logymd").isin(days)).select(*old.columns)
    assert _rows(kept) == _rows(untouched.select(*old.columns))
    assert published.where(F.col("logymd") == "2026-03-24").count() == expected.get("2026-03-24", 0)

    again = run_audit(spark, src.plays(spark), src.audit(spark), src.sheet_files(spark), src.published(spark), days, SHEET, scratch + "/run2")
    first = published_table(out.published).read(spark).drop("published_at")
    second = published_table(again.published).read(spark).drop("published_at")
    assert _rows(first) == _rows(second)


def test_restart_runs_exactly_the_pending_days(spark, data_root, scratch):
    from lanedrift.plans.history import rerun_pending_days
    from lanedrift.plans.job import run_pending

    base = f"{data_root}/sf0.001"
    pending = sorted(r.logymd for r in rerun_pending_days(spark, base).collect())
    assert pending
    outputs = run_pending(spark, TableSource(base), scratch + "/runs", scratch + "/out", "2026-03-16", "2026-03-29", SHEET)
    assert sorted(outputs.exports) == pending
    recorded = spark.read.parquet(scratch + "/runs").collect()
    assert sorted(r.logymd for r in recorded) == pending and all(r.status == "ok" for r in recorded)
    assert run_pending(spark, TableSource(base), scratch + "/runs", scratch + "/out", "2026-03-16", "2026-03-29", SHEET) is None
