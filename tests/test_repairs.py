"""Sheets with unusual records, the stored table over several runs, zero days, streamed layouts and communities."""

import glob

import pytest
from pyspark.sql import functions as F

from lanedrift.operators.graphs import account_communities
from lanedrift.plans import quality
from lanedrift.plans.job import publish_days, published_table
from lanedrift.sources import sheets
from lanedrift.sources.tables import TableSource
from lanedrift.streaming import jobs

FILES = "path string, content binary"


def _sheet(*records, end="\n"):
    """Made-up sheet: a preamble of three records, then heroes as (id, name, lane list)."""
    wide = lambda id_, name, lanes: "\t".join([id_, name, *["x"] * 57, lanes])
    return end.join([wide("id", "name", "lanes")] * 3 + [wide(*r) for r in records]).encode()


def test_records_end_at_two_line_ends_only():
    assert sheets.split_records('a\rb\tc\r\nd\t"e\r\nf\rg"\n\nh') == [["a\rb", "c"], ["d", "e\r\nf\rg"], ["h"]]
    assert sheets.split_records("x" * 200_000 + "\ty") == [["x" * 200_000, "y"]]


def test_oversized_id_is_a_bad_id(spark):
    files = spark.createDataFrame([("big", _sheet(("12345678901234567890", "n", "1"), ("5", "m", "2")))], FILES)
    row = sheets.sheet_checks(files).first()
    assert (row.status, row.bad_ids, row.records) == ("bad_id", 1, 2)


@pytest.mark.parametrize("content", [b"a\tb\nc\td\ne\tf", b"", b"\n\n"])
def test_narrow_or_empty_sheet_fails(spark, content):
    with pytest.raises(Exception, match="too narrow"):
        sheets.sheet_config(spark.createDataFrame([("s", content)], FILES), "s").collect()


def test_sheet_folder(spark, scratch):
    with open(f"{scratch}/heroes.tsv", "wb") as file:
        file.write(_sheet(("5", "Ada", "1;2"), end="\r\n"))
    files = sheets.read_sheet_folder(spark, scratch)
    path = files.first().path
    assert [tuple(r)[1:] for r in sheets.sheet_config(files, path).collect()] == [(5, "Ada", "1;2")]


def test_stored_table_keeps_earlier_runs(spark, data_root, scratch):
    published, path = TableSource(f"{data_root}/sf0.001").published(spark), f"{scratch}/published"
    columns = [c for c in published.columns if c not in ("published_at",)]
    fresh = lambda day, hero: published.select(*columns).limit(1).withColumn("logymd", F.lit(day)).withColumn("heroid", F.lit(hero))
    heroes = lambda day: sorted(r.heroid for r in published_table(path).read(spark).where(F.col("logymd") == day).collect())
    publish_days(spark, published, fresh("2026-05-01", 1), ["2026-05-01"], path)
    files = {name: open(name, "rb").read() for name in glob.glob(f"{path}/rows/*/*/*.parquet")}
    publish_days(spark, published, fresh("2026-05-02", 2), ["2026-05-02"], path)
    assert (heroes("2026-05-01"), heroes("2026-05-02")) == ([1], [2])
    assert all(open(name, "rb").read() == content for name, content in files.items())
    publish_days(spark, published, fresh("2026-05-02", 3), ["2026-05-02"], path)
    publish_days(spark, published, fresh("2026-05-09", 3).limit(0), ["2026-05-01"], path)
    assert (heroes("2026-05-01"), heroes("2026-05-02")) == ([], [3])


def test_every_day_has_a_row(spark, data_root):
    base = f"{data_root}/sf0.01"
    days = {r.logymd for r in TableSource(base).plays(spark).select("logymd").distinct().collect()}
    assert {r.logymd for r in quality.zone_disagreements(spark, base).collect()} == days
    assert [tuple(r) for r in quality.flagged_play_loss(spark, base, days=["2001-01-01"]).collect()] == [("2001-01-01", 0, 0, 0, 0)]


@pytest.mark.parametrize("layout", ["file", "parts", "days"])
def test_streams_read_every_layout(spark, data_root, scratch, layout):
    base = f"{data_root}/sf0.001"
    if layout != "file":
        writer = TableSource(base).audit(spark).repartition(3).write
        (writer.partitionBy("logymd") if layout == "days" else writer).parquet(f"{scratch}/battle_audit.parquet")
    expected = TableSource(base).audit(spark).where("fake_ai != 0 and accountid is not null and zoneid is not null")
    got = jobs.streaming_flagged_accounts(spark, base if layout == "file" else scratch)
    assert got.count() == expected.select("logymd", "accountid", "zoneid").distinct().count()


def test_rings_are_found_among_strangers(spark):
    """Two made-up rings play three battles each; strangers meet once."""
    seats = [("d", battle, account) for ring in (0, 100) for battle in range(ring, ring + 3) for account in range(ring + 1, ring + 6)]
    seats += [("d", battle, 1000 + battle) for battle in (0, 1, 2, 100, 101, 102)] + [("d", 500, 1), ("d", 500, 101)]
    clean = spark.createDataFrame([(*s, 1) for s in seats], "logymd string, battleid long, accountid long, heroid long")
    got = {r.accountid: (r.community, r.community_size) for r in account_communities(clean).collect()}
    assert all(got[a] == (1, 5) for a in range(1, 6)) and all(got[a] == (101, 5) for a in range(101, 106))
    assert all(got[1000 + b] == (1000 + b, 1) for b in (0, 1, 2, 100, 101, 102))
