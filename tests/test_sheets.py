"""Sheet decoding, record splitting, checks and strict ingestion on sheets built in the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lanedrift.operators import reconcile, versions
from lanedrift.sources import sheets

FIELDS = 62


def record(*values, width=FIELDS):
    cells = [f"f{i}" for i in range(width)]
    for i, v in enumerate(values):
        if v is not None:
            cells[i] = v
    return cells


def sheet_text(rows, preamble=None, line_end="\n"):
    preamble = preamble or [record("ID", "mName"), record("int", "string"), record("注释", "名称")]
    out = []
    for cells in preamble + rows:
        out.append("\t".join(cells))
    return line_end.join(out) + line_end


def lanes_record(hero_id, name, lanes, width=FIELDS):
    cells = record(hero_id, name, width=width)
    if width > 59:
        cells[59] = lanes
    return cells


def files_frame(spark, items):
    rows = [(path, datetime(2026, 3, 20 + i), len(content), bytearray(content)) for i, (path, content) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


BASIC = [lanes_record("71", "测试", "2;5;"), lanes_record("24", "", "4;3"), lanes_record("9", "x", "")]


@pytest.mark.parametrize(
    "encoding,expected",
    [("utf-8", "utf-8-sig"), ("utf-8-sig", "utf-8-sig"), ("utf-16", "utf-16"), ("gbk", "gbk")],
)
def test_one_sheet_in_every_encoding_gives_the_same_rows(spark, encoding, expected):
    content = sheet_text(BASIC).encode(encoding)
    files = files_frame(spark, [("s", content)])
    enc = sheets.sheet_encodings(files, ).first()
    assert enc.encoding == expected
    assert enc.chars == len(sheet_text(BASIC))
    rows = sheets.sheet_config(files, "s").orderBy("record_no").collect()
    assert [(r.record_no, r.heroid, r.hero_name, r.config_roadsort) for r in rows] == [
        (3, 71, "测试", "2;5;"),
        (4, 24, None, "4;3"),
        (5, 9, "x", None),
    ]


def test_cp1252_falls_through_gbk():
    # 'é' right before a tab is not valid GBK, so cp1252 is chosen.
    content = "ID\tcafé\tx\n".encode("cp1252")
    assert sheets.detect_encoding(content, ("utf-8-sig", "utf-8", "utf-16", "gbk", "cp1252"))[0] == "cp1252"


def test_undecodable_and_bomless_utf16():
    encodings = ("utf-8-sig", "utf-8", "utf-16", "gbk", "cp1252")
    assert sheets.detect_encoding(b"\x81\x8d\x8f\x90\x9d\xff", encodings) == (None, None)
    enc, _ = sheets.detect_encoding("ID\tname\n".encode("utf-16-le"), encodings)
    assert enc != "utf-16"


def test_preamble_counts_records_not_lines(spark):
    preamble = [record("ID", "mName"), record("int", '"第一行\n第二行"'), record("注释", "名称")]
    text = "\t".join(preamble[0]) + "\r\n\r\n" + "\t".join(preamble[1]) + "\r\n" + "\t".join(preamble[2]) + "\r\n"
    text += "\t".join(lanes_record("5", "n", "4")) + "\r\n"
    files = files_frame(spark, [("s", text.encode("utf-8"))])
    recs = sheets.sheet_records(files).orderBy("record_no").collect()
    assert [r.record_no for r in recs] == [0, 1, 2, 3]
    assert recs[1].fields[1] == "第一行\n第二行"
    rows = sheets.sheet_config(files, "s").collect()
    assert [(r.record_no, r.heroid) for r in rows] == [(3, 5)]


@pytest.mark.parametrize("width,ok", [(59, False), (60, True), (70, True)])
def test_width_check(spark, width, ok):
    rows = [lanes_record("1", "a", "4", width=width)]
    preamble = [record("ID", width=width), record("int", width=width), record("c", width=width)]
    files = files_frame(spark, [("s", sheet_text(rows, preamble).encode("utf-8"))])
    check = sheets.sheet_checks(files).first()
    assert (check.status == "ok") == ok
    assert check.max_fields == width
    if ok:
        assert sheets.sheet_config(files, "s").count() == 1
    else:
        with pytest.raises(Exception, match="too narrow"):
            sheets.sheet_config(files, "s").collect()


@pytest.mark.parametrize("bad_id", ["", "11a", " "])
def test_bad_id_fails_ingest(spark, bad_id):
    rows = BASIC + [lanes_record(bad_id, "b", "4")]
    files = files_frame(spark, [("s", sheet_text(rows).encode("utf-8"))])
    check = sheets.sheet_checks(files).first()
    assert (check.status, check.bad_ids) == ("bad_id", 1)
    with pytest.raises(Exception, match="non-integer id"):
        sheets.sheet_config(files, "s").collect()


def test_missing_or_undecodable_sheet_fails(spark):
    files = files_frame(spark, [("bad", b"\x81\x8d\x8f\x90\x9d")])
    with pytest.raises(Exception, match="decodes in none"):
        sheets.sheet_config(files, "bad").collect()
    with pytest.raises(Exception, match="not found"):
        sheets.sheet_config(files, "nowhere").collect()
    check = sheets.sheet_checks(files).first()
    assert (check.encoding, check.status, check.records, check.max_fields) == (None, "undecodable", None, None)


def test_duplicate_config_ids_multiply_rows(spark):
    rows = BASIC + [lanes_record("71", "again", "3")]
    files = files_frame(spark, [("s", sheet_text(rows).encode("utf-8"))])
    config = sheets.sheet_config(files, "s")
    schema = "logymd string, heroid long, gold_lane_pct double, mid_lane_pct double, roam_lane_pct double, jungle_lane_pct double, exp_lane_pct double, actual_primary string, actual_secondary string"
    observed = spark.createDataFrame([("d", 71, 0.3, 0.7, 0.0, 0.0, 0.0, "中路", None), ("d", 5, 1.0, 0.0, 0.0, 0.0, 0.0, "金币路", None)], schema)
    compared = reconcile.comparison(observed, config).collect()
    assert sorted((r.heroid, r.record_no) for r in compared) == [(5, None), (71, 3), (71, 6)]
    assert sheets.sheet_checks(files).first().repeated_ids == 1
    dup = versions.duplicate_config_ids(files).collect()
    assert [(r.heroid, r.records, list(r.lists)) for r in dup] == [(71, 2, ["2;5;", "3"])]


def test_version_diff_and_as_of(spark):
    old = sheet_text([lanes_record("1", "a", "4"), lanes_record("2", "b", "2;5"), lanes_record("3", "c", "3")])
    new = sheet_text([lanes_record("1", "a", "4;"), lanes_record("2", "b", "5;2"), lanes_record("4", "d", "1")])
    files = files_frame(spark, [("old", old.encode("utf-8")), ("new", new.encode("gbk"))])
    diff = {r.heroid: r.change for r in versions.sheet_version_diff(files).collect()}
    assert diff == {2: "changed", 3: "removed", 4: "added"}
    days = spark.createDataFrame([("2026-03-19",), ("2026-03-20",), ("2026-03-21",)], "logymd string")
    in_force = {r.logymd: r.path for r in versions.sheets_in_force(days, files).collect()}
    # Saves at 2026-03-20 00:00 and 2026-03-21 00:00 UTC; a day ends at 16:00 UTC.
    assert in_force == {"2026-03-19": None, "2026-03-20": "old", "2026-03-21": "new"}


def test_lane_list_issues(spark):
    rows = [lanes_record("1", "a", "4;3"), lanes_record("2", "b", "9;4"), lanes_record("3", "c", "3;3"),
            lanes_record("4", "d", "nan"), lanes_record("5", "e", ""), lanes_record("6", "f", " 2 ; 5;")]
    files = files_frame(spark, [("s", sheet_text(rows).encode("utf-8"))])
    got = {r.heroid: (r.issue, list(r.dropped), r.lanes) for r in versions.lane_list_issues(files).collect()}
    assert got == {2: ("unknown_code", ["9"], 1), 3: ("repeated_lane", [], 2), 4: ("no_lane", ["nan"], 0), 5: ("no_lane", [], 0)}
