"""Configuration sheets: encoding detection, record splitting, checks and config rows.

A sheet folder is read with ``spark.read.format("binaryFile")`` (columns
``path, modificationTime, length, content``). Each file is decoded and split into
records by one Python task with the standard ``codecs`` and ``csv`` modules,
because Spark's CSV reader cannot detect encodings strictly nor skip records.
Everything after the split (widths, ids, duplicates, lane lists) is Spark
expressions. ``binaryFile`` never splits a file, so the work scales with the
number of sheets, and one sheet's records always fit in one task.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanedrift.spec import DEFAULT_SPEC, SHEET_ENCODINGS, AuditSpec

RECORD_SCHEMA = "path string, encoding string, record_no int, fields array<string>"
ENCODING_SCHEMA = "path string, encoding string, chars bigint"

_BOMS = (b"\xff\xfe", b"\xfe\xff")


def read_sheet_folder(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """All files under ``folder`` as ``path, modificationTime, length, content`` rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def detect_encoding(content: bytes | None, encodings: Sequence[str]) -> tuple[str | None, str | None]:
    """First encoding that decodes all of ``content`` strictly, and the text without a BOM.

    UTF-16 is accepted only with a byte-order mark, since BOM-less UTF-16
    decoding accepts many byte strings and returns nonsense.
    """
    if content is None:
        return None, None
    for encoding in encodings:
        if encoding.replace("_", "-").lower() == "utf-16" and not content.startswith(_BOMS):
            continue
        try:
            text = content.decode(encoding)
        except (UnicodeDecodeError, LookupError):
            continue
        if text.startswith("﻿"):
            text = text[1:]
        return encoding, text
    return None, None


def split_records(text: str) -> list[list[str]]:
    """Tab-separated records; double quotes enclose fields that may hold tabs or line breaks.

    Records end at ``\\n`` or ``\\r\\n``; blank lines are not records.
    """
    csv.field_size_limit(sys.maxsize)
    # The reader would also end a record at a lone carriage return, so another character stands in for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = re.sub(r"\r(?!\n)", stand_in, text)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter="\t", quotechar='"', doublequote=True, strict=False)
    return [[field.replace(stand_in, "\r") for field in row] for row in reader if row]


# A field: quoted text with doubled quotes, if any, and then plain text up to a tab or a line end.
_FIELD = re.compile(r'(?:"(?:[^"]|"")*(?:"|\Z))?(?:[^\t\r\n]|\r(?!\n))*')


def field_places(text: str) -> list[list[tuple[int, int]]]:
    """Start and end of every field of the records that ``split_records`` finds, quotes included."""
    records, at = [], 0
    while at < len(text):
        fields = [_FIELD.match(text, at).span()]
        while text.startswith("\t", fields[-1][1]):
            fields.append(_FIELD.match(text, fields[-1][1] + 1).span())
        if len(fields) > 1 or fields[0][0] < fields[0][1]:
            records.append(fields)
        at = fields[-1][1] + (2 if text.startswith("\r\n", fields[-1][1]) else 1)
    return records


def rewrite_field(content: bytes, field: int, values: dict[int, str], encodings: Sequence[str] = SHEET_ENCODINGS) -> bytes:
    """``content`` with other text in ``field`` of the records numbered in ``values``; every other byte stays.

    A record that ends before the field gets empty fields up to it.
    """
    encoding, text = detect_encoding(content, encodings)
    if encoding is None:
        raise ValueError(f"the sheet decodes in none of {list(encodings)}")
    if encoding.replace("_", "-").lower() == "utf-16":
        encoding = "utf-16-le" if content.startswith(_BOMS[0]) else "utf-16-be"
    codec = "utf-8" if encoding == "utf-8-sig" else encoding
    places, pieces, at = field_places(text), [], 0
    for record in sorted(values):
        own = places[record]
        missing = field + 1 - len(own)
        start, end = own[field] if missing <= 0 else (own[-1][1], own[-1][1])
        pieces += [text[at:start], "\t" * max(missing, 0) + values[record]]
        at = end
    # The mark before the text, if there is one, is what encoding the text leaves out.
    mark = content[: len(content) - len(text.encode(codec))]
    return mark + "".join([*pieces, text[at:]]).encode(codec)


def _record_batches(batches: Iterator[pd.DataFrame], encodings: Sequence[str], least_fields: int | None) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            if content is None:
                if least_fields is not None:
                    raise ValueError(f"configuration sheet not found: {path}")
                continue
            encoding, text = detect_encoding(bytes(content), encodings)
            if encoding is None:
                if least_fields is not None:
                    raise ValueError(f"configuration sheet {path} decodes in none of {list(encodings)}")
                continue
            records = split_records(text)
            if least_fields is not None and max(map(len, records), default=0) < least_fields:
                raise ValueError(f"configuration sheet too narrow: {path} has no record of {least_fields} fields")
            yield pd.DataFrame(
                {
                    "path": [path] * len(records),
                    "encoding": [encoding] * len(records),
                    "record_no": pd.Series(range(len(records)), dtype="int32"),
                    "fields": records,
                }
            )


def sheet_records(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC, strict: bool = False) -> DataFrame:
    """Every record of every decodable sheet, numbered from 0 in file order, preamble included.

    With ``strict`` a missing or undecodable file, or one without a record of
    ``sheet_min_fields`` fields, fails the job instead of being skipped.
    """
    encodings = tuple(spec.sheet_encodings)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _record_batches(batches, encodings, spec.sheet_min_fields if strict else None)

    return files.select("path", "content").mapInPandas(decode, RECORD_SCHEMA)


def sheet_encodings(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Each file's detected encoding and decoded length in characters (null if undecodable)."""
    encodings = tuple(spec.sheet_encodings)

    def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [detect_encoding(None if c is None else bytes(c), encodings) for c in batch["content"]]
            yield pd.DataFrame(
                {
                    "path": batch["path"],
                    "encoding": [enc for enc, _ in found],
                    "chars": pd.array([None if text is None else len(text) for _, text in found], dtype="Int64"),
                }
            )

    return files.select("path", "content").mapInPandas(detect, ENCODING_SCHEMA)


def _id_is_integer(field0):
    """Digits with an optional sign, within the range of a bigint."""
    digits = F.regexp_replace(field0, r"(?U)^\s+|\s+$", "").rlike(r"^[+-]?[0-9]+$")
    return F.coalesce(digits, F.lit(False)) & _id_value(field0).isNotNull()


def _id_value(field0):
    return F.regexp_replace(field0, r"(?U)^\s+|\s+$", "").try_cast("bigint")


def sheet_checks(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Validate every sheet: encoding, record count, width, bad ids, repeated ids and status."""
    records = sheet_records(files, spec)
    field0 = F.get(F.col("fields"), spec.sheet_id_field)
    body = F.col("record_no") >= spec.sheet_preamble_records
    per_record = records.select(
        "path",
        "record_no",
        F.size("fields").alias("width"),
        body.alias("body"),
        (body & ~_id_is_integer(field0)).alias("bad_id"),
        F.when(body & _id_is_integer(field0), _id_value(field0)).alias("heroid"),
    )
    stats = per_record.groupBy("path").agg(
        F.count_if("body").alias("records"),
        F.max("width").cast("int").alias("max_fields"),
        F.count_if("bad_id").alias("bad_ids"),
    )
    repeated = (
        per_record.where(F.col("heroid").isNotNull())
        .groupBy("path", "heroid")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("path")
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    checks = (
        sheet_encodings(files, spec)
        .join(stats, "path", "left")
        .join(repeated, "path", "left")
        .select(
            "path",
            "encoding",
            F.when(F.col("encoding").isNotNull(), F.coalesce("records", F.lit(0))).cast("bigint").alias("records"),
            "max_fields",
            F.when(F.col("encoding").isNotNull(), F.coalesce("bad_ids", F.lit(0))).cast("bigint").alias("bad_ids"),
            F.when(F.col("encoding").isNotNull(), F.coalesce("repeated_ids", F.lit(0))).cast("bigint").alias("repeated_ids"),
        )
    )
    status = (
        F.when(F.col("encoding").isNull(), "undecodable")
        .when(F.coalesce(F.col("max_fields"), F.lit(0)) < spec.sheet_min_fields, "too_narrow")
        .when(F.col("bad_ids") > 0, "bad_id")
        .otherwise("ok")
    )
    return checks.withColumn("status", status)


def config_rows(records: DataFrame, spec: AuditSpec = DEFAULT_SPEC, strict: bool = True) -> DataFrame:
    """Hero config rows (``record_no, heroid, hero_name, config_roadsort``) from sheet records.

    The first ``sheet_preamble_records`` records are skipped. With ``strict`` a sheet
    whose widest record is narrower than ``sheet_min_fields``, or a record whose id
    is blank or not an integer, fails the job when the rows are computed.
    """
    width = F.max(F.size("fields")).over(Window.partitionBy("path"))
    field0 = F.get(F.col("fields"), spec.sheet_id_field)
    ids = _id_value(field0)
    if strict:
        ids = (
            F.when(
                F.col("_width") < spec.sheet_min_fields,
                F.raise_error(F.concat(F.lit("configuration sheet too narrow: "), F.col("path"))),
            )
            .when(
                ~_id_is_integer(field0),
                F.raise_error(
                    F.concat(
                        F.lit("configuration sheet has a blank or non-integer id: "),
                        F.col("path"),
                        F.lit(" record "),
                        F.col("record_no").cast("string"),
                    )
                ),
            )
            .otherwise(ids)
        )
    return (
        records.withColumn("_width", width)
        .where(F.col("record_no") >= spec.sheet_preamble_records)
        .select(
            "path",
            "record_no",
            ids.cast("bigint").alias("heroid"),
            F.nullif(F.get(F.col("fields"), spec.sheet_name_field), F.lit("")).alias("hero_name"),
            F.nullif(F.get(F.col("fields"), spec.sheet_lanes_field), F.lit("")).alias("config_roadsort"),
        )
    )


def sheet_config(files: DataFrame, sheet_path: str, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Config rows of the one sheet at ``sheet_path``; an invalid or missing sheet fails the job."""
    spark = files.sparkSession
    wanted = spark.createDataFrame([(sheet_path,)], "path string")
    chosen = wanted.join(files.select("path", "content"), "path", "left")
    return config_rows(sheet_records(chosen, spec, strict=True), spec, strict=True).drop("path")
