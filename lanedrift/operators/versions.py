"""Sheet versions: which valid sheet was in force when, what changed between versions, and fit.

Sheets are few and fixed in number, but nothing here collects them: versions
are ordered with window functions and matched to days with an as-of merge
(union of events sorted by time, carrying the last sheet forward).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.functions.lanes import declared_lane_labels, strip_unicode
from lanedrift.operators import reconcile
from lanedrift.sources import sheets
from lanedrift.spec import DEFAULT_SPEC, AuditSpec


def valid_sheets(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Files whose sheet check status is ``ok``, with their save time."""
    ok = sheets.sheet_checks(files, spec).where(F.col("status") == "ok").select("path")
    return files.join(ok, "path", "left_semi")


def newest_sheet(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> str | None:
    """Path of the valid sheet saved last, ties by greater path; ``None`` if no file is valid."""
    newest = valid_sheets(files, spec).orderBy(F.desc("modificationTime"), F.desc("path")).select("path").first()
    return newest and newest.path


def versioned_config(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Config rows with declared lanes for every valid sheet, keyed by ``path``."""
    valid = valid_sheets(files, spec)
    rows = sheets.config_rows(sheets.sheet_records(valid, spec), spec, strict=False)
    return reconcile.declared_lanes(rows, spec)


def duplicate_config_ids(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Per valid sheet, hero ids on more than one record, with the distinct lane lists they carry."""
    rows = versioned_config(files, spec)
    return rows.groupBy("path", "heroid").agg(
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("config_roadsort")).alias("lists")
    ).where(F.col("records") > 1)


def sheet_version_diff(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Heroes whose declared lanes changed, appeared or disappeared between consecutive valid sheets."""
    valid = valid_sheets(files, spec).select("path", "modificationTime")
    order = Window.orderBy("modificationTime", "path")
    chain = valid.withColumn("old_path", F.lag("path").over(order)).where(F.col("old_path").isNotNull())
    first = Window.partitionBy("path", "heroid").orderBy("record_no")
    heroes = versioned_config(files, spec).withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).select(
        "path", "heroid", "config_primary_route", "config_secondary_route"
    )
    new = chain.select("old_path", F.col("path").alias("new_path")).join(
        heroes.withColumnRenamed("path", "new_path"), "new_path"
    ).select("old_path", "new_path", "heroid", F.col("config_primary_route").alias("new_primary"),
             F.col("config_secondary_route").alias("new_secondary"))
    old = chain.select("old_path", F.col("path").alias("new_path")).join(
        heroes.withColumnRenamed("path", "old_path"), "old_path"
    ).select("old_path", "new_path", "heroid", F.col("config_primary_route").alias("old_primary"),
             F.col("config_secondary_route").alias("old_secondary"))
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    both = old.withColumn("_in_old", F.lit(1)).join(new.withColumn("_in_new", F.lit(1)), ["old_path", "new_path", "heroid"], "full")
    change = (
        F.when(~in_old, "added")
        .when(~in_new, "removed")
        .when(
            ~(F.col("old_primary").eqNullSafe(F.col("new_primary")) & F.col("old_secondary").eqNullSafe(F.col("new_secondary"))),
            "changed",
        )
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "old_path", "new_path", "heroid", "change", "old_primary", "old_secondary", "new_primary", "new_secondary"
    )


def sheets_in_force(days: DataFrame, files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """For each day, the latest valid sheet saved before the server-local day ended.

    An as-of merge: day ends and sheet saves are put on one time line; each day
    takes the last sheet seen before it (ties between saves by greater path).
    """
    offset = spec.day_utc_offset_hours
    day_end_utc = F.timestamp_micros(
        (F.unix_date(F.to_date("logymd")) + 1).cast("long") * F.lit(86_400_000_000) - F.lit(offset * 3600 * 1_000_000)
    )
    events = days.select(
        day_end_utc.alias("t"), F.lit(1).alias("kind"), F.col("logymd"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("timestamp").alias("saved_at"),
    ).unionByName(
        valid_sheets(files, spec).select(
            F.col("modificationTime").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("string").alias("logymd"),
            "path", F.col("modificationTime").alias("saved_at"),
        )
    )
    upto = Window.orderBy("t", "kind", "path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.select(
        "kind", "logymd",
        F.last("path", ignorenulls=True).over(upto).alias("path"),
        F.last("saved_at", ignorenulls=True).over(upto).alias("saved_at"),
    )
    return carried.where(F.col("kind") == 1).select("logymd", "path", "saved_at")


def sheet_fit(observed: DataFrame, files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Score each valid sheet against one day's observed lanes; ``fit_rank`` 1 fits best.

    Heroes without a config row in a sheet are counted from the number of
    observed heroes minus those matched, so no sheet-by-hero product is built.
    The observed total is a one-row aggregate attached to every sheet.
    """
    config = versioned_config(files, spec)
    matched = reconcile.compare_lanes(observed.join(config, "heroid"))
    per_sheet = matched.groupBy("path").agg(
        F.count(F.lit(1)).alias("_matched_rows"),
        F.count_if("mismatch").alias("_matched_mismatches"),
        F.count_distinct("heroid").alias("_matched_heroes"),
    )
    observed_rows = observed.agg(F.count(F.lit(1)).alias("_observed")).withColumn("_one", F.lit(1))
    valid = valid_sheets(files, spec).select("path", "modificationTime").withColumn("_one", F.lit(1))
    scored = valid.join(per_sheet, "path", "left").join(F.broadcast(observed_rows), "_one", "left")
    zero = F.lit(0).cast("bigint")
    unconfigured = F.col("_observed") - F.coalesce("_matched_heroes", zero)
    scored = scored.select(
        "path", "modificationTime",
        (F.coalesce("_matched_rows", zero) + unconfigured).alias("comparison_rows"),
        (F.coalesce("_matched_mismatches", zero) + unconfigured).alias("mismatches"),
        unconfigured.alias("unconfigured"),
    )
    rank = F.row_number().over(Window.orderBy("mismatches", F.desc("modificationTime"), "path"))
    return scored.withColumn("fit_rank", rank.cast("int")).select("path", "comparison_rows", "mismatches", "unconfigured", "fit_rank")


def lane_list_issues(files: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """Config records of valid sheets whose lane list the audit cannot read as written.

    ``issue`` is ``no_lane`` when no token is a sheet lane code, else
    ``unknown_code`` when some non-blank token is dropped (such as ``9``, ``4.0``
    or ``3,1``), else ``repeated_lane`` when a lane is declared twice.
    ``dropped`` lists the dropped non-blank tokens, trimmed.
    """
    rows = sheets.config_rows(sheets.sheet_records(valid_sheets(files, spec), spec), spec, strict=False)
    codes = list(spec.sheet_lane_codes)
    tokens = F.filter(F.transform(F.split(F.col("config_roadsort"), ";"), strip_unicode), lambda t: t != "")
    labels = declared_lane_labels(F.col("config_roadsort"), spec)
    dropped = F.filter(tokens, lambda t: ~t.isin(*codes))
    lanes = F.coalesce(F.size(labels), F.lit(0))
    issue = (
        F.when(lanes == 0, "no_lane")
        .when(F.size(dropped) > 0, "unknown_code")
        .when(F.size(F.array_distinct(labels)) < F.size(labels), "repeated_lane")
    )
    return rows.select(
        "path", "record_no", "heroid", "config_roadsort", F.coalesce(dropped, F.array().cast("array<string>")).alias("dropped"),
        lanes.cast("int").alias("lanes"), issue.alias("issue"),
    ).where(F.col("issue").isNotNull())
