"""Lane expressions: code bucketing, exact share rounding, ranking, sheet codes, reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanedrift.spec import DEFAULT_SPEC, AuditSpec

# Java regex that trims every Unicode white space character (tabs, no-break and
# ideographic spaces included) from both ends of a string.
_UNICODE_TRIM = r"(?U)^\s+|\s+$"


def lane_name(code: Column, spec: AuditSpec = DEFAULT_SPEC) -> Column:
    """English lane name of a play-log lane code, or null for any other code."""
    expr = None
    for lane in spec.lane_order:
        cond = code.isin(*spec.log_lane_codes[lane])
        expr = F.when(cond, F.lit(lane)) if expr is None else expr.when(cond, F.lit(lane))
    return expr


def lane_count_columns(code: Column, spec: AuditSpec = DEFAULT_SPEC, suffix: str = "_n") -> list[Column]:
    """Conditional counts, one per lane, for use inside ``agg``; an unused lane counts 0."""
    return [
        F.count_if(code.isin(*spec.log_lane_codes[lane])).alias(f"{lane}{suffix}")
        for lane in spec.lane_order
    ]


def rounded_share(count: Column, total: Column, spec: AuditSpec = DEFAULT_SPEC) -> Column:
    """``count / total`` rounded half up to the spec's decimals, as a double.

    Integer arithmetic keeps the rounding exact: 57 of 800 gives 0.0713.
    """
    scale = 10 ** spec.share_decimals
    numerator = count.cast("long") * (2 * scale) + total.cast("long")
    denominator = total.cast("long") * 2
    quotient = F.floor(numerator / denominator)
    # Correct the rare case where double division lands just off an integer.
    quotient = (
        F.when(quotient * denominator > numerator, quotient - 1)
        .when((quotient + 1) * denominator <= numerator, quotient + 1)
        .otherwise(quotient)
    )
    return (quotient.cast("double") / F.lit(float(scale))).cast("double")


def lane_share_columns(
    counts_prefix: str = "", spec: AuditSpec = DEFAULT_SPEC, total: str = "total", suffix: str = "_n"
) -> list[Column]:
    """The five ``<lane>_lane_pct`` shares from ``<lane>_n`` and ``total`` columns."""
    return [
        rounded_share(F.col(f"{counts_prefix}{lane}{suffix}"), F.col(total), spec).alias(f"{lane}_lane_pct")
        for lane in spec.lane_order
    ]


def ranked_lanes(spec: AuditSpec = DEFAULT_SPEC, share_suffix: str = "_lane_pct") -> Column:
    """Array of ``struct(share, tie, lane)`` sorted by share descending, ties in lane order.

    ``lane`` holds the output label. Works on the rounded shares, as the audit does.
    """
    items = [
        F.struct(
            (-F.col(f"{lane}{share_suffix}")).alias("neg_share"),
            F.lit(i).alias("tie"),
            F.lit(spec.label(lane)).alias("lane"),
            F.col(f"{lane}{share_suffix}").alias("share"),
        )
        for i, lane in enumerate(spec.lane_order)
    ]
    return F.array_sort(F.array(*items))


def observed_lane_columns(ranked: Column, spec: AuditSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Primary lane, secondary lane (only above the threshold) and the second share."""
    first = F.get(ranked, 0)
    second = F.get(ranked, 1)
    return {
        "actual_primary": first["lane"],
        "actual_secondary": F.when(second["share"] > F.lit(spec.secondary_threshold), second["lane"]),
        "second_share": second["share"],
    }


def strip_unicode(text: Column) -> Column:
    """Trim all Unicode white space from both ends."""
    return F.regexp_replace(text, _UNICODE_TRIM, "")


def declared_lane_labels(lane_list: Column, spec: AuditSpec = DEFAULT_SPEC) -> Column:
    """Decode a sheet lane list such as ``'4;3;'`` into an ordered array of labels.

    Tokens are split on ``;`` and trimmed; only exact sheet codes survive, in order
    and with repeats, so ``'9'``, ``'4.0'``, ``'04'``, ``'nan'`` and blanks vanish.
    """
    pairs = []
    for code, lane in spec.sheet_lane_codes.items():
        pairs += [F.lit(code), F.lit(spec.label(lane))]
    mapping = F.create_map(*pairs)
    tokens = F.transform(F.split(lane_list, ";"), strip_unicode)
    return F.array_compact(F.transform(tokens, lambda t: F.try_element_at(mapping, t)))


def reason_text(
    actual_primary: Column,
    actual_secondary: Column,
    config_primary: Column,
    config_secondary: Column,
    primary_differs: Column,
    secondary_differs: Column,
) -> Column:
    """``主路(A != C)`` and ``副路(a != c)`` for the differing positions, joined by ``|``.

    A missing declared primary prints as ``None``; a missing secondary as ``无``.
    """
    primary = F.when(
        primary_differs,
        F.format_string("主路(%s != %s)", actual_primary, F.coalesce(config_primary, F.lit("None"))),
    )
    secondary = F.when(
        secondary_differs,
        F.format_string(
            "副路(%s != %s)",
            F.coalesce(actual_secondary, F.lit("无")),
            F.coalesce(config_secondary, F.lit("无")),
        ),
    )
    return F.concat_ws("|", primary, secondary)


def percent_text(share: Column) -> Column:
    """A share as percent text with two decimals: 0.7593 gives ``75.93%``."""
    return F.format_string("%.2f%%", share * F.lit(100.0))
