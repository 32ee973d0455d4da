"""Constants and thresholds of the lane audit, gathered in one frozen spec.

Every operator takes an ``AuditSpec`` so that a deployment can change codes,
labels or thresholds without touching the operators. ``DEFAULT_SPEC`` holds the
values the audit has always used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five lanes, in the fixed order used to break ties between equal shares.
LANE_ORDER: tuple[str, ...] = ("gold", "mid", "roam", "jungle", "exp")

# Output labels of the five lanes.
LANE_LABELS: dict[str, str] = {
    "gold": "金币路",
    "mid": "中路",
    "roam": "游走",
    "jungle": "打野",
    "exp": "经验路",
}

# Lane codes as the play log writes them in `roadsort`.
LOG_LANE_CODES: dict[str, tuple[int, ...]] = {
    "gold": (1, 5),
    "mid": (2,),
    "roam": (3, 3000, 3001, 3002, 3003, 3004, 3005, 3101, 3105),
    "jungle": (4,),
    "exp": (101, 105),
}

# Lane codes as the configuration sheet writes them. Code 1 is exp here, not gold.
SHEET_LANE_CODES: dict[str, str] = {
    "1": "exp",
    "2": "mid",
    "3": "roam",
    "4": "jungle",
    "5": "gold",
}

# Encodings tried, in this order, when decoding a configuration sheet.
SHEET_ENCODINGS: tuple[str, ...] = ("utf-8-sig", "utf-8", "utf-16", "gbk", "cp1252")


@dataclass(frozen=True)
class AuditSpec:
    """Filters, codes and thresholds of the lane audit."""

    lane_order: tuple[str, ...] = LANE_ORDER
    lane_labels: dict[str, str] = field(default_factory=lambda: dict(LANE_LABELS))
    log_lane_codes: dict[str, tuple[int, ...]] = field(default_factory=lambda: dict(LOG_LANE_CODES))
    sheet_lane_codes: dict[str, str] = field(default_factory=lambda: dict(SHEET_LANE_CODES))
    # Zones at or above this id are test zones.
    test_zone_start: int = 57000
    # Play-log battle type of ranked battles.
    ranked_battle_type: int = 2
    # Lowest allowed `minranklevel`.
    min_rank_level: int = 16
    # Human match modes (`realpvptype`).
    human_modes: tuple[int, ...] = (1, 2, 59, 90)
    # Battle-server modes (`pvptype`) that count as ranked.
    ranked_pvp_types: tuple[int, ...] = (2,)
    # Players per complete battle.
    roster_size: int = 10
    # Least clean plays for a hero to get shares.
    min_support: int = 10
    # A second lane counts as secondary only strictly above this share.
    secondary_threshold: float = 0.30
    # Decimals kept in shares.
    share_decimals: int = 4
    # Most share rows per day the warehouse query returns.
    result_cap: int = 50000
    # Mismatch blocks shown in one digest message.
    digest_rows: int = 20
    # Sheet layout: records skipped at the top, and field positions used.
    sheet_preamble_records: int = 3
    sheet_min_fields: int = 60
    sheet_id_field: int = 0
    sheet_name_field: int = 1
    sheet_lanes_field: int = 59
    sheet_encodings: tuple[str, ...] = SHEET_ENCODINGS
    # Offset of the server-local day from UTC, in hours.
    day_utc_offset_hours: int = 8

    @property
    def known_codes(self) -> tuple[int, ...]:
        return tuple(c for lane in self.lane_order for c in self.log_lane_codes[lane])

    def label(self, lane: str) -> str:
        return self.lane_labels[lane]


DEFAULT_SPEC = AuditSpec()
