"""Canonical codes and small label ladders, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch type codes per family.
FASTBALL_CODES = ["FF", "FT", "FA", "SI", "FC"]
BREAKING_CODES = ["SL", "CU", "KC", "SV", "ST"]
OFFSPEED_CODES = ["CH", "FS", "EP", "SC"]

# Call codes that count as a strike.
STRIKE_CALL_CODES = ["C", "S", "F", "T", "W", "M"]

# Half-width of home plate in feet, used by the strike-zone test.
PLATE_HALF_WIDTH_FT = 0.83


def clean_code(c) -> Column:
    """Trim and upper-case a code; null stays null."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def canonical_side(c, allowed=("L", "R"), default: str = "U") -> Column:
    """Trim and upper-case a side code; anything outside ``allowed`` (or null) becomes ``default``."""
    v = clean_code(c)
    return F.when(v.isin(*allowed), v).otherwise(F.lit(default))


def pitch_family(code) -> Column:
    """Family of an already canonical pitch type code."""
    v = F.col(code) if isinstance(code, str) else code
    return (F.when(v.isNull(), "unknown")
            .when(v.isin(*FASTBALL_CODES), "fastball")
            .when(v.isin(*BREAKING_CODES), "breaking")
            .when(v.isin(*OFFSPEED_CODES), "offspeed")
            .otherwise("other"))


def tier(c, ladder: list[tuple[float, str]], top: str) -> Column:
    """Ordered tier label: the first ``(upper_bound, label)`` with value < bound, else ``top``.

    Null input gives null.
    """
    v = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in ladder:
        expr = (F.when(v < bound, label) if expr is None else expr.when(v < bound, label))
    expr = expr.otherwise(top) if expr is not None else F.lit(top)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr)


def in_zone(plate_x="plate_x", plate_z="plate_z", sz_top="sz_top", sz_bot="sz_bot") -> Column:
    """Pitch inside the strike zone box; null when any input is null."""
    px, pz, top, bot = (F.col(x) for x in (plate_x, plate_z, sz_top, sz_bot))
    known = px.isNotNull() & pz.isNotNull() & top.isNotNull() & bot.isNotNull()
    inside = (bot <= pz) & (pz <= top) & (F.abs(px) <= F.lit(PLATE_HALF_WIDTH_FT))
    return F.when(known, inside)
