"""Scalar column expressions: parsing, outcomes, phases, formatting.

All are native Spark expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for a win, a draw and a loss.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0
# Labels of the three-class outcome: away win, draw, home win.
AWAY_WIN, DRAW, HOME_WIN = 0, 1, 2
# Probabilities used when a prediction is unusable (a NaN or all zero).
FALLBACK_HOME, FALLBACK_DRAW, FALLBACK_AWAY = 0.33, 0.33, 0.34


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def market_value_eur(text) -> Column:
    """'€12.50m' -> 12500000.0, '€750K' -> 750000.0, '€300' -> 300.0; else NULL.

    The euro sign is removed; m/M multiplies by a million, k/K by a
    thousand.  Anything else ('-', 'Unknown', '€1.05bn') is NULL.
    """
    s = F.regexp_replace(_c(text), "€", "")
    pattern = r"^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*([mMkK]?)\s*$"
    number = F.regexp_extract(s, pattern, 1)
    suffix = F.lower(F.regexp_extract(s, pattern, 2))
    value = F.when(number == "", F.lit(None)).otherwise(number.try_cast("double"))
    return (F.when(suffix == "m", value * 1_000_000)
            .when(suffix == "k", value * 1_000)
            .otherwise(value))


def boolean_text(text) -> Column:
    """' TRUE ' -> true; 'false' or '' -> false; anything else or NULL -> NULL."""
    t = F.lower(F.trim(_c(text)))
    return (F.when(t == "true", F.lit(True))
            .when((t == "false") | (t == ""), F.lit(False)))


def percentage_fraction(text) -> Column:
    """'55%' -> 0.55; unparseable text -> NULL."""
    t = F.trim(F.regexp_replace(_c(text), "%", ""))
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast("double") / 100)


def side_points(goals_for, goals_against) -> Column:
    """3 / 1 / 0 for more / equal / fewer goals; NULL when a score is missing."""
    gf, ga = _c(goals_for), _c(goals_against)
    return (F.when(gf.isNull() | ga.isNull(), F.lit(None).cast("int"))
            .when(gf > ga, F.lit(WIN_POINTS))
            .when(gf == ga, F.lit(DRAW_POINTS))
            .otherwise(F.lit(LOSS_POINTS)))


def match_label(home_score="home_score", away_score="away_score") -> Column:
    """2 home win, 1 draw, 0 away win; NULL when unplayed."""
    h, a = _c(home_score), _c(away_score)
    return (F.when(h.isNull() | a.isNull(), F.lit(None).cast("int"))
            .when(h > a, F.lit(HOME_WIN))
            .when(h == a, F.lit(DRAW))
            .otherwise(F.lit(AWAY_WIN)))


def outcome_text(label) -> Column:
    lab = _c(label)
    return (F.when(lab == HOME_WIN, "Home Win").when(lab == DRAW, "Draw")
            .when(lab == AWAY_WIN, "Away Win"))


def season_phase_flags(round_col="round", early_before: int = 10, late_from: int = 28) -> list[Column]:
    """is_early_season, is_mid_season, is_late_season as 0/1 ints (all 0 for NULL)."""
    r = _c(round_col)
    early = F.when(r < early_before, 1).otherwise(0)
    mid = F.when((r >= early_before) & (r < late_from), 1).otherwise(0)
    late = F.when(r >= late_from, 1).otherwise(0)
    return [early.alias("is_early_season"), mid.alias("is_mid_season"),
            late.alias("is_late_season")]


def lineup_names(text) -> Column:
    """'4-3-3: A, B,, C' -> ['A', 'B', 'C']; NULL -> NULL.

    Everything up to the first colon is dropped (the whole text is kept when
    there is none), pieces are split on commas, trimmed, and empty ones
    removed.
    """
    body = F.regexp_replace(_c(text), "^[^:]*:", "")
    parts = F.transform(F.split(body, ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def comma_names(text) -> Column:
    """'A, B,, C' -> ['A', 'B', 'C'] (bench lists have no formation)."""
    parts = F.transform(F.split(_c(text), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def season_start_year(season="season") -> Column:
    """'2019-2020' -> 2019."""
    return F.substring(_c(season), 1, 4).try_cast("int")


def season_text(start_year) -> Column:
    """2019 -> '2019-2020'."""
    y = _c(start_year).cast("int")
    return F.concat_ws("-", y.cast("string"), (y + 1).cast("string"))


def league_key(display_name) -> Column:
    """'Lunuia Premier Division' -> 'lunuiapremierdivision'."""
    return F.regexp_replace(F.lower(_c(display_name)), r"\s+", "")


def predicted_label(away="away_win_prob", draw="draw_prob", home="home_win_prob") -> Column:
    """Position of the largest of [away, draw, home] with NULL read as 0.

    Ties go to the lowest position; a NaN ranks above every number and the
    first NaN wins, matching Spark's NaN ordering.
    """
    vec = F.array(*[F.coalesce(_c(x), F.lit(0.0)) for x in (away, draw, home)])
    return (F.array_position(vec, F.array_max(vec)) - 1).cast("int")


def percent_text(prob, decimals: int = 1) -> Column:
    """0.5234 -> '52.3%' (half to even on the exact double); NULL -> '0.0%'; NaN -> NULL."""
    p = F.coalesce(_c(prob), F.lit(0.0))
    txt = F.regexp_replace(F.format_number(p * 100, decimals), ",", "")
    return F.when(F.isnan(p), F.lit(None).cast("string")).otherwise(F.concat(txt, F.lit("%")))


def normalized_probabilities(home="home_win_prob", draw="draw_prob", away="away_win_prob") -> list[Column]:
    """Usable (home, draw, away) probabilities for simulation and scoring.

    NULL counts as 0; a NaN or a zero sum falls back to 0.33 / 0.33 / 0.34;
    otherwise each is divided by the sum.
    """
    h, d, a = (F.coalesce(_c(x), F.lit(0.0)) for x in (home, draw, away))
    total = h + d + a
    bad = F.isnan(h) | F.isnan(d) | F.isnan(a) | (total == 0)
    return [F.when(bad, F.lit(FALLBACK_HOME)).otherwise(h / total).alias("p_home"),
            F.when(bad, F.lit(FALLBACK_DRAW)).otherwise(d / total).alias("p_draw"),
            F.when(bad, F.lit(FALLBACK_AWAY)).otherwise(a / total).alias("p_away")]


def split_score(text, sep_pattern: str = "[–:-]") -> tuple[Column, Column]:
    """'2–1' or '2:1' -> (2, 1); anything else -> (NULL, NULL)."""
    pattern = rf"^\s*(\d+)\s*{sep_pattern}\s*(\d+)\s*$"
    t = _c(text)
    ok = t.rlike(pattern)
    return (F.when(ok, F.regexp_extract(t, pattern, 1).try_cast("int")),
            F.when(ok, F.regexp_extract(t, pattern, 2).try_cast("int")))


def split_ratio(text) -> tuple[Column, Column]:
    """'5 of 14 — 36%' or '36% — 5 of 14' -> (5, 14)."""
    pattern = r"(\d+)\s+of\s+(\d+)"
    t = _c(text)
    ok = t.rlike(pattern)
    return (F.when(ok, F.regexp_extract(t, pattern, 1).try_cast("int")),
            F.when(ok, F.regexp_extract(t, pattern, 2).try_cast("int")))
