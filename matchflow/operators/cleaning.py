"""Cleaning of the match table: rounds, missing stats, outliers, scaling.

Column statistics are computed with one aggregate over the table and
joined back as a single row (a cross join with one row is a broadcast of
known size).  Exact percentiles keep a count per distinct value; match
statistics are small integers, so that state stays small at any scale.

The cleaning steps pass the columns named in ``keep`` through unchanged, so that steps
can follow each other without joining their results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.schemas import COUNT_STATS, MATCH_KEY, STAT_COLUMNS
from matchflow.sources.matches import MATCHES_SQL, played


def interpolate_rounds(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill NULL rounds by linear interpolation over the date per league-season.

    Known points are the dates carrying a round (the highest on that date).
    A NULL round takes the straight-line value between the nearest known
    dates around it, rounded half to even, or the end value outside the
    known range.  League-seasons with fewer than two known rounds keep
    their NULLs.  The date-level table is bounded by the calendar: at most
    one row per day and league-season.
    """
    ls = ["league", "season"]
    per_day = matches.groupBy(*ls, "match_date").agg(
        F.max("round").alias("kr"), F.count("round").alias("kc"))
    by_date = Window.partitionBy(*ls).orderBy("match_date")
    known = F.when(F.col("kr").isNotNull(), F.struct(F.col("match_date").alias("d"),
                                                     F.col("kr").alias("r")))
    lines = per_day.select(
        *ls, "match_date", "kr",
        F.sum("kc").over(Window.partitionBy(*ls)).alias("n_known"),
        F.last(known, ignorenulls=True).over(
            by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("prev"),
        F.first(known, ignorenulls=True).over(
            by_date.rowsBetween(0, Window.unboundedFollowing)).alias("next"))
    span = F.datediff(F.col("next.d"), F.col("prev.d"))
    between = (F.col("prev.r") + (F.col("next.r") - F.col("prev.r"))
               * F.datediff(F.col("match_date"), F.col("prev.d")) / span)
    value = (F.when(F.col("n_known") < 2, F.lit(None))
             .when(F.col("kr").isNotNull(), F.col("kr"))
             .when(F.col("prev").isNull(), F.col("next.r"))
             .when(F.col("next").isNull(), F.col("prev.r"))
             .otherwise(F.bround(between, 0)))
    fill = lines.select(*ls, "match_date", value.cast("int").alias("fill_round"))
    return (matches.join(fill, [*ls, "match_date"], "left")
            .select(*MATCH_KEY, "league",
                    F.coalesce("round", "fill_round").cast("int").alias("round"), *keep))


def impute_team_stats(matches: DataFrame, stats: list[str] = STAT_COLUMNS,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Fill NULL stats: team-side median, then league-season median, then 0.

    A NULL ``home_x`` takes the median of ``home_x`` over the same home
    team's matches in the league-season (likewise away); values still NULL
    take the league-season median computed after that first fill.  Filled
    values are rounded half to even; stored values are kept as they are.
    """
    ls = ["league", "season"]
    home = [c for c in stats if c.startswith("home_")]
    away = [c for c in stats if c.startswith("away_")]
    home_med = matches.groupBy(*ls, "home_team").agg(
        *[F.median(c).alias(f"tm_{c}") for c in home])
    away_med = matches.groupBy(*ls, "away_team").agg(
        *[F.median(c).alias(f"tm_{c}") for c in away])
    first = (matches.join(home_med, [*ls, "home_team"], "left")
             .join(away_med, [*ls, "away_team"], "left")
             .select(*MATCH_KEY, "league", *[c for c in keep if c != "league"],
                     *[F.col(c) for c in stats],
                     *[F.coalesce(F.col(c).cast("double"), F.col(f"tm_{c}")).alias(f"f1_{c}")
                       for c in stats]))
    ls_med = first.groupBy(*ls).agg(*[F.median(f"f1_{c}").alias(f"lm_{c}") for c in stats])
    filled = first.join(ls_med, ls, "left")
    return filled.select(
        *MATCH_KEY,
        *[F.when(F.col(c).isNotNull(), F.col(c))
          .otherwise(F.bround(F.coalesce(f"f1_{c}", f"lm_{c}", F.lit(0.0)), 0).cast("int"))
          .alias(c) for c in stats], *keep)


def clip_outliers(matches: DataFrame, stats: list[str] = STAT_COLUMNS, k: float = 1.5,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Clip each stat column to [Q1 - k IQR, Q3 + k IQR] over the whole table.

    NULL becomes 0 first; quartiles interpolate linearly between order
    statistics; clipped values are rounded half to even.
    """
    filled = matches.select(*MATCH_KEY, *keep, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in stats])
    q = filled.agg(*[F.percentile(c, [0.25, 0.75]).alias(f"q_{c}") for c in stats])
    out = filled.crossJoin(F.broadcast(q))
    cols = []
    for c in stats:
        q1, q3 = F.col(f"q_{c}")[0], F.col(f"q_{c}")[1]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        x = F.col(c).cast("double")
        clipped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
        cols.append(F.bround(clipped, 0).cast("int").alias(c))
    return out.select(*MATCH_KEY, *cols, *keep)


def integerize_stats(matches: DataFrame, stats: list[str] = STAT_COLUMNS,
                     keep: Sequence[str] = ()) -> DataFrame:
    """NULL stats become 0 and count stats their absolute value; scores untouched."""
    counts = {f"{side}_{s}" for s in COUNT_STATS for side in ("home", "away")}

    def fix(c: str) -> F.Column:
        v = F.coalesce(F.col(c), F.lit(0))
        return (F.abs(v) if c in counts else v).cast("int").alias(c)

    return matches.select(*MATCH_KEY, "home_score", "away_score", *[fix(c) for c in stats], *keep)


def robust_scale(matches: DataFrame, stats: list[str] = STAT_COLUMNS) -> DataFrame:
    """(x - median) / IQR per column over non-NULL values; divisor 1 when IQR is 0."""
    q = matches.agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(f"q_{c}") for c in stats])
    out = matches.crossJoin(F.broadcast(q))
    cols = []
    for c in stats:
        q1, med, q3 = (F.col(f"q_{c}")[i] for i in range(3))
        iqr = F.when(q3 == q1, F.lit(1.0)).otherwise(q3 - q1)
        cols.append(((F.col(c) - med) / iqr).cast("double").alias(c))
    return out.select(*MATCH_KEY, *cols)


def standard_scale(matches: DataFrame, stats: list[str] = STAT_COLUMNS,
                   only_played: bool = True) -> DataFrame:
    """Z-scores with the population deviation (divisor 1 for a constant column)."""
    rows = matches.where(played()) if only_played else matches
    s = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in stats],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in stats])
    out = rows.crossJoin(F.broadcast(s))
    cols = []
    for c in stats:
        sd = F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))
        cols.append(((F.col(c) - F.col(f"m_{c}")) / sd).cast("double").alias(c))
    return out.select(*MATCH_KEY, *cols)


# --- DuckDB references -----------------------------------------------------

INTERPOLATE_ROUNDS_SQL = f"""
WITH m AS ({MATCHES_SQL}),
kd AS (SELECT league, season, match_date AS d, max(round) AS r FROM m
       WHERE round IS NOT NULL GROUP BY ALL),
nk AS (SELECT league, season, count(round) AS n FROM m GROUP BY ALL),
x AS (
  SELECT m.*, nk.n,
    (SELECT r FROM kd WHERE kd.league = m.league AND kd.season = m.season AND kd.d = m.match_date) AS same,
    (SELECT max(d) FROM kd WHERE kd.league = m.league AND kd.season = m.season AND kd.d < m.match_date) AS pd,
    (SELECT min(d) FROM kd WHERE kd.league = m.league AND kd.season = m.season AND kd.d > m.match_date) AS nd
  FROM m JOIN nk USING (league, season)),
y AS (
  SELECT x.*,
    (SELECT r FROM kd WHERE kd.league = x.league AND kd.season = x.season AND kd.d = x.pd) AS pr,
    (SELECT r FROM kd WHERE kd.league = x.league AND kd.season = x.season AND kd.d = x.nd) AS nr
  FROM x)
SELECT match_date, home_team, away_team, season, league,
  (CASE WHEN round IS NOT NULL THEN round
        WHEN n < 2 THEN NULL
        WHEN same IS NOT NULL THEN same
        WHEN pd IS NULL THEN nr
        WHEN nd IS NULL THEN pr
        ELSE round_even(pr + (nr - pr) * (date_diff('day', pd, match_date))::DOUBLE
                        / date_diff('day', pd, nd), 0) END)::INT AS round
FROM y
"""


def _impute_sql() -> str:
    home = [c for c in STAT_COLUMNS if c.startswith("home_")]
    away = [c for c in STAT_COLUMNS if c.startswith("away_")]
    f1 = ",\n  ".join(
        f"coalesce({c}::DOUBLE, (SELECT median(e.{c}) FROM m e WHERE e.league = m.league AND "
        f"e.season = m.season AND e.{'home_team' if c in home else 'away_team'} = "
        f"m.{'home_team' if c in home else 'away_team'})) AS f_{c}" for c in home + away)
    final = ",\n  ".join(
        f"CASE WHEN {c} IS NOT NULL THEN {c} ELSE round_even(coalesce(f_{c}, (SELECT median(g.f_{c}) "
        f"FROM f g WHERE g.league = f.league AND g.season = f.season), 0), 0)::INT END AS {c}"
        for c in STAT_COLUMNS)
    return (f"WITH m AS ({MATCHES_SQL}),\nf AS (SELECT m.*,\n  {f1}\nFROM m)\n"
            f"SELECT match_date, home_team, away_team, season,\n  {final}\nFROM f")


IMPUTE_TEAM_STATS_SQL = _impute_sql()


def _clip_sql() -> str:
    q = ",\n  ".join(
        f"quantile_cont(coalesce({c}, 0), 0.25) AS a_{c}, quantile_cont(coalesce({c}, 0), 0.75) AS b_{c}"
        for c in STAT_COLUMNS)
    cols = ",\n  ".join(
        f"round_even(least(greatest(coalesce({c}, 0)::DOUBLE, a_{c} - 1.5 * (b_{c} - a_{c})), "
        f"b_{c} + 1.5 * (b_{c} - a_{c})), 0)::INT AS {c}" for c in STAT_COLUMNS)
    return (f"WITH m AS ({MATCHES_SQL}),\nq AS (SELECT\n  {q}\nFROM m)\n"
            f"SELECT match_date, home_team, away_team, season,\n  {cols}\nFROM m, q")


CLIP_OUTLIERS_SQL = _clip_sql()


def _integerize_sql() -> str:
    counts = {f"{side}_{s}" for s in COUNT_STATS for side in ("home", "away")}
    cols = ",\n  ".join(
        (f"abs(coalesce({c}, 0))::INT AS {c}" if c in counts else f"coalesce({c}, 0)::INT AS {c}")
        for c in STAT_COLUMNS)
    return (f"WITH m AS ({MATCHES_SQL})\nSELECT match_date, home_team, away_team, season, "
            f"home_score, away_score,\n  {cols}\nFROM m")


INTEGERIZE_STATS_SQL = _integerize_sql()


def _robust_sql() -> str:
    q = ",\n  ".join(
        f"quantile_cont({c}, 0.25) AS a_{c}, quantile_cont({c}, 0.5) AS m_{c}, "
        f"quantile_cont({c}, 0.75) AS b_{c}" for c in STAT_COLUMNS)
    cols = ",\n  ".join(
        f"(({c} - m_{c}) / CASE WHEN b_{c} = a_{c} THEN 1.0 ELSE b_{c} - a_{c} END)::DOUBLE AS {c}"
        for c in STAT_COLUMNS)
    return (f"WITH m AS ({MATCHES_SQL}),\nq AS (SELECT\n  {q}\nFROM m)\n"
            f"SELECT match_date, home_team, away_team, season,\n  {cols}\nFROM m, q")


ROBUST_SCALE_SQL = _robust_sql()


def _standard_sql() -> str:
    q = ",\n  ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in STAT_COLUMNS)
    cols = ",\n  ".join(
        f"(({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END)::DOUBLE AS {c}"
        for c in STAT_COLUMNS)
    return (f"WITH m AS (SELECT * FROM ({MATCHES_SQL}) WHERE home_score IS NOT NULL "
            f"AND away_score IS NOT NULL),\nq AS (SELECT\n  {q}\nFROM m)\n"
            f"SELECT match_date, home_team, away_team, season,\n  {cols}\nFROM m, q")


STANDARD_SCALE_SQL = _standard_sql()
