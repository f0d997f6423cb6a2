"""Profiling tables: outcome counts, histograms, densities, correlations, gaps.

Each profile is computed in a constant number of passes regardless of the
number of columns: columns are unpivoted into (column_name, value) rows or
aggregated side by side in one ``agg``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.columns import match_label
from matchflow.schemas import MATCH_COLUMNS, NUMERIC_MATCH_COLUMNS, STAT_COLUMNS
from matchflow.sources.matches import MATCHES_SQL, played


def label_distribution(matches: DataFrame) -> DataFrame:
    """Played matches per outcome label."""
    return (matches.where(played()).groupBy(match_label().alias("label"))
            .agg(F.count(F.lit(1)).alias("matches")))


def results_by_season(matches: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per season, all leagues pooled."""
    lab = match_label()
    return (matches.where(played()).groupBy("season").agg(
        F.count_if(lab == 2).alias("home_wins"), F.count_if(lab == 1).alias("draws"),
        F.count_if(lab == 0).alias("away_wins")))


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into (column_name, x DOUBLE), dropping NULLs."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull())


def equal_width_histogram(values: DataFrame, bins: int = 30) -> DataFrame:
    """(column_name, x) -> ``bins`` equal-width bins per column with counts.

    The maximum falls into the last bin; empty bins are listed with count 0;
    a constant column yields one bin holding everything.  Values are
    counted per (column, bin) with map-side combining, and the bin grid is
    generated from the per-column range, so no value list is ever gathered.
    """
    rng = values.groupBy("column_name").agg(F.min("x").alias("a"), F.max("x").alias("b"))
    w = (F.col("b") - F.col("a")) / bins
    counted = (values.join(F.broadcast(rng), "column_name")
               .select("column_name",
                       F.when(F.col("a") == F.col("b"), F.lit(1))
                       .otherwise(F.least(F.floor((F.col("x") - F.col("a")) / w).cast("int") + 1,
                                          F.lit(bins))).alias("bin"))
               .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(
        "column_name", "a", "b",
        F.explode(F.when(F.col("a") == F.col("b"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    grid = grid.select(
        "column_name", "bin",
        F.when(F.col("a") == F.col("b"), F.col("a"))
        .otherwise(F.col("a") + (F.col("bin") - 1) * w).alias("bin_start"),
        F.when(F.col("a") == F.col("b"), F.col("b"))
        .otherwise(F.col("a") + F.col("bin") * w).alias("bin_end"))
    return (grid.join(counted, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), "bin_start", "bin_end",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def stat_histograms(matches: DataFrame, columns: list[str] = NUMERIC_MATCH_COLUMNS,
                    bins: int = 30) -> DataFrame:
    return equal_width_histogram(long_values(matches, columns), bins)


def squad_value_histogram(squads: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of player values in millions of euros."""
    values = squads.select(F.lit("market_value_m").alias("column_name"),
                           (F.col("market_value_eur") / 1_000_000).alias("x")).where(
        F.col("x").isNotNull())
    return equal_width_histogram(values, bins).drop("column_name")


def stat_density(matches: DataFrame, columns: list[str] = NUMERIC_MATCH_COLUMNS,
                 points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on ``points`` grid points (Scott bandwidth).

    Values are first reduced to (column, value, count) -- match columns have
    few distinct values -- and only then crossed with the grid, which is
    broadcast (its size is columns x points).
    """
    values = long_values(matches, columns)
    stats = values.groupBy("column_name").agg(
        F.count("x").alias("n"), F.min("x").alias("a"), F.max("x").alias("b"),
        F.stddev_samp("x").alias("s"))
    stats = (stats.where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2))))
    grid = stats.select(
        "column_name", "n", "h",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), "a", "b")
    grid = grid.select("column_name", "n", "h", "point",
                       (F.col("a") + (F.col("point") - 1) * (F.col("b") - F.col("a"))
                        / (points - 1)).alias("g"))
    counts = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("g") - F.col("x")) / F.col("h")
    kernel = F.col("c") * F.exp(-(z * z) / 2)
    return (counts.join(F.broadcast(grid), "column_name")
            .groupBy("column_name", "point", "g", "n", "h")
            .agg(F.sum(kernel).alias("k"))
            .select("column_name", F.col("point").cast("int"), F.col("g").alias("x"),
                    (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
                    .alias("density")))


def _pair_sums(columns: list[str]):
    """mapInPandas body: per-partition pairwise-complete sums of ``columns``.

    With M the non-NULL mask and Z the zero-filled values of a batch,
    n = M'M, sx = Z'M (sum of column a where b is present), sxx = (Z*Z)'M
    and sxy = Z'Z.  Each partition emits one row of flattened matrices.
    """
    k = len(columns)

    def run(batches):
        import numpy as np
        import pandas as pd
        acc = [np.zeros((k, k)) for _ in range(4)]
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            z = np.where(m > 0, x, 0.0)
            acc[0] += m.T @ m
            acc[1] += z.T @ m
            acc[2] += (z * z).T @ m
            acc[3] += z.T @ z
        yield pd.DataFrame({name: [a.ravel().tolist()]
                            for name, a in zip(("n", "sx", "sxx", "sxy"), acc)})
    return run


def stat_correlations(matches: DataFrame, columns: list[str] = STAT_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    One pass: every partition reduces its rows to small pairwise sum
    matrices (vectorised in numpy), the matrices are summed element-wise,
    and the correlation of each pair is derived from the totals.  NULL for
    fewer than two rows or a zero deviation.
    """
    k = len(columns)
    schema = "n array<double>, sx array<double>, sxx array<double>, sxy array<double>"
    parts = matches.select(*[F.col(c).cast("double") for c in columns]).mapInPandas(
        _pair_sums(columns), schema)
    cells = parts.select(F.posexplode(F.arrays_zip("n", "sx", "sxx", "sxy")).alias("pos", "v"))
    totals = cells.groupBy("pos").agg(*[F.sum(f"v.{f}").alias(f) for f in ("n", "sx", "sxx", "sxy")])
    names = F.array(*[F.lit(c) for c in columns])
    t = totals.select(F.col("pos"), (F.col("pos") / k).cast("int").alias("i"),
                      (F.col("pos") % k).cast("int").alias("j"), "n", "sx", "sxx", "sxy")
    tr = t.select(F.col("j").alias("i"), F.col("i").alias("j"),
                  F.col("sx").alias("sy"), F.col("sxx").alias("syy"))
    both = t.join(tr, ["i", "j"])
    n = F.col("n")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    corr = F.when(corr > 1.0, 1.0).when(corr < -1.0, -1.0).otherwise(corr)
    return both.select(F.element_at(names, F.col("i") + 1).alias("column_a"),
                       F.element_at(names, F.col("j") + 1).alias("column_b"),
                       n.cast("long").alias("n"), corr.alias("corr"))


def missing_ratios(match_records: DataFrame, columns: list[str] = MATCH_COLUMNS) -> DataFrame:
    """NULL share of each raw column (every row, repeats included), those above 0."""
    total = F.count(F.lit(1))
    ratios = match_records.agg(
        *[(F.count_if(F.col(c).isNull()) / total).alias(c) for c in columns])
    long = ratios.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_ratio"))
        for c in columns])))
    return long.where(F.col("missing_ratio") > 0)


def approx_stat_quartiles(matches: DataFrame, columns: list[str] = STAT_COLUMNS,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate Q1, median, Q3 per column in one pass (rank error <= n / accuracy)."""
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append(F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}"))
    one = matches.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("long").alias("n"),
                 F.col(f"q_{c}")[0].cast("int").alias("q1"),
                 F.col(f"q_{c}")[1].cast("int").alias("median"),
                 F.col(f"q_{c}")[2].cast("int").alias("q3")) for c in columns])))


# --- DuckDB references -----------------------------------------------------

LABEL_DISTRIBUTION_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT (CASE WHEN home_score > away_score THEN 2 WHEN home_score = away_score THEN 1 ELSE 0 END)::INT AS label,
       count(*) AS matches
FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY 1
"""

RESULTS_BY_SEASON_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT season, count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS draws,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins
FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY season
"""


def _long_sql(columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM m WHERE {c} IS NOT NULL" for c in columns)


STAT_HISTOGRAMS_SQL = f"""
WITH m AS ({MATCHES_SQL}),
v AS ({_long_sql(NUMERIC_MATCH_COLUMNS)}),
r AS (SELECT column_name, min(x) AS a, max(x) AS b FROM v GROUP BY 1),
g AS (SELECT column_name, a, b, unnest(CASE WHEN a = b THEN [1] ELSE range(1, 31) END) AS bin FROM r)
SELECT g.column_name, g.bin::INT AS bin,
       CASE WHEN a = b THEN a ELSE a + (bin - 1) * ((b - a) / 30) END AS bin_start,
       CASE WHEN a = b THEN b ELSE a + bin * ((b - a) / 30) END AS bin_end,
       (SELECT count(*) FROM v WHERE v.column_name = g.column_name AND
          (CASE WHEN g.a = g.b THEN 1 ELSE least(floor((v.x - g.a) / ((g.b - g.a) / 30))::INT + 1, 30) END) = g.bin)
         AS count
FROM g
"""

STAT_DENSITY_SQL = f"""
WITH m AS ({MATCHES_SQL}),
v AS ({_long_sql(NUMERIC_MATCH_COLUMNS)}),
s AS (SELECT column_name, count(*) AS n, min(x) AS a, max(x) AS b, stddev_samp(x) AS sd
      FROM v GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT column_name, n, sd * pow(n, -0.2) AS h, unnest(range(1, 201)) AS point, a, b FROM s),
gx AS (SELECT column_name, n, h, point, a + (point - 1) * (b - a) / 199 AS g FROM g)
SELECT gx.column_name, gx.point::INT AS point, gx.g AS x,
       sum(exp(-((gx.g - v.x) / gx.h) * ((gx.g - v.x) / gx.h) / 2)) / (gx.n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN v ON v.column_name = gx.column_name
GROUP BY gx.column_name, gx.point, gx.g, gx.n, gx.h
"""


def _corr_sql() -> str:
    parts = []
    for a in STAT_COLUMNS:
        for b in STAT_COLUMNS:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, "
                f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr "
                f"FROM m WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return f"WITH m AS ({MATCHES_SQL})\n" + "\nUNION ALL\n".join(parts)


STAT_CORRELATIONS_SQL = _corr_sql()

MISSING_RATIOS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio "
    f"FROM match_records" for c in MATCH_COLUMNS) + ") WHERE missing_ratio > 0"


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per league and season: played matches, outcome shares and mean goals per side."""
    lab = match_label()
    return (matches.where(played()).groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((lab == 2).cast("double")).alias("home_win_share"),
        F.avg((lab == 1).cast("double")).alias("draw_share"),
        F.avg((lab == 0).cast("double")).alias("away_win_share"),
        F.avg("home_score").alias("home_goals_avg"),
        F.avg("away_score").alias("away_goals_avg")))


HOME_ADVANTAGE_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT league, season, count(*) AS matches,
       avg(CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_win_share,
       avg(CASE WHEN home_score = away_score THEN 1.0 ELSE 0.0 END)::DOUBLE AS draw_share,
       avg(CASE WHEN home_score < away_score THEN 1.0 ELSE 0.0 END)::DOUBLE AS away_win_share,
       avg(home_score)::DOUBLE AS home_goals_avg, avg(away_score)::DOUBLE AS away_goals_avg
FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY league, season
"""
