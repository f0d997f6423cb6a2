"""Training-set splits, class weights and team sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.columns import match_label
from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import MATCHES_SQL, played


def uniform_hash(seed: int, *cols) -> F.Column:
    """Reproducible U[0, 1) per row, independent of partitioning and row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double") / float(1 << 53)


def rank_within(df: DataFrame, groups: list[str], score: str, tiebreak: list[str],
                buckets: int = 1024) -> DataFrame:
    """Add ``rank`` (0-based) of ``score`` (in [0, 1)) within each group, exactly.

    A distributed rank: rows fall into ``buckets`` score ranges, bucket
    counts are accumulated per group (at most ``buckets`` rows each), and
    the rank inside a bucket is a window over that bucket only.  A group
    holding a third of all rows is still spread over many tasks.
    """
    b = df.withColumn("_b", F.least(F.floor(F.col(score) * buckets).cast("int"), F.lit(buckets - 1)))
    counts = b.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(score, *tiebreak)) - 1
    return (b.join(offsets, [*groups, "_b"]).withColumn("rank", F.col("_off") + local)
            .drop("_b", "_off"))


def _labelled(matches: DataFrame) -> DataFrame:
    return matches.where(played()).select(*MATCH_KEY, "league", match_label().alias("label"))


def season_split(matches: DataFrame, train: int = 7, validation: int = 2, test: int = 1) -> DataFrame:
    """Per league, seasons 1..7 train, 8..9 validation, 10 test, by season text order.

    Leagues with fewer than ``train + validation + test`` seasons of played
    matches are skipped, later seasons get no row.  Season numbering runs
    over the distinct (league, season) pairs only -- a small table.
    """
    rows = _labelled(matches)
    total = train + validation + test
    seasons = rows.select("league", "season").distinct()
    numbered = seasons.select(
        "league", "season",
        F.dense_rank().over(Window.partitionBy("league").orderBy("season")).alias("k"),
        F.count(F.lit(1)).over(Window.partitionBy("league")).alias("n_seasons"))
    split = (F.when(F.col("k") <= train, "train")
             .when(F.col("k") <= train + validation, "validation")
             .when(F.col("k") <= total, "test"))
    numbered = (numbered.where((F.col("n_seasons") >= total) & (F.col("k") <= total))
                .select("league", "season", split.alias("split")))
    return rows.join(numbered, ["league", "season"]).select(*MATCH_KEY, "league", "label", "split")


def split_info(split: DataFrame) -> DataFrame:
    """Seasons, match count and outcome counts per league and split."""
    return split.groupBy("league", "split").agg(
        F.array_sort(F.collect_set("season")).alias("seasons"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("label") == 2).alias("home_wins"),
        F.count_if(F.col("label") == 1).alias("draws"),
        F.count_if(F.col("label") == 0).alias("away_wins"))


def _assign_by_rank(ranked: DataFrame, n: F.Column, cuts: list[tuple[str, float]], rest: str) -> F.Column:
    """Split name by rank: the first round(share x n) ranks go to each named part in turn."""
    expr, upto = None, F.lit(0)
    for name, share in cuts:
        upto = upto + F.round(n * share)
        expr = (F.when(F.col("rank") < upto, name) if expr is None
                else expr.when(F.col("rank") < upto, name))
    return expr.otherwise(rest)


def stratified_split(matches: DataFrame, seed: int = 42, test: float = 0.2,
                     validation: float = 0.1) -> DataFrame:
    """Random 70/10/20 split within each outcome label, reproducible by seed."""
    rows = _labelled(matches).withColumn("u", uniform_hash(seed, *MATCH_KEY))
    ranked = rank_within(rows, ["label"], "u", MATCH_KEY)
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked.join(sizes, "label")
    split = _assign_by_rank(ranked, F.col("n"), [("test", test), ("validation", validation)], "train")
    return ranked.select(*MATCH_KEY, "label", split.alias("split"))


def history_holdout(matches: DataFrame, season: str, seed: int = 42) -> DataFrame:
    """Earlier seasons train; the chosen season is split half and half per league and label."""
    rows = _labelled(matches)
    with_s = rows.where(F.col("season") == season).select("league").distinct()
    rows = rows.join(with_s, "league")
    train = rows.where(F.col("season") < season).withColumn("split", F.lit("train"))
    held = rows.where(F.col("season") == season).withColumn("u", uniform_hash(seed, *MATCH_KEY))
    ranked = rank_within(held, ["league", "label"], "u", MATCH_KEY)
    sizes = held.groupBy("league", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked.join(sizes, ["league", "label"])
    split = _assign_by_rank(ranked, F.col("n"), [("test", 0.5)], "validation")
    return (train.select(*MATCH_KEY, "league", "label", "split")
            .unionByName(ranked.select(*MATCH_KEY, "league", "label", split.alias("split"))))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights n / (k n_c) and ratios n_0 / n_c over each league's training rows."""
    counts = (split.where(F.col("split") == "train")
              .groupBy("league", "label").agg(F.count(F.lit(1)).alias("count")))
    per_league = Window.partitionBy("league")
    n = F.sum("count").over(per_league)
    k = F.count(F.lit(1)).over(per_league)
    n0 = F.max(F.when(F.col("label") == 0, F.col("count"))).over(per_league)
    return counts.select("league", F.col("label").cast("int"), "count",
                         (n / (k * F.col("count"))).alias("balanced_weight"),
                         (n0 / F.col("count")).alias("ratio_to_away"))


# Per-step features of a team sequence, in home/away orientation, then the home flag.
STEP_FEATURES = [f"{side}_{name}" for name in (
    "points", "score", "points_last_5", "standing", "goal_diff", "win_streak", "loss_streak",
    "possession_avg", "shots_on_target_avg", "corners_avg") for side in ("home", "away")] + [
    "standing_diff", "points_diff"]


def step_scalers(featured: DataFrame, split: DataFrame) -> DataFrame:
    """Per league the mean and population deviation of every step feature over its played training matches."""
    rows = featured.where(F.col("match_result").isNotNull()).join(split.where(F.col("split") == "train").select(*MATCH_KEY), MATCH_KEY)
    return rows.groupBy("league").agg(*_step_statistics())


def _step_statistics() -> list[F.Column]:
    return [*[F.avg(c).alias(f"m_{c}") for c in STEP_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in STEP_FEATURES]]


def team_sequences(featured: DataFrame, split: DataFrame | None = None, length: int = 5,
                   scalers: DataFrame | None = None) -> DataFrame:
    """Sliding windows of each team's previous ``length`` played matches, across seasons.

    Steps are the 22 step features standardised (population deviation,
    fitted on training rows when a split is given) plus the team's home
    flag. ``scalers`` (as from :func:`step_scalers`) standardises each league by its own, and leaves out
    leagues that have none. The target is the match's result from the team's view (NULL for
    an unplayed match, which can still be scored).  The window ending at
    each played match is built over played rows only and carried forward,
    so an unplayed match takes no slot.  A team's history is one window
    partition, bounded by its fixtures.
    """
    played_rows = featured.where(F.col("match_result").isNotNull())
    fit_rows = played_rows
    if split is not None:
        fit_rows = played_rows.join(split.where(F.col("split") == "train").select(*MATCH_KEY), MATCH_KEY)
    if scalers is None:
        scalable = featured.crossJoin(F.broadcast(fit_rows.agg(*_step_statistics())))
    else:
        scalable = featured.join(scalers, "league")
    scaled = scalable.select(
        *MATCH_KEY, "league", "match_result",
        *[((F.coalesce(F.col(c).cast("double"), F.col(f"m_{c}")) - F.col(f"m_{c}"))
           / F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(1.0)).alias(c)
          for c in STEP_FEATURES])
    step = F.array(*[F.col(c) for c in STEP_FEATURES])
    per_team = scaled.select(*MATCH_KEY, "league", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(1.0).alias("is_home"),
                 F.col("match_result").alias("target"), step.alias("step")),
        F.struct(F.col("away_team").alias("team"), F.lit(0.0).alias("is_home"),
                 (2 - F.col("match_result")).alias("target"), step.alias("step")))))
    per_team = (per_team.withColumn("step", F.concat("step", F.array("is_home")))
                .withColumn("played", F.col("target").isNotNull())
                .repartition("team"))
    order = ["match_date", "season", "home_team", "away_team"]
    ending_here = F.collect_list("step").over(
        Window.partitionBy("team", "played").orderBy(*order).rowsBetween(-(length - 1), 0))
    windows = per_team.withColumn("_w", F.when(F.col("played"), ending_here))
    seq = windows.withColumn("sequence", F.last("_w", ignorenulls=True).over(
        Window.partitionBy("team").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))
    return (seq.where(F.size("sequence") == length)
            .select(*MATCH_KEY, "league", "team", "is_home", "sequence",
                    F.col("target").cast("int").alias("target")))


# --- DuckDB references -----------------------------------------------------

SEASON_SPLIT_SQL = f"""
WITH m AS ({MATCHES_SQL}),
p AS (SELECT *, (CASE WHEN home_score > away_score THEN 2 WHEN home_score = away_score THEN 1 ELSE 0 END)::INT AS label
      FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT league, season, dense_rank() OVER (PARTITION BY league ORDER BY season) AS k,
             count(*) OVER (PARTITION BY league) AS n FROM (SELECT DISTINCT league, season FROM p))
SELECT p.match_date, p.home_team, p.away_team, p.season, p.league, p.label,
       CASE WHEN k <= 7 THEN 'train' WHEN k <= 9 THEN 'validation' ELSE 'test' END AS split
FROM p JOIN s USING (league, season) WHERE s.n >= 10 AND s.k <= 10
"""

SPLIT_INFO_SQL = f"""
WITH sp AS ({SEASON_SPLIT_SQL})
SELECT league, split, list_sort(list(DISTINCT season)) AS seasons, count(*) AS matches,
       count(*) FILTER (WHERE label = 2) AS home_wins, count(*) FILTER (WHERE label = 1) AS draws,
       count(*) FILTER (WHERE label = 0) AS away_wins
FROM sp GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = f"""
WITH sp AS ({SEASON_SPLIT_SQL}),
c AS (SELECT league, label, count(*) AS count FROM sp WHERE split = 'train' GROUP BY ALL)
SELECT league, label, count,
       (sum(count) OVER (PARTITION BY league))::DOUBLE / (count(*) OVER (PARTITION BY league) * count) AS balanced_weight,
       (max(CASE WHEN label = 0 THEN count END) OVER (PARTITION BY league))::DOUBLE / count AS ratio_to_away
FROM c
"""
