"""Result queries over current predictions and the stored title-odds table.

Pages are top-k selections (``orderBy().offset().limit()`` plans as a
bounded ``TakeOrderedAndProject``); totals are one-row aggregates joined
back; nesting only ever collects the rows of one page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.functions.columns import percent_text, predicted_label
from matchflow.session import checkpoint_root
from matchflow.sources.matches import MATCHES_SQL
from matchflow.sources.predictions import PREDICTIONS_SQL

MAX_PAGE = 100


def _check_page(limit: int, offset: int) -> None:
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be within 1..{MAX_PAGE}")
    if offset < 0:
        raise ValueError("offset must be >= 0")


def _team_filter(team: str | None) -> F.Column:
    if team is None:
        return F.lit(True)
    return (F.col("home_team") == team) | (F.col("away_team") == team)


def _after(as_of) -> F.Column:
    """match_date strictly after ``as_of`` (a date or a timestamp)."""
    if isinstance(as_of, dt.datetime):
        return F.col("match_date").cast("timestamp") > F.lit(as_of)
    return F.col("match_date") > F.lit(as_of)


def list_predictions(preds: DataFrame, league: str | None = None, team: str | None = None,
                     limit: int = 10, offset: int = 0, upcoming_only: bool = False,
                     as_of=None) -> DataFrame:
    """One page of current predictions, newest first, with the unpaged total."""
    _check_page(limit, offset)
    rows = preds.where(_team_filter(team))
    if league is not None:
        rows = rows.where(F.col("league") == league)
    if upcoming_only:
        rows = rows.where(_after(as_of if as_of is not None else dt.datetime.now(dt.timezone.utc)))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page = (rows.orderBy(F.col("match_date").desc(), "home_team", "away_team", "prediction_model")
            .offset(offset).limit(limit))
    return page.crossJoin(F.broadcast(total)).select(
        "match_date", "round", "home_team", "away_team", "league", "season", "venue",
        "prediction_model", "home_win_prob", "draw_prob", "away_win_prob", "total")


_MATCH_FIELDS = ["match_date", "home_team", "away_team", "prediction_model", "home_win_prob",
                 "draw_prob", "away_win_prob"]


def predictions_by_round(preds: DataFrame, team: str | None = None, model: str | None = None,
                         upcoming_only: bool = False, as_of=None, limit: int = 10,
                         offset: int = 0) -> DataFrame:
    """One page of predictions nested league -> rounds -> matches, with a count per league."""
    _check_page(limit, offset)
    rows = preds.where(_team_filter(team))
    if model is not None:
        rows = rows.where(F.col("prediction_model") == model)
    if upcoming_only:
        rows = rows.where(_after(as_of if as_of is not None else dt.datetime.now(dt.timezone.utc)))
    order = [F.col("league").asc(), F.col("round").asc_nulls_last(), F.col("match_date").desc(),
             F.col("home_team").asc(), F.col("away_team").asc(), F.col("prediction_model").asc()]
    page = rows.orderBy(*order).offset(offset).limit(limit)
    # Sort keys that reproduce the page order inside the nested arrays.
    page = page.select("*", F.coalesce(F.col("round"), F.lit(2147483647)).alias("_r"),
                       (-F.datediff(F.col("match_date"), F.lit("1970-01-01"))).alias("_d"),
                       F.col("round").isNull().alias("_rn"))
    per_round = page.groupBy("league", "round", "_rn", "_r").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("_d", "home_team", "away_team", "prediction_model",
                                             F.struct(*_MATCH_FIELDS).alias("m")))).alias("ms"))
    per_round = per_round.select("league", "_rn", "_r", "n", F.struct(
        F.col("round"), F.transform("ms", lambda x: x["m"]).alias("matches")).alias("rd"))
    return per_round.groupBy("league").agg(
        F.sum("n").cast("long").alias("match_count"),
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_r", "rd"))),
                    lambda x: x["rd"]).alias("rounds"))


def title_board(odds: DataFrame, model: str | None = None, limit: int = 100,
                offset: int = 0) -> DataFrame:
    """One page of the stored title-odds table, teams nested under their league."""
    _check_page(limit, offset)
    rows = odds if model is None else odds.where(F.col("prediction_model") == model)
    order = [F.col("league").asc(), F.col("rank").asc(), F.col("championship_probability").desc(),
             F.col("season").asc(), F.col("prediction_model").asc(), F.col("team_name").asc()]
    page = rows.orderBy(*order).offset(offset).limit(limit)
    fields = ["season", "prediction_model", "rank", "team_name", "championship_probability",
              "points", "form", "remaining_matches", "max_possible_points"]
    keyed = page.select("league", F.struct(
        F.col("rank"), (-F.col("championship_probability")).alias("np"), F.col("season"),
        F.col("prediction_model"), F.col("team_name"),
        F.struct(*fields).alias("t")).alias("e"))
    return keyed.groupBy("league").agg(
        F.transform(F.array_sort(F.collect_list("e")), lambda x: x["t"]).alias("teams"))


def _contains_ci(col: str, term: str) -> F.Column:
    return F.lower(F.col(col)).contains(term.lower())


def number_rows(df: DataFrame, order: list[F.Column], name: str = "position") -> DataFrame:
    """Add 1..n in ``order`` without funnelling the rows through one task.

    The sorted rows are checkpointed (so partition boundaries and ids are
    fixed), each partition's row count is taken, and a row's number is its
    index in its partition plus the rows of all earlier partitions.  Only
    the per-partition counts -- one row per partition -- are broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))


def search_matches(preds: DataFrame, league: str, round: int | None = None,
                   term: str = "") -> DataFrame:
    """Current predictions of one league, optional round, team substring search."""
    rows = preds.where(F.col("league") == league)
    if round is not None:
        rows = rows.where(F.col("round") == round)
    if term:
        rows = rows.where(_contains_ci("home_team", term) | _contains_ci("away_team", term))
    order = [F.col("round").asc_nulls_last(), F.col("match_date").asc(), F.col("home_team").asc(),
             F.col("away_team").asc(), F.col("prediction_model").asc()]
    numbered = number_rows(rows, order)
    return numbered.select("position", "round", "match_date", "home_team", "away_team",
                           "prediction_model", "home_win_prob", "draw_prob", "away_win_prob")


def search_title_board(odds: DataFrame, league: str | None = None, term: str = "") -> DataFrame:
    """Title odds by team substring, as 4-decimal percentages with tiers."""
    rows = odds if league is None else odds.where(F.col("league") == league)
    if term:
        rows = rows.where(_contains_ci("team_name", term))
    pct = 100 * F.col("championship_probability")
    tier = F.when(pct > 30, "high").when(pct > 5, "medium").otherwise("low")
    return rows.select("league", "season", "prediction_model", "team_name", "rank",
                       percent_text("championship_probability", 4).alias("probability_pct"),
                       tier.alias("tier"))


def upcoming_matches(preds: DataFrame, as_of: dt.date, days: int = 7, league: str | None = None,
                     team: str | None = None) -> DataFrame:
    """Current predictions with as_of < match_date <= as_of + days."""
    rows = preds.where((F.col("match_date") > F.lit(as_of))
                       & (F.col("match_date") <= F.date_add(F.lit(as_of), days))
                       & _team_filter(team))
    if league is not None:
        rows = rows.where(F.col("league") == league)
    return rows.select("match_date", "home_team", "away_team", "league", "season",
                       "prediction_model", "home_win_prob", "draw_prob", "away_win_prob")


def format_predictions(preds: DataFrame) -> DataFrame:
    """Predicted label and percentage texts of every current prediction."""
    return preds.select("match_date", "home_team", "away_team", "prediction_model",
                        predicted_label().alias("predicted_result"),
                        percent_text("home_win_prob").alias("home_win_pct"),
                        percent_text("draw_prob").alias("draw_pct"),
                        percent_text("away_win_prob").alias("away_win_pct"))


def latest_played_date(spark: SparkSession, matches: DataFrame):
    """The date of the most recent played match: the data's own 'today'."""
    row = (matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
           .agg(F.max("match_date").alias("d")).first())
    return row["d"] if row else None


# --- DuckDB references -----------------------------------------------------

LIST_PREDICTIONS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL})
SELECT match_date, round, home_team, away_team, league, season, venue, prediction_model,
       home_win_prob, draw_prob, away_win_prob, (SELECT count(*) FROM p) AS total
FROM p ORDER BY match_date DESC, home_team, away_team, prediction_model LIMIT 10
"""

FORMAT_PREDICTIONS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
v AS (SELECT *, coalesce(away_win_prob, 0) AS a, coalesce(draw_prob, 0) AS d,
             coalesce(home_win_prob, 0) AS h FROM p)
SELECT match_date, home_team, away_team, prediction_model,
       (CASE WHEN isnan(a) THEN 0 WHEN isnan(d) THEN 1 WHEN isnan(h) THEN 2
             WHEN a >= d AND a >= h THEN 0 WHEN d >= h THEN 1 ELSE 2 END)::INT AS predicted_result,
       CASE WHEN isnan(h) THEN NULL ELSE printf('%.1f', h * 100) || '%' END AS home_win_pct,
       CASE WHEN isnan(d) THEN NULL ELSE printf('%.1f', d * 100) || '%' END AS draw_pct,
       CASE WHEN isnan(a) THEN NULL ELSE printf('%.1f', a * 100) || '%' END AS away_win_pct
FROM v
"""

# All current predictions of the first league key, numbered in round order.
SEARCH_MATCHES_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
l AS (SELECT min(league) AS league FROM p)
SELECT row_number() OVER (ORDER BY round ASC NULLS LAST, match_date, home_team, away_team,
                                   prediction_model)::INT AS position,
       round, match_date, home_team, away_team, prediction_model, home_win_prob, draw_prob,
       away_win_prob
FROM p WHERE league = (SELECT league FROM l)
"""

# The week of predictions starting the day before the first prediction whose match is unplayed.
UPCOMING_MATCHES_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
m AS (SELECT * FROM ({MATCHES_SQL}) WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
a AS (SELECT min(p.match_date) - INTERVAL 1 DAY AS as_of
      FROM p LEFT JOIN m USING (match_date, home_team, away_team, season)
      WHERE m.home_score IS NULL)
SELECT match_date, home_team, away_team, league, season, prediction_model, home_win_prob,
       draw_prob, away_win_prob
FROM p, a WHERE p.match_date > a.as_of AND p.match_date <= a.as_of + INTERVAL 7 DAY
"""
