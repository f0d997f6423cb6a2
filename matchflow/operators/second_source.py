"""What a second site and earlier fetches say: one result for every match, and the pages still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import played

# Dates are left out: the second site doesn't show them on every row.
_PAIR = ["league", "season", "home_team", "away_team"]
_SCORE = ["home_score", "away_score"]


def consolidated_results(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Every match with one score; a score that is missing comes from the second site's ``results``.

    A result belongs to a match only if teams, league and season name exactly one of each. A played match keeps its score;
    ``status`` says whether the other site confirms it ('confirmed', 'conflict', 'unconfirmed'), and for
    a match without a score whether it was 'filled' or stays 'open'.
    """
    single = results.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("_results"), *[F.first(c).alias(f"other_{c}") for c in _SCORE]).where("_results = 1")
    alone = F.count(F.lit(1)).over(Window.partitionBy(*_PAIR)) == 1
    both = matches.select(*MATCH_KEY, "league", *_SCORE, alone.alias("_alone")).join(single, _PAIR, "left")
    other = [F.when(F.col("_alone"), F.col(f"other_{c}")) for c in _SCORE]
    same = (F.col("home_score") == other[0]) & (F.col("away_score") == other[1])
    status = (F.when(played() & other[0].isNull(), "unconfirmed").when(played(), F.when(same, "confirmed").otherwise("conflict"))
              .when(other[0].isNotNull(), "filled").otherwise("open"))
    return both.select(*MATCH_KEY, "league", *[F.when(played(), F.col(c)).otherwise(o).alias(c) for c, o in zip(_SCORE, other)],
                       *[o.alias(f"other_{c}") for c, o in zip(_SCORE, other)], status.alias("status"))


def crawl_queue(web_pages: DataFrame, match_list: DataFrame, team_links: DataFrame) -> DataFrame:
    """Match reports and squad pages that listings link to and no fetch has delivered yet.

    A page is delivered once any fetch of its exact url succeeded. ``attempts`` and ``last_status`` tell how earlier fetches went.
    """
    reports = match_list.select(F.lit("report").alias("kind"), F.col("match_report_url").alias("url"), "league", "season")
    squads = team_links.where(F.col("team_url").contains("/startseite/")).select(
        F.lit("squad").alias("kind"), F.replace("team_url", F.lit("/startseite/"), F.lit("/kader/")).alias("url"), "league", "season")
    wanted = reports.union(squads).where("url IS NOT NULL").groupBy("kind", "url").agg(F.min("league").alias("league"), F.min("season").alias("season"))
    good = (F.col("status_code") == 200) & F.col("html").isNotNull()
    fetched = web_pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("fetched_at", "page_id", "status_code"))["status_code"].alias("last_status"),
        F.max(F.coalesce(good, F.lit(False))).alias("delivered"))
    return (wanted.join(fetched, "url", "left").where("delivered IS NOT TRUE")
            .select("kind", "url", "league", "season", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"))
