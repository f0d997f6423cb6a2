"""Results of two sites, pages to fetch, squad files and spellings of names, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from matchflow.operators import name_links, second_source
from matchflow.operators.squads import player_value_lookup, squad_value_features
from matchflow.sources.squads import load_squad_csv

MATCH = "match_date date, home_team string, away_team string, season string, league string, home_score int, away_score int"
DAY = dt.date(2020, 1, 1)


def _consolidated(spark, matches, results):
    rows = [(DAY + dt.timedelta(i), home, away, "2019-2020", league, *score) for i, (home, away, league, *score) in enumerate(matches)]
    other = spark.createDataFrame([("N/A", *r) for r in results], "date string, home_team string, away_team string, home_score int, away_score int, league string, season string")
    found = second_source.consolidated_results(spark.createDataFrame(rows, MATCH), other).collect()
    return {(r.home_team, r.match_date.day): (r.home_score, r.away_score, r.other_home_score, r.other_away_score, r.status) for r in found}


def test_all_states_of_a_result(spark):
    result = lambda home, *score, league="l", season="2019-2020": (home, "Z", *score, league, season)
    found = _consolidated(
        spark, [("A", "Z", "l", 1, 0), ("B", "Z", "l", 1, 0), ("C", "Z", "l", 1, 0), ("D", "Z", "l", None, None), ("E", "Z", "l", None, None), ("F", "Z", "l", 3, None)],
        [result("A", 1, 0), result("B", 2, 2), result("D", 4, 1), result("E", 5, 5, league="m"), result("C", 1, 0, season="2018-2019"), result("F", 0, 1), result("X", 9, 9)])
    assert found == {("A", 1): (1, 0, 1, 0, "confirmed"), ("B", 2): (1, 0, 2, 2, "conflict"), ("C", 3): (1, 0, None, None, "unconfirmed"),
                     ("D", 4): (4, 1, 4, 1, "filled"), ("E", 5): (None, None, None, None, "open"), ("F", 6): (0, 1, 0, 1, "filled")}


def test_results_that_fit_two_rows_are_not_used(spark):
    result = lambda home, *score: (home, "Z", *score, "l", "2019-2020")
    found = _consolidated(spark, [("A", "Z", "l", None, None), ("A", "Z", "l", 2, 0), ("B", "Z", "l", None, None), ("C", "Z", None, None, None)],
                          [result("A", 1, 0), result("B", 1, 0), result("B", 1, 0), ("C", "Z", 1, 1, None, "2019-2020")])
    assert {k: v[-1] for k, v in found.items()} == {("A", 1): "open", ("A", 2): "unconfirmed", ("B", 3): "open", ("C", 4): "open"}


PAGES = "page_id long, url string, fetched_at timestamp, status_code int, html string"


def _queue(spark, pages):
    listed = spark.createDataFrame([("/m/1", "l", "2020"), ("/m/1", "k", None), ("/m/2", "l", None), (None, "l", None)], "match_report_url string, league string, season string")
    teams = spark.createDataFrame([("/a/startseite/1", "l", "2020"), ("/a/other/1", "l", "2020")], "team_url string, league string, season string")
    rows = [(i, url, dt.datetime(2020, 1, day), status, html) for i, (url, day, status, html) in enumerate(pages)]
    return {tuple(r) for r in second_source.crawl_queue(spark.createDataFrame(rows, PAGES), listed, teams).collect()}


def test_delivered_page_leaves_the_queue_alone(spark):
    tried = [("/m/1", 3, 404, None), ("/m/1", 2, 500, "<p>error</p>"), ("/a/kader/1", 1, 200, None), ("/m/3", 1, 404, None)]
    before = _queue(spark, tried)
    assert before == {("report", "/m/1", "k", "2020", 2, 404), ("report", "/m/2", "l", None, 0, None), ("squad", "/a/kader/1", "l", "2020", 1, 200)}
    # An old success counts, even if the newest fetch failed.
    assert _queue(spark, tried + [("/m/1", 1, 200, "<p>")]) == {r for r in before if r[1] != "/m/1"}


HEADER = "TEAM,LEAGUE, Season ,JERSEY NUMBER,PLAYER NAME,POSITION,DOB AGE,AGE,NATIONALITY,MARKET VALUE,STATUS,ON LOAN TEXT,LOAN FROM,IS CAPTAIN TEXT\n"


def test_squad_files_keep_fields_and_order(spark):
    folder = tempfile.mkdtemp(prefix="squad-csv-")
    row = lambda name, value, season="2020", age="20", flag="": f'T,L,{season},7,{name},"GK, left",x,{age},N,{value},Active,{flag},,TRUE\n'
    filler = "".join(row(f"Player {i}", "€1m") for i in range(3_000))
    with open(f"{folder}/part-1.csv", "w", encoding="utf-8", newline="") as out:
        out.write(HEADER + filler + row('" José ""Pepe""\nDíaz, jr. "', "€2m") + row("Twice", "€3m") + row("Twice", "€4m") + row("  ", "€9m"))
    with open(f"{folder}/part-2.csv", "w", encoding="utf-8", newline="") as out:
        out.write(HEADER + row("Twice", "€5m") + row("Player 1", "€6m") + row("Odd", "-", "20x", "2.5", "maybe"))
    found = {r.player_name: r for r in load_squad_csv(spark, folder).collect() if not r.player_name.startswith("Player ") or r.player_name == "Player 1"}
    assert {n: r.market_value_eur for n, r in found.items()} == {'José "Pepe"\nDíaz, jr.': 2e6, "Twice": 3e6, "Player 1": 1e6, "Odd": None}
    one, odd = found["Twice"], found["Odd"]
    assert (one.position, one.age, one.on_loan, one.is_captain, one.loan_from) == ("GK, left", 20, False, True, "")
    assert (odd.season, odd.age, odd.on_loan) == (None, None, None)


LINEUP = "match_date date, home_team string, away_team string, season string, home_lineup string, away_lineup string"
SQUAD = "team string, season int, player_name string, market_value_eur double, crawled_at timestamp"


def _linked(spark, lineup: str, squad: list[tuple]) -> dict:
    matches = spark.createDataFrame([(DAY, "T", "U", "2019-2020", lineup, None)], LINEUP)
    squads = spark.createDataFrame([(*r, dt.datetime(2020, 1, 1)) for r in squad], SQUAD)
    return {r.player: (r.method, r.squad_name, r.market_value_eur) for r in name_links.link_players(matches, squads).collect()}


def test_links_by_hand(spark):
    squad = [("T", 2019, "José Silva", 5.0), ("T", 2019, "Ann Lee", 1.0), ("T", 2019, "Anna Lee", 2.0), ("T", 2019, "Bo", 3.0), ("T", 2018, "Carl", 9.0), ("U", 2019, "Carl", 9.0)]
    found = _linked(spark, "4-4-2: JOSE SILVA, Silva, Jos Silvo, An Lee, nn, Carl, B, Ann Lee, Xo", squad)
    assert found == {"jose silva": ("exact", "jose silva", 5.0), "silva": ("contained", "jose silva", 5.0), "jos silvo": ("close", "jose silva", 5.0),
                     "an lee": ("close", "ann lee", 1.0), "nn": ("ambiguous", None, None), "carl": ("none", None, None), "b": ("contained", "bo", 3.0),
                     "ann lee": ("exact", "ann lee", 1.0), "xo": ("close", "bo", 3.0)}


def test_parts_of_squad_names_are_not_broadcast(spark, capsys):
    """All parts of all names are far more than the squad lists, so they may not be gathered in one place."""
    matches = spark.sql("SELECT DATE'2020-01-01' match_date, 'T' home_team, 'U' away_team, '2019-2020' season, 'x: Jo Doe' home_lineup, '' away_lineup")
    squads = spark.sql("SELECT 'T' team, 2019 season, 'Jo Doe' player_name, 5D market_value_eur, TIMESTAMP'2020-01-01' crawled_at")
    name_links.link_players(matches, squads).explain()
    of_squads = [line for line in capsys.readouterr().out.splitlines() if "Join [team#" in line]
    assert len(of_squads) == 4 and not any("Broadcast" in line for line in of_squads)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_links_equal_brute_force(spark):
    r = random.Random(3)
    name = lambda: "".join(r.choice("ab") for _ in range(r.randrange(1, 10)))
    known, asked = sorted({name() for _ in range(60)}), sorted({name() for _ in range(150)})
    want = {}
    for player in asked:
        ranks = {s: 0 if s == player else 1 if player in s else 1 + _edits(player, s) for s in known}
        least = min(ranks.values())
        best = [s for s, rank in ranks.items() if rank == least]
        want[player] = "none" if least > 3 else "ambiguous" if len(best) > 1 else (["exact", "contained", "close", "close"][least], best[0])
    found = _linked(spark, "x: " + ", ".join(asked), [("T", 2019, s, 1.0) for s in known])
    assert {p: m if m in ("none", "ambiguous") else (m, s) for p, (m, s, _) in found.items()} == want
    assert len(set(map(str, want.values()))) > 10


def test_other_spellings_add_values_only_where_asked(spark):
    matches = spark.createDataFrame([(DAY, "T", "U", "2019-2020", "x: José Silva, Sylva Roe, Nobody", "x: Sylva Roe")], LINEUP)
    squads = spark.createDataFrame([("T", 2019, "Jose Silva", 5.0, dt.datetime(2020, 1, 1)), ("T", 2019, "Silva Roe", 7.0, dt.datetime(2020, 1, 1))], SQUAD)
    lookup = player_value_lookup(squads)
    values = lambda *links: tuple(squad_value_features(matches, lookup, *links).first())[-2:]
    assert values() == (5.0, 0.0)
    assert values(name_links.link_players(matches, squads)) == (12.0, 0.0)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_queries_run_on_crawled_pages(spark, scale):
    from conftest import data_dir
    from matchflow.plans import jobs
    found = jobs.consolidated_results(spark, data_dir(scale))
    assert found.count() == found.select("match_date", "home_team", "away_team", "season").distinct().count() > 0
    queue = jobs.crawl_queue(spark, data_dir(scale))
    assert queue.count() == queue.select("kind", "url").distinct().count() > 0
