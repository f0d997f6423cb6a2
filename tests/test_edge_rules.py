"""Edge rules of loaders and checks on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from matchflow.sources import match_csv, squads


def test_squad_names_lose_white_space_of_any_kind(spark):
    row = dict(team="A", league="L", season=2020, jersey_number="1", position="GK", dob_age="Unknown", age=20, nationality="X",
               market_value="-", status="Active", on_loan_text="False", is_captain_text="False", loan_from="",
               crawled_at=dt.datetime(2021, 1, 1))
    names = ["\t", "  ", " Jo Doe\t", " Al "]
    found = squads.load_squads(spark.createDataFrame([row | {"player_name": n} for n in names]))
    assert sorted(r.player_name for r in found.collect()) == ["Al", "Jo Doe"]


def test_too_large_numbers_become_null(spark):
    found = match_csv.conform_schema(spark.createDataFrame([("99999999999",), ("3.0",), ("x",)], "home_score string")).collect()
    assert [r.home_score for r in found] == [None, 3, None]
