"""Taste profiles of many players: bounded tasks, the same weights."""

import re

from dealscope.functions import series
from dealscope.plans import players
from dealscope.sources.tables import Tables


def test_libraries_are_dealt_out_to_more_tasks_when_there_are_more_rows(spark, sf001, monkeypatch, capsys):
    def profiles():
        return sorted((r.steam_id, sorted(r.weights.items()), r.total_hours, r.titles) for r in found.collect())

    found = players.genre_weights(spark, sf001)
    before = profiles()
    rows = Tables(spark, sf001).player_games.count()
    monkeypatch.setattr(series, "ROWS_PER_TASK", rows // 20)
    found = players.genre_weights(spark, sf001)
    found.explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert f"hashpartitioning(steam_id, {rows // (rows // 20)})" in plan
    assert profiles() == before
