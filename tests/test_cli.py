"""The job registry behind ``python -m cinder``."""

from __future__ import annotations

from cinder.__main__ import main


def test_listing(capsys):
    assert main([]) == 0
    out = capsys.readouterr().out
    assert "top_items_named" in out and "connected_components" in out


def test_runs_a_job(spark, sf001, capsys):
    assert main(["rating_histogram", sf001, "--show", "3"]) == 0
    assert "rating" in capsys.readouterr().out
