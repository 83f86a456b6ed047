"""Jobs about channels, vendors and lines answer from the feeds, without loading the whole star."""

from __future__ import annotations

import pytest

from conftest import data_dir
from pressroom import jobs


@pytest.mark.parametrize("name", ["load_dim_channel", "unmatched_scores", "vendor_scorecard_lines", "fact_rollup"])
def test_no_star_is_loaded(spark, monkeypatch, name):
    def loaded(*_):
        raise AssertionError("the star was loaded")

    monkeypatch.setattr(jobs, "published", loaded)
    assert getattr(jobs, name)(spark, data_dir("sf0.001")).count() > 0
