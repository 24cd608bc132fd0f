"""Shape of the physical plans: no Python evaluation, pushed filters, no all-pairs joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from support import sf_dir
from tickerlens.plans import queries

FOLDER = sf_dir("sf0.001")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["ticker_summary", "similar_pairs", "monthly_matches", "price_file_load", "feed_resent_lines"],
)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(queries, name)(spark, FOLDER))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_ticker_summary_is_one_aggregation_without_join(spark):
    text = plan_text(queries.ticker_summary(spark, FOLDER))
    assert "Join" not in text
    assert "ReadSchema: struct<ticker:string,close:double,low:double,high:double,date:date>" in text


@pytest.mark.parametrize("name", ["similar_pairs", "monthly_matches", "similar_pairs_by_year"])
def test_pair_joins_are_equi_joins(spark, name):
    text = plan_text(getattr(queries, name)(spark, FOLDER))
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["ticker_summary", "ticker_year_summary", "duplicate_quote_days"])
def test_aggregations_combine_before_the_shuffle(spark, name):
    text = plan_text(getattr(queries, name)(spark, FOLDER))
    assert "partial_" in text


def test_tagged_prices_broadcast_the_small_sector_list(spark):
    text = plan_text(queries.sector_tagged_prices(spark, FOLDER))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
