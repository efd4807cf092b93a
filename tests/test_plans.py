"""Physical plans: no Python evaluation, pruned scans, no row-multiplying
distinct expansion, and facts aggregated before they meet listings."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lodgeflow.jobs import inputs
from lodgeflow.plans import marts


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    return (
        inputs.silver_listings(spark, small_dir),
        inputs.silver_reviews(spark, small_dir),
        inputs.silver_calendar(spark, small_dir),
    )


@pytest.fixture(scope="module")
def plans(silver):
    listings, reviews, calendar = silver
    return {
        "pricing": plan_text(marts.neighbourhood_pricing(listings)),
        "host": plan_text(marts.host_performance(listings, reviews)),
        "availability": plan_text(marts.monthly_availability(calendar, listings)),
    }


@pytest.mark.parametrize("name", ["pricing", "host", "availability"])
def test_no_python_evaluation(plans, name):
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plans[name])


def test_pricing_reads_only_its_columns(plans):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plans["pricing"])
    assert len(schemas) == 1
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"id", "neighbourhood_cleansed", "neighbourhood_group_cleansed", "room_type", "price",
                    "review_scores_rating", "reviews_per_month"}


def test_pricing_is_one_shuffle(plans):
    assert plans["pricing"].count("Exchange (") == 1


def test_host_performance_avoids_expand(plans):
    assert "Expand" not in plans["host"]


def test_reviews_are_read_without_comments(plans):
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plans["host"]):
        assert "comments" not in schema


def test_calendar_is_aggregated_before_the_join(plans):
    tree = plans["availability"].split("\n\n")[0]
    join_at = min(tree.find("Join"), len(tree))
    below = tree[join_at:]
    assert "HashAggregate" in below


def test_host_performance_is_one_final_aggregation_over_a_union(plans):
    tree = plans["host"].split("\n\n")[0]
    first_lines = tree.splitlines()[:6]
    assert any("HashAggregate" in line for line in first_lines)
    assert "Union" in tree
    assert "SortMergeJoin" not in tree or tree.index("Union") < tree.index("SortMergeJoin")
