"""Tests for the physical plans of the main jobs with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest

from cardvigil.queries import analytics, audits, fraud
from tests.support import NO_BROADCASTS, get_physical_plan, settings


@pytest.fixture
def plan(spark, dirty_export):
    with settings(spark, NO_BROADCASTS | {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query: get_physical_plan(query(spark, dirty_export))


@pytest.mark.parametrize(
    "query",
    [
        fraud.fraud_report,
        fraud.fraud_report_as_of,
        fraud.transactions_as_of,
        fraud.guessing_chains,
        audits.deleted_keys_null_aware,
    ],
    ids=lambda query: query.__name__,
)
def test_no_forced_broadcast_cartesian_product_or_python_udf(plan, query):
    assert not re.search("Broadcast|Cartesian|EvalPython|InArrow|InPandas", plan(query))


def test_card_windows_reuse_join_partitioning(plan):
    physical_plan = plan(fraud.fraud_amount_guessing)
    assert physical_plan.count("SortMergeJoin") == 2
    assert physical_plan.count("Exchange ") == 4
    assert physical_plan.count("Window [") == 1


def test_report_pushes_down_date_filter_and_ranks_clients_before_shuffle(plan):
    physical_plan = plan(fraud.fraud_expired_contract)
    assert "GreaterThanOrEqual(trans_date,2024-03-29T00:00)" in physical_plan
    assert re.search("WindowGroupLimit .*Partial", physical_plan)


def test_velocity_features_shuffle_once_and_prune_columns(plan):
    physical_plan = plan(analytics.card_velocity_features)
    assert physical_plan.count("Exchange ") == 1
    assert "terminal" not in physical_plan
