"""Physical plans: one shuffle where one suffices, no Python in analytics, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from coinledger import runs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    """Exchanges of every kind in the final plan."""
    return len(re.findall(r"[-+] Exchange ", plan.split("== Initial Plan ==")[0]))


@pytest.mark.parametrize("name", ["increase_after_drop", "avg_increase", "latest_prices",
                                  "avg_price_difference", "coin_coverage", "monthly_avg_price",
                                  "drop_streaks", "drop_group"])
def test_single_shuffle_no_join(spark, sf001, name):
    plan = _plan(getattr(runs, name)(spark, sf001))
    assert exchanges(plan) == 1, plan
    assert "Join" not in plan
    assert "Python" not in plan


def test_revisions_are_folded_without_windows(spark, sf001):
    """A window would hold every revision of a day at once."""
    plan = _plan(runs.newest_revision(spark, sf001))
    assert exchanges(plan) == 1 and "Window" not in plan, plan


def test_payload_stays_out_of_the_shuffle(spark, sf001):
    plan = _plan(runs.increase_after_drop(spark, sf001))
    exchange = plan.split("Exchange hashpartitioning")[1]
    assert "json" not in exchange.split("\n")[0]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(runs.latest_prices(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookups_push_filters_to_the_scan(spark, sf001):
    plan = _plan(runs.filter_coin_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(coin), IsNotNull(date), EqualTo(coin," in plan
    assert "Exchange" not in plan


def test_aggregates_read_only_needed_columns(spark, sf001):
    plan = _plan(runs.monthly_avg_price(spark, sf001))
    assert "ReadSchema: struct<coin:string,date:date,price:double>" in plan
    assert "HashAggregate" in plan and "partial_avg" in plan


@pytest.mark.parametrize("name", ["drop_missing_price", "usd_price"])
def test_payload_parsed_once(spark, sf001, name):
    plan = _plan(getattr(runs, name)(spark, sf001))
    assert plan.count("parseJson") == 1, plan


@pytest.mark.parametrize("name", ["daily_rows", "drop_missing_price", "raw_archive_scan"])
def test_removing_copies_shuffles_no_body(spark, sf001, name):
    df = getattr(runs, name)(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan()
    text = final.toString().split("== Initial Plan ==")[0]
    shuffled = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert shuffled and all("fetch_id" in line for line in shuffled)
    # The scan under the shuffle reads keys only; the one with bodies feeds the join where it is.
    assert sorted("body" in schema for schema in re.findall(r"ReadSchema: (\S+)", text)) == [False, True]
