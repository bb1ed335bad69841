"""Physical plans: JVM-only evaluation, pushed filters, pruned partitions, few shuffles."""

import pytest

from tickbars.plans import feeds, quotes, ticks


def plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query, feeds_with_json", [
    (ticks.moving_average, 1), (quotes.quote_ticks, 1), (quotes.quote_failures, 1), (quotes.quote_staleness_report, 1),
    (feeds.feed_close_drift, 1), (feeds.symbol_day_coverage, 2), (feeds.symbol_variant_report, 2)])
def test_json_is_parsed_once_per_row(spark, small_dir, query, feeds_with_json):
    text = optimized(query(spark, small_dir))
    assert text.count("parseJson(") == feeds_with_json


def test_range_read_pushes_filters_to_the_scan(spark, small_dir):
    text = plan(ticks.tick_log_range_read(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(timestamp), EqualTo(topic,price_ticks)" in text
    assert "GreaterThanOrEqual(timestamp" in text and "LessThan(timestamp" in text
    assert "Exchange" not in text


def test_moving_average_has_one_key_shuffle_with_partial_aggregation(spark, small_dir):
    text = plan(ticks.moving_average(spark, small_dir))
    assert text.count("hashpartitioning(") == 1
    assert "partial_avg" in text and "Expand" in text


def test_bounded_ticks_limit_each_group_before_the_shuffle(spark, small_dir):
    text = plan(quotes.bounded_quotes(quotes.classified(spark, small_dir), 5))
    assert "WindowGroupLimit" in text
