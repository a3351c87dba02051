"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, when

from subtally.operators import sketches
from subtally.plans import accounts, exploration
from subtally.plans.cross_checks import cross_check_sql
from tests.support import run_sql, values


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    sql_rows = run_sql(data_dir, cross_check_sql("profile_cardinality"))
    exact = {
        (row["table_name"], row["column_name"]): row["distinct_count"]
        for row in sql_rows
    }
    estimates = values(exploration.approx_cardinality(spark, data_dir))

    assert [(table, column) for table, column, _ in estimates] == sorted(exact)
    assert all(
        is_close(estimate, exact[table, column])
        for table, column, estimate in estimates
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(data_dir, cross_check_sql("payment_facts")):
        if row["report_month"] and row["amount_eur"] is not None:
            groups[row["report_month"], row["platform"]].append(row["amount_eur"])
    quantiles = values(accounts.approx_amount_quantiles(spark, data_dir))

    assert len(quantiles) == 5 * len(groups)
    for month, platform, percentile, payments, amount in quantiles:
        amounts = sorted(groups[month, platform])
        min_rank = bisect_left(amounts, amount - 1e-9) + 1
        max_rank = bisect_right(amounts, amount + 1e-9)
        tolerance = payments / 100 + 1
        assert payments == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= payments * percentile / 100 <= max_rank + tolerance
        )


def test_approx_paying_customers_is_within_five_percent(spark, data_dir):
    def to_month_index(month):
        return 12 * month.year + month.month

    payers = defaultdict(list)
    for row in run_sql(data_dir, cross_check_sql("payment_facts")):
        if row["report_month"] and row["customer_uuid"] is not None:
            account = row["platform"], row["customer_uuid"]
            payers[to_month_index(row["report_month"]), row["country"]].append(account)
    estimates = values(accounts.approx_paying_customers(spark, data_dir))

    assert len(estimates) == len(payers)
    for month, country, payments, monthly_estimate, trailing_year_estimate in estimates:
        monthly_payers = [
            payers[to_month_index(month) - lag, country] for lag in range(12)
        ]
        assert payments == len(monthly_payers[0])
        assert is_close(monthly_estimate, len(set(monthly_payers[0])))
        assert is_close(trailing_year_estimate, len(set().union(*monthly_payers)))


def test_heavy_hitters_include_all_frequent_customers_and_exclude_rare_ones(
    spark, data_dir
):
    results = values(exploration.approx_heavy_customers(spark, data_dir))
    for table, column in (("raw_a_events", "customer_uuid"), ("raw_b_events", "cid")):
        non_null_rows = run_sql(
            data_dir, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        counts = Counter(row[column] for row in non_null_rows)
        heavy_hitters = {
            customer: stats for name, customer, *stats in results if name == table
        }

        assert {
            name for name, count in counts.items() if count >= len(non_null_rows) / 100
        } <= set(heavy_hitters)
        for customer, (estimate, total_rows) in heavy_hitters.items():
            assert (
                total_rows == len(non_null_rows)
                and counts[customer] >= total_rows / 200
            )
            assert abs(estimate - counts[customer]) <= total_rows / 200


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    customer = (
        when(row_id < 100_000, "third")
        .when(row_id < 103_000, "percent")
        .when(row_id < 104_400, "light")
    )
    df = spark.range(300_000).select(
        coalesce(customer, row_id.cast("string")).alias("customer")
    )

    ((_, distinct_count),) = values(sketches.approx_cardinality(df))
    assert is_close(distinct_count, 300_000 - 104_400 + 3)
    assert values(sketches.heavy_hitters(df, "customer"), "value") == [
        ("percent",),
        ("third",),
    ]
