"""Tests for the weekly aggregation of sales and store traffic."""

from shelfcast.operators.item_weeks import weekly_demand_and_traffic
from tests.made_up import date_at_offset


def test_weekly_aggregation_reuses_traffic_join_partitioning(spark, many_tasks):
    sales_df = spark.createDataFrame(
        [(date_at_offset(n), 1, 5, 2.0, False) for n in (0, 0, 1, 2, 6, 7)],
        "date date, store_nbr long, item_nbr long, unit_sales double, onpromotion boolean",
    )
    traffic_df = spark.createDataFrame(
        [
            (date_at_offset(n), 1, count)
            for n, count in ((0, 1), (1, None), (3, 10), (6, 100), (6, 1000))
        ],
        "date date, store_nbr long, transactions long",
    )
    holidays_df = spark.createDataFrame([], "date date, transferred boolean").hint(
        "broadcast"
    )
    weekly_df = weekly_demand_and_traffic(sales_df, holidays_df, traffic_df)
    plan = weekly_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.rindex("Join")]
    assert sorted(row[2:5] for row in weekly_df.collect()) == [
        (date_at_offset(0), 12, 1102),
        (date_at_offset(7), 2, 0),
    ]
