"""Questions that promise an order return their rows in it (the SQL comparisons ignore
order)."""

import pytest

from casebook.plans import bank, epidemic, subscriptions, till
from tests.conftest import data_dir


def _desc(values):
    vals = [v for v in values if v is not None]
    return vals == sorted(vals, reverse=True)


def _asc(values):
    vals = [v for v in values if v is not None]
    return vals == sorted(vals)


CASES = [
    (till.payment_counts_job, "payment_count", _desc),
    (till.line_counts_job, "selling", _desc),
    (till.monthly_revenue_job, "revenue", _desc),
    (till.rating_by_line_job, "avg_rating", _desc),
    (till.sales_by_time_job, "sales", _desc),
    (till.revenue_tax_by_type_job, "revenue", _desc),
    (till.rating_by_daypart_job, "avg_rating", _asc),
    (till.rating_by_weekday_job, "avg_rating", _asc),
    (epidemic.global_daily_job, "date", _desc),
    (epidemic.peak_infection_job, "population_percentage_infected", _desc),
    (epidemic.deaths_by_location_job, "max_total_death", _desc),
    (epidemic.deaths_by_continent_job, "max_total_death", _desc),
    (bank.nodes_by_region_job, "node_count", _desc),
    (bank.customers_by_region_job, "customer_count", _desc),
    (subscriptions.upgrade_histogram_job, "dist", _desc),
]


@pytest.mark.parametrize("job, column, check", CASES, ids=[c[0].__name__ for c in CASES])
def test_stated_order(spark, job, column, check):
    rows = job(spark, data_dir("sf0.01")).collect()
    assert check([r[column] for r in rows])


def test_death_rate_by_location_and_date(spark):
    rows = epidemic.death_rate_job(spark, data_dir("sf0.01"), pattern="%islands%").collect()
    keys = [(r.location, r.date) for r in rows]
    assert keys and keys == sorted(keys)
