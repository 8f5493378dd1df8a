"""Tests comparing sketch-based estimates with exact results."""

import pytest
from lakewarden.plans.quality.queries import (
    approx_amount_quantiles,
    approx_customer_counts,
)
from tests.support import run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else data_root / request.param


def test_customer_counts_are_within_five_percent(spark, data_dir):
    orders_pdf = (
        run_sql("SELECT sale_date, customer_id FROM raw_orders", data_dir)
        .to_pandas()
        .dropna()
    )
    ids_by_date = orders_pdf.groupby("sale_date").customer_id.agg(list).to_dict()
    estimates = approx_customer_counts(spark, str(data_dir)).collect()
    assert sorted(row.sale_date for row in estimates) == sorted(ids_by_date)
    for row in estimates:
        week_ids = [
            ids
            for day, ids in ids_by_date.items()
            if 0 <= (row.sale_date - day).days < 7
        ]
        assert row.row_count == len(ids_by_date[row.sale_date])
        assert row.day_customers == pytest.approx(
            len(set(ids_by_date[row.sale_date])), rel=0.05
        )
        assert row.week_customers == pytest.approx(
            len(set().union(*week_ids)), rel=0.05
        )
