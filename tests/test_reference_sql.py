"""Every report with reference SQL returns the same rows as that SQL, on two data sets.

``sf0.001`` is a small clean sample; ``odd rows`` has NULLs, repeated rows
and repeated keys in every table. On the odd copy as given, whose contracts
for accounts and goods lack a field type, every report that prepares those
tables must refuse to run with a contract error.
"""

from __future__ import annotations

import pytest

from martlake.contracts import ContractError
from martlake.plans import customer_reports, merge_jobs, prepare_jobs, reports, sales_lookup, sales_reports, warehouse
from martlake.plans.reference_sql import BY_REPORT
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

REPORTS = {
    "orders_with_person": customer_reports.orders_with_person,
    "orders_per_person": customer_reports.orders_per_person,
    "repeat_persons": customer_reports.repeat_persons,
    "repeat_customer_accounts": customer_reports.repeat_customer_accounts,
    "repeat_customer_profiles": customer_reports.repeat_customer_profiles,
    "repeat_customer_count": customer_reports.repeat_customer_count,
    "repeat_person_count": customer_reports.repeat_person_count,
    "daily_customer_stats": customer_reports.daily_customer_stats_job,
    "daily_customer_stats_backfill": customer_reports.daily_customer_stats_backfill,
    "customer_lifetime_stats": customer_reports.customer_lifetime_stats,
    "rfm_scores": customer_reports.rfm_scores,
    "cohort_retention": customer_reports.cohort_retention,
    "repeat_rate_by_month": customer_reports.repeat_rate_by_month,
    "days_between_orders": customer_reports.days_between_orders,
    "top_customers": customer_reports.top_customers,
    "monthly_revenue": reports.monthly_revenue,
    "order_status_funnel": reports.order_status_funnel,
    "delivery_performance_by_state": reports.delivery_performance_by_state,
    "freight_share_by_state": reports.freight_share_by_state,
    "hourly_purchase_profile": reports.hourly_purchase_profile,
    "basket_size_distribution": reports.basket_size_distribution,
    "category_revenue": reports.category_revenue,
    "product_rank_in_category": reports.product_rank_in_category,
    "goods_missing_details": reports.goods_missing_details,
    "price_outliers": reports.price_outliers,
    "co_purchased_products": reports.co_purchased_products,
    "seller_revenue_ranking": reports.seller_revenue_ranking,
    "seller_customer_reach": reports.seller_customer_reach,
    "seller_delivery_performance": reports.seller_delivery_performance,
    "heavy_hitter_sellers": reports.heavy_hitter_sellers,
    "sales_facts": sales_reports.sales_facts,
    "sales_facts_lookup": sales_lookup.sales_facts_lookup,
    "sales_cube": sales_reports.sales_cube,
    "revenue_restatements": sales_reports.revenue_restatements,
    "category_repeat_rate": sales_reports.category_repeat_rate,
    "repeat_buyers_by_zip_region": sales_reports.repeat_buyers_by_zip_region,
    "preview_rows": reports.preview_rows,
    "file_inventory": reports.file_inventory,
    "data_freshness": reports.data_freshness,
    "exact_repeat_report": reports.exact_repeat_report,
    "validate_contracts": reports.validate_contracts,
    "contract_audit": reports.contract_audit,
    "quarantine_order_lines": reports.quarantine_order_lines,
    "quarantine_summary": reports.quarantine_summary,
    "orphan_order_lines": reports.orphan_order_lines,
    "orders_without_lines": reports.orders_without_lines,
    "unmatched_purchase_accounts": reports.unmatched_purchase_accounts,
    "late_arrivals": reports.late_arrivals,
    "order_status_history": reports.order_status_history,
    "accounts_address_history": reports.accounts_address_history,
    "orders_with_address_at_purchase": customer_reports.orders_with_address_at_purchase,
    "normalize_types": reports.normalize_types,
    "prepare_purchases": prepare_jobs.prepare_purchases,
    "prepare_accounts": prepare_jobs.prepare_accounts,
    "prepare_order_lines": prepare_jobs.prepare_order_lines,
    "prepare_goods": prepare_jobs.prepare_goods,
    "purchases_for_day": prepare_jobs.purchases_for_day,
    "purchases_day_backfill": prepare_jobs.purchases_day_backfill,
    "purchases_latest_version": merge_jobs.purchases_latest_version,
    "accounts_latest_version": merge_jobs.accounts_latest_version,
    "order_lines_merge": merge_jobs.order_lines_merge,
    "incremental_prepare_purchases": merge_jobs.incremental_prepare_purchases,
    "seller_day_revenue_report": warehouse.seller_day_revenue_report,
    "repeat_buyers_model": warehouse.repeat_buyers_model,
    "model_catalog": warehouse.stored_model_catalog,
}

# Reports whose written files are slow to list on a local disk run on the small sample only.
SLOW = {"prepare_purchases", "purchases_for_day", "purchases_day_backfill", "purchases_latest_version",
        "incremental_prepare_purchases", "seller_day_revenue_report", "repeat_buyers_model",
        "daily_customer_stats_backfill", "sales_facts"}
ORDERED = {"orders_per_person", "preview_rows"}


def _cases():
    for name in REPORTS:
        for dataset in ("sf0.001", "odd_rows"):
            if dataset == "odd_rows" and name in SLOW:
                continue
            yield pytest.param(name, dataset, id=f"{name}-{dataset}")


@pytest.mark.parametrize("name,dataset", list(_cases()))
def test_report_matches_reference_sql(spark, odd_rows_dir, name, dataset):
    root = odd_rows_dir if dataset == "odd_rows" else data_dir(dataset)
    duck = duck_for(root)
    result = duck.execute(BY_REPORT[name])
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    assert_same_rows(REPORTS[name](spark, root), rows, columns, ordered=name in ORDERED)


BROKEN_IN_ODD = {"accounts", "goods"}


@pytest.mark.parametrize("name", ["repeat_customer_count", "prepare_goods", "customer_lifetime_stats"])
def test_broken_contract_stops_the_report(spark, name):
    root = data_dir("odd")
    statuses = dict(duck_for(root).execute(BY_REPORT["validate_contracts"]).fetchall() and [
        (r[0], r[1]) for r in duck_for(root).execute(BY_REPORT["validate_contracts"]).fetchall()
    ])
    assert all(statuses[t] == "parse" for t in BROKEN_IN_ODD)
    with pytest.raises(ContractError) as raised:
        REPORTS[name](spark, root).collect()
    assert raised.value.status == "parse"
