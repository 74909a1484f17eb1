"""Warehouse dimension loads, fact loads and reports."""

from signalyard.plans.warehouse.dimension_loads import (
    dimension_hybrid_history,
    dimension_scd2_load,
)
from signalyard.plans.warehouse.fact_loads import (
    fact_load_with_key_lookup,
    incremental_order_load,
    order_dataflow_shaping,
)
from signalyard.plans.warehouse.nightly import warehouse_load_run
from signalyard.plans.warehouse.reports import (
    customer_year_sets,
    product_order_coverage,
    product_price_ranks,
    revenue_hierarchy,
    tenant_quarter_pivot,
)
from signalyard.plans.warehouse.stored_queries import (
    customer_top_orders,
    customer_version_revenue,
)

__all__ = [
    "customer_top_orders",
    "customer_version_revenue",
    "customer_year_sets",
    "dimension_hybrid_history",
    "dimension_scd2_load",
    "fact_load_with_key_lookup",
    "incremental_order_load",
    "order_dataflow_shaping",
    "product_order_coverage",
    "product_price_ranks",
    "revenue_hierarchy",
    "tenant_quarter_pivot",
    "warehouse_load_run",
]
