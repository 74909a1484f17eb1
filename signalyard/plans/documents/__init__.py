"""Jobs that profile, query and update a bucket of schemaless JSON documents."""

from signalyard.plans.documents.edits import document_bulk_edit, document_upsert_job
from signalyard.plans.documents.lookups import document_key_lookup
from signalyard.plans.documents.products import (
    category_price_tiers,
    product_document_view,
)
from signalyard.plans.documents.selections import nested_field_selection
from signalyard.plans.documents.structure import (
    document_field_census,
    random_document_sample,
)
from signalyard.plans.documents.users import secured_user_view, user_orders_nested

__all__ = [
    "category_price_tiers",
    "document_bulk_edit",
    "document_field_census",
    "document_key_lookup",
    "document_upsert_job",
    "nested_field_selection",
    "product_document_view",
    "random_document_sample",
    "secured_user_view",
    "user_orders_nested",
]
