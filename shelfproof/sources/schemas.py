"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

_PRODUCT_VALUE_COLUMNS = {
    "onsale_web": "int",
    "price": "double",
    "stock_quantity": "int",
    "stock_status": "string",
    "purchase_price": "double",
}

PRODUCT_COLUMNS = {"product_id": "bigint", **_PRODUCT_VALUE_COLUMNS}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "erp_products": PRODUCT_COLUMNS,
    "web_links": {"product_id": "bigint", "id_web": "string"},
    "web_posts": {
        "sku": "string",
        "total_sales": "double",
        "product_type": "string",
        "post_type": "string",
        "tax_status": "string",
        "post_title": "string",
        "post_excerpt": "string",
        "post_date": "timestamp",
    },
    "erp_updates": {
        "update_id": "bigint",
        "product_id": "bigint",
        "entered_at": "timestamp",
        "received_at": "timestamp",
        **_PRODUCT_VALUE_COLUMNS,
    },
    "erp_staging": {"row_id": "bigint", **dict.fromkeys(PRODUCT_COLUMNS, "string")},
    "erp_workbooks": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
    "feed_sources": {
        "source_id": "bigint",
        "axe": "string",
        "source_name": "string",
        "url": "string",
    },
    "feed_terms": {"term_id": "bigint", "term": "string", "weight": "int"},
    "feed_entries": {
        "entry_id": "bigint",
        "source_id": "bigint",
        "run_at": "timestamp",
        "title": "string",
        "link": "string",
        "published_at": "timestamp",
        "updated_at": "timestamp",
        "summary": "string",
    },
    "feed_documents": {
        "document_id": "bigint",
        "source_id": "bigint",
        "run_at": "timestamp",
        "body": "string",
    },
    "feed_labels": {
        "label_id": "bigint",
        "axe": "string",
        "title": "string",
        "summary": "string",
        "relevant": "boolean",
    },
    "seen_links": {"link": "string", "first_seen_at": "timestamp"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
