"""Field names of the five commerce export layouts.

Each entity maps a canonical field to the payload field of layouts A..E (None
when a layout lacks the field).  The canonical order is also the order in
which raw values enter the record hash.  Each layout gets its own declared
all-text schema; the parse uses their union so the history is scanned and
parsed once, and a CASE on the layout picks each canonical value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

LAYOUTS = ("A", "B", "C", "D", "E")

# canonical field: payload field in layouts A, B, C, D, E
ORDER_FIELDS = {
    "order_id": ("order_id", "order_no", "id", "increment_id", "order_number"),
    "customer_id": ("customer_id", "customer_no", "customer_id", "customer_id", "profile_id"),
    "order_timestamp": ("order_date", "creation_date", "created_at", "created_at", "submitted_date"),
    "total_amount": ("order_total", "order_total", "total_price", "grand_total", "price_total"),
    "status": ("order_status", "status", "financial_status", "status", "state"),
    "payment_method": ("payment_method", "payment_instrument", "gateway", "payment_method", "payment_type"),
    "discount_amount": ("discount_amount",) * 5,
    "shipping_cost": ("shipping_cost",) * 5,
    "item_count": ("item_count",) * 5,
    "promo_code": ("promo_code", "coupon_code", "discount_codes", "coupon_code", "promotion_code"),
    "delivery_method": ("delivery_method", "shipment_method_id", "fulfillment_status", "shipping_method",
                        "shipping_method"),
    "fulfilment_centre": ("warehouse_id", "site_id", "source_name", "store_id", "site_code"),
}

CUSTOMER_FIELDS = {
    "customer_id": ("customer_id", "customer_no", "id", "entity_id", "profile_id"),
    "email": ("email", "email", "email", "email", "email_address"),
    "first_name": ("first_name", "first_name", "first_name", "firstname", "first_name"),
    "last_name": ("last_name", "last_name", "last_name", "lastname", "last_name"),
    "phone": ("phone", "phone_home", "phone", "telephone", "phone_number"),
    "city": ("city",) * 5,
    "country": ("country", "country_code", "country", "country_id", "country"),
    "customer_segment": ("segment", "customer_group", "tags", "group_id", "customer_segment"),
    "registration_raw": ("signup_date", "creation_date", "created_at", "created_at", "registration_date"),
    "gender": ("gender", "gender", None, "gender", "gender"),
    "opt_in_raw": ("is_subscribed", "email_opt_in", "accepts_marketing", "is_subscribed", "receive_email"),
}

PRODUCT_FIELDS = {
    "product_id": ("sku", "product_id", "variant_id", "entity_id", "item_id"),
    "product_name": ("product_name", "display_name", "title", "name", "display_name"),
    "colour": ("colour", "c_color", "option1", "color_attribute", "colour_code"),
    "category": ("department", "primary_category_id", "product_type", "category_name", "category_code"),
    "subcategory": ("product_type", "classification_category", "tags", "subcategory_name", "sub_category_code"),
    "current_price": ("selling_price", "price_book_price", "price", "price", "list_price"),
    "cost_price": ("cost_price", "c_cost", "cost", "cost", "unit_cost"),
    "rrp": ("rrp",) * 5,
    "material": ("material", "c_fabric_composition", "vendor", "manufacturer", "fabric_type"),
    "season": ("season_code", "c_season", "created_at", "season", "season_year"),
    "is_active": ("is_active",) * 5,
    "stock_status": ("stock_status",) * 5,
    "created_at": ("created_at",) * 5,
    "updated_at": ("updated_at",) * 5,
}


def layout_schema(fields: dict[str, tuple], layout: str) -> T.StructType:
    """Declared schema of one layout: its payload fields, all as text, so
    values keep their landed form (JSON booleans as true/false)."""
    i = LAYOUTS.index(layout)
    names = sorted({src[i] for src in fields.values() if src[i] is not None})
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def parse_schema(fields: dict[str, tuple]) -> T.StructType:
    """Union of the layouts' declared schemas."""
    names: dict[str, None] = {}
    for layout in LAYOUTS:
        for f in layout_schema(fields, layout).fieldNames():
            names[f] = None
    return T.StructType([T.StructField(n, T.StringType()) for n in sorted(names)])


def canonical_columns(fields: dict[str, tuple], parsed: Column, layout: Column) -> list[Column]:
    """One column per canonical field: the layout's payload field, raw text."""
    out = []
    for canon, sources in fields.items():
        expr = None
        for letter, src in zip(LAYOUTS, sources):
            value = parsed.getField(src) if src is not None else F.lit(None).cast("string")
            expr = F.when(layout == letter, value) if expr is None else expr.when(layout == letter, value)
        out.append(expr.alias(canon))
    return out
