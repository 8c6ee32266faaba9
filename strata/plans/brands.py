"""The retailer's brands: source system, layout of their exports, and tier."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Brand list: (brand, source_system, layout, tier).
BRANDS = [
    ("Velmora", "native_commerce", "A", "Value"),
    ("Velmora Man", "native_commerce", "A", "Value"),
    ("Quillette", "cloud_commerce", "B", "Value"),
    ("Marrowby", "storefront_saas", "C", "Mid"),
    ("Ashcombe", "open_source_commerce", "D", "Premium"),
    ("Tidewell", "open_source_commerce", "D", "Premium"),
    ("Brackenhurst", "enterprise_commerce", "E", "Mid"),
]

# Export layout of each source system.
LAYOUT_OF_SOURCE = {
    "native_commerce": "A",
    "cloud_commerce": "B",
    "storefront_saas": "C",
    "open_source_commerce": "D",
    "enterprise_commerce": "E",
}


def _lookup(pairs: dict[str, str], key) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    return F.try_element_at(mapping, F.col(key) if isinstance(key, str) else key)


def brand_tier(brand="brand") -> Column:
    """Tier of a brand; null for a brand not in the list."""
    return _lookup({b: tier for b, _, _, tier in BRANDS}, brand)


def layout_of_source(source_system="source_system") -> Column:
    """Export layout letter of a source system."""
    return _lookup(LAYOUT_OF_SOURCE, source_system)
