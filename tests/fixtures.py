"""Small hand-made marketplace tables with known results.

The rows are made up for the tests. Ids are short strings instead of the
32-digit hex keys of real exports.
"""

from __future__ import annotations

from martlens.sources.schemas import RAW_SCHEMAS

ORDERS = [
    ("o1", "c1", "delivered", "2017-01-15 10:00:00", None, None, None, "2017-02-01 00:00:00"),
    ("o2", "c2", "shipped", "2017-01-31 23:59:59", None, None, None, "2017-02-01 00:00:00"),
    ("o3", "c1", "canceled", "2017-02-01 00:00:00", None, None, None, "2017-02-01 00:00:00"),
    ("o4", "c1", "delivered", "junk", None, None, None, "2017-02-01 00:00:00"),
    ("o5", "c2", "invoiced", "2017-02-10 08:00:00", None, None, None, "2017-02-01 00:00:00"),
    ("o6", "c9", "invoiced", "2017-03-05 12:00:00", None, None, None, "2017-02-01 00:00:00"),
    ("o7", "c1", "processing", "2017-03-06 09:00:00", None, None, None, "2017-02-01 00:00:00"),
]

ITEMS = [
    ("o1", 1, "p1", "s1", "2017-01-20 00:00:00", 100.0, 10.0),
    ("o1", 2, "p2", "s1", "2017-01-20 00:00:00", 50.0, None),
    ("o2", 1, "p1", "s2", "2017-02-01 00:00:00", 20.0, 5.0),
    ("o3", 1, "p1", "s2", "2017-02-02 00:00:00", 30.0, 3.0),
    ("o4", 1, "p1", "s2", "2017-02-02 00:00:00", 40.0, 4.0),
    ("o6", 1, "p3", "s1", "2017-03-06 00:00:00", 10.0, 2.0),
    ("o7", 1, "p1", "s1", "2017-03-07 00:00:00", 60.0, 6.0),
    ("o8", 1, "p1", "s1", "2017-03-07 00:00:00", 70.0, 7.0),
]

PAYMENTS = [
    ("o1", 1, "voucher", 1, 100.0),
    ("o1", 2, "credit_card", 3, 60.0),
    ("o2", 1, "credit_card", 1, 25.0),
]

BUYERS = [("c1", "u1", "01037", "alpha", "SP"), ("c2", "u2", "20000", "beta", "RJ")]

PRODUCTS = [
    ("p1", "cat_a", 10, 100, 1, 500, 10, 10, 10),
    ("p2", "cat_b", 10, 100, 1, 500, 10, 10, 10),
    ("p3", None, None, None, None, None, None, None, None),
]

CATEGORY_NAMES = [("cat_a", "toys")]

REVIEWS = [("r1", "o1", 5, None, "ok", "2017-01-20 00:00:00", "2017-01-21 10:00:00")]
MERCHANTS = [("s1", "01001", "gamma", "SP"), ("s2", "20001", "delta", "RJ")]
ZIP_GEO = [("01037", -23.5, -46.6, "alpha", "SP")]


def marketplace_tables() -> dict[str, tuple[list, str]]:
    rows = {
        "purchase_orders": ORDERS,
        "order_items": ITEMS,
        "order_payments": PAYMENTS,
        "order_reviews": REVIEWS,
        "buyers": BUYERS,
        "catalog_products": PRODUCTS,
        "merchants": MERCHANTS,
        "zip_geo": ZIP_GEO,
        "category_names": CATEGORY_NAMES,
    }
    return {name: (r, RAW_SCHEMAS[name]) for name, r in rows.items()}
