"""A small hand-made set of raw tables covering the rules' edge cases.

All names, addresses and numbers are made up for the tests. Each table holds
one re-delivered copy of a row, rejected records and dangling references.
"""

from __future__ import annotations

from storeledger.schema import SOURCE_SCHEMAS

SHOP_RECORDS = [
    (1, "Zest", "1 Quay"),
    (2, "apple", "2 Mill"),
    (3, "Apple  ", "3 Park"),
    (4, "Banana", "4 Lane"),
    (5, "Corner", "5 Dock"),
    (6, "Long", "x" * 251),
    (2, "apple", "2 Mill"),
]
SHOPPER_RECORDS = [
    (1, "Ann", "O'Neil", "F", "20"),
    (2, "Bo", "De Vries", "M", "060"),
    (3, "Cy", "Lind", "M", None),
    (4, "Di", "Berg", "f", "100"),
    (5, "Ed", "Ek", "FM", "30"),
]
ARTICLE_RECORDS = [
    (1, "Tea, Iced", "65.70"),
    (2, "foil", "44.50"),
    (3, "foil", "10.12"),
    (4, "Unsold", "127.49"),
    (5, "Bad", "127.50"),
    (6, "Neg", "-44.50"),
]
PURCHASES = [
    (1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 2), (5, 3, 1), (6, 3, 3), (7, 5, 4),
    (8, None, 1), (9, 1, None), (10, 99, 1), (1, 1, 1),
]
PURCHASE_LINES = [
    (1, 1, 1, 2), (2, 1, 2, 1), (3, 1, 2, 1), (4, 1, 3, 5), (5, 2, 1, 1), (6, 2, 6, None),
    (7, 50, 1, 1), (8, 4, 5, 1), (9, 4, None, 1), (1, 1, 1, 2),
]

TABLES = {
    "shop_records": SHOP_RECORDS,
    "shopper_records": SHOPPER_RECORDS,
    "article_records": ARTICLE_RECORDS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
}


def write_golden(spark, folder: str) -> str:
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
