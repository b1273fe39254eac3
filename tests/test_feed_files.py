"""Loading the dimensions from delimited feed files gives the same tables
as loading them from the raw Parquet feeds."""

from __future__ import annotations

from collections import Counter

from storeledger.operators.loaders import rejected_records
from storeledger.plans import catalog
from storeledger.plans.model import Retail
from storeledger.sources.tables import RetailSources
from tests.conftest import rows_of

# Made-up feed files: a header with other names, quoted fields with commas
# and doubled quotes, an empty field, a short record, accents and blanks.
SHOPS = ('store,street address\n"Zest","1 Quay"\n"apple, the","2 ""Mill"""\n'
         '"Apple  ",""\n"Banana"\n"Extra","9 Road","surplus"\n')
SHOPPERS = ('first_name,last_name,gender,age\n"Ann","O\'Neil","F","20"\n'
            '"Bo","De Vries","M","060"\n"Cy","Lind","M"\n"Åsa","Berg","f","127"\n')
ARTICLES = 'name,price (sek)\n"Tea, Iced","65.70"\n"foil","44.50"\n"Bad","127.50"\n'


def write(folder, name, text):
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_feed_files_load_like_tables(spark, tmp_path, small_dir):
    feeds = RetailSources.from_feed_files(
        spark, write(tmp_path, "stores.csv", SHOPS), write(tmp_path, "customers.csv", SHOPPERS),
        write(tmp_path, "articles.csv", ARTICLES), small_dir)
    retail = Retail(feeds)
    assert sorted(rows_of(retail.stores)) == [
        (1, "Zest", "1 Quay"), (2, "apple, the", '2 "Mill"'), (3, "Apple  ", "")]
    assert sorted(rows_of(retail.customers)) == [
        (1, "Ann", "O'Neil", "F", 20), (2, "Bo", "De Vries", "M", 60), (4, "Åsa", "Berg", "f", 127)]
    assert sorted(rows_of(retail.articles)) == [(1, "Tea, Iced", 66), (2, "foil", 45)]
    refused = {(r.row_id, tuple(r.reasons))
               for r in rejected_records(retail.shop_records, "shop_records").collect()}
    assert refused == {(4, ("domain:street_address",)), (5, ("record:too_many_fields",))}


def test_bootstrap_from_feed_files(spark, tmp_path, small_dir):
    feeds = RetailSources.from_feed_files(
        spark, write(tmp_path, "stores.csv", SHOPS), write(tmp_path, "customers.csv", SHOPPERS),
        write(tmp_path, "articles.csv", ARTICLES), small_dir)
    summary = {r[0]: r for r in rows_of(catalog.bootstrap(
        spark, feeds, str(tmp_path / "db"), n=50, max_lines=4, database="from_files"))}
    assert summary["stores"] == ("stores", 3, 1, 3)
    assert summary["customers"] == ("customers", 3, 1, 4)
    assert summary["orders"] == ("orders", 50, 1, 50)
    stores = {r.store for r in spark.table("from_files.orders").collect()}
    assert stores <= {1, 2, 3}
    assert Counter(r.article for r in spark.table("from_files.order_lines").collect()).keys() <= {1, 2}
