"""Price histories and searches by name, on articles made up for these tests."""

from __future__ import annotations

from storeledger.plans.article_search import find_articles_by_name
from storeledger.plans.prices import article_price_history
from storeledger.schema import ARTICLES


def test_sales_cost_what_was_asked_then(spark, tmp_path):
    deliveries = [(1, 1, 5), (2, 1, 5), (4, 1, 7), (5, 1, 5), (1, 2, 9), (3, 3, 1)]  # article 2 is left out later
    sales = [(10, 1, 1, 2, 1), (11, 1, 1, None, 3), (12, 2, 1, 4, 4), (13, 3, 1, 1, 9), (14, 3, 2, 3, 5), (15, 3, 3, 8, 2)]
    got = article_price_history(spark, spark.createDataFrame(deliveries, "delivery int, articleid long, price tinyint"),
                                spark.createDataFrame(sales, "ordersarticlesid long, orderid long, articleid long, amount int, delivery int"), str(tmp_path / "p"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 3, 5, 2, 10), (1, 4, 4, 7, 4, 28), (1, 5, None, 5, 1, 5), (2, 1, None, 9, 3, 27), (3, 3, None, 1, 0, 0)]
    lines = spark.read.parquet(str(tmp_path / "p" / "priced_lines"))
    assert {r.ordersarticlesid: r.price_then for r in lines.collect()} == {10: 5, 11: 5, 12: 7, 13: 5, 14: 9, 15: None}


def test_names_are_found_despite_slips_and_order(spark):
    names = ["Sour Leeks Joqui Bag", "Sour Leeks Mali Bag", "SOUR LEEKS JOQUI BAG ", "Tea - Organic, Jar", "Organic Tea Bag", "", "!?", "Été Citron"]
    articles = spark.createDataFrame([(i, name, i) for i, name in enumerate(names, 1)], ARTICLES)
    typed = [(1, "bag joui lekes leeks"), (2, "orgnic tea jar"), (3, "jar orgnic tea"), (4, "zzz"), (5, None), (6, "cirton"), (7, "été citrn"), (8, "")]
    found = {}
    for r in find_articles_by_name(articles, spark.createDataFrame(typed, "typed_id long, text string"), k=2).orderBy("typed_id", "rank").collect():
        found.setdefault(r.typed_id, []).append(r.articleid)
        assert (r.name, r.price) == (names[r.articleid - 1], r.articleid) and r["rank"] == len(found[r.typed_id])
    assert found == {1: [1, 3], 2: [4, 5], 3: [4, 5], 7: [8]}
