"""Dense keys, feed-file line numbers and seeded generation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeledger.operators.generate import generate_order_lines, generate_orders
from storeledger.operators.keys import dense_keys
from storeledger.plans.model import Retail
from storeledger.sources.feed_csv import read_feed_csv


def test_dense_keys_follow_order_without_gaps(spark):
    ids = spark.range(0, 50_000, 7, numPartitions=13).select((F.col("id") * 3 + 5).alias("k"))
    keyed = dense_keys(ids, ["k"], "key", partitions=9)
    rows = keyed.orderBy("k").collect()
    assert [r["key"] for r in rows] == list(range(1, len(rows) + 1))


def test_feed_scan_numbers_lines_across_part_files(spark, tmp_path):
    # Made-up feed: two part files, each with a header; quotes, commas, an
    # empty field and a short record.
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "part-00000.csv").write_text(
        'a,b,c\n"x, 1","q ""y"" z",""\n"short","r"\n', encoding="utf-8")
    (folder / "part-00001.csv").write_text(
        'a,b,c\n"Åsa "," lead","3"\n"p","q","r"\n', encoding="utf-8")
    rows = read_feed_csv(spark, str(folder), ["a", "b", "c"]).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, "x, 1", 'q "y" z', ""),
        (2, "short", "r", None),
        (3, "Åsa ", " lead", "3"),
        (4, "p", "q", "r"),
    ]


def test_generation_is_repeatable_and_independent_of_partitioning(spark, small_dir):
    retail = Retail.read(spark, small_dir)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("8", "3"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            orders = generate_orders(spark, retail.stores, retail.customers, n=3000, seed=5)
            lines = generate_order_lines(orders, retail.articles, max_lines=10, seed=5)
            results.append((sorted(orders.collect()), sorted(lines.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
    orders, lines = results[0]
    assert [r.orderid for r in orders] == list(range(1, 3001))
    ids = sorted(r.ordersarticlesid for r in lines)
    assert ids == list(range(1, len(lines) + 1))
    store_ids = {r.storeid for r in retail.stores.collect()}
    assert {r.store for r in orders} <= store_ids
    article_ids = {r.articleid for r in retail.articles.collect()}
    assert {r.article for r in lines} <= article_ids
    # Mean lines per order near 5.5, share of single units near 0.6.
    assert abs(len(lines) / 3000 - 5.5) < 5 * (8.25 / 3000) ** 0.5
    ones = sum(r.amount == 1 for r in lines) / len(lines)
    assert abs(ones - 0.6) < 5 * (0.24 / len(lines)) ** 0.5
    other = generate_orders(spark, retail.stores, retail.customers, n=3000, seed=6).collect()
    assert sorted(other) != orders


def test_generated_draws_are_uniform(spark, small_dir):
    retail = Retail.read(spark, small_dir)
    n = 4000
    orders = generate_orders(spark, retail.stores, retail.customers, n=n, seed=9)
    lines = generate_order_lines(orders, retail.articles, max_lines=10, seed=9)
    per_store = [r[1] for r in orders.groupBy("store").count().collect()]
    stores = retail.stores.count()
    p = 1 / stores
    assert len(per_store) == stores
    assert all(abs(c - n * p) <= 5 * (n * p * (1 - p)) ** 0.5 for c in per_store)
    total = lines.count()
    articles = retail.articles.count()
    q = 1 / articles
    per_article = [r[1] for r in lines.groupBy("article").count().collect()]
    assert all(abs(c - total * q) <= 5 * (total * q * (1 - q)) ** 0.5 for c in per_article)


def test_feed_scan_numbers_lines_across_splits_of_one_file(spark, tmp_path):
    # Made-up feed of 20,000 records, read in many small input splits.
    path = tmp_path / "big.csv"
    with path.open("w", encoding="utf-8") as out:
        out.write("a,b\n")
        for i in range(1, 20_001):
            out.write(f'"name {i}, x","{i}"\n')
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        scanned = read_feed_csv(spark, str(path), ["a", "b"])
        assert scanned.rdd.getNumPartitions() > 5
        rows = scanned.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 20_000
    assert all(int(r.b) == r.line_no and r.a == f"name {r.line_no}, x" for r in rows)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300),
       st.integers(min_value=1, max_value=7))
def test_dense_keys_on_generated_ids(spark, values, partitions):
    distinct = sorted(set(values))
    df = spark.createDataFrame([(v,) for v in distinct], "k long")
    keyed = dense_keys(df, ["k"], "key", partitions=partitions).orderBy("k").collect()
    assert [(r.k, r.key) for r in keyed] == [(v, i) for i, v in enumerate(distinct, 1)]
