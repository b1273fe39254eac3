"""The retail model: lazy plans for the deduplicated and loaded tables.

Every query works on these plans, never on collected data:

* feeds and facts without their re-delivered exact copies, removed map-side
  first (see ``operators.dedupe``);
* stores, customers and articles as the loaders accept them;
* ``order_details``, the database view: one row per line of an existing
  order whose article is an accepted article. Each fact table is shuffled once,
  by ``orderid``: copies share it, so removing them, the join, and per-order
  windows and aggregates all use that partitioning.

Spark broadcasts stores by their size, and up to a million articles, so joining the
lines to their articles doesn't shuffle the lines by article (one is on a large share
of them). With more articles, lines meet them first, in tasks of about equal size, and
are then shuffled by ``orderid``.
Customers grow with the orders and get no hint: Spark joins them by shuffle
once they pass its size threshold, the house card's many orders are split by
adaptive skew-join handling, and reports reduce orders per buyer before the
join where they can.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.dedupe import distinct_rows
from storeledger.operators.joins import join_distinct_spread
from storeledger.operators.loaders import load_articles, load_customers, load_stores
from storeledger.operators.task_sizes import tasks_for
from storeledger.sources.tables import RetailSources


def order_details(orders: DataFrame, lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Orders joined with their lines and the lines' articles.

    Columns: ``orderid, store, customer, ordersarticlesid, order, article,
    amount, articleid, name, price``. Lines of absent orders and lines whose
    article is null or not an accepted article give no row; an article on
    two lines of one order gives two rows.
    """
    renamed = lines.select(
        F.col("lineid").alias("ordersarticlesid"),
        F.col("orderid").alias("order"),
        "article",
        "amount",
    )
    return (orders.select("orderid", "store", "customer")
            .join(renamed, F.col("orderid") == F.col("order"))
            .join(articles.select("articleid", "name", "price"),
                  F.col("article") == F.col("articleid")))


#: Order lines that a task joins and groups at most, about.
LINES_PER_TASK = 500_000

#: Articles that are broadcast to every task at most.
BROADCAST_ARTICLES = 1_000_000


class Retail:
    """Plans over one set of raw source tables."""

    def __init__(self, sources: RetailSources):
        self.sources = sources

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Retail":
        return cls(RetailSources.read(spark, source_dir))

    # Raw tables without exact copies.
    @cached_property
    def shop_records(self) -> DataFrame:
        return distinct_rows(self.sources.shop_records)

    @cached_property
    def shopper_records(self) -> DataFrame:
        return distinct_rows(self.sources.shopper_records)

    @cached_property
    def article_records(self) -> DataFrame:
        return distinct_rows(self.sources.article_records)

    @cached_property
    def orders(self) -> DataFrame:
        """Distinct purchases rows."""
        return distinct_rows(self.sources.purchases)

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct purchase_lines rows."""
        return distinct_rows(self.sources.purchase_lines)

    # Loaded dimensions.
    @cached_property
    def stores(self) -> DataFrame:
        return load_stores(self.shop_records)

    @cached_property
    def customers(self) -> DataFrame:
        return load_customers(self.shopper_records)

    @cached_property
    def articles(self) -> DataFrame:
        return load_articles(self.article_records)

    @cached_property
    def line_tasks(self) -> int:
        """Tasks that join and group the order lines."""
        return tasks_for(self.sources.purchase_lines, LINES_PER_TASK)

    @cached_property
    def details(self) -> DataFrame:
        lines, tasks = self.sources.purchase_lines, self.line_tasks
        orders = self.sources.purchases.repartition(tasks, "orderid").dropDuplicates()
        if self.sources.article_records.count() <= BROADCAST_ARTICLES:
            return order_details(orders, lines.repartition(tasks, "orderid").dropDuplicates(),
                                 F.broadcast(self.articles))
        named = (join_distinct_spread(lines, "article", self.articles, "articleid", tasks,
                                      spread_by="orderid", most=LINES_PER_TASK // 2)
                 .withColumnsRenamed({"lineid": "ordersarticlesid", "orderid": "order"})
                 .repartition(tasks, "order"))
        return (orders.select("orderid", "store", "customer")
                .join(named, F.col("orderid") == F.col("order")))

    def details_dealt_by(self, *columns: str) -> DataFrame:
        """``details`` for groups that grow in number with the lines: dealt by the
        groups' ``columns`` to as many tasks as join them, so that each holds its
        share of the groups however few partitions the session shuffles into."""
        return self.details.repartition(self.line_tasks, *columns)

    def table(self, name: str) -> DataFrame:
        """A deduplicated raw table by its source name."""
        return {
            "shop_records": self.shop_records,
            "shopper_records": self.shopper_records,
            "article_records": self.article_records,
            "purchases": self.orders,
            "purchase_lines": self.lines,
        }[name]
