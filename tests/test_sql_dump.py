"""Reading a SQL dump whose rows are made up to be hard to tell apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger.plans.migrate import migrate_from_dump

DUMP = r"""-- Dump
/* INSERT INTO `Stores` VALUES (9,'no','no'); */
CREATE TABLE `Stores` (
  `storeid` int
);
INSERT INTO `Stores` VALUES (1,'a\'),(2,\'b','x;'),(2,'NULL',NULL),(3,'back\\n\nslash\\','(\"q\")');
INSERT INTO `Stores` VALUES (4,'ok','ok'),(5,'no end);
INSERT INTO `Customers` VALUES (1,'Ann','Ek','F',-3),(2,'Bo','Ek','M',300),(3,'Bo','Ek');
INSERT INTO `Articles` VALUES (7,'Tea, black',66);
INSERT INTO `Orders` VALUES (1,1,1);
INSERT INTO `OrdersArticles` VALUES (1,1,7,2);
INSERT INTO `Others` VALUES (1);
UNLOCK TABLES;
"""


def test_rows_come_back_and_the_rest_is_reported(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(DUMP, encoding="utf-8")
    root = str(tmp_path / "db")
    rows = {(r.table_name, r.row_id): r.fields for r in migrate_from_dump(spark, str(tmp_path / "dump.sql"), root, "moved_by_test").collect()}
    assert rows == {
        ("stores", 1): ["a'),(2,'b", "x;"], ("stores", 2): ["NULL", None], ("stores", 3): ["back\\n\nslash\\", '("q")'], ("stores", 4): ["ok", "ok"],
        ("customers", 1): ["Ann", "Ek", "F", "-3"], ("articles", 7): ["Tea, black", "66"], ("orders", 1): ["1", "1"], ("order_lines", 1): ["1", "7", "2"]}
    unread = {(r.table_name, r.source) for r in spark.read.parquet(f"{root}/unreadable").collect()}
    assert unread == {("stores", "(5,'no end);"), ("customers", "(2,'Bo','Ek','M',300)"), ("customers", "(3,'Bo','Ek')"), ("Others", "(1)")}
    assert [tuple(r) for r in spark.table("moved_by_test.order_details").select("orderid", "name", "price", "amount").collect()] == [(1, "Tea, black", 66, 2)]
    spark.sql("DROP DATABASE moved_by_test CASCADE")


def test_readable_rows_are_kept_once(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(DUMP, encoding="utf-8")
    root = str(tmp_path / "db")
    migrate_from_dump(spark, str(tmp_path / "dump.sql"), root, "kept_by_test")
    kept = spark.read.parquet(f"{root}/dump")
    assert kept.count() == 12
    assert kept.where((F.col("fields").isNull()) == (F.col("source").isNull())).count() == 0
    spark.sql("DROP DATABASE kept_by_test CASCADE")
