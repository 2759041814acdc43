"""Record shaping on hand-built hits: addresses, class lists, indexers, weights."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from kawasan.functions.records import (parse_indexer, patent_address, patent_classes,
                                       trademark_address, trademark_classes)
from kawasan.operators.totals import fractional_class_weights

IPC = "array<struct<ipc_full:string>>"
TCLASS = "array<struct<class_no:string>>"


def _one_column(spark, rows, ddl, expr):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_patent_classes(spark):
    rows = [
        [("A61K 31/00; C07D 401/04;",)],
        [("A61K 31/00",), ("A61P 35/00",), ("C12N 15/00",)],
        [("A61K31/00",)],
        [("  ;",)],
        [],
        None,
    ]
    got = _one_column(spark, rows, IPC, patent_classes)
    assert got == [["A61", "C07"], ["A61", "C12"], ["A61K31/0"], [], [], []]


def test_trademark_classes(spark):
    rows = [
        [("3; 5;3",)],
        [("25",), (None,), ("25",)],
        [("9",)],
        [],
        None,
    ]
    got = _one_column(spark, rows, TCLASS, trademark_classes)
    assert got == [["3", " 5", "3"], ["25", "25"], ["9"], [], []]


def test_parse_indexer(spark):
    rows = ["Jurnal A &amp; B; 5; 2; 2019-03-01; Article",
            "Conf X; 2018-11-02; Proceedings",
            "Jurnal C;; 4; 1; 2017-01-05; Article",
            "a; b; c; d; 2016-02-02; Review",
            "No year; 7; 1; 03-01; Article",
            "single"]
    got = _one_column(spark, rows, "string", parse_indexer)
    assert tuple(got[0]) == ("Jurnal A & B", "2019-03-01", "Article", 2019)
    assert tuple(got[1]) == ("-", " 2018-11-02", " Proceedings", 2018)
    assert tuple(got[2]) == ("Jurnal C", "2017-01-05", "Article", 2017)
    assert tuple(got[3]) == ("a", " 2016-02-02", " Review", 2016)
    assert tuple(got[4]) == ("No year", "03-01", "Article", 3)
    assert tuple(got[5]) == (None, None, None, None)


def test_patent_address_prefers_inventors_and_refuses_void_addresses(spark):
    schema = ("owner array<struct<nama_pemegang:string,nationality:string,"
              "country:struct<code:string>,alamat_pemegang:string>>, "
              "inventor array<struct<nama_inventor:string,nationality:string,"
              "alamat_inventor:string>>")
    rows = [
        ([("PT A", "ID", ("ID",), "Owner St, Bandung")], [("Budi", "ID", "Inv St\nBogor")]),
        ([("PT A", None, ("ID",), "Owner St, Bandung")], [("Ann", "US", "Elm St")]),
        ([("PT A", "ID", ("ID",), "-")], [("Budi", "ID", "")]),
        ([("PT A", "ID", ("ID",), "First"), ("PT B", "ID", ("ID",), "Last")], []),
        (None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(patent_address(F.col("owner"), F.col("inventor"))).collect()]
    assert got == ["Inv St, Bogor", "Owner St, Bandung", None, "Last", None]


def test_trademark_address(spark):
    schema = "owner array<struct<tm_owner_name:string,country_code:string,tm_owner_address:string>>"
    rows = [([("A", "ID", "Jl. X, Medan")],), ([("A", "SG", "Orchard")],),
            ([("A", "ID", None)],)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(trademark_address(F.col("owner"))).collect()]
    assert got == ["Jl. X, Medan", None, None]


def test_fractional_class_weights_round_half_up(spark):
    rows = [(1, ["a", "b", "c"]), (2, ["x"] * 6), (3, [str(i) for i in range(8)]),
            (4, [str(i) for i in range(201)]), (5, []), (6, None), (7, ["a", "a"])]
    df = spark.createDataFrame(rows, "id int, classes array<string>")
    out = fractional_class_weights(df)
    weights = {r.id: r.weight for r in out.select("id", "weight").distinct().collect()}
    assert weights == {1: Decimal("0.33"), 2: Decimal("0.17"), 3: Decimal("0.12"),
                       4: Decimal("0.00"), 7: Decimal("0.50")}
    assert out.where("id = 7").count() == 2
    assert dict(out.dtypes)["weight"] == "decimal(3,2)"
