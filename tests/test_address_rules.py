"""Address rules on hand-built strings, including odd white space and markup.

The made-up addresses below imitate landed registry text; none is real.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kawasan.functions.address import (ADDRESS_REWRITES, FOREIGN_TERMS, clean_address,
                                       extract_postal_code, suffix_queries, tail_segments)
from kawasan.functions.text import strip, tokens
from kawasan.operators.filters import drop_blank_addresses, drop_foreign_addresses

# Address as landed, and as it should read once cleaned.
CLEANED = {
    "Jl. Merdeka No. 1, Bandung 40111": "Jl. Merdeka No. 1, Bandung 40111",
    "JL. SUDIRMAN KAV 5 Telp. 021-5551234, JAKARTA": "JL. SUDIRMAN KAV 5, JAKARTA",
    "Jl. Mawar 3 telp 0812 33 INDONESIA ": "Jl. Mawar 3 INDONESIA",
    "Komplek Melati (u.p. Budi) Blok C, Surabaya": "Komplek Melati Blok C, Surabaya",
    "Perum Indah u.p. Sari Dewi, Malang, Indonesia": "Perum Indah, Malang, Indonesia",
    "Jl. Kenanga (dekat pasar) No. 9, (60111) Surabaya": "Jl. Kenanga No. 9, 60111 Surabaya",
    "Jl. Anggrek,, , ,Medan;; 20111": "Jl. Anggrek, Medan, 20111",
    "¿Ruko\xa0Tado\xa0No. 68, DOGIGI, Nenu": "Ruko Tado No. 68, DOGIGI, Nenu",
    "Jl. A #12 · Blok B\tKota\nBaru": "Jl. A No. 12 Blok B, Kota, Baru",
    "Jl. Lama 4 (alamat surat: PO BOX 9), Bogor": "Jl. Lama 4, Bogor",
    "Jl. Pinus (Perubahan alamat dari Jl. Cemara), Depok": "Jl. Pinus, Depok",
    "PERUM RIDOWI NO. 140, KAB. UP. TELUK": "PERUM RIDOWI NO. 140, KAB. UP. TELUK",
    "": "",
    "   ": "",
    "-": "-",
}


def _column_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, a string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("a"))).collect()]


def test_clean_address_removes_notes_and_keeps_places(spark):
    got = _column_values(spark, [*CLEANED, None], clean_address)
    assert got == [*CLEANED.values(), None]


def test_there_are_sixteen_rewrites():
    assert len(ADDRESS_REWRITES) == 16


def test_foreign_addresses_are_dropped_by_literal_substring(spark):
    rows = [(1, "Minato-ku, Tokyo 105, JAPAN"), (2, "Jl. Indianapolis 4, Bandung"),
            (3, "Jl. Merdeka 1, Bandung"), (4, None), (5, "SAN DIEGO, CA 92121")]
    df = spark.createDataFrame(rows, "id int, address string")
    kept = sorted(r.id for r in drop_foreign_addresses(df).collect())
    assert kept == [3]
    assert "united kingdom" in FOREIGN_TERMS


def test_blank_addresses_are_dropped(spark):
    rows = [(1, ""), (2, " \t\n"), (3, "\xa0"), (4, None), (5, "x"), (6, "-")]
    df = spark.createDataFrame(rows, "id int, address string")
    assert sorted(r.id for r in drop_blank_addresses(df).collect()) == [5, 6]


@pytest.mark.parametrize("text, loose, strict", [
    ("Jl. Merdeka 1, Bandung 40111", "40111", "40111"),
    ("Surabaya (60111)", "60111", "60111"),
    ("Depok,16424x", "16424", None),
    ("Kode 123456", None, None),
    ("abc12345 Bogor", None, None),
    ("Medan-20111-ID", "20111", "20111"),
    ("Bogor\xa016111", "16111", "16111"),
    ("no code", None, None),
    (None, None, None),
])
def test_postal_code(spark, text, loose, strict):
    assert _column_values(spark, [text], extract_postal_code) == [loose]
    assert _column_values(spark, [text], lambda c: extract_postal_code(c, strict=True)) == [strict]


def test_tail_segments_rightmost_first_without_the_first(spark):
    got = _column_values(spark, ["Jl. A, Kec. B , KOTA C,Jawa Barat", "Jl. A, Bandung",
                                 "single", None], tail_segments)
    assert got == [["jawa barat", "kota c", "kec. b"], ["bandung"], [], None]


def test_suffix_queries_longest_first(spark):
    got = _column_values(spark, ["one two three four five six", "\xa0a b ", "", None],
                         suffix_queries)
    assert got[0] == ["two three four five six", "three four five six", "four five six",
                      "five six", "six"]
    assert got[1] == ["a b", "b"]
    assert got[2] == [] and got[3] == []


def test_white_space_is_what_python_strips(spark):
    points = [chr(p) for p in range(0x3100)]
    odd = [p for p in points if p.isspace()]
    assert _column_values(spark, [f"{p}a{p}b{p}" for p in points], strip) == [f"{p}a{p}b{p}".strip() for p in points]
    assert _column_values(spark, [f"{p}a{p}b" for p in odd], tokens) == [["a", "b"]] * len(odd)
    assert _column_values(spark, ["".join(points[33:])], tokens) == ["".join(points[33:]).split()]
