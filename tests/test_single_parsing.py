"""Texts are split once per row, however many fields are taken from the pieces."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kawasan.functions.address import ADDRESS_REWRITES, clean_address, suffix_queries
from kawasan.functions.records import trademark_address, trademark_classes
from kawasan.operators.filters import drop_foreign_addresses
from kawasan.operators.publications import publication_rows, publications_for_year
from kawasan.operators.records import aggregate_registry_records, filter_complete_records
from kawasan.operators.resolve import geocode_query_answers


def splits(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("split(")


def rewrites(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(")


def test_an_address_is_split_once_for_all_its_queries(spark):
    addresses = spark.createDataFrame([(" Jl. Raya  1, Kota\tBogor ",), ("",), (" ",), (None,)], "address string")
    queries = addresses.select(suffix_queries(F.col("address")).alias("queries"))
    assert splits(queries) == 1
    assert [r.queries for r in queries.collect()] == [
        ["Jl. Raya 1, Kota Bogor", "Raya 1, Kota Bogor", "1, Kota Bogor", "Kota Bogor", "Bogor"], [], [], []]


def test_a_publication_line_is_split_once_for_all_its_fields(spark):
    lines = spark.range(1).selectExpr("id line_id", "'raw_pub_7_8.csv' file_name",
                                      "'Title\tJournal ; 1 ; 2 ; 2019-03-01 ; Article\tQ1\t5' line")
    rows = publication_rows(lines.unionByName(lines))
    row = rows.first()
    assert (row.title, row.publisher, row.year, row.type, row.citations) == ("Title", "Journal", 2019, "Article", "5")
    assert splits(rows) <= 8


def test_addresses_are_cleaned_once_before_foreign_ones_are_dropped(spark):
    addresses = spark.createDataFrame([(1, "Jl. Raya  1, Bogor"), (2, "Main St, Singapore"), (3, None)], "id int, address string")
    cleaned = addresses.select("id", clean_address(F.col("address")).alias("address"))
    kept = drop_foreign_addresses(cleaned)
    assert rewrites(kept) == rewrites(cleaned)
    assert [tuple(r) for r in kept.collect()] == [(1, "Jl. Raya 1, Bogor")]


def test_records_are_built_once_before_incomplete_ones_are_dropped(spark):
    hits = spark.createDataFrame([(1, "c1", "ID", "Jl. A\nBogor", "3"), (2, "c2", "ID", "", "3"), (3, "c3", "ID", "Jl. B", None)],
                                 "hit_id int, certificate_id string, code string, street string, class string")
    owner = F.array(F.struct(F.col("code").alias("country_code"), F.col("street").alias("tm_owner_address")))
    built = hits.select("hit_id", "certificate_id", trademark_address(owner).alias("address"),
                        trademark_classes(F.array(F.struct(F.col("class").alias("class_no")))).alias("classes"))
    kept = filter_complete_records(built)
    assert rewrites(kept) == rewrites(built)
    assert [tuple(r) for r in kept.collect()] == [(1, "c1", "Jl. A, Bogor", ["3"])]


def test_tidy_addresses_skip_the_rewrites_and_no_other_does(spark):
    pieces = ["Jl. Raya", "1", "40115", ",", ", ", " ", "  ", "\n", "\u00a0", "\x1c", "#", ";", "·", "(", ")", "tel", "Telp.", "hotel",
              "u.p. Budi", "U. P.", "alamat surat", "Alamat Surat: PO Box 9", "perubahan alamat", "Bogor", "É"]
    chosen = random.Random(7)
    texts = [("".join(chosen.choices(pieces, k=chosen.randint(0, 6))),) for _ in range(4000)] + [(None,)]
    address = F.col("address")
    both = spark.createDataFrame(texts, "address string").select(
        "address", clean_address(address).alias("cleaned"), clean_address(address, ADDRESS_REWRITES).alias("rewritten"))
    assert both.where("not (cleaned <=> rewritten)").collect() == []
    assert both.where("address = cleaned").count() > 100
    assert "CASE WHEN RLIKE(address" in both._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_parsed_once_before_those_without_a_year_are_dropped(spark):
    lines = spark.createDataFrame([(1, "raw_pub_7_8.csv", "Title\tJournal; 1; 2; 2019-03-01; Article\tQ1\t5"), (2, "raw_pub_7.csv", "Title\tJournal\tQ1\t5"),
                                   (3, "raw_pub_7.csv", " "), (4, "raw_pub_7.csv", None)], "line_id int, file_name string, line string")
    kept = publications_for_year(lines)
    assert rewrites(kept) == rewrites(publication_rows(lines))
    assert [(r.line_id, r.year) for r in kept.collect()] == [(1, 2019)]


def test_lines_of_other_years_are_left_out_before_they_are_parsed(spark):
    lines = spark.createDataFrame([(i, "raw_pub_7.csv", f"Title\tJournal; 1; 2; {date}; Article\tQ1\t5") for i, date in enumerate(
        ["2019-03-01", "2018-03-01", "20amp;19-01", "+02019-1", "2020-2019", "-2019-1"])], "line_id int, file_name string, line string")
    kept = publications_for_year(lines, [2019])
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Contains(line") > plan.rindex("Generate")
    assert sorted(r.line_id for r in kept.collect()) == [0, 2, 3]


def test_hits_of_other_responses_are_left_out_before_records_are_built(spark):
    hits = spark.createDataFrame(
        [(1, 5, "a", "c", "s", "b", "e", [("ID", "Jl. A")], [("3",)]), (2, 6, "a", "c", "s", "b", "e", [("ID", "Jl. B")], [("3",)])],
        "hit_id int, response_id int, id string, nomor_pendaftaran string, status_permohonan string, "
        "tanggal_dimulai_perlindungan string, tanggal_berakhir_perlindungan string, "
        "owner array<struct<country_code: string, tm_owner_address: string>>, t_class array<struct<class_no: string>>")
    records = aggregate_registry_records(hits, spark.createDataFrame([(5, "M002016")], "response_id int, keyword string"), "trd")
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") > plan.rindex("Generate")
    assert [(r.year, r.address) for r in records.collect()] == [(2016, "Jl. A")]


def test_stored_answers_are_read_and_parsed_once(spark):
    def hit(query, rank, name):
        return query, rank, name, "-6.5", "106.8", "city"

    hits = spark.createDataFrame(
        [hit("a", 0, "Pos, 99999, Indonesia"), hit("a", 1, "Kota A, Jawa, Indonesia"),
         hit("b", 0, "Kota B, Jawa, Indonesia"), hit("b", 1, "Pos, 99999, Indonesia"),
         hit("c", 0, "Desa, Kota C, Jawa, 40115, Indonesia"), hit(None, 0, "Kota D, Jawa, Indonesia")],
        "query string, hit_rank int, display_name string, lat string, lon string, type string")
    codes = spark.createDataFrame([(0, "Bandung", "Jawa Barat", ["40115"])], "ord int, city string, province string, postal_codes array<string>")
    answers = geocode_query_answers(hits, codes)
    assert splits(answers) == 2
    assert {r.query: (r["first"].kind, r["first"].postal_city, r["first"].geo_city) for r in answers.collect()} == {
        "b": ("named", None, "Kota B"), "c": ("postal", "Bandung", None)}
