"""Response documents written as JSON and read back."""

from __future__ import annotations

from kawasan.operators import records
from kawasan.sources import registry

# Text made up to hold everything that JSON must escape.
TEXT = 'Jl. "Éé" \\n \\ 5,\nBandung\t40111\r  🙂'


def documents(spark, dimension, slices):
    schema = registry.response_file_schema(dimension)
    party = {"alamat_pemegang": TEXT, "nationality": "ID", "country": {"code": None}} if dimension == "ptn" else \
        {"tm_owner_address": TEXT, "country_code": "ID"}
    source = {"response_id": 7, "id": TEXT, "status_permohonan": "", "owner": [party]}
    rows = [(dimension, year, {"value": 2}, [{"_id": i, "_source": source} for i in hits]) for year, hits in slices.items()]
    return spark.createDataFrame(rows, f"dimension string, year int, total {schema['total'].dataType.simpleString()}, "
                                       f"hits {schema['hits'].dataType.simpleString()}")


def test_documents_come_back_unchanged_and_reruns_replace_their_slice(spark, tmp_path):
    path = str(tmp_path / "responses")
    registry.write_response_files(documents(spark, "ptn", {2001: [1, 2], 2002: [3], 2003: []}), path)
    registry.write_response_files(documents(spark, "trd", {2001: [1]}), path)
    registry.write_response_files(documents(spark, "ptn", {2001: [4]}), path)
    rows = records.stored_records(spark, path).collect()
    assert sorted((r.dimension, r.year, r.hit_id) for r in rows) == [("ptn", 2001, 4), ("ptn", 2002, 3), ("trd", 2001, 1)]
    for row in rows:
        assert row.application_id == TEXT and row.status == "" and row.response_id == 7
        assert row.certificate_id is None and row.date_end is None
        assert row.address == TEXT.replace("\n", ", ").replace("\t", ", ").replace("\r", ", ")
