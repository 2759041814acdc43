"""Column functions that shape registry hits and publication lines into records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kawasan.functions.text import strip

PLACEHOLDER_ADDRESS = "-"
DOMESTIC_CODE = "ID"


def _last_domestic_address(parties: Column, is_domestic, address_field: str) -> Column:
    """The last domestic party's address, or null when there is none or when
    any domestic address is null, empty or the placeholder ``-``."""
    domestic = F.transform(F.filter(parties, is_domestic), lambda p: p[address_field])
    # As the argument of a function, the addresses are picked out once and not for every use.
    return F.transform(F.array(domestic), _last_unless_void)[0]


def _last_unless_void(addresses: Column) -> Column:
    void = F.exists(addresses, lambda a: a.isNull() | (a == "") | (a == PLACEHOLDER_ADDRESS))
    return F.when((F.size(addresses) > 0) & ~void, F.element_at(addresses, -1))


def line_breaks_to_commas(address: Column) -> Column:
    return F.regexp_replace(address, "[\n\r\t]", ", ")


def patent_address(owner: Column, inventor: Column) -> Column:
    """Chosen domestic address of a patent hit: inventors before owners.

    An owner is domestic when its nationality or its country code is ``ID``;
    an inventor when its nationality is.  Codes are compared exactly.
    """
    owner_address = _last_domestic_address(
        owner,
        lambda o: (o["nationality"] == DOMESTIC_CODE) | (o["country"]["code"] == DOMESTIC_CODE),
        "alamat_pemegang")
    inventor_address = _last_domestic_address(
        inventor, lambda i: i["nationality"] == DOMESTIC_CODE, "alamat_inventor")
    return line_breaks_to_commas(F.coalesce(inventor_address, owner_address))


def trademark_address(owner: Column) -> Column:
    """Chosen domestic address of a trademark hit (owner country code ``ID``)."""
    return line_breaks_to_commas(_last_domestic_address(
        owner, lambda o: o["country_code"] == DOMESTIC_CODE, "tm_owner_address"))


def patent_classes(ipc: Column) -> Column:
    """Distinct three-character IPC classes in first-seen order.

    A lone entry is split on ``;``.  Each piece is stripped, its first token
    kept and that token's last character dropped (``A61K 31/00`` gives ``A61``;
    an unspaced ``A61K31/00`` gives ``A61K31/0``).  Empty pieces are skipped;
    a null or empty list gives an empty array.
    """
    entries = F.transform(ipc, lambda e: e["ipc_full"])
    pieces = F.when(F.size(ipc) == 1, F.split(F.try_element_at(entries, F.lit(1)), ";")) \
        .otherwise(entries)
    stripped = F.filter(F.transform(pieces, strip), lambda p: p.isNotNull() & (p != ""))
    codes = F.transform(stripped, lambda p: F.regexp_extract(p, r"(?U)^(\S+)", 1))
    trimmed = F.transform(codes, lambda c: F.left(c, F.length(c) - 1))
    return F.coalesce(F.array_distinct(trimmed), F.array().cast("array<string>"))


def trademark_classes(t_class: Column) -> Column:
    """Class numbers in order; a lone entry holding ``;`` is stripped and split.

    Pieces are not trimmed (``3; 5;3`` gives ``3``, `` 5``, ``3``) and repeats
    stay.  Null class numbers are skipped; a null list gives an empty array.
    """
    numbers = F.transform(t_class, lambda e: e["class_no"])
    lone = F.try_element_at(numbers, F.lit(1))
    split = F.split(strip(lone), ";")
    listed = F.filter(numbers, lambda n: n.isNotNull())
    chosen = F.when((F.size(t_class) == 1) & lone.contains(";"), split).otherwise(listed)
    return F.coalesce(chosen, F.array().cast("array<string>"))


def parse_indexer(indexer: Column) -> Column:
    """Split an indexer into a struct of publisher, date, type and year.

    ``amp;`` is deleted and runs of ``;`` collapsed before splitting.  Five
    parts are name, volume, issue, date, type, all trimmed.  Two to four parts
    give publisher ``-`` and the last two parts, untrimmed, as date and type;
    more than five give the first part, untrimmed, as publisher.  The year is
    the integer before the date's first hyphen.
    """
    cleaned = F.regexp_replace(F.replace(indexer, F.lit("amp;"), F.lit("")), ";+", ";")
    # As arguments of functions, the parts and the date are found once and not for every use.
    return F.transform(F.array(F.split(cleaned, ";")), _indexer_fields)[0]


def _indexer_fields(parts: Column) -> Column:
    n = F.size(parts)
    last = F.try_element_at(parts, F.lit(-1))
    second_last = F.try_element_at(parts, F.lit(-2))
    publisher = (F.when(n == 5, strip(F.try_element_at(parts, F.lit(1))))
                 .when((n >= 2) & (n <= 4), F.lit("-"))
                 .when(n > 5, F.try_element_at(parts, F.lit(1))))
    date = F.when(n == 5, strip(F.try_element_at(parts, F.lit(4)))).when(n >= 2, second_last)
    kind = F.when(n == 5, strip(last)).when(n >= 2, last)
    year = F.transform(F.array(strip(F.substring_index(date, "-", 1))),
                       lambda text: F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int")))[0]
    return F.struct(publisher.alias("publisher"), date.alias("date"),
                    kind.alias("type"), year.alias("year"))
