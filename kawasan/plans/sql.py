"""Reference SQL (DuckDB) stating what the jobs in ``queries`` return.

Each constant is one query over the landed tables registered as views under
their table names.  They restate the rules independently of the Spark code
and serve as tests of it.  Shared pieces are common table expressions.
"""

from __future__ import annotations

from kawasan.functions.address import FOREIGN_TERMS
from kawasan.operators.records import KEYWORD_PREFIXES


WS = "[\\s\\x0b\\x1c-\\x1f\\x85\\pZ]"
"""White space as Python's ``str.split`` sees it, in DuckDB regex syntax."""


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _last_domestic(parties: str) -> str:
    return (f"CASE WHEN len({parties}) > 0 AND NOT list_bool_or(list_transform({parties}, "
            f"lambda a: a IS NULL OR a = '' OR a = '-')) THEN {parties}[-1] END")


_BREAKS = "regexp_replace({0}, '[\\r\\n\\t]', ', ', 'g')"

CHOSEN_ADDRESS_CTE = f"""
ptn_parties AS (
  SELECT hit_id,
    list_transform(list_filter(owner, lambda o: o.nationality = 'ID' OR o.country.code = 'ID'),
                   lambda o: o.alamat_pemegang) AS own,
    list_transform(list_filter(inventor, lambda i: i.nationality = 'ID'),
                   lambda i: i.alamat_inventor) AS inv
  FROM patent_hits),
trd_parties AS (
  SELECT hit_id,
    list_transform(list_filter(owner, lambda o: o.country_code = 'ID'),
                   lambda o: o.tm_owner_address) AS own
  FROM trademark_hits),
chosen AS (
  SELECT 'ptn' AS dimension, hit_id,
         {_BREAKS.format(f"coalesce({_last_domestic('inv')}, {_last_domestic('own')})")} AS address
  FROM ptn_parties
  UNION ALL
  SELECT 'trd', hit_id, {_BREAKS.format(_last_domestic('own'))} FROM trd_parties)"""

PATENT_CLASSES_CTE = f"""
ipc_entries AS (
  SELECT hit_id, list_transform(ipc, lambda e: e.ipc_full) AS entries, len(ipc) AS n
  FROM patent_hits),
ipc_pieces AS (
  SELECT hit_id,
    list_filter(list_transform(CASE WHEN n = 1 THEN string_split(entries[1], ';') ELSE entries END,
                               lambda p: {_strip('p')}),
                lambda p: p IS NOT NULL AND p <> '') AS pieces
  FROM ipc_entries),
ipc_codes AS (
  SELECT hit_id, list_transform(pieces, lambda p: regexp_extract(p, '^(\\S+)', 1)) AS tokens
  FROM ipc_pieces),
ipc_cut AS (
  SELECT hit_id, list_transform(tokens, lambda t: left(t, length(t) - 1)) AS codes FROM ipc_codes),
patent_classes AS (
  SELECT hit_id,
    coalesce(list_filter(codes, lambda c, i: list_position(codes, c) = i), []::VARCHAR[]) AS classes
  FROM ipc_cut)"""

TRADEMARK_CLASSES_CTE = f"""
trademark_classes AS (
  SELECT hit_id, coalesce(
    CASE WHEN len(t_class) = 1 AND contains(t_class[1].class_no, ';')
         THEN string_split({_strip('t_class[1].class_no')}, ';')
         ELSE list_filter(list_transform(t_class, lambda e: e.class_no), lambda c: c IS NOT NULL)
    END, []::VARCHAR[]) AS classes
  FROM trademark_hits)"""

RECORDS_CTE = f"""{CHOSEN_ADDRESS_CTE},{PATENT_CLASSES_CTE},{TRADEMARK_CLASSES_CTE},
registry_records AS (
  SELECT 'ptn' AS dimension, h.hit_id, h.response_id, h.id AS application_id,
         h.nomor_sertifikat AS certificate_id, h.status_permohonan AS status,
         h.tanggal_dimulai_perlindungan AS date_begin, h.tanggal_berakhir_perlindungan AS date_end,
         c.classes, a.address
  FROM patent_hits h JOIN patent_classes c USING (hit_id)
  JOIN chosen a ON a.dimension = 'ptn' AND a.hit_id = h.hit_id
  UNION ALL
  SELECT 'trd', h.hit_id, h.response_id, h.id, h.nomor_pendaftaran, h.status_permohonan,
         h.tanggal_dimulai_perlindungan, h.tanggal_berakhir_perlindungan, c.classes, a.address
  FROM trademark_hits h JOIN trademark_classes c USING (hit_id)
  JOIN chosen a ON a.dimension = 'trd' AND a.hit_id = h.hit_id),
complete_records AS (
  SELECT * FROM registry_records
  WHERE certificate_id IS NOT NULL AND certificate_id <> ''
    AND address IS NOT NULL AND address <> '' AND len(classes) > 0)"""

POSTAL = "'[\\s,.(-]([0-9]{5})(?:[^0-9]|$)'"
STRICT_POSTAL = "'[\\s,.(-]([0-9]{5})(?:$|[\\s,.)-])'"

FIRST_POSTAL_CTE = """
postal_members AS (
  SELECT unnest(postal_codes) AS postal_code, ord, city, province FROM postal_codes),
first_postal AS (
  SELECT postal_code, city, province FROM postal_members
  QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY ord) = 1)"""

RANGE_CTE = """
ranges AS (
  SELECT ord, city_official AS city, province,
         TRY_CAST(trim(string_split(postal_range, '-')[1]) AS INTEGER) AS lo,
         TRY_CAST(trim(string_split(postal_range, '-')[2]) AS INTEGER) AS hi,
         len(string_split(postal_range, '-')) AS parts
  FROM region_names)"""

FOREIGN = " OR ".join(f"contains(lower(address), '{t}')" for t in FOREIGN_TERMS)

DOMESTIC_CTE = f"""
domestic AS (SELECT * FROM chosen WHERE address IS NOT NULL AND NOT ({FOREIGN}))"""

REPAIRED_CTE = f"""
stripped_lines AS (
  SELECT line_id, file_name, {_strip('line')} AS t FROM publication_lines),
split_lines AS (
  SELECT line_id, file_name, string_split(t, chr(9)) AS f FROM stripped_lines WHERE t <> ''),
repaired AS (
  SELECT line_id, file_name,
    CASE WHEN len(f) = 4 THEN f[1] WHEN len(f) = 3 THEN '-' END AS title,
    CASE WHEN len(f) = 4 THEN f[2] WHEN len(f) = 3 THEN f[1] END AS indexer,
    CASE WHEN len(f) = 4 THEN f[3] WHEN len(f) = 3 THEN f[2] END AS quartile,
    CASE WHEN len(f) = 4 THEN f[4] WHEN len(f) = 3 THEN f[3] END AS citations,
    CASE WHEN len(f) IN (3, 4) THEN 'ok' ELSE 'rejected' END AS status
  FROM split_lines),
indexer_parts AS (
  SELECT *, string_split(regexp_replace(replace(indexer, 'amp;', ''), ';+', ';', 'g'), ';') AS p
  FROM repaired WHERE status = 'ok'),
indexed AS (
  SELECT *,
    CASE WHEN len(p) = 5 THEN {_strip('p[1]')} WHEN len(p) BETWEEN 2 AND 4 THEN '-'
         WHEN len(p) > 5 THEN p[1] END AS publisher,
    CASE WHEN len(p) = 5 THEN {_strip('p[4]')} WHEN len(p) >= 2 THEN p[-2] END AS date,
    CASE WHEN len(p) = 5 THEN {_strip('p[5]')} WHEN len(p) >= 2 THEN p[-1] END AS type
  FROM indexer_parts),
lineage AS (
  SELECT DISTINCT file_name, string_split(regexp_replace(file_name, '\\.csv$', ''), '_') AS fp
  FROM publication_lines),
publication_rows AS (
  SELECT i.line_id, i.title, i.type, i.quartile, i.citations, i.publisher,
    CASE WHEN regexp_full_match({_strip("split_part(i.date, '-', 1)")}, '[+-]?[0-9]+')
         THEN TRY_CAST({_strip("split_part(i.date, '-', 1)")} AS INTEGER) END AS year,
    CASE WHEN len(l.fp) >= 2 AND l.fp[-2] <> 'pub' THEN l.fp[-2] ELSE l.fp[-1] END AS afil_id,
    CASE WHEN len(l.fp) >= 2 AND l.fp[-2] <> 'pub' THEN l.fp[-1] END AS dept_id,
    i.date
  FROM indexed i JOIN lineage l USING (file_name)),
publication_records AS (
  SELECT DISTINCT title, type, quartile, citations, publisher, year, afil_id, dept_id
  FROM publication_rows WHERE year IS NOT NULL)"""

_TITLE = "'<a\\b[^>]*\\bclass=\"(?:[^\"]*\\s)?paper-link(?:\\s[^\"]*)?\"[^>]*>([^<]*)'"
_CELL = "'<td\\b[^>]*\\bclass=\"index-val uk-text-center\"[^>]*>([^<]*)'"
_INDEXER = "'<dd\\b[^>]*\\bclass=\"(?:[^\"]*\\s)?indexed-by(?:\\s[^\"]*)?\"[^>]*>([^<]*)'"

LISTING_ROWS_CTE = f"""
listing_parts AS (
  SELECT page_id, afil_id, dept_id,
    regexp_extract_all(html, {_TITLE}, 1) AS titles,
    regexp_extract_all(html, {_CELL}, 1) AS cells,
    list_transform(regexp_extract_all(html, {_INDEXER}, 1), lambda d:
      regexp_replace(regexp_replace(replace({_strip('d')}, ' |', ';'), '[\\t\\n\\r]', ', ', 'g'),
                     '\\s+', ' ', 'g')) AS indexers
  FROM listing_pages),
listing_rows AS (
  SELECT page_id, afil_id, dept_id, CAST(i - 1 AS INTEGER) AS position, titles[i] AS title,
         indexers[i] AS indexer, cells[2 * i - 1] AS quartile, cells[2 * i] AS citations
  FROM (SELECT *, unnest(generate_series(1, len(titles))) AS i FROM listing_parts))"""

TARGETS_CTE = f"""
target_pieces AS (SELECT string_split({_strip('value')}, '_') AS p FROM listing_targets),
targets AS (
  SELECT DISTINCT CASE WHEN len(p) = 2 THEN p[2] ELSE p[1] END AS afil_id,
                  CASE WHEN len(p) = 2 THEN p[1] END AS dept_id
  FROM target_pieces WHERE len(p) = 2 OR (len(p) = 1 AND p[1] <> '')),
target_pages AS (
  SELECT page_id, afil_id, dept_id FROM listing_pages pg
  WHERE EXISTS (SELECT 1 FROM targets t WHERE t.afil_id = pg.afil_id
                AND t.dept_id IS NOT DISTINCT FROM pg.dept_id))"""

FIRST_NODE_CTE = """
first_nodes AS (
  SELECT * FROM encoder_nodes
  QUALIFY row_number() OVER (PARTITION BY kind, label ORDER BY id) = 1)"""

SCAN_REGISTRY_HITS_SQL = """
SELECT hit_id, response_id, id AS application_id, nomor_sertifikat AS certificate_id,
       status_permohonan AS status, tanggal_dimulai_perlindungan AS date_begin,
       tanggal_berakhir_perlindungan AS date_end
FROM patent_hits"""

LISTING_PAGE_COUNTS_SQL = f"""
WITH caps AS (
  SELECT page_id, regexp_extract_all(html, '<caption\\b[^>]*>([^<]*)', 1) AS c FROM listing_pages),
lastcap AS (SELECT page_id, CASE WHEN len(c) > 0 THEN c[-1] END AS last FROM caps),
counted AS (
  SELECT page_id,
    CASE WHEN contains(last, ':') THEN {_strip("regexp_extract(last, '^[^:]*:((?s:.*))$', 1)")}
    END AS t
  FROM lastcap),
records AS (
  SELECT page_id, coalesce(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+')
                                THEN TRY_CAST(t AS BIGINT) END, 0) AS records
  FROM counted)
SELECT page_id, records, CAST(ceil(records / 10.0) AS BIGINT) AS pages FROM records"""

SCAN_STAGE_TSV_SQL = """
SELECT line_id,
  CASE WHEN line <> '' THEN string_split(line, chr(9))[1] END AS title,
  CASE WHEN line <> '' THEN string_split(line, chr(9))[2] END AS indexer,
  CASE WHEN line <> '' THEN string_split(line, chr(9))[3] END AS quartile,
  CASE WHEN line <> '' THEN string_split(line, chr(9))[4] END AS citations
FROM publication_lines"""

PATH_LINEAGE_SQL = """
WITH f AS (
  SELECT DISTINCT file_name, string_split(regexp_replace(file_name, '\\.csv$', ''), '_') AS p
  FROM publication_lines)
SELECT file_name,
  CASE WHEN len(p) >= 2 AND p[-2] <> 'pub' THEN p[-2] ELSE p[-1] END AS afil_id,
  CASE WHEN len(p) >= 2 AND p[-2] <> 'pub' THEN p[-1] END AS dept_id,
  (len(p) >= 2 AND p[-2] <> 'pub') AS is_university
FROM f"""

SCAN_DICTIONARIES_SQL = """
SELECT 'university' AS dictionary, ord, CAST(generate_subscripts(university, 1) - 1 AS INTEGER)
       AS member_pos, unnest(university) AS key, city, province, NULL::VARCHAR AS class
FROM institutions
UNION ALL
SELECT 'non_university', ord, CAST(generate_subscripts(non_university, 1) - 1 AS INTEGER),
       unnest(non_university), city, province, NULL FROM institutions
UNION ALL
SELECT 'department', ord, CAST(generate_subscripts(department, 1) - 1 AS INTEGER),
       unnest(department), NULL, NULL, class FROM departments
UNION ALL
SELECT 'postal', ord, CAST(generate_subscripts(postal_codes, 1) - 1 AS INTEGER),
       unnest(postal_codes), city, province, NULL FROM postal_codes"""

LAND_RAW_RESPONSES_SQL = """
WITH h AS (SELECT 'ptn' AS dimension, response_id FROM patent_hits
           UNION ALL SELECT 'trd', response_id FROM trademark_hits),
c AS (SELECT dimension, response_id, COUNT(*) AS hits FROM h GROUP BY ALL)
SELECT r.response_id, r.dimension, TRY_CAST(right(r.keyword, 4) AS INTEGER) AS year, r.keyword,
       r.total_value, coalesce(c.hits, 0) AS hits
FROM registry_responses r
LEFT JOIN c ON c.dimension = r.dimension AND c.response_id = r.response_id
WHERE r.total_value > 0"""

LAND_REGISTRY_RESPONSES_SQL = """
WITH h AS (SELECT 'ptn' AS dimension, hit_id, response_id, id AS application_id FROM patent_hits
           UNION ALL SELECT 'trd', hit_id, response_id, id FROM trademark_hits)
SELECT h.dimension, TRY_CAST(right(r.keyword, 4) AS INTEGER) AS year, h.response_id, h.hit_id,
       h.application_id
FROM h JOIN registry_responses r ON r.response_id = h.response_id AND r.dimension = h.dimension
WHERE r.total_value > 0"""

PICK_DOMESTIC_ADDRESS_SQL = f"WITH {CHOSEN_ADDRESS_CTE}\nSELECT dimension, hit_id, address FROM chosen"

PATENT_CLASSES_SQL = f"WITH {PATENT_CLASSES_CTE}\nSELECT hit_id, classes FROM patent_classes"

TRADEMARK_CLASSES_SQL = f"WITH {TRADEMARK_CLASSES_CTE}\nSELECT hit_id, classes FROM trademark_classes"

PATENT_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT hit_id, application_id, certificate_id, status, date_begin, date_end, classes, address
FROM registry_records WHERE dimension = 'ptn'"""

TRADEMARK_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT hit_id, application_id, certificate_id, status, date_begin, date_end, classes, address
FROM registry_records WHERE dimension = 'trd'"""

FILTER_COMPLETE_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT dimension, hit_id, application_id, certificate_id, classes, address FROM complete_records"""

DEDUPE_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT dimension, application_id, certificate_id, status, date_begin, date_end, classes, address,
       COUNT(*) AS n
FROM registry_records GROUP BY ALL"""


def _aggregate_records_sql(dimension: str) -> str:
    return f"""WITH {RECORDS_CTE}
SELECT DISTINCT c.dimension, TRY_CAST(right(r.keyword, 4) AS INTEGER) AS year, c.application_id,
       c.certificate_id, c.status, c.date_begin, c.date_end, c.classes, c.address
FROM complete_records c JOIN registry_responses r ON r.response_id = c.response_id
WHERE c.dimension = '{dimension}'"""


AGGREGATE_PATENT_RECORDS_SQL = _aggregate_records_sql("ptn")
AGGREGATE_TRADEMARK_RECORDS_SQL = _aggregate_records_sql("trd")

_PREFIXES = ", ".join(f"'{p}'" for p in KEYWORD_PREFIXES["ptn"])
SELECT_REGISTRY_SLICE_SQL = f"""
WITH d AS (
  SELECT hit_id, id, TRY_CAST(left(tanggal_dimulai_perlindungan, 10) AS DATE) AS day
  FROM patent_hits)
SELECT hit_id, id AS application_id, left(id, 7) AS keyword, CAST(month(day) AS INTEGER) AS month
FROM d
WHERE left(id, 3) IN ({_PREFIXES}) AND regexp_full_match(substr(id, 4, 4), '[0-9]{{4}}')
  AND day IS NOT NULL AND year(day) = CAST(substr(id, 4, 4) AS INTEGER)
  AND NOT (month(day) = 2 AND day(day) = 29)"""

REPAIR_PUBLICATION_ROWS_SQL = f"""WITH {REPAIRED_CTE}
SELECT line_id, title, indexer, quartile, citations, status FROM repaired"""

PARSE_INDEXER_SQL = f"""WITH {REPAIRED_CTE}
SELECT line_id, publisher, date, type, year FROM publication_rows"""

PUBLICATIONS_FOR_YEAR_SQL = f"""WITH {REPAIRED_CTE}
SELECT line_id, title, type, quartile, citations, publisher, year, afil_id, dept_id
FROM publication_rows WHERE year IS NOT NULL"""

AGGREGATE_PUBLICATION_RECORDS_SQL = f"""WITH {REPAIRED_CTE}
SELECT * FROM publication_records"""

MAP_INSTITUTION_SQL = f"""WITH {REPAIRED_CTE},
members AS (
  SELECT TRUE AS is_university, unnest(university) AS afil_id, city, province FROM institutions
  UNION ALL
  SELECT FALSE, unnest(non_university), city, province FROM institutions)
SELECT r.afil_id, r.dept_id, r.title, r.year, m.city, m.province
FROM publication_records r
LEFT JOIN members m ON m.afil_id = r.afil_id AND m.is_university = (r.dept_id IS NOT NULL)"""

MAP_DEPARTMENT_SQL = f"""WITH {REPAIRED_CTE},
members AS (SELECT unnest(department) AS dept_id, class FROM departments)
SELECT r.afil_id, r.dept_id, r.title, r.year, m.class
FROM publication_records r LEFT JOIN members m ON m.dept_id = r.dept_id
WHERE r.dept_id IS NOT NULL"""

RESOLVE_PUBLICATION_REGIONS_SQL = f"""WITH {REPAIRED_CTE},
members AS (
  SELECT TRUE AS is_university, unnest(university) AS afil_id, city, province FROM institutions
  UNION ALL
  SELECT FALSE, unnest(non_university), city, province FROM institutions),
departments_flat AS (SELECT unnest(department) AS dept_id, class FROM departments),
located AS (
  SELECT r.*, m.city, m.province FROM publication_records r
  LEFT JOIN members m ON m.afil_id = r.afil_id AND m.is_university = (r.dept_id IS NOT NULL)),
classed AS (
  SELECT l.*, d.class FROM located l LEFT JOIN departments_flat d ON d.dept_id = l.dept_id
  WHERE l.dept_id IS NOT NULL
  UNION ALL
  SELECT l.*, NULL FROM located l WHERE l.dept_id IS NULL)
SELECT title, type, quartile, citations, publisher, year, afil_id, dept_id, city, province, class,
  CASE WHEN dept_id IS NOT NULL AND city IS NOT NULL AND class IS NOT NULL THEN 'mapped'
       ELSE 'failed' END AS outcome
FROM classed"""

DROP_FOREIGN_ADDRESSES_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},{DOMESTIC_CTE}
SELECT dimension, hit_id, address FROM domestic"""

DROP_BLANK_ADDRESSES_SQL = f"""WITH {CHOSEN_ADDRESS_CTE}
SELECT dimension, hit_id, address FROM chosen WHERE regexp_matches(address, '[^\\s\\x0b\\x1c-\\x1f\\x85\\pZ]')"""

EXTRACT_POSTAL_CODE_SQL = f"""WITH {CHOSEN_ADDRESS_CTE}
SELECT dimension, hit_id, nullif(regexp_extract(address, {POSTAL}, 1), '') AS postal_code
FROM chosen"""

ADDRESS_TAIL_SEGMENTS_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},
parts AS (
  SELECT dimension, hit_id, list_reverse(string_split(address, ',')) AS rp,
         least(3, len(string_split(address, ',')) - 1) AS k
  FROM chosen WHERE address IS NOT NULL),
numbered AS (SELECT *, unnest(generate_series(1, k)) AS i FROM parts)
SELECT dimension, hit_id, CAST(i - 1 AS INTEGER) AS pos, lower({_strip('rp[i]')}) AS segment
FROM numbered"""

ADDRESS_SUFFIX_QUERIES_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},
words AS (
  SELECT dimension, hit_id,
    CASE WHEN {_strip('address')} = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array({_strip('address')}, '{WS}+') END AS t
  FROM chosen WHERE address IS NOT NULL),
sized AS (SELECT *, len(t) AS n, least(5, len(t)) AS l FROM words),
ranked AS (SELECT *, unnest(generate_series(0, l - 1)) AS r FROM sized)
SELECT dimension, hit_id, CAST(r AS INTEGER) AS rank,
       array_to_string(t[n - (l - r) + 1 : n], ' ') AS query
FROM ranked"""

FILTER_GEOCODE_HITS_SQL = f"""
WITH parsed AS (
  SELECT hit_id, query, hit_rank, display_name, TRY_CAST({_strip('lat')} AS DOUBLE) AS lat,
         TRY_CAST({_strip('lon')} AS DOUBLE) AS lon, type
  FROM geocode_hits)
SELECT * FROM parsed
WHERE lat BETWEEN -11.16 AND 6.09 AND lon BETWEEN 95.46 AND 141.06
  AND lower({_strip("string_split(display_name, ', ')[-1]")}) = 'indonesia'"""

PARSE_DISPLAY_NAME_SQL = """
WITH s AS (SELECT hit_id, string_split(display_name, ', ') AS p FROM geocode_hits),
t AS (SELECT hit_id, p, len(p) AS n, regexp_matches(p[-2], '^[0-9]') AS num FROM s)
SELECT hit_id,
  CASE WHEN n >= 3 AND num AND n >= 4 THEN p[-4] WHEN n >= 3 AND NOT num THEN p[-3] END AS city,
  CASE WHEN n >= 3 AND num THEN p[-3] WHEN n >= 3 THEN p[-2] END AS province,
  CASE WHEN n >= 3 AND num THEN p[-2] END AS postcode
FROM t"""

RESOLVE_BY_POSTAL_CODE_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},{FIRST_POSTAL_CTE},
coded AS (SELECT dimension, hit_id, nullif(regexp_extract(address, {POSTAL}, 1), '') AS postal_code
          FROM chosen)
SELECT c.dimension, c.hit_id, c.postal_code, f.city, f.province
FROM coded c LEFT JOIN first_postal f ON f.postal_code = c.postal_code"""

RESOLVE_BY_POSTAL_RANGE_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},{RANGE_CTE},
coded AS (SELECT dimension, hit_id,
                 nullif(regexp_extract(address, {STRICT_POSTAL}, 1), '') AS postal_code
          FROM chosen),
matched AS (
  SELECT c.dimension, c.hit_id, r.city, r.province FROM coded c
  JOIN ranges r ON r.parts = 2 AND CAST(c.postal_code AS INTEGER) BETWEEN r.lo AND r.hi
  QUALIFY row_number() OVER (PARTITION BY c.dimension, c.hit_id ORDER BY r.ord) = 1)
SELECT c.dimension, c.hit_id, c.postal_code, m.city, m.province
FROM coded c LEFT JOIN matched m USING (dimension, hit_id)"""

SPLIT_BY_OUTCOME_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},{DOMESTIC_CTE},{FIRST_POSTAL_CTE},
coded AS (SELECT dimension, hit_id, nullif(regexp_extract(address, {POSTAL}, 1), '') AS postal_code
          FROM domestic)
SELECT c.dimension, c.hit_id, CASE WHEN f.city IS NOT NULL THEN 'mapped' ELSE 'unmapped' END
       AS outcome, f.city, f.province
FROM coded c LEFT JOIN first_postal f ON f.postal_code = c.postal_code"""

UNION_RESOLVED_SQL = f"""WITH {CHOSEN_ADDRESS_CTE},{DOMESTIC_CTE},{FIRST_POSTAL_CTE},{RANGE_CTE},
coded AS (SELECT dimension, hit_id, address,
                 nullif(regexp_extract(address, {POSTAL}, 1), '') AS postal_code FROM domestic),
first_tier AS (SELECT c.*, f.city, f.province FROM coded c
               LEFT JOIN first_postal f ON f.postal_code = c.postal_code),
rest AS (SELECT dimension, hit_id,
                nullif(regexp_extract(address, {STRICT_POSTAL}, 1), '') AS code
         FROM first_tier WHERE city IS NULL),
ranged AS (
  SELECT x.dimension, x.hit_id, r.city, r.province FROM rest x
  JOIN ranges r ON r.parts = 2 AND CAST(x.code AS INTEGER) BETWEEN r.lo AND r.hi
  QUALIFY row_number() OVER (PARTITION BY x.dimension, x.hit_id ORDER BY r.ord) = 1)
SELECT dimension, hit_id, city, province, 'postal' AS method FROM first_tier WHERE city IS NOT NULL
UNION ALL
SELECT dimension, hit_id, city, province, 'range' FROM ranged"""

ENCODE_REGION_SQL = f"""WITH {FIRST_NODE_CTE},
pairs AS (SELECT DISTINCT city, province FROM institutions)
SELECT pr.city, pr.province, c.id AS id_city, p.id AS id_province, p.island_id AS id_island,
       e.id AS id_dev_econ, e.parent_id AS id_dev_main
FROM pairs pr
JOIN first_nodes c ON c.kind = 'city' AND c.label = pr.city
JOIN encoder_nodes p ON p.kind = 'province' AND p.id = c.parent_id AND p.label = pr.province
JOIN encoder_nodes e ON e.kind = 'dev_econ' AND e.id = p.parent_id
WHERE p.island_id IS NOT NULL AND e.parent_id IS NOT NULL"""

ENCODE_PATENT_CLASS_SQL = f"""WITH {FIRST_NODE_CTE},{PATENT_CLASSES_CTE},
rows AS (SELECT hit_id, unnest(classes) AS class FROM patent_classes)
SELECT r.hit_id, r.class, b.id AS id_base_class, d.id AS id_detail_class
FROM rows r
JOIN first_nodes d ON d.kind = 'ipc_class2' AND d.label = r.class
JOIN first_nodes b ON b.kind = 'ipc_base' AND b.label = left(r.class, 1)"""

ENCODE_TRADEMARK_CLASS_SQL = f"""WITH {FIRST_NODE_CTE},{TRADEMARK_CLASSES_CTE},
rows AS (SELECT hit_id, classes, unnest(generate_series(1, len(classes))) AS i
         FROM trademark_classes)
SELECT r.hit_id, CAST(r.i - 1 AS INTEGER) AS pos, r.classes[r.i] AS class,
       d.parent_id AS id_base_class, d.id AS id_detail_class
FROM rows r
JOIN first_nodes d ON d.kind = 'ncl_class1' AND d.label = r.classes[r.i]
WHERE d.parent_id IS NOT NULL"""

ENCODE_PUBLICATION_CLASS_SQL = f"""WITH {FIRST_NODE_CTE},
classes AS (SELECT DISTINCT class FROM departments)
SELECT c.class, m.parent_id AS id_base_class, d.id AS id_detail_class
FROM classes c
JOIN first_nodes d ON d.kind = 'kri_class2' AND d.label = c.class
JOIN encoder_nodes m ON m.kind = 'kri_class1' AND m.id = d.parent_id
WHERE m.parent_id IS NOT NULL"""

DECODE_LABELS_SQL = """
WITH parents(kind, parent_kind) AS (VALUES
  ('city', 'province'), ('province', 'dev_econ'), ('dev_econ', 'dev_main'),
  ('ncl_class1', 'ncl_base'), ('kri_class1', 'kri_base'), ('kri_class2', 'kri_class1'))
SELECT n.kind, n.id, n.label, p.label AS parent_label
FROM encoder_nodes n JOIN parents k ON k.kind = n.kind
LEFT JOIN encoder_nodes p ON p.kind = k.parent_kind AND p.id = n.parent_id"""

EXTRACT_LISTING_ROWS_SQL = f"""WITH {LISTING_ROWS_CTE}
SELECT page_id, position, title, indexer, quartile, citations FROM listing_rows"""

SELECT_LISTING_TARGETS_SQL = f"""WITH {TARGETS_CTE}
SELECT page_id, afil_id, dept_id, dept_id IS NOT NULL AS is_university FROM target_pages"""

SCRAPE_LISTING_PUBLICATIONS_SQL = f"""WITH {TARGETS_CTE},{LISTING_ROWS_CTE}
SELECT afil_id, dept_id, page_id, position, title, indexer, quartile, citations
FROM listing_rows WHERE page_id IN (SELECT page_id FROM target_pages)"""

REFERENCE_SQL: dict[str, str] = {
    "scan_registry_hits": SCAN_REGISTRY_HITS_SQL,
    "listing_page_counts": LISTING_PAGE_COUNTS_SQL,
    "scan_stage_tsv": SCAN_STAGE_TSV_SQL,
    "path_lineage": PATH_LINEAGE_SQL,
    "scan_dictionaries": SCAN_DICTIONARIES_SQL,
    "land_raw_responses": LAND_RAW_RESPONSES_SQL,
    "land_registry_responses": LAND_REGISTRY_RESPONSES_SQL,
    "pick_domestic_address": PICK_DOMESTIC_ADDRESS_SQL,
    "patent_classes": PATENT_CLASSES_SQL,
    "trademark_classes": TRADEMARK_CLASSES_SQL,
    "patent_records": PATENT_RECORDS_SQL,
    "trademark_records": TRADEMARK_RECORDS_SQL,
    "filter_complete_records": FILTER_COMPLETE_RECORDS_SQL,
    "dedupe_records": DEDUPE_RECORDS_SQL,
    "aggregate_patent_records": AGGREGATE_PATENT_RECORDS_SQL,
    "aggregate_trademark_records": AGGREGATE_TRADEMARK_RECORDS_SQL,
    "select_registry_slice": SELECT_REGISTRY_SLICE_SQL,
    "repair_publication_rows": REPAIR_PUBLICATION_ROWS_SQL,
    "parse_indexer": PARSE_INDEXER_SQL,
    "publications_for_year": PUBLICATIONS_FOR_YEAR_SQL,
    "aggregate_publication_records": AGGREGATE_PUBLICATION_RECORDS_SQL,
    "map_institution": MAP_INSTITUTION_SQL,
    "map_department": MAP_DEPARTMENT_SQL,
    "resolve_publication_regions": RESOLVE_PUBLICATION_REGIONS_SQL,
    "drop_foreign_addresses": DROP_FOREIGN_ADDRESSES_SQL,
    "drop_blank_addresses": DROP_BLANK_ADDRESSES_SQL,
    "extract_postal_code": EXTRACT_POSTAL_CODE_SQL,
    "address_tail_segments": ADDRESS_TAIL_SEGMENTS_SQL,
    "address_suffix_queries": ADDRESS_SUFFIX_QUERIES_SQL,
    "filter_geocode_hits": FILTER_GEOCODE_HITS_SQL,
    "resolve_by_postal_code": RESOLVE_BY_POSTAL_CODE_SQL,
    "resolve_by_postal_range": RESOLVE_BY_POSTAL_RANGE_SQL,
    "split_by_outcome": SPLIT_BY_OUTCOME_SQL,
    "union_resolved": UNION_RESOLVED_SQL,
    "encode_region": ENCODE_REGION_SQL,
    "encode_patent_class": ENCODE_PATENT_CLASS_SQL,
    "encode_trademark_class": ENCODE_TRADEMARK_CLASS_SQL,
    "encode_publication_class": ENCODE_PUBLICATION_CLASS_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "extract_listing_rows": EXTRACT_LISTING_ROWS_SQL,
    "select_listing_targets": SELECT_LISTING_TARGETS_SQL,
    "scrape_listing_publications": SCRAPE_LISTING_PUBLICATIONS_SQL,
}
"""Query name -> reference SQL, for every job whose result SQL can state."""
