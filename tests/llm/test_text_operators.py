"""Text operators on small made-up documents: brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from kawasan.llm import (bpe, decontamination, fingerprints, languages, licenses, near_duplicates, quality,
                         repeated_lines, shards, toxicity)

SCHEMA = "doc_id long, text string, score string, `quality` string, license string, `odd.name` int, " \
         "row_id int, dropped int, before int"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeglmnorst") for _ in range(rng.randint(2, 8))) for _ in range(count))


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "own", None, 3, 1, 1, 1) for i, t in zip(ids, texts)], SCHEMA)


LONG = words(5, 60_000)
ODD = [None, "", "  \n\t ", "one", "Ünïcode ñ 🙂 ¿", "\n\n", LONG, words(1, 80), words(1, 80)]

# Each operator as applied to one table of documents.
OPERATORS = {
    "repeated lines": repeated_lines.remove_repeated_lines,
    "fingerprints": lambda docs: docs.withColumn("sketch", fingerprints.sketch(F.col("text"))),
    "quality": lambda docs: quality.score_quality(docs, None),
    "good text": lambda docs: quality.keep_good(docs, None),
    "shards": shards.assign_shards,
    "tokens": lambda docs: bpe.encode(docs, {bytes([b]): b for b in range(256)}),
    "licenses": licenses.find_licenses,
    "near duplicates": near_duplicates.find_near_duplicates,
    "languages": lambda docs: languages.identify_languages(docs, None),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, None),
    "passages": lambda docs: decontamination.find_passages(docs, docs.selectExpr("doc_id item_id", "text").limit(0)),
    "passages in blocks": lambda docs: decontamination.find_passages(
        docs, docs.sparkSession.createDataFrame([(i, words(i, 90)) for i in range(9)], "item_id int, text string"), block_words=500),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables_keep_one_result_per_row(spark, name):
    ids = [*range(len(ODD) - 2), None, 3]
    assert OPERATORS[name](table(spark, ODD, ids)).count() == len(ODD)
    assert OPERATORS[name](table(spark, ODD).limit(0)).count() == 0


def test_repeated_passages_are_cut_after_their_first_occurrence(spark):
    shared = [words(9, 30), words(10, 30)]
    single = words(11, 55)
    short = words(12, 20)
    texts = ["\n".join([words(1, 9), *shared, short]), "\n".join([*shared, words(2, 9)]),
             "\n".join([short, words(3, 60), single]), f"{single}\n\n{single}", None]
    found = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(table(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2] and found[4].text is None
    assert found[1].text == words(2, 9) and found[1].removed_lines == [0, 1] and found[1].origins == [0]
    assert found[3].text == "" and found[3].removed_lines == [0, 2] and found[3].origins == [2]


def test_a_run_within_one_document_keeps_its_first_copy(spark):
    line = words(4, 10)
    found = repeated_lines.remove_repeated_lines(table(spark, ["\n".join([line] * 12)])).first()
    assert found.text == "\n".join([line] * 5)


def test_fingerprints_estimate_containment(spark):
    long, other = words(1, 4000), words(2, 4000)
    part = " ".join(long.split()[:1000])
    rows = spark.createDataFrame([(long, part), (long, other), (long, long), ("a b", "a b"), ("", ""), ("", "a")], "a string, b string")
    likeness = [r[0] for r in rows.select(fingerprints.containment(
        fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b")))).collect()]
    assert likeness[0] > 0.95 and likeness[1] < 0.05 and likeness[2:] == [1, 1, 1, 0]


def test_fingerprint_size_follows_the_text(spark):
    size = table(spark, [LONG]).select(F.size(fingerprints.sketch(F.col("text")))).first()[0]
    assert abs(size / 60_000 - 1 / fingerprints.SCALE) < 0.01


def brute_hits(text, items, size):
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hit, ids = cut(text), set(), set()
    for item, body in items:
        own = cut(body)
        width = min(size, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(found) - width + 1):
            if tuple(found[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                ids.add(str(item))
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("block_words", [2_000_000, 40])
def test_passages_equal_brute_force(spark, block_words):
    items = [(1, words(1, 30)), (20, "Kürzer als ein Fenster!"), (3, None), (None, "x"), (4, ""), (5, words(1, 30)[:80])]
    texts = [f"{words(7, 20)} {words(1, 30).upper()} {words(8, 5)}", "so kürzer, ALS: ein-fenster.", words(6, 40), None, "",
             words(1, 30)[20:90]]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_passages(table(spark, texts), benchmark, block_words=block_words).collect()
    usable = [(i, t) for i, t in items if i is not None]
    assert [(r.n_words, r.n_hit, r.hit_items) for r in sorted(found, key=lambda r: r.doc_id)] == [
        brute_hits(t, usable, decontamination.WINDOW) for t in texts]


def test_passages_are_cut_or_their_documents_dropped(spark):
    item = words(1, 20)
    texts = [f"Vorher, {item}. Danach!", words(2, 30), f"{item} {words(3, 900)}", None]
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(table(spark, texts), benchmark).collect()}
    assert cut == {0: "Vorher, . Danach!", 1: texts[1], 2: " " + words(3, 900), 3: None}
    kept = decontamination.remove_contaminated(table(spark, texts), benchmark)
    assert kept.columns == table(spark, texts).columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: texts[1], 2: texts[2], 3: None}


def test_shards_are_even_and_move_little():
    names = [f"s{i}" for i in range(20)]
    before, after = shards.claim_slots(names, 2003), shards.claim_slots(names[:-1], 2003)
    assert {before.count(i) for i in range(20)} <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.25 * 2003
    with pytest.raises(ValueError):
        shards.claim_slots(names, 2000)


def test_equal_keys_share_a_shard(spark):
    rows = shards.assign_shards(table(spark, ["a"] * 4, [7, 7, None, None])).collect()
    assert len({(r.doc_id, r.shard) for r in rows}) == 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public rank files")
def test_tokens_equal_the_public_library_and_decode_to_the_text(spark):
    import tiktoken

    texts = [*ODD, "It's 12 o'clock   \n\n x", "<|endoftext|>", "ä" * 3000, "ab" * 700]
    ranks = bpe.read_ranks(spark)
    tokens = bpe.decode(bpe.encode(table(spark, texts), ranks), ranks)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.with_id_digest(tokens, ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == public.encode_ordinary(text) and bytes(row.decoded) == text.encode()
        packed = b"".join(i.to_bytes(4, "little") for i in row.token_ids)
        assert row.ids_sha256 == hashlib.sha256(packed).hexdigest()


def test_licenses_are_found_by_likeness(spark):
    texts = [f"{words(1, 50)}\nReleased under the MIT license\n{words(2, 9)}", "Licensed under the Apache License,\nVersion 2.0",
             "All rights reserved.", words(3, 40), None, "we reserved all rooms under the bridge"]
    found = sorted(licenses.find_licenses(table(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.license for r in found] == ["MIT", "Apache-2.0", "proprietary", None, None, None]
    assert found[0].dice == 1 and found[0].license_matches[0].first_line == 1


def test_notices_are_found_inside_lines_and_longer_texts(spark):
    mit = licenses.NOTICES["MIT"][-1]
    texts = ["Copyright (c) 2020 Example Corp. All rights reserved.", "Copyright 2021 Jane Doe. Released under the MIT License.",
             f"{words(1, 30)}\n{mit[:120]}", f"All rights reserved.\n\n{mit[:200]}\n{mit[200:]}\n{words(2, 30)}", "all rights"]
    found = sorted(licenses.find_licenses(table(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.license for r in found] == ["proprietary", "MIT", "MIT", "MIT", None]
    assert [(m.license, m.first_line) for m in found[3].license_matches] == [("proprietary", 0), ("MIT", 2)]


def test_notices_equal_a_comparison_of_every_window(spark):
    rng = random.Random(3)
    notices = {"a": ["k l m n o p q", "k l"], "b": ["l m k k l m n p o"], "c": ["q p o n"], "short": ["k"]}
    texts = [" ".join(rng.choices("klmnopqx", k=rng.randrange(40))) for _ in range(300)]
    templates = [(name, text.split()) for name, own in notices.items() for text in own if len(text.split()) > 1]

    def brute(text):
        own, found = text.split(), []
        for name, template in templates:
            pairs = set(zip(template, template[1:]))
            for start in range(len(own) - 1):
                part = own[start:start + len(template)]
                window = set(zip(part, part[1:]))
                dice = 2 * len(window & pairs) / (len(window) + len(pairs))
                if tuple(part[:2]) in pairs and dice >= 0.8:
                    found.append((-len(window & pairs), -dice, start, start + len(part), name))
        kept = []
        for match in sorted(found):
            if all(match[3] <= other[2] or other[3] <= match[2] for other in kept):
                kept.append(match)
        return [(name, -dice) for _, dice, _, _, name in sorted(kept, key=lambda m: m[2])]

    rows = licenses.find_licenses(table(spark, texts), notices).collect()
    assert {r.doc_id: [(m.license, m.dice) for m in r.license_matches] for r in rows} == dict(enumerate(map(brute, texts)))


def edited(text: str, seed: int, changes: int) -> str:
    rng, out = random.Random(seed), text.split()
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def test_near_duplicate_groups_equal_brute_force(spark):
    bases = [words(s, 120) for s in range(12)]
    texts = [edited(b, 100 * k + n, n) for k, b in enumerate(bases) for n in range(9)] + [bases[0].upper()] * 3 + ["a b", "A  b", "", None]
    ids = [7 * i + 1 for i in range(len(texts))]
    sets = {}
    for i, text in zip(ids, texts):
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in ids}
    for _ in ids:
        changed = False
        for a in ids:
            for b in ids:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and root[b] > root[a]:
                    root[b], changed = root[a], True
        if not changed:
            break
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(table(spark, texts, ids)).collect()}
    assert {i: r.component_id for i, r in found.items()} == root
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts, ids))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_quality_is_learned_without_bad_examples(spark):
    good = [f"{words(s, 80).capitalize()}." for s in range(300)]
    bad = [" | ".join(words(s, 60).split()) for s in range(300, 400)]
    labelled = spark.createDataFrame([(t, 1) for t in good[:120]] + [(t, 0) for t in bad[:40]] + [(None, 1), ("x", None)], "text string, label int")
    docs = table(spark, good + bad)
    kept = {r.doc_id for r in quality.keep_good(docs, quality.fit_quality(labelled, docs)).collect()}
    held_good, held_bad = set(range(120, 300)), set(range(340, 400))
    assert len(kept & held_good) > 0.95 * len(held_good) and len(kept & held_bad) < 0.1 * len(held_bad)


def test_toxic_expressions_are_recognised_by_their_stem(spark):
    """The insults are made up for the test."""
    def text(seed, toxic):
        out = words(seed, 60).split()
        for k in range(4 * toxic):
            out.insert(11 * k, "zikvo" + words(seed + k, 1)[:3])
        return " ".join(out)

    rows = [(text(s, s % 4 == 0), int(s % 4 == 0)) for s in range(800)]
    labelled = spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, label int")
    model = toxicity.fit_toxicity(labelled)
    fresh = table(spark, [text(s, s % 4 == 0) for s in range(2000, 2200)] + ["", None, "one"])
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(fresh, model).collect()}
    assert sum((found[i] >= 0.5) != (i % 4 == 0) for i in range(200)) <= 4
    assert found[200] == found[201] and len(found) == 203

    # The size of the blocks in which the model is broadcast changes no score.
    size = sum(len(block.value.code) for block in model.blocks)
    split = toxicity.fit_toxicity(labelled, block_rows=size // 2)
    assert len(split.blocks) > 1
    assert {r.doc_id: r.toxicity for r in toxicity.score_toxicity(fresh, split, ["doc_id"]).collect()} == pytest.approx(found, abs=1e-4)


def test_log_ratios_equal_the_definition(spark):
    """Interpolated Kneser-Ney with a shared backoff, from plain counts."""
    rng = random.Random(4)
    counts = {bytes(rng.choices(b"ab ", k=toxicity.ORDER)): (rng.randrange(3), rng.randrange(1, 4)) for _ in range(150)}

    def backoff(found, ending):
        if not ending:
            return 1 / 256
        short = {}
        for sequence in found:
            short[sequence[1:]] = short.get(sequence[1:], 0) + 1
        near = [n for other, n in short.items() if other[:-1] == ending[:-1]]
        return (short[ending] - 0.9 + 0.9 * len(near) * backoff(list(short), ending[1:])) / sum(near)

    def logs(sequence, side):
        near = [n[side] for other, n in counts.items() if other[:-1] == sequence[:-1]]
        left = 0.9 * sum(n > 0 for n in near) / sum(near) if sum(near) else 1
        own = max(counts[sequence][side] - 0.9, 0) / sum(near) if sum(near) else 0
        return math.log(own + left * backoff(list(counts), sequence[1:])), math.log(left)

    rows = [(int.from_bytes(sequence), *n) for sequence, n in counts.items()]
    table = spark.createDataFrame(rows, "gram long, toxic long, ordinary long")
    found = toxicity.log_ratios(toxicity.with_backoff(table, table, toxicity.ORDER - 1)).collect()
    assert len(found) == len(counts)
    for row in found:
        toxic, ordinary = (logs(row.gram.to_bytes(toxicity.ORDER), side) for side in (0, 1))
        assert (row.ratio, row.unseen) == pytest.approx((toxic[0] - ordinary[0], toxic[1] - ordinary[1]), abs=1e-5)


def test_close_languages_are_told_apart(spark):
    """Sentences put together from common words of each language."""
    common = {"en": "the and of to in is that it was for with are this", "de": "der die und das ist nicht mit von ein auf für auch",
              "fr": "le la les des et est que une dans pour avec sur", "es": "el la los de que y en una con para por las"}

    def text(lang, seed):
        return " ".join(random.Random(seed).choices(common[lang].split(), k=40))

    rows = [(text(lang, s), lang) for lang in common for s in range(40)]
    model = languages.fit_languages(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    names = list(common)
    found = languages.identify_languages(table(spark, [text(names[i % 4], 1000 + i) for i in range(80)] + [None, "123 !"]), model)
    got = {r.doc_id: r.language for r in found.collect()}
    assert got == {i: names[i % 4] for i in range(80)} | {80: "und", 81: "und"}


def test_large_groups_of_near_copies_keep_every_link(spark):
    """Copies with more and more changed words, many of them just too far from most others."""
    rng = random.Random(8)
    base = words(70, 120).split()
    texts = []
    for _ in range(250):
        copy = list(base)
        for place in rng.sample(range(len(copy)), rng.choice([0, 1, 2, 2, 3, 3, 4])):
            copy[place] = "".join(rng.choices("abcdefgh", k=7))
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(base) - 4)} for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < 200
    found = near_duplicates.find_near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_a_key_has_one_shard_whatever_type_holds_it(spark):
    keys = spark.range(300).selectExpr("id", "cast(id as int) short")
    both = shards.assign_shards(shards.assign_shards(keys, "id").withColumnsRenamed({"shard": "wide"}), "short")
    assert both.where("shard != wide").count() == 0
