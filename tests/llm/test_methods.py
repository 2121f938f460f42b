"""The corpus operators against brute force, exact round trips and hand-worked cases."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shoplens.llm import fingerprints, license_scan, ngram_join, packing, perplexity, quality_rules, secret_scan
from shoplens.llm import queries, source_mixing, token_files, toxicity
from shoplens.llm.token_ids import ByteTokenizer, tokenizer_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up(rng, n):
    return " ".join(rng.choice(["the", "of", "and", *(f"w{i}" for i in range(300))]) for _ in range(n))


def _edited(rng, text, share):
    return " ".join(f"e{rng.random():.6f}" if rng.random() < share else w for w in text.split())


def _shingles(text, n):
    words = WORDS.findall(text)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_similar_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for size in (3, 5, 9, 12, 13, 14, 15, 16, 18, 20, 25, 40, 80, 300):
        base = _made_up(rng, size)
        texts += [base, base, base + " end"] + [_edited(rng, base, share) for share in (0.01, 0.02, 0.03, 0.05) for _ in range(4)]
    sets = [_shingles(t.lower(), 4) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in range(len(texts))}


def test_pages_of_one_template_make_few_pairs(spark):
    # each page shares 100 shingles with all others and has 27 of its own, so they are just not alike enough
    pages = [(i, i, list(range(100)) + [1000 * (i + 1) + k for k in range(27)]) for i in range(60)]
    sets = spark.createDataFrame(pages, "set long, component long, shingles array<long>").selectExpr(
        "set", "component", "shingles", "size(shingles) AS n", f"{ngram_join.SKETCH} AS sketch")
    assert ngram_join._sharing_rare(sets, 85).count() == 0
    assert ngram_join._sharing_rare(sets, 60).count() == 60 * 59 // 2


def test_near_misses_are_told_apart_without_their_shingles(spark, monkeypatch):
    rng = random.Random(8)
    bases = [_made_up(rng, 300) for _ in range(20)]
    texts = bases + [_edited(rng, base, 0.06) for base in bases]
    shingles = [_shingles(t.lower(), 4) for t in texts]
    assert all(100 * len(a & b) < 85 * len(a | b) for a, b in zip(shingles, shingles[20:]))
    counted, sharing_rare = [], ngram_join._sharing_rare
    monkeypatch.setattr(ngram_join, "_sharing_rare", lambda sets, percent: counted.append(sets.count()) or sharing_rare(sets, percent))
    found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 40
    assert counted == [0]


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(6)
    pairs = [(t, _edited(rng, t, share)) for share in (0.0, 0.02, 0.1) for n in (6, 60, 900) for t in [_made_up(rng, n)] * 3]
    rows = spark.createDataFrame(pairs, "a string, b string")
    rows = fingerprints.with_fingerprint(fingerprints.with_fingerprint(rows, "a", "x"), "b", "y")
    for r in rows.select("a", "b", fingerprints.likeness("x", "y").alias("near")).collect():
        a, b = _shingles(r.a, 5), _shingles(r.b, 5)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.16


def test_repeated_words_and_lines(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcd") for _ in range(n)) for n in (3, 4, 9, 30, 200)] + ["a b c\na b c\n\n \na b c", "x # | y"]
    rows = quality_rules.judge_documents(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")).collect()
    for r in rows:
        words, covered = WORDS.findall(r.row.text), set()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        for i, w in enumerate(windows):
            if windows.count(w) > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in r.row.text.split("\n") if WORDS.search(x)]
        assert r.quality.n_repeat_words == len(covered)
        assert r.quality.n_dup_lines == len(lines) - len(set(lines))
        assert r.quality.n_symbols == len(re.findall(r"[#*$%&|<>]", r.row.text))


def test_secret_spans():
    # all values are made up
    text = 'Token: "abc123def" token=abc AKIA' + "Z" * 16 + " " + "0a" * 14 + " Ab3" + "x" * 20
    assert [(k, text[a:b]) for a, b, k, _ in secret_scan.spans_in(text)] == [
        (0, 'Token: "abc123def'), (1, "AKIA" + "Z" * 16), (2, "0a" * 14), (3, "Ab3" + "x" * 20)]


def test_shared_values_are_examples(spark):
    # made-up credentials: one copied by four owners, one of a single owner
    rows = [(i, "password = example99", f"owner{i}") for i in range(4)] + [(9, "password = mine12345 then", "owner9")]
    masked = secret_scan.mask_live_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in masked.collect()}[9] == "[secret] then"
    assert masked.where("text = 'password = example99'").count() == 4


def test_packing_is_gapless_and_certified(spark):
    rng = np.random.default_rng(8)
    pieces = spark.createDataFrame([(int(n),) for n in rng.integers(1, 101, 3000)], "length long").checkpoint()
    packed = packing.pack_pieces(pieces, capacity=100, part_pieces=700).toPandas()
    assert len(packed) == 3000
    for _, one in packed.groupby("sequence_id"):
        one = one.sort_values("offset")
        assert one["offset"].tolist() == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 100
    fewest = packing.fewest_bins(packed["length"].to_numpy(), 100)
    alone = int(packing.best_fit_decreasing(packed["length"].to_numpy(), 100)[0].max()) + 1
    assert fewest <= packed["sequence_id"].nunique() <= alone + 5 * 3  # three for each of the five parts


def test_coded_blocks_round_trip():
    rng = np.random.default_rng(9)
    for n in (1, 255, 256, 257, 70_000):
        ids = np.minimum(rng.zipf(1.3, n), 50_000).astype("<u4")
        symbols, frequency = token_files.frequencies(ids)
        data = token_files.encode_block(np.searchsorted(symbols, ids), frequency)
        assert (token_files.decode_block(data, n, symbols, frequency) == ids).all()


def test_files_with_fewer_streams_are_read(spark, tmp_path, monkeypatch):
    ids = np.arange(3000, dtype="<u4") % 70
    symbols, frequency = token_files.frequencies(ids)
    monkeypatch.setattr(token_files, "LANES", 256)
    data = token_files.encode_block(ids.astype(np.int64), frequency)
    row = (0, 0, 0, ["7"], [len(ids)], zlib.compress(symbols.tobytes()), zlib.compress(frequency.tobytes()),
           [(0, len(ids), zlib.crc32(ids.tobytes()))], data)
    spark.createDataFrame([row], token_files.SEGMENT.replace("lanes int, ", "")).write.parquet(f"{tmp_path}/old")
    assert [(r.key, bytes(r.ids)) for r in token_files.read_token_files(spark, f"{tmp_path}/old").collect()] == [("7", ids.tobytes())]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_ids_of_words_are_those_of_the_text(spark):
    mine = ByteTokenizer(tokenizer_path())
    texts = ["", " ", "a  b", "a   b ", "a \n b\n", "x  y", "é  \n\n z", "a\x00 b", " \n", "don't  's", "<|endoftext|> a", "I'll go. Now"]
    plain = [mine.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in mine.encode(texts)] == plain
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = 0
    for r, ids in zip(token_files.round_trip(docs, tokenizer_path()).orderBy("doc_id").collect(), plain):
        raw = np.array([*ids, 2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(raw), zlib.crc32(raw.tobytes()))
        start += len(raw)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    # made-up words in three languages, with marks and line breaks
    rng = random.Random(14)
    word = lambda: "".join(rng.choices("aeioubcdéüßñstĀɏ", k=rng.randint(1, 9))) + rng.choice(["", "", ",", ".", "!", ".\nThe"])
    texts = [" ".join(word() for _ in range(50)) for _ in range(40)]
    mine, calls = ByteTokenizer(tokenizer_path()), []
    plain = [mine.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    whole = mine._encode
    monkeypatch.setattr(mine, "_encode", lambda text: calls.append(text) or whole(text))
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in mine.encode(texts)] == plain
    assert not calls


def test_grammar_weighs_clauses():
    lexicon = {"fool": 2.0}
    weigh = lambda clause: toxicity.clause_weight(clause.split(), lexicon)
    assert weigh("you fool") > weigh("a fool") > weigh("not a fool") > 0 and weigh("he said fool") < weigh("a fool")


def test_licences_inherit_from_the_nearest_folder(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    rows = [(1, apache, "r/LICENSE"), (2, mit, "r/sub/LICENSE.txt"), (3, "code", "r/a/b.c"), (4, "code", "r/sub/x/y.c"), (5, "code", "q/z.c"), (6, mit, "r/own.c")]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, path string")).collect()
    assert {r.doc_id: (r.licence, r.inherited_from) for r in found} == {
        1: ("Apache-2.0", None), 2: ("MIT", None), 3: ("Apache-2.0", "r"), 4: ("MIT", "r/sub"), 5: (None, None), 6: ("MIT", None)}


def test_poisson_steps():
    for mean in (0.01, 2.5, 40.0, 31_600.0):
        first, steps = source_mixing.poisson_steps(mean)
        assert abs(first + (1 - steps).sum() - mean) < 1e-6 * max(1, mean) and (np.diff(steps) >= 0).all() and len(steps) < 100 + 25 * mean**0.5


def test_sources_meet_their_weights(spark):
    rows = [(i, f"text {i}", "large" if i % 10 else "small", 100) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0)], "source string, weight double")
    found = {r.source: r["count"] for r in source_mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(found["large"] - 10_000) < 500 and abs(found["small"] - 10_000) < 1200
    limited = source_mixing.mix_sources(docs, weights, most=1.0).groupBy("source").count().collect()
    assert abs({r.source: r["count"] for r in limited}["small"] - 2000) < 250


def test_long_dump_of_keys():
    # made-up keys; every other one is the value of an assignment, so only the rest are free words
    rng = random.Random(13)
    keys = ["Ab3" + "".join(rng.choices("ghkmXYZ0123", k=27)) for _ in range(60_000)]
    text = " ".join(k if i % 2 else f"token={k}" for i, k in enumerate(keys))
    began = time.process_time()
    found = secret_scan.spans_in(text)
    assert time.process_time() - began < 20
    assert [k for *_, k, _ in found] == [0, 3] * 30_000


def test_edits_take_the_next_text(spark):
    texts = {1: "one two three four five six", 2: None, 5: "é" * 7, 9: "ab", 12: "a longer text with a few more words in it"}
    found = fingerprints.compare_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    order = sorted(texts, reverse=True)
    assert len(found) == len(texts)
    for r in found:
        text, after = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited == 1) == (WORDS.findall(edited) == WORDS.findall(text))


def test_shuffled_words_are_harder_to_predict(spark):
    # made-up sentences; the last texts have the same words in random order
    rng = random.Random(10)
    subjects, verbs, things = ["the old cook", "a young clerk", "my tall aunt"], ["sold her", "lost his", "found the"], ["red hat", "small boat", "new lamp"]
    good = [" ".join(f"{rng.choice(subjects)} {rng.choice(verbs)} {rng.choice(things)} ." for _ in range(30)) for _ in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good[50:]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + shuffled)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in perplexity.classify_quality(docs, docs.where("doc_id < 50").select("doc_id")).collect()}
    assert sum(found[i].kept for i in range(50, 60)) >= 8 and not any(found[i].kept for i in range(60, 70))


def test_similar_sets_share_several_keys():
    rng = np.random.default_rng(3)
    few = 0
    for n in range(20, 420):
        one = rng.integers(0, 2**63, n, dtype=np.uint64)
        other = np.concatenate([one[n // 9:], rng.integers(0, 2**63, n // 9, dtype=np.uint64)])  # at least 0.8 alike
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([one.view(np.int64), other.view(np.int64)])], ["set", "shingles"])
        listed = pa.Table.from_batches(ngram_join._keys(80)([batch])).to_pandas()
        least = ngram_join.least_shared(np.array([n, n]), np.concatenate([one, other]), 80)
        assert len(set(listed.key[listed.set == 1]) & set(listed.key[listed.set == 2])) >= least.max() >= 1
        few += least.min() < 2
    assert few < 100


def test_word_probabilities_sum_to_one(spark):
    twos = spark.createDataFrame([(0, a, b, n) for a, b, n in ((1, 1, 1), (1, 2, 3), (1, 3, 2), (2, 1, 1), (3, 3, 5))], "model int, w2 long, w3 long, n long")
    ones = twos.groupBy("model", "w3").agg({"*": "count"}).toDF("model", "w3", "n")
    alone, (every,) = (x if i == 0 else x.collect() for i, x in enumerate(perplexity._smoothed(ones, ["w3"], None)))
    p = {r.w3: r.p for r in alone.collect()}
    assert abs(sum(p.values()) + np.exp(every.cost) / (every.size + 1) - 1) < 1e-9
    pairs, contexts = perplexity._smoothed(twos, ["w2", "w3"], alone)
    pairs = pairs.collect()
    for c in contexts.collect():
        mine = [r for r in pairs if r.w2 == c.w2]
        assert abs(sum(r.p for r in mine) + np.exp(c.cost) * (1 - sum(p[r.w3] for r in mine)) - 1) < 1e-9


def test_corpus_drops_copies_with_a_fifth_of_new_text(spark):
    # similarities of 5-word shingles: 96 / 117 = 0.82 and 96 / 122 = 0.79
    word = lambda i, start, n: " ".join(f"w{i}x{k}" for k in range(start, start + n))
    rows = [(3 * i + j, word(i, 0, 100 + more)) for i in range(20) for j, more in ((0, 0), (1, 21))]
    rows += [(3 * i + j, word(i, 0, 100 + more)) for i in range(20, 25) for j, more in ((0, 0), (1, 26))]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id for r in left} == {3 * i for i in range(25)} | {3 * i + 1 for i in range(20, 25)}


def test_licences_are_compared_as_wholes(spark):
    texts = {f.stem: f.read_text() for f in (license_scan.Path(license_scan.__file__).parent / "licences").glob("*.txt")}
    claim = "Copyright (c) 2020, Jane Doe. All rights reserved."
    cases = [(f"{claim}\n\n{text}", f"{name}/LICENSE", name) for name, text in texts.items()]
    header = "\n".join(f" * {line}" for line in texts["BSD-3-Clause"].split("\n"))
    cases.append((f"/*\n{header}\n */\nint main() {{ return 0; }}\n", None, "BSD-3-Clause"))
    cases += [(f"some words\n{line}\nmore words", None, name) for line, name in {
        "GNU General Public License, version 2": "GPL-2.0", "BSD 2-Clause License": "BSD-2-Clause", "SPDX-License-Identifier: ISC": "ISC",
        claim: "Proprietary", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "They walked to the office to ask about a fishing licence for the summer.": None,
    }.items()]
    docs = spark.createDataFrame([(i, t, path) for i, (t, path, _) in enumerate(cases)], "doc_id long, text string, path string")
    found = {r.doc_id: r.licence for r in license_scan.scan_licences(docs).collect()}
    assert found == {i: name for i, (_, _, name) in enumerate(cases)}


def test_documents_inherit_the_licence_text_of_their_source(spark, tmp_path):
    # made-up sources; only the first has a document that is a licence text and nothing else
    mit = (license_scan.Path(license_scan.__file__).parent / "licences" / "MIT.txt").read_text()
    code = " ".join(f"let total{i} = price{i} * count{i};" for i in range(40))
    rows = [(1, f"Copyright (c) 2020 Jane Doe\n\n{mit}", "en", "a"), (2, "some code", "fr", "a"), (3, "Licensed under CC BY 4.0.", "en", "a"),
            (4, f"{mit}\n{code}", "en", "b"), (5, "some code", "en", "b"), (6, "Released under the MIT License.", "en", "c"), (7, "some code", "en", "c"),
            (8, mit, "en", None), (9, "some code", "en", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.licence, r.inherited_from) for r in queries.document_licences(spark, str(tmp_path)).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("CC-BY-4.0", None), 4: ("MIT", None), 5: (None, None), 6: ("MIT", None),
                     7: (None, None), 8: ("MIT", None), 9: (None, None)}


def test_copyright_claims_give_way_to_licences(spark):
    rows = [(1, "Released under the MIT License.", "r/LICENSE"), (2, "Copyright 2020 Jane Doe. All rights reserved.", "r/a.c"),
            (3, "Copyright 2020 Jane Doe. All rights reserved.", "q/a.c")]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, path string")).collect()
    assert {r.doc_id: (r.licence, r.inherited_from) for r in found} == {1: ("MIT", None), 2: ("MIT", "r"), 3: ("Proprietary", None)}


def test_threats_need_no_insult():
    # made-up threats and harmless sentences with the same words
    weigh = lambda text: toxicity.features(text, {})[1]
    for threat in ("i will find you and make you pay", "I'll hurt you", "ich werde dich umbringen", "je vais te tuer", "voy a matarte",
                   "They are going to kill you", "I am going to find you and break your legs", "I'm gonna burn your house down"):
        assert weigh(threat) > 0, threat
    for harmless in ("i will pay you tomorrow", "will you find the way", "they beat us", "i will find you a seat",
                     "you know I will beat the traffic", "I will visit you and we will kill time", "vamos a golpear la pelota en otra parte"):
        assert weigh(harmless) == 0, harmless
    assert 0 < weigh("i will never hurt you") < weigh("i will hurt you") > weigh("he said i will hurt you") > 0


def test_insults_need_a_target():
    weigh = lambda clause: toxicity.clause_weight(clause.split(), {"fool": 2.0})
    assert weigh("you are such a fool") == weigh("a fool like you") > 5 * weigh("a fool")
    assert weigh("you saw the man who met a fool") == weigh("a fool")


def test_toxicity_of_texts_not_learned_from(spark):
    # made-up texts in random order; a toxic one insults somebody once
    rng = random.Random(14)
    def text(toxic):
        words = [f"w{rng.randrange(200)}" for _ in range(60)]
        return " ".join(words[:30] + (["you", rng.choice(["fool", "scum", "idiot"])] if toxic else []) + words[30:])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    def scores(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        return {r.doc_id: r for r in toxicity.score_toxicity(docs.drop("toxic"), docs.drop("text")).collect()}
    found = scores(rows)
    held = [r for r in found.values() if r.held_out]
    assert len(held) > 100 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    again = scores(rng.sample(rows, len(rows)))
    assert all(abs(found[i].score - again[i].score) < 1e-9 for i in found)


def test_other_languages_have_their_own_usual_text(spark):
    # made-up texts: plain ones, some with many digits, in a common language without a list and in a rare one
    rng = random.Random(11)
    word = lambda i: ("och", "att", "det", "en")[i // 3 % 4] if i % 3 == 0 else "".join(rng.choices("aeilnrst", k=5))
    prose = lambda every: " ".join("1234567" if i % every == 1 else word(i) for i in range(200))
    rows = [(i, prose(999), "sv") for i in range(2, 122)] + [(200, prose(14), "sv")] + [(300 + i, prose(999), "fo") for i in range(9)] + [(400, prose(14), "fo")]
    docs = spark.createDataFrame([(i, t, lang) for i, t, lang in rows], "doc_id long, text string, lang string")
    assert set(quality_rules.common_words(docs)["sv"]) >= {"och", "att", "det", "en"}
    found = {r.row.doc_id: r.quality for r in quality_rules.judge_documents(docs).where("row.doc_id in (200, 400)").collect()}
    assert all(0.18 < q.class_distance < 0.28 and q.kept for q in found.values()) and found[400].word_distance == 0 < found[200].word_distance


def test_repacked_parts_stay_small(spark, monkeypatch):
    largest, pack = [], packing._packed
    monkeypatch.setattr(packing, "_packed", lambda parts, capacity: largest.append(
        parts.groupBy("part").count().agg({"count": "max"}).first()[0]) or pack(parts, capacity))
    lengths = np.random.default_rng(12).integers(500, 901, 6000)
    pieces = spark.createDataFrame([(int(n),) for n in lengths], "length long").checkpoint()
    packed = packing.pack_pieces(pieces, capacity=2048, part_pieces=300)
    assert packed.count() == 6000 and packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
    assert len(largest) > 1 and max(largest) < 400


def test_rows_without_a_key_link_others(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, " ".join(words[:100])), (None, " ".join(words[10:110])), (2, " ".join(words[20:120])), (None, "some other text")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == {1: 1, 2: 1}
