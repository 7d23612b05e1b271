"""The corpus operators on small rows: plain recounts, exact round trips, odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import (embedding_forest, language, lexicon, packing, passages, personal_data,
                            quality_ranking, quality_rules, simhash, warc)
from marketlake.llm.components import connected_components
from marketlake.session import new_work_dir
from marketlake.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def sentence(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeiklmnorstu", k=6)) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows and clashing columns."""
    texts = [None, "", " \n\t", "a", "Short one here.", sentence(1, 60), sentence(1, 60), sentence(2, 20_000),
             "<|endoftext|> x  y\r\n\r\nWARC/1.1\r\n", "é́ İ ÀB\x00c 日本 ß", "#" * 500, "same " * 300]
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, sentence(3, 60), None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_join_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5), (None, 3)]
    random.Random(4).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(1, 200)}}


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:4]])
def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, stage):
    assert stage(spark, no_docs, "").count() == 0
    kept = stage(spark, odd_docs, "")
    assert kept.dtypes == odd_docs.dtypes
    assert kept.where("doc_id IS NULL").count() == 1  # has no id to remove it by
    assert 0 < kept.count() <= odd_docs.count()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:4]])
def test_stages_leave_columns_of_any_name_alone(spark, odd_docs, stage):
    names = ["_gone", "_doc", "_DOC_", "_key", "_spans", "_text_key", "a.b", "window", "mark"]
    docs = odd_docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    # The address is made up for this test.
    docs = docs.withColumn("text", F.concat("text", F.lit(" write to someone@firm.example")))
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    for row in kept.where("doc_id IS NOT NULL").collect():
        assert [row[n] for n in names] == [f"{n}{row.doc_id}" for n in names]


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    kept = pieces.select("doc_id").distinct().count()
    assert 0 < kept < read_table(spark, sf0001, "documents").count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_personal_data_matches_the_plain_patterns():
    pick = random.Random(3)
    parts = ["a", "@", ".", "1", "25", "255", "300", "-", " ", "+", "(", "4111111111111111", "é", "b.c"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 25)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) <= 255 for p in m[0].split("."))]
        got = personal_data.pattern_spans(text)
        assert [s for s in got if s[0] in ("email", "ip")] == want


def test_terms_seen_only_beside_a_value_are_found(spark):
    # The person and the address are made up for this test.
    rows = [(i, f"note{i} from Mortimer Quill, mq@firm.example {w}{i} about it") for i, w in enumerate("abcd")]
    rows += [(100 + i, f"note about it from x{i} and y{i}") for i in range(300)] + [(900, "Quill said so"), (901, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Quill" not in texts[0] + texts[900] and "<EMAIL>" in texts[0]
    assert texts[100] == rows[4][1] and texts[901] is None


@pytest.mark.parametrize("own", ["", " and more in note{}"])
def test_copied_texts_do_not_hide_revealing_terms(spark, own):
    # The person and the address are made up for this test.
    ends = [" ".join(sentence(840 + i, 12).split()) for i in range(3)]
    rows = [(i, f"{ends[i % 3]} Quill mq@firm.example {ends[i % 3]}" + own.format(i)) for i in range(90)]
    rows += [(1000 + i, f"note about it from x{i} and y{i}") for i in range(3000)]
    texts = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 1000")
    assert texts.where(F.col("text").contains("Quill")).count() == 0 and texts.count() == 90


def test_languages_follow_text_and_other_evidence(spark, sf0001, no_docs):
    languages, profiles = language.train_profiles(read_table(spark, sf0001, "documents"))
    pages = spark.createDataFrame(
        [(1, "https://a.example.de/x", '<html lang="de"><p>Der die und nicht ein von der ist das</p>'),
         (2, None, None), (3, "no address", ""), (None, "https://a.example.de/y", "<p>und der die das</p>")],
        "page_id long, url string, html string")
    found = {r.page_id: r for r in language.page_languages(pages, languages, profiles).collect()}
    assert len(found) == 4 and found[1].lang == "de" and found[1].declared == "de"
    assert all(0 < r.probability <= 1 for r in found.values())
    assert language.page_languages(pages.limit(0), languages, profiles).count() == 0
    assert language.train_profiles(no_docs)[0] == []


def test_markup_is_removed_in_one_pass():
    plain = re.compile(r"(?ais)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
    pick = random.Random(5)
    parts = ["<", ">", "<!--", "-->", "<script", "</script >", "<STYLE>", "</style>", "a", " ", "-", "<!-->", "\n"]
    for _ in range(20_000):
        page = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert language.visible_text(page) == plain.sub(" ", page)
    started = time.monotonic()
    for part in ("<!--", "<script>", "<", "<style ", "<!-- <script> "):
        language.visible_text(part * (5_000_000 // len(part)))
    assert time.monotonic() - started < 20  # a search from every opening would take hours


def test_archives_round_trip_in_chunks(spark):
    magic = "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, f"a{magic}b"), (2, magic[4:]), (3, "é\r\n" * 900), (4, ""), (5, None), (6, magic * 40), (7, "x" * 999),
            (8, "x" * 999), (9, "\r\n" * 333 + "WARC"), (10, "/1.1\r\n")]
    folder = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, html string"), folder, chunk=100)
    payloads = {i: (t or "").encode() for i, t in rows}
    newest = {p: i for i, p in payloads.items()}
    want = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
             "response" if newest[p] == i else "revisit", None if newest[p] == i else newest[p])
            for i, p in payloads.items()}
    assert {tuple(r) for r in warc.read_archives(spark, folder).collect()} == want


def test_vector_links_match_brute_force(spark):
    random_ = np.random.default_rng(1)
    base = random_.normal(size=(300, 16))
    near = base + random_.normal(size=base.shape) * random_.uniform(0, 0.6, size=(300, 1))
    vectors = np.concatenate([base, near, base[:5], base[:5]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    data = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_forest.linked_vectors(data, leaf_size=100).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(vectors) + len(odd)))


@pytest.mark.parametrize("size", [6000, 15_000])
def test_links_inside_a_dense_third_of_the_vectors_are_kept(spark, size):
    random_ = np.random.default_rng(size)
    vectors = random_.normal(size=(size, 64))
    vectors[:size // 3] = random_.normal(size=64) + random_.normal(size=(size // 3, 64)) * 0.25
    data = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_forest.linked_vectors(data).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = np.concatenate([(unit[i:i + 1000] @ unit.T >= 0.9).sum(axis=1) for i in range(0, size, 1000)]) - 1
    got = np.array([found[i].n_links for i in range(size)])
    assert want.sum() > size * size / 20 and (got <= want).all() and got.sum() >= 0.99 * want.sum()
    assert {found[i].component_id for i in range(size // 3) if got[i]} == {0}


def test_simhash_groups_match_brute_force(spark, sf0001, odd_docs):
    for docs in (read_table(spark, sf0001, "documents"), odd_docs.where("doc_id IS NOT NULL")):
        rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
        marks = {i: int(r.fingerprint, 16) for i, r in rows.items()}
        low = {i: i for i in marks}
        changed = True
        while changed:
            before = dict(low)
            for i, m in marks.items():
                low[i] = min(low[j] for j, n in marks.items() if (m ^ n).bit_count() <= 2)
            changed = low != before
        assert {i: r.component_id for i, r in rows.items()} == low


def test_repeated_passages_are_found_wherever_they_stand(spark):
    shared = " ".join(sentence(900 + i, 15) for i in range(4))
    texts = [sentence(i, 30) + " " + sentence(50 + i, 30) for i in range(6)]
    texts[4] = texts[4][:60] + " " + shared + " " + texts[4][60:]
    texts[2] = texts[2] + "\n" + shared
    docs = spark.createDataFrame([*enumerate(texts), (7, None), (8, "")], "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(4, [2])]
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, passages.repeated_passages(docs)).collect()}
    assert shared[120:-1] not in cut[4] and all(cut[i] == texts[i] for i in (0, 1, 2, 3, 5)) and cut[7] is None


def test_passages_are_found_without_sentence_ends(spark):
    words = sentence(800, 60)[:-1].lower()
    brief = " ".join(sentence(810 + i, 5) for i in range(10))
    texts = [f"{sentence(1, 30)[:-1]} {words} {sentence(2, 30)}", f"{sentence(3, 40)} {brief} {sentence(4, 9)}",
             f"{sentence(5, 33)[:-1]} {words} {sentence(6, 20)}", f"{sentence(7, 12)[:-1]} {brief} {sentence(8, 50)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (texts[r.doc_id][r.start:r.end], r.words, r.kept_in)
             for r in passages.repeated_passages(docs).collect()}
    assert found == {2: (words, 60, [0]), 3: (brief, 50, [1])}


def test_cutting_passages_keeps_the_words_between_them(spark):
    first, second, between = sentence(820, 20), sentence(821, 20), sentence(822, 9)
    texts = [f"{first} {second}", f"{sentence(9, 30)} {first} {between} {second} {sentence(10, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, passages.repeated_passages(docs)).collect()}
    assert cut[0] == texts[0] and cut[1].split() == f"{sentence(9, 30)} {between} {sentence(10, 30)}".split()


def test_a_line_in_every_document_is_dealt_over_many_groups(spark):
    line = sentence(830, 30)[:-1]
    docs = spark.createDataFrame([(i, f"{sentence(1000 + i, 20)} {line} {i}.") for i in range(3000)],
                                 "doc_id long, text string")
    shared = spark.sparkContext.broadcast(passages._repeating(docs))
    placed = docs.mapInArrow(partial(passages._places, shared=shared), passages.PLACES)
    assert placed.groupBy("key").count().agg(F.max("count")).first()[0] < 150
    found = passages.repeated_passages(docs)
    assert found.where(F.col("words") == 30).count() == found.count() == 2999


def test_lexicon_encoding_equals_the_tokenizers_library(spark, odd_docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    found = lexicon.encode_documents(odd_docs, path).join(odd_docs.select("doc_id", "text").distinct(), "doc_id")
    for r in found.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids
        assert bytes(r.decoded).decode() == plain.decode(ids, skip_special_tokens=False)


def test_automaton_knows_its_words_only():
    words = {b"walk": [1], b"walking": [2, 3], b"talking": [4], b"a": [], b"\xff\x00": [5]}
    mapped = lexicon.Automaton.mapped(lexicon.Automaton.build(words).to_bytes())
    asked = [*words, b"walki", b"", b"walkings", b"b"]
    got = [None if x is None else np.frombuffer(x, "<u4").tolist() for x in mapped.lookup(asked)]
    assert got == [*words.values(), None, None, None, None]


def test_packing_places_every_token_once(spark, odd_docs):
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    docs = odd_docs.where("doc_id IS NOT NULL").distinct()
    pieces = packing.pack_documents(docs.coalesce(1), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), capacity=128).collect()
    for r in docs.collect():
        ids, at = plain.encode(r.text or "", add_special_tokens=False).ids + [1], 0
        for p in sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start):
            own = np.array(ids[at:at + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(own))
            at += p.length
        assert at == len(ids)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 128 and sum(filled.values()) > 127 * (len(filled) - 1)


def test_differencing_balances_the_windows():
    pick = random.Random(5)
    sizes = [pick.randint(1, 900) for _ in range(60)] + [7] * 9
    groups = packing.difference(sizes, 9)
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert sorted(i for g in groups for i in g) == list(range(len(sizes))) and max(sums) - min(sums) < 60


def test_quality_measures_match_a_plain_recount(spark, odd_docs):
    for r in quality_rules.text_measures(odd_docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 1000 else set()
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_rules_reject_marked_up_text_only(spark):
    clean = [(i, sentence(i, 80), "en", "a" if i % 3 else "b") for i in range(40)]
    marked = [(100 + i, sentence(i + 500, 80).replace(" ", "### "), "en", "a") for i in range(5)]
    found = quality_rules.quality_verdicts(spark.createDataFrame(clean + marked, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("kept").collect()} == {r[0] for r in clean}


def test_quality_verdicts_match_plain_thresholds(spark, sf001):
    """Small groups fit into their sketches whole, so plain quantiles give the same limits."""
    found = quality_rules.document_quality_rules(spark, sf001)
    rows = read_table(spark, sf001, "documents").select("doc_id", "lang", "source").join(found, "doc_id").collect()
    passing = [r for r in rows if not r.base_failed]
    lines = {r.doc_id: sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) for x in (r.text or "").split("\n"))
             for r in read_table(spark, sf001, "documents").collect()}
    measures = {
        "word_length": lambda r: r.word_chars / r.n_words, "word_density": lambda r: r.n_words / r.word_chars,
        "symbol_share": lambda r: r.n_symbols / r.word_chars, "repeat_share": lambda r: r.n_repeat_words / r.n_words,
        "line_share": lambda r: r.n_dup_lines / lines[r.doc_id]}

    def blended(rule, group, wider):
        values = sorted(measures[rule.measure](r) for r in group)
        rank = lambda q: values[math.ceil(q * len(values)) - 1]
        own = rank(0.5) + max((rank(rule.quantile) - rank(0.5)) * rule.spread, rule.slack)
        return own if wider is None else (len(values) * own + 200 * wider) / (len(values) + 200)

    kept, limits = set(), {}
    for r in passing:
        for rule in quality_rules.RULES:
            key = (rule.measure, r.lang, r.source)
            if key not in limits:
                lang = [x for x in passing if x.lang == r.lang]
                own = [x for x in lang if x.source == r.source]
                limits[key] = blended(rule, own, blended(rule, lang, blended(rule, passing, None)))
        if all(measures[rule.measure](r) <= limits[rule.measure, r.lang, r.source] for rule in quality_rules.RULES):
            kept.add(r.doc_id)
    differ = kept ^ {r.doc_id for r in rows if r.kept}
    assert len(kept) > 500 and len(differ) <= 0.002 * len(rows)
    assert len({round(v, 3) for (m, _, _), v in limits.items() if m == "word_length"}) > 4


def test_ranking_holds_on_held_out_documents(spark, sf001, odd_docs):
    scored = quality_ranking.document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    held = scored.where("held_out").select("score", "quality", "predicted").collect()
    assert len(held) > 30 and sum(r.predicted == r.quality for r in held) >= 0.9 * len(held)
    ranking = quality_ranking.train_ranking(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {0 <= r.score <= 1 for r in quality_ranking.quality_scores(odd_docs, ranking).collect()} == {True}


def test_ranking_learns_from_every_label(spark):
    # Made-up texts. The poor ones come last by hash of their ids, behind 20,000 good ones.
    ids = [r.id for r in spark.range(20_200).orderBy(F.xxhash64("id"), "id").collect()]
    texts = [(i, int(n < 20_000), f"The river rose by {i} steps." if n < 20_000 else f"$$ {i} ## $$ {i} ##")
             for n, i in enumerate(ids)]
    docs = spark.createDataFrame(texts, "doc_id long, quality int, text string").repartition(8).cache()
    ranking = quality_ranking.train_ranking(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    passed = quality_ranking.quality_scores(docs, ranking).where(F.col("score") >= quality_ranking.CUT)
    found = {r.doc_id for r in passed.collect()}
    assert not found & set(ids[20_000:]) and len(found) >= 19_900


def test_ranking_weighs_all_pairs(spark):
    # Made-up features with noisy labels: at the fitted weights the loss over all pairs has no slope.
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(600, len(quality_ranking.features(""))))
    good = rows[:, 0] - rows[:, 1] + draw.normal(size=600) > -0.5
    known = spark.createDataFrame(list(zip(good.tolist(), rows.tolist())), "good boolean, features array<double>")
    ranking = quality_ranking.fit_ranking(known)
    standard = ranking.standard(rows)
    strength = standard @ ranking.weights
    wrong = 1 / (1 + np.exp(strength[good][:, None] - strength[~good])) / (good.sum() * (~good).sum())
    slope = 1e-3 * ranking.weights - wrong.sum(1) @ standard[good] + wrong.sum(0) @ standard[~good]
    assert np.abs(slope).max() < 2e-3
    assert abs((strength < ranking.threshold).mean() - (~good).mean()) < 0.01
