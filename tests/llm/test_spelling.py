"""Spelling variants: the composition and the groups against plain recounts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import spelling
from marketlake.tables import read_table


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def recount(rows, noise: int) -> dict[str, int]:
    total = Counter()
    for doc_id, text in rows:
        for word in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            if mark % noise == 0:
                word = word[:mark % len(word)] + word[mark % len(word) + 1:]
            total[word] += 1
    return {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}


def groups(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    root = {}
    for word in counts:
        root[word] = word
        while root[word] in form:
            root[word] = form[root[word]]
    return {(w, form.get(w), root[w], n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("letters,longest", [("ab", 9), ("abcdé", 4), ("xÿ", 6)])
def test_composition_lists_each_pair_once(letters, longest):
    pick = random.Random(len(letters))
    texts = sorted({(pick.randint(0, 2), "".join(pick.choices(letters, k=pick.randint(1, longest)))) for _ in range(400)})
    first, second = spelling.composed_pairs([w.encode("latin-1") for _, w in texts], np.array([g for g, _ in texts]))
    found = Counter(tuple(sorted(p)) for p in zip(first.tolist(), second.tolist()))
    want = {(i, j) for j in range(len(texts)) for i in range(j)
            if texts[i][0] == texts[j][0] and one_edit_apart(texts[i][1], texts[j][1])}
    assert set(found) == want and set(found.values()) == {1}


def test_groups_of_a_small_corpus_match_a_recount(spark, sf0001):
    rows = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    counts = recount(rows, 97)
    keep = {w for w in counts if w[:1] in "aeé"}  # the plain comparison of all pairs is slow
    counts = {w: counts[w] for w in sorted(keep)}
    vocabulary = spelling.count_words(read_table(spark, sf0001, "documents"), noise=97)
    got = {r.word: r.n for r in vocabulary.collect() if r.word in keep}
    assert got == counts
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == groups(counts) and len(found) == len(counts)


def test_registered_query_gives_the_same_columns_and_words(spark, sf0001):
    found = spelling.document_spellings(spark, sf0001)
    assert found.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"),
                            ("n_near", "bigint"), ("form_n", "bigint")]
    rows = read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    assert {r.word: r.n for r in found.collect()} == recount([tuple(r) for r in rows], 97)


def test_forms_follow_chains_and_break_ties_by_spelling(spark):
    # Made-up words: each is one edit from the next and half as common.
    chain = {"abcdefgh"[:5 + i] + "z" * (i > 3): 2 ** (9 - i) for i in range(4)} | {"zzzza": 8, "zzzzb": 8, "zzzzc": 4}
    found = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert found["abcdefgh"].form == "abcdefg" and found["abcdefgh"].root == "abcde"
    assert found["zzzzc"].form == "zzzza" and found["zzzza"].form is None and found["zzzza"].n_near == 2


def test_odd_texts_and_empty_tables(spark):
    long = "a" * 3000
    rows = [(i, t, "x", 1) for i, t in enumerate(
        [None, "", " \n", "naïve naïve ÀB日本word", f"{long} {long}b", f"{long} {long}b", f"{long} {long}b"])]
    rows += [(3, rows[3][1], "x", 1), (None, "naïve naive naive naive", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    found = {r.word: (r.n, r.n_near) for r in spelling.spelling_forms(spelling.count_words(docs)).collect()}
    assert found == {"naïve": (5, 1), "naive": (3, 1), long: (3, 1), long + "b": (3, 1)}
    assert spelling.spelling_forms(spelling.count_words(docs.limit(0))).count() == 0
