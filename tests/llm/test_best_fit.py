"""Packing whole documents: the exchanges, the number of sequences and every token's place."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import best_fit

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("least,most", [(1, 100), (30, 60), (50, 52), (1, 3)])
def test_exchanges_raise_the_squared_fill_and_keep_every_item(least, most):
    pick = random.Random(most)
    sizes = [pick.randint(least, most) for _ in range(500)]
    start = best_fit.best_fit(sizes, 100, range(500))
    bins = best_fit.exchange(start, sizes, 100)
    fills = [[sum(sizes[i] for i in b) for b in found] for found in (start, bins)]
    assert sorted(i for b in bins for i in b) == list(range(500)) and max(fills[1]) <= 100
    assert sum(f * f for f in fills[1]) >= sum(f * f for f in fills[0]) and len(bins) <= len(start)


def test_exchanges_empty_sequences_that_best_fit_leaves():
    pick = random.Random(7)
    cuts = [sorted(pick.sample(range(300, 700), 2)) for _ in range(200)]
    sizes = [n for a, b in cuts for n in (a, b - a + 300, 700 - b) if n]  # these fill 200 bins exactly
    pick.shuffle(sizes)
    fewest = -(-sum(sizes) // 1000)
    plain = len(best_fit.best_fit(sizes, 1000, sorted(range(len(sizes)), key=lambda i: -sizes[i])))
    assert fewest <= len(best_fit.pack_whole(sizes, 1000)) <= min(plain, fewest + 2)
    assert best_fit.pack_whole([], 10) == []


def test_many_equal_lengths_are_packed_as_tightly_as_others():
    # Each 1,500 takes one 548, and the others go in threes.
    assert len(best_fit.pack_whole([1500] * 20_000 + [548] * 50_000, 2048)) == 20_000 + 10_000


def test_every_token_is_placed_once_and_only_long_documents_are_cut(spark):
    texts = [None, "", "a", "<|endoftext|> x  y\r\n", "é́ İ 日本 ß", "word " * 300, "word " * 300, "more words " * 64]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "no id", None, None), (2, "a", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, offset int")
    found = best_fit.pack_best_fit(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), capacity=128).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = []
    for doc_id, text, _, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        edges = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        want += [(doc_id, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for n, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(want, key=str)
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128 and len(filled) == -(-sum(filled.values()) // 128)


def test_documents_of_a_table_need_hardly_more_than_the_fewest_sequences(spark, sf001):
    found = best_fit.best_fit_documents(spark, sf001)
    total, sequences = found.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert sequences <= -(-total // 2048) + 2
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"),
                                  os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
