"""Spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary is compiled into a minimised acceptor with numbered words. Composed with a
transducer that makes exactly one edit, and with the acceptor again, it accepts just the
pairs of words one edit apart. Such words agree in their first or in their last half, so
the vocabulary is divided by halves: each half is an initial state of its own, and the pairs
behind it are listed apart from all others.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.lexicon import Automaton
from marketlake.llm.tasks import bound_batches, complete_groups, runs
from marketlake.tables import read_table

HELD_WORDS = 300_000
GROUP_BYTES = 4
#: One byte per code point below 256: letters, with A-Z in lower case, and spaces for all else.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def document_words(doc_id: int | None, text: str | None, noise: int) -> Iterator[tuple[bytes, int]]:
    """The distinct words of one document and how often each occurs, one byte per code point."""
    words = Counter((text or "").encode("latin-1", "replace").translate(LETTERS).split())
    seed = zlib.crc32(f"{doc_id}:".encode())
    for word, count in words.items():
        if noise:
            mark = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
            if mark % noise == 0:
                at = mark % len(word)
                word = word[:at] + word[at + 1:]
        yield word, count


def _counts(batches: Iterable[pa.RecordBatch], noise: int, shortest: int) -> Iterator[pa.RecordBatch]:
    held: dict[bytes, int] = {}

    def flush():
        words = pa.array([w.decode("latin-1") for w in held], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for word, count in document_words(doc_id, text.as_py(), noise):
                if len(word) >= shortest:
                    held[word] = held.get(word, 0) + count
            if len(held) > HELD_WORDS:
                yield flush()
                held.clear()
    yield flush()


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3, noise: int = 0, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Return ``word, n`` for the words of at least ``shortest`` letters that occur ``least`` times or more.

    Words are runs of Latin letters (U+00C0 to U+00FF included) with A-Z in lower case. With
    ``noise``, one word in so many is misspelt in each document, always the same ones: it
    loses a letter. Null texts have no words.
    """
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(partial(_counts, noise=noise, shortest=shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges, and the range that each belongs to."""
    counts = ends - starts
    owner = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts), owner


def composed_pairs(words: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are one edit apart, each pair once, within each group.

    ``words`` are distinct in their group and sorted by group, then by word. All groups share
    one acceptor; a group's number leads to its initial state.
    """
    marked = [int(g).to_bytes(GROUP_BYTES, "big") + w for g, w in zip(groups, words)]
    acceptor = Automaton.build(dict.fromkeys(marked, []))
    arcs, targets, skips, final = acceptor.arcs, acceptor.targets, acceptor.skips, acceptor.final

    def out(states):
        return np.searchsorted(arcs, states * 256), np.searchsorted(arcs, states * 256 + 256)

    # Both readings are still alike: one state, and the number of words before those behind it.
    state, number = acceptor.longest[1:], np.zeros(1, np.int64)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    left = right = first = second = np.zeros(0, np.int64)  # readings that differ by one edit
    depth = 0
    while len(state) or len(left):
        begin, end = out(state)
        arc, owner = _expand(begin, end)
        ahead, ahead_number = targets[arc], number[owner] + skips[arc]
        # Readings behind the edit go on with equal letters only, or end together.
        both = final[left] & final[right]
        pairs.append((first[both], second[both]))
        step, of = _expand(*out(left))
        wanted = right[of] * 256 + arcs[step] % 256
        match = np.searchsorted(arcs, wanted)
        alike = arcs[match] == wanted
        step, of, match = step[alike], of[alike], match[alike]
        after = (targets[step], targets[match], first[of] + skips[step], second[of] + skips[match])
        if depth >= GROUP_BYTES:
            # One letter replaced: two arcs of one state.
            other, at = _expand(np.arange(len(arc)) + 1, np.searchsorted(owner, owner, "right"))
            replaced = (ahead[at], ahead[other], ahead_number[at], ahead_number[other])
            # One letter left out: the right reading stays. Of equal letters in a row the last goes.
            gone = (ahead, state[owner], ahead_number, number[owner])
            ends = final[gone[0]] & final[gone[1]]
            pairs.append((gone[2][ends], gone[3][ends]))
            step, of = _expand(*out(gone[0]))
            letter = arcs[step] % 256
            wanted = gone[1][of] * 256 + letter
            match = np.searchsorted(arcs, wanted)
            alike = (arcs[match] == wanted) & (letter != arcs[arc[of]] % 256)
            step, of, match = step[alike], of[alike], match[alike]
            omitted = (targets[step], targets[match], gone[2][of] + skips[step], gone[3][of] + skips[match])
            after = tuple(np.concatenate(parts) for parts in zip(after, replaced, omitted))
        left, right, first, second = after
        state, number = ahead, ahead_number
        depth += 1
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and half: how many words are near, and the commonest of them."""
    for table in complete_groups(batches, "half"):
        keys = table["half"].to_numpy()
        starts, ends = runs(keys)
        size = np.repeat(ends - starts, ends - starts)
        table = table.filter(pa.array(size > 1)).combine_chunks()  # a word alone has no partner
        if not table.num_rows:
            continue
        keys, shorter, leads, n = (table[c].to_numpy(zero_copy_only=False) for c in ("half", "shorter", "leads", "n"))
        starts, ends = runs(keys)
        texts = table["word"].to_pylist()
        words = [w.encode("latin-1") for w in texts]
        a, b = composed_pairs(words, np.repeat(np.arange(len(starts)), ends - starts))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # The half is that of the shorter word; where the first halves agree too, they alone count.
        own = np.minimum(lengths[a], lengths[b]) == shorter[a]
        a, b = a[own], b[own]
        again = np.fromiter((not leads[i] and words[i][:shorter[i] // 2] == words[j][:shorter[i] // 2]
                             for i, j in zip(a, b)), bool, len(a))
        a, b = np.concatenate([a[~again], b[~again]]), np.concatenate([b[~again], a[~again]])
        order = np.lexsort((b, -n[b], a))  # the commonest first, then the smallest
        a, b = a[order], b[order]
        starts, ends = runs(a)
        word, best = a[starts], b[starts]
        yield pa.RecordBatch.from_arrays(
            [pa.array([texts[i] for i in word], pa.string()), pa.array(ends - starts), pa.array(n[best]),
             pa.array([texts[i] for i in best], pa.string())], ["word", "n_near", "near_n", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Return ``word, n_near, near, near_n`` for each of the distinct words that has one an edit away.

    ``near`` is the commonest such word, the smallest of equally common ones.
    """
    length = F.length("word")
    halves = []
    for shorter in (length, length - 1):  # the word is the shorter of a pair, or the longer
        front = F.floor(shorter / 2).cast("int")
        for leads in (True, False):
            half = F.substring("word", F.lit(1), front) if leads else F.right(F.col("word"), shorter - front)
            halves.append(F.struct(F.xxhash64(F.lit(leads), shorter, half).alias("half"),
                                   shorter.alias("shorter"), F.lit(leads).alias("leads")))
    found = (vocabulary.select("word", "n", F.inline(F.array(*halves)))
             .repartition("half").sortWithinPartitions("half", "word")
             .mapInArrow(_near, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def spelling_forms(vocabulary: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Group the spellings of a vocabulary of distinct words (``word, n``).

    Returns ``word, form, root, n, n_near, form_n``. A word's ``form`` is the commonest word
    one edit away, if that occurs at least ``ratio`` (over 1) times as often; otherwise null.
    ``root`` follows the forms to the last, and is the word itself where there is none.
    ``n_near`` counts the words one edit away.
    """
    words = vocabulary.select("word", "n").checkpoint()
    joined = words.join(near_words(words), "word", "left")
    common = F.col("near_n") >= ratio * F.col("n")
    forms = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"),
                          F.when(common, F.col("near_n")).alias("form_n")).checkpoint()
    # Each round doubles how far the roots reach, and forms grow ever more common, so few are needed.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        reached = roots.join(ahead, roots["root"] == ahead["at"], "left").checkpoint()
        roots = reached.select("word", F.coalesce("next", "root").alias("root"))
        if reached.where("next IS NOT NULL").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants in the whole ``documents`` table, one word in 97 misspelt on purpose."""
    return spelling_forms(count_words(read_table(spark, base_dir, "documents"), noise=97))
