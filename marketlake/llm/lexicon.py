"""BPE encoding by a word lexicon: frequent words are looked up, all others are merged.

The lexicon is a minimal acyclic automaton over the bytes of the most frequent words.
Words with equal endings share their states. Each arc carries how many words sort before
those behind it, so the arcs on a word's path add up to its number, which finds its ids.
Tasks map the automaton into memory from a file and walk it for many words at once.
"""

from __future__ import annotations

import io
import json
import os
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches
from marketlake.tables import read_table

LEXICON_WORDS = 65_536


def _words(text: str | None) -> list[str]:
    """The parts of a text between spaces and line breaks, which no token ever spans."""
    return [w for w in (text or "").replace("\n", " ").split(" ") if w]


class Automaton:
    """A set of words with their ids, as arrays that can be mapped into memory."""

    FIELDS = ("arcs", "targets", "skips", "final", "starts", "ids", "longest")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Automaton:
        """Compile words and their ids, merging states that accept the same endings."""
        words = sorted(entries)
        registered: dict[tuple, int] = {}
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

        def freeze(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in registered:
                registered[key] = len(states)
                states.append(key)
            return registered[key]

        path: list[list] = [[False, []]]  # open states along the last word: final, arcs
        last = b""
        for word in words:
            common = len(os.path.commonprefix([last, word]))
            while len(path) - 1 > common:
                node = path.pop()
                path[-1][1].append((last[len(path) - 1], freeze(node)))
            path += [[False, []] for _ in range(len(word) - common)]
            path[-1][0] = True
            last = word
        while len(path) > 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(node)))
        root = freeze(path[0])
        behind = []  # words accepted from each state; targets are registered before sources
        arcs = []
        for state, (final, out) in enumerate(states):
            total = int(final)
            for byte, target in out:
                arcs.append((state * 256 + byte, target, total))
                total += behind[target]
            behind.append(total)
        table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
        lists = [entries[w] for w in words]
        return cls({
            "arcs": np.append(table[:, 0], np.iinfo(np.int64).max), "targets": table[:, 1],
            "skips": table[:, 2], "final": np.array([s[0] for s in states]),
            "starts": np.cumsum([0, *map(len, lists)]),
            "ids": np.array([i for x in lists for i in x], "<u4"),
            "longest": np.array([max(map(len, words), default=0), root]),
        })

    def to_bytes(self) -> list[bytes]:
        """Each array as the content of a .npy file."""
        found = []
        for name in self.FIELDS:
            np.save(buffer := io.BytesIO(), getattr(self, name))
            found.append(buffer.getvalue())
        return found

    @classmethod
    def mapped(cls, contents: list[bytes]) -> Automaton:
        """Map the arrays from files in the task's own temporary folder.

        The files are unlinked at once; the mappings stay valid until they are released.
        """
        arrays = {}
        for name, content in zip(cls.FIELDS, contents):
            with tempfile.NamedTemporaryFile(suffix=".npy") as file:
                file.write(content)
                file.flush()
                arrays[name] = np.load(file.name, mmap_mode="r")
        return cls(arrays)

    def lookup(self, words: list[bytes]) -> Iterator[bytes | None]:
        """The ids of each word as little-endian 32-bit integers, or None if it is unknown."""
        longest, root = (int(x) for x in self.longest)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        number = np.zeros(len(words), np.int64)
        state = np.where(lengths <= longest, root, -1)
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        for at in range(longest):
            live = np.flatnonzero((state >= 0) & (lengths > at))
            if not len(live):
                break
            wanted = state[live] * 256 + text[starts[live] + at]
            arc = np.searchsorted(self.arcs, wanted)
            found = self.arcs[arc] == wanted
            state[live[~found]] = -1
            live, arc = live[found], arc[found]
            number[live] += self.skips[arc]
            state[live] = self.targets[arc]
        known = (state >= 0) & self.final[state]
        ids = self.ids.tobytes()
        for ok, start, end in zip(known, self.starts[number * known],
                                  self.starts[number * known + 1]):
            yield ids[4 * start:4 * end] if ok else None


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts so far, handed on before they fill the task's memory."""
    counts: Counter[str] = Counter()

    def drain():
        words = list(counts)
        for i in range(0, len(words), 100_000):
            part = words[i:i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), pa.array([counts[w] for w in part], pa.int64())],
                ["word", "n"])
        counts.clear()

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(_words(text))
        if len(counts) > 1_000_000:
            yield from drain()
    yield from drain()


def _tokenizer(path: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_lexicon(docs: DataFrame, tokenizer: str, size: int = LEXICON_WORDS,
                  text_column: str = "text") -> Automaton:
    """Compile the most frequent words of all ``docs``, at most ``size``, with their ids.

    Only words that occur three times or more are worth an entry. The lowest count that
    still fits is read off a histogram of the counts' logarithms, so the driver never gets
    more than ``size`` words.
    """
    bound_batches(docs.sparkSession)
    counts = (docs.select(F.col(text_column).cast("string").alias("text"))
              .mapInArrow(_count_words, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where("n >= 3")
              .withColumn("level", F.floor(F.log("n") * 50)).checkpoint())
    least, total = None, 0
    for level, words in counts.groupBy("level").agg(F.count("*")).orderBy(F.desc("level")).collect():
        total += words
        if total > size:
            break
        least = level
    words = [] if least is None else [r[0] for r in counts.where(F.col("level") >= least).select("word").collect()]
    found = _tokenizer(tokenizer).encode_batch_fast(words, add_special_tokens=False)
    return Automaton.build({w.encode(): f.ids for w, f in zip(words, found)})


class WordMerger:
    """Merge the bytes of unseen words exactly as the tokenizer file's merge rules do.

    Letters up to U+024F have one composed form, so lower case is all the normalization
    that words of such letters need; the tokenizers library itself encodes all others.
    A zero byte stands for the end of a word, a line break separates the texts.
    """

    PLAIN = regex.compile("[\x21-\x7e\xa1-\u024f]+")
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    END = "</w>"

    def __init__(self, path: str):
        self._tokenizer = _tokenizer(path)
        model = json.loads(self._tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        to_byte = {c: bytes([b]) for b, c in _byte_names().items()}

        def raw(token: str) -> bytes:
            ended = token.endswith(self.END)
            return b"".join(map(to_byte.get, token[:-len(self.END)] if ended else token)) + b"\0" * ended

        singles = [c for c in to_byte if c in vocabulary]
        pairs = [a + b for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        order = [*singles, *(c + self.END for c in singles), *pairs]
        ranks = {raw(token): rank for rank, token in reversed(list(enumerate(order)))}
        self._ids = np.zeros(len(order), "<u4")
        for token, rank in ((t, ranks[raw(t)]) for t in order):
            self._ids[rank] = vocabulary[token]
        self._line = ranks[b"\n"]
        self._merges = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", special_tokens={},
                                         mergeable_ranks=ranks)

    def ids(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        plain = [w for w in words if self.PLAIN.fullmatch(w) and "<|" not in w]
        rest = list(set(words) - set(plain))
        found = {}
        if plain:
            marked = self.PIECES.sub(r"\g<0>\x00", "\n".join(plain).lower())
            ranks = self._merges.encode_to_numpy(marked)
            ends = np.flatnonzero(ranks == self._line)
            ids = self._ids[ranks].tobytes()
            bounds = zip([0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(ids)])
            found = {w: ids[start:end] for w, (start, end) in zip(plain, bounds)}
        for i in range(0, len(rest), 10_000):
            part = rest[i:i + 10_000]
            for w, f in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                found[w] = np.array(f.ids, "<u4").tobytes()
        return found


def _byte_names() -> dict[int, str]:
    """The character that byte-level tokenizers write for each byte.

    Printable Latin-1 characters stand for themselves, the others for U+0100 and up.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class LexiconEncoder:
    """Encode whole texts: known words through the automaton, unseen ones by exact merges."""

    def __init__(self, lexicon: Automaton, tokenizer: str, most_words: int = 500_000):
        self._lexicon = lexicon
        self._merger = WordMerger(tokenizer)
        self._most_words = most_words
        self._known: dict[str, bytes] = {}
        vocabulary = _tokenizer(tokenizer).get_vocab(with_added_tokens=True)
        self._tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._tokens[i] = token.encode()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [_words(text) for text in texts]
        if len(self._known) > self._most_words:
            self._known.clear()
        new = list(set().union(*cut) - self._known.keys())
        found = dict(zip(new, self._lexicon.lookup([w.encode() for w in new])))
        found |= self._merger.ids([w for w, ids in found.items() if ids is None])
        self._known |= found
        for words in cut:
            yield b"".join(map(self._known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The tokens of ``ids`` in UTF-8, joined by spaces as a tokenizer without decoder does."""
        return b" ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer: str, lexicon: Automaton | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, ids, decoded`` for every row of ``docs``.

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit integers, equal to
    those of the tokenizers library without special tokens added; ``decoded`` is their
    decoded text. ``tokenizer`` is the path of a word-level BPE file (white space dropped)
    that every executor can read. Null texts count as empty and have no ids.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    lexicon = lexicon or build_lexicon(docs, tokenizer, text_column=text_column)
    shared = spark.sparkContext.broadcast(lexicon.to_bytes())  # bounded by the lexicon's size

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LexiconEncoder(Automaton.mapped(shared.value), tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 250):
                part = batch.slice(i, 250)
                ids = list(encoder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()),
                     pa.array([encoder.decode(x) for x in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary, decoded binary"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, encoded and decoded again."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (encode_documents(read_table(spark, base_dir, "documents"), tokenizer)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
