"""Results over whole tables, against plain recounts of every row."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from marketlake.llm import lexicon, personal_data, simhash
from marketlake.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in kinds.items()
            for m in re.finditer(pattern, text) if valid(m)]


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    """The texts of each id; odd tables repeat ids and hold nulls."""
    found: dict = {}
    for r in read_table(spark, folder, "documents").collect():
        found.setdefault(r.doc_id, []).append(r.text or "")
    return found


def test_personal_data_of_every_document(spark, folder, texts):
    found: dict = {}
    for r in personal_data.document_personal_data(spark, folder).collect():
        found.setdefault(r.doc_id, []).append((r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256))

    def want(text):
        spans = plain_spans(text)
        return (*(sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")),
                digest(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()))

    assert {i: sorted(rows) for i, rows in found.items()} == {i: sorted(map(want, t)) for i, t in texts.items()}
    assert all(any(row[k] for rows in found.values() for row in rows) for k in range(4))


def test_encoding_of_every_document(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.no_truncation()
    plain.no_padding()
    found: dict = {}
    for r in lexicon.encoded_documents(spark, folder).collect():
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_sha256, r.decoded_sha256))

    def want(text):
        ids = plain.encode(text, add_special_tokens=False).ids
        return (len(ids), digest(np.array(ids, "<u4").tobytes()),
                digest(plain.decode(ids, skip_special_tokens=False).encode()))

    assert {i: sorted(rows) for i, rows in found.items()} == {i: sorted(map(want, t)) for i, t in texts.items()}


def test_fingerprint_of_every_document(spark, folder, texts):
    def want(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return "%016x" % sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.document_fingerprints(spark, folder).select("doc_id", "fingerprint").collect()
    assert {r.doc_id for r in found} == set(texts)
    assert all(r.fingerprint in map(want, texts[r.doc_id]) for r in found)
