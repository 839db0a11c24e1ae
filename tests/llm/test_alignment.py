"""Token alignment against a brute-force version that compares all tokens of a text.

All texts here are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from replyclock.llm import alignment

SCHEMA = "doc_id long, text string, groups string, extra int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    signs = ["a", "B", "der ", "  ", "\n", "é", "ß", "日本", "🙂", "'s", "12", "!?", "\t", " ", "<|endoftext|>", "<s>", " the", "ing", "ﬁ"]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "The cat sat.", "The cat sat.", "mark ▁ here", "no" * 3000, *made]


def brute_force(texts):
    """Rows as `align_tokenizers` gives them, from every pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    rows, corpus = [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            a = b = []
        ranges = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            ranges.append(own)
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        cuts = sorted({e for *_, e in ranges[0]} & {f for *_, f in ranges[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= cut) for side in ranges))
            low = cut
        corpus.update(links)
        rows.append((len(a), len(b), len(cuts), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "", links))
    most = Counter()
    for (_, j), n in corpus.items():
        most[j] = max(most[j], n)
    return [(*row, sum(corpus[x] == most[x[1]] for x in links), sum(corpus[x] for x in links)) for *row, links in rows]


@pytest.mark.parametrize("frequent", [1 << 17, 50, 1])
def test_alignment_equals_brute_force(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # few pairs are then looked up, the others joined
    documents = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokenizers(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    rows = {r.doc_id or 0: tuple(r)[1:] for r in found}
    assert len(found) == len(texts)
    assert [rows[i] for i in range(len(texts))] == brute_force(texts)


def test_no_documents_have_no_alignment(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], SCHEMA)
    assert alignment.align_tokenizers(none, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
