"""Token counts and packed ids against the tokenizer library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsatlas.llm.packing import WordEncoder, binary_pieces, pack_documents
from newsatlas.llm.token_counts import TokenCounter, count_tokens

ODD = ["", " ", "a\x1cb \x85 c\xa0d", "aaaaaaa aaa    aaaa ", "<|endoftext|> hi<|endoftext|>there", "x́ ́y İstanbul ΣΑΣ", "\n\n \t\n x",
       "12 '''s don't I'll", "日本語 🙂🙂​", "a" * 3000, " " * 77 + "b", "ﬁ Ⅷ ²³ ½"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count):
    rng = random.Random(3)
    draw = [lambda: rng.randrange(32, 127), lambda: rng.randrange(1, 0x250), lambda: rng.randrange(0x300, 0x3100), lambda: 32, lambda: 10]
    return ["".join(chr(rng.choice(draw)()) for _ in range(50)) for _ in range(count)]


@pytest.mark.parametrize("name, cls", [("byte_bpe_50k.json", TokenCounter), ("word_bpe_49k.json", WordEncoder)])
def test_same_tokens_as_the_library(name, cls):
    with open(path(name), encoding="utf-8") as file:
        own = cls(file.read())
    texts = ODD + random_texts(500)
    library = [x.ids for x in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]
    if cls is TokenCounter:
        assert own.count(texts) == [len(ids) for ids in library]
    else:
        assert own.encode(texts) == [np.array(ids, "<u4").tobytes() for ids in library]


def test_counts_of_odd_rows(make_documents):
    rows = count_tokens(make_documents(None, "", "one two", "one two"), path("byte_bpe_50k.json")).collect()
    assert [(r.n_bytes, r.n_tokens) for r in sorted(rows)] == [(0, 0), (0, 0), (7, 2), (7, 2)]


def test_binary_pieces():
    assert binary_pieces(13, 8) == [8, 4, 1]
    assert binary_pieces(24, 8) == [8, 8, 8]


def test_pieces_restore_the_documents(make_documents):
    texts = [None, "", "word " * 5000, "Good day, world."]
    pieces = pack_documents(make_documents(*texts), path("word_bpe_49k.json"), size=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert {p.offset for p in pieces} == {0}
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and len(p.ids) == 4 * p.length for p in own)
        assert {p.doc_tokens for p in own} == {len(ids) // 4}
    assert zlib.crc32(b"\x01\x00\x00\x00") == zlib.crc32(bytes(next(p for p in pieces if p.doc_id == 0).ids))


def test_empty_table(make_documents):
    none = make_documents("x").where("false")
    assert pack_documents(none, path("word_bpe_49k.json")).count() == 0
    assert count_tokens(none, path("byte_bpe_50k.json")).count() == 0
