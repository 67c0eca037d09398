"""Encoding and decoding against the tokenizers library."""

import random

import numpy as np
from tokenizers import Tokenizer

from plyframe.llm import text_encoding
from plyframe.llm.tables import tokenizer_file
from plyframe.llm.text_encoding import WordEncoder, decode_ids, encode_texts

PARTS = [" ", "  ", "\n", "'s", "'re", "'", "é", "é", "Ñ", "漢字", "123", "a", "the", "!!",
         "\t", "<|endoftext|>", "<|", "\U0001f600", "x'd", "A", "\0", "\x1c", "\x85", "tion", "ing", "Σ", "İ"]


def texts():
    rng = random.Random(1)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(800)]
    runs = ["".join(rng.choices("abcdehinorst", k=rng.randint(1, 30))) for _ in range(3000)]
    return [*mixed, *runs, None, "", "a" * 3000, " " * 999, "the thing " * 6000]


def test_ids_and_decoded_texts_equal_the_library(spark):
    path, rows = tokenizer_file("word_bpe_49k.json"), list(enumerate(texts()))
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"])
           for r in decode_ids(encode_texts(docs, path), path).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0


def test_every_token_of_the_vocabulary(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    tokens = [t.replace("</w>", "") for t in library.get_vocab()]
    want = [e.ids for e in library.encode_batch(tokens, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(path).encode(tokens)] == want


def test_a_piece_is_encoded_once(monkeypatch):
    encoder, seen = WordEncoder(tokenizer_file("word_bpe_49k.json")), []
    walk = encoder.encode_pieces

    def watched(pieces):
        seen.extend(pieces)
        return walk(pieces)

    monkeypatch.setattr(encoder, "encode_pieces", watched)
    for text in ["then señor", "Then, Señor!", "(then) «señor» 2then2"]:
        encoder.encode([text])
    assert len(seen) == len(set(seen)) == 9


def test_a_full_memory_changes_no_ids(monkeypatch):
    monkeypatch.setattr(text_encoding, "REMEMBERED", 40)
    path = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for text in filter(None, texts()[:800]):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_latin_character():
    path = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for c in map(chr, range(0x260)):
        text = f"a{c}B{c}{c}1{c}!{c}'S"
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
