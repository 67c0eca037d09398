"""Token counts and packing against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from plyframe.llm.packing import pack_documents
from plyframe.llm.tables import tokenizer_file
from plyframe.llm.token_counts import token_counts

PARTS = [" ", "  ", "\n", "'s", "'re", "'r", "'ll", "'", "é", "Ñ", "漢字", "123", "a", "the", "!!", "\t",
         "<|endoftext|>", "😀", "x'd", "A", "\0", "\x1c", "tion", "ing"]


def texts():
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(800)] + [
        None, "", "a" * 5000, " " * 999, "the thing " * 6000]


def test_counts_equal_the_library(spark):
    path, rows = tokenizer_file("byte_bpe_50k.json"), list(enumerate(texts()))
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in rows}
    assert token_counts(docs.limit(0), path).count() == 0


def test_pieces_cover_every_id_once_and_fill_windows(spark):
    path, rows = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), list(enumerate(texts()))
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.coalesce(1), path).collect():
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for window in windows.values():
        ends = np.cumsum([n for _, n in sorted(window)])
        assert [o for o, _ in sorted(window)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(docs.limit(0), path).count() == 0
