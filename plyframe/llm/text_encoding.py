"""Encoding texts to token ids by byte-pair encoding, and decoding them again.

For vocabularies that mark the end of a word, whose tokens therefore never span two
words. Words are cut into pieces, such as runs of letters or signs, and a piece is encoded
once, when a task first meets it. All new pieces of a batch form a trie, which is walked
depth first. Each node holds the last token of the encoding of its prefix, and that follows
from its ancestors: exactly one vocabulary token ends at the node and may stand next to the
last token of the prefix before it. So a prefix that many pieces share is encoded once,
whatever follows it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plyframe.llm.bpe_transducer import byte_symbols
from plyframe.llm.tables import read_columns, tokenizer_file
from plyframe.llm.words import batches

#: Words, pieces of words, and pairs of tokens, that a process remembers of each.
REMEMBERED = 250_000
#: Words and pieces that it keeps from one task to the next, which may do something else.
KEPT = 50_000

_BASE = -1            # what a symbol that no merge has made counts as
_NEVER = 1 << 60      # priority of a merge that the vocabulary lacks
_UNICODE_WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Words of Latin letters, signs and numbers need no normalizing but lower case, unless that leads beyond these characters.
_LATIN = [chr(c) for c in range(0x250) if max(chr(c).lower()) < "\u0250"]
_BEYOND_LATIN = re.compile("[^" + re.escape("".join(_LATIN)) + "]")
_LETTERS = "".join(filter(str.isalpha, _LATIN))
_NUMBERS = "".join(filter(str.isnumeric, _LATIN))


def split_text(text: str) -> list[str]:
    """The text's words: runs without Unicode white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
        return _UNICODE_WORD.findall(text)
    return text.split()


def _trim(memory: dict, size: int) -> None:
    """Keep the ``size`` entries that were met first: by and large, those are the most frequent."""
    kept = list(islice(memory.items(), size))
    memory.clear()
    memory.update(kept)


class WordEncoder(dict):
    """Token ids of words under the vocabulary file at ``path``, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)()")
        self.ids: dict[str, int] = stored["model"]["vocab"]
        self.end: str = stored["model"]["end_of_word_suffix"]
        self.longest = max(map(len, self.ids))
        self.priority: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: the priority and parts of its merge
        for order, merge in enumerate(stored["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.priority[pair] = order
            self.made.setdefault(self.ids[left + right], (order, *pair))
        self.apart: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        rule = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for known, symbols in [(r"\p{L}", _LETTERS), (r"\p{N}", _NUMBERS), (r"\s", "")]:  # no word holds white space
            rule = rule.replace(known, symbols)
        self.cut_latin = re.compile(rule).findall
        self.symbols = {b: c for c, b in byte_symbols().items()}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding leaves these two tokens side by side.

        Both are taken apart at their border, the latest merge first. They stay apart
        unless a merge across the border would have come before the merge just undone.
        """
        undone = _NEVER
        while True:
            if self.priority.get((left, right), _NEVER) < undone:
                return False
            of_left = self.made.get(left, (_BASE, 0, 0))
            of_right = self.made.get(right, (_BASE, 0, 0))
            if of_left[0] == of_right[0] == _BASE:
                return True
            if of_left[0] > of_right[0]:
                undone, left = of_left[0], of_left[2]
            else:  # of equal merges, the right one came later
                undone, right = of_right[0] + 1, of_right[1]

    def _fits(self, pair: tuple[int, int]) -> bool:
        fits = self.apart.get(pair)
        if fits is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            fits = self.apart[pair] = self._stay_apart(*pair)
        return fits

    def encode_pieces(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of distinct pieces (in the vocabulary's own symbols), by one walk of their trie.

        Sorted pieces are the trie's leaves in the order of the walk: from one to the next it goes
        back to the prefix that both share.
        """
        last, starts = [_BASE], [0]  # per prefix: its last token, and where that starts
        token_of, known, fits = self.ids.get, self.apart.get, self._fits
        before = ""
        for piece in sorted(pieces):
            size = len(piece)
            shared = 0
            for one, other in zip(before, piece[:-1]):  # a word's last symbol is a symbol of its own
                if one != other:
                    break
                shared += 1
            before = piece[:-1]
            del last[shared + 1:], starts[shared + 1:]
            start = starts[shared]
            for end in range(shared + 1, size + 1):
                prefix = piece[:end] if end < size else piece + self.end
                token = token_of(prefix[start:])  # often the last token has grown by one symbol
                if token is None or start and not known((last[start], token)):
                    for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                        token = token_of(prefix[start:])
                        if token is not None and (not start or fits((last[start], token))):
                            break
                    else:
                        raise ValueError(f"no token of the vocabulary ends {prefix!r}")
                last.append(token)
                starts.append(start)
            ids = [token]
            while start:
                ids.append(last[start])
                start = starts[start]
            yield piece, array("I", ids[::-1]).tobytes()
            del last[size:], starts[size:]

    def _pieces(self, words: list[str]) -> list[list[str]]:
        """The pieces that the vocabulary's rules cut each word into."""
        out: list[list[str]] = []
        others = []
        for i, word in enumerate(words):
            if word.isascii() or not _BEYOND_LATIN.search(word):
                lowered = word.lower()
                out.append([lowered] if lowered.isalpha() else self.cut_latin(lowered))
            else:
                out.append([])
                others.append(i)
        text = self.normalize(" ".join([words[i] for i in others]))
        ends = np.cumsum([len(w) + 1 for w in text.split(" ")])
        places = [place for _, place in self.cut(text)]
        at = np.searchsorted(ends, [start for start, _ in places], side="right")
        for i, (start, end) in zip(at.tolist(), places, strict=True):
            out[others[i]].append(text[start:end])
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Add the encodings of new words."""
        plain, others = [], []
        for word in words:
            (others if self.specials.search(word) else plain).append(word)
        parts = [[p for p in self.specials.split(word) if p] for word in others]
        plain += {p for held in parts for p in held} - self.special.keys() - set(plain)
        cut = self._pieces(plain) if plain else []
        new = set(chain.from_iterable(cut)) - self.pieces.keys()
        if len(self.pieces) + len(new) > REMEMBERED:
            _trim(self.pieces, REMEMBERED // 2)
            new = set(chain.from_iterable(cut)) - self.pieces.keys()
        shown = {p if p.isascii() and p.isalpha() else p.encode().decode("latin-1").translate(self.symbols): p
                 for p in new}
        self.pieces.update((shown[s], ids) for s, ids in self.encode_pieces(shown))
        of_piece = self.pieces.__getitem__
        self.update(zip(plain, [of_piece(c[0]) if len(c) == 1 else b"".join(map(of_piece, c)) for c in cut],
                        strict=True))
        for word, held in zip(others, parts, strict=True):
            self[word] = b"".join([self.special[p].to_bytes(4, "little") if p in self.special else self[p]
                                   for p in held])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; null counts as empty."""
        words = [split_text(t) if isinstance(t, str) else [] for t in texts]
        new = set(chain.from_iterable(words)) - self.keys()
        if len(self) + len(new) > REMEMBERED:
            _trim(self, REMEMBERED // 2)
            new = set(chain.from_iterable(words)) - self.keys()
        self.learn(new)
        return [b"".join(map(self.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The vocabulary file at ``path``, read once per process."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def token_texts(path: str) -> dict[int, str]:
    """The text of each token of the vocabulary file at ``path``, special tokens included."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    return {i: t for t, i in stored["model"]["vocab"].items()} | {t["id"]: t["content"] for t in stored["added_tokens"]}


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every whole text: its token ids as little-endian unsigned 32-bit numbers.

    One row comes back per row, repeated rows included. A null or empty text has no ids.
    The strings of special tokens inside a text become those tokens.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(vocabulary)
        try:
            for frame in frames:
                texts = frame["text"].tolist()
                for start, stop in batches(texts):
                    yield pd.DataFrame({"key": frame["key"].iloc[start:stop], "ids": encoder.encode(texts[start:stop])})
        finally:
            _trim(encoder, KEPT)
            _trim(encoder.pieces, KEPT)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` with ``decoded``: the texts of its tokens, word ends shown, joined by spaces."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shown = token_texts(vocabulary).__getitem__
        for frame in frames:
            sizes = frame["ids"].map(len).to_numpy()
            for part in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(np.cumsum(sizes) // 4_000_000)) + 1):
                rows = frame.iloc[part]
                yield rows.assign(decoded=[" ".join(map(shown, np.frombuffer(ids, "<u4").tolist()))
                                           for ids in rows["ids"]])

    rows = encoded.select(F.col(key).alias("key"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and checksums of its ids and of the text decoded from them."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    decoded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
