"""Byte-pair encoding of texts by walking a trie of their distinct words.

Each task gathers the distinct words of a slice of texts, sorts them, which visits their trie
depth first, and keeps for every prefix on the path the last token of its encoding.  A prefix
ends in the one vocabulary token that may follow the last token of the rest (two tokens may
stand side by side when encoding their joined text gives them back), so what words share is
encoded once.  Ids equal those of the ``tokenizers`` library for word-end BPE vocabularies.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_CHARS = 2_000_000
CACHED_WORDS = 250_000
CACHED_PAIRS = 500_000
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_chars() -> dict[int, str]:
    """Printable stand-ins for all 256 bytes, as byte-level vocabularies write them."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTrieEncoder:
    """Encodes and decodes with the vocabulary, merges, pattern and special tokens of a file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.ids)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.chars = _byte_chars()
        self.table = str.maketrans({chr(b): c for b, c in self.chars.items()})
        self.beside: dict[tuple[str, str], bool] = {}
        self.space = regex.compile(r"\s+")
        self.encoded: dict[str, bytes] = {}
        self.known = {t: array("I", [i]).tobytes() for t, i in self.special.items()}

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain BPE: join the pair of lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def may_follow(self, left: str, right: str) -> bool:
        """Whether encoding the text of both tokens gives exactly these two."""
        if (known := self.beside.get((left, right))) is None:
            if len(self.beside) > CACHED_PAIRS:
                self.beside.clear()
            body = right.removesuffix(self.end)
            tail = [*body[:-1], body[-1] + right[len(body):]]
            known = self.beside[left, right] = self.merged([*left, *tail]) == [left, right]
        return known

    def last_token(self, word: str, upto: int, path: list[str], end: str) -> str:
        """The last token of the encoding of ``word[:upto]``, given those of shorter prefixes."""
        ids, beside = self.ids, self.beside
        for start in range(max(0, upto - self.longest), upto):
            token = word[start:upto] + end
            if token in ids:
                if not start:
                    return token
                known = beside.get((path[start], token))
                if known or known is None and self.may_follow(path[start], token):
                    return token
        raise ValueError(f"no token ends {word[:upto]!r}")

    def add(self, words: set[str]) -> None:
        """Encode new words in trie order and remember them."""
        spelled = sorted((w.encode("utf-8").decode("latin-1").translate(self.table), w) for w in words)
        path, before = [""], ""
        for word, original in spelled:
            shared = len(os.path.commonprefix([before, word]))
            del path[min(shared, len(word) - 1) + 1:]
            for upto in range(len(path), len(word)):
                path.append(self.last_token(word, upto, path, ""))
            token = self.last_token(word, len(word), path, self.end)
            ids, at = [self.ids[token]], len(word) - len(token) + len(self.end)
            while at:
                ids.append(self.ids[path[at]])
                at -= len(path[at])
            self.encoded[original] = array("I", ids[::-1]).tobytes()
            before = word

    def runs(self, text: str) -> list[str]:
        """Runs between white space, which words never cross; special tokens stand alone."""
        if self.cut and "<" in text:
            parts = self.cut.split(text)
            if len(parts) > 1:
                return [r for i, part in enumerate(parts) for r in ([part] if i % 2 else self.runs(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return (self.space.split if _SEPARATORS.search(text) else str.split)(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        cut = [self.runs(t) for t in texts]
        new = set().union(*cut) - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {t: array("I", [i]).tobytes() for t, i in self.special.items()}
            new = set().union(*cut) - self.known.keys()
        words = {run: self.words.findall(run) for run in new}
        if len(self.encoded) > CACHED_WORDS:
            self.encoded = {}
        self.add(set().union(*words.values()) - self.encoded.keys())
        self.known |= {run: b"".join(map(self.encoded.__getitem__, parts)) for run, parts in words.items()}
        return [b"".join(map(self.known.__getitem__, runs)) for runs in cut]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordTrieEncoder:
    return WordTrieEncoder(definition)


def _slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text) > most:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file (fixed size), shipped to tasks with the code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _appended(df: DataFrame, source: str, name: str, kind: str, of_texts) -> DataFrame:
    """``df`` with column ``name`` made from column ``source``, in Arrow batches."""
    if name in df.columns:
        df = df.drop(name)
    at = df.columns.index(source)
    arrow = pa.large_binary() if kind == "binary" else pa.large_string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that served other jobs before may still hold their memory.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            start = 0
            values = batch.column(at).to_pylist()
            for made in of_texts(values):
                part = batch.slice(start, len(made))
                start += len(made)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, arrow).cast(pa.binary() if kind == "binary" else pa.string())], [*part.schema.names, name])

    return df.mapInArrow(run, df.select("*", F.lit(None).cast(kind).alias(name)).schema)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of its texts, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  All columns and rows are kept; an existing column named
    ``ids`` is replaced.  Special tokens' strings in a text become their ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(values):
        encoder = _encoder(definition.value)
        for part in _slices([v or "" for v in values]):
            yield encoder.encode(part)

    return _appended(docs, text, ids, "binary", run)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of packed token ids; no or null ids give an empty text."""
    definition = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(values):
        encoder = _encoder(definition.value)
        for start in range(0, len(values), 500):
            yield [encoder.decode(v or b"") for v in values[start:start + 500]]

    return _appended(df, ids, text, "string", run)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, path).select("doc_id", "token_ids"), path)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
