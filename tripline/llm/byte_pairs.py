"""Byte-pair encoding that encodes content shared by many documents once.

A rolling hash cuts texts into chunks at places that depend on nearby bytes alone, so copies and
near copies fall into mostly the same chunks. Documents are brought together by their smallest chunk
hash, as copies share it; each task then encodes a distinct chunk once and keeps its tokens. Tokens
near a cut may be wrong, as the encoder didn't see past it: the words around every cut are encoded
again, with more words on either side until both ends agree with the chunks' own tokens.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.tables import read_table

# How the vocabulary's texts are split into words before pairs are merged.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The pattern fails on very long runs of white space, which are taken apart from the rest.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")
END_OF_TEXT = "<|endoftext|>"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# A chunk has this many bytes on average, and at least so many gaps between words.
CHUNK_BITS = 10
FEWEST_GAPS = 8
# Bytes of chunk texts whose tokens a Python worker keeps.
KEPT_BYTES = 16 << 20
_HASHED_AT_ONCE = 1 << 20
_WINDOW = 16
_GEAR = np.random.default_rng(1).integers(0, 1 << 16, 256, dtype=np.uint16)


def _rolling_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the hash of the last 16 bytes has its top bits clear."""
    found = []
    for start in range(0, len(data), _HASHED_AT_ONCE):
        before = min(start, _WINDOW - 1)
        hashes = _GEAR[data[start - before:start + _HASHED_AT_ONCE]]
        for shift in (1, 2, 4, 8):
            older = hashes[:-shift] << np.uint16(shift)
            hashes[shift:] += older
        found.append(np.flatnonzero(hashes[before:] < 1 << _WINDOW - CHUNK_BITS) + start + 1)
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _gaps(data: np.ndarray) -> np.ndarray:
    """Single spaces between printable ASCII characters. Words never reach over one, whatever
    stands before or after, so a text can be encoded from gap to gap."""
    solid = (data > 0x20) & (data < 0x7F)
    return np.flatnonzero((data[1:-1] == 0x20) & solid[:-2] & solid[2:]) + 1


def chunk_cuts(text: bytes) -> tuple[list[int], np.ndarray]:
    """Where ``text`` is cut, and the gaps between its words.

    Every chunk keeps ``FEWEST_GAPS`` gaps, so each cut has enough of them on either side; a text
    without spaces stays whole.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    gaps, cuts, taken = _gaps(data), [], 0
    candidates = _rolling_cuts(data)
    candidates = candidates[candidates < len(data)]
    candidates = candidates[data[candidates] & 0xC0 != 0x80]
    for cut, gap in zip(candidates.tolist(), np.searchsorted(gaps, candidates).tolist()):
        if gap - taken >= FEWEST_GAPS and len(gaps) - gap >= FEWEST_GAPS:
            cuts.append(cut)
            taken = gap
    return cuts, gaps


def content_key(text: bytes) -> int:
    """The smallest hash of a text's chunks; equal for copies and for most near copies."""
    cuts, _ = chunk_cuts(text)
    return min(xxhash.xxh64_intdigest(text[start:end]) >> 1
               for start, end in zip([0, *cuts], [*cuts, len(text)]))


class Tokenizer:
    """A byte-pair vocabulary with a store of encoded chunks."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("byte-pairs", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary,
                                           special_tokens={END_OF_TEXT: len(vocabulary)})
        self._bytes = [b""] * (len(vocabulary) + 1)
        for token, rank in vocabulary.items():
            self._bytes[rank] = token
        self._bytes[-1] = END_OF_TEXT.encode()
        self._lengths = np.array([len(token) for token in self._bytes])
        self._chunks: dict[bytes, np.ndarray] = {}
        self._kept = 0
        self.encoded_bytes = 0

    def encode_plainly(self, text: bytes) -> np.ndarray:
        self.encoded_bytes += len(text)
        source, parts, start = text.decode("utf-8", "replace"), [], 0
        if len(text) >= 10_000:
            for run in LONG_SPACE.finditer(source):
                # White space is one word, but for its last character where another word follows.
                end = run.end() - (run.end() < len(source))
                parts += (self._encode_words(source[start:run.start()]),
                          np.array(self._encoding._encode_single_piece(source[run.start():end]), dtype=np.int32))
                start = end
        rest = self._encode_words(source[start:])
        return np.concatenate([*parts, rest]) if parts else rest

    def _encode_words(self, text: str) -> np.ndarray:
        special = "all" if END_OF_TEXT in text else set()
        return self._encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=()).astype(np.int32)

    def _chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a chunk and where each ends, from the store if it was seen before."""
        tokens = self._chunks.get(text)
        if tokens is None:
            tokens = self.encode_plainly(text)
            if self._kept + len(text) > KEPT_BYTES:
                self._chunks.clear()
                self._kept = 0
            self._chunks[text] = tokens
            self._kept += len(text)
        return tokens, np.cumsum(self._lengths[tokens])

    def encode(self, text: bytes) -> np.ndarray:
        """Tokens of a UTF-8 text, exactly those that encoding it in one piece gives."""
        cuts, gaps = chunk_cuts(text)
        tokens, ends = self._chunk(text[:cuts[0]] if cuts else text)
        parts, start, first = [], 0, 0
        for cut, until in zip(cuts, [*cuts[1:], len(text)]):
            next_tokens, next_ends = self._chunk(text[cut:until])
            middle, words = int(np.searchsorted(gaps, cut)), 2
            while True:
                # Both ends lie on gaps within the two chunks, outside what earlier joins replaced.
                edges = gaps[[middle - words, middle - words + 1, middle + words - 2, middle + words - 1]]
                joined = self.encode_plainly(text[edges[0]:edges[3]])
                a, b = np.searchsorted(ends, edges[:2] - start, side="right")
                c, d = np.searchsorted(next_ends, edges[2:] - cut, side="right")
                if (np.array_equal(joined[:b - a], tokens[a:b])
                        and np.array_equal(joined[len(joined) - (d - c):], next_tokens[c:d])):
                    break
                if 2 * words > FEWEST_GAPS // 2:
                    return self.encode_plainly(text)
                words *= 2
            parts += tokens[first:a], joined
            tokens, ends, start, first = next_tokens, next_ends, cut, d
        return np.concatenate([*parts, tokens[first:]])

    def decode(self, tokens: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)).read_bytes()


def together_by_content(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows, with documents that share their smallest chunk hash in the same tasks.

    Partitions that many copies make too large are split, and small ones are merged.
    """

    @F.arrow_udf("long")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([content_key(text.as_py() or b"") for text in texts], pa.int64())

    name = "_content_key"
    while name in documents.columns:
        name = "_" + name
    return (documents.withColumn(name, keys(F.col(text_column).cast("binary")))
            .hint("rebalance", F.col(name)).drop(name))


def _on_workers(vocabulary: bytes) -> Broadcast[bytes]:
    """The rank file's content (about a megabyte), sent to each executor once instead of with every task."""
    return SparkSession.active().sparkContext.broadcast(vocabulary)


def _all_encoded(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    tokens = [tokenizer.encode(text.as_py() or b"") for text in texts]
    offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*tokens, np.zeros(0, np.int32)])))


def _all_decoded(tokenizer: Tokenizer, rows: pa.ListArray) -> pa.Array:
    tokens, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0))
    texts = [tokenizer.decode(part.tolist()) for part in np.split(tokens, ends)[:len(rows)]]
    return pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))


def _as_bytes(text: Column | str) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def encoded(text: Column | str, vocabulary: bytes) -> Column:
    """Token IDs of a text column; NULL counts as empty and gives an empty array."""
    ranks = _on_workers(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _all_encoded(_tokenizer(ranks.value), texts)

    # Left deterministic, Spark would merge this into each later use of the tokens and encode anew.
    return encode.asNondeterministic()(_as_bytes(text))


def decoded(tokens: Column | str, vocabulary: bytes) -> Column:
    """Text of a column of token IDs; NULL stays NULL."""
    ranks = _on_workers(vocabulary)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _all_decoded(_tokenizer(ranks.value), rows)

    return decode(tokens)


def encoded_and_decoded(text: Column | str, vocabulary: bytes) -> Column:
    """Struct of ``tokens`` and the text ``decoded`` from them; NULL counts as empty.

    One Python worker does both for a task, where ``decoded(encoded(...))`` keeps two.
    """
    ranks = _on_workers(vocabulary)

    @F.arrow_udf("struct<tokens:array<int>,decoded:string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(ranks.value)
        tokens = _all_encoded(tokenizer, texts)
        return pa.StructArray.from_arrays([tokens, _all_decoded(tokenizer, tokens)], ["tokens", "decoded"])

    return round_trip.asNondeterministic()(_as_bytes(text))


def encode_documents(documents: DataFrame, vocabulary: bytes, text_column: str = "text") -> DataFrame:
    """``documents`` with their token IDs in ``tokens``, encoded next to documents like them."""
    return together_by_content(documents, text_column).withColumn("tokens", encoded(text_column, vocabulary))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token IDs and of the text decoded from them."""
    vocabulary = read_vocabulary()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = together_by_content(documents).select(
        "doc_id", encoded_and_decoded("text", vocabulary).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
