"""Phrases whose words belong together, from exact counts of all word sequences.

Every task counts the sequences in its share of the texts and builds an automaton from them in sorted
order: its arcs carry words, and each state has the number of times that its path occurs. Automata are
cut at common borders, so that each task then unites one range of prefixes from all shares and adds up
their weights. Borders are set by a sample, so a word that starts very many sequences is split over
several ranges; they decide only where the work is done.

A phrase is scored by looking up the counts of its parts, which any range may hold.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.lineage import materialized
from tripline.sources.tables import read_table

LONGEST_PHRASE = 3
FEWEST_OCCURRENCES = 10
PHRASES_PER_LANGUAGE = 2000
UNDETERMINED = "und"

# Words that a task holds before it sends automata on; their numbers must fit into 21 bits.
SHARE_WORDS = 1 << 20
SLICE_BYTES = 1 << 22
# Words of the corpus for each range of prefixes, and documents from which borders are drawn.
RANGE_WORDS = 1 << 21
SAMPLE_ROWS = 2000
SAMPLE_WORDS = 1 << 10

_BREAK = b"\n"
_PHRASE_END = re.compile(rb"[.,;:!?\x0a-\x0d]")
_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_WORD_BITS = 21
_SHIFTS = [_WORD_BITS * place for place in reversed(range(LONGEST_PHRASE))]
_SHARE = "lang string, range int, automaton binary"
_COUNTS = "lang string, words int, phrase binary, occurrences long"


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a line feed wherever no phrase may reach over."""
    return [word for word in text.lower().translate(_BREAKS).replace(_BREAK, b" \n ").split(b" ") if word]


@dataclass
class CountAutomaton:
    """Word sequences with their numbers of occurrences.

    ``alphabet`` is sorted; its first entry is empty and ends paths that are shorter than the longest.
    Level d has one state for each distinct path of d + 1 words, in sorted order: ``arcs[d]`` is the last
    word on the path, ``parents[d]`` the state before it, and ``weights[d]`` how often the path occurs.
    """

    alphabet: list[bytes]
    arcs: list[np.ndarray]
    parents: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def build(cls, alphabet: list[bytes], paths: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From sorted, distinct paths: each adds the states that the path before it didn't have."""
        parents, arcs, sums = [], [], []
        state = np.zeros(len(paths), dtype=np.int64)
        is_new = np.arange(len(paths)) == 0
        for word in paths.T:
            is_new = is_new | np.concatenate([[True], word[1:] != word[:-1]])[:len(word)]
            first = np.flatnonzero(is_new)
            parents.append(state[first])
            arcs.append(word[first])
            sums.append(np.add.reduceat(weights, first) if len(first) else weights)
            state = np.cumsum(is_new) - 1
        return cls(alphabet, arcs, parents, sums)

    def paths(self, level: int) -> np.ndarray:
        """The words on the path to every state of a level, by number."""
        state, words = np.arange(len(self.arcs[level])), []
        for depth in range(level, -1, -1):
            words.append(self.arcs[depth][state])
            state = self.parents[depth][state]
        return np.stack(words[::-1], axis=1)

    def to_bytes(self) -> bytes:
        """Only the last level is stored; the others follow from it."""
        paths = self.paths(LONGEST_PHRASE - 1)
        used, numbers = np.unique(paths, return_inverse=True)
        words = b"\n".join(self.alphabet[word] for word in used.tolist())
        steps = np.diff(_packed(numbers.reshape(paths.shape)), prepend=np.uint64(0))
        head = np.array([len(used), len(paths), len(words)], dtype=np.int64)
        return zlib.compress(b"".join([head.tobytes(), words, steps.tobytes(), self.weights[-1].tobytes()]), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Alphabet, packed paths and weights of a stored automaton."""
        data = zlib.decompress(data)
        _, count, length = np.frombuffer(data, np.int64, 3).tolist()
        start = 24 + length
        return (data[24:start].split(b"\n"), np.cumsum(np.frombuffer(data, np.uint64, count, start), dtype=np.uint64),
                np.frombuffer(data, np.int64, count, start + 8 * count))

    @classmethod
    def union(cls, stored: Iterable[bytes]) -> CountAutomaton:
        """One automaton with the paths of all, their weights added up."""
        parts = [cls.from_bytes(data) for data in stored]
        alphabet = sorted(set().union(*[words for words, _, _ in parts]) | {b""})
        number = {word: i for i, word in enumerate(alphabet)}
        # A range may have more words than fit into packed paths, so they are sorted column by column.
        paths = np.concatenate([np.array([number[word] for word in words])[_unpacked(packed)]
                                for words, packed, _ in parts])
        weights = np.concatenate([weights for _, _, weights in parts])
        order = np.lexsort(paths.T[::-1])
        paths, weights = paths[order], weights[order]
        first = np.flatnonzero(np.concatenate([[True], (paths[1:] != paths[:-1]).any(axis=1)]))
        return cls.build(alphabet, paths[first], np.add.reduceat(weights, first))

    def counts(self, fewest: int) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
        """Number of words, phrases and occurrences of every level, from level 0 for all words together.

        Paths with fewer than ``fewest`` occurrences are left out, except the first and the last of a
        level: the ranges before and after may hold more of those.
        """
        yield 0, [b""], self.weights[0].sum(keepdims=True)
        for level, weights in enumerate(self.weights):
            wanted = weights >= fewest
            wanted[[0, -1]] = True
            wanted &= self.arcs[level] > 0
            paths = self.paths(level)[wanted]
            yield level + 1, [b" ".join(map(self.alphabet.__getitem__, path)) for path in paths.tolist()], weights[wanted]


def _packed(paths: np.ndarray) -> np.ndarray:
    packed = np.zeros(len(paths), dtype=np.uint64)
    for word, shift in zip(paths.T, _SHIFTS):
        packed |= word.astype(np.uint64) << np.uint64(shift)
    return packed


def _unpacked(packed: np.ndarray) -> np.ndarray:
    mask = np.uint64((1 << _WORD_BITS) - 1)
    return np.stack([(packed >> np.uint64(shift) & mask).astype(np.int64) for shift in _SHIFTS], axis=1)


def slices(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about ``SLICE_BYTES``, cut where no phrase reaches over."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        end = _PHRASE_END.search(text, start + SLICE_BYTES)
        if not end:
            break
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


class Share:
    """The words of one language that a task has read and not sent on yet."""

    def __init__(self, borders: list[tuple[bytes, ...]]):
        self.borders = borders
        self.words: list[bytes] = []

    def add(self, text: bytes) -> None:
        self.words += words_and_breaks(text)
        self.words.append(_BREAK)

    def automata(self) -> Iterator[tuple[int, bytes]]:
        """Automata of all words so far, one for each range of prefixes; starts anew."""
        words, self.words = self.words, []
        for start in range(0, len(words), SHARE_WORDS):
            # Sequences that start before the cut still see the words after it.
            yield from self._automata(words[start:start + SHARE_WORDS + LONGEST_PHRASE - 1],
                                      min(SHARE_WORDS, len(words) - start))

    def _automata(self, words: list[bytes], starts: int) -> Iterator[tuple[int, bytes]]:
        alphabet = sorted(set(words) - {_BREAK})
        number = {word: i for i, word in enumerate(alphabet, start=1)} | {_BREAK: 0}
        alphabet.insert(0, b"")
        stream = np.zeros(len(words) + LONGEST_PHRASE, dtype=np.int64)
        stream[:len(words)] = list(map(number.__getitem__, words))
        paths = np.stack([stream[place:place + starts] for place in range(LONGEST_PHRASE)], axis=1)
        for place in range(1, LONGEST_PHRASE):
            paths[paths[:, place - 1] == 0, place] = 0
        packed, weights = np.unique(_packed(paths[paths[:, 0] > 0]), return_counts=True)
        cuts = [0, *np.searchsorted(packed, self._packed_borders(alphabet)).tolist(), len(packed)]
        for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if start < end:
                yield part, CountAutomaton.build(alphabet, _unpacked(packed[start:end]), weights[start:end]).to_bytes()

    def _packed_borders(self, alphabet: list[bytes]) -> np.ndarray:
        """Where the borders lie among paths over ``alphabet``, which may lack their words."""
        packed = []
        for border in self.borders:
            key = 0
            for word, shift in zip(border, _SHIFTS):
                place = bisect_left(alphabet, word)
                key |= place << shift
                if place == len(alphabet) or alphabet[place] != word:
                    break
            packed.append(key)
        return np.array(packed, dtype=np.uint64)


def prefix_borders(texts: DataFrame) -> dict[str, list[tuple[bytes, ...]]]:
    """For every language of ``texts`` (lang, text), sequences that divide all into ranges of similar size.

    They come from about ``SAMPLE_ROWS`` documents, up to ``SAMPLE_WORDS`` sequences of each.
    """
    rows = texts.count()
    draw = F.pmod(F.xxhash64("text", F.lit("borders")), F.lit(1 << 30)) / float(1 << 30)

    def draw_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = words_and_breaks(text.as_py())
                step = max(16, len(words) // SAMPLE_WORDS)
                found = [words[i:i + LONGEST_PHRASE] for i in range(0, len(words), step) if words[i] != _BREAK]
                found = [path[:path.index(_BREAK)] if _BREAK in path else path for path in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(found), pa.string()), pa.array([b" ".join(path) for path in found], pa.binary()),
                     pa.array([step] * len(found), pa.int64())], ["lang", "path", "stands_for"])

    sample = (texts.where(draw <= SAMPLE_ROWS / max(rows, 1)).dropDuplicates(["lang", "text"])
              .mapInArrow(draw_sequences, "lang string, path binary, stands_for long").toPandas())
    borders = {}
    for lang, drawn in sample.groupby("lang"):
        paths = sorted((tuple(bytes(path).split(b" ")), size) for path, size in zip(drawn["path"], drawn["stands_for"]))
        sizes = np.cumsum([size for _, size in paths])
        ranges = int(sizes[-1] * max(1.0, rows / SAMPLE_ROWS) // RANGE_WORDS) + 1
        places = np.searchsorted(sizes, sizes[-1] * np.arange(1, ranges) / ranges)
        borders[lang] = sorted({paths[place][0] for place in places.tolist()})
    return borders


def phrase_counts(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                  fewest: int = FEWEST_OCCURRENCES) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``occurrences`` of all phrases that occur at least ``fewest`` times.

    Phrases of zero words have the number of all words of the language.
    """
    texts = documents.select(F.coalesce(F.col(language_column), F.lit(UNDETERMINED)).alias("lang"),
                             F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    borders = prefix_borders(texts)

    def count_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, Share] = {}

        def rows(lang: str, automata: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            for part, data in automata:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([part], pa.int32()), pa.array([data], pa.binary())],
                    ["lang", "range", "automaton"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for part in slices(text.as_py()):
                    shares.setdefault(lang, Share(borders.get(lang, []))).add(part)
                    if sum(len(share.words) for share in shares.values()) > SHARE_WORDS:
                        fullest = max(shares, key=lambda lang: len(shares[lang].words))
                        yield from rows(fullest, shares[fullest].automata())
        for lang, share in shares.items():
            yield from rows(lang, share.automata())

    def unite(key: tuple[pa.Scalar, ...], automata: pa.Table) -> pa.Table:
        united = CountAutomaton.union(data.as_py() for data in automata["automaton"])
        levels = [pa.table([pa.array([key[0].as_py()] * len(phrases), pa.string()), pa.array([words] * len(phrases), pa.int32()),
                            pa.array(phrases, pa.binary()), pa.array(weights, pa.int64())],
                           ["lang", "words", "phrase", "occurrences"])
                  for words, phrases, weights in united.counts(fewest)]
        return pa.concat_tables(levels)

    ranges = texts.mapInArrow(count_share, _SHARE).groupBy("lang", "range").applyInArrow(unite, _COUNTS)
    return (ranges.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase"))
            .agg(F.sum("occurrences").alias("occurrences")).where((F.col("occurrences") >= fewest) | (F.col("words") == 0)))


def _part(first: str, length: str):
    return F.array_join(F.slice("parts", F.expr(first), F.expr(length)), " ")


def collocations(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                 fewest: int = FEWEST_OCCURRENCES, most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of every language, by how much more often their parts meet than they must.

    A phrase of 2 or 3 words that occurs ``a`` times is cut in two wherever that scores lowest:
    ``score`` is floor(1000000 * a * a / (l * r)), where ``l`` and ``r`` count the parts. Phrases inside a
    longer one that occurs at least half as often are left out. ``n`` is the number of words in the
    language. NULL languages are ``und``; NULL and empty texts have no words; repeated rows count
    again; other columns are ignored; an empty table gives no rows.
    """
    counts = materialized(phrase_counts(documents, text_column, language_column, fewest))
    phrases = counts.where("words >= 2").withColumn("parts", F.split("phrase", " "))
    part = counts.where("words >= 1").select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), "occurrences")
    left, right = (part.select(F.col("part_lang").alias(f"{side}_lang"), F.col("part").alias(f"{side}_part"),
                               F.col("occurrences").alias(side)) for side in ("l", "r"))
    cut = (phrases.select("lang", "phrase", "words", "parts", F.col("occurrences").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
           .select("lang", "phrase", "a", "k", _part("1", "k").alias("first"), _part("k + 1", "words - k").alias("rest")))
    # Exact for up to 10^15 words: squares and products of such counts fit into 38 digits.
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r"))
    scored = (cut.join(left, (F.col("lang") == F.col("l_lang")) & (F.col("first") == F.col("l_part")))
              .join(right, (F.col("lang") == F.col("r_lang")) & (F.col("rest") == F.col("r_part")))
              .withColumn("million", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("expected", l * r)
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("million div expected").alias("score"), "k", "l", "r")).alias("cut")))
    inner = (phrases.where("words > 2")
             .select("lang", "parts", "words", "occurrences", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
             .select("lang", "parts", "size", "occurrences", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
             .groupBy(F.col("lang").alias("inner_lang"), _part("start", "size").alias("inner_phrase"))
             .agg(F.max("occurrences").alias("longer")))
    totals = counts.where("words = 0").select(F.col("lang").alias("total_lang"), F.col("occurrences").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, (F.col("lang") == F.col("inner_lang")) & (F.col("phrase") == F.col("inner_phrase")), "left")
            .where("longer is null or 2 * longer < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(totals, F.col("lang") == F.col("total_lang"))
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language among all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
