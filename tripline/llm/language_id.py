"""Language of a text, in two steps: its family first, then the language within the family.

Both steps are one-versus-one linear support vector machines on hashed byte trigrams. The models
are fitted on a bounded sample of labelled documents; predictions read whole texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.tables import read_table

# Expected number of labelled documents that the models are fitted on, all languages together.
SAMPLE_ROWS = 2000
UNDETERMINED = "und"
BUCKETS = 4096
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
# Everything in ASCII that isn't a letter ends a word.
_WORDS_ONLY = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))
_LETTER = regex.compile(r"\p{L}")
_COUNTED_AT_ONCE = 1 << 20
# Turns a margin into a confidence: a text on the margin of its class gets about 0.95.
_STEEPNESS = 3.0
# Share of trigrams that no text of the sample has, and the variance of mean log-likelihoods between long texts.
_UNSEEN = 0.02
_BETWEEN_TEXTS = 0.15


def _words(text: str) -> bytes:
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_WORDS_ONLY).split()) + b" "


def features(text: str) -> np.ndarray:
    """Square roots of hashed byte-trigram counts over the whole text, scaled to length one."""
    codes = np.frombuffer(_words(text), dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, max(0, len(codes) - 2), _COUNTED_AT_ONCE):
        part = codes[start:start + _COUNTED_AT_ONCE + 2].astype(np.uint32)
        trigrams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts += np.bincount((trigrams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1e-12)).astype(np.float32)


def fit_svm(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge), by dual coordinate descent.

    ``rows`` end with a constant for the offset; ``signs`` are 1 and -1. The smaller class weighs
    more, so that the common language doesn't win by its number.
    """
    positive = max(1, int((signs > 0).sum()))
    balance = np.where(signs > 0, len(signs) / (2 * positive), len(signs) / (2 * max(1, len(signs) - positive)))
    slack = 1 / (2 * cost * balance)
    norms = np.einsum("ij,ij->i", rows, rows, dtype=np.float64) + slack
    weights, duals = np.zeros(rows.shape[1]), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (rows[i] @ weights) - 1 + slack[i] * duals[i]
            new = max(0.0, duals[i] - gradient / norms[i])
            if new != duals[i]:
                weights += (new - duals[i]) * signs[i] * rows[i]
                duals[i] = new
    return weights


@dataclass
class Duels:
    """One-versus-one machines among ``classes``; the class with most wins, then margin, is taken."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Duels:
        classes = sorted(set(labels.tolist()))
        weights = [fit_svm(rows[chosen], np.where(labels[chosen] == a, 1.0, -1.0))
                   for a, b in combinations(classes, 2)
                   for chosen in [np.isin(labels, (a, b))]]
        return cls(classes, np.array(weights).reshape(len(weights), rows.shape[1]))

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        margins = self.weights @ row
        table = np.full((len(self.classes), len(self.classes)), np.inf)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins):
            table[a, b], table[b, a] = margin, -margin
        wins = (table > 0).sum(axis=1) + np.tanh(table.min(axis=1)) / 2.1
        best = int(np.argmax(wins))
        return self.classes[best], float(1 / (1 + np.exp(-_STEEPNESS * min(table[best].min(), 50.0))))


@dataclass
class LanguageModel:
    """Family machines, and language machines for each family.

    ``usage`` has a row for each language: the share of each trigram bucket in its documents.
    """

    families: Duels
    languages: dict[str, Duels]
    usage: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> LanguageModel:
        rows = _with_constant(rows)
        usage = np.array([(rows[labels == label, :-1] ** 2).mean(axis=0) for label in sorted(set(labels.tolist()))])
        families = np.array([_FAMILY_OF.get(label, label) for label in labels.tolist()])
        return cls(Duels.fit(rows, families),
                   {family: Duels.fit(rows[families == family], labels[families == family])
                    for family in set(families.tolist())}, usage)

    @cached_property
    def _surprise(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood of each bucket in each language, its mean there, and its variance."""
        logs = np.log(self.usage * (1 - _UNSEEN) + _UNSEEN / BUCKETS)
        means = (self.usage * logs).sum(axis=1)
        return logs, means, (self.usage * logs ** 2).sum(axis=1) - means ** 2

    def familiarity(self, text: str | None) -> float:
        """How likely the text's trigrams are in the known language that suits them best.

        Counted in standard deviations from what texts of that length have: about 0 for a text in a known
        language, however short, and far below for others. The confidence of :meth:`predict` only compares
        known languages with each other. Minus infinity for NULL and texts without letters; 0 for all
        others where no language is known.
        """
        if not text or not _LETTER.search(text):
            return -math.inf
        if not self.languages:
            return 0.0
        logs, means, variances = self._surprise
        # Neighbouring trigrams share letters, so three of them tell as much as one.
        spread = np.sqrt(3 * variances / max(1, len(_words(text)) - 2) + _BETWEEN_TEXTS)
        return float(((logs @ features(text) ** 2 - means) / spread).max())

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for NULL, texts without letters, or an unfitted model."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        row = _with_constant(features(text)[None, :])[0]
        family, sure_of_family = self.families.decide(row)
        language, sure_of_language = self.languages[family].decide(row)
        return language, sure_of_family * sure_of_language


def _with_constant(rows: np.ndarray) -> np.ndarray:
    """``rows`` with a last column of ones, in single precision, as the driver holds the whole sample."""
    extended = np.ones((len(rows), rows.shape[1] + 1), dtype=np.float32)
    extended[:, :-1] = rows
    return extended


def fit_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` rows of ``labelled``, shared out evenly among its languages.

    Rows are chosen by a hash of their ID, or of their text where they have none. Rows without a language or without letters are left out;
    no labelled rows give a model that predicts ``und``.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("language")).where("language is not null")
    sizes = {row["language"]: row["count"] for row in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel(Duels([], np.zeros((0, BUCKETS + 1))), {}, np.zeros((0, BUCKETS)))
    share = sample_rows / len(sizes)
    wanted = F.coalesce(*[F.when(F.col("language") == language, F.lit(min(1.0, share / size)))
                          for language, size in sizes.items()])
    drawn_by = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    draw = F.pmod(drawn_by, F.lit(1 << 30)) / float(1 << 30)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features(text.as_py()).astype(np.float16).tobytes() for text in texts], pa.binary())

    sample = (rows.where(draw < wanted).where(F.col("text").rlike(r"\p{L}"))
              .select("id", "language", packed("text").alias("features")).toPandas()
              .sort_values(["language", "id"]))
    if sample.empty:
        return LanguageModel(Duels([], np.zeros((0, BUCKETS + 1))), {}, np.zeros((0, BUCKETS)))
    matrix = np.frombuffer(b"".join(sample["features"]), dtype=np.float16).reshape(len(sample), BUCKETS)
    return LanguageModel.fit(matrix, sample["language"].to_numpy(dtype=object).astype(str))


def predicted_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([language for language, _ in found], pa.string()),
             pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def language_and_familiarity(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``familiarity``; see :meth:`LanguageModel.familiarity`.

    One Python worker finds all of them for a task, where separate columns keep one each.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double,familiarity:double>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [(*model.predict(text.as_py()), model.familiarity(text.as_py())) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))],
            ["lang_pred", "score", "familiarity"])

    # Left deterministic, Spark would copy this into a filter on it and judge every text twice.
    return judge.asNondeterministic()(text)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of all IDs, by checksum, that models never learn from; a NULL ID isn't held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def learned_from(documents: DataFrame) -> LanguageModel:
    """The model fitted on the documents that aren't held out."""
    return fit_language_model(documents.where(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the document was held out from fitting."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predicted = documents.select("doc_id", is_held_out().alias("held_out"),
                                 predicted_language(learned_from(documents), "text").alias("found"))
    return predicted.select("doc_id", "held_out", "found.lang_pred", "found.score")
