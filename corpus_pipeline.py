"""Raw documents to training tokens, in five stages that are each written and read again.

Texts in no known language go and the others are told theirs, near duplicates are reduced to one document each, personal data is
masked, sources are interleaved to target weights, and the rest is encoded in that order: the tokens'
files, by name, hold the mix from start to end. Every stage takes (spark, docs, data_dir) and returns a
DataFrame; all but the last keep the columns of ``documents``. The language found in a text stays with the
document up to its tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import byte_pairs, language_id, mixing, personal_data, simhash
from tripline.llm.numbering import numbered_as_stored
from tripline.session import run_folder
from tripline.sources.tables import read_table

# Standard deviations from what a text of its length has. Of documents in known languages, cut to 10 words or
# whole, the strangest reach -5.6; Finnish, Polish, Turkish, Russian, Indonesian and Italian sentences and random
# letters stay below -7.5.
LEAST_FAMILIARITY = -6.5
# Bytes of text for each part of the tokens.
PART_BYTES = 256 << 20


def _free_name(docs: DataFrame) -> str:
    """A name for a column of the stage's own."""
    name = "_key"
    while name in docs.columns:
        name = "_" + name
    return name


def _row_key() -> Column:
    """Tells documents apart that share an ID or have none; sorts by ID. Only copies have equal keys."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"),
                    F.hash("text").alias("other_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents have, with that language as ``text_lang``.

    It also becomes the ``lang`` of documents without a label; given labels stay.
    NULL and empty texts, texts without letters and texts that resemble no language go. Where no document
    is labelled, no language is known and all texts with letters stay. Repeated rows are judged alike; an
    empty table stays empty.
    """
    model = language_id.learned_from(docs)
    judged = _free_name(docs)
    known = (docs.withColumn(judged, language_id.language_and_familiarity(model, "text"))
             .where(F.col(judged)["familiarity"] >= LEAST_FAMILIARITY))
    found = F.nullif(F.col(judged)["lang_pred"], F.lit(language_id.UNDETERMINED))
    return known.withColumn("text_lang", found).withColumn("lang", F.coalesce("lang", "text_lang")).drop(judged)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ID of each group of near duplicates, once.

    Different texts all stay, also where they share an ID or have none.
    """
    key = _free_name(docs)
    keyed = docs.withColumn(key, _row_key())
    groups = simhash.near_duplicate_groups(keyed, id_column=key, shingle_words=simhash.SHINGLE_WORDS,
                                           max_bits=simhash.MAX_BITS)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_key"))
    return (keyed.join(kept, keyed[key] == kept["kept_key"], "left_semi")
            .dropDuplicates([key]).select(docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    masked = docs.withColumn("text", personal_data.redact_personal_data("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sorted so that every stretch holds the sources in their target proportions."""
    key = _free_name(docs)
    keyed = docs.withColumn(key, _row_key())
    places = mixing.mixed(keyed, id_column=key).groupBy(F.col("doc_id").alias("placed_key")).agg(
        F.min(F.struct("slot", "offset")).alias("place_in_mix"))
    return (keyed.join(places, keyed[key] == places["placed_key"], "left")
            .orderBy(places["place_in_mix"]).select(*[keyed[column] for column in docs.columns]))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token IDs of every document, with their number, in the order in which the documents are stored.

    NULL and empty texts have no tokens, repeated rows are encoded each, and an empty table gives no rows.
    """
    labels = [column for column in ("doc_id", "source", "lang", "text_lang") if column in docs.columns]
    placed = numbered_as_stored(docs.select(*labels, "text"), "place")
    encoded = byte_pairs.encode_documents(placed, byte_pairs.read_vocabulary())
    tokens = encoded.select(*labels, F.size("tokens").alias("n_tokens"), "tokens", "place")
    # Places are known to be gapless; sorting by them would encode everything twice, once for a sample.
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    rows, parts = max(1, rows), max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    part = F.floor(F.col("place") * parts / rows).cast("int")
    return tokens.repartitionById(parts, part).sortWithinPartitions("place").drop("place")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", interleave_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is kept in a folder of this run."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
