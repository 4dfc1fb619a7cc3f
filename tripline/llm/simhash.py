"""Near-duplicate documents by SimHash fingerprints.

Documents are grouped by fingerprint first, so copies never meet as pairs. Fingerprints are then
split into blocks: two that differ in at most ``max_bits`` bits leave at least ``blocks - max_bits``
blocks equal, so they share a key made of that many blocks. They are joined on those keys and
verified by their Hamming distance.

A block key that very many fingerprints share (a large family of near copies) would make that join
quadratic. Its fingerprints are linked through midpoints instead: two fingerprints are at most two
bits apart exactly if some value is at most one bit from both. At most 65 distinct fingerprints
surround a midpoint, so this path is exact and its work is in proportion to the rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.components import connected_components
from tripline.llm.lineage import materialized
from tripline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 4
HASH_SEED = 42
# Block keys with more fingerprints than this are searched through midpoints.
CROWDED_BLOCK = 64
# Shingles whose bits are counted at a time; bounds memory for very long texts.
_COUNTED_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    Only A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _COUNTED_AT_ONCE):
        part = words[start:start + _COUNTED_AT_ONCE + shingle_words - 1]
        columns = [part[i:] for i in range(min(shingle_words, len(part)))]
        if len(words) <= shingle_words:
            columns = [[word] for word in part]
        hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED)
                           for shingle in map(b" ".join, zip(*columns))], dtype="<u8")
        # Groups of 255 add up within a byte, which is several times faster than wider sums.
        hashes = np.concatenate([hashes, np.zeros(-len(hashes) % 255, dtype="<u8")])
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        counts += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64 bits) of every row; a NULL text counts as empty."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return documents.select(F.col(id_column).alias("doc_id"),
                            of_texts(F.col(text_column).cast("binary")).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _block_masks(blocks: int, equal: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, equal)]


def close_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` (0 or 2) bits apart.

    ``classes`` has distinct ``fingerprint`` values, each with a representative ID ``rep``. Pairs
    from crowded blocks are given as links to one representative around each midpoint; every other
    close pair is given as such.
    """
    if max_bits not in (0, 2) or blocks <= max_bits:
        raise ValueError("max_bits must be 0 or 2, and blocks more than max_bits")
    keys = F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("block"))
                     for i, mask in enumerate(_block_masks(blocks, blocks - max_bits))])
    keyed = classes.select("rep", "fingerprint", F.explode(keys).alias("key")).select(
        "rep", "fingerprint", "key.choice", "key.block")
    crowded = (keyed.groupBy("choice", "block").count()
               .where(F.col("count") > CROWDED_BLOCK).select("choice", "block"))
    sparse = keyed.join(crowded, ["choice", "block"], "left_anti")
    left, right = sparse.alias("l"), sparse.alias("r")
    distance = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    verified = (left.join(right, (F.col("l.choice") == F.col("r.choice"))
                          & (F.col("l.block") == F.col("r.block"))
                          & (F.col("l.fingerprint") < F.col("r.fingerprint")) & (distance <= max_bits))
                .select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b")))
    flips = F.array(*[F.lit(0).cast("long")] + [F.lit(_signed(1 << bit)) for bit in range(64)])
    around = (keyed.join(crowded, ["choice", "block"], "left_semi")
              .select("rep", "fingerprint").distinct()
              .select("rep", F.explode(F.transform(
                  flips, lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("midpoint")))
    through_midpoints = (around.select(F.col("rep").alias("a"),
                                       F.min("rep").over(Window.partitionBy("midpoint")).alias("b"))
                         .where("a <> b"))
    return verified.union(through_midpoints) if max_bits else verified


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ID that can be reached over links between fingerprints at most
    ``max_bits`` bits apart, the document's own included. Empty and NULL texts link with each other
    like any equal texts; repeated rows are kept; a NULL ID takes its group's component. Columns
    other than the two named are ignored, and an empty table gives no rows.
    """
    marked = materialized(fingerprints(documents, id_column, text_column, shingle_words))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    components = connected_components(close_fingerprints(classes, max_bits))
    groups = (classes.join(components, F.col("rep") == F.col("node"), "left")
              .select(F.col("fingerprint").alias("class"),
                      F.coalesce("component", "rep").alias("component_id")))
    return (marked.join(groups, F.col("fingerprint") == F.col("class"), "left")
            .select("doc_id", "fingerprint", "component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
