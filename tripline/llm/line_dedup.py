"""Lines that many documents share, kept only in the first document that holds them.

Lines are compared by a hash of their text. The hashes are partitioned by range and sorted by document
and position inside, so that the first document of each line is the first row of its group; everything
after it is dropped. What comes out is a bitmap of kept lines for each document, not text.

A line that very many documents share would fill one group. Its rows are therefore spread over
``SPREAD`` groups first, and only the first document of each of these meets the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SHORTEST_KEY = 10
SPREAD = 64


def line_key(line: Column) -> Column:
    """A line without outer white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # In a text of one-byte characters lower() changes A-Z alone, and is much faster than translate().
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def lines_of(text: Column | str) -> Column:
    """The lines of a text; NULL counts as empty, which is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _marked_after_first(lines: DataFrame, *group: str) -> DataFrame:
    """``lines`` with ``repeated`` set where an earlier document has the line, judged within ``group``."""
    in_order = Window.partitionBy(*group).orderBy("document", "position")
    return lines.repartitionByRange(*group).withColumn(
        "repeated", F.col("repeated") | (F.col("document") != F.first("document").over(in_order)))


def keep_bitmaps(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shortest: int = SHORTEST_KEY) -> DataFrame:
    """``document``, ``text_hash`` and ``keep`` of every document that loses lines.

    Bit ``i % 64`` of ``keep[i / 64]`` tells whether line i stays; lines beyond the array stay too. A line
    goes if its key has at least ``shortest`` characters and a document with a smaller ID holds it as well;
    repeats within that document stay. Rows that share an ID count as one document, told apart by
    ``text_hash``. Documents without an ID neither lose lines nor make others lose any. Other columns are
    ignored; an empty table gives no rows.
    """
    key = line_key(F.col("line"))
    lines = (documents.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("document"), F.xxhash64(text_column).alias("text_hash"),
                     lines_of(text_column).alias("lines"))
             .select("document", "text_hash", F.posexplode("lines").alias("position", "line"))
             .where(F.length(key) >= shortest)
             # Two differently seeded hashes: one alone would confuse lines in a very large corpus.
             .select("document", "text_hash", "position", F.xxhash64(key).alias("hash"),
                     F.xxhash64(F.lit(1), key).alias("other_hash"), F.lit(False).alias("repeated"),
                     F.pmod(F.xxhash64("document"), F.lit(SPREAD)).cast("int").alias("group")))
    # Rows known to repeat stay spread out while the first of each group are compared.
    heads = (_marked_after_first(lines, "hash", "other_hash", "group")
             .withColumn("group", F.when(F.col("repeated"), F.col("group")).otherwise(-1)))
    repeated = _marked_after_first(heads, "hash", "other_hash", "group").where("repeated")
    bit = F.expr("shiftleft(1L, position % 64)")
    words = (repeated.groupBy("document", "text_hash", F.floor(F.col("position") / 64).cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("keep")))
    sorted_words = words.groupBy("document", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("word", "keep"))).alias("words"))
    # Words without a dropped line are missing; they have all bits set.
    filled = F.expr("""flatten(transform(words, (w, i) -> concat(
        array_repeat(-1L, w.word - if(i = 0, 0, words[i - 1].word + 1)), array(w.keep))))""")
    return sorted_words.select("document", "text_hash", filled.alias("keep"))


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shortest: int = SHORTEST_KEY) -> DataFrame:
    """``documents`` with ``kept_lines``: the lines that stay, in order. See :func:`keep_bitmaps`.

    A column that is already called ``kept_lines`` is replaced.
    """
    bitmaps = keep_bitmaps(documents, id_column, text_column, shortest)
    joined = documents.join(bitmaps, (documents[id_column] == bitmaps["document"])
                            & (F.xxhash64(documents[text_column]) == bitmaps["text_hash"]), "left")

    def stays(line: Column, i: Column) -> Column:
        word = F.get(bitmaps["keep"], F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(word, i % 64) == 1, F.lit(True))

    lines = lines_of(documents[text_column])
    kept = F.when(bitmaps["keep"].isNull(), lines).otherwise(F.filter(lines, stays))
    others = [documents[column] for column in documents.columns if column != "kept_lines"]
    return joined.select(*others, kept.alias("kept_lines"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many were dropped, and a digest of the text that is left."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    total = F.size(lines_of("text"))
    return without_repeated_lines(documents).select(
        "doc_id", total.cast("long").alias("n_lines"), (total - F.size("kept_lines")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"))
