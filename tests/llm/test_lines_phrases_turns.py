"""Line deduplication, phrase mining and conversation repair, compared with plain versions.

All texts and chat turns here are made up for the tests, some of them damaged on purpose.
"""

from __future__ import annotations

import random

import pytest

from tests.llm import plain
from tripline.llm import line_dedup, phrases, turn_repair

DOCUMENT = "doc_id long, text string, lang string"
TURN = "conv_id long, turn int, role string, text string"
NOTICE = "All rights reserved by the made-up press"


def odd_documents() -> list[tuple]:
    draw = random.Random(4)
    words = "the old stone bridge of Été and river, light; x1 in.".split()
    rows = [(i, "\n".join(" ".join(draw.choices(words, k=draw.randrange(9))) for _ in range(draw.randrange(30))),
             draw.choice(["en", "fr", None])) for i in range(120)]
    rows += [(i, f"line of {i} alone\n \t{NOTICE.upper()}\r\n{NOTICE}\nend {i}", "en") for i in range(200, 500)]
    long_text = "\n".join(f"numbered line {i % 900}" for i in range(20_000))
    return rows + [(600, None, "en"), (601, "", None), (602, "\n\n", "en"), (603, "ÉCOLE DE LA rue\nécole de la rue", "fr"),
                   (604, long_text, "en"), (605, long_text, "en"), (606, "\t the  old \t stone\x0bbridge ", "en")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = odd_documents()
    return spark.createDataFrame(rows, DOCUMENT).repartition(5).selectExpr(
        "*", "1 as document", "2 as keep", "'x' as phrase", "3 as occurrences", "'y' as text_hash")


def test_line_digests_equal_the_plain_version(documents, monkeypatch, small_dir, spark):
    monkeypatch.setattr(line_dedup, "read_table", lambda *_: documents)
    rows = {row[0]: tuple(row)[1:] for row in line_dedup.document_lines(spark, small_dir).collect()}
    assert rows == plain.deduplicated_lines([row[:2] for row in odd_documents()])


def test_lines_of_documents_without_an_id_and_of_repeated_rows(spark):
    rows = [(None, f"{NOTICE}\na"), (None, f"{NOTICE}\na"), (1, f"{NOTICE}\nb"), (1, f"{NOTICE}\nb"), (1, f"c\n{NOTICE}"), (2, f"c\n{NOTICE}")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as kept_lines")
    found = line_dedup.without_repeated_lines(table)
    assert found.columns == ["doc_id", "text", "kept_lines"]
    assert sorted((row.doc_id or 0, "\n".join(row.kept_lines)) for row in found.collect()) == sorted(
        [(doc_id or 0, text) for doc_id, text in rows[:-1]] + [(2, "c")])
    assert line_dedup.without_repeated_lines(table.limit(0)).count() == 0


@pytest.mark.parametrize("share_words, range_words, slice_bytes", [(1 << 20, 1 << 22, 1 << 22), (500, 2000, 300)])
def test_phrases_equal_the_plain_version(documents, monkeypatch, share_words, range_words, slice_bytes):
    monkeypatch.setattr(phrases, "SHARE_WORDS", share_words)
    monkeypatch.setattr(phrases, "RANGE_WORDS", range_words)
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    expected = plain.best_phrases([(lang, text) for _, text, lang in odd_documents()])
    assert expected and sorted(map(tuple, phrases.collocations(documents).collect())) == sorted(expected)


def test_phrases_of_an_empty_table_and_of_empty_texts(spark, documents):
    assert phrases.collocations(documents.limit(0)).count() == 0
    assert phrases.collocations(documents.where("doc_id in (600, 601)")).count() == 0


def made_turns() -> list[tuple]:
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. ", None, "One. two"]
    rows = []
    for conv_id in range(400):
        for turn in range(draw.randrange(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice(texts) if draw.random() < 0.5 else f"Made-up turn {turn}{draw.choice(['.', '?', ''])}"
            rows.append((conv_id, draw.choice([turn, turn, 2 * turn, None]), role, text))
    long_one = [(-1, turn, draw.choice(["user", "assistant"]), f"Made-up turn {turn}{draw.choice(['.', '!', '.', ''])}") for turn in range(3000)]
    return rows + long_one


@pytest.mark.parametrize("merge_small_parts", ["true", "false"])
def test_repairs_equal_the_plain_version(spark, merge_small_parts):
    """Without merging, the longest conversation lies in several tasks."""
    turns = spark.createDataFrame(made_turns(), TURN).selectExpr("*", "1 as task", "2 as fault", "3 as place")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, merge_small_parts)
    try:
        rows = {row[0]: tuple(row)[1:] for row in turn_repair.repair_report(turns, turns).collect()}
    finally:
        spark.conf.set(setting, before)
    expected = plain.repaired_conversations(made_turns())
    assert {conv_id for conv_id in expected if rows[conv_id] != expected[conv_id]} == set()
    assert rows.keys() == expected.keys()


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(5,), (5,)], "conv_id long")
    nothing = spark.createDataFrame([], TURN)
    [row] = turn_repair.repair_report(nothing, ids).collect()
    assert tuple(row)[:-1] == (5, 0, 0, 0, 0, 0, 0, "") and row.repaired_sha256.startswith("e3b0c44298fc1c14")
    assert turn_repair.repaired_turns(nothing).count() == 0
