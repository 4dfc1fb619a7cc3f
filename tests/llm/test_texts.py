"""Operators on document texts, compared with plain versions of what they promise.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import xxhash
from tokenizers import Tokenizer as PlainTokenizer

from tripline.llm import byte_pairs, language_id, personal_data, simhash

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and to in stone river light été über señor garden winter 42 don't x1".split()


def made_text(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", ".", ",\n"]) for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\t", "...", "a", "é", "one two", "x" * 5000, " " * 3000, "ab cd ef",
             "<|endoftext|>", "end<|endoftext|> start <|endoftext|>", "日本語のテキスト" * 300, "🎉 " * 200,
             made_text(1, 20_000), made_text(2, 300), made_text(2, 300)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd texts, repeated rows, and columns named like the operators' own."""
    rows = [(i, text, None if i % 3 else "en", None, None) for i, text in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame([*rows, rows[-1]], DOCUMENT)
    return table.selectExpr("*", "'x' as fingerprint", "1 as tokens", "2 as component", "3 as node", "4 as rep")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_plain_finds_equal_the_patterns():
    chosen = random.Random(3)
    parts = ["a@b.co", "@", "x.y+z@site", ".org", "1.2.3.4", ".5.6.7.8", "256.1.1.1", "0010.2.3.4", " ", "-", "+49 (30) 123-4567",
             "4111 1111 1111 1111", "4111111111111112", "+1", "(", "9", "é", "\n", "+", "a@b@c.de"]
    for _ in range(3000):
        text = "".join(chosen.choice(parts) for _ in range(chosen.randint(1, 9)))
        assert [s[:3] for s in personal_data.personal_spans(text) if not s[3]] == plain_spans(text), text


@pytest.mark.parametrize("text, kind, shown", [
    ("write to jo.doe [at] mail dot example.com now", "email", "jo.doe [at] mail dot example.com"),
    ("ann at site dot org", "email", "ann at site dot org"),
    ("ｊｏ＠site.org", "email", "ｊｏ＠site.org"),
    ("jo@sitе.org", "email", None),
    ("call plus four nine one two three four five six seven!", "phone", "plus four nine one two three four five six seven"),
    ("card 4111 1111 1111 1111", "card", "4111 1111 1111 1111"),
    ("host ten 10 dot 0 dot 0 dot 1.", "ip", "10 dot 0 dot 0 dot 1"),
    ("jo​@site.org", "email", "jo​@site.org"),
])
def test_disguised_finds_map_to_their_source(text, kind, shown):
    found = [text[start:end] for name, start, end, disguised in personal_data.personal_spans(text)
             if disguised and name == kind]
    assert found == ([shown] if shown else ["jo@sitе.org"])


def test_ordinary_texts_have_no_disguised_finds():
    for text in ("Look at the dots at five. At one point, two of them left.", "at 5 dot 30", "one, two, three", made_text(4, 500)):
        assert personal_data.personal_spans(text) == []


def test_check_for_disguises_loses_no_finds(monkeypatch):
    # Made-up numbers and addresses.
    pieces = ["plus", "+", "one", "Two", "zero", "4111 1111 1111 111", "49 170 1234567", "10.0.0", "7", "bob", "@", "x.org",
              "at", "dot", "[at]", "(dot)", "org", "none", "word", "fıve"]
    draw = random.Random(5)
    texts = ["plus 49 170 1234567", "card 4111 1111 1111 111 one", "one.2.3.4"] + [
        "".join(draw.choice(pieces) + draw.choice([" ", " ", "  ", "-", ".", " (", ") ", ""]) for _ in range(8)) for _ in range(20000)]
    found = [personal_data.personal_spans(text) for text in texts]
    assert all(found[:3])
    monkeypatch.setattr(personal_data, "_may_be_disguised", lambda text: True)
    assert found == [personal_data.personal_spans(text) for text in texts]


def test_redaction_joins_overlapping_finds(spark, odd_documents):
    assert personal_data.redacted("a jo@x.org, +49 30 1234567.") == "a <email>, <phone>."
    rows = odd_documents.select("text", personal_data.redact_personal_data("text").alias("out"),
                                personal_data.find_personal_data("text").alias("found")).collect()
    assert all(row["out"] == row["text"] and row["found"] == [] for row in rows)


def plain_fingerprint(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_ones():
    for text in [text for text in ODD_TEXTS if text is not None] + ["A B", "A b C", "ÀB c d", made_text(5, 70_000)]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def plain_components(values: dict[int, int], bits: int) -> dict[int, int]:
    root = {key: key for key in values}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in values:
        for b in values:
            if a < b and (values[a] ^ values[b]).bit_count() <= bits and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {key: find(key) for key in values}


def test_close_fingerprints_connect_also_in_crowded_blocks(spark):
    chosen = random.Random(6)
    center = chosen.getrandbits(64)
    values = {center ^ (1 << chosen.randrange(32)) ^ (1 << chosen.randrange(32)) ^ (chosen.getrandbits(1) << 5)
              for _ in range(150)}
    values |= {chosen.getrandbits(64) for _ in range(50)}
    values |= {value ^ (1 << chosen.randrange(64)) ^ (1 << chosen.randrange(64)) for value in list(values)[:60]}
    by_id = dict(enumerate(sorted(values, key=lambda value: chosen.random())))
    classes = spark.createDataFrame([(i, simhash._signed(v)) for i, v in by_id.items()], "rep long, fingerprint long")
    groups = simhash.connected_components(simhash.close_fingerprints(classes))
    found = {key: key for key in by_id} | {row["node"]: row["component"] for row in groups.collect()}
    assert found == plain_components(by_id, 2)


def test_near_duplicate_groups_of_odd_rows(spark, odd_documents):
    rows = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    expected = plain_components({i: plain_fingerprint(text or "") for i, text in enumerate(ODD_TEXTS)}, 2)
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert simhash.near_duplicate_groups(odd_documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def plain_tokenizer():
    return PlainTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_encoding_in_one_piece(plain_tokenizer):
    tokenizer = byte_pairs.Tokenizer(byte_pairs.read_vocabulary())
    shared = made_text(7, 3000)
    texts = [text or "" for text in ODD_TEXTS] + [f"{i} {shared[i:]} {i}" for i in range(10)]
    for text in texts:
        tokens = tokenizer.encode(text.encode()).tolist()
        assert tokens == plain_tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.decode(tokens) == text
    assert tokenizer.encoded_bytes < 0.75 * sum(len(text.encode()) for text in texts)


def test_cuts_follow_content():
    text = made_text(8, 5000).encode()
    cuts, _ = byte_pairs.chunk_cuts(text)
    moved, _ = byte_pairs.chunk_cuts(b"Some words before it all. " + text)
    assert len(cuts) > 10 and len({cut + 26 for cut in cuts} & set(moved)) >= len(cuts) - 2


def test_encoded_documents_keep_all_rows_and_columns(odd_documents, plain_tokenizer):
    vocabulary = byte_pairs.read_vocabulary()
    documents = odd_documents.drop("tokens")
    encoded = byte_pairs.encode_documents(documents, vocabulary)
    assert encoded.columns == [*documents.columns, "tokens"]
    rows = encoded.select("text", "tokens", byte_pairs.decoded("tokens", vocabulary).alias("back"),
                          byte_pairs.encoded_and_decoded("text", vocabulary).alias("both")).collect()
    assert all((row["both"]["tokens"], row["both"]["decoded"]) == (row["tokens"], row["back"]) for row in rows)
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(row["back"] == (row["text"] or "") for row in rows)
    assert encoded.limit(0).count() == 0


def test_languages_of_held_out_documents(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = language_id.learned_from(documents)
    found = documents.where(language_id.is_held_out()).select(
        "lang", language_id.predicted_language(model, "text")["lang_pred"].alias("found")).toPandas()
    assert len(found) > 200 and (found["lang"] == found["found"]).mean() > 0.98


def test_languages_of_odd_rows(spark, odd_documents):
    model = language_id.fit_language_model(odd_documents)
    predicted = odd_documents.select("text", language_id.predicted_language(model, "text").alias("found"))
    for text, (language, score) in predicted.collect():
        letters = any(c.isalpha() for c in text or "")
        assert language == ("en" if letters else "und") and 0 <= score <= 1
    assert language_id.fit_language_model(odd_documents.limit(0)).predict("some text") == ("und", 0.0)
    assert hashlib.md5(language_id.features("a b")).digest() == hashlib.md5(language_id.features("A, b!")).digest()


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "a" + "\n" * 300_000 + "b c" + " " * 20_000, "\u2003" * 50_000 + "x", "x" * 1_000_000])
def test_very_long_runs_are_encoded_like_the_library_does(text):
    plain = PlainTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = byte_pairs.Tokenizer(byte_pairs.read_vocabulary())
    assert tokenizer.encode(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text, masked", [
    ("write to jo[dot]smith@example.com now", "write to <email> now"),
    ("write to bob@mail.example dot com now", "write to <email> now"),
    ("write to bob@mail.example now", "write to <email> now")])
def test_half_disguised_addresses_are_masked_whole(text, masked):
    assert personal_data.redacted(text) == masked
