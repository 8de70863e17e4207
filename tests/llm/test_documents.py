"""Text operators against brute force, exact round trips and held-out accuracy on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm import byte_pairs, language, licences, packing, repeated_passages, secrets, simhash
from reelstat.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, fingerprint string, key string"
ODD_TEXTS = [None, "", "   \n\t ", "word", "中文 ß é́ \U0001f600", "same text here", "same text here", "x" * 50_000, "a\n\n  b  \tc"]


def words(rng, number):
    return " ".join("".join(rng.choices(["an", "the", "re", "ti", "on", "sh"], k=rng.randint(1, 4))) for _ in range(number))


def documents(spark, texts, langs=None):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(number, text, langs[number] if langs else None, "x", "y") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = words(rng, 300).split()
    texts = list(ODD_TEXTS) + [" ".join(base[: 300 - number]) + " " + words(rng, number) for number in range(25)] + [words(rng, 30) for _ in range(20)]
    got = by_id(simhash.simhash_groups(documents(spark, texts), Scratch(spark, "test")))

    def fingerprint(text):
        parts = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(parts[at : at + 4]) for at in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 4) for a in range(len(texts))]
    assert {number: row["fingerprint"] % 2**64 for number, row in got.items()} == dict(enumerate(prints))
    assert {number: row["component_id"] for number, row in got.items()} == dict(enumerate(group))


@pytest.mark.parametrize("rows", [1, 10**5, 10**7, 10**9, 10**11])
def test_every_close_pair_passes_a_chain_of_the_ring(rows):
    rng = random.Random(5)
    ring = simhash.ring_for(rows, 4)
    forms = simhash.lookups(ring, 4)
    assert len(forms) == ring.lookup_count(4)
    assert rows <= 4 * 2 ** min(equal.bit_count() for _, equal in forms)
    for _ in range(1000):
        differing = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        budgets = lambda start: all(
            sum((differing & ring.bits(start + at)).bit_count() for at in range(n)) <= n * 4 // ring.segments for n in range(1, ring.segments + 1)
        )
        assert any(not differing & equal and budgets(start) for start, equal in forms)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, byte_pairs.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    rng = random.Random(2)
    texts = list(ODD_TEXTS) + ["".join(rng.choices("ab  \n\t'stéé9$.ß中\0", k=rng.randint(1, 30))) for _ in range(200)]
    texts[7] = "x" * 500
    digests = by_id(byte_pairs.round_trip(documents(spark, texts), path))
    ids = by_id(byte_pairs.encode_texts(documents(spark, texts), path))
    for number, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert ids[number]["ids"] == expected and digests[number]["n_tokens"] == len(expected)
        assert digests[number]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_appends_and_edits_equal_encoding_anew(tokenizer_dir):
    pairs = byte_pairs.text_encoder(os.path.join(tokenizer_dir, byte_pairs.RANK_FILE)).pairs
    rng = random.Random(3)
    for _ in range(100):
        data = bytes(rng.choices(b"theaning ", k=rng.randint(1, 300)))
        last = pairs.extend(pairs.extend([], data[:50]), data)
        assert last == pairs.extend([], data) and pairs.ids(last) == pairs.merged(data)
        start = rng.randint(0, len(data))
        changed, edited = pairs.edited(last, data, start, min(len(data), start + 5), b"xth")
        assert edited == pairs.extend([], changed)


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    rng = random.Random(6)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["sch", "ung", "ei", "pf"], "cc": ["eau", "oux", "ré", "ment"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))
    langs = [rng.choice(list(parts)) for _ in range(300)]
    docs = documents(spark, [text(lang) for lang in langs] + [None, "", "123 !?"], langs + [None, "aa", "aa"])
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    got = by_id(language.identify(docs, profiles).join(docs.select("doc_id", language.held_out().alias("held")), "doc_id"))
    tested = [got[number]["lang_pred"] == lang for number, lang in enumerate(langs) if got[number]["held"]]
    assert len(tested) > 40 and np.mean(tested) >= 0.98
    assert [got[300 + number]["lang_pred"] for number in range(3)] == ["und"] * 3
    nothing = language.learn_profiles(docs.where(F.lit(False)))
    assert {row["lang_pred"] for row in language.identify(docs, nothing).collect()} == {"und"}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(7)
    shared = [words(rng, number) for number in (49, 50, 60, 130)]
    texts = list(ODD_TEXTS) + [f"{words(rng, 40)} {passage}\n{words(rng, 80)}" for passage in shared for _ in range(3)] + [words(rng, 120)] * 2
    # Passages around the same 25 words that only later documents share, also within one document, and one with cut outer words.
    middle, tails = words(rng, 25), [words(rng, 40) for _ in range(3)]
    texts += [f"{middle} {tails[0]}", f"{middle} {tails[1]} {middle} {tails[2]}", f"{middle} {tails[1]}", f"{tails[0]} {middle}", f"{middle} {tails[2]}"]
    texts += [f"{tails[0]} {middle} {tails[1]}", f"un{shared[1]}", f"{words(rng, 3)} {shared[1]}s"]
    docs = documents(spark, texts)
    found = repeated_passages.repeated_passages(docs, Scratch(spark, "test"))
    covered = {(row["doc_id"], at) for row in found.collect() for at in range(row["start"], row["end"])}
    seen, expected = {}, set()
    for number, text in enumerate(texts):
        bounds = [match.span() for match in re.finditer(r"[^\x20\x09-\x0d]+", text or "")]
        runs = [(bounds[at][0], bounds[at + 49][1]) for at in range(len(bounds) - 49)]
        expected |= {(number, at) for start, end in runs if seen.get(text[start:end], number) < number for at in range(start, end)}
        for start, end in runs:
            seen.setdefault(text[start:end], number)
    assert covered == expected
    cut = by_id(repeated_passages.without_passages(docs, found))
    for number, text in enumerate(texts):
        assert cut[number]["text"] == (None if text is None else "".join(c for at, c in enumerate(text) if (number, at) not in expected))


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.VOCABULARY_FILE)
    rng = random.Random(8)
    texts = list(ODD_TEXTS) + [words(rng, rng.randint(1, 1500)) for _ in range(60)]
    texts[7] = "x y " * 5000
    rows = packing.pack(documents(spark, texts), path, Scratch(spark, "test")).collect()
    library = Tokenizer.from_file(path)
    for number, text in enumerate(texts):
        pieces = sorted((row for row in rows if row["doc_id"] == number), key=lambda row: row["piece"])
        assert sum((row["ids"] for row in pieces), []) == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes()) for row in pieces)
        assert [row["start"] for row in pieces] == [2048 * at for at in range(len(pieces))]
    ends = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= 1.15 * sum(ends.values()) / 2048 + 1
    assert packing.pack(documents(spark, texts).where(F.lit(False)), path, Scratch(spark, "test")).count() == 0


def test_licence_notices_in_any_dress(spark):
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'
    texts = ["text\nRELEASED!! UNDER!! THE!! MIT!! LICENSE.!!\nmore", "Licensed under CC BY-NC 4.0.", f"intro\n\n{header}\n\nbody", "we like licences", None, ""]
    templates = spark.createDataFrame(licences.TEMPLATES, "licence string, template string")
    found = {(row["doc_id"], row["line"], row["licence"]) for row in licences.licence_notices(documents(spark, texts), templates).collect()}
    assert found == {(0, 1, "MIT"), (1, 0, "CC-BY-NC-4.0"), (2, 2, "Apache-2.0")}


def test_licence_notices_across_lines_and_within_them(spark):
    permission = next(text for licence, text in licences.TEMPLATES if licence == "MIT" and text.startswith("Permission")).split()
    wrapped = [" ".join(permission[at : at + 9]) for at in range(0, len(permission), 9)]
    short = "Released under the MIT License."
    texts = ["\n".join(["title", *wrapped, "code"]), "\r\n".join(["#", *(f"# {line}" for line in wrapped), "#", "# more"]), f"{'some other words ' * 40}{short} {'and more of them ' * 40}", f"{short}\n{short}\n{short}"]
    templates = spark.createDataFrame(licences.TEMPLATES, "licence string, template string")
    rows = licences.licence_notices(documents(spark, texts), templates).collect()
    assert sorted((row["doc_id"], row["line"], row["licence"]) for row in rows) == [(0, 1, "MIT"), (1, 1, "MIT"), (2, 0, "MIT"), (3, 0, "MIT"), (3, 1, "MIT"), (3, 2, "MIT")]
    assert {row["notice"] for row in rows if row["doc_id"] > 1} == {short}


def test_common_licences_are_told_apart(spark):
    texts = {licence: text for licence, text in licences.TEMPLATES if licence in ("BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "MPL-2.0")}
    gnu = "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    expected = [*texts, "GPL-3.0", "AGPL-3.0"]
    docs = documents(spark, [f"start\n{text}\nend" for text in [*texts.values(), gnu.format(""), gnu.format("Affero ")]])
    rows = licences.licence_notices(docs, spark.createDataFrame(licences.TEMPLATES, "licence string, template string")).collect()
    assert sorted((row["doc_id"], row["licence"]) for row in rows) == list(enumerate(expected))


def test_secrets_are_found_and_hidden(spark):
    rng = random.Random(10)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    # Credentials and card numbers below are made up for this test.
    hidden = [value() for _ in range(40)]
    texts = [f'{words(rng, 20)} token = "{secret}" {words(rng, 5)}' for secret in hidden]
    texts += [f"{words(rng, 10)} thretionantionshon 4917085256960696 {words(rng, 5)}" for _ in range(60)] + [None, "", "short"]
    docs = documents(spark, texts)
    found = secrets.scan(docs, Scratch(spark, "test"))
    assert {row["value"] for row in found.collect()} == set(hidden)
    clean = by_id(secrets.redacted(docs, found))
    assert all(clean[number]["text"] == text.replace(secret, "[secret]") for number, (text, secret) in enumerate(zip(texts, hidden)))
    assert all(clean[number]["text"] == texts[number] for number in range(40, len(texts)))
    assert secrets.scan(docs.where(F.lit(False)), Scratch(spark, "test")).count() == 0


def test_secrets_in_unseen_places_are_told_from_other_values(spark):
    labelled = secrets.labelled_examples(spark).cache()
    right = found = hidden = 0
    for fold in range(4):
        forest = secrets.learn_filter(labelled.where(F.col("place") % 4 != fold))
        held_out = labelled.where(F.col("place") % 4 == fold)
        taken = secrets.secrets(held_out, forest).agg(F.sum("label"), F.count("*")).first()
        right, found, hidden = right + taken[0], found + taken[1], hidden + held_out.where("label = 1").count()
    precision, recall = right / found, right / hidden
    assert precision >= 0.9 and recall >= 0.9, (precision, recall)


def test_secrets_are_found_in_a_session_that_observed_a_table(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    # The credentials are made up for this test.
    texts = [f'words of a text api_key = "q7Rz{number}Kp2Lx9Wm4Tn8Vb" and more' for number in range(5)] + ["aninternationalisation of words " * 9]
    found = secrets.scan(documents(spark, texts), Scratch(spark, "test"))
    assert observation.get["rows"] == 3 and {row["doc_id"] for row in found.collect()} == set(range(5))


def test_every_secret_of_a_word_is_hidden(spark):
    rng = random.Random(11)
    value = lambda size: "".join(rng.choices("0123456789abcdefXYZ", k=size - 2)) + "7a"
    # Credentials below are made up for this test.
    keys = [value(40) for _ in range(30)]
    web_token = f"{value(36)}.{value(70)}.{value(43)}"
    texts = [f'{{"client_id":"{value(20)}","client_secret":"{key}"}}' for key in keys]
    texts += [f"HOST=x;service_access_token={keys[0]};api_key={keys[1]}", f"https://a.test/?user=me&token={keys[2]}&access_token={keys[3]}", f'token="{web_token}"']
    texts += [f"{words(rng, 10)} thretionantionshon 4917085256960696 {words(rng, 5)}" for _ in range(60)]
    docs = documents(spark, texts)
    clean = by_id(secrets.redacted(docs, secrets.scan(docs, Scratch(spark, "test"))))
    assert not [number for number, row in clean.items() if any(part in row["text"] for part in keys + web_token.split("."))]
    assert all(clean[number]["text"] == texts[number] for number in range(33, len(texts)))


def test_short_passwords_with_signs_are_hidden(spark):
    rng = random.Random(12)
    # Passwords below are made up for this test.
    ways = ['password = "{}"', "PASSWORD={}", '{{"user":"me","db_password":"{}","port":1}}', "my_long_database_password: {}.", "https://a.test/?pwd={}&page=2"]
    hidden = ["".join(rng.sample("Trbdoxyz", 5)) + rng.choice("&!%") + f"{number}k" for number in range(40)] + ["Tr0ub4dor&3", "two w0rds"]
    texts = [f"{words(rng, 9)} {ways[number % 5 if number < 40 else 0].format(secret)} {words(rng, 5)}" for number, secret in enumerate(hidden)]
    texts += [f"{words(rng, 10)} thretionantionshon 4917085256960696 password: the {words(rng, 5)} the" for _ in range(60)]
    docs = documents(spark, texts)
    found = secrets.scan(docs, Scratch(spark, "test"))
    assert {(row["doc_id"], row["value"]) for row in found.collect()} == set(enumerate(hidden))
    assert all(secret in texts[row["doc_id"]].split()[row["word"]] for row in found.collect() for secret in [row["value"].split()[0]])
    clean = by_id(secrets.redacted(docs, found))
    assert all(clean[number]["text"] == text.replace(secret, "[secret]") for number, (text, secret) in enumerate(zip(texts, hidden)))
    assert all(clean[number]["text"] == texts[number] for number in range(42, len(texts)))


def test_language_predictions_stay_with_their_rows(spark):
    docs = documents(spark, ["aba aba aba", "xyx xyx xyx"], ["aa", "bb"])
    profiles = language.learn_profiles(docs)
    repeated = docs.unionByName(docs).unionByName(docs.withColumn("text", F.lit("123")))
    found = repeated.withColumn("found", language.language_of(F.col("text"), profiles)).where("found.lang_pred <> 'und'")
    assert sorted((row["doc_id"], row["found"]["lang_pred"]) for row in found.collect()) == [(0, "aa"), (0, "aa"), (1, "bb"), (1, "bb")]
