"""Periodic runs against brute force on texts made up for the tests."""

import hashlib
import random

import pytest

from reelstat.llm import periodic_runs

SCHEMA = "doc_id long, text string, start string, period string"


def brute_force(words):
    """Every run by its definition: for each period the longest equal stretches, smaller periods first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating(rng, period, length, letters="abcdefghij"):
    unit = [rng.choice(letters) for _ in range(period)]
    return [unit[at % period] for at in range(length)]


def made_up_texts():
    rng = random.Random(12)
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24, ("b " * 40 + "c ") * 5]
    for number in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            period = rng.choice([1, 2, 5, 12, 13, 14, 19, 20, 31, 47, 64])
            letters = rng.choice(["ab", "abc", "abcdefghij"])
            words += repeating(rng, period, rng.randint(period, 5 * period + 20), letters) + rng.choices("xyz" if number % 2 else "ab", k=rng.randint(0, 12))
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_brute_force():
    texts = made_up_texts()
    for text, (words, found) in zip(texts, periodic_runs.text_runs(texts)):
        assert words == (text or "").split() and found == brute_force(words)


@pytest.mark.parametrize("period", range(1, 90))
def test_every_period_is_found_at_its_shortest(period):
    rng = random.Random(period)
    around = [f"w{number}" for number in range(50)]
    length = max(24, 3 * period)
    words = around + [f"r{at % period}" for at in range(length)] + rng.sample(around, 40)
    assert periodic_runs.text_runs([" ".join(words)])[0][1] == [(50, length, period)]
    shorter = around + [f"r{at % period}" for at in range(length - 1)] + rng.sample(around, 40)
    assert periodic_runs.text_runs([" ".join(shorter)])[0][1] == []


def test_summaries_of_odd_rows(spark):
    texts = made_up_texts()[:40] + ["one two three " * 20_000]
    rows = [(number, text, "x", "y") for number, text in enumerate(texts)] + [(5, texts[5], "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = periodic_runs.run_summaries(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row["doc_id"]] or "").split()
        found = brute_force(words) if row["doc_id"] < 40 else [(0, 60_000, 3)]
        left = [word for place, word in enumerate(words) if not any(start + period <= place < start + length for start, length, period in found)]
        assert row["n_runs"] == len(found)
        assert row["collapsed_sha256"] == hashlib.sha256(" ".join(left).encode()).hexdigest()
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in found).encode()).hexdigest()
        best = min(found, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if best else None)
    assert periodic_runs.runs(docs).count() == sum(row["n_runs"] for row in got)
    assert periodic_runs.collapsed(docs.where("doc_id = 40")).first()["text"] == "one two three"


def test_an_empty_table_gives_no_rows(spark):
    assert periodic_runs.run_summaries(spark.createDataFrame([], SCHEMA)).count() == 0
