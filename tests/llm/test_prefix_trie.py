"""The prefix trie against a plain one built from the same made-up chat turns."""

import hashlib
import random

import pytest

from reelstat.llm import prefix_trie
from reelstat.llm.scratch import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, depth string, high string"
ROLES = ["user", "assistant"]


def plain_trie(turns, ids):
    talks = {conv_id: [] for conv_id in ids}
    order = lambda row: (row[0], row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
    for conv_id, _, role, text in sorted((row[:4] for row in turns), key=order):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(len(more) == len(other) + 1 and more[: len(other)] == other for more in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(conv_id) for conv_id in sorted(ids) if len(talks[conv_id]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_turns():
    rng = random.Random(13)
    turns = []
    for conv_id in range(120):
        shared = rng.random() < 0.6
        for turn in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 20])):
            text = rng.choice(["hello", "hällo", "", None]) if not shared or turn > 14 else f"turn {turn}"
            turns.append((conv_id, turn, ROLES[turn % 2], text, "x", "y"))
    turns += [(500, None, "user", "first", "x", "y"), (500, 0, None, "second", "x", "y"), (500, 0, None, "second", "x", "y")]
    return turns + [(501, 1, "user", "long " * 50_000, "x", "y")]


@pytest.mark.parametrize("piece_ids, band", [(3, 2), (10_000, 8)])
def test_every_node_equals_the_plain_trie(spark, monkeypatch, piece_ids, band):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", piece_ids)
    monkeypatch.setattr(prefix_trie, "LEAST_BAND", band)
    turns, silent = made_up_turns(), [900, 901]
    ids = spark.createDataFrame([(conv_id,) for conv_id in [*silent, 5]], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), Scratch(spark, "test"), ids)
    rows = [tuple(row) for row in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_trie(turns, silent)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), Scratch(spark, "test")).count() == 0
