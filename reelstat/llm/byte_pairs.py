"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid encoding, and so one last
token. That token is the one whose predecessor, the last token of the prefix
before it, may stand next to it: two tokens may when their joined bytes encode
to just these two. One integer for each prefix therefore holds the encodings of
all of them. Appending bytes extends the list, and after an edit only the
prefixes near it are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from reelstat.llm.arrow_rows import map_slices
from reelstat.llm.recent import Recent
from reelstat.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """Encoding and decoding of byte strings with a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Every ending of a token, with its rank where it is a token itself.
        self.endings = {token[start:]: -1 for token in ranks for start in range(len(token))} | ranks
        self.longest = max(map(len, ranks))
        self._alone = Recent(lambda rank: self.merged(self.tokens[rank]) == [rank])
        self._neighbours = Recent(lambda pair: self.merged(self.tokens[pair >> 32] + self.tokens[pair & 0xFFFFFFFF]) == [pair >> 32, pair & 0xFFFFFFFF])

    def merged(self, data: bytes) -> list[int]:
        """The encoding by definition: join the lowest-ranked neighbours until none can be joined."""
        rank, never = self.ranks.get, len(self.ranks) + 256
        parts = [data[at : at + 1] for at in range(len(data))]
        joined = [rank(one + other, never) for one, other in zip(parts, parts[1:])]
        while joined and (lowest := min(joined)) < never:
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], never)
        return [self.ranks[part] for part in parts]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens may stand next to each other in an encoding."""
        return self._neighbours[left << 32 | right]

    def _last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The one token that can end the prefix of this length, given those of shorter prefixes."""
        tokens, start = [], end - 1
        while start >= 0 and (rank := self.endings.get(data[start:end])) is not None:
            if rank >= 0:
                tokens.append((start, rank))
            start -= 1
        for start, rank in reversed(tokens):
            if self._neighbours[last[start - 1] << 32 | rank] if start else self._alone[rank]:
                return rank
        raise ValueError("the ranks lack a token for a single byte")

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """The last tokens of all prefixes of ``data``, given those of its first ``len(last)`` ones."""
        last = list(last)
        for end in range(len(last) + 1, len(data) + 1):
            last.append(self._last_token(data, end, last))
        return last

    def edited(self, last: list[int], data: bytes, start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``new`` in place of bytes start to end, and its last tokens.

        Behind the edit, once as many prefixes in a row as the longest token
        has bytes end in the same tokens as before, all further ones do too.
        """
        changed = data[:start] + new + data[end:]
        shift, same, now = len(new) - (end - start), 0, last[:start]
        while len(now) < len(changed):
            now.append(self._last_token(changed, len(now) + 1, now))
            before = len(now) - shift
            same = same + 1 if len(now) > start + len(new) and last[before - 1] == now[-1] else 0
            if same >= self.longest:
                return changed, now + last[before:]
        return changed, now

    def ids(self, last: list[int]) -> list[int]:
        """The encoding of the whole string, read from its end."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        """The encoding of one match of the split pattern; a whole token stands for itself."""
        whole = self.ranks.get(data)
        return self.ids(self.extend([], data)) if whole is None else [whole]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class TextEncoder:
    """Encodes texts split by the pattern, and remembers the ids of recent words as packed integers.

    No match of the pattern runs on over a single space between other
    characters, so texts are cut there first, which is much faster. Texts in
    which a space has white space next to it are split by the pattern alone.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.irregular = re.compile(r" \s|\s |^ | $").search
        self.packed = Recent(self._pack)

    def _pack(self, word: str) -> bytes:
        matches = self.split(word)
        if len(matches) > 1:
            return b"".join(map(self.packed.__getitem__, matches))
        return np.array(self.pairs.encode(word.encode()), "<u4").tobytes()

    def words(self, text: str) -> list[str]:
        if not text:
            return []
        regular = "\0" not in text and not self.irregular(text)
        return text.replace(" ", "\0 ").split("\0") if regular else self.split(text)

    def packed_ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        New words are encoded in alphabetical order, each going on from the
        prefix that it shares with the one before.
        """
        texts = list(texts)
        new = self.packed.unknown({word for text in texts for word in self.words(text)})
        matches = self.packed.unknown({match for word in new for match in self.split(word)})
        before, last = b"", []
        for match in sorted(match.encode() for match in matches):
            last = self.pairs.extend(last[: len(commonprefix((before, match)))], match)
            whole = self.pairs.ranks.get(match)
            ids = self.pairs.ids(last) if whole is None else [whole]
            self.packed.add(match.decode(), np.array(ids, "<u4").tobytes())
            before = match
        for text in texts:
            yield b"".join(map(self.packed.__getitem__, self.words(text)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a rank file, built once in each Python worker."""
    return TextEncoder(BytePairs(read_ranks(path)))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` for every document; null and empty texts have no ids."""

    def each(rows: list[tuple]) -> Iterable[tuple]:
        packed = text_encoder(rank_file).packed_ids(text or "" for _, text in rows)
        return ((doc_id, np.frombuffer(ids, "<i4")) for (doc_id, _), ids in zip(rows, packed))

    return map_slices(docs.select("doc_id", "text"), each, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` after encoding each text and decoding its ids.

    Digests are taken where the ids are made, so ids never leave the task.
    """

    def each(rows: list[tuple]) -> Iterable[tuple]:
        encoder = text_encoder(rank_file)
        for (doc_id, _), packed in zip(rows, encoder.packed_ids(text or "" for _, text in rows)):
            decoded = encoder.pairs.decode(np.frombuffer(packed, "<u4").tolist())
            yield doc_id, len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return map_slices(docs.select("doc_id", "text"), each, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE))
