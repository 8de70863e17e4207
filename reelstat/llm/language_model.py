"""Scores of documents by a gated recurrent language model with a class-factored output.

Words are counted over the whole training part of the corpus. Frequent words get
symbols and output slots of their own; every other word belongs to its ending,
which has a slot too. The network predicts the class that holds the slot, then
the slot in it, which costs far less than to choose among all slots at once;
among the words of an ending a word has the share of its smoothed count. So the words of any vocabulary, unknown ones included, have a
probability, and together no more than 1.

Counts of the KNOWN_WORDS most frequent words travel with the tasks. Counts of
all others are joined, after the network has read the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import gated_network
from reelstat.llm.gated_network import SLOTS, Network
from reelstat.llm.scratch import Scratch
from reelstat.sources.tables import read_table

#: Classes of frequent words, and endings that are told apart.
WORD_CLASSES, ENDING_CLASSES = 16, 240
FREQUENT_WORDS = WORD_CLASSES * SLOTS
KNOWN_WORDS = 1 << 16
UNITS = 32
#: The network learns in so many rounds, each from a part of the documents, by at least so many tasks side by side if there are enough partitions.
ROUNDS, LEARNERS = 3, 4
#: More tasks share a round if each has at least so many tokens; and tokens that a task learns from at a time.
#: The longest text sets the number of steps, so a small rest of texts would cost nearly as much as all others.
LEARNER_TOKENS, LEARNED_TOKENS = 200_000, 3_000_000
RATES = (0.01, 0.005, 0.002)
SEED = 11
#: About so many tokens are split and scored together, and so many distinct words with their counts are passed on at a time.
BATCH_TOKENS, COUNTED_WORDS = 2_000_000, 400_000
#: Stands for the end of a text; no word is empty.
END = b""


def words_of(texts: pa.Array | str | None) -> pa.ListArray:
    """Words of each text with A-Z in lower case, then its end; they are separated by spaces and the control characters 9 to 13.

    A single text counts as a column of one.
    """
    if not isinstance(texts, pa.Array):
        texts = pa.array([texts], pa.string())
    # After the space that is added comes an empty word, the end. Texts without words have nothing else.
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(ended)).cast(pa.list_(pa.binary()))


def endings(words: pa.Array) -> np.ndarray:
    """The last two bytes of each word as a number."""
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1]
    signs = np.frombuffer(b"\0\0" + bytes(words.buffers()[2] or b""), np.uint8).astype(np.int32)
    sizes, ends = np.diff(edges), edges[1:]
    return np.where(sizes > 0, signs[ends + 1], 0) + np.where(sizes > 1, signs[ends], 0) * 256


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BATCH_TOKENS tokens, at four bytes each, so that long texts never pile up."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // (4 * BATCH_TOKENS), prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, times`` of all tokens, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, times = words_of(part.column("text")).flatten().value_counts().flatten()
                counts = pa.record_batch([words, pa.array(endings(words), pa.int32()), times], ["word", "ending", "times"])
                for start in range(0, len(words), COUNTED_WORDS):
                    yield counts.slice(start, COUNTED_WORDS)

    partial = docs.select("text").mapInArrow(count, "word binary, ending int, times long")
    return partial.groupBy("word", "ending").agg(F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """How tokens are coded, and what their counts say.

    ``codes`` numbers the known words; other words are coded by the class of their ending, which ``endings`` has for each.
    ``coding`` has symbol, class and slot of each code, ``base`` its share of
    the whole corpus and ``within`` its share of an ending's class, both as
    decimal logarithms and 0 where a join gives them.
    """

    codes: dict[bytes, int]
    endings: np.ndarray
    coding: np.ndarray
    base: np.ndarray
    within: np.ndarray
    #: Tokens and distinct tokens of the corpus, and smoothed counts of the classes of endings.
    tokens: int
    distinct: int
    masses: np.ndarray
    class_bias: np.ndarray
    slot_bias: np.ndarray

    def encode(self, words: pa.ListArray) -> np.ndarray:
        """Codes of the words of all texts, one text after the other."""
        tokens = words.flatten()
        codes = pc.index_in(tokens, pa.array(list(self.codes), pa.binary())).fill_null(-1).to_numpy().copy()
        places = np.flatnonzero(codes < 0)
        codes[places] = len(self.codes) + self.endings[endings(tokens.take(pa.array(places)))]
        return codes


def most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Up to ``most`` words with their counts, the most frequent first; words of nearly equal counts come together or not at all.

    Words are counted by the size of their count first, so that no task sends more to the driver than it needs.
    """
    level, left, lowest = F.floor(F.log2("times") * 32), most, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        lowest = row["level"]
    if lowest is None:
        return []
    found = counts.where(level >= lowest).select("word", "times").collect()
    return sorted(((bytes(word), times) for word, times in found), key=lambda entry: (-entry[1], entry[0]))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table of counts. Its size is bounded: only the most frequent words and endings come to the driver."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    times = dict(most_frequent(counts, KNOWN_WORDS - 1))
    ends = counts.where(F.col("word") == F.lit(END)).first()
    # The end stands first, whatever its count.
    times.pop(END, None)
    known = [(END, ends["times"] if ends else 0), *times.items()]
    codes = {word: code for code, (word, _) in enumerate(known)}
    frequent, number = known[:FREQUENT_WORDS], np.array([times for _, times in known], float)

    ending_of = endings(pa.array(list(codes), pa.binary()))
    by_ending = counts.groupBy("ending").agg(F.sum(F.col("times") + 1).alias("mass"))
    masses_by_ending = dict(by_ending.collect())
    for (_, times), ending in zip(frequent, ending_of.tolist()):
        if times:
            masses_by_ending[ending] -= times + 1
    common = sorted(masses_by_ending, key=lambda key: (-masses_by_ending[key], key))[: ENDING_CLASSES - 1]
    ending_classes = np.zeros(1 << 16, np.int32)
    ending_classes[common] = np.arange(1, len(common) + 1)
    # Each class keeps the share of one more occurrence for words that were never seen.
    masses = np.ones(ENDING_CLASSES)
    for key, mass in masses_by_ending.items():
        masses[ending_classes[key]] += mass

    classes = ending_classes[ending_of]
    # Slots of endings come after those of frequent words. Short integers are sorted fastest.
    symbols = np.concatenate([np.arange(len(frequent)), FREQUENT_WORDS + classes[len(frequent) :], FREQUENT_WORDS + np.arange(ENDING_CLASSES)])
    coding = np.stack([symbols, symbols // SLOTS, symbols % SLOTS], axis=1).astype(np.int16)
    base, within = np.zeros(len(coding)), np.zeros(len(coding))
    base[: len(known)] = np.log10((number + 1) / (tokens + distinct + 1))
    within[len(frequent) : len(known)] = np.log10((number + 1) / masses[classes])[len(frequent) :]

    slots = np.full(FREQUENT_WORDS + -(-ENDING_CLASSES // SLOTS) * SLOTS, 1e-9)
    slots[: len(frequent)] = number[: len(frequent)] + 1
    slots[FREQUENT_WORDS : FREQUENT_WORDS + ENDING_CLASSES] = masses
    slots = slots.reshape(-1, SLOTS)
    weights = slots.sum(axis=1)
    return Vocabulary(
        codes, ending_classes, coding, base, within, tokens, distinct, masses, np.log(weights / weights.sum()), np.log(slots / slots.sum(axis=1, keepdims=True))
    )


def learn_network(docs: DataFrame, vocabulary: Vocabulary) -> Network:
    """A network that has learned from every document once, and from the whole of it.

    Documents are dealt into rounds. In each round tasks start from the same
    weights, learn from the documents of their own partition and return their
    weights, whose mean the next round starts from.
    """
    network = Network.initial(FREQUENT_WORDS + ENDING_CLASSES, UNITS, vocabulary.class_bias, vocabulary.slot_bias, SEED)
    kinds = ", ".join(["learners long", *(f"{name} array<double>" for name in Network.NAMES)])
    schema = pa.schema([("learners", pa.int64()), *((name, pa.list_(pa.float64())) for name in Network.NAMES)])
    dealt = docs.select("text", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(ROUNDS)).alias("round"))
    learners = max(LEARNERS, vocabulary.tokens // (ROUNDS * LEARNER_TOKENS))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, None
        for batch in batches:
            for learners, *weights in zip(*batch.columns):
                weights = [weight.values.to_numpy() for weight in weights]
                sums = weights if sums is None else [own + weight for own, weight in zip(sums, weights)]
                count += learners.as_py()
        if count:
            yield pa.record_batch([[count], *([weight] for weight in sums)], schema=schema)

    for number in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], start: Network = network, rate: float = RATES[number]) -> Iterator[pa.RecordBatch]:
            learned, texts, tokens = start, [], 0
            for batch in batches:
                for part in slices(batch):
                    words = words_of(part.column("text"))
                    for text in np.split(vocabulary.encode(words), words.offsets.to_numpy()[1:-1]):
                        texts.append(text)
                        tokens += len(text)
                        if tokens >= LEARNED_TOKENS:
                            learned, texts, tokens = gated_network.train(learned, texts, vocabulary.coding, rate), [], 0
            learned = gated_network.train(learned, texts, vocabulary.coding, rate)
            if learned is not start:
                yield pa.record_batch([[1], *([weight.ravel().astype(np.float64)] for weight in learned.weights())], schema=schema)

        texts = dealt.where(F.col("round") == number).select("text").coalesce(learners)
        # Tasks add the weights up, so that what comes to the driver doesn't grow with the documents.
        sums = texts.mapInArrow(learn, kinds).repartition(LEARNERS).mapInArrow(added, kinds).toArrow()
        if sums.num_rows:
            (total,) = added(sums.to_batches())
            means = [column[0].values.to_numpy() / total.column(0)[0].as_py() for column in total.columns[1:]]
            network = Network(*(mean.astype(np.float32).reshape(weight.shape) for mean, weight in zip(means, network.weights())))
    return network


def score_tokens(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """What the network and the known words say about each text, and the words whose counts are still to be joined.

    Columns: ``doc_id, n_tokens, n_known, base_score, score, words, classes, here``.
    """
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "words", "classes", "here"]

    def scored(docs: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(docs.column("text"))
        codes, edges = vocabulary.encode(words), words.offsets.to_numpy()
        sizes, size = np.diff(edges).astype(np.int64), len(vocabulary.codes)
        sums = gated_network.score_texts(network, np.split(codes, edges[1:-1]), vocabulary.coding) / log(10)
        sums += np.add.reduceat(vocabulary.within[codes], edges[:-1])
        base = np.add.reduceat(vocabulary.base[codes], edges[:-1])
        places = np.flatnonzero(codes >= size)
        open_words = np.diff(np.searchsorted(places, edges))
        known = sizes - open_words - 1 + int(vocabulary.tokens > 0)
        # Each word comes once for a text, with the number of its places there.
        rare = words.flatten().take(pa.array(places)).dictionary_encode()
        keys = np.repeat(np.arange(len(sizes)), open_words) * len(rare.dictionary) + rare.indices.to_numpy()
        keys, first, here = np.unique(keys, return_index=True, return_counts=True)
        parts = pa.array(np.searchsorted(keys, np.arange(len(edges)) * len(rare.dictionary)), pa.int32())
        lists = [rare.dictionary.take(rare.indices.take(pa.array(first))), pa.array(codes[places[first]] - size), pa.array(here)]
        columns = [docs.column("doc_id"), *map(pa.array, (sizes, known, base, sums)), *(pa.ListArray.from_arrays(parts, values) for values in lists)]
        return pa.record_batch(columns, names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(scored, slices(batch))

    kinds = "doc_id long, n_tokens long, n_known long, base_score double, score double, words array<binary>, classes array<int>, here array<long>"
    return docs.select("doc_id", "text").mapInArrow(score, kinds)


def log_likelihoods(docs: DataFrame, training: Column, scratch: Scratch) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``training`` tells the documents to learn from. ``score`` is the decimal
    logarithm of the model's probability of the whole text with its end,
    ``base_score`` that of single words by their smoothed share of the training
    tokens, of which there are ``train_tokens``. ``n_known`` counts the tokens
    that occur among them. Null texts count as empty and have their end as only
    token. Repeated rows are scored each, further columns are not read, and
    without training documents every word is unknown.
    """
    learned_from = docs.where(training)
    counts = scratch.store(word_counts(learned_from), "counts")
    vocabulary = learn_vocabulary(counts)
    network = learn_network(learned_from, vocabulary)
    scored = score_tokens(docs, vocabulary, network).withColumn("row", F.monotonically_increasing_id())
    scored = scratch.store(scored, "scored")

    # Known words are not among these, so none of the words is in very many texts of the training part.
    rare = scored.select("row", F.inline(F.arrays_zip("words", "classes", "here"))).withColumnRenamed("words", "word")
    found = rare.join(counts.select("word", "times"), "word", "left").withColumn("smoothed", F.coalesce("times", F.lit(0)) + 1)
    masses = F.get(F.lit([float(mass) for mass in vocabulary.masses]), F.col("classes"))
    base = F.log10("smoothed") - log10(vocabulary.tokens + vocabulary.distinct + 1)
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("times").isNotNull(), F.col("here")).otherwise(0)).alias("more_known"),
        F.sum(F.col("here") * base).alias("more_base"),
        F.sum(F.col("here") * (F.log10("smoothed") - F.log10(masses))).alias("more"),
    )
    zero = F.lit(0)
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more", zero)).alias("score"),
    )


def held_out() -> Column:
    """Documents that nothing is learned from: those whose crc32 of the id as text leaves 2 when divided by 7."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihoods of all documents by a model that learned from six sevenths of them."""
    scores = log_likelihoods(read_table(spark, tables_dir, "documents"), ~held_out(), Scratch(spark, "language-model"))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
