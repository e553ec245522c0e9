"""A class-based bigram language model trained and applied on the cluster.

Every word belongs to one class. A text's probability is the product of the transitions from class to
class and of each word's share in its class. Exchange clustering finds the classes: each round moves the
words to the classes in which their neighbours make them most probable, under the transitions of the
round before, and only half of the words may move at a time so that neighbours do not swap back and forth.
Rounds go on until the likelihood of the training texts no longer rises.

Words are 64-bit hashes (see :mod:`worklens.llm.hashing`). Every word that occurs :data:`OWN_COUNT` times is
clustered by itself; rarer words change class with those of the same ending, and their counts reach the
documents through a join. Neighbours are counted once, in a table dealt over the tasks by word, and each task
chooses the classes of its words. Every task knows the clustered words: 16 bytes for each while texts are read, and one
byte, its class, in each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.hashing import Words, hash_words, mix, text_chunks
from worklens.sources.store import save_table

#: Occurrences from which a word is clustered by itself.
OWN_COUNT = 10
ENDINGS, CLASSES = 4096, 64
#: Clustering ends when two rounds, one for each half of the words, raise the log10 likelihood of a token by less.
TOLERANCE = 1e-3
#: Neighbours counted in one row of their table, about, and tokens that a task holds before it passes their pairs on.
ROW_PAIRS, HELD_TOKENS = 200_000, 1_000_000
#: Added to every count, also to that of one unseen word per class.
SMOOTHING = 0.1
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

_END = np.array([0x5EED], np.uint64)


def _endings(words: Words) -> np.ndarray:
    """A number below :data:`ENDINGS` for the last three bytes of each word."""
    last = np.zeros(len(words.code), np.uint64)
    for k in range(1, 4):
        at = words.end - k
        last = last * np.uint64(257) + np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mix(last) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """``word, ending, n`` over the rows ``text``; each text also has one end, with ending -1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        texts = size = 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, ending, n = map(np.concatenate, zip(*held))
            word, first, group = np.unique(word, return_index=True, return_inverse=True)
            return word, ending[first], np.bincount(group, n).astype(np.int64)

        def batch_of(word, ending, n) -> pa.RecordBatch:
            return pa.record_batch([word.view(np.int64), ending, n], names=["word", "ending", "n"])

        for batch in batches:
            texts += len(batch)
            for _, data, bounds in text_chunks(batch.column(0)):
                words = hash_words(data, bounds)
                if not len(words.code):
                    continue
                word, first, n = np.unique(words.code, return_index=True, return_counts=True)
                held.append((word, _endings(words)[first], n))
                size += len(word)
            if size > COUNTED_WORDS:
                held = [merged()]
                if len(held[0][0]) > COUNTED_WORDS // 2:
                    yield batch_of(*held.pop())
                size = sum(len(h[0]) for h in held)
        if held:
            yield batch_of(*merged())
        if texts:
            yield batch_of(_END, np.array([-1]), np.array([texts]))

    return (documents.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """Counts that every task knows. Units are words or endings that change class as one."""

    word: np.ndarray    # clustered words, sorted; the unit of each is ENDINGS plus its place
    count: np.ndarray   # their training counts
    units: int          # number of units; the last is the end of a text
    tokens: int         # training tokens
    distinct: int       # distinct training tokens

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places among the clustered words, and whether each word is one."""
        if not len(self.word):
            return np.zeros(len(code), np.int64), np.zeros(len(code), bool)
        at = np.minimum(np.searchsorted(self.word, code), len(self.word) - 1)
        return at, self.word[at] == code


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The vocabulary, and per unit its tokens and distinct words in training."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = F.col("ending") == -1
    common = counts.where((F.col("n") >= OWN_COUNT) & ~end).select("word", "n").toArrow()
    word, count = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(word)
    word, count = word[order], count[order]
    units = ENDINGS + len(word) + 1
    size, kinds = np.zeros(units), np.zeros(units)
    rare = counts.where((F.col("n") < OWN_COUNT) & ~end).groupBy("ending").agg(F.sum("n"), F.count(F.lit(1)))
    for ending, n, k in rare.collect():
        size[ending], kinds[ending] = n, k
    size[ENDINGS:-1], kinds[ENDINGS:-1] = count, 1
    size[-1] = sum(row[0] for row in counts.where(end).select("n").collect())
    kinds[-1] = float(size[-1] > 0)
    return Vocabulary(word, count, units, int(tokens), int(distinct)), size, kinds


def _log_count(n: np.ndarray | Column):
    return np.log10(n + SMOOTHING) if isinstance(n, np.ndarray) else F.log10(n + SMOOTHING)


def _as_units(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """Texts as units of 32 bits, with what clustered words add to the score, and the other words."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(2)):
                words = hash_words(data, bounds)
                at, common = vocabulary.find(words.code)
                units = np.where(common, ENDINGS + at, _endings(words)).astype("<u4")
                logs = np.where(common, _log_count(vocabulary.count[at]) if len(vocabulary.word) else 0, 0.0)
                cuts = words.first
                sums = np.concatenate([[0], np.cumsum(logs)])
                known = np.concatenate([[0], np.cumsum(common)])
                other = words.code[~common].view(np.int64)
                n_other = cuts - known[cuts]
                size = len(bounds) - 1
                yield pa.record_batch([
                    batch.column(0).slice(first, size), batch.column(1).slice(first, size), np.diff(cuts),
                    np.diff(known[cuts]), np.diff(sums[cuts]),
                    pa.array([units[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(n_other, pa.int32()), pa.array(other))],
                    names=["doc_id", "held_out", "n_words", "n_common", "common_log", "units", "others"])

    ident = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(convert, f"doc_id {ident}, held_out boolean, n_words long, n_common long, "
                                         "common_log double, units binary, others array<long>")


def _neighbours(texts: DataFrame, units: int, tokens: int) -> DataFrame:
    """``part, unit, other, n``: how often units stand next to each other in texts; all rows of a unit are in one part.

    The last three are arrays of 32-bit numbers. ``other`` is twice the neighbour, plus one if it follows.
    """
    parts = 2 * tokens // ROW_PAIRS + 1

    def row(part: int, key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = (key >> np.uint64(32), key & np.uint64(0xFFFFFFFF), n)
        return pa.record_batch([pa.array([part], pa.int64()), *(pa.array([c.astype("<u4").tobytes()], pa.binary()) for c in columns)],
                               names=["part", "unit", "other", "n"])

    def pairs(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        left, right = pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)
        key = np.concatenate([left << np.uint64(32) | right << np.uint64(1) | np.uint64(1), right << np.uint64(32) | left << np.uint64(1)])
        part = (mix(key >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((key, part))
        key, part, n = key[order], part[order], np.concatenate([n, n])[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield row(part[a], key[a:b], n[a:b])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ends = [], 0, np.array([units - 1], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                unit = np.frombuffer(ends + ends.join(batch.column(0).slice(at, 500).to_pylist()) + ends, "<u4").astype(np.uint64)
                held.append(unit[:-1] << np.uint64(32) | unit[1:])
                size += len(unit)
                if size > HELD_TOKENS:
                    yield from pairs(held)
                    held, size = [], 0
        if held:
            yield from pairs(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (values for batch in batches for values in zip(*(column.to_pylist() for column in batch.columns)))
        for part, same in groupby(rows, key=lambda values: values[0]):
            unit, other, n = (np.frombuffer(b"".join(column), "<u4") for column in list(zip(*same))[1:])
            key, group = np.unique(unit.astype(np.uint64) << np.uint64(32) | other, return_inverse=True)
            yield row(part, key, np.bincount(group, n))

    schema = "part long, unit binary, other binary, n binary"
    return (texts.select("units").mapInArrow(count, schema).repartition("part").sortWithinPartitions("part")
            .mapInArrow(merge, schema))


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for k in range(len(batch)):
            yield tuple(np.frombuffer(batch[name][k].as_buffer(), "<u4") for name in ("unit", "other", "n"))


def _class_pairs(neighbours: DataFrame, shared: Broadcast) -> np.ndarray:
    """How often each class (column) follows each class (row)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = shared.value, np.zeros(CLASSES * CLASSES)
        for unit, other, n in _arrays(batches):
            after = (other & 1) == 1
            total += np.bincount(of[unit[after]].astype(np.int64) * CLASSES + of[other[after] >> 1], n[after], CLASSES * CLASSES)
        yield pa.record_batch([np.arange(CLASSES * CLASSES), total.astype(np.int64)], names=["place", "n"])

    table = np.zeros(CLASSES * CLASSES)
    for place, n in neighbours.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        table[place] = n
    return table.reshape(CLASSES, CLASSES)


def _moves(neighbours: DataFrame, shared: Broadcast, logs: np.ndarray, mass: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of one half that fit another class better, and these classes."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value
        for unit, other, n in _arrays(batches):
            moving = (mix(unit.astype(np.uint64)) >> np.uint64(63) == half) & (unit != len(of) - 1)
            own, row = np.unique(unit[moving], return_inverse=True)
            other = other[moving]
            place = row * (2 * CLASSES) + (other & 1) * CLASSES + of[other >> 1]
            matrix = np.bincount(place, n[moving], len(own) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            before, after = matrix[:, :CLASSES], matrix[:, CLASSES:]
            gain = after @ logs.T + before @ logs - after.sum(axis=1, keepdims=True) * np.log10(mass)
            gain[:, 0] = -np.inf
            best = gain.argmax(axis=1)
            moved = best != of[own]
            yield pa.record_batch([own[moved].astype(np.int64), best[moved].astype(np.int16)], names=["unit", "class"])

    moves = neighbours.mapInArrow(choose, "unit long, class short").toArrow()
    return moves["unit"].to_numpy(), moves["class"].to_numpy()


def exchange_classes(neighbours: DataFrame, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every unit, and the log10 transitions between classes, at the best likelihood seen.

    Units begin in classes by their order of size. The last unit, the end of a text, keeps class 0 to itself.
    """
    of = np.zeros(len(size), np.uint8)
    of[np.argsort(-size[:-1], kind="stable")] = 1 + np.arange(len(size) - 1) % (CLASSES - 1)
    reached: list[float] = []
    while True:
        shared = neighbours.sparkSession.sparkContext.broadcast(of)
        follow = _class_pairs(neighbours, shared)
        logs = np.log10((follow + SMOOTHING) / (follow + SMOOTHING).sum(axis=1, keepdims=True))
        mass = np.bincount(of, size, CLASSES) + SMOOTHING
        likelihood = float((follow * logs).sum() - (size * np.log10(mass)[of]).sum()) / max(1.0, size.sum())
        if not reached or likelihood > reached[-1]:
            best = of, logs
        reached.append(max([likelihood, *reached[-1:]]))
        if len(reached) > 2 and reached[-1] - reached[-3] < TOLERANCE:
            shared.unpersist()
            return best
        unit, kind = _moves(neighbours, shared, logs, mass, len(reached) % 2)
        shared.unpersist()
        of = of.copy()
        of[unit] = kind


def score_texts(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Trains on the rows outside ``held_out`` and scores all rows by log10 probability.

    Returns ``<id_col>, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are a text's
    words and one end. ``score`` is that of the class model, ``base_score`` that of single words by smoothed
    frequency; ``n_known`` tokens occur in training. A NULL or empty text is just an end. Repeated rows count
    and are scored one by one; without any training rows all words are unseen. Other columns are ignored.
    """
    rows = documents.select(documents[id_col].alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            documents[text_col].cast("string").alias("text"))
    context = documents.sparkSession.sparkContext
    counts = save_table(count_words(rows.where(~F.col("held_out"))), "word-counts")
    vocabulary, size, kinds = _vocabulary(counts)
    texts = save_table(_as_units(rows, context.broadcast(vocabulary)).withColumn("row", F.monotonically_increasing_id()), "unit-texts")
    neighbours = save_table(_neighbours(texts.where(~F.col("held_out")), vocabulary.units, vocabulary.tokens), "neighbours")
    of, transitions = exchange_classes(neighbours, size)
    # A class shares its probability among its words and one unseen word.
    spread = np.log10(np.bincount(of, size, CLASSES) + SMOOTHING * (np.bincount(of, kinds, CLASSES) + 1))
    shared = context.broadcast((of, transitions, spread))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, transitions, spread = shared.value
        for batch in batches:
            logs = []
            for units in batch.column(1):
                kind = np.concatenate([[0], of[np.frombuffer(units.as_py(), "<u4")], [0]])
                logs.append(float(transitions[kind[:-1], kind[1:]].sum() - spread[kind[1:]].sum()))
            yield pa.record_batch([batch.column(0), pa.array(logs, pa.float64())], names=["row", "class_log"])

    others = texts.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = (others.join(counts.select("word", "n"), on="word", how="left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * _log_count(F.coalesce("n", F.lit(0)))).alias("rare_log")))
    ends = float(size[-1])
    logs = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) + float(np.log10(ends + SMOOTHING))
    tokens = F.col("n_words") + 1
    return (texts.drop("units", "others").join(texts.select("row", "units").mapInArrow(follow, "row long, class_log double"), on="row")
            .join(rare, on="row", how="left").select(
        F.col("doc_id").alias(id_col), "held_out", tokens.alias("n_tokens"),
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - tokens * float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)))).alias("base_score"),
        (logs + F.col("class_log")).alias("score")))
