"""Benchmark decontamination: items found in documents, also slightly changed, by SimHash windows.

Every item is cut into all its windows of a size that suits its length, and each window gets a 64-bit
SimHash of its words. Documents are covered with windows of the same sizes at regular steps, so close
together that an unchanged stretch of an item always holds one. Fingerprints that differ in at most three
bits agree in one of four 16-bit blocks, so a table per block finds all of them. Each find is lined up
with its item and decided by the exact similarity of weighted word shingles.

Items are few against documents, so their windows go to every task and the documents are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.hashing import Words, hash_words, shingles, text_chunks

RADIUS, BLOCKS, WIDTH = 3, 4, 5
#: Characters of items that one pass over the documents searches for.
PASS_CHARACTERS = 20_000_000


def window_step(n_words: int, percent: int, width: int = WIDTH) -> int:
    """The step between document windows for an item of ``n_words``; a window is two steps long.

    At the wanted similarity an item loses few shingles. A changed word inside costs ``width`` of them, so
    either only words near the ends have changed or the change leaves one long half. Three steps fit into
    what is left, which then holds a whole window wherever the steps fall.
    """
    lost = (n_words - width + 1) * (100 - percent) // (100 + percent)
    inside = lost // width
    run = (n_words - lost % width - inside) // (inside + 1) if inside else n_words - lost
    step = 1
    while 3 * (2 * step) - 1 <= run and step < 64:
        step *= 2
    return step


def _fingerprints(codes: np.ndarray, step: int, stride: int) -> np.ndarray:
    """SimHash of the ``2 * step`` words from every ``stride``-th word on; ``stride`` is 1 or ``step``."""
    votes = np.unpackbits(codes.view(np.uint8)).reshape(-1, 64)
    if stride == 1:
        total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])
        votes = total[2 * step:] - total[:-2 * step]
    else:
        votes = votes[:len(votes) // step * step]
        size = 1
        while size < step:
            votes = votes[::2] + votes[1::2]
            size *= 2
        votes = votes[:-1] + votes[1:]
    return np.packbits(votes > step, axis=1).view(np.uint64).ravel()


def _shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    none = np.zeros(0, np.int64)
    return np.unique(shingles(Words(codes, np.array([0, len(codes)]), none, none, none), width)[0])


class Frequencies(NamedTuple):
    """In how many different item texts a shingle occurs; those not listed occur in one or none."""

    texts: int = 1
    shingle: np.ndarray = np.zeros(0, np.uint64)  # sorted
    count: np.ndarray = np.zeros(0, np.int64)


def shingle_frequencies(items: DataFrame, width: int = WIDTH) -> Frequencies:
    """Frequencies over the column ``text`` of a whole benchmark, in which repeated texts count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column(0)):
                words = hash_words(data, bounds)
                codes = [words.code[a:b] for a, b in zip(words.first[:-1], words.first[1:]) if b - a >= width]
                # The NULL after the shingles of a text counts the texts.
                sets = [[*_shingle_set(code, width).view(np.int64).tolist(), None] for code in codes]
                yield pa.record_batch([pa.array([blake2b(code.tobytes(), digest_size=16).digest() for code in codes], pa.binary()),
                                       pa.array(sets, pa.list_(pa.int64()))], names=["words", "shingles"])

    counts = (items.select("text").mapInArrow(cut, "words binary, shingles array<long>").dropDuplicates(["words"])
              .select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
              .where("shingle is null or n > 1").toArrow())
    shared = counts.filter(counts["shingle"].is_valid())
    shingle = shared["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return Frequencies(sum(counts.filter(counts["shingle"].is_null())["n"].to_pylist()), shingle[order], shared["n"].to_numpy()[order])


class ItemIndex:
    """The windows of all items by step, and the shingles of each item, weighted by their frequencies."""

    def __init__(self, items: list[tuple[object, str]], percent: int, width: int = WIDTH, frequencies: Frequencies = Frequencies()):
        self.percent, self.width = percent, width
        self.ids, self.sizes, self.sets = [], [], []
        windows: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            words = hash_words(data, np.array([0, len(data)]))
            if len(words.code) < width:
                continue
            step = window_step(len(words.code), percent, width)
            windows.setdefault(step, []).append((_fingerprints(words.code, step, 1), len(self.ids)))
            self.ids.append(item)
            self.sizes.append(len(words.code))
            self.sets.append(_shingle_set(words.code, width))
        # A shingle that many different items share says less about any of them.
        self.known, self.weights = frequencies.shingle, np.log1p(frequencies.texts / frequencies.count)
        self.rare = float(np.log1p(frequencies.texts))
        self.tables = {step: self._tables(found) for step, found in windows.items()}

    @staticmethod
    def _tables(found: list[tuple[np.ndarray, int]]) -> tuple:
        prints = np.concatenate([p for p, _ in found])
        item = np.repeat([i for _, i in found], [len(p) for p, _ in found])
        offset = np.concatenate([np.arange(len(p)) for p, _ in found])
        blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
        orders = [np.argsort(blocks[:, b], kind="stable") for b in range(BLOCKS)]
        starts = [np.searchsorted(blocks[order, b], np.arange((1 << 16) + 1)) for b, order in enumerate(orders)]
        return prints, item, offset, orders, starts

    def _near(self, prints: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (document window, item window) within the radius."""
        own, _, _, orders, starts = self.tables[step]
        blocks, pairs = prints.view(np.uint16).reshape(-1, BLOCKS), []
        for b in range(BLOCKS):
            begin, end = starts[b][blocks[:, b]], starts[b][blocks[:, b].astype(np.int64) + 1]
            hit = np.flatnonzero(end > begin)
            n = (end - begin)[hit]
            window = np.repeat(hit, n)
            entry = orders[b][np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - begin[hit], n)]
            near = np.bitwise_count(prints[window] ^ own[entry]) <= RADIUS
            pairs.append((window[near], entry[near]))
        return tuple(np.concatenate(x) for x in zip(*pairs))

    def _weight(self, hashes: np.ndarray) -> float:
        if not len(self.known):
            return self.rare * len(hashes)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return float(np.where(self.known[at] == hashes, self.weights[at], self.rare).sum())

    def similarity(self, item: int, codes: np.ndarray) -> float:
        """Weighted Jaccard similarity of the shingle sets of an item and of a run of words."""
        other = _shingle_set(codes, self.width)
        both = self._weight(np.intersect1d(self.sets[item], other, assume_unique=True))
        return both / (self._weight(self.sets[item]) + self._weight(other) - both)

    def search(self, words: Words) -> dict[tuple[int, int], tuple[float, int]]:
        """Best ``similarity, first word`` for each text and item that reach the wanted similarity."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for step, (_, items, offsets, _, _) in self.tables.items():
            if len(words.code) < 2 * step:
                continue
            window, entry = self._near(_fingerprints(words.code, step, step), step)
            text = np.searchsorted(words.first, window * step, side="right") - 1
            inside = window * step + 2 * step <= words.first[text + 1]
            begin = window * step - offsets[entry]
            for t, i, at in np.unique(np.stack([text, items[entry], begin])[:, inside], axis=1).T.tolist():
                first, last = words.first[t], words.first[t + 1]
                similar = self.similarity(i, words.code[max(first, at):min(last, at + self.sizes[i])])
                if 100 * similar >= self.percent and similar > best.get((t, i), (0, 0))[0]:
                    best[t, i] = similar, int(max(first, at) - first)
        return best


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", percent: int = 75) -> DataFrame:
    """Benchmark items in documents: ``<id_col>, item_id, similarity, first_word``, a row for each pair.

    A document holds an item if a run of words as long as the item has a weighted Jaccard similarity of at
    least ``percent`` hundredths with it, over sets of five-word shingles (words as in
    :mod:`worklens.llm.hashing`). A shingle weighs less the more different texts of the benchmark hold it;
    items that repeat a text count once, and the shingles that texts share go to every task. Items with fewer than five words, empty or NULL are not searched for;
    empty and NULL documents hold none. Repeated rows are each reported; other columns are ignored. A
    benchmark beyond :data:`PASS_CHARACTERS` is searched for in several passes.
    """
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].cast("string").alias("text")).where("text is not null")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS)
    rows = documents.select(documents[id_col].alias("id"), documents[text_col].cast("string").alias("text"))
    ident, item_type = rows.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {ident}, item_id {item_type}, similarity double, first_word long"
    found = documents.sparkSession.createDataFrame([], schema)
    frequencies = shingle_frequencies(items) if passes else Frequencies()
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        found = found.union(rows.mapInArrow(_searcher(part, percent, frequencies), schema))
    return found.withColumnRenamed("id", id_col)


def _searcher(items: DataFrame, percent: int, frequencies: Frequencies):
    index = ItemIndex([tuple(row) for row in items.collect()], percent, frequencies=frequencies)
    shared = items.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                if found := index.search(hash_words(data, bounds)):
                    texts, items = zip(*found)
                    similar, at = zip(*found.values())
                    yield pa.record_batch([batch.column(0).take(pa.array([first + t for t in texts])),
                                           pa.array([index.ids[i] for i in items]), pa.array(similar), pa.array(at, pa.int64())],
                                          names=["id", "item_id", "similarity", "first_word"])

    return search
