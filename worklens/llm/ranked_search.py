"""The best documents for each query by a term-weighted score, found through bit-sliced Bloom signatures.

Every document sets some bits of a signature for each of its terms, and again for each power of two that a
term's frequency reaches. Signatures of a block of documents are stored by bit: a slice holds one bit of
every document. The conjunction of a term's slices overestimates the documents that hold it. Terms' highest
possible shares in the score, summed over the slices, therefore never lie below a document's score.

A search takes three passes over the slices or texts. The documents with the highest bounds are scored first;
their scores set, for each query, a mark that its last hit reaches at least. All other documents whose bound
reaches the mark are scored exactly too, from their texts; the rest cannot be among the hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm import hashing
from worklens.sources.store import save_table

#: Slices per term and bits of a signature per term: about one in 20,000 absent terms seems present.
SLICES, BITS = 14, 20
#: Terms of the documents sorted by size at a time, documents of a group that shares a signature length, and
#: the most bits of a signature and of a group. Too short a signature only makes bounds higher.
BLOCK_TERMS, GROUP, LONGEST, GROUP_BITS = 2_000_000, 1024, 1 << 21, 1 << 26
#: Levels of frequency with bits of their own: 1, 2, 4 and 8 times or more.
LEVELS = 4
#: Queries are searched for in passes of so many different terms.
PASS_TERMS = 20_000

_FOLD = np.full(256, 32, np.uint8)
_KEPT = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
_FOLD[_KEPT] = _KEPT
_FOLD[65:91] += 32
_LEVEL = np.random.default_rng(7).integers(1, 1 << 63, LEVELS, dtype=np.uint64)


def text_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of texts in order, and the bounds of each text's terms.

    A term is a longest run of ASCII letters, digits and characters beyond ASCII; only A-Z are lowered.
    """
    words = hashing.hash_words(_FOLD[data], bounds, fold=False)
    return words.code, words.first


def _frequencies(terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and frequency of every different term of every text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], terms[at], np.diff(at, append=len(terms))


def _places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits of each term at a level in a signature of ``width`` bits: one row of :data:`SLICES` per term."""
    code = hashing.mix(terms ^ _LEVEL[level])
    low, step = code & np.uint64(0xFFFFFFFF), (code >> np.uint64(32)) | np.uint64(1)
    return ((low[:, None] + step[:, None] * np.arange(SLICES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def slice_group(text: np.ndarray, terms: np.ndarray, times: np.ndarray, documents: int) -> np.ndarray:
    """Signatures of up to ``documents`` texts by bit: a row per bit, with one bit per text."""
    entries = np.bincount(text, np.minimum(np.log2(times).astype(int) + 1, LEVELS), documents)
    width = min(max(64, int(entries.max(initial=0)) * BITS), LONGEST)
    bits = np.zeros((width, -(-documents // 8) * 8), bool)
    for level in range(LEVELS):
        reached = times >= 1 << level
        places = _places(terms[reached], level, width)
        bits[places.ravel(), np.repeat(text[reached], SLICES)] = True
    return np.packbits(bits, axis=1)


class Queries(NamedTuple):
    """Queries as weights of their terms: entry ``i`` gives ``term[i]`` the weight ``weight[i]`` in query ``query[i]``."""

    ids: pa.Array
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    total_terms: int
    total_documents: int

    def lengths(self, n: np.ndarray) -> np.ndarray:
        """What a document's number of terms adds below the fraction, 100 for one of mean length."""
        return 50 + (50 * n * self.total_documents) // self.total_terms

    def matrix(self) -> np.ndarray:
        out = np.zeros((len(self.ids), len(self.terms)), np.float32)
        out[self.query, self.term] = self.weight
        return out


def _share(times: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """A term's part of its weight, in millionths, in a document that holds it so many times."""
    return (1_000_000_000 * times) // (1000 * times + 20 * length)


def _bounds(slices: np.ndarray, count: int, length: np.ndarray, queries: Queries, weights: np.ndarray) -> np.ndarray:
    """For each query and document of a group a number that its score does not exceed."""
    share = np.zeros((len(queries.terms), count), np.float32)
    candidates = np.arange(len(queries.terms))
    for level in range(LEVELS):
        # A term that no document seems to hold more often needs no look at the next level.
        found = np.bitwise_and.reduce(slices[_places(queries.terms[candidates], level, len(slices))], axis=1)
        some = found.any(axis=1)
        candidates, found = candidates[some], found[some]
        if not len(candidates):
            break
        most = (2 << level) - 1 if level < LEVELS - 1 else 1 << 40
        worth = _share(most, length) if level < LEVELS - 1 else np.full(count, 1_000_000)
        held = np.unpackbits(found, axis=1, count=count).astype(bool)
        if level:
            held &= share[candidates] > 0
        share[candidates] = np.where(held, worth.astype(np.float32), share[candidates])
    # Single precision is wrong by far less than one part in a thousand.
    present = share.any(axis=1)
    return (weights[:, present] @ share[present]) * np.float32(1.001)


def _score(text_of: np.ndarray, first: np.ndarray, queries: Queries, document: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact scores of pairs of a document (position in ``first``) and a query."""
    document_at, term, times = _frequencies(text_of, first)
    place = np.searchsorted(queries.terms, term)
    place[place == len(queries.terms)] = 0
    known = queries.terms[place] == term
    frequency = np.zeros((len(first) - 1, len(queries.terms)), np.int64)
    frequency[document_at[known], place[known]] = times[known]
    length = queries.lengths(np.diff(first))
    begin = np.searchsorted(queries.query, np.arange(len(queries.ids) + 1))
    out = np.zeros(len(document), np.int64)
    for q in np.unique(query):
        own, at = slice(begin[q], begin[q + 1]), np.flatnonzero(query == q)
        times = frequency[document[at]][:, queries.term[own]]
        out[at] = (queries.weight[own] * _share(times, length[document[at], None])).sum(axis=1)
    return out


class SearchIndex:
    """Signatures of a corpus and its texts, see :func:`build_index`."""

    def __init__(self, documents: DataFrame, blocks: DataFrame):
        self._documents, self._blocks, self.spark = documents, blocks, documents.sparkSession
        totals = blocks.agg(F.sum("with_terms"), F.sum("terms")).first()
        self.total_documents, self.total_terms = totals[0] or 0, totals[1] or 0

    def _document_frequencies(self, terms: np.ndarray) -> np.ndarray:
        """How many documents hold each term, counted over all texts."""
        shared = self.spark.sparkContext.broadcast(terms)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, total = shared.value, np.zeros(len(shared.value), np.int64)
            for batch in batches:
                for _, data, bounds in hashing.text_chunks(batch.column(0)):
                    codes, first = text_terms(data, bounds)
                    place = np.searchsorted(terms, codes)
                    place[place == len(terms)] = 0
                    known = np.flatnonzero(terms[place] == codes)
                    text = np.searchsorted(first, known, side="right") - 1
                    total += np.bincount(np.unique(text * len(terms) + place[known]) % len(terms), minlength=len(terms))
            held = np.flatnonzero(total)
            yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "n"])

        found = self._documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros(len(terms), np.int64)
        out[found["term"].to_numpy(np.int64)] = found["n"]
        return out

    def _weigh(self, ids: pa.Array, texts: pa.Array) -> Queries:
        """The terms of each query once, with weights that fall with the number of documents holding them."""
        codes, counts = [], []
        for _, data, bounds in hashing.text_chunks(texts):
            terms, first = text_terms(data, bounds)
            codes.append(terms)
            counts.append(np.diff(first))
        codes, first = np.concatenate(codes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        query, code, _ = _frequencies(codes, first)
        terms, term = np.unique(code, return_inverse=True)
        held = self._document_frequencies(terms)
        weight = np.floor(1000 * np.log((2 * self.total_documents + 2) / (2 * held + 1))).astype(np.int64)
        return Queries(ids, terms, query, term, weight[term], max(self.total_terms, 1), self.total_documents)

    def _candidates(self, queries: Queries, marks: np.ndarray | None, k: int) -> DataFrame:
        """``key, query`` of the documents of each block with the highest bounds, or of all whose bound reaches a mark."""
        shared = self.spark.sparkContext.broadcast((queries, marks))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, marks = shared.value
            weights = queries.matrix()
            for batch in batches:
                for row in batch.to_pylist():
                    keys, n = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["sizes"], np.int64)
                    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
                    bounds = _bounds(slices, len(keys), queries.lengths(n), queries, weights)
                    if marks is None:
                        best = np.argpartition(-bounds, min(k, len(keys)) - 1, axis=1)[:, :k]
                        query = np.repeat(np.arange(len(bounds)), best.shape[1])
                        document = best.ravel()
                        some = bounds[query, document] > 0
                        query, document = query[some], document[some]
                    else:
                        query, document = np.nonzero((bounds >= marks[:, None]) & (bounds > 0))
                    yield pa.record_batch([keys[document], query.astype(np.int32), bounds[query, document]], names=["key", "query", "bound"])

        return self._blocks.select("keys", "sizes", "width", "slices").mapInArrow(search, "key long, query int, bound float")

    def _scored(self, candidates: DataFrame, queries: Queries) -> DataFrame:
        """Exact scores above 0 of candidates: ``query, doc, score``, one row for every row of documents with that key."""
        shared = self.spark.sparkContext.broadcast(queries)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    lists = part.column("queries")
                    asked, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
                    begin = 0
                    for start, data, bounds in hashing.text_chunks(part.column("text")):
                        count = len(bounds) - 1
                        own = sizes[start:start + count]
                        document, query = np.repeat(np.arange(count), own), asked[begin:begin + own.sum()]
                        begin += own.sum()
                        scores = _score(*text_terms(data, bounds), queries, document, query)
                        hit = np.flatnonzero(scores > 0)
                        yield pa.record_batch([pa.array(query[hit], pa.int32()), part.column("doc").take(pa.array(start + document[hit])),
                                               scores[hit]], names=["query", "doc", "score"])

        by_document = candidates.groupBy("key").agg(F.collect_set("query").alias("queries"))
        rows = self._documents.join(by_document, on="key").select("doc", "text", "queries")
        return rows.mapInArrow(score, f"query int, doc {self._documents.schema['doc'].dataType.simpleString()}, score long")

    def search(self, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
        """The ``k`` best documents for each query: ``<id_col>, rank, doc_id, score``.

        Documents of equal scores rank by id; only scores above 0 count, so a query that is NULL, empty or
        shares no term with any document has no rows. Repeated queries are answered each, and repeated
        documents hold a rank each. The queries are read by Spark's driver, in passes of
        :data:`PASS_TERMS` terms; results do not depend on the passes.
        """
        kind = queries.schema[id_col].dataType.simpleString()
        out = self.spark.createDataFrame([], f"`{id_col}` {kind}, rank int, doc_id {self._documents.schema['doc'].dataType.simpleString()}, score long")
        ids, texts, size = [], [], 0
        asked = queries.select(queries[id_col], queries[text_col].cast("string")).toLocalIterator()
        for ident, text in asked:
            ids.append(ident)
            texts.append(text)
            size += len((text or "").split())
            if size > PASS_TERMS:
                out, ids, texts, size = out.unionByName(self._search(ids, texts, k, id_col, kind)), [], [], 0
        return out.unionByName(self._search(ids, texts, k, id_col, kind)) if ids else out

    def _search(self, ids: list, texts: list[str | None], k: int, id_col: str, kind: str) -> DataFrame:
        queries = self._weigh(pa.array(range(len(ids))), pa.array(texts, pa.string()))
        best = Window.partitionBy("query").orderBy(F.desc("bound"), "key")
        first = self._candidates(queries, None, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        # At most k rows per query: the least of k exact scores is a mark that the k-th hit reaches.
        place = Window.partitionBy("query").orderBy(F.desc("score"))
        reached = (self._scored(first, queries).withColumn("rank", F.row_number().over(place)).where(F.col("rank") == k)
                   .select("query", "score").toPandas())
        marks = np.zeros(len(ids))
        marks[reached["query"].to_numpy(np.int64)] = reached["score"]
        scored = self._scored(self._candidates(queries, marks, k), queries)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        names = self.spark.createDataFrame(list(enumerate(ids)), f"query int, `{id_col}` {kind}")
        hits = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return save_table(hits.join(names, on="query").select(id_col, "rank", F.col("doc").alias("doc_id"), "score"), "search-hits")


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SearchIndex:
    """Writes the sliced signatures of all documents; see :meth:`SearchIndex.search`.

    A NULL or empty text has no terms and is never found. Other columns are ignored.
    """
    text = documents[text_col].cast("string")
    # Rows with the same id and text share a key; each of them is scored.
    rows = documents.select(F.xxhash64(documents[id_col], text).alias("key"), documents[id_col].alias("doc"), text.alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for at, data, bounds in hashing.text_chunks(batch.column(1)):
                codes, first = text_terms(data, bounds)
                held.append((keys[at:at + len(bounds) - 1], np.diff(first), *_frequencies(codes, first)))
                count += len(held[-1][2]) + len(bounds)
                if count >= BLOCK_TERMS:
                    yield from _groups(held)
                    held, count = [], 0
        if held:
            yield from _groups(held)

    return SearchIndex(rows, save_table(rows.select("key", "text").mapInArrow(
        build, "keys binary, sizes binary, width int, slices binary, with_terms long, terms long"), "search-slices"))


def _groups(held: list[tuple]) -> Iterator[pa.RecordBatch]:
    """One row per group of documents with similar numbers of different terms."""
    keys, sizes = (np.concatenate([h[i] for h in held]) for i in (0, 1))
    shift = np.cumsum([0] + [len(h[0]) for h in held[:-1]])
    text, terms, times = (np.concatenate(parts) for parts in ([h[2] + s for h, s in zip(held, shift)], [h[3] for h in held], [h[4] for h in held]))
    different = np.bincount(text, minlength=len(keys))
    order = np.argsort(different, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_place = np.argsort(place[text], kind="stable")
    text, terms, times = place[text][by_place], terms[by_place], times[by_place]
    begin = 0
    while begin < len(keys):
        largest = different[order[min(begin + GROUP, len(keys)) - 1]]
        end = begin + int(np.clip(GROUP_BITS // (2 * BITS * max(largest, 1)), 8, GROUP))
        own = order[begin:end]
        a, b = np.searchsorted(text, [begin, end])
        slices = slice_group(text[a:b] - begin, terms[a:b], times[a:b], len(own))
        n = sizes[own].astype(np.int64)
        yield pa.record_batch([[keys[own].tobytes()], [n.tobytes()], pa.array([len(slices)], pa.int32()), [slices.tobytes()],
                               [int((n > 0).sum())], [int(n.sum())]], names=["keys", "sizes", "width", "slices", "with_terms", "terms"])
        begin = end
