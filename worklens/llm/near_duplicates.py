"""Near-duplicate documents by MinHash with tensored banding and exact verification.

Two texts are linked if the Jaccard similarity of their sets of word shingles reaches a threshold.

1. Every text gets two small collections of band codes. A key of the hash tables is a pair of one code
   from each, so 2 x 12 codes of two minimum hashes each serve 144 tables. A pair at similarity 0.75
   shares no table with a probability of about 1 in 10,000, and a more similar one far less often.
2. Texts with equal sets are one group from here on. Groups that meet in a table and whose signatures
   agree well enough are neighbours; the connected neighbours form a family.
3. Within each family, all sets are compared exactly. A large family is cut into blocks and every pair
   of blocks is one unit of work. A unit returns only links that connect something new.
4. The connected components of the links are the near-duplicate classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.components import component_labels
from worklens.llm.hashing import hash_words, mix, shingles, text_chunks
from worklens.sources.store import ensure_checkpoint_dir

CODES = 12
HASHES_PER_CODE = 2
#: Rows of a table bucket, and groups of a family, that meet in one unit of work.
BUCKET_BLOCK = 2048
FAMILY_BLOCK = 256

_HASHES = 2 * CODES * HASHES_PER_CODE
_FACTOR = np.random.default_rng(48).integers(1, 1 << 63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(distinct: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set of shingle hashes."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(distinct), 4096):
        part = distinct[at:at + 4096, None] * _FACTOR
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return least


def _codes(signature: np.ndarray) -> np.ndarray:
    pairs = signature.reshape(2 * CODES, HASHES_PER_CODE)
    return mix(pairs[:, 0] + mix(pairs[:, 1] + np.arange(2 * CODES, dtype=np.uint64))).view(np.int64)


def shingle_signatures(documents: DataFrame, width: int = 5) -> DataFrame:
    """``id, n_shingles, set_hash, left_codes, right_codes, sketch`` for the rows ``id, text``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                hashes, cuts = shingles(hash_words(data, bounds), width)
                sizes, names, left, right, sketch = [], [], [], [], []
                for begin, end in zip(cuts[:-1], cuts[1:]):
                    own = np.unique(hashes[begin:end])
                    sizes.append(len(own))
                    if not len(own):
                        for column in (names, left, right, sketch):
                            column.append(None)
                        continue
                    signature = _signature(own)
                    codes = _codes(signature)
                    names.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes())
                    left.append(codes[:CODES])
                    right.append(codes[CODES:])
                    sketch.append((signature >> np.uint64(24)).astype(np.uint8).tobytes())
                yield pa.record_batch([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                    pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64())),
                    pa.array(sketch, pa.binary())], names=["id", "n_shingles", "set_hash", "left_codes", "right_codes", "sketch"])

    return documents.mapInArrow(sign, "id long, n_shingles long, set_hash binary, left_codes array<long>, "
                                      "right_codes array<long>, sketch binary")


def _cells(rows: DataFrame, group: str, size: str, place: str, block: int) -> DataFrame:
    """Deals each group of rows into cells of at most two blocks, so that every two rows share a cell.

    ``size`` is the number of the group's rows and ``place`` the row's number in it, from 0.
    """
    last, own = F.floor((F.col(size) - 1) / block), F.floor(F.col(place) / block)
    dealt = rows.select("*", own.alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_other"))
    return (dealt.where((F.col("_own") != F.col("_other")) | (F.col(size) <= block))
            .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other"))


def _forest(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what a symmetric matrix of neighbours connects, without rings."""
    waiting = np.ones(len(near), bool)
    for start in range(len(near)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            node = reached.pop()
            new = np.flatnonzero(near[node] & waiting)
            waiting[new] = False
            for other in new.tolist():
                reached.append(other)
                yield node, other


def _linked(cells: DataFrame, payload: str, near: Callable[[list], np.ndarray]) -> DataFrame:
    """``u, v`` for links within the cells of ``cell, id, <payload>``; ``near`` says which rows are neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, values = None, [], []

        def close() -> list[tuple[int, int]]:
            if len(set(ids)) < 2:
                return []
            return [(ids[x], ids[y]) for x, y in _forest(near(values))]

        for batch in batches:
            found = []
            for key, ident, value in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != cell:
                    found += close()
                    cell, ids, values = key, [], []
                ids.append(ident)
                values.append(value)
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=["u", "v"])
        if found := close():
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=["u", "v"])

    tasks = max(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                2 * cells.sparkSession.sparkContext.defaultParallelism)
    return (cells.select("cell", "id", payload).repartition(tasks, "cell").sortWithinPartitions("cell", "id")
            .mapInArrow(run, "u long, v long"))


def _pair(near: bool) -> np.ndarray:
    return np.array([[False, near], [near, False]])


def _sketches_agree(share: float) -> Callable[[list[bytes]], np.ndarray]:
    """Neighbours are rows whose sketches agree in at least this share of the places."""

    def near(sketches: list[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        if len(rows) == 2:
            return _pair((rows[0] == rows[1]).sum() >= share * rows.shape[1])
        same = np.zeros((len(rows), len(rows)), np.uint8)
        for column in rows.T:
            same += column[:, None] == column[None, :]
        return same >= share * rows.shape[1]

    return near


def _sets_overlap(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Neighbours are shingle sets with ``100 * intersection >= percent * union``."""

    def near(packed: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint64) for s in packed]
        sizes = np.array([len(s) for s in sets])
        if len(sets) == 2:
            both = len(np.intersect1d(*sets, assume_unique=True))
            return _pair(100 * both >= percent * (sizes.sum() - both))
        row = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int((count > 1).sum()), 4096):
            part = slice(*np.searchsorted(column, [at, at + 4096]))
            dense = np.zeros((len(sets), 4096), np.float32)
            dense[row[part], column[part] - at] = 1
            both += dense @ dense.T
        both = np.rint(both).astype(np.int64)
        return 100 * both >= percent * (sizes[:, None] + sizes - both)

    return near


def _shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``id, hashes`` (sorted distinct 64-bit shingle hashes) for the rows ``id, text``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                hashes, cuts = shingles(hash_words(data, bounds), width)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.record_batch([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())],
                                      names=["id", "hashes"])

    return documents.mapInArrow(hashed, "id long, hashes binary")


def _table_keys() -> Column:
    """All pairs of a left and a right code, each as the key of its own table."""
    return F.flatten(F.transform("left_codes", lambda a, i: F.transform(
        "right_codes", lambda b, j: F.xxhash64(a, b, i, j))))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Near-duplicate class of every document: ``<id_col>, n_shingles, component_id, kept``.

    Words are those of :mod:`worklens.llm.hashing`; a set holds the distinct runs of ``width`` words, or a
    shorter text's whole sequence. Two documents are linked if ``100 * intersection >= percent * union``;
    ``component_id`` is the least id that links lead to, and ``kept`` marks that document. A NULL text or one
    without words has an empty set and is linked with nothing. ``id_col`` holds whole numbers; rows that
    repeat an id are each returned, with the same class. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(documents[id_col].cast("long").alias("id"), documents[text_col].cast("string").alias("text"))
    signed = shingle_signatures(texts, width).checkpoint()
    groups = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("id").alias("group"))
    first = signed.join(groups.select("set_hash", F.col("group").alias("id")), on=["set_hash", "id"], how="left_semi")

    bucket = Window.partitionBy("key")
    met = (first.select("id", F.explode(_table_keys()).alias("key"))
           .withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1")
           .withColumn("place", F.row_number().over(bucket.orderBy("id")) - 1))
    cells = _cells(met, "key", "n", "place", BUCKET_BLOCK).join(first.select("id", "sketch"), on="id")
    # Of 48 places, pairs at the threshold agree in 36 on average; five standard deviations less still count.
    families = component_labels(_linked(cells, "sketch", _sketches_agree(percent / 100 - 0.3)))

    family = Window.partitionBy("label")
    families = (families.withColumn("n", F.count(F.lit(1)).over(family))
                .withColumn("place", F.row_number().over(family.orderBy("node")) - 1)
                .select(F.col("node").alias("id"), "label", "n", "place"))
    sets = _shingle_sets(texts.join(families.select("id"), on="id"), width)
    compared = _cells(families, "label", "n", "place", FAMILY_BLOCK).join(sets, on="id")
    classes = component_labels(_linked(compared, "hashes", _sets_overlap(percent)))

    labelled = (groups.join(classes, on=groups["group"] == classes["node"], how="left")
                .select("set_hash", F.coalesce("label", "group").alias("label")))
    return (signed.select("id", "n_shingles", "set_hash").join(labelled, on="set_hash", how="left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("label", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
