"""Token ids of a corpus in binary files with near-minimal document boundaries.

A file holds the ids of consecutive documents as one array. Where each document ends, and its id, are
rising numbers and stored in Elias-Fano form: the low bits of each number side by side, the high bits as
a bit string in which the position of the i-th one gives the i-th number. That takes about two bits more
per document than the low bits alone, where a table of offsets takes 64.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.sources.store import shared_dir

MAGIC = b"TOKENIDS"
#: Words with their ids that a task remembers.
REMEMBERED_WORDS = 1_000_000
#: One in so many numbers has the position of its one among the high bits noted.
SAMPLE = 256
_READ_TOKENS = 1 << 20


class EliasFano:
    """A non-falling sequence of whole numbers from 0, with random access."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.samples = size, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8))
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits), ones[::SAMPLE].astype(np.uint32))

    def __len__(self) -> int:
        return self.size

    def _low_values(self, begin: int, end: int) -> np.ndarray:
        first = begin * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(end * self.low_bits + 7) // 8])[first % 8:]
        bits = bits[:(end - begin) * self.low_bits].reshape(end - begin, self.low_bits).astype(np.uint64)
        return (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).astype(np.int64)

    def __getitem__(self, i: int) -> int:
        """The i-th number, from the sampled position before it."""
        begin, skipped = divmod(int(self.samples[i // SAMPLE]), 8)
        end = int(self.samples[i // SAMPLE + 1]) // 8 + 1 if i // SAMPLE + 1 < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin:end])[skipped:])
        one = int(ones[i % SAMPLE]) + 8 * begin + skipped
        return (one - i << self.low_bits) + int(self._low_values(i, i + 1)[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[:self.size]
        return (ones - np.arange(self.size) << self.low_bits) + self._low_values(0, self.size)

    def pack(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.samples.astype("<u4").tobytes()]
        return struct.pack("<QB3Q", self.size, self.low_bits, *map(len, parts)) + b"".join(parts)

    @classmethod
    def unpack(cls, data: bytes) -> EliasFano:
        size, low_bits, *lengths = struct.unpack_from("<QB3Q", data)
        cuts = struct.calcsize("<QB3Q") + np.concatenate([[0], np.cumsum(lengths)])
        low, high, samples = (data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        return cls(size, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), np.frombuffer(samples, "<u4"))


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, reached from any task."""
    return pafs.FileSystem.from_uri(path if re.match(r"\w+:", path) else f"file://{os.path.abspath(path)}")


class TokenFileWriter:
    """Appends documents to one file; :meth:`close` adds the boundaries."""

    def __init__(self, path: str, dtype: str):
        store, place = _store(path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        self.file, self.dtype = store.open_output_stream(place), dtype
        self.ids: list[int] = []
        self.ends: list[int] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.file.write(ids)
        self.tokens += len(ids) // np.dtype(self.dtype).itemsize
        self.ids.append(doc_id)
        self.ends.append(self.tokens)

    def close(self) -> None:
        first = self.ids[0]
        ends = EliasFano.of(np.array(self.ends)).pack()
        ids = EliasFano.of(np.array(self.ids) - first).pack()
        about = json.dumps({"dtype": self.dtype, "tokens": self.tokens, "first_id": first, "ends": len(ends), "ids": len(ids)}).encode()
        self.file.write(ends + ids + about + struct.pack("<I", len(about)) + MAGIC)
        self.file.close()


class TokenFile:
    """A written file: document ids, boundaries, and the token ids of any range."""

    def __init__(self, path: str):
        store, place = _store(path)
        self.file = store.open_input_file(place)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        length = struct.unpack("<I", tail[:4])[0]
        about = json.loads(self.file.read_at(length, size - 12 - length))
        self.dtype, self.tokens, self.first_id = np.dtype(about["dtype"]), about["tokens"], about["first_id"]
        index = self.file.read_at(about["ends"] + about["ids"], self.tokens * self.dtype.itemsize)
        self.ends, self._ids = EliasFano.unpack(index[:about["ends"]]), EliasFano.unpack(index[about["ends"]:])

    def doc_ids(self) -> np.ndarray:
        return self._ids.all() + self.first_id

    def read(self, begin: int, end: int) -> np.ndarray:
        """Token ids ``begin`` up to and without ``end``, counted from the start of the file."""
        size = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - begin) * size, begin * size), self.dtype)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, without reading any other."""
        return self.read(self.ends[i - 1] if i else 0, self.ends[i])


class _Pieces(dict):
    """Packed ids of pieces, as the tokenizer's own splitting makes them."""

    def __init__(self, model, code: str):
        super().__init__()
        self.merge, self.code = model.tokenize, code

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array(self.code, [token.id for token in self.merge(piece)]).tobytes()
        return ids


class _WordIds(dict):
    """Packed ids per word. The tokenizer splits at white space and ignores case, so words stand alone."""

    # Marks after a letter form one piece; an apostrophe may begin a piece with the letters after it.
    _MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, tokenizer: str, code: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer, self.code = Tokenizer.from_str(tokenizer), code
        self.tokenizer.encode_special_tokens = True
        self.pieces = _Pieces(self.tokenizer.model, code)

    def learn(self, words: set[bytes]) -> None:
        if len(self) > REMEMBERED_WORDS:
            kept = {word: self[word] for word in words & self.keys()}
            self.clear()
            self.update(kept)
            self.pieces.clear()
        pieces, others = self.pieces, []
        for word in words - self.keys():
            if word.isalpha():
                self[word] = pieces[word.decode()]
            elif (letters := word.rstrip(self._MARKS)).isalpha():
                self[word] = pieces[letters.decode()] + pieces[word[len(letters):].decode()]
            else:
                others.append(word)
        self._split(others)

    def _split(self, words: list[bytes]) -> None:
        """Splits words in one go, if they keep their places in the tokenizer's normal form."""
        texts = [word.decode() for word in words]
        joined = self.tokenizer.normalizer.normalize_str(" ".join(texts))
        if list(map(len, joined.split(" "))) != list(map(len, texts)):
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self.update((word, array(self.code, e.ids).tobytes()) for word, e in zip(words, encoded))
            return
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        at, end = 0, -1
        for word, text in zip(words, texts):
            end += len(text) + 1
            first = at
            while at < len(split) and split[at][1][0] < end:
                at += 1
            self[word] = b"".join([self.pieces[piece] for piece, _ in split[first:at]])


_loaded: dict[int, _WordIds] = {}


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.

    :func:`write_token_files` asks for one that drops white space and ignores the case of A-Z.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def write_token_files(documents: DataFrame, folder: str | None = None, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Writes all documents in ascending order of id and returns the files: ``path, first_id, documents, tokens``.

    Each document's ids end with ``end_id``; a NULL or empty text has that one only. Rows that repeat an id
    are all written. Every task writes a file of a new name in a new folder under ``folder`` (by default the
    shared checkpoint folder), and only files of finished tasks are returned, so a task that is run again
    after a failure leaves at most an unused file. An empty table gives no files. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = tokenizer or read_tokenizer()
    vocabulary = json.loads(tokenizer)
    largest = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", []))])
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    target = f"{(folder or shared_dir(spark)).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if (key := hash(shared.value)) not in _loaded:
            _loaded.clear()
            _loaded[key] = _WordIds(shared.value, np.dtype(dtype).char)
        known, end = _loaded[key], np.array([end_id], dtype).tobytes()
        path, writer = f"{target}/{uuid.uuid4().hex}.tokens", None
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                split = [(text or b"").lower().split() for text in part.column(1).cast(pa.binary()).to_pylist()]
                known.learn(set().union(*split))
                for doc_id, own in zip(part.column(0).to_pylist(), split):
                    writer = writer or TokenFileWriter(path, dtype)
                    writer.add(doc_id, b"".join(map(known.__getitem__, own)) + end)
        if writer:
            writer.close()
            yield pa.record_batch([[path], [writer.ids[0]], [len(writer.ids)], [writer.tokens]],
                                  names=["path", "first_id", "documents", "tokens"])

    rows = documents.select(documents[id_col].cast("long").alias("id"), documents[text_col].cast("string").alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionByRange(tasks, "id").sortWithinPartitions("id")
            .mapInArrow(write, "path string, first_id long, documents long, tokens long").checkpoint())


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of written files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before, across files; the checksum is taken over the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                ids, ends = file.doc_ids(), file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                at = 0
                while at < len(ids):
                    until = max(at + 1, int(np.searchsorted(ends, starts[at] + _READ_TOKENS, side="right")))
                    tokens = file.read(starts[at], ends[until - 1]).astype("<u4")
                    cuts = np.concatenate([starts[at:until], ends[until - 1:until]]) - starts[at]
                    sums = [zlib.crc32(tokens[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in (ids[at:until], starts[at:until] + before, np.diff(cuts), sums)],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32"])
                    at = until

    # One row per file: the running total over them is small work for one task.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


