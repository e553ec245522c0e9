"""Byte-level BPE encoding and decoding as recursive queries of an embedded DuckDB in every task.

A piece of text begins as one row per byte. The rows join a table of all token pairs that make a token;
each step contracts the leftmost pair of least rank of every piece, until no row finds a partner. Decoding
joins ids to the vocabulary and aggregates the bytes in order of position.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How a text is split into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space with the word after it splits the same alone as within its text.
_SPACE = "\t-\r \x85\xa0  -     　"
_UNIT_PATTERN = f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"

#: Words that are one piece.
_PLAIN_PATTERN = " ?[A-Za-z]+"

#: Bytes and tokens in one query, and words and pieces with their ids that a task remembers.
QUERY_BYTES, QUERY_TOKENS, REMEMBERED_WORDS = 250_000, 300_000, 600_000
TEXT_CHUNK = 2_000_000
#: Pieces of fewer bytes contract one pair a step, longer ones all pairs of least rank at once.
LONG_PIECE = 100

# tokens: piece, place of its first byte, id, place of the next token (-1 at the end), and the step.
# A pair is one number made of its rank and the places of its first token, its second and the one after,
# eight bits each, so that the least number is the leftmost pair of least rank.
ENCODE_SQL = """
WITH RECURSIVE tokens(piece, place, id, next, step) AS (
  SELECT piece, place, id, next, 0 FROM bytes
  UNION ALL
  SELECT t.piece, t.place, CASE WHEN t.place = (pair >> 16) & 255 THEN (pair >> 24)::INT ELSE t.id END,
    CASE WHEN t.place = (pair >> 16) & 255 THEN (pair & 255)::INT - 1 ELSE t.next END, t.step + 1
  FROM tokens t JOIN (
    SELECT a.piece, min((merged::BIGINT << 24) | (a.place << 16) | (b.place << 8) | (b.next + 1)) AS pair
    FROM tokens a JOIN tokens b ON a.piece = b.piece AND a.next = b.place
    JOIN merges ON merges.pair = (a.id::BIGINT << 32) | b.id GROUP BY a.piece) least ON t.piece = least.piece
  WHERE t.place <> (pair >> 8) & 255)
SELECT piece, list(id ORDER BY place) AS ids
FROM tokens JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

# The same result in fewer steps. Once a token is made, no pair with it ranks below it, so the other pairs
# of the same rank contract next anyway.
ENCODE_LONG_SQL = """
WITH RECURSIVE tokens(piece, place, id, next, step) USING KEY (piece, place) AS (
  SELECT piece, place, id, next, 0 FROM bytes
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT a.piece, a.place, b.place AS gone, b.next AS after, merged
      FROM tokens a JOIN tokens b ON a.piece = b.piece AND a.next = b.place
      JOIN merges ON pair = (a.id::BIGINT << 32) | b.id),
    least AS MATERIALIZED (SELECT piece, min(merged) AS merged FROM pairs GROUP BY piece),
    -- In a row of overlapping pairs, as of "aaaa", every other one is contracted.
    chains AS (
      SELECT *, lag(gone) OVER (PARTITION BY piece ORDER BY place) IS DISTINCT FROM place AS first
      FROM pairs JOIN least USING (piece, merged)),
    runs AS (
      SELECT *, max(CASE WHEN first THEN place END) OVER (PARTITION BY piece ORDER BY place) AS run FROM chains),
    hits AS MATERIALIZED (
      SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY place) % 2 = 1)
    SELECT t.piece, t.place, coalesce(h.merged, t.id), CASE WHEN h.piece IS NULL THEN t.next ELSE h.after END, t.step + 1
    FROM tokens t JOIN least USING (piece)
    LEFT JOIN hits h ON h.piece = t.piece AND h.place = t.place
    LEFT JOIN hits g ON g.piece = t.piece AND g.gone = t.place
    WHERE g.piece IS NULL))
SELECT piece, list(id ORDER BY place) AS ids
FROM tokens JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY place) AS bytes FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(path: str | None = None) -> bytes:
    """A file of token ranks, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary, in a DuckDB of its own."""

    def __init__(self, ranks_file: bytes):
        import duckdb
        import regex
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.byte_id = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        self._table("merges", pair=pa.array([p for p, _ in pairs], pa.int64()), merged=pa.array([m for _, m in pairs], pa.int32()))
        self._table("vocabulary", id=pa.array(list(ranks.values()), pa.int32()),
                    bytes=pa.array([token.decode("latin-1") for token in ranks]))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.units = re.compile(_UNIT_PATTERN).findall
        self.plain = re.compile(_PLAIN_PATTERN).fullmatch
        # Words and their pieces together, as a piece by itself has the same ids as within a word.
        self.known: dict[str, bytes] = {}

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merge(self, pieces: list[str]) -> None:
        """Learns the ids of pieces."""
        coded = [(piece, piece.encode()) for piece in pieces]
        self._merge_with(ENCODE_SQL, [c for c in coded if len(c[1]) < LONG_PIECE])
        self._merge_with(ENCODE_LONG_SQL, [c for c in coded if len(c[1]) >= LONG_PIECE])

    def _merge_with(self, query: str, pieces: list[tuple[str, bytes]]) -> None:
        """Runs a query over pieces, as many at a time as :data:`QUERY_BYTES` allows."""
        pieces, coded = zip(*pieces) if pieces else ((), ())
        sizes = np.array([len(c) for c in coded])
        part = np.cumsum(sizes) // QUERY_BYTES
        for k in np.unique(part):
            begin, end = np.searchsorted(part, [k, k + 1])
            size = sizes[begin:end]
            last = np.cumsum(size) - 1
            place = np.arange(last[-1] + 1, dtype=np.int32) - np.repeat(last + 1 - size, size).astype(np.int32)
            following = place + np.int32(1)
            following[last] = -1
            self.db.register("bytes", pa.table({
                "piece": np.repeat(np.arange(len(size), dtype=np.int32), size), "place": place,
                "id": self.byte_id[np.frombuffer(b"".join(coded[begin:end]), np.uint8)], "next": following}))
            ids = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
            packed, cuts = ids.values.to_numpy().astype("<u4").tobytes(), (4 * ids.offsets.to_numpy()).tolist()
            self.known.update(zip(pieces[begin:end], (packed[a:b] for a, b in zip(cuts[:-1], cuts[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        units = [self.units(text) for text in texts]
        words = set().union(*units)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {word: self.known[word] for word in words & self.known.keys()}
        new = words - self.known.keys()
        mixed = [word for word in new if not self.plain(word)]
        split = [self.split(word) for word in mixed]
        self._merge(list(new.difference(mixed).union(*split) - self.known.keys()))
        self.known.update(zip(mixed, [b"".join(map(self.known.__getitem__, own)) for own in split]))
        return [b"".join(map(self.known.__getitem__, own)) for own in units]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        size = np.array([len(i) // 4 for i in ids])
        if not size.sum():
            return [b""] * len(ids)
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(ids)), size), "place": np.arange(size.sum()),
            "id": np.frombuffer(b"".join(ids), "<u4").astype(np.int32)}))
        out = [b""] * len(ids)
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        for text, content in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[text] = content.encode("latin-1")
        return out


_loaded: dict[int, BytePairs] = {}


def _coder(ranks_file: bytes) -> BytePairs:
    if (key := hash(ranks_file)) not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(ranks_file)
    return _loaded[key]


def _chunks(values: list, most: int) -> Iterator[list]:
    part, size = [], 0
    for value in values:
        if part and size + len(value) > most:
            yield part
            part, size = [], 0
        part.append(value)
        size += len(value)
    if part:
        yield part


def _mapped(rows: DataFrame, method: str, most: int, empty: str | bytes, ranks_file: bytes | None) -> DataFrame:
    """Runs a method of :class:`BytePairs` over the second column, keeping the first."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks_file or read_ranks())
    ident, out = rows.columns[0], "ids" if method == "encode" else "bytes"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = getattr(_coder(shared.value), method)
        for batch in batches:
            at = 0
            for values in _chunks([v or empty for v in batch.column(1).to_pylist()], most):
                yield pa.record_batch([batch.column(0).slice(at, len(values)), pa.array(work(values), pa.binary())],
                                      names=[ident, out])
                at += len(values)

    return rows.mapInArrow(run, f"`{ident}` {rows.schema[ident].dataType.simpleString()}, {out} binary")


def encode_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks_file: bytes | None = None) -> DataFrame:
    """Token ids per row: ``<id_col>, ids``, packed as little-endian unsigned 32-bit integers.

    Strings that look like special tokens are ordinary text. A NULL or empty text has no ids. Repeated rows
    are each returned; other columns are ignored. ``ranks_file`` is the content of a rank file, see
    :func:`read_ranks`.
    """
    rows = documents.select(documents[id_col], documents[text_col].cast("string").alias("_text"))
    return _mapped(rows, "encode", TEXT_CHUNK, "", ranks_file)


def decode_ids(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids",
               ranks_file: bytes | None = None) -> DataFrame:
    """The bytes that packed ids stand for: ``<id_col>, bytes``. NULL or no ids give no bytes."""
    return _mapped(encoded.select(encoded[id_col], encoded[ids_col].alias("_ids")), "decode", 4 * QUERY_TOKENS, b"", ranks_file)
