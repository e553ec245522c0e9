"""Which tokens of one tokenizer stand where tokens of another do, and how many documents show each pair.

Byte offsets at which tokens of both tokenizers end cut a text into groups; every token of a group is linked
with every token of the other tokenizer in it. Most groups hold one token of each, which then spell the same
bytes. For those a map from token to token, made once from the two vocabularies, names the partner, and
documents are counted in vectors as long as the vocabulary. Only the other pairs are shuffled.

Neither tokenizer makes tokens that run over the start of white space, so a text splits into units that
begin with a space, and each different unit is aligned once per block. A block is a run of documents of one
task. It keeps its units, their links and the units of each document, from which the counts of a document's
links are added up once the counts of the corpus are known.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.sources.store import save_table

#: A block ends after so many different units or units in all.
BLOCK_UNITS, BLOCK_PLACES = 75_000, 750_000
#: Bytes and documents aligned at a time, and units encoded as one text.
_CHUNK, _ROWS, _TOGETHER = 500_000, 250, 500
_split, _mixed_space = re.compile(r"(?<=\S)(?= )").split, re.compile(r"\s |\0").search


def _joined(arrays: list[np.ndarray], dtype=np.int64) -> np.ndarray:
    return np.concatenate(arrays).astype(dtype, copy=False) if arrays else np.zeros(0, dtype)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``first[i]`` up to ``first[i] + sizes[i]`` of every ``i``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _pack(columns: dict[str, pa.Array]) -> bytes:
    """Columns of one row, compressed."""
    batch = pa.record_batch(list(columns.values()), names=list(columns))
    with pa.BufferOutputStream() as out:
        with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        return out.getvalue().to_pybytes()


def _unpack(body: pa.Buffer) -> dict[str, pa.Array]:
    """The values of every packed column."""
    batch = pa.ipc.open_stream(body).read_next_batch()
    return {name: batch.column(name).flatten() for name in batch.schema.names}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B) over the same bytes."""

    def __init__(self, tokenizer: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write printable Latin-1 bytes as they are, the others from U+0100 on, in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(map(byte_of.__getitem__, token)) if all(c in byte_of for c in token) else token.encode()
        pieces_of = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_of)]
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces_of)
        self.space = self.b.piece_to_id("▁")
        spelled = {}
        for i, text in enumerate(self.b_bytes):
            if text not in spelled or self.b.is_byte(spelled[text]):
                spelled[text] = i
        #: Per A id the B id that spells the same bytes, or -1.
        self.same = np.array([spelled.get(text, -1) for text in self.a_bytes])
        self.a_size, self.b_size = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def units(self, text: str) -> list[str]:
        """A space and the text, cut where white space begins with a space."""
        whole = " " + text
        if not text or not self.splits:
            return [whole] if text else []
        return _split(whole) if _mixed_space(whole) else whole.replace(" ", "\0 ").split("\0")[1:]

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and of B for a text of units that begin with a space; B adds the first one by itself."""
        text = "".join(units)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(a, np.int64), np.array(self.b.encode(text[1:]) or [self.space], np.int64)

    def returns(self, text: bytes, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether both tokenizers give the text back."""
        return text == b"".join([self.a_bytes[i] for i in a.tolist()]) == b"".join([self.b_bytes[i] for i in b.tolist()])


class _Block:
    """Documents of a task with the links of their units. A link is ``a * len(B's vocabulary) + b``."""

    def __init__(self, pair: TokenizerPair, keep_groups: bool, regular: np.ndarray):
        self.pair, self.keep_groups, self.regular = pair, keep_groups, regular
        self.number: dict[str, int] = {}
        self.texts: list[str] = []
        self.unsound: set[int] = set()
        self.counts, self.links, self.places, self.irregular = [], [], [], []
        self.first = np.zeros(1, np.int64)
        self.sizes: list[int] = []
        self.ids, self.groups, self.sums = [], [], []

    def _learn(self, units: list[str]) -> None:
        """Aligns new units. One that a tokenizer does not give back is unsound, and so are texts with it."""
        pair = self.pair
        # White space at the end of a unit would join that of the next one.
        units.sort(key=lambda u: u[-1].isspace())
        joint = sum(not u[-1].isspace() for u in units) if pair.splits else 0
        waiting = [(at, min(at + _TOGETHER, joint)) for at in range(0, joint, _TOGETHER)] + [(k, k + 1) for k in range(joint, len(units))]
        raw = [u.encode() for u in units]
        found, sound = {}, np.ones(len(units), bool)
        for begin, end in waiting:
            own = pair.encode(units[begin:end])
            if pair.returns(b"".join(raw[begin:end]), *own):
                found[begin] = own
            elif end - begin > 1:
                waiting += [(k, k + 1) for k in range(begin, end)]
            else:
                sound[begin] = False
        kept = np.flatnonzero(sound)
        ids_a, ids_b = (_joined([found[begin][side] for begin in sorted(found)]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(pair.a_size[ids_a]), np.cumsum(pair.b_size[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        n_a, n_b = (np.diff(np.searchsorted(ends, cuts, side="right"), prepend=0) for ends in (ends_a, ends_b))
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        partners = np.repeat(n_b, n_a)
        links = np.repeat(ids_a, partners) * len(pair.b_bytes) + ids_b[_spread(np.repeat(first_b, n_a), partners)]
        unit = kept[np.searchsorted(np.cumsum([len(raw[k]) for k in kept]), cuts)] if len(kept) else kept
        counts = np.column_stack([np.bincount(unit, w, len(units)) for w in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)]).astype(np.int64)
        named_a, named_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        groups = [f"{named_a[i]}|{named_b[j]}" if n == m == 1 else f"{','.join(named_a[i:i + n])}|{','.join(named_b[j:j + m])}"
                  for i, n, j, m in zip(first_a.tolist(), n_a.tolist(), first_b.tolist(), n_b.tolist())]
        at = np.concatenate([[0], np.cumsum(counts[:, 2])]).tolist()
        self.texts += [";".join(groups[i:j]) for i, j in zip(at[:-1], at[1:])]
        self.unsound.update((np.flatnonzero(~sound) + len(self.number)).tolist())
        self.number.update(zip(units, range(len(self.number), len(self.number) + len(units))))
        self.counts.append(counts)
        self.links.append(links)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts[:, 3])])

    def add(self, ids: pa.Array, texts: list[str | None]) -> None:
        """Adds documents and counts which pairs each of them holds."""
        split = [self.pair.units(text or "") for text in texts]
        if new := list(set().union(*split) - self.number.keys()):
            self._learn(new)
        own = [list(map(self.number.__getitem__, units)) for units in split]
        if self.unsound:
            own = [[] if not self.unsound.isdisjoint(units) else units for units in own]
        groups = [";".join(map(self.texts.__getitem__, units)) for units in own]
        self.groups += groups if self.keep_groups else [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
        self.ids.append(ids)
        sizes = np.array([len(units) for units in own])
        places = np.fromiter(chain.from_iterable(own), np.int64, sizes.sum())
        self.places.append(places.astype(np.int32))
        self.sizes += sizes.tolist()
        self.counts, self.links = [np.concatenate(self.counts)] if self.counts else [], [_joined(self.links)]
        document = np.repeat(np.arange(len(texts)), sizes)
        if not len(places):
            self.sums.append(np.zeros((len(texts), 4), np.int64))
            return
        self.sums.append(np.column_stack([np.bincount(document, c, len(texts)) for c in self.counts[0][places].T]).astype(np.int64))
        held = _distinct(document * len(self.number) + places)
        document, unit = np.divmod(held, len(self.number))
        sizes = self.first[unit + 1] - self.first[unit]
        every = len(self.pair.a_bytes) * len(self.pair.b_bytes)
        links = _distinct(np.repeat(document, sizes) * every + self.links[0][_spread(self.first[unit], sizes)]) % every
        a, b = np.divmod(links, len(self.pair.b_bytes))
        regular = self.pair.same[a] == b
        self.regular += np.bincount(a[regular], minlength=len(self.regular))
        self.irregular.append(links[~regular])
        if len(self.irregular) >= 16:
            self._merge()

    def _merge(self) -> None:
        """Keeps every irregular pair once, with its number of documents, in the first place of the list."""
        known = [self.irregular[0]] if isinstance(self.irregular[0], tuple) else []
        pairs, n = np.unique(_joined(self.irregular[len(known):]), return_counts=True)
        if known:
            both = np.concatenate([known[0][0], pairs])
            pairs, at = np.unique(both, return_inverse=True)
            n = np.bincount(at, np.concatenate([known[0][1], n])).astype(np.int64)
        self.irregular = [(pairs, n)]

    def full(self) -> bool:
        return len(self.number) > BLOCK_UNITS or sum(map(len, self.places)) > BLOCK_PLACES

    def row(self, last: bool = False) -> pa.RecordBatch:
        """The block as one row. Links are positions in ``pairs``, or ``-1 - a`` for pairs of the same bytes.

        All that only :meth:`Alignment.documents` reads is packed into ``body``, since a row moves as a whole.
        The last block of a task brings the documents that the task counted per pair of the same bytes.
        """
        if self.irregular:
            self._merge()
        pairs, n = self.irregular[0] if self.irregular else (np.zeros(0, np.int64),) * 2
        links = _joined(self.links)
        a, b = np.divmod(links, len(self.pair.b_bytes))
        links = np.where(self.pair.same[a] == b, -1 - a, np.searchsorted(pairs, links))
        ids = pa.concat_arrays(self.ids)
        body = _pack({
            "pairs": pa.array([pairs]), "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "groups": pa.array([self.groups], pa.list_(pa.string())), "sums": pa.array([np.concatenate(self.sums).ravel()]),
            "sizes": pa.array([np.array(self.sizes, np.int32)]), "places": pa.array([_joined(self.places, np.int32)]),
            "unit_links": pa.array([np.diff(self.first).astype(np.int32)]), "links": pa.array([links.astype(np.int32)])})
        columns = {"block": pa.array([uuid.uuid4().hex]), "regular": pa.array([self.regular if last else self.regular[:0]]),
                   "pairs": pa.array([pairs]), "n": pa.array([n]), "body": pa.array([body], pa.binary())}
        return pa.record_batch(list(columns.values()), names=list(columns))


_loaded: dict[int, TokenizerPair] = {}


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


class Alignment:
    """The aligned tokens of a corpus, see :func:`align_tokens`."""

    def __init__(self, blocks: DataFrame, pair: TokenizerPair, id_type: str):
        self.blocks, self.pair, self.id_type = blocks, pair, id_type
        # The blocks' vectors add up to one as long as A's vocabulary.
        total = (blocks.select(F.posexplode("regular").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n")).toPandas())
        self.regular = np.zeros(len(pair.same), np.int64)
        self.regular[total["a"].to_numpy(np.int64)] = total["n"]
        listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n")).alias("at", "p"))
        self._listed = listed.select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.n").alias("n"))
        self._totals = save_table(self._listed.groupBy("pair").agg(F.sum("n").alias("documents")), "token-pairs")

    def pairs(self) -> DataFrame:
        """Every linked pair of ids with the number of documents that hold it: ``a, b, documents``."""
        width = len(self.pair.b_bytes)
        same = [(a, int(self.pair.same[a]), int(self.regular[a])) for a in np.flatnonzero(self.regular).tolist()]
        regular = self.blocks.sparkSession.createDataFrame(same, "a int, b int, documents long")
        return regular.unionByName(self._totals.select(F.floor(F.col("pair") / width).cast("int").alias("a"),
                                                       (F.col("pair") % width).cast("int").alias("b"), "documents"))

    def documents(self, id_col: str = "doc_id") -> DataFrame:
        """One row per document: see :func:`align_tokens`."""
        width = len(self.pair.b_bytes)
        # At most one row per A id.
        most = self._totals.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("documents").alias("most")).toPandas()
        best = self.regular.copy()
        np.maximum.at(best, most["a"].to_numpy(np.int64), most["most"].to_numpy(np.int64))
        shared = self.blocks.sparkSession.sparkContext.broadcast((self.regular, best))
        counted = (self._listed.join(self._totals, on="pair").groupBy("block")
                   .agg(F.collect_list("at").alias("at"), F.collect_list("documents").alias("documents")))
        rows = self.blocks.select("block", "body").join(counted, on="block", how="left").select("body", "at", "documents")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            regular, best = shared.value
            for batch in batches:
                for k in range(len(batch)):
                    flat = _unpack(batch.column("body")[k].as_buffer())
                    flat |= {name: batch.column(name).slice(k, 1).flatten() for name in ("at", "documents")}
                    array = {name: column.to_numpy() for name, column in flat.items() if name not in ("ids", "groups")}
                    totals = np.zeros(len(array["pairs"]), np.int64)
                    totals[array["at"]] = array["documents"]
                    links = array["links"].astype(np.int64)
                    same = links < 0
                    counts, a = np.empty(len(links), np.int64), np.where(same, -1 - links, 0)
                    counts[same] = regular[a[same]]
                    counts[~same], a[~same] = totals[links[~same]], array["pairs"][links[~same]] // width
                    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (counts == best[a], counts)]
                    last = np.cumsum(array["unit_links"])
                    unit = [s[last] - s[last - array["unit_links"]] for s in sums]
                    ends = np.cumsum(array["sizes"])
                    own = [np.concatenate([[0], np.cumsum(u[array["places"]])]) for u in unit]
                    own = [s[ends] - s[ends - array["sizes"]] for s in own]
                    yield pa.record_batch([flat["ids"], *array["sums"].reshape(-1, 4).T.copy(), *own, flat["groups"]],
                                          names=[id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

        return rows.mapInArrow(read, f"`{id_col}` {self.id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                     "count_sum long, groups string")


def align_tokens(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = False,
                 tokenizers: tuple[str, bytes] | None = None) -> Alignment:
    """Aligns the tokens of two tokenizers over a space and each text.

    :meth:`Alignment.documents` has one row per row of ``documents``: its id, the tokens of both tokenizers,
    groups and links; ``n_best``, the links whose pair is in as many documents as any pair of the same A id;
    ``count_sum``, the documents of its links' pairs in total; and ``groups``, written like
    ``a1,a2|b1;a3|b2,b3`` if ``keep_groups`` is set, else the SHA-256 of that. :meth:`Alignment.pairs` counts documents per pair.

    A text that is NULL or empty, or that one of the tokenizers does not give back byte for byte, has no
    tokens: zeros and an empty ``groups``. Strings that look like special tokens are ordinary text. Repeated
    rows count as documents of their own. Other columns are ignored. ``tokenizers`` holds the contents of
    two tokenizer files, see :func:`read_tokenizers`.
    """
    files = tokenizers or read_tokenizers()
    shared = documents.sparkSession.sparkContext.broadcast(files)
    rows = documents.select(documents[id_col].alias("_id"), documents[text_col].cast("string").alias("_text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if (key := hash(shared.value)) not in _loaded:
            _loaded.clear()
            _loaded[key] = TokenizerPair(*shared.value)
        regular = np.zeros(len(_loaded[key].same), np.int64)
        block = _Block(_loaded[key], keep_groups, regular)
        for batch in batches:
            ends, at = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()), 0
            while at < len(ends):
                most = (ends[at - 1] if at else 0) + _CHUNK
                end = max(at + 1, min(at + _ROWS, int(np.searchsorted(ends, most, side="right"))))
                if block.full():
                    yield block.row()
                    block = _Block(_loaded[key], keep_groups, regular)
                block.add(batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at).to_pylist())
                at = end
        if block.ids:
            yield block.row(last=True)

    kind = documents.schema[id_col].dataType.simpleString()
    blocks = rows.mapInArrow(align, "block string, regular array<long>, pairs array<long>, n array<long>, body binary")
    return Alignment(save_table(blocks, "token-alignment"), TokenizerPair(*files), kind)
