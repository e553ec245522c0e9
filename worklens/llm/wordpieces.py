"""Token counts by greedy longest match in linear time.

A trie over the vocabulary gets failure links like those of a string-search automaton. Where a word
can go no further from a node, the node says how many tokens the text so far gives off and from which
node the rest goes on, so a word of ``n`` characters takes at most ``2 n`` steps and no piece is built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a task remembers at a time.
REMEMBERED_WORDS = 200_000


def read_pieces(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model, without its control, unknown and single-byte pieces.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter(dict):
    """Number of tokens per word: the longest piece first, from left to right.

    A character that is no piece by itself counts one token per UTF-8 byte. As a dictionary it
    remembers the words it has seen, and forgets them all when there are too many.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        pieces = {p for p in pieces if p}
        weight = {c: len(c.encode("utf-8", "surrogatepass")) for p in pieces for c in p}
        weight |= dict.fromkeys(pieces, 1)
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.popped = [0], [0]
        own: list[int] = [0]
        for piece in weight:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    own.append(0)
                node = self.next[node][c]
            own[node] = weight[piece]
        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if own[node]:
                        self.popped[node] = own[node]
                        continue
                    # Every single character is a piece or has its bytes' weight, so the walk ends.
                    at, popped = self.fail[parent], self.popped[parent]
                    while c not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.next[at][c], popped
            level = below

    def __missing__(self, word: str) -> int:
        following, fail, popped = self.next, self.fail, self.popped
        node = count = 0
        for c in WORD_START + word:
            while c not in following[node]:
                if not node:
                    count += len(c.encode("utf-8", "surrogatepass"))
                    break
                count += popped[node]
                node = fail[node]
            else:
                node = following[node][c]
        while node:
            count += popped[node]
            node = fail[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = count
        return count


_counters: dict[tuple[str, ...], PieceCounter] = {}


def count_tokens(documents: DataFrame, pieces: Iterable[str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Words and greedy longest-match tokens per row: ``<id_col>, n_words, n_tokens``.

    Words are separated by white space. A NULL or empty text has none. Repeated rows each get a row
    of their own; other columns are ignored. ``pieces`` defaults to :func:`read_pieces`.
    """
    pieces = tuple(read_pieces() if pieces is None else pieces)
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        if pieces not in _counters:
            _counters.clear()
            _counters[pieces] = PieceCounter(pieces)
        tokens = _counters[pieces].__getitem__
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                n_words.append(len(words))
                n_tokens.append(sum(map(tokens, words)))
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                  names=["id", "n_words", "n_tokens"])

    rows = documents.select(documents[id_col].alias("id"), documents[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
