"""Quality rules from tokeniser fertility, beside plain rules on length and repetition.

A public subword vocabulary fits clean prose of a language in a narrow range: so many characters per
token, hardly any single bytes, so much variety among the tokens. Text that is garbled, shouted, full of
symbols or repeated falls outside. What is usual is measured per language over the whole corpus: the
median of each measure and its spread.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.hashing import SPACES, hash_words, mix, shingles, text_chunks
from worklens.sources.store import save_table

#: Words whose tokens a task remembers at a time.
REMEMBERED_WORDS = 150_000
#: Spreads below the usual entropy and around the usual characters per token, and share of single bytes
#: above the usual one, beyond which a text is rejected.
LEAST_VARIETY, MOST_LENGTH_AWAY, MOST_BYTES = 5.0, 10.0, 0.1
LEAST_SPREAD = 0.01
#: Tokens over which entropy is taken.
STRETCH = 100
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_VISIBLE = np.array([b & 0xC0 != 0x80 and b not in SPACES for b in range(256)])


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(words, width: int = 3) -> np.ndarray:
    """Per text, the words within runs of ``width`` words that the text has twice or more."""
    runs, cuts = shingles(words, width)
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), np.diff(cuts))
    full = n[text] >= width
    at = (np.arange(len(runs)) - cuts[text] + words.first[text])[full]
    _, group, count = np.unique(mix(runs + mix(text.astype(np.uint64)))[full], return_inverse=True, return_counts=True)
    at = at[count[group] > 1]
    marks = np.zeros(len(words.code), bool)
    for k in range(width):
        marks[at + k] = True
    return _sums(marks, words.first)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


class _Pieces(dict):
    """Token ids per word, remembered up to a limit."""

    def __init__(self, model: bytes):
        super().__init__()
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(self.model.vocab_size())])

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(words)
        self.update(zip(new, self.model.encode(new, num_threads=1)))


_loaded: dict[int, _Pieces] = {}


def _entropy(ids: np.ndarray) -> float:
    """Bits per token, as the mean over stretches of :data:`STRETCH` tokens that cover the text.

    Stretches of one size make short and long texts comparable; the last one may overlap the one before.
    """
    size = min(STRETCH, len(ids))
    starts = np.minimum(np.arange(0, len(ids), size), len(ids) - size)
    rows = np.sort(ids[starts[:, None] + np.arange(size)], axis=1)
    begins = np.ones(rows.shape, bool)
    begins[:, 1:] = rows[:, 1:] != rows[:, :-1]
    runs = np.diff(np.append(np.flatnonzero(begins), begins.size))
    return float(np.log2(size) - (runs * np.log2(runs)).sum() / begins.size)


def _fertility(words: list[str], pieces: _Pieces) -> tuple[float | None, float | None, float | None]:
    ids = np.array([i for word in words for i in pieces[word]], np.int64)
    if not len(ids):
        return None, None, None
    return sum(map(len, words)) / len(ids), float(pieces.is_byte[ids].mean()), _entropy(ids)


def measure_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    model: str | None = None) -> DataFrame:
    """Counts and fertility per row: ``<id_col>, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, chars_per_token, byte_share, token_entropy``.

    ``model`` is a SentencePiece file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    A text without words has counts of 0 and no fertility.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto = shared.value
        if hash(proto) not in _loaded:
            _loaded.clear()
            _loaded[hash(proto)] = _Pieces(proto)
        pieces = _loaded[hash(proto)]
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(2)):
                words = hash_words(data, bounds, fold=False)
                counts = [np.diff(words.first), _sums(_VISIBLE[data], bounds), _sums(_SYMBOL[data], bounds)]
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
                split = [text.split() for text in texts]
                pieces.learn({word for own in split for word in own})
                counts += [np.array([_repeated_lines(text) for text in texts], np.int64), _repeated_words(words)]
                rates = zip(*(_fertility(own, pieces) for own in split))
                kept = [batch.column(i).slice(first, len(texts)) for i in (0, 1)]
                yield pa.record_batch([*kept, *(pa.array(c, pa.int64()) for c in counts), *(pa.array(r, pa.float64()) for r in rates)],
                                      names=["id", "lang", *_COUNTS, *MEASURES])

    lang = documents[lang_col].cast("string") if lang_col in documents.columns else F.lit(None).cast("string")
    rows = documents.select(documents[id_col].alias("id"), lang.alias("lang"), documents[text_col].cast("string").alias("text"))
    ident = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {ident}, lang string, " + ", ".join(f"{c} long" for c in _COUNTS) + ", "
                           + ", ".join(f"{m} double" for m in MEASURES)).withColumnRenamed("id", id_col)


def passes_basic_rules(n_words: str = "n_words", n_repeat_words: str = "n_repeat_words") -> Column:
    """At least 50 words, at most half of them in repeated runs of three."""
    return (F.col(n_words) >= 50) & (100 * F.col(n_repeat_words) <= 50 * F.col(n_words))


def _beside_language(rows: DataFrame, per_language: DataFrame) -> DataFrame:
    """Rows with the values of their language. Each language is dealt over all partitions, as one may hold most rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copies = per_language.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, on=["lang", "_part"], how="left").drop("_part")


def usual_bands(measured: DataFrame) -> DataFrame:
    """``lang, middle, spread`` of each measure among the texts that pass the basic rules.

    The spread is the median distance from the median, scaled to a standard deviation, and at least
    :data:`LEAST_SPREAD` of the median, so that a handful of alike texts makes no narrow band.
    """
    good = measured.where(passes_basic_rules()).withColumn("lang", F.coalesce("lang", F.lit("")))
    middle = good.groupBy("lang").agg(*[F.percentile_approx(m, 0.5).alias(f"{m}_middle") for m in MEASURES])
    away = _beside_language(good, middle).groupBy("lang").agg(*[
        F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_middle")), 0.5).alias(f"{m}_away") for m in MEASURES])
    return middle.join(away, on="lang").select("lang", *[x for m in MEASURES for x in (
        f"{m}_middle", F.greatest(1.4826 * F.col(f"{m}_away"), LEAST_SPREAD * F.col(f"{m}_middle")).alias(f"{m}_spread"))])


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  model: str | None = None) -> DataFrame:
    """The columns of :func:`measure_quality` but for ``lang``, with ``base_failed`` and ``kept``.

    A text is rejected if it fails the basic rules, has far less variety among its tokens than is usual in
    its language, far more or fewer characters per token, or many single bytes. Texts without a language form
    a group of their own. A NULL, empty or blank text fails the basic rules. Repeated rows are each judged.
    """
    measured = save_table(measure_quality(documents, id_col, text_col, lang_col, model), "quality-measures")
    bands = usual_bands(measured)
    chars, share, entropy = MEASURES
    away = lambda m: (F.col(m) - F.col(f"{m}_middle")) / F.col(f"{m}_spread")
    usual = ((away(entropy) >= -LEAST_VARIETY) & (F.abs(away(chars)) <= MOST_LENGTH_AWAY)
             & (F.col(share) <= F.col(f"{share}_middle") + MOST_BYTES))
    judged = _beside_language(measured.withColumn("lang", F.coalesce("lang", F.lit(""))), bands)
    return judged.select(id_col, *_COUNTS, (~passes_basic_rules()).alias("base_failed"),
                         (passes_basic_rules() & F.coalesce(usual, F.lit(True))).alias("kept"), *MEASURES)
