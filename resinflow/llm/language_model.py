"""Scoring texts by a self-attention language model and by smoothed word counts.

Both learn from all training documents: word counts are summed over the whole
corpus, and so are the subword counts behind the attention model's symbols and
classes. All weights of the attention model are trained on every word. The corpus
is dealt into parts that grow; each task trains on its documents of a part, and the
tasks' weights are averaged before the next part. A word's probability is half the attention model's, from its subwords
and the chance that the word ends after them, and half the word's share of the
corpus, so the probabilities of all words and the end add up to 1 at most.
Words are scored in lower case with an end mark after the last.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.llm import attention
from resinflow.llm.components import stored
from resinflow.llm.labels import HASH_RANGE, fold
from resinflow.llm.textcodes import span_codes, text_blocks, word_spans
from resinflow.sources.tables import read_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PARTS = ((1 / 256, 0.03), (1 / 32, 0.03), (1 / 4, 0.02), (1, 0.02))  # where each part of the corpus ends, and its learning rate
PART_WORDS = 1 << 14
PART_BYTES = 1 << 20
COUNTED_BYTES = 1 << 24  # of text in which each word is split into subwords once
WORD_SHARE = 0.5
FREQUENT = 1 << 20
SLOTS = 1 << 20  # of the table of words met lately
KEPT_SYMBOLS = 1 << 22
TEXTS = -1  # stands for the end mark among subword ids


@dataclass
class Symbols:
    """Subword ids reduced to the attention model's symbols: the end mark, all bytes and the most frequent ids.

    Other ids are written as their bytes, so every text has symbols.
    """

    ranks: dict[bytes, int]
    frequent: list[int]
    classes: attention.Classes

    @cached_property
    def known(self) -> WordSymbols:
        return WordSymbols(self)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "frequent": self.frequent, "classes": self.classes}


class WordSymbols:
    """The symbols of words, in lower case. Those of words met lately are kept in a table by the word's code."""

    def __init__(self, symbols: Symbols) -> None:
        self.coder = tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=symbols.ranks, special_tokens={})
        place = {number: 257 + k for k, number in enumerate(symbols.frequent)}
        self.code = [np.array([place[number]] if number in place else [1 + byte for byte in word], "<u2").tobytes()
                     for word, number in sorted(symbols.ranks.items(), key=lambda item: item[1])]
        self.opens = symbols.classes.opening[symbols.classes.of // attention.MEMBERS]
        self.forget()

    def forget(self) -> None:
        self.words, self.kept = np.zeros(SLOTS, np.uint64), np.zeros(1, "<u2")
        self.first, self.size = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)

    def spell(self, words: list[bytes]) -> bytes:
        """All words' symbols and the end mark, as 16-bit integers."""
        return b"".join(map(self.code.__getitem__, self.coder.encode_ordinary(" " + b" ".join(words).decode()) if words else ())) + b"\0\0"

    def spell_texts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
                    codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts, each with the end mark after its last word, and where every word and end mark begins in them.

        Takes what ``word_spans`` and ``span_codes`` say about the texts; the last bound is the number of symbols.
        """
        if len(self.kept) > KEPT_SYMBOLS:
            self.forget()
        slots = (codes % np.uint64(SLOTS)).view(np.int64)
        at, size = self.first[slots], self.size[slots]
        missed = np.flatnonzero(self.words[slots] != codes)
        if len(missed):
            new, one, which = np.unique(codes[missed], return_index=True, return_inverse=True)
            content, one = data.tobytes().lower(), missed[one]
            spelt = np.frombuffer(self.spell([content[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]), "<u2")
            opens = np.flatnonzero(self.opens[spelt])  # only the first symbol of a word opens one, and so does the end mark
            begins, sizes, slots = opens[:-1] + len(self.kept), np.diff(opens), slots[one]
            self.kept = np.concatenate([self.kept, spelt[:-1]])
            self.words[slots], self.first[slots], self.size[slots] = new, begins, sizes
            at[missed], size[missed] = begins[which], sizes[which]
        place = np.arange(len(codes)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
        froms, sizes = np.zeros(len(codes) + len(first) - 1, np.int64), np.ones(len(codes) + len(first) - 1, np.int64)
        froms[place], sizes[place] = at, size  # the others are end marks, which stand first among the kept symbols
        bounds = np.append(0, np.cumsum(sizes))
        return self.kept[np.arange(bounds[-1]) + np.repeat(froms - bounds[:-1], sizes)], bounds


def _opens(ranks: dict[bytes, int]) -> np.ndarray:
    """Which subword ids begin with a space, as only the first one of a word does."""
    opens = np.zeros(max(ranks.values()) + 1, bool)
    opens[[number for word, number in ranks.items() if word.startswith(b" ")]] = True
    return opens


def choose_symbols(docs: DataFrame, path: str) -> Symbols:
    """Reduce the subwords of a tiktoken rank file by their frequency in all of ``docs``."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(word): int(number) for word, number in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=shared.value, special_tokens={})
        opens, texts = _opens(shared.value), 0
        seen = np.zeros(len(opens), np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0), COUNTED_BYTES):
                starts, ends, _ = word_spans(data, bounds)
                _, one, often = np.unique(span_codes(data, starts, ends), return_index=True, return_counts=True)
                if len(one):
                    content = data.tobytes().lower()
                    words = b" ".join([content[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
                    numbers = np.array(coder.encode_ordinary(" " + words.decode()))
                    seen += np.bincount(numbers, often[np.cumsum(opens[numbers]) - 1], len(seen)).astype(np.int64)
            texts += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, TEXTS)), pa.array(np.append(seen[found], texts))], names=["number", "n"])

    seen = dict(docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").sum("n").collect())
    several = {number for word, number in ranks.items() if len(word) > 1}
    ordered = sorted(several, key=lambda number: (-seen.get(number, 0), number))
    frequent = ordered[:attention.SYMBOLS - 257]
    place, counts = {number: 257 + k for k, number in enumerate(frequent)}, np.zeros(attention.SYMBOLS)
    opens = np.isin(np.arange(attention.SYMBOLS), [attention.END, 1 + ord(" ")])
    counts[attention.END] = seen.get(TEXTS, 0)
    for word, number in ranks.items():
        symbols = [place[number]] if number in place else [1 + byte for byte in word]
        np.add.at(counts, symbols, seen.get(number, 0))
        if number in place:
            opens[place[number]] = word.startswith(b" ")
    return Symbols(ranks, frequent, attention.sort_into_classes(counts, opens))


def spelt_parts(columns: Iterable[pa.Array] | pa.ChunkedArray, known: WordSymbols) -> Iterator[list[np.ndarray]]:
    """The symbols of all words of all texts, in lists of about ``PART_BYTES``; the end mark stands after a text's last word.

    A text of more than ``PART_WORDS`` words is learned from in parts of that length.
    """
    held, size = [], 0
    for column in columns.iterchunks() if isinstance(columns, pa.ChunkedArray) else columns:
        for _, _, data, bounds in text_blocks(column):
            starts, ends, first = word_spans(data, bounds)
            symbols, begins = known.spell_texts(data, starts, ends, first, span_codes(data, starts, ends))
            first = (first + np.arange(len(first))).tolist()  # with an end mark after each text before
            cuts = begins[[*chain.from_iterable(range(low, max(low + 1, high - 1), PART_WORDS) for low, high in zip(first, first[1:])), -1]]
            for low, high in zip(cuts.tolist(), cuts[1:].tolist()):
                held.append(symbols[low:high])
                size += held[-1].nbytes
                if size >= PART_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def fit(docs: DataFrame, path: str) -> tuple[Symbols, np.ndarray]:
    """Train all weights of the attention model on all of ``docs`` (``doc_id``, ``text``), each document once."""
    symbols = choose_symbols(docs, path)
    flat, context = attention.initial(symbols.classes), docs.sparkSession.sparkContext
    shared_symbols, weights = context.broadcast(symbols), [f"w{k}" for k in range(attention.DIM)]
    place, low = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)), 0
    for end, rate in PARTS:
        shared, high = context.broadcast(flat), int(end * HASH_RANGE)

        def train_on(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            symbols, flat, seen = shared_symbols.value, shared.value, 0
            for spelt in spelt_parts((batch.column(0) for batch in batches), symbols.known):
                windows, counted = attention.cut_windows(np.concatenate(spelt), np.cumsum([0, *map(len, spelt)]))
                flat = attention.train(flat, symbols.classes, windows, counted, rate)
                seen += len(windows)
            if seen:
                rows = flat.astype(np.float64).reshape(-1, attention.DIM) * seen
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(np.full(len(rows), seen)),
                                                  *map(pa.array, rows.T.copy())], names=["place", "seen", *weights])

        part = docs.where((place >= low) & (place < high)).select("text")
        trained = part.mapInArrow(train_on, ", ".join(["place int", "seen long", *(f"{w} double" for w in weights)])).groupBy("place").agg(
            *((F.sum(w) / F.sum("seen")).alias(w) for w in weights)).orderBy("place").toArrow()
        if trained.num_rows:
            flat = np.stack([trained[w].to_numpy() for w in weights], axis=1).astype(np.float32).ravel()
        low = high
    return symbols, flat


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by code) occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [span_codes(data, *word_spans(data, bounds)[:2]) for _, _, data, bounds in text_blocks(batch.column(0))]
            if codes:
                words, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def language_scores(docs: DataFrame, training: DataFrame, path: str) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``), learned from ``training``.

    Null text counts as empty and has the end mark alone. Words that make up
    more than a millionth of the corpus, a million at most, are looked up in
    each task; the others by a join, which adds their corpus shares to both scores.
    """
    symbols, flat = fit(training, path)
    counts = stored(word_counts(training), "words")
    ends = training.count()
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens += ends
    scale = float(np.log10(tokens + 0.1 * (words + (ends > 0) + 1)))
    frequent = counts.where(F.col("n") * FREQUENT >= tokens).orderBy("word").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (symbols, flat, frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    end_score = float(np.log10(ends + 0.1)) - scale

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, flat, usual, often = shared.value
        usual, worth = np.append(usual, 0), np.append(np.log10(often + 0.1), 0)
        for batch in batches:
            for low, high, data, bounds in text_blocks(batch.column("text")):
                starts, ends_, first = word_spans(data, bounds)
                codes = span_codes(data, starts, ends_)
                spelt, begins = symbols.known.spell_texts(data, starts, ends_, first, codes)
                codes = codes.view(np.int64)
                at = np.searchsorted(usual[:-1], codes)
                found = (usual[at] == codes) & (at < len(usual) - 1)
                row = np.repeat(np.arange(high - low), np.diff(first))
                base = np.bincount(row, np.where(found, worth[at], -1.0) - scale, high - low) + end_score
                text_begins = first + np.arange(len(first))
                logs, opening = attention.score_symbols(flat, symbols.classes, spelt, begins[text_begins])
                by_word = np.add.reduceat(logs, begins[:-1], dtype=np.float64)
                opening = opening[begins[:-1]].astype(np.float64)
                place = np.arange(len(codes)) + row
                by_word -= opening  # a word or the end is bound to open here,
                by_word[place] += opening[place + 1]  # and a word ends where the next one or the end opens
                rare = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(np.bincount(row[~found], minlength=high - low)))).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(codes[~found]), pa.array(by_word[place[~found]])], names=["word", "own"]))
                share = np.full(len(by_word), np.log((ends + 0.1) / (tokens + 0.1)))
                share[place] = np.where(found, np.log(np.append(often, 1)[at] / (tokens + 0.1)), -np.inf)
                by_word = np.logaddexp(by_word + np.log(1 - WORD_SHARE), share + np.log(WORD_SHARE))
                scores = np.add.reduceat(by_word, text_begins[:-1]) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), batch.column("row").slice(low, high - low),
                     pa.array(np.diff(first) + 1), pa.array(np.bincount(row, found, high - low).astype(np.int64) + (ends > 0)),
                     pa.array(base), pa.array(scores), rare],
                    names=["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = stored(docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        score, "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word:long,own:double>>"), "scores")
    # How far a word's corpus share lies above the attention model's chance, as a logarithm; log(1 + exp(above)) is its gain.
    above = F.log(F.col("n") / (tokens + 0.1) * (WORD_SHARE / (1 - WORD_SHARE))) - F.col("own")
    rare = scored.select("row", F.inline("rare")).join(counts, "word").withColumn("above", above).groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.1) + 1).alias("gain"),
        (F.sum(F.greatest("above", F.lit(0.0)) + F.log1p(F.exp(-F.abs("above")))) / float(np.log(10))).alias("share_gain"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("share_gain", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Scores of every document, learned from those outside one fold of ten.

    ``ranks`` defaults to the byte-level tiktoken file in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, tables_dir, "documents")
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    return language_scores(docs, docs.where(~held_out), ranks).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
