"""Personal data found by fixed patterns and by a classifier trained on weak votes.

E-mail addresses, IP addresses, card and phone numbers have fixed patterns.
Anything else that may identify or expose somebody (passwords, access tokens,
local phone and identity numbers, people's names) is decided per candidate, which is a token
with a digit, a known form with spaces in it, the value after a key word or a name: a pattern, a
gazetteer, a context and a shape labeler vote for, against or abstain;
expectation-maximisation estimates how far each labeler can be trusted, and
the resulting probabilities train a span classifier on the token's form.
Candidates are counted by their small set of discrete traits over all
documents, so both fits see the whole corpus through a table of bounded size.

The gazetteer of names is learned from the documents themselves: words that
follow a title or a phrase such as "my name is" and are seldom used otherwise.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from resinflow.llm.textcodes import map_text
from resinflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "number", "secret", "name")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A failed run of digits fails from each of its digits, so only its first one is tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TOKEN_TAIL = re.compile(r"[0-9][^\s\"'=<>]*")
BREAKS = frozenset(" \t\n\r\v\f\"'=<>")
SPACED_FORM = re.compile(r"(?<![\w(])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?!\w)"
                         r"|(?<!\w)[A-Z]{2}[0-9]{2} [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
                         r"(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?!\w)")
ASSIGNED = re.compile(r"[=:][ \t]*(?:\"([^\"\n]++)\"|'([^'\n]++)'|([^\s\"'=<>]+))")
KEY_WORD = re.compile(r"(?:passwor[dt]|passwd|pwd|contraseña|mot de passe|token|secret|api.?key|credential)[\w-]{0,8}[\"']?[ \t]*$", re.I)
KNOWN_FORM = re.compile(r"[A-Z]{4}[0-9A-Z]{16}|[0-9a-f]{16,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"
                        r"|\(?[0-9]{3}\)?[-. ][0-9]{3}[-. ][0-9]{4}|(?:sk|pk|gh[a-z]|xox[a-z])[-_][A-Za-z0-9_-]{12,}")
PLAIN_NUMBER = re.compile(r"[0-9]{1,5}(?:[.,:/-][0-9]{1,4}){0,2}")
SENSITIVE = re.compile(r"passwor[dt]|passwd|pwd|contraseña|passe|token|secret|api.?key|credential|ssn|iban|phone|"
                       r"tel(?:efon|éfono|éphone)?\b|account|konto|cuenta|compte", re.I)
HARMLESS = re.compile(r"version|section|chapter|page|seite|página|licen[sc]e|figure|table|kapitel|\bCC\b", re.I)
NAME_WORD = r"[A-ZÀ-ÖØ-Þ][\w'’-]*\w"
TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Herrn|Frau|Sr|Sra|Señor|Señora|Mme|Madame|Monsieur)\.? "
INTRODUCED = re.compile(r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Herrn|Frau|Sr|Sra|Señor|Señora|Mme|Madame|Monsieur|My name is|my name is|"
                        r"Mein Name ist|mein Name ist|Ich heiße|ich heiße|Me llamo|me llamo|Je m'appelle|je m'appelle)\.? "
                        rf"(?:{TITLE})?({NAME_WORD}(?: {NAME_WORD}){{0,2}})")
NAMES = re.compile(rf"{NAME_WORD}(?: {NAME_WORD})*")
WORD = re.compile(r"\w[\w'’-]*\w")
INTRODUCTIONS = 3  # documents that introduce a name of the gazetteer
INTRODUCED_SHARE = 0.05  # of the documents that use such a word, in capitals or not
GAZETTEER = 200_000  # names, the most often introduced; others are found by their introduction alone
LABELERS = 4
FORMS = 12
TOKEN_TRAITS = 3 ** LABELERS * FORMS  # trait codes from here on are those of names
HELD = 100_000  # counts that a task holds before it passes them on


@dataclass(frozen=True)
class Finder:
    """How likely each trait code is personal, and the known names."""
    chances: np.ndarray
    names: frozenset[str]


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses: each domain with all that can belong to its local part before it."""
    floor = 0
    for match in MAIL_DOMAIN.finditer(text):
        start = match.start()
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            floor = match.end()
            yield start, floor


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (index in ``KINDS``), start and end of every match of a fixed pattern, in that order."""
    spans = [(0, *span) for span in mail_spans(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match.group()) <= 15:
                spans.append((3, *match.span()))
    return spans


def _spaced_forms(text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in SPACED_FORM.finditer(text))


def _assigned_values(text: str) -> Iterator[tuple[int, int]]:
    for match in ASSIGNED.finditer(text):
        if KEY_WORD.search(text[max(0, match.start() - 32):match.start()]):
            start, end = match.span(match.lastindex)
            end = start + len(text[start:end].rstrip(".,;:!?)]}")) if match.lastindex == 3 else end
            if start < end:
                yield start, end


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Start, end and traits of all that may be personal and that no fixed pattern has taken.

    These are known forms that may hold spaces, values after a credential's key word, and other tokens with a digit.
    """
    taken = sorted((start, end) for _, start, end in taken)
    for found in (_spaced_forms(text), _assigned_values(text)):
        at, free = 0, []
        for start, end in found:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                free.append((start, end))
                yield start, end, traits(text, start, end)
        taken = sorted(taken + free) if free else taken
    at = floor = 0
    for match in TOKEN_TAIL.finditer(text):
        start = match.start()
        while start > floor and text[start - 1] not in BREAKS:
            start -= 1
        floor = match.end()
        end = start + len(text[start:floor].rstrip(".,;:!?)]}"))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            yield start, end, traits(text, start, end)


def introduced(text: str) -> Iterator[tuple[int, int]]:
    """Names after a title or an introducing phrase."""
    return (match.span(1) for match in INTRODUCED.finditer(text)
            if match.start() == 0 or not text[match.start() - 1].isalnum())


def name_candidates(text: str, names: frozenset[str], taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Start, end and traits of introduced names and, if any names are known, of all capitalised words outside the ``taken`` spans.

    Known names beside each other are one candidate. Ordinary words show the labelers what is no name.
    """
    found = {span: True for span in introduced(text)}
    if names:
        for run in NAMES.finditer(text):
            start, end, ordinary = None, None, True
            for word in WORD.finditer(text, *run.span()):
                if word.group() in names:
                    ordinary = False
                    start, end = word.start() if start is None else start, word.end()
                elif start is not None:
                    found.setdefault((start, end), False)
                    start = None
            if start is not None or ordinary:
                found.setdefault(run.span() if ordinary else (start, end), False)
    taken, at, floor = sorted((start, end) for _, start, end in taken), 0, 0
    for (start, end), after_title in sorted(found.items(), key=lambda item: (item[0][0], -item[0][1])):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= floor and (at == len(taken) or taken[at][0] >= end):
            floor = end
            yield start, end, name_traits(text, start, end, names, after_title)


def name_traits(text: str, start: int, end: int, names: frozenset[str], after_title: bool) -> int:
    """As ``traits``, for names; the form is their number of words."""
    words = text[start:end].split(" ")
    known = sum(word in names for word in words)
    by_pattern = 0 if text[start:end].isupper() else 2 if len(words) > 1 else 1
    by_gazetteer = 2 if known == len(words) else 1 if known else 0
    by_context = 2 if after_title else 0
    by_shape = 0 if any(c.isdigit() for c in text[start:end]) or end - start > 60 else 1
    return TOKEN_TRAITS + (((by_pattern * 3 + by_gazetteer) * 3 + by_context) * 3 + by_shape) * FORMS + 3 * min(3, len(words) - 1)


def traits(text: str, start: int, end: int) -> int:
    """The labelers' votes and the token's form as one small integer.

    Votes are 0 (against), 1 (abstains) or 2 (for), one base-3 digit each.
    """
    size = end - start
    token, before = text[start:min(end, start + 256)], text[max(0, start - 16):start]
    plain = bool(PLAIN_NUMBER.fullmatch(token))
    digits = sum(c.isdigit() for c in token)
    letters = sum(c.isalpha() for c in token)
    assigned = before.rstrip(" \"'")[-1:] in ("=", ":") and before != ""
    by_pattern = 2 if KNOWN_FORM.fullmatch(token) or SPACED_FORM.fullmatch(token) else 0 if plain else 1
    by_gazetteer = 2 if SENSITIVE.search(before) else 0 if HARMLESS.search(before) else 1
    by_context = 2 if assigned else 0 if before[-1:] in ("", "\n") and size < 4 else 1
    by_shape = 2 if size >= 12 and digits >= 4 else 0 if size < 8 else 1
    form = 3 * min(3, size // 8) + (0 if not letters else 1 if digits * 4 >= size else 2)
    return (((by_pattern * 3 + by_gazetteer) * 3 + by_context) * 3 + by_shape) * FORMS + form


def _votes(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // FORMS // 3 ** k % 3 for k in reversed(range(LABELERS))], axis=1)


def estimate(codes: np.ndarray, counts: np.ndarray, silent: bool = False, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each trait code is sensitive, by expectation-maximisation over the votes.

    Also returns each labeler's estimated chance of each vote, for harmless and sensitive tokens.
    With ``silent``, only votes for and against are evidence; otherwise a labeler's abstention is, too.
    """
    votes = _votes(codes)
    chance = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1)))
    reliability = np.zeros((LABELERS, 2, 3))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - chance), counts * chance])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        for k in range(LABELERS):
            for kind in (0, 1):
                seen = np.bincount(votes[:, k], weight[kind], 3) + 0.1
                reliability[k, kind] = [seen[0] / (seen[0] + seen[2]), 1, seen[2] / (seen[0] + seen[2])] if silent else seen / seen.sum()
        log = np.log(share)[:, None] + sum(np.log(reliability[k][:, votes[:, k]]) for k in range(LABELERS))
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance, reliability


def _design(codes: np.ndarray) -> np.ndarray:
    form, votes = codes % FORMS, _votes(codes)
    return np.concatenate([np.ones((len(codes), 1)), np.eye(4)[form // 3], np.eye(3)[form % 3],
                           *(np.eye(3)[votes[:, k]] for k in range(LABELERS))], axis=1)


def train(codes: np.ndarray, counts: np.ndarray, silent: bool = False, steps: int = 2000) -> np.ndarray:
    """Every trait code's probability by a logistic span classifier that learns from the estimated labels."""
    every = np.arange(TOKEN_TRAITS)
    if not len(codes):
        return np.zeros(len(every))
    target, _ = estimate(codes, counts, silent)
    features, weight = _design(codes), np.sqrt(counts) / np.sqrt(counts).sum()
    beta = np.zeros(features.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-features @ beta))
        beta -= 2.0 * (features.T @ (weight * (guess - target)) + 1e-5 * beta)
    return 1 / (1 + np.exp(-_design(every) @ beta))


def _counted(docs: DataFrame, found: Callable[[str], Iterable[int | str]], kind: str) -> DataFrame:
    """``item`` and ``n``: how often ``found`` names each item over all texts, added up in the tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int | str] = Counter()

        def passed_on() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.string() if kind == "string" else pa.int64()), pa.array(list(seen.values()), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, names=["item", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(found(text))
                if len(seen) > HELD:
                    yield passed_on()
        yield passed_on()

    return docs.select("text").mapInArrow(count, f"item {kind}, n long").groupBy("item").agg(F.sum("n").alias("n"))


def learn_names(docs: DataFrame) -> frozenset[str]:
    """The gazetteer: words that documents introduce as names and that few others use, in capitals or not."""
    often = _counted(docs, lambda text: {word for start, end in introduced(text) for word in text[start:end].split(" ")}, "string")
    often = dict(often.where(F.col("n") >= INTRODUCTIONS).orderBy(F.desc("n"), "item").limit(GAZETTEER).toArrow().to_pandas().values)
    if not often:
        return frozenset()
    lower: dict[str, list[str]] = {}
    for word in often:
        lower.setdefault(word.lower(), []).append(word)

    def uses(text: str) -> set[str]:
        words = {match.group() for match in WORD.finditer(text)}
        return {word for word in words if word in often} | {name for word in words for name in lower.get(word, ())}

    used = _counted(docs, uses, "string").toArrow().to_pandas().values
    return frozenset(word for word, n in used if often[word] >= INTRODUCED_SHARE * n)


def fit(docs: DataFrame) -> Finder:
    """Learn names, then train the span classifier on the candidates of all documents."""
    names = learn_names(docs)

    def codes(text: str) -> Iterator[int]:
        fixed = fixed_spans(text)
        for _, _, code in candidates(text, fixed):
            yield code
        for _, _, code in name_candidates(text, names, fixed):
            yield code

    table = np.array(sorted(tuple(r) for r in _counted(docs, codes, "long").collect()), dtype=np.int64).reshape(-1, 2)
    cut = np.searchsorted(table[:, 0], TOKEN_TRAITS)
    tokens, people = table[:cut].T, (table[cut:] - [TOKEN_TRAITS, 0]).T
    return Finder(np.concatenate([train(*tokens), train(*people, silent=True)]), names)


def find(text: str | None, finder: Finder) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans of the fixed patterns, and those spans with the classifier's added; null text has none."""
    if not text:
        return [], []
    fixed = fixed_spans(text)
    added = [(4 if text[start:end].translate(NO_PUNCTUATION).isdigit() else 5, start, end)
             for start, end, code in candidates(text, fixed) if finder.chances[code] >= 0.5]
    added += [(6, start, end) for start, end, code in name_candidates(text, finder.names, fixed + added) if finder.chances[code] >= 0.5]
    return fixed, sorted(fixed + added)


NO_PUNCTUATION = str.maketrans("", "", "()-. /")


def spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def mask(text: str | None, finder: Finder) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans make one replacement."""
    if not text:
        return text
    pieces, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find(text, finder)[1]):
        if start >= at:
            pieces += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def with_masked_text(docs: DataFrame, finder: Finder) -> DataFrame:
    """All columns of the documents, personal data in ``text`` masked. Null and empty texts stay as they are."""
    return map_text(docs, "text", docs.columns, [StructField("text", StringType())],
                    lambda column: [pa.array([mask(text, finder) for text in column.to_pylist()], pa.string())]
                    ).select(docs.columns)


def with_spans(docs: DataFrame, finder: Finder, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, counts per fixed kind and of all spans, ``spans`` as text and a digest of the fixed patterns' spans.

    Positions count code points. Kept columns named like the new ones are replaced.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        found = [find(text, finder) for text in column.to_pylist()]
        counts = [[sum(span[0] == kind for span in fixed) for fixed, _ in found] for kind in range(4)]
        return [*(pa.array(count, pa.int64()) for count in counts),
                pa.array([hashlib.sha256(spell(fixed).encode()).hexdigest() for fixed, _ in found], pa.string()),
                pa.array([spell(spans) for _, spans in found], pa.string()),
                pa.array([len(spans) for _, spans in found], pa.int64())]

    fields = [StructField(f"n_{kind}", LongType()) for kind in KINDS[:4]]
    return map_text(docs, "text", keep, [*fields, StructField("base_sha256", StringType()),
                                         StructField("spans", StringType()), StructField("n_spans", LongType())], compute)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return with_spans(docs, fit(docs), ["doc_id"])
