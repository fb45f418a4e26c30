"""Personal data: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  These sure finds are seeds: Spark counts which words stand beside
which value in the whole corpus, and words that nearly always stand beside known
identifiers become cues.  A cue marks values of any form, which no fixed pattern
knows, and these lead to further cues.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercast.llm.words import split_words
from powercast.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only their context gives away.
FOUND = "id"
#: Kind of the rows that count a word of the corpus; cues have the kinds 0 to 3.
WORD = 4

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SIGN = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
EDGES = ".,;:!?\"'()[]{}<>|*%$#&="


def passes_luhn(digits: str) -> bool:
    """Whether the digits, every second from the right doubled, sum up to a multiple of ten."""
    total = sum(map(int, digits[-1::-2]))
    total += sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all finds of the fixed patterns, in this order.

    Finds of one kind do not overlap; each begins as early as it can.
    """
    found = []
    if "@" in text:
        last = 0
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in LOCAL_SIGNS:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                last = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _last_words(text: str, end: int) -> list[str]:
    """The two words before a place, however long they are."""
    reach = 80
    while len(words := text[max(0, end - reach):end].split()) < 3 and reach < end:
        reach *= 8
    return [w.strip(EDGES).lower() for w in words[-2:]]


def _next_words(text: str, start: int) -> list[str]:
    """The two words after a place, however long they are."""
    reach = 80
    while len(words := text[start:start + reach].split(None, 2)) < 3 and start + reach < len(text):
        reach *= 8
    return [w.strip(EDGES).lower() for w in words[:2]]


def cues(text: str, start: int, end: int) -> tuple[str, str, str, str]:
    """One and two words before a value, then one and two after it; ``_`` stands for the value.

    A cue is empty where there is no such word.
    """
    before = [w for w in _last_words(text, start) if w]
    after = [w for w in _next_words(text, end) if w]
    return (f"{before[-1]} _" if before else "", f"{before[0]} {before[1]} _" if len(before) > 1 else "",
            f"_ {after[0]}" if after else "", f"_ {after[0]} {after[1]}" if len(after) > 1 else "")


def values(text: str, known: list[tuple[int, int, int]]):
    """(start, end, whether known) of the known spans and of every other run of signs with a digit or an ``@``."""
    yield from ((start, end, True) for start, _, end in known)
    at, i, reach = 0, 0, 0
    while m := SIGN.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        gap = SPACE.search(text, m.start())
        at = gap.start() if gap else len(text)
        whole = text[start:at]
        value = whole.strip(EDGES)
        if len(value) < 6:
            continue
        first = start + whole.index(value)
        while i < len(known) and known[i][0] < first + len(value):
            reach = max(reach, known[i][2])
            i += 1
        if reach <= first:
            yield first, first + len(value), False


def _word_counts(texts: pa.Array) -> Counter:
    """How often each word occurs in the texts, in the form that cues have."""
    counts: Counter = Counter()
    for i in range(0, len(texts), 1024):
        words, places, _ = split_words(texts[i:i + 1024])
        for word, n in zip(words.to_pylist(), np.bincount(places, minlength=len(words)).tolist(), strict=True):
            counts[word.strip(EDGES)] += n
    return counts


def learn_patterns(docs: DataFrame, text: str = "text", support: int = 5, sure: float = 0.8,
                   near: float = 0.05) -> list[str]:
    """Cues that mark personal data, found by bootstrapping over the whole corpus.

    The corpus is read once and pre-aggregated to a graph of cues and the values
    beside them, whatever form these have.  A cue is admitted if at least
    ``support`` of its values and a share of ``sure`` are known, and if its words
    stand beside a value at least with frequency ``near``: words that are common
    anywhere tell nothing.  A value becomes known itself once cues of one kind
    mark half of its occurrences, and leads to further cues.  This goes on until
    no cue is new.  Returned are all cues that mark more than the fixed patterns
    find; their number grows with the vocabulary, not with the documents.
    """
    @F.arrow_udf("array<struct<kind int, cue string, value long, known boolean, n long>>")
    def pairs(column: pa.Array) -> pa.Array:
        rows = []
        for body in column.to_pylist():
            found: Counter = Counter()
            for start, end, known in values(body, known_spans(body)) if body else ():
                digest = int.from_bytes(sha256(body[start:end].encode("utf-8", "replace")).digest()[:8], "big",
                                        signed=True)
                found.update((kind, cue, digest, known) for kind, cue in enumerate(cues(body, start, end)))
            rows.append([{"kind": k, "cue": c, "value": v, "known": old, "n": n}
                         for (k, c, v, old), n in found.items()])
        if rows:
            rows[0] += [{"kind": WORD, "cue": w, "value": None, "known": None, "n": n}
                        for w, n in _word_counts(column).items() if w]
        return pa.array(rows, pa.list_(pa.struct([
            ("kind", pa.int32()), ("cue", pa.string()), ("value", pa.int64()), ("known", pa.bool_()),
            ("n", pa.int64())])))

    counted = materialize(
        docs.select(F.explode(pairs(F.col(text))).alias("p")).groupBy("p.kind", "p.cue", "p.value", "p.known")
        .agg(F.sum("p.n").alias("n")), "pii-cues")
    edges = counted.filter(F.col("kind") != WORD)
    words = counted.filter(F.col("kind") == WORD).select(F.col("cue").alias("word"), F.col("n").alias("often"))
    beside = (edges.filter("cue != ''").groupBy("cue").agg(F.count("*").alias("values"), F.sum("n").alias("n"))
              .filter(F.col("values") >= support))
    telling = (beside.withColumn("word", F.explode(F.array_remove(F.split("cue", " "), "_")))
               .join(words, "word", "left").groupBy("cue").agg(F.min("often").alias("often"), F.first("n").alias("n"))
               .filter(F.coalesce("often", "n") * near <= F.col("n")).select("cue"))
    graph = materialize(edges.join(telling, "cue"), "pii-graph")
    totals = edges.filter("kind = 0 and not known").groupBy("value").agg(F.sum("n").alias("total"))
    totals = materialize(totals.join(graph.select("value").distinct(), "value", "left_semi"), "pii-values")

    marked, size = totals.select("value").limit(0), 0
    while True:
        hits = F.count_if(F.col("known") | F.col("hit").isNotNull())
        admitted = materialize(
            graph.join(marked.withColumn("hit", F.lit(1)), "value", "left").groupBy("cue")
            .agg(hits.alias("hits"), F.count("*").alias("values"))
            .filter((F.col("hits") >= support) & (F.col("hits") >= sure * F.col("values"))).select("cue"), "pii-admitted")
        before, size = size, admitted.count()
        more = graph.filter("not known").join(admitted, "cue")
        if size == before:
            return sorted(r.cue for r in more.select("cue").distinct().collect())
        marked = materialize(more.groupBy("value", "kind").agg(F.sum("n").alias("n")).join(totals, "value")
                             .filter(F.col("n") * 2 >= F.col("total")).select("value").distinct(), "pii-marked")


def all_spans(text: str, patterns: frozenset[str]) -> tuple[list, list]:
    """Spans of the fixed patterns, and those that only their context gives away."""
    known = known_spans(text)
    if not patterns:
        return known, []
    return known, [(start, len(KINDS), end) for start, end, old in values(text, known)
                   if not old and not patterns.isdisjoint(cues(text, start, end))]


def find_personal_data(docs: DataFrame, patterns: list[str], text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: spans as structs of kind, start, end (code points, end exclusive).

    Spans are in order of start, then kind; kind ``id`` are those found by
    context.  Null and empty texts have none.
    """
    held = docs.sparkSession.sparkContext.broadcast(frozenset(patterns))
    names = (*KINDS, FOUND)

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for body in column.to_pylist():
            known, more = all_spans(body, held.value) if body else ([], [])
            rows.append([{"kind": names[k], "start": s, "end": e} for s, k, e in sorted(known + more)])
        return pa.array(rows, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select("*", find(F.col(text)).alias("personal"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(docs: DataFrame, patterns: list[str], text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in the text replaced by its kind, as ``<email>``.

    Overlapping spans become one, named for the first.  Null stays null.
    """
    held = docs.sparkSession.sparkContext.broadcast(frozenset(patterns))
    names = (*KINDS, FOUND)

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        return pa.array([body and _masked(body, held.value, names) for body in column.to_pylist()], pa.string())

    return docs.withColumn(text, mask(F.col(text)))


def _masked(body: str, patterns: frozenset[str], names: tuple[str, ...]) -> str:
    known, more = all_spans(body, patterns)
    parts, at = [], 0
    for start, kind, end in sorted(known + more):
        if start >= at:
            parts += [body[at:start], f"<{names[kind]}>"]
        at = max(at, end)
    return "".join(parts) + body[at:]
