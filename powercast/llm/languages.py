"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language is stored bit-sliced: slot ``i`` is an integer
whose bit ``l`` is bit ``i`` of the filter of language ``l``.  Combining the
slots of an n-gram with AND gives all languages that contain it in one go.  A
text's n-grams are counted per language, the counts are corrected for the
filters' false positives, and the language with most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercast.llm.columns import may_learn

UNDETERMINED = "und"
SPACE = 32
#: An odd multiplier that spreads the characters of an n-gram over 64 bits.
MIX = np.uint64(0x9E3779B97F4A7C15)


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def text_codes(texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, all but letters as spaces, and each text's start.

    A space stands before and after every text, so words at its ends have borders.
    """
    coded = [f" {t.lower()} ".encode("utf-32-le", "surrogatepass") for t in texts]
    starts = np.cumsum([0, *(len(c) // 4 for c in coded)])
    codes = np.frombuffer(b"".join(coded), "<u4")
    return np.where(is_letter[codes], codes, SPACE), starts


def ngrams(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the n-grams of 2, 3, ... ``longest`` characters, and where they begin.

    Only those that have a letter, and a space at most at their ends.  The
    hash of a longer n-gram is carried on from that of the shorter one.
    """
    gap = codes == SPACE
    hashed = codes.astype(np.uint64)
    keep = np.ones(len(codes), bool)
    for order in range(2, longest + 1):
        n = max(len(codes) - order + 1, 0)
        hashed = hashed[:n] * MIX ^ codes[order - 1:order - 1 + n]
        if order > 2:
            keep = keep[:n] & ~gap[order - 2:order - 2 + n]
            yield (hashed * MIX)[keep], keep
        else:
            some = ~(gap[:n] & gap[1:])
            yield (hashed * MIX)[some], some
            keep = keep[:n]


@dataclass
class LanguageFilters:
    languages: list[str]
    longest: int
    slots: np.ndarray
    false_positives: np.ndarray

    def contained(self, hashed: np.ndarray, word: int) -> np.ndarray:
        """Bitmask of the languages 8 * word, ... that contain each n-gram."""
        slots = self.slots[word]
        return slots.take(_slot(hashed, 40, slots)) & slots.take(_slot(hashed, 20, slots))

    def identify(self, texts: list[str | None], is_letter: np.ndarray,
                 block: int = 1 << 18) -> tuple[list[str], np.ndarray]:
        """Language and score (share of n-grams it contains, corrected) of each text."""
        counts = np.zeros((len(texts), 8 * len(self.slots)))
        totals = np.zeros(len(texts))
        for rows, codes, starts in _blocks(texts, is_letter, block):
            text = np.repeat(np.arange(len(rows)) * 256, np.diff(starts))
            for hashed, keep in ngrams(codes, self.longest):
                base = text[:len(keep)][keep]
                for w in range(len(self.slots)):
                    # one count per text and mask value, then the bits of the values
                    seen = np.bincount(base + self.contained(hashed, w), minlength=256 * len(rows))
                    seen = seen.reshape(-1, 256)
                    np.add.at(counts[:, 8 * w:8 * w + 8], rows, seen @ BITS)
                np.add.at(totals, rows, seen.sum(axis=1))
        n = len(self.languages)
        if not n:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        false = self.false_positives
        some = np.maximum(totals, 1)[:, None]
        share = np.clip((counts[:, :n] / some - false) / np.maximum(1 - false, 1e-9), 0, 1)
        best = share.argmax(axis=1)
        named = [self.languages[b] if t else UNDETERMINED for b, t in zip(best, totals, strict=True)]
        return named, np.where(totals > 0, share[np.arange(len(texts)), best], 0.0)


#: Bits of every byte value.
BITS = (np.arange(256.0)[:, None] // 2 ** np.arange(8)) % 2


def _slot(hashed: np.ndarray, shift: int, slots: np.ndarray) -> np.ndarray:
    return ((hashed >> np.uint64(shift)) & np.uint64(len(slots) - 1)).astype(np.int64)


def _blocks(texts, is_letter, block):
    """Row numbers, codes and starts, by blocks of about ``block`` characters.

    A longer text comes in several pieces, cut at a space where there is one.
    """
    rows, held, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            end = start + block
            if end < len(text):
                end = text.rfind(" ", start + 1, end) + 1 or end
            piece = text[start:end]
            rows.append(i)
            held.append(piece)
            size += len(piece)
            start = end
            if size >= block:
                yield _coded(rows, held, is_letter)
                rows, held, size = [], [], 0
    if held:
        yield _coded(rows, held, is_letter)


def _coded(rows, held, is_letter):
    codes, starts = text_codes(held, is_letter)
    return np.array(rows), codes, starts


def fit_filters(texts: list[str], languages: list[str], longest: int = 4, slot_bits: int = 18,
                contrast: float = 0.4, least: int = 2) -> LanguageFilters:
    """Put each n-gram into the filters of the languages where it is common.

    An n-gram belongs to a language if at least ``least`` of the language's
    n-grams are that one, and its frequency there is at least ``contrast`` of
    its frequency in the language that uses it most.
    """
    names = sorted(set(languages))
    is_letter = letters()
    slots = np.zeros((max(1, -(-len(names) // 8)), 1 << slot_bits), np.uint8)
    found = []
    for name in names:
        codes, _ = text_codes([t for t, x in zip(texts, languages, strict=True) if x == name], is_letter)
        found.append([np.unique(h, return_counts=True) for h, _ in ngrams(codes, longest)])
    for same_order in zip(*found, strict=True):
        every = np.unique(np.concatenate([hashed for hashed, _ in same_order]))
        often = np.zeros((len(names), len(every)))
        for row, (hashed, n) in zip(often, same_order, strict=True):
            row[np.searchsorted(every, hashed)] = np.where(n >= least, n / max(n.sum(), 1), 0)
        for i, row in enumerate(often):
            hashed = every[(row > 0) & (row >= contrast * often.max(axis=0))]
            for shift in (40, 20):
                slots[i // 8, _slot(hashed, shift, slots[0])] |= np.uint8(1 << i % 8)
    fill = np.array([((slots[i // 8] >> i % 8) & 1).mean() for i in range(len(names))])
    return LanguageFilters(names, longest, slots, fill ** 2)


def learning_texts(docs: DataFrame, per_language: int = 400, longest: int = 20_000,
                   doc_id: str = "doc_id", text: str = "text", lang: str = "lang"):
    """A bounded sample to learn from, as pandas: ``per_language`` documents of each language.

    Texts of more than ``longest`` characters are not drawn.  The draw is by a
    hash of the id, so it is the same for every run and partitioning.  It is made
    within groups of input partitions first, so one language may hold most rows.
    Of the texts with one id, the least is taken.
    """
    usable = docs.filter(may_learn(F.col(doc_id)) & F.col(lang).isNotNull()
                         & F.length(text).between(1, longest))
    lot = F.xxhash64(F.lit("language"), F.col(doc_id))
    drawn = usable.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), lot.alias("lot"),
                          (F.spark_partition_id() % 1024).alias("group"))
    for within in (["lang", "group"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*within).orderBy("lot", "id"))
        drawn = drawn.withColumn("turn", turn).filter(F.col("turn") <= per_language)
    ids = [r.id for r in drawn.select("id").distinct().collect()]
    return (usable.filter(F.col(doc_id).isin(ids)).groupBy(F.col(doc_id).alias("id"))
            .agg(F.min(F.struct(F.col(text).alias("text"), F.col(lang).alias("lang"))).alias("least"))
            .select("least.*").toPandas())


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: a struct of ``lang_pred`` and ``score`` (0 to 1).

    ``und`` with score 0 if the text is null or has no letter.
    """
    held = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def identify(column: pa.Array) -> pa.Array:
        global _letters
        if _letters is None:
            _letters = letters()
        named, score = held.value.identify(column.to_pylist(), _letters)
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(score)],
                                          names=["lang_pred", "score"])

    return docs.select("*", identify(F.col(text)).alias("language"))


_letters: np.ndarray | None = None
