"""Judge URLs against host and path rules and words that unwanted sites have in their names.

The keys are a sorted array of 64-bit xxhash digests in one file, with the full
strings behind it.  Spark ships the file to every executor once, and the Python
workers of an executor map it into memory, so they share its pages.  A batch of
URLs is probed with one vectorised binary search; a digest that is found counts
only if the stored string is equal, so collisions do no harm.
"""

from __future__ import annotations

import os
import re
import tempfile
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): the rule holds for the host and its subdomains, for
#: paths that begin so.  The longest fitting rule wins.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Words in host names of sites that are no use as training text: gambling, pill
#: shops, advertising, link farms and adult sites.
BLOCKED_WORDS = ("adserver", "ads", "adult", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery",
                 "payday", "pills", "poker", "porn", "slots", "spam", "tracker", "viagra", "warez", "xxx")

SPLIT = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    found = SPLIT.search(url) if url else None
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def write_digests(path: str, keys: list[str]) -> None:
    """Write the file: count, sorted digests, ends of the strings, the strings."""
    coded = sorted((xxhash.xxh64_intdigest(k.encode("utf-8", "surrogatepass")), k) for k in set(keys))
    strings = [k.encode("utf-8", "surrogatepass") for _, k in coded]
    with open(path, "wb") as f:
        f.write(np.array([len(coded)], "<u8").tobytes())
        f.write(np.array([d for d, _ in coded], "<u8").tobytes())
        f.write(np.cumsum([0, *map(len, strings)]).astype("<u8").tobytes())
        f.write(b"".join(strings))


class Digests:
    """A mapped digest file."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        n = int(whole[:8].view("<u8")[0])
        self.digests = whole[8:8 + 8 * n].view("<u8")
        self.ends = whole[8 + 8 * n:16 + 16 * n].view("<u8")
        self.strings = whole[16 + 16 * n:]

    def has(self, keys: list[str]) -> np.ndarray:
        """Whether each key is stored: binary search by digest, then the string itself."""
        found = np.zeros(len(keys), bool)
        if not len(self.digests) or not keys:
            return found
        coded = [k.encode("utf-8", "surrogatepass") for k in keys]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, coded), np.uint64, len(coded))
        at = np.searchsorted(self.digests, wanted)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            j = at[i]
            while j < len(self.digests) and self.digests[j] == wanted[i] and not found[i]:
                found[i] = self.strings[self.ends[j]:self.ends[j + 1]].tobytes() == coded[i]
                j += 1
        return found


@dataclass(frozen=True)
class UrlFilter:
    """What the tasks need besides the file: path lengths, and labels of the longest host, of the rules."""

    file: str
    lengths: tuple[int, ...]
    labels: int

    def judge(self, urls: list[str | None], digests: Digests):
        """Host, path, rule and verdict of each URL."""
        parts = [split_url(u) for u in urls]
        keys, owner = [], []
        for i, (host, path) in enumerate(parts):
            labels = host.split(".")
            for word in {w for label in labels for w in label.split("-")}:
                keys.append(f"word {word}")
                owner.append((i, -1, None))
            for k in range(max(0, len(labels) - self.labels), len(labels)):
                suffix = ".".join(labels[k:])
                for n in self.lengths:
                    if n <= len(path):
                        for verdict in ("allow", "block"):
                            keys.append(f"{verdict} {suffix}{path[:n]}")
                            owner.append((i, len(suffix) + n, verdict))
        best = [(-1, None, None)] * len(urls)
        named = [False] * len(urls)
        for k in np.flatnonzero(digests.has(keys)):
            i, length, verdict = owner[k]
            if verdict is None:
                named[i] = True
            elif length > best[i][0]:
                best[i] = (length, keys[k].partition(" ")[2], verdict)
        return [(h, p, rule, verdict or ("block" if bad else "allow"))
                for (h, p), (_, rule, verdict), bad in zip(parts, best, named, strict=True)]


def build_filter(spark: SparkSession, rules=RULES, blocked_words=BLOCKED_WORDS) -> UrlFilter:
    """Write the digest file and have Spark hand it to every executor.

    The lists are configuration held by the driver, so their size is known here.
    An executor that joins later or replaces a lost one fetches the file again.
    """
    verdicts = {}
    for verdict, host, path in rules:
        if verdicts.setdefault((host, path), verdict) != verdict:
            raise ValueError(f"two verdicts for {host}{path}")
    folder = os.path.realpath(tempfile.mkdtemp(prefix="url-filter-"))
    name = f"{os.path.basename(folder)}.digests"
    write_digests(os.path.join(folder, name), [
        *(f"{v} {h}{p}" for v, h, p in rules), *(f"word {w}" for w in blocked_words)])
    spark.sparkContext.addFile(os.path.join(folder, name))
    return UrlFilter(name, tuple(sorted({len(p) for _, _, p in rules})),
                     max((h.count(".") + 1 for _, h, _ in rules), default=0))


def read_blocklist(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """Rules from a text file with one domain or URL prefix a line, as ``example.com/ads``.

    Empty lines and those that begin with ``#`` do not count.  The list is held
    by the driver, like any configuration.
    """
    lines = {r.value.strip() for r in spark.read.text(path).collect()}
    found = [line.partition("://")[2] or line for line in sorted(lines) if line and not line.startswith("#")]
    return sorted({("block", host.translate(LOWER), slash + rest)
                   for host, slash, rest in (entry.partition("/") for entry in found)})


def filter_urls(pages: DataFrame, rules=RULES, blocked_words=BLOCKED_WORDS,
                url: str = "url") -> DataFrame:
    """``pages`` with ``judged``: a struct of host, path, rule and verdict.

    The longest rule that fits decides; a URL without one is blocked if its host
    has a blocked word, between dots or hyphens, else allowed.  A null URL or one
    without ``://`` has an empty host and path and is allowed.  URLs are read
    whole, however long; repeated rows each get their verdict.
    """
    urls = build_filter(pages.sparkSession, rules, blocked_words)

    @F.arrow_udf("struct<host string, path string, rule string, verdict string>")
    def judge(column: pa.Array) -> pa.Array:
        rows = urls.judge(column.to_pylist(), Digests(SparkFiles.get(urls.file)))
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], pa.string()) for k in range(4)],
            names=["host", "path", "rule", "verdict"])

    return pages.select("*", judge(F.col(url)).alias("judged"))
