"""How quality filters interact: what each one removes in every order of use.

Filters overlap, so what one of them removes depends on those before it.  Every
document has a cell: the set of filters it fails.  There are few cells however
many documents there are, so the documents are counted once, by cell.  Each cell
is then folded across all orders of the filters, which gives one weighted struct
for every order and step, and the structs of a part's cells are added up.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercast.llm.columns import SPACES, let

#: The filters by letter: few words, few distinct words, many capitals, markup signs, a repeated text.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: under 100 words; B: under 80 % of the words are distinct; C: over 10 % of
    the characters are capitals A to Z; D: holds one of ``#$%&*|``.
    """
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(inner == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(inner, SPACES))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def letter(name: str, fails: Column) -> Column:
        return F.when(fails, name).otherwise("")

    return F.concat(
        let(words, lambda w: F.concat(letter("A", F.size(w) < 100),
                                      letter("B", 100 * F.size(F.array_distinct(w)) < 80 * F.size(w)))),
        letter("C", 100 * capitals > 10 * F.length(text)), letter("D", text.rlike("[#$%&*|]")))


def failure_cells(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """Documents by part and failed filters: (part, fails, documents, good, toxic).

    A text fails filter E if a document with a smaller id has the same text.  Of
    the documents with one text only those with the least id pass, so they are
    counted apart from the others: texts are compared by digest, and a text that
    very many documents share is counted before the shuffle.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(body, 256)).alias("digest"), text_failures(body).alias("fails"))
    kind = ["digest", "part", "fails", "good", "toxic"]
    by_id = (rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
             .groupBy("id", *kind).agg(F.count("*").alias("n")))
    # null ids are neither smaller nor greater than others
    counted = by_id.groupBy(*kind).agg(
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("unnumbered"), F.sum("n").alias("n"),
        F.min("id").alias("least"), F.min_by("n", "id").alias("at_least"))
    # one row a text and part is left, so that the window over a text is short
    first = F.min("least").over(Window.partitionBy("digest"))
    passing = F.col("unnumbered") + F.when(F.col("least") == F.col("first"), F.col("at_least")).otherwise(0)
    split = counted.withColumn("first", first).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("fails").alias("fails"), passing.alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - passing).alias("n")))))
    return split.filter("n > 0").groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every place of every order, per part.

    ``cells`` has (part, fails, documents, good, toxic); ``filters`` are letters.
    Returns (part, filter_order, step) with the counts described at
    :func:`audit_filters`.  A part has at most two to the number of filters cells.
    """
    n = len(filters)
    orders = ",".join(map("".join, permutations(filters)))
    row = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    hit = "contains(cell.fails, substring(o, k, 1))"
    folded = f"""flatten(transform(split('{orders}', ','), o -> aggregate(
        sequence(1, {n}), named_struct('there', true, 'steps', cast(array() as array<{row}>)),
        (s, k) -> named_struct('there', s.there and not {hit}, 'steps', array_append(s.steps, named_struct(
            'kept', if(s.there and not {hit}, cell.documents, 0L),
            'removed', if(s.there and {hit}, cell.documents, 0L),
            'redundant', if(not s.there and {hit}, cell.documents, 0L),
            'unique_fails', if(cell.fails = substring(o, k, 1), cell.documents, 0L),
            'good_lost', if(s.there and {hit}, cell.good, 0L),
            'toxic_lost', if(s.there and {hit}, cell.toxic, 0L)))),
        s -> s.steps)))"""
    added = "named_struct(" + ", ".join(f"'{c}', x.{c} + y.{c}" for c in COUNTS) + ")"
    zeros = "named_struct(" + ", ".join(f"'{c}', 0L" for c in COUNTS) + ")"
    merged = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("cells")).select(
        "part", F.expr(f"aggregate(cells, array_repeat({zeros}, size(split('{orders}', ',')) * {n}), "
                       f"(total, cell) -> zip_with(total, {folded}, (x, y) -> {added}))").alias("steps"))
    steps = merged.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part", F.expr(f"split('{orders}', ',')[cast(at div {n} as int)]").alias("filter_order"),
        (F.col("at") % n + 1).alias("step"), "counts.*")
    filter_rows = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return steps.select("part", "filter_order", "step", *COUNTS, F.sum("removed").over(filter_rows).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  part: str = "lang") -> DataFrame:
    """What the five filters remove per part of ``docs``, in each of their 120 orders.

    One row per part, ``filter_order`` and ``step``; the filter is the letter at
    that step (see :func:`text_failures`; E: another document with a smaller id
    has the same text).  ``kept`` pass this step, ``removed`` fail it,
    ``redundant`` fail its filter but were removed before, ``unique_fails`` fail
    no other filter, ``good_lost`` and ``toxic_lost`` are removed here and
    labelled so.  ``shapley`` is what the filter removes summed over all orders;
    divided by their number it is the filter's fair share.

    Null texts count as empty, a null part as the part ``''``.  Repeated rows
    count as often as they occur and are no copies of each other; a null id is
    smaller than none.  Whole texts are read, however long.  Only the named
    columns are used, so others may have any name.  An empty table has no parts.
    """
    return interactions(failure_cells(docs, labels, doc_id, text, part))
