"""How the sources of a corpus differ in their words, language by language.

Terms are runs of letters (ASCII letters and everything beyond ASCII). A language keeps the terms that at least
``min_docs`` of its documents have. The share of a term in a group of documents is a whole number of billionths,
with one occurrence added everywhere, and two shares ``p`` and ``q`` differ by ``floor((p - q)^2 / q)``. All of it
is integer arithmetic, so results do not depend on the order of additions.

Two questions are answered: how far each source is from each other source of its language, and which terms set a
source apart from its language. For the second, only few terms can be among the first ``k``: a term drops
out when ``k`` others have a count at least as high in the source, one at least as low in the language, and come
earlier in the alphabet. Every task keeps its share of what is left (the skyband), the skybands are merged, and the
terms that remain are ranked exactly.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworks.llm.common import lower_ascii, saved, text_of, use_text_batches
from basketworks.operators.joins import broadcast_if_small
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
HELD_TERMS = 300_000
# Cells of a table of terms by sources that a task works on at once.
CELLS = 2_000_000
BILLION = 1_000_000_000
COUNTS = "lang string, source string, term string, n long, docs long"
CANDIDATES = "lang string, source string, term string, n long, lang_n long, value long"
# Sorted terms that are compared with the skyband at once.
BLOCK = 512


def _arrow_schema(fields: str) -> pa.Schema:
    return pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                      for name, kind in (field.split(" ") for field in fields.split(", "))])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, added up within the task.

    The empty term stands for the group itself, which may have no terms.
    """
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter({"": 0}), Counter()))
    schema = _arrow_schema(COUNTS)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [docs[term] for term in n]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
        counts.clear()
    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            n, docs = counts[lang.as_py(), source.as_py()]
            before = len(n)
            terms = TERM.findall(text.as_py())
            n.update(terms)
            docs.update(set(terms))
            held += len(n) - before
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def billionths(count: str, total: str) -> Column:
    """``1 + floor(10^9 * (count + 1) / total)`` of two expressions, three digits at a time so that nothing overflows."""
    share, rest = "0", f"({count} + 1)"
    for _ in range(3):
        share, rest = f"({share} * 1000 + ({rest} * 1000) div {total})", f"(({rest} * 1000) % {total})"
    return F.expr(f"{share} + 1")


def _billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    share, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _add_pairs(batches: Iterator[pa.RecordBatch], sources: dict[str, dict[str, int]],
               totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sums over this task's terms for every ordered pair of sources of a language."""
    sums = {lang: np.zeros((len(places), len(places)), np.int64) for lang, places in sources.items()}
    for batch in batches:
        waiting: dict[str, list] = defaultdict(list)
        for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting[lang].append(counts.as_py())
        for lang, terms in waiting.items():
            places, total = sources[lang], totals[lang]
            step = max(1, CELLS // len(places))
            for k in range(0, len(terms), step):
                n = np.zeros((min(step, len(terms) - k), len(places)), np.int64)
                for row, counts in enumerate(terms[k:k + step]):
                    for entry in counts:
                        n[row, places[entry["source"]]] = entry["n"]
                p = _billionths(n, total)
                for other in range(len(places)):
                    q = p[:, other:other + 1]
                    sums[lang][:, other] += ((p - q) ** 2 // q).sum(axis=0)
    for lang, table in sums.items():
        names = list(sources[lang])
        a, b = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array([names[i] for i in a], pa.string()),
                                          pa.array([names[i] for i in b], pa.string()), pa.array(table[a, b])],
                                         ["lang", "source", "item", "value"])


def skyband(high: np.ndarray, low: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Indices of the points that fewer than ``k`` others dominate.

    A point dominates another if its ``high`` is not below, its ``low`` not above and its ``place`` earlier.
    All that dominate a point come before it in the order used here; it is enough to compare with those that stayed.
    """
    order = np.lexsort((place, low, -high))
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), BLOCK):
        block = order[start:start + BLOCK]
        earlier = np.arange(len(block))[:, None] < np.arange(len(block))
        inside = (low[block][:, None] <= low[block]) & (place[block][:, None] < place[block]) & earlier
        above = (low[kept][:, None] <= low[block]) & (place[kept][:, None] < place[block])
        kept = np.concatenate([kept, block[inside.sum(axis=0) + above.sum(axis=0) < k]])
    return kept


def _skybands(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The rows of each language and source that this task cannot rule out."""
    held: dict[tuple, list[pa.Table]] = defaultdict(list)
    size = 0

    def reduce() -> int:
        for key, tables in held.items():
            rows = pa.concat_tables(tables).combine_chunks()
            place = np.empty(len(rows), np.int64)
            place[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
            held[key] = [rows.take(skyband(rows["n"].to_numpy(), rows["lang_n"].to_numpy(), place, k))]
        return sum(len(tables[0]) for tables in held.values())
    limit = HELD_TERMS
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([]).to_pylist()
        for key in keys:
            mine = pc.and_(pc.equal(table["lang"], key["lang"]), pc.equal(table["source"], key["source"]))
            held[key["lang"], key["source"]].append(table.filter(mine))
        size += len(table)
        if size > limit:
            size = reduce()
            limit = max(HELD_TERMS, 2 * size)
    reduce()
    for (rows,) in held.values():
        yield from rows.to_batches()


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair``, ``item`` is each other source of the language and ``value`` adds up the differences of all terms,
    seen from the other's shares. In part ``term``, ``item`` is one of the ``top`` terms that the source has more often
    than its language, with its difference. Equal values are ranked by item.

    A NULL language, source or text is the empty one. Repeated rows count as documents of their own. A source without
    kept terms is compared all the same; the values are 0 where its language keeps no terms at all. Other columns are not
    read; no rows give no rows. Sources per language are taken to be few: the result has a row for each pair.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    folder = run_folder(spark, "divergence")
    texts = docs.select(text_of("lang").alias("lang"), text_of("source").alias("source"), lower_ascii(text_of("text")).alias("text"))
    # One shuffle by term serves both sums.
    counts = saved(texts.mapInArrow(_count_terms, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source")
                   .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), f"{folder}/counts")
    groups = counts.where("term = ''").select("lang", "source")
    terms = saved(counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= min_docs).drop("docs"), f"{folder}/terms")
    entries = terms.select("lang", "term", "lang_n", F.inline("counts"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    totals = saved(groups.join(sizes, ["lang", "source"], "left").join(languages, "lang").select(
        "lang", "source", (F.coalesce("total", F.lit(0)) + F.col("v")).alias("source_total"),
        (F.col("lang_total") + F.col("v")).alias("all_total")), f"{folder}/totals")

    sources: dict[str, dict[str, int]] = defaultdict(dict)
    smoothed = defaultdict(list)
    for row in totals.collect():
        sources[row.lang][row.source] = len(sources[row.lang])
        smoothed[row.lang].append(row.source_total)
    divisors = {lang: np.array(sizes, np.int64) for lang, sizes in smoothed.items()}
    sums = (terms.select("lang", "counts").mapInArrow(lambda b: _add_pairs(b, dict(sources), divisors),
                                                      "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0))))

    share = entries.join(broadcast_if_small(totals, max_rows=1_000_000), ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n", billionths("n", "source_total").alias("p"), billionths("lang_n", "all_total").alias("q"))
    candidates = share.where("p > q").select("lang", "source", "term", "n", "lang_n", F.expr("((p - q) * (p - q)) div q").alias("value"))

    def narrowed(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(lambda b: _skybands(b, top), CANDIDATES)
    # Skybands meet in two steps, so that no task receives those of all others.
    first = narrowed(candidates).withColumn("part", F.spark_partition_id() % 32)
    merged = narrowed(first.repartition("lang", "source", "part").drop("part"))
    leading = _ranked(merged.select("lang", "source", F.col("term").alias("item"), "value")).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (_ranked(pairs).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(leading.withColumn("part", F.lit("term")).select(*columns)))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ from each other and from their language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
