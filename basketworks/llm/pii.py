"""Personal data: direct identifiers and the terms that give them away.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by their form. A term can
reveal an identifier just as well, if it hardly occurs in texts without it. How much a term says about an
identifier is their pointwise mutual information over all documents, as a part of the information that the
identifier itself carries: 1 means that the term always comes with it. Terms at or above ``disclosure``
become spans of their own, wherever they occur, also in texts that do not have the identifier.

Most identifiers occur once or twice, and so do most words, by chance in the same text. What a rare term reveals is
therefore judged by its form as well: one more text is added to those that have it, with the identifier if the term is
written like a name or holds digits, and without it if it is a plain word. And however large the corpus, the
identifier must be in at least the part ``certainty`` of these texts. The first pass over the
texts counts terms and marks those that may reveal something in a bitmap of hashes; the second collects
all occurrences of the marked ones, from which the estimates are made.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketworks.llm.common import MAX_ROW_BYTES, ROW, saved, use_text_batches
from basketworks.operators.joins import broadcast_if_small
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits finds nothing that starting at its beginning does not. The check for that
# comes after the first digit, so that the search can skip to digits.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"\w+")
HELD_TERMS = 200_000
# The bitmap of marked terms: bits per row of it, bits per term, and its greatest size.
ROW_BITS, TERM_BITS, MAX_BITS = 32_768, 64, 2 ** 28
SPANS = "array<struct<kind:int,start:int,end:int>>"
SCAN = f"_row long, doc_id long, spans {SPANS}, entities array<string>, terms array<struct<term:string,start:int,end:int,named:boolean>>"



def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses. The part before each @ is measured backwards, in one pass over the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every identifier, by kind and place."""
    found = [(0, start, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.group().split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((3, *m.span()))
    return found


def without_identifiers(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with blanks in place of its identifiers."""
    out, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > done:
            out += [text[done:start], " " * (end - max(start, done))]
            done = end
    return "".join(out) + text[done:] if spans else text


class TermsOf(dict):
    """``value`` of the terms in each piece of text without white space; emptied when it is full."""

    def __init__(self, value):
        super().__init__()
        self.value = value

    def __missing__(self, piece: str):
        if len(self) >= HELD_TERMS:
            self.clear()
        found = self[piece] = self.value([term.lower() for term in TERM.findall(piece)])
        return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms_of = TermsOf(tuple)
    docs: Counter = Counter()
    near: Counter = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(docs.keys(), pa.string()), pa.array(docs.values(), pa.int64()),
                                            pa.array([near[t] for t in docs], pa.int64())], ["term", "docs", "near"])
        docs.clear()
        near.clear()
        return batch
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            found = identifiers(text)
            terms = {""}
            for piece in set(without_identifiers(text, found).split()):
                terms.update(terms_of[piece])
            docs.update(terms)
            if found:
                near.update(terms)
            if len(docs) > HELD_TERMS:
                yield flush()
    yield flush()


def marked_terms(texts: DataFrame, disclosure: float, certainty: float, folder: str) -> tuple[int, dict[int, bytes]]:
    """Size and rows of a bitmap with the hashes of all terms that may reveal an identifier.

    No identifier is in more of a term's texts than have any identifier, which rules out most terms.
    """
    counts = texts.mapInArrow(_count_terms, "term string, docs long, near long")
    summed = saved(counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("near").alias("near"))
                   .where("near > 0"), f"{folder}/terms")
    total = summed.where("term = ''").select("docs").first()
    if not total:
        return ROW_BITS, {}
    highest = (F.col("near") + 1) / (F.col("docs") + 1)
    marked = summed.where((F.col("term") != "") & (highest >= max(certainty, float(total[0]) ** (disclosure - 1))))
    size = ROW_BITS
    wanted = min(marked.count() * TERM_BITS, MAX_BITS)
    while size < wanted:
        size *= 2
    place = F.crc32(F.col("term").cast("binary")) % size
    rows = (marked.select(place.alias("place")).groupBy(F.floor(F.col("place") / ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("bits")))
    return size, {r.row: bytes(r.bits) for r in rows.collect()}


def is_name(text: str, start: int, end: int) -> bool:
    """Whether a term is written like a name or number: with a digit, or with a capital that no sentence begins with."""
    if text[start].isupper():
        before = text[max(0, start - 4):start].rstrip(" \"'(")
        return bool(before) and before[-1] not in ".!?:;\n\r\t"
    return any(map(str.isdigit, text[start:end]))


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int,
          bitmap: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    def is_marked(term: str) -> bool:
        row, bit = divmod(zlib.crc32(term.encode()) % size, ROW_BITS)
        return row in bitmap and bool(bitmap[row][bit // 8] >> bit % 8 & 1)
    has_marked = TermsOf(lambda terms: any(map(is_marked, terms)))
    for batch in batches:
        spans, entities, terms = [], [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            found = identifiers(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            entities.append(list({text[start:end].lower() for _, start, end in found}))
            rest = without_identifiers(text, found)
            marked = []
            if any(map(has_marked.__getitem__, set(rest.split()))):
                places = ((m.group().lower(), *m.span()) for m in TERM.finditer(rest))
                places = [p for p in places if is_marked(p[0])]
                names = {term for term, *place in places if is_name(rest, *place)}
                marked = [dict(zip(("term", "start", "end", "named"), (*p, p[0] in names))) for p in places]
            terms.append(marked)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *map(pa.array, (spans, entities, terms), schema.types[2:])], schema=schema)


def _arrow_schema() -> pa.Schema:
    place = [("start", pa.int32()), ("end", pa.int32())]
    return pa.schema([(ROW, pa.int64()), ("doc_id", pa.int64()),
                      ("spans", pa.list_(pa.struct([("kind", pa.int32()), *place]))), ("entities", pa.list_(pa.string())),
                      ("terms", pa.list_(pa.struct([("term", pa.string()), *place, ("named", pa.bool_())])))])


def revealing_terms(scan: DataFrame, disclosure: float, certainty: float) -> DataFrame:
    """The terms that give an identifier away, each once."""
    total = float(scan.count())
    entities = scan.select(ROW, F.explode("entities").alias("entity"))
    # Identifiers of the same texts are revealed by the same terms, so one group stands for all of them.
    group = F.struct(F.count(F.lit(1)).alias("docs"), F.min(ROW).alias("first"), F.bit_xor(F.xxhash64(ROW)).alias("rows"))
    groups = entities.join(entities.groupBy("entity").agg(group.alias("group")), "entity").select(ROW, "group").distinct()
    each = F.array_distinct(F.transform("terms", lambda t: F.struct(t["term"].alias("term"), t["named"].alias("named"))))
    terms = scan.select(ROW, F.inline(each))
    together = terms.join(groups, ROW).groupBy("term", "group").agg(F.count(F.lit(1)).alias("both"))
    joined = together.join(terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("term_docs"), F.bool_or("named").cast("int").alias("named")), "term")
    share = F.col("group.docs") / total
    given_term = (F.col("both") + F.col("named")) / (F.col("term_docs") + 1)
    revealed = F.try_divide(F.log(given_term / share), -F.log(share))
    return joined.where((revealed >= disclosure) & (given_term >= certainty)).select("term").distinct()


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    names = F.lit([*KINDS, "term"])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, disclosure: float = 0.95, certainty: float = 0.7,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, a count per kind of identifier, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, identifiers first, then revealing terms;
    ``base_sha256`` is the SHA-256 of the list without terms. A NULL text has none. Repeated rows are
    searched each for itself; other columns are not read, whatever their names. No rows give no rows.
    """
    use_text_batches(docs.sparkSession)
    schema = _arrow_schema()
    folder = run_folder(docs.sparkSession, "pii")
    size, bitmap = marked_terms(docs.select(F.col(text_column)), disclosure, certainty, folder)
    source = docs.select(F.monotonically_increasing_id().alias(ROW), F.col(id_column).cast("long").alias("doc_id"),
                         F.col(text_column).alias("text"))
    rows = saved(source.mapInArrow(lambda b: _scan(b, schema, size, bitmap), SCAN), f"{folder}/scan")
    span = F.struct(F.lit(len(KINDS)).alias("kind"), "start", "end")
    # Few terms reveal anything, but frequent words can share the hash of one and would crowd a shuffle.
    revealing = saved(revealing_terms(rows, disclosure, certainty), f"{folder}/revealing")
    terms = (rows.select(ROW, F.explode("terms").alias("t")).select(ROW, "t.*")
             .join(broadcast_if_small(revealing, 1_000_000, MAX_ROW_BYTES), "term")
             .groupBy(F.col(ROW).alias("_in")).agg(F.collect_list(span).alias("terms")))
    full = rows.drop("terms").join(terms, F.col(ROW) == F.col("_in"), "left")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    everything = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    return full.select("doc_id", *counts, F.sha2(joined_spans(F.col("spans")), 256).alias("base_sha256"),
                       joined_spans(everything).alias("spans"))


@F.pandas_udf(StringType())
def sanitised(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with identifiers generalised to their kind and revealing terms removed."""
    def clean(value: str | None, listed: str | None) -> str | None:
        places = sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in (listed or "").split(",") if s))
        out, done = [], 0
        for start, end, kind in places:
            if start >= done:
                out += [value[done:start], "" if kind == "term" else f"<{kind}>"]
            done = max(done, end)
        return None if value is None else "".join(out) + value[done:]
    return pd.Series([clean(t, s) for t, s in zip(text, spans)], dtype=object)


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
