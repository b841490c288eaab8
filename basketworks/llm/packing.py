"""Packing of tokenised documents into fixed-length training sequences.

The packer solves the cutting-stock problem over a histogram of piece lengths:

1. Each document is tokenised, an end token is added, and it is cut into whole sequences and one
   rest. Rests are grouped into length classes a few tokens wide, and every task numbers the pieces
   of each class that it has seen.
2. The histogram (one count per class, at most ``seq_len / UNIT`` numbers) goes to the driver, where
   column generation finds patterns, each a way to fill one sequence: a linear program says how often
   to use each pattern, and a knapsack recursion over the program's prices finds the next pattern
   worth adding.
3. The pattern counts are rounded down and the few rests left over are packed first-fit. Each
   class's pieces are then dealt to the pattern slots by rank, as a join.

The driver's work depends on the number of classes, never on the number of documents.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketworks.llm.common import saved, use_text_batches
from basketworks.operators.joins import broadcast_if_small
from basketworks.session import run_folder
from basketworks.sources.tables import read_table

UNIT = 8  # tokens per length class
END_ID = 1
CACHED_WORDS = 150_000
# The vocabulary writes a byte as the Latin-1 character of its number if that is visible, and the other
# bytes, in order, as the characters from 256 on.
HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {b: 256 + n for n, b in enumerate(HIDDEN_BYTES)}
# Capitals whose lower case depends on their place or is two characters.
SPECIAL_CASE = {"\u03a3", "\u0130"}
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, class int, "
          "place long, token_ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer(dict):
    """Token ids of whole texts, as little-endian 32-bit integers.

    The vocabulary ignores case and never merges across spaces, so the ids of a text are those of
    its words in turn, and a frequent word is tokenised once: the dictionary holds the ids of the
    words met lately. When it is full, it starts anew and takes words that return from the full one.
    """

    def __init__(self, path: str):
        super().__init__()
        # One task has one core; the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(word)
        if ids is None:
            ids = self[word] = self._tokenised(word)
        else:
            self[word] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.before = {}

    def _tokenised(self, word: bytes) -> bytes:
        text = word.decode()
        # Letters alone are one piece to the vocabulary and need no splitting first.
        letters = text if word.isalpha() else ""
        if not letters and text.isalpha() and unicodedata.is_normalized("NFC", text) and not set(text) & SPECIAL_CASE:
            letters = text.lower().encode().decode("latin-1").translate(BYTE_NAMES)
        if letters:
            return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        if text[-1:] in (".", ",") and text[:-1].isalpha() and not set(text) & SPECIAL_CASE:
            return self[word[:-1]] + self[word[-1:]]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        plain = text.encode("utf-8", "replace").translate(LOWER).replace(b"\n", b" ")
        return b"".join(map(self.__getitem__, plain.split(b" ")))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its cache from task to task."""
    return WordTokenizer(path)


def _cut(batches: Iterator[pa.RecordBatch], path: str, seq_len: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(path)
    part = TaskContext.get().partitionId()
    seen = np.zeros(seq_len // UNIT + 2, np.int64)
    end = np.array([END_ID], "<u4").tobytes()
    names = [f.split(" ")[0] for f in PIECES.split(", ")]
    types = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = tokenizer.ids(text.as_py() or "") + end
            total = len(ids) // 4
            for start in range(0, total, seq_len):
                piece = ids[4 * start:4 * (start + seq_len)]
                size = len(piece) // 4
                kind = 0 if size == seq_len else -(-size // UNIT)
                rows.append((doc_id.as_py(), start, size, zlib.crc32(piece), total, part, kind,
                             int(seen[kind]), piece if keep_ids else None))
                seen[kind] += 1
                held += len(piece) if keep_ids else 64
                if held > 8_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
    if rows:
        yield batch_of(rows)
    # The next task may be of another kind; the tokenizer itself is small.
    tokenizer.forget()


def best_pattern(price: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of classes 1..len(price) whose sizes add up to ``capacity`` at most."""
    value = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = value[room - 1::-1][:len(price)] + price[:room]
        best = int(options.argmax())
        if options[best] > value[room - 1] + 1e-12:
            value[room], taken[room] = options[best], best + 1
        else:
            value[room] = value[room - 1]
    pattern = np.zeros(len(price), np.int64)
    room = capacity
    while room > 0:
        if taken[room]:
            pattern[taken[room] - 1] += 1
            room -= taken[room]
        else:
            room -= 1
    return pattern


def generate_columns(demand: np.ndarray, capacity: int, max_steps: int = 4000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, so that every class is covered with few sequences.

    A revised simplex over the covering program: ``basis`` holds the patterns in use (or, where a
    class is covered more than needed, its surplus). Any step's solution is a valid packing, so
    ``max_steps`` bounds the time spent and only the last traces of padding depend on it.
    """
    wanted = np.flatnonzero(demand > 0)
    if not len(wanted):
        return []
    need = demand[wanted].astype(float)
    sizes = wanted + 1
    m = len(wanted)
    columns = np.diag((capacity // sizes).astype(float))
    costs = np.ones(m)
    inverse = np.diag(1.0 / np.diag(columns))
    amount = inverse @ need
    full_price = np.zeros(len(demand))
    for _ in range(max_steps):
        price = costs @ inverse
        low = int(price.argmin())
        if price[low] < -1e-9:
            entering, cost = np.zeros(m), 0.0
            entering[low] = -1.0
        else:
            full_price[:] = 0.0
            full_price[wanted] = np.maximum(price, 0.0)
            entering, cost = best_pattern(full_price, capacity)[wanted].astype(float), 1.0
            if price @ entering <= 1 + 1e-7:
                break
        step = inverse @ entering
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1.0), np.inf)
        out = int(ratio.argmin())
        if not np.isfinite(ratio[out]):
            break
        amount = np.maximum(amount - ratio[out] * step, 0.0)
        amount[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out], costs[out] = entering, cost
    found = []
    for k in range(m):
        if costs[k] and amount[k] > 1e-9:
            pattern = np.zeros(len(demand), np.int64)
            pattern[wanted] = columns[:, k].astype(np.int64)
            found.append((pattern, float(amount[k])))
    return found


def slot_plan(demand: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Slots for every class: ``(class, first rank, end rank, first sequence, slots per sequence)``.

    Also returns the number of sequences used. Patterns are used a whole number of times; what
    they leave over (at most about one sequence per class) is packed first-fit, longest first.
    """
    left = demand.astype(np.int64).copy()
    dealt = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def deal(pattern: np.ndarray, times: int) -> None:
        nonlocal sequences
        for c in np.flatnonzero(pattern):
            per, first = int(pattern[c]), int(dealt[c])
            count = min(per * times, int(left[c]))
            if count:
                plan.append((int(c) + 1, first, first + count, sequences, per))
                dealt[c] += count
                left[c] -= count
        sequences += times

    for pattern, amount in generate_columns(demand, capacity):
        times = int(amount + 1e-6)
        if times:
            deal(pattern, times)
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for c in np.flatnonzero(left)[::-1]:
            count = min(int(left[c]), room // (int(c) + 1))
            pattern[c] = count
            room -= count * (int(c) + 1)
        used = pattern > 0
        deal(pattern, max(1, int((left[used] // pattern[used]).min())))
    return plan, sequences


def pack_documents(docs: DataFrame, tokenizer: str | None = None, seq_len: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, with
    ``keep_ids``, ``token_ids`` (little-endian 32-bit integers). A NULL or empty text is its end
    token alone; a NULL id stays NULL; repeated rows are packed each for itself; other columns are
    not read; no rows give no rows. ``tokenizer`` is a file that every executor can open.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    path = tokenizer or default_tokenizer()
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # Token ids are numbers with many zero bytes, which zstd stores in far less room than the default codec.
    pieces = saved(source.mapInArrow(lambda batches: _cut(batches, path, seq_len, keep_ids), PIECES),
                   f"{run_folder(spark, 'packing')}/pieces", compression="zstd")

    # Ranks over all tasks: a task's pieces of a class follow those of the tasks before it.
    counts = pieces.groupBy("part", "class").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col("part").alias("_part"), F.col("class").alias("_class"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    demand = np.zeros(seq_len // UNIT, np.int64)
    for kind, n in counts.groupBy("class").agg(F.sum("n")).collect():
        if kind:
            demand[kind - 1] = n
    plan, sequences = slot_plan(demand, seq_len // UNIT)
    # Whole sequences stand alone and are numbered after the mixed ones.
    plan.append((0, 0, 2 ** 62, sequences, 1))
    slots = spark.createDataFrame(plan, "slot_class int, low long, high long, first long, per long")

    ranked = (pieces.join(broadcast_if_small(bases, max_rows=1_000_000), (F.col("part") == F.col("_part")) & (F.col("class") == F.col("_class")))
              .withColumn("rank", F.col("_base") + F.col("place")))
    placed = ranked.join(F.broadcast(slots), (F.col("class") == F.col("slot_class"))
                         & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    sequence = F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("per")).cast("long")
    earlier = (Window.partitionBy("sequence_id").orderBy(F.col("class").desc(), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("sequence_id", sequence).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"),
        *(["token_ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
