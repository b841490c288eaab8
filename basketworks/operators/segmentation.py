"""Dictionary segmentation of unspaced text (such as Chinese) as a Spark job.

The text is lower-cased and cut into blocks: maximal runs of Han characters and maximal runs of
ASCII letters and digits; everything else separates blocks. An ASCII run is one token. A Han
block is split into pieces, each a lexicon word or a single character, by the least-cost path:
a piece costs ``round(1000 * ln(T / f))`` for a word of frequency ``f`` (``T`` is the sum of all
frequencies) and an unknown character costs as if ``f = 1``. Ties go to the longer first piece,
then likewise onward. In index mode each chosen piece is preceded by the 2- and then 3-character
lexicon words inside it, left to right.

The plan:

1. Rows are hash-partitioned once by their key. Every later step keeps that partitioning, so
   regrouping by block and row needs no further shuffle while the lexicon is broadcast.
2. Each Han block explodes into its candidate substrings (start, length up to the longest
   lexicon word), which are matched by a join against the lexicon, broadcast after its size is
   checked. Only the first candidate carries the row and the block's text.
3. The matches are gathered per block, and a small Python function finds the best path of each
   block, in Arrow batches. Its steps depend on each other, and as folds over arrays in Spark's
   own functions they take several times as long.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks.operators.joins import broadcast_if_small
from basketworks.session import run_folder

# Blocks of lower-cased text: Han runs and ASCII letter-digit runs.
BLOCK_PATTERN = r"\p{IsHan}+|[a-z0-9]+"
HAN_WORD = r"\A\p{IsHan}+\z"


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """One frequency per distinct word, as segmentation uses it: ``word, freq, total_freq``.

    Rows with a NULL or '' word, or a NULL or non-positive frequency, are dropped; a repeated
    word keeps its largest frequency. Words compare as exact text. ``total_freq`` is the sum of
    the kept frequencies, the same on every row.
    """
    kept = (lexicon.where(F.col("word").isNotNull() & (F.col("word") != "")
                          & F.col("freq").isNotNull() & (F.col("freq") > 0))
            .groupBy("word").agg(F.max("freq").cast("bigint").alias("freq")))
    total = kept.agg(F.sum("freq")).first()[0] or 0
    return kept.withColumn("total_freq", F.lit(total).cast("bigint"))


def _cost(total: int, freq: Column) -> Column:
    return F.round(F.lit(1000.0) * F.log(F.lit(float(total)) / freq.cast("double"))).cast("bigint")


def unknown_char_cost(total: int) -> int:
    """The cost of a character that is not in the lexicon: as if its frequency were 1."""
    return int(math.floor(1000.0 * math.log(total) + 0.5)) if total > 0 else 0


class Lexicon:
    """A cleaned lexicon with piece costs, ready to be joined against candidate substrings."""

    def __init__(self, lexicon: DataFrame, max_broadcast_rows: int = 5_000_000,
                 cleaned: bool = False):
        lex = lexicon if cleaned else clean_lexicon(lexicon)
        first = lex.select("total_freq").limit(1).collect()
        self.total = int(first[0][0]) if first else 0
        han = lex.where(F.col("word").rlike(HAN_WORD))
        self.max_len = int(han.agg(F.max(F.length("word"))).first()[0] or 1)
        self.unknown_cost = unknown_char_cost(self.total)
        words = han.select(F.col("word").alias("_cand"), _cost(self.total, F.col("freq")).alias("_cost"))
        self.words = broadcast_if_small(words, max_broadcast_rows)


def _split_block(block: str, prices: dict[int, int], unknown: int, max_len: int, index_mode: bool) -> list[str]:
    """The tokens of one Han block; ``prices`` has the cost of each dictionary word by its place in ``candidates``."""
    n = len(block)
    best, piece, first = [0] * (n + 1), [0] * n, [0] * n
    place = sum(min(max_len, n - i) for i in range(n))
    for i in range(n - 1, -1, -1):
        longest = min(max_len, n - i)
        place -= longest
        first[i] = place
        least, length = prices.get(place, unknown) + best[i + 1], 1
        for size in range(2, longest + 1):
            price = prices.get(place + size - 1)
            if price is not None and price + best[i + size] <= least:
                least, length = price + best[i + size], size
        best[i], piece[i] = least, length
    tokens, i = [], 0
    while i < n:
        end = i + piece[i]
        if index_mode:
            for size in (2, 3):
                if size < piece[i]:
                    tokens += [block[s:s + size] for s in range(i, end - size + 1) if first[s] + size - 1 in prices]
        tokens.append(block[i:end])
        i = end
    return tokens


@F.pandas_udf(T.ArrayType(T.StringType()))
def block_tokens(block: pd.Series, places: pd.Series, costs: pd.Series, unknown: pd.Series, max_len: pd.Series,
                 index_mode: pd.Series) -> pd.Series:
    """The tokens of Han blocks, in order: index-mode tokens, or the best path's pieces. NULL blocks give NULL.

    ``places`` and ``costs`` belong to the dictionary words among the block's ``candidates``.
    """
    return pd.Series([None if text is None else _split_block(text, dict(zip(at.tolist(), cost.tolist())), *rest)
                      for text, at, cost, *rest in zip(block, places, costs, unknown, max_len, index_mode)],
                     dtype=object)


def candidates(block: str, max_len: int) -> Column:
    """Every substring of the column ``block`` of up to ``max_len`` characters, by start, then by length."""
    n = F.length(block)
    return F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(max_len), n - i)), lambda size: F.substring(block, i + 1, size))))


def segment_tokens(df: DataFrame, column: str, key: str, lexicon: Lexicon, index_mode: bool = True) -> DataFrame:
    """``df`` with a ``tokens`` array: every index-mode token of ``column``, single characters
    included, in order. ``key`` must be unique and non-NULL. NULL text gives NULL tokens; text
    without blocks gives an empty array. Without ``index_mode`` only the pieces of the best path
    are returned, with no nested sub-words.
    """
    L = lexicon.max_len
    base = df.select(F.col(key).alias("_id"), F.struct(*df.columns).alias("_row")).repartition("_id")
    found = F.regexp_extract_all(F.lower(F.col("_row")[column]), F.lit(BLOCK_PATTERN), 0)
    blocks = base.select("_id", "_row", F.posexplode_outer(found).alias("_b", "_block"))
    is_han = F.col("_block").rlike(r"\A\p{IsHan}")
    # Other blocks match no Han word; as candidates they only keep their place.
    cands = F.when(is_han, candidates("_block", L)).otherwise(F.array(F.coalesce("_block", F.col("_id").cast("string"))))
    # A row and a block's text travel with their first candidate alone.
    first = F.col("_k") == 0
    exploded = blocks.select("_id", "_b", "_row", "_block", F.posexplode(cands).alias("_k", "_cand")).select(
        "_id", "_b", "_k", "_cand", F.when(first, F.col("_block")).alias("_block"),
        F.when(first & (F.coalesce("_b", F.lit(0)) == 0), F.col("_row")).alias("_row"))
    per_block = (exploded.join(lexicon.words, "_cand", "left").where(F.col("_cost").isNotNull() | first)
                 .groupBy("_id", "_b")
                 .agg(F.first("_row", ignorenulls=True).alias("_row"), F.first("_block", ignorenulls=True).alias("_block"),
                      F.sort_array(F.collect_list(F.struct("_k", "_cost"))).alias("_edges")))
    words = F.filter("_edges", lambda e: e["_cost"].isNotNull())
    han_tokens = block_tokens(F.when(is_han, F.col("_block")), words["_k"], words["_cost"],
                              F.lit(lexicon.unknown_cost), F.lit(L), F.lit(index_mode))
    tokens = F.when(is_han, han_tokens).when(F.col("_block").isNotNull(), F.array("_block")).otherwise(
        F.array().cast("array<string>"))
    per_row = (per_block.select("_id", "_b", "_row", tokens.alias("_toks")).groupBy("_id")
               .agg(F.first("_row", ignorenulls=True).alias("_row"),
                    F.sort_array(F.collect_list(F.struct("_b", "_toks"))).alias("_all")))
    return per_row.select("_row.*", F.when(F.col("_row")[column].isNotNull(), F.flatten("_all._toks")).alias("tokens"))


def seg_text(tokens: Column, sep: str = "/") -> Column:
    """Tokens longer than one character joined by ``sep``; NULL tokens give NULL."""
    return F.array_join(F.filter(tokens, lambda t: F.length(t) > 1), sep)


def segment_text(df: DataFrame, column: str, lexicon: DataFrame | Lexicon, key: str | None = None,
                 out: str = "seg") -> DataFrame:
    """Appends ``out``: the index-mode tokens of ``column`` longer than one character, joined by
    '/'. Every input row and column is kept; an existing ``out`` column is replaced.

    ``key`` names a unique, non-NULL column; without one the rows are numbered and written to the
    shared folder first, so that a task that runs again sees the same numbers.
    """
    lex = lexicon if isinstance(lexicon, Lexicon) else Lexicon(lexicon)
    src = df.drop(out) if out in df.columns else df
    if key is None:
        key = "_row_id"
        path = f"{run_folder(df.sparkSession, 'segmentation')}/rows"
        src.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        src = df.sparkSession.read.parquet(path)
    toks = segment_tokens(src, column, key, lex)
    result = toks.withColumn(out, seg_text(F.col("tokens"))).drop("tokens")
    return result.drop("_row_id") if key == "_row_id" else result


def _path_word_counts(texts: DataFrame, column: str, key: str, lexicon: Lexicon,
                      words: DataFrame) -> DataFrame:
    """How often each lexicon word is a piece of the best paths over ``texts``: ``word, cnt``."""
    toks = segment_tokens(texts.select(key, column), column, key, lexicon, index_mode=False)
    pieces = toks.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return pieces.join(words.select("word"), "word", "left_semi")


def reestimate_lexicon(texts: DataFrame, column: str, key: str, lexicon: DataFrame, folder: str,
                       prior_weight: float = 1.0) -> DataFrame:
    """Refines lexicon frequencies from a corpus by segmenting and recounting until they settle.

    Each round segments every text with the current frequencies (best path, no nested
    sub-words) and counts how often each lexicon word is a chosen piece. The next frequency of a
    word is its original frequency plus its count scaled to the original total, times
    ``prior_weight``, rounded half up: the original lexicon acts as a prior, so words the corpus
    never uses keep their frequency. Rounds stop when a round counts the same as any before it: the
    frequencies have settled, or go round in a circle that further rounds would only repeat.

    Each round's lexicon and counts are written under ``folder`` and read back, so a round's plan
    starts from files and lineage does not grow with the rounds. Returns ``word, freq,
    total_freq`` (usable as a cleaned lexicon), ``corpus_cnt`` (the word's count in the last
    round) and ``rounds`` (how many rounds ran).
    """
    spark = texts.sparkSession
    base_path = f"{folder}/round=0/lexicon"
    clean_lexicon(lexicon).write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    first = base.select("total_freq").limit(1).collect()
    base_total = float(first[0][0]) if first else 0.0
    current, seen, r = base, set(), 0
    while True:
        r += 1
        counts_path = f"{folder}/round={r}/counts"
        _path_word_counts(texts, column, key, Lexicon(current, cleaned=True), base).write.mode(
            "overwrite").parquet(counts_path)
        counts = spark.read.parquet(counts_path)
        pieces = counts.agg(F.sum("cnt")).first()[0] or 0
        scaled = F.floor(F.lit(prior_weight) * F.col("cnt").cast("double") * F.lit(base_total)
                         / F.lit(float(max(pieces, 1))) + F.lit(0.5)).cast("bigint")
        freq = (base.join(counts, "word", "left")
                .select("word", (F.col("freq") + F.coalesce(scaled, F.lit(0).cast("bigint"))).alias("freq"),
                        F.coalesce("cnt", F.lit(0).cast("bigint")).alias("corpus_cnt")))
        total = freq.agg(F.sum("freq")).first()[0] or 0
        lex_path = f"{folder}/round={r}/lexicon"
        freq.withColumn("total_freq", F.lit(total).cast("bigint")).write.mode("overwrite").parquet(lex_path)
        current = spark.read.parquet(lex_path)
        mark = _fingerprint(counts)
        if mark in seen:
            break
        seen.add(mark)
    return current.select("word", "freq", "total_freq", "corpus_cnt", F.lit(r).alias("rounds"))


def _fingerprint(counts: DataFrame) -> tuple:
    """A few numbers that are equal for equal ``word, cnt`` tables and for no others in practice."""
    return tuple(counts.agg(F.count(F.lit(1)), F.sum("cnt"), F.bit_xor(F.xxhash64("word", "cnt")),
                            F.bit_xor(F.xxhash64("cnt", "word"))).first())
