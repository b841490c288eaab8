"""A segmentation dictionary of its own for every group of texts, all groups re-estimated side by side.

Each round splits the texts with the frequencies that the round before counted in the same group. A
group ends with the first round whose counts repeat an earlier one; the others go on without it.

Only the costs change from round to round, so the dictionary words inside each block of text are
matched once and saved. Equal blocks of a group are split once and counted as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.operators.joins import broadcast_if_small
from basketworks.operators.segmentation import BLOCK_PATTERN, Lexicon, block_tokens, candidates, clean_lexicon
from basketworks.sources.tables import written

MAX_BROADCAST_ROWS = 1_000_000


def _matched_blocks(blocks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per Han block, the dictionary words in it with their places among its candidates: ``words``."""
    spread = blocks.select("grp", "block", "cnt",
                           F.posexplode(candidates("block", lexicon.max_len)).alias("place", "_cand"))
    found = spread.join(lexicon.words.select("_cand", F.col("_cand").alias("word")), "_cand", "left")
    # The first candidate stays in any case, for blocks without a dictionary word.
    return (found.where(F.col("word").isNotNull() | (F.col("place") == 0)).groupBy("grp", "block")
            .agg(F.first("cnt").alias("cnt"), F.collect_list(F.struct("place", "word")).alias("words")))


def _split(blocks: DataFrame, freqs: DataFrame, totals: DataFrame, on: list[str], max_len: int) -> DataFrame:
    """The least-cost pieces of every block: ``grp, block, cnt, pieces``.

    ``freqs`` has a word's ``freq`` per ``on``; a word without one has frequency 1. ``totals`` has the
    ``total`` of all frequencies per group.
    """
    words = blocks.select("grp", "block", "cnt", F.inline("words"))
    known = words.join(broadcast_if_small(freqs, MAX_BROADCAST_ROWS), on, "left")
    word = F.struct("place", F.coalesce("freq", F.lit(1)).alias("freq"))
    found = F.collect_list(F.when(F.col("word").isNotNull(), word))
    priced = (known.groupBy("grp", "block").agg(F.first("cnt").alias("cnt"), found.alias("found"))
              .join(broadcast_if_small(totals, MAX_BROADCAST_ROWS), "grp"))

    def cost(freq):
        return F.round(1000.0 * F.log(F.col("total").cast("double") / freq)).cast("bigint")

    costs = F.transform("found.freq", lambda f: cost(f.cast("double")))
    pieces = block_tokens("block", "found.place", costs, cost(F.lit(1.0)), F.lit(max_len), F.lit(False))
    return priced.select("grp", "block", "cnt", pieces.alias("pieces"))


def group_lexicons(texts: DataFrame, group: str, column: str, lexicon: DataFrame, folder: str) -> DataFrame:
    """Every usable dictionary word per group: ``<group>, word, freq, corpus_cnt, changed_rows``.

    Round 1 splits with the dictionary's own frequencies; each later round gives every usable word the
    frequency 1 plus its count in the round before. ``corpus_cnt`` is the word's count in the group's
    last round (as a piece or a whole run of letters and digits), ``freq`` is 1 more, and
    ``changed_rows`` says how many of the group's rows the last round splits otherwise than the first.
    NULL is a group of its own; repeated texts count each time. Groups without any words keep all
    counts at 0; no texts, or no usable words, give no rows. ``folder`` is a new shared folder.
    """
    spark = texts.sparkSession
    base = written(clean_lexicon(lexicon), f"{folder}/lexicon")
    lex = Lexicon(base, cleaned=True)
    usable = base.select("word")
    # A group's name never is NULL, so that groups can be joined.
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    rows = written(texts.select(name.alias("grp"), F.col(column).alias("text")).groupBy("grp", "text")
                   .agg(F.count(F.lit(1)).alias("cnt")), f"{folder}/texts")
    groups = written(rows.select("grp").distinct(), f"{folder}/groups")
    in_text = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(BLOCK_PATTERN), 0)).alias("block")
    counted = written(rows.select("grp", "cnt", in_text).groupBy("grp", "block").agg(F.sum("cnt").alias("cnt")),
                      f"{folder}/counted")
    is_han = F.col("block").rlike(r"\A\p{IsHan}")
    blocks = written(_matched_blocks(counted.where(is_han), lex), f"{folder}/blocks")
    runs = written(counted.where(~is_han).select("grp", F.col("block").alias("word"), "cnt")
                   .join(usable, "word", "left_semi"), f"{folder}/runs")

    freqs, on = base.select("word", "freq"), ["word"]
    totals = groups.withColumn("total", F.lit(lex.total))
    size = base.count()
    going, marks, r = groups, None, 0
    while not going.isEmpty():
        r += 1
        splits = written(_split(blocks.join(going, "grp", "left_semi"), freqs, totals, on, lex.max_len),
                         f"{folder}/splits/round={r}")
        pieces = (splits.select("grp", "cnt", F.explode("pieces").alias("word")).groupBy("grp", "word")
                  .agg(F.sum("cnt").alias("cnt")).join(usable, "word", "left_semi"))
        counts = written(pieces.unionByName(runs.join(going, "grp", "left_semi")).select("grp", "word", "cnt"),
                         f"{folder}/counts/round={r}")
        # Equal marks mean equal counts; a group without words has the same mark in every round.
        parts = F.struct(F.count("word"), F.sum("cnt"), F.bit_xor(F.xxhash64("word", "cnt")),
                         F.bit_xor(F.xxhash64("cnt", "word")))
        mark = written(going.join(counts, "grp", "left").groupBy("grp").agg(F.to_json(parts).alias("mark")),
                       f"{folder}/marks/round={r}")
        if marks is not None:
            done = written(mark.join(marks, ["grp", "mark"], "left_semi").select("grp"), f"{folder}/ended/round={r}")
            going = written(going.join(done, "grp", "left_anti"), f"{folder}/going/round={r}")
        marks = mark if marks is None else marks.unionByName(mark)
        freqs, on = counts.select("grp", "word", (F.col("cnt") + 1).alias("freq")), ["grp", "word"]
        totals = going.join(counts, "grp", "left").groupBy("grp").agg(
            (F.coalesce(F.sum("cnt"), F.lit(0)) + size).alias("total"))
    if r == 0:
        return spark.createDataFrame([], f"`{group}` string, word string, freq bigint, corpus_cnt bigint, "
                                         "changed_rows bigint")

    def of_rounds(table: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, round int").parquet(f"{folder}/{table}")

    ended = of_rounds("ended", "grp string")
    last = of_rounds("counts", "grp string, word string, cnt bigint").join(ended, ["grp", "round"]).drop("round")
    splits = of_rounds("splits", "grp string, block string, pieces array<string>")
    before = splits.where(F.col("round") == 1).select("grp", "block", F.col("pieces").alias("before"))
    moved = (splits.join(ended, ["grp", "round"]).join(before, ["grp", "block"])
             .where(F.col("pieces") != F.col("before")).select("grp", "block"))
    changed = (rows.select("grp", "text", "cnt", in_text).join(moved, ["grp", "block"], "left_semi")
               .select("grp", "text", "cnt").distinct().groupBy("grp").agg(F.sum("cnt").alias("changed_rows")))
    zero = F.lit(0).cast("bigint")
    # The result itself holds every word for every group.
    every = usable.crossJoin(broadcast_if_small(groups.join(changed, "grp", "left"), MAX_BROADCAST_ROWS))
    cnt = F.coalesce("cnt", zero)
    return every.join(last, ["grp", "word"], "left").select(
        F.when(F.col("grp") != "", F.substring("grp", 2, 2**31 - 1)).alias(group), "word", (cnt + 1).alias("freq"),
        cnt.alias("corpus_cnt"), F.coalesce("changed_rows", zero).alias("changed_rows"))
