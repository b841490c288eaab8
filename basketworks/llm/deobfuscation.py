"""Restoring disguised words with a noisy-channel model.

A disguised word is read as a letter string that passed through a channel which swaps letters for
look-alikes, repeats letters and inserts separators. All readings form a lattice; the most likely one
under a character language model, found with the Viterbi recursion, is the restored word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
SWAP_COST, DROP_COST, MARK_COST, DOUBLE_COST = 1.0, 6.0, 0.5, 1.5
# How much less likely than the best one a division into words may be, and the letters of its longest word.
CLOSE_COST, LONGEST_SPACED = 3.0, 40
# Characters after which a long word's reading so far is settled, and letters of a spaced run read at once.
SETTLED, SPACED_TOGETHER = 64, 400
# Letter numbers: a-z, then the accented Latin letters U+00DF to U+00FF; 0 is any other character.
LETTERS = 64
LETTER_OF = np.zeros(0x10000, np.int64)
LETTER_OF[ord("a"):ord("z") + 1] = np.arange(1, 27)
LETTER_OF[0xDF:0x100] = np.arange(27, 60)
# A letter, marks and a letter; a letter beside a look-alike; or three equal letters. One pass finds any of them.
DISGUISED = re.compile(r"[^\W\d_][\W\d_]++[^\W\d_]|[^\W\d_][\d@$!|+(€]|[\d@$!|+(€][^\W\d_]|([^\W\d_])\1\1")
# At least three single characters in a row, as in "w o r d".
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LETTERS ** 3, np.int64)
    between = np.zeros(2, np.int64)
    held, size = [between], 0

    def add() -> None:
        ids = np.concatenate(held)
        if size:
            counts[:] += np.bincount((ids[:-2] * LETTERS + ids[1:-1]) * LETTERS + ids[2:], minlength=len(counts))
    for batch in batches:
        for text in batch.column(0):
            codes = np.frombuffer((text.as_py() or "").lower().encode("utf-32-le", "replace"), "<u4")
            held.append(LETTER_OF[np.minimum(codes, 0xFFFF)])
            held.append(between)
            size += len(codes)
            if size > 1_000_000:
                add()
                held, size = [between], 0
    add()
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["gram", "n"])


def letter_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each run of three letters occurs in all texts; at most ``LETTERS ** 3`` numbers."""
    grams = docs.select(F.col(text_column)).mapInArrow(_count_letters, "gram long, n long")
    counts = np.zeros(LETTERS ** 3)
    for gram, n in grams.groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts


class Restorer:
    """Reads disguised words under a character language model."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(LETTERS * LETTERS, LETTERS)
        self.cost = -np.log((table + 0.05) / (table.sum(axis=1, keepdims=True) + 0.05 * LETTERS)).astype(np.float32)

    def restore_spaced(self, run: str) -> list[str]:
        """The words that a lower-case run of single characters, as in "a w o r d", can be read as.

        Where the words begin is often open ("yo u" or "you"), so these are the words of all divisions
        that are at most ``CLOSE_COST`` less likely than the best one. A long run is read in parts that overlap
        by a word of ``LONGEST_SPACED`` letters, the longest that is found.
        """
        letters = "".join(run.split())
        step = SPACED_TOGETHER - LONGEST_SPACED
        if len(letters) > SPACED_TOGETHER:
            return list({word for start in range(0, len(letters) - LONGEST_SPACED, step)
                         for word in self.restore_spaced(letters[start:start + SPACED_TOGETHER])})
        if not any(map(str.isalpha, letters)):
            return [letters]
        letters = "".join(self.restore(letters, breaks=True).split())
        ids = [int(LETTER_OF[min(ord(c), 0xFFFF)]) for c in letters]
        # The model looks back two characters, so a word's cost depends only on the letter before its blank.
        words, before = [], [0.0] + [math.inf] * len(ids)
        for start in range(len(ids)):
            a, b, cost = ids[start - 1] if start else 0, 0, 0.0
            for end in range(start + 1, min(start + LONGEST_SPACED, len(ids)) + 1):
                cost += float(self.cost[a * LETTERS + b, ids[end - 1]])
                a, b = b, ids[end - 1]
                whole = cost + float(self.cost[a * LETTERS + b, 0])
                words.append((start, end, whole))
                before[end] = min(before[end], before[start] + whole)
        after = [math.inf] * len(ids) + [0.0]
        for start, end, whole in reversed(words):
            after[start] = min(after[start], whole + after[end])
        return list({letters[start:end] for start, end, whole in words
                     if before[start] + whole + after[end] <= before[-1] + CLOSE_COST})

    def restore(self, word: str, breaks: bool = False) -> str:
        """The most likely reading of a lower-case word without white space.

        With ``breaks`` it may be several words, separated by blanks where the language model expects them. The time
        grows with the length: every ``SETTLED`` characters, the best reading so far is final.
        """
        settled = []
        # Best cost and reading for each pair of last letters.
        states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for i, char in enumerate(word):
            readings = [(other, SWAP_COST) for other in LOOK_ALIKES.get(char, "")]
            if char.isalpha():
                readings.append((char, 0.0))
                if i and word[i - 1] == char:
                    # The second of a pair is usually meant, a longer run is not.
                    run = i > 1 and word[i - 2] == char
                    readings.append(("", 0.0 if run else DOUBLE_COST + 2))
            else:
                readings.append(("", DROP_COST if char in LOOK_ALIKES else MARK_COST))
            if breaks and i:
                for (a, b), (cost, text) in list(states.items()):
                    total = cost + float(self.cost[a * LETTERS + b, 0])
                    if text[-1:].strip() and total < states.get((b, 0), (math.inf, ""))[0]:
                        states[b, 0] = total, text + " "
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in states.items():
                for letter, price in readings:
                    key, total = (a, b), cost + price
                    if letter:
                        c = int(LETTER_OF[min(ord(letter), 0xFFFF)])
                        key, total = (b, c), total + float(self.cost[a * LETTERS + b, c])
                    if total < following.get(key, (math.inf, ""))[0]:
                        following[key] = total, text + letter
            states = following
            if i % SETTLED == SETTLED - 1:
                ends, (cost, text) = min(states.items(), key=lambda s: s[1])
                settled.append(text[:-1])
                states = {ends: (cost, text[-1:])}
        return "".join(settled) + min((cost + float(self.cost[a * LETTERS + b, 0]), text)
                                      for (a, b), (cost, text) in states.items())[1]
