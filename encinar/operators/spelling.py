"""Nearest spelling of a word in a catalogue, by edit distance."""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task functions run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Catalogue words searched, and words looked up, in one task.
CATALOGUE_BLOCK = 20_000
WORD_BLOCK = 5_000


def build_trie(words) -> dict:
    """The words as nested dictionaries by character; a word's end holds it under ""."""
    root: dict = {}
    for word in words:
        node = root
        for character in word:
            node = node.setdefault(character, {})
        node[""] = word
    return root


def nearest_word(trie: dict, word: str) -> tuple[int, str] | None:
    """The least number of single-character edits to a word of the trie, and that word.

    Of words at equal distance, the first in code point order. Each trie node
    has one row of the distance table, whose minimum bounds all words below
    it; the most promising node is followed first.
    """
    best, order = None, 0
    waiting = [(0, 0, trie, list(range(len(word) + 1)))]
    while waiting and (best is None or waiting[0][0] <= best[0]):
        _, _, node, row = heapq.heappop(waiting)
        for character, below in node.items():
            if character == "":
                best = min(best or (row[-1], below), (row[-1], below))
                continue
            nxt = [row[0] + 1]
            for i, own in enumerate(word, 1):
                nxt.append(min(nxt[-1] + 1, row[i] + 1, row[i - 1] + (own != character)))
            order += 1
            heapq.heappush(waiting, (min(nxt), order, below, nxt))
    return best


def nearest_spellings(words: DataFrame, catalogue: DataFrame, word: str, entry: str) -> DataFrame:
    """``word, suggestion, distance`` for every distinct word: the closest catalogue entry.

    Ties go to the first entry in code point order. Both sides are dealt to
    blocks; each block of words meets each block of the catalogue in a task of
    its own, and the best answer over all blocks wins. NULLs are left out. An
    empty catalogue gives no rows.
    """
    words = words.select(F.col(word).alias("_word")).filter("_word IS NOT NULL").distinct()
    entries = catalogue.select(F.col(entry).alias("_entry")).filter("_entry IS NOT NULL").distinct()
    word_blocks = words.count() // WORD_BLOCK + 1
    entry_blocks = entries.count() // CATALOGUE_BLOCK + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = words.withColumn("_w", F.pmod(F.xxhash64("_word"), F.lit(word_blocks)).cast("int")).withColumn("_e", every(entry_blocks))
    known = entries.withColumn("_e", F.pmod(F.xxhash64("_entry"), F.lit(entry_blocks)).cast("int")).withColumn("_w", every(word_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        trie = build_trie(right["_entry"])
        found = [(w, *nearest_word(trie, w)) for w in left["_word"]] if trie else []
        return pd.DataFrame(found, columns=["word", "distance", "suggestion"])

    found = asked.groupBy("_w", "_e").cogroup(known.groupBy("_w", "_e")).applyInPandas(
        search, "word string, distance int, suggestion string")
    best = found.groupBy("word").agg(F.min(F.struct("distance", "suggestion")).alias("_best"))
    return best.select(F.col("word").alias(word), "_best.suggestion", "_best.distance")
