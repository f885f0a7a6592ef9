"""Phrases whose words go together, from a weighted de Bruijn graph of words.

The graph's edges are runs of four words, each between the three words it begins
with and the three it ends with, weighted by how often it occurs. Only edges are
counted over the texts. A shorter phrase's count is the weight of all edges that
leave it, plus the times that a piece of text ends with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.llm.bitmaps import bitmap, is_set
from tenantlake.llm.hashing import mixed, run_hashes, text_slices, word_hashes
from tenantlake.llm.storage import written
from tenantlake.operators.lineage import cut

LONGEST = 4  # words of an edge
SEPARATORS = b".,;:!?\n\v\f\r"
SCALE = 2_000_000


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``texts`` cut at separators, A-Z as a-z, and the number of each piece's text."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return pa.array([], pa.large_string()), np.empty(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    plain, separates = np.arange(256, dtype=np.uint8), np.zeros(256, bool)
    plain[65:91] += 32
    plain[list(SEPARATORS)], separates[list(SEPARATORS)] = ord(" "), True
    cuts = np.union1d(ends, np.flatnonzero(separates[data]) + 1)
    found = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(plain[data]))
    return found, np.searchsorted(ends, cuts[:-1], "right") - 1


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Pieces, the language of each, and the piece and the hash of each word, which
    differs between languages, for a few MB of text at a time."""
    tongues = np.array([xxhash.xxh64_intdigest(x) for x in batch["lang"].to_pylist()], np.uint64)
    for i, texts in text_slices(batch["text"]):
        found, rows = pieces(texts)
        for j, some in text_slices(found):
            langs = batch["lang"].take(pa.array(i + rows[j : j + len(some)]))
            hashes, ends = word_hashes(some)
            piece = np.repeat(np.arange(len(some)), np.diff(ends))
            yield some, langs, piece, mixed(hashes ^ tongues[i + rows[j + piece]])


def _may_be_frequent(piece: np.ndarray, hashes: np.ndarray, longest: int, frequent: Broadcast | None) -> list[np.ndarray]:
    """For each length from two words to ``longest``, whether the run that begins at
    each word lies in one piece and has only parts in ``frequent``."""
    found = [piece[1:] == piece[:-1]]
    for length in range(2, longest):
        found[-1] &= is_set(frequent.value, run_hashes(hashes, length))
        found.append(found[-1][:-1] & found[-1][1:])
    return found


def _run_counts(documents: DataFrame, length: int, frequent: Broadcast | None) -> DataFrame:
    """``run`` (a hash) and ``n`` for the runs of ``length`` words whose shorter
    parts are all in ``frequent``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, piece, hashes in _slices(batch):
                wanted = _may_be_frequent(piece, hashes, length, frequent)[-1]
                found, n = np.unique(run_hashes(hashes, length)[wanted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["run", "n"])

    return documents.mapInArrow(counts, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def edges(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: the runs of up to four words that begin at
    each word, with the words that do so.

    A run is shorter where its piece ends. It also ends before a word that would
    complete a run of two or three words found less than ``least`` times, since no
    phrase wanted holds one; that spares the shuffle nearly all runs that occur
    once. Runs of three words are only counted where both their pairs are frequent.
    (Frequent runs are looked up in a bitmap, which may take a rare one for a
    frequent one. That costs a row and changes no count of a frequent phrase.)
    """
    context = documents.sparkSession.sparkContext
    frequent, marks = None, np.uint8(0)
    for length in range(2, LONGEST):
        marks = marks | bitmap(_run_counts(documents, length, frequent).where(F.col("n") >= least), "run")
        if frequent:
            frequent.destroy()
        frequent = context.broadcast(marks)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, langs, piece, hashes in _slices(batch):
                words = pc.ascii_split_whitespace(some).flatten()
                words = words.filter(pc.not_equal(words, ""))
                parts = [words]
                for k, goes_on in enumerate(_may_be_frequent(piece, hashes, LONGEST, frequent), 1):
                    within = np.zeros(len(words), bool)
                    within[: len(goes_on)] = goes_on
                    parts.append(words.take(pa.array(np.where(within, np.arange(len(words)) + k, 0), mask=~within)))
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
                phrase = phrase.dictionary_encode()  # Arrow groups numbers faster than large strings
                table = pa.table({"lang": langs.take(pa.array(piece)), "phrase": phrase.indices, "n": piece})
                table = table.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "count")])
                yield from pa.table({"lang": table["lang"], "phrase": phrase.dictionary.take(table["phrase"]), "n": table["n_count"]}).cast(
                    pa.schema([("lang", pa.string()), ("phrase", pa.large_string()), ("n", pa.int64())])).to_batches()

    found = written(documents.mapInArrow(runs, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")), "phrase-edges")
    frequent.destroy()
    return found


def _part(words: int | Column) -> Column:
    """So many words from the phrase's start, or from its end if negative."""
    return F.call_function("substring_index", "phrase", F.lit(" "), F.lit(words) if isinstance(words, int) else words)


def unbroken_runs(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``run_words`` for each phrase of four words in
    ``counts``: the words of the longest passage around it that always occurs whole.

    Where an edge, the node it leads to and the edge that goes on from there all
    weigh the same, the path neither branches, begins nor ends at the node. Such
    edges are joined into one path: each edge points to the one before it, then
    in every round to where that one points, until all point to their path's
    first edge. A passage of n words takes about log2(n) rounds.
    """
    whole = counts.where(F.col("words") == LONGEST)
    nodes = counts.where(F.col("words") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = whole.select("lang", _part(1 - LONGEST).alias("node"), "n", F.col("phrase").alias("before"))
    before = whole.select("lang", _part(LONGEST - 1).alias("node"), "n", "phrase").join(nodes, ["lang", "node", "n"]).join(
        into, ["lang", "node", "n"]).select("lang", "phrase", "before")
    paths = cut(whole.select("lang", "phrase").join(before, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("start"), F.col("before").isNotNull().cast("long").alias("steps")))
    steps = None
    while steps != (steps := paths.agg(F.sum("steps")).first()[0]):
        further = paths.select("lang", F.col("phrase").alias("start"), F.col("start").alias("further"), F.col("steps").alias("more"))
        paths = cut(paths.join(further, ["lang", "start"]).select(
            "lang", "phrase", F.col("further").alias("start"), (F.col("steps") + F.col("more")).alias("steps")))
    sizes = paths.groupBy("lang", "start").agg((F.count("*") + LONGEST - 1).alias("run_words"))
    return paths.join(sizes, ["lang", "start"]).select("lang", "phrase", "run_words")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most_within: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much
    more they occur than their parts do.

    Words are what spaces and tabs separate, A-Z as a-z; no phrase spans one of
    ``.,;:!?`` or a line end. A phrase that occurs ``a`` times, whose two parts
    occur ``l`` and ``r`` times, scores floor(2000000 * a / (l + r)); of its cuts
    the one with the lowest score counts, of equal ones the first. Phrases that
    occur less than ``least`` times are left out, and so are those of which
    ``most_within`` percent or more lie in one longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the
    language), ``score`` and ``run_words`` (see ``unbroken_runs``; a phrase's own
    words, if it is shorter than four). Equal scores are ranked by ``a``, then by
    phrase. A null language is ``und``. Null and empty texts have no words; a
    language without frequent phrases has no rows. Equal rows count each.
    """
    given = documents.select(documents[text].alias("text"), F.coalesce(documents[lang], F.lit("und")).alias("lang"))
    found = edges(given, least)
    words = F.size(F.split("phrase", " "))
    heads = found.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), words), _part)).alias("phrase"))
    counts = written(heads.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(
        "lang", "phrase", "n", words.alias("words")), "phrase-counts")

    longer = counts.where("words > 2").select("lang", F.col("n").alias("longer"), F.explode(F.array(
        _part(F.col("words") - 1), _part(1 - F.col("words")))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = counts.where("words > 1").join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20)") < most_within * F.col("n").cast("decimal(20)")))

    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part(F.col("k")), "right": _part(F.col("k") - F.col("words"))}).join(
        part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr(f"cast({SCALE} as decimal(10)) * cast(a as decimal(20)) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")
    best = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)

    sizes = found.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").join(unbroken_runs(counts), ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("run_words", F.col("words").cast("long")).alias("run_words"))
