"""Quality rules: measures of each text, and lines that a host's documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.hashing import SPACES, mixed, run_hashes, text_slices, word_hashes
from tenantlake.llm.storage import written

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURED = (
    "id {id}, host {host}, digest long, " + ", ".join(f"{m} long" for m in MEASURES)
    + ", lines array<struct<line: long, words: long>>"
)


def line_key(line: str) -> int:
    """Hash of a line as lines are compared across documents: A-Z as a-z and any
    white space as one space."""
    return xxhash.xxh64_intdigest(b" ".join(line.encode().lower().split())) - 2**63


def measure(documents: DataFrame, id: str, text: str, host: str) -> DataFrame:
    """Measures of each whole text, and the hashes of its distinct lines with the
    words they hold (all occurrences together). A null text has no words."""
    given = documents.select(F.col(id).alias("id"), F.col(host).alias("host"), F.xxhash64(text).alias("digest"),
                             F.col(text).alias("text"))
    schema = _MEASURED.format(id=given.schema["id"].dataType.simpleString(), host=given.schema["host"].dataType.simpleString())
    return given.mapInArrow(_measures, schema)


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    space, symbol = np.zeros(256, bool), np.zeros(256, bool)
    space[list(SPACES)] = symbol[list(SYMBOLS)] = True
    for batch in batches:
        for i, texts in text_slices(batch["text"].fill_null("")):
            hashes, ends = word_hashes(texts)
            n_words = np.diff(ends)
            doc = np.repeat(np.arange(len(texts)), n_words)
            # 3-word windows of one text that it holds more than once.
            runs = mixed(run_hashes(hashes, 3)) ^ mixed(doc[: max(0, len(doc) - 2)].astype(np.uint64) + np.uint64(1))
            inside = np.flatnonzero(doc[:-2] == doc[2:]) if len(doc) > 2 else np.empty(0, np.int64)
            _, which, n = np.unique(runs[inside], return_inverse=True, return_counts=True)
            covered = np.zeros(len(doc), bool)
            for step in range(3):
                covered[inside[n[which] > 1] + step] = True
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            per_text = lambda mask, at=offsets - offsets[0]: np.diff(np.r_[0, np.cumsum(mask)][at])
            dup_lines, lines = zip(*map(_lines, texts.to_pylist()), strict=True)
            columns = {
                "n_words": n_words, "word_chars": per_text(~space[data] & (data & 0xC0 != 0x80)),
                "n_symbols": per_text(symbol[data]), "n_dup_lines": dup_lines,
                "n_repeat_words": np.bincount(doc[covered], minlength=len(texts)),
            }
            part = batch.slice(i, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["host"], part["digest"], *[pa.array(v, pa.int64()) for v in columns.values()],
                 pa.array(lines, pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))],
                ["id", "host", "digest", *columns, "lines"])


def _lines(text: str) -> tuple[int, list[dict]]:
    seen, words, repeated = set(), {}, 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        if n:
            repeated += line in seen
            seen.add(line)
            key = line_key(line)
            words[key] = words.get(key, 0) + n
    return repeated, [{"line": k, "words": n} for k, n in words.items()]


def quality_verdicts(
    documents: DataFrame, base_failed: Column, id: str = "doc_id", text: str = "text", host: str = "source",
    max_share: float = 0.05, min_documents: int = 10, min_left: float = 0.3,
) -> DataFrame:
    """Measures and verdict for each row of ``documents``: ``id``, ``host``,
    ``digest`` (of the text), the measures, ``shared_lines`` (hashes of its lines
    above the limit, see ``line_key``), ``shared_words`` (words in them),
    ``base_failed`` and ``kept``.

    A line is above the limit when more than ``max_share`` of its host's
    distinct documents, and more than ``min_documents``, hold it; copies of one
    text count once, so that a much copied article isn't taken for
    boilerplate. Such lines are to be removed, and a document that has less
    than ``min_left`` of its words left, or for which ``base_failed`` (an
    expression over the measures) holds, isn't kept. Rows with a null host
    form a host of their own.
    """
    measured = written(measure(documents, id, text, host).withColumn("host_key", F.xxhash64("host")), "quality-measures")
    texts = measured.select("host_key", "digest", "lines").dropDuplicates(["host_key", "digest"])
    hosts = texts.groupBy("host_key").agg(F.count("*").alias("n_texts"))
    lines = texts.select("host_key", "digest", F.explode("lines").alias("l")).select("host_key", "digest", "l.*")
    above = (
        lines.groupBy("host_key", "line").agg(F.count("*").alias("n")).where(F.col("n") > min_documents)
        .join(hosts, "host_key").where(F.col("n") > max_share * F.col("n_texts")).select("host_key", "line")
    )
    shared = lines.join(above, ["host_key", "line"]).groupBy("host_key", "digest").agg(
        F.sum("words").alias("shared_words"), F.sort_array(F.collect_list("line")).alias("shared_lines"))
    left = F.col("n_words") - F.col("shared_words")
    return (
        measured.drop("lines").join(shared, ["host_key", "digest"], "left")
        .withColumn("shared_words", F.coalesce("shared_words", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
        .drop("host_key")
    )


def filter_documents(documents: DataFrame, base_failed: Column, id: str = "doc_id", text: str = "text",
                     host: str = "source", **limits) -> DataFrame:
    """The documents that are kept, without their lines above the limit; all
    other columns as they are."""
    kept = quality_verdicts(documents, base_failed, id, text, host, **limits).where("kept").select(
        F.struct("id", F.xxhash64("host").alias("host"), "digest").alias("key"), "shared_lines").dropDuplicates(["key"])
    given = documents.select(
        F.struct(F.col(id).alias("id"), F.xxhash64(host).alias("host"), F.xxhash64(text).alias("digest")).alias("key"),
        F.struct(*[documents[c] for c in documents.columns]).alias("row"))

    @F.pandas_udf("string")
    def without(texts, lines):
        return texts.combine(lines, lambda t, found: t if found is None or t is None else "\n".join(
            x for x in t.split("\n") if line_key(x) not in set(found)))

    cleaned = F.when(F.col("shared_lines").isNull(), F.col("row")[text]).otherwise(without(F.col("row")[text], "shared_lines"))
    joined = given.join(kept, "key").withColumn("cleaned", cleaned)
    return joined.select(*[F.col("cleaned").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
