"""Removing runs of lines that an earlier document already holds.

Lines become ids, and prefix doubling names the runs of 1, 2, 4, ... lines
from each line on, each from the names of its halves. A run of any other
length is named by the two such runs that cover it. Suffixes with equal names
form the intervals of a suffix array whose common prefix is at least that
long, so a shared name is a repeated run. Names depend on a run's lines alone:
every document is named where it is read, and only the intervals are found by
a shuffle. From each line on, and back from each line, the fewest lines that
hold ``min_words`` words are looked for; every longer repeat is a chain of
such runs, which join into the whole of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgold.llm.copies import covered, repeated, with_earlier
from fleetgold.llm.text import BASE, Words, blocks, mix, words_of

NEWLINE = np.zeros(256, bool)
NEWLINE[[0x0A, 0x0D]] = True


def _runs(texts: pa.Array, min_words: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines, and the runs that count, in order: name, row, first line and
    number of lines. From each line on and back from each line there is one
    run, the shortest with enough words."""
    lines, words = words_of(texts, NEWLINE), words_of(texts)
    weight = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    total = np.concatenate([[0], np.cumsum(weight)])
    row = np.repeat(np.arange(len(lines.counts)), lines.counts)
    line = np.arange(len(row))
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), line + 1)
    start = np.minimum(np.searchsorted(total, total[1:] - min_words, "right") - 1, line)
    onward, back = end <= lines.first[1:][row], start >= lines.first[row]
    runs = np.stack([np.append(line[onward], start[back]), np.append(end[onward], line[back] + 1)])
    runs = runs[:, np.lexsort(runs[::-1])]
    # A run that is the shortest both ways counts once.
    at, end = runs[:, np.append(True, (np.diff(runs) != 0).any(0))[:runs.shape[1]]]
    size, names = end - at, np.zeros(len(at), np.uint64)
    name, half = lines.hashes(), 1
    while (size >= half).any():
        some = np.flatnonzero((size >= half) & (size < 2 * half))
        names[some] = mix(name[at[some]] * np.uint64(3) + name[end[some] - half] + size[some].astype(np.uint64) * np.uint64(BASE))
        name, half = mix(name[:-half] * np.uint64(3) + name[half:]), half * 2
    return lines, names, row[at], at, size


def without_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``.

    Lines end at ``\\n`` or ``\\r``; one without words only goes as part of a run.
    The first copy stays: the one with the smallest ``doc_id``, or the first in a text.
    All rows and columns remain, a text may become empty, and ``n_chars``,
    where present, is counted anew for texts that changed. Null texts stay
    null. Null ids come after all others; rows that share an id are not
    earlier than one another.
    """
    def keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _runs(texts, min_words)[1:3]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lines, name, row, at, size = _runs(block.column("text"), min_words)
            again = repeated(name, row, block.column("keys"))
            gone = covered(at[again], size[again], len(lines.starts))
            texts = block.column("text").to_pylist()
            for i in np.unique(np.searchsorted(lines.first, np.flatnonzero(gone), "right") - 1).tolist():
                own = gone[lines.first[i]:lines.first[i + 1]].tolist()
                text, left = texts[i].encode(), []
                base = lines.starts[lines.first[i]] - (len(text) - len(text.lstrip(b"\r\n")))
                done = 0
                for drop, start, end in zip(own, lines.starts[lines.first[i]:], lines.ends[lines.first[i]:], strict=False):
                    if drop:
                        left.append(text[done:start - base])
                        done = end - base + 1
                texts[i] = b"".join([*left, text[done:]]).decode()
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    found = with_earlier(docs, keys)
    rows = found.mapInArrow(cut, f"row {found.schema['row'].dataType.simpleString()}, text string")
    columns = {c: F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("text"), columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[v.alias(k) for k, v in columns.items()])


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, less later copies of line runs."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
