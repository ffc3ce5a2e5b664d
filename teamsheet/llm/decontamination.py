"""Finds benchmark passages in training text with a positional inverted index.

The index is a table with one row per segment, a few megabytes of neighbouring documents. A segment
lists its terms and, for every term, all its positions. A phrase is searched in each segment on its
own: the position list of its rarest term gives the possible starts, and the lists of the other
terms, shifted by their place in the phrase, are intersected with it from the rarest on. A search
moves no text between machines, and a passage that very many documents share costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.llm.tables import written
from teamsheet.llm.words import PUNCTUATION, hashed_words, slices

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20
#: Text of test items that is held against the index at a time.
QUERY_BYTES = 8 << 20

INDEX = "segment long, doc_ids binary, null_ids binary, firsts binary, terms binary, offsets binary, positions binary"
HITS = "segment long, place int, doc_id long, n_words long, runs array<struct<start:int,end:int>>, items array<string>"


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text", SEGMENT_BYTES):
        words, firsts = hashed_words(batch.column("text"), PUNCTUATION)
        order = np.argsort(words, kind="stable")
        terms, offsets = np.unique(words[order], return_index=True)
        ids = batch.column("doc_id")
        parts = [
            ids.fill_null(0).to_numpy(), np.asarray(ids.is_null().to_pylist(), bool), firsts.astype(np.int32), terms,
            np.append(offsets, len(words)).astype(np.int32), order.astype(np.int32),
        ]
        yield pa.record_batch([pa.array([segment]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], [f.split()[0] for f in INDEX.split(", ")])
        segment += 1


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index of every word of ``docs`` (doc_id, text). Letters A-Z are folded to lower case."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(texts.mapInArrow(_indexed, INDEX), "index", {"parquet.block.size": 4 * SEGMENT_BYTES})


def phrase_starts(lists: list[np.ndarray], firsts: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(positions at which the phrase starts, documents they are in), given each term's positions.

    ``firsts`` has the first position of every document and the end of the last. All terms must stand in one
    document. With ``slack``, every term but the first may stand that many words before or after its place,
    counted from the first term: a proximity match.
    """
    order = np.argsort([len(x) for x in lists], kind="stable")
    starts = lists[order[0]] - order[0]
    if slack and order[0]:
        starts = np.unique(np.add.outer(starts, np.arange(-slack, slack + 1)))
    for k in order if slack else order[1:]:
        if not len(starts):
            break
        other, near = lists[k], slack if k else 0
        low, high = starts + k - near, starts + k + near
        if slack:
            place = np.clip(np.searchsorted(firsts, starts, "right") - 1, 0, len(firsts) - 2)
            low, high = np.maximum(low, firsts[place]), np.minimum(high, firsts[place + 1] - 1)
        at = np.searchsorted(other, low)
        starts = starts[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] <= high)]
    starts = starts[starts >= 0]
    places = np.searchsorted(firsts, starts, "right") - 1
    inside = starts + (1 if slack else len(lists)) <= firsts[places + 1]
    return starts[inside], places[inside]


def _windows(column: pa.Array, width: int) -> list[tuple[int, np.ndarray]]:
    """(row, words) of every window of an item; a shorter item is one window, an item without words has none."""
    words, firsts = hashed_words(column, PUNCTUATION)
    found = {}
    for row, (start, end) in enumerate(zip(firsts, firsts[1:])):
        for at in range(start, max(end - width, start) + 1 if end > start else start):
            window = words[at : min(at + width, end)]
            found.setdefault((row, window.tobytes()), window)
    return [(row, window) for (row, _), window in found.items()]


def _searcher(items: pa.Table, width: int, slack: int):
    ids = items["item_id"].to_pylist()
    windows = _windows(items["text"].combine_chunks(), width)
    flat = np.concatenate([w for _, w in windows] or [np.empty(0, np.uint64)])
    cuts = np.concatenate(([0], np.cumsum([len(w) for _, w in windows]))).astype(int)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                kinds = (np.int64, bool, np.int32, np.uint64, np.int32, np.int32)
                doc_ids, null_ids, firsts, terms, offsets, positions = (
                    np.frombuffer(batch.column(i + 1)[row].as_buffer(), kind) for i, kind in enumerate(kinds)
                )
                n = len(doc_ids)
                at = np.minimum(np.searchsorted(terms, flat), max(len(terms) - 1, 0))
                known = terms[at] == flat if len(terms) else np.zeros(len(flat), bool)
                missing = np.concatenate(([0], np.cumsum(~known)))
                runs: dict[int, list[tuple[int, int]]] = {}
                items_of: dict[int, set[str]] = {}
                for w in np.flatnonzero(missing[cuts[1:]] == missing[cuts[:-1]]):
                    lists = [positions[offsets[t] : offsets[t + 1]] for t in at[cuts[w] : cuts[w + 1]]]
                    for start, place in zip(*(found.tolist() for found in phrase_starts(lists, firsts, slack))):
                        end = min(start + len(lists), int(firsts[place + 1]))
                        runs.setdefault(place, []).append((start - int(firsts[place]), end - int(firsts[place])))
                        items_of.setdefault(place, set()).add(ids[windows[w][0]])
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, batch.column("segment")[row].as_py())), pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(doc_ids, mask=null_ids), pa.array(np.diff(firsts).astype(np.int64)),
                        pa.array([_joined(runs.get(p, [])) for p in range(n)], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array([sorted(x for x in items_of.get(p, ()) if x is not None) for p in range(n)], pa.list_(pa.string())),
                    ],
                    ["segment", "place", "doc_id", "n_words", "runs", "items"],
                )

    return search


def _joined(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching runs made one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """(doc_id, n_words, runs, n_hit, items) for every row of ``docs`` (doc_id, text).

    ``runs`` are the word ranges covered by windows of ``width`` words of an item (item_id, text), n_hit
    their words, and ``items`` the sorted ids of the items found. Texts that are null or have no words
    have no hits, and such items are never found. Items with a null id mark words but are not listed.
    """
    index = positional_index(docs)
    queries = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(F.col("text").isNotNull())
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    hits = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        found = index.mapInArrow(_searcher(part, width, slack), HITS)
        hits = found if hits is None else hits.union(found)
    grouped = hits.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, run: F.struct(
            F.greatest(seen["end"], run["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(seen["end"], run["start"]))).alias("n"),
        ),
        lambda seen: seen["n"].cast("long"),
    )
    return grouped.select("doc_id", "n_words", "runs", covered.alias("n_hit"), "items")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of the folder is benchmark text, and from how many items."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_hits(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
