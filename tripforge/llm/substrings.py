"""Removes passages that an earlier document already has, with suffix automata.

A passage counts from 50 words on. To find where automata are worth running,
every document gives anchors: content-chosen runs of words, of which any 50
words hold at least one. Around anchors that several documents share, pieces of
text are cut out. The first piece that holds a repeated window of 50 words
joins the reference text. The reference is split into shards of bounded size,
and the suffix automaton of a shard goes to all tasks with pieces that share a
window with it. There, each piece streams through the automaton, whose matching
statistics tell which windows an earlier document holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.key_filter import may_hold
from tripforge.llm.memory import forgetful
from tripforge.llm.shingles import run_hashes, word_hashes
from tripforge.llm.storage import written
from tripforge.llm.text import BLANKS, as_bytes, documents, row_key
from tripforge.session import ship_package

#: Words of the shortest passage that is removed.
PASSAGE = 50
#: Words of an anchor. Of the anchors that start in a window, the one with the smallest hash is chosen.
ANCHOR = 14
#: Longest piece in words, words of a shard's reference text, and words streamed through it by one task, about.
PIECE, SHARD, STREAM = 20_000, 100_000, 1_000_000


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of a text, at least one in any 50 words."""
    if len(hashes) < PASSAGE:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = run_hashes(hashes, ANCHOR)
    windows = sliding_window_view(runs, PASSAGE - ANCHOR + 1)
    places = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return runs[places], places


class SuffixAutomaton:
    """All substrings of the added texts, each with the first document that holds it.

    Texts must be added in ascending order of their document.
    """

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length, self._first = [-1], [0], [0]

    def add(self, doc_id: int, words: list[int]) -> None:
        nexts, links, lengths, firsts = self._next, self._link, self._length, self._first

        def new_state(transitions: dict[int, int], link: int, length: int, first: int) -> int:
            nexts.append(transitions)
            links.append(link)
            lengths.append(length)
            firsts.append(first)
            return len(links) - 1

        def split(state: int, word: int, target: int) -> int:
            """A copy of `target` for the shorter of its substrings, taken over by `state` and its suffixes."""
            copy = new_state(dict(nexts[target]), links[target], lengths[state] + 1, firsts[target])
            links[target] = copy
            while state != -1 and nexts[state].get(word) == target:
                nexts[state][word] = copy
                state = links[state]
            return copy

        last = 0
        for word in words:
            target = nexts[last].get(word)
            if target is not None:
                last = target if lengths[target] == lengths[last] + 1 else split(last, word, target)
                continue
            state, last = last, new_state({}, 0, lengths[last] + 1, doc_id)
            while state != -1 and word not in nexts[state]:
                nexts[state][word] = last
                state = links[state]
            if state != -1:
                target = nexts[state][word]
                links[last] = target if lengths[target] == lengths[state] + 1 else split(state, word, target)

    def repeated(self, doc_id: int, words: list[int], length: int = PASSAGE) -> list[tuple[int, int]]:
        """Spans [start, end) covered by runs of `length` words that a document before `doc_id` holds."""
        nexts, links, lengths, firsts = self._next, self._link, self._length, self._first
        state = matched = 0
        spans: list[tuple[int, int]] = []
        for end, word in enumerate(words, 1):
            while state and word not in nexts[state]:
                state = links[state]
                matched = lengths[state]
            if word not in nexts[state]:
                continue
            state, matched = nexts[state][word], matched + 1
            if matched >= length:
                while lengths[links[state]] >= length:
                    state = links[state]
                matched = length
                if firsts[state] < doc_id:
                    start = end - length
                    if spans and start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], end)
                    else:
                        spans.append((start, end))
        return spans


@forgetful
def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in as_bytes(batch, "text"):
            words = text.split()
            runs, places = anchors(word_hashes(words))
            found.append((xxhash.xxh3_128_digest(b" ".join(words)), len(words), runs.view(np.int64), places))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("row_key"), pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int32()),
            pa.array([f[2] for f in found], pa.list_(pa.int64())), pa.array([f[3] for f in found], pa.list_(pa.int32())),
        ], names=["doc_id", "row_key", "class", "n_words", "anchors", "places"])


@forgetful
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces around the shared anchors of each text, with the hashes of their windows."""
    reach = PASSAGE - ANCHOR
    for batch in batches:
        rows = []
        for doc_id, key, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row_key", "text", "places"))):
            hashes = word_hashes(text.encode().split())
            windows = run_hashes(hashes, PASSAGE).view(np.int64)
            places = np.unique(np.array(places, np.int64))
            starts, ends = np.maximum(places - reach, 0), np.minimum(places + PASSAGE, len(hashes))
            new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
            for low, high in zip(starts[new].tolist(), ends[np.r_[new[1:], len(ends)] - 1].tolist()):
                for at in range(low, high - PASSAGE + 1, PIECE - PASSAGE + 1):
                    end = min(at + PIECE, high)
                    piece = xxhash.xxh3_64_intdigest(f"{key} {at}") >> 1
                    rows.append((piece, doc_id, key, at, hashes[at:end].tobytes(), np.unique(windows[at:end - PASSAGE + 1])))
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(_PIECE_TYPES)], names=_PIECE_NAMES)


_PIECE_NAMES = ["piece", "doc_id", "row_key", "start", "words", "windows"]
_PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]


def _first_holders(key: str, items: list[str]) -> Callable:
    """Of rows sorted by key and document: each row of a later document with the items of the key's first row.

    The first and the last key of a range may go on in others. For them, rows that may
    depend on another range come with their key, and nothing else is left open.
    """
    names = [key, "doc_id", *items, *[f"first_{item}" for item in items]]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_start = holder = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(name).to_numpy() for name in [key, "doc_id", *items]]
            if holder is None:
                at_start = rows[0][0]
            else:
                # The holder of the key that the last batch ended with stands before the rows.
                rows = [np.concatenate([[first], column]) for first, column in zip(holder, rows)]
            new = np.r_[True, rows[0][1:] != rows[0][:-1]]
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            holder = [column[first[-1]] for column in rows]
            later = rows[1] > rows[1][first]
            open_rows = rows[0] == at_start
            if open_rows.any():
                yield _link_batch(names, [column[open_rows] for column in rows], None)
            settled = np.flatnonzero(later & ~open_rows)
            if len(settled):
                links = np.unique(np.stack([*[column[settled] for column in rows[2:]], *[column[first[settled]] for column in rows[2:]]], 1), axis=0)
                yield _link_batch(names, None, list(links.T))
        if holder is not None:
            yield _link_batch(names, [np.array([value]) for value in holder], None)

    return stream


def _link_batch(names: list[str], open_rows: list[np.ndarray] | None, links: list[np.ndarray] | None) -> pa.RecordBatch:
    n = len((open_rows or links)[0])
    absent = pa.nulls(n, pa.int64())
    if links is None:
        columns = [*map(pa.array, open_rows), *[absent] * (len(names) - len(open_rows))]
    else:
        columns = [absent, absent, *map(pa.array, links)]
    return pa.RecordBatch.from_arrays(columns, names=names)


def links_to_first(rows: DataFrame, key: str, items: list[str]) -> DataFrame:
    """(items, first_items): each row whose key also stands in an earlier document, with the key's first row.

    `rows` has the key, doc_id and the items, all long. One sorted shuffle finds the links; as
    the document is part of the ranges, a key that very many documents hold fills several tasks.
    """
    order = [key, "doc_id", *items]
    schema = ", ".join(f"{name} long" for name in [*order, *[f"first_{item}" for item in items]])
    found = written(rows.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_first_holders(key, items), schema))
    # Two keys for each range at most.
    holders = found.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct("doc_id", *items)).alias("first")).select(key, "first.*").orderBy(key)
    firsts = np.array([tuple(row) for row in holders.collect()], np.int64).reshape(-1, len(order))
    return found.mapInArrow(_decided(order, firsts), ", ".join(f"{name} long" for name in [*items, *[f"first_{item}" for item in items]]))


def _decided(order: list[str], firsts: np.ndarray) -> Callable:
    """Links as `_first_holders` gives them, those left open decided by `firsts`, the first row of each open key, sorted by key."""
    items = order[2:]
    first_items = [f"first_{item}" for item in items]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_open = batch.column(order[0]).is_valid()
            yield batch.filter(pc.invert(is_open)).select([*items, *first_items])
            rows = np.stack([column.to_numpy() for column in batch.filter(is_open).select(order).columns], 1)
            if len(rows):
                first = firsts[np.searchsorted(firsts[:, 0], rows[:, 0])]
                later = rows[:, 1] > first[:, 1]
                links = np.concatenate([rows[later, 2:], first[later, 2:]], 1)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in links.T], names=[*items, *first_items])

    return decide


def _stream(group: pa.Table) -> pa.Table:
    """Build the automaton of a shard and stream the pieces dealt to it."""
    automaton, rows = SuffixAutomaton(), []
    reference = group.filter(group["reference"]).sort_by("doc_id")
    for doc_id, words in zip(reference["doc_id"].to_pylist(), reference["words"].to_pylist()):
        automaton.add(doc_id, np.frombuffer(words, np.uint64).tolist())
    pieces = group.filter(pc.invert(group["reference"]))
    for doc_id, key, start, words in zip(*(pieces[c].to_pylist() for c in ("doc_id", "row_key", "start", "words"))):
        rows += [(key, start + low, start + high) for low, high in automaton.repeated(doc_id, np.frombuffer(words, np.uint64).tolist())]
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate((("row_key", pa.int64()), ("low", pa.int32()), ("high", pa.int32())))})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row_key, spans): word spans [low, high) that also stand in a document with a smaller doc_id.

    A row without such a span does not appear. Rows without a doc_id have no
    order, so they neither lose text nor make others lose it.
    """
    ship_package(docs.sparkSession)
    keyed = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    rows = written(keyed.mapInArrow(_anchored, "doc_id long, row_key long, class binary, n_words int, anchors array<long>, places array<int>").where(F.col("n_words") >= PASSAGE))

    # Whole copies need no search: the first document of a class stands for all.
    first = rows.groupBy("class").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    sided = rows.select("doc_id", "row_key", "class", "n_words").join(first, "class")
    copies = sided.where(F.col("doc_id") > F.col("first.doc_id")).select("row_key", F.lit(0).alias("low"), F.col("n_words").alias("high"))
    kept = written(rows.select("doc_id", "row_key", "anchors", "places").join(first.select("first.*"), ["doc_id", "row_key"], "left_semi").dropDuplicates(["row_key"]))

    anchored = kept.select("doc_id", "row_key", F.explode(F.arrays_zip("anchors", "places")).alias("a")).select("doc_id", "row_key", F.col("a.anchors").alias("anchor"), F.col("a.places").cast("long").alias("place"))
    shared = links_to_first(anchored, "anchor", ["row_key", "place"])
    both = shared.select("row_key", "place").unionByName(shared.select(F.col("first_row_key").alias("row_key"), F.col("first_place").alias("place")))
    places = written(both.groupBy("row_key").agg(F.collect_set("place").alias("places")))
    # Texts are moved only where they are cut.
    cut = keyed.where(may_hold(places, "row_key")("row_key")).join(places, "row_key").dropDuplicates(["row_key"])
    pieces = written(cut.mapInArrow(_cut, "piece long, doc_id long, row_key long, start int, words binary, windows array<long>"))

    windows = pieces.select("piece", "doc_id", F.explode("windows").alias("window"))
    routes = written(links_to_first(windows, "window", ["piece"]).distinct())

    sizes = pieces.select("piece", (F.octet_length("words") / 8).alias("size"))
    sources = routes.select(F.col("first_piece").alias("piece")).distinct()
    words = sizes.join(sources, "piece", "left_semi").agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("first_piece"), F.lit(int(words // SHARD) + 1)).alias("shard")
    streamed = written(routes.select("piece", shard).distinct())
    loads = streamed.join(sizes, "piece").groupBy("shard").agg(F.ceil(F.sum("size") / STREAM).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("piece"), "parts").cast("int")
    dealt = streamed.join(loads, "shard").select("piece", "shard", part.alias("part"), F.lit(False).alias("reference"))
    copied = routes.select(F.col("first_piece").alias("piece"), shard).distinct().join(loads, "shard").select(
        "piece", "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("reference"))
    texts = pieces.select("piece", "doc_id", "row_key", "start", "words").join(dealt.unionByName(copied), "piece")
    spans = texts.groupBy("shard", "part").applyInArrow(_stream, "row_key long, low int, high int")

    # Rows that repeat the first document of a class have its row_key, so its spans hold for them too.
    return written(spans.unionByName(copies).groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans")))


_WORD = re.compile(rf"[^{BLANKS}]+".encode())


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, spans):
        if text is None:
            rows.append((None, 0))
            continue
        data = text.encode()
        words = [match.span() for match in _WORD.finditer(data)]
        kept, removed, at, done = [], 0, 0, 0
        for span in ranges:
            low, high = max(span["low"], done), span["high"]
            if high > low:
                kept.append(data[at:words[low][0]])
                at, done, removed = words[high][0] if high < len(words) else len(data), high, removed + high - low
        rows.append((b"".join([*kept, data[at:]]).decode(), removed))
    return pd.DataFrame(rows, columns=["text", "n_removed"])


def _cut_rows(docs: DataFrame) -> DataFrame:
    """(row, text, n_removed): each row as it was, its text without repeated passages, and the words that went."""
    spans = repeated_spans(docs).select(F.col("row_key").alias("of_key"), "spans")
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    cut_here = may_hold(spans, "of_key")("key")
    joined = rows.where(cut_here).join(spans, F.col("key") == F.col("of_key"), "left")
    cut = F.pandas_udf(_without, "text string, n_removed long")
    cleaned = joined.withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.col("cut.text"))
    cut_rows = cleaned.select("row", text.alias("text"), F.coalesce("cut.n_removed", F.lit(0)).cast("long").alias("n_removed"))
    return cut_rows.unionByName(rows.where(~cut_here).select("row", F.col("row.text").alias("text"), F.lit(0).cast("long").alias("n_removed")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut out of `text` and all other columns as they were.

    The words that stay are unchanged, with the blanks around them. A null text stays null.
    """
    return _cut_rows(docs).select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """As `without_repeats`, with the number of words that went as `n_removed`, which replaces a column of that name."""
    kept = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name != "n_removed"]
    return _cut_rows(docs).select(*kept, "n_removed")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document of the corpus keeps once repeated passages are removed."""
    cleaned = remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"[{BLANKS}]"), "")
    kept = cleaned.select("doc_id", words.alias("kept"), "n_removed")
    return kept.select("doc_id", (F.size("kept") + F.col("n_removed")).alias("n_words"), "n_removed", F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))
