"""Removal of long byte strings that repeat anywhere in a corpus.

A window is a string of ``width`` bytes.  Each window is filed under its anchor, the smallest
hash among its short substrings, so equal windows always share an anchor.  Consecutive windows
with one anchor form a run.  Anchors that occur once are settled by counting, and so are runs
whose whole text occurs twice.  The other runs are cut out and dealt by anchor to shards.  Each
shard builds the suffix array of its runs and the common prefixes of neighbours; an anchor with
too many runs for one shard is spread over several, whose sorted windows are then merged by binary
search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.hashing import RangeHash, word_bounds
from tablewash.llm.rows import KEY, add_columns, flat, in_slices, keyed, numbers, store, with_row

BLOCK = 1 << 20
SHARD_BYTES = 1 << 21
GAP = 0xFF  # never a byte of UTF-8 text
_RUNS = "key_hi long, key_lo long, start long, stop long, anchor long, body long, times long"
_CUTS = "anchor long, shard int, shards int, copies long, key_hi long, key_lo long, start long, windows long, text binary"
_FOUND = "key_hi long, key_lo long, start long, stop long, anchor long, part int, prints binary, places binary"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` consecutive ones."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def window_runs(text: np.ndarray, width: int) -> list[np.ndarray]:
    """Runs of windows with one anchor: first window, end, anchor, hash of the run's text, times.

    ``times`` counts equal runs that follow each other, as in periodic text.
    """
    grams = max(1, width // 4)
    hashes = RangeHash(text)
    values = hashes.every(grams)
    lowest = sliding_min(values, width - grams + 1)
    passed = values[: len(lowest) - 1] == lowest[:-1]
    start = np.flatnonzero(np.concatenate(([True], (lowest[1:] != lowest[:-1]) | passed)))
    stop = np.append(start[1:], len(lowest))
    anchor, body = lowest[start], hashes.ranges(start, stop + (width - 1))
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1]))))
    times = np.diff(np.append(first, len(start)))
    return [start[first], stop[first + times - 1], anchor[first].view(np.int64), body[first].view(np.int64), times]


def _find_runs(width: int):
    names = [part.split()[0] for part in _RUNS.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 512):
            values, offsets = flat(batch.column("bytes"))
            keys = numbers(batch.column("key_hi")), numbers(batch.column("key_lo"))
            found, owners = [], []
            for row in np.flatnonzero(np.diff(offsets) >= width):
                begin, end = int(offsets[row]), int(offsets[row + 1])
                for at in range(begin, end - width + 1, BLOCK):
                    runs = window_runs(values[at : min(end, at + BLOCK + width - 1)], width)
                    runs[0] = runs[0] + (at - begin)
                    runs[1] = runs[1] + (at - begin)
                    found.append(runs)
                    owners.append(np.full(len(runs[0]), row))
            if found:
                owner = np.concatenate(owners)
                columns = [keys[0][owner], keys[1][owner], *(np.concatenate(c) for c in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``text`` and its inverse, by Larsson-Sadakane refinement.

    Suffixes are sorted by eight bytes first.  Each pass then sorts only the groups still tied, by
    the group of the suffix that starts ``depth`` bytes later, which doubles the sorted depth.
    """
    n = len(text)
    key = _words(text)[:n]
    order = np.argsort(key)
    group = np.zeros(n, np.int64)
    _regroup(group, order, key[order], np.arange(n))
    depth = 8
    tied = np.arange(n)
    while True:
        edge = np.concatenate(([True], group[order[tied[1:]]] != group[order[tied[:-1]]], [True])) if len(tied) else np.ones(1, bool)
        tied = tied[~(edge[:-1] & edge[1:])] if len(tied) else tied
        if len(tied) == 0:
            return order, group
        members = order[tied]
        later = members + depth
        key = group[members] << 32
        inside = later < n
        key[inside] |= group[later[inside]] + 1
        ranks = np.argsort(key)
        order[tied] = members[ranks]
        _regroup(group, members[ranks], key[ranks], tied)
        depth *= 2


def _regroup(group: np.ndarray, members: np.ndarray, key: np.ndarray, places: np.ndarray) -> None:
    """Number each run of equal keys by the place of its first member."""
    first = np.concatenate(([True], key[1:] != key[:-1]))[: len(key)]
    group[members] = places[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    padded = np.zeros(len(text) + 16, np.uint64)
    padded[: len(text)] = text
    for shift in (1, 2, 4):
        padded[:-shift] = (padded[:-shift] << np.uint64(8 * shift)) | padded[shift:]
    return padded


def repeated_windows(text: np.ndarray, base: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Marks the window starts whose ``width`` bytes occur at another place of ``text`` too.

    The runs of text start at ``base`` and hold ``windows`` windows each.  Kasai's rule carries the
    common prefix with the previous suffix from one start to the next, less one byte; here it runs
    over all runs at once.
    """
    n = len(text)
    order, place = suffix_array(text)
    words = _words(text)
    hit = np.zeros(n, bool)
    lanes = np.argsort(-windows)
    base, windows = base[lanes], windows[lanes]
    common = np.zeros(len(base), np.int64)
    for step in range(int(windows[0]) if len(windows) else 0):
        count = int(np.searchsorted(-windows, -step, "left"))
        here = base[:count] + step
        rank = place[here]
        other = order[np.maximum(rank - 1, 0)]
        common = np.maximum(common[:count] - 1, 0)
        common[rank == 0] = 0
        live = np.flatnonzero(rank > 0)
        while len(live):
            a, b = here[live] + common[live], other[live] + common[live]
            differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            same = (differ == 0) & (np.maximum(a, b) < n)
            ended = ~same
            gained = np.zeros(len(live), np.int64)
            for byte in range(1, 8):
                gained += differ < np.uint64(1 << (8 * byte))
            common[live[ended]] += np.where(differ[ended] == 0, 0, gained[ended])
            common[live[same]] += 8
            live = live[same]
        enough = common >= width
        hit[here[enough]] = True
        hit[other[enough]] = True
    return hit


def _cut_runs(width: int):
    names = [part.split()[0] for part in _CUTS.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 128):
            rows = []
            for key_hi, key_lo, text, wanted in zip(*(batch.column(c).to_pylist() for c in (*KEY, "bytes", "wanted")), strict=True):
                for w in wanted:
                    windows = (w["stop"] - w["start"]) // w["times"]
                    rows.append((w["anchor"], w["body"] % w["shards"], w["shards"], w["copies"], key_hi, key_lo, w["start"],
                                 windows, text[w["start"] : w["start"] + windows + width - 1]))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches and cut them between shards, at about ``SHARD_BYTES`` of text."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in in_slices(batches, 2048):
        shard = np.stack([numbers(batch.column("anchor")), numbers(batch.column("shard"))], 1)
        if batch.num_rows == 0:
            continue
        sizes = np.cumsum(np.diff(flat(batch.column("text"))[1]))
        edges = np.flatnonzero((shard[1:] != shard[:-1]).any(1)) + 1
        if last is not None and (shard[0] != last).any():
            edges = np.insert(edges, 0, 0)
        cut, taken = 0, 0
        for edge in edges:
            passed = int(sizes[edge - 1]) if edge else 0
            if size + passed - taken >= SHARD_BYTES:
                held.append(batch.slice(cut, edge - cut))
                yield pa.Table.from_batches(held)
                held, size, cut, taken = [], 0, edge, passed
        held.append(batch.slice(cut))
        size += int(sizes[-1]) - taken
        last = shard[-1]
    if held:
        yield pa.Table.from_batches(held)


def _sort_shards(width: int):
    names = [part.split()[0] for part in _FOUND.split(",")]
    types = [*[pa.int64()] * 5, pa.int32(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _pieces(batches):
            values, offsets = flat(table.column("text"))
            sizes = np.diff(offsets)
            base = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
            text = np.full(int(sizes.sum()) + len(sizes), GAP, np.uint8)
            spread = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
            text[spread] = values[offsets[0] : offsets[-1]]
            columns = {c: numbers(table.column(c)) for c in ("anchor", "shards", "copies", *KEY, "start", "windows")}
            hit = repeated_windows(text, base, columns["windows"], width)
            edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
            begin, end = edges[::2], edges[1::2]
            row = np.searchsorted(base, begin, "right") - 1
            row, begin, end = (x[columns["copies"][row] == 1] for x in (row, begin, end))
            first = columns["start"][row] - base[row]
            found = [columns["key_hi"][row], columns["key_lo"][row], begin + first, end + first, columns["anchor"][row]]
            empty = [None] * len(row)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*found, empty, empty, empty], types, strict=True)], names)
            for anchor in np.unique(columns["anchor"][columns["shards"] > 1]):
                yield from _publish(text, base, columns, anchor, width, names, types)

    return run


def _publish(text, base, columns, anchor, width, names, types) -> Iterator[pa.RecordBatch]:
    """Sorted window hashes of a shard of a spread anchor, in as many parts as there are shards."""
    rows = np.flatnonzero(columns["anchor"] == anchor)
    prints, places = [], []
    for row in rows:
        windows = int(columns["windows"][row])
        part = RangeHash(text[base[row] : base[row] + windows + width - 1])
        at = np.arange(windows)
        prints.append(part.ranges(at, at + width))
        places.append(np.stack([np.full(windows, columns["key_hi"][row]), np.full(windows, columns["key_lo"][row]), columns["start"][row] + at], 1))
    prints, places = np.concatenate(prints), np.concatenate(places)
    order = np.argsort(prints)
    prints, places = prints[order], places[order]
    parts = int(columns["shards"][rows[0]])
    cuts = np.searchsorted(prints, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
    for part, (own, at) in enumerate(zip(np.split(prints, cuts), np.split(places, cuts), strict=True)):
        if len(own):
            row = [None, None, None, None, anchor, part, own.tobytes(), at.astype(np.int64).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types, strict=True)], names)


def _merge_shards(table: pa.Table) -> pa.Table:
    """Windows that occur in more than one place of a spread anchor, found by binary search."""
    shards = [np.frombuffer(x, np.uint64) for x in table.column("prints").to_pylist()]
    everything = np.sort(np.concatenate(shards))
    found = []
    for own, places in zip(shards, table.column("places").to_pylist(), strict=True):
        twice = np.searchsorted(everything, own, "right") - np.searchsorted(everything, own, "left") > 1
        found.append(np.frombuffer(places, np.int64).reshape(-1, 3)[twice])
    found = np.concatenate(found)
    return pa.table({"key_hi": found[:, 0], "key_lo": found[:, 1], "start": found[:, 2], "stop": found[:, 2] + 1})


def _joined(ranges: list[dict] | None, width: int) -> list[list[int]]:
    """Sorted spans of bytes that the windows of ``width`` bytes in ``ranges`` cover."""
    own: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"] + width - 1) for r in ranges or ()):
        if own and start <= own[-1][1]:
            own[-1][1] = max(own[-1][1], stop)
        else:
            own.append([start, stop])
    return own


def _word_windows(width: int, words: int):
    """Place and hash of each string of ``words`` whole words inside the repeated spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values, offsets = flat(batch.column("bytes"))
            keys = numbers(batch.column("key_hi")), numbers(batch.column("key_lo"))
            for row, ranges in enumerate(batch.column("ranges").to_pylist()):
                text = values[offsets[row] : offsets[row + 1]]
                start, stop = word_bounds(text)
                found = []
                for begin, end in _joined(ranges, width):
                    first, last = np.searchsorted(start, begin), np.searchsorted(stop, end, "right")
                    if last - first >= words:
                        found.append((start[first : last - words + 1], stop[first + words - 1 : last]))
                if found:
                    begins, ends = (np.concatenate(x) for x in zip(*found, strict=True))
                    columns = [*(np.full(len(begins), k[row]) for k in keys), begins, ends, RangeHash(text).ranges(begins, ends).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*KEY, "start", "stop", "print"])

    return run


def _remove(width: int):
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            kept, spans = [], []
            for text, ranges in zip(batch.column("bytes").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                own, parts, at = _joined(ranges, width), [], 0
                for start, stop in own:
                    parts.append(text[at:start])
                    at = stop
                parts.append(text[at:])
                kept.append(b"".join(parts))
                spans.append([{"start": a, "stop": b} for a, b in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(spans, span)], ["row", "kept", "removed"])

    return run


def _repeated(source: DataFrame, width: int, shard_runs: int) -> DataFrame:
    """The ranges of repeated windows in each row of ``source`` that has any."""
    runs = source.drop("id").mapInArrow(_find_runs(width), _RUNS)
    often = runs.groupBy("anchor").agg(F.sum("times").alias("places")).where("places > 1").select("anchor")
    runs = store(runs.join(often, "anchor"), "suffix_dedup")
    owner = F.min(F.struct(*KEY, "start", "stop", "times")).alias("owner")
    bodies = store(runs.groupBy("anchor", "body").agg(F.sum("times").alias("copies"), owner), "suffix_dedup")
    whole = runs.join(bodies.where("copies > 1").select("anchor", "body"), ["anchor", "body"]).select(*KEY, "start", "stop")

    mixed = bodies.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / shard_runs).cast("int").alias("shards")
    wanted = (bodies.join(mixed.select("anchor", shards), "anchor")
              .select("owner.*", "anchor", "body", "copies", "shards").groupBy(*KEY)
              .agg(F.collect_list(F.struct("anchor", "body", "copies", "shards", "start", "stop", "times")).alias("wanted")))
    cuts = source.drop("id").join(wanted.hint("shuffle_hash"), KEY).mapInArrow(_cut_runs(width), _CUTS)
    found = store(cuts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                  .mapInArrow(_sort_shards(width), _FOUND), "suffix_dedup")
    single = found.where("part is null").select(*KEY, "start", "stop")
    merged = (found.where("part is not null").select("anchor", "part", "prints", "places").groupBy("anchor", "part")
              .applyInArrow(_merge_shards, "key_hi long, key_lo long, start long, stop long"))

    return whole.union(single).union(merged).groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))


def _without(docs: DataFrame, id_col: str, text_col: str, ranges: DataFrame, width: int) -> DataFrame:
    """``docs`` with what is left of their texts without the windows in ``ranges``."""
    rows = with_row(docs, id_col, text_col).join(ranges.hint("shuffle_hash"), KEY, "left").drop(*KEY)
    return add_columns(rows, _remove(width), "kept binary, removed array<struct<start:long,stop:long>>")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400,
                   shard_runs: int = 4096) -> DataFrame:
    """``docs`` without the bytes covered by any repeated string of ``width`` bytes.

    A string repeats when it also starts anywhere else, in the same text or another one; matches
    never cross texts, and overlaps count.  Returns every row with two more columns, which replace
    columns of the same name: ``kept`` (the bytes left, which may end inside a character) and
    ``removed`` (the sorted spans of bytes taken out).  NULL counts as empty, and texts shorter
    than ``width`` never match.  ``shard_runs`` is how many runs of one anchor a shard sorts.
    """
    return _without(docs, id_col, text_col, _repeated(keyed(docs, id_col, text_col), width, shard_runs), width)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 51,
                           shard_runs: int = 4096) -> DataFrame:
    """``docs`` without the passages of at least ``words`` whole words that repeat byte for byte.

    Words stand between ASCII white space.  Returns the same columns as ``drop_repeats``; cuts begin
    and end at words, so ``kept`` never ends inside a character.
    """
    width = 2 * words - 1  # one byte a word and one between them is the shortest passage
    source = keyed(docs, id_col, text_col).drop("id")
    repeated = _repeated(source, width, shard_runs)
    # neighbouring short repeats can form a long span, so whole passages are counted again
    windows = source.join(repeated.hint("shuffle_hash"), KEY).mapInArrow(_word_windows(width, words), "key_hi long, key_lo long, start long, stop long, print long")
    windows = store(windows, "suffix_dedup")
    often = windows.groupBy("print").count().where("count > 1").select("print")
    ranges = windows.join(often, "print").groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    return _without(docs, id_col, text_col, ranges, 1)
