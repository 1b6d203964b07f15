"""Exact removal of repeated passages by a distributed merge of sorted suffixes.

A byte is removed when a string of ``SPAN`` bytes that covers it also starts in
a document with a smaller id.  Sorting every suffix would move each text many
times over, so suffixes are sampled by content: every string of ``SPAN`` bytes
picks one anchor inside itself, the start of its ``GRAM``-byte piece with the
least hash.  Equal strings pick equal anchors, so comparing the text around
anchors finds every repeat.

1.  Hashes of the anchors' pieces are exchanged as sorted runs; only pieces that
    occur in several documents go on.
2.  Each task sorts the text around its remaining anchors, front-codes it (the
    length of the prefix shared with the string before, then the rest) and
    sends the runs to their merge.
3.  A loser tree merges the runs.  Each contender knows how long a prefix it
    shares with the last string written; contenders with different lengths are
    ordered by them alone, equal ones are compared from there on.
4.  Neighbours with the same piece are compared string by string, and the
    covered bytes go back to their documents.

A passage that very many documents share is sent once per run and bucket with
a list of the places where it stands.

Texts are shuffled once, compressed, and both joins by document read that one
shuffle.  They are left joins that take all columns of the same frame, since a
filter or a narrower selection in one would make Spark shuffle the texts again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.near_documents import mixed, powers
from coinledger.llm.tables import named, read, schema_of

SPAN, GRAM = 50, 25
STRETCH = 1 << 20  # bytes of a long text that are looked at together
TOGETHER = 1 << 15  # bytes of short texts that are looked at together
LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: position, first and last string that picks it, hash of its piece."""
    found = [_anchors(data[at:at + STRETCH + SPAN - 1], at)
             for at in range(0, max(1, len(data) - SPAN + 1), STRETCH)]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def with_anchors(texts: Iterator[bytes]) -> Iterator[tuple]:
    """Each text with its anchors; short texts are looked at together."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > TOGETHER:
            yield from _joined_anchors(held)
            held, size = [], 0
        if len(text) > TOGETHER:
            yield text, *anchors(np.frombuffer(text, np.uint8))
        else:
            held.append(text)
            size += len(text)
    if held:
        yield from _joined_anchors(held)


def _joined_anchors(texts: list[bytes]) -> Iterator[tuple]:
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    at, first, last, hashes = _anchors(np.frombuffer(b"".join(texts), np.uint8), 0, np.repeat(ends, sizes))
    bounds = np.searchsorted(first, [0, *ends]).tolist()
    for text, start, a, b in zip(texts, (ends - sizes).tolist(), bounds, bounds[1:], strict=False):
        yield text, at[a:b] - start, first[a:b] - start, last[a:b] - start, hashes[a:b]


def _anchors(data: np.ndarray, start: int, ends: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Anchors of one stretch; ``ends`` tells for each byte where its text ends, if there are several."""
    n = len(data)
    if n < SPAN:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    up, down = powers(2 * STRETCH)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1])
    # The position in the low half makes the first of equal hashes the least.
    least = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, SPAN - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    picked = (least & LOW).astype(np.int64)
    whole = np.arange(len(picked))  # strings that lie in one text
    if ends is not None:
        whole = whole[ends[:len(picked)] - whole >= SPAN]
        picked = picked[whole]
    changes = np.ones(len(picked) + 1, bool)
    changes[1:-1] = picked[1:] != picked[:-1]
    cuts = np.flatnonzero(changes) if len(picked) else np.zeros(1, np.int64)
    first, last, at = whole[cuts[:-1]], whole[cuts[1:] - 1], picked[cuts[:-1]]
    return at + start, first + start, last + start, hashes[at]


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The leading 48 bits of sorted hashes, byte by byte, which compresses well."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(6, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, 2:] = planes.T
    return whole.view("<u8").ravel()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, all their lowest bytes first, then the next ones, compressed."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def first_difference(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted front-coded runs of ``(shared prefix, string, value)`` with a loser tree.

    Yields the same triples in order; the prefix is shared with the string
    yielded before.  Known prefixes are never compared again.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads: list = [next(r, None) for r in runs] + [None] * (leaves - len(runs))
    shared = [0] * leaves  # prefix that a head shares with the last string written
    losers = [0] * leaves

    def winner(a: int, b: int) -> tuple[int, int]:
        """The smaller head and the other, which keeps the prefix that both share."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        common = first_difference(x, y, shared[a])
        if x[common:common + 1] <= y[common:common + 1]:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    def play(node: int) -> int:
        if node >= leaves:
            return node - leaves
        best, losers[node] = winner(play(2 * node), play(2 * node + 1))
        return best

    best = play(1)
    while heads[best] is not None:
        _, string, value = heads[best]
        yield shared[best], string, value
        heads[best] = next(runs[best], None)
        shared[best] = heads[best][0] if heads[best] else 0
        node = (best + leaves) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings of less than 256 bytes as shared prefix lengths, lengths and the rest."""
    shared = [0, *[first_difference(a, b, 0) for a, b in zip(strings, strings[1:], strict=False)]]
    rest = b"".join([s[k:] for s, k in zip(strings, shared, strict=True)])
    return bytes(shared), bytes(map(len, strings)), zstandard.compress(rest)


def read_run(shared: bytes, lengths: bytes, rest: bytes, counts: list[int],
             spots: Iterator) -> Iterator[tuple[int, bytes, list]]:
    """The strings of a front-coded run, each with as many of ``spots`` as it counts."""
    text, at, last = zstandard.decompress(rest), 0, b""
    for k, length, count in zip(shared, lengths, counts, strict=True):
        last = last[:k] + text[at:at + length - k]
        at += length - k
        yield k, last, list(islice(spots, count))


def around(text: bytes, at: int, first: int, last: int) -> bytes:
    """The strings that pick an anchor as one sort key: piece, lengths, what follows, what precedes."""
    return (text[at:at + GRAM] + bytes((last + SPAN - at, at - first))
            + text[at + GRAM:last + SPAN] + text[first:at])


def covered(group: list[tuple[bytes, int]]) -> Iterator[tuple[int, int, int, int]]:
    """What is repeated of several texts around one piece.

    ``group`` has each distinct text and the smallest id that it stands in.
    Yields the number of a text, the smallest id that has a stretch of it, and
    that stretch from the anchor.
    """
    least: dict[tuple[int, bytes], int] = {}
    strings = []
    for key, smallest in group:
        after, before = key[GRAM], key[GRAM + 1]
        text = key[len(key) - before:] + key[:GRAM] + key[GRAM + 2:len(key) - before]
        own = [(before - p, text[p:p + SPAN]) for p in range(before + after - SPAN + 1)]
        for s in own:
            if least.get(s, smallest) >= smallest:
                least[s] = smallest
        strings.append((before, own))
    for number, (before, own) in enumerate(strings):
        bounds, p = [least[s] for s in own], 0
        while p < len(bounds):  # neighbouring strings with one bound make one stretch
            end = p
            while end + 1 < len(bounds) and bounds[end + 1] == bounds[p]:
                end += 1
            yield number, bounds[p], p - before, end - before + SPAN
            p = end + 1


def whole_characters(data: bytes, start: int, end: int) -> bytes:
    """A stretch of UTF-8 text without the characters that its edges divide."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return data[start:end]


def document_starts(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where each document begins in sorted ids and marks."""
    return np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])])[:len(ids)])


def arrays(names: list[str], columns: list) -> pa.RecordBatch:
    return pa.record_batch(columns, names)


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, a text, as zstandard frames; null stays null."""
    press = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [None if text is None else press.compress(text.encode()) for text in batch.columns[-1].to_pylist()]
        yield arrays([*batch.schema.names[:-1], "packed"], [*batch.columns[:-1], pa.array(packed, pa.binary())])


def repeated_spans(docs: DataFrame, dealt: DataFrame) -> DataFrame:
    """Covered stretches of ``docs`` (``doc_id, mark, text``), a list for each document.

    A stretch is one number: its start in the upper 32 bits, its end in the lower.
    ``dealt`` has the same documents as ``doc, doc_id, mark, packed``.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    buckets = max(parts, total // 10_000_000)  # at most about 800,000 anchors each, and work for every task
    bucket_width = np.uint64((2**64 - 1) // buckets + 1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "hashes", "places", "ids", "marks"]
        ids, marks, hashes, owners, size = [], [], [], [], 0

        def run_rows() -> Iterator[pa.RecordBatch]:
            h, d = np.concatenate(hashes), np.repeat(np.arange(len(ids)), owners)
            h &= ~np.uint64(0xFFFF)
            order = np.lexsort((d, h))
            h, d = h[order], d[order]
            fresh = np.ones(len(h), bool)
            fresh[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
            h, d = h[fresh], d[fresh]
            start = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, int)
            several = np.repeat(np.diff(np.append(start, len(h))) > 1, np.diff(np.append(start, len(h))))
            id_list, mark_list = np.array(ids, "<i8"), np.array(marks, "<i4")
            # Pieces that several documents of this run share are known to be repeated.
            by_doc = np.argsort(d[several], kind="stable")
            own, own_h = d[several][by_doc], h[several][by_doc]
            for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1) if len(own) else []:
                k = own[part[0]]
                yield arrays(names, [pa.array([-1 - int(k)]), pa.array([own_h[part].astype("<u8").tobytes()]),
                                     pa.array([b""]), pa.array([id_list[k:k + 1].tobytes()]),
                                     pa.array([mark_list[k:k + 1].tobytes()])])
            h, d = h[start], d[start]
            ends = np.searchsorted(h // bucket_width, np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)):
                part = slice(ends[b], ends[b + 1])
                used, place = np.unique(d[part], return_inverse=True)
                yield arrays(names, [pa.array([int(b)]), pa.array([pack_hashes(h[part])]),
                                     pa.array([place.astype("<u2").tobytes()]),
                                     pa.array([id_list[used].tobytes()]), pa.array([mark_list[used].tobytes()])])

        for batch in batches:
            texts = with_anchors(text.as_py().encode() for text in batch.column(2))
            for doc_id, mark, (*_, found) in zip(batch.column(0), batch.column(1), texts, strict=True):
                ids.append(doc_id.as_py())
                marks.append(mark.as_py())
                hashes.append(found)
                owners.append(len(found))
                size += len(found)
                if size > 1_500_000 or len(ids) == 65_535:
                    yield from run_rows()
                    ids, marks, hashes, owners, size = [], [], [], [], 0
        if ids:
            yield from run_rows()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # repeated pieces of all buckets of this task: ids, marks and hashes

        def repeats(runs: list[tuple]) -> None:
            h = np.concatenate([r[0] for r in runs])
            order = np.argsort(h, kind="stable")
            same = h[order[1:]] == h[order[:-1]]
            hit = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            held.append(tuple(np.concatenate([r[k][r[1]] for r in runs])[hit] for k in (2, 3)) + (h[hit],))

        def by_part() -> Iterator[pa.RecordBatch]:
            ids, marks, h = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            parts_of = mixed(ids.astype(np.uint64)) % np.uint64(buckets)
            order = np.lexsort((h, marks, ids, parts_of))
            ids, marks, h, parts_of = ids[order], marks[order], h[order], parts_of[order]
            new = document_starts(ids, marks)
            edges = np.flatnonzero(np.concatenate([[True], parts_of[1:] != parts_of[:-1], [True]])[:len(h) + 1])
            for start, end in zip(edges, edges[1:], strict=False):
                docs_at = new[np.searchsorted(new, start):np.searchsorted(new, end)]
                yield arrays(["part", "ids", "marks", "counts", "hashes"], [
                    pa.array([int(parts_of[start])]), pa.array([ids[docs_at].astype("<i8").tobytes()]),
                    pa.array([marks[docs_at].astype("<i4").tobytes()]),
                    pa.array([pack_numbers(np.diff(np.append(docs_at, end)))]), pa.array([pack_hashes(h[start:end])])])

        last, runs, size = None, [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                bucket, hashes, places, ids, marks = (x.as_py() for x in row)
                before = len(held)
                id_list, mark_list = np.frombuffer(ids, "<i8"), np.frombuffer(marks, "<i4")
                if bucket < 0:
                    known = np.frombuffer(hashes, "<u8")
                    held.append((np.repeat(id_list, len(known)), np.repeat(mark_list, len(known)), known))
                else:
                    if bucket != last and runs:
                        repeats(runs)
                        runs = []
                    last = bucket
                    runs.append((unpack_hashes(hashes), np.frombuffer(places, "<u2"), id_list, mark_list))
                size += sum(len(h) for _, _, h in held[before:])
                if size > 1_000_000:
                    yield from by_part()
                    size = 0
        if runs:
            repeats(runs)
        if sum(len(h) for _, _, h in held):
            yield from by_part()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One sorted list of repeated pieces for each document of a part."""
        def lists() -> pa.RecordBatch:
            ids, marks, h = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((h, marks, ids))
            ids, marks, h = ids[order], marks[order], h[order]
            new = document_starts(ids, marks)
            bounds = (np.append(new, len(h)) * 8).astype("<i4")
            return arrays(["doc_id", "mark", "repeated"], [
                pa.array(ids[new], pa.int64()), pa.array(marks[new], pa.int32()),
                pa.Array.from_buffers(pa.binary(), len(new), [
                    None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(h.astype("<u8").tobytes())])])

        last, held = None, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                part, ids, marks, counts, hashes = (x.as_py() for x in row)
                if part != last and held:
                    yield lists()
                    held = []
                last, counts = part, unpack_numbers(counts)
                held.append((np.repeat(np.frombuffer(ids, "<i8"), counts),
                             np.repeat(np.frombuffer(marks, "<i4"), counts), unpack_hashes(hashes)))
        if held:
            yield lists()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "shared", "lengths", "rest", "counts", "ids", "marks", "docs", "places"]
        known: dict[bytes, list[int]] = {}  # document and place of each text in turn
        ids: list[int] = []
        marks: list[int] = []
        size = 0

        def run_rows() -> Iterator[pa.RecordBatch]:
            split: dict[int, list[bytes]] = {}
            for key in sorted(known):
                split.setdefault(zlib.crc32(key[:GRAM]) % buckets, []).append(key)
            for bucket, keys in split.items():
                spots = np.array(list(chain.from_iterable([known[k] for k in keys])), np.int64).reshape(-1, 2)
                used, docs_of = np.unique(spots[:, 0], return_inverse=True)
                counts = np.array([len(known[k]) // 2 for k in keys])
                yield arrays(names, [pa.array([bucket]), *[pa.array([x]) for x in front_code(keys)],
                                     pa.array([pack_numbers(counts)]), pa.array([np.array(ids, "<i8")[used].tobytes()]),
                                     pa.array([np.array(marks, "<i4")[used].tobytes()]),
                                     pa.array([pack_numbers(docs_of)]), pa.array([pack_numbers(spots[:, 1])])])

        for batch in batches:
            batch = batch.filter(batch.column(4).is_valid())
            texts = with_anchors(zstandard.decompress(packed.as_py()) for packed in batch.column(3))
            for doc_id, mark, repeated, (text, at, first, last, hashes) in zip(
                    batch.column(0), batch.column(1), batch.column(4), texts, strict=True):
                wanted, hashes = np.frombuffer(repeated.as_py(), "<u8"), hashes & ~np.uint64(0xFFFF)
                keep = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
                number = len(ids)
                ids.append(doc_id.as_py())
                marks.append(mark.as_py())
                for a, p, q in zip(at[keep].tolist(), first[keep].tolist(), last[keep].tolist(), strict=True):
                    known.setdefault(around(text, a, p, q), []).extend((number, a))
                size += int(keep.sum())
                if size > 500_000:
                    yield from run_rows()
                    for held in (known, ids, marks):
                        held.clear()
                    size = 0
        yield from run_rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "mark", "span"]

        def spans(runs: list) -> Iterator[pa.RecordBatch]:
            out: list[list[int]] = [[], [], []]
            group: list[tuple[bytes, list[tuple[int, int, int]]]] = []

            def add(spots: list[tuple[int, int, int]], bound: int, start: int, end: int) -> None:
                for doc_id, mark, place in spots:
                    if doc_id > bound:
                        for column, value in zip(out, (doc_id, mark, place + start << 32 | place + end), strict=True):
                            column.append(value)

            def close() -> None:
                if len(group) == 1:  # the texts agree as far as their strings reach
                    key, spots = group[0]
                    if len(spots) > 1:
                        add(spots, min(spots)[0], -key[GRAM + 1], key[GRAM])
                elif group:
                    for number, bound, start, end in covered([(key, min(spots)[0]) for key, spots in group]):
                        add(group[number][1], bound, start, end)

            def table() -> pa.RecordBatch:
                types = [pa.int64(), pa.int32(), pa.int64()]
                return arrays(names, [pa.array(c, t) for c, t in zip(out, types, strict=True)])

            for shared, key, spots in merge_runs(runs):
                if shared < GRAM:
                    close()
                    group = []
                    if len(out[0]) > 200_000:
                        yield table()
                        out = [[], [], []]
                if group and group[-1][0] == key:
                    group[-1][1].extend(spots)
                else:
                    group.append((key, spots))
            close()
            yield table()

        last, runs = None, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                bucket, shared, lengths, rest, counts, ids, marks, docs_of, places = (x.as_py() for x in row)
                if bucket != last and runs:
                    yield from spans(runs)
                    runs = []
                last = bucket
                own = unpack_numbers(docs_of)
                spots = zip(np.frombuffer(ids, "<i8")[own].tolist(), np.frombuffer(marks, "<i4")[own].tolist(),
                            unpack_numbers(places).tolist(), strict=True)
                runs.append(read_run(shared, lengths, rest, unpack_numbers(counts).tolist(), spots))
        if runs:
            yield from spans(runs)

    repeated = (docs.mapInArrow(sample, "bucket long, hashes binary, places binary, ids binary, marks binary")
                .repartition(parts, "bucket").sortWithinPartitions("bucket")
                .mapInArrow(compare, "part long, ids binary, marks binary, counts binary, hashes binary")
                .repartition(parts, "part").sortWithinPartitions("part")
                .mapInArrow(gather, "doc_id long, mark int, repeated binary"))
    return (dealt.join(repeated.hint("shuffle_hash"), ["doc_id", "mark"], "left")
            .mapInArrow(cut, "bucket long, shared binary, lengths binary, rest binary, counts binary, ids binary, "
                             "marks binary, docs binary, places binary")
            .repartition(parts, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(merge, "doc_id long, mark int, span long")
            .groupBy("doc_id", "mark").agg(F.collect_set("span").alias("found")))


def remove_repeats(docs: DataFrame, carry: list[str], divide: bool = True) -> DataFrame:
    """Every document without its repeated passages.

    ``docs`` needs ``doc_id, text``.  The result has one row per input row:
    ``doc`` (its columns ``carry`` as a struct), ``n_bytes``, ``spans`` (maximal
    removed runs, start and end in bytes), ``kept`` (the remaining bytes; a cut
    may fall inside a character, whose other bytes stay only with ``divide``) and
    ``missing`` (the text is null).
    Repeats are judged on the texts as given.  Null texts are empty.  Rows that
    share an id do not remove from each other, and rows without an id neither
    lose nor remove anything.
    """
    slim = docs.select(F.struct(*[named(c) for c in carry]).alias("doc"), docs["doc_id"].cast("long").alias("doc_id"),
                       F.hash("text").alias("mark"), "text")
    dealt = slim.mapInArrow(compressed, schema_of(slim, ["doc", "doc_id", "mark"], "packed binary"))
    found = repeated_spans(slim.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "mark", "text"), dealt)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, stretches in zip(batch.column(1), batch.column(2), strict=True):
                data, runs = zstandard.decompress(packed.as_py()) if packed.is_valid else b"", []
                for start, end in sorted(divmod(s, 1 << 32) for s in stretches.as_py() or []):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                edges = [0, *[x for r in runs for x in (r["start"], r["end"])], len(data)]
                sizes.append(len(data))
                spans.append(runs)
                kept.append(b"".join(data[a:b] if divide else whole_characters(data, a, b)
                                     for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield arrays(["doc", "n_bytes", "spans", "kept", "missing"],
                         [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)),
                          pa.array(kept, pa.binary()), batch.column(1).is_null()])

    return (dealt.join(found.hint("shuffle_hash"), ["doc_id", "mark"], "left").select("doc", "packed", "found")
            .mapInArrow(remove, schema_of(slim, ["doc"], "n_bytes long, spans array<struct<start: long, end: long>>, "
                                                         "kept binary, missing boolean")))


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document, and a digest of what is left."""
    return remove_repeats(read(spark, folder, "documents"), ["doc_id"]).select(
        "doc.doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
