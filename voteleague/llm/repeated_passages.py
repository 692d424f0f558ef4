"""Removing passages that occur more than once in a corpus.

Sorting every suffix of a large corpus would move many times its size. Only a
few suffixes matter, though: from each window of ``length`` bytes the block
with the smallest hash is its anchor, so equal windows have equal anchors, and
about one byte in a hundred is an anchor. Windows around anchors that occur
once are unique. Where neighbouring windows share an anchor and the whole
stretch they cover recurs, all of them repeat. The rest, stretches that recur
in part, are settled by a suffix sort of their anchors: polynomial prefix
hashes and binary search give the common extension of two suffixes in
logarithmic time, a merge sort orders them, and the extensions between
suffixes of one anchor, confirmed by a second hash, are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.llm.frames import free_name, stored
from voteleague.llm.textbytes import BYTE_VALUES, PrefixHash, mix, text_chunks

CHECK_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
# An anchor with more different surroundings than this is not compared in one task.
SORTED_TOGETHER = 200
# Its windows are compared in groups of so many neighbours, ever fewer.
GROUP_SIZES = (64, 16, 4, 1)
# The 8-byte arrays over texts cover about this many bytes at a time.
TASK_BYTES = 1 << 20
_POSITION = np.uint64(2**31 - 1)


def _block(length: int) -> int:
    return max(1, length // 3)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values, from running minima of blocks."""
    n = len(values) - size + 1
    top = np.full(-len(values) % size, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks = np.concatenate([values, top]).reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: text, start, number, anchor, key, stretch.

    ``key`` hashes the anchor's block and ``stretch`` all bytes that the run
    covers; start and anchor count from the beginning of the text.
    """
    block, n_starts = _block(length), len(data) - length + 1
    names = ["text", "start", "number", "anchor", "key", "stretch"]
    if n_starts < 1:
        return {c: np.zeros(0, dtype=np.int64) for c in names}
    hashes = PrefixHash(BYTE_VALUES[data])
    at = np.arange(len(data) - block + 1)
    blocks = hashes.of(at, at + block)
    # Position in the low bits: of equal hashes the first wins, and is read off.
    anchors = (_sliding_min((blocks & ~_POSITION) | at.astype(np.uint64), length - block + 1)
               & _POSITION).astype(np.int64)
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)[:n_starts]
    inside = np.arange(n_starts) + length <= offsets[text + 1]
    change = np.ones(n_starts + 1, dtype=bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change[:-1] & inside)
    last = np.flatnonzero(change[1:] & inside)
    text, anchor = text[first], anchors[first]
    return dict(zip(names, [text, first - offsets[text], last - first + 1, anchor - offsets[text],
                            blocks[anchor].view(np.int64),
                            hashes.of(first, last + length).view(np.int64)], strict=True))


class Suffixes:
    """Suffixes of pieces of text, one per piece, compared through prefix hashes.

    Piece i is bytes offsets[i]..offsets[i+1] and its suffix starts at anchors[i].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray):
        self.data, self.anchors = np.append(data, np.uint8(0)), anchors
        self.before, self.after = anchors - offsets[:-1], offsets[1:] - anchors
        self.hashes = PrefixHash(BYTE_VALUES[data])
        self.check = PrefixHash(CHECK_VALUES[data])

    def _longest(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """Longest common extension of suffixes a and b up to ``most``, by binary search."""
        x, y, low, high = self.anchors[a], self.anchors[b], np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) >> 1
            if back:
                same = self.hashes.of(x - middle, x) == self.hashes.of(y - middle, y)
            else:
                same = self.hashes.of(x, x + middle) == self.hashes.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._longest(a, b, np.minimum(self.after[a], self.after[b]), back=False)

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._longest(a, b, np.minimum(self.before[a], self.before[b]), back=True)

    def order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative where suffix a sorts before b, 0 where they are equal."""
        common = self.ahead(a, b)
        x = np.where(common < self.after[a], self.data[self.anchors[a] + common].astype(int), -1)
        y = np.where(common < self.after[b], self.data[self.anchors[b] + common].astype(int), -1)
        return x - y

    def sort_within(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Merge sort of all suffixes within groups; i belongs to first[i]..end[i]-1.

        All groups and all pairs of runs merge at once: an element moves by the
        number of elements of the other run that belong before it.
        """
        places = np.arange(len(self.anchors))
        order, width = places.copy(), 1
        while len(order) and width < (end - first).max():
            run = (places - first) // width
            left = run % 2 == 0
            low = first + np.where(left, run + 1, run - 1) * width
            low, start = np.minimum(low, end), np.minimum(low, end)
            high = np.minimum(low + width, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                sign = self.order(order[middle], order[open_])
                ahead = np.where(left[open_], sign < 0, sign <= 0)
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            moved = np.where(left, places + low - start, places - width + low - start)
            merged = np.empty_like(order)
            merged[moved] = order
            order, width = merged, 2 * width
        return order

    def repeats(self, keys: np.ndarray, wanted: np.ndarray, length: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(suffix, bytes before, bytes after) of stretches shared with another suffix.

        Only suffixes with equal ``keys``, which must be sorted, are compared,
        only stretches of ``length`` bytes or more count, and only those of
        ``wanted`` suffixes are returned.
        """
        first, end = np.searchsorted(keys, keys), np.searchsorted(keys, keys, side="right")
        order = self.sort_within(first, end)
        next_ = np.append(self.ahead(order[:-1], order[1:]), 0)  # with the following suffix
        found = []
        for way in (1, -1):
            at = np.flatnonzero(wanted[order])
            shared, step = np.full(len(at), np.iinfo(np.int64).max), 0
            while len(at):
                step += 1
                other = at + way * step
                near = (other >= first[at]) & (other < end[at])
                at, other, shared = at[near], other[near], shared[near]
                # What a suffix shares with one further off is the least on the way there.
                shared = np.minimum(shared, next_[other - 1 if way == 1 else other])
                a, b = order[at], order[other]
                behind = self.behind(a, b)
                x, y = self.anchors[a], self.anchors[b]
                hit = ((behind + shared >= length)
                       & (self.check.of(x - behind, x + shared) == self.check.of(y - behind, y + shared)))
                found.append((a[hit], behind[hit], shared[hit]))
                whole = hit & (behind == self.before[a]) & (shared == self.after[a])
                at, shared = at[~whole], shared[~whole]
        if not found:
            found = [(np.zeros(0, dtype=np.int64),) * 3]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _parts_by_key(keys: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows sorted by key into parts of about TASK_BYTES that never split a key."""
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    total = np.cumsum(sizes)[ends - 1]
    first, done, i = 0, 0, 0
    while i < len(ends):
        i = max(i + 1, int(np.searchsorted(total, done + TASK_BYTES, side="right")))
        yield first, int(ends[i - 1])
        first, done = int(ends[i - 1]), total[i - 1]


SPANS_TYPE = "r1 bigint, r2 bigint, low bigint, high bigint"
SPANS = ["r1", "r2", "low", "high"]


def _sorted_repeats(length: int):
    """Task function: settle partly recurring stretches, which arrive sorted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
            sizes = pc.binary_length(table["bytes"]).to_numpy().astype(np.int64)
            for first, end in _parts_by_key(table["key"].to_numpy(), sizes):
                yield settle_part(table.slice(first, end - first))

        def settle_part(table: pa.Table) -> pa.RecordBatch:
            data, offsets = _binary_parts(table["bytes"].combine_chunks())
            get = {c: table[c].to_numpy() for c in ("r1", "r2", "start", "anchor", "key", "copies")}
            suffixes = Suffixes(data, offsets, offsets[:-1] + get["anchor"] - get["start"])
            i, before, after = suffixes.repeats(get["key"], get["copies"] == 1, length)
            anchor = get["anchor"][i]
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (get["r1"][i], get["r2"][i], anchor - before, anchor + after)], SPANS)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last key may go on in the next batch.
            keys = batch.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (waiting and waiting[-1].column("key")[-1].as_py() != keys[0]):
                yield from settle(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from settle(pa.Table.from_batches(waiting))

    return run


def _packed(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add r1, r2 (what names a text in joins) to ``docs`` and compress the text into ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_pack((t.as_py() or "").encode()) for t in batch.column(text)]
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(packed, pa.binary())],
                                             [*rest.schema.names, name])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{kept}, `{name}` binary")


def _pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], size, codec="zstd", asbytes=True) if size else b""


def _named(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(r1, r2, text): two hashes name a row; rows alike in id and text share them."""
    return docs.select(F.xxhash64(id_column, text).alias("r1"),
                       F.xxhash64(F.lit(1), text).alias("r2"), F.col(text).alias("text"))


def repeated_spans(docs: DataFrame, length: int, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Byte ranges (r1, r2, low, high) covered by ``length``-byte strings that recur.

    Ranges may overlap. r1 and r2 name the row, see :func:`_named`.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text"), TASK_BYTES):
                found = anchored_stretches(data, offsets, length)
                rows = pa.array(found.pop("text"))
                names = [batch.column(c).slice(first, end - first).take(rows) for c in ("r1", "r2")]
                yield pa.RecordBatch.from_arrays([*names, *map(pa.array, found.values())],
                                                 ["r1", "r2", *found])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = pc.list_parent_indices(batch.column("places"))
            found = pa.RecordBatch.from_struct_array(batch.column("places").flatten())
            low = found.column("start").to_numpy()
            high = low + found.column("number").to_numpy() - 1 + length
            names = [batch.column(c).take(doc) for c in ("r1", "r2")]
            kept = ["start", "anchor", "key", "copies", "kinds"]
            whole = pa.RecordBatch.from_arrays([*names, *(found.column(c) for c in kept)], ["r1", "r2", *kept])
            pieces, size, first, opened, data = [], 0, 0, None, b""
            for i, (d, a, b) in enumerate(zip(doc.to_pylist(), low.tolist(), high.tolist(), strict=True), 1):
                if d != opened:
                    opened, data = d, _unpack(batch.column("packed")[d].as_py())
                pieces.append(data[a:b])
                size += b - a
                if size >= TASK_BYTES or i == len(doc):
                    part = whole.slice(first, i - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pieces, pa.binary())],
                                                     [*part.schema.names, "bytes"])
                    pieces, size, first = [], 0, i

    named = _named(docs, id_column, text)
    runs = stored(named.mapInArrow(stretches, "r1 bigint, r2 bigint, start bigint, number bigint, "
                                              "anchor bigint, key bigint, stretch bigint"), "stretches")
    marked = stored(_recurring(runs), "marked")
    whole = _covered(marked, length)
    # One of equal stretches stands for all when others are compared with it.
    place = F.struct("start", "number", "anchor", "key", "copies", "kinds")
    partial = marked.where("kinds > 1")
    chosen = (partial.where("copies = 1").select("r1", "r2", place.alias("place")).unionByName(
        partial.where("copies > 1").groupBy("key", "stretch")
        .agg(F.min(F.struct("r1", "r2", place.alias("place"))).alias("one")).select("one.*")))
    places = chosen.groupBy("r1", "r2").agg(F.collect_set("place").alias("places"))
    around = stored(_packed(named, "text", "packed").join(places, ["r1", "r2"]).mapInArrow(
        surroundings, "r1 bigint, r2 bigint, start bigint, anchor bigint, key bigint, "
                      "copies bigint, kinds bigint, bytes binary"), "surroundings")
    few = (around.where(F.col("kinds") <= SORTED_TOGETHER).repartition("key")
           .sortWithinPartitions("key").mapInArrow(_sorted_repeats(length), SPANS_TYPE))
    return whole.unionByName(few).unionByName(
        _narrowed(around.where(F.col("kinds") > SORTED_TOGETHER), length))


def _recurring(runs: DataFrame) -> DataFrame:
    """Runs whose key recurs, with how often their stretch does and how many stretches the key has."""
    kinds = runs.groupBy("key", "stretch").agg(F.count(F.lit(1)).alias("copies"))
    keys = (kinds.groupBy("key").agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("kinds"))
            .where("all > 1").drop("all"))
    return runs.join(stored(kinds.join(keys, "key"), "recurring"), ["key", "stretch"])


def _covered(marked: DataFrame, length: int) -> DataFrame:
    """The bytes of runs that recur as a whole."""
    return marked.where("copies > 1").select(
        "r1", "r2", F.col("start").alias("low"),
        (F.col("start") + F.col("number") - 1 + length).alias("high"))


def _narrowed(around: DataFrame, length: int) -> DataFrame:
    """Repeats around anchors with very many different surroundings.

    Such an anchor lies near the edge of a passage that many texts share. Its
    windows are compared in groups of neighbours: a group whose common bytes
    are unique has no repeats, one that recurs as a whole is all repeats, and
    only groups across the edge are split further. Each step keeps a few rows
    per text and compares them by counting hashes.
    """
    def split(size: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["r1", "r2", "start", "number", "anchor", "key", "stretch", "bytes"]
            for batch in batches:
                if not len(batch):
                    continue
                data, offsets = _binary_parts(batch.column("bytes"))
                start, anchor = batch.column("start").to_numpy(), batch.column("anchor").to_numpy()
                far = anchor - start  # of the first window from the anchor; the last is nearest
                near = far - (np.diff(offsets) - length)
                groups = far // size - near // size + 1
                row = np.repeat(np.arange(len(batch)), groups)
                group = (far // size)[row] - (np.arange(len(row)) - np.repeat(np.cumsum(groups) - groups, groups))
                top = np.minimum(far[row], group * size + size - 1)
                low = np.maximum(near[row], group * size)
                at = offsets[row] + far[row]  # the anchor's place in data
                first, end = at - top, at - low + length
                common = PrefixHash(BYTE_VALUES[data]).of(
                    at - group * size, at - (group * size + size - 1) + length)
                whole = PrefixHash(CHECK_VALUES[data]).of(first, end)
                # Equal windows lie equally far from the anchor, so in the same group.
                key = mix(common + group.astype(np.uint64))
                stretch = mix(whole + top.astype(np.uint64)) + low.astype(np.uint64)
                pieces = [data[a:b].tobytes() for a, b in zip(first, end, strict=True)]
                refs = [batch.column(c).take(pa.array(row)) for c in ("r1", "r2")]
                numbers = (anchor[row] - top, top - low + 1, anchor[row], key.view(np.int64),
                           stretch.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*refs, *map(pa.array, numbers), pa.array(pieces, pa.binary())], names)

        return run

    found = around.select("r1", "r2", F.col("start").alias("low"), F.col("start").alias("high")).limit(0)
    for size in (s for s in GROUP_SIZES if s <= length):
        if around.isEmpty():
            break
        groups = stored(around.mapInArrow(split(size), "r1 bigint, r2 bigint, start bigint, number bigint, "
                                          "anchor bigint, key bigint, stretch bigint, bytes binary"), "groups")
        marked = stored(_recurring(groups), "marked-groups")
        found = found.unionByName(_covered(marked, length))
        around = marked.where("kinds > 1").dropDuplicates(["key", "stretch"])
    return found


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def _with_spans(docs: DataFrame, length: int, id_column: str, text: str, names: list[str]) -> DataFrame:
    """``docs`` with its text compressed, and the text's repeated spans; names: r1, r2, packed, spans."""
    r1, r2, packed, spans = names
    found = (repeated_spans(docs, length, id_column, text).groupBy("r1", "r2")
             .agg(F.collect_set(F.struct("low", "high")).alias(spans))
             .withColumnsRenamed({"r1": r1, "r2": r2}))
    keyed = docs.withColumns({r1: F.xxhash64(id_column, text), r2: F.xxhash64(F.lit(1), text)})
    return _packed(keyed, text, packed).join(found, [r1, r2], "left")


def _kept(packed: bytes, spans: list[dict]) -> tuple[bytes, int, list[tuple[int, int]]]:
    data, cuts = _unpack(packed), _merged(spans)
    ends = [0, *(high for _, high in cuts)]
    starts = [*(low for low, _ in cuts), len(data)]
    return b"".join(data[a:b] for a, b in zip(ends, starts, strict=True)), len(data), cuts


def removal_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing repeated passages leaves of each row of (doc_id, text).

    A byte goes if it lies in a ``length``-byte string that starts anywhere
    else too, in the same text or another. Every occurrence goes, the first
    included. Returns doc_id, n_bytes, n_removed, n_spans (longest removed
    runs) and kept_sha256 of the remaining bytes. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, spans in zip(batch.column("packed"), batch.column("spans"), strict=True):
                left, size, cuts = _kept(packed.as_py(), spans.as_py())
                rows.append((size, size - len(left), len(cuts), sha256(left).hexdigest()))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return (_with_spans(rows, length, "doc_id", "text", ["r1", "r2", "packed", "spans"])
            .select("doc_id", "packed", "spans")
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                             "kept_sha256 string"))


def without_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; other columns stay.

    A character that a cut would split goes with it. Rows whose text is cut
    away entirely go; rows that had no text before stay as they are, with
    a null text made empty.
    """
    names = [free_name(docs, n) for n in ("r1", "r2", "packed", "spans")]
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for packed, spans in zip(batch.column(names[2]), batch.column(names[3]), strict=True):
                left, size, _ = _kept(packed.as_py(), spans.as_py())
                texts.append(left.decode("utf-8", errors="ignore"))
                keep.append(not size or bool(texts[-1].strip()))
            new = pa.array(texts, pa.string())
            rows = [new if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(rows, columns).filter(pa.array(keep, pa.bool_()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return _with_spans(docs, length, id_column, text, names).mapInArrow(run, schema)
