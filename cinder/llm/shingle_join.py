"""Near-duplicate classes of documents by an exact Jaccard join on word shingles.

Two documents link when their sets of word n-grams have a Jaccard similarity of at least ``percent`` / 100; a class
is everything reachable by links. Candidates come from partition-and-enumerate signatures, which miss no pair:

1. Set sizes are cut into bands so that two similar sets lie in the same or in neighbouring bands. In a band whose
   largest size is r, similar sets differ in at most ``k = 2 r (100 - percent) / (100 + percent)`` elements.
2. The hashed shingle domain is cut into more than k / 2 parts, so some part holds at most one of the k differences.
   Each part is cut into three pieces, and each choice of two pieces gives a signature: a hash of the set's elements
   in them. One difference spoils one piece, so the two other pieces agree and the sets share that signature.

Sets with a common signature meet in blocks of bounded size. First only their sizes and parity sketches do, whose distance
never exceeds the true one; texts are fetched for sets that still may have a partner, and exact counts decide. Tasks return spanning links, never all pairs of a
group. Exact copies of a set are one node throughout, so they cost one comparison however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.common import components, materialise, read

#: Parts are cut into PIECES, of which one may hold a difference.
PIECES = 3
#: Parts beyond the least number, and one more for so many parts: sets then need not meet on their emptiest pieces.
SPARE, SPARE_EVERY = 3, 3
SKETCH_BITS = 2048
#: Sets and shingles that one side of a block comparison holds on average.
BLOCK_SETS = 2000
BLOCK_SHINGLES = 1_000_000
#: Signatures that a task gathers before it hands them on.
SIGNED_ROWS = 200_000

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed 64-bit scrambling of each value."""
    for factor in _MIX:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-word shingles of a text, A-Z lower-cased.

    A text of fewer words has one shingle, the whole sequence; NULL or blank text has none. Hashes come from Python's
    string hash, whose seed Spark fixes for all workers.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = mix(np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64))
    width = min(n, len(words))
    total = h[:len(h) - width + 1].copy()
    for i in range(1, width):
        total = total * _STEP + h[i:len(h) - width + 1 + i]
    return np.unique(mix(total + np.uint64(width)))


def node_of(s: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a whole set."""
    return int(mix(np.array([s.sum(dtype=np.uint64) + _STEP * np.uint64(len(s))])).view(np.int64)[0])


class Bands:
    """Bands of set sizes for one similarity, and the number of differences each allows."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [0]

    def of(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, (self.tops[-1] + 1) * 100 // self.percent))
        return int(np.searchsorted(self.tops, size))

    def differences(self, band: int) -> int:
        while len(self.tops) <= band:
            self.of(self.tops[-1] + 1)
        return 2 * self.tops[band] * (100 - self.percent) // (100 + self.percent)


def signatures(s: np.ndarray, bands: Bands) -> np.ndarray:
    """All signatures of a set, for its own size band and the next one."""
    out = []
    band = bands.of(len(s))
    for b in (band, band + 1):
        k = bands.differences(b)
        if k == 0:
            out.append(mix(s.sum(dtype=np.uint64, keepdims=True) + np.array([b], dtype=np.uint64) * _STEP))
            continue
        least = k // 2 + 1
        spare = SPARE + least // SPARE_EVERY
        parts = least + spare
        # The set is sorted by hash, so equal ranges of the hash domain are runs of it.
        piece = ((s >> np.uint64(32)) * np.uint64(parts * PIECES) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(piece, np.arange(parts * PIECES + 1))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(s ^ _STEP), dtype=np.uint64)])
        held = np.diff(ends).reshape(parts, PIECES)
        value = np.diff(sums[ends]).reshape(parts, PIECES)
        made, weights = [], []
        for c, pick in enumerate(combinations(range(PIECES), PIECES - 1)):
            chosen = value[:, pick[0]] * _MIX[0]
            for p in pick[1:]:
                chosen = (chosen ^ value[:, p]) * _MIX[1]
            where = np.arange(parts, dtype=np.uint64) * np.uint64(8) + np.uint64(c)
            made.append(mix(chosen + where * _STEP + np.array([b], dtype=np.uint64) * _MIX[0]))
            weights.append(held[:, pick].sum(axis=1))
        # Similar sets agree on some choice in more than ``spare`` parts. Each set may leave out choices lighter than a
        # bound that at most ``spare`` of its parts fall below: the set with the higher bound still has an agreeing
        # choice that reaches it, and so the other set has it too. Light choices make unlike sets meet by chance.
        weight = np.stack(weights)
        bound = np.partition(weight.min(axis=0), spare)[spare]
        out.append(np.stack(made)[weight >= bound])
    return np.concatenate(out)


def _sets(n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_shingles, node, sketch) per document; no node for an empty set."""
    for batch in batches:
        sets = [shingle_set(text.as_py(), n) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()),
             pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([_sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["id", "n_shingles", "node", "sketch"])


def _sign(n: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, node) for every signature of every set; of copies in a task, only the first is signed."""
    bands, seen, found, held = Bands(percent), set(), [], 0

    def batch_of(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([made for _, made in rows]).view(np.int64)),
             pa.array(np.repeat([node for node, _ in rows], [len(made) for _, made in rows]))], ["signature", "node"])

    for batch in batches:
        for text in batch.column(1):
            s = shingle_set(text.as_py(), n)
            if not len(s) or (node := node_of(s)) in seen:
                continue
            seen.add(node)
            found.append((node, signatures(s, bands)))
            held += len(found[-1][1])
            if held >= SIGNED_ROWS:
                yield batch_of(found)
                found, held = [], 0
    if found:
        yield batch_of(found)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (signature, node): (group, node), the group being the signature's first node."""
    last = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        sig, node = (np.asarray(batch.column(i)) for i in (0, 1))
        new = np.concatenate([[sig[0] != last], sig[1:] != sig[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(sig)), -1))
        group = np.where(start >= 0, node[start], first if first is not None else 0)
        last, first = sig[-1], group[-1]
        pairs = np.unique(np.stack([group, node], axis=1)[group != node], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["group", "node"])


def _sketch(s: np.ndarray) -> np.ndarray:
    odd = np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _near(sketch: np.ndarray, size: np.ndarray, i: int, others: slice, percent: int) -> np.ndarray:
    """Which of the other sets the sketches can't tell apart from set ``i``."""
    apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= (size[others] + size[i]) * (100 - percent)


def _border(sides: list[int]) -> int:
    """Where the second of two blocks begins, 0 for a single one.

    Within one block every pair is compared, between two blocks only pairs across them.
    """
    return sides.count(sides[0]) if sides and sides[0] != sides[-1] else 0


def _candidates(percent: int, table: pa.Table) -> pa.Table:
    """The rows of two blocks whose sketches leave them a possible partner."""
    table = table.sort_by("side")
    size, rows = table["n_shingles"].to_numpy(), table.num_rows
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(rows, -1)
    border, kept = _border(table["side"].to_pylist()), np.zeros(rows, dtype=bool)
    for i in range(border or rows):
        others = slice(border or i + 1, rows)
        near = _near(sketch, size, i, others, percent)
        kept[others] |= near
        kept[i] |= near.any()
    return table.drop_columns(["sketch", "n_shingles"]).filter(pa.array(kept))


def _link(n: int, percent: int, table: pa.Table) -> pa.Table:
    """(a, b): links that connect every similar pair of the two blocks in ``table``, directly or through others."""
    rows, have = [], set()
    for node, side, text in zip(*(table.column(c).to_pylist() for c in ("node", "side", "text"))):
        s = shingle_set(text, n)
        # An id that comes with several texts brings them all here; only the text of this node counts.
        if node not in have and len(s) and node_of(s) == node:
            have.add(node)
            rows.append((side, node, s))
    rows.sort(key=lambda r: r[:2])
    sides, nodes, sets = ([r[i] for r in rows] for i in range(3))
    border = _border(sides)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    sketch = np.stack([_sketch(s) for s in sets]) if rows else np.empty((0, SKETCH_BITS // 64), dtype=np.uint64)
    label, links = np.arange(len(rows)), []
    for i in range(border or len(rows)):
        others = slice(border or i + 1, len(rows))
        may = _near(sketch, size, i, others, percent) & (label[others] != label[i])
        for j in np.flatnonzero(may) + others.start:
            if label[j] == label[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (size[i] + size[j] - common):
                label[label == label[j]] = label[i]
                links.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``: set size and the smallest id of its class.

    NULL, empty and blank texts have no shingles and form classes of their own, as does a text without a partner.
    Repeated rows come back as often as they are given. Other columns are ignored. ``percent`` lies below 100.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = materialise(source.mapInArrow(lambda b: _sets(words, b), "id BIGINT, n_shingles BIGINT, node BIGINT, sketch BINARY"))
    nodes = sets.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))

    # Signatures take more room than the texts, so they go straight into the shuffle and aren't kept.
    met = materialise(source.mapInArrow(lambda b: _sign(words, percent, b), "signature BIGINT, node BIGINT")
                      .repartition("signature").sortWithinPartitions("signature", "node")
                      .mapInArrow(_meet, "`group` BIGINT, node BIGINT").distinct())
    members = materialise(met.unionByName(met.select("group", F.col("group").alias("node")).distinct())
                          .join(nodes.drop("sketch"), "node"))
    blocks = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = members.join(nodes.select("node", "sketch"), "node").join(blocks, "group").select(
        "group", "node", "id", "n_shingles", "sketch", own.alias("side"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = placed.select("group", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"),
                          "side", "node", "id", "n_shingles", "sketch")
    near = materialise(dealt.groupBy("group", "lo", "hi").applyInArrow(
        lambda t: _candidates(percent, t), "`group` BIGINT, lo BIGINT, hi BIGINT, side BIGINT, node BIGINT, id BIGINT"))
    dealt = near.join(source, "id").select("group", "lo", "hi", "side", "node", "text")
    links = materialise(dealt.groupBy("group", "lo", "hi").applyInArrow(
        lambda t: _link(words, percent, t), "a BIGINT, b BIGINT"))

    joined = components(links).join(nodes, "node").select("node", "component", "id")
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = joined.join(smallest, "component").select("node", "component_id")
    label = nodes.join(linked, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    return sets.join(label, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, 90% similarity."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"), words=3, percent=90)
