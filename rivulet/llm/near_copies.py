"""Near copies: a Jaccard join of word n-gram sets by token combinations.

Two sets that overlap enough differ in few tokens. So the tokens are dealt, by
their hashes, into one combination more than that: at least one of them is then
the same in both sets. Each combination is a key, and only sets that share a key
are compared. A combination holds several tokens, and one that would hold a single token
is joined with others, so common words and quoted passages, which are dealt over
many combinations, make few keys that meet by chance.

Documents with equal sets are one node. Nodes are compared in
cells of bounded size, so that a large family of near copies costs a few block
comparisons instead of one row for each pair, and each block returns only the
links that are needed to connect its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import KEY_BITS, MOST_KEY_BITS, land, read_corpus, shared_rows, with_possible
from rivulet.llm.components import connect
from rivulet.session import ship_package

#: Sizes at which a set's tokens are dealt into more combinations. A set near the
#: next one is dealt both ways, as a linked set may be larger.
STEPS = np.unique(np.ceil(2.0 ** (np.arange(1, 160) / 4)).astype(np.int64))
#: Combinations in a part of a set, at most.
COMBINATIONS = 4
#: Ways to deal a part that are tried until all its keys hold two tokens.
DEALS = 16
#: Keys that a task holds before it passes them on, and bits of a key that name its packet.
HELD_KEYS, PACKET_BITS = 1 << 22, 12
#: Tokens in a cell, about.
CELL_TOKENS = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)
_DEALS = np.arange(1, DEALS + 1, dtype=np.uint64) * _MIX


class _WordHashes(dict):
    """Word -> 64-bit hash, computed at first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingles(text: str | None, width: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words. A shorter text is
    one run as a whole; one without words has none. ASCII case does not count."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = min(width, len(codes))
    total = np.full(len(codes) - runs + 1, runs, np.uint64)
    for k in range(runs):
        total = _mixed(total * _MIX + codes[k : len(codes) - runs + 1 + k])
    return np.unique(total)


def _node(tokens: np.ndarray) -> int | None:
    """The name of a set. Of ten billion different sets, about three share theirs."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _packed(tokens: np.ndarray) -> bytes:
    """The lower six bytes of each hash, which tell the tokens of a block apart."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    tokens = np.zeros((len(data) // 6, 8), np.uint8)
    tokens[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return tokens.view("<u8").ravel()


def _combinations(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set: hashes of its combinations. Linked sets that differ share one.

    The set is cut into parts, and linked sets differ in fewer tokens than there
    are combinations in at least one of them. What they share there must not be a
    combination of one token or none: a quoted passage or chance brings those to very
    many sets. Such a combination is joined with each one of another deal of its part,
    of which the linked sets share one too, and so on until it has two tokens. Parts
    with too few tokens for that, which are rare, have a key that says so.
    """
    size, keys = len(tokens), [np.empty(0, np.uint64)]
    if not size:
        return keys[0]
    mixed = _mixed(tokens * _MIX)
    low, weight = np.uint64((1 << 32) - 1), (mixed >> np.uint64(17)).astype(np.float64)
    first, last = np.searchsorted(STEPS, [size, size * 100 // percent], "right")
    for step in range(first, last + 1):
        apart = 2 * (int(STEPS[step]) - 1) * (100 - percent) // (100 + percent)  # tokens in one of two linked sets only, at most
        if not apart:
            continue
        each = min(COMBINATIONS, apart + 1)
        parts = apart // each + 1
        part = ((mixed & low) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        # Combinations that are not keys yet: their part, and the one token that they may have.
        rows, of, held = np.arange(size), np.arange(parts), np.zeros(parts)
        for deal in range(DEALS):
            dealt = _mixed(mixed[rows] + _DEALS[deal]) & low
            at = part[rows] * each + (dealt * np.uint64(each) >> np.uint64(32)).astype(np.int64)
            count = np.bincount(at, minlength=parts * each).reshape(parts, each)[of]
            added = np.bincount(at, weight[rows], parts * each).reshape(parts, each)[of]
            added[(count == 1) & (added == held[:, None])] = 0
            full = (count > 1) | (added > 0) & (held > 0)[:, None]
            added += held[:, None]
            keys.append(added[full].astype(np.uint64))
            of, held = np.broadcast_to(of[:, None], full.shape)[~full], added[~full]
            if not len(of):
                break
            once = np.unique(np.where(held > 0, held, of), return_index=True)[1]
            of, held = of[once], held[once]
            open_parts = np.zeros(parts, bool)
            open_parts[of] = True
            rows = rows[open_parts[part[rows]]]
            if not len(rows):
                break
        keys.append((np.where(held > 0, held, of + (step << 24))).astype(np.uint64))
    return _mixed(np.unique(np.concatenate(keys)) * _MIX)


def keys_met_twice(docs: DataFrame, text_col: str, width: int, percent: int) -> np.ndarray:
    """A bitmap, by the first bits of a key, that has all keys of two documents or more.

    Most keys are in one document only and need no row of their own. Here they travel
    in packets, at four bytes each. The bitmap has at most 2**28 bits; what passes it
    by chance is told apart later.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = _WordHashes(), [], 0

        def out() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            sizes = np.bincount((keys >> np.uint64(64 - PACKET_BITS)).astype(np.int64), minlength=1 << PACKET_BITS)
            ends = np.append(0, np.cumsum(sizes) * 4).astype(np.int32)
            data = (keys >> np.uint64(32 - PACKET_BITS)).astype("<u4")
            packets = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(sizes))), packets], ["packet", "keys"]).filter(pa.array(sizes > 0))

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(_combinations(shingles(text, width, hashes), percent))
                size += len(held[-1])
                if size >= HELD_KEYS:
                    yield out()
                    held, size = [], 0
        if size:
            yield out()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def out() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            twice = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(twice + (current << 32))], ["key"])

        for batch in batches:
            for packet, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if packet != current:
                    if held:
                        yield out()
                    current, held = packet, []
                held.append(np.frombuffer(keys, "<u4"))
        if held:
            yield out()

    packets = docs.select(text_col).mapInArrow(pack, "packet bigint, keys binary").repartition("packet").sortWithinPartitions("packet")
    twice = land(packets.mapInArrow(find, "key bigint"), "keys-met-twice")
    bits = min(MOST_KEY_BITS, KEY_BITS * max(1024, twice.count())).bit_length() - 1
    place = F.shiftright("key", 32 + PACKET_BITS - bits) + 1
    pages = (twice.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow())
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for page, data in zip(pages.column(0).to_pylist(), pages.column(1).to_pylist(), strict=True):
        bitmap[page - 1] = np.frombuffer(data, np.uint8)
    return bitmap.ravel()


def _listed(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Those of ``keys`` that are in the bitmap."""
    place = keys >> np.uint64(64 - (len(bitmap).bit_length() + 2))
    return keys[bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0]


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component, by links within the block."""
    sizes = np.array([len(s) for s in sets])
    tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(at, minlength=len(tokens)) > 1
    column = np.cumsum(shared) - 1
    row, at = row[shared[at]], column[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    wide = max(1, (1 << 22) // len(sets))
    for start in range(0, int(shared.sum()), wide):
        part = slice(*np.searchsorted(at, [start, start + wide]))
        block = np.zeros((len(sets), wide), np.float32)
        block[row[part], at[part] - start] = 1
        common += block @ block.T
    union = sizes[:, None] + sizes - common
    linked = 100 * common >= percent * union
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _tokens_by_cells(placed: DataFrame) -> DataFrame:
    """The cells that have a key in common, as rows (key, tokens, class, cell, nodes).

    A family shares many of its keys, so many keys are in just the same cells.
    They become one, and ``tokens`` says how many they are. ``nodes``, those of
    the cell that have the key, is 2 if there are more.
    """
    each = (placed.select("key", "class", "cell").repartition("key")
            .groupBy("key", "class", "cell").agg(F.least(F.count(F.lit(1)), F.lit(2)).alias("nodes")))
    lists = (each.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("class", "cell", "nodes"))).alias("cells"))
             .groupBy("cells").agg(F.count(F.lit(1)).alias("tokens")))
    return lists.select(F.xxhash64("cells").alias("key"), "tokens", F.inline("cells"))


def _blocks(sizes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``cell`` and ``block`` for all cells of ``pairs``.

    The members of a large family differ in their smallest keys, so the family
    is spread over many small cells that all meet. Each cell joins the one of its
    neighbours that meets most others, and what comes together there is dealt to
    as few blocks as its tokens need. A set is then sent once for each block that
    its own one meets, not for each cell.
    """
    ways = pairs.union(pairs.select("other", "cell")).union(pairs.select("cell", "cell")).union(pairs.select("other", "other")).distinct()
    met = ways.groupBy(F.col("cell").alias("other")).agg(F.count(F.lit(1)).alias("met"))
    hubs = ways.join(met, "other").groupBy("cell").agg(F.max(F.struct("met", "other")).alias("hub")).select("cell", "hub.other").join(sizes, "cell")
    splits = hubs.groupBy("other").agg(F.ceil(F.sum("size") / CELL_TOKENS).alias("splits"))
    return hubs.join(splits, "other").select("cell", F.xxhash64("other", F.pmod(F.xxhash64("cell"), F.col("splits"))).alias("block"))


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked if their sets of ``width``-word runs have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links reach. Texts that are null or have no words are
    linked with nothing, and have their own id. Repeated rows are linked like
    any equal texts; a null id counts only if all ids of a component are null.

    ``percent`` must be at least 67; below that, combinations would be single tokens.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    spark = docs.sparkSession
    ship_package(spark)
    bitmap = spark.sparkContext.broadcast(keys_met_twice(docs, text_col, width, percent))
    kind = docs.schema[id_col].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingles(text, width, hashes)
                sizes.append(len(tokens))
                nodes.append(_node(tokens))
                keys.append(_listed(_combinations(tokens, percent), bitmap.value).astype(np.int64))
            ends = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.empty(0, np.int64)])))], ["id", "n", "node", "keys"])

    rows = land(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(index, f"id {kind}, n bigint, node bigint, keys array<bigint>"), "indexed-sets")
    # Linked sets are of the same size class or of neighbouring ones.
    growth = 100.0 / min(percent, 99)
    size_class = F.floor(F.log(F.col("n")) / F.log(F.lit(growth)) + 1e-9).cast("smallint")
    keyed = rows.where("node is not null").select(F.explode("keys").alias("key"), "node", size_class.alias("class"))
    shared = land(keyed.repartition("key").sortWithinPartitions("key", "node")
                  .mapInArrow(shared_rows, "key bigint, node bigint, class smallint"), "shared-keys")

    # A node's cell is its smallest shared key and its class, split where many tokens meet.
    nodes = shared.groupBy("node", "class").agg(F.min("key").alias("anchor"))
    split = nodes.groupBy("anchor", "class").agg(
        F.ceil(F.count(F.lit(1)) * F.pow(F.lit(growth), F.col("class") + 1) / CELL_TOKENS).alias("splits"))
    cells = land(nodes.join(split, ["anchor", "class"]).select(
        "node", F.xxhash64("anchor", "class", F.pmod(F.xxhash64("node"), F.col("splits"))).alias("cell"),
        F.pow(F.lit(growth), F.col("class") + 1).alias("size")), "cells")
    met = land(_tokens_by_cells(shared.join(cells, "node")), "cells-by-keys")
    others = met.select("key", F.col("class").alias("other_class"), F.col("cell").alias("other"))
    pairs = (met.join(others, "key").where("(cell < other and abs(class - other_class) <= 1) or (cell = other and nodes > 1)")
             .select("cell", "other").distinct())
    pairs = land(pairs, "cell-pairs")
    blocks = land(_blocks(cells.groupBy("cell").agg(F.sum("size").alias("size")), pairs), "blocks")
    first, second = blocks.select("cell", F.col("block").alias("a")), blocks.select(F.col("cell").alias("other"), F.col("block").alias("b"))
    pairs = land(pairs.join(first, "cell").join(second, "other").select(F.least("a", "b").alias("cell"), F.greatest("a", "b").alias("other")).distinct(), "block-pairs")

    # The sets themselves are computed again, for one document of each node that is compared.
    # It knows the pairs of blocks that it is in, so that its set goes straight to each of them.
    sent = pairs.select(F.xxhash64("cell", "other").alias("pair"), F.explode(F.array_distinct(F.array("cell", "other"))).alias("block"))
    compared = cells.join(blocks, "cell").select("node", "block").join(sent, "block").groupBy("node").agg(F.collect_list("pair").alias("pairs"))
    chosen = land(rows.where("node is not null").groupBy("node").agg(F.min("id").alias("__id")).join(compared, "node"), "compared-documents")
    texts = with_possible(docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("text")), "__doc", chosen.select("__id")).where("__possible")
    texts = texts.join(chosen, F.col("__doc").eqNullSafe(F.col("__id"))).select("pairs", "node", "text")

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingles(t, width, hashes) for t in batch.column(2).to_pylist()]
            # Rows that share an id with the chosen one but have another text drop out here.
            own = [_node(s) == n for s, n in zip(sets, batch.column(1).to_pylist(), strict=True)]
            kept = batch.filter(pa.array(own, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array([_packed(s) for s, o in zip(sets, own, strict=True) if o], pa.binary())],
                                             ["pairs", "node", "tokens"])

    members = texts.mapInArrow(tokens_of, "pairs array<bigint>, node bigint, tokens binary").select(F.explode("pairs").alias("pair"), "node", "tokens")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[int, np.ndarray] = {}
        current, found = None, []

        def close() -> None:
            if len(block) > 1:
                names = list(block)
                label = _links(list(block.values()), percent)
                found.extend((names[i], names[k]) for i, k in enumerate(label) if i != k)
            block.clear()

        for batch in batches:
            for pair, node, tokens in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if pair != current:
                    close()
                    current = pair
                block[node] = _unpacked(tokens)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
                found = []
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    edges = members.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a bigint, b bigint")
    roots = connect(edges)
    placed = rows.select("id", "n", "node").join(roots.withColumnRenamed("node", "__node"), F.col("node") == F.col("__node"), "left")
    placed = placed.select("id", "n", F.coalesce("root", "node").alias("root"))
    least = placed.where("root is not null").groupBy(F.col("root").alias("__root")).agg(F.min("id").alias("least"))
    return (placed.join(least, F.col("root") == F.col("__root"), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word runs are 90 percent alike."""
    return link_near_copies(read_corpus(spark, data_dir, "documents"), width=3, percent=90)
