"""The trie of shared beginnings of conversations, and what sharing them saves.

A conversation becomes a path: a fixed number of bytes for each turn, so equal
beginnings are equal bytes. Sorted paths visit the trie depth first; ranges of
them are shards. A shard writes its part of the trie as balanced parentheses:
one opens where a turn's node begins and closes after its last descendant.
Matching parentheses give subtrees, pairs of neighbours give leaves, and running
sums over the nodes give counts and savings. Nodes that reach over the edge of a
shard, its spine, are added up between shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchgram.llm.text import or_empty
from searchgram.session import work_dir

# Bytes for a turn in a path: the hash of its role and text, and the length of the text.
TURN = 24
# Most bytes of paths in a shard, on average, and parentheses in a block.
SHARD = 32_000_000
BLOCK = 64
# Conversation numbers in one piece of the list of a node that spans shards.
PIECE = 10_000

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
# Besides, for nodes of a spine: their key and that of their parent, and conversations that end there from number ``part`` on.
SHARD_NODE = f"{NODE}, key binary, parent_key binary, part long, ends string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id, path for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are in order of ``turn``, null first; those of equal number are in
    order of their role, then of a hash of their text. A null role or text is
    empty. Rows without a conv_id are left out.
    """
    role, text = or_empty(F.col("role")), or_empty(F.col("text")).cast("binary")
    key = F.concat(F.md5(F.concat(F.md5(role.cast("binary")).cast("binary"), text)), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    return (turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), key.alias("key")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path")))


def first_turns(path: Column, n: Column) -> Column:
    """The path of a conversation's first ``n`` turns, or of all if it has fewer."""
    return F.substring(path, F.lit(1), n * TURN)


def later_turns(path: Column, n: Column) -> Column:
    """The path of a conversation without its first ``n`` turns."""
    return F.substring(path, n * TURN + 1, F.octet_length(path))


def match(opens: np.ndarray) -> np.ndarray:
    """The place of the closing parenthesis for each opening one (``opens`` is true where one opens).

    Each parenthesis has an excess: those open after it. The match is the next
    place with an excess below that of the opening one. A tree of minima over
    blocks of places finds the block, for all parentheses at once.
    """
    excess = np.cumsum(np.where(opens, 1, -1))
    starts = np.flatnonzero(opens)
    wanted = excess[starts] - 1
    leaves = 1 << max(-(-len(opens) // BLOCK) - 1, 0).bit_length()
    padded = np.full(leaves * BLOCK, np.iinfo(np.int64).max)
    padded[: len(excess)] = excess
    blocks = padded.reshape(leaves, BLOCK)
    least = np.concatenate([np.zeros(leaves, np.int64), blocks.min(1)])
    for level in range(leaves.bit_length() - 1, 0, -1):
        low, high = 1 << (level - 1), 1 << level
        least[low:high] = np.minimum(least[2 * low : 2 * high : 2], least[2 * low + 1 : 2 * high : 2])
    found = np.empty(len(starts), np.int64)
    places = np.arange(BLOCK)
    for at in range(0, len(starts), 65_536):
        part = slice(at, at + 65_536)
        want, start = wanted[part], starts[part]
        home = start // BLOCK
        here = (blocks[home] <= want[:, None]) & (places > (start % BLOCK)[:, None])
        inside = here.any(1)
        # Up until a right neighbour holds a small enough excess, then down to its first block that does.
        node = home + leaves
        seeking = ~inside
        while seeking.any():
            right = (node % 2 == 0) & (least[np.minimum(node + 1, 2 * leaves - 1)] <= want)
            node = np.where(seeking, np.where(right, node + 1, node // 2), node)
            seeking &= ~right
        falling = ~inside & (node < leaves)
        while falling.any():
            left = least[np.minimum(2 * node, 2 * leaves - 1)] <= want
            node = np.where(falling, np.where(left, 2 * node, 2 * node + 1), node)
            falling = ~inside & (node < leaves)
        block = np.where(inside, home, node - leaves)
        first = np.where(inside[:, None], here, blocks[block] <= want[:, None]).argmax(1)
        found[part] = block * BLOCK + first
    return found


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths share from the start; -1 without one of the paths."""
    if a is None or b is None:
        return -1
    first, second = (np.frombuffer(x[: min(len(a), len(b))], f"V{TURN}") for x in (a, b))
    differ = np.flatnonzero(first != second)
    return int(differ[0]) if len(differ) else len(first)


def shard_nodes(table: pa.Table, before: bytes | None, after: bytes | None) -> Iterator[dict[str, pa.Array]]:
    """The nodes of a shard's part of the trie, as columns of ``SHARD_NODE``.

    ``table`` has conv_id and path; ``before`` and ``after`` are the nearest
    paths of the neighbouring shards. Nodes on these, and the root, are the
    spine. They have a key, and lists of the conversations that end there in
    place of a hash. So that sums over shards are right, a node counts as a
    child, and its text as stored, in its first shard; as a leaf, in its last.
    """
    table = table.take(pc.sort_indices(table, [("path", "ascending"), ("conv_id", "ascending")]))
    ids = table["conv_id"].to_numpy()
    column = table["path"].combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    starts = (offsets - offsets[0]) // TURN
    turns = np.frombuffer(data, np.dtype([("hash", "V16"), ("bytes", ">i8")]))
    depths = np.diff(starts)

    # Turns that each path shares with the one before it.
    rows = np.repeat(np.arange(len(ids)), depths)
    place = np.arange(len(turns)) - starts[rows]
    previous = np.maximum(rows - 1, 0)
    same = (rows > 0) & (place < depths[previous])
    whole = np.frombuffer(data, f"V{TURN}")
    same[same] = whole[same] == whole[(starts[previous] + place)[same]]
    shared = np.where(same, np.iinfo(np.int64).max, place)
    first_new = np.minimum.reduceat(np.append(shared, np.iinfo(np.int64).max), starts[:-1])
    shared = np.where(depths > 0, np.minimum(first_new, depths), 0)

    # A node opens for the root and for each turn that is new; before that, what the path left is closed.
    new = place >= shared[rows]
    opened = np.bincount(rows[new], minlength=len(ids))
    opened[0] += 1
    closed = np.concatenate([[0], depths[:-1] - shared[1:], [depths[-1] + 1]])
    runs = np.stack([closed, np.append(opened, 0)], 1).ravel()
    opens = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    depth = np.concatenate([[0], place[new] + 1])
    size = np.concatenate([[0], turns["bytes"][new].astype(np.int64)])
    owner = np.concatenate([[0], rows[new]])
    begin = np.flatnonzero(opens)
    end = match(opens)
    last = np.arange(len(begin)) + (end - begin + 1) // 2  # the first node after the subtree

    # Conversations lie in the order of their nodes: those of a subtree are a range.
    node_of = np.cumsum(opened) - 1
    low, high = np.searchsorted(node_of, np.arange(len(begin))), np.searchsorted(node_of, last)
    ended = np.searchsorted(node_of, np.arange(len(begin)), "right")
    n_convs = high - low
    least = np.minimum.reduceat(np.append(ids, 0), np.stack([low, high], 1).ravel())[::2]

    # The last node of each depth so far, and of the depth above it, which is its parent.
    by_depth = np.argsort(depth, kind="stable")
    ranks = depth[by_depth] * len(depth) + by_depth
    parent = by_depth[np.searchsorted(ranks, (depth - 1) * len(depth) + np.arange(len(depth))) - 1]
    parent[0] = 0

    first_path, last_path = (column[i].as_py() for i in (0, -1))
    known, going_on = common_turns(before, first_path), common_turns(last_path, after)
    left = np.flatnonzero((owner == 0) & (depth <= known))
    right = by_depth[np.searchsorted(ranks, np.arange(1, going_on + 2) * len(depth)) - 1]
    keys: dict[int, bytes] = {0: hashlib.md5().digest()}
    for path, nodes in ((first_path, left), (last_path, right)):
        digest = hashlib.md5()
        for node in nodes[1:].tolist():
            digest.update(path[(depth[node] - 1) * TURN : depth[node] * TURN])
            keys[node] = digest.digest()
    spine = np.zeros(len(begin), bool)
    spine[list(keys)] = True

    fresh = np.ones(len(begin), np.int64)
    fresh[left] = 0
    leaf = ~opens[begin + 1]
    if going_on == depths[-1]:
        leaf[-1] = False
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    saved = np.concatenate([[0], np.cumsum((n_convs - fresh) * size)])
    sums = {"n_convs": n_convs, "n_children": np.bincount(parent[1:], fresh[1:], len(begin)).astype(np.int64),
            "n_leaves": leaves[last] - leaves[:-1], "saved_tokens": saved[last] - saved[:-1]}

    names = [str(i) for i in ids.tolist()]
    hashes = np.full(len(begin), hashlib.sha256().hexdigest(), object)
    for node in np.flatnonzero((ended > low) & ~spine).tolist():
        hashes[node] = hashlib.sha256(",".join(names[low[node] : ended[node]]).encode()).hexdigest()

    def columns(nodes: np.ndarray) -> dict[str, pa.Array]:
        above = [keys.get(p) if n else None for n, p in zip(nodes.tolist(), parent[nodes].tolist(), strict=True)]
        hidden = np.array([k is not None for k in above], bool) | (nodes == 0)
        return {"conv_id": pa.array(least[nodes]), "depth": pa.array(depth[nodes].astype(np.int32)),
                "parent_conv_id": pa.array(least[parent[nodes]], mask=hidden), **{k: pa.array(v[nodes]) for k, v in sums.items()},
                "parent_key": pa.array(above, pa.binary())}

    inner = np.flatnonzero(~spine)
    yield columns(inner) | {"ends_sha256": pa.array(hashes[inner], pa.string())}
    for node in np.flatnonzero(spine).tolist():
        yield columns(np.array([node])) | {"key": pa.array([keys[node]])}
        for at in range(low[node], ended[node], PIECE):
            yield {"key": pa.array([keys[node]]), "part": pa.array([ids[at]]),
                   "ends": pa.array([",".join(names[at : min(at + PIECE, ended[node])])])}


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``paths`` (conv_id, path), one row each; conv_id is unique.

    A node stands for a sequence of first turns; conversations that begin with
    it are its members, and the root, without turns, has all of them. conv_id is
    the smallest member, parent_conv_id that of the parent (null for the root).
    n_convs counts members, n_children the longer sequences by a turn, n_leaves
    the nodes without children in the subtree, the node included. saved_tokens
    is the number of bytes that the subtree saves by storing each node's last
    text once. ends_sha256 is the hash of the comma-joined numbers, in order, of
    members without further turns. Without conversations there is no node.

    Equal conversations, however many, are spread over shards. Only the hash of
    a list of conversations runs through one task, piece by piece.
    """
    spark = paths.sparkSession
    whole = work_dir(spark, "conversation-paths")
    paths.select("conv_id", "path").write.parquet(whole)
    paths = spark.read.parquet(whole)
    size = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD))
    cut = work_dir(spark, "path-shards")
    paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()).write.parquet(cut)
    paths = spark.read.parquet(cut)
    in_order = Window.orderBy("shard")
    edges = (paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    schema = spark.createDataFrame([], SHARD_NODE).schema
    types = pa.schema([(f.name, {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "binary": pa.binary()}[f.dataType.typeName()])
                       for f in schema])

    def nodes_of(table: pa.Table, edge: pa.Table) -> pa.Table:
        parts = []
        for part in shard_nodes(table, edge["before"][0].as_py(), edge["after"][0].as_py()):
            rows = len(next(iter(part.values())))
            parts.append(pa.RecordBatch.from_arrays([part.get(f.name, pa.nulls(rows, f.type)) for f in types], schema=types))
        return pa.Table.from_batches(parts)

    found = work_dir(spark, "trie-nodes")
    paths.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(nodes_of, schema).write.parquet(found)
    nodes = spark.read.parquet(found)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if key is not None:
                        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                    key, digest = row["key"], hashlib.sha256(row["ends"].encode())
                else:
                    digest.update(f",{row['ends']}".encode())
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})

    lists = nodes.filter("ends is not null").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    spine_path = work_dir(spark, "trie-spine")
    (nodes.filter("key is not null and ends is null").groupBy("key", "parent_key", "depth")
     .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in numbers])
     .join(lists.mapInArrow(digests, "key binary, ends_sha256 string"), "key", "left")
     .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).write.parquet(spine_path))
    spine = spark.read.parquet(spine_path)
    above = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    names = [f.name for f in schema][:8]
    # Most nodes know their parent. Only children of the spine look it up.
    linked = (nodes.filter("key is null and parent_key is not null").select("parent_key", *names)
              .unionByName(spine.filter("parent_key is not null").withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_key", *names)))
    return (nodes.filter("key is null and parent_key is null").select(names)
            .union(linked.join(above, "parent_key").withColumn("parent_conv_id", F.col("_above")).select(names))
            .union(spine.filter("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(names)))
