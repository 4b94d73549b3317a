"""Near-duplicate classes by an exact set-similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct
n-grams reaches a threshold.  The join is prefix-filtered, rarest n-grams
first:

1.  Every task hashes the n-grams of its documents and asks, packed by hash
    range, in how many documents each one occurs.  An n-gram is asked for once
    per block of documents, so one that a third of all documents share costs
    one entry per block.
2.  The answers come back per block.  An n-gram of one document only can match
    nothing, so most documents turn out to have no possible partner.  The
    others keep their shared n-grams, rarest first.
3.  Two documents that reach the threshold share one of their first n-grams.
    Each document is compared with one hub per such n-gram, and after that only
    pairs whose ends are not connected yet are.  A group of m near copies
    therefore costs about m comparisons, not m * m.  Of such a pair the smaller
    document must still be able to match one of its own size, so texts that share
    much but too little, such as filled-in templates, aren't paired at all.
4.  Length, position and suffix bounds discard pairs before they are compared,
    and each pair is compared once.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_climate.llm.arrays import blocks, mix, shingle_sets, text_buffer
from station_climate.llm.components import connected_components
from station_climate.session import checkpoint_root

#: A block of documents closes at this many n-grams or documents.
BLOCK_GRAMS = 800_000
BLOCK_DOCUMENTS = 60_000
#: Smallest number of hash ranges, and the text bytes for which one more is added.
RANGES = 512
RANGE_BYTES = 24_000_000
#: Stands for the document of an n-gram that several documents of a block share.
SEVERAL = 65_535
#: Parts of a document's n-grams whose sizes bound an overlap from above.
SUFFIX_PARTS = 16

PACKED = "key long, block long, grams binary, owners binary, counts binary"
RANKED = "node long, doc_id long, n int, same long, lone int, prefix int, parts array<int>, grams array<long>"


def jaccard_classes(documents: DataFrame, percent: int = 75, length: int = 5) -> DataFrame:
    """Every document with its set size and the class it belongs to.

    ``documents`` needs ``doc_id`` and ``text``; further columns are ignored.
    A set holds the distinct ``length``-word shingles of the text (A-Z lower-cased,
    words split at ASCII white space); a shorter text is one shingle, and a text
    that is null or has no word has none and links with nothing.  Documents link
    when 100 * intersection >= ``percent`` * union.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Repeated rows
    come back repeated; rows with a null ``doc_id`` take part, and a class of only
    such rows has a null ``component_id``.  An empty table gives an empty result.
    """
    ranked = _ranked_grams(documents.select("doc_id", "text"), percent, length)
    # Equal sets are one node, so exact copies are never compared with each other.
    classes = ranked.where("n > 0").groupBy("n", "same").agg(F.min("node").alias("first"), F.min("doc_id").alias("id"))
    nodes = ranked.where("prefix > 0").join(classes.select(F.col("first").alias("node")), "node", "left_semi")
    nodes = nodes.checkpoint()
    grams = nodes.select(
        "node", "n", "lone", F.posexplode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("place", "gram")
    ).select("gram", "node", "n", (F.col("n") - F.col("lone") - F.col("place")).alias("left"))

    hub = F.min(F.struct((F.col("n") - F.col("left")) / F.col("n"), "node", "n", "left"))
    hubs = grams.groupBy("gram").agg(hub.alias("hub"), F.count("*").alias("members")).where("members > 1")
    hubs = hubs.select("gram", F.col("hub.node").alias("other"), F.col("hub.n").alias("m"), F.col("hub.left").alias("rest"))
    near = _verified(_candidates(grams.join(hubs, "gram"), percent), nodes, percent).checkpoint()

    found = connected_components(near)
    label = F.coalesce("component", "node")
    grams = grams.join(found, "node", "left").select("gram", "node", "n", "left", label.alias("group")).checkpoint()
    links = near.union(_verified(_candidates(_unconnected(grams, percent), percent), nodes, percent))

    found = connected_components(links).withColumnRenamed("node", "first")
    classes = classes.join(found, "first", "left").select("n", "same", "id", F.coalesce("component", "first").alias("class"))
    smallest = classes.groupBy("class").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest, "class").select("n", "same", "component_id")
    return ranked.select("doc_id", "n", "same").join(classes, ["n", "same"], "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _unconnected(grams: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different groups that share a prefix n-gram there.

    ``reach`` is the largest partner with which a document can still reach the
    threshold at this n-gram.  The smaller document of a pair must reach the larger
    one, hence at least its own size; only such documents look for partners, and only
    n-grams that have one are joined.
    """
    reach = F.floor(((100 + percent) * F.col("left") - percent * F.col("n")) / percent)
    members = grams.withColumn("reach", reach)
    able = F.col("reach") >= F.col("n")
    # Of two documents in different groups at least one is outside the gram's first group.
    mixed = members.groupBy("gram").agg(
        F.min("group").alias("main"),
        F.max("group").alias("last"),
        F.min(F.when(able, F.col("n"))).alias("least"),
        F.max(F.when(able, F.col("reach"))).alias("most"),
    )
    mixed = mixed.where("main < last and least is not null").drop("last")
    members = members.join(mixed, "gram").where("reach >= least and n <= most").drop("least", "most").checkpoint()
    smaller = members.where(able)
    larger = members.select(
        "gram", F.col("node").alias("other"), F.col("n").alias("m"), F.col("left").alias("rest"), F.col("group").alias("side"), "main"
    )
    fits = "group <> side and m between n and reach"
    outside = smaller.where("group <> main").join(larger.drop("main"), "gram").where(fits)
    inside = smaller.where("group = main").join(larger.where("side <> main").drop("main"), "gram").where(fits)
    return outside.unionByName(inside)


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix n-gram and can still reach the threshold: what
    stands at or after the shared n-gram in both documents bounds the overlap.
    The bound holds for length, too, as no more is left than a document has."""
    enough = (100 + percent) * F.least("left", "rest") >= percent * (F.col("n") + F.col("m"))
    return (
        pairs.where(enough & (F.col("node") != F.col("other")))
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
    )


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold."""

    def side(name: str) -> DataFrame:
        return nodes.select(
            F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("parts").alias(f"parts_{name}"), F.col("grams").alias(f"grams_{name}")
        )

    def reaches(overlap: Column) -> Column:
        return (100 + percent) * overlap >= percent * (F.col("n_a") + F.col("n_b"))

    bound = F.aggregate(F.zip_with("parts_a", "parts_b", lambda one, other: F.least(one, other)), F.lit(0), lambda total, part: total + part)
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(F.when(reaches(bound), reaches(overlap)).otherwise(False)).select("a", "b")


def _ranked_grams(documents: DataFrame, percent: int, length: int) -> DataFrame:
    """One row per document: its set size, a hash of the set, and the n-grams it
    shares with other documents, rarest first, if it can have a partner."""
    checkpoint_root(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(RANGES, int(size / RANGE_BYTES)).bit_length() - 1

    def ask(batches):
        task, count, ids, sets, grams = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for block in blocks(batch):
                own = shingle_sets(*text_buffer(block.column("text")), length)
                for doc_id, one in zip(block.column("doc_id").to_pylist(), own):
                    if sets and (grams + len(one) > BLOCK_GRAMS or len(sets) == BLOCK_DOCUMENTS):
                        yield from _questions((task << 24) + count, ids, sets, bits)
                        ids, sets, grams, count = [], [], 0, count + 1
                    ids.append(doc_id)
                    sets.append(one)
                    grams += len(one)
        if sets:
            yield from _questions((task << 24) + count, ids, sets, bits)

    def rank(block: pd.DataFrame) -> pd.DataFrame:
        return _rank(block, percent)

    packed = documents.mapInArrow(ask, PACKED)
    answered = packed.groupBy("key").applyInPandas(_count, PACKED)
    return answered.groupBy("block").applyInPandas(rank, RANKED).checkpoint()


def _questions(block: int, ids: list, sets: list[np.ndarray], bits: int):
    """The packed rows of a block: one per hash range, and under a key of its own
    what the block has to know again when the answers are back."""
    sizes = np.array([len(one) for one in sets])
    grams = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    same = [int(mix(one).sum()) if len(one) else 0 for one in sets]
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order] >> np.uint64(32 - bits), owners[order]
    starts = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    counts = np.diff(starts, append=len(grams))
    several = np.repeat(counts > 1, counts)
    asked, askers = grams[starts], np.where(counts > 1, SEVERAL, owners[starts]).astype(np.uint16)
    edges = np.searchsorted(asked, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
    low = asked.astype(np.uint32)
    rows = [
        (key, block, low[a:b].tobytes(), askers[a:b].tobytes(), counts[a:b][counts[a:b] > 1].astype(np.uint32).tobytes())
        for key, (a, b) in enumerate(zip(edges[:-1], edges[1:]))
        if b > a
    ]
    head = pa.array(ids, pa.int64())
    known = np.array([value is not None for value in ids])
    own = -2 * block - 1
    rows.append((own, block, grams[several].tobytes(), owners[several].tobytes(), None))
    rows.append(
        (own - 1, block, head.fill_null(0).to_numpy().tobytes() + np.array(same, np.uint64).tobytes(), sizes.astype(np.int32).tobytes(), known.tobytes())
    )
    yield pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])],
        ["key", "block", "grams", "owners", "counts"],
    )


def _count(asked: pd.DataFrame) -> pd.DataFrame:
    """Answer one hash range: the n-grams that more than one document has, each
    with its rarity, for the blocks that asked.  Rows of a block's own pass."""
    key = int(asked["key"].iloc[0])
    if key < 0:
        return asked
    grams = [np.frombuffer(value, np.uint32) for value in asked["grams"]]
    owners = np.concatenate([np.frombuffer(value, np.uint16) for value in asked["owners"]])
    weights = np.ones(len(owners), np.int64)
    weights[owners == SEVERAL] = np.concatenate([np.frombuffer(value, np.uint32) for value in asked["counts"]])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, weights)[place]
    rarity = np.minimum(8 * np.log2(total), 255).astype(np.uint8)
    rows, start = [], 0
    for block, own in zip(asked["block"], grams):
        part = slice(start, start + len(own))
        keep = total[part] > 1
        wide = own[keep].astype(np.uint64) | np.uint64(key << 32)
        rows.append((key, block, wide.tobytes(), owners[part][keep].tobytes(), rarity[part][keep].tobytes()))
        start += len(own)
    return pd.DataFrame(rows, columns=["key", "block", "grams", "owners", "counts"])


def _rank(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Put a block's answers together and order each document's shared n-grams."""
    number = int(block["block"].iloc[0])
    own = -2 * number - 1
    local, head = (block[block["key"] == key].iloc[0] for key in (own, own - 1))
    answers = block[block["key"] >= 0]
    grams = np.frombuffer(b"".join(answers["grams"]), np.uint64)
    owners = np.frombuffer(b"".join(answers["owners"]), np.uint16)
    rarity = np.frombuffer(b"".join(answers["counts"]), np.uint8)
    # n-grams of several documents here got one answer for all of them.
    several = owners == SEVERAL
    order = np.argsort(grams[several])
    shared = np.frombuffer(local["grams"], np.uint64)
    answer = order[np.searchsorted(grams[several], shared, sorter=order)] if len(shared) else order[:0]
    grams = np.concatenate([grams[~several], shared])
    owners = np.concatenate([owners[~several], np.frombuffer(local["owners"], np.uint16)])
    rarity = np.concatenate([rarity[~several], rarity[several][answer]])
    order = np.lexsort((grams, rarity, owners))
    grams, owners = grams[order].astype(np.int64), owners[order]

    sizes = np.frombuffer(head["owners"], np.int32)
    ids, same = np.frombuffer(head["grams"], np.int64).reshape(2, -1)
    known = np.frombuffer(head["counts"], bool)
    edges = np.searchsorted(owners, np.arange(len(sizes) + 1))
    shared = np.diff(edges)
    prefix = np.where(sizes > 0, shared + 1 - -(-sizes.astype(np.int64) * percent // 100), 0)
    parts = np.zeros((len(sizes), SUFFIX_PARTS), np.int32)
    np.add.at(parts, (owners, grams % SUFFIX_PARTS), 1)
    possible = prefix > 0
    return pd.DataFrame(
        {
            "node": (np.int64(number) << 16) + np.arange(len(sizes)),
            "doc_id": pd.array(ids, "Int64").copy() if known.all() else pd.Series(ids, dtype="Int64").where(known),
            "n": sizes,
            "same": same,
            "lone": sizes - shared,
            "prefix": np.maximum(prefix, 0),
            "parts": [one if ok else None for one, ok in zip(parts, possible)],
            "grams": [grams[a:b] if ok else None for a, b, ok in zip(edges[:-1], edges[1:], possible)],
        }
    )


def near_copy_classes(spark, tables: str) -> DataFrame:
    """All documents with the group of near copies they belong to."""
    return jaccard_classes(spark.read.parquet(f"{tables}/documents.parquet"))
