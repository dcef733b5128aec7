"""Near-duplicate documents: a similarity join on sets of word n-grams.

Texts with equal n-gram sets form one class, which takes part once.  MinHash signatures, cut
into bands, put similar classes into common buckets; only band hashes are shuffled for that.
Classes connected through buckets are then compared on their full n-gram sets, in blocks of
bounded size, and every pair that reaches the threshold is a link.  A long chain of buckets connects
many classes that have little in common; there only classes that share a bucket are compared.
Links are counted where they are found; a spanning set of them is enough to form the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import attach, batch_lists, gram_hashes, maybe_in, mix, read_table, staged, word_hashes
from contactflow.llm.components import connected_components

GRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 64
BLOCK_TEXTS = 400
# Columns of the n-gram matrix multiplied at once, and rows hashed at once.
COLUMNS, ROWS = 8_192, 20_000


def banding(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``threshold`` with probability ``recall``.

    The most selective choice of at most ``max_hashes`` hashes in all; one row per band if none is that small.
    """
    bands = {rows: max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))) for rows in range(1, 17)}
    rows = max((r for r, b in bands.items() if r * b <= max_hashes), default=1)
    return bands[rows], rows


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, grams, content, bands``: n-gram count, 128-bit hash of the n-gram set, band hashes."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factors, shifts = seeds[::2] | np.uint64(1), seeds[1::2]
    salts = mix(np.arange(bands, dtype=np.uint64) + np.uint64(1 << 40))

    def sign(words: np.ndarray) -> tuple[int, bytes, np.ndarray]:
        grams = np.unique(gram_hashes(words, GRAM_WORDS))
        least = np.full(bands * rows, np.iinfo(np.uint64).max)
        for at in range(0, len(grams), ROWS):
            least = np.minimum(least, (grams[at:at + ROWS, None] * factors + shifts).min(axis=0))
        band = salts
        for row in least.reshape(bands, rows).T:
            band = mix(band + row)
        content = np.array([mix(grams).sum(dtype=np.uint64), mix(grams ^ seeds[0]).sum(dtype=np.uint64)])
        return len(grams), content.tobytes(), band.view(np.int64)

    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = batch_lists(batch.column("words"))
            signed = [sign(words[a:b]) for a, b in zip(ends, ends[1:])]
            counts, contents, found = zip(*signed, strict=True) if signed else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(contents, pa.binary()), pa.array(list(found), pa.list_(pa.int64()))],
                names=["doc_id", "grams", "content", "bands"])

    return docs.select("doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(
        sign_batches, "doc_id bigint, grams bigint, content binary, bands array<bigint>")


def similar_pairs(texts: list[str], threshold: float) -> np.ndarray:
    """Whether each pair of ``texts`` has n-gram sets of at least ``threshold`` Jaccard similarity."""
    ids: dict[tuple, int] = {}
    sets = []
    for text in texts:
        words = [w for w in text.replace("\v", " ").replace("\f", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
        grams = set(zip(*(words[k:] for k in range(GRAM_WORDS)))) or {tuple(words)}
        sets.append(np.array([ids.setdefault(g, len(ids)) for g in grams]))
    sizes = np.array([len(s) for s in sets])
    owner, gram = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    shared = np.flatnonzero(np.bincount(gram) > 1)  # the others add nothing to an intersection
    place = np.full(len(ids), -1)
    place[shared] = np.arange(len(shared))
    place = place[gram]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(shared), COLUMNS):
        inside = (place >= at) & (place < at + COLUMNS)
        part = np.zeros((len(sets), min(COLUMNS, len(shared) - at)), np.float32)
        part[owner[inside], place[inside] - at] = 1
        common += part @ part.T
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-4
    np.fill_diagonal(similar, False)
    return similar


def _link_group(threshold: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, cluster in group.groupby(["cluster", "band"]):
            cluster = cluster.sort_values("node")
            similar = similar_pairs(cluster["text"].tolist(), threshold)
            for hashes in np.stack(cluster["earlier"].to_list()).T:  # pairs of an earlier bucket are counted there
                similar &= hashes[:, None] != hashes
            blocks = cluster["block"].to_numpy()
            if cluster["i"].iloc[0] != cluster["j"].iloc[0]:  # pairs within a block are found in its own task
                similar &= blocks[:, None] != blocks
            root, before = np.arange(len(cluster)), None
            while not np.array_equal(root, before):
                before = root
                root = np.minimum(root, np.where(similar, root, len(root)).min(axis=1))
            nodes = cluster["node"].to_numpy()
            out.append(pd.DataFrame({"node": nodes, "root": nodes[root], "links": similar.sum(axis=1)}))
        return pd.concat(out)
    return link


def clusters_to_compare(classes: DataFrame, bands: int) -> DataFrame:
    """Which of ``classes`` (``node, copies, bands``) are compared in which task.

    One row for each comparison that a class takes part in: ``node, cluster, band, earlier, block, i,
    j, task``.  A cluster is a component of classes connected through buckets or, where that means
    fewer pairs, one bucket of a component; ``earlier`` then has the hashes of the bands before.  Large
    clusters are cut into blocks, and a task compares blocks ``i`` and ``j``.
    """
    total = classes.count() * bands
    members = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = staged(members.groupBy("bucket").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    near = connected_components(attach(members, buckets, "bucket", "n", total).select(F.col("node").alias("a"), "b"))
    near = staged(near.unionByName(near.select(F.col("component").alias("node"), "component").distinct()), "candidates")
    rows = near.count()
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    pairs = buckets.join(near, F.col("b") == F.col("node")).groupBy("component").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
    loose = staged(sizes.where(F.col("n") > BLOCK_TEXTS).join(pairs, "component").where("pairs < double(n) * n").select("component", "n"), "loose")
    whole = ["node", F.col("component").alias("cluster"), "n", F.lit(-1).alias("band"), F.array().cast("array<bigint>").alias("earlier")]
    if loose.isEmpty():
        clusters = attach(near, sizes, "component", "n", rows).select(*whole)
    else:
        spread = attach(near, loose, "component", "n", rows).select("node").join(classes, "node").select(
            "node", "bands", F.posexplode("bands").alias("band", "bucket")).withColumn("earlier", F.slice("bands", 1, F.col("band")))
        clusters = staged(attach(near, sizes.join(loose, "component", "left_anti"), "component", "n", rows).select(*whole).unionByName(
            attach(spread, buckets, "bucket", "n", total).select("node", F.col("bucket").alias("cluster"), "n", "band", "earlier")), "clusters")
        rows = clusters.count()
    placed = clusters.withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Small clusters share tasks; a large one has a task for each pair of its blocks.
    alone = F.pmod(F.xxhash64("cluster"), F.lit(max(1, rows // BLOCK_TEXTS)))
    return placed.select("node", "cluster", "band", "earlier", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(-1 - alone).alias("task"))


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, group_id, links, copies``.

    ``group_id`` is the least ``doc_id`` that a document is connected to through links, its own
    without any.  ``links`` counts the other texts whose 5-word n-grams reach ``threshold``, and
    ``copies`` the documents with the same n-gram set, itself included.  A text of fewer than five
    words is one n-gram.  Texts without words and rows without an id are linked to nothing; rows
    that repeat an id are one document.
    """
    bands, rows = banding(threshold, recall)
    signed = staged(signatures(docs, bands, rows), "signatures")
    usable = (F.col("grams") > 0) & F.col("doc_id").isNotNull()
    classes = staged(signed.where(usable).groupBy("content").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "classes")
    placed = staged(clusters_to_compare(classes, bands), "comparisons")
    # Most documents have no candidate; their texts stay where they are.
    texts = maybe_in(docs.select(F.col("doc_id").alias("node"), F.coalesce("text", F.lit("")).alias("text")), "node", placed.select("node"), "near").where("near").drop("near")
    found = staged(placed.join(texts, "node").groupBy("task", "i", "j").applyInPandas(
        _link_group(threshold), "node bigint, root bigint, links bigint"), "links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = classes.select("content", "node", "copies").join(links, "node", "left").join(groups, "node", "left").select(
        "content", "copies", F.coalesce("component", "node").alias("group_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
    columns = ["doc_id", "group_id", "links", "copies"]
    alone = signed.where(~usable).select("doc_id", F.col("doc_id").alias("group_id"), F.lit(0).cast("bigint").alias("links"), F.lit(1).cast("bigint").alias("copies"))
    return attach(signed.where(usable), facts, "content", "copies", signed.count()).select(*columns).unionByName(alone)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group; all columns stay."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document and its number of similar texts."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
