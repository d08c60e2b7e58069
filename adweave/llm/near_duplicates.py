"""Near-duplicate documents by weighted minwise hashing of word shingles.

A document is the bag of its five-word shingles. Its signature has one
component per hash function; two documents agree in a component with a
probability equal to the weighted Jaccard similarity of their bags, the
shared shingle copies over all shingle copies.

Signatures come from Poisson processes, as in the BagMinHash algorithm: the
weights of a shingle are cut into the levels 0-1, 1-2, 2-4, 4-8 and so on,
each level has a process of its own whose points carry a time, a component
and a height, and a component keeps the earliest point below the shingle's
weight. Points are drawn in order of time, so a process stops once it is later
than every component's minimum.

Documents that share a band of components are compared with chosen members of
that band first, and links are kept only where the exact overlap of the two
bags reaches the threshold. What these links leave apart in a band is then
compared in full, many documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.components import connected_components
from adweave.llm.exact_ids import map_documents
from adweave.llm.textblock import BLOCK_BYTES, TextBlock, blocks, release_memory, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
TILE = 256
TILE_ITEMS = 4096
_SHIFT = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)
_STEP = np.uint64(0xD1B54A32D192ED03)


def _bags(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, 48-bit shingle hash and number of copies of every distinct shingle."""
    found, owner = shingles(block, SHINGLE_WORDS)
    keys = np.sort((owner.astype(np.uint64) << _SHIFT) | (found & _LOW))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    copies = np.diff(np.append(first, len(keys)))
    return (keys[first] >> _SHIFT).astype(np.int64), keys[first] & _LOW, copies


def bag_signatures(owner: np.ndarray, items: np.ndarray, copies: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signature matrix of ``n`` bags, each item of ``owner`` present ``copies`` times.

    Row i is all infinite where bag i is empty.
    """
    octaves = np.ceil(np.log2(np.maximum(copies, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(items)), octaves)
    octave = np.arange(len(at)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    width = np.where(octave == 0, 1, 1 << np.maximum(octave - 1, 0)).astype(np.uint64)
    floor = np.where(octave == 0, 0, width).astype(np.uint64)
    bag, weight = owner[at], copies[at].astype(np.uint64)
    seed = mix(items[at] + octave.astype(np.uint64) * _STEP)
    time = np.zeros(len(at))
    earliest = np.full(n * size, np.inf)
    while len(bag):
        seed = seed + _STEP
        draw, place = mix(seed), mix(seed ^ _STEP)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        below = floor + (place >> np.uint64(32)) % width < weight
        slot = bag * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, slot[below], time[below])
        go = time < earliest.reshape(n, size).max(axis=1)[bag]
        bag, weight, seed, time, width, floor = (x[go] for x in (bag, weight, seed, time, width, floor))
    return earliest.reshape(n, size)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in blocks(batch["text"]):
            block = TextBlock(texts)
            owner, items, copies = _bags(block)
            parts = bag_signatures(owner, items, copies, block.n, BANDS * BAND_ROWS)
            bits = mix(parts.view(np.uint64)).reshape(block.n, BANDS, BAND_ROWS)
            bands = np.zeros((block.n, BANDS), dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + bits[:, :, k])
            sums = np.zeros((2, block.n), dtype=np.uint64)
            for k in range(2):
                np.add.at(sums[k], owner, mix(items + np.uint64(k + 1)) * copies.astype(np.uint64))
            filled = np.bincount(owner, minlength=block.n) > 0
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[first : first + block.n].to_numpy(),
                    "bag": [f"{a:016x}{b:016x}" if f else None for a, b, f in zip(*sums.tolist(), filled)],
                    "bands": [row if f else None for row, f in zip(bands.view(np.int64), filled)],
                }
            )


def _overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t for pair in zip(batch["text_a"], batch["text_b"]) for t in pair]
        # Both texts of a pair stay in one run: runs are cut by pairs.
        joined = [(x or "") for x in texts]
        start = 0
        while start < len(joined):
            stop, size = start, 0
            while stop < len(joined) and (stop == start or size < BLOCK_BYTES):
                size += len(joined[stop]) + len(joined[stop + 1])
                stop += 2
            block = TextBlock([t.encode("utf-8", "surrogatepass") for t in joined[start:stop]])
            owner, items, copies = _bags(block)
            pairs = block.n // 2
            total = np.bincount(owner // 2, weights=copies, minlength=pairs)
            key = ((owner // 2).astype(np.uint64) << _SHIFT) | items
            order = np.argsort(key, kind="stable")
            key, copies, pair = key[order], copies[order], owner[order] // 2
            same = np.flatnonzero(key[1:] == key[:-1])
            shared = np.bincount(pair[same], weights=np.minimum(copies[same], copies[same + 1]), minlength=pairs)
            rows = slice(start // 2, stop // 2)
            yield pd.DataFrame(
                {
                    "a": batch["a"].iloc[rows].to_numpy(),
                    "b": batch["b"].iloc[rows].to_numpy(),
                    "similarity": shared / np.maximum(total - shared, 1),
                }
            )
            start = stop
        release_memory()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .mapInPandas(_overlaps, "a long, b long, similarity double")
        .where(F.col("similarity") >= SIMILARITY)
    )


def near_duplicate_classes(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """One row ``doc_id, class_id, n_links_used`` per document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    ``class_id`` is the smallest doc_id of the documents reached through links
    of at least 0.8 weighted Jaccard similarity; ``n_links_used`` counts the
    links of the document's text that served to form the class, not all it has.

    Documents with equal bags are first folded into one, so thousands of
    copies cost one signature row each. In the first round each document of a
    band is compared with one chosen by hash, another for each band; in later
    rounds with the most linked document of the band, the centre of a large
    group of edits. These comparisons grow with the number of documents and
    join nearly all of a group. Documents still outside the largest class of a
    band are then compared with every member that belongs to another class, so
    no link between two documents of a band is lost.

    Texts without a word (NULL, empty, white space) are copies of nothing and
    form a class each. A text of fewer than five words is one shingle. Rows
    without a doc_id keep their row; they join a class only as exact copies.
    Repeated rows stay repeated and share a class.
    """
    plain = docs.select("doc_id", "text")
    signed = map_documents(plain, _signed, "doc_id long, bag string, bands array<long>").checkpoint()
    bags = (
        signed.where("bag IS NOT NULL")
        .groupBy("bag")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    )
    placed = bags.where("id IS NOT NULL").select("id", F.posexplode("bands").alias("band", "key"))
    buckets = (
        placed.groupBy("band", "key")
        .agg(F.min_by("id", F.xxhash64("id", "band")).alias("a"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = placed.join(buckets, ["band", "key"]).select("band", "key", "a", F.col("id").alias("b")).checkpoint()
    needed = members.select(F.col("b").alias("doc_id")).distinct()
    texts = plain.join(needed, "doc_id").dropDuplicates(["doc_id"]).checkpoint()

    seen = _pairs(members).checkpoint()
    links = _verified(seen, texts).checkpoint()
    for _ in range(rounds - 1):
        ends = links.select(F.explode(F.array("a", "b")).alias("b")).groupBy("b").agg(F.count("*").alias("degree"))
        ranked = members.select("band", "key", "b").join(ends, "b")
        centres = ranked.groupBy("band", "key").agg(F.max_by("b", F.struct("degree", "b")).alias("a"))
        more = _pairs(members.select("band", "key", "b").join(centres, ["band", "key"])).join(seen, ["a", "b"], "left_anti")
        more = more.checkpoint()
        links = links.unionByName(_verified(more, texts)).checkpoint()
        seen = seen.unionByName(more)

    classes = connected_components(links)
    late = _left_apart(members, classes, texts).dropDuplicates(["a", "b"]).checkpoint()
    if not late.isEmpty():
        links = links.unionByName(late)
        classes = connected_components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links_used"))
    folded = (
        bags.select("bag", "id")
        .join(classes, "id", "left")
        .join(degrees, "id", "left")
        .select("bag", F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links_used", F.lit(0)).alias("n_links_used"))
    )
    return signed.select("doc_id", "bag").join(folded, "bag", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links_used", F.lit(0)).alias("n_links_used")
    )


def _pairs(members: DataFrame) -> DataFrame:
    return (
        members.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _left_apart(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b, similarity`` between the classes that share a band.

    Of two classes one at least is not the largest of the band, so a band that
    forms one class costs nothing. In others every document outside the largest
    class meets all members. Both sides are dealt into parts of about
    ``TILE`` documents and each pair of parts is compared in one go, so a large
    band is spread over many tasks and a text is sent once for each part it
    meets, not once for each document.
    """
    known = classes.select(F.col("id").alias("b"), "component")
    placed = members.join(known, "b", "left").select("band", "key", "b", F.coalesce("component", "b").alias("class"))
    split = (
        placed.groupBy("band", "key", "class")
        .agg(F.count("*").alias("n"))
        .groupBy("band", "key")
        .agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.max("n").alias("most"), F.sum("n").alias("n"))
        .where("most < n")
        .select(
            "band", "key", "largest",
            F.ceil((F.col("n") - F.col("most")) / TILE).cast("int").alias("rows"),
            F.ceil(F.col("n") / TILE).cast("int").alias("columns"),
        )
    )
    dealt = placed.join(split, ["band", "key"])
    part = lambda count: F.pmod(F.xxhash64("b"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    keys = ["band", "key", "b", "class"]
    outside = dealt.where("class <> largest").withColumn("row", part("rows"))
    tiles = outside.select(*keys, "row", every("columns").alias("column"), F.lit(True).alias("outside")).unionByName(
        dealt.withColumn("column", part("columns")).select(*keys, every("rows").alias("row"), "column", F.lit(False).alias("outside"))
    )
    return (
        tiles.join(texts.withColumnRenamed("doc_id", "b"), "b")
        .groupBy("band", "key", "row", "column")
        .applyInPandas(_tile_links, "a long, b long, similarity double")
    )


def _tile_links(tile: pd.DataFrame) -> pd.DataFrame:
    """One link from each document outside the largest class to each other class, if there is any."""
    owners, items = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, run in blocks(tile["text"]):
        owner, found, copies = _bags(TextBlock(run))
        # The second copy of a shingle is an item of its own, so shared items count shared copies.
        at = np.repeat(np.arange(len(found)), copies)
        copy = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
        owners.append(owner[at] + first)
        items.append(mix(found[at] + copy.astype(np.uint64) * _STEP))
    owner, item = np.concatenate(owners), np.concatenate(items)
    size = np.bincount(owner, minlength=len(tile))
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    again = item[1:] == item[:-1]
    common = np.concatenate(([False], again)) | np.concatenate((again, [False]))
    owner, item = owner[common], item[common]
    item = np.cumsum(np.concatenate(([0], item[1:] != item[:-1]))) if len(item) else item.astype(np.int64)

    side = tile["outside"].to_numpy(dtype=bool)
    rows, columns = np.flatnonzero(side), np.flatnonzero(~side)
    place = np.where(side, np.cumsum(side), np.cumsum(~side)) - 1
    shared = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for low in range(0, int(item.max(initial=-1)) + 1, TILE_ITEMS):
        start, stop = np.searchsorted(item, (low, low + TILE_ITEMS))
        who, what = owner[start:stop], item[start:stop] - low
        width = int(what[-1]) + 1
        left, right = np.zeros((len(rows), width), np.float32), np.zeros((len(columns), width), np.float32)
        left[place[who[side[who]]], what[side[who]]] = 1
        right[place[who[~side[who]]], what[~side[who]]] = 1
        shared += left @ right.T
    shared = shared.astype(np.float64)
    similarity = shared / np.maximum(size[rows][:, None] + size[columns] - shared, 1)
    group = tile["class"].to_numpy()
    i, j = np.nonzero((similarity >= SIMILARITY) & (group[rows][:, None] != group[columns]))
    ids = tile["b"].to_numpy()
    one, other = ids[rows[i]], ids[columns[j]]
    links = pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other), "similarity": similarity[i, j]})
    return links[~pd.DataFrame({"one": one, "class": group[columns[j]]}).duplicated().to_numpy()]


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, less those that copy one of a smaller doc_id.

    Rows without a doc_id and texts without a word stay.
    """
    copies = near_duplicate_classes(docs).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
