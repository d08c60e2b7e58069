"""Remove passages that an earlier document already holds.

Every byte of a document goes that lies in a string of 50 bytes which also
occurs in a document with a smaller id. Comparing all such strings would shuffle
the text fifty times over, so the work is narrowed first:

1. From each 50 bytes the short string with the smallest hash is an anchor.
   Equal strings have equal anchors, so what two texts share is found among
   anchors that occur in both. A string of 50 bytes around an anchor of 16 has
   17 more on one side at least, so a short hash of 17 bytes on either side
   tells most chance meetings apart.
2. Around each shared anchor, the bytes that any 50-byte string with that
   anchor can cover are cut out. Equal cuts are folded into one.
3. Cuts with the same anchor meet in a run-length compressed Burrows-Wheeler
   index, through which each cut is streamed; it reports the smallest document
   for every 50 bytes. An anchor with over 2 MB of different cuts would make
   that index too large; its cuts are compared by the hashes of all their
   50-byte strings instead, which Spark groups over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.llm.exact_ids import map_documents
from adweave.llm.runindex import RunLengthIndex
from adweave.llm.textblock import TextBlock, blocks
from adweave.session import new_work_dir

MATCH_BYTES = 50
ANCHOR_BYTES = 16
SIDE_BYTES = (MATCH_BYTES - ANCHOR_BYTES) // 2
INDEX_BYTES = 1 << 18
HOT_BYTES = 1 << 21


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every anchor: the least hash among those within some 50 bytes."""
    choices = MATCH_BYTES - ANCHOR_BYTES + 1
    if len(block.data) < MATCH_BYTES:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    found = block.rolling(ANCHOR_BYTES)
    least = _sliding(found, choices, np.minimum)
    edge = np.zeros(choices - 1, dtype=np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), choices, np.maximum) == found)
    inside = chosen + ANCHOR_BYTES <= block.ends[block.owner(chosen)]
    return chosen[inside], found[chosen[inside]]


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = batch["text_key"].to_numpy()
        for first, texts in blocks(batch["text"]):
            block = TextBlock(texts)
            at, found = anchors(block)
            owner = block.owner(at)
            start, after = block.starts[owner], at + ANCHOR_BYTES
            left = block.hashes(np.maximum(at - SIDE_BYTES, start), at) >> np.uint64(48)
            right = block.hashes(after, np.minimum(after + SIDE_BYTES, block.ends[owner])) >> np.uint64(48)
            yield pd.DataFrame(
                {
                    "anchor": found.view(np.int64),
                    "text_key": keys[first + owner],
                    "at": (at - start).astype(np.int32),
                    "sides": ((left << np.uint64(16)) | right).astype(np.uint32).view(np.int32),
                }
            )


def _cuts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reach = MATCH_BYTES - ANCHOR_BYTES
    for batch in batches:
        rows: list[tuple] = []
        for doc, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
            raw = text.encode("utf-8", "surrogatepass")
            for at in places:
                low = max(at - reach, 0)
                cut = raw[low : at + MATCH_BYTES]
                if len(cut) >= MATCH_BYTES:
                    rows.append((raw[at : at + ANCHOR_BYTES], doc, low, cut))
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=["anchor", "doc_id", "low", "cut"])
                rows = []
        yield pd.DataFrame(rows, columns=["anchor", "doc_id", "low", "cut"])


def _streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive by anchor; an index takes whole anchors, about a quarter of a megabyte of them."""

    def indexed(rows: pd.DataFrame) -> pd.DataFrame:
        cuts, first = rows["cut"].tolist(), rows["first_id"].to_numpy()
        text, at, smallest = RunLengthIndex(cuts, first, MATCH_BYTES).matches(cuts)
        earlier = smallest < first[text]
        text, at = text[earlier], at[earlier]
        order = np.lexsort((at, text))
        text, at = text[order], at[order]
        breaks = (text[1:] != text[:-1]) | (at[1:] > at[:-1] + MATCH_BYTES)
        begins = np.flatnonzero(np.concatenate(([True], breaks))) if len(text) else np.empty(0, dtype=np.int64)
        lasts = np.append(begins[1:], len(text)) - 1
        spans: list[list] = [[] for _ in cuts]
        for t, low, high in zip(text[begins].tolist(), at[begins].tolist(), at[lasts].tolist() if len(text) else []):
            spans[t].append((low, high + MATCH_BYTES))
        return rows[["anchor", "cut_key", "first_id"]].assign(spans=spans)

    waiting: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += int(batch["cut"].map(len).sum())
        if size >= INDEX_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            last = rows["anchor"].iloc[-1]
            whole = int((rows["anchor"] != last).to_numpy().nonzero()[0].max(initial=-1)) + 1
            if whole:
                yield indexed(rows.iloc[:whole].reset_index(drop=True))
            waiting = [rows.iloc[whole:]]
            size = int(waiting[0]["cut"].map(len).sum())
    if waiting and sum(map(len, waiting)):
        yield indexed(pd.concat(waiting, ignore_index=True))


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash and place of every 50-byte string of each cut."""
    for batch in batches:
        if len(batch):
            block = TextBlock([bytes(cut) for cut in batch["cut"]])
            count = block.ends - block.starts - MATCH_BYTES + 1
            owner = np.repeat(np.arange(block.n), count)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            start = block.starts[owner] + at
            keys = {c: batch[c].to_numpy()[owner] for c in ("anchor", "cut_key", "first_id")}
            yield pd.DataFrame({"string": block.hashes(start, start + MATCH_BYTES).view(np.int64), **keys, "at": at})


def _grouped(cuts: DataFrame) -> DataFrame:
    """The same rows as from :func:`_streamed`, found without an index."""
    strings = cuts.select("anchor", "cut_key", "first_id", "cut").mapInPandas(
        _strings, "string long, anchor long, cut_key long, first_id long, at long"
    )
    least = strings.groupBy("string").agg(F.min("first_id").alias("least"))
    span = F.struct(F.col("at").alias("low"), (F.col("at") + MATCH_BYTES).alias("high"))
    return (
        strings.join(least, "string")
        .groupBy("anchor", "cut_key", "first_id")
        .agg(F.collect_list(F.when(F.col("least") < F.col("first_id"), span)).alias("spans"))
    )


def _in_two_texts(*keys: str):
    same = Window.partitionBy(*keys)
    return F.min("text_key").over(same) < F.max("text_key").over(same)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of the documents with bytes to remove, spans in any order and overlapping.

    Documents that equal an earlier one as a whole are left out, see
    :func:`removed_repeats`.
    """
    keyed = docs.where("doc_id IS NOT NULL AND length(text) > 0").select(
        "doc_id", "text", F.xxhash64("text").alias("text_key")
    )
    firsts = keyed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    found = keyed.select("text", "text_key").mapInPandas(_anchored, "anchor long, text_key long, at int, sides int")
    left, right = F.shiftright("sides", 16), F.col("sides").bitwiseAND(0xFFFF)
    met = found.withColumn("met", _in_two_texts("anchor")).where("met").withColumns({"left": left, "right": right})
    shared = _staged(
        met.withColumn("alike", _in_two_texts("anchor", "left") | _in_two_texts("anchor", "right"))
        .where("alike")
        .groupBy("text_key")
        .agg(F.collect_set("at").alias("places"))
        .join(firsts, "text_key")
        .select("doc_id", "places")
    )
    found = _by_id(docs).join(shared, "doc_id").mapInPandas(_cuts, "anchor binary, doc_id long, low long, cut binary")
    cuts = _staged(
        found.select(
            F.xxhash64("anchor").alias("anchor"), F.xxhash64("anchor", "cut").alias("cut_key"), "doc_id", "low",
            F.length("cut").alias("size"), "cut",
        )
    )
    keys = ["anchor", "cut_key"]
    folded = _staged(cuts.groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.first("cut").alias("cut")))
    hot = folded.groupBy("anchor").agg(F.sum(F.length("cut")).alias("size")).where(f"size > {HOT_BYTES}").select("anchor").checkpoint()
    streamed = (
        folded.join(hot, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_streamed, "anchor long, cut_key long, first_id long, spans array<struct<low:long,high:long>>")
        .unionByName(_grouped(folded.join(hot, "anchor", "left_semi")))
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("size").cast("long").alias("high")))
    own = F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(F.col("spans"))
    moved = F.transform(own, lambda s: F.struct((s["low"] + F.col("low")).alias("low"), (s["high"] + F.col("low")).alias("high")))
    return _staged(
        cuts.select(*keys, "doc_id", "low", "size").join(streamed, keys)
        .select("doc_id", moved.alias("spans"))
        .where("size(spans) > 0")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _staged(rows: DataFrame) -> DataFrame:
    """Written to the shared checkpoint folder and read back.

    Each step is then done once, and Spark can drop its shuffle files before the
    next. Compressed files take a third of the room of a checkpoint.
    """
    folder = new_work_dir(rows.sparkSession, "repeats")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _by_id(docs: DataFrame) -> DataFrame:
    """Texts dealt by id, the same way each time, so that Spark shuffles them once for both joins."""
    return docs.select("doc_id", "text").repartition("doc_id")


def _kept(raw: bytes, spans) -> tuple[bytes, int]:
    """What remains of a text and how many runs were removed."""
    parts, end, runs = [], 0, 0
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if low > end or not runs:
            parts.append(raw[end:low])
            runs += 1
        end = max(end, high)
    return b"".join([*parts, raw[end:]]), runs


def _marks(docs: DataFrame) -> DataFrame:
    """``doc_id, repeat_marks`` of the documents with bytes to remove."""
    copies = docs.where("doc_id IS NOT NULL AND octet_length(text) >= 50").select(
        "doc_id", F.xxhash64("text").alias("text_key")
    )
    firsts = copies.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copied = copies.join(firsts, "text_key").where("doc_id > first_id").select("doc_id", F.lit(True).alias("copied")).distinct()
    return repeated_spans(docs).join(copied, "doc_id", "full").select(
        "doc_id", F.struct("copied", "spans").alias("repeat_marks")
    )


def _cut(text: str | None, copied: bool | None, spans) -> tuple[bytes, bytes, int]:
    """Encoded text, what remains of it, and the number of removed runs."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
    if copied is True:
        return raw, b"", 1
    return (raw, *(_kept(raw, spans) if spans is not None else (raw, 0)))


def removed_repeats(docs: DataFrame) -> DataFrame:
    """One row ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Texts are compared as UTF-8 and as they were given, not as earlier removals
    leave them. NULL counts as empty. Texts of fewer than 50 bytes lose nothing.
    Rows without a doc_id have no earlier document and stay whole; repeated rows
    have the same id, so they do not remove each other.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, copied, spans in zip(batch["text"], batch["copied"], batch["spans"]):
                raw, kept, runs = _cut(text, copied, spans)
                rows.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    marked = _by_id(docs).join(_marks(docs), "doc_id", "left").select("doc_id", "text", "repeat_marks.*")
    return map_documents(marked, measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, less the repeated passages in ``text``.

    A character that loses some of its bytes goes as a whole. Documents of which
    nothing is left are dropped; those that were empty before stay.
    """

    @F.pandas_udf("string")
    def rest(texts: pd.Series, marks: pd.DataFrame) -> pd.Series:
        parts = (_cut(*row)[1].decode("utf-8", "ignore") for row in zip(texts, marks["copied"], marks["spans"]))
        return pd.Series(list(parts), dtype=object)

    marked = docs.join(_marks(docs), "doc_id", "left")
    left = F.when(F.col("repeat_marks").isNull(), F.col("text")).otherwise(rest("text", "repeat_marks"))
    return marked.withColumn("text", left).where("repeat_marks IS NULL OR text <> ''").select(docs.columns)
