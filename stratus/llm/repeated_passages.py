"""Repeated passages: every long string that occurs more than once, found with sorted suffixes.

To sort suffixes in parallel, strings that may be equal have to meet.  Every
string of the wanted length has an anchor: the smallest hash of the short grams
inside it.  Equal strings have equal anchors.  Neighbouring strings of a text
with one anchor form a segment, and segments are grouped by anchor.  Grams that
many texts have count as large, so a common passage only is an anchor for
strings that lie wholly inside it, and those are equal everywhere.

Most segments have an anchor of their own, and copies of a segment are known by
a 128-bit hash.  Only one copy each of the segments that share an anchor with a
different one travels as text.  Buckets of them are sorted by suffix; where
neighbours in that order share a long enough prefix, the string is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.folds import small_side
from stratus.llm.intervals import stitch
from stratus.llm.suffixes import repeated_places, stretches
from stratus.session import cut_lineage, drop_scratch, scratch_location
from stratus.sources.tables import read_table

LENGTH = 400  # bytes
BUCKET_BYTES = 1_000_000  # of segments that are sorted together
ROWS_AT_ONCE = 20_000  # that a task gathers before it passes them on
PLACE_BITS = 20  # of an anchor's key hold its place, so longer texts are read in parts
SAMPLE_TEXTS, COMMON_TEXTS = 1000, 10  # a gram in so many texts of the sample is common
TABLE_BITS = 22
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, and so with an inverse modulo 2^64
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
END = b"\xff"  # never part of UTF-8


class Anchors:
    """Finds the anchor of each string of ``length`` bytes.  ``common`` are the cells of grams that count as large."""

    def __init__(self, length: int, common: np.ndarray):
        self.length, self.gram = length, max(length // 3, 1)
        self.common = np.zeros(1 << TABLE_BITS, bool)
        self.common[common] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def grams(self, text: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the gram that starts at each place."""
        if len(self.powers) <= len(text):
            size = 1 << len(text).bit_length()
            self.powers, self.inverses = (
                np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64)), dtype=np.uint64)
                for b in (BASE, np.uint64(pow(int(BASE), -1, 1 << 64))))
        total = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * self.powers[:len(text)], dtype=np.uint64))
        found = (total[self.gram:] - total[:-self.gram]) * self.inverses[:len(text) - self.gram + 1]
        found = (found ^ (found >> np.uint64(32))) * SPREAD
        return found ^ (found >> np.uint64(29))

    def cells(self, text: np.ndarray) -> np.ndarray:
        return np.unique(self.grams(text) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def segments(self, text: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
        """First string, end, anchor, and whether the anchor occurs twice, of each run of strings with one anchor."""
        grams = self.grams(text)
        large = self.common[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        keys = (grams >> np.uint64(1)) | (large.astype(np.uint64) << np.uint64(63))
        keys = (keys >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(keys), dtype=np.uint64)
        wide, width = 1, self.length - self.gram + 1
        while wide < width:  # the smallest key of each string, from ever longer stretches
            more = min(wide, width - wide)
            keys, wide = np.minimum(keys[:-more], keys[more:]), wide + more
        anchor = keys >> np.uint64(PLACE_BITS)
        begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        ends = np.append(begins[1:], len(keys))
        return zip(begins.tolist(), ends.tolist(), anchor[begins].tolist(), (keys[begins] != keys[ends - 1]).tolist())


def common_cells(texts: DataFrame, length: int) -> np.ndarray:
    """Cells of the grams that many of a bounded sample of texts have.  They only spread the work."""
    part = SAMPLE_TEXTS / max(texts.count(), 1)
    chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(part * (1 << 30)) + 1).select("text").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, total = Anchors(length, np.empty(0, np.int64)), np.zeros(1 << TABLE_BITS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                for at in range(0, len(data) - length + 1, 1 << PLACE_BITS):
                    total[anchors.cells(data[at:at + (1 << PLACE_BITS)])] += 1
        yield pd.DataFrame({"cell": np.flatnonzero(total >= COMMON_TEXTS)})

    return chosen.repartition(1).mapInPandas(count, "cell long").toPandas()["cell"].to_numpy(np.int64)


def cut_segments(texts: DataFrame, length: int, common: np.ndarray) -> DataFrame:
    """text_key, low, high (the strings of a segment), anchor, content (a hash) and twice, for each segment.

    A task cuts each text once, however many copies it meets.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)
    columns = ["text_key", "low", "high", "anchor", "content", "twice"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, seen, part = Anchors(length, shared.value), set(), (1 << PLACE_BITS) - length
        rows = []
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                if key in seen:
                    continue
                seen.add(key)
                whole = text.encode("utf-8", "surrogatepass")
                data = np.frombuffer(whole, np.uint8)
                for at in range(0, len(data) - length + 1, part):
                    for low, high, anchor, twice in anchors.segments(data[at:at + part + length - 1]):
                        low, high = at + low, at + high
                        rows.append((key, low, high, anchor, xxhash.xxh3_128_digest(whole[low:high + length - 1]), twice))
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    return texts.mapInPandas(cut, "text_key binary, low long, high long, anchor long, content binary, twice boolean")


def repeated_inside(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """text_key, low and high: which strings of the ``wanted`` segments occur in another one too, or twice in one."""
    volume = wanted.agg(F.sum(F.col("high") - F.col("low") + length - 1)).first()[0] or 0
    buckets = volume // BUCKET_BYTES + 1
    listed = wanted.groupBy("text_key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"),
                                            F.collect_list("anchor").alias("anchor"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows, columns = set(), [], ["bucket", "text_key", "low", "data"]
        for batch in batches:
            for key, text, *places in batch[["text_key", "text", "low", "high", "anchor"]].itertuples(index=False):
                if key not in seen:
                    seen.add(key)
                    whole = text.encode("utf-8", "surrogatepass")
                    rows += [(anchor % buckets, key, low, whole[low:high + length - 1]) for low, high, anchor in zip(*places)]
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text_key", "low"])
        found = repeated_places(np.frombuffer(END.join(rows["data"]) + END, np.uint8), length)
        begins = np.append(0, np.cumsum(rows["data"].str.len().to_numpy() + 1))
        found[(begins[1:, None] - np.arange(1, length + 1)).ravel()] = False  # strings that reach into the next segment
        spans = np.array(list(stretches(found)), np.int64).reshape(-1, 2)
        segment = np.searchsorted(begins, spans[:, 0], "right") - 1
        shift = rows["low"].to_numpy()[segment] - begins[segment]
        return pd.DataFrame({"text_key": rows["text_key"].to_numpy()[segment], "low": spans[:, 0] + shift, "high": spans[:, 1] + shift})

    data = texts.join(small_side(listed), "text_key").mapInPandas(read, "bucket long, text_key binary, low long, data binary")
    return data.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(solve, "text_key binary, low long, high long")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """text_key and spans, the bytes of each text (``text_key``, ``text``) that repeated strings cover."""
    spark = texts.sparkSession
    cut_segments(texts, length, common_cells(texts, length)).write.parquet(stored := scratch_location(spark, "segments"))
    segments = spark.read.parquet(stored)
    kinds = segments.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.max("twice").alias("twice"), F.min(F.struct("text_key", "low", "high")).alias("one"))
    kinds.write.parquet(counted := scratch_location(spark, "segment-kinds"))
    kinds = spark.read.parquet(counted)
    several = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("several"), F.max("twice").alias("any_twice")) \
        .filter("several or any_twice").select("anchor")
    wanted = kinds.join(several, "anchor").select("anchor", "one.*")
    copied = segments.join(kinds.filter("times > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    size = F.octet_length("text")
    copies = texts.filter(size >= length).groupBy("text_key").agg(
        F.count(F.lit(1)).alias("rows"), F.max(size).cast("long").alias("size")).filter("rows > 1")
    starts = repeated_inside(texts, wanted, length).union(copied.select("text_key", "low", "high")).union(
        copies.select("text_key", F.lit(0).cast("long"), F.col("size") - length + 1))
    covered = starts.select("text_key", "low", (F.col("high") + length - 1).alias("high"))
    spans = cut_lineage(stitch(covered, ["text_key"]).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct(F.col("low").alias("start"), F.col("high").alias("stop")))).alias("spans")))
    drop_scratch(spark, stored)
    drop_scratch(spark, counted)
    return spans


def text_key(text: Column) -> Column:
    """128 bits that tell texts apart."""
    return F.unhex(F.md5(text.cast("binary")))


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated, an array of start and stop, and kept, the text's other bytes.

    A byte is repeated if it belongs to a string of ``length`` bytes that
    starts somewhere else too, in any text of the table or in the same one.
    Texts are judged as UTF-8 bytes, and a null text counts as empty.  All
    copies of a passage go, the first one included.  Columns of ``docs`` with
    one of the two names are replaced.
    """
    docs = docs.drop("repeated", "kept")
    spans = repeated_spans(docs.filter("text is not null").select(text_key(F.col("text")).alias("text_key"), "text"), length)

    @F.pandas_udf("binary")
    def without(text: pd.Series, start: pd.Series, stop: pd.Series) -> pd.Series:
        out = []
        for data, starts, stops in zip(text, start, stop):
            if data is not None:
                data = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)]))
            out.append(data)
        return pd.Series(out, dtype=object)

    joined = docs.alias("docs").join(small_side(spans).alias("found"), text_key(F.col("docs.text")) == F.col("found.text_key"), "left")
    data, found = F.coalesce(F.col("docs.text"), F.lit("")).cast("binary"), F.col("found.spans")
    cut = without(F.when(found.isNotNull(), data), found["start"], found["stop"])
    return joined.select("docs.*", F.coalesce(found, F.array().cast("array<struct<start:bigint,stop:bigint>>")).alias("repeated"),
                         F.coalesce(cut, data).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is repeated, and a digest of the rest."""
    docs = remove_repeated(read_table(spark, root, "documents", ["doc_id", "text"]))
    size, left = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.octet_length("kept")
    return docs.select("doc_id", size.alias("n_bytes"), (size - left).alias("n_removed"),
                       F.size("repeated").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
