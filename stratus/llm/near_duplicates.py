"""Near duplicates: an exact join of documents whose word shingles have a Jaccard similarity of 80 % or more.

Jaccard distance is a metric, so a pivot tells which documents can be close to
each other.  Most documents share nothing and lie at the same distance from
every pivot; they are set apart first by counting shared shingles, which loses
no link.  The rest fall into regions of documents that share rare shingles.
Each region has a pivot, its most typical document.  Documents near the pivot
are linked through it.  The others are compared inside rings around the pivot,
each as wide as the largest distance of a link; by the triangle inequality
their partners lie in the same ring or the next, whose documents are copied
in.  Rings of any size are joined in blocks.

Links are kept as stars, never as all pairs of a group, and documents with
equal shingles are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.folds import small_side
from stratus.operators.graph import connected_components
from stratus.session import cut_lineage
from stratus.sources.tables import read_table

WORDS, PERCENT = 5, 80
SHARE = 0.3  # of a set's shingles that must be shared for it to be looked at closely, roughly
TOKENS_PER_BUCKET, BLOCK_SETS = 2_000_000, 1_000
WORDS_KEPT, TEXTS_AT_ONCE = 200_000, 2_500
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads bits
MANY = 0  # stands for several sets that have a shingle


class Shingler(dict):
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are what lies between ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle has one, made of all its words.
    """

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self) > WORDS_KEPT:
            self.clear()
        words = np.array([self[w] for w in (text or "").encode("utf-8", "surrogatepass").lower().split()], np.uint64)
        size = min(WORDS, len(words))
        out = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            out = (out ^ words[k:len(words) - size + 1 + k]) * MIX
            out ^= out >> np.uint64(31)
        return np.unique(out)


def set_id(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()) | 1)))


def least_shared(size, percent: int = PERCENT):
    """How many of ``size`` shingles a partner must have."""
    return -(-size * percent // 100)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, _text (a hash), n_shingles and set_id, which is null for a document without words."""
    def one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "_text": batch["_text"], "n_shingles": [len(s) for s in sets],
                                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], "Int64")})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("_text")).mapInPandas(
        one, f"doc_id {kind}, _text long, n_shingles long, set_id long")


def packed(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """A row per bucket: its number, and the bytes of each column's values there."""
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order], append=-1)) + 1
    for a, b in zip([0, *ends[:-1]], ends):
        yield int(bucket[order[a]]), *(c[order[a:b]].tobytes() for c in columns)


def unpacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def with_counts(rows: list[tuple], sets: np.ndarray, times: np.ndarray) -> list[tuple]:
    """``rows`` with counts of ``sets`` spread over them by set, so that no bucket receives those of every batch."""
    parts = {place: values for place, *values in packed(np.abs(sets // 2) % len(rows), sets, times)}
    return [(*row, *parts.get(i, (b"", b""))) for i, row in enumerate(rows)]


def shared_counts(docs: DataFrame, buckets: int, percent: int = PERCENT) -> DataFrame:
    """set_id and shared: at least how many of a set's smallest hashes another set has too.

    Two linked sets have ``SHARE`` of the smaller one's shingles in common
    among their smallest hashes, so only those travel.  A shingle that several
    sets of a batch have is sent once, without their names, which keeps
    common passages from flooding a bucket.
    """
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for texts in (batch["text"].iloc[k:k + TEXTS_AT_ONCE] for batch in batches
                      for k in range(0, len(batch), TEXTS_AT_ONCE)):
            sets = {set_id(s): s for s in map(shingles, texts) if len(s)}
            if not sets:
                continue
            parts = [s[:len(s) - least_shared(len(s), percent) + int(np.ceil(SHARE * len(s)))] for s in sets.values()]
            owner = np.repeat(np.array(list(sets), np.int64), [len(p) for p in parts])
            hashes, first, place, count = np.unique(
                np.concatenate(parts), return_index=True, return_inverse=True, return_counts=True)
            known, times = np.unique(owner[count[place] > 1], return_counts=True)
            names = np.where(count > 1, MANY, owner[first])
            rows = list(packed((hashes % np.uint64(buckets)).astype(np.int64), hashes, names))
            yield pd.DataFrame(with_counts(rows, known, times), columns=["bucket", "hashes", "names", "known", "times"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        """Counts by set, dealt by set for the next step."""
        hashes, names = unpacked(rows["hashes"], np.uint64), unpacked(rows["names"], np.int64)
        order = np.lexsort((names, hashes))
        hashes, names = hashes[order], names[order]
        apart = np.append(True, (hashes[1:] != hashes[:-1]) | (names[1:] != names[:-1]))
        hashes, names = hashes[apart], names[apart]
        same = hashes[1:] == hashes[:-1]
        shared = names[(np.append(same, False) | np.append(False, same)) & (names != MANY)]
        found, times = np.unique(shared, return_counts=True)
        found = np.append(found, unpacked(rows["known"], np.int64))
        times = np.append(times, unpacked(rows["times"], np.int64))
        return pd.DataFrame(packed(np.abs(found // 2) % buckets, found, times), columns=["part", "sets", "times"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sets, place = np.unique(unpacked(rows["sets"], np.int64), return_inverse=True)
        total = np.bincount(place, unpacked(rows["times"], np.int64), len(sets))
        return pd.DataFrame({"set_id": sets, "shared": total.astype(np.int64)})

    sent = docs.select("text").mapInPandas(
        deal, "bucket long, hashes binary, names binary, known binary, times binary")
    return sent.groupBy("bucket").applyInPandas(meet, "part long, sets binary, times binary") \
        .groupBy("part").applyInPandas(add, "set_id long, shared long")


def shingle_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """set_id and shingles of the sets in ``chosen`` (doc_id, set_id), read again from one document each."""
    def one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            right = [len(s) > 0 and set_id(s) == want for s, want in zip(sets, batch["set_id"])]
            yield pd.DataFrame({"set_id": batch["set_id"], "shingles": [s.view(np.int64) for s in sets]})[right]

    return docs.select("doc_id", "text").join(small_side(chosen), "doc_id").select("set_id", "text") \
        .mapInPandas(one, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def rare_shingles(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """set_id, shingle and common: the rarest shingles of each set, of which linked sets have one in common.

    Shingles that no other set has come first in that order but lead nowhere,
    so they are left out.  ``common`` is how widespread a set's shingles are.
    """
    each = sets.select("set_id", F.size("shingles").alias("_n"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("_often")).filter("_often > 1")
    own = Window.partitionBy("set_id")
    need = F.ceil(F.col("_n") * percent / 100)
    return (each.join(often, "shingle")
                .withColumn("_shared", F.count(F.lit(1)).over(own)).withColumn("common", F.sum("_often").over(own) / F.col("_n"))
                .filter(F.col("_shared") >= need)
                .withColumn("_rank", F.row_number().over(own.orderBy("_often", "shingle")))
                .filter(F.col("_rank") <= F.col("_shared") - need + 1).select("set_id", "shingle", "common"))


def linked(common: Column, left: Column, right: Column, percent: int) -> Column:
    return common * 100 >= (left + right - common) * percent


def join_block(own: pd.DataFrame, others: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the sets of two blocks, as few as connect what belongs together."""
    size = np.array([len(s) for s in others["shingles"]])
    names = np.concatenate([others["set_id"].to_numpy(), own["set_id"].to_numpy()])
    hashes = np.concatenate(others["shingles"].to_list())
    order = np.argsort(hashes, kind="stable")
    hashes, holder = hashes[order], np.repeat(np.arange(len(others)), size)[order]
    group, links = np.arange(len(names)), []
    for k, mine in enumerate(own["shingles"]):
        low, high = np.searchsorted(hashes, mine), np.searchsorted(hashes, mine, "right")
        many = high - low
        at = np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())
        common = np.bincount(holder[at], minlength=len(others))
        near = np.flatnonzero(common * 100 >= (size + len(mine) - common) * percent)
        me = len(others) + k
        for other in np.unique(group[near], return_index=True)[1]:
            if group[near[other]] != group[me]:
                links.append((names[me], names[near[other]]))
                group[group == group[near[other]]] = group[me]
    return pd.DataFrame(links, columns=["src", "dst"])


def region_links(members: DataFrame, percent: int = PERCENT, block: int = BLOCK_SETS) -> DataFrame:
    """src and dst: links that connect all sets of a region that belong together.

    ``members`` has region, set_id, shingles and common.
    """
    pivots = members.groupBy("region").agg(F.max(F.struct("common", "set_id"))["set_id"].alias("pivot"))
    centre = pivots.join(members.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("_centre")), "pivot")
    both = F.size(F.array_intersect("shingles", "_centre"))
    placed = members.join(centre, "region").withColumn("_common", both).select(
        "region", "set_id", "shingles", "pivot",
        linked(F.col("_common"), F.size("shingles"), F.size("_centre"), percent).alias("near"),
        (1 - F.col("_common") / (F.size("shingles") + F.size("_centre") - F.col("_common"))).alias("distance"))
    placed = cut_lineage(placed.withColumn(
        "ring", F.floor(F.col("distance") * 100 / (100 - percent) + 1e-9) if percent < 100 else F.lit(0)))
    through = placed.filter("near").select(F.col("set_id").alias("src"), F.col("pivot").alias("dst"))

    # What isn't linked through the pivot meets its own ring and both next to it.
    rest = placed.filter(~F.col("near"))
    around = placed.filter(F.col("set_id") != F.col("pivot")).withColumn("ring", F.explode(F.array(
        F.col("ring") - 1, F.col("ring"), F.col("ring") + 1)))
    parts = lambda df, name: df.groupBy("region", "ring").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias(name))
    blocks = parts(rest, "_own").join(parts(around, "_others"), ["region", "ring"])

    def dealt(df: DataFrame, mine: str, theirs: str) -> DataFrame:
        fresh = [F.col(c).alias(c) for c in ("region", "ring", "set_id", "shingles")]  # both sides come from one table
        return df.join(blocks, ["region", "ring"]).select(
            *fresh, F.pmod(F.xxhash64("set_id"), F.col(mine)).alias(mine),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(theirs) - 1)).alias(theirs))

    def join(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"src": [], "dst": []})
        return join_block(own, others, percent)

    keys = ["region", "ring", "_own", "_others"]
    inside = dealt(rest, "_own", "_others").groupBy(*keys).cogroup(
        dealt(around, "_others", "_own").groupBy(*keys)).applyInPandas(join, "src long, dst long")
    return through.union(inside)


def with_first(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, _text (a hash), n_shingles and _first, the smallest doc_id and _text of its group.

    Documents without words, or without an id, are in no group.
    """
    docs = docs.select("doc_id", "text")
    prints = cut_lineage(fingerprints(docs))
    known = prints.filter(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull())
    sets = known.groupBy("set_id").agg(F.min(F.struct("doc_id", "_text")).alias("_own"), F.first("n_shingles").alias("n"))
    total = prints.agg(F.sum("n_shingles")).first()[0] or 0
    counts = shared_counts(docs.filter("doc_id is not null"), max(1, total // (2 * TOKENS_PER_BUCKET)), percent)
    enough = F.ceil(F.col("n") * (SHARE * percent / 100) - 1e-6)
    chosen = sets.join(counts, "set_id").filter(F.col("shared") >= enough).select("_own.doc_id", "set_id")
    found = cut_lineage(shingle_sets(docs, chosen))
    rare = cut_lineage(rare_shingles(found, percent))
    star = rare.groupBy("shingle").agg(F.min("set_id").alias("dst"))
    regions = connected_components(rare.join(star, "shingle").select(F.col("set_id").alias("src"), "dst").distinct()
                                       .filter("src != dst"))
    members = regions.withColumnsRenamed({"node": "set_id", "component": "region"}) \
        .join(rare.select("set_id", "common").distinct(), "set_id").join(found, "set_id")
    links = cut_lineage(region_links(members, percent))
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "_group"})
    ends = groups.join(sets, "set_id").select("_group", "set_id", "_own")
    smallest = ends.groupBy("_group").agg(F.min("_own").alias("_linked"))
    by_set = sets.select("set_id", "_own").join(
        ends.join(smallest, "_group").select("set_id", "_linked"), "set_id", "left")
    return prints.join(by_set, "set_id", "left").select(
        "doc_id", "_text", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_linked", "_own")).alias("_first"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to, the
    document's own included.  Documents without words, or without an id, are
    linked with nothing.
    """
    return with_first(docs, percent).select(
        "doc_id", "n_shingles", F.coalesce("_first.doc_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without all but the first document, by id, of each group of near duplicates.

    All columns stay as they are; documents without words or without an id stay too.
    Different texts that share an id are told apart.
    """
    others = with_first(docs, percent).filter("doc_id != _first.doc_id or _text != _first._text").select("doc_id", "_text")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("_text"))
    return rows.join(small_side(others.distinct()), ["doc_id", "_text"], "left_anti").select("row.*")
