"""Packing documents into training sequences of a fixed length by bin completion.

Documents become token ids and end with id 0.  Longer ones are cut into full
pieces.  Pieces are spread over groups by a hash, and each group is packed by
branch and bound: around the largest piece left, try the fillings that no
other filling dominates, least waste first, and give up a branch once its
waste rules out an improvement.  A best-fit packing is the solution to beat.
The search starts with its emptiest bins, since full ones can't be improved.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.sources.tables import read_table

CAPACITY = 2048
END = b"\0\0\0\0"
WORDS_KEPT = 150_000  # words whose ids a task remembers at once; a longer list starts anew
CHARS_PER_GROUP = 12_000_000
STEPS = 30_000  # of the search in a group, before the best packing so far is taken


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room.  Bins are lists of lengths."""
    bins: list[list[int]] = []
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r is set while a bin has exactly r free
    for n in sorted(lengths, reverse=True):
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(n)
        by_room.setdefault(room - n, []).append(chosen)
        rooms |= 1 << (room - n)
    return bins


def _fillings(left: dict[int, int], room: int, steps: list[int]) -> Iterator[list[int]]:
    """Undominated ways to fill ``room`` from the lengths ``left``, from the longest piece down.

    A filling is dominated if some of its pieces could give way to one longer
    unused piece that still fits, or several to one of the same length: they
    could then go where that one was.  Each step takes one from ``steps[0]``,
    and there are no more fillings once that is used up.
    """
    lengths = sorted((n for n, k in left.items() if k and n <= room), reverse=True)
    every = sum(1 << n for n in lengths)

    def dominated(chosen: list[int], free: int) -> bool:
        unused = every
        for n in set(chosen):
            if chosen.count(n) == left[n]:
                unused &= ~(1 << n)
        single, several = {0, *chosen}, set()
        sums = {0}
        for n in chosen:
            several |= {s + n for s in sums if s}
            sums |= {s + n for s in sums}
        return any(unused >> (s + 1) & ((1 << free) - 1) for s in single) or \
            any(unused >> s & ((1 << free + 1) - 1) for s in several)

    def fill(at: int, free: int, chosen: list[int]) -> Iterator[list[int]]:
        for i in range(at, len(lengths)):
            n = lengths[i]
            if steps[0] <= 0:
                return
            if n <= free and chosen.count(n) < left[n]:
                steps[0] -= 1
                yield from fill(i, free - n, [*chosen, n])
        steps[0] -= 1
        if not dominated(chosen, free):
            yield chosen

    yield from fill(0, room, [])


def complete_bins(lengths: list[int], capacity: int = CAPACITY, steps: int = STEPS) -> list[list[int]]:
    """The fewest bins found for the lengths, each a list of lengths of at most ``capacity`` together.

    The pieces of the emptiest bins are packed anew, first of as few as could
    save one and then of twice as many each time, for ``steps`` steps in all.
    All pieces together get as many steps again.  The search ends early when
    the packing meets the bound given by the total length.
    """
    best = sorted(best_fit(lengths, capacity), key=sum)
    least, count, left = -(-sum(lengths) // capacity), 2, steps
    while len(best) > least and count < len(best) and left > 0:
        free = capacity * count - sum(map(sum, best[:count]))
        if free >= capacity:
            found, used = search([n for b in best[:count] for n in b], capacity, max(1, left // 2))
            left -= used
            if len(found) < count:
                best, count = sorted(found + best[count:], key=sum), 2
                continue
        count = 2 * count if free >= capacity else count + 1
    if len(best) > least:
        found, _ = search(lengths, capacity, steps)
        best = min(best, found, key=len)
    return best


def search(lengths: list[int], capacity: int, steps: int) -> tuple[list[list[int]], int]:
    """The fewest bins found for the lengths within ``steps`` steps, and the steps taken.  It always holds every piece."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    least = -(-total // capacity)
    if len(best) <= least:
        return best, 0
    left: dict[int, int] = {}
    for n in lengths:
        left[n] = left.get(n, 0) + 1
    done: list[list[int]] = []
    open_: list[Iterator[list[int]]] = []
    waste, budget = [0], [steps]

    def branch() -> Iterator[list[int]]:
        """The fillings around the largest piece left; a fullest one comes first."""
        top = max(n for n, k in left.items() if k)
        left[top] -= 1
        found = _fillings(left, capacity - top, budget)
        head = sorted((f for _, f in zip(range(32), found)), key=lambda f: -sum(f))
        left[top] += 1
        for chosen in head:
            yield [top, *chosen]
        for chosen in found:
            yield [top, *chosen]

    open_.append(branch())
    while open_ and budget[0] > 0 and len(best) > least:
        if len(done) == len(open_):  # back from a branch: its filling is free again
            for n in done.pop():
                left[n] += 1
            waste.pop()
        chosen = next(open_[-1], None)
        budget[0] -= 1
        if chosen is None:
            open_.pop()
            continue
        lost = waste[-1] + capacity - sum(chosen)
        if -(-(total + lost) // capacity) >= len(best):
            continue
        for n in chosen:
            left[n] -= 1
        done.append(chosen)
        waste.append(lost)
        if any(left.values()):
            open_.append(branch())
        else:
            best = [list(b) for b in done]
            for n in done.pop():
                left[n] += 1
            waste.pop()
    return best, steps - budget[0]


class WordPieces:
    """Token ids of many words in one call, for byte-level vocabularies that lower-case words and mark their ends.

    Merging by the rank of the result is the same as merging by the rank of
    the pair, since each token of such a vocabulary has one pair that makes it
    and is its own encoding.  A space stands for the end mark, which belongs
    to the last byte from the start; a line break ends a word.
    """

    STEPS = ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]
    SAFE = regex.compile(r"[!-~\xa1-\u012f\u0131-\u024f]+")  # letters that any Unicode version lower-cases alike

    def __init__(self, vocabulary: dict) -> None:
        model, mark = vocabulary["model"], vocabulary["model"]["end_of_word_suffix"]
        self.added = [token["content"] for token in vocabulary.get("added_tokens", [])]
        self.parts = regex.compile(vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        byte = {chr(b): b for b in shown} | {
            chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

        def plain(token: str) -> bytes:
            return bytes(byte[c] for c in token.removesuffix(mark)) + b" " * token.endswith(mark)

        tokens = [*(c + mark for c in byte), *("".join(pair) for pair in model["merges"]), *byte]
        self.ids = np.array([model["vocab"][t] for t in tokens], "<u4")
        self.line = len(tokens) - 256 + list(byte.values()).index(10)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", special_tokens={},
                                        mergeable_ranks={plain(t): k for k, t in enumerate(tokens)})

    @classmethod
    def fit(cls, vocabulary: dict) -> bool:
        """Whether the vocabulary is of this kind."""
        kinds = [[part["type"] for part in (vocabulary.get(step) or {}).get(name, [])]
                 for step, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        return kinds == list(cls.STEPS) and bool(vocabulary["model"].get("end_of_word_suffix"))

    def take(self, word: str) -> bool:
        """Whether a word can be looked up here; words with special tokens inside can't."""
        return bool(self.SAFE.fullmatch(word)) and not any(token in word for token in self.added)

    def __call__(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, in order."""
        marked = self.parts.sub(r"\g<0> ", "\n".join([*words, ""]).lower())
        found = np.array(self.merges.encode_ordinary(marked), np.int64)
        ends = np.flatnonzero(found == self.line)
        data = self.ids[found].tobytes()
        return (data[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist()))


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    The tokenizer must drop white space and never join words across it, as
    word-level vocabularies do; a word's ids are then the same in any text,
    and each is looked up once.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer, self.words = Tokenizer.from_str(vocabulary), {}
        self.pieces = WordPieces(rules) if WordPieces.fit(rules := json.loads(vocabulary)) else None

    def learn(self, new: list[bytes]) -> None:
        """Looks up words: the usual ones together, which is faster, and the others by the tokenizer."""
        usual, others = {}, {}
        for word in new:
            text = word.decode("utf-8")
            (usual if self.pieces and self.pieces.take(text) else others)[word] = text
        if usual:
            self.words.update(zip(usual, self.pieces(list(usual.values()))))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False)):
            self.words[word] = np.array(found.ids, dtype="<u4").tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [t.encode("utf-8").split() for t in texts]
        if len(self.words) > WORDS_KEPT:
            self.words = {}
        self.learn(list(set().union(*split).difference(self.words)))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids (binary) of every piece of at most ``capacity`` ids.

    A null or empty text has one piece that holds id 0 alone.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(vocabulary)  # goes with the task, so that its words don't take memory from later jobs
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc, ids in zip(part["doc_id"], encode([t or "" for t in part["text"]])):
                    ids += END
                    rows += [(doc, k // capacity, k, min(capacity, len(ids) // 4 - k), ids[4 * k:4 * (k + capacity)])
                             for k in range(0, len(ids) // 4, capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
         text_col: str = "text", chars_per_group: int = CHARS_PER_GROUP) -> DataFrame:
    """The pieces of all documents with the sequence each goes to and its offset there.

    Sequences are numbered by group, so numbers have gaps.  Each group, about
    ``chars_per_group`` characters of text, may leave one sequence partly
    empty.  Repeated documents are packed as often as they occur.
    """
    chars = docs.agg(F.sum(F.length(text_col) + 8)).first()[0] or 0
    groups = max(1, -(-chars // chars_per_group))
    rows = pieces(docs, vocabulary, capacity, id_col, text_col)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], kind="stable").reset_index(drop=True)
        lengths = group["length"].to_numpy()
        waiting = {int(n): list(rows) for n, rows in group.groupby("length").indices.items()}
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for k, lengths_in in enumerate(complete_bins([int(n) for n in lengths], capacity)):
            at = 0
            for n in lengths_in:
                row = waiting[n].pop()
                sequence[row], offset[row] = k, at
                at += n
        return group.assign(sequence_id=sequence + (int(group["group"].iloc[0]) << 32), offset=offset).drop(
            columns="group")

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("group").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or the word-level one in the folder that TOKENIZER_DIR names.

    Its text travels to the executors with the task, so they need no copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece's ids."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return pack(docs, read_vocabulary(tokenizer)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
