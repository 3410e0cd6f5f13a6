"""Suffix sorting in two stages, for finding long strings that occur twice in a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]  # odd constants that spread bits


def blocks(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the eight bytes that start there as a number that sorts like them, and a 64-bit hash of 64 bytes.

    Zeros follow the text, ``depth`` of them at least.
    """
    eight = np.concatenate([text, np.zeros(depth + 71, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        eight = (eight[:-size] << np.uint64(8 * size)) | eight[size:]
    hashed = eight
    for size in (8, 16, 32):
        hashed = hashed[:-size] * MIX[0] + (hashed[size:] ^ MIX[1])
        hashed = (hashed ^ (hashed >> np.uint64(32))) * MIX[1]
    return eight, hashed


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes sort before the one that starts a byte later.  The last one doesn't."""
    step = np.append(np.diff(text.astype(np.int16)), -1)
    decides = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


def sort_directly(places: np.ndarray, text_blocks: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes that start there, eight at a time and only where they differ."""
    words, hashed = text_blocks
    order = places[np.argsort(words[places], kind="stable")]
    first = np.append(True, words[order[1:]] != words[order[:-1]])  # begins a group of equal strings

    def in_differing_groups(among: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places whose group doesn't have one value throughout, and the number of each one's group."""
        group = np.cumsum(first[among])
        differs = np.zeros(len(among) + 1, bool)
        differs[group[1:][(value[1:] != value[:-1]) & ~first[among[1:]]]] = True
        return differs[group], group

    def tied(among: np.ndarray) -> np.ndarray:
        return among[~(first[among] & np.append(first, True)[among + 1])]

    waiting = np.arange(len(order))
    for start in range(8, depth, 64):
        waiting = tied(waiting)
        if not len(waiting):
            break
        part = waiting[in_differing_groups(waiting, hashed[order[waiting] + start])[0]]
        for at in range(start, min(start + 64, depth), 8):
            part = tied(part)
            if not len(part):
                break
            word = words[order[part] + at]
            differ, group = in_differing_groups(part, word)
            word, group, moving = word[differ], group[differ], part[differ]
            moved = np.lexsort((word, group))
            word, order[moving] = word[moved], order[moving[moved]]
            group = group[moved]
            first[moving[1:]] |= (word[1:] != word[:-1]) & (group[1:] == group[:-1])
    return order


def induce(text: np.ndarray, small: np.ndarray, sorted_small: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from that of the ones smaller than their successors.

    Buckets hold the suffixes with one first byte.  A scan through them in
    order meets each suffix before the larger one that starts a byte earlier,
    and appends that one to its bucket.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[text[-1]].append(np.array([len(text) - 1]))
    begins = np.searchsorted(text[sorted_small], np.arange(257))
    out = []

    def append_larger(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Appends what comes before ``scanned`` to later buckets, and returns what belongs to this one."""
        before = scanned[scanned > 0] - 1
        before = before[~small[before]]
        into = text[before]
        here, before, into = before[into == byte], before[into != byte], into[into != byte]
        order = np.argsort(into, kind="stable")
        ends = np.flatnonzero(np.diff(into[order].astype(np.int16), append=-1)) + 1
        for a, b in zip([0, *ends[:-1]], ends):
            buckets[into[order[a]]].append(before[order[a:b]])
        return here

    for byte in range(256):
        scanned = np.concatenate(buckets[byte]) if buckets[byte] else np.empty(0, np.int64)
        while len(scanned):
            out.append(scanned)
            scanned = append_larger(scanned, byte)
        own = sorted_small[begins[byte]:begins[byte + 1]]
        if len(own):
            out.append(own)
            append_larger(own, byte)
    return np.concatenate(out)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` (bytes) in the order of their suffixes, of which ``depth`` bytes count.

    Only suffixes smaller than their successors are sorted directly; scans
    through the buckets put the others in place.
    """
    if not len(text):
        return np.empty(0, np.int64)
    small = smaller_than_next(text)
    return induce(text, small, sort_directly(np.flatnonzero(small), blocks(text, depth), depth))


def repeated_places(text: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether the ``length`` bytes that start there start somewhere else too."""
    order, (words, hashed) = suffix_order(text, length), blocks(text, length)
    alike = np.arange(len(order) - 1)  # neighbours in the order whose common prefix is long enough so far
    for size, value in ((64, hashed), (8, words)):
        last = length - size
        for at in (*range(0, last, size), last) if last >= 0 and not (size == 8 and length >= 64) else ():
            alike = alike[value[order[alike] + at] == value[order[alike + 1] + at]]
    if length < 8:
        short = words >> np.uint64(64 - 8 * length)
        alike = alike[short[order[alike]] == short[order[alike + 1]]]
    found = np.zeros(len(text), bool)
    found[order[alike]] = found[order[alike + 1]] = True
    found[max(len(text) - length + 1, 0):] = False
    return found


def stretches(marked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where marked places begin and end."""
    edge = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return zip(edge[::2].tolist(), edge[1::2].tolist())
