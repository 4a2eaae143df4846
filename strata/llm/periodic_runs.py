"""Passages that repeat periodically: loops of words as broken crawlers and language models write them.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) that no neighbouring word extends.  Only
runs of at least ``LEAST_LENGTH`` words and three periods count.

Every run has a Lyndon root: a word sequence smaller than all its own ends, in one of the two orders of the alphabet, and that root is
the longest such sequence from its place.  So there are two candidates for a period at each word.  How far a candidate repeats to the
right and to the left is the longest common extension of two places, forwards and backwards.  It is found in constant time from Ukkonen's
suffix trees of the passage and of its reversal: on the tree's Euler tour, it is the least depth passed between two leaves.

Most texts need no tree.  In a run, every eight neighbouring words occur a second time, so the trees are built only for stretches of
words that lie in such repeats within their own stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import EXACT, SPACED_WORDS, hash_runs, hash_words, map_batches, mix, text_chunks

LEAST_LENGTH = 24
LEAST_PERIODS = 3
#: Words of a window that occurs twice in every run: at most a third of the least length.
WINDOW = 8


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree of symbols from 1 on, ending in a 0 of its own.

    Returns each node's parent, where its edge begins and ends in the symbols, and the leaves by the suffix they stand for.
    """
    n, size = len(symbols), max(symbols) + 1
    parent, begin, end, link, leaves = [0], [0], [0], [0], []
    go: dict[int, int] = {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * size + symbols[edge]
            child = go.get(key)
            if child is None:
                above = node
            else:
                span = end[child] - begin[child]
                if length >= span and end[child] <= i:
                    node, edge, length = child, edge + span, length - span
                    continue
                at = begin[child] + length
                if symbols[at] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                above = len(parent)
                parent.append(node)
                begin.append(begin[child])
                end.append(at)
                link.append(0)
                go[key] = above
                go[above * size + symbols[at]] = child
                parent[child], begin[child] = above, at
            leaf = len(parent)
            go[above * size + symbol] = leaf
            leaves.append(leaf)
            parent.append(above)
            begin.append(i)
            end.append(n)
            link.append(0)
            if unlinked:
                link[unlinked] = above
            unlinked = above if child is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return parent, begin, end, leaves


class Extensions:
    """Longest common extensions of any two places of a symbol sequence, and the order of its suffixes."""

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]
        parent, begin, end, leaves = suffix_tree(text)
        first = np.array(text)[begin]
        self.parent = parent
        self.depth = self._depths(parent, np.array(end) - np.array(begin))
        self.suffix = np.full(len(parent), -1)
        self.suffix[leaves] = np.arange(len(leaves))
        self.rank, common = self._tour(first)
        self.falling = self._tour(np.where(first, -first, first.min() - first.max() - 1))[0]
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _depths(parent: list[int], spans: np.ndarray) -> list[int]:
        """How many symbols lead to each node; a split puts a parent after its child, so those are followed upwards."""
        depth, spans = [-1] * len(parent), spans.tolist()
        depth[0] = 0
        for node in range(len(parent)):
            path = []
            while depth[node] < 0:
                path.append(node)
                node = parent[node]
            total = depth[node]
            for below in reversed(path):
                total += spans[below]
                depth[below] = total
        return depth

    def _tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree, children by ``order``: each suffix's leaf number, and the least depth passed before each leaf."""
        above = np.array(self.parent)
        children = np.lexsort((-order, above))
        children = children[children != 0]
        bounds = np.searchsorted(above[children], np.arange(len(above) + 1)).tolist()
        children, suffix, depth, parent = children.tolist(), self.suffix.tolist(), self.depth, self.parent
        rank, common, stack, low = [0] * (len(suffix)), [], [0], 0
        after_leaf = False
        while stack:
            node = stack.pop()
            if after_leaf:
                low, after_leaf = depth[parent[node]], False
            if suffix[node] >= 0:
                rank[suffix[node]] = len(common)
                common.append(low)
                after_leaf = True
            else:
                stack += children[bounds[node] : bounds[node + 1]]
        return np.array(rank[: len(common)]), np.array(common)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are the same from places ``a`` and ``b`` on, which must differ; the end counts as a place."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _root_lengths(rank: np.ndarray) -> np.ndarray:
    """The longest Lyndon sequence from each place ends where a smaller suffix begins."""
    ranks, found, open_places = rank.tolist(), [0] * (len(rank) - 1), []
    for i, own in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > own:
            at = open_places.pop()
            found[at] = i - at
        open_places.append(i)
    return np.array(found, np.int64)


def find_runs(symbols: np.ndarray, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs of a sequence of whole numbers: start, length and period, a row each, sorted."""
    n = len(symbols)
    if n < 2:
        return np.empty((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    onwards, backwards = Extensions(symbols), Extensions(symbols[::-1])
    period = np.concatenate([_root_lengths(onwards.rank), _root_lengths(onwards.falling)])
    at = np.concatenate([np.arange(n), np.arange(n)])
    fits = period * least_periods <= n
    at, period = at[fits], period[fits]
    right = onwards.common(at, at + period)
    left = backwards.common(n - at, n - at - period)
    length = left + period + right
    kept = length >= np.maximum(least_length, least_periods * period)
    return np.unique(np.stack([at - left, length, period], axis=1)[kept], axis=0)


def _stretches(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end word of each stretch that may hold runs: all of its windows occur twice in it."""
    at = np.arange(len(words))
    bounds = first
    while len(at):
        windows, begins, runs = hash_runs(words[at], bounds, WINDOW, whole_if_short=False)
        owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(runs))
        _, which, counts = np.unique(mix(windows + mix(owner)), return_inverse=True, return_counts=True)
        steps = np.zeros(len(at) + 1, np.int64)
        begins = begins[counts[which] > 1]
        np.add.at(steps, begins, 1)
        np.add.at(steps, begins + WINDOW, -1)
        covered = np.cumsum(steps[:-1]) > 0
        cut = np.zeros(len(at) + 1, bool)
        cut[bounds] = True
        starts = covered & (cut[:-1] | ~np.append(False, covered[:-1]))
        ends = covered & (cut[1:] | ~np.append(covered[1:], False))
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        long_enough = ends - starts >= LEAST_LENGTH
        starts, ends = starts[long_enough], ends[long_enough]
        sizes = ends - starts
        if sizes.sum() == len(at):
            yield from zip(at[starts].tolist(), (at[ends - 1] + 1).tolist(), strict=True)
            return
        bounds = np.append(0, np.cumsum(sizes))
        at = at[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]


def _collapse(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    joined = first[1:] - 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[kept]
    steps = np.zeros(len(data) + 1, np.int8)
    steps[begins[kept]] += 1
    steps[ends[kept]] -= 1
    taken = np.cumsum(steps[:-1], dtype=np.int8) > 0
    followed = np.flatnonzero(text[1:] == text[:-1])
    blanks = ends[kept][followed]
    data = data.copy()
    data[blanks], taken[blanks] = 32, True
    places = np.append(0, np.cumsum(taken))[offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(joined), pa.py_buffer(places.tobytes()), pa.py_buffer(data[taken].tobytes())).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the periodic runs of each document, and cut each down to its first period.

    New columns, which replace any of the same name: ``runs`` (``start`` as word number, ``length`` and ``period``, by start and then
    period) and ``collapsed``, the text without the words that any run holds after its first period, joined by single blanks.  Words
    are runs without ASCII white space.  Null and empty texts have no words.  ``keep`` names the columns to return, all by default.

    A passage needs about a kilobyte of memory for each of its words, and only while it is searched.
    """
    new = {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    rows = docs.select(F.col(f"`{text}`").alias("__text"), *(F.col(f"`{c}`") for c in keep))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words, begins, ends, first = hash_words(data, offsets, SPACED_WORDS, EXACT)
                dropped = np.zeros(len(words) + 1, np.int64)
                found: list[list[dict]] = [[] for _ in offsets[1:]]
                for a, b in _stretches(words, first):
                    own = find_runs(words[a:b])
                    np.add.at(dropped, own[:, 0] + own[:, 2] + a, 1)
                    np.add.at(dropped, own[:, 0] + own[:, 1] + a, -1)
                    doc = int(np.searchsorted(first, a, "right")) - 1
                    found[doc] += [{"start": s + a - int(first[doc]), "length": n, "period": p} for s, n, p in own.tolist()]
                runs += found
                texts.append(_collapse(data, offsets, begins, ends, first, np.cumsum(dropped[:-1]) == 0))
            if texts:
                kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(runs, kind), pa.concat_arrays(texts)], names=[*keep, *new])

    schema = rows.select(*(F.col(f"`{c}`") for c in keep), *(F.lit(None).cast(kind).alias(c) for c, kind in new.items())).schema
    return map_batches(rows, search, schema)
