"""Documents scored by masked pseudo-likelihood.

A small network reads the two words on either side of a position and gives a probability to every
word that could stand there. A document's score is the sum of the log probabilities of its own
words, each predicted as if it were masked. Fluent text scores high per word, word salad low.

Words that are frequent enough in the corpus are leaves of a binary tree, short branches for the
most frequent ones. The network decides at each fork between root and leaf, so a word costs the
logarithm of the vocabulary, which grows with about the square root of the corpus. All rarer words
share one leaf and are spelled from there, each byte given the one before it, so different words
have probabilities of their own.

The network is trained where the text lies: every task trains a copy on its own part of the corpus,
and the copies are averaged, each weight by how often a copy used it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm import words
from tremorlake.llm.tables import written

SIDE = 2     # words read on each side
HIDDEN = 32  # the last unit is always 1, so its weights are biases
# Words have a leaf from two occurrences on, and in large corpora from this part of the square root of all words.
LEAF_SHARE = 1 / 64
# Every text is trained on in one of the passes, at all of its positions; between passes the copies are averaged.
PASSES = 2
BATCH = 1024
TOP = 64     # forks nearest the root that are decided for all positions at once
BLOCK = 256  # weights are averaged in blocks of so many rows
LONG = 12    # rows from which on a run is summed by itself
ONES = np.ones(2 * SIDE * BATCH, np.float32)
EDGE = 256   # stands for the start and the end of a spelled word


@dataclass
class WordTree:
    """The forks between the root and each word id, and the side taken at each (0 or 1).

    Forks are numbered from the rarest to the root. The last ones, the top of the tree, are passed by most
    positions, so they are kept as a table of turns with a row for every way out of the top.
    """

    first: np.ndarray  # where each id's forks below the top begin in the next
    ways: np.ndarray   # twice the fork, plus the side taken there
    sizes: np.ndarray  # number of each id's forks below the top
    exits: np.ndarray  # each id's way out of the top: its row in the next
    turns: np.ndarray  # at each fork of the top: 1 for side 1, -1 for side 0, 0 where it isn't passed
    odds: np.ndarray   # log odds of side 1 at each fork, by the counts below it

    def __post_init__(self) -> None:
        self.passed = np.flatnonzero(self.turns)  # in the table of turns, read row by row
        self.passes = np.count_nonzero(self.turns, axis=1)  # number of them in each row

    @classmethod
    def of(cls, counts: np.ndarray) -> WordTree:
        """The tree with the fewest forks per word, by joining the two rarest parts again and again."""
        leaves = len(counts)
        order = np.argsort(counts, kind="stable")
        sizes, parts, joined = counts[order].tolist(), order.tolist(), []
        up, side = np.zeros(2 * leaves - 1, np.int64), np.zeros(2 * leaves - 1, np.int8)
        odds = np.zeros(leaves - 1, np.float32)
        leaf = done = 0
        for fork in range(leaves - 1):
            pair = []
            for taken in (0, 1):
                if leaf < leaves and (done >= len(joined) or sizes[leaf] <= joined[done]):
                    part, size, leaf = parts[leaf], sizes[leaf], leaf + 1
                else:
                    part, size, done = leaves + done, joined[done], done + 1
                up[part], side[part] = fork, taken
                pair.append(size)
            joined.append(sum(pair))
            odds[fork] = np.log(pair[1] / pair[0])
        top = max(0, leaves - 1 - TOP)  # the first fork of the top
        turns = np.zeros((leaves - 1 - top, 2, leaves - 1 - top), np.float32)
        for fork in range(leaves - 2, top - 1, -1):
            if fork < leaves - 2:  # the last fork is the root
                turns[fork - top] = turns[up[leaves + fork] - top, side[leaves + fork]]
            turns[fork - top, :, fork - top] = -1, 1
        owner, ways = [], []
        exits = np.zeros(leaves, np.int64)
        ids = at = np.arange(leaves)
        while len(at):
            below = up[at] < top
            out = ~below
            exits[ids[out]] = 2 * (up[at][out] - top) + side[at][out]
            ids, at = ids[below], at[below]
            owner.append(ids)
            ways.append(2 * up[at] + side[at])
            at = leaves + up[at]
        owner = np.concatenate(owner)
        order, sizes = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=leaves)
        return cls(np.cumsum(sizes) - sizes, np.concatenate(ways)[order], sizes, exits, turns.reshape(-1, turns.shape[-1]),
                   odds)

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice, int]]]:
        """Forks below the top, and sides, of all ``ids`` in a row. These must be ordered by their number of forks;
        for each number but 0 come the slice of ids that have it, that of their forks, and the number."""
        sizes = self.sizes.take(ids)
        begin = np.cumsum(sizes) - sizes
        ways = self.ways.take(places_of_runs(self.first.take(ids), sizes))
        low = np.flatnonzero(np.diff(sizes, prepend=0))
        runs = [(slice(i, j), slice(begin[i], begin[i] + (j - i) * sizes[i]), sizes[i])
                for i, j in zip(low.tolist(), [*low[1:].tolist(), len(ids)])]
        return ways >> 1, (ways & 1).astype(np.float32), runs

    def top_paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forks passed at the top, as places in a table of ``ids`` by forks of the top, and the turns taken there."""
        exits = self.exits.take(ids)
        sizes = self.passes.take(exits)
        at = self.passed.take(places_of_runs((np.cumsum(self.passes) - self.passes).take(exits), sizes))
        turns = self.turns.take(at)
        at += np.repeat((np.arange(len(ids)) - exits) * self.turns.shape[1], sizes)
        return at, turns

    def ordered(self, ids: np.ndarray) -> np.ndarray:
        """Where to find ``ids`` in the order that ``paths`` needs, equal ones together, since they pass the same forks."""
        return sorted_order(self.sizes.take(ids) * len(self.sizes) + ids)[0]


@dataclass
class WindowNetwork:
    """Word vectors, scaled by place, summed and squashed, then a decision at each fork of the tree.

    Id 0 is beyond the text, then come words with a leaf of their own; the last id is all others.
    """

    known: np.ndarray      # hashes of words with their own leaf, sorted
    tree: WordTree
    spelling: np.ndarray   # log probability of each byte or the end, given the one before it or the start
    weights: np.ndarray    # rows of HIDDEN: one for each id, fork and place, and the bias

    @classmethod
    def fresh(cls, known: np.ndarray, counts: np.ndarray | None = None, others: int = 0,
              spelled: np.ndarray | None = None) -> WindowNetwork:
        """Starts from the frequencies of words: ``counts`` of the known ones, and of all ``others``."""
        order = np.argsort(known)
        counts = np.ones(len(known)) if counts is None else counts[order]
        tree = WordTree.of(np.concatenate([[1.0], counts, [others + 1.0]]))
        size = len(known) + 2
        weights = np.zeros((2 * size + 2 * SIDE, HIDDEN), np.float32)
        weights[:size] = np.random.default_rng(7).normal(0, 0.3, (size, HIDDEN))
        weights[size:2 * size - 1, -1] = tree.odds
        weights[2 * size - 1:-1] = np.random.default_rng(8).normal(0, 1, (2 * SIDE, HIDDEN))
        return cls(known[order], tree, spelling_table(spelled), weights)

    @property
    def size(self) -> int:
        """Number of word ids."""
        return len(self.known) + 2

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        ids = np.full(len(hashes), self.size - 1)
        if len(self.known):
            shift, begin = self.shelves
            at = begin.take((hashes >> shift).view(np.int64))
            behind = np.flatnonzero(self.known.take(at) < hashes)
            for _ in range(3):
                at[behind] += 1
                np.minimum(at, len(self.known) - 1, out=at)
                behind = behind[self.known.take(at.take(behind)) < hashes.take(behind)]
            at[behind] = np.minimum(np.searchsorted(self.known, hashes.take(behind)), len(self.known) - 1)
            own = np.flatnonzero(self.known.take(at) == hashes)
            ids[own] = at.take(own) + 1
        return ids

    @cached_property
    def shelves(self) -> tuple[np.uint64, np.ndarray]:
        """Where known hashes with the same first bits begin, and how far to shift a hash to get these bits. Hashes are
        spread evenly, so a word is found there or a few places on."""
        bits = len(self.known).bit_length() + 1
        shift = np.uint64(64 - bits)
        counts = np.bincount((self.known >> shift).view(np.int64), minlength=1 << bits)
        return shift, np.minimum(np.cumsum(counts) - counts, len(self.known) - 1)

    @property
    def top(self) -> slice:
        """Rows of weights of the forks at the top of the tree."""
        return slice(2 * self.size - 1 - self.tree.turns.shape[1], 2 * self.size - 1)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """Hidden units for the vectors of neighbouring words (positions x places x HIDDEN)."""
        units = np.einsum("nph,ph->nh", around, self.weights[2 * self.size - 1:-1])
        units += self.weights[-1]
        # The hyperbolic tangent, by way of the faster exponential.
        units *= -2
        units = 2 * chances(units) - 1
        units[:, -1] = 1
        return units

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each target id between its neighbours."""
        result = np.empty(len(target), dtype=np.float64)
        for low in range(0, len(target), 4096):
            near, ids = context[low:low + 4096], target[low:low + 4096]
            order = self.tree.ordered(ids)
            ids = ids.take(order)
            forks, sides, runs = self.tree.paths(ids)
            # Neighbours are read in the order of the text, where each comes up again at once.
            units = self.hidden(self.weights.take(near, axis=0)).take(order, axis=0)
            passed, turns = self.tree.top_paths(ids)
            odds = units @ self.weights[self.top].T
            total = np.bincount(passed // odds.shape[1], costs(-turns * odds.take(passed)), minlength=len(ids))
            below = costs((1 - 2 * sides) * decisions(units, self.weights.take(self.size + forks, axis=0), runs))
            for who, at, n in runs:
                total[who] += below[at].reshape(-1, n).sum(1)
            result[low + order] = -total
        return result

    def word_log_probabilities(self, chunk: words.Chunk, found: words.Words, context: np.ndarray,
                               target: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each word itself, spelled if it has no leaf of its own."""
        result = self.log_probabilities(context, target)
        rare = np.flatnonzero(target == self.size - 1)
        if len(rare):
            before, after, begin = spelled_pairs(*word_bytes(chunk, found, rare))
            result[rare] += np.add.reduceat(self.spelling[before, after], begin)
        return result


def sorted_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of whole numbers, and the numbers in it. Each is sorted with its place, faster than by ``np.argsort``."""
    bits = len(keys).bit_length()
    both = keys << bits
    both |= np.arange(len(keys))
    both.sort()
    return both & ((1 << bits) - 1), both >> bits


def places_of_runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of runs of so many ``sizes`` that begin at ``first``, one run after another."""
    at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    at += np.arange(len(at))
    return at


def chances(against: np.ndarray) -> np.ndarray:
    """Probabilities from the log odds against them, which are overwritten."""
    np.exp(against, out=against)
    against += 1
    return np.reciprocal(against, out=against)


def costs(against: np.ndarray) -> np.ndarray:
    """Minus the log probability of each decision, from the log odds against it."""
    return np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))


def decisions(units: np.ndarray, forks: np.ndarray, runs: list[tuple[slice, slice, int]]) -> np.ndarray:
    """Log odds of side 1 at every fork below the top, for every position."""
    odds = np.empty(len(forks), np.float32)
    for who, at, n in runs:
        np.einsum("mnh,mh->mn", forks[at].reshape(-1, n, HIDDEN), units[who], out=odds[at].reshape(-1, n))
    return odds


def sums_of_runs(rows: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of rows, longest run first. Much faster than ``np.add.reduceat`` where most runs are short."""
    total = rows.take(begin, axis=0)
    long, *ends = np.searchsorted(-sizes, [-LONG, *range(-1, -LONG, -1)]).tolist()
    for i, (low, size) in enumerate(zip(begin[:long].tolist(), sizes[:long].tolist())):
        np.dot(ONES[:size], rows[low:low + size], out=total[i])
    for more, end in enumerate(ends, 1):
        if end > long:
            total[long:end] += rows.take(begin[long:end] + more, axis=0)
    return total


class Trainer:
    """Adaptive gradient descent on one copy of the network."""

    def __init__(self, network: WindowNetwork, rate: float = 0.2) -> None:
        self.net, self.rate = replace(network, weights=network.weights.copy()), rate
        self.sums = np.ones_like(network.weights)
        self.weight_rows, self.sum_rows = whole_rows(self.net.weights), whole_rows(self.sums)
        self.steps = 0
        self.predicted, self.read = np.zeros(network.size, np.int64), np.zeros(network.size, np.int64)

    @property
    def seen(self) -> np.ndarray:
        """How often each row of weights was used."""
        tree, size = self.net.tree, self.net.size
        seen = np.full(len(self.net.weights), self.steps, np.float32)
        seen[:size] = self.read
        owner = np.repeat(np.arange(size), tree.sizes)
        seen[size:2 * size - 1] = np.bincount(tree.ways >> 1, self.predicted[owner], minlength=size - 1)
        seen[self.net.top] = np.bincount(tree.exits, self.predicted, minlength=len(tree.turns)) @ np.abs(tree.turns)
        return seen

    def step(self, context: np.ndarray, target: np.ndarray) -> None:
        net, weights = self.net, self.net.weights
        self.steps += 1
        np.add.at(self.predicted, target, 1)
        order = net.tree.ordered(target)
        context, target = context.take(order, axis=0), target.take(order)
        forks, sides, runs = net.tree.paths(target)
        forks += net.size
        around, places = weights.take(context, axis=0), weights[2 * net.size - 1:-1]
        units, rows = net.hidden(around), weights.take(forks, axis=0)
        passed, turns = net.tree.top_paths(target)
        top = weights[net.top]
        odds = units @ top.T
        top_error = np.zeros_like(odds)
        top_error.put(passed, -turns * chances(turns * odds.take(passed)))
        error = chances(-decisions(units, rows, runs)) - sides
        back = top_error @ top
        for who, at, n in runs:
            back[who] += np.einsum("mn,mnh->mh", error[at].reshape(-1, n), rows[at].reshape(-1, n, HIDDEN))
        back *= 1 - units ** 2
        owner = np.repeat(np.arange(len(target)), net.tree.sizes.take(target))
        last = slice(net.top.start, len(weights))  # the top of the tree, places and the bias follow each other
        shared = np.concatenate([top_error.T @ units, np.einsum("nh,nph->ph", back, around), back.sum(0)[None]])
        self._move_runs(forks, lambda at: units.take(owner.take(at), axis=0) * error.take(at)[:, None])
        slopes = np.concatenate([back] * len(places), axis=1)
        slopes *= places.ravel()
        slopes = slopes.reshape(-1, HIDDEN)
        read, times = self._move_runs(context.ravel(), lambda at: slopes.take(at, axis=0))
        self.read[read] += times
        self.sums[last] += shared * shared
        weights[last] -= self.rate * shared / np.sqrt(self.sums[last])

    def _move_runs(self, rows: np.ndarray, slopes: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Moves each of ``rows``, which may repeat, against the sum of its slopes. Returns the distinct rows and how
        often each came."""
        order, rows = sorted_order(rows)
        new = np.ones(len(rows) + 1, bool)
        np.not_equal(rows[1:], rows[:-1], out=new[1:-1])
        begin = np.flatnonzero(new)
        begin, sizes = begin[:-1], begin[1:] - begin[:-1]
        # Small numbers are sorted by their digits, which is faster.
        longest = np.argsort(sizes.astype(np.min_scalar_type(len(order))), kind="stable")[::-1]
        begin, sizes = begin.take(longest), sizes.take(longest)
        rows = rows.take(begin)
        self._move(rows, sums_of_runs(slopes(order), begin, sizes))
        return rows, sizes

    def _move(self, rows: np.ndarray, slope: np.ndarray) -> None:
        """Moves each of ``rows``, which are distinct, against its slope, which is overwritten."""
        change = self.sums.take(rows, axis=0)
        change += slope * slope
        self.sum_rows[rows] = whole_rows(change)
        slope *= self.rate
        slope /= np.sqrt(change, out=change)
        np.subtract(self.net.weights.take(rows, axis=0), slope, out=slope)
        self.weight_rows[rows] = whole_rows(slope)


def whole_rows(rows: np.ndarray) -> np.ndarray:
    """The same memory with each row as one item, which is copied faster than its numbers."""
    return rows.view(np.dtype((np.void, rows.itemsize * rows.shape[1])))[:, 0]


def word_bytes(chunk: words.Chunk, found: words.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words at ``at`` in a row, and where each begins, with the end."""
    sizes = found.end[at] - found.start[at]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return chunk.data[np.arange(offsets[-1]) + np.repeat(found.start[at] - offsets[:-1], sizes)], offsets


def spelled_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte and the end of every word, after what stands before it; and where each word begins."""
    after = np.insert(data.astype(np.int64), offsets[1:], EDGE)
    return np.concatenate([[EDGE], after[:-1]]), after, offsets[:-1] + np.arange(len(offsets) - 1)


def spelling_table(counts: np.ndarray | None = None) -> np.ndarray:
    """Log probabilities from counts of pairs; every possible pair counts once more."""
    possible = np.zeros((EDGE + 1, EDGE + 1))
    possible[:, :EDGE] = words.ALPHANUMERIC
    possible[:EDGE, EDGE] = 1  # no word ends before its first byte
    total = possible + (0 if counts is None else counts)
    with np.errstate(divide="ignore"):
        return np.log(total / total.sum(1, keepdims=True))


def contexts(network: WindowNetwork, texts: pa.Array) -> Iterator[tuple[words.Chunk, words.Words, np.ndarray, np.ndarray]]:
    """Neighbouring word ids and own id of every word, for runs of texts."""
    for chunk in words.chunks(texts, lower=True):
        found = words.find_words(chunk, words.ALPHANUMERIC)
        # SIDE places beyond each text keep neighbours from reaching into the next one.
        at = np.arange(len(found.hash)) + SIDE * (found.doc + 1)
        padded = np.zeros(len(found.hash) + SIDE * (chunk.rows + 1), dtype=np.int64)
        padded[at] = network.word_ids(found.hash)
        around = [d for d in range(-SIDE, SIDE + 1) if d]
        yield chunk, found, np.stack([padded[at + d] for d in around], axis=1), padded[at]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word binary, n long) for every word of a column of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words.chunks(batch.column(0), lower=True, max_bytes=8 * words.CHUNK_BYTES):
                found = words.find_words(chunk, words.ALPHANUMERIC)
                _, at, counts = np.unique(found.hash, return_index=True, return_counts=True)
                data, offsets = word_bytes(chunk, found, at)
                spelled = pa.Array.from_buffers(pa.binary(), len(at), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([spelled, pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def starting_network(texts: DataFrame) -> WindowNetwork:
    """A network that knows how frequent the words of a column of texts are, but not their neighbours."""
    counts = written(word_counts(texts), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(2, int(LEAF_SHARE * total ** 0.5))
    own = counts.where(F.col("n") >= least).toArrow().combine_chunks()
    hashes = [words.find_words(chunk, words.ALPHANUMERIC).hash
              for chunk in words.chunks(own["word"].cast(pa.string()))] if len(own) else []
    n = own["n"].to_numpy()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((EDGE + 1) ** 2, np.int64)
        for batch in batches:
            for chunk in words.chunks(batch.column(0).cast(pa.string())):
                before, after, _ = spelled_pairs(chunk.data, chunk.offsets)
                table += np.bincount(before * (EDGE + 1) + after, minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["pair", "n"])

    # Spelling is learned from every distinct word once, so that frequent words don't set it.
    found = (counts.select("word").mapInArrow(pairs, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    spelled = np.zeros((EDGE + 1) ** 2)
    spelled[found["pair"].to_numpy()] = found["n"].to_numpy()
    return WindowNetwork.fresh(np.concatenate([np.zeros(0, np.uint64), *hashes]), n, total - int(n.sum()),
                               spelled.reshape(EDGE + 1, EDGE + 1))


def trained_network(docs: DataFrame, text_col: str = "text", passes: int = PASSES) -> WindowNetwork:
    """Trains on all texts of ``docs``; with none, the network stays as it starts."""
    texts = docs.select(F.col(text_col).alias("text"))
    network = starting_network(texts)
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        moved = (part.mapInArrow(_training(network, number), "block int, slots binary, seen binary, change binary")
                 .groupBy("block").applyInArrow(_averaged, "block int, change binary").toArrow())
        weights = network.weights.copy()
        for block, change in zip(moved["block"].to_pylist(), moved["change"]):
            rows = weights[block * BLOCK:(block + 1) * BLOCK]
            rows += np.frombuffer(change.as_buffer(), np.float32).reshape(BLOCK, HIDDEN)[:len(rows)]
        network = replace(network, weights=weights)
    return network


def _training(network: WindowNetwork, number: int) -> Callable:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, rate=0.2 / (1 + number))
        rng = np.random.default_rng(number)
        for batch in batches:
            for _, found, context, target in contexts(network, batch.column(0)):
                picked = rng.permutation(len(target))
                for low in range(0, len(picked), BATCH):
                    part = picked[low:low + BATCH]
                    trainer.step(context[part], target[part])
        seen = trainer.seen
        for low in range(0, len(seen), BLOCK):
            slots = np.flatnonzero(seen[low:low + BLOCK])
            if len(slots):
                change = trainer.net.weights[low + slots] - network.weights[low + slots]
                yield pa.RecordBatch.from_arrays([
                    pa.array([low // BLOCK], pa.int32()), pa.array([slots.astype(np.uint8).tobytes()]),
                    pa.array([seen[low + slots].tobytes()]), pa.array([change.astype(np.float16).tobytes()])],
                    ["block", "slots", "seen", "change"])
    return train


def _averaged(copies: pa.Table) -> pa.Table:
    """Mean change of a block's weights, by how often each copy of the network used them."""
    total, seen = np.zeros((BLOCK, HIDDEN)), np.full((BLOCK, 1), 1e-9)
    for slots, times, change in zip(*[copies[c].to_pylist() for c in ("slots", "seen", "change")]):
        slots, times = np.frombuffer(slots, np.uint8), np.frombuffer(times, np.float32)[:, None]
        total[slots] += times * np.frombuffer(change, np.float16).reshape(-1, HIDDEN)
        seen[slots] += times
    return pa.table({"block": copies["block"][:1], "change": pa.array([(total / seen).astype(np.float32).tobytes()])})


def pseudo_likelihood(docs: DataFrame, network: WindowNetwork, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_words long, log_likelihood double, mean_log_likelihood double) for every row.

    Null texts and texts without words have a sum of 0 and a null mean.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, found, context, target in contexts(network, batch.column(1)):
                scores = network.word_log_probabilities(chunk, found, context, target)
                total = np.bincount(found.doc, scores, minlength=chunk.rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.rows), pa.array(found.counts, pa.int64()),
                    pa.array(total, pa.float64())], ["id", "n_words", "log_likelihood"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.mapInArrow(score, f"id {kind}, n_words long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
            .withColumnRenamed("id", id_col))
