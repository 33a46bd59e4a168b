"""Packs tokenized documents into fixed windows with little padding.

A document's whole windows are cut off first; what is left of each document is packed with
others. Which lengths go together is a non-negative least squares problem: every combination of
up to three length classes that fills a window is a column, the histogram of lengths the target,
and the solution says how often to use each combination. Rounded down, it places most documents;
the rest go greedily into the tightest gap.

Documents are packed in blocks inside the task that reads them, so tokens are computed once and
never shuffled, memory is bounded by a block, and a lost task repeats only its own part.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.words import free_memory

WINDOW = 2048
# Tokens packed together at a time; a task holds about this many in memory.
BLOCK_TOKENS = 2_000_000
LENGTH_CLASSES = 128
# A window filled less than this is taken apart again and its pieces are cut to fit.
LOOSE_FILL = 0.98

PIECE = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW, end_id: int = 1, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: (id, start, length, ids, doc_tokens, sequence_id, offset).

    A document is the token ids of its text, without special tokens, followed by ``end_id``; a
    null text is empty. ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of the document's ids before it, and ``offset`` its place in the
    sequence. Pieces of one sequence leave no gaps. A sequence is at most ``window`` (a power of
    two) long; those that end blocks have power-of-two lengths, which need no padding.
    Repeated rows are packed each for itself. ``tokenizer_file`` must be readable by every executor.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        free_memory()  # what reading the vocabulary took
        end = np.array([end_id], dtype="<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        names: list = []
        tokens: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            pieces, used = pack_lengths(np.array([len(t) // 4 for t in tokens]), window)
            doc, start, length, sequence, offset = pieces.T
            batch = pa.RecordBatch.from_arrays([
                pa.array([names[d] for d in doc], id_type), pa.array(start), pa.array(length),
                pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()), pa.array(sequence + next_sequence),
                pa.array(offset)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += used
            names.clear()
            tokens.clear()
            return batch

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                tokens.append(encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= block_tokens:
                    yield flush()
                    held = 0
            # Freed memory goes back to the machine before the next batch is read.
            batch = text = None
            free_memory()
        if names:
            yield flush()

    packed = docs.mapInArrow(pack, f"id {kind}, {PIECE}")
    return packed.withColumnRenamed("id", id_col)


# Texts whose ids need no more than the vocabulary's merges: visible ASCII and accented Latin
# letters, whose lower case and composition hold no surprises.
_PLAIN = re.compile("[ \t-\r!-~\u00c0-\u012f\u0131-\u017f]*")
# The vocabulary's own split of lower-cased text, for those characters.
_TOKEN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u017f]+|[0-9]|"
                    "[^\\sa-z0-9\u00df-\u00f6\u00f8-\u017f]+")
KEPT_TOKENS = 50_000
# Tells whether a tokenizer treats such characters as this module does.
_SAMPLE = "It's the 1st A-B test, don't  they'll say: \u00c9t\u00e9 2,048?! snake_case\n\tEND..."


@cache
def _encoder(tokenizer_file: str):
    """Text to token ids as little-endian unsigned 32-bit numbers, as the tokenizer gives them.

    A word has the same ids whatever surrounds it, so the ids of recent words are kept instead of
    computed again: up to twice KEPT_TOKENS of them, some 20 MB. Texts that hold one of the tokenizer's
    control strings, and all texts of a tokenizer that splits words in another way, go to it whole.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    controls = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]
    merge = tokenizer.model.tokenize
    # Byte-level vocabularies write a byte as itself where it is visible, else from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in visible)}
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def merged(token: str) -> bytes:
        text = token if token.isascii() else token.encode().decode("latin-1").translate(letters)
        return packed([t.id for t in merge(text)])

    def plain_ids(text: str) -> bytes:
        nonlocal recent, older
        if len(recent) > KEPT_TOKENS:
            recent, older = {}, recent
        tokens = _TOKEN.findall(text.lower())
        for token in set(tokens).difference(recent):
            recent[token] = older.get(token) or merged(token)
        return b"".join([recent[token] for token in tokens])

    def whole(text: str) -> bytes:
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(text: str) -> bytes:
        lowered = text.lower()
        if any(control in lowered for control in controls):
            return whole(text)
        if _PLAIN.fullmatch(text):
            return plain_ids(text)
        return b"".join(plain_ids(part.decode()) if _PLAIN.fullmatch(part.decode())
                        else whole(part.decode()) for part in text.encode().split())

    return encode if plain_ids(_SAMPLE) == whole(_SAMPLE) else whole


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, int]:
    """Places documents of the given lengths.

    Returns pieces as rows (document, start, length, sequence, offset) in the order of their
    sequences, and the number of sequences used.
    """
    bins: list[list[tuple[int, int, int]]] = []
    rest = []
    for doc, length in enumerate(lengths.tolist()):
        whole = length // window * window
        bins += [[(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rest.append((length - whole, doc, whole))
    loose = []
    for pieces in _combined(rest, window):
        if sum(p[2] for p in pieces) >= LOOSE_FILL * window:
            bins.append(pieces)
        else:
            loose += pieces
    bins += _cut_to_fit(loose, window)
    out = [(doc, start, length, s, offset)
           for s, pieces in enumerate(bins)
           for (doc, start, length), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]).tolist())]
    return np.array(out, dtype=np.int64).reshape(-1, 5), len(bins)


def _combined(rest: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Groups uncut remainders (length, document, start) into windows."""
    width = max(1, window // LENGTH_CLASSES)
    classes = -(-window // width)
    shelves: list[list[tuple[int, int, int]]] = [[] for _ in range(classes + 1)]
    for item in sorted(rest):
        shelves[-(-item[0] // width)].append(item)
    histogram = np.array([len(s) for s in shelves[1:]], dtype=float)
    groups = []
    if len(rest) > 1:
        combos = _combinations(classes)
        columns = np.zeros((classes, len(combos)))
        for c, combo in enumerate(combos):
            np.add.at(columns[:, c], np.array(combo) - 1, 1)
        usable = np.all((columns == 0) | (histogram[:, None] >= columns), axis=0)
        repeat = non_negative_least_squares(columns[:, usable], histogram)
        for combo, times in zip([c for c, u in zip(combos, usable) if u], np.floor(repeat + 1e-6).astype(int)):
            for _ in range(times):
                if all(len(shelves[k]) >= combo.count(k) for k in combo):
                    groups.append([shelves[k].pop() for k in combo])
    left = sorted((item for shelf in shelves for item in shelf), reverse=True)
    gaps = sorted((window - sum(i[0] for i in g), n) for n, g in enumerate(groups))
    for item in left:  # tightest gap that holds it, else a new window
        at = bisect_left(gaps, (item[0], -1))
        gap, n = gaps.pop(at) if at < len(gaps) else (window, len(groups))
        if n == len(groups):
            groups.append([])
        groups[n].append(item)
        insort(gaps, (gap - item[0], n))
    return [[(doc, start, length) for length, doc, start in g] for g in groups]


@cache
def _combinations(classes: int) -> list[tuple[int, ...]]:
    """One to three length classes that together fill a window."""
    return [(classes,), *((a, classes - a) for a in range(1, classes // 2 + 1)),
            *((a, b, classes - a - b) for a in range(1, classes // 3 + 1)
              for b in range(a, (classes - a) // 2 + 1))]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method: the column that would help most
    joins the basis, and columns whose share would turn negative leave it."""
    x = np.zeros(a.shape[1])
    basis: list[int] = []
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[basis] = 0
        best = int(np.argmax(gain)) if len(gain) else 0
        if not len(gain) or gain[best] < 1e-6 * max(1.0, b.max()):
            break
        basis.append(best)
        while basis:
            own = a[:, basis]
            part = np.linalg.solve(own.T @ own + 1e-9 * np.eye(len(basis)), own.T @ b)
            if part.min() > 0:
                x[:] = 0
                x[basis] = part
                break
            now = x[basis]
            falling = part <= 0
            step = np.min(now[falling] / np.maximum(now[falling] - part[falling], 1e-12))
            now = now + step * (part - now)
            x[:] = 0
            x[basis] = now
            basis = [c for c, v in zip(basis, now) if v > 1e-9]
    return np.maximum(x, 0)


def _cut_to_fit(pieces: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Fills windows with the pieces in turn, cutting where a window ends. What is left at last is
    cut into power-of-two lengths."""
    total = sum(p[2] for p in pieces)
    sizes = [window] * (total // window) + [1 << k for k in reversed(range(window.bit_length() - 1))
                                            if total % window >> k & 1]
    bins: list[list[tuple[int, int, int]]] = []
    pieces = sorted(pieces, reverse=True)
    for size in sizes:
        bins.append([])
        while size:
            doc, start, length = pieces.pop()
            take = min(size, length)
            bins[-1].append((doc, start, take))
            if take < length:
                pieces.append((doc, start + take, length - take))
            size -= take
    return bins
