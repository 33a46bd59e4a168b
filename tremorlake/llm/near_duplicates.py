"""Near-duplicate documents by bottom-k sketches, verified on full shingle sets.

One hash function ranks a document's word shingles, and its `k` smallest hashes are its sketch.
Inverted lists over the sketches' rarest values bring together documents that can be similar, and
only those whose sketches overlap enough are linked. Within a block of linked documents the sketch
of two documents' union estimates their Jaccard similarity, and pairs whose estimate is high enough
are compared on their full sets.

What keeps this in bounds on a large corpus:

* Documents with equal shingle sets form one class, and only its representative is compared.
* Two sketches of similar documents share most of their values, so at least one shared value is
  among the rarest of each. Text that many documents repeat (licences, quoted passages) is never
  among the rarest values of a document with words of its own, so it joins nothing.
* Documents that share a phrase but little else meet in a list and are told apart there, by 128
  bytes of each. Full sets are only built for documents with a partner whose sketch is alike.
* Pairs are never written out. Blocks of bounded size are compared inside tasks, which return at
  most one link per document. A large block is split by set size (similar sets have similar
  sizes) and then into tiles; every two tiles that can hold a similar pair meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm import words
from tremorlake.llm.components import connected_components
from tremorlake.llm.tables import written

SKETCH_SIZE = 64
# A tile holds about this many documents and shingles, which bounds a task's memory.
TILE_DOCS = 1000
TILE_SHINGLES = 1_500_000
# A list with more documents than this is cut into tiles as well; a tile holds 256 bytes of each.
LIST_DOCS = 8000
# Size of the bitmap that tells which documents are compared at all: 4 MB.
MEMBER_BITS = 1 << 25


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80, k: int = SKETCH_SIZE) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Returns one row per
    input row: (id, n_shingles long, component_id long, kept boolean). ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row that has it. A text with fewer
    words than a shingle has all its words as its one shingle. Null and empty texts have no
    shingle and are linked with nothing. Rows with a null id are kept, with a null component.
    Rows that share an id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = written(_sketched(docs, shingle_words, k), "sketches")
    classes = written(sets.where("n > 0 AND id IS NOT NULL").groupBy("key")
                      .agg(F.min(F.struct("id", "n", "sketch", "brief")).alias("r"))
                      .select("key", F.col("r.id").alias("rep"), "r.n", "r.sketch", "r.brief"), "classes")
    blocks = _blocks(classes, percent, k)
    links = _verified_links(docs, blocks, shingle_words, percent, k)
    components = connected_components(links)
    labelled = (classes.select("key", "rep")
                .join(components.withColumnRenamed("node", "rep"), "rep", "left")
                .select("key", F.coalesce("component", "rep").alias("component")))
    found = (sets.select("id", "n", "key").join(labelled, "key", "left")
             .withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that `near_duplicates` keeps."""
    groups = near_duplicates(docs, id_col, **options)
    # Written first, so that Spark knows how few they are before it plans the join.
    dropped = written(groups.where("NOT kept").select(F.col(id_col).alias("_dropped")).distinct(), "copies")
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def _least_shared(percent: int, k: int) -> float:
    """Share of a sketch that the sketch of a similar document repeats, but for a chance of about
    one in a million: five standard deviations below the similarity."""
    p = percent / 100
    return max(0.0, p - 5 * math.sqrt(p * (1 - p) / k))


def _sketched(docs: DataFrame, shingle_words: int, k: int) -> DataFrame:
    """Per row: id, set size n, digest of the whole set as key, the k smallest hashes as its sketch,
    and the last 16 bits of each of these in brief."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, doc, h in _shingled(batch.column(1), shingle_words):
                ends = np.searchsorted(doc, np.arange(chunk.rows + 1))
                sizes = np.diff(ends)
                keys = [blake2b(h[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends, ends[1:])]
                low = np.arange(len(h)) - ends[doc] < k
                lengths = np.minimum(sizes, k)
                cuts = np.concatenate([[0], np.cumsum(lengths)])
                brief = h[low].astype("<u2")
                yield pa.record_batch({
                    "id": batch.column(0).slice(chunk.first, chunk.rows),
                    "n": pa.array(sizes, pa.int64()),
                    "key": pa.array(keys, pa.binary()),
                    "sketch": pa.ListArray.from_arrays(
                        pa.array(cuts, pa.int32()), pa.array(h[low].view(np.int64))),
                    "brief": pa.array([brief[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})
    return docs.mapInArrow(sketch, "id long, n long, key binary, sketch array<long>, brief binary")


def _shingled(texts: pa.Array, shingle_words: int):
    for chunk in words.chunks(texts, lower=True):
        yield chunk, *words.shingles(words.find_words(chunk, words.NOT_SPACE), shingle_words)


def _blocks(classes: DataFrame, percent: int, k: int) -> DataFrame:
    """(rep, blocks array<string>): the tasks in which each representative is compared.

    Representatives without a possible partner have no row.
    """
    # Dealt by value once, for both the counts and the join with them.
    postings = classes.select("rep", "n", F.explode("sketch").alias("value")).repartition("value")
    shared = postings.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    need = F.ceil(F.least("n", F.lit(k)) * F.lit(_least_shared(percent, k)))
    # Values that no other class has are the rarest of all, so dropping them shortens the prefix.
    rarest = (postings.join(shared, "value").groupBy("rep", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("values"))
              .withColumn("most", (F.size("values") - F.greatest(need, F.lit(1)) + 1).cast("int"))
              .where("most > 0")
              .select("rep", "n", F.explode(F.slice("values", F.lit(1), F.col("most"))).alias("v"))
              .select("rep", "n", F.col("v.value").alias("value")))
    groups = connected_components(_alike(written(rarest, "postings"), classes, percent, k))
    # The smallest node of a component is its centre and has no row of its own.
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = written(members.withColumnRenamed("node", "rep").join(classes.select("rep", "n"), "rep"), "members")
    return _tiled(members, F.greatest(F.count("*") / TILE_DOCS, F.sum("n") / TILE_SHINGLES), percent)


def _alike(postings: DataFrame, classes: DataFrame, percent: int, k: int) -> DataFrame:
    """(a, b): links that join the representatives of each inverted list whose sketches are alike.

    ``postings`` holds (rep, n, value). Similar documents share many rare values, so of the lists
    with the same members only one is looked at.
    """
    lists = (postings.groupBy("value").agg(F.count("*").alias("m"), F.bit_xor(F.xxhash64("rep")).alias("x"),
                                           F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y"))
             .where("m > 1").groupBy("m", "x", "y").agg(F.min("value").alias("value")))
    members = written(postings.join(lists, "value").select(F.col("value").alias("component"), "rep", "n"), "lists")
    tiles = _tiled(members, F.count("*") / LIST_DOCS, percent)
    least = _least_shared(percent, k)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_blocks(batches):
            ids = part["rep"].to_numpy()
            sizes = part["n"].to_numpy()
            briefs = np.full((len(ids), k), 1 << 16, dtype=np.uint32)  # fills up short sketches; never counted
            for row, brief in enumerate(part["brief"].to_pylist()):
                briefs[row, :len(brief) // 2] = np.frombuffer(brief, "<u2")
            label = alike_groups(part["block"].to_numpy(), sizes, briefs, percent, least)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.record_batch({"a": ids[linked], "b": ids[label[linked]]})

    return (tiles.select("rep", F.explode("blocks").alias("block")).select("rep", F.xxhash64("block").alias("block"))
            .join(classes.select("rep", "n", "brief"), "rep").select("block", "rep", "n", "brief")
            .repartition("block").sortWithinPartitions("block").mapInArrow(link, "a long, b long"))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups rows that are sorted by ``block`` so that no block is cut between two tables."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        block = rows["block"].to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if cut:
            yield rows.slice(0, cut)
        held = rows.slice(cut)
    if held is not None:
        yield held


def alike_groups(block: np.ndarray, sizes: np.ndarray, briefs: np.ndarray, percent: int, least: float) -> np.ndarray:
    """Labels rows so that those joined by alike sketches within a block share a label, which is the
    index of the first of them. Equal blocks lie together.

    Sketches are alike if they share the part ``least`` of the smaller one and the set sizes allow
    for ``percent``. Rows that are joined already aren't compared.
    """
    label = np.arange(len(block))
    need = np.maximum(1, np.ceil(np.minimum(sizes, briefs.shape[1]) * least))
    apart = 1
    while True:
        # Every row with the row so many places further on, as long as any block is that long.
        first = np.flatnonzero(block[:-apart] == block[apart:])
        if not len(first):
            return label
        small, large = np.minimum(sizes[first], sizes[first + apart]), np.maximum(sizes[first], sizes[first + apart])
        first = first[(100 * small >= percent * large) & (label[first] != label[first + apart])]
        for low in range(0, len(first), 4096):
            i = first[low:low + 4096]
            both = np.sort(np.concatenate([briefs[i], briefs[i + apart]], axis=1), axis=1)
            shared = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < 1 << 16)
            for a in i[shared.sum(axis=1) >= np.minimum(need[i], need[i + apart])]:
                x, y = label[a], label[a + apart]
                if x != y:
                    start, end = np.searchsorted(block, block[a]), np.searchsorted(block, block[a], side="right")
                    own = label[start:end]
                    own[own == max(x, y)] = min(x, y)
        apart += 1


def _tiled(members: DataFrame, size: Column, percent: int) -> DataFrame:
    """(rep, blocks): the groups of ``members`` (component, rep, n), with those whose ``size`` in tiles
    is over one cut by set size and then evenly by hash."""
    members = members.withColumn("band", F.floor(F.log("n") / math.log(101 / percent)).cast("int"))
    tiles = F.ceil(size).cast("int")
    groups = members.groupBy("component").agg(tiles.alias("all_tiles"))
    bands = members.groupBy("component", "band").agg(tiles.alias("tiles"))
    small = (members.join(groups.where("all_tiles = 1"), "component")
             .select("rep", F.array(F.col("component").cast("string")).alias("blocks")))
    near = (bands.join(groups.where("all_tiles > 1"), "component")
            .select("component", F.explode(F.array(*[
                F.struct((F.col("band") + d).alias("band"), F.lit(d).alias("side"), F.col("tiles").alias("tiles"))
                for d in (-1, 0, 1)])).alias("t"))
            .groupBy("component", "t.band")
            .agg(*[F.coalesce(F.max(F.when(F.col("t.side") == d, F.col("t.tiles"))), F.lit(0)).alias(name)
                   for d, name in ((1, "before"), (0, "own"), (-1, "after"))]))
    own = F.pmod(F.xxhash64("rep"), F.col("own")).cast("int")

    def meets(count: str, low_band: Column, pair) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col(count)), lambda i: F.concat_ws(
            ".", F.col("component"), low_band, *pair(i - 1))) if count == "own" else F.when(
            F.col(count) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.col(count), F.lit(1))),
                                          lambda i: F.concat_ws(".", F.col("component"), low_band, F.lit("next"),
                                                                *pair(i - 1)))).otherwise(F.array().cast("array<string>"))

    large = (members.join(near, ["component", "band"]).where("own > 0").withColumn("tile", own)
             .select("rep", F.concat(
                 meets("own", F.col("band"), lambda i: (F.least("tile", i), F.greatest("tile", i))),
                 meets("after", F.col("band"), lambda i: (F.col("tile"), i)),
                 meets("before", F.col("band") - 1, lambda i: (i, F.col("tile")))).alias("blocks")))
    return small.unionByName(large)


def _verified_links(docs: DataFrame, blocks: DataFrame, shingle_words: int, percent: int, k: int) -> DataFrame:
    """(a, b): links that join the documents of each block as their similar pairs do."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, doc, h in _shingled(batch.column(1), shingle_words):
                ends = np.searchsorted(doc, np.arange(chunk.rows + 1))
                yield pa.record_batch({
                    "rep": batch.column(0).slice(chunk.first, chunk.rows),
                    "hashes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(h.view(np.int64))),
                    "blocks": batch.column(2).slice(chunk.first, chunk.rows)})

    def compare(block: pa.Table) -> pa.Table:
        ids = block["rep"].to_numpy()
        hashes = block["hashes"].combine_chunks()
        ends = hashes.offsets.to_numpy()
        values = hashes.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(ends, ends[1:])]
        label = similar_groups(sets, percent, k, _least_shared(percent, k))
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    blocks = written(blocks, "blocks")
    texts = (_likely_members(docs, blocks.select("rep")).join(blocks.withColumnRenamed("rep", "id"), "id")
             .select("id", "text", "blocks"))
    return (texts.mapInArrow(full_sets, "rep long, hashes array<long>, blocks array<string>")
            .select("rep", "hashes", F.explode("blocks").alias("block"))
            .groupBy("block").applyInArrow(compare, "a long, b long"))


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(id, text) of the documents whose id is in ``members``, and of a few others.

    Membership is looked up in a bitmap of hashed ids, whose size is fixed, so that most texts that
    nothing is compared with stay out of the shuffle that follows.
    """
    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MEMBER_BITS))

    parts = (members.select((bit("rep") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros(MEMBER_BITS // 8, dtype=np.uint8)
    for part in parts:
        bits = np.frombuffer(part["bits"], dtype=np.uint8)
        bitmap[(part["part"] - 1) * len(bits):part["part"] * len(bits)] = bits
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return docs.select("id", "text", bit("id").alias("bit")).mapInArrow(pick, "id long, text string")


def similar_groups(sets: list[np.ndarray], percent: int, k: int, least_shared: float) -> np.ndarray:
    """Labels sorted hash sets so that those joined by similar pairs share a label, which is the
    index of one of them.

    Pairs are taken in order of their estimated similarity, and one that is joined already needs
    no comparison.
    """
    m = len(sets)
    parent = list(range(m))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first, second, estimate = _estimated_pairs(sets, k, least_shared)
    for at in np.argsort(-estimate, kind="stable"):
        i, j = int(first[at]), int(second[at])
        a, b = root(i), root(j)
        if a == b:
            continue
        x, y = sets[i], sets[j]
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            continue
        both = np.sort(np.concatenate([x, y]))
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * common >= percent * (len(both) - common):
            parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(m)], dtype=np.int64)


def _estimated_pairs(sets: list[np.ndarray], k: int, least_shared: float):
    """Pairs whose similarity, estimated from the sketch of their union, may be high enough."""
    m = len(sets)
    filler = np.arange(1, m + 1, dtype=np.uint64)[:, None]  # completes short sketches; never equal
    sketches = np.full((m, k), np.iinfo(np.uint64).max, dtype=np.uint64) - filler
    for i, s in enumerate(sets):
        sketches[i, :min(k, len(s))] = s[:k]
    if m == 2:
        first, second = np.array([0]), np.array([1])
    else:
        values, at = np.unique(sketches, return_inverse=True)
        at = at.reshape(m, k)
        often = np.bincount(at.ravel(), minlength=len(values)) > 1
        column = np.cumsum(often) - 1
        shared = np.zeros((m, m), dtype=np.float32)
        for low in range(0, int(often.sum()), 4096):
            incidence = np.zeros((m, 4096), dtype=np.float32)
            row, col = np.nonzero(often[at] & (column[at] >= low) & (column[at] < low + 4096))
            incidence[row, column[at[row, col]] - low] = 1
            shared += incidence @ incidence.T
        sizes = np.array([min(k, len(s)) for s in sets])
        need = np.maximum(1, np.ceil(np.minimum(sizes[:, None], sizes) * least_shared))
        first, second = np.nonzero(np.triu(shared >= need, 1))
    estimates = np.zeros(len(first))
    for low in range(0, len(first), 4096):
        i, j = first[low:low + 4096], second[low:low + 4096]
        union = np.sort(np.concatenate([sketches[i], sketches[j]], axis=1), axis=1)
        again = union[:, 1:] == union[:, :-1]
        rank = np.arange(1, 2 * k)[None, :] - np.cumsum(again, axis=1)  # distinct values so far, less one
        size = np.minimum(k, 2 * k - again.sum(axis=1))
        estimates[low:low + 4096] = (again & (rank < k)).sum(axis=1) / size
    if len(first):
        sizes = np.array([len(s) for s in sets])
        # Sets smaller than a sketch are known whole, so fillers would only dilute their estimate.
        small = np.maximum(sizes[first], sizes[second]) < k
        keep = small | (estimates >= least_shared)
        return first[keep], second[keep], estimates[keep]
    return first, second, estimates
