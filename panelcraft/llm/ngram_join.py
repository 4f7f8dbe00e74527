"""Documents that share most of their word 5-grams, joined through token-combination prefixes.

Two documents link when their sets of 5-word shingles overlap by at least
four fifths of the union. A document with n shingles can then miss fewer than
p = n/5 + 1 of them, so any p of its shingles hold one that both have, as long
as all documents choose theirs in one common order: rare shingles first.

* Shingles that a single text has fill the first places and need no index
  entry. Most texts consist of them and are done at this point.
* A rare shingle is an index entry by itself.
* Frequent shingles fall into classes, and only pairs of one class are index
  entries: documents must share two. The prefix is longer by one for each
  class, which makes up for shingles that stay without a partner.

Texts with a common entry are compared by short sketches of their sets, which
rule out nearly all pairs without a link and none with one. The pairs that stay
form clusters, and inside these the sets themselves are compared, so the result
has exactly the links that the definition gives.
Texts with equal sets are one text throughout. A cluster that is too large for
one task is cut to blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.columns import row_key, without
from panelcraft.llm.components import connected_components
from panelcraft.llm.hashfilter import filled_places, may_have
from panelcraft.llm.wordarrays import find_words, mix, ranges, run_hashes, texts_in_slices, whole_runs
from panelcraft.session import scratch_table

SHINGLE = 5
PERCENT = 80
# Share of all shingles, by hash, that are ranked by their number of texts. It
# lies above the share that a prefix needs, which leaves room to pass over
# shared shingles.
RANKED = 0.3
FREQUENT = 20
BLOCK_SHINGLES = 4_000_000
BUCKETS_PER_PARTITION = 4
FILTER_BITS = 22
# Up to so many texts with a common entry are compared pair by pair.
SMALL_GROUP = 32
PAIRS_AT_ONCE = 1 << 16


def shingle_sets(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin (with the end)."""
    words = find_words(data, limits, lower=True)
    h, count = words.hashes(), words.per_text
    at = whole_runs(words, SHINGLE)
    parts = [(words.text_of_word()[at], run_hashes(h, SHINGLE)[at])]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        parts.append((short, run_hashes(h, n)[words.first[short]] if len(short) else np.zeros(0, np.uint64)))
    text, shingle = map(np.concatenate, zip(*parts))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.append(True, (np.diff(text) != 0) | (shingle[1:] != shingle[:-1]))[:len(text)]
    return shingle[new], np.searchsorted(text[new], np.arange(len(limits)))


def _set_keys(shingle: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def set_sketches(shingle: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set the parities of its shingles' counts by hash place, as 64-bit words, and where each one's begin.

    A set has one to two places for each shingle, 64 at least and a power of
    two. Two sets differ in as many shingles as their sketches do in bits, or more.
    """
    n = np.diff(first)
    places = np.where(n > 0, np.maximum(64, 2 << _bands(np.maximum(n, 1))[0]), 0)
    begin = np.concatenate([[0], np.cumsum(places)])
    at = (mix(shingle) & np.repeat(places - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(begin[:-1], n)
    odd = np.bincount(at, minlength=begin[-1]) % 2 == 1
    return np.packbits(odd, bitorder="little").view(np.int64), begin // 64


def may_link(a: np.ndarray, b: np.ndarray, n: np.ndarray, words: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether the sets numbered ``a`` and ``b`` can link, by their sizes and sketches; never False for a link."""
    size = np.diff(begin)
    differ = np.abs(n[a] - n[b])
    kind = size[a] * (size.max(initial=0) + 1) + size[b]
    for one in np.unique(kind):
        pair = np.flatnonzero(kind == one)
        sides = [words[begin[x[pair]][:, None] + np.arange(size[x[pair[0]]])] for x in (a, b)]
        while sides[0].shape[1] != sides[1].shape[1]:
            wide = int(sides[1].shape[1] > sides[0].shape[1])
            half = sides[wide].shape[1] // 2
            sides[wide] = sides[wide][:, :half] ^ sides[wide][:, half:]
        bits = np.bitwise_count((sides[0] ^ sides[1]).view(np.uint64)).sum(1, dtype=np.int64)
        differ[pair] = np.maximum(differ[pair], bits)
    # Sets that link share PERCENT of their union, so they differ in the rest of it at most.
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (n[a] + n[b])


def possible_links(entry: np.ndarray, n: np.ndarray, words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join all texts of each entry which may link, directly or through others of the entry.

    ``entry`` is ascending, with a row for each of its texts.
    """
    first = np.flatnonzero(np.append(True, np.diff(entry) != 0)[:len(entry)])
    size = np.diff(np.append(first, len(entry)))
    row = np.arange(len(entry))
    later = np.where(np.repeat(size <= SMALL_GROUP, size), np.repeat(first + size, size) - row - 1, 0)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    step = PAIRS_AT_ONCE // SMALL_GROUP
    for low in range(0, len(entry), step):
        part = slice(low, low + step)
        a, b = np.repeat(row[part], later[part]), ranges(row[part] + 1, later[part])
        near = may_link(a, b, n, words, begin)
        found.append((a[near], b[near]))
    for group in np.flatnonzero(size > SMALL_GROUP):
        left = row[first[group]:first[group] + size[group]]
        while len(left):
            queue, left = [left[0]], left[1:]
            for one in queue:
                if not len(left):
                    break
                near = may_link(np.full(len(left), one), left, n, words, begin)
                queue.extend(left[near])
                found.append((np.full(near.sum(), queue[0]), left[near]))
                left = left[~near]
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _prefix(n: np.ndarray) -> np.ndarray:
    return n - -(-PERCENT * n // 100) + 1


def _classes(band: np.ndarray) -> np.ndarray:
    """Classes of frequent shingles for texts of 2**band shingles or more; 0: every shingle stands alone."""
    return np.where(band < 3, 0, np.maximum(1, 2**band // 40))


def _bands(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band of each size, and that of the largest partner it can have."""
    band = lambda x: np.frexp(x.astype(float))[1] - 1
    return band(n), band(100 * n // PERCENT)


def _ranked_shingles(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text how many of its lowest shingles it sends, and how many of these all texts rank."""
    low = np.concatenate([[0], np.cumsum(sets < np.uint64(int(RANKED * 2**64)))])
    ranked = low[first[1:]] - low[first[:-1]]
    n = np.diff(first)
    return np.minimum(n, np.maximum(ranked, _prefix(n) + _classes(_bands(np.maximum(n, 1))[1]))), ranked


def index_entries(shingle: np.ndarray, texts: np.ndarray, n: int, ranked: int, frequent: int = FREQUENT) -> np.ndarray:
    """The index entries of one text.

    shingle, texts: those it shares with others, and how many texts have each;
    n: the size of its set; ranked: how many of its shingles all texts rank;
    frequent: the most texts that a rare shingle has.
    """
    own, widest = (int(b[0]) for b in _bands(np.array([n])))
    is_ranked = shingle < np.uint64(int(RANKED * 2**64))
    order = np.lexsort((shingle, texts, ~is_ranked))
    shingle, texts = shingle[order], texts[order]
    shared = int(is_ranked.sum())
    found = []
    for band in range(own, widest + 1):
        classes = int(_classes(np.array(band)))
        room = int(_prefix(np.array(n))) + classes - (ranked - shared)
        if room <= 0:
            continue
        chosen = np.arange(len(shingle)) < room if room < shared else np.ones(len(shingle), bool)
        alone = chosen & ((texts <= frequent) | (classes == 0))
        salt = mix(np.array([band], np.uint64))
        found.append(mix(shingle[alone] ^ salt))
        often = np.sort(shingle[chosen & ~alone])
        if len(often):
            kind = (mix(often) % np.uint64(classes)).astype(np.int64)
            order = np.argsort(kind, kind="stable")
            often, kind = often[order], kind[order]
            later = np.searchsorted(kind, kind, "right") - np.arange(len(kind)) - 1
            a = np.repeat(np.arange(len(kind)), later)
            b = ranges(np.arange(len(kind)) + 1, later)
            found.append(mix(mix(often[a]) + often[b] ^ salt))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def linked_texts(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it is connected with by links; compares whole sets.

    Texts that are linked already are not compared again, so a group of near
    copies takes few passes over what is left of it.
    """
    sizes = np.array([len(s) for s in sets])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    left = np.arange(len(sets))
    tokens = number
    mark = np.zeros(len(number), bool)
    while len(left):
        queue = [left[0]]
        tokens, left = tokens[sizes[left[0]]:], left[1:]
        for one in queue:
            if not len(left):
                break
            own = number[start[one]:start[one] + sizes[one]]
            mark[own] = True
            both = np.add.reduceat(mark[tokens], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            mark[own] = False
            near = 100 * both >= PERCENT * (sizes[one] + sizes[left] - both)
            if near.any():
                queue.extend(left[near])
                root[left[near]] = root[queue[0]]
                tokens, left = tokens[np.repeat(~near, sizes[left])], left[~near]
    return root


def _share_prefixes(docs: DataFrame) -> DataFrame:
    """(node, shingle, texts) for the shingles that texts send and more than one text has."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    kind = "bucket int, node array<bigint>, size array<int>, shingle array<bigint>"

    def send(batches):
        for batch in batches:
            for _, _, data, limits in texts_in_slices(batch["text"]):
                sets, first = shingle_sets(data, limits)
                node, one = np.unique(_set_keys(sets, first), return_index=True)
                sent, _ = _ranked_shingles(sets, first)
                shingle, owner = sets[ranges(first[one], sent[one])], np.repeat(np.arange(len(one)), sent[one])
                bucket = (shingle % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                shingle, owner, bucket = shingle[order].view(np.int64), owner[order], bucket[order]
                for part in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1) if len(bucket) else []:
                    here = owner[part]
                    new = np.flatnonzero(np.append(True, np.diff(here) != 0))
                    row = [bucket[part[:1]], [node[here[new]]], [np.diff(np.append(new, len(here))).astype(np.int32)], [shingle[part]]]
                    yield pa.record_batch([pa.array(row[0]), *[pa.array(x, pa.list_(t)) for x, t in zip(
                        row[1:], (pa.int64(), pa.int32(), pa.int64()))]], ["bucket", "node", "size", "shingle"])

    def count(bucket: pa.Table) -> pa.Table:
        flat = lambda name: bucket[name].combine_chunks().flatten().to_numpy()
        node, shingle = np.repeat(flat("node"), flat("size")), flat("shingle")
        order = np.lexsort((node, shingle))
        node, shingle = node[order], shingle[order]
        new = np.append(True, (np.diff(shingle) != 0) | (np.diff(node) != 0))
        node, shingle = node[new], shingle[new]
        _, number, texts = np.unique(shingle, return_inverse=True, return_counts=True)
        texts = texts[number]
        shared = texts > 1
        return pa.table({"node": node[shared], "shingle": shingle[shared], "texts": texts[shared].astype(np.int32)})

    return docs.select("text").mapInArrow(send, kind).groupBy("bucket").applyInArrow(
        count, "node bigint, shingle bigint, texts int")


def _describe(docs: DataFrame) -> DataFrame:
    """``docs`` with text replaced by n_shingles, node (the set's hash, NULL if empty), ranked and sketch."""
    @F.arrow_udf("struct<n: bigint, node: bigint, ranked: int, sketch: array<bigint>>")
    def describe(text: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64),) * 5]
        for _, _, data, limits in texts_in_slices(text):
            sets, first = shingle_sets(data, limits)
            words, begin = set_sketches(sets, first)
            parts.append((np.diff(first), _set_keys(sets, first), _ranked_shingles(sets, first)[1], words, np.diff(begin)))
        n, node, ranked, words, size = map(np.concatenate, zip(*parts))
        sketch = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(words, pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(node, pa.int64(), mask=n == 0), pa.array(ranked.astype(np.int32)), sketch],
            ["n", "node", "ranked", "sketch"])

    return docs.withColumn("text", describe.asNondeterministic()("text")).select(
        *[f"`{c}`" for c in docs.columns if c != "text"], F.col("text.n").alias("n_shingles"), "text.node", "text.ranked", "text.sketch")


def _clusters(docs: DataFrame, texts: DataFrame, frequent: int) -> DataFrame:
    """(node, root) of the texts that share an index entry and may link, directly or through others."""
    @F.arrow_udf("array<bigint>")
    def entries(shared: pa.Array, n: pa.Array, ranked: pa.Array) -> pa.Array:
        found = []
        for own, size, r in zip(shared, n.to_numpy(), ranked.to_numpy()):
            values = own.values
            found.append(index_entries(values.field("shingle").to_numpy().view(np.uint64), values.field("texts").to_numpy(),
                                       int(size), int(r), frequent).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    shared = _share_prefixes(docs).groupBy("node").agg(F.collect_list(F.struct("shingle", "texts")).alias("shared"))
    indexed = shared.join(texts.select("node", "n_shingles", "ranked"), "node").select("node", F.explode(entries.asNondeterministic()("shared", "n_shingles", "ranked")).alias("entry"))
    indexed = scratch_table(indexed, "shingle-index")

    def compare(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("entry").combine_chunks()
        column = lambda name: bucket[name].combine_chunks()
        node, sketch = column("node").to_numpy(), column("sketch")
        begin = np.append(0, np.cumsum(sketch.value_lengths().to_numpy()))
        a, b = possible_links(column("entry").to_numpy(), column("n_shingles").to_numpy(), sketch.flatten().to_numpy(), begin)
        return pa.table({"a": node[a], "b": node[b]})

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    met = indexed.groupBy("entry").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("entry")
    sketched = indexed.join(met, "entry").join(texts.select("node", "n_shingles", "sketch"), "node")
    return connected_components(sketched.groupBy(F.pmod(F.xxhash64("entry"), F.lit(buckets)).alias("bucket")).applyInArrow(
        compare, "a bigint, b bigint"))


def _linked(own: DataFrame, frequent: int, block_shingles: int) -> DataFrame:
    """``own`` without text but with _key, n_shingles, and node, least_id and root of its text; NULL without words."""
    described = scratch_table(_describe(own.withColumn("_key", row_key("doc_id", "text"))), "shingle-sets")
    texts = scratch_table(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min("_key").alias("_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("ranked").alias("ranked"), F.first("sketch").alias("sketch")), "distinct-texts")
    clusters = _clusters(own, texts, frequent)
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()).join(texts.drop("sketch"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda x: F.struct(F.least(x, block).alias("i"), F.greatest(x, block).alias("j")))
    placed = scratch_table(members.join(blocks, "root").select("_key", "node", "root", F.explode(pairs).alias("_part")), "clusters")
    table = filled_places(placed, "_key", FILTER_BITS)

    @F.arrow_udf("boolean")
    def in_cluster(key: pa.Array) -> pa.Array:
        return pa.array(may_have(table, key.to_numpy().view(np.uint64)))

    # Most texts are in no cluster and drop out before their text is moved.
    candidates = own.select(row_key("doc_id", "text").alias("_key"), "text").where(in_cluster("_key"))
    together = candidates.join(placed, "_key")

    def compare(cluster: pa.Table) -> pa.Table:
        node = cluster["node"].to_numpy()
        _, one = np.unique(node, return_index=True)
        node, sets = node[one], []
        for _, _, data, limits in texts_in_slices(cluster["text"].combine_chunks().take(pa.array(one))):
            found, first = shingle_sets(data, limits)
            sets.extend(np.split(found, first[1:-1]))
        return pa.table({"a": node, "b": node[linked_texts(sets)]})

    links = together.groupBy("root", "_part").applyInArrow(compare, "a bigint, b bigint")
    linked = connected_components(links)
    rooted = texts.select("node", "least_id").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return described.drop("sketch").join(scratch_table(rooted.select("node", "least_id", "root"), "linked-texts"), "node", "left")


_ADDED = ("n_shingles", "component_id", "node", "ranked", "sketch", "root", "least_id", "_key", "_part")


def link_near_copies(docs: DataFrame, frequent: int = FREQUENT, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``docs`` without text but with n_shingles and component_id, the least doc_id reachable by links.

    A text of fewer than five words is one shingle. NULL and empty texts have
    none and link with nothing. Equal rows link with each other. Input columns
    of the added names are replaced. Neither parameter changes the result:
    shingles of more than ``frequent`` texts are indexed in pairs, and clusters
    of more than ``block_shingles`` shingles are compared block by block.
    """
    linked = _linked(without(docs, _ADDED), frequent, block_shingles)
    least = linked.where("root IS NOT NULL").groupBy("root").agg(F.min("least_id").alias("component_id"))
    return linked.join(least, "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).drop(
        "root", "node", "least_id", "ranked", "_key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the least doc_id, with all its columns.

    Texts without words are in no group and stay. Of wholly equal rows one stays.
    """
    linked = _linked(docs.select("doc_id", "text"), FREQUENT, BLOCK_SHINGLES)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = linked.groupBy("root", F.when(F.col("root").isNull(), F.col("_key"))).agg(least["_key"].alias("_key")).select("_key")
    keyed = docs.withColumn("_key", row_key("doc_id", "text")).join(scratch_table(kept, "kept-documents"), "_key")
    first = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return keyed.withColumn("_key", first).where("_key = 1").select(*[f"`{c}`" for c in docs.columns])
