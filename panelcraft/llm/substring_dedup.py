"""Long passages that occur more than once, found by super-k-mers.

A window is a run of 35 words. Neighbouring windows mostly share their
minimiser, the lowest hash of the three-word runs inside them; together they
travel as one packed string to the bucket of that minimiser. Equal windows
have equal minimisers and so meet in one bucket, where sorting counts them.

Equal strings from one slice of the input are packed once, with the places of
all of them, so a passage that very many documents share costs its bucket a
few bytes for each.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import row_key, without
from panelcraft.llm.wordarrays import covered, find_words, mix, ranges, run_hashes, texts_in_slices, whole_runs

WINDOW = 35
MINIMISER = 3
# Buckets for each shuffle partition; one bucket is held in memory at a time.
BUCKETS_PER_PARTITION = 4
SLICE_BYTES = 4_000_000

_PACKED = pa.schema([("text", pa.large_binary()), ("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    lowest, span = values, 1
    while 2 * span <= width:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    return np.minimum(lowest[:len(values) - width + 1], lowest[width - span:])


def pack_windows(keys: np.ndarray, texts: pa.Array, buckets: int):
    """(bucket, packed super-k-mers) for slices of the texts."""
    for low, _, data, limits in texts_in_slices(texts, SLICE_BYTES):
        words = find_words(data, limits)
        windows = whole_runs(words, WINDOW)
        if not len(windows):
            continue
        h = words.hashes()
        lowest = _sliding_minimum(run_hashes(h, MINIMISER), WINDOW - MINIMISER + 1)[windows]
        begins = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (np.diff(windows) != 1)))
        # A minimiser that recurs can hold very many windows together. They are cut where the first
        # and the last window would no longer hold all words between them, as both stand for the whole.
        step = np.arange(len(windows)) - np.repeat(begins, np.diff(np.append(begins, len(windows))))
        begins = np.flatnonzero(step % (WINDOW + 1) == 0)
        first, last = windows[begins], windows[np.append(begins[1:], len(windows)) - 1]
        whole = run_hashes(h, WINDOW)
        same = mix(whole[first] ^ mix(whole[last] + (last - first).astype(np.uint64)))
        bucket = (mix(lowest[begins]) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((first, same, bucket))
        first, last, same, bucket = first[order], last[order], same[order], bucket[order]
        new = np.flatnonzero(np.append(True, (same[1:] != same[:-1]) | (bucket[1:] != bucket[:-1])))
        text = words.text_of_word()[first]
        key, place = keys[low + text], (first - words.first[text]).astype(np.int32)
        start, end = words.start[first[new]], words.end[last[new] + WINDOW - 1]
        group_ends = np.append(new, len(first))
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket[new]) != 0)), len(new))
        for a, b in zip(cuts[:-1], cuts[1:]):
            length = end[a:b] - start[a:b]
            packed = data[ranges(start[a:b], length)]
            here = slice(group_ends[a], group_ends[b])
            lists = pa.array((group_ends[a:b + 1] - group_ends[a]).astype(np.int32))
            offsets = pa.py_buffer(np.append(0, np.cumsum(length)))
            batch = pa.record_batch([
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, offsets, pa.py_buffer(packed)]),
                pa.ListArray.from_arrays(lists, pa.array(key[here])),
                pa.ListArray.from_arrays(lists, pa.array(place[here]))], schema=_PACKED)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _PACKED, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield int(bucket[new[a]]), sink.getvalue().to_pybytes()


def repeated_spans(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first word, word after the last) of what windows with an equal cover in one bucket."""
    hashes, owners, steps, keys, places, copies = [], [], [], [], [], []
    strings = 0
    for blob in packed:
        batch = pa.ipc.open_stream(blob).read_next_batch()
        copies.append(np.diff(batch["keys"].offsets.to_numpy()))
        keys.append(batch["keys"].values.to_numpy())
        places.append(batch["places"].values.to_numpy())
        for low, _, data, limits in texts_in_slices(batch["text"].cast(pa.large_string())):
            words = find_words(data, limits)
            at = whole_runs(words, WINDOW)
            owner = words.text_of_word()[at]
            hashes.append(run_hashes(words.hashes(), WINDOW)[at])
            owners.append(strings + low + owner)
            steps.append(at - words.first[owner])
        strings += len(batch)
    h, owner, step, key, place, copies = map(np.concatenate, (hashes, owners, steps, keys, places, copies))
    _, number = np.unique(h, return_inverse=True)
    twice = np.bincount(number, copies[owner])[number] > 1
    owner, step = owner[twice], step[twice]
    # Windows come in order within a string: join neighbours to spans, then repeat them for each copy.
    new = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(step) > WINDOW))[:len(owner)])
    span_owner, first = owner[new], step[new]
    end = step[np.append(new[1:], len(owner))[:len(new)] - 1] + WINDOW
    start_of = np.cumsum(copies) - copies
    times = copies[span_owner]
    which = ranges(start_of[span_owner], times)
    return key[which], place[which] + np.repeat(first, times), place[which] + np.repeat(end, times)


def find_repeats(docs: DataFrame) -> DataFrame:
    """(_key, spans) of the documents (_key, text) with words in windows that occur more than once."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION

    def pack(batches):
        for batch in batches:
            for bucket, packed in pack_windows(batch["_key"].to_numpy(), batch["text"], buckets):
                yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([packed], pa.binary())], ["bucket", "packed"])

    def count(bucket: pa.Table) -> pa.Table:
        key, first, end = repeated_spans(bucket["packed"].to_pylist())
        return pa.table({"_key": pa.array(key, pa.int64()), "first": pa.array(first, pa.int32()), "end": pa.array(end, pa.int32())})

    packed = docs.select("_key", "text").mapInArrow(pack, "bucket int, packed binary")
    spans = packed.groupBy("bucket").applyInArrow(count, "_key bigint, first int, end int")
    return spans.groupBy("_key").agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without text but with what is left of it.

    Adds n_words, n_removed and kept: the words outside every window whose
    word sequence also starts anywhere else, joined by single spaces. Windows
    are judged on the input. NULL, empty and short texts lose nothing; equal
    rows are copies of each other. Input columns of these names are replaced.
    """
    own = without(docs, ("n_words", "n_removed", "kept", "_key", "first", "end", "_kept"))
    keyed = own.withColumn("_key", row_key("doc_id", "text"))
    kind = "struct<n_words: bigint, n_removed: bigint, kept: string>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, first: pa.Array, end: pa.Array) -> pa.Array:
        found = []
        for text, a, b in zip(texts, first, end):
            words = (text.as_py() or "").encode().split()
            kept = words
            if a.is_valid:
                gone = covered(a.values.to_numpy(), b.values.to_numpy(), len(words))
                kept = list(compress(words, ~gone))
            found.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        counts, removed, left = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
            ["n_words", "n_removed", "kept"])

    joined = keyed.join(find_repeats(keyed), "_key", "left").withColumn("_kept", cut.asNondeterministic()("text", "first", "end"))
    return joined.select(*[f"`{c}`" for c in own.columns if c != "text"], "_kept.*")
