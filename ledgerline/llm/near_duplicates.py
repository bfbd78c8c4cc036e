"""Near-duplicate documents by min-max hashing, confirmed on their whole shingle sets.

Every permutation of the shingle hashes gives two signature values, its minimum and its maximum,
so half the hash evaluations yield a signature of the same length.  Documents that agree in one
of several bands of three values meet in a bucket, where whole signatures are compared.  That
splits the corpus into loose groups which no true link leaves, and inside these the links are
confirmed on the full sets.

Neither step writes out the pairs of a group: a document that is already connected with another
needn't be compared with it, and what leaves a bucket or group is at most one link a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.extra_columns import keeps_columns
from ledgerline.llm.words import mix, sequence_codes, slices, split_words
from ledgerline.session import checkpoint_root

SHINGLE = 5
PERMUTATIONS = 32
BAND_ROWS = 3
#: By the least percentage they serve: bands, and signature values of 64 that documents of a loose
#: group have in common.  At a likeness of just that percentage no band agrees, or fewer values do,
#: in one to three cases of a million each.
SEARCHES = {85: (14, 40), 80: (21, 35)}
#: Larger loose groups are compared block by block.
BLOCK = 1500

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FEATURES = ("doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, signature binary, "
             "bands array<bigint>")


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and where each text's begin.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = split_words(texts)
    sizes = np.diff(words.bounds)
    codes, first = sequence_codes(words, SHINGLE)
    owners = words.text_index[first]
    for length in range(1, SHINGLE):
        short, first = sequence_codes(words, length)
        whole = sizes[words.text_index[first]] == length
        codes = np.concatenate((codes, short[whole]))
        owners = np.concatenate((owners, words.text_index[first[whole]]))
    order = np.lexsort((codes, owners))
    codes, owners = codes[order], owners[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    return codes[new], np.searchsorted(owners[new], np.arange(len(sizes) + 1))


def _per_text(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: np.ndarray) -> np.ndarray:
    result = np.zeros(len(bounds) - 1, np.uint64)
    if not empty.all():
        result[~empty] = ufunc.reduceat(values, bounds[:-1][~empty])
    return result


def _describe(n_bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                codes, bounds = shingle_sets(part.column("text"))
                sizes = np.diff(bounds)
                empty = sizes == 0
                values = np.empty((len(sizes), 2 * PERMUTATIONS), np.uint64)
                for i, factor in enumerate(_FACTORS):
                    permuted = codes * factor
                    values[:, 2 * i] = _per_text(np.minimum, permuted, bounds, empty)
                    values[:, 2 * i + 1] = _per_text(np.maximum, permuted, bounds, empty)
                values = mix(values)
                bands = np.zeros((len(sizes), n_bands), np.uint64)
                for band in range(n_bands):
                    key = np.full(len(sizes), band, np.uint64)
                    for column in range(BAND_ROWS * band, BAND_ROWS * (band + 1)):
                        key = mix(key + values[:, column])
                    bands[:, band] = key
                signature = (values >> np.uint64(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes.astype(np.int64)),
                    pa.array(_per_text(np.add, mix(codes), bounds, empty).view(np.int64)),
                    pa.array(_per_text(np.bitwise_xor, codes, bounds, empty).view(np.int64)),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, n_bands, dtype=np.int32),
                                             bands.reshape(-1).view(np.int64))],
                    ["doc_id", "n_shingles", "set_sum", "set_xor", "signature", "bands"])
    return run


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that no group of equal ``key`` is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = int(np.searchsorted(keys, keys[-1]))
        if start or (waiting and waiting[-1].column(key)[-1].as_py() != keys[-1]):
            ready = pa.Table.from_batches([*waiting, batch.slice(0, start)])
            waiting = []
            yield ready
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _links(nodes: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ends, pa.int64())],
                                      ["a", "b"])


def _loose_links(alike: int):
    """Connect documents of one bucket whose signatures are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            keys, nodes = table.column("bucket").to_numpy(), table.column("node").to_numpy()
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8)
            signature = signature.reshape(-1, 2 * PERMUTATIONS)
            first = np.searchsorted(keys, keys)
            near = np.count_nonzero(signature == signature[first], axis=1) >= alike
            linked = near & (first != np.arange(len(keys)))
            yield _links(nodes[linked], nodes[first[linked]])
            for start in np.unique(first[~near]):
                end = int(np.searchsorted(keys, keys[start], "right"))
                own, group = signature[start:end], np.where(near[start:end], 0, np.arange(end - start))
                for i in range(1, end - start):
                    if not group.any():
                        break
                    like = np.count_nonzero(own == own[i], axis=1) >= alike
                    group[np.isin(group, group[like])] = group[like].min()
                apart = np.flatnonzero(group != np.arange(end - start))
                yield _links(nodes[start + apart], nodes[start + group[apart]])
    return run


def _confirmed_links(least_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            texts = table.column("text").combine_chunks()
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            keys, nodes = table.column("task").to_numpy(), table.column("node").to_numpy()
            starts = np.unique(np.searchsorted(keys, keys)).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                codes, bounds = shingle_sets(texts.slice(start, end - start))
                pairs = _spanning_links(codes, bounds, least_percent)
                own = nodes[start:end]
                yield _links(own[pairs[:, 0]], own[pairs[:, 1]])
    return run


def _spanning_links(codes: np.ndarray, bounds: np.ndarray, least_percent: int) -> np.ndarray:
    """Links that connect what is connected by sets alike in at least ``least_percent``.

    Starting anywhere, every document reached is compared with all those not reached yet.
    """
    sizes = np.diff(bounds)
    _, codes = np.unique(codes, return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    open_, links, rest, rest_owner = np.ones(len(sizes), bool), [], codes, owner
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    for seed in range(len(sizes)):
        reached = [seed] if open_[seed] else []
        open_[reached] = False
        while reached:
            one = reached.pop()
            if not open_.any():
                break
            own = codes[bounds[one]:bounds[one + 1]]
            marked[own] = True
            common = np.bincount(rest_owner[marked[rest]], minlength=len(sizes))
            marked[own] = False
            new = open_ & (100 * common >= least_percent * (sizes + sizes[one] - common))
            new = np.flatnonzero(new & (common > 0)).tolist()
            links += [(n, one) for n in new]
            reached += new
            open_[new] = False
            if new:
                left = open_[rest_owner]
                rest, rest_owner = rest[left], rest_owner[left]
    return np.array(links, np.int64).reshape(-1, 2)


def near_duplicate_components(documents: DataFrame, least_percent: int = 85) -> DataFrame:
    """Connect documents whose sets of five-word shingles are alike in ``least_percent`` or more.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id connected
    with it, its own included) and ``kept`` (whether that is its own).  Rows with equal ids are one
    document.  Rows without an id and documents without words are linked with nothing.

    Documents with equal sets are one node from the start, however many there are.  The likeness
    may not be set below 0.8, for which the bands are laid out.
    """
    if least_percent < min(SEARCHES):
        raise ValueError("the bands find likenesses of 80 percent and more")
    n_bands, alike = SEARCHES[max(p for p in SEARCHES if p <= least_percent)]
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    described = texts.mapInArrow(_describe(n_bands), _FEATURES).checkpoint()
    same_set = ["n_shingles", "set_sum", "set_xor"]
    nodes = (described.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
             .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
                  F.first("bands").alias("bands")).checkpoint())
    buckets = nodes.select("node", "signature", F.explode("bands").alias("bucket"))
    loose = connected_components(buckets.repartition("bucket").sortWithinPartitions("bucket")
                                 .mapInArrow(_loose_links(alike), "a bigint, b bigint"))
    groups = loose.unionByName(loose.select(F.col("component").alias("node"), "component").distinct())
    blocks = (groups.groupBy("component").count()
              .select("component", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    members = groups.join(blocks, "component").select("node", F.explode(tasks).alias("task"))
    pairs = (texts.join(members, F.col("doc_id") == F.col("node")).select("task", "node", "text")
             .repartition("task").sortWithinPartitions("task")
             .mapInArrow(_confirmed_links(least_percent), "a bigint, b bigint"))
    linked = connected_components(pairs)
    named = (nodes.join(linked, "node", "left")
             .select(*[F.col(c).alias(f"_{c}") for c in same_set],
                     F.coalesce("component", "node").alias("component_id")))
    equal = [F.col(c) == F.col(f"_{c}") for c in same_set]
    result = described.select("doc_id", *same_set).join(named, equal, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


@keeps_columns
def drop_near_duplicates(documents: DataFrame, least_percent: int = 85) -> DataFrame:
    """Keep the document with the smallest id of each component, with all its columns.

    Rows with equal ids but different texts are different documents, and each stays or goes by its
    own text.  Of rows with equal ids and texts one stays.  Rows without an id all stay.
    """
    row = F.xxhash64("doc_id", F.col("text").isNull(), "text")
    with_id = documents.where("doc_id is not null").withColumn("_row", row)
    copies = (near_duplicate_components(with_id.select(F.col("_row").alias("doc_id"), "text"), least_percent)
              .where(~F.col("kept")).select(F.col("doc_id").alias("_member"), "component_id").distinct())
    members = copies.unionByName(copies.select(F.col("component_id").alias("_member"), "component_id").distinct())
    members = (with_id.select("doc_id", "_row").join(members, F.col("_row") == F.col("_member"))
               .select("doc_id", "_member", "component_id").checkpoint())
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_member"))["_member"].alias("_first"))
    gone = members.select("_member").distinct().join(first, F.col("_member") == F.col("_first"), "left_anti")
    return (with_id.dropDuplicates(["_row"]).join(gone, F.col("_row") == F.col("_member"), "left_anti")
            .drop("_row").unionByName(documents.where("doc_id is null")))
