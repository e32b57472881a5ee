"""Near-duplicate documents: a forest of sorted MinHash signature orders proposes pairs, full shingle sets confirm them.

1. Every text becomes a set of word shingles, a fingerprint of the set and a signature of one byte per hash function.
   Equal sets collapse to one representative, so thousands of exact copies cost one row from here on.
2. The representatives are sorted several times, each time by the signature rotated to start at another hash function.
   In a sorted order, documents that share a long prefix lie together. A region is a run of rows that share a prefix; the
   prefix grows until the run has at most REGION rows, so crowded regions are cut deeper than sparse ones.
3. Within a region all pairs are compared by their whole signatures, and so are the nearest rows across its borders. What
   looks similar enough becomes a candidate.
4. Each candidate is first checked against a hub, the smallest id seen around it. Pairs whose ends the hubs have not
   joined are then checked one by one, except those of step 5.
5. Where a crowded run was cut into regions, similar rows may have been parted. There, all rows that share the least prefix and are
   not yet in one group are compared by their full shingle sets, block by block, so crowded places are searched as well as others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.components import components, stored
from fieldledger.llm.words import mix, shingle_sets

#: Hash functions of a signature.
WIDTH = 96
#: How many sorted orders there are if a region shares at least so many signature bytes. In each case, two documents of
#: similarity 0.85 share them in at least one of the orders with a probability of 0.99999.
ORDERS = {3: 12, 4: 16, 5: 24}
REGION = 64
#: Rows on either side that a row meets across the border of its region.
BESIDE = 8
#: Rows of crowded runs are compared in blocks of about this many against as many.
BLOCK = 1024
#: Ids are broadcast up to this many, 16 MB; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_RANDOM = np.random.default_rng(7)
_TIMES = _RANDOM.integers(0, 2**31, WIDTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, WIDTH, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte per hash function, taken from the smallest hash of the set."""
    low = np.full(WIDTH, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[i:i + 2048, None] * _TIMES + _PLUS).min(axis=0), out=low)
    return (low * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _signed(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column(1), shingle_words):
                rows.append((len(s), int(s.sum()) - 2**63, int(mix(s ^ np.uint64(len(s))).sum()) - 2**63,
                             signature(s).tobytes() if len(s) else None))
            n, one, two, sig = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(sig, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def least_depth(sets: int) -> int:
    """How many bytes a region shares at least: so many that among ``sets`` unrelated sets a run has a few rows.

    With a fixed depth, runs of unrelated rows would grow with the table, and their comparisons with its square.
    """
    return next((depth for depth in ORDERS if 256 ** depth * REGION // 8 >= sets), max(ORDERS))


def regions(shared: np.ndarray, least_shared: int) -> np.ndarray:
    """A region number for each sorted row; ``shared[i]`` is the length of the prefix that rows i and i + 1 share.

    Rows that even a whole signature cannot part into runs of REGION rows get consecutive runs: their sets are equal but for
    a few shingles, and ``candidates`` compares each run's border with the next.
    """
    n = len(shared) + 1
    number = np.full(n, -1)
    for depth in range(least_shared, WIDTH + 1):
        run = np.r_[0, np.cumsum(shared < depth)]
        small = (np.bincount(run)[run] <= REGION) & (number < 0)
        number[small] = np.searchsorted(run, run[small])
        if small.all() or (number >= 0).all():
            return number
    left = number < 0
    number[left] = np.arange(n)[left] // REGION * REGION + n
    return number


def candidates(signatures: np.ndarray, order: np.ndarray, least: float,
               least_shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(left row, right row, region, whether cut from a crowded run) of rows in one region whose signatures agree in a
    share of at least ``least``."""
    same = signatures[1:] == signatures[:-1]
    shared = np.where(same.all(axis=1), WIDTH, same.argmin(axis=1))
    shared[order[1:] != order[:-1]] = 0
    number = regions(shared, least_shared)
    found = []
    alive = np.arange(len(number) - 1)
    for k in range(1, REGION):
        alive = alive[alive + k < len(number)]
        alive = alive[number[alive] == number[alive + k]]
        if not len(alive):
            break
        close = (signatures[alive] == signatures[alive + k]).mean(axis=1) >= least
        found.append((alive[close], alive[close] + k))
    # Where a crowded run was cut, a row may have landed in a region of few or none: it also meets the rows beside it.
    prefix = np.full(len(number), WIDTH)
    for k in range(1, BESIDE + 1):
        prefix = np.minimum(prefix[:-1], shared[k - 1:])
        beside = np.flatnonzero((prefix >= least_shared) & (number[:len(prefix)] != number[k:]))
        close = (signatures[beside] == signatures[beside + k]).mean(axis=1) >= least
        found.append((beside[close], beside[close] + k))
        if len(prefix) < 2:
            break
    left, right = (np.concatenate(x) for x in zip(*found))
    run = np.r_[0, np.cumsum(shared < least_shared)]
    return left, right, number[left], np.bincount(run)[run[left]] > REGION


def _proposed(similarity: float, least_shared: int):
    # Four standard deviations below the asked similarity, as the signature estimates it.
    least = similarity - 4 * sqrt(similarity * (1 - similarity) / WIDTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or table.num_rows < 2:
            return
        ids, order = table["doc_id"].to_numpy(), table["turn"].to_numpy()
        signatures = np.frombuffer(b"".join(table["rotated"].to_pylist()), np.uint8).reshape(-1, WIDTH)
        left, right, number, cut = candidates(signatures, order, least, least_shared)
        by = np.argsort(number, kind="stable")
        left, right, number, cut = left[by], right[by], number[by], cut[by]
        rows = []
        for a, b in zip(starts := np.flatnonzero(np.r_[True, number[1:] != number[:-1]][:len(number)]),
                        np.r_[starts[1:], len(number)]):
            rows.append((ids[left[a:b]], ids[right[a:b]], bool(cut[a])))
        if rows:
            a, b, cut = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.list_(pa.int64())), pa.array(b, pa.list_(pa.int64())), pa.array(cut, pa.bool_())], ["a", "b", "cut"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_of_a"), batch.column("set_of_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), shingle_words)], pa.binary())],
                ["doc_id", "shingles"])
    return run


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    sets = left + right
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[holders[column] > 1], column[holders[column] > 1]
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]][:len(column)])
    common = np.zeros((len(left), len(right)), np.int64)
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += (holds[:len(left)] @ holds[len(left):].T).astype(np.int64)
    return common


def _linked(percent: int):
    """Links between the groups of two blocks, as few as join all that are similar."""
    def run(block: pa.Table) -> pa.Table:
        group, of = block["component_id"].to_numpy(), block["block"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
        left, right = np.flatnonzero(of == block["low"][0].as_py()), np.flatnonzero(of == block["high"][0].as_py())
        links = []
        if len(left) and len(right):
            common = common_shingles([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(s) for s in sets])
            similar = 100 * common >= percent * (size[left][:, None] + size[right] - common)
            x, y = np.nonzero(similar & (group[left][:, None] != group[right]))
            top: dict[int, int] = {}

            def find(i: int) -> int:
                while (up := top.get(i, i)) != i:
                    top[i] = i = top.get(up, up)
                return i

            for a, b in zip(group[left[x]].tolist(), group[right[y]].tolist()):
                if (ta := find(a)) != (tb := find(b)):
                    top[ta] = tb
                    links.append((a, b))
        return pa.table([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _crowded_links(spark: SparkSession, texts: DataFrame, turned: DataFrame, joined: DataFrame, shingle_words: int,
                   percent: int, depth: int) -> DataFrame:
    """Links (a, b) between groups that meet in a run too crowded to be one region.

    A run's largest group needs no comparison within itself. Its rows form blocks of their own, which meet only the
    blocks of the other rows.
    """
    run = ["turn", "prefix"]
    rows = turned.select("doc_id", "turn", F.expr(f"substring(rotated, 1, {depth})").alias("prefix"))
    crowded = stored(spark, rows.groupBy(*run).count().where(F.col("count") > REGION).select(*run), "crowded")
    rows = stored(spark, rows.join(crowded, run).join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                  .withColumn("component_id", F.coalesce("component_id", "doc_id")), "crowded-rows")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    runs = stored(spark, rows.groupBy(*run, "component_id").count().groupBy(*run)
                  .agg(F.max(F.struct("count", "component_id")).alias("main"), F.sum("count").alias("n"))
                  .where("n > main.count")
                  .select(*run, F.col("main.component_id").alias("main"), blocks(F.col("n") - F.col("main.count")).alias("others"),
                          blocks(F.col("main.count")).alias("mains")), "mixed-runs")
    place = F.xxhash64("doc_id")
    rows = rows.join(runs, run).withColumn("block", F.when(
        F.col("component_id") == F.col("main"), F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")))
    rows = stored(spark, rows, "blocks")
    ids = rows.select("doc_id").distinct()
    sets = texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles binary")
    meets = F.explode(F.sequence(F.lit(0), F.when(F.col("block") < F.col("others"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1))
    return (rows.select("doc_id", *run, "component_id", "block", meets.alias("other"))
            .select("doc_id", *run, "component_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .join(stored(spark, sets, "crowded-shingles"), "doc_id")
            .groupBy(*run, "low", "high").applyInArrow(_linked(percent), "a long, b long"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          among: DataFrame | None = None, depth: int | None = None) -> DataFrame:
    """Group documents linked by similar shingle sets: docs (doc_id, text) -> (doc_id, n_shingles, component_id).

    Two documents are linked when their sets of ``shingle_words``-word shingles overlap in at least ``percent`` percent
    of their union. component_id is the smallest doc_id reachable over links. Null and empty texts have no shingles and
    stay alone, a text of fewer words is one shingle, exact copies share a group, an empty table gives an empty result.
    doc_id must be a unique long; rows with a null doc_id stay alone, with a null component_id. Other columns are ignored.
    With ``among``, only documents whose doc_id it has take part; texts are not moved for that, only their signatures.
    ``depth`` (3 to 5) is the least prefix of a region in signature bytes, by default what suits the number of different sets.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(_signed(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature binary")
    if among is not None:
        signed = signed.join(among.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_semi")
    signed = stored(spark, signed, "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    heads = stored(spark, signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                   .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")), "sets")

    depth = depth or least_depth(heads.count())
    step = WIDTH // ORDERS[depth]
    turned = heads.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS[depth] - 1))).alias("turn")).select(
        "doc_id", "turn", F.concat(F.expr(f"substring(signature, turn * {step} + 1, {WIDTH})"),
                                   F.expr(f"substring(signature, 1, turn * {step})")).alias("rotated"))
    pairs = stored(spark, turned.repartitionByRange("turn", "rotated").sortWithinPartitions("turn", "rotated")
                   .mapInArrow(_proposed(percent / 100, depth), "a array<long>, b array<long>, cut boolean"), "candidates")

    # The hub of an id is the smallest id in its regions, then the hub of that hub.
    region = F.array_distinct(F.concat("a", "b"))
    hubs = stored(spark, pairs.select(F.explode(region).alias("id"), F.least(F.array_min("a"), F.array_min("b")).alias("hub"))
                  .groupBy("id").agg(F.min("hub").alias("hub")), "hubs")
    for _ in range(2):
        hubs = hubs.join(hubs.select(F.col("id").alias("hub"), F.col("hub").alias("next")), "hub").select("id", F.col("next").alias("hub"))
    hubs = stored(spark, hubs, "hubs")
    ids = hubs.select(F.col("id").alias("doc_id"))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = stored(spark, texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles binary"), "shingles")

    def confirm(links: DataFrame) -> DataFrame:
        of = {k: sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_of_{k}")) for k in "ab"}
        return links.join(of["a"], "a").join(of["b"], "b").mapInArrow(_confirmed(percent), "a long, b long")

    near = stored(spark, confirm(hubs.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))), "links")
    joined = components(spark, near)
    # Only regions whose rows are not all in one component can hold a pair that still matters. Crowded runs come after this.
    named = pairs.where("not cut").withColumn("region", F.xxhash64("a", "b"))
    mixed = (named.select("region", F.explode(region).alias("id")).join(joined, "id", "left")
             .groupBy("region").agg(F.min(F.coalesce("component_id", "id")).alias("low"), F.max(F.coalesce("component_id", "id")).alias("high"))
             .where("low != high"))
    rest = named.join(mixed, "region", "left_semi").select(F.explode(F.arrays_zip("a", "b")).alias("p")).select("p.a", "p.b")
    for k in "ab":
        rest = rest.join(joined.select(F.col("id").alias(k), F.col("component_id").alias(f"of_{k}")), k, "left")
    rest = rest.where("coalesce(of_a, a) != coalesce(of_b, b)").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = stored(spark, near.union(confirm(rest)), "links")
    near = near.union(_crowded_links(spark, texts, turned, components(spark, near), shingle_words, percent, depth))

    groups = heads.drop("signature").join(components(spark, near).withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component_id", "doc_id").alias("component_id"))
    return signed.drop("signature").join(groups, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
