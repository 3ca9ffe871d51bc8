"""SimHash near-duplicates: fingerprints of word shingles and a generalised pigeonhole search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import checkpointed, connected_components, stored, utf8

BITS = 64

#: Shingles whose bits are counted at once.
_AT_ONCE = 100_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if more than half of the shingles' XXH64 values have it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        ones += np.unpackbits(hashes[i : i + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, text_hash, bits (the fingerprint as a signed long).

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; without words, and for a
    null text, the fingerprint is zero.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema["id"], T.StructField("text_hash", T.LongType()), T.StructField("bits", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t, shingle) for t in utf8(batch.column(2))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], schema.names)

    return narrow.mapInArrow(read, schema)


def bit_partitions(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Bits split into ``parts`` groups of near equal size, correlated bits together.

    Together they leave few distinct values in one group, which then gets a low
    threshold, rather than weakening all groups.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits / norm[:, None] / norm)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        first = max(left, key=lambda b: sum(related[b, c] for c in left))
        group = [first]
        left.remove(first)
        while len(group) < -(-BITS * (k + 1) // parts) + (-BITS * k // parts):
            best = max(left, key=lambda b: sum(related[b, c] for c in group))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit mask."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def allocate(sample: np.ndarray, groups: list[list[int]], distance: int, rows: int) -> tuple[float, list[int]]:
    """Thresholds per group with the least estimated work, by dynamic programming.

    By the pigeonhole principle two fingerprints within ``distance`` are within the
    threshold in some group if the thresholds plus one add up to ``distance`` plus
    one; -1 leaves a group out.  Work is the probes sent and the candidates that
    they meet, as the sample's pairs suggest.
    """
    units = distance + 1
    costs = []
    for group in groups:
        own = sample & np.int64(mask(group))
        apart = np.bitwise_count((own[:, None] ^ own[None, :]).view(np.uint64))[np.triu_indices(len(own), 1)]
        near = np.cumsum(np.bincount(apart, minlength=BITS + 1)) / max(1, len(apart))
        probes = np.cumsum([1.0, *np.cumprod([(len(group) - i) / (i + 1) for i in range(units)])])
        costs.append([0.0, *(rows * probes[t] + near[t] * rows * rows / 2 for t in range(units))])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        best = {used: min((best[used - t][0] + cost[t], [*best[used - t][1], t - 1]) for t in range(used + 1) if used - t in best) for used in range(units + 1)}
    return best[units]


def flips(bits: list[int], most: int) -> list[int]:
    """Masks that change up to ``most`` of the bits."""
    return [mask(list(chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def links(distinct: DataFrame, distance: int, sample_rows: int = 2_000, bucket: int = 64) -> DataFrame:
    """Links (a, b) that join all fingerprints ``bits`` within ``distance`` of each other into components.

    Fingerprints meet where they agree in a group of bits up to its threshold, and
    each such pair is compared.  Where over ``bucket`` fingerprints share a value,
    pairs are not listed: there each fingerprint is linked with all points half
    the distance away.  Two fingerprints share such a point exactly if they are
    within the distance, so the point links them and nothing else.
    """
    rows = max(1, distinct.count())
    chosen = distinct.orderBy(F.xxhash64("bits"), "bits").limit(sample_rows).toPandas()["bits"].to_numpy(np.int64)
    chosen = chosen if len(chosen) else np.zeros(1, np.int64)
    plans = []
    for parts in range(1, distance + 2):
        groups = bit_partitions(chosen, parts)
        plans.append((*allocate(chosen, groups, distance, rows), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    used = [(i, mask(g), flips(g, t)) for i, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    entry = lambda i, m: F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
    index = distinct.select("bits", F.inline(F.array(*(entry(i, m) for i, m, _ in used))))
    full = index.groupBy("part", "value").count().where(F.col("count") > bucket).select("part", "value")
    probe = lambda i, m, f: F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).bitwiseXOR(F.lit(f)).alias("value"))
    probes = distinct.select(F.col("bits").alias("other"), F.inline(F.array(*(probe(i, m, f) for i, m, change in used for f in change))))
    few = index.join(full, ["part", "value"], "left_anti")
    pairs = few.join(probes, ["part", "value"]).where((F.col("bits") != F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= distance)).select(F.col("bits").alias("a"), F.col("other").alias("b"))
    crowded = probes.join(full, ["part", "value"], "left_semi").select(F.col("other").alias("bits")).distinct()
    return pairs.distinct().union(centre_links(crowded, distance))


def centre_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links through shared centre points: one per fingerprint and point near it, none per pair.

    Points lie half the distance away, rounded up.  For an odd distance a point only
    counts if some fingerprint is nearer than that, and all are linked with it.
    """
    reach, short = -(-distance // 2), distance // 2
    around = distinct.select("bits", F.col("bits").alias("point"), F.lit(0).alias("next"), F.lit(0).alias("changed"))
    for _ in range(reach):  # change one bit further on, or none from here on
        step = around.select("*", F.explode(F.sequence("next", F.lit(BITS))).alias("bit"))
        changed = F.col("bit") < BITS
        point = F.when(changed, F.col("point").bitwiseXOR(F.expr("shiftleft(1L, bit)"))).otherwise(F.col("point"))
        around = step.select("bits", point.alias("point"), F.least(F.col("bit") + 1, F.lit(BITS)).alias("next"), (F.col("changed") + changed.cast("int")).alias("changed"))
    around = around.select("bits", "point", (F.col("changed") <= short).alias("near"))
    centres = around.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("bits"))).alias("centre"), F.count("*").alias("n")).where("n > 1 and centre is not null")
    return around.join(centres, "point").where("bits <> centre").select(F.col("bits").alias("a"), F.col("centre").alias("b")).distinct()


def groups(docs: DataFrame, shingle: int = 5, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate groups of whole documents: id, text_hash, bits, component_id.

    Two documents link if their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest id reachable by links (null if all of its ids are).
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = checkpointed(prints.groupBy("bits").agg(F.min("id").alias("id")))
    roots = connected_components(links(distinct.select("bits"), distance))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "id", F.coalesce("root", "bits").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = rooted.select("bits", "root").join(lowest, "root").select("bits", "component_id", "root")
    return prints.join(classes, "bits")


def keep_one(docs: DataFrame, shingle: int = 5, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group left: that with the smallest id.

    Rows that repeat both id and text are one document.  A row with a null id stays
    only if no other row of its group has one.  All columns come back unchanged.
    """
    found = groups(docs, shingle, distance, id_col, text_col)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_hash")).alias("first"))
    kept = first.select(F.col("first.id").alias("__id"), F.col("first.text_hash").alias("__hash")).distinct()
    same = docs[id_col].eqNullSafe(kept["__id"]) & (F.xxhash64(docs[text_col]) == kept["__hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates([id_col, text_col])
