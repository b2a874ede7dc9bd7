"""Near-duplicate groups by SimHash, searched by the generalised pigeonhole principle.

The 64 fingerprint bits are divided into partitions with a distance allowed in
each. If these allowances add up to ``max_distance - partitions + 1``, any two
fingerprints within ``max_distance`` bits are within the allowance of at least
one partition (Qin et al., "GPH: Similarity search in Hamming space", ICDE
2018). Correlated bits share a partition, and the allowances are those with
the fewest expected candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encinar.llm.text_batches import add_text_columns
from encinar.operators.graphs import connected_components
from encinar.session import checkpoint_root

BITS = 64
# Fingerprints in one bucket up to which every pair of them is compared.
PAIRWISE_BUCKET = 32
# Hashes whose bits are counted at once.
_HASH_BLOCK = 1 << 16


def fingerprint(words: list[bytes], shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a word sequence: each bit is the majority over all its shingles' XXH64."""
    if not words:
        return 0
    if len(words) < shingle:
        parts = iter([b" ".join(words)])
        total = 1
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(seed)), np.uint64, total)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, total, _HASH_BLOCK):
        block = hashes[i:i + _HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, text: str = "text", shingle: int = 3,
                     keep: list[str] | None = None) -> DataFrame:
    """Add the 64-bit ``fingerprint`` (long) of every whole text; NULL counts as empty.

    A-Z are lower-cased and words are separated by ASCII white space.
    """
    def compute(data, offsets):
        raw = data.tobytes().lower()
        # bytes.split() splits at exactly the ASCII white space.
        return [np.array([fingerprint(raw[a:b].split(), shingle) for a, b in zip(offsets, offsets[1:])],
                         np.uint64).view(np.int64)]

    return add_text_columns(documents, text, compute, StructType([StructField("fingerprint", LongType())]), keep)


@dataclass(frozen=True)
class Partition:
    """Fingerprint bits compared together, and the distance allowed within them (-1: not probed)."""

    bits: tuple[int, ...]
    allowed: int


def plan_partitions(sample: np.ndarray, total: int, max_distance: int) -> list[Partition]:
    """Partitions and allowances with the fewest expected candidates.

    ``sample`` holds fingerprints (uint64) of the ``total`` to be searched.
    For each number of partitions, bits join the partition they correlate with
    most, and a dynamic program over the partitions spends the allowances.
    """
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(axis=0)
    scale = np.maximum(np.sqrt((centred ** 2).sum(axis=0)), 1e-9)
    likeness = np.abs(centred.T @ centred) / scale / scale[:, None]
    best = None
    for count in range(max(max_distance, 1), max_distance + 2):
        groups = _group_bits(likeness, count)
        budget = max_distance - count + 1
        # costs[e + 1]: expected probes and candidates of a partition with allowance e
        plans = {0: (0.0, [])}  # allowances spent, each one more than it is -> cheapest choice
        for group in groups:
            costs = [_expected_cost(bits[:, list(group)], total, e) for e in range(-1, budget + 1 if budget > 0 else 1)]
            step = {}
            for spent, (cost, chosen) in plans.items():
                for e, extra in enumerate(costs, -1):
                    now = (cost + extra, [*chosen, e])
                    if spent + e + 1 <= budget + count and now < step.get(spent + e + 1, (np.inf, [])):
                        step[spent + e + 1] = now
            plans = step
        cost, chosen = plans[budget + count]
        if best is None or cost < best[0]:
            best = cost, [Partition(g, e) for g, e in zip(groups, chosen)]
    return best[1]


def _group_bits(likeness: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Divide the bits into ``count`` groups of about equal size, likest bits together."""
    free, groups = set(range(BITS)), []
    for k in range(count):
        size = -(-len(free) // (count - k))
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(free), key=lambda b: likeness[b, group].mean())
            group.append(nearest)
            free.remove(nearest)
        groups.append(tuple(sorted(group)))
    return groups


def _expected_cost(bits: np.ndarray, total: int, allowed: int) -> float:
    """Keys to probe plus candidates to verify, scaled up from the sample."""
    if allowed < 0:
        return 0.0
    distance = (bits[:, None, :] != bits[None, :512, :]).sum(axis=2)
    close = ((distance <= allowed).sum() - distance.shape[1]) / max(distance.size - distance.shape[1], 1)
    # A pair that the sample is too small to show is as likely as among random bits.
    random_share = sum(1.0 for _ in _flips(range(bits.shape[1]), allowed)) / 2.0 ** bits.shape[1]
    keys = sum(1 for _ in _flips(range(bits.shape[1]), allowed))
    return total * keys + total ** 2 / 2 * max(close, random_share)


def _flips(bits, allowed: int):
    """Every set of up to ``allowed`` bits."""
    return chain.from_iterable(combinations(bits, r) for r in range(allowed + 1))


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >= 1 << 63 else value).cast("long")


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def link_fingerprints(prints: DataFrame, max_distance: int = 2, sample_rows: int = 2048) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one distinct long column ``fingerprint``. Every pair within
    reach is connected by the links, directly or through other fingerprints
    of its component. Buckets of at most ``PAIRWISE_BUCKET`` fingerprints are
    verified pair by pair. Fingerprints from fuller buckets, such as the
    variants of one much-copied text, meet at the values halfway between
    them, so the work grows with their number and not with its square.
    """
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()],
                      np.int64).view(np.uint64)
    plan = plan_partitions(sample, prints.count(), max_distance)
    probes = [F.struct(F.lit(k).alias("part"), F.lit(bool(flip)).alias("flipped"),
                       F.col("fingerprint").bitwiseAND(_signed(_mask(p.bits)))
                       .bitwiseXOR(_signed(_mask(flip))).alias("key"))
              for k, p in enumerate(plan) for flip in _flips(p.bits, p.allowed)]
    keyed = prints.select("fingerprint", F.explode(F.array(*probes)).alias("_p")).select("fingerprint", "_p.*")
    sizes = (keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("size"),
                                              F.min("flipped").alias("all_flipped"))
             .filter((F.col("size") > 1) & ~F.col("all_flipped")))
    shared = keyed.join(sizes, ["part", "key"]).select("part", "key", "flipped", "fingerprint", "size")
    shared = shared.checkpoint(eager=True)

    small = shared.filter(F.col("size") <= PAIRWISE_BUCKET)
    left = small.filter(~F.col("flipped")).select("part", "key", F.col("fingerprint").alias("a"))
    right = small.select("part", "key", F.col("fingerprint").alias("b"), "flipped")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    once = (F.col("a") < F.col("b")) | (F.col("flipped") & (F.col("a") != F.col("b")))
    pairs = left.join(right, ["part", "key"]).filter(once & near).select("a", "b")

    full = shared.filter(F.col("size") > PAIRWISE_BUCKET).select("fingerprint").distinct()
    return pairs.unionByName(_meet_halfway(full, max_distance)).distinct()


def _meet_halfway(prints: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the smallest one it shares a halfway value with.

    Two values differ in at most 2r bits exactly if flipping up to r bits of
    each can make them equal. An odd distance is checked on one side more.
    """
    reach = max_distance // 2
    flips = [F.col("fingerprint").bitwiseXOR(_signed(_mask(f))) for f in _flips(range(BITS), reach)]
    halfway = prints.select("fingerprint", F.explode(F.array(*flips)).alias("half"))
    least = halfway.groupBy("half").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    met = least.filter("a < b").select("half", "a")
    if max_distance % 2:
        further = [F.col("fingerprint").bitwiseXOR(_signed(_mask(f))) for f in _flips(range(BITS), reach + 1)]
        halfway = prints.select("fingerprint", F.explode(F.array(*further)).alias("half"))
        met = least.select("half", "a")
    return (halfway.join(met, "half").filter(F.col("a") != F.col("fingerprint"))
            .select("a", F.col("fingerprint").alias("b")))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text: str = "text",
                          shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that links
    reach. Empty and NULL texts have fingerprint 0 and are linked like others.
    A repeated id gives one row per input row. Rows with a NULL id take part,
    and a group of them alone has a NULL ``component_id``.
    Returns ``id_col, fingerprint (long), component_id``.
    """
    checkpoint_root(documents.sparkSession)
    printed = add_fingerprints(documents, text, shingle, [id_col]).checkpoint(eager=True)
    firsts = printed.groupBy("fingerprint").agg(F.min(id_col).alias("_first")).checkpoint(eager=True)
    links = link_fingerprints(firsts.select("fingerprint"), max_distance)
    components = connected_components(links, "a", "b")
    grouped = firsts.join(components, firsts["fingerprint"] == components["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_component"))
    named = grouped.groupBy("_component").agg(F.min("_first").alias("component_id"))
    lookup = grouped.join(named, "_component").select("fingerprint", "component_id")
    return printed.join(lookup, "fingerprint").select(id_col, "fingerprint", "component_id")
