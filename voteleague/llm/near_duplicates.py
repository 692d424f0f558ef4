"""Groups of near-duplicate documents by word shingles.

Candidates come from SuperMinHash signatures cut into bands. Every candidate
family gets one centre, the document that shares most bands with the others,
and each member is compared with it on full shingle sets. Members below the
threshold may still be linked to one another; those links are found from how
the members differ from the centre, which is little even where a family has
millions of members, so no family is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voteleague.llm.components import connected_components
from voteleague.llm.frames import free_name, stored
from voteleague.llm.textbytes import (LOWER, PrefixHash, mix, split_words, text_chunks,
                                      window_hashes, word_hashes)

# A prime, so that every element's steps through the registers visit them all.
REGISTERS = 127
BANDS, ROWS = 25, 5
_STEP = np.uint64(0xA0761D6478BD642F)
_VISITS = np.arange(1, REGISTERS + 1, dtype=np.uint64) * _STEP


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    A-Z count as lower case. A text of fewer words is one shingle; null and
    white space give an empty set.
    """
    for first, end, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, bounds = split_words(data, offsets)
        each = PrefixHash(word_hashes(data, starts, ends))
        for i in range(end - first):
            values = np.sort(window_hashes(each, bounds[i], bounds[i + 1], words))
            if len(values) > 1:
                values = values[np.concatenate([[True], values[1:] != values[:-1]])]
            yield values


def super_min_hash(shingles: np.ndarray) -> np.ndarray:
    """One value per register; two sets agree in a register with their Jaccard similarity.

    Each element visits the registers in an order of its own. On its j-th
    visit it offers j plus a fraction, and a register keeps the smallest offer.
    Since later offers are larger, the loop stops as soon as every register
    holds less than the next round can offer: after a few rounds for all but
    short texts.
    """
    best = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    at = (shingles & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
    stride = np.uint64(1) + (shingles >> np.uint64(32)) % np.uint64(REGISTERS - 1)
    for visit in range(REGISTERS):
        low = np.uint64(visit << 56)
        if best.max() < low:
            break
        offer = low | mix(shingles + _VISITS[visit]) >> np.uint64(8)
        np.minimum.at(best, at.astype(np.int64), offer)
        at = (at + stride) % np.uint64(REGISTERS)
    return best


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = mix(signature[:BANDS * ROWS].reshape(BANDS, ROWS))
    keys = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        keys = mix(keys * _STEP + rows[:, r])
    return keys.view(np.int64)


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two hashes that name a set whatever its order."""
    return (int(mix(shingles).sum().view(np.int64)), int(mix(shingles ^ _STEP).sum().view(np.int64)))


SKETCH = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("k1", pa.int64()),
                    ("k2", pa.int64()), ("bands", pa.list_(pa.int64()))])


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row of (doc_id, text): a row number, set size, set key and band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                bands.append(_band_keys(super_min_hash(shingles)) if len(shingles) else [])
            n = len(sizes)
            k1, k2 = zip(*keys, strict=True) if n else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(k1, pa.int64()), pa.array(k2, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], schema=SKETCH)
            row += n

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row bigint, doc_id bigint, n bigint, k1 bigint, k2 bigint, bands array<bigint>")


def candidate_families(kinds: DataFrame) -> DataFrame:
    """(kind, family, centre) for distinct sets that share a band with another one.

    ``kinds`` has kind and bands. A family is connected through shared bands.
    """
    banded = kinds.select("kind", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("kind").alias("low"))
              .where("size > 1"))
    members = stored(banded.join(shared, "band").groupBy("kind", "low")
                     .agg(F.sum("size").alias("weight")), "band-members")
    families = connected_components(members.select(F.col("kind").alias("a"), F.col("low").alias("b")))
    families = families.select(F.col("node").alias("kind"), F.col("component").alias("family"))
    weights = members.groupBy("kind").agg(F.sum("weight").alias("weight"))
    families = stored(families.join(weights, "kind"), "families")
    centres = families.groupBy("family").agg(
        F.max_by("kind", F.struct("weight", -F.col("kind"))).alias("centre"))
    return families.join(centres, "family").select("kind", "family", "centre")


def member_sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """Add the full shingle set to ``members`` (doc_id, k1, k2, ...), read from the texts."""
    kept = [c for c in members.columns if c not in ("doc_id", "k1", "k2")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sets = [], []
            keys = zip(batch.column("k1").to_pylist(), batch.column("k2").to_pylist(), strict=True)
            pairs = zip(keys, shingle_sets(batch.column("text"), words), strict=True)
            for i, (key, shingles) in enumerate(pairs):
                if _set_key(shingles) == key:  # ids may repeat with other texts
                    found.append(i)
                    sets.append(shingles.view(np.int64))
            rows = batch.select(kept).take(pa.array(found, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(sets, pa.list_(pa.int64()))], [*kept, "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    return (texts.join(members, F.col("_id").eqNullSafe(F.col("doc_id"))).select("k1", "k2", "text", *kept)
            .mapInArrow(run, ", ".join(f"{c} bigint" for c in kept) + ", shingles array<bigint>"))


def differences(sets: DataFrame, percent: int) -> DataFrame:
    """Compare every member with its family's centre.

    Returns kind, family, centre, n, n_centre, edits (the shingles that only
    one of the two has) and linked (similarity reaches ``percent``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [np.setxor1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True)
                     for a, b in zip(batch.column("shingles"), batch.column("other"), strict=True)]
            rows = batch.drop_columns(["shingles", "other"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(edits, pa.list_(pa.int64()))],
                                             [*rows.schema.names, "edits"])

    centres = (sets.where("kind = centre").select("family", F.col("shingles").alias("other"))
               .dropDuplicates(["family"]))
    compared = (sets.join(centres, "family")
                .select("kind", "family", "centre", F.size("shingles").cast("long").alias("n"),
                        F.size("other").cast("long").alias("n_centre"), "shingles", "other")
                .mapInArrow(run, "kind bigint, family bigint, centre bigint, n bigint, "
                                 "n_centre bigint, edits array<bigint>"))
    return compared.withColumn("linked", _close(F.size("edits"), F.col("n") + F.col("n_centre"), percent))


def _close(apart, sizes, percent: int):
    """Whether sets with ``apart`` unshared elements and ``sizes`` in all reach ``percent``."""
    return apart * (100 + percent) <= sizes * (100 - percent)


def other_links(compared: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of members that are not linked to their centre.

    Two members differ exactly where their edits differ. If one of them is too
    far from the centre, a link needs many common edits, so the two share one
    among the rarest edits of each (prefix filtering). Edits that nobody else has are the
    rarest of all and match nothing, which settles almost every member.
    """
    slack = (100 - percent) / (100 + percent)
    loose = compared.where("not linked").select("family").distinct()
    rows = (compared.where("kind <> centre").join(loose, "family", "left_semi")
            .dropDuplicates(["kind"]).withColumn("e", F.size("edits")))
    rows = stored(rows, "loose-families")
    # The least number of common edits with a partner, for a loose member and for any.
    own = F.greatest(F.lit(1), F.ceil(F.col("e") - slack * (1 + 100 / percent) * F.col("n") - 1e-6))
    any_ = F.greatest(F.lit(1), F.floor(
        (F.col("e") + slack * (F.col("n_centre") - F.col("n"))) / 2 - 1e-6) + 1)
    edits = rows.select("family", "kind", F.explode("edits").alias("edit"))
    common = edits.groupBy("family", "edit").count().where("count > 1")
    ranked = (edits.join(common, ["family", "edit"]).groupBy("kind")
              .agg(F.sort_array(F.collect_list(F.struct("count", "edit"))).alias("common")))
    single = F.col("e") - F.size("common")
    ranked = stored(rows.select("kind", "family", "linked", "n", "e", own.alias("own"), any_.alias("any"))
                    .join(ranked, "kind"), "rare-edits")

    def heads(needed: str, name: str) -> DataFrame:
        """The rarest edits of each member, with the edits from there on in ``rest``."""
        length = F.greatest(F.lit(0), F.col("e") - F.col(needed) + 1 - single).cast("int")
        return (ranked.select("family", F.col("kind").alias(name), "linked", F.col("n").alias(f"n_{name}"),
                              F.col("e").alias(f"e_{name}"), single.alias("single"),
                              F.posexplode(F.slice("common", F.lit(1), length)["edit"]).alias("at", "edit"))
                .withColumn(f"rest_{name}", F.col(f"e_{name}") - F.col("single") - F.col("at"))
                .drop("single", "at"))

    # If this is the first edit two members share, only what follows can still match.
    enough = (2 * F.least("rest_a", "rest_b")
              >= F.col("e_a") + F.col("e_b") - slack * (F.col("n_a") + F.col("n_b")) - 1e-6)
    left, right = heads("own", "a").where("not linked").drop("linked"), heads("any", "b").drop("linked")
    pairs = (left.join(right, ["family", "edit"]).where((F.col("a") != F.col("b")) & enough)
             .select("a", "b").distinct())
    one, two = (rows.select(F.col("kind").alias(k), F.col("n").alias(f"n_{k}"),
                            F.col("edits").alias(f"edits_{k}")) for k in "ab")
    apart = (F.size("edits_a") + F.size("edits_b")
             - 2 * F.size(F.array_intersect("edits_a", "edits_b")))
    return (pairs.join(one, "a").join(two, "b")
            .where(_close(apart, F.col("n_a") + F.col("n_b"), percent)).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked where their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` percent. A component is named
    after its smallest doc_id, whose row is kept. Texts without words are
    linked with nothing. Rows that share an id are judged by their own texts.
    A row without an id follows its text; a component without any id has none
    and none of its rows is kept.

    A pair at the threshold shares a band with a chance of 0.9999.
    """
    rows = stored(sketches(docs, words), "sketches")
    # Equal sets are one kind from here on: copies never meet each other again.
    kinds = stored(rows.where("n > 0").groupBy("k1", "k2").agg(
        F.min("row").alias("kind"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
        "kinds")
    families = candidate_families(kinds.select("kind", "bands"))
    members = families.join(kinds.select("kind", "doc_id", "k1", "k2"), "kind")
    sets = stored(member_sets(docs, members, words), "shingle-sets")
    compared = stored(differences(sets, percent), "differences")
    links = (compared.where("linked and kind <> centre")
             .select(F.col("kind").alias("a"), F.col("centre").alias("b"))
             .unionByName(other_links(compared, percent)))
    groups = connected_components(links).withColumnRenamed("node", "kind")
    placed = kinds.select("k1", "k2", "kind", "doc_id").join(groups, "kind", "left").select(
        "k1", "k2", "doc_id", F.coalesce("component", "kind").alias("component"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, "component").select("k1", "k2", "component_id")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n", "k1", "k2").join(named, ["k1", "k2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"),
                    F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept")))


def one_per_group(docs: DataFrame, text: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the first row of each group stays.

    All columns stay as they are; ids may be null or repeat.
    """
    number = free_name(docs, "row")
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    kept = (near_duplicates(numbered.select(F.col(number).alias("doc_id"), F.col(text).alias("text")),
                            words, percent).where("kept").select(F.col("doc_id").alias(number)))
    return numbered.join(kept, number, "left_semi").drop(number)
