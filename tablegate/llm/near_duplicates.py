"""Groups of near-duplicate documents: an exact join on the Jaccard likeness of word n-grams.

Two documents link when the sets of their five-word shingles have a Jaccard
likeness of 0.8 or more. Such sets share one of each other's rarest fifth of
shingles, so only documents that do meet in a tile, and only within a band of
sizes that can link at all. In a tile, hashed bitmaps bound each overlap from
above before sorted arrays are intersected, and a document that has joined a
group is no longer compared with the others in it: large groups of copies cost
little more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored
from tablegate.llm.graph import components

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= LIKENESS * union.
LIKENESS = 80
#: Bits of the tables that tell which shingles several texts have, and which many have.
SHARED_BITS, COMMON_BITS = 27, 24
COMMON = 16
SIGNATURE_BITS = 4096
#: Documents compared at a time; larger tiles are cut into parts.
TILE_DOCUMENTS = 4000

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the different five-word runs; of the whole sequence if it is shorter, none without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = own[:len(own) - SHINGLE_WORDS + 1].copy()
    for k in range(1, SHINGLE_WORDS):
        runs = (runs ^ (runs >> np.uint64(31))) * _M1 + own[k:len(own) - SHINGLE_WORDS + 1 + k]
    runs = (runs ^ (runs >> np.uint64(29))) * _M2
    return np.unique(runs ^ (runs >> np.uint64(32)))


def _set_id(own: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(own.tobytes())


def shared_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bit tables over the leading bits of shingles: held by several different sets, and by COMMON or more.

    The tables only decide in which order shingles are tried, so a bit set by
    chance costs time but no link. Shingles are counted in parts of the hash
    space, repeats within a batch once. Two sets are taken for one at a shingle
    once in a million times; a pair loses its link only if that happens at every
    shingle by which the two could meet.
    """
    spark = docs.sparkSession
    bits = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 2, 2).bit_length(), 20)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                # The low 20 bits of a shingle give way to its set, which tells copies from different texts. They are
                # drawn anew for each shingle, so two sets that agree in one hardly ever agree in all that they share.
                keys = [(own & ~np.uint64(0xFFFFF)) | (((own ^ np.uint64(_set_id(own))) * _M1) >> np.uint64(44))
                        for text in whole.column(0).slice(at, 2000) for own in [shingles(text.as_py())] if len(own)]
                keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
                part = (keys >> np.uint64(64 - bits)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(part)) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[np.concatenate([[0], cuts])] if len(part) else part, pa.int32()),
                     pa.array([x.tobytes() for x in np.split(keys, cuts)] if len(part) else [], pa.binary())], ["part", "keys"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def tables() -> pa.RecordBatch:
            keys = np.unique(np.frombuffer(b"".join(held), np.uint64)) >> np.uint64(20)
            runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(runs, len(keys)))
            found = []
            for width, least in ((SHARED_BITS, 2), (COMMON_BITS, COMMON)):
                table = np.zeros(1 << (width - bits), bool)
                table[(keys[runs[sizes >= least]] >> np.uint64(44 - width)).astype(np.int64) & (len(table) - 1)] = True
                found.append(np.packbits(table).tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in found)], ["part", "shared", "common"])

        for batch in batches:
            for own, keys in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != part and held:
                    yield tables()
                    held = []
                part = own
                held.append(keys.as_py())
        if held:
            yield tables()

    parts = (docs.select("text").mapInArrow(deal, "part int, keys binary")
             .repartition(1 << bits, "part").sortWithinPartitions("part")
             .mapInArrow(count, "part int, shared binary, common binary"))
    shared, common = (np.zeros(1 << (width - 3), np.uint8) for width in (SHARED_BITS, COMMON_BITS))
    for row in parts.collect():  # tables of a fixed size, whatever the corpus; all parts are counted at once
        for table, own in ((shared, row["shared"]), (common, row["common"])):
            at = row["part"] * len(own)
            table[at:at + len(own)] = np.frombuffer(own, np.uint8)
    return shared, common


def _bit(table: np.ndarray, width: int, own: np.ndarray) -> np.ndarray:
    at = (own >> np.uint64(64 - width)).astype(np.int64)
    return (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1


def _candidates(docs: DataFrame) -> DataFrame:
    """Per document its set's size and id, the rare shingles that it may meet others by, and then its whole set."""
    tables = docs.sparkSession.sparkContext.broadcast(shared_shingles(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, common = tables.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for text in batch.column(2):
                    own = shingles(text.as_py())
                    if not len(own):
                        rows.append((0, None, None, None))
                        continue
                    level = _bit(shared, SHARED_BITS, own)
                    # Of two linked sets, each has one of the other's shingles among so many that come first in one order.
                    first = len(own) - -(-LIKENESS * len(own) // 100) + 1
                    rare = []
                    if len(own) - level.sum(dtype=np.int64) < first:
                        level = level + _bit(common, COMMON_BITS, own)
                        order = np.argsort(level, kind="stable")[:first]
                        rare = own[order[level[order] > 0]].view(np.int64)
                    rows.append((len(own), np.uint64(_set_id(own)).astype(np.int64), rare if len(rare) else None,
                                 own.tobytes() if len(rare) else None))
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                    ["doc_id", "text_id", "n_shingles", "set_id", "rare", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        run, "doc_id long, text_id long, n_shingles long, set_id long, rare array<long>, shingles binary")


def linked_pairs(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever links of these sets connect."""
    order = np.argsort([len(own) for own in sets], kind="stable")
    sets = [sets[k] for k in order]
    sizes = np.array([len(own) for own in sets])
    bits = np.zeros((len(sets), SIGNATURE_BITS // 8), np.uint8)
    for row, own in zip(bits, sets):
        full = np.zeros(SIGNATURE_BITS, bool)
        full[(own % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
        row[:] = np.packbits(full)
    bits = bits.view(np.uint64)
    links, rest = [], np.arange(len(sets))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            k = reached.pop()
            low, high = np.searchsorted(sizes[rest], [-(-LIKENESS * sizes[k] // 100), 100 * sizes[k] // LIKENESS + 1])
            near = rest[low:high]
            # Bits that only one of the two has are shingles that the other lacks.
            most = np.minimum(sizes[k] - np.bitwise_count(bits[k] & ~bits[near]).sum(axis=1, dtype=np.int64),
                              sizes[near] - np.bitwise_count(bits[near] & ~bits[k]).sum(axis=1, dtype=np.int64))
            near = near[(100 + LIKENESS) * most >= LIKENESS * (sizes[k] + sizes[near])]
            joined = []
            for other in near:
                at = np.searchsorted(sets[k], sets[other])
                both = int((sets[k][np.minimum(at, sizes[k] - 1)] == sets[other]).sum())
                if (100 + LIKENESS) * both >= LIKENESS * (sizes[k] + sizes[other]):
                    joined.append(other)
            links += [(ids[order[k]], ids[order[other]]) for other in joined]
            reached += joined
            rest = rest[~np.isin(rest, joined)] if joined else rest
    return links


def _compared(tiled: DataFrame, *tile: str) -> DataFrame:
    """Links (a, b) between the sets of ``tiled`` (set_id, shingles) that agree on the columns ``tile``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets = None, [], []

        def found() -> pa.RecordBatch:
            links = linked_pairs(ids, sets)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for at, set_id, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if at != tile and ids:
                    yield found()
                    ids, sets = [], []
                tile = at
                ids.append(set_id)
                sets.append(np.frombuffer(own.as_py(), np.uint64))
        if ids:
            yield found()

    return (tiled.select(F.xxhash64(*tile).alias("tile"), "set_id", "shingles")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long"))


def _links(candidates: DataFrame) -> DataFrame:
    """(a, b): set ids whose links connect all sets that links connect.

    A large tile is cut into parts. Some of its documents go to every part, so
    the parts of one large group of near copies meet in them. After that, only
    documents outside the tile's largest group are compared with the other
    parts, since links within a group add nothing: such a group costs in
    proportion to its size, not to its square.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / LIKENESS)))
    met = (candidates.select("set_id", "n_shingles", F.explode("rare").alias("rare")).distinct()
           .select("set_id", "rare", F.explode(F.array(band, band - 1)).alias("band")))
    first = met.groupBy("rare", "band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    tiles = components(met.join(first, ["rare", "band"]).select(F.col("set_id").alias("a"), F.col("first").alias("b")))

    parts = F.ceil(F.col("count") / (TILE_DOCUMENTS // 2)).cast("int")
    sizes = tiles.groupBy("root").count().select(
        "root", "count", F.when(F.col("count") > TILE_DOCUMENTS, parts).otherwise(1).alias("parts"))
    tiles = tiles.join(sizes, "root").withColumnRenamed("id", "set_id").withColumn(
        "part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    sets = candidates.where("rare IS NOT NULL").select("set_id", "shingles").dropDuplicates(["set_id"])

    every = F.sequence(F.lit(0), F.col("parts") - 1)
    common = F.pmod(F.xxhash64("set_id", F.lit("common")), F.col("count")) < max(TILE_DOCUMENTS // 8, 1)
    first = tiles.select("set_id", "root", F.explode(F.when(common, every).otherwise(F.array("part"))).alias("part"))
    links = _compared(sets.join(first, "set_id"), "root", "part")
    if sizes.where("parts > 1").isEmpty():
        return links

    links = stored(links, "near-duplicates")
    groups = components(links).select(F.col("id").alias("set_id"), F.col("root").alias("group"))
    large = (tiles.where("parts > 1").join(groups, "set_id", "left")
             .withColumn("group", F.coalesce("group", "set_id")))
    largest = (large.groupBy("root", "group").agg(F.count("*").alias("own"))
               .groupBy("root").agg(F.max(F.struct("own", "group")).alias("largest"), F.sum("own").alias("all"))
               .select("root", F.col("largest.group").alias("largest"),
                       F.ceil((F.col("all") - F.col("largest.own")) / (TILE_DOCUMENTS // 2)).cast("int").alias("others"))
               .where("others > 0"))
    # Tile (other, part) holds one share of the documents outside the largest group, and one part of all.
    other = F.pmod(F.xxhash64("set_id", F.lit("other")), F.col("others")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda k: F.struct(k.alias("other"), F.col("part").alias("part")))
    meets = F.transform(every, lambda k: F.struct(other.alias("other"), k.alias("part")))
    places = F.when(F.col("group") == F.col("largest"), met).otherwise(F.array_distinct(F.concat(met, meets)))
    rest = large.join(largest, "root").select("set_id", "root", F.explode(places).alias("place"))
    return links.union(_compared(sets.join(rest, "set_id"), "root", "place"))


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, text_id (hash of the text), n_shingles and root of every document; root names its group, NULL without words."""
    candidates = stored(_candidates(docs), "near-duplicates")
    roots = components(_links(candidates))
    return (candidates.select("doc_id", "text_id", "n_shingles", "set_id")
            .join(roots.withColumnRenamed("id", "set_id"), "set_id", "left")
            .select("doc_id", "text_id", "n_shingles", F.coalesce("root", "set_id").alias("root")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, text_id (hash of the text), n_shingles and component_id of every document.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Documents without words link with nothing; rows with a NULL
    id take part, but never name a group.
    """
    grouped = _grouped(docs)
    first = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "root", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group: that with the smallest doc_id, then hash of the text.

    A row without an id stands for its group only if all are without. Documents
    without words stay, but of rows repeated with id and text one stays.
    """
    rows = stored(_grouped(docs).groupBy("root", "doc_id", "text_id").agg(F.count("*").alias("rows")), "near-duplicates")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first = rows.where("root IS NOT NULL").groupBy("root").agg(F.min(place).alias("first"))
    rows = (rows.join(first, "root", "left")
            .select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), "rows",
                    (F.col("first").isNull() | (F.col("first") == place)).alias("stays")))
    same = docs["doc_id"].cast("long").eqNullSafe(rows["_doc_id"]) & (F.xxhash64(docs["text"]) == rows["_text_id"])
    single = docs.join(rows.where("NOT stays OR rows > 1"), same, "left_anti")
    # Only rows that are repeated need to be brought together.
    repeated = docs.join(rows.where("stays AND rows > 1"), same, "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and near-duplicate group."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
