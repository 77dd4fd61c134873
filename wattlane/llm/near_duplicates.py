"""Near-duplicate documents by weighted Jaccard similarity of TF-IDF word shingles.

1. Improved consistent weighted sampling (Ioffe, 2010) turns each text's weighted shingles into a
   signature. Two texts agree at a position with a probability equal to their similarity.
2. Texts with equal shingles collapse to one row first, so a text with thousands of copies costs
   as much as one without.
3. Bands of signature positions are buckets. Each text is paired with one text of each of its
   buckets, a different one in each band, never with all of them.
4. The likeliest pair of every text is checked on the whole texts. The links join documents into
   classes, and every remaining pair between different classes is checked then.
5. A bucket that still holds several classes may hide links between texts that were not partners.
   Such buckets are split by pairs of bands, and their texts get new partners from other classes
   in a few passes. That joins most of what belongs together at a low cost.
6. What is left in buckets of several classes is settled without chance: similar texts must share
   one of their rarest shingles, so every pair of different classes that does is checked.

A shingle's document frequency counts texts that are not near copies of each other: of a big group
of near copies, nearly all but one are left out. Otherwise what the group shares would weigh less than
the few words that differ, and the group would fall apart. Inverse frequencies fall with every
shingle in over ``common`` of these texts; rarer ones all weigh 1, so that only few need to be known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.components import connected_components
from wattlane.llm.words import Words, mix, shingles, words_of
from wattlane.plans.stage import stage_table
from wattlane.session import limit_batches

TABLE_ROWS = 1 << 15  # rows of random variates; two parts of a shingle's hash choose one each
BLOCK = 1 << 10  # shingles sampled at once, so few that their values stay in a core's cache
SLOTS = 1 << 20  # counters that tell rare shingles from frequent ones
FINE_SLOTS = 1 << 22  # counters that single out what may be common
SLACK = 1e-6  # for rounding in sums of weights
FEWEST = 10  # a shingle in no more texts than this is never common, however small the corpus
SLOTS_IN_BLOCK = 1 << 12  # counters that are added up together
LEAST_IN_TASK = 16  # in how many texts of a task a common shingle is, on average
_SALT = np.uint64(0xD6E8FEB86659FD93)


class Weights:
    """Inverse document frequencies: 1, or less for the few ``common`` shingles given."""

    def __init__(self, common: dict[int, float]):
        keys = np.array(sorted(common), np.int64)
        self.hash, self.idf = keys.view(np.uint64), np.array([common[k] for k in keys.tolist()])
        order = np.argsort(self.hash)
        self.hash, self.idf = self.hash[order], self.idf[order]

    def of(self, h: np.ndarray) -> np.ndarray:
        if not len(self.hash):
            return np.ones(len(h))
        at = np.minimum(np.searchsorted(self.hash, h), len(self.hash) - 1)
        return np.where(self.hash[at] == h, self.idf[at], 1.0)


class Sampler:
    """Consistent weighted samples of ``size`` positions for each text.

    The variate c, gamma distributed with shape 2, is the sum of two exponential ones from different
    rows. That gives each of 2^30 pairs of rows its own values, so even texts that use every row have
    equal samples only where they share shingles.
    """

    def __init__(self, size: int):
        random = np.random.default_rng(20170)
        shape = (TABLE_ROWS, size)
        self.r = random.gamma(2, 1, shape).astype(np.float32)
        self.beta = random.random(shape, np.float32)
        self.c = random.standard_exponential(shape, np.float32), random.standard_exponential(shape, np.float32)
        self.unit = np.exp(self.r * (self.beta - 1))  # the factor for a weight of 1

    def sample(self, h: np.ndarray, weight: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """For each text, the least value at every position: equal samples have equal values."""
        least = np.full((texts, self.unit.shape[1]), np.inf, np.float32)
        room = np.empty((3, BLOCK, self.unit.shape[1]), np.float32)
        for low in range(0, len(h), BLOCK):
            part = slice(low, low + BLOCK)
            row, second = ((h[part] >> np.uint64(bits)).astype(np.int64) & (TABLE_ROWS - 1) for bits in (24, 40))
            value, more, factor = (np.take(table, at, axis=0, out=out[:len(row)], mode="clip")
                                   for table, at, out in zip((*self.c, self.unit), (row, second, row), room))
            value += more
            other = np.flatnonzero(weight[part] != 1)
            for some in np.array_split(other, max(1, len(other) // 2048)):
                at, ln_w = row[some], np.log(weight[part][some]).astype(np.float32)[:, None]
                r, beta = self.r[at], self.beta[at]
                factor[some] = np.exp(r * (beta - 1 - np.floor(ln_w / r + beta)))
            value *= factor
            own = owner[part]
            begin = np.flatnonzero(np.diff(own, prepend=-1))
            least[own[begin]] = np.minimum(least[own[begin]], np.minimum.reduceat(value, begin, axis=0))
        return least


@cache
def sampler_of(size: int) -> Sampler:
    """One sampler per Python worker."""
    return Sampler(size)


def _counted(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each shingle occurs in its own text."""
    _, at, count = np.unique(mix(h ^ (owner.astype(np.uint64) * _SALT)), return_inverse=True, return_counts=True)
    return count[at]


def _per_text(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a slice of texts, once for each text that has them, and the place of that text."""
    h, first = shingles(w, size)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.sort(np.unique(mix(h ^ (owner.astype(np.uint64) * _SALT)), return_index=True)[1])
    return h[at], owner[at]


def frequent_slots(docs: DataFrame, size: int, least: float) -> np.ndarray:
    """A bitmap of the hash slots whose shingles are in over ``least`` of the documents together.

    Every task counts all slots, and these counts are added up block by block. Small partitions are read
    together, as far as that leaves work for all cores, so that there are few counts to add.
    """
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, int(least / LEAST_IN_TASK))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FINE_SLOTS, np.int32)
        for batch in batches:
            for w in words_of(batch.column(0)):
                slot, n = np.unique(_per_text(w, size)[0] & np.uint64(FINE_SLOTS - 1), return_counts=True)
                total[slot.astype(np.int64)] += n.astype(np.int32)
        blocks = total.reshape(-1, SLOTS_IN_BLOCK)
        some = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([blocks[k].tobytes() for k in some], pa.binary())],
                                         names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = np.frombuffer(counts.as_buffer(), np.int32)
                total[block] = total[block] + more if block in total else more.astype(np.int64)
        bits = [np.packbits(n > least, bitorder="little").tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(bits, pa.binary())], names=["block", "bits"])

    slots = docs.select("text").coalesce(tasks).mapInArrow(count, "block long, counts binary") \
        .repartition("block").mapInArrow(add, "block long, bits binary").toArrow()
    bitmap = np.zeros((FINE_SLOTS // SLOTS_IN_BLOCK, SLOTS_IN_BLOCK // 8), np.uint8)
    for block, bits in zip(slots["block"].to_pylist(), slots["bits"].to_pylist()):
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def common_shingles(docs: DataFrame, size: int, common: float, counted: DataFrame | None = None) -> dict[int, float]:
    """Inverse document frequencies of shingles that are in over ``common`` of the documents.

    With ``counted`` (doc_id), only these documents count. A first pass finds slots of hashes that hold all
    common shingles, and a second one picks each document's shingles in these slots. So only the few
    shingles that may be common are shuffled, never the texts. At most (shingles per document / common)
    can be common, whatever the size of the corpus, and only these are gathered.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1)):
                h, owner = _per_text(w, size)
                slot = (h & np.uint64(FINE_SLOTS - 1)).astype(np.int64)
                found = (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
                which, first = np.unique(owner[found], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(w.low + which)),
                     pa.ListArray.from_arrays(pa.array(np.append(first, np.count_nonzero(found)).astype(np.int32)),
                                              pa.array(h[found].view(np.int64)))], names=["doc_id", "shingles"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more = batch.column(0).flatten().to_numpy()
            known, at = np.unique(np.concatenate([known, more]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, np.ones(len(more), np.int64)]), len(known)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n)], names=["shingle", "docs"])

    def chosen(rows: DataFrame) -> DataFrame:
        return rows if counted is None else rows.join(counted, "doc_id", "left_semi")

    total = chosen(docs.select("doc_id")).count()
    least = max(FEWEST, total * common)
    if total <= least:
        return {}
    bitmap = frequent_slots(docs, size, least)
    # Stored, so that no task needs two Python workers at once.
    picked = stage_table(docs.select("doc_id", "text").mapInArrow(pick, "doc_id long, shingles array<long>"), "picked")
    found = chosen(picked).select("shingles").mapInArrow(add_up, "shingle long, docs long").groupBy("shingle") \
        .agg(F.sum("docs").alias("docs")).filter(F.col("docs") > least).toArrow()
    idf = np.log(total / found["docs"].to_numpy()) / np.log(total / least)
    return dict(zip(found["shingle"].to_pylist(), np.maximum(0.1, idf).tolist()))


def buckets_of(distinct: DataFrame) -> DataFrame:
    """One row (doc_id, band, bucket) for each bucket of every text that has words."""
    return distinct.filter("key_a != 0 or key_b != 0").select("doc_id", F.posexplode("buckets").alias("band", "bucket"))


def unlike_earlier(buckets: DataFrame, least_shared: float) -> DataFrame:
    """The texts (doc_id) that share fewer than ``least_shared`` of their buckets with earlier texts."""
    first = stage_table(buckets.groupBy("band", "bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .filter("first < last").drop("last"), "first")
    alike = buckets.join(first, ["band", "bucket"]).filter("first < doc_id").groupBy("doc_id") \
        .agg(F.count("*").alias("shared")).filter(F.col("shared") >= least_shared)
    return buckets.select("doc_id").distinct().join(alike, "doc_id", "left_anti")


def signatures(docs: DataFrame, weights: Weights, size: int, bands: int, rows: int, changed: bool = False) -> DataFrame:
    """Per document: a 128-bit key of its shingles (key_a, key_b) and one bucket per band.

    With ``changed``, only documents with a common shingle; the weights don't matter to the others.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = sampler_of(bands * rows)
        for batch in batches:
            for w in words_of(batch.column(1)):
                h, first = shingles(w, size)
                idf, count, which = weights.of(h), np.diff(first), np.arange(w.high - w.low)
                if changed:
                    which = np.unique(np.repeat(which, count)[idf != 1])
                    keep = np.repeat(np.isin(np.arange(len(count)), which), count)
                    h, idf, count = h[keep], idf[keep], count[which]
                    first = np.append(0, np.cumsum(count))
                texts = len(which)
                owner = np.repeat(np.arange(texts), count)
                value = sampler.sample(h, _counted(h, owner) * idf, owner, texts).view(np.uint32)
                bucket = np.zeros((texts, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    bucket = mix(bucket * _SALT + value[:, k::rows])
                keys = []
                for salt in (np.uint64(1), _SALT):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h ^ salt), dtype=np.uint64)])
                    keys.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(w.low + which)), *map(pa.array, keys),
                     pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * bands),
                                              pa.array(bucket.view(np.int64).ravel()))],
                    names=["doc_id", "key_a", "key_b", "buckets"])

    return docs.mapInArrow(sign, "doc_id long, key_a long, key_b long, buckets array<long>")


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: Weights, size: int) -> np.ndarray:
    """Similarity of the texts at equal places of two arrays: sum of minima over sum of maxima."""
    sides = []
    for texts in (left, right):
        hashes, owners = [], []
        for w in words_of(texts):
            h, first = shingles(w, size)
            hashes.append(h)
            owners.append(w.low + np.repeat(np.arange(w.high - w.low), np.diff(first)))
        sides.append((np.concatenate(hashes), np.concatenate(owners)))
    (h_left, o_left), (h_right, o_right) = sides
    h, owner = np.concatenate([h_left, h_right]), np.concatenate([o_left, o_right])
    _, at, where = np.unique(mix(h ^ (owner.astype(np.uint64) * _SALT)), return_index=True, return_inverse=True)
    n_left = np.bincount(where[:len(h_left)], minlength=len(at))
    n_right = np.bincount(where[len(h_left):], minlength=len(at))
    idf = weights.of(h[at])
    low = np.bincount(owner[at], np.minimum(n_left, n_right) * idf, len(left))
    high = np.bincount(owner[at], np.maximum(n_left, n_right) * idf, len(left))
    return np.where(high > 0, low / np.maximum(high, 1e-9), 1.0)


def verified(pairs: DataFrame, docs: DataFrame, weights: Weights, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are at least this similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                alike = weighted_jaccard(part.column(2), part.column(3), weights, size) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return (pairs.join(docs.toDF("a", "text_a"), "a").join(docs.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"))


def mixed_buckets(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """The buckets (band, bucket) that hold texts of several classes."""
    return buckets.join(texts, "doc_id").groupBy("band", "bucket") \
        .agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).filter("least != most").select("band", "bucket")


def join_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``texts`` (doc_id, class_id) after joining the classes of linked texts (a, b)."""
    joined = connected_components(links.join(texts.toDF("a", "class_a"), "a").join(texts.toDF("b", "class_b"), "b")
                                  .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    return stage_table(texts.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
                       .select("doc_id", F.coalesce("component", "class_id").alias("class_id")), "classes")


def joined_by_partners(texts: DataFrame, buckets: DataFrame, docs: DataFrame, weights: Weights, size: int,
                       similarity: float, passes: int) -> DataFrame:
    """``texts`` (doc_id, class_id) after joining most classes that share buckets and have similar texts.

    Two texts of different classes can only meet in buckets that hold several classes. Those that
    share two such buckets form a smaller group of likelier texts. Each pass compares the texts outside a
    group's biggest class with one text of that class, chosen anew, so no group is ever compared pair by
    pair and a big class costs nothing.
    """
    shared = buckets.join(mixed_buckets(texts, buckets), ["band", "bucket"], "left_semi") \
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("band", "bucket"))).alias("own"))
    pairs_of_bands = F.expr("flatten(transform(own, x -> transform(filter(own, y -> y.band > x.band), "
                            "y -> xxhash64(x.band, x.bucket, y.band, y.bucket))))")
    groups = stage_table(shared.select("doc_id", F.explode(pairs_of_bands).alias("group")), "groups")
    crowd = stage_table(docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi"), "crowd")
    for turn in range(passes):
        members = groups.join(texts, "doc_id")
        # One text of the group's biggest class, and only the texts outside it, as most pairs are in one class.
        partners = members.groupBy("group", "class_id").agg(
            F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "group", F.lit(turn))).alias("partner")) \
            .groupBy("group").agg(F.max_by(F.struct("partner", "class_id"), F.struct("n", "class_id")).alias("main"),
                                  F.count("*").alias("classes")).filter("classes > 1")
        met = stage_table(members.join(partners.select("group", "main"), "group").filter("class_id != main.class_id")
                          .select(F.least("doc_id", "main.partner").alias("a"),
                                  F.greatest("doc_id", "main.partner").alias("b")).distinct(), "met")
        links = stage_table(verified(met, crowd, weights, size, similarity), "verified")
        if links.isEmpty():
            break
        texts = join_classes(texts, links)
    return texts


def _slot(h: np.ndarray) -> np.ndarray:
    return (h & np.uint64(SLOTS - 1)).astype(np.int64)


def shingle_frequencies(crowd: DataFrame, size: int) -> np.ndarray:
    """Rough counts of the shingles in ``crowd`` by slot of their hashes, 0 for all that are rare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for w in words_of(batch.column(0)):
                total += np.bincount(_slot(shingles(w, size)[0]), minlength=SLOTS)
        often = np.flatnonzero(total > 1 + 2 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], names=["slot", "n"])

    found = crowd.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_shingles(crowd: DataFrame, frequencies: np.ndarray, weights: Weights, size: int, similarity: float) -> DataFrame:
    """The rarest shingles of every text, as many as it takes for a similar text to share one.

    ``total`` is the weight of the whole text and ``rest`` that of the shingle and all more frequent
    ones: what two texts can have in common if this is the rarest shingle they share.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1)):
                h, first = shingles(w, size)
                texts = w.high - w.low
                owner = np.repeat(np.arange(texts), np.diff(first))
                _, at, count = np.unique(mix(h ^ (owner.astype(np.uint64) * _SALT)), return_index=True, return_counts=True)
                order = np.lexsort((h[at], frequencies[_slot(h[at])], owner[at]))
                h, owner, count = h[at][order], owner[at][order], count[order]
                weight = count * weights.of(h)
                total = np.bincount(owner, weight, texts)
                rest = np.cumsum(total)[owner] - np.cumsum(weight) + weight
                keep = rest >= similarity * total[owner] - SLACK
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(w.low + owner[keep])), pa.array(h[keep].view(np.int64)),
                     pa.array(rest[keep]), pa.array(total[owner[keep]])], names=["doc_id", "shingle", "rest", "total"])

    return crowd.select("doc_id", "text").mapInArrow(find, "doc_id long, shingle long, rest double, total double")


def joined_by_rare_shingles(texts: DataFrame, buckets: DataFrame, docs: DataFrame, weights: Weights, size: int,
                            similarity: float) -> DataFrame:
    """``texts`` (doc_id, class_id) after joining all classes with similar texts that share a bucket.

    If x weighs at least as much as y and they are similar, their common shingles weigh at least
    similarity / (1 + similarity) of both texts. So the rarest one they share is among the ``leading``
    shingles of y, which in texts from one template are what was filled in. In a pair of different
    classes, at least one text is outside the class that has a shingle most often; pairing only such
    texts with the others keeps a big class from being paired with itself.
    """
    mixed = buckets.join(mixed_buckets(texts, buckets), ["band", "bucket"], "left_semi").select("doc_id").distinct()
    crowd = stage_table(docs.join(mixed, "doc_id", "left_semi"), "crowd")
    if crowd.isEmpty():
        return texts
    share = similarity / (1 + similarity)
    rare = rare_shingles(crowd, shingle_frequencies(crowd, size), weights, size, similarity)
    rare = stage_table(rare.join(texts, "doc_id").withColumn("leading", F.col("rest") >= 2 * share * F.col("total") - SLACK), "rare")
    main = rare.groupBy("shingle", "class_id").agg(F.count("*").alias("n")).groupBy("shingle") \
        .agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main"), F.count("*").alias("classes")).filter("classes > 1")
    members = stage_table(rare.join(main.drop("classes"), "shingle"), "members")
    others = members.filter("class_id != main")

    def pairs(small: DataFrame, large: DataFrame) -> DataFrame:
        return small.filter("leading").alias("y").join(large.alias("x"), "shingle").filter(
            (F.col("x.class_id") != F.col("y.class_id")) & (F.col("x.total") >= F.col("y.total"))
            & (F.least("x.rest", "y.rest") >= share * (F.col("x.total") + F.col("y.total")) - SLACK)) \
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))

    met = stage_table(pairs(others, members).union(pairs(members, others)).distinct(), "met")
    return join_classes(texts, stage_table(verified(met, crowd, weights, size, similarity), "verified"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, bands: int = 16,
                           rows: int = 4, common: float = 0.001, passes: int = 3,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``, the least id of its class.

    Documents are in one class when links of at least ``similarity`` lead from one to the other.
    Letter case and white space don't count. Texts of fewer than ``shingle_words`` words are one
    shingle; texts without words (null too) are copies of each other. Rows without an id are left
    out, and rows that repeat an id stay repeated. Other columns are ignored. Links between texts
    that share none of their ``bands`` buckets are missed: at 0.8, that is one in some thousands.
    ``passes`` changes the cost only.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .filter("doc_id is not null")
    limit_batches(docs.sparkSession)
    signed = stage_table(signatures(docs, Weights({}), shingle_words, bands, rows), "signatures")
    distinct = stage_table(signed.groupBy("key_a", "key_b").agg(
        F.min_by("buckets", "doc_id").alias("buckets"), F.min("doc_id").alias("doc_id")), "distinct")
    counted = stage_table(unlike_earlier(buckets_of(distinct), bands * similarity ** rows), "counted")
    weights = Weights(common_shingles(docs, shingle_words, common, counted))
    if len(weights.hash):
        anew = signatures(docs, weights, shingle_words, bands, rows, changed=True)
        distinct = stage_table(distinct.withColumn("turn", F.lit(0)).unionByName(anew.withColumn("turn", F.lit(1)))
                               .groupBy("key_a", "key_b").agg(F.max_by("buckets", "turn").alias("buckets"),
                                                              F.min("doc_id").alias("doc_id")), "distinct")
    buckets = buckets_of(distinct)
    # A bucket's partner is random but the same for all its texts, and differs between bands.
    partners = stage_table(buckets.groupBy("band", "bucket").agg(
        F.min_by("doc_id", F.xxhash64("doc_id", "band")).alias("partner"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"), "partners")
    # Most buckets hold a single text, which has nothing to be compared with there.
    buckets = stage_table(buckets.join(partners, ["band", "bucket"]), "buckets")
    pairs = stage_table(buckets.filter("doc_id != partner").groupBy("doc_id", "partner").agg(F.count("*").alias("shared")), "pairs")
    # Only texts that share a bucket are ever compared, so the others are left behind here.
    docs = stage_table(docs.join(pairs.select(F.explode(F.array("doc_id", "partner")).alias("doc_id")).distinct(),
                                 "doc_id", "left_semi"), "texts")
    likeliest = pairs.groupBy("doc_id").agg(F.max_by("partner", F.struct("shared", "partner")).alias("partner"))
    ends = [F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")]
    first = stage_table(verified(likeliest.select(*ends).distinct(), docs, weights, shingle_words, similarity), "verified")
    classes = stage_table(connected_components(first), "classes")
    apart = pairs.select(*ends).distinct() \
        .join(classes.toDF("a", "class_a"), "a", "left").join(classes.toDF("b", "class_b"), "b", "left") \
        .filter("coalesce(class_a, a) != coalesce(class_b, b)").select("a", "b") \
        .join(likeliest.select(*ends), ["a", "b"], "left_anti")
    second = verified(apart, docs, weights, shingle_words, similarity)
    classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second))
    texts = stage_table(distinct.select(F.col("doc_id").alias("node")).join(classes, "node", "left")
                        .select(F.col("node").alias("doc_id"), F.coalesce("component", "node").alias("class_id")), "classes")
    buckets = buckets.drop("partner")
    texts = joined_by_partners(texts, buckets, docs, weights, shingle_words, similarity, passes)
    texts = joined_by_rare_shingles(texts, buckets, docs, weights, shingle_words, similarity)
    of_text = distinct.select("key_a", "key_b", "doc_id").join(texts, "doc_id").drop("doc_id")
    return signed.select("doc_id", "key_a", "key_b").join(of_text, ["key_a", "key_b"]).select("doc_id", "class_id")
