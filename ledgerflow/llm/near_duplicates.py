"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Texts with equal shingles are one class and go on as one document. Signatures of the classes
are cut into bands; classes that agree in a band meet in a bucket. Each bucket names its most
typical member, the others are compared with it, and only those that end up in another group
are compared with the rest of the bucket. So a large group of copies costs about one comparison
a copy, and links between less typical members are found too.

Around a large group lie many texts that are not quite similar enough. Most of them hold shingles
that no other text in question has. Those bound the similarity to any other text from above, which
settles nearly all such pairs without a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.groups import linked_groups
from ledgerflow.llm.weighted_minhash import COMPONENTS, mixed, overlap, shingles, signatures
from ledgerflow.session import ship_code, work_dir
from ledgerflow.sinks.files import remove

SIMILARITY = 0.8
# Components that must agree for two texts to meet: at a similarity of 0.8, one pair in 30,000 never does.
BAND = 5
BANDS = COMPONENTS // BAND
# The number of a bucket's band is kept in the bucket's lowest five bits.
BAND_SLOTS = 32
# Bytes of text that are cut into shingles together; bounds the memory of a task.
BATCH_BYTES = 1_000_000
# Share of equal components below which two members of a bucket need no comparison:
# seven standard errors under the least similarity that counts. 0 compares all.
LEAST_ESTIMATE = 0.55
# Ids that are broadcast to fetch their texts or signatures; about 24 MB. Beyond it, both sides are shuffled.
BROADCAST_IDS = 1_000_000


def _blocks(texts: list[bytes], most: int = BATCH_BYTES) -> Iterator[slice]:
    first, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(first, at)
            first, size = at, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def _digests(text: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Two 64-bit sums per text that depend on its shingles and their counts only."""
    hashed = mixed(value, 5) * (mixed(count.astype(np.uint64), 6) | np.uint64(1))
    digest = np.zeros((texts, 2), np.uint64)
    np.add.at(digest[:, 0], text, hashed)
    np.add.at(digest[:, 1], text, mixed(hashed, 7))
    return digest


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and signature of each text's shingles."""
    with np.errstate(over="ignore"):
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch["text"]]
            for part in _blocks(texts):
                n = part.stop - part.start
                text, value, count = shingles(texts[part])
                signature = signatures(text, value, count, n)
                digest = _digests(text, value, count, n)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(part.start, n),
                        "digest": pa.array([row.tobytes() for row in digest], pa.binary()),
                        "key": pa.array(digest[:, 0].view(np.int64)),
                        "signature": pa.array([(row >> np.uint64(32)).astype("<u4").tobytes() for row in signature], pa.binary()),
                        "shingles": pa.array(np.bincount(text, count, n).astype(np.int64)),
                    }
                )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct shingle of each text, with the key of the text."""
    with np.errstate(over="ignore"):
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch["text"]]
            for part in _blocks(texts):
                text, value, count = shingles(texts[part])
                key = _digests(text, value, count, part.stop - part.start)[:, 0]
                columns = {"shingle": value.view(np.int64), "key": key[text].view(np.int64), "n": count.astype(np.int64)}
                yield pa.record_batch({name: pa.array(column) for name, column in columns.items()})


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                one, two = ([(t.as_py() or "").encode() for t in batch[name]] for name in ("one", "two"))
                close = np.zeros(len(one), bool)
                for part in _blocks([x + y for x, y in zip(one, two)]):
                    n = part.stop - part.start
                    text, value, count = shingles(one[part] + two[part])
                    edge = np.searchsorted(text, np.arange(2 * n + 1))
                    sets = [(value[a:b], count[a:b]) for a, b in zip(edge, edge[1:])]
                    close[part] = [overlap(sets[at], sets[at + n]) >= similarity for at in range(n)]
                keep = pa.array(close)
                yield pa.record_batch({"a": batch["a"].filter(keep), "b": batch["b"].filter(keep)})

    return compare


def _rest_of_buckets(similarity: float, least_estimate: float):
    """Pairs of members from different groups whose texts have to be compared, each in the first bucket that they share."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, same, members, others in zip(*(batch[c].to_pylist() for c in ("bucket", "same", "members", "others"))):
                ids, group, size, common = (np.array([m[c] for m in others], np.int64) for c in ("doc_id", "group", "shingles", "common"))
                signature = np.frombuffer(b"".join(m["signature"] for m in others), "<u4").reshape(len(ids), -1)
                for member in members:
                    most = np.minimum(common, member["common"])
                    near = (group != member["group"]) & (most / (size + member["shingles"] - most) >= similarity)
                    if same:
                        near &= ids > member["doc_id"]
                    at = np.flatnonzero(near)
                    equal = signature[at] == np.frombuffer(member["signature"], "<u4")
                    bands = equal[:, : BANDS * BAND].reshape(len(at), BANDS, BAND).all(axis=2)
                    at = at[(equal.mean(axis=1) >= least_estimate) & (bands.argmax(axis=1) == bucket % BAND_SLOTS)]
                    if len(at):
                        yield pa.record_batch({"a": pa.array(np.full(len(at), member["doc_id"])), "b": pa.array(ids[at])})

    return pairs


def broadcast_few(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table of one column, marked for broadcast if it has at most BROADCAST_IDS rows.

    Rows that are joined with few ids are then not shuffled for it.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_duplicate_groups(
    docs: DataFrame, similarity: float = SIMILARITY, block: int = 256, least_estimate: float = LEAST_ESTIMATE
) -> DataFrame:
    """The group of near duplicates of every document.

    Two texts are linked if the weighted Jaccard similarity of their five-word shingles is at
    least ``similarity``; a group is what links reach. Returns doc_id, group_id (the group's
    smallest doc_id) and kept (whether the document is that one), one row per doc_id.
    ``block`` is about how many members of a bucket are held and compared at a time. Members of a
    bucket whose signatures agree in a smaller share than ``least_estimate`` are not compared.

    Texts without a word, null ones included, are alike and form one group. Texts of fewer than five
    words are compared whole. A doc_id that is repeated with different texts gets the
    smallest group of any of them; rows without an id are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_code(spark)

    passing: list[str] = []

    def stored(name: str, rows: DataFrame, keep: bool = False) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        passing.extend([] if keep else [path])
        return spark.read.schema(rows.schema).parquet(path)

    def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
        """The rows of some documents."""
        return rows.join(broadcast_few(stored("ids", ids.select("doc_id").distinct())), "doc_id", "left_semi")

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = stored("sketches", own.mapInArrow(_sketch, "doc_id long, digest binary, key long, signature binary, shingles long"), keep=True)
    classes = stored(
        "classes",
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("key", "signature", "shingles")]
        ),
        keep=True,
    )
    bands = [
        F.shiftleft(F.xxhash64(F.substring("signature", 4 * BAND * band + 1, 4 * BAND)), 5).bitwiseOR(F.lit(band))
        for band in range(BANDS)
    ]
    rows = classes.where(F.col("digest") != F.lit(bytes(16))).select("doc_id", F.explode(F.array(*bands)).alias("bucket"))
    sizes = rows.groupBy("bucket").count().where("count > 1")
    shared = stored("buckets", rows.join(sizes, "bucket"))
    # the member whose buckets hold most others is the most typical one
    mass = shared.groupBy("doc_id").agg(F.sum("count").alias("mass"))
    weighed = stored("weighed", shared.join(mass, "doc_id").select("bucket", "doc_id", "mass"))
    # whole texts are moved once, to keep those that meet another one; all comparisons read these
    texts = stored("texts", only(own, weighed))
    typical = weighed.groupBy("bucket").agg(F.max_by("doc_id", F.struct("mass", -F.col("doc_id"))).alias("typical"))
    pairs = weighed.join(typical, "bucket").where("doc_id <> typical").select(F.col("doc_id").alias("a"), F.col("typical").alias("b"))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored("pairs", pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
        both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("two")), "b")
        return stored("links", both.select("a", "b", "one", "two").mapInArrow(_compare(similarity), "a long, b long"))

    links = verified(pairs)
    grouped = linked_groups(links).withColumnRenamed("item", "doc_id")
    # buckets that still hold several groups: their members are compared across groups, block by block
    placed = weighed.select("bucket", "doc_id").join(grouped, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    open_ = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members"))
    unsettled = stored("unsettled", placed.join(open_.where("low <> high").select("bucket", "members"), "bucket"))
    # shingles that only one of these texts has are in common with none of the others
    listed = only(texts, unsettled).select("text")
    listed = listed.mapInArrow(_listed, "shingle long, key long, n long")
    single = listed.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("key").alias("key"), F.min("n").alias("n"))
    alone = single.where("texts = 1").groupBy("key").agg(F.sum("n").alias("alone"))
    bounded = classes.select("doc_id", "key", "shingles").join(alone, "key", "left").withColumn("common", F.expr("shingles - coalesce(alone, 0)"))
    bounded = bounded.where(F.try_divide("common", "shingles") >= similarity)
    member = F.struct("doc_id", "group", "signature", "shingles", "common")
    blocks = unsettled.join(bounded.select("doc_id", "shingles", "common"), "doc_id")
    blocks = stored("open_members", blocks)
    blocks = blocks.join(only(classes.select("doc_id", "signature"), blocks), "doc_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / block))
    )
    blocks = stored("blocks", blocks.groupBy("bucket", "block").agg(F.collect_list(member).alias("members")))
    others = blocks.select("bucket", F.col("block").alias("other"), F.col("members").alias("others"))
    rest = blocks.join(others, "bucket").where("block <= other")
    rest = rest.select("bucket", F.expr("block = other").alias("same"), "members", "others")
    more = verified(rest.mapInArrow(_rest_of_buckets(similarity, least_estimate), "a long, b long"))

    groups = linked_groups(links.union(more)).withColumnRenamed("item", "class_id")
    # all of them were made above and are not read any more
    for path in passing:
        remove(spark, path)
    members = sketches.select("doc_id", "digest").join(classes.select("digest", F.col("doc_id").alias("class_id")), "digest")
    found = members.join(groups, "class_id", "left").select("doc_id", F.coalesce("group", "class_id").alias("group_id"))
    return found.groupBy("doc_id").agg(F.min("group_id").alias("group_id")).withColumn("kept", F.expr("doc_id = group_id"))
