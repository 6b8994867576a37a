"""Near-duplicate documents: MinHash banding, verification on full shingle sets, connected components.

Documents with equal shingle sets become one class first, so thousands of copies cost one signature.
Classes that agree in all minima of a band share a bucket. A bucket is never expanded into its pairs:
every member is compared with the bucket's smallest class, and verified links join into components.
Members of buckets with one centre that are still in different components are then compared in blocks:
those outside the largest component are held against all, and only links that join components leave a
task. That makes the result as complete as comparing all members would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quakecat.llm.shingles import MinHasher, shingle_sets
from quakecat.operators.components import connected_components
from quakecat.session import reliable_checkpoint

#: 30 bands of 5 minima: two sets of similarity 0.8 share no bucket once in 150,000 pairs.
BANDS, ROWS = 30, 5
#: Pairs whose signatures agree in fewer minima than the threshold less this margin aren't verified. The
#: share of equal minima has a standard deviation of 0.033 at similarity 0.8, so the margin is 5 of them.
MARGIN = 0.165
#: Members compared with one bucket centre in a row before its shingle set is read again elsewhere.
MEMBERS_PER_CENTRE = 500
#: Shingles, and likewise bytes of signatures, that one side of a block of open members holds.
BLOCK_SHINGLES, BLOCK_BYTES = 2_000_000, 16_000_000
#: At most so many rows of four numbers are broadcast, about 20 MB.
BROADCAST_ROWS = 500_000
#: First and second ids of pairs.
Pairs = tuple[Sequence[int], Sequence[int]]


def _signatures(docs: DataFrame, id_col: str, text: str, shingle_words: int) -> DataFrame:
    """Per row: id, set size, 128-bit key of the set, band keys, and one byte of each minimum."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(BANDS, ROWS)
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for found in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(found))
                keys.append(xxh3_128_digest(found.tobytes()))
                minima = hasher.minima(found)
                bands.append(hasher.band_keys(minima).view(np.int64))
                signatures.append((minima >> np.uint64(56)).astype(np.uint8).tobytes())
            flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
            offsets = np.arange(0, BANDS * (len(sizes) + 1), BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(offsets, flat),
                    pa.array(signatures, pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "bands", "signature"],
            )

    schema = "id long, n_shingles long, set_key binary, bands array<long>, signature binary"
    return docs.select(F.col(id_col).cast("long"), F.col(text).cast("string")).mapInArrow(signed, schema)


def _agreeing(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The distinct pairs (a, b) whose signatures agree in at least the share `least` of their minima."""
    a = classes.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    b = classes.select(F.col("id").alias("b"), F.col("signature").alias("sb"))

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (_signature_rows(batch.column(c)) for c in ("sa", "sb"))
            keep = (left == right).mean(axis=1) >= least
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "sa", "sb").mapInArrow(agreeing, "a long, b long")


def _signature_rows(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), -1)


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least `percent` in a hundred.

    Each a's pairs are dealt into portions of bounded size. In a portion, the text of a comes first and
    the texts of its partners stream past its shingle set, one at a time. Only texts that a pair names
    are moved: the list of them is broadcast where its counted rows are few, and joined otherwise.
    """
    pairs = reliable_checkpoint(pairs)
    portions = (F.count(F.lit(1)) / MEMBERS_PER_CENTRE).cast("int") + 1
    spread = pairs.groupBy("a").agg(portions.alias("n"))
    dealt = pairs.join(spread, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("n").cast("long")).alias("portion"), F.col("b").alias("id"))
    centres = spread.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n").cast("long") - 1)).alias("portion"))
    centres = centres.select("a", F.lit(None).cast("long").alias("b"), "portion", F.col("a").alias("id"))
    named = reliable_checkpoint(dealt.unionByName(centres))
    both = texts.join(F.broadcast(named) if named.count() <= BROADCAST_ROWS else named, "id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own, partners = None, [], False
        for batch in batches:
            found: tuple[list, list] = ([], [])
            named = (batch.column(c).to_pylist() for c in ("a", "b"))
            for a, b, other in zip(*named, shingle_sets(batch.column("text"), shingle_words), strict=True):
                if b is None:  # an id that several texts share has a set for each
                    if centre != a or partners:
                        centre, own, partners = a, [], False
                    if not any(np.array_equal(other, known) for known in own):
                        own.append(other)
                    continue
                partners = True
                if centre != a:
                    raise RuntimeError(f"the text of document {a} is missing beside its partners")
                for known in own:
                    shared = len(np.intersect1d(known, other, assume_unique=True))
                    if 100 * shared >= percent * (len(known) + len(other) - shared):
                        found[0].append(a)
                        found[1].append(b)
                        break
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    ordered = both.repartition("a", "portion").sortWithinPartitions("a", "portion", F.asc_nulls_first("b"))
    return reliable_checkpoint(ordered.select("a", "b", "text").mapInArrow(compared, "a long, b long"))


def _in_blocks(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Members (a, b, component) of each centre a dealt into blocks in which all undecided pairs meet.

    Two members in different components can't both be in the largest one, so only members outside it are
    `asking`. Each side of a block weighs about `most`, however large a group is. Every member is in a block
    once for each portion of those that ask, which once more are in all blocks of their portion.
    """
    sizes = members.groupBy("a", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    groups = sizes.groupBy("a").agg(
        F.max(F.struct("n", "component", "weight")).alias("top"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("parts")
    )
    groups = groups.where("parts > 1").select(
        "a",
        F.col("top.component").alias("largest"),
        F.floor(F.col("weight") / most).alias("last_row"),
        F.floor((F.col("weight") - F.col("top.weight")) / most).alias("last_column"),
    )
    dealt = members.join(groups, "a")
    place = F.xxhash64("b")
    row, column = F.pmod(place, F.col("last_row") + 1), F.pmod(place, F.col("last_column") + 1)
    zero = F.lit(0).cast("long")
    own = ["a", "b", "component"]
    columns, rows = (F.explode(F.sequence(zero, F.col(last))) for last in ("last_column", "last_row"))
    asked = dealt.select(*own, row.alias("row"), columns.alias("column"), F.lit(False).alias("asking"))
    asking = dealt.where("component <> largest").select(*own, rows.alias("row"), column.alias("column"), F.lit(True).alias("asking"))
    return asked.unionByName(asking)


def _by_block(blocks: DataFrame, value: str, read: Callable[[pa.Array], Iterable], compare: Callable[..., Pairs]) -> DataFrame:
    """Pairs (a, b) that `compare` finds in each block, given its centre and its members' ids, components, roles and values.

    `read` turns a batch of the column `value` into values, one at a time.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, ([], [], [], [])

        def found() -> pa.RecordBatch:
            ids, components, asking, values = held
            pairs = compare(at[0], np.array(ids, np.int64), np.array(components, np.int64), np.array(asking, bool), values)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in pairs], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("a", "row", "column")), strict=True)
            rows = zip(*(batch.column(c).to_pylist() for c in ("b", "component", "asking")), read(batch.column(value)), strict=True)
            for key, row in zip(keys, rows, strict=True):
                if key != at:
                    if at:
                        yield found()
                    at, held = key, ([], [], [], [])
                for column, x in zip(held, row, strict=True):
                    column.append(x)
        if at:
            yield found()

    ordered = blocks.repartition("a", "row", "column").sortWithinPartitions("a", "row", "column")
    return ordered.select("a", "row", "column", "b", "component", "asking", value).mapInArrow(compared, "a long, b long")


def _alike_members(least: float) -> Callable[..., Pairs]:
    """Finds members whose signature agrees with that of one in another component, each paired with the centre."""

    def compare(centre: int, ids: np.ndarray, components: np.ndarray, asking: np.ndarray, signatures: list[bytes]) -> Pairs:
        rows = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(ids), -1)
        alike, others = np.zeros(len(ids), bool), np.flatnonzero(~asking)
        theirs, needed = rows[others], least * rows.shape[1]
        for k in np.flatnonzero(asking):
            agree = (np.count_nonzero(theirs == rows[k], axis=1) >= needed) & (components[others] != components[k])
            alike[others[agree]] = True
            alike[k] = agree.any()
        members = np.unique(ids[alike])
        return [centre] * len(members), members

    return compare


def _joining_links(percent: int) -> Callable[..., Pairs]:
    """Finds verified links between different components, as many as it takes to join all that are linked."""

    def compare(centre: int, ids: np.ndarray, components: np.ndarray, asking: np.ndarray, sets: list[np.ndarray]) -> Pairs:
        others = np.flatnonzero(~asking)
        if not len(others) or not asking.any():
            return [], []
        sizes = np.array([len(sets[k]) for k in others])
        shingles = np.concatenate([sets[k] for k in others])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], np.repeat(np.arange(len(others)), sizes)[order]
        now, found = components.copy(), ([], [])
        for k in np.flatnonzero(asking):
            # Only members that hold one of its shingles are touched: each shingle's owners lie in a row.
            start, end = (np.searchsorted(shingles, sets[k], side) for side in ("left", "right"))
            holders = [owners[s:e] for s, e in zip(start.tolist(), end.tolist(), strict=True) if s < e]
            if not holders:
                continue
            shared = np.bincount(np.concatenate(holders), minlength=len(others))
            linked = 100 * shared >= percent * (len(sets[k]) + sizes - shared)
            for component, first in zip(*np.unique(now[others[linked]], return_index=True), strict=True):
                if component != now[k]:
                    found[0].append(ids[k])
                    found[1].append(ids[others[linked][first]])
                    now[now == component] = now[k]
        return found

    return compare


def _links_across(members: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that join different components among the members (a, b, component) of each centre a.

    Signatures alone go first and leave the members that may have a link, most often none. Only those members'
    texts are read.
    """
    of_class = classes.select(F.col("id").alias("b"), "signature", "n_shingles")
    blocks = _in_blocks(members, F.lit(BANDS * ROWS), BLOCK_BYTES).join(of_class, "b")
    alike = _by_block(blocks, "signature", pa.Array.to_pylist, _alike_members(percent / 100 - MARGIN)).distinct()
    left = reliable_checkpoint(members.join(alike, ["a", "b"]).join(of_class.drop("signature"), "b"))
    blocks = reliable_checkpoint(_in_blocks(left, F.col("n_shingles"), BLOCK_SHINGLES).withColumnRenamed("b", "id"))
    both = texts.join(F.broadcast(blocks) if blocks.count() <= BROADCAST_ROWS else blocks, "id").withColumnRenamed("id", "b")
    return reliable_checkpoint(_by_block(both, "text", lambda found: shingle_sets(found, shingle_words), _joining_links(percent)))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near-duplicates of every document.

    Two documents are linked when the Jaccard similarity of their sets of `shingle_words`-word shingles
    is at least `percent` in a hundred. Columns: `id_col`, n_shingles (size of the set), component_id
    (smallest id reachable over links, itself included) and kept (the id is its component's).

    Texts that are null or hold no words have an empty set and are linked with nothing. A text with
    fewer words than `shingle_words` is one shingle. Rows that repeat an id are one document if their
    texts have the same set, and otherwise give a row for each set, in one component. Rows
    without an id are left out of links and get a null component. Other columns are ignored.
    """
    signed = reliable_checkpoint(_signatures(docs, id_col, text, shingle_words))
    filled = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = reliable_checkpoint(
        filled.groupBy("set_key").agg(
            F.min("id").alias("id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
    )
    members = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = reliable_checkpoint(members.join(buckets, ["band", "bucket"]).select("band", "bucket", "a", F.col("id").alias("b")))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    by_id = classes.drop("bands", "set_key")
    stars = _verified(_agreeing(shared.where("a <> b").select("a", "b").distinct(), by_id, percent / 100 - MARGIN), texts, shingle_words, percent)
    labels = reliable_checkpoint(connected_components(stars, "a", "b"))

    # What the comparison with the centre can't settle.
    members = shared.where("a <> b").select("a", "b").distinct().join(labels.withColumnRenamed("node", "b"), "b", "left")
    members = reliable_checkpoint(members.select("a", "b", F.coalesce("component", "b").alias("component")))
    crossing = _links_across(members, by_id, texts, shingle_words, percent)
    links = stars.unionByName(crossing)
    same_id = filled.groupBy("id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    repeated = filled.join(same_id, "id", "left_semi").join(classes.select("set_key", F.col("id").alias("a")), "set_key")
    links = links.unionByName(repeated.select("a", F.col("id").alias("b")))
    labels = connected_components(links, "a", "b")

    found = classes.select("set_key", "id").join(labels.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return (
        signed.select("id", "n_shingles", "set_key")
        .distinct()
        .join(found, "set_key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            (F.col("id").isNotNull() & (F.col("id") == component)).alias("kept"),
        )
    )
