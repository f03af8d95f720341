"""Near-duplicate documents: an exact Jaccard join on word shingles over a token-group matrix.

1. Each distinct text becomes a set of 5-word shingles, ordered with shingles that
   many documents share last. Two sets with a Jaccard similarity of 75% or more have
   a shingle in common within the first quarter of both, so only these prefixes are
   shuffled, and only shingles that two texts share go on.
2. Similar texts form groups: every text joins the best connected text with which it
   shares prefix shingles, and is compared with it right away.
3. The token-group matrix holds, for every shared shingle, the groups it occurs in and
   the sizes of their sets. A text is matched with a foreign group only if sizes and
   shingle positions leave room for a link.
4. Small bitmaps of the sets tell which texts and members can link at all; only these
   are sent. A matched group is compared by the union of its members' shingles first.
   Only if the text has enough of its shingles there is the group opened, and the text
   is compared with the members that no link connects with it yet.

The result are connected components, so pairs within one are never all listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.components import connected_components
from cardpulse.llm.joins import small_side
from cardpulse.llm.word_hashes import distinct, hash_texts, in_parts, shingle_sets, text_keys
from cardpulse.session import checkpoint_root, read_table

MIN_PERCENT = 75
# At most this many of the most frequent shingles are known by their counts.
MOST_FREQUENT = 500_000
# Large groups are stored in parts of about this many texts.
GROUP_TEXTS = 256


def _least_overlap(a, b, percent: int):
    """Shingles that sets of these sizes must share; for numbers and numpy arrays."""
    return -(-percent * (a + b) // (100 + percent))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view("int64")


def _read_texts(docs: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Two tables from one pass over the texts.

    The first has doc_id, key (hash of the words), n_shingles and n_words of every
    document, and the columns to keep. The second has shingles and how often they
    occur; only repeats within a batch of documents count, which any frequent one has.
    """
    kept = [f"kept_{i}" for i in range(len(keep))]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [np.empty(0, dtype="uint64")]
            for part in in_parts(iter([rows])):
                words, starts = hash_texts(part["text"].to_pylist())
                sets = shingle_sets(words, starts)
                found += sets
                yield pa.record_batch({
                    "is_text": np.ones(len(sets), dtype=bool),
                    "key": _signed(text_keys(words, starts)),
                    "n": np.array([len(shingles) for shingles in sets], dtype="int64"),
                    "n_words": np.diff(starts),
                    **{name: part[name] for name in ["doc_id", *kept]},
                })
            shingles, counts = np.unique(np.concatenate(found), return_counts=True)
            again = counts > 1
            none = np.zeros(np.count_nonzero(again), dtype="int64")
            yield pa.record_batch({
                "is_text": none.astype(bool),
                "key": _signed(shingles[again]),
                "n": counts[again],
                "n_words": none,
                **{name: pa.nulls(len(none), rows[name].type) for name in ["doc_id", *kept]},
            })

    rows = docs.select("doc_id", "text", *[F.col(column).alias(name) for column, name in zip(keep, kept, strict=True)])
    types = dict(rows.dtypes)
    schema = ", ".join(["is_text boolean, key long, n long, n_words long", *[f"{name} {types[name]}" for name in ["doc_id", *kept]]])
    read = rows.mapInArrow(build, schema).checkpoint()
    texts = read.where("is_text").select("doc_id", "key", F.col("n").alias("n_shingles"), "n_words", *kept)
    return texts, read.where("not is_text").select(F.col("key").alias("shingle"), "n")


def frequent_shingles(counts: DataFrame, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent shingles, and how often each occurs; `counts` has shingle and n."""
    found = counts.groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    levels = found.groupBy(F.floor(F.log2("n") * 8).alias("level")).count().toPandas().sort_values("level", ascending=False)
    fits = levels["level"][levels["count"].cumsum() <= most]
    least = int(fits.min()) if len(fits) else np.inf
    # Fetched as columns: one object for each row would take the driver hundreds of megabytes.
    table = found.where(F.floor(F.log2("n") * 8) >= least).toArrow()
    shingles = table["shingle"].to_numpy().view("uint64")
    order = np.argsort(shingles)
    return shingles[order], table["n"].to_numpy().astype("int32")[order]


def _prefixes(docs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """shingle, key, n, at: the first quarter of every text's set, with the set's size and the place."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(counts))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, uses = frequent.value
        for rows in in_parts(batches):
            words, starts = hash_texts(rows["text"].to_pylist())
            sets = shingle_sets(words, starts)
            sizes = np.array([len(shingles) for shingles in sets], dtype="int32")
            shingles = np.concatenate([*sets, np.empty(0, dtype="uint64")])
            text = np.repeat(np.arange(len(sets)), sizes)
            if len(known):
                # Frequent shingles move behind the others of their text.
                place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                shingles = shingles[np.lexsort((np.where(known[place] == shingles, uses[place], 0), text))]
            at = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = at < np.repeat(sizes - -(-percent * sizes // 100) + 1, sizes)
            yield pa.record_batch({
                "shingle": _signed(shingles[first]),
                "key": _signed(text_keys(words, starts))[text[first]],
                "n": sizes[text[first]],
                "at": at[first].astype("int32"),
            })

    return docs.select("text").mapInArrow(build, "shingle long, key long, n int, at int")


def _shared(docs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """shingle, key, n, at: the prefix shingles that at least two texts of fitting sizes share."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [rows for rows in batches if len(rows)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        order = np.lexsort((rows["key"].to_numpy(), rows["n"].to_numpy(), rows["shingle"].to_numpy()))
        rows = rows.iloc[order]
        shingle, key = rows["shingle"].to_numpy(), rows["key"].to_numpy()
        again = np.zeros(len(rows), dtype=bool)
        again[1:] = (shingle[1:] == shingle[:-1]) & (key[1:] == key[:-1])
        rows = rows[~again]
        shingle, n, at = (rows[c].to_numpy() for c in ("shingle", "n", "at"))
        # Within a shingle sizes ascend, so partners of fitting size are close by.
        useful = np.zeros(len(rows), dtype=bool)
        a, step = np.arange(len(rows)), 1
        while len(a := a[a < len(rows) - step]):
            b = a + step
            a = a[(shingle[a] == shingle[b]) & (100 * n[a] >= percent * n[b])]
            b = a + step
            room = np.minimum(n[a] - at[a], n[b] - at[b]) >= _least_overlap(n[a], n[b], percent)
            useful[a[room]] = useful[b[room]] = True
            step += 1
        yield rows[useful]

    prefixes = _prefixes(docs, counts, percent).repartition("shingle")
    return prefixes.mapInPandas(keep, "shingle long, key long, n int, at int").checkpoint()


def _room(n: Column, at: Column, least_n: Column, most_n: Column, least_at: Column, percent: int) -> Column:
    """Whether a set of n shingles can link with one between two sizes, given where they share a shingle."""
    low = F.greatest(least_n, F.ceil(n * percent / 100))
    high = F.least(most_n, F.floor(n * 100 / percent))
    need = F.ceil((n + low) * percent / (100 + percent))
    return (low <= high) & (n - at >= need) & (high - least_at >= need)


def outline(shingles: np.ndarray) -> bytes:
    """A small bitmap of a set: which of its places an odd number of shingles falls on.

    It has two to four places a shingle. Sets that differ in d shingles have outlines
    that differ in at most d places.
    """
    places = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    hits = np.bincount((shingles & np.uint64(places - 1)).astype("int64"), minlength=places)
    return np.packbits((hits & 1).astype(bool)).tobytes()


def _outlines(texts: DataFrame) -> DataFrame:
    """key, n (size of the set) and outline of every text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_parts(batches):
            words, starts = hash_texts(rows["text"].to_pylist())
            sets = shingle_sets(words, starts)
            sizes = np.array([len(shingles) for shingles in sets], dtype="int64")
            yield pa.record_batch({"key": _signed(text_keys(words, starts)), "n": sizes, "outline": pa.array(map(outline, sets), pa.binary())})

    return texts.select("text").mapInArrow(build, "key long, n long, outline binary").dropDuplicates(["key"]).checkpoint()


class _Outlines:
    """The outlines of one group's members, by length."""

    def __init__(self, members: list[tuple[int, int, int, bytes]]) -> None:
        self.members = members
        self.needed: set[int] = set()
        self.by_length = {}
        for length in {len(bits) for *_, bits in members}:
            rows = [row for row in members if len(row[-1]) == length]
            keys, components, sizes = np.array([row[:-1] for row in rows], dtype="int64").T
            bits = np.frombuffer(b"".join(row[-1] for row in rows), "uint8").reshape(-1, length)
            self.by_length[length] = (keys, components, sizes, bits)

    def may_link(self, key: int, component: int, n: int, bits: bytes, every: bool, percent: int) -> bool:
        """Whether the text can link with a member of another component; marks those members."""
        found = False
        own = np.frombuffer(bits, "uint8")
        # Sets of fitting sizes have outlines of the same length, or of half or twice it.
        for length in (len(own) // 2, len(own), 2 * len(own)):
            if length not in self.by_length:
                continue
            keys, components, sizes, theirs = self.by_length[length]
            mine = own if length >= len(own) else own[:length] ^ own[length:]
            if length > len(own):
                theirs = theirs[:, : len(own)] ^ theirs[:, len(own) :]
            apart = np.bitwise_count(theirs ^ mine).sum(axis=1, dtype="int64")
            near = apart <= n + sizes - 2 * _least_overlap(n, sizes, percent)
            near &= (components != component) & ((keys < key) | (every & (keys != key)))
            if near.any():
                self.needed.update(keys[near].tolist())
                found = True
        return found

    def linkable(self) -> Iterator[tuple[int, int]]:
        """Key and component of the members that some text can link with."""
        return ((key, component) for key, component, *_ in self.members if key in self.needed)


def _hopeful(both: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The queries and members whose outlines leave room for a link; no link is lost."""
    names = ["group", "key", "component", "query", "every"]

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, members, held = None, [], None
        for rows in batches:
            kept = []
            for this, key, component, query, every, n, bits in zip(*(rows[name].tolist() for name in [*names, "n", "outline"]), strict=True):
                if this != group:
                    if held:
                        kept += [(group, *member, False, False) for member in held.linkable()]
                    group, members, held = this, [], None
                if not query:
                    members.append((key, component, n, bits))
                elif members:
                    held = held or _Outlines(members)
                    if held.may_link(key, component, n, bits, every, percent):
                        kept.append((this, key, component, True, every))
            yield pd.DataFrame(kept, columns=names)
        if held:
            yield pd.DataFrame([(group, *member, False, False) for member in held.linkable()], columns=names)

    ready = outlines.join(small_side(both), "key").repartition("group").sortWithinPartitions("group", "query")
    return ready.mapInPandas(keep, "group long, key long, component long, query boolean, every boolean").checkpoint()


def _links(members: DataFrame, queries: DataFrame, texts: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) between queries and members of the same group.

    Both inputs have `group`, `key` and `component`. A group's members come first and are
    held in memory; any number of queries then passes by. Texts of one component are
    not compared. A query asks about all members if `every` is set, else only about those
    with smaller keys, since the others ask about it. Outlines are compared first, so
    that only texts which can link are sent.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, _Group()
        for rows in batches:
            found = []
            words, starts = hash_texts(rows["text"].tolist())
            # Another row with the same doc_id has another key.
            own = _signed(text_keys(words, starts)) == rows["key"].to_numpy()
            sets = compress(shingle_sets(words, starts), own)
            columns = (rows[name][own] for name in ("group", "query", "key", "component", "every"))
            for this, query, key, component, every, shingles in zip(*columns, sets, strict=True):
                if this != group:
                    group, held = this, _Group()
                if query:
                    found += [(key, other) for other in held.links(key, component, shingles, percent, every)]
                else:
                    held.add(key, component, shingles)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    both = members.withColumns({"query": F.lit(False), "every": F.lit(False)}).unionByName(queries.withColumn("query", F.lit(True)))
    near = _hopeful(both.checkpoint(), outlines, percent)
    ready = texts.join(small_side(near), "key").repartition("group").sortWithinPartitions("group", "query")
    return ready.mapInPandas(compare, "a long, b long").checkpoint()


class _Group:
    """The members of one group, and which of them are known to be connected."""

    def __init__(self) -> None:
        self.keys: list[int] = []
        self.components: list[int] = []
        self.sets: list[np.ndarray] = []
        self.joined: dict[int, int] = {}
        self.union: np.ndarray | None = None

    def add(self, key: int, component: int, shingles: np.ndarray) -> None:
        self.keys.append(key)
        self.components.append(component)
        self.sets.append(shingles)

    def _root(self, component: int) -> int:
        while (up := self.joined.get(component, component)) != component:
            component = up
        return component

    def links(self, key: int, component: int, shingles: np.ndarray, percent: int, every: bool) -> Iterator[int]:
        """Members that link with the text and connect it with something new."""
        if self.union is None:
            self.union = distinct(np.concatenate([*self.sets, shingles[:0]]))
        # No member can share more with the text than the whole group does.
        if 100 * _common(shingles, self.union) < percent * len(shingles):
            return
        n, own = len(shingles), self._root(component)
        for other, theirs, held in zip(self.keys, self.components, self.sets, strict=True):
            if other == key or (other > key and not every) or 100 * min(n, len(held)) < percent * max(n, len(held)) or self._root(theirs) == own:
                continue
            if _common(shingles, held) >= _least_overlap(n, len(held), percent):
                yield other
                self.joined[self._root(theirs)] = own


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def near_duplicate_documents(docs: DataFrame, percent: int = MIN_PERCENT, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_shingles, component_id and n_words of every row of `docs`, which needs doc_id and text.

    A text's set are its distinct runs of five words; fewer words make one run. Texts
    link if they share at least `percent` of all shingles that either has. Null and
    blank texts have no shingles and link with nothing. component_id is the smallest
    doc_id reachable by links, itself included. Rows with a null doc_id link like
    others and get the smallest id of their component, or null. Rows that repeat a
    doc_id are treated by their own texts. The columns named by `keep` are returned too.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sets, counts = _read_texts(docs, keep)
    shared = _shared(docs, counts, percent)

    involved = sets.join(shared.select("key").distinct(), "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    involved = involved.checkpoint()
    texts = docs.select("doc_id", "text").join(small_side(involved), "doc_id").select("key", "text").checkpoint()
    outlines = _outlines(texts)

    # Groups: every text joins the text that shares most of its prefix with others.
    connected = shared.groupBy("key").agg((F.count("*") / F.first("n")).alias("shared")).checkpoint()
    ranked = shared.join(small_side(connected), "key").select("*", F.struct("shared", "key", "n", "at").alias("me"))
    leaders = ranked.groupBy("shingle").agg(F.max("me").alias("leader"))
    leader = F.col("leader")
    fits = _room(F.col("n"), F.col("at"), leader["n"], leader["n"], leader["at"], percent)
    met = shared.join(leaders, "shingle").where(fits & (F.col("key") != leader["key"])).groupBy("key", leader["key"].alias("group")).count()
    stars = met.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("group")).checkpoint()
    # Here each text is a component of its own. The larger key of a pair asks.
    pairs = stars.select(F.greatest("key", "group").alias("key"), F.least("key", "group").alias("group"))
    # A text that very many others ask about is sent to several tasks.
    slices = pairs.groupBy("group").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("slices"))
    pairs = pairs.distinct().join(slices, "group").withColumn("slice", F.pmod(F.xxhash64("key"), "slices"))
    pairs = pairs.select("key", F.col("group").alias("leader"), F.xxhash64("group", "slice").alias("group")).checkpoint()
    first_links = _links(
        pairs.select(F.col("leader").alias("key"), "group", F.col("leader").alias("component")).distinct(),
        pairs.select("key", "group", F.col("key").alias("component"), F.lit(False).alias("every")),
        texts,
        outlines,
        percent,
    )

    # The matrix: shared shingles by groups, with the sizes of the sets that have them.
    own = F.col("key")
    placed = involved.select("key").join(stars, "key", "left").join(connected_components(first_links).withColumnRenamed("node", "key"), "key", "left")
    placed = placed.select("key", F.coalesce("group", own).alias("leader"), F.coalesce("component", own).alias("component")).checkpoint()
    # Most texts of a group are in one component; at home only the others need to ask.
    sizes = placed.groupBy("leader", F.col("component").alias("in_component")).count().groupBy("leader").agg(
        F.ceil(F.sum("count") / GROUP_TEXTS).cast("int").alias("parts"), F.max_by("in_component", F.struct("count", "in_component")).alias("main")
    )
    placed = placed.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")).checkpoint()
    rows = shared.join(small_side(placed.select("key", "leader", "part", "component")), "key")
    matrix = rows.groupBy("shingle", F.col("leader").alias("other"), F.col("part").alias("other_part")).agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.min("at").alias("least_at")
    )
    fits = _room(F.col("n"), F.col("at"), F.col("least_n"), F.col("most_n"), F.col("least_at"), percent)
    foreign = rows.join(matrix, "shingle").where((F.col("leader") != F.col("other")) & fits).select("key", "component", "other", "other_part", F.lit(False).alias("every"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    at_home = placed.where("component != main").select(
        "key", "component", F.col("leader").alias("other"), every_part.alias("other_part"), F.lit(True).alias("every")
    )
    queries = foreign.distinct().unionAll(at_home).select("key", "component", "every", F.xxhash64("other", "other_part").alias("group")).checkpoint()
    members = placed.select("key", "component", F.xxhash64("leader", "part").alias("group"))
    more_links = _links(members.join(queries.select("group").distinct(), "group"), queries, texts, outlines, percent)

    nodes = connected_components(first_links.unionAll(more_links))
    members = sets.join(nodes.withColumnRenamed("node", "key"), "key", "left")
    members = members.withColumn("component", F.coalesce("component", "key"))
    smallest = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = members.join(smallest, "component", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("smallest"))
    kept = [F.col(f"kept_{i}").alias(column) for i, column in enumerate(keep)]
    return named.select("doc_id", "n_shingles", F.coalesce(own, F.col("doc_id")).alias("component_id"), "n_words", *kept)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicate_documents(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
