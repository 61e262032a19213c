"""Near-duplicate groups by an exact Jaccard join on word shingles.

Two texts with a Jaccard similarity of at least ``t`` share a token among
the first ``n - ceil(t * n) + 1`` of their ``n`` tokens under *any* order of
all tokens. The join uses several orders at once:

1. Texts are posted under the prefix tokens of the first order; texts in
   one posting list are candidates if their sizes allow enough overlap.
2. Similar texts share not just one but about half of their prefix tokens,
   and do so under every order. Candidates that fail under any order are
   dropped before anything is verified.
3. What remains is verified on the whole shingle sets.

All orders put common shingles last, as counted by a sketch of fixed size,
so a passage that many documents share seldom reaches a prefix. They differ
in how they break ties, which makes their filters nearly independent.

Large groups of copies never become all pairs. Texts with equal shingle sets
are one node from the start. Posting lists first link their members to
common centres; after that only pairs from different components are compared.

Copies with many edits each may be near their centre without being similar to
one another. Members of a large group are therefore compared by how they
differ from the centre: two of them that aren't both similar to it can only be
similar if they share about half of these differences, which separate edits
don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.llm.textbytes import SHINGLE_WORDS, Bytes, lists, mix, text_chunks
from tidemark.operators.joins import join_small

SKETCH_BITS = 20
STAR_ROUNDS = 2
LARGE_GROUP = 8  # members from which a group is compared by differences from its centre
_SLICE = 1 << 14
_SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0)


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _described(docs: DataFrame, width: int) -> DataFrame:
    """Each row's ``id, n_shingles, node`` (its shingle set's fingerprint), and sketch slices.

    Every task also counts its shingles in a fixed number of slots and adds
    the counts as rows with ``slice`` and ``counts`` set.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = Bytes(), np.zeros(1 << SKETCH_BITS, np.uint32)
        names = ["id", "n_shingles", "node", "slice", "counts"]
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                sets = list(hasher.shingles(data, offsets, width))
                counts += np.bincount(_slot(np.concatenate(sets)), minlength=len(counts)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(_fingerprint(s)) for s in sets], pa.int64()),
                    pa.nulls(end - first, pa.int32()), pa.nulls(end - first, pa.binary())], names)
        slices = counts.reshape(-1, _SLICE)
        none = pa.nulls(len(slices), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(range(len(slices)), pa.int32()),
             pa.array([s.tobytes() for s in slices], pa.binary())], names)

    return docs.mapInArrow(describe, "id long, n_shingles long, node long, slice int, counts binary")


def _fingerprint(tokens: np.ndarray) -> np.int64:
    return mix(np.sum(mix(tokens), keepdims=True, dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64)[0]


def _common_classes(described: DataFrame) -> np.ndarray:
    """How common shingles are: one small class number per sketch slot, a megabyte in all."""
    def add(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SLICE, np.int64)
        for frame in frames:
            for part in frame["counts"]:
                total += np.frombuffer(part, np.uint32)
        yield pd.DataFrame({"slice": [key[0]], "counts": [total.tobytes()]})

    slices = described.where("slice IS NOT NULL").select("slice", "counts")
    counts = np.zeros((1 << SKETCH_BITS) // _SLICE * _SLICE, np.int64)
    for row in slices.groupBy("slice").applyInPandas(add, "slice int, counts binary").collect():
        counts[row["slice"] * _SLICE:(row["slice"] + 1) * _SLICE] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(255, 8 * np.log2(1 + counts / max(1.0, counts.mean()))).astype(np.uint8)


def _prefix(tokens: np.ndarray, classes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The tokens that a set must share with any similar one under the given order."""
    size = len(tokens) - -(-percent * len(tokens) // 100) + 1
    if size >= len(tokens):
        return tokens
    rank = mix(tokens ^ np.uint64(_SEEDS[order])) >> np.uint64(8)
    rank |= classes[_slot(tokens)].astype(np.uint64) << np.uint64(56)
    return tokens[np.argpartition(rank, size - 1)[:size]]


def _first_prefixes(docs: DataFrame, classes: np.ndarray, percent: int, width: int) -> DataFrame:
    """Per row with shingles: ``node, n`` and its prefix under the first order."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Bytes()
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(1)):
                sets = [s for s in hasher.shingles(data, offsets, width) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(_fingerprint(s)) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                    lists([_prefix(s, classes, 0, percent).view(np.int64) for s in sets], pa.int64())],
                    ["node", "n", "prefix"])

    return docs.mapInArrow(build, "node long, n int, prefix array<long>")


def _token_sets(texts: DataFrame, classes: np.ndarray, percent: int, width: int) -> DataFrame:
    """Per node: the size of its shingle set, the other orders' prefixes and the whole set.

    Half of each hash is enough for a prefix, which only filters.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Bytes()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                sets = list(hasher.shingles(data, offsets, width))
                prefixes = [lists([np.unique(_prefix(s, classes, order, percent).astype(np.uint32)).view(np.int32)
                                   for s in sets], pa.int32()) for order in range(1, len(_SEEDS))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array([len(s) for s in sets], pa.int32()), *prefixes,
                     lists([s.view(np.int64) for s in sets], pa.int64())], ["node", "n", "second", "third", "tokens"])

    return texts.mapInArrow(build, "node long, n int, second array<int>, third array<int>, tokens array<long>")


def _side(table: DataFrame, name: str, *columns: str) -> DataFrame:
    return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])


def _enough(shared: Column, n_a: Column, n_b: Column, rest: Column, percent: int) -> Column:
    """Whether two sets of ``n_a`` and ``n_b`` tokens with ``shared`` common prefix tokens can be similar.

    Under any one order, common tokens outside the common part of the
    prefixes all lie behind the prefix of one of the two sets, so there are
    at most ``rest`` of them: the larger number of tokens behind a prefix.
    """
    return (100 + percent) * (shared + rest) >= percent * (n_a + n_b)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs ``(a, b)`` that pass the other orders' filters and are similar."""
    near = pairs
    for end in ("a", "b"):
        near = near.join(_side(sets, end, "n", "second", "third"), end)
    for order in ("second", "third"):
        a, b = F.col(f"a_{order}"), F.col(f"b_{order}")
        rest = F.greatest(F.col("a_n") - F.size(a), F.col("b_n") - F.size(b))
        near = near.where(_enough(F.size(F.array_intersect(a, b)), F.col("a_n"), F.col("b_n"), rest, percent))
    both = near.select("a", "b").join(_side(sets, "a", "tokens"), "a").join(_side(sets, "b", "tokens"), "b")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(100 * common >= percent * (F.size("a_tokens") + F.size("b_tokens") - common)).select("a", "b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents by chains of links between similar texts.

    Returns ``(id_col, n_shingles, component_id)`` for every row of ``docs``:
    the number of distinct shingles of its text, and the smallest id among
    all documents that links lead to, its own included. Two documents link
    when ``100 * |A & B| >= percent * |A | B|`` for their shingle sets.

    A text with fewer than ``width`` words is one shingle. A null text, and
    one without words, has no shingle, links with nothing and is its own
    component. Rows with a null id keep it and take part like others; they
    never name a component unless all its ids are null. Other columns are
    ignored. Comparison uses 64-bit hashes of shingles.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(_described(docs, width), "shingle_rows")
    classes = _common_classes(described)
    rows = described.where("slice IS NULL").select("id", "n_shingles", "node")

    nodes = _first_prefixes(docs, classes, percent, width).groupBy("node").agg(
        F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    posted = nodes.select(F.explode("prefix").alias("token"), "node", "n").repartition("token")
    by_size = Window.partitionBy("token").orderBy("n", "node")
    fits_smaller = 100 * F.lag("n").over(by_size) >= percent * F.col("n")
    fits_larger = 100 * F.col("n") >= percent * F.lead("n").over(by_size)
    shared = stored(
        posted.withColumn("paired", F.coalesce(fits_smaller, F.lit(False)) | F.coalesce(fits_larger, F.lit(False)))
        .where("paired").drop("paired").withColumn("common", F.count(F.lit(1)).over(Window.partitionBy("node"))),
        "shingle_postings")

    keys = rows.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        found = stored(keys.join(wanted, "node"), "shingle_nodes")
        return join_small(docs, found, "id").select("node", "text")

    def token_sets(pairs: DataFrame) -> DataFrame:
        return stored(_token_sets(texts_of(_ends(pairs)), classes, percent, width), "shingle_sets")

    found = rows.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    roots, centres = found.select(F.col("a").alias("node"), F.col("b").alias("root")), None
    for turn in range(STAR_ROUNDS):
        pairs = stored(_stars(shared, roots, turn, percent), "shingle_pairs")
        centres = pairs if centres is None else centres
        likely = pairs.where("likely").select("a", "b")
        found = stored(found.union(_similar(likely, token_sets(likely), percent)), "shingle_links")
        roots = connected_components(found)

    large = stored(_large_groups(centres, roots), "shingle_groups")
    differences = stored(_differences(large, token_sets(large)), "shingle_differences")
    rest = _within_groups(differences, roots, percent).union(_between_groups(shared, roots, differences, percent))
    rest = stored(rest.distinct(), "shingle_pairs")
    to_centre = differences.where(~_dissimilar(percent)).select(F.col("centre").alias("a"), F.col("node").alias("b"))
    roots = connected_components(found.union(to_centre).union(_similar(rest, token_sets(rest), percent)))

    rooted = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    linked = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return (rooted.join(linked, "root", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _behind(n: Column, percent: int) -> Column:
    """How many of ``n`` tokens lie behind the prefix."""
    return F.ceil(percent * n / 100).cast("int") - 1


def _rooted(shared: DataFrame, roots: DataFrame) -> DataFrame:
    return shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _stars(shared: DataFrame, roots: DataFrame, turn: int, percent: int) -> DataFrame:
    """One pair per node ``b``: the centre ``a`` with which it shares most prefix tokens, and whether they can be similar.

    A posting list has one centre per range of set sizes, with ranges that
    overlap by half. In the first turn it is the member with the fewest
    tokens of its own, which is nearest to what the others have in common;
    later turns draw it. Only members of other components look at it.
    """
    own = F.col("n") - _behind(F.col("n"), percent) - F.col("common")
    rank = own.cast("long") if turn == 0 else F.xxhash64("node", F.lit(turn))
    size = 2 * F.log("n") / F.log(F.lit(100 / percent))
    bands = F.array(*[F.struct(F.lit(half).alias("half"), F.floor((size + half) / 2).alias("band")) for half in (0, 1)])
    group = Window.partitionBy("token", "at").orderBy("rank", "node")
    centred = _rooted(shared, roots).withColumn("rank", rank).withColumn("at", F.explode(bands)).select(
        "at.half", "node", "n", "root", F.first(F.struct("rank", "node", "n", "root")).over(group).alias("centre"))
    met = centred.where("root <> centre.root").groupBy("node", F.col("centre.node").alias("centre")).agg(
        F.greatest(F.count_if(F.col("half") == 0), F.count_if(F.col("half") == 1)).alias("shared"), F.first("n").alias("n"), F.first("centre.n").alias("centre_n"),
        F.first("centre.rank").alias("rank"))
    best = met.groupBy("node").agg(F.min(F.struct((-F.col("shared")).alias("shared"), "rank", "centre", "n", "centre_n")).alias("best"))
    rest = _behind(F.greatest("best.n", "best.centre_n"), percent)
    likely = _enough(-F.col("best.shared"), F.col("best.n"), F.col("best.centre_n"), rest, percent)
    return best.select(F.col("best.centre").alias("a"), F.col("node").alias("b"), likely.alias("likely"))


def _large_groups(centres: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs of ``centres`` whose centre has many members, not all of them in its component."""
    rooted = centres.select("a", "b")
    for end in ("a", "b"):
        rooted = rooted.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    apart = F.coalesce("a_root", "a") != F.coalesce("b_root", "b")
    large = rooted.groupBy("a").agg(F.count(F.lit(1)).alias("members"), F.max(apart).alias("apart"))
    return centres.select("a", "b").join(large.where(F.col("apart") & (F.col("members") >= LARGE_GROUP)).select("a"), "a")


def _differences(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``centre, node, centre_n, n, tokens``: the tokens that only one of a node and its centre has.

    Nodes that have less than half of their tokens in common with the centre are left out.
    """
    both = groups.join(_side(sets, "a", "tokens"), "a").join(_side(sets, "b", "tokens"), "b")
    tokens = F.concat(F.array_except("a_tokens", "b_tokens"), F.array_except("b_tokens", "a_tokens"))
    return both.select(F.col("a").alias("centre"), F.col("b").alias("node"), F.size("a_tokens").alias("centre_n"),
                       F.size("b_tokens").alias("n"), tokens.alias("tokens")).where(2 * F.size("tokens") <= F.col("n") + F.col("centre_n"))


def _dissimilar(percent: int) -> Column:
    """Whether a node of ``_differences`` isn't similar to its centre."""
    return (100 + percent) * F.size("tokens") > (100 - percent) * (F.col("n") + F.col("centre_n"))


def _within_groups(differences: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of nodes with one centre, from different components.

    With ``r = (100 - percent) / (100 + percent)``, sets ``x`` and ``y`` are
    similar when they differ in at most ``r * (|x| + |y|)`` tokens. Let ``dx``
    and ``dy`` be their differences from the centre ``c``. One of the two, say
    ``x``, isn't similar to ``c``, so ``|dx| > r * (|x| + |c|)``. As ``x`` and
    ``y`` differ in ``|dx| + |dy| - 2 * |dx & dy|`` tokens, they are only
    similar if ``2 * |dx & dy| > |dy| + r * (|c| - |y|)``. Any part of ``dy``
    that leaves fewer tokens than that outside must then meet ``dx``; the part
    used is the one with the rarest tokens. At the first token that ``dx`` and
    ``dy`` share, from the rarest on, neither may have too few tokens left for
    the overlap that the two need.
    """
    near, far = 100 + percent, 100 - percent
    size = F.size("tokens")
    rows = _rooted(differences, roots).select(
        "centre", "node", "root", "n", size.alias("size"), _dissimilar(percent).alias("outer"), "tokens",
        (size - F.floor((near * size + far * (F.col("centre_n") - F.col("n"))) / (2 * near))).alias("part"))
    tokens = rows.withColumn("token", F.explode("tokens")).drop("tokens")
    rarest = Window.partitionBy("centre", "node").orderBy("count", "token")
    placed = stored(tokens.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("centre", "token")))
                    .withColumn("left", F.col("size") - F.row_number().over(rarest) + 1), "shingle_differences")
    posted = placed.where("size - left < part").select(
        "centre", "token", *[F.col(c).alias(f"y_{c}") for c in ("node", "root", "n", "size", "left")])
    needed = near * (F.col("size") + F.col("y_size")) - far * (F.col("n") + F.col("y_n"))
    met = placed.where("outer").join(posted, ["centre", "token"]).where(
        (F.col("root") != F.col("y_root")) & (2 * near * F.least("left", "y_left") >= needed))
    return met.select(F.least("node", "y_node").alias("a"), F.greatest("node", "y_node").alias("b")).distinct()


def _between_groups(shared: DataFrame, roots: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs from different components and groups that share enough prefix tokens to be similar.

    A node's group is its centre's, or else its component. In each posting
    list, members outside its largest group are paired with all members of
    other groups. Any two members of different groups include such a one, and
    a list within one group gives nothing.
    """
    members = differences.select("node", "centre")
    members = members.join(members.select(F.col("centre").alias("node")), "node", "left_anti").union(
        members.select(F.col("centre").alias("node"), "centre").distinct())
    group = F.struct(F.col("centre").isNull().alias("loose"), F.coalesce("centre", "root").alias("id"))
    rooted = _rooted(shared, roots).join(members, "node", "left").select("token", "node", "n", "root", group.alias("group"))
    sizes = rooted.groupBy("token", "group").count()
    largest = sizes.groupBy("token").agg(F.max_by("group", F.struct("count", "group")).alias("main"),
                                         F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed = stored(rooted.join(largest.select("token", "main"), "token"), "shingle_mixed")
    outside = mixed.where("group <> main").select(
        "token", F.col("node").alias("x"), F.col("root").alias("x_root"), F.col("group").alias("x_group"), F.col("n").alias("x_n"))
    met = outside.join(mixed, "token").where(
        (F.col("x_group") != F.col("group")) & (F.col("x_root") != F.col("root"))
        & ((F.col("group") == F.col("main")) | (F.col("x") < F.col("node")))
        & (100 * F.least("x_n", "n") >= percent * F.greatest("x_n", "n")))
    pairs = met.groupBy(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.first(F.col("n") + F.col("x_n")).alias("both"),
        F.first(F.greatest("n", "x_n")).alias("larger"))
    return pairs.where(_enough(F.col("shared"), F.col("both"), F.lit(0), _behind(F.col("larger"), percent), percent)).select("a", "b")
