"""Groups of documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

Two sets that are so alike share a token early in any common order of tokens.
With rare tokens first, then by class of frequency, each set is indexed by its
first tokens; a set of which
almost all tokens are frequent is also indexed by pairs of neighbouring frequent
tokens, from a longer prefix. Every pair of similar sets meets under one of these
signatures. Pairs that meet are compared by their whole sets.

Copies count once. Under a signature with many sets, each set is first compared
with the one that has the fewest rare tokens; only sets that are then still in
different groups are compared with one another. So a large group of near copies
costs about one comparison for each copy, and no link between groups is lost.

Each set also has a sketch: in which of SKETCH_BITS classes of tokens it has an odd
number. A token that only one of two sets has changes one class, so sets whose
sketches differ in too many bits can't be similar and are not compared.

Signatures travel in packed arrays, grouped by ranges of their hash. What is
broadcast is bounded: the frequent tokens by ``max_frequent``, and a filter of
``FILTER_BITS`` bits for the sets to be compared.

Letters A-Z count as lower case. A text without words has no tokens and no links; one
of fewer than five words has a single token. Rows with a null id can link others but have no id to offer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.components import components, stored
from strata.llm.packed import bucket_of, pack, unpack
from strata.llm.words import NOT_SPACE, chunks, mix, window_hashes

SHINGLE = 5
#: Sets with a token from which on it is frequent.
FREQUENT = 16
MAX_FREQUENT = 2_000_000
FILTER_BITS = 1 << 26
SKETCH_BITS = 1024
SKETCH = [f"s{k}" for k in range(SKETCH_BITS // 64)]
#: Texts whose sets a task holds at a time.
ROWS = 2500
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _sets(texts: pa.Array):
    """(row, key, sorted tokens) of each text; equal sets have equal keys, no tokens the key 0."""
    for first, words in chunks(texts, NOT_SPACE):
        hashes = words.hashes(fold_case=True)
        grams = window_hashes(hashes, SHINGLE)
        for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            if b - a >= SHINGLE:
                tokens = np.unique(grams[a: b - SHINGLE + 1])
            else:
                tokens = window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]
            key = int((mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0]) if b > a else 0
            yield first + k, key, tokens


def _parts(batches):
    """The text column of batches, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.column("text").slice(at, ROWS)


def _frequent_tokens(docs: DataFrame, buckets: int, max_frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in many sets, as sorted (bucket, low half of the hash) numbers, and the class of each by its frequency."""
    def spread(batches):
        for texts in _parts(batches):
            sets = {key: tokens for _, key, tokens in _sets(texts) if len(tokens)}
            if sets:
                tokens = np.concatenate(list(sets.values()))
                yield pack(bucket_of(tokens, buckets), (tokens & _LOW).astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        tokens, n = np.unique(unpack(table, "c0", np.uint32), return_counts=True)
        often = n >= FREQUENT
        ids = np.uint64(table["bucket"][0].as_py()) << _HALF | tokens[often].astype(np.uint64)
        return pa.table({"token": ids.astype(np.int64), "n": n[often].astype(np.int64)})

    counts = stored(docs.mapInArrow(spread, "bucket long, c0 binary").groupBy("bucket").applyInArrow(count, "token long, n long"))
    least, total = FREQUENT, 0
    for n, tokens in sorted(counts.groupBy("n").count().collect(), reverse=True):
        total += tokens
        if total > max_frequent:
            least = n + 1
            break
    found = counts.where(F.col("n") >= least).select("token", (4 * F.log2("n")).cast("int").alias("level")).toArrow()
    tokens, levels = found["token"].to_numpy().astype(np.uint64), found["level"].to_numpy().astype(np.uint8)
    order = np.argsort(tokens)
    return tokens[order], levels[order]


def _signatures(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], buckets: int):
    """Signatures of a set; for each, tokens that a partner which first meets it there lacks, and its place among pairs."""
    known, levels = frequent
    ids = bucket_of(tokens, buckets) << _HALF | tokens & _LOW
    at = np.minimum(np.searchsorted(known, ids), max(0, len(known) - 1))
    often = known[at] == ids if len(known) else np.zeros(len(tokens), bool)
    rare, common = tokens[~often], tokens[often]
    spare = len(tokens) // 4
    single = rare[: spare + 1]
    pairs = common[:0]
    if len(rare) <= spare and len(common) > 1:
        common = common[np.argsort(levels[at[often]], kind="stable")]
        pairs = common[: len(tokens) // 2 - 2 * len(rare) + 2]
        pairs = mix(pairs[:-1] * np.uint64(3) + pairs[1:])
    return (np.concatenate((single, pairs)), np.concatenate((np.arange(len(single)), np.full(len(pairs), len(rare)))),
            np.concatenate((np.zeros(len(single), np.int64), np.arange(len(pairs)))))


def _may_link(size_a, errors_a, place_a, size_b, errors_b, place_b):
    """Whether two sets that first meet under a signature can be similar; works on arrays and columns.

    Similar sets of together n tokens share 3/7 n and lack n/7 of each other's.
    Before the first pair that both have, one in three tokens at least is lacking.
    """
    both = size_a + size_b
    return ((7 * (size_a - errors_a) >= 3 * both) & (7 * (size_b - errors_b) >= 3 * both)
            & (7 * (3 * (errors_a + errors_b) + place_a + place_b) <= 3 * both))


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each class of tokens whether the set has an odd number of them, as 64-bit integers."""
    odd = np.bincount((mix(tokens) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches_allow(a: str, b: str):
    """Whether the sketches of two sets (columns below a and b) differ in no more than a seventh of all their tokens."""
    differ = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH)
    return 7 * differ <= F.col(f"{a}.n_tokens") + F.col(f"{b}.n_tokens")


_MEETINGS = "sig long, a long, b long, size long, errors long, place long"
FEW = 16


def _meetings(docs: DataFrame, frequent, buckets: int) -> DataFrame:
    """Pairs (a, b) that meet under a signature of few sets, and the members (sig, a, size, errors, place) of larger ones."""
    def index(batches):
        for texts in _parts(batches):
            sets = {key: tokens for _, key, tokens in _sets(texts) if len(tokens)}
            rows = [(key, len(tokens), *_signatures(tokens, frequent.value, buckets)) for key, tokens in sets.items()]
            if rows:
                n = [len(r[2]) for r in rows]
                sigs = np.concatenate([r[2] for r in rows])
                yield pack(bucket_of(sigs, buckets), sigs, np.repeat(np.array([r[0] for r in rows]), n),
                              np.repeat(np.array([r[1] for r in rows], np.uint32), n),
                              np.concatenate([r[3] for r in rows]).astype(np.uint32),
                              np.concatenate([r[4] for r in rows]).astype(np.uint32))

    def meet(table: pa.Table) -> pa.Table:
        sig, key = unpack(table, "c0", np.uint64), unpack(table, "c1", np.int64)
        size, errors, place = (unpack(table, c, np.uint32).astype(np.int64) for c in ("c2", "c3", "c4"))
        order = np.lexsort((key, sig))
        order = order[np.concatenate(([True], (np.diff(sig[order]) != 0) | (np.diff(key[order]) != 0)))]
        sig, key, size, errors, place = (x[order] for x in (sig, key, size, errors, place))
        _, run, members = np.unique(sig, return_inverse=True, return_counts=True)
        members = members[run]
        few = np.flatnonzero((members > 1) & (members <= FEW))
        found = []
        for step in range(1, FEW):
            i, j = few[:-step], few[step:]
            i, j = i[sig[i] == sig[j]], j[sig[i] == sig[j]]
            fits = _may_link(size[i], errors[i], place[i], size[j], errors[j], place[j])
            found.append(np.stack((key[i[fits]], key[j[fits]]), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        many = np.flatnonzero(members > FEW)
        none = np.zeros(len(pairs), np.int64)
        both = lambda x, y: np.concatenate((x, y))
        is_pair = both(np.ones(len(pairs), bool), np.zeros(len(many), bool))
        return pa.table({
            "sig": pa.array(both(none, sig[many].view(np.int64)), mask=is_pair), "a": both(pairs[:, 0], key[many]),
            "b": pa.array(both(pairs[:, 1], key[many]), mask=~is_pair), "size": both(none, size[many]),
            "errors": both(none, errors[many]), "place": both(none, place[many])})

    packed = docs.mapInArrow(index, "bucket long, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary")
    return stored(packed.groupBy("bucket").applyInArrow(meet, _MEETINGS))


def _similar(docs: DataFrame, sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of keys whose whole sets are similar."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(sketches.alias("one"), F.col("a") == F.col("one.key")).join(
        sketches.alias("two"), (F.col("b") == F.col("two.key")) & _sketches_allow("one", "two"))
    pairs = stored(pairs.select("a", "b"))
    slot = F.pmod("key", F.lit(FILTER_BITS))
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    bits = keys.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def compared(batches):
        for texts in _parts(batches):
            sets = {}
            for _, key, tokens in _sets(texts):
                at = key % FILTER_BITS
                if len(tokens) and wanted.value[at >> 5] >> np.uint32(at & 31) & np.uint32(1):
                    sets[key] = tokens.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array(list(sets.values()), pa.binary())],
                                             names=["key", "tokens"])

    def alike(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= 75 * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # not stored: grouped by key, the sets are where both joins need them
    sets = docs.mapInArrow(compared, "key long, tokens binary").groupBy("key").agg(F.first("tokens").alias("tokens"))
    side = lambda key, name: sets.select(F.col("key").alias(key), F.col("tokens").alias(name))
    return stored(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(alike, "a long, b long"))


def _links(docs: DataFrame, sketches: DataFrame, meetings: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets into their components."""
    runs = meetings.where("sig is not null").select("sig", F.col("a").alias("key"), "size", "errors", "place")
    hubs = runs.groupBy("sig").agg(F.min(F.struct("errors", "key", "size", "place")).alias("hub"))
    stars = runs.join(hubs, "sig").where("key <> hub.key").where(
        _may_link(*map(F.col, ("size", "errors", "place", "hub.size", "hub.errors", "hub.place")))).select(
        F.col("key").alias("a"), F.col("hub.key").alias("b")).distinct()
    links = _similar(docs, sketches, meetings.where("sig is null").select("a", "b").unionByName(stars))
    if runs.isEmpty():
        return links
    labels = components(links)
    placed = runs.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    mixed = placed.groupBy("sig").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("sig")
    apart = stored(placed.join(mixed, "sig").join(sketches, "key"))
    one, two = apart.alias("one"), apart.alias("two")
    left = one.join(two, (F.col("one.sig") == F.col("two.sig")) & (F.col("one.label") < F.col("two.label")) & _may_link(
        *(F.col(f"{side}.{c}") for side in ("one", "two") for c in ("size", "errors", "place"))) & _sketches_allow("one", "two"))
    left = stored(left.select(F.col("one.key").alias("a"), F.col("two.key").alias("b")).distinct())
    return links if left.isEmpty() else links.unionByName(_similar(docs, sketches, left))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, of each row."""
    return _grouped(docs, doc_id, text, max_frequent).drop("key")


def _grouped(docs: DataFrame, doc_id: str, text: str, max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """The columns of :func:`similar_groups` and the key of each row's set."""
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[doc_id]
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def keyed(batches):
        for batch in batches:
            rows = [(len(tokens), key, *_sketch(tokens)) for _, key, tokens in _sets(batch.column("text"))]
            numbers = np.array(rows, np.int64).reshape(-1, 2 + len(SKETCH)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers)],
                                             names=["doc_id", "n_shingles", "key", *SKETCH])

    frequent = spark.sparkContext.broadcast(_frequent_tokens(docs.select("text"), buckets, max_frequent))
    rows = stored(docs.mapInArrow(keyed, f"doc_id {kind}, n_shingles long, key long, " + ", ".join(f"{s} long" for s in SKETCH)))
    known = rows.where("n_shingles > 0").groupBy("key")
    sketches = stored(known.agg(F.max("n_shingles").alias("n_tokens"), *(F.max(s).alias(s) for s in SKETCH)))
    labels = components(_links(docs.select("text"), sketches, _meetings(docs.select("text"), frequent, buckets)))
    own = known.agg(F.min("doc_id").alias("least"))
    own = own.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    groups = own.groupBy("label").agg(F.min("least").alias("component_id"))
    named = own.join(groups, "label").select("key", "component_id")
    # the key 0 of texts without words finds no partner
    return rows.join(named, "key", "left").select("doc_id", "key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _with_keys(docs: DataFrame, text: str) -> DataFrame:
    """The rows with the key of their set as a further column _key."""
    def add(batches):
        for batch in batches:
            keys = [key for _, key, _ in _sets(batch.column(batch.schema.get_field_index(text)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=[*batch.schema.names, "_key"])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField("_key", LongType())]))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns.

    Rows with a null id all stay. Where an id is repeated, each text counts on its own:
    it goes if a copy of it stays, and of equal ones one stays.

    Few rows need a decision. Their ids are marked in ``FILTER_BITS`` bits, sent to every
    task; rows whose bit is not set stay where they are, and only the others are joined
    with the decisions.
    """
    groups = stored(_grouped(docs, doc_id, text)).where("doc_id is not null")
    decided = groups.groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_set")).agg(
        (F.min("component_id") < F.col("_id")).alias("_goes"), F.count("*").alias("_rows")).where("_goes or _rows > 1")
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    marks = decided.groupBy(F.shiftright(slot("_id"), 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot("_id") % 64).cast("int"))).alias("_bits"))
    marked = docs.join(F.broadcast(stored(marks)), F.shiftright(slot(doc_id), 6) == F.col("_word"), "left")
    is_marked = F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), (slot(doc_id) % 64).cast("int"))) != 0
    chosen = _with_keys(marked.where(is_marked).select(docs.columns), text)
    chosen = chosen.join(decided, (F.col(doc_id) == F.col("_id")) & (F.col("_key") == F.col("_set")), "left").where(
        ~F.coalesce("_goes", F.lit(False)))
    once = chosen.where("_rows > 1").select(*docs.columns, "_key").dropDuplicates([doc_id, "_key"]).select(docs.columns)
    return marked.where(~is_marked).select(docs.columns).unionByName(
        chosen.where("_rows is null").select(docs.columns)).unionByName(once)


def near_copies(spark: SparkSession, table_root: str) -> DataFrame:
    """Number of distinct word 5-grams of each document and the group of similar documents it is in."""
    return similar_groups(spark.read.parquet(f"{table_root}/documents.parquet"))
