"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, over and over. Single
words are counted from the first scan on. A longer phrase is counted from the
scan after both its shorter parts (all words but the last, all but the first)
have reached the least count, and for one full cycle, so its count is exact.
Phrases of all lengths are thus counted side by side, and most rare ones never.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalog_analytics.session import scratch_dir

#: Parts of the corpus that are scanned one after the other. More find long phrases sooner, and carry sums on more often.
SHARDS = 2
#: Entries of the table that tells tasks from which scan on a phrase had the least count.
SLOT_BITS = 24
#: Words that a task counts before it passes on its sums.
_WORDS_AT_ONCE = 1 << 20
_NEVER = 255
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Characters that end a piece of text become a byte that no text has.
_BREAK = b"\xff"
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)


def _sums(lang: pa.Array, phrase: pa.Array, words: int, slot: np.ndarray, since: np.ndarray, n: np.ndarray) -> pa.Table:
    """How often phrases of equal length occur, and from which scan on each is counted."""
    columns = [lang, phrase, np.full(len(n), words, np.int8), slot.astype(np.int32), since.astype(np.int16), n.astype(np.int64)]
    return pa.table(columns, ["lang", "phrase", "words", "slot", "since", "n"])


def _packed(sums: pa.Table) -> bytes:
    """Sums as one compressed value: phrases of one part are alike, and as rows they would take several times the room."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sums.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(sums)
    return sink.getvalue().to_pybytes()


def _unpacked(sums: bytes) -> pa.Table:
    return pa.ipc.open_stream(sums).read_all()


def _words(text: bytes) -> list[bytes]:
    """Lower-case (A-Z) words between spaces and tabs, and a break for each character that ends a piece."""
    return [word for word in text.lower().translate(_BREAKS).replace(_BREAK, b" \xff ").replace(b"\t", b" ").split(b" ") if word]


class _Scan:
    """Counts of one task's phrases in one scan; ``reached`` has the scan in which each slot got the least count."""

    def __init__(self, reached: np.ndarray, scan: int, shards: int, longest: int, part_bits: int):
        self.reached, self.scan, self.shards, self.longest, self.part_bits = reached, scan, shards, longest, part_bits
        self._forget()

    def _forget(self) -> None:
        numbers = count(1)
        # Every language has its own words; a break is number 0 in all.
        self.numbers = defaultdict(lambda: defaultdict(numbers.__next__, {_BREAK: 0}))
        self.texts: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        words = _words(text)
        known = self.numbers[lang]
        self.texts += [np.fromiter(map(known.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)]
        self.size += len(words)

    def counts(self) -> Iterator[pa.RecordBatch]:
        """The sums so far by part, the leading bits of a phrase's slot; they are then forgotten."""
        text = np.concatenate(self.texts)
        known = sorted((number, lang, word) for lang, words in self.numbers.items() for word, number in words.items() if number)
        words = pa.array([b"", *(word for _, _, word in known)], pa.binary())
        langs = pa.array(["", *(lang for _, lang, _ in known)])
        hashes = np.array([0, *(xxh64_intdigest(lang.encode() + b" " + word) for _, lang, word in known)], np.uint64)
        self._forget()

        found = []
        if self.scan < self.shards:
            # All words of a language together count as a phrase without words.
            each = pa.table({"lang": langs, "n": np.bincount(text, minlength=len(words))}).slice(1)
            for lang, n in zip(*each.group_by("lang").aggregate([("n", "sum")]).columns, strict=True):
                found.append(_sums(pa.array([lang.as_py()]), pa.array([""]), 0, np.zeros(1), np.zeros(1), np.array([n.as_py()])))
        starts, mixed = np.flatnonzero(text), hashes[text]
        since = np.zeros(len(text), np.int64)
        for length in range(1, self.longest + 1):
            if length > 1:
                # A phrase starts where one shorter by a word does, and the next one too.
                starting = np.zeros(len(text), bool)
                starting[starts] = True
                starts = starts[starting[starts + 1]]
                since[starts] = 1 + np.maximum(scans[starts], scans[starts + 1])
                longer = mixed[starts] * _MIX + hashes[text[starts + length - 1]]
                mixed[starts] = longer ^ (longer >> np.uint64(29))
            slots = (mixed * _MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            scans = self.reached[slots].astype(np.int64)
            now = starts[(since[starts] <= self.scan) & (self.scan < since[starts] + self.shards)]
            codes = text[now]
            for place in range(1, length):
                codes = np.unique(codes, return_inverse=True)[1] * len(words) + text[now + place]
            _, first, n = np.unique(codes, return_index=True, return_counts=True)
            at = now[first]
            phrase = pc.binary_join_element_wise(*(words.take(text[at + place]) for place in range(length)), b" ").cast(pa.string())
            found.append(_sums(langs.take(text[at]), phrase, length, slots[at], since[at], n))
        sums = pa.concat_tables(found).combine_chunks()
        part = sums["slot"].to_numpy() >> (SLOT_BITS - self.part_bits)
        order = np.argsort(part, kind="stable")
        sums, part = sums.take(order), part[order]
        for some in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            if len(some):
                yield pa.RecordBatch.from_pydict({"part": part[some[:1]], "sums": [_packed(sums.slice(some[0], len(some)))]})


def _scan_shard(shard: DataFrame, reached: np.ndarray, scan: int, shards: int, longest: int, part_bits: int) -> DataFrame:
    """Packed sums of the phrases that this scan counts, from each task by part."""
    table = zlib.compress(reached.tobytes(), level=1)  # mostly one value

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Scan(np.frombuffer(zlib.decompress(table), np.uint8), scan, shards, longest, part_bits)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
                found.add(lang, text.as_py())
                if found.size >= _WORDS_AT_ONCE:
                    yield from found.counts()
        yield from found.counts()

    return shard.select("lang", "text").mapInArrow(counted, "part int, sums binary")


def _merge(sums: DataFrame, scan: int, shards: int, longest: int, least: int, part_bits: int) -> DataFrame:
    """The sums of each part over all tasks and earlier scans.

    ``live`` has those that are still counted, ``done`` the frequent ones of a
    full cycle, and ``reached`` a bit for each slot of the part with a phrase
    that has the least count and may be part of a longer one.
    """

    def merge(rows: pa.Table) -> pa.Table:
        total = pa.concat_tables([_unpacked(packed.as_py()) for packed in rows["sums"]]).group_by(["lang", "phrase"])
        total = total.aggregate([("words", "min"), ("slot", "min"), ("since", "min"), ("n", "sum")])
        total = total.rename_columns(["lang", "phrase", "words", "slot", "since", "n"])
        frequent = pc.greater_equal(total["n"], least)
        complete = pc.equal(total["since"], scan + 1 - shards)
        inner = total.filter(pc.and_(frequent, pc.less(total["words"], longest)))["slot"].to_numpy()
        reached = np.zeros(1 << (SLOT_BITS - part_bits), bool)
        reached[inner & (len(reached) - 1)] = True
        return pa.table(
            {
                "part": rows["part"][:1],
                "live": [_packed(total.filter(pc.invert(complete)))],
                "done": [_packed(total.filter(pc.and_(frequent, complete)))],
                "reached": [zlib.compress(np.packbits(reached).tobytes())],
            }
        )

    return sums.groupBy("part").applyInArrow(merge, "part int, live binary, done binary, reached binary")


def _mark_reached(merged: DataFrame, reached: np.ndarray, scan: int) -> bool:
    """Note which slots have the least count by now; true if some did not before. A bit per slot comes to the driver."""
    new = False
    for row in merged.select("part", "reached").collect():
        bits = np.unpackbits(np.frombuffer(zlib.decompress(row["reached"]), np.uint8))
        slots = row["part"] * len(bits) + np.flatnonzero(bits)
        slots = slots[reached[slots] == _NEVER]
        reached[slots] = scan
        new |= bool(len(slots))
    return new


def _unpacked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("done"):
            yield from _unpacked(packed.as_py()).select(["lang", "phrase", "words", "n"]).to_batches()


def phrase_counts(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    shards: int = SHARDS,
    language_column: str = "lang",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Returns two tables: ``lang``, ``phrase``, ``words`` and ``n``; and ``lang``
    with ``n``, all its words, rare ones included, if there are ``least``.

    Tasks learn what to count from a table with one entry per slot of a phrase's
    hash. Phrases that share a slot may be counted too early or in vain, which
    costs time and changes no count.
    """
    if shards < 1 or longest * shards >= _NEVER:
        raise ValueError("there must be a shard, and fewer than 255 scans")
    spark = docs.sparkSession
    path = scratch_dir(spark, "phrases")
    # Each part of the phrases is summed by one task.
    part_bits = min(SLOT_BITS - 3, max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()))
    dealt = docs.select(
        F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    dealt.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards))).write.partitionBy("shard").parquet(f"{path}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{path}/texts")
    reached = np.full(1 << SLOT_BITS, _NEVER, np.uint8)
    live, last, scan = None, -1, 0
    while scan < max(shards, last + shards + 1):
        sums = _scan_shard(texts.filter(F.col("shard") == scan % shards), reached, scan, shards, longest, part_bits)
        if live is not None:
            sums = sums.unionByName(live)
        _merge(sums, scan, shards, longest, least, part_bits).write.parquet(f"{path}/sums/scan={scan}")
        merged = spark.read.schema("part int, live binary, done binary, reached binary").parquet(f"{path}/sums/scan={scan}")
        if _mark_reached(merged, reached, scan):
            last = scan
        live = merged.select("part", F.col("live").alias("sums"))
        scan += 1
    done = spark.read.schema("done binary, scan int").parquet(f"{path}/sums").select("done")
    counts = done.mapInArrow(_unpacked_rows, "lang string, phrase string, words byte, n long")
    return counts.filter("words > 0"), counts.filter("words = 0").select("lang", "n")


def score_collocations(counts: DataFrame, within_percent: int = 50) -> DataFrame:
    """Phrases of two or more words with the score of their weakest cut.

    ``counts`` is the first table of ``phrase_counts``. A cut after the first k
    words gives the counts ``l`` and ``r`` of the parts, and a score of a
    million times ``a * a / (l * r)``, rounded down, where ``a`` is the
    phrase's own count. The lowest score counts, ties to the smallest k.
    Phrases inside a longer one with ``within_percent`` of their count are left out.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``.
    """
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "*",
        F.concat_ws(" ", F.slice(words, F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.col("words") - F.col("k"))).alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(CAST(1000000 AS DECIMAL(7, 0)) * a * a) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(weakest)

    # A phrase well inside a much longer one is also inside the phrases between them.
    inner = F.array(F.slice(words, F.lit(1), F.col("words") - 1), F.slice(words, F.lit(2), F.col("words") - 1))
    around = phrases.filter("words > 2").select("lang", F.explode(F.transform(inner, lambda x: F.concat_ws(" ", x))).alias("phrase"), "a")
    covers = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(covers, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < within_percent * F.col("a"))
    )
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_collocations(
    docs: DataFrame,
    most: int = 2000,
    longest: int = 3,
    least: int = 10,
    within_percent: int = 50,
    shards: int = SHARDS,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The ``most`` phrases per language whose words belong together most.

    Words lie between spaces and tabs, compared with A-Z in lower case; a
    phrase never crosses ``.,;:!?`` or a line end. See ``phrase_counts`` and
    ``score_collocations``. Returns ``lang``, ``rank`` (from 1, by score, then
    count, then the phrase's bytes), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``.

    Null texts are empty, a null language is ``und``, and repeated rows count
    each time. An empty table gives an empty result; further columns are ignored.
    """
    counts, sizes = phrase_counts(docs, longest, least, shards, language_column, text_column)
    ranked = score_collocations(counts, within_percent).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # The best of each part, then the best of those: no task sees all phrases of a language.
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
