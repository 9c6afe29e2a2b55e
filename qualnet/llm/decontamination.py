"""Benchmark decontamination: passages of test items inside training documents.

Test items are cut into windows of ten words. The hashes of the distinct
windows form a set, kept as bits, that every task holds. Every position of
every document looks up the hash of the words that start there; what the set
may contain is joined with the windows and verified on the words. All of it is
Spark expressions: the scan, the windows and the lookup run in one stage of
generated code, and only possible hits are shuffled, with their few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualnet.session import ensure_checkpoint_dir

WINDOW = 10
#: Bits of the hash set for each distinct window: one in so many other positions passes by chance.
BITS_PER_WINDOW = 64
#: Most bits of the set, 128 MB. Beyond 16 million windows more positions pass by chance; the join sorts them out.
MAX_BITS = 1 << 30
#: Bits that one row of the set holds.
ROW_BITS = 1 << 15

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but digits, lower-case letters and characters beyond ASCII.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: str) -> Column:
    """Words of a text with A-Z lower-cased; NULL has none."""
    words = F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), _SEPARATORS)
    return F.array_remove(words, "")


def _hash_at(words: str, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows: words, length, hash and the items that have them."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), normalised_words("text").alias("words"))
             .filter("size(words) > 0 AND item_id IS NOT NULL"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (items.select("item_id", length.alias("length"), F.explode(
                F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")))


def _bit_of(hash_: str, n_bits: int) -> tuple[Column, Column, Column]:
    """Where the set keeps a hash: its row, the number in that row and the bit of that number."""
    slot = F.col(hash_).bitwiseAND(F.lit(n_bits - 1))
    return (F.shiftright(slot, 15).cast("int"), F.shiftright(slot, 6).bitwiseAND(F.lit(511)).cast("int"),
            slot.bitwiseAND(F.lit(63)).cast("int"))


def _hash_set(tests: DataFrame, n_bits: int) -> DataFrame:
    """The set of hashes: row and its numbers of 64 bits each."""
    row, number, bit = _bit_of("hash", n_bits)
    power = F.element_at(F.array(*[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)]), bit + 1)
    numbers = tests.groupBy(row.alias("row"), number.alias("number")).agg(F.bit_or(power).alias("bits"))
    filled = numbers.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("found"))
    return filled.select("row", F.transform(F.sequence(F.lit(0), F.lit(511)),
                                            lambda k: F.coalesce(F.try_element_at("found", k), F.lit(0))).alias("numbers"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a test window: doc_id, text_hash, at (word position from 0), length, items."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows = _windows(benchmark).checkpoint()
    sizes = {row.length: row.n for row in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths = sorted(sizes) or [WINDOW]
    hash_of_window = F.coalesce(*[F.when(F.col("length") == n, _hash_at("window", F.lit(0), n)) for n in lengths])
    tests = windows.withColumn("hash", hash_of_window)
    n_bits = min(MAX_BITS, max(ROW_BITS, 1 << (BITS_PER_WINDOW * sum(sizes.values())).bit_length()))
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        normalised_words("text").alias("words"))
    # The outer form keeps Spark from splitting the texts twice, for a filter on empty ones.
    places = words.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("at", "_word"))
    if len(lengths) == 1:
        places = places.select("*", F.lit(lengths[0]).alias("length"), _hash_at("words", F.col("at"), lengths[0]).alias("hash"))
    else:
        places = places.select("*", F.inline(F.array(*[
            F.struct(F.lit(n).alias("length"), _hash_at("words", F.col("at"), n).alias("hash")) for n in lengths])))
    row, number, bit = _bit_of("hash", n_bits)
    possible = (places.filter(F.col("at") <= F.size("words") - F.col("length")).withColumn("row", row)
                .join(F.broadcast(_hash_set(tests, n_bits)), "row")
                .filter(F.getbit(F.get("numbers", number), bit) == 1)
                .select("doc_id", "text_hash", "at", "length", "hash",
                        F.slice("words", F.col("at") + 1, F.col("length")).alias("here")))
    return (possible.join(tests.select("hash", "window", "items"), "hash").filter(F.col("here") == F.col("window"))
            .select("doc_id", "text_hash", "at", "length", "items"))


def _same_text(found: DataFrame, docs: DataFrame, text_hash: Column) -> Column:
    """Whether a row of ``found`` speaks of a row of ``docs``; a missing doc_id equals another."""
    return (found["text_hash"] == text_hash) & found["doc_id"].eqNullSafe(docs["doc_id"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report each document's overlap with the benchmark.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns one row for each row of docs: doc_id, n_words,
    n_hit (words inside any occurrence of a test window), n_items (items with
    such windows), items_sha256 (digest of their ids, sorted as strings and
    joined by commas; of the empty string if there are none) and contaminated.

    Items of fewer than ten words are one window; items without words, a NULL
    text or a NULL item_id match nothing. NULL and empty documents have no
    words. Rows without a doc_id, or with the same one, are each judged by their
    own text. An empty benchmark hits nothing, and empty docs give an empty result.
    """
    cover = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "length"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen.end, x["at"] + x["length"]).alias("end"),
            (seen.n + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(seen.end, x["at"]))).alias("n")))
    hits = (benchmark_hits(docs, benchmark).groupBy("doc_id", "text_hash")
            .agg(cover["n"].cast("long").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.size(normalised_words("text")).cast("long").alias("n_words"))
    return (sizes.join(hits, _same_text(hits, sizes, sizes["text_hash"]), "left")
            .select(sizes["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"))
            .withColumn("n_items", F.greatest("n_items", F.lit(0)))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that contain a test window; the others keep all their columns."""
    found = benchmark_hits(docs, benchmark).select("doc_id", "text_hash").distinct()
    return docs.join(found, _same_text(found, docs, F.xxhash64(docs["text"])), "left_anti")
