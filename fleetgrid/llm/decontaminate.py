"""Benchmark decontamination: finds passages of test items in training texts.

The distinct word windows of all items form a hash set that is broadcast; the hash of every window
of every document is looked up in it. Hits are then verified by comparing the
words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.tables import fold_case, total_bytes
from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

WINDOW = 10
# Words are runs of digits, letters and non-ASCII characters; these lie between.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A window is at most as long as its item, and an item of n words has fewer than
# n windows, so the set takes at most WINDOW times the bytes of the items.
BROADCAST_ITEM_BYTES = 16 << 20


def words(text: Column) -> Column:
    return F.array_remove(F.split(fold_case(F.coalesce(text, F.lit(""))), GAP), "")


def _window_hashes(length: int) -> Column:
    """Hash of every run of ``length`` words of the column ``words``, in order.

    Runs of 2, 4, 8, ... words are hashed from two halves, and the length is put
    together from them, so the cost grows with its logarithm.
    """
    def ahead(hashes: Column, by: int) -> Column:
        return F.slice(hashes, by + 1, F.size("words"))

    def joined(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    power, size = F.transform("words", lambda w: F.xxhash64(w)), 1
    whole, done = None, 0
    while True:
        if length & size:
            whole = power if whole is None else joined(whole, ahead(power, done))
            done += size
        if done == length:
            return F.slice(whole, 1, F.greatest(F.size("words") - (length - 1), F.lit(0)))
        power, size = joined(power, ahead(power, size)), size * 2


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of the items: ``(length, gram, item_ids)``. An item of
    fewer words than a window is one window; one without words has none."""
    split = items.select(F.col(id_col).cast("string").alias("item_id"),
                         words(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                        lambda i: F.array_join(F.slice("words", i, length), " "))
    return (split.select("item_id", length.alias("length"), F.explode(grams).alias("gram"))
            .groupBy("length", "gram").agg(F.collect_set("item_id").alias("item_ids")))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """Which words of each document lie in a window that a test item contains.

    One row per document: ``doc_id, n_words, n_hit, n_items, item_ids`` (sorted
    as strings), ``spans`` (start word from 0 and length of each hit window).
    Null and empty texts have no words and no hits, as has every document when
    ``items`` is empty. Repeated rows are one document; of different texts under one
    id, the hits of all count. Further columns are ignored.
    """
    grams = item_windows(items, item_id_col, item_text_col, window)
    lengths = [r[0] for r in grams.select("length").distinct().collect()]
    small = total_bytes(items, item_text_col) <= BROADCAST_ITEM_BYTES
    split = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    found = None
    for length in sorted({window, *lengths}, reverse=True):
        known = (grams.filter(F.col("length") == length).select(F.split("gram", " ").alias("words"), "gram", "item_ids")
                 .select(F.get(_window_hashes(length), F.lit(0)).alias("col"), "gram", "item_ids"))
        # The word list ends here, so that it isn't copied with every window.
        scan = split.select("doc_id", F.size("words").alias("n_words"), _window_hashes(length).alias("hashes"))
        scan = (scan.select("doc_id", "n_words", F.posexplode_outer("hashes"))
                .join(F.broadcast(known) if small else known, "col", "left")
                # The first window of a document stands for it when nothing matches.
                .filter("gram is not null or coalesce(pos, 0) = 0")
                .select("doc_id", "n_words", F.expr(
                    f"if(gram is null, null, struct(pos as start, {length} as length, gram, item_ids))").alias("hit")))
        found = scan if found is None else found.unionByName(scan)
    found = found.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"),
                                        F.array_sort(F.collect_list("hit")).alias("hits"))

    found = write_table(found, new_scratch_path(docs.sparkSession, "window-hits"))
    hit = found.filter(F.size("hits") > 0).select("doc_id", "hits")
    same = F.filter("hits", lambda h: F.array_join(F.slice("words", h.start + 1, h.length), " ") == h.gram)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    verified = (texts.join(hit, "doc_id").select("doc_id", "hits", words(F.col("text")).alias("words"))
                .select("doc_id", same.alias("hits"))
                .groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("hits")))).alias("hits")))
    # Hits in order: each adds the words beyond the furthest end so far.
    covered = F.expr("""aggregate(hits, struct(0 as reach, 0L as total),
        (a, s) -> struct(greatest(a.reach, s.start + s.length) as reach,
                         a.total + greatest(0, s.start + s.length - greatest(a.reach, s.start)) as total),
        a -> a.total)""")
    verified = verified.select("doc_id", covered.alias("n_hit"),
                               F.array_sort(F.array_distinct(F.flatten("hits.item_ids"))).alias("item_ids"),
                               F.transform("hits", lambda h: F.struct(h.start.alias("start"), h.length.alias("length")))
                               .alias("spans"))
    return found.select("doc_id", "n_words").join(verified, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size(F.coalesce("item_ids", F.array())), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "spans")


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain a window of a test item."""
    hit = (find_contamination(docs, items, id_col, text_col, **options)
           .filter("n_hit > 0").select(F.col("doc_id").alias(id_col)))
    return docs.join(hit, id_col, "left_anti").select(*docs.columns)


def remove_spans(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the hit words cut out of their texts, each together with the
    marks and spaces before it; texts without hits are unchanged."""
    hit = (find_contamination(docs, items, id_col, text_col, **options)
           .filter("n_hit > 0").select(F.col("doc_id").alias(id_col), F.col("spans").alias("_spans")))
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(rf"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
                                                         rf"(?:[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|\z)"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (s.start <= i) & (i < s.start + s.length)))
    cut = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    return docs.join(hit, id_col, "left").withColumn(text_col, cut).select(*docs.columns)
