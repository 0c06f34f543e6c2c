"""Benchmark passages in training text, found through a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import TEXT_KEYS, ascii_lower, broadcast_if_small, plain, settled, stored, text_keys

#: What stands between words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, in their own case; an empty array if there are none."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def benchmark_passages(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The items' word sequences, each once with the items that have it.

    Items without words are left out. Returns ``passage, terms, item_ids``, settled.
    """
    passages = (items.select(F.col(id_col).cast("string").alias("item"),
                             words(ascii_lower(plain(text_col))).alias("terms"))
                .filter(F.size("terms") > 0)
                .groupBy("terms").agg(F.collect_set("item").alias("item_ids")))
    return settled(passages.select(F.monotonically_increasing_id().alias("passage"), "terms", "item_ids"))


def build_postings(docs: DataFrame, passages: DataFrame, text_col: str = "text") -> DataFrame:
    """The positional index: where each term of the passages stands in each text.

    Terms that no passage has can't take part in a match and aren't stored. The
    index knows terms in lower case of every alphabet, so it may offer a place
    too many, never one too few. Returns ``term, text_key1, text_key2, at``, stored.
    """
    terms = broadcast_if_small(settled(passages.select(F.explode("terms").alias("term"))
                                       .select(F.lower("term").alias("term")).distinct()))
    placed = docs.select(*text_keys(text_col), F.posexplode(words(F.lower(plain(text_col)))).alias("at", "term"))
    return stored(placed.join(terms, "term", "left_semi"), "postings")


def rarest_pairs(postings: DataFrame, passages: DataFrame, length: int) -> DataFrame:
    """For each run of ``length`` words of a passage, its two rarest terms in the index.

    Neighbouring runs mostly share them, so a passage has fewer pairs than runs.
    Runs with a term that isn't in the index can't match and have no pair.
    Returns ``passage, first, second``, structs of ``n, offset, term``.
    """
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = (passages.select("passage", F.posexplode("terms").alias("offset", "term"))
              .withColumn("term", F.lower("term")).join(counts, "term", "left")
              .groupBy("passage").agg(F.array_sort(F.collect_list(
                  F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("ranked")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("ranked") - length + 1, F.lit(1)))
    runs = F.transform(starts, lambda at: F.array_sort(F.transform(
        F.slice("ranked", at, F.lit(length)), lambda x: F.struct(x["n"], x["offset"], x["term"]))))
    return (ranked.select("passage", F.explode(runs).alias("run")).filter(F.col("run")[0]["n"] > 0)
            .select("passage", F.col("run")[0].alias("first"), F.get("run", F.lit(1)).alias("second")).distinct())


def candidate_places(postings: DataFrame, passages: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """Where a passage may stand, whole or in part: ``passage, text_key1, text_key2, start``.

    The list of a run's rarest term, shifted by the term's offset, gives the
    places to start from. It is intersected with the shifted list of the
    next rarest. With ``slop`` that term may be so many words off its place.
    ``start`` is where the passage's first word would stand, so it can be negative.
    """
    pairs = settled(rarest_pairs(postings, passages, length))
    start = (F.col("at") - F.col("first.offset")).alias("start")
    places = (postings.join(broadcast_if_small(pairs), F.col("term") == F.col("first.term"))
              .select("passage", *TEXT_KEYS, start, "second.term", "second.offset").distinct())
    seconds = pairs.select("second.term").distinct()
    # Positions at most ``slop`` apart lie in the same cell or in neighbouring ones.
    width = 2 * slop + 1
    cell = F.floor((F.col("start") + F.col("offset")) / width)
    cells = F.array(cell) if slop == 0 else F.array(cell - 1, cell, cell + 1)
    nexts = (postings.join(broadcast_if_small(settled(seconds)), "term", "left_semi")
             .withColumn("cell", F.floor(F.col("at") / width)))
    met = (places.withColumn("cell", F.explode(cells)).join(nexts, ["term", *TEXT_KEYS, "cell"])
           .filter(F.abs(F.col("start") + F.col("offset") - F.col("at")) <= slop))
    columns = ["passage", *TEXT_KEYS, "start"]
    return met.select(columns).unionByName(places.filter("term IS NULL").select(columns)).distinct()


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", length: int = 10, slop: int = 0) -> DataFrame:
    """Add to each document which benchmark passages it contains.

    A match is a run of ``length`` consecutive words of an item, or all words of
    a shorter item. With ``slop`` 0 it must stand in the document as it is.
    Otherwise it is a proximity match: all words of the run stand, in any order,
    within ``slop`` words of it. The index offers places; the text decides.

    Returns the input with ``n_words``, ``n_hit`` (words inside any match),
    ``item_ids`` (matched items as strings, sorted; items with a null id count
    for hits but aren't named) and ``contaminated``; these replace input
    columns of the same names. A null text has no words.
    """
    passages = benchmark_passages(items, item_id_col, item_text_col)
    postings = build_postings(docs, passages, text_col)
    places = (candidate_places(postings, passages, length, slop).join(broadcast_if_small(passages, 50_000), "passage")
              .groupBy(*TEXT_KEYS).agg(F.collect_list(F.struct("start", "terms", "item_ids")).alias("places")))

    def runs(place: Column) -> Column:
        """The matching runs of a place: where each begins and ends, and its items."""
        n = F.least(F.size(place["terms"]), F.lit(length))

        def run(offset: Column) -> Column:
            first = F.greatest(place["start"] + offset - slop, F.lit(0))
            end = F.least(place["start"] + offset + n + slop, F.col("n_words"))
            wanted = F.slice(place["terms"], offset + 1, n)
            found = F.slice("doc_words", first + 1, F.greatest(end - first, F.lit(0)))
            same = found == wanted if slop == 0 else F.size(F.array_except(wanted, found)) == 0
            return F.when(same, F.struct(first.alias("first"), end.alias("end"), place["item_ids"].alias("item_ids")))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(place["terms"]) - n), run), lambda r: r.isNotNull())

    own = ["n_words", "n_hit", "item_ids", "contaminated"]
    text = plain(f"d.`{text_col}`")
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), *text_keys(text_col))
            .join(places, TEXT_KEYS, "left")
            .withColumn("doc_words", words(F.when(F.col("places").isNull(), text).otherwise(ascii_lower(text))))
            .withColumn("n_words", F.size("doc_words"))
            .select("d", "n_words", F.coalesce(F.flatten(F.transform("places", runs)), F.array()).alias("runs"))
            .select(*[F.col(f"d.`{c}`") for c in docs.columns if c not in own],
                    F.col("n_words").cast("long").alias("n_words"),
                    F.size(F.array_distinct(F.flatten(F.transform(
                        "runs", lambda r: F.sequence(r["first"], r["end"] - 1))))).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform(
                        "runs", lambda r: r["item_ids"])))).alias("item_ids"),
                    (F.size("runs") > 0).alias("contaminated")))
