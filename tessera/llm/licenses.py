"""Licence notices found by diagonal voting, with DataFrame functions alone.

Every pair of neighbouring words in a text is joined by its hash to the places
where licence phrases hold the same pair. A pair at word ``i`` of a text and
word ``j`` of a phrase votes for the diagonal ``i - j``: an exact occurrence
puts all its votes on one diagonal, an edited one on neighbouring diagonals.
These are merged, and the merged span is verified: only pairs that stand in the
phrase's order count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Phrases that name a licence; every exact occurrence counts.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: Fuller notices, found also when a few words differ.
NOTICES = [
    ("notice-apache-2.0", "licensed under the apache license version 2 0"),
    ("notice-bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("notice-cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("notice-gpl-3", "licensed under the gnu general public license version 3"),
    ("notice-mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    # Whole licence texts.
    ("text-isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is
     hereby granted provided that the above copyright notice and this permission notice appear in all copies the
     software is provided as is and the author disclaims all warranties with regard to this software including all
     implied warranties of merchantability and fitness in no event shall the author be liable for any special direct
     indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in
     an action of contract negligence or other tortious action arising out of or in connection with the use or
     performance of this software"""),
    ("text-mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and
     associated documentation files the software to deal in the software without restriction including without
     limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and
     to permit persons to whom the software is furnished to do so subject to the following conditions the above
     copyright notice and this permission notice shall be included in all copies or substantial portions of the software
     the software is provided as is without warranty of any kind express or implied including but not limited to the
     warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or
     copyright holders be liable for any claim damages or other liability whether in an action of contract tort or
     otherwise arising from out of or in connection with the software or the use or other dealings in the software"""),
]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def phrase_positions(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each phrase: a table as small as the two lists."""
    rows = []
    for number, (label, phrase) in enumerate([*phrases, *notices]):
        words = phrase.split()
        if len(words) < 2:
            raise ValueError(f"a phrase has two words or more: {phrase!r}")
        for at in range(len(words) - 1):
            rows.append((number, label, number < len(phrases), at, len(words) - 1, f"{words[at]} {words[at + 1]}"))
    schema = "phrase int, label string, exact boolean, at int, n_pairs int, pair string"
    return spark.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("pair"))


def longest_chain(matches: Column) -> Column:
    """The most of ``matches`` (word, at) that stand in the same order in text and notice."""
    # Of one word's matches, the later come first, so that a chain takes one of them at most.
    ordered = F.transform(F.array_sort(F.transform(matches, lambda m: F.struct(m["word"], -m["at"]))), lambda m: -m["col2"])

    def extend(ends: Column, at: Column) -> Column:
        # Item i of ends is the smallest place at which a chain of i + 1 matches can end.
        shorter = F.size(F.filter(ends, lambda end: end < at))
        return F.concat(F.slice(ends, F.lit(1), shorter), F.array(at), F.slice(ends, shorter + 2, F.size(ends)))

    return F.size(F.aggregate(ordered, F.expr("CAST(array() AS array<int>)"), extend))


def _verified(votes: DataFrame, n_columns: int) -> DataFrame:
    """Add ``chain`` to votes: for exact phrases the word pairs on the diagonal; for notices those
    that stand in order around it, at most ``drift`` diagonals away. Diagonals with too few pairs
    around them for a notice go."""
    # Between whole numbers, so that rounding doesn't move a diagonal out of reach.
    near = (Window.partitionBy("_row", "phrase").orderBy(F.col("diagonal") / (F.col("drift") + 0.5))
            .rangeBetween(-1, 1))
    alone = F.col("exact") | F.col("phrase").isNull()
    likely = votes.withColumn("_likely", ~alone & (F.sum("n_votes").over(near) >= F.col("needed")))
    used = likely.withColumn("_used", F.max("_likely").over(near)).where(alone | F.col("_used"))
    bits = F.array(*(f"covered_{n}" for n in range(n_columns)))
    around = used.withColumn("_around", F.collect_list(F.when(~alone, F.struct("diagonal", bits.alias("bits")))).over(near))
    places = F.sequence(F.lit(0), F.col("n_pairs") - 1)
    matches = F.flatten(F.transform("_around", lambda d: F.transform(
        F.filter(places, lambda at: F.getbit(F.get(d["bits"], (at / 64).cast("int")), at % 64) == 1),
        lambda at: F.struct((d["diagonal"] + at).alias("word"), at.alias("at")))))
    return (around.where(alone | F.col("_likely")).drop("_likely", "_used")
            .withColumn("chain", F.when(alone, F.col("n_votes").cast("int")).otherwise(longest_chain(matches))))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  min_covered: float = 0.75, drift: float = 0.15) -> DataFrame:
    """Per row of ``docs``: word count, exact places of ``phrases``, and labels.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A notice, of any length, is reported when ``min_covered`` of its
    word pairs stand in the text in the notice's order, none of them moved by
    more than ``drift`` of its length. ``score`` is the greatest share of a
    phrase or notice found. A null text has no words; repeated rows each give
    their own result.
    """
    words = F.filter(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), SEPARATORS),
                     lambda w: w != "")
    rows = (docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), words.alias("_words"))
            .select("_row", "_key", F.size("_words").cast("long").alias("n_words"),
                    # The last word has no partner: its null pair keeps a row for every text with words.
                    F.transform("_words", lambda w, i: F.concat(w, F.lit(" "), F.get("_words", i + 1))).alias("_pairs")))
    pairs = rows.select("_row", "_key", "n_words", F.posexplode_outer("_pairs").alias("word", "pair"))

    places = phrase_positions(docs.sparkSession, phrases, notices).withColumnRenamed("pair", "phrase_pair")
    found = (pairs.join(F.broadcast(places), (F.xxhash64("pair") == F.col("pair_hash"))
                        & (F.col("pair") == F.col("phrase_pair")), "left")
             .where("phrase IS NOT NULL OR pair IS NULL"))
    # Places in a notice are kept as bits, 64 to a column.
    n_columns = 1 + max(len(phrase.split()) - 2 for _, phrase in [*phrases, *notices]) // 64
    covered = [F.bit_or(F.when(F.floor(F.col("at") / 64) == n, F.expr("shiftleft(1L, at % 64)")).otherwise(F.lit(0)))
               .alias(f"covered_{n}") for n in range(n_columns)]
    votes = found.groupBy("_row", "_key", "n_words", "phrase", "label", "exact", "n_pairs",
                          (F.col("word") - F.col("at")).alias("diagonal")).agg(F.count("at").alias("n_votes"), *covered)

    votes = votes.withColumns({"drift": F.ceil(F.col("n_pairs") * drift), "needed": F.ceil(F.col("n_pairs") * min_covered)})
    merged = _verified(votes, n_columns).withColumn("share", F.col("chain") / F.col("n_pairs"))

    place = F.col("exact") & (F.col("share") == 1)
    named = place | (~F.col("exact") & (F.col("chain") >= F.col("needed")))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("_row", "_key", "n_words").agg(
        F.count(F.when(place, 1)).alias("n_base"),
        F.min(F.when(place, F.col("diagonal").cast("long"))).alias("first_word"),
        F.max(F.when(place, F.col("diagonal").cast("long"))).alias("last_word"),
        joined(place).alias("base_labels"), joined(named).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("_key", key).drop("_row")


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(read_table(spark, tables, "documents").select("doc_id", "text"))
