"""Document fingerprints by order min-hash, in DataFrame expressions.

Word k-mers are numbered by occurrence, so repeats count. Hashes deal the numbered k-mers into bins; each bin keeps its
two smallest, in text order, and hashes them to one value. Moving text around changes the values as well as rewriting it,
so the share of equal values follows the edit distance and not only the common vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecdc.llm.columns import let, position_span, sorted_grams, words

BINS = 64


def fingerprint(text: Column, *, k: int = 2, bins: int = BINS) -> Column:
    """One int per bin, null where no k-mer fell into it. Null, empty and blank texts have only nulls."""
    def numbered(grams: Column, span: Column) -> Column:
        """Rehash each gram with its occurrence number; the position stays in the low bits."""
        gram = lambda g: g.bitwiseAND(-span)
        first = F.filter(F.sequence(F.lit(0), F.size(grams) - 1),
                         lambda j: F.coalesce(gram(F.get(grams, j)) != gram(F.get(grams, j - 1)), F.lit(True)))
        def run(start: Column, end: Column) -> Column:
            return F.transform(F.slice(grams, start + 1, end - start), lambda g, nth: F.xxhash64(gram(g), nth)
                               .bitwiseAND(-span).bitwiseOR(g.bitwiseAND(span - 1)))
        return let(first, lambda first: F.sort_array(F.flatten(F.transform(
            first, lambda start, i: run(start, F.coalesce(F.get(first, i + 1), F.size(grams)))))))

    def per_bin(hashes: Column, span: Column) -> Column:
        """The hashes are sorted and their top bits name the bin, so a bin's two smallest are neighbours."""
        width = bins.bit_length() - 1
        bin_of = lambda h: F.shiftrightunsigned(h, 64 - width)
        def value(j: Column) -> Column:
            a, b = F.get(hashes, j), F.get(hashes, j + 1)
            b = F.when(bin_of(b) == bin_of(a), b)
            early = F.coalesce(a.bitwiseAND(span - 1) < b.bitwiseAND(span - 1), F.lit(True))
            a, b = a.bitwiseAND(-span), b.bitwiseAND(-span)
            return F.when(early, F.hash(a, b)).otherwise(F.hash(b, a))
        starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda j: F.coalesce(
            bin_of(F.get(hashes, j)) != bin_of(F.get(hashes, j - 1)), F.lit(True)))
        kept = F.map_from_entries(F.transform(starts, lambda j: F.struct(bin_of(F.get(hashes, j)).cast("int"), value(j))))
        return let(kept, lambda kept: F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: F.try_element_at(kept, b)))

    none = F.array_repeat(F.lit(None).cast("int"), bins)
    # The low bits hold positions, so equal texts share them; values hash only the high bits.
    return let(words(text), lambda tokens: F.when(F.size(tokens) == 0, none).otherwise(
        let(F.greatest(position_span(F.size(tokens)), F.lit(1 << 24).cast("long")), lambda span: let(
            sorted_grams(tokens, k, span), lambda grams: let(numbered(grams, span), lambda hashes: per_bin(hashes, span))))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values among the bins filled in either fingerprint; 1 for two empty ones."""
    filled = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p["a"] == p["b"]))
    return F.when(filled == 0, F.lit(1.0)).otherwise(equal / filled)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits per bin, dashes for an empty one."""
    digits = lambda v: F.coalesce(F.lower(F.lpad(F.hex(v.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), F.lit("--------"))
    return F.array_join(F.transform(fingerprint, digits), "")


def with_next(documents: DataFrame, *, id_col: str, text_col: str, groups: int | None = None) -> DataFrame:
    """(id, text, print, next_text, next_print): each document beside the next one in descending id order.

    After the last document comes the first. Null ids come last; rows of one id follow each other by their text's hash.
    Ids are cut into ranges of similar size; each range also gets a copy of the row that follows it, so one shuffle is
    enough and no task sees more than its range.
    """
    spark = documents.sparkSession
    groups = groups or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = F.lit(-2 ** 63).cast("long")
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                            F.coalesce(F.col(id_col).cast("long"), lowest).alias("rank"))
    cuts = sorted(set(rows.select(F.percentile_approx("rank", [i / groups for i in range(1, groups)], 100 * groups))
                      .first()[0] or []))
    # Two levels of cuts keep the search for a row's range short.
    step = max(1, int(len(cuts) ** 0.5))
    nested = F.array(*[F.array(*map(F.lit, cuts[i:i + step])).cast("array<bigint>") for i in range(0, len(cuts), step)]
                     or [F.array().cast("array<bigint>")])
    below = lambda cuts, rank: F.size(F.filter(cuts, lambda cut: cut < rank))
    coarse = F.array(*map(F.lit, cuts[step - 1::step])).cast("array<bigint>")
    part = let(below(coarse, F.col("rank")), lambda i: i * step + F.coalesce(
        F.when(i < F.size(nested), below(F.get(nested, i), F.col("rank"))), F.lit(0)))
    ranged = rows.withColumn("part", part)
    heads = sorted(ranged.groupBy("part").agg(F.max("rank").alias("rank")).collect())  # one row per range
    follows = {head["rank"]: heads[(i + 1) % len(heads)]["part"] for i, head in enumerate(heads)}
    extra = F.get(F.map_values(F.map_filter(F.create_map(*[F.lit(x) for pair in follows.items() for x in pair]),
                                            lambda rank, _: rank == F.col("rank"))), F.lit(0)) if heads else F.lit(None)
    copies = F.when(F.col("rank").isin(list(follows)), F.array(
        F.struct(F.col("part"), F.lit(0).alias("copy")), F.struct(extra.cast("int").alias("part"), F.lit(1).alias("copy")))
    ).otherwise(F.array(F.struct(F.col("part"), F.lit(0).alias("copy"))))
    dealt = (ranged.withColumn("print", fingerprint(F.col("text"))).withColumn("place", F.explode(copies))
             .select("id", "text", "rank", "print", "place.part", "place.copy"))
    order = Window.partitionBy("part").orderBy("copy", F.desc("rank"), F.xxhash64("text"))
    return (dealt.withColumn("next_text", F.lead("text").over(order)).withColumn("next_print", F.lead("print").over(order))
            .where("copy = 0").select("id", "text", "print", "next_text", "next_print"))
