"""Drop lines that repeat an earlier line of the corpus exactly or but for one word.

A line's deletion neighbourhood is the line without one of its words, for each
word, and the line as it is with a gap at each place. Lines within one changed,
missing or added word share such a variant, so a join on hashed variants finds
them without comparing pairs: the earliest line of each variant stands for the
rest. Two such lines also agree on the words before or after their middle,
which is tried first, so only lines that can have a partner emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.corpus import documents, stored

#: Shorter lines go only if they repeat exactly: one other word makes a different line of them.
LEAST_WORDS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that is not blank: its text, hash, words and place (doc_id, text_id, line)."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"),
                        F.posexplode(F.split("text", "\n", -1)).alias("line", "own"))
            .where(F.ltrim("own", F.lit(" \t\r\f\v")) != "")
            .withColumn("words", F.length("own") - F.length(F.replace("own", F.lit(" "), F.lit(""))) + 1)
            .select("own", "words", F.xxhash64("own").alias("line_id"), F.struct("doc_id", "text_id", "line").alias("place")))


def _halves(own: str, words: str) -> Column:
    """Hashes of the words before and after the middle; of both middles that a word more or less would give."""
    def sides(length: Column) -> list[Column]:
        return [F.xxhash64(F.lit(side), length, F.call_function("substring_index", F.col(own), F.lit(" "), length * side))
                for side in (1, -1)]
    middle = F.floor(F.col(words) / 2).cast("int")
    other = F.floor((F.col(words) - 1) / 2).cast("int")
    return F.when(middle == other, F.array(*sides(middle))).otherwise(F.array(*sides(middle), *sides(other)))


def _variants(lines: DataFrame) -> DataFrame:
    """(key, at, line_id, place): the hashed neighbourhood of each of ``lines`` (line_id, place, own).

    Hashes of the words before a place count from the line's start and those
    behind it from its end, so each is a running XOR and long lines cost no
    more per word than short ones.
    """
    # Counted before the words are dealt out, or each word would split its whole line again.
    words = (lines.select("line_id", "place", "own", F.size(F.split("own", " ", -1)).alias("words"))
             .select("line_id", "place", "words", F.posexplode(F.split("own", " ", -1)).alias("at", "word")))
    words = words.select("line_id", "place", "at", "words",
                         F.xxhash64("word", "at").alias("head"),
                         F.xxhash64("word", F.col("words") - F.col("at")).alias("tail"))
    line = Window.partitionBy("line_id")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = words.select("line_id", "place", "at", "words", "head", "tail", F.bit_xor("head").over(so_far).alias("heads"),
                         F.bit_xor("tail").over(line).bitwiseXOR(F.bit_xor("tail").over(so_far)).alias("tails"))
    before = F.col("heads").bitwiseXOR(F.col("head"))
    without = F.struct("at", before.alias("before"), F.col("tails").alias("behind"))
    gap = F.struct("at", before.alias("before"), F.col("tails").bitwiseXOR(F.col("tail")).alias("behind"))
    end = F.struct((F.col("at") + 1).alias("at"), F.col("heads").alias("before"), F.lit(0).cast("long").alias("behind"))
    own = F.when(F.col("at") + 1 == F.col("words"), F.array(without, gap, end)).otherwise(F.array(without, gap))
    return (words.select("line_id", "place", F.explode(own).alias("variant"))
            .select(F.xxhash64("variant").alias("key"), F.col("variant.at").alias("at"), "line_id", "place"))


def _but_for_one_word(own: Column, other: Column, at: Column) -> Column:
    """True where two lines' words agree but for one at ``at``; lines of any lengths may be asked about, as hashes can coincide."""
    behind = F.greatest(F.size(own), F.size(other), at + 1) - at - 1

    def rest(words: Column) -> Column:
        return F.slice(words, F.greatest(F.size(words) - behind + 1, F.lit(1)), behind)
    return ((F.abs(F.size(own) - F.size(other)) <= 1) & (rest(own) == rest(other))
            & (F.slice(own, F.lit(1), at) == F.slice(other, F.lit(1), at)))


def _with_partner(lines: DataFrame) -> DataFrame:
    """line_id of the lines that agree with another one up to, or from, the middle."""
    halves = lines.select("line_id", F.explode("halves").alias("half"))
    met = halves.groupBy("half").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high")
    return halves.join(met, "half", "left_semi").select("line_id").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per line to drop: doc_id, text_id, line (from 0), the earlier doc_id and line it repeats, and ``edited``.

    Lines are in order of doc_id, NULL first, then of the text's hash and the
    line's number. A line goes if any earlier line equals it or, where both
    have eight words or more, differs in one word, whether that one stays or
    not. Blank lines stay, as do NULL and empty texts; rows repeated with id
    and text count as one.
    """
    halves = F.when(F.col("words") >= LEAST_WORDS, _halves("own", "words"))
    places = stored(_lines(docs).select("line_id", "place", halves.alias("halves")), "lines")
    lines = stored(places.groupBy("line_id").agg(F.min("place").alias("place"), F.first("halves").alias("halves"),
                                                 F.count("*").alias("rows")), "lines")
    long = lines.where("halves IS NOT NULL")
    partners = _with_partner(long).join(long.select("line_id", "place"), "line_id")
    texts = stored(_lines(docs).where(F.col("words") >= LEAST_WORDS).select("line_id", "place", "own")
                   .join(partners, ["line_id", "place"]).distinct(), "lines")

    variants = _variants(texts)
    first = variants.groupBy("key").agg(F.min(F.struct("place", "line_id")).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    near = (variants.join(first, "key").where(F.col("first.place") < F.col("place"))
            .groupBy("line_id").agg(F.min(F.struct("first", "at")).alias("near"))
            .select("line_id", F.col("near.first.place").alias("earlier"), F.col("near.first.line_id").alias("earlier_id"), "near.at"))
    near = (near.join(texts.select("line_id", "own"), "line_id")
            .join(texts.select(F.col("line_id").alias("earlier_id"), F.col("own").alias("other")), "earlier_id")
            .where(_but_for_one_word(F.split("own", " ", -1), F.split("other", " ", -1), F.col("at"))).select("line_id", "earlier"))

    kept = (lines.select("line_id", "rows", F.col("place").alias("first")).join(near, "line_id", "left")
            .where(F.col("earlier").isNotNull() | (F.col("rows") > 1)).drop("rows"))
    return (places.select("line_id", "place").join(kept, "line_id")
            .where(F.col("earlier").isNotNull() | (F.col("place") != F.col("first")))
            .withColumn("from", F.when(F.col("place") != F.col("first"), F.col("first")).otherwise(F.col("earlier")))
            .select("place.doc_id", "place.text_id", "place.line", F.col("from.doc_id").alias("earlier_doc_id"),
                    F.col("from.line").alias("earlier_line"), (F.col("place") == F.col("first")).alias("edited")))


def without_repeated_lines(docs: DataFrame, least_left: float = 0.0) -> DataFrame:
    """``docs`` with all their columns, without the lines that repeat earlier ones.

    Documents of which no line is left are dropped, and those of which less than
    ``least_left`` of the text is left: the stray lines of a near copy are no
    document. Texts that lose no line stay, as do those without text before.
    """
    dropped = (repeated_lines(docs).groupBy(F.xxhash64("doc_id", "text_id").alias("_id"))
               .agg(F.collect_set("line").alias("_dropped")))
    lines = F.split("text", "\n", -1)
    gone = dropped["_dropped"]  # taken from its own table: the documents may have a column of the same name
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n"))
    joined = docs.join(dropped, F.xxhash64(docs["doc_id"].cast("long"), F.xxhash64(docs["text"])) == dropped["_id"], "left")
    enough = F.length(text) >= F.length("text") * least_left
    return joined.where(gone.isNull() | ((F.size(gone) < F.size(lines)) & enough)).select(
        *(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the corpus that repeat an earlier line exactly or but for one word."""
    return repeated_lines(documents(spark, folder)).drop("text_id")
