"""Remove passages that other documents already hold, by content-defined chunks of lines.

A chunk is a run of lines just long enough for a passage. A rolling hash runs over the hashes of neighbouring lines, and
in every chunk the place where it is smallest is a boundary. Which place that is depends on the chunk's lines alone, so a
passage has the same boundaries wherever it stands and whatever was put before it. Only chunks whose boundary turns
up at another place, too, are compared as text, and the lines of all but the first of equal chunks are removed. As
chunks start and end at every line, a match reaches line by line from its boundary to both ends of the passage.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.common import staged

# Repeated runs of whole lines are passages from so many words on.
PASSAGE_WORDS = 20
# Scripts without blanks between words: so many bytes of a line count as one word at least.
WORD_BYTES = 12


def _once(expression: Column, name: str) -> Column:
    """Evaluate an expression once per row: later expressions read its value instead of repeating it."""
    return F.explode(F.array(expression)).alias(name)


def _words(line: Column) -> Column:
    """Words of a line, counting blanks, or its length if it has few; an empty line counts as one."""
    size = F.octet_length(line)
    return F.greatest(size - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1, F.floor(size / WORD_BYTES).cast("int"))


def with_chunks(texts: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``texts`` with the ``lines`` of ``text`` and its ``chunks``: first line ``pos``, ``more_lines`` after it, and ``boundary``.

    A boundary is the smallest rolling hash over two neighbouring lines of the chunk, with its place. A chunk of one line
    has that line's hash.
    """
    lines = texts.select("*", _once(F.split("text", "\n", -1), "lines"))
    counted = lines.select("*", _once(F.transform("lines", _words), "words"))
    hashed = counted.select("*", _once(F.transform("lines", lambda line: F.xxhash64(line)), "hashes"))

    def roll(line: Column, i: Column) -> Column:
        return F.struct(F.shiftleft(line, 1).bitwiseXOR(F.get("hashes", i + 1)).alias("hash"), i.alias("pos"))

    rolled = hashed.select("*", _once(F.transform("hashes", roll), "rolling"))

    def more_lines(words: Column, neighbours: Column) -> Column:
        """How many neighbours a line needs to make a passage; null if there are too few."""
        start = F.struct(words.alias("words"), F.lit(0).alias("lines"))

        def take(taken: Column, more: Column) -> Column:
            longer = F.struct((taken["words"] + more).alias("words"), (taken["lines"] + 1).alias("lines"))
            return F.when(taken["words"] >= passage_words, taken).otherwise(longer)

        needed = F.aggregate(neighbours, start, take, lambda taken: F.when(taken["words"] >= passage_words, taken["lines"]))
        return F.when(words >= passage_words, 0).otherwise(needed)

    # One number stands for a chunk's place: as every line has a word, fewer than passage_words lines follow the first.
    def starting(words: Column, i: Column) -> Column:
        return i.cast("long") * passage_words + more_lines(words, F.slice("words", i + 2, F.lit(passage_words - 1)))

    def ending(words: Column, i: Column) -> Column:
        before = F.least(i, F.lit(passage_words - 1))
        more = more_lines(words, F.reverse(F.slice("words", i - before + 1, before)))
        return (i - more).cast("long") * passage_words + more

    places = F.array_compact(F.array_union(F.transform("words", starting), F.transform("words", ending)))

    def chunk(place: Column) -> Column:
        pos, more = F.floor(place / passage_words).cast("int"), (place % passage_words).cast("int")
        alone = F.struct(F.get("hashes", pos).alias("hash"), pos.alias("pos"))
        boundary = F.when(more == 0, alone).otherwise(F.array_min(F.slice("rolling", pos + 1, more)))
        return F.struct(pos.alias("pos"), more.alias("more_lines"), boundary.alias("boundary"))

    placed = rolled.select("*", _once(places, "places"))
    return placed.select(*texts.columns, "lines", _once(F.transform("places", chunk), "chunks"))


def shared_boundaries(texts: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The boundaries that turn up at several places, by document: ``doc_id`` and the sorted line numbers ``shared``."""
    chosen = with_chunks(texts, passage_words).select("doc_id", F.explode(F.array_distinct("chunks.boundary")).alias("boundary"))
    boundaries = staged(chosen.select("doc_id", "boundary.*"), "boundaries")
    repeated = boundaries.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return boundaries.join(repeated, "hash").groupBy("doc_id").agg(F.array_sort(F.collect_set("pos")).alias("shared"))


def repeated_chunks(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every chunk that repeats an earlier one: ``doc_id, pos, more_lines, first_doc``, by document and first line."""
    texts = docs.select("doc_id", "text")
    found = texts.join(shared_boundaries(texts, passage_words), "doc_id")

    # For each line up to the last shared boundary, whether it is one.
    def up_to(pos: Column, i: Column) -> Column:
        gap = pos - F.coalesce(F.get("shared", i - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

    marked = found.select("doc_id", "text", _once(F.flatten(F.transform("shared", up_to)), "is_shared"))
    chunks = F.filter("chunks", lambda chunk: F.get("is_shared", chunk["boundary"]["pos"]))
    compared = with_chunks(marked, passage_words).select("doc_id", "lines", F.explode(chunks).alias("chunk"))
    text = F.array_join(F.slice("lines", F.col("chunk.pos") + 1, F.col("chunk.more_lines") + 1), "\n")
    hashed = compared.select("doc_id", "chunk.pos", "chunk.more_lines", _once(text, "text"))
    hashed = hashed.select("*", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"))
    # Grouping by the text itself compares it. Different texts under one hash are told apart here and left alone.
    same_text = hashed.groupBy("h1", "h2", "text").agg(F.count("*").alias("n"))
    repeated = same_text.groupBy("h1", "h2").agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
    repeated = repeated.where("texts = 1 AND n > 1").select("h1", "h2")
    places = staged(hashed.drop("text").join(repeated, ["h1", "h2"]), "chunks")
    first = places.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "pos")).alias("first"))
    # A chunk that overlaps its own first copy, as in a run of equal lines, is part of that copy.
    return (
        places.join(first, ["h1", "h2"])
        .where("doc_id <> first.doc_id OR pos > first.pos + more_lines")
        .select("doc_id", "pos", "more_lines", F.col("first.doc_id").alias("first_doc"))
    )


def _without_repeats(docs: DataFrame, passage_words: int) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with their new texts and what was found in them, and the columns of ``docs`` taken from that."""
    removed = repeated_chunks(docs, passage_words).groupBy("doc_id").agg(
        F.count("*").cast("int").alias("chunks"),
        F.array_distinct(F.flatten(F.collect_set(F.sequence("pos", F.col("pos") + F.col("more_lines"))))).alias("gone"),
        F.array_sort(F.collect_set("first_doc")).alias("first"),
    )
    # Numbers stand for the documents' own column names meanwhile, so none can clash.
    own = {c: f"own{i}" for i, c in enumerate(docs.columns)}
    found = docs.toDF(*own.values()).join(removed, F.col(own["doc_id"]) == F.col("doc_id"), "left")
    # Only texts that lose something are cut again.
    cut = found.select("*", _once(F.when(F.col("gone").isNotNull(), F.split(own["text"], "\n", -1)), "lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    rest = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col(own["text"])).otherwise(rest)
    changed = cut.select(*own.values(), "chunks", "first", _once(text, "new_text"))
    columns = {c: F.col(name) for c, name in own.items()} | {"text": F.col("new_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("new_text").cast("long"), columns["n_chars"])
    return changed, columns


def remove_repeated_chunks(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and what was removed.

    A passage is a run of whole lines with at least ``passage_words`` words. ``docs`` needs ``doc_id`` (unique) and
    ``text``; other columns stay as they are, but ``n_chars`` follows the new text if there is one. The first copy, by
    ``doc_id`` and place, stays, except for lines that are part of another passage with an earlier copy. Adds
    ``removed_chunks``, the number of chunks that repeat earlier ones, and ``first_docs``, the documents that hold the
    first copies; they replace columns of these names. Null and empty texts stay, very long ones are treated like any
    other; a document whose every passage stood elsewhere before keeps its row with an empty text.
    """
    changed, columns = _without_repeats(docs, passage_words)
    columns |= {"removed_chunks": F.coalesce("chunks", F.lit(0)), "first_docs": F.col("first")}
    return changed.select(*(column.alias(name) for name, column in columns.items()))


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, with their own columns only."""
    changed, columns = _without_repeats(docs, PASSAGE_WORDS)
    return changed.select(*(column.alias(name) for name, column in columns.items()))
