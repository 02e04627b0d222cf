"""Document fingerprints by I-Match: hashes of the terms that are neither common nor rare.

The lexicon holds the terms whose share of distinct texts lies in a fixed band. A fingerprint has one part for
each of 32 random subsets of the lexicon: the hash of the document's sorted distinct terms in that
subset. Where a document has none, terms of a wider band stand in, so that texts of a rare language or of a
large group of near copies have parts, too. Small subsets often keep their part when a text is edited, so the share of equal parts tells how
alike two texts are. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.llm.common import staged
from starshelf.operators.common import bounded_broadcast

# Terms in the lexicon occur in this share of the distinct texts; the lower bounds also bound the lexicon's size.
RAREST, MOST_COMMON = 1 / 512, 1 / 32
WIDE_RAREST, WIDE_MOST_COMMON = 1 / 8192, 1 / 2
# Eight subsets each of one lexicon term in so many, for texts of different length.
SUBSET_RATES = [8, 32, 128, 512]
SUBSETS = 8 * len(SUBSET_RATES)
# Terms of the wider band are many; they are left out of the first, densest subsets, which hardly outlast an edit.
WIDE_FROM = 8
PART_DIGITS = 4
NO_TERMS = "." * PART_DIGITS
# Documents that are put side by side in one group to give each its successor.
NEIGHBOURS = 2048


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word)))


def build_lexicon(texts: DataFrame, documents: int) -> DataFrame:
    """``term`` and ``code`` of all terms within either band, counted over all distinct texts.

    A code ends with one bit per subset; the bit above them marks terms of the wider band only.
    """
    digests = staged(texts.select("doc_id", F.md5("text").alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = staged(digests.join(first, "digest").where("doc_id <> first").select("doc_id"), "copies")
    distinct = documents - copies.count()
    once = texts.join(copies, "doc_id", "left_anti")
    counts = once.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    wide = ~F.col("n").between(distinct * RAREST, distinct * MOST_COMMON)
    band = counts.where(F.col("n").between(distinct * WIDE_RAREST, distinct * WIDE_MOST_COMMON) | ~wide)
    band = band.where(F.col("term") != F.xxhash64(F.lit(""))).select("term", wide.alias("wide"))
    mask = F.lit(0).cast("long")
    for k in range(SUBSETS):
        chosen = F.pmod(F.xxhash64("term", F.lit(k)), F.lit(SUBSET_RATES[k // 8])) == 0
        if k < WIDE_FROM:
            chosen &= ~F.col("wide")
        mask = mask.bitwiseOR(F.when(chosen, F.lit(1 << k).cast("long")).otherwise(0))
    # One number stands for a term from here on: a short code above its subsets' bits.
    name = F.shiftleft(F.shiftright(F.hash("term"), 1).cast("long"), 1).bitwiseOR(F.col("wide").cast("long"))
    code = F.shiftleft(name, SUBSETS).bitwiseOR(mask)
    return staged(band.where(mask != 0).select("term", code.alias("code")), "lexicon")


def _parts(found: Column, wide: Column, text_digest: Column) -> Column:
    """The fingerprint of sorted term codes of both bands; a text without lexicon terms is named by its own digest."""
    nothing = F.xxhash64(F.array().cast("array<bigint>"))

    def hashed(codes: Column, k: Column) -> Column:
        return F.xxhash64(F.filter(codes, lambda code: F.getbit(code, k) == 1))

    def part(value: Column) -> Column:
        digest = F.lpad(F.hex(value.bitwiseAND((1 << 4 * PART_DIGITS) - 1)), PART_DIGITS, "0")
        return F.when(value == nothing, NO_TERMS).otherwise(F.lower(digest))

    own = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: hashed(found, k))
    filled = F.transform(own, lambda value, k: F.when(value == nothing, hashed(wide, k)).otherwise(value))
    parts = F.array_join(F.transform(filled, part), "")
    return F.when(F.size(found) + F.size(wide) == 0, F.repeat(text_digest, SUBSETS * PART_DIGITS // 32)).otherwise(parts)


def fingerprints(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``id`` and ``fingerprint`` of texts given as ``id``, ``digest`` (MD5 of the text) and ``terms``."""
    # The empty term keeps texts without lexicon terms in the result.
    marker = F.xxhash64(F.lit(""))
    marked = lexicon.unionByName(lexicon.sparkSession.range(1).select(marker.alias("term"), F.lit(0).cast("long").alias("code")))
    exploded = texts.select("id", "digest", F.explode(F.array_union("terms", F.array(marker))).alias("term"))
    held = exploded.join(bounded_broadcast(marked, lexicon.count() + 1), "term").groupBy("id", "digest")
    found = held.agg(F.collect_list("code").alias("found")).select(
        "id", "digest", F.explode(F.array(F.array_sort(F.filter("found", lambda code: code != 0)))).alias("found")
    )
    own = F.filter("found", lambda code: F.getbit(code, F.lit(SUBSETS)) == 0).alias("own")
    wide = F.filter("found", lambda code: F.getbit(code, F.lit(SUBSETS)) == 1).alias("wide")
    split = found.select("id", "digest", F.explode(F.array(F.struct(own, wide))).alias("codes"))
    return split.select("id", _parts(F.col("codes.own"), F.col("codes.wide"), F.col("digest")).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal parts of two fingerprints, among the subsets that hold terms of either."""

    def parts(name: str) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.substring(F.col(name), k * PART_DIGITS + 1, F.lit(PART_DIGITS))
        )

    pairs = F.filter(F.arrays_zip(parts(a).alias("a"), parts(b).alias("b")), lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(equal / F.greatest(F.size(pairs), F.lit(1)))


def with_next(docs: DataFrame, lowest: int, highest: int, documents: int) -> DataFrame:
    """Give each document the text and id of the next in descending ``doc_id``; the last is followed by the first.

    Ranges of ids are handled side by side. The first document of a range is also copied to the end of the
    range before it, so that no order over the whole table is needed.
    """
    width = max((highest - lowest + 1) * NEIGHBOURS // documents, 1)
    ranged = docs.withColumn("range", F.floor((F.col("doc_id") - lowest) / width))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    below = F.lag("top", 1, highest).over(Window.orderBy("range"))
    followers = bounded_broadcast(tops.select("range", below.alias("doc_id")), 2 * documents // NEIGHBOURS + 2)
    copies = docs.join(followers, "doc_id").select(*docs.columns, "range")
    rows = ranged.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))
    order = Window.partitionBy("range").orderBy("copy", F.desc("doc_id"))
    followed = rows.withColumn("next_id", F.lead("doc_id").over(order)).withColumn("next_text", F.lead("text").over(order))
    return followed.where("NOT copy").drop("range", "copy")


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare.

    In the edited text the last third of the characters is replaced by the start of the next document, in
    descending order of ``doc_id``. ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored and null
    counts as empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and
    ``near_edited`` and ``near_next``, the likeness to the edited text and to the next document. Texts without
    lexicon terms, such as empty ones, are only like equal texts. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    lowest, highest, documents = texts.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    lexicon = build_lexicon(texts, documents)
    followed = with_next(texts, lowest or 0, highest or 0, max(documents, 1))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    # The forms are made once and passed on; repeating the expressions would repeat the work.
    forms = followed.select(
        "doc_id", "next_id", size.cast("long").alias("n_chars"), F.explode(F.array(F.struct("text", edited.alias("edited")))).alias("forms")
    ).select(
        "doc_id",
        "next_id",
        "n_chars",
        F.sha2("forms.edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("forms.text", "forms.edited")).alias("form", "text"),
    )
    identity = F.struct("doc_id", "form", "next_id", "n_chars", "edited_sha256").alias("id")
    prints = staged(
        fingerprints(forms.select(identity, F.md5("text").alias("digest"), terms(F.col("text")).alias("terms")), lexicon).select(
            "id.*", "fingerprint"
        ),
        "fingerprints",
    )
    own = prints.where("form = 0").drop("form")
    changed = prints.where("form = 1").select("doc_id", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return own.join(changed, "doc_id").join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
