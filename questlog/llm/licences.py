"""Licences found by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.llm.licence_texts import KNOWN, long_texts

#: Spellings that the matching guidelines of licence lists treat as one word.
EQUIVALENT = [
    ("licen[cs]e(?=[sd]?\\b)", "license"),
    ("acknowledgement", "acknowledgment"),
    ("non\\s+infringement", "noninfringement"),
    ("sub\\s+license", "sublicense"),
    ("https\\b", "http"),
]
#: A line that states who holds the copyright, not one where a sentence about copyright wraps.
STATEMENT = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:\(c\)|©|copyright(?![^\p{L}\p{N}\n]*$)"
    r"(?!\s+(?:notice|holder|owner|licen[cs]e|law|statement|interest|and|or|in|is|of)s?\b))[^\n]*$"
)


def canonical(text: Column, stated: bool = False) -> Column:
    """Lower-case words with single spaces, line by line, without copyright statements unless ``stated``.

    Punctuation separates words; equivalent spellings become one.
    """
    plain = F.lower(text) if stated else F.regexp_replace(F.lower(text), STATEMENT, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, word in EQUIVALENT:
        plain = F.regexp_replace(plain, spelling, word)
    return plain


def _joined(text: Column) -> Column:
    """The canonical text in one line, copyright statements included."""
    return F.trim(F.regexp_replace(canonical(text, stated=True), r"\s+", " "))


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(canonical(text), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Name the known licences that a document (``doc_id, text``) is, or states in a line of its own.

    A match is equality of whole canonical texts, found by joining SHA-256 digests;
    ``known`` holds (name, text) pairs, by default all that come with this package; their
    digests are sent to every task. A licence with a title line matches with and without it.
    Texts are compared without copyright statements, which differ from holder to holder, and
    with them, as some licences open with one of their own that may share a line with terms.

    Returns ``doc_id, licences`` (names, sorted, maybe none) and ``entire``, the licence
    that the whole document is, else null. Null and empty texts match nothing; rows
    that share an id share what any of them states.
    """
    spark = docs.sparkSession
    known = [*KNOWN, *long_texts()] if known is None else known
    untitled = [(name, text.split("\n", 1)[1]) for name, text in known if "\n\n" in text]
    texts = spark.createDataFrame([*known, *untitled], "name string, text string")
    forms = F.array(F.array_join(_lines(F.col("text")), " "), _joined(F.col("text")))
    plain = texts.select("name", F.explode(forms).alias("plain"))
    known_digests = plain.select("name", F.length("plain").alias("n"), F.sha2("plain", 256).alias("digest")).distinct().collect()
    digests = spark.createDataFrame([(k["name"], k["digest"]) for k in known_digests], "name string, digest string").distinct()
    lengths = sorted({k["n"] for k in known_digests})

    found = docs.select("doc_id", _lines(F.col("text")).alias("lines"), _joined(F.col("text")).alias("joined"))
    units = F.concat(
        F.transform(F.array_distinct("lines"), lambda line: F.struct(F.lit(False).alias("entire"), line.alias("plain"))),
        F.transform(F.array(F.array_join("lines", " "), "joined"), lambda whole: F.struct(F.lit(True).alias("entire"), whole.alias("plain"))),
    )
    units = found.select("doc_id", F.explode(F.filter(units, lambda u: F.length(u["plain"]).isin(lengths))).alias("u"))
    hits = units.select("doc_id", "u.entire", F.sha2("u.plain", 256).alias("digest")).join(F.broadcast(digests), "digest")
    hits = hits.groupBy(F.col("doc_id").alias("id")).agg(
        F.sort_array(F.collect_set("name")).alias("licences"), F.min(F.when(F.col("entire"), F.col("name"))).alias("entire")
    )
    named = docs.select("doc_id").join(hits, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return named.select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "entire")
