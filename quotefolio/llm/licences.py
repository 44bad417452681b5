"""Detect licences by the digest of their canonical form, using only built-in Spark functions.

The canonical form follows the SPDX matching guidelines. It ignores case, whitespace, punctuation,
list markers, copyright statements and the spelling variants below. Matching is otherwise exact: a
licence with one changed word, or a sentence that only mentions a licence, does not match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from quotefolio.llm.frames import document_key

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Require a symbol or year to distinguish a copyright statement from a wrapped licence line that
# starts with "copyright". The match stops at the end of the line or at a notice on the same line.
_COPYRIGHT = (
    r"(?:copyright:? *+(?:\(c\)|©|[\[<]|\d{4})|©|\(c\) *+\d{4})"
    r"[^\n]*?(?=all rights reserved|(?:distributed|licen[cs]ed|released) under|this work|\n|$)"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?= +\S)"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT}|{_LIST_MARKER})"

# Broadcast the catalogue if it has at most this many digests (about 50 bytes each).
MAX_BROADCAST_DIGESTS = 200_000


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Hash ``texts(licence, text)`` into ``(licence, digest)``, skipping empty canonical forms."""
    return (
        texts.select(
            "licence",
            _strip_boundaries(_canonicalize_with_boundaries(col("text"))).alias(
                "canonical"
            ),
        )
        .filter(col("canonical") != "")
        .select("licence", sha2("canonical", 256).alias("digest"))
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document against ``catalogue(licence, digest)``.

    Notices are usually embedded in other text, so each paragraph, line and sentence within a line
    is looked up as well as the full text. Each must match an entire catalogue entry. Returns one
    row per input row: ``doc_id``, ``digest`` (SHA-256 of the canonical text), ``is_licence``
    (whether the full text matches), ``licences`` (all matched licences, sorted ascending) and
    ``matches`` (``(licence, scope)`` pairs).

    Null and empty texts, and those with an empty canonical form, never match. Catalogue entries
    with a null licence or digest are ignored, and a text listed under two licences matches both.
    Null ids and duplicate rows are scanned normally, and other columns are ignored. Only digests
    and matches are shuffled, never texts.
    """
    lookup = catalogue.select("licence", "digest").dropna().distinct()
    if catalogue.count() <= MAX_BROADCAST_DIGESTS:
        lookup = broadcast(lookup)

    canonical_docs = docs.select(
        document_key().alias("document"),
        _canonicalize_with_boundaries(col("text")).alias("marked"),
    )
    line_delimited_text = replace("marked", lit("\t"), lit(""))
    scopes = {
        "text": array("marked"),
        "paragraph": split(line_delimited_text, "\n\n"),
        "line": split(line_delimited_text, "\n"),
        "sentence": split(replace("marked", lit("\t"), lit("\n")), "\n"),
    }
    parts_by_scope = map_from_arrays(array(*map(lit, scopes)), array(*scopes.values()))
    is_full_text = col("scope") == "text"
    is_match = col("licence").isNotNull()
    match = when(is_match, struct("licence", "scope"))
    return (
        canonical_docs.select(
            "document", explode(parts_by_scope).alias("scope", "parts")
        )
        .select("document", "scope", explode("parts").alias("part"))
        .select(
            "document",
            "scope",
            sha2(_strip_boundaries(col("part")), 256).alias("digest"),
        )
        .join(lookup, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("document")
        .agg(
            collect_set(when(is_full_text, col("digest")))[0].alias("digest"),
            F.max(is_full_text & is_match).alias("is_licence"),
            sort_array(collect_set("licence")).alias("licences"),
            sort_array(collect_set(match)).alias("matches"),
            count_if(is_full_text).alias("wholes"),
            size(collect_set(when(is_full_text, col("licence")))).alias(
                "whole_licences"
            ),
        )
        # Restore duplicate rows. The join emits a full text once per licence, or once if unmatched.
        .withColumn("copies", col("wholes") / greatest("whole_licences", lit(1)))
        .withColumn("copy", explode(array_repeat(lit(True), col("copies").cast("int"))))
        .select("document.doc_id", "digest", "is_licence", "licences", "matches")
    )


def _canonicalize_with_boundaries(text: Column) -> Column:
    """Canonicalize text, preserving newlines and marking sentence boundaries with tabs."""
    text = lower(concat(lit("\n"), coalesce(text.cast("string"), lit(""))))
    text = regexp_replace(replace(text, lit("\t"), lit(" ")), _LINE_PREFIX, "\n")
    text = regexp_replace(text, r"copyright\W+owner", "copyright owner")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    text = replace(text, lit(". "), lit("\t"))
    return regexp_replace(text, r"[^\p{L}\p{N}\t\n]+", "")


def _strip_boundaries(text: Column) -> Column:
    return replace(replace(text, lit("\t"), lit("")), lit("\n"), lit(""))
