"""Detect license texts and notices anywhere in a document using the Dice coefficient of word bigrams.

A license is usually a small part of its document, so templates are compared with passages rather than
whole texts. A passage is a run of template bigrams with only short gaps. Two sets can reach a Dice
coefficient of d only if the smaller is at least d / (2 - d) times the size of the larger. This bound
prunes both templates that overlap too little with the document and passages of the wrong size.

Each row is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.corpus import complex_literal, let, index_range, text_or_empty
from corkboard.llm.license_templates import TEMPLATES
from corkboard.llm.spans import merge_spans

MIN_DICE = 0.8

# The maximum gap within a passage is this many bigrams plus this fraction of the template's bigram count.
GAP_BIGRAMS, GAP_SHARE = 3, 0.1

# Spelling variants and their canonical forms.
TEXT_REPLACEMENTS = {"licenc": "licens", "https": "http", "&": " and "}


def normalised_words(text: Column) -> Column:
    """Tokenize into lowercase alphanumeric words, ignoring layout, punctuation and comment markers."""
    text = F.lower(text)
    for variant, canonical in TEXT_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(text: Column) -> Column:
    """Return the hash of each word bigram, in order."""

    def hash_pairs(words: Column) -> Column:
        return F.transform(
            index_range(F.size(words) - 1), lambda i: F.xxhash64(words[i], words[i + 1])
        )

    return let(normalised_words(text), hash_pairs)


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Return each template's ``license`` and distinct ``bigrams``, using the same normalization as documents."""
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema({"license": "string", "text": "string"})
        )
    )
    prepared = df.select(
        "license", F.array_distinct(_bigrams(F.col("text"))).alias("bigrams")
    )
    return prepared.filter(F.size("bigrams") > 0).toArrow().to_pylist()


def _match_template(bigrams: Column, template: Column, min_dice: float) -> Column:
    """Return the document passages whose Dice coefficient with ``template`` is at least ``min_dice``."""
    template_bigrams = template["bigrams"]
    size = F.size(template["bigrams"])
    max_gap = GAP_BIGRAMS + (GAP_SHARE * size).cast("int")
    hits = F.filter(
        index_range(F.size(bigrams)),
        lambda i: F.array_contains(template_bigrams, bigrams[i]),
    )
    spans = merge_spans(
        F.transform(
            hits, lambda i: F.struct(i.alias("start"), (i + 1 + max_gap).alias("end"))
        )
    )

    def match_span(span: Column) -> Column:
        start, end = span["start"], span["end"] - max_gap

        def score_passage(passage: Column) -> Column:
            overlap = F.size(F.array_intersect(passage, template_bigrams))
            match = F.struct(
                start.alias("start"),
                (end + 1).alias("end"),
                template["license"].alias("license"),
                (2 * overlap / (F.size(passage) + size)).alias("dice"),
                (3 * overlap - F.size(passage) - size).alias("evidence"),
            )
            return F.when(
                2 * F.least(F.size(passage), size) / (F.size(passage) + size)
                >= min_dice,
                match,
            )

        return let(
            F.array_distinct(F.slice(bigrams, start + 1, end - start)), score_passage
        )

    return F.filter(
        F.transform(spans, match_span), lambda match: match["dice"] >= min_dice
    )


def _resolve_overlaps(findings: Column) -> Column:
    """Drop matches that overlap a better one, ranked by ``evidence`` (shared bigrams minus unshared bigrams)."""

    def suppresses(left: Column, right: Column) -> Column:
        def sort_key(match: Column) -> Column:
            return F.struct(
                (-match["evidence"]).alias("weakness"),
                match["license"].alias("name"),
                match.alias("rest"),
            )

        return (
            (left["start"] < right["end"])
            & (right["start"] < left["end"])
            & (sort_key(left) < sort_key(right))
        )

    best_matches = F.filter(
        findings,
        lambda match: ~F.exists(findings, lambda other: suppresses(other, match)),
    )
    return F.transform(
        F.sort_array(F.array_distinct(best_matches)),
        lambda match: match.dropFields("evidence"),
    )


def find_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add or replace the ``licenses`` column with the matches of ``templates`` found anywhere in ``text``.

    Each match has ``start`` and exclusive ``end`` indices into :func:`normalised_words`, the ``license``
    and its ``dice`` coefficient. Matches are sorted by position and do not overlap; ties go to the
    license name that sorts first. Every row is scanned independently, including duplicates, and a null
    text has no matches.
    """
    prepared = _prepare_templates(documents.sparkSession, templates)
    template_array = complex_literal(
        prepared, "array<struct<license: string, bigrams: array<bigint>>>"
    )
    vocab = complex_literal(
        sorted({bigram for template in prepared for bigram in template["bigrams"]}),
        "array<bigint>",
    )

    def find_candidates(known_bigrams: Column) -> Column:
        def can_match(template: Column) -> Column:
            def meets_bound(count: Column) -> Column:
                return 2 * count / (count + F.size(template["bigrams"])) >= min_dice

            return meets_bound(F.size(known_bigrams)) & meets_bound(
                F.size(F.array_intersect(template["bigrams"], known_bigrams))
            )

        return F.filter(template_array, can_match)

    def scan_document(bigrams: Column) -> Column:
        candidates = let(F.array_intersect(bigrams, vocab), find_candidates)
        return let(
            F.flatten(
                F.transform(candidates, lambda t: _match_template(bigrams, t, min_dice))
            ),
            _resolve_overlaps,
        )

    return documents.withColumn(
        "licenses", let(_bigrams(text_or_empty()), scan_document)
    )
