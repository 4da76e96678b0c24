"""Information-theoretic sanitisation of personal data, using only DataFrame functions.

Masking an identifier is not enough if it can be inferred from its context. A term ``t`` discloses
the fraction ``PMI(c; t) / IC(c)`` of the information in a protected entity ``c``, where ``IC(c)``
is ``-log p(c)`` and ``PMI(c; t)`` is ``log p(c | t) - log p(c)`` (Sánchez and Batet, 2016).
Probabilities are estimated over the whole corpus. A term that reaches the disclosure threshold is
generalised wherever it occurs, or redacted if its generalised form also reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.llm.identifiers import PII_IDENTIFIERS, Identifier, find_spans
from reelforge.llm.rows import document_key, let, text_or_empty
from reelforge.llm.tables import read_documents
from reelforge.operators.joins import HotKeys, fits_broadcast, lookup_join
from reelforge.operators.lineage import Materialized, stage

REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_IDENTIFIER = Identifier("term", r"[\p{L}\p{M}\p{N}]+", cue="")
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

# Estimated size of a key-only row, and SQL size estimates for rows with an entity, terms or edits.
_KEY_BYTES = 48
_ENTITY_ROW_BYTES = f"{_KEY_BYTES + 24} + octet_length(entity)"
_TERMS_BYTES = (
    f"{_KEY_BYTES + 32} + 16L * size(terms) + octet_length(array_join(terms, ''))"
)
_EDITS_BYTES = f"""aggregate(edits, {_KEY_BYTES + 32}L,
    (total, edit) -> total + 80 + octet_length(edit.kind) + octet_length(edit.replacement))"""


def first_letters(term: Column) -> Column:
    """Generalise a term without a taxonomy: its first three letters plus ``*``; null if short."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the thresholds for redacting related terms.

    Entities are the values matched by ``identifiers``. A term co-occurs with an entity when both
    appear in the same document, at any distance. It is sanitised if they co-occur in at least
    ``min_support`` documents and its disclosure is at least ``max_disclosure``; a disclosure of 1
    means it never occurs without the entity. ``generalise`` returns a term's generalised form, or
    null if it has none.
    """

    identifiers: Sequence[Identifier] = PII_IDENTIFIERS
    max_disclosure: float = 0.9
    min_support: int = 3
    generalise: Callable[[Column], Column] = first_letters

    def forms(self, text_col: str) -> Column:
        """Return the distinct terms of a text column together with their generalised forms."""

        def add_generalised(terms: Column) -> Column:
            return F.array_union(
                terms, F.transform(terms, lambda term: self.generalise(term))
            )

        return let(F.array_distinct(_extract_terms(text_col)), add_generalised)


def _extract_terms(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_TERM_IDENTIFIER.pattern), 0)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the sanitised ``text`` for every input row.

    Each span has a ``kind`` (an identifier kind or ``term``) and ``start`` and ``end`` offsets in
    code points of the original text. Spans are sorted by start, then by the order of the policy's
    identifiers. They may overlap; a span contained in an earlier one does not affect the output
    text. An identifier is replaced by its kind in brackets, such as ``[EMAIL]``.

    Null text is treated as empty, and texts are searched in full. Rows with a null or duplicate id
    each produce an output row and each count towards the statistics. Extra columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select(document_key(), text_or_empty())
    mentions = stage(find_spans(texts, policy.identifiers))
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    spans = mentions.rows.select("key", "kind", "start", "end", placeholder)

    revealing_terms = find_revealing_terms(texts, mentions.rows, policy)
    if revealing_terms.count:
        spans = spans.unionByName(
            _find_term_spans(texts, revealing_terms).select(*spans.columns)
        )
    kinds = [identifier.kind for identifier in (*policy.identifiers, _TERM_IDENTIFIER)]
    edits = stage(
        _collect_sorted_edits(spans, kinds), n_bytes=f"zeroifnull(sum({_EDITS_BYTES}))"
    )
    mentions.release()

    span_array = F.expr(
        "transform(edits, edit -> struct(edit.kind, edit.start, edit.end))"
    )
    return lookup_join(texts, edits.rows, "key", lookup_bytes=edits.n_bytes).select(
        "key.doc_id",
        F.coalesce(span_array, F.array()).alias("spans"),
        F.when(F.col("edits").isNull(), F.col("text"))
        .otherwise(_apply_edits())
        .alias("text"),
    )


def find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> Materialized:
    """Return each ``term`` that reveals an entity, with its ``disclosure`` and ``replacement``."""
    n_texts = texts.count()
    entity_docs = _find_entity_documents(mentions, n_texts, policy)
    limits = entity_docs.rows.groupBy("key").agg(
        F.max("max_n_term").alias("max_n_term")
    )
    pii_texts = lookup_join(
        texts, limits, "key", "inner", lookup_bytes=entity_docs.n_bytes
    )
    doc_terms = stage(
        pii_texts.select(
            "key", "max_n_term", F.explode(policy.forms("text")).alias("term")
        )
    )
    rare_terms = _find_rare_terms(texts, doc_terms.rows, policy)

    pairs = doc_terms.rows.select("key", "term")
    for lookup, join_key in ((rare_terms, "term"), (entity_docs, "key")):
        hot_keys = HotKeys(doc_terms.rows, join_key, n_rows=doc_terms.count)
        pairs = lookup_join(
            pairs,
            lookup.rows,
            join_key,
            "inner",
            lookup_bytes=lookup.n_bytes,
            hot_keys=hot_keys,
        )
    grouped = pairs.filter("n_term <= max_n_term").groupBy(
        "entity", "n_entity", "term", "n_term"
    )
    counts = grouped.agg(F.count("*").alias("n_both")).filter(
        F.col("n_both") >= policy.min_support
    )

    information_content = F.log(n_texts / F.col("n_entity"))
    pmi = F.log(F.col("n_both") / F.col("n_term")) + information_content
    disclosure = F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    term_scores = counts.groupBy("term").agg(disclosure)
    risky = stage(term_scores.filter(F.col("disclosure") >= policy.max_disclosure)).rows
    for staged in (entity_docs, doc_terms, rare_terms):
        staged.release()

    generalised = risky.withColumn("broader", policy.generalise(F.col("term")))
    removals = risky.select(
        F.col("term").alias("broader"), F.lit(REDACTION_PLACEHOLDER).alias("removal")
    )
    replacement = F.coalesce("removal", "broader", F.lit(REDACTION_PLACEHOLDER)).alias(
        "replacement"
    )
    joined = lookup_join(generalised, removals, "broader")
    return stage(joined.select("term", "disclosure", replacement))


def _find_entity_documents(
    mentions: DataFrame, n_texts: int, policy: RedactionPolicy
) -> Materialized:
    """Return the (document ``key``, ``entity``) pairs for entities that meet the minimum support.

    ``n_entity`` is the number of rows containing the entity. A term in more than ``max_n_term``
    rows cannot reach the disclosure threshold, even if it occurs in every row with the entity.
    Entities with the same document set score identically against every term, so only one is kept.
    This avoids an addresses-by-terms blow-up when an address list is duplicated.
    """
    entity = F.concat_ws(":", "kind", "value").alias("entity")
    doc_entities = mentions.select("key", "n_rows", entity).distinct()
    digest = [
        F.sum(F.xxhash64(F.lit(seed), "key").cast("decimal(28)")) for seed in range(2)
    ]
    entities = doc_entities.groupBy("entity").agg(
        F.sum("n_rows").alias("n_entity"), F.struct(*digest).alias("documents")
    )
    supported = entities.filter(F.col("n_entity") >= policy.min_support)
    deduplicated = supported.groupBy("n_entity", "documents").agg(
        F.min("entity").alias("entity")
    )

    # Solve the disclosure threshold for the term count; add one so rounding never drops a term.
    limit = (
        F.col("n_entity")
        * F.pow(n_texts / F.col("n_entity"), 1 - policy.max_disclosure)
        + 1
    )
    limits = deduplicated.select("entity", "n_entity", limit.alias("max_n_term"))
    hot_keys = HotKeys(mentions.select(entity), "entity", n_rows=mentions.count())
    entity_docs = lookup_join(
        doc_entities.drop("n_rows"), limits, "entity", "inner", hot_keys=hot_keys
    )
    return stage(entity_docs, n_bytes=f"zeroifnull(sum({_ENTITY_ROW_BYTES}))")


def _find_rare_terms(
    texts: DataFrame, doc_terms: DataFrame, policy: RedactionPolicy
) -> Materialized:
    """Return each potentially revealing ``term`` with its document frequency, ``n_term``."""
    term_stats = doc_terms.groupBy("term").agg(
        F.count("*").alias("n_held"), F.max("max_n_term").alias("max_n_term")
    )
    in_range = F.col("n_held").between(policy.min_support, F.col("max_n_term"))
    candidates = stage(term_stats.filter(in_range).drop("n_held"))

    terms = texts.select(F.explode(policy.forms("text")).alias("term"))
    lookup = candidates.rows
    if fits_broadcast(lookup, candidates.n_bytes):
        # Pre-filter only with a broadcast join; counting all terms is cheaper than a shuffle join.
        terms = terms.join(F.broadcast(lookup), "term", "semi")
    term_counts = (
        terms.groupBy("term").agg(F.count("*").alias("n_term")).join(lookup, "term")
    )
    rare_terms = stage(
        term_counts.filter("n_term <= max_n_term").select("term", "n_term")
    )
    candidates.release()
    return rare_terms


def _find_term_spans(texts: DataFrame, revealing_terms: Materialized) -> DataFrame:
    """Return the spans of the revealing terms, without generating span rows for other words."""
    lookup = revealing_terms.rows.withColumnRenamed("term", "value")
    n_bytes = revealing_terms.n_bytes
    terms = texts.select(
        "key", F.explode(F.array_distinct(_extract_terms("text"))).alias("value")
    )
    matches = lookup_join(terms, lookup, "value", "semi", lookup_bytes=n_bytes)
    term_sets = matches.groupBy("key").agg(F.collect_set("value").alias("terms"))
    doc_terms = stage(term_sets, n_bytes=f"zeroifnull(sum({_TERMS_BYTES}))")
    affected = lookup_join(
        texts, doc_terms.rows, "key", "inner", lookup_bytes=doc_terms.n_bytes
    )
    spans = find_spans(
        affected.select("key", _mask_other_terms().alias("text")), [_TERM_IDENTIFIER]
    )
    return lookup_join(spans, lookup, "value", "inner", lookup_bytes=n_bytes)


def _mask_other_terms() -> Column:
    """Replace every term of ``text`` that is not in ``terms`` with spaces, preserving offsets."""
    # Array lookup is a linear scan, so split the terms into hash buckets first.
    n_buckets = F.ceil(F.sqrt(F.size("terms"))).cast("int")

    def get_bucket_index(term: Column) -> Column:
        return F.pmod(F.hash(term), n_buckets)

    def build_bucket(index: Column) -> Column:
        return F.filter("terms", lambda term: get_bucket_index(term) == index)

    def mask_text(buckets: Column) -> Column:
        def mask_segment(separator: Column, term: Column) -> Column:
            is_match = F.array_contains(
                F.get(buckets, get_bucket_index(F.lower(term))), F.lower(term)
            )
            spaces = F.repeat(F.lit(" "), F.length(term))
            return F.concat_ws("", separator, F.when(is_match, term).otherwise(spaces))

        terms = F.regexp_extract_all("text", F.lit(_TERM_IDENTIFIER.pattern), 0)
        return F.array_join(
            F.zip_with(F.split("text", _TERM_IDENTIFIER.pattern), terms, mask_segment),
            "",
        )

    return let(
        F.transform(F.sequence(F.lit(0), n_buckets - 1), build_bucket), mask_text
    )


def _collect_sorted_edits(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect each document's spans as sorted ``edits``; ``reached`` is the largest earlier end."""
    ranked = spans.withColumn("kind_no", F.array_position(F.lit(kinds), F.col("kind")))
    window = Window.partitionBy("key").orderBy("start", "kind_no")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_prev_end = ranked.withColumn("reached", F.coalesce(max_prev_end, F.lit(0)))

    # Redact a term that overlaps an identifier: its generalised form could leak part of the value.
    is_term = F.col("kind") == _TERM_IDENTIFIER.kind
    overlaps = (F.col("start") < F.col("reached")) | (
        F.lead("start").over(window) < F.col("end")
    )
    replacement = F.when(is_term & overlaps, REDACTION_PLACEHOLDER).otherwise(
        F.col("replacement")
    )
    redacted = with_prev_end.withColumn("replacement", replacement)
    filtered = redacted.filter(~is_term | (F.col("end") > F.col("reached")))
    edit = F.struct("start", "kind_no", "end", "kind", "reached", "replacement")
    return filtered.groupBy("key").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )


def _apply_edits() -> Column:
    """Apply ``edits`` to ``text``. UTF-32 is fixed-width, so slicing needs no linear scan."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_edit(edit: Column) -> Column:
            prefix = slice_text(edit["reached"], edit["start"])
            return F.when(
                edit["end"] > edit["reached"], F.concat(prefix, edit["replacement"])
            )

        suffix = slice_text(F.array_max("edits.end"), F.length("text"))
        return F.concat(F.array_join(F.transform("edits", render_edit), ""), suffix)

    return let(F.encode("text", "UTF-32"), rebuild_text)


def personal_data(
    spark: SparkSession,
    data_dir: str,
    max_disclosure: float = RedactionPolicy.max_disclosure,
) -> DataFrame:
    """Mask emails, IP addresses, card and phone numbers, and the terms that could reveal them.

    For each document, return the count per identifier kind, a digest of the identifier spans, all
    spans and the sanitised text.
    """

    def serialise_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pii_kinds = [identifier.kind for identifier in PII_IDENTIFIERS]
    return sanitise(
        read_documents(spark, data_dir), RedactionPolicy(max_disclosure=max_disclosure)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(serialise_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )
