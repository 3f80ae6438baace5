"""Redact personally identifiable information (PII) and the terms that disclose it, based on corpus statistics.

Protected entities are detected with regexes. Masking them is not enough: a rare surname next to an address identifies
its owner just as well. Following Sánchez and Batet ("C-sanitized", 2016), an entity c has information content
IC(c) = -log p(c), a term t reveals PMI(c; t) = log p(c | t) / p(c) of it, and PMI / IC is the term's disclosure score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    decode,
    element_at,
    encode,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from driftmark.functions.values import temp_column_name
from driftmark.llm.columns import document_key, let, running, text_or_empty
from driftmark.operators.lookup import Lookup
from driftmark.sources.scratch import checkpoint

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, mask: string>>"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of protected entity as the leftmost matches of the Java regex `pattern` that pass `check`.

    `cue` is a character class that occurs in every match. It is used as a prefilter, so most texts skip the full regex.
    """

    kind: str
    pattern: str
    cue: str = r"[\s\S]"
    check: Callable[[Column], Column] = isnotnull


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(regexp_extract_all(reverse(match), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(match)).between(16, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# Each pattern starts only at the beginning of a run of its characters and avoids backtracking. It finds the same
# matches as the naive regex, but in linear time and without deep recursion on a megabyte of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "[@]",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[+]", _is_phone_number),
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the disclosure thresholds for terms that co-occur with them.

    A term co-occurs with an entity if it is within `reach` characters of it, or anywhere in the document if both
    appear in multiple distinct texts (a single text would associate all of its rare words with the entity). A term
    scoring at least `generalise_from` is replaced by its class (`[NAME]`, `[NUMBER]` or `[WORD]`), and one scoring at
    least `remove_from` is removed. This applies to every document that contains an entity. In other documents, a term
    is redacted only if it co-occurs with one entity in at least `min_contexts` distinct passages, so a chance
    co-occurrence never changes a text without PII.
    """

    detectors: Sequence[Detector] = DETECTORS
    reach: int = 40
    generalise_from: float = 0.9
    remove_from: float = 0.99
    min_contexts: int = 5

    def __post_init__(self) -> None:
        if (
            not self.detectors
            or self.reach < 0
            or not 0 < self.generalise_from <= self.remove_from
        ):
            raise ValueError(
                "a policy needs detectors, reach >= 0 and 0 < generalise_from <= remove_from"
            )


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sanitise each document's text and add a `spans` column with the `kind`, `start` and `end` of every redaction.

    Entities become `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`; revealing terms have the kind `generalised` or `removed`.
    Offsets are in code points of the original text, end exclusive. Spans are sorted by start; entities of different
    kinds may overlap, in which case they are masked together. A match that fails validation is dropped, not retried.

    Statistics cover all documents and are pre-aggregated per task before any shuffle. Null and empty texts are left
    unchanged and have no spans. Cost is O(n log n) in text length, and also grows with a text's number of terms times
    its number of recurring entities. Ids may be null or duplicated, and duplicate rows get the same result. Thresholds
    are inclusive. In a modified text, invalid UTF-8 bytes become replacement characters. Empty input returns no rows.
    """
    key_column, hits_column, spans_column = (
        temp_column_name(documents, name) for name in ("key", "hits", "spans")
    )
    text = text_or_empty(text_column)
    corpus = _prepare_corpus(documents, id_column, text_column)
    terms_to_mask = _find_terms_to_mask(
        corpus, _score_revealing_terms(corpus, policy), policy
    ).toDF(key_column, hits_column)
    joined = Lookup(terms_to_mask).join(
        documents.withColumn(key_column, document_key(id_column, text_column)),
        [key_column],
        "left",
    )
    joined = joined.withColumn(
        spans_column,
        _merge_spans(
            _detect_entities(text, policy), _term_spans(text, col(hits_column))
        ),
    )
    output_columns = {
        text_column: when(
            size(spans_column) > 0, _mask_spans(text, col(spans_column))
        ).otherwise(col(text_column)),
        "spans": transform(
            spans_column,
            lambda span: struct(*(span[x].alias(x) for x in ("kind", "start", "end"))),
        ),
    }
    return joined.withColumns(output_columns).drop(
        key_column, hits_column, spans_column
    )


def find_revealing_terms(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each lowercase `term` that `sanitise` redacts and its maximum `disclosure` over all entities, for review.

    `proven_disclosure` considers only entities that co-occur with the term in at least `min_contexts` passages, and is
    null if there are none.
    """
    return _score_revealing_terms(
        _prepare_corpus(documents, id_column, text_column), policy
    )


def _prepare_corpus(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )


def _terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _score_revealing_terms(corpus: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    text = col("text")
    num_documents = corpus.count()
    mentions = checkpoint(corpus.select("key", inline(_extract_mentions(text, policy))))
    mentions = mentions.select(
        "key.text_hash",
        xxhash64("key").alias("key"),
        "entity",
        "terms",
        xxhash64("terms").alias("context"),
    )
    passage_counts = _count_passage_cooccurrences(mentions).withColumn(
        "whole", lit(False)
    )
    cooccurrences = checkpoint(
        passage_counts.unionByName(
            _count_document_cooccurrences(corpus, mentions).withColumn(
                "whole", lit(True)
            )
        )
    )
    doc_frequencies = (
        corpus.select(explode(array_distinct(_terms(text))).alias("term"))
        .groupBy("term")
        .count()
    )
    doc_frequencies = doc_frequencies.join(
        cooccurrences.select("term").distinct().hint("merge"), "term"
    )

    # Smooth the prior with one pseudo-document that lacks the entity. It contains each term at its average document
    # frequency, so an address that appears in every document is not treated as disclosed by all of their words.
    prior = col("seen") / (num_documents + 1)
    pseudocount = when(col("whole"), col("count") / max(num_documents, 1)).otherwise(0)
    count_without_entity = greatest(col("count") - col("shared"), lit(0)) + pseudocount
    posterior = col("together") / (col("together") + count_without_entity)
    scored = (
        Lookup(doc_frequencies)
        .join(cooccurrences, ["term"])
        .withColumn("disclosure", 1 - log(posterior) / log(prior))
    )
    proven_disclosure = when(
        least("together", "passages") >= policy.min_contexts, col("disclosure")
    )
    return (
        scored.filter(col("disclosure") >= policy.generalise_from)
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.max(proven_disclosure).alias("proven_disclosure"),
        )
    )


def _count_passage_cooccurrences(mentions: DataFrame) -> DataFrame:
    """Count the co-occurrences of each `entity` with each `term` in its context window.

    `seen` counts the entity's occurrences, `passages` its distinct passages, and `together` its co-occurrences with
    the term. Duplicates count only towards `shared`, the number of documents in which the two co-occur.
    """
    # Duplicate passages count as a single observation, as do multiple mentions in one document.
    support = least(count_distinct("context"), count_distinct("key"))
    pairs = mentions.withColumn("term", explode("terms"))
    cooccurrences = pairs.groupBy("entity", "term").agg(
        support.alias("together"), count_distinct("key").alias("shared")
    )
    entity_counts = mentions.groupBy("entity").agg(support.alias("seen"))
    return (
        Lookup(entity_counts)
        .join(cooccurrences, ["entity"])
        .withColumn("passages", col("seen"))
    )


def _count_document_cooccurrences(corpus: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count entity-term co-occurrences at any distance, for pairs that appear in multiple distinct texts.

    Returns the same columns as `_count_passage_cooccurrences`, with each distinct text as one observation.
    """
    entity_texts = mentions.groupBy("entity", "text_hash").agg(
        F.min("context").alias("context")
    )
    entity_stats = entity_texts.groupBy("entity").agg(
        count("*").alias("seen"),
        bit_xor("text_hash").alias("texts"),
        count_distinct("context").alias("passages"),
    )
    # Entities that appear in exactly the same texts co-occur with the same terms. Keep one representative per group,
    # so that two versions of a long address list do not produce a cross product of addresses and words.
    entity_groups = entity_stats.filter(col("seen") > 1).groupBy("texts", "seen")
    representatives = Lookup(
        entity_groups.agg(
            F.min("entity").alias("entity"), F.max("passages").alias("passages")
        ).drop("texts")
    )
    entity_list = collect_list(struct("entity", "seen", "passages")).alias("entities")
    entities_by_text = Lookup(
        representatives.join(entity_texts, ["entity"])
        .groupBy("text_hash")
        .agg(entity_list)
    )
    texts = entities_by_text.join(corpus.select("key.text_hash", "text"), ["text_hash"])
    terms = texts.select(
        "text_hash",
        "entities",
        explode(array_distinct(_terms(col("text")))).alias("term"),
    )
    pairs = terms.select("text_hash", "term", inline("entities")).groupBy(
        "entity", "seen", "passages", "term"
    )
    cooccurrences = pairs.agg(
        count_distinct("text_hash").alias("together"), count("*").alias("shared")
    )
    return cooccurrences.filter(col("together") > 1)


def _find_terms_to_mask(
    corpus: DataFrame, revealing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return, per document, the index of each term to redact and whether to remove or generalise it."""
    term_lookup = Lookup(revealing_terms)
    flagged = corpus.withColumn(
        "has_entity", size(_detect_entities(col("text"), policy)) > 0
    )
    terms = flagged.select(
        "key", "has_entity", posexplode(_terms(col("text"))).alias("index", "term")
    )
    if term_lookup.is_small:
        matches = term_lookup.join(terms, ["term"])
    else:
        # Most documents contain no entity. Join those only against the few proven terms to avoid shuffling their words.
        proven_matches = Lookup(
            term_lookup.rows.dropna(subset="proven_disclosure")
        ).join(terms.filter("NOT has_entity"), ["term"])
        matches = term_lookup.join(terms.filter("has_entity"), ["term"]).unionByName(
            proven_matches
        )
    disclosure = when(col("has_entity"), col("disclosure")).otherwise(
        col("proven_disclosure")
    )
    hit = struct("index", (disclosure >= policy.remove_from).alias("remove"))
    return matches.filter(disclosure.isNotNull()).groupBy("key").agg(collect_set(hit))


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each match. Offsets are cumulative sums of gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            end_offsets,
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _build_span(match: Column, kind: Column, mask: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        kind.alias("kind"),
        mask.alias("mask"),
    )


def _detect_entities(text: Column, policy: SanitisationPolicy) -> Column:
    def apply_detector(detector: Detector) -> Column:
        valid_matches = F.filter(
            _locate_matches(text, detector.pattern),
            lambda match: detector.check(match["value"]),
        )
        kind = lit(detector.kind)
        mask = lit(f"[{detector.kind.upper()}]")
        return _spans_if(
            text.rlike(detector.cue),
            transform(valid_matches, lambda match: _build_span(match, kind, mask)),
        )

    prefilter_pattern = (
        f"[{''.join(dict.fromkeys(detector.cue for detector in policy.detectors))}]"
    )
    return _spans_if(
        text.rlike(prefilter_pattern), concat(*map(apply_detector, policy.detectors))
    )


def _term_spans(text: Column, hits: Column) -> Column:
    def build_term_span(term: Column, should_remove: Column) -> Column:
        placeholder = when(term["value"].rlike(r"\p{N}"), "[NUMBER]").when(
            term["value"].rlike(r"^\p{Lu}"), "[NAME]"
        )
        mask = when(should_remove, "").otherwise(placeholder.otherwise("[WORD]"))
        return _build_span(
            term, when(should_remove, REMOVED).otherwise(GENERALISED), mask
        )

    def build_term_spans(terms: Column) -> Column:
        return transform(
            hits, lambda hit: build_term_span(get(terms, hit["index"]), hit["remove"])
        )

    return _spans_if(
        hits.isNotNull(), let(_locate_matches(text, _TERM_PATTERN), build_term_spans)
    )


def _spans_if(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_TYPE))


def _running_max_end(spans: Column) -> Column:
    """Return, for each sorted span, the maximum end offset of the spans before it, followed by the overall maximum."""
    return running(array_prepend(spans["end"], 0), greatest)


def _merge_spans(entity_spans: Column, term_spans: Column) -> Column:
    """Return all spans sorted by start offset, excluding term spans contained in an entity span."""

    def is_term(span: Column) -> Column:
        return span["kind"].isin(GENERALISED, REMOVED)

    def drop_contained_terms(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda x, i: ~is_term(x) | (x["end"] > max_ends[i])
            ),
        )

    sortable_spans = transform(
        concat(entity_spans, term_spans),
        lambda x: struct(x["start"], -x["end"], is_term(x), x.alias("x")),
    )
    return let(sort_array(sortable_spans)["x"], drop_contained_terms)


def _encode_utf32(text: Column) -> Column:
    """Encode text at a fixed four bytes per code point, so it can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def _utf32_substring(encoded: Column, start: Column, end: Column) -> Column:
    byte_order_mark = lit(b"\x00\x00\xfe\xff")
    byte_slice = substring(encoded, 4 * start + 1, 4 * greatest(end - start, lit(0)))
    return decode(concat(byte_order_mark, byte_slice), "UTF-32")


def _extract_mentions(text: Column, policy: SanitisationPolicy) -> Column:
    """Return, for each entity in a text, a hash of its value and the distinct complete terms in and around it."""
    margin = policy.reach + 1

    def build_mention(padded: Column, span: Column) -> Column:
        value = lower(
            _utf32_substring(padded, span["start"] + margin, span["end"] + margin)
        )
        value = when(
            span["kind"].isin("card", "phone"), _extract_digits(value)
        ).otherwise(value)
        context_terms = split(
            lower(_utf32_substring(padded, span["start"], span["end"] + 2 * margin)),
            _TERM_SEPARATOR_PATTERN,
        )
        complete_terms = let(
            context_terms,
            lambda terms: F.slice(terms, 2, greatest(size(terms) - 2, lit(0))),
        )
        return struct(
            xxhash64(span["kind"], value).alias("entity"),
            array_distinct(complete_terms).alias("terms"),
        )

    def build_mentions(spans: Column) -> Column:
        padded = _encode_utf32(concat(lit(" " * margin), text, lit(" " * margin)))
        return when(
            size(spans) > 0,
            let(
                padded,
                lambda encoded: transform(spans, lambda x: build_mention(encoded, x)),
            ),
        )

    return let(_detect_entities(text, policy), build_mentions)


def _mask_spans(text: Column, spans: Column) -> Column:
    def apply_masks(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            mask = when(span["end"] > max_ends[index], span["mask"]).otherwise("")
            return concat(
                _utf32_substring(encoded, max_ends[index], span["start"]), mask
            )

        suffix = _utf32_substring(
            encoded, element_at(max_ends, -1), (length(encoded) / 4).cast("int")
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        _encode_utf32(text),
        lambda encoded: let(
            _running_max_end(spans), lambda max_ends: apply_masks(encoded, max_ends)
        ),
    )
