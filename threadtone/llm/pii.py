"""Detect and redact PII, and the terms that reveal it, using only built-in Spark functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking them
is not enough if a name or street co-occurs with one and rarely appears elsewhere. An entity c has
information content -log p(c), of which a term t discloses the pointwise mutual information
log(p(c, t) / (p(c) p(t))), where probabilities are relative document frequencies. The disclosed fraction
is the term's disclosure: 1 means that the term implies the entity, 0 that they are independent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from threadtone.llm.columns import to_valid_text
from threadtone.llm.spans import (
    find_matches,
    let,
    replace_spans,
    span,
    matches_to_spans,
)
from threadtone.operators.skew import (
    SizedTable,
    join_lookup,
    enable_skew_split,
    salted_join,
    unique_column_name,
)
from threadtone.scratch import materialize

# Lookbehinds and possessive quantifiers limit backtracking, so long character runs cause neither
# quadratic time nor deep recursion. The matches are the same as for the unoptimized patterns.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_IDENTIFIER = "identifier"
# Revealing terms are hashed into this many slots, a bounded-size prefilter that drops other terms before any shuffle.
_FILTER_SLOTS = 1 << 22
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for classifying a term as revealing.

    A term co-occurs with an entity if both appear in the same document. This must hold in ``min_contexts`` distinct
    texts, with the term not just part of that entity, to rule out coincidences and exact duplicates. A term is
    replaced by its class once its disclosure reaches ``generalise_at``, and deleted once it reaches ``remove_at``.
    """

    min_contexts: int = 3
    generalise_at: float = 0.95
    remove_at: float = 1.0


def find_revealing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig(), text: str = "text"
) -> DataFrame:
    """Return each lowercased ``term`` in the corpus that reveals an entity, with its maximum ``disclosure``.

    Entities, terms and their pairs are all counted at document level. A pair is pruned only if its entity
    and term counts already rule out the threshold. Null and duplicate texts count as documents, but
    duplicates are paired only once. An entity that appears in every document carries no information.
    """
    doc_count = docs.count()
    texts = docs.select(to_valid_text(text).alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        return 1 - try_divide(
            log(col("with_term") / cooccurrence_count),
            log(doc_count / col("with_entity")),
        )

    # Above this document frequency, a term misses the threshold even if it is in every document with the entity.
    max_doc_freq = (
        col("with_entity")
        * F.pow(doc_count / col("with_entity"), 1 - config.generalise_at)
        * _ROUNDING_MARGIN
    )
    mentions = materialize(
        _find_frequent_entity_mentions(texts, config.min_contexts).withColumn(
            "most", max_doc_freq
        ),
        "attested",
    )
    is_candidate = col("with_term") <= col("most")

    terms = texts.select(explode(_extract_terms(col("text"))).alias("term")).groupBy(
        "term"
    )
    terms = terms.agg(count("*").alias("with_term")).filter(
        col("with_term") >= config.min_contexts
    )
    freq_limits = SizedTable.of(
        mentions.groupBy("digest").agg(F.max("most").alias("most")), "bounds"
    )
    entity_texts = texts.join(
        broadcast(freq_limits.rows) if freq_limits.fits_broadcast else freq_limits.rows,
        "digest",
    )
    entity_texts = enable_skew_split(entity_texts, "digest").dropDuplicates(["digest"])
    occurrences = entity_texts.select(
        "digest", "most", inline(_extract_term_occurrences(col("text")))
    )
    occurrences = materialize(
        join_lookup(occurrences, terms, "term", spread_by="digest")
        .filter(is_candidate)
        .drop("most"),
        "uses",
    )

    pairs = salted_join(mentions, occurrences, ["digest"]).filter(is_candidate)
    is_context_term = col("outside") | ~array_contains("spelling", col("term"))
    pair_stats = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        compute_disclosure(F.sum("copies")).alias("disclosure"),
        count_if(is_context_term).alias("contexts"),
    )
    frequent_pairs = pair_stats.filter(col("contexts") >= config.min_contexts)
    revealing_pairs = frequent_pairs.filter(col("disclosure") >= config.generalise_at)
    return materialize(
        revealing_pairs.groupBy("term").agg(F.max("disclosure").alias("disclosure")),
        "revealing-terms",
    )


def find_personal_data(
    docs: DataFrame,
    terms: DataFrame,
    config: DisclosureConfig = DisclosureConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``spans``: all entities in each text, ordered by kind and start, followed by its revealing ``terms``.

    IP address octets must be at most 255, card numbers need 13 to 19 digits and a valid Luhn checksum,
    and phone numbers need 9 to 15 digits. A term's kind is ``identifier`` if it should be deleted, otherwise
    its class: ``number``, ``name`` or ``word``. Spans of different kinds may overlap. Null and empty
    texts have no spans. Ids are only used to distribute work, so they may be null or duplicated. Other
    columns pass through, and an existing ``spans`` column is overwritten.
    """
    annotated_docs, spans, temp_columns = _annotate_pii_spans(
        docs, terms, config, doc_id, text
    )
    return annotated_docs.withColumn("spans", spans).drop(*temp_columns)


def redact_pii(
    docs: DataFrame,
    terms: DataFrame,
    config: DisclosureConfig = DisclosureConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Delete the identifiers found by :func:`find_personal_data` and replace other spans with their kind, such as ``[EMAIL]``.

    Texts without spans, including null texts, and all other columns are left unchanged.
    """

    def build_replacement(pii_span: Column) -> Column:
        return when(pii_span["kind"] == _IDENTIFIER, "").otherwise(
            concat(lit("["), upper(pii_span["kind"]), lit("]"))
        )

    annotated_docs, spans, temp_columns = _annotate_pii_spans(
        docs, terms, config, doc_id, text
    )
    return annotated_docs.withColumn(
        text, replace_spans(col(text), spans, build_replacement)
    ).drop(*temp_columns)


def _find_entities(text: Column) -> Column:
    """Return the validated matches of each entity pattern, with their values."""
    validators = {
        "email": lambda match: lit(True),
        "ip": lambda match: forall(
            split(match["value"], r"\."), lambda octet: octet.cast("double") <= 255
        ),
        "card": lambda match: length(_extract_digits(match)).between(13, 19)
        & _passes_luhn(_extract_digits(match)),
        "phone": lambda match: length(_extract_digits(match)).between(9, 15),
    }
    email_matches, *numeric_matches = (
        F.filter(find_matches(text, pattern, kind), validators[kind])
        for kind, pattern in ENTITY_PATTERNS.items()
    )
    return concat(
        when(text.contains("@"), email_matches).otherwise(array()),
        when(text.rlike("[0-9]"), concat(*numeric_matches)).otherwise(array()),
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match["value"], "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(number), ""), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _extract_term_occurrences(text: Column) -> Column:
    """Return each distinct ``term`` in a text and whether it occurs ``outside`` the entity spans."""

    def flag_terms(terms: Column, is_outside: bool) -> Column:
        return transform(
            terms,
            lambda term: struct(term.alias("term"), lit(is_outside).alias("outside")),
        )

    def classify_terms(term_arrays: Column) -> Column:
        terms = term_arrays[0]
        outside_terms = term_arrays[1]
        return concat(
            flag_terms(array_intersect(terms, outside_terms), True),
            flag_terms(array_except(terms, outside_terms), False),
        )

    masked_text = replace_spans(
        text, matches_to_spans(_find_entities(text)), lambda _: lit(" ")
    )
    return let(array(_extract_terms(text), _extract_terms(masked_text)), classify_terms)


def _find_frequent_entity_mentions(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per distinct text and hashed ``entity``, for entities in at least ``min_texts`` distinct texts.

    Includes the text's row count (``copies``), and the entity's terms there (``spelling``) and document frequency (``with_entity``).
    """

    def to_mention(match: Column) -> Column:
        normalized_value = when(
            match["kind"].isin("card", "phone"), _extract_digits(match)
        ).otherwise(lower(match["value"]))
        return struct(
            md5(normalized_value).alias("entity"), match["value"].alias("written")
        )

    matches = texts.select(
        "digest", posexplode(transform(_find_entities(col("text")), to_mention))
    )
    match_counts = matches.groupBy("digest", "pos", "col.entity", "col.written").count()
    entity_terms = _extract_terms(concat_ws(" ", collect_set("written")))
    mentions = match_counts.groupBy("digest", "entity").agg(
        F.max("count").alias("copies"), entity_terms.alias("spelling")
    )
    mentions = materialize(mentions, "mentions")
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), count("*").alias("texts")
    )
    return join_lookup(
        mentions,
        entity_counts.filter(col("texts") >= min_texts).drop("texts"),
        "entity",
        spread_by="digest",
    )


def _annotate_pii_spans(
    docs: DataFrame, terms: DataFrame, config: DisclosureConfig, doc_id: str, text: str
) -> tuple[DataFrame, Column, tuple[str, str]]:
    """Return the documents joined to their revealing terms, a spans expression, and the temporary column names."""
    join_key = unique_column_name(docs, "doc")
    disclosures_column = unique_column_name(docs, "held")
    # Hash collisions are harmless: colliding documents are just searched for each other's terms as well.
    keyed_docs = docs.withColumn(join_key, xxhash64(doc_id, text))
    occurrences = keyed_docs.select(
        join_key, explode(_extract_terms(to_valid_text(text))).alias("term")
    )
    slot = pmod(xxhash64("term"), lit(_FILTER_SLOTS))
    occupied_slots = broadcast(terms.select(slot.alias("slot")).distinct())
    candidates = materialize(
        occurrences.withColumn("slot", slot)
        .join(occupied_slots, "slot", "left_semi")
        .drop("slot"),
        "suspects",
    )
    matched_terms = join_lookup(
        candidates, terms.select("term", "disclosure"), "term", spread_by=join_key
    )
    doc_disclosures = matched_terms.groupBy(join_key).agg(
        map_from_entries(collect_set(struct("term", "disclosure"))).alias(
            disclosures_column
        )
    )

    def classify_match(match: Column) -> Column:
        term = match["value"]
        disclosure = try_element_at(disclosures_column, lower(term))
        term_class = (
            when(term.rlike(r"\p{N}"), "number")
            .when(term.rlike(r"^\p{Lu}"), "name")
            .otherwise("word")
        )
        kind = when(disclosure >= config.remove_at, _IDENTIFIER).when(
            disclosure >= config.generalise_at, term_class
        )
        return span(kind, match["start"], match["end"])

    def find_spans(doc_text: Column) -> Column:
        term_spans = transform(
            find_matches(doc_text, _TERM_PATTERN, "term"), classify_match
        )
        revealing_spans = F.filter(
            term_spans, lambda term_span: term_span["kind"].isNotNull()
        )
        return concat(
            matches_to_spans(_find_entities(doc_text)),
            when(isnotnull(disclosures_column), revealing_spans).otherwise(array()),
        )

    annotated_docs = join_lookup(
        keyed_docs, doc_disclosures, join_key, spread_by=doc_id, how="left"
    )
    return (
        annotated_docs,
        let(to_valid_text(text), find_spans),
        (join_key, disclosures_column),
    )
