"""Detect and redact PII and the terms that disclose it, using only built-in Spark functions.

Masking an address is not enough if a name next to it occurs nowhere else. Following Sánchez and
Batet (2016), a term's disclosure score for an entity is their pointwise mutual information in the
corpus, divided by the entity's information content. At 1, the term alone identifies the entity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.llm.corpus import row_key, unwrap_documents, join_results
from rowmill.llm.joins import join_lookup, salted_join, with_group_aggregates
from rowmill.plans.reuse import materialise

TERM = "term"
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class EntityRecogniser:
    """An entity kind's regex ``pattern``, a prefilter ``hint`` in every match, and a validator."""

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(match)), "").try_cast(
        "array<int>"
    )
    doubled = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = F.aggregate(
        doubled, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    return F.when(F.length(_extract_digits(match)).between(16, 19), luhn_sum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_RECOGNISERS = (
    EntityRecogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: match.isNotNull(),
    ),
    EntityRecogniser(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ipv4_address
    ),
    EntityRecogniser("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number),
    EntityRecogniser("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone_number),
)
SPAN_KINDS = (*(recogniser.name for recogniser in ENTITY_RECOGNISERS), TERM)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for redacting terms that disclose an entity.

    A term co-occurs with an entity in every document that contains both, at any distance. They are
    linked if they ever appear within ``window`` code points, or co-occur in ``min_texts`` distinct
    texts. This prevents a single address from causing every rare word in its text to be redacted.

    A linked term is replaced by its category when its disclosure score reaches ``generalise_at``,
    and removed when it reaches ``remove_at``. This applies to documents where the two co-occur. A
    link seen in ``min_settings`` distinct contexts is not an artefact of one text and its
    duplicates, so the term is redacted across the corpus.
    """

    window: int = 60
    generalise_at: float = 0.9
    remove_at: float = 0.999
    min_settings: int = 3
    min_texts: int = 3


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row with its ``text`` sanitised and the redacted ``spans`` of the original.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and its ``replacement``.
    Spans are sorted in ``SPAN_KINDS`` order, then by start. Entities are the leftmost matches of
    each kind that pass validation, and become placeholders such as ``[EMAIL]``. If spans of
    different kinds overlap, only the first replacement is written. A disclosing term becomes
    ``[NAME]``, ``[NUMBER]`` or ``[WORD]``, or is removed. All counts are corpus-wide, with skewed
    term and entity keys salted.

    Null and empty texts are unchanged and have no spans. Long texts are searched in full. Rows with
    a duplicate or null id each get the spans of their own text, and each counts as a document.
    Other columns pass through, except ``spans``. Empty input produces empty output.
    """
    texts = documents.select(row_key(), F.col("text").cast("string"))
    entities = materialise(_find_entities(texts, policy.window), "entities")
    disclosing_terms = materialise(
        _find_disclosing_terms(texts, entities, policy), "disclosing-terms"
    )
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    spans = entities.select("key", "kind", "start", "end", placeholder).unionByName(
        _find_term_spans(texts, disclosing_terms, policy)
    )

    joined = join_results(documents, materialise(_build_document_edits(spans), "spans"))
    output_columns = {
        "text": F.coalesce(
            _apply_edits(F.col("document.text"), F.col("edits")), "document.text"
        ),
        "spans": F.coalesce("spans", F.array().cast(joined.schema["spans"].dataType)),
    }
    return unwrap_documents(joined, output_columns)


def _search_pattern(kind: str, pattern: Column) -> Column:
    """Return a struct of the pattern's matches in ``text`` and the gaps around them."""
    matches = F.regexp_extract_all("text", pattern, 0).alias("matches")
    return F.struct(
        F.lit(kind).alias("kind"), matches, F.split("text", pattern).alias("gaps")
    )


def _locate_matches(searches: DataFrame, window: int) -> DataFrame:
    """Explode each ``search`` into one row per match, with its offsets and ``nearby`` context.

    Spark has no function that returns all match offsets, so they are computed as a running sum of
    gap and match lengths. Duplicate rows contribute to the sum once and are counted in ``rows``.
    """
    next_gaps = F.slice("gaps", 2, F.size("gaps")).alias("following")
    parts = F.posexplode(F.arrays_zip("matches", "gaps", next_gaps)).alias(
        "place", "part"
    )
    match, before, after = (
        F.col(f"part.{name}") for name in ("matches", "gaps", "following")
    )
    # Drop any word truncated by the context window boundary.
    left = F.regexp_replace(
        F.right(before, F.lit(window + 1)), f"^{_TERM_CHARACTER}+", ""
    )
    right = F.regexp_replace(
        F.left(after, F.lit(window + 1)), rf"{_TERM_CHARACTER}+\z", ""
    )
    context = F.concat_ws(
        " ",
        F.when(F.length(before) > window, left).otherwise(before),
        F.when(F.length(after) > window, right).otherwise(after),
    )
    running_window = Window.partitionBy("key", "kind").orderBy("place")
    return (
        searches.select("key", "search.*")
        .select("key", "kind", parts)
        .filter(match.isNotNull())
        .withColumns({"match": match, "gap": F.length(before), "nearby": context})
        .groupBy("key", "kind", "place", "match", "gap", "nearby")
        .agg(F.count("*").alias("rows"))
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(running_window))
        .withColumn("start", F.col("end") - F.length("match"))
    )


def _extract_terms(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(f"{_TERM_CHARACTER}+"), 0)


def _term_id(term: Column | str) -> Column:
    return F.xxhash64(F.lower(term))


def _find_entities(texts: DataFrame, window: int) -> DataFrame:
    searches = [
        F.when(F.col("text").rlike(r.hint), _search_pattern(r.name, F.lit(r.pattern)))
        for r in ENTITY_RECOGNISERS
    ]
    candidates = texts.filter(
        F.col("text").rlike(f"[{''.join(r.hint for r in ENTITY_RECOGNISERS)}]")
    )
    matches = _locate_matches(
        candidates.select("key", F.explode(F.array(*searches)).alias("search")), window
    )
    match = F.col("match")
    validity_checks = [
        F.when(F.col("kind") == r.name, r.is_valid(match)) for r in ENTITY_RECOGNISERS
    ]
    normalised = F.when(
        F.col("kind").isin("card", "phone"), _extract_digits(match)
    ).otherwise(F.lower(match))
    return matches.filter(F.coalesce(*validity_checks)).select(
        "key",
        "rows",
        "kind",
        "start",
        "end",
        F.xxhash64("kind", normalised).alias("entity"),
        F.transform(_extract_terms("nearby"), lambda term: _term_id(term)).alias(
            "terms"
        ),
    )


def _explode_distinct_terms(texts: DataFrame) -> DataFrame:
    """Return one (``key``, ``term``) row per distinct term in each input row's full text."""
    lowercased = texts.select("key", F.lower("text").alias("text"))
    doc_terms = lowercased.select(
        "key", F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    return doc_terms.withColumn("term", F.xxhash64("term"))


def _find_cooccurrences(
    texts: DataFrame, mentions: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Pair each mention with each ``term`` in its document, adding ``n_term`` and a ``near`` flag.

    Terms outside the context window are included only where they can affect the result: for
    mentions flagged ``recurs``.
    """
    near = mentions.withColumn("term", F.explode("terms")).drop("terms")
    near = salted_join(near, frequencies, ["term"], spread_by="key")
    recurring = mentions.filter("recurs")
    matched_texts = join_lookup(
        texts, recurring.select("key").distinct(), ["key"]
    ).distinct()
    far = (
        salted_join(
            _explode_distinct_terms(matched_texts),
            frequencies,
            ["term"],
            spread_by="key",
        )
        .join(recurring, "key")
        .filter(~F.array_contains("terms", F.col("term")))
        .drop("terms")
    )
    return near.withColumn("near", F.lit(True)).unionByName(
        far.withColumn("near", F.lit(False))
    )


def _find_disclosing_terms(
    texts: DataFrame, entities: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return a map of term to disclosure score for each ``key`` that has disclosing terms."""
    # Duplicates of a text, even edited ones, usually share a context window's first and last words.
    context_hash = F.xxhash64(F.get("terms", 0), F.try_element_at("terms", F.lit(-1)))
    mentions = entities.groupBy("key", "rows", "entity").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"),
        F.min(context_hash).alias("setting"),
    )
    is_recurring = (F.min("key.text_hash") < F.max("key.text_hash")) | F.lit(
        policy.min_texts <= 1
    )
    aggregates = {"n_entity": F.sum("rows"), "recurs": is_recurring}
    mentions = materialise(
        with_group_aggregates(mentions, ["entity"], aggregates, "key"), "mentions"
    )
    doc_terms = _explode_distinct_terms(texts)
    frequencies = materialise(
        doc_terms.groupBy("term").agg(F.count("*").alias("n_term")), "frequencies"
    )
    information = F.log(texts.count() / F.col("n_entity"))

    def score_disclosure(count_col: str) -> Column:
        return F.try_divide(
            information + F.log(F.col(count_col) / F.col("n_term")), information
        )

    # Prune terms too frequent to reach the threshold even if all the entity's documents had them.
    is_candidate = score_disclosure("n_entity") >= policy.generalise_at
    cooccurrences = materialise(
        _find_cooccurrences(texts, mentions, frequencies).filter(is_candidate),
        "contexts",
    )
    is_near = F.col("near")
    pairs = cooccurrences.groupBy("entity", "n_entity", "term", "n_term").agg(
        F.sum("rows").alias("n_both"),
        F.sum(F.when(is_near, F.col("rows")).otherwise(0)).alias("n_near"),
        F.count_distinct("key.text_hash").alias("texts"),
        F.count_distinct("setting").alias("settings"),
        F.count_distinct(F.when(is_near, F.col("setting"))).alias("near_settings"),
    )

    def has_enough_contexts(context_count_col: str, doc_count_col: str) -> Column:
        return F.col(context_count_col) >= F.greatest(
            F.lit(policy.min_settings), F.col(doc_count_col) / 2
        )

    is_established = has_enough_contexts("settings", "n_both") | has_enough_contexts(
        "near_settings", "n_near"
    )
    links = materialise(
        pairs.filter((F.col("n_near") > 0) | (F.col("texts") >= policy.min_texts))
        .withColumn("disclosure", score_disclosure("n_both"))
        .filter(F.col("disclosure") >= policy.generalise_at)
        .select("entity", "term", "disclosure", is_established.alias("established")),
        "disclosures",
    )

    max_disclosure = F.max("disclosure").alias("disclosure")
    local_matches = join_lookup(
        cooccurrences, links, ["entity", "term"], spread_by="key"
    )
    global_terms = links.filter("established").groupBy("term").agg(max_disclosure)
    global_matches = join_lookup(doc_terms, global_terms, ["term"], spread_by="key")
    return (
        local_matches.select("key", "term", "disclosure")
        .unionByName(global_matches)
        .groupBy("key", "term")
        .agg(max_disclosure)
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias(
                "risky"
            )
        )
    )


def _find_term_spans(
    texts: DataFrame, disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Find the spans of each document's disclosing terms, matching case-insensitively."""
    spellings = F.filter(
        F.array_distinct(_extract_terms("text")),
        lambda term: F.col("risky")[_term_id(term)].isNotNull(),
    )
    pattern = F.format_string(
        f"(?<!{_TERM_CHARACTER})(?:%s)(?!{_TERM_CHARACTER})",
        F.array_join("spellings", "|"),
    )
    searches = (
        join_lookup(texts, disclosing_terms, ["key"])
        .withColumn("spellings", F.explode(F.array(spellings)))
        .filter(F.size("spellings") > 0)
        .select("key", _search_pattern(TERM, pattern).alias("search"))
    )
    disclosures = disclosing_terms.select(
        "key", F.explode("risky").alias("term", "disclosure")
    )
    replacement = (
        F.when(F.col("disclosure") >= policy.remove_at, "")
        .when(F.col("match").rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(F.col("match").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    return (
        _locate_matches(searches, window=0)
        .withColumn("term", _term_id("match"))
        .join(disclosures, ["key", "term"])
        .select("key", "kind", "start", "end", replacement.alias("replacement"))
    )


def _build_document_edits(spans: DataFrame) -> DataFrame:
    """Aggregate each document's ``spans`` and their ``edits``, excluding terms inside entities.

    An edit keeps the text from ``resume`` to ``start``, and then appends its replacement.
    """
    kind_order = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind")).alias("order")
    span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), kind_order)
    previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    replacement = F.when(
        F.col("start") >= F.col("resume"), F.col("replacement")
    ).otherwise("")
    edit = F.struct("start", "resume", "end", replacement.alias("replacement"))
    span = F.struct(
        kind_order, F.struct("kind", "start", "end", "replacement").alias("span")
    )
    return (
        spans.withColumn("resume", F.coalesce(previous_end, F.lit(0)))
        .filter((F.col("kind") != TERM) | (F.col("end") > F.col("resume")))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(span))["span"].alias("spans"),
            F.sort_array(F.collect_list(edit)).alias("edits"),
        )
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply the edits to the text, using UTF-32 for constant-time code point indexing."""

    def apply_to_encoded(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            data = F.substr(
                encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # Prepend a byte order mark for the decoder to strip, so one in the text is preserved.
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), data), "UTF-32")

        segments = F.transform(
            edits,
            lambda edit: F.concat(
                decode_slice(edit["resume"], edit["start"]), edit["replacement"]
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            decode_slice(F.array_max(edits["end"]), F.length(text)),
        )

    return F.when(
        edits.isNotNull(),
        F.transform(F.array(F.encode(text, "UTF-32")), apply_to_encoded)[0],
    )
