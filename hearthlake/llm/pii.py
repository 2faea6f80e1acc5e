"""PII detection by bootstrapped contextual extraction, using only DataFrame functions.

Strict rules find the seeds: email addresses, IPv4 addresses, card numbers and phone numbers. Much
PII, such as a local phone number or "name [at] host", matches no strict rule but appears in the
same contexts. The approach follows Agichtein and Gravano's Snowball (2000):

1. Extract lexical patterns from the words around each seed and each loosely matched candidate.
   Patterns and the distinct values they occur with form a bipartite graph.
2. Score each pattern's confidence for a kind as the fraction of its values known to be that kind.
3. Label candidates that occur with a high-confidence pattern. They inherit that confidence and
   support their other patterns in the next pass.

Each value is counted once regardless of duplicate documents, and only its digest is stored.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    forall,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nvl2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from hearthlake.llm.expressions import array_sum, let, short_digest
from hearthlake.llm.tables import id_and_text, checkpoint_step
from hearthlake.operators.joins import null_safe_join

# Strict regexes. Lookbehinds and possessive quantifiers do not change what matches; they keep
# matching time linear and stack depth constant on very long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(SEED_REGEXES)

# Loose regexes: an internationalized or obfuscated email, an IPv6 address, or six or more digits.
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CANDIDATE_REGEX = "|".join(
    [
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++)*+",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?!\w)",
        r"(?<![\p{L}\d])[+(]?\d(?:[ ()\[\]./-]{0,3}+\d){5,}+",
    ]
)
_CONTEXT_CHARS = 64
# An unknown value may be undiscovered PII, so it penalizes a pattern less than a wrong kind does.
_UNKNOWN_WEIGHT = 0.25


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.8, max_passes: int | None = None
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in each text, sorted by kind (`KINDS` order) and start.

    A span has `kind`, `start` and `end` (zero-based code point offsets, end exclusive), `is_seed`
    and `confidence`. Seeds are the leftmost matches of `SEED_REGEXES` that pass validation: IP
    octets up to 255, 13 to 19 card digits with a valid Luhn checksum, or 9 to 15 phone digits.
    Seeds of different kinds may overlap; a discovered span never overlaps another span.

    A value discovered in any document is flagged in all of them, at any number of hops from a seed.
    Confidence ties go to the kind that sorts last alphabetically. Bootstrapping runs to convergence
    unless `max_passes` limits the number of hops; 0 returns only seeds.

    Each input row produces one output row regardless of text length, so ids may be null or
    duplicated. Null and empty texts have no spans. Empty input returns no rows. Other columns are
    ignored.
    """
    mentions = _extract_mentions(docs)
    discovered = _bootstrap(mentions, min_confidence, max_passes)
    kind = coalesce("seed_kind", "kind")
    is_seed = col("seed_kind").isNotNull()
    span = struct(
        array_position(lit(KINDS), kind).alias("rank"),
        kind.alias("kind"),
        "start",
        "end",
        is_seed.alias("is_seed"),
        when(is_seed, 1.0).otherwise(col("confidence")).alias("confidence"),
    )
    spans = sort_array(collect_list(when(kind.isNotNull(), span)))
    # Placeholder rows for texts without mentions bypass the join.
    labelled_mentions = null_safe_join(
        mentions.dropna(subset="value"), discovered, ["value"], "left"
    )
    return (
        labelled_mentions.unionByName(
            mentions.filter("value IS NULL"), allowMissingColumns=True
        )
        .groupBy("row", "doc_id")
        .agg(
            transform(spans, lambda ranked_span: ranked_span.dropFields("rank")).alias(
                "spans"
            )
        )
        .drop("row")
    )


def _bootstrap(
    mentions: DataFrame, min_confidence: float, max_passes: int | None
) -> DataFrame:
    """Label candidates using high-confidence patterns; return `value`, `kind` and `confidence`."""
    edge_columns = (
        explode("patterns").alias("pattern"),
        "value",
        "seed_kind",
        "possible_kinds",
    )
    graph = checkpoint_step(mentions.select(*edge_columns).distinct())
    discovered = graph.selectExpr(
        "value", "seed_kind AS kind", "1D AS confidence"
    ).limit(0)
    # The loop terminates because each pass labels only unknown values and never removes a label.
    for _ in count() if max_passes is None else range(max_passes):
        edges = null_safe_join(graph, discovered, ["value"], "left").withColumns(
            {
                "kind": coalesce("seed_kind", "kind"),
                "confidence": nvl2("seed_kind", lit(1.0), "confidence"),
            }
        )
        patterns = _score_patterns(edges).filter(col("confidence") >= min_confidence)
        unlabelled_edges = edges.filter("kind IS NULL").select(
            "pattern", "value", "possible_kinds"
        )
        new_values = checkpoint_step(
            null_safe_join(unlabelled_edges, patterns, ["pattern"])
            .filter(array_contains("possible_kinds", col("kind")))
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("value", "best.kind", "best.confidence")
        )
        if new_values.isEmpty():
            break
        discovered = discovered.unionByName(new_values)
    return discovered


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Return each `pattern` with its most likely `kind` and the `confidence` for that kind.

    The denominator has a pseudocount of one, so high confidence requires several distinct values.
    """
    smoothed_count = (
        F.count("kind") + _UNKNOWN_WEIGHT * count_if(col("kind").isNull()) + 1
    )

    def score_kind(kind: str) -> Column:
        support = F.sum(when(col("kind") == kind, col("confidence")).otherwise(0.0))
        confidence = F.round(support / smoothed_count, 6)
        return struct(confidence.alias("confidence"), lit(kind).alias("kind"))

    best_score = greatest(*map(score_kind, KINDS)).alias("best")
    return edges.groupBy("pattern").agg(best_score).select("pattern", "best.*")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that does not overlap a seed.

    Rejected matches and texts without matches produce rows with a null `value`, so every input
    row, identified by `row`, appears at least once.
    """
    text = col("text")
    regexes = {**SEED_REGEXES, "candidate": _CANDIDATE_REGEX}
    matches = concat(
        *(_extract_matches(text, name, regex) for name, regex in regexes.items())
    )
    may_contain_pii = text.rlike(r"[0-9@]|[\[(]at[\])]|:\p{XDigit}")
    indexed_docs = id_and_text(docs).withColumn("row", monotonically_increasing_id())
    mentions = indexed_docs.select(
        "row", "doc_id", inline_outer(when(may_contain_pii, matches))
    )
    value, regex_name = col("value"), col("form")
    # Checkpoint the nondeterministic row ids before any shuffle depends on them.
    mentions = checkpoint_step(
        mentions.select(
            *("row", "doc_id", "form", "index", "gap"),
            length(value).alias("length"),
            short_digest(value).alias("value"),
            when(_is_valid(regex_name, value), regex_name).alias("seed_kind"),
            when(regex_name == "candidate", _possible_kinds(value)).alias(
                "possible_kinds"
            ),
            _context_patterns(col("before"), col("after")).alias("patterns"),
        )
    )

    match_window = Window.partitionBy("row", "form").orderBy("index")
    end = F.sum(col("gap") + col("length")).over(match_window)
    with_offsets = mentions.repartition("row").withColumns(
        {"start": end - col("length"), "end": end}
    )
    is_seed = col("seed_kind").isNotNull()
    doc_window = Window.partitionBy("row")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (
        (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    is_eligible = is_seed | ((size("possible_kinds") > 0) & ~overlaps_seed)
    return checkpoint_step(
        with_offsets.withColumn("counts", is_eligible).select(
            *("row", "doc_id", "start", "end", "seed_kind", "possible_kinds"),
            *(
                when(col("counts"), col(name)).alias(name)
                for name in ("value", "patterns")
            ),
        )
    )


def _extract_matches(text: Column, regex_name: str, regex: str) -> Column:
    """Extract regex matches, each with the length of the preceding gap and its surrounding text."""
    return let(
        split(text, regex),
        lambda gaps: transform(
            regexp_extract_all(text, lit(regex), 0),
            lambda value, index: struct(
                lit(regex_name).alias("form"),
                index.alias("index"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        ),
    )


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid(regex_name: Column, value: Column) -> Column:
    """Return whether a seed regex match passes validation for its kind."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    n_digits = length(_digits(value))
    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    passes_luhn = array_sum(transform(reversed_digits, luhn_term)) % 10 == 0
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(regex_name == "ip", has_valid_octets)
        .when(regex_name == "card", n_digits.between(13, 19) & passes_luhn)
        .when(regex_name == "phone", n_digits.between(9, 15))
        .otherwise(regex_name == "email")
    )


def _possible_kinds(value: Column) -> Column:
    """Return the kinds compatible with a candidate's format. Context patterns disambiguate them."""
    n_digits = length(_digits(value))
    is_number = ~value.rlike(r"[\p{L}@:]")
    format_checks = {
        "email": value.rlike(_AT),
        "ip": value.contains(":")
        | value.rlike(r"^\d{1,3}(?:[^\d\p{L}]{1,3}\d{1,3}){3}$"),
        "card": is_number & n_digits.between(12, 19),
        "phone": is_number & n_digits.between(6, 15),
    }
    return array_compact(
        array(*(when(check, kind) for kind, check in format_checks.items()))
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's patterns from one or two words before it, after it, or one on each side."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def build_patterns(context_words: Column) -> Column:
        far_left, left = (
            try_element_at(context_words[0], lit(index)) for index in (-2, -1)
        )
        right = get(context_words[1], 0)
        far_right = get(context_words[1], 1)
        space, placeholder = lit(" "), lit(" _ ")
        templates = [
            (left, placeholder),
            (far_left, space, left, placeholder),
            (left, placeholder, right),
            (placeholder, right),
            (placeholder, right, space, far_right),
        ]
        patterns = array(*(concat(*template) for template in templates))
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    return let(array(tokenize(before), tokenize(after)), build_patterns)
