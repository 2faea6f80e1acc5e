"""Tests for PII detection. All addresses and numbers in this file are synthetic."""

import random
import re
from itertools import pairwise

from hearthlake.llm.pii import find_personal_data
from hearthlake.llm.queries import personal_data
from hearthlake.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    VOCABULARY,
    assert_native,
    documents,
    random_text,
    sha256,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_non_seed_spans(spark, texts, **options):
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return sorted(
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if not span.is_seed
    )


def test_seed_spans_match_reference_rules(spark):
    fragments = [
        *"@@..++-_ 🙂é\n(",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "4111 1111",
        "1" * 8,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        "+4111111111111111 x",
    ]
    rows = [
        *enumerate(texts),
        (None, "🙂 4111-1111-1111-1111"),
        *[(7, "+4222222222222")] * 2,
    ]
    result = find_personal_data(
        with_clashing_columns(documents(spark, rows)), max_passes=0
    )
    expected = [
        (i, [(*seed, True, 1.0) for seed in find_seed_spans(text)]) for i, text in rows
    ]
    assert {span[0] for _, spans in expected for span in spans} == set(RULES)
    assert_same_rows(result, expected)


def test_handles_long_character_runs_and_many_matches(spark):
    texts = ["1" * 300_000, "a" * 300_000 + "@", "x@" + "a." * 100_000 + "b"]
    texts.append("at 10.0.0.1, " * 20_000)
    span_counts = find_personal_data(documents(spark, texts)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_same_rows(span_counts, enumerate([0, 0, 1, 20_000]))


def test_bootstrapping_discovers_new_identifiers_over_multiple_passes(spark):
    local_numbers = [f"555-01{number:02d}" for number in range(20)]
    texts = [
        f"{random_text(n, 3)} please call +1 202 555 {n:04d} {random_text(-n, 3)}"
        for n in range(1, 90)
    ]
    texts += [f"please call {number}\nhotline {number}" for number in local_numbers]
    texts += [f"write to user{number}@example.com" for number in range(9)]
    texts += [
        "hotline 555-0999",
        "write to jo [at] example [dot] org",
        "again: 555-0100",
    ]
    texts += ["order 555-0777 shipped", "write to 555-0888", "please call me"]
    first_pass = [
        ("phone", number) for number in [*local_numbers, *local_numbers, "555-0100"]
    ]
    first_pass += [("email", "jo [at] example [dot] org")]
    assert find_non_seed_spans(spark, texts, max_passes=1) == sorted(first_pass)
    assert find_non_seed_spans(spark, texts) == sorted(
        [*first_pass, ("phone", "555-0999")]
    )


def test_bootstrapping_converges_on_long_pattern_chain(spark):
    # Synthetic numbers. Each has a unique context word that also precedes the previous step's numbers.
    seeds = [f"+1 202 555 01{n:02d}" for n in range(40)]
    steps = [[f"555-{step}{n:03d}" for n in range(40)] for step in range(6)]
    context_words, texts = iter(VOCABULARY), []
    for known, unknown in pairwise([seeds, *steps]):
        for new_number, context_word in zip(unknown, context_words):
            texts += [f"{context_word} {number}" for number in [*known, new_number]]
    assert set(find_non_seed_spans(spark, texts)) == {
        ("phone", number) for step in steps for number in step
    }


def test_ignores_patterns_supported_by_duplicates_or_mixed_pii_types(spark):
    texts = ["dial +1 202 555 0100"] * 50 + ["dial 555-0123", "see 555-0456"]
    texts += [f"see +1 202 555 02{n:02d} or see 10.0.0.{n}" for n in range(30)]
    assert find_non_seed_spans(spark, texts) == []


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_seeds_with_few_discoveries(spark, sample_dir):
    def summarize_seeds(doc_id, text):
        seeds = find_seed_spans(text)
        counts = [sum(seed[0] == kind for seed in seeds) for kind in RULES]
        return (
            doc_id,
            *counts,
            sha256(",".join(":".join(map(str, seed)) for seed in seeds)),
        )

    result = personal_data(spark, sample_dir)
    assert_native(result)
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        result.drop("spans", "n_discovered"), [summarize_seeds(*row) for row in rows]
    )
    assert result.filter("n_discovered > 0").count() <= 1
