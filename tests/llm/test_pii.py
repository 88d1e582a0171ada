"""All addresses and numbers in these tests are synthetic."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from castline.llm.pii import BootstrapSettings, find_personal_data, redact
from castline.llm.pii_mentions import KINDS, find_mentions
from tests import support
from tests.llm.support import TEXTS_SCHEMA, collect_column_by_id, create_texts_df
from tests.support import collect_rows, collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_seed_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.-+ ()\n0é🙂",
    "b.c",
    "@x.y",
    "255",
    "256",
    "0007",
    "1.2.",
    "4111",
    "1111",
    "+49 30",
    "4111111111111111",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_seeds_equal_valid_reference_regex_matches(text):
    seeds = [mention[:3] for mention in find_mentions(text) if mention[3]]
    assert sorted(
        seeds, key=lambda seed: (KINDS.index(seed[0]), seed[1])
    ) == find_reference_seed_spans(text)


def test_scans_long_repetitive_text_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "a.",
        "1 ",
        "1.",
        "+1",
        "a@",
        "a..",
        "-.",
        "1(",
        "1 1x",
        "é1",
    ):
        assert "a@b.cd" in [
            value for *_, value, _ in find_mentions(fragment * 100_000 + "x, a@b.cd")
        ]
    assert time.process_time() - start_time < 30


def collect_detected_pii(df):
    spans = (
        (row["text"], span)
        for row in collect_rows(df)
        for span in row["pii_spans"]
        if not span["is_seed"]
    )
    return sorted(
        (span["kind"], text[span["start"] : span["end"]]) for text, span in spans
    )


def test_bootstrapping_learns_new_patterns_from_detected_identifiers(spark):
    local_numbers = [f"030 55512{number}" for number in range(10, 18)]
    texts = [
        *(f"Please ring me on +49 30 55500{number}" for number in range(10, 50)),
        *(f"🙂 ring me on {number}" for number in local_numbers),
        *(f"Hotline: {number}" for number in local_numbers),
        "Hotline: 0800 555999",
        "It was 030 5551210, I think",
        *(f"write to user{number}@example.org" for number in range(6)),
        "write to ann [at] example [dot] org",
        "order number 12345678 of 2024-05-06",
        "ring me on Monday",
    ]
    expected_phones = sorted(
        ("phone", number)
        for number in [*local_numbers, *local_numbers, local_numbers[0]]
    )
    expected_first_pass = [("email", "ann [at] example [dot] org"), *expected_phones]
    docs_df = create_texts_df(spark, texts)
    assert (
        collect_detected_pii(
            find_personal_data(docs_df, settings=BootstrapSettings(max_passes=1))
        )
        == expected_first_pass
    )
    with support.settings(spark, support.LARGE_INPUT_CONF):
        assert collect_detected_pii(find_personal_data(docs_df)) == [
            *expected_first_pass,
            ("phone", "0800 555999"),
        ]


def test_learns_no_patterns_from_duplicates_or_ambiguous_or_empty_contexts(spark):
    texts = [
        *["server 10.0.0.1"] * 50,
        "server 12345678",
        *(
            f"number {value}"
            for n in range(10, 15)
            for value in (f"+1 202 555 01{n}", f"777000{n}")
        ),
        *(f"the +1 202 555 02{n}" for n in range(10, 30)),
        "the 87654321",
    ]
    assert collect_detected_pii(find_personal_data(create_texts_df(spark, texts))) == []


def test_redaction_merges_overlapping_spans_and_preserves_texts_without_pii(spark):
    texts = [
        "é a@b.cd, 10.0.0.1 and 4111 1111 1111 1111.",
        "+12025550100@sms.example.org!",
        "v2.0",
        "",
        None,
    ]
    redacted = collect_column_by_id(
        redact(
            find_personal_data(
                create_texts_df(spark, [*texts, "x " * 500_000 + "a@b.cd"])
            )
        ),
        "text",
    )
    assert redacted == [
        "é [EMAIL], [IP] and [CARD].",
        "[EMAIL]!",
        "v2.0",
        "",
        None,
        "x " * 500_000 + "[EMAIL]",
    ]


def test_adjacent_phone_and_card_numbers_are_detected_as_non_seeds():
    mentions = [
        mention[:4]
        for mention in find_mentions("+1 (202) 555-0100 4111111111111111 10.0.0.1")
    ]
    assert mentions == [
        ("ip", 35, 43, True),
        ("card", 18, 34, False),
        ("phone", 0, 17, False),
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a@b.cd"),
        (1, "a@b.cd"),
        (1, "at 1.1.1.1"),
        (None, " a@b.cd"),
        (None, None),
    ]
    schema = f"{TEXTS_SCHEMA}, pii_spans string, kind int, document int"
    docs_df = spark.createDataFrame([(*row, "x", 7, 8) for row in rows], schema)
    result_df = find_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_tuples(result_df, "doc_id", "pii_spans.start", "kind") == [
        (1, [0], 7),
        (1, [0], 7),
        (1, [3], 7),
        (None, [1], 7),
        (None, [], 7),
    ]
    assert collect_rows(redact(find_personal_data(docs_df.limit(0)))) == []
