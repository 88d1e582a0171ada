"""Extract identifier mentions and their context patterns from a single text."""

from __future__ import annotations

from collections.abc import Iterator

import regex

KINDS = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching linear on long alphanumeric runs without changing the matches.
_SEED_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# The seed patterns merge adjacent numbers into one match that fails validation. These match them individually.
_NON_SEED_PATTERNS = {
    "card": regex.compile(r"(?<![\w.])[0-9]{13,19}(?!\w)"),
    "phone": regex.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?= [0-9])"),
}

# Candidate identifiers: an obfuscated email address, groups of digits, or a single token containing a digit or an @.
_CANDIDATE = regex.compile(
    r"""(?<![\w@%+.-])
    (?: [\w.%+-]++ \ ?[\[(]at[\])]\ ? [\w-]++ (?: (?:\.|\ ?[\[(]dot[\])]\ ?) [\w-]++ )++
      | \+?\(?[0-9]++ (?: [\ ().-]{1,2} [0-9]++ (?![\w@]) )++
      | (?=(?:[^\W0-9]|[.%+-])*+[0-9@]) [\w@%+-]++ (?:\.[\w@%+-]++)*+
    )""",
    regex.VERBOSE | regex.IGNORECASE,
)
_ADDRESS = regex.compile(r"@\w\w|[\[(]at[\])]", regex.IGNORECASE)
_DATE = regex.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([.-])[0-9]{1,2}\1[0-9]{4}"
)
_CONTEXT_TOKEN = regex.compile(r"\w+|[:=]")
# Short words such as "the" are uninformative, so a pattern needs a longer word or a label followed by ":" or "=".
_INFORMATIVE_CONTEXT = regex.compile(r"\p{L}{4}|\p{L} [:=]")
_CONTEXT_CHARACTERS = 48
_MIN_DIGITS = 6

# A text or line that doesn't match cannot contain a mention. The regex behaves the same in Spark and Python.
MENTION_PREFILTER_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]"
_MENTION_PREFILTER = regex.compile(MENTION_PREFILTER_PATTERN)


def _extract_digits(value: str) -> str:
    return "".join(character for character in value if "0" <= character <= "9")


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        return 13 <= len(_extract_digits(value)) <= 19 and _passes_luhn(
            _extract_digits(value)
        )
    return kind == "email" or 9 <= len(_extract_digits(value)) <= 15


def _is_candidate_identifier(value: str) -> bool:
    digit_count = len(_extract_digits(value))
    is_code = (
        digit_count >= 2 and len(value) >= _MIN_DIGITS and any(map(str.isalpha, value))
    )
    return (
        bool(_ADDRESS.search(value))
        or is_code
        or (digit_count >= _MIN_DIGITS and not _DATE.fullmatch(value))
    )


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return a span's contexts, with _ as its placeholder: one to three tokens before, two after, one on each side."""
    before = _CONTEXT_TOKEN.findall(
        line[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
    )
    after = _CONTEXT_TOKEN.findall(line[end : end + _CONTEXT_CHARACTERS].lower())
    contexts = (
        " ".join([*before[len(before) - num_before :], "_", *after[:num_after]])
        for num_before, num_after in ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
        if num_before <= len(before) and num_after <= len(after)
    )
    return [context for context in contexts if _INFORMATIVE_CONTEXT.search(context)]


def _find_spans(line: str) -> Iterator[tuple[str | None, int, int, bool]]:
    matched_mask = bytearray(len(line))
    for patterns, is_seed in (
        (_SEED_PATTERNS, True),
        (_NON_SEED_PATTERNS, False),
        ({None: _CANDIDATE}, False),
    ):
        for kind, pattern in patterns.items():
            for match in pattern.finditer(line):
                start, end = match.span()
                is_mention = (
                    _is_valid(kind, match[0])
                    if kind
                    else _is_candidate_identifier(match[0])
                )
                if is_mention and (is_seed or 1 not in matched_mask[start:end]):
                    matched_mask[start:end] = b"\1" * (end - start)
                    yield kind, start, end, is_seed


def find_mentions(text: str) -> list[tuple]:
    """Return (kind, start, end, is_seed, value, patterns) per mention. Unvalidated candidates have a kind of None."""
    mentions, offset = [], 0
    for line in text.split("\n"):
        if _MENTION_PREFILTER.search(line):
            mentions += [
                (
                    kind,
                    offset + start,
                    offset + end,
                    is_seed,
                    line[start:end].lower(),
                    _extract_context_patterns(line, start, end),
                )
                for kind, start, end, is_seed in _find_spans(line)
            ]
        offset += len(line) + 1
    return mentions
