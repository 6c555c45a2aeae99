"""Extract identifiers from a text: PII validated by its format, and candidates that must be confirmed by context.

A candidate resembles an identifier, matches the shape of a caller-provided seed, or fills the slot of a
high-confidence context pattern.
"""

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import accumulate, groupby

# (kind, start, end, value, context patterns). The kind is None for a candidate.
Mention = tuple[str | None, int, int, str, list[str]]

# Standard PII regexes, written so that a failed match is not retried from every character of a long run.
_PII_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PII_KINDS = tuple(_PII_PATTERNS)

_AT_SIGN = re.compile(r"@|\[at\]|\(at\)")
_DIGIT = re.compile("[0-9]")

# Digit groups or a word, plus any suffixes attached without whitespace. No branch fails after consuming a long run.
_SUFFIX_PATTERN = r"(?:(?:[.:@+/-]{1,2}|[\[(](?:at|dot)[\])])\w++)*+"
_CANDIDATE_PATTERN = re.compile(
    r"(?:[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++(?![\w@]))++|\w++)" + _SUFFIX_PATTERN
)
_LEAST_LENGTH, _LEAST_DIGITS = 6, 4

# A slot value is two to four capitalised words, or any single word.
_SLOT_VALUE_PATTERN = (
    r"[A-ZÀ-Þ][\w'-]*+(?: [A-ZÀ-Þ][\w'-]*+){1,3}|[@#+]?\w++" + _SUFFIX_PATTERN
)

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]+")
_CONTEXT_CHARS = 48


def _extract_digits(value: str) -> list[int]:
    return list(map(int, _DIGIT.findall(value)))


def _is_valid_card(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_valid_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


_VALIDATORS = {
    "email": lambda value: "@" in value,
    "ip": _is_valid_ip,
    "card": _is_valid_card,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
}


def find_validated_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each kind's leftmost matches that pass validation, sorted by start, then kind."""
    kinds = PII_KINDS if "@" in text else PII_KINDS[1:]
    matches = (
        (kind, match) for kind in kinds for match in _PII_PATTERNS[kind].finditer(text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if _VALIDATORS[kind](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _exclude_overlapping(
    existing: Iterable[Sequence], spans: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Drop the spans that overlap any entry in ``existing``. Each entry must begin with (kind, start, end)."""
    existing = sorted(span[1:3] for span in existing)
    starts = [start for start, _ in existing]
    max_ends = list(accumulate((end for _, end in existing), max, initial=0))
    return (
        (start, end)
        for start, end in spans
        if max_ends[bisect_left(starts, end)] <= start
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for substrings that contain several digits or an at sign."""
    if _DIGIT.search(text) or _AT_SIGN.search(text):
        for match in _CANDIDATE_PATTERN.finditer(text):
            value = match[0]
            if len(value) >= _LEAST_LENGTH and not value.isalpha():
                if len(_extract_digits(value)) >= _LEAST_DIGITS or _AT_SIGN.search(
                    value
                ):
                    yield match.span()


def _to_char_classes(text: str) -> str:
    """Replace uppercase letters with ``A``, other letters with ``a`` and digits with ``0``."""
    alnum_chars = filter(str.isalnum, set(text))
    return text.translate(
        {
            ord(c): "A" if c.isupper() else "a" if c.isalpha() else "0"
            for c in alnum_chars
        }
    )


def build_shape_pattern(value: str) -> str | None:
    """Build a character-class regex for strings shaped like ``value``; None if it is empty or already a candidate."""
    if not value or (0, len(value)) in _find_candidate_spans(value):
        return None
    runs = (
        f"{c}++" if c in "Aa0" else re.escape("".join(run))
        for c, run in groupby(_to_char_classes(value))
    )
    return f"(?<![Aa0])(?=({''.join(runs)})(?![Aa0]))"


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns: three tokens before, two before, one on each side, and two after.

    The span itself is replaced with ``_``.
    """

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(_DIGIT.sub("0", context.lower()))

    before = ["^", "^", "^", *tokenize(text[max(start - _CONTEXT_CHARS, 0) : start])][
        -3:
    ]
    after = [*tokenize(text[end : end + _CONTEXT_CHARS]), "$", "$"][:2]
    window = [*before, "_", *after]
    return [
        " ".join(window[first:last]) for first, last in ((0, 4), (1, 4), (2, 5), (3, 6))
    ]


def mentions(text: str, shapes: Sequence[re.Pattern] = ()) -> list[Mention]:
    """Return the validated identifiers in a text, plus candidates that resemble one or match any of ``shapes``."""
    validated = find_validated_spans(text) if "@" in text or _DIGIT.search(text) else []
    char_classes = _to_char_classes(text) if shapes else ""
    candidates = {
        *_find_candidate_spans(text),
        *(match.span(1) for shape in shapes for match in shape.finditer(char_classes)),
    }
    spans = [
        *validated,
        *(
            (None, *span)
            for span in _exclude_overlapping(validated, sorted(candidates))
        ),
    ]
    return [
        (kind, start, end, text[start:end], extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]


class SlotMatcher:
    """Finds values that follow a context pattern's prefix and fill its slot, even if they do not look like PII."""

    def __init__(self, patterns: Collection[str]):
        self._patterns = frozenset(patterns)
        prefix_tokens = {
            tokens[tokens.index("_") - 1]
            for tokens in map(str.split, patterns)
            if tokens[0] != "_"
        }
        prefix_regexes = (
            (
                r"\A\s*+"
                if token == "^"
                else re.escape(token).replace("0", "[0-9]") + r"\s++"
            )
            for token in prefix_tokens
        )
        self._fillers = re.compile(
            f"(?i:{'|'.join(sorted(prefix_regexes)) or '(?!)'})(?=({_SLOT_VALUE_PATTERN}))"
        )

    def further_mentions(
        self, text: str, shapes: Sequence[re.Pattern] = ()
    ) -> list[Mention]:
        """Return slot values that are not already in :func:`mentions` and do not overlap an identifier-like span."""
        patterns_by_span = {
            match.span(1): extract_context_patterns(text, *match.span(1))
            for match in self._fillers.finditer(text)
        }
        matched_spans = [
            span
            for span, patterns in patterns_by_span.items()
            if not self._patterns.isdisjoint(patterns)
        ]
        if not matched_spans:
            return []
        new_spans = set(_exclude_overlapping(mentions(text), matched_spans)) - {
            mention[1:3] for mention in mentions(text, shapes)
        }
        return [
            (None, start, end, text[start:end], patterns_by_span[start, end])
            for start, end in sorted(new_spans)
        ]
