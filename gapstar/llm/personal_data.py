"""Personal data in texts: exact patterns, and a semi-Markov conditional random field beside them.

The patterns find e-mail addresses, IP addresses, card numbers and international phone numbers by
fixed rules.  The random field scores whole spans (how many digits, which shape, what stands before)
and a dynamic program over spans of bounded length chooses boundaries and kinds together.  It adds
what the rules miss: passwords, access keys and tokens (kind ``secret``), bank accounts (``account``),
social security numbers (``national_id``) and phone numbers without a country code.  Spans of the rules always stay; a span of the field that touches one is dropped.

The field is trained here on made-up sentences.  Offsets count code points, ends are exclusive.
Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account", "national_id")

Span = tuple[int, int, str]

_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_account(span: str) -> bool:
    """Whether an international bank account number's check digits hold; blanks in it are allowed."""
    solid = span.replace(" ", "")
    return bool(_ACCOUNT.fullmatch(solid)) and int("".join(str(int(c, 36)) for c in solid[4:] + solid[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    """Starts from each @ rather than from each letter, so long words take no longer than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and not _LOCAL_END.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield start, done, "email"
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    """Four numbers at a time from each chain of numbers and dots."""
    for chain in _DOTTED.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for first in range(0, len(parts) - 3, 4):
            own = parts[first:first + 4]
            end = start + sum(map(len, own)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in own):
                yield start, end, "ip"
            start = end + 1


def base_spans(text: str) -> list[Span]:
    """Spans found by the fixed rules, by start and then by kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGITS.search(text):
        found += _addresses(text)
        for match in _CARD.finditer(text):
            digits = re.sub("[ -]", "", match.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m.group())) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


# --- the random field ----------------------------------------------------------

#: Tokens of a span at most, and characters around digits that the field looks at.
LONGEST_SPAN = 12
CONTEXT = 40
#: Tokens whose spans are scored at a time.
BLOCK = 4096

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
# a password may have neither digit nor @, so its name counts, too
_TRIGGER = re.compile(r"[0-9@]+|(?:password|passwd|pwd)=[\"']?(?=[^\W_])", re.IGNORECASE)
_PASSWORD_NAME = re.compile(r"(?:password|passwd|pwd)=[\"']?$", re.IGNORECASE)
_NATIONAL_PHONE = re.compile(r"(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}")
_TRUNK_PHONE = re.compile(r"\(?0[0-9]{2,4}\)?[ -][0-9]{3,4}[ -]?[0-9]{3,4}")
_NATIONAL_ID = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_EMAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
_ADDRESS = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
_SECRET_WORD = re.compile(r"(?:password|passwd|pwd|token|secret|key)\W{1,5}$", re.IGNORECASE)
_HEX = re.compile(r"[0-9a-f]{16,}")
_ACCESS_KEY = re.compile(r"[A-Z]{4}[A-Z0-9]{12,}")


def _features(text: str, start: int, end: int) -> list[float]:
    """What a whole span looks like, whatever its kind."""
    span = text[start:end]
    digits = _DIGITS.findall(span)
    count, letters = len(digits), any(map(str.isalpha, span))
    before, after = text[start - 1:start], text[end:end + 1]
    solid = span.isalnum()
    long = solid and len(span) >= 16
    return [
        1.0, count < 7, 7 <= count < 9, 9 <= count < 12, 12 <= count < 20, count >= 20,
        letters, not solid, " " in span, span[0] == "+", "@" in span,
        "@" in span and bool(_EMAIL.fullmatch(span)), span.count(".") == 3 and bool(_ADDRESS.fullmatch(span)),
        count == 10 and bool(_NATIONAL_PHONE.fullmatch(span)), 10 <= count < 12 and bool(_TRUNK_PHONE.fullmatch(span)),
        not letters and 12 <= count < 20 and passes_luhn("".join(digits)),
        count == 9 and bool(_NATIONAL_ID.fullmatch(span)), letters and len(span) >= 15 and span[:2].isupper() and is_account(span),
        solid and letters and count > 1 and len(span) >= 8, long and bool(_HEX.fullmatch(span)), long and bool(_ACCESS_KEY.fullmatch(span)),
        bool(_SECRET_WORD.search(text[max(0, start - 20):start])), bool(_PASSWORD_NAME.search(text[max(0, start - 10):start])),
        before.isalnum() or before in ("-", ".", "+", "@", "_") and before != "",
        after.isalnum() or after in ("-", "@", "_") and after != "",
    ]


class SpanField:
    """Weights of span features for each kind, and of what kind follows which; 0 is no entity."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(_features("0", 0, 1)), len(KINDS)))
        self.follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    @staticmethod
    def spans(text: str, tokens: list[list[int]], starts: int) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
        """Spans from the first ``starts`` tokens on, as (first token, token after, start, end), and their features."""
        spans = []
        for first, (start, _) in enumerate(tokens[:starts]):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            known = bool(_PASSWORD_NAME.search(text[max(0, start - 10):start]))
            for last in range(first, min(first + LONGEST_SPAN, len(tokens))):
                end = tokens[last][1]
                known = known or bool(_TRIGGER.search(text, tokens[last][0], end))
                if known and text[end - 1].isalnum():
                    spans.append((first, last + 1, start, end))
        return spans, np.array([_features(text, a, b) for _, _, a, b in spans], float)

    @classmethod
    def candidates(cls, text: str) -> tuple[int, list[tuple[int, int, int, int]], np.ndarray]:
        """Number of tokens of a text, all its spans and their features."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        return len(tokens), *cls.spans(text, tokens, len(tokens))

    def decode(self, text: str) -> list[Span]:
        """The best segmentation of a text into entities and single other tokens.

        Spans are scored block by block; what stays of each token is where the best ways to it come from,
        a few bytes, so long tables of numbers need little memory.
        """
        tokens = np.fromiter((at for m in _TOKEN.finditer(text) for at in m.span()), "int64").reshape(-1, 2)
        count = len(tokens)
        steps = np.ones((count + 1, len(KINDS) + 1), "int8")
        previous = np.zeros_like(steps)
        best = np.full((BLOCK + LONGEST_SPAN, len(KINDS) + 1), -np.inf)
        best[0, 0] = 0
        for first in range(0, count, BLOCK):
            if first:
                best[:LONGEST_SPAN], best[LONGEST_SPAN:] = best[BLOCK:].copy(), -np.inf
            size = min(BLOCK, count - first)
            spans, features = self.spans(text, tokens[first:first + BLOCK + LONGEST_SPAN - 1].tolist(), size)
            if not spans and size == count:
                return []
            scores = features @ self.weights if spans else features
            places = np.array([span[:2] for span in spans], "int64").reshape(-1, 2)
            own = np.searchsorted(places[:, 0], np.arange(size + 1)).tolist()
            for at in range(size):
                ways = best[at][:, None] + self.follows
                top, kind = ways.max(axis=0), ways.argmax(axis=0)
                best[at + 1, 0], previous[first + at + 1, 0] = top[0], kind[0]
                if own[at] == own[at + 1]:
                    continue
                ends = places[own[at]:own[at + 1], 1]
                reached, known = top[1:] + scores[own[at]:own[at + 1]], best[ends, 1:]
                better = reached > known
                best[ends, 1:] = np.where(better, reached, known)
                steps[first + ends, 1:] = np.where(better, (ends - at)[:, None], steps[first + ends, 1:])
                previous[first + ends, 1:] = np.where(better, kind[1:], previous[first + ends, 1:])
        at, found = count, []
        kind = int(best[size].argmax()) if count else 0
        while at:
            start = at - int(steps[at, kind])
            if kind:
                found.append((int(tokens[start, 0]), int(tokens[at - 1, 1]), KINDS[kind - 1]))
            at, kind = start, int(previous[at, kind])
        return found[::-1]

    def slopes(self, example: tuple, gold: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of an example's log-likelihood, from sums over all its segmentations."""
        count, spans, features = example
        scores = features @ self.weights
        starting: list[list[int]] = [[] for _ in range(count + 1)]
        for i, span in enumerate(spans):
            starting[span[0]].append(i)
        forward = np.full((count + 1, len(KINDS) + 1), -np.inf)
        forward[0, 0] = 0
        enter = np.empty_like(forward)
        for at in range(count):
            enter[at] = np.logaddexp.reduce(forward[at][:, None] + self.follows, axis=0)
            forward[at + 1, 0] = np.logaddexp(forward[at + 1, 0], enter[at, 0])
            for i in starting[at]:
                end = spans[i][1]
                forward[end, 1:] = np.logaddexp(forward[end, 1:], enter[at, 1:] + scores[i])
        total = np.logaddexp.reduce(forward[count])
        backward = np.zeros_like(forward)
        expected, moves = np.zeros_like(scores), np.zeros_like(self.follows)
        for at in range(count - 1, -1, -1):
            leave = np.full(len(KINDS) + 1, -np.inf)
            leave[0] = backward[at + 1, 0]
            for i in starting[at]:
                after = scores[i] + backward[spans[i][1], 1:]
                leave[1:] = np.logaddexp(leave[1:], after)
                expected[i] = np.exp(enter[at, 1:] + after - total)
            backward[at] = np.logaddexp.reduce(self.follows + leave, axis=1)
            moves -= np.exp(forward[at][:, None] + self.follows + leave - total)
        hits = np.zeros_like(scores)
        at = kind = 0
        ends = {first: (after, own) for (first, after), own in gold.items()}
        places = {span[:2]: i for i, span in enumerate(spans)}
        while at < count:
            after, own = ends.get(at, (at + 1, 0))
            moves[kind, own] += 1
            if own:
                hits[places[at, after], own - 1] = 1
            at, kind = after, own
        return features.T @ (hits - expected), moves


def _made_up_sentences(count: int, seed: int = 3) -> Iterator[tuple[str, list[Span]]]:
    """Invented sentences with invented personal data, or with numbers that are none."""
    random = np.random.default_rng(seed)
    letters, hexes, capitals = list("abcdefghijklmnopqrstuvwxyz"), list("0123456789abcdef"), list("ABCDEFGHJKLMNPQ234567")

    def some(of: list[str], least: int, most: int) -> str:
        return "".join(random.choice(of, random.integers(least, most + 1)))

    def number(digits: int) -> str:
        return "".join(map(str, random.integers(0, 10, digits)))

    def card() -> str:
        body = "4" + number(14)
        return next(body + last for last in "0123456789" if passes_luhn(body + last))

    def no_card() -> str:
        body = number(int(random.integers(12, 19)))
        return next(body + last for last in "0123456789" if not passes_luhn(body + last))

    def secret() -> str:
        return some(hexes, 16, 40) + "7a"

    def account(blanks: bool) -> str:
        body = some(capitals[:20], 4, 4) + number(14)
        found = next(a for check in range(100) if is_account(a := f"GB{check:02}{body}"))
        return " ".join(found[i:i + 4] for i in range(0, len(found), 4)) if blanks else found

    kinds = [
        ("email", lambda: f"{some(letters, 3, 8)}.{number(2)}@{some(letters, 3, 6)}{number(1)}.example.com", ""),
        ("ip", lambda: ".".join(str(n) for n in random.integers(1, 256, 4)), ""),
        ("card", card, ""),
        ("phone", lambda: f"+1 ({number(3)}) 555-{number(4)}", ""),
        ("phone", lambda: f"({number(3)}) 555-{number(4)}", ""),
        ("phone", lambda: f"{number(3)}-555-{number(4)}", ""),
        ("phone", lambda: f"0{number(2)} {number(4)} {number(4)}", ""),
        ("national_id", lambda: f"{number(3)}-{number(2)}-{number(4)}", ""),
        ("account", lambda: account(False), ""),
        ("account", lambda: account(True), ""),
        ("secret", secret, "password="),
        ("secret", lambda: some(letters, 6, 14), "password="),
        ("secret", secret, 'token = "'),
        ("secret", lambda: some(letters, 4, 6) + number(5), "password: "),
        ("secret", lambda: "AKIA" + some(capitals, 16, 16), ""),
        (None, lambda: f"{random.integers(1900, 2030)}-0{random.integers(1, 10)}-{random.integers(10, 29)}", ""),
        (None, lambda: f"version {random.integers(1, 9)}.{random.integers(0, 9)}.{number(2)}", ""),
        (None, lambda: f"{random.integers(1, 900)},{number(3)} items", ""),
        (None, lambda: "order " + number(int(random.integers(5, 15))), ""),
        (None, no_card, ""),
        (None, no_card, ""),
        (None, lambda: some(capitals, 2, 4) + number(int(random.integers(4, 9))), ""),
        (None, lambda: some(letters, 2, 5) + number(2), ""),
        (None, lambda: f"{number(2)}:{number(2)} to {number(2)}:{number(2)}", ""),
        (None, lambda: f"{number(3)} {number(3)} {number(3)}", ""),
        (None, lambda: "key " + number(3), ""),
    ]
    for i in range(count):
        text, spans = "", []
        for kind, make, lead in [kinds[(i + j * int(random.integers(1, len(kinds)))) % len(kinds)] for j in range(1 + i % 2)]:
            text += " ".join(some(letters, 2, 8) for _ in range(random.integers(1, 4))) + " " + lead
            value = make()
            if kind:
                spans.append((len(text), len(text) + len(value), kind))
            text += value + ('"' if lead.endswith('"') else "") + str(random.choice([" ", ", ", ". "]))
        yield text + some(letters, 2, 8), spans


@lru_cache(maxsize=1)
def trained_field(sentences: int = 360, epochs: int = 12) -> SpanField:
    """Fit the weights by stochastic ascent of the likelihood of made-up sentences."""
    field, examples = SpanField(), []
    for text, spans in _made_up_sentences(sentences):
        example = field.candidates(text)
        places = {span[2:]: span[:2] for span in example[1]}
        examples.append((example, {places[a, b]: KINDS.index(kind) + 1 for a, b, kind in spans}))
    squares = [np.full_like(v, 1e-3) for v in (field.weights, field.follows)]
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            for value, slope, square in zip((field.weights, field.follows), field.slopes(*examples[i]), squares):
                slope = slope - 1e-3 * value
                square += slope * slope
                value += 0.5 * slope / np.sqrt(square)
    return field


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ signs, cut at white space where there is some."""
    start = end = -1
    for match in _TRIGGER.finditer(text):
        left, right = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if end >= left:
            end = right
            continue
        if end >= 0:
            yield start, end
        space = text.find(" ", left, match.start()) if left else -1
        start, end = (space + 1 if space >= 0 else left), right
    if end >= 0:
        yield start, end


def find_spans(field: SpanField, text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed rules, and all spans, each by start and then by kind."""
    base = base_spans(text)
    added = [(start + a, start + b, kind) for start, end in _regions(text) for a, b, kind in field.decode(text[start:end])]
    starts, reach = [s[0] for s in base], [0, *accumulate((s[1] for s in base), max)]
    added = [s for s in added if reach[bisect_left(starts, s[1])] <= s[0]]
    return base, sorted(base + added, key=lambda span: (span[0], KINDS.index(span[2])))


SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def spans_column(text: Column, field: SpanField | None = None) -> Column:
    """Struct of ``base``, the spans of the fixed rules, and ``spans``, all spans of a text."""
    field = field or trained_field()

    @F.pandas_udf(f"base {SPANS_TYPE}, spans {SPANS_TYPE}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def rows(spans: list[Span]) -> list[dict]:
            return [{"start": a, "end": b, "kind": kind} for a, b, kind in spans]

        for batch in batches:
            found = [find_spans(field, text or "") for text in batch]
            yield pd.DataFrame({"base": [rows(b) for b, _ in found], "spans": [rows(s) for _, s in found]})

    return find(text)


def redact_column(text: Column, field: SpanField | None = None) -> Column:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; a null text stays null."""
    field = field or trained_field()

    def redact(text: str | None) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for start, end, kind in find_spans(field, text)[1]:
            if end > done:
                parts += [text[done:start], f"<{kind.upper()}>"] if start >= done else []
                done = end
        return "".join([*parts, text[done:]])

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([redact(text) for text in batch], dtype=object)

    return redacted(text)
