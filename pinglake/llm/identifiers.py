"""Anchor strings for each PII type, and the parsers that expand them into full identifiers.

A parser takes the text with A-Z lower-cased, the anchor's start and end offsets, and ``floor``, the
lowest offset at which a match may start. It returns the start and end of a valid identifier, or
None and the offset at which to resume matching its anchors.
"""

from collections.abc import Callable
from string import ascii_lowercase, digits

ParseResult = tuple[int | None, int]
Parser = Callable[[str, int, int, int], ParseResult]

_DIGITS = frozenset(digits)
_LETTERS = frozenset(ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
# Characters allowed in the userinfo component of a URL (RFC 3986).
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")

_OBFUSCATED_AT = ("[at]", "(at)", "{at}")
_OBFUSCATED_DOTS = (" [dot] ", " (dot) ", " {dot} ", "[dot]", "(dot)", "{dot}", ".")
# Separators and filler words allowed between a keyword and its value, as in "account no.: 1234567".
_KEYWORD_SEPARATORS = frozenset(" \t:=#.")
_KEYWORD_FILLERS = ("number", "no", "nr", "id", "is")
_IBAN_LENGTHS = range(15, 35)


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _skip_backward(text, at, _LOCAL_PART_CHARS, floor)
    labels, end = _scan_delimited_groups(text, after, _DOMAIN_LABEL_CHARS, (".",))
    return (start, end) if start < at and len(labels) > 1 else (None, after)


def _parse_ip(text: str, at: int, _after: int, floor: int) -> ParseResult:
    start = _skip_backward(text, at, _DIGITS, floor)
    octets, end = _scan_delimited_groups(text, start, _DIGITS, (".",), most=4)
    if len(octets) < 4:
        return None, end
    return (
        start
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
        else None
    ), end


def _parse_card(text: str, at: int, _after: int, _floor: int) -> ParseResult:
    groups, end = _scan_delimited_groups(text, at, _DIGITS, (" ", "-"))
    number = "".join(groups)
    return (at if 16 <= len(number) <= 19 and _passes_luhn(number) else None), end


def _parse_phone(text: str, at: int, after: int, _floor: int) -> ParseResult:
    end = _skip_backward(
        text, _skip_forward(text, after, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, after
    )
    return (at if 8 <= _count_digits(text[at:end]) <= 15 else None), end


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    local_part_end = _skip_backward(text, at, frozenset(" "), floor)
    start = _skip_backward(text, local_part_end, _LOCAL_PART_CHARS, floor)
    labels, end = _scan_delimited_groups(
        text,
        _skip_forward(text, after, frozenset(" ")),
        _DOMAIN_LABEL_CHARS,
        _OBFUSCATED_DOTS,
    )
    is_valid = start < local_part_end and len(labels) > 1 and labels[-1].isalpha()
    return (start, end) if is_valid else (None, after)


def _parse_url_credentials(text: str, at: int, after: int, _floor: int) -> ParseResult:
    end = _skip_forward(text, after, _USER_INFO_CHARS)
    has_scheme = text[at - 1 : at] in _ALPHANUMERIC
    has_host = text[end : end + 1] == "@" and text[
        end + 1 : end + 2
    ] in _DOMAIN_LABEL_CHARS | {"["}
    return (after if has_scheme and end > after and has_host else None), end


def _parse_phone_after_keyword(
    text: str, at: int, after: int, _floor: int
) -> ParseResult:
    start = _find_value_after_keyword(text, at, after)
    if start is None:
        return None, after
    end = _skip_backward(
        text, _skip_forward(text, start, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, start
    )
    return (start if 7 <= _count_digits(text[start:end]) <= 15 else None), end


def _parse_iban(text: str, at: int, after: int, _floor: int) -> ParseResult:
    start = _find_value_after_keyword(text, at, after)
    if start is None:
        return None, after
    groups, _ = _scan_delimited_groups(text, start, _ALPHANUMERIC, (" ",), most=9)
    while groups and not _is_iban("".join(groups)):
        groups.pop()
    return (start, start + len(" ".join(groups))) if groups else (None, after)


def _parse_ssn(text: str, at: int, after: int, _floor: int) -> ParseResult:
    start = _find_value_after_keyword(text, at, after)
    if start is None:
        return None, after
    groups, end = _scan_delimited_groups(text, start, _DIGITS, (" ", "-"), most=3)
    number = "".join(groups)
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_valid = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return (start if len(number) == 9 and is_valid else None), end


def _parse_account(text: str, at: int, after: int, _floor: int) -> ParseResult:
    start = _find_value_after_keyword(text, at, after)
    if start is None:
        return None, after
    _, end = _scan_delimited_groups(text, start, _ALPHANUMERIC, ("-", "/"))
    return (start if _count_digits(text[start:end]) >= 6 else None), end


def _skip_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while text[position : position + 1] in allowed:
        position += 1
    return position


def _skip_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_delimited_groups(
    text: str,
    start: int,
    allowed: frozenset[str],
    delimiters: tuple[str, ...],
    most: int | None = None,
) -> tuple[list[str], int]:
    """Scan up to ``most`` groups of allowed characters separated by single delimiters.

    Returns the groups and the end offset of the last one.
    """
    groups, end = [], start
    while len(groups) != most and (stop := _skip_forward(text, start, allowed)) > start:
        groups.append(text[start:stop])
        end = stop
        start = stop + next(
            (len(delim) for delim in delimiters if text.startswith(delim, stop)), 0
        )
    return groups, end


def _find_value_after_keyword(text: str, at: int, after: int) -> int | None:
    """Return the offset of the value after a keyword, or None if the keyword is inside a word."""
    if text[at - 1 : at].isalpha() or text[after : after + 1].isalpha():
        return None
    start = _skip_forward(text, after, _KEYWORD_SEPARATORS)
    while (
        text[start : (end := _skip_forward(text, start, _ALPHANUMERIC))]
        in _KEYWORD_FILLERS
    ):
        start = _skip_forward(text, end, _KEYWORD_SEPARATORS)
    return start


def _count_digits(text: str) -> int:
    return sum(character in _DIGITS for character in text)


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(code: str) -> bool:
    if not (len(code) in _IBAN_LENGTHS and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )


def _digit_pairs(*delimiters: str) -> tuple[str, ...]:
    return tuple(
        left + delim + right
        for delim in delimiters
        for left in digits
        for right in digits
    )


ANCHORS: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (_digit_pairs("."), _parse_ip),
    "card": (_digit_pairs("", " ", "-"), _parse_card),
    "phone": (tuple(f"+{digit}" for digit in digits), _parse_phone),
    "spelled_email": (_OBFUSCATED_AT, _parse_obfuscated_email),
    "login": (("://",), _parse_url_credentials),
    "cued_phone": (
        ("tel", "telephone", "phone", "mobile", "fax", "sms"),
        _parse_phone_after_keyword,
    ),
    "iban": (("iban",), _parse_iban),
    "ssn": (("ssn", "social security"), _parse_ssn),
    "account": (("account", "acct"), _parse_account),
}
