"""Detection, validation and format-preserving pseudonymization for each PII type.

A pseudonym passes the same validation as the original value, so it can be detected and reversed.
Separators are not permuted, so differently formatted versions of a value remain linkable.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from typing import NamedTuple

from marketmart.llm.feistel import KeyedPermutation

# Dates are detected and permuted within this inclusive range.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a US Social Security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def _permute_digits(digits: str, permutation: KeyedPermutation, tweak: str) -> str:
    return str(permutation.number(int(digits), 10 ** len(digits), tweak)).zfill(
        len(digits)
    )


def _permute_choices(
    values: list, choices: list, permutation: KeyedPermutation, tweak: str
) -> list:
    """Permute values jointly, each within its own sequence of choices."""
    indices = [options.index(value) for value, options in zip(values, choices)]
    indices = permutation.places(indices, [len(options) for options in choices], tweak)
    return [options[index] for index, options in zip(indices, choices)]


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(digits[1:-1], permutation, f"card{digits[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(value: str) -> str:
    rearranged = value[4:].replace(" ", "") + value[:2] + "00"
    return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02d}"


def _pseudonymize_iban(value: str, permutation: KeyedPermutation) -> str | None:
    account = _extract_digits(value[4:])
    if len(account) < 6 or _iban_check_digits(value) != value[2:4]:
        return None
    permuted = _replace_digits(
        value, "00" + _permute_digits(account, permutation, f"iban{value[:2]}")
    )
    return permuted[:2] + _iban_check_digits(permuted) + permuted[4:]


def _pseudonymize_phone(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute at most the last ten digits, so a number maps the same way with or without +1."""
    digits = _extract_digits(value)
    prefix_length = max(len(digits) - 10, value.startswith("+"))
    permuted = _permute_digits(digits[prefix_length:], permutation, "phone")
    return _replace_digits(value, digits[:prefix_length] + permuted)


def _pseudonymize_ssn(value: str, permutation: KeyedPermutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *_permute_choices(parts, _SSN_PARTS, permutation, "ssn")
    )


def _pseudonymize_ip_address(value: str, permutation: KeyedPermutation) -> str | None:
    octets = [int(part) for part in value.split(".")]
    choices = [_OCTETS[len(part)] for part in value.split(".")]
    if any(octet not in valid_values for octet, valid_values in zip(octets, choices)):
        return None
    return ".".join(map(str, _permute_choices(octets, choices, permutation, "ip")))


@lru_cache(maxsize=4096)
def _get_alphabet(character: str) -> str:
    """Return the characters in the same Unicode category and block of 128 code points.

    A non-alphanumeric character is returned unchanged.
    """
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    block = map(chr, range(block_start, block_start + 128))
    category = unicodedata.category(character)
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _pseudonymize_email(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part, domain = value.split("@")
    if not any(map(str.isalnum, local_part)):
        return None
    choices = [_get_alphabet(character) for character in local_part]
    permuted = _permute_choices(
        list(local_part), choices, permutation, f"email{domain.lower()}"
    )
    return f"{''.join(permuted)}@{domain}"


def _infer_date_fields(value: str, parts: list[str]) -> tuple[str, str, str]:
    """Infer the date's field order. Slash-separated dates are read month-first where possible."""
    if parts[0].isdigit() and len(parts[0]) == 4:
        return "year", "month", "day"
    if parts[0] in MONTHS or ("/" in value and int(parts[0]) <= 12):
        return "month", "day", "year"
    return "day", "month", "year"


def _pseudonymize_date(value: str, permutation: KeyedPermutation) -> str | None:
    parts = re.findall(r"\w+", value)
    fields = _infer_date_fields(value, parts)
    field_values = (
        MONTHS.index(part) + 1 if part in MONTHS else int(part) for part in parts
    )
    try:
        date_value = date(**dict(zip(fields, field_values)))
    except ValueError:
        return None
    n_days = (LAST_DAY - FIRST_DAY).days + 1
    has_month_name = not set(parts).isdisjoint(MONTHS)
    while True:
        date_value = FIRST_DAY + timedelta(
            permutation.number((date_value - FIRST_DAY).days, n_days, "date")
        )
        month = (
            MONTHS[date_value.month - 1]
            if has_month_name
            else f"{date_value.month:02d}"
        )
        formatted = {
            "year": str(date_value.year),
            "month": month,
            "day": str(date_value.day).zfill(2 - has_month_name),
        }
        new_parts = [formatted[field] for field in fields]
        # Cycle-walk until the date parses with the same field order as the original.
        if _infer_date_fields(value, new_parts) == fields:
            return re.sub(r"\w+", "{}", value).format(*new_parts)


class PiiFormat(NamedTuple):
    """A regex and a function that returns a match's pseudonym, or None if the match is invalid."""

    pattern: str
    pseudonym: Callable[[str, KeyedPermutation], str | None]


def _with_token_boundaries(*patterns: str, then: str = r"(?!\w|\.\d)") -> str:
    """Build an ASCII regex matching any pattern, except within a longer word or dotted number."""
    return rf"(?a:(?<!\w)(?<!\d\.)(?:{'|'.join(patterns)}){then})"


_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{'|'.join(MONTHS)})"

PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3}|[A-Z\d]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        _with_token_boundaries(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "phone": PiiFormat(
        _with_token_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"\+1[ .-]?\d{3} ?\d{3} ?\d{4}",
            r"\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d",
        ),
        _pseudonymize_phone,
    ),
    "social_security": PiiFormat(
        _with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    "ip_address": PiiFormat(
        _with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    "date": PiiFormat(
        _with_token_boundaries(
            rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d",
            rf"\d\d?(?:\.\d\d?\.|/\d\d?/){_YEAR}",
            rf"\d\d? {_MONTH} {_YEAR}",
            rf"{_MONTH} \d\d?, {_YEAR}",
            then=r"(?:(?=T\d)|(?!\w|\.\d))",
        ),
        _pseudonymize_date,
    ),
}

_PII_PATTERN = re.compile(
    "|".join(
        f"(?P<{pii_type}>{pii_format.pattern})"
        for pii_type, pii_format in PII_FORMATS.items()
    )
)


def find_replacements(
    text: str, permutation: KeyedPermutation
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid PII match with its pseudonym. The match's ``lastgroup`` is the PII type."""
    position = 0
    while match := _PII_PATTERN.search(text, position):
        pseudonym = PII_FORMATS[match.lastgroup].pseudonym(match[0], permutation)
        if pseudonym is None:
            position = match.start() + 1
        else:
            position = match.end()
            yield match, pseudonym
