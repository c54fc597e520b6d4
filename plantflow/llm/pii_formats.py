"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each replacement function takes a regex match and returns a pseudonym for its `value` group, or None
if the value is invalid. Patterns are anchored at word boundaries, so a scan takes linear time.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from ipaddress import AddressValueError, IPv6Address

from plantflow.llm.feistel import FeistelCipher

# Supported date ranges for four-digit and two-digit years.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_SHORT_YEAR_DATE_ORDINALS = range(date(2000, 1, 1).toordinal(), _DATE_ORDINALS.stop)
_ENGLISH_MONTHS = (
    "January February March April May June July August September October November December",
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
    "Jan Feb Mar Apr May Jun Jul Aug Sept Oct Nov Dec",
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
# The days whose English ordinal does not end in "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_CALLING_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
_BLOCK_CHARACTERS = 256
_DECIMAL = "0123456789"
_HEXADECIMAL = "0123456789abcdef"
# Context keywords that identify an otherwise ambiguous number, and filler words that may follow them.
_PHONE_LABELS = "call|cell|fax|handy|mobile|móvil|phone|portable|t[eé]l|t[eé]l[eé]phone|tel[eé]fono?"
_SSN_LABELS = "ssn|social security"
_LABEL_FILLERS = "at|is|me|no|nr|number|on|us"

_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_YEAR = r"(?P<year>\d{4})"
_SHORT_YEAR = r"(?P<year>\d\d)"
_ORDINAL_DAY = f"{_DAY}(?P<ending>st|nd|rd|th)?"
_MONTH_NAME = "(?P<month>[A-Za-zÄÉÛäéû]{3,10}+)"


@dataclass(frozen=True)
class PiiFormat:
    """The detection pattern and replacement function for one format of a PII `kind`."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, FeistelCipher], str | None]


def _pseudonymize_card(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    digits = _extract_digits(found["value"])
    if digits[-1] != _luhn_check_digit(digits[:-1]) or len(set(digits)) == 1:
        return None
    payload = digits[0] + _permute_preserving_format(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _fill_layout(found["value"], payload + _luhn_check_digit(payload))


def _pseudonymize_iban(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    iban = found["value"].replace(" ", "")
    country, account = iban[:2], iban[4:]
    if not 15 <= len(iban) <= 34 or iban[2:4] != _iban_check_digits(country, account):
        return None
    account = _permute_preserving_format(account, cipher, f"iban {country}")
    return _fill_layout(
        found["value"], country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(found: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(found["value"])
    parts = [int(digits[:3]), int(digits[3:5]), int(digits[5:])]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return _fill_layout(
        found["value"],
        "{:03}{:02}{:04}".format(*cipher.permute_symbols(parts, _SSN_PARTS, "ssn")),
    )


def _pseudonymize_phone(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Preserve the calling code and leading zeros, so a number gets the same pseudonym with or without them."""
    digits = _extract_digits(found["value"])
    number = digits.lstrip("0")
    if found["value"].startswith(("+", "00")):
        number = _CALLING_CODE.sub("", number, count=1).lstrip("0")
    if len(number) < 5:
        return None
    permuted = cipher.permute_symbols(
        number, [_DECIMAL[1:], *[_DECIMAL] * (len(number) - 1)], "phone"
    )
    return _fill_layout(found["value"], [*digits.removesuffix(number), *permuted])


def _pseudonymize_north_american_phone(found: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a NANP number. Area and exchange codes that start with the required 2-9 stay in that range."""
    digits = _extract_digits(found["value"])
    number, alphabets = digits[-10:], [_DECIMAL] * 10
    for index in (0, 3):
        alphabets[index] = (
            _DECIMAL[2:] if number[index] in _DECIMAL[2:] else _DECIMAL[:2]
        )
    return _fill_layout(
        found["value"],
        [
            *digits[:-10],
            *cipher.permute_symbols(number, alphabets, "north american phone"),
        ],
    )


def _pseudonymize_ipv4(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the digit count of each octet."""
    parts = found["value"].split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTETS_BY_DIGITS[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ip address")))


def _pseudonymize_ipv6(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group (the address type) and each group's digit count."""
    try:
        IPv6Address(found["value"])
    except AddressValueError:
        return None
    prefix, *groups = found["value"].split(":")
    significant = [digits for group in groups if (digits := group.lstrip("0"))]
    ranges = [
        range(16 ** (len(digits) - 1), 16 ** len(digits)) for digits in significant
    ]
    permuted = iter(
        cipher.permute_symbols(
            [int(digits, 16) for digits in significant], ranges, "ipv6 address"
        )
    )
    pseudonym = ":".join(
        [
            prefix,
            *(
                f"{next(permuted):0{len(group)}x}" if group.lstrip("0") else group
                for group in groups
            ),
        ]
    )
    return pseudonym.upper() if found["value"].isupper() else pseudonym


def _pseudonymize_mac_address(found: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a MAC address, preserving the vendor prefix (OUI)."""
    digits = found["value"].lower().replace(found["mark"], "")
    oui, device = digits[:6], digits[6:]
    pseudonym = _fill_layout(
        found["value"],
        [*oui, *cipher.permute_symbols(device, [_HEXADECIMAL] * 6, f"mac {oui}")],
    )
    return pseudonym.upper() if found["value"].isupper() else pseudonym


def _pseudonymize_date(
    found: re.Match, cipher: FeistelCipher, spellings: Sequence[list[str]] = ()
) -> str | None:
    """Map a date to another between 1900 and 2099, consistently across date formats.

    Dates with two-digit years are permuted separately, within 2000 to 2099.
    """
    month_names = next((names for names in spellings if found["month"] in names), None)
    if spellings and not month_names:
        return None
    month = (
        month_names.index(found["month"]) + 1 if month_names else int(found["month"])
    )
    century, ordinals = (
        ("", _DATE_ORDINALS)
        if len(found["year"]) == 4
        else ("20", _SHORT_YEAR_DATE_ORDINALS)
    )
    try:
        index = ordinals.index(
            date(int(century + found["year"]), month, int(found["day"])).toordinal()
        )
    except ValueError:
        return None
    new_date = date.fromordinal(ordinals[cipher.permute(index, len(ordinals), "date")])

    is_padded = (
        found["day"].startswith("0")
        if month_names
        else len(found["day"]) == len(found["month"]) == 2
    )
    width = 2 if is_padded else 1
    fields = {
        "year": str(new_date.year).removeprefix(century),
        "month": (
            month_names[new_date.month - 1]
            if month_names
            else str(new_date.month).zfill(width)
        ),
        "day": str(new_date.day).zfill(width),
        "ending": _ORDINAL_SUFFIXES.get(new_date.day, "th"),
        "french_ending": "er" if new_date.day == 1 else "",
    }
    pseudonym = found["value"]
    offset = found.start("value")
    for name in sorted(
        filter(found.groupdict().get, fields), key=found.start, reverse=True
    ):
        pseudonym = (
            pseudonym[: found.start(name) - offset]
            + fields[name]
            + pseudonym[found.end(name) - offset :]
        )
    return pseudonym


def _pseudonymize_email(found: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address, preserving the top-level domain. A domain always gets the same pseudonym."""
    local_part, _, domain = found["value"].partition("@")
    host, _, tld = domain.rpartition(".")
    return f"{_permute_preserving_format(local_part, cipher, f'mailbox {domain.lower()}')}@{_permute_preserving_format(host, cipher, 'host')}.{tld}"


def _pseudonymize_secret(found: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a secret. Hexadecimal values of up to one block stay hexadecimal."""
    value = found["value"]
    for alphabet in (_HEXADECIMAL, _HEXADECIMAL.upper()):
        if (
            len(value) <= _BLOCK_CHARACTERS
            and not value.isdigit()
            and set(value) <= set(alphabet)
        ):
            return "".join(
                cipher.permute_symbols(value, [alphabet] * len(value), "secret")
            )
    return _permute_preserving_format(value, cipher, "secret")


def _permute_preserving_format(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute `text`, mapping letters to letters of the same case and script, and digits to digits."""
    blocks = (
        text[start : start + _BLOCK_CHARACTERS]
        for start in range(0, len(text), _BLOCK_CHARACTERS)
    )
    return "".join(
        "".join(cipher.permute_symbols(block, [*map(_get_alphabet, block)], tweak))
        for block in blocks
    )


@cache
def _get_alphabet(character: str) -> str:
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(candidate) == category
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _fill_layout(layout: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in `layout` with `characters`, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character for character in layout
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _number_pattern(value_pattern: str, separators: str = ".-") -> re.Pattern:
    """Compile `value_pattern` to match only when not inside a longer word or joined to more digits by `separators`."""
    return re.compile(
        rf"(?<!\w)(?<!\d[{separators}])(?P<value>{value_pattern})(?!\w|[{separators}]\d)",
        re.ASCII,
    )


def _labelled_number_pattern(labels: str, value_pattern: str) -> re.Pattern:
    """Compile a `_number_pattern` that matches only after one of `labels`."""
    label_pattern = (
        rf"\b(?i:(?:{labels})(?:\.? (?:{_LABEL_FILLERS})){{0,3}})[ \t.:#=\"']{{1,4}}"
    )
    return re.compile(label_pattern + _number_pattern(value_pattern).pattern, re.ASCII)


def _year_first_date_format(mark: str) -> PiiFormat:
    """Build a year-first date format that allows a trailing letter, such as the T in an ISO timestamp."""
    value_pattern = rf"{_YEAR}[{mark}](?P<month>\d\d)[{mark}](?P<day>\d\d)"
    return PiiFormat(
        "date",
        re.compile(
            rf"(?<!\w)(?<!\d[{mark}])(?P<value>{value_pattern})(?![{mark}]?\d)",
            re.ASCII,
        ),
        _pseudonymize_date,
    )


def _year_last_date_format(
    first: str, second: str, mark: str, year: str = _YEAR
) -> PiiFormat:
    return PiiFormat(
        "date",
        _number_pattern(f"{first}[{mark}]{second}[{mark}]{year}", mark),
        _pseudonymize_date,
    )


def _month_name_date_format(value_pattern: str, *month_lists: str) -> PiiFormat:
    """Build a date format that accepts month names from `month_lists` in title, lower or upper case."""
    spellings = [
        convert_case(names).split()
        for names in month_lists
        for convert_case in (str.title, str.lower, str.upper)
    ]
    return PiiFormat(
        "date",
        _number_pattern(value_pattern, "."),
        partial(_pseudonymize_date, spellings=spellings),
    )


# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?<!\w)(?P<value>\w[\w.%+-]{0,127}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
        ),
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        # Known prefixes of cloud access keys and of code hosting, chat and payment tokens.
        re.compile(
            r"\b(?:AKIA|ASIA(?=[A-Z]*\d)|gh[opsu]_|xox[bp]-|sk_live_)(?P<value>[A-Za-z0-9-]{16,})",
            re.ASCII,
        ),
        _pseudonymize_secret,
    ),
    PiiFormat(
        "secret",
        # To avoid matching prose, the value must be quoted, directly follow an equals sign or contain a digit.
        re.compile(
            r"""(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[=:] ?"""
            r"""(?:["']|(?<==)|(?=[^\s\d]{0,64}\d))(?P<value>\w[\w+/=.!@#$%^&*-]{4,}\w)""",
            re.ASCII | re.IGNORECASE,
        ),
        _pseudonymize_secret,
    ),
    PiiFormat(
        "iban",
        _number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "ip_address",
        _number_pattern(r"(?:\d{1,3}\.){3}\d{1,3}", "."),
        _pseudonymize_ipv4,
    ),
    # Public, private and link-local addresses.
    PiiFormat(
        "ip_address",
        _number_pattern(r"(?i:(?=[23]|f[cde])[\da-f]{4}(?:::?[\da-f]{1,4}){2,7})", "."),
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "mac_address",
        _number_pattern(
            r"(?i:[\da-f]{2}(?P<mark>[:-])(?:[\da-f]{2}(?P=mark)){4}[\da-f]{2})"
        ),
        _pseudonymize_mac_address,
    ),
    *map(_year_first_date_format, "-/."),
    _year_last_date_format(_MONTH, _DAY, "/"),
    *(_year_last_date_format(_DAY, _MONTH, separator) for separator in "./-"),
    _year_last_date_format(_MONTH, _DAY, "-"),
    _year_last_date_format(_MONTH, _DAY, "/", _SHORT_YEAR),
    _year_last_date_format(_DAY, _MONTH, "/", _SHORT_YEAR),
    _month_name_date_format(
        rf"{_MONTH_NAME}\.? {_ORDINAL_DAY},? {_YEAR}", *_ENGLISH_MONTHS
    ),
    _month_name_date_format(
        rf"{_ORDINAL_DAY}(?: of |[ -]){_MONTH_NAME}[.,]?[ -]{_YEAR}", *_ENGLISH_MONTHS
    ),
    _month_name_date_format(
        rf"{_DAY}(?P<french_ending>er)? {_MONTH_NAME} {_YEAR}", _FRENCH_MONTHS
    ),
    _month_name_date_format(rf"{_DAY}\. {_MONTH_NAME} {_YEAR}", _GERMAN_MONTHS),
    _month_name_date_format(rf"{_DAY} de {_MONTH_NAME} del? {_YEAR}", _SPANISH_MONTHS),
    PiiFormat("ssn", _number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ssn",
        _labelled_number_pattern(_SSN_LABELS, r"\d{3} ?\d\d ?\d{4}"),
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "card", _number_pattern(r"(?<!\+)(?:\d{16}|[2-6]\d{12,18})"), _pseudonymize_card
    ),
    PiiFormat(
        "card",
        _number_pattern(
            r"\d{4}(?P<mark>[ .-])(?:\d{4}(?P=mark)\d{4}(?P=mark)\d{4}|\d{6}(?P=mark)\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiFormat(
        "card",
        _number_pattern(r"[2-6]\d{3}(?P<mark>[ -])(?:\d{4}(?P=mark)){3}\d{3}"),
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        _number_pattern(r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        _number_pattern(r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone", _number_pattern(r"\+1(?: ?\d){10}"), _pseudonymize_north_american_phone
    ),
    PiiFormat(
        "phone",
        _labelled_number_pattern(_PHONE_LABELS, r"(?:1 ?)?[2-9]\d\d ?[2-9]\d\d ?\d{4}"),
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _labelled_number_pattern(
            _PHONE_LABELS, r"\(?0(?:[ ./-]?\d\)?){6,13}\d|[6-9]\d\d(?: ?\d){6}"
        ),
        _pseudonymize_phone,
    ),
)
