"""Keyed, format-preserving pseudonymisation of personal data (PII).

Each value is validated first, so that order numbers and version strings are left unchanged. It is
then ranked among all valid values of its format, and a Feistel permutation is applied to the rank.
A pseudonym is therefore valid itself and never equals the original value, equal values get equal
pseudonyms in every document, and distinct values never collide. No mapping table or shuffle is
needed.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.llm.batches import make_batch_udf, encode_utf8
from runsheet.llm.documents import with_derived_columns
from runsheet.llm.feistel import Permutation

FINDINGS_SCHEMA = "array<struct<kind string, start int, end int>>"
ALPHABETS = {
    c: alphabet
    for alphabet in (digits, ascii_lowercase, ascii_uppercase)
    for c in alphabet
}
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
SSN_AREAS = [area for area in range(1, 900) if area != 666]


class Pseudonyms:
    """Generate pseudonyms under a key or, with `steps=-1`, recover the original values.

    Each PII kind has a method that takes the matched text and raises ValueError if it is invalid.
    """

    def __init__(self, key: bytes, steps: int = 1):
        if not key:
            raise ValueError("Pseudonyms need a key")
        self.key, self.steps = key, steps

    def card(self, text: str) -> str:
        """Pseudonymise a card number, keeping the network digit and recomputing the Luhn digit."""
        number = _extract_digits(text)
        _require_valid_checksum(number[-1] == _luhn_check_digit(number[:-1]))
        payload = number[0] + self._characters(f"card {number[0]}", number[1:-1])
        return _replace_digits(text, payload + _luhn_check_digit(payload))

    def iban(self, text: str) -> str:
        """Pseudonymise an IBAN, keeping the country code and recomputing mod-97 check digits."""
        country, account = text[:2], text[4:]
        _require_valid_checksum(text[2:4] == _iban_check_digits(country, account))
        account = self._characters(f"iban {country}", account)
        return country + _iban_check_digits(country, account) + account

    def ssn(self, text: str) -> str:
        """Pseudonymise an SSN within the valid area, group and serial number ranges."""
        ranges = [SSN_AREAS, range(1, 100), range(1, 10_000)]
        return "{:03}-{:02}-{:04}".format(
            *self._fields("ssn", map(int, text.split("-")), ranges)
        )

    def phone(self, text: str) -> str:
        """Pseudonymise a phone number, keeping the country prefix.

        North American area and exchange codes must start with 2-9. A number with a leading plus
        sign that breaks this rule is treated as mistyped and is still pseudonymised.
        """
        number = _extract_digits(text)
        is_international = text.startswith("+")
        if is_international and not number.startswith("1"):
            prefix = number[:2]
            return _replace_digits(
                text, prefix + self._characters(f"phone {prefix}", number[2:])
            )
        codes = [int(number[-10:-7]), int(number[-7:-4])]
        line = int(number[-4:])
        ranges = [
            range(200) if is_international and code < 200 else range(200, 1000)
            for code in codes
        ]
        permuted = self._fields("phone", [*codes, line], [*ranges, range(10_000)])
        return _replace_digits(text, number[:-10] + "{:03}{:03}{:04}".format(*permuted))

    def ipv4(self, text: str) -> str:
        """Pseudonymise an IPv4 address, keeping the number of digits in each octet."""
        octets = text.split(".")
        ranges = [OCTETS_BY_LENGTH[len(octet)] for octet in octets]
        return ".".join(map(str, self._fields("ipv4", map(int, octets), ranges)))

    def date(self, text: str) -> str:
        """Pseudonymise a date in 1900-2099, consistently across Y-M-D, M/D/Y and D.M.Y formats."""
        sep = text.lstrip(digits)[0]
        names = {"-": "year month day", "/": "month day year", ".": "day month year"}[
            sep
        ].split()
        fields = text.split(sep)
        parsed = date(**dict(zip(names, map(int, fields))))
        permuted = date.fromordinal(*self._fields("date", [parsed.toordinal()], [DAYS]))
        width = min(map(len, fields))
        return sep.join(str(getattr(permuted, name)).zfill(width) for name in names)

    def email(self, text: str) -> str:
        """Pseudonymise an email address case-insensitively, keeping punctuation and the TLD."""
        prefix, dot, tld = text.rpartition(".")
        return self._characters("email", prefix) + dot + tld

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the text with PII replaced, and the (kind, start, end) of each replacement."""
        parts = []
        findings = []
        read_pos = 0
        write_pos = 0
        for start, end, kind, replacement in sorted(
            self._replacements(text), key=_replacement_sort_key
        ):
            if start >= read_pos:
                write_pos += start - read_pos
                findings.append((kind, write_pos, write_pos + len(replacement)))
                parts += [text[read_pos:start], replacement]
                read_pos = end
                write_pos = write_pos + len(replacement)
        return "".join([*parts, text[read_pos:]]), findings

    def _replacements(self, text: str) -> Iterator[tuple[int, int, str, str]]:
        for kind, pattern in PATTERNS.items():
            replace: Callable[[str], str] = getattr(self, kind)
            for candidate in pattern.finditer(text):
                try:
                    yield *candidate.span(), kind, replace(candidate[0])
                except ValueError:
                    continue

    def _fields(self, kind: str, values, domains: Sequence[Sequence]) -> list:
        """Permute fields as one mixed-radix number, so each output depends on every input."""
        rank = 0
        sizes = [len(domain) for domain in domains]
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = Permutation(self.key, f"{kind} {sizes}", math.prod(sizes)).step(
            rank, self.steps
        )
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def _characters(self, kind: str, text: str) -> str:
        """Permute ASCII letters and digits within their character classes."""
        alphanumerics = [char for char in text if char in ALPHABETS]
        permuted = iter(
            self._fields(
                kind, alphanumerics, [ALPHABETS[char] for char in alphanumerics]
            )
        )
        return "".join(next(permuted) if char in ALPHABETS else char for char in text)


def _compile_number_pattern(*alternatives: str) -> re.Pattern:
    """Compile a regex matching any of the alternatives, except inside a longer word or number."""
    pattern = (
        rf"(?<!\w)(?<!\d[.-])(?:{'|'.join(alternatives)})(?![.-]?\d)(?!(?!T\d\d:)\w)"
    )
    return re.compile(pattern, re.ASCII)


# Regexes that find candidates for each PII kind.
PATTERNS = {
    "email": re.compile(
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"
    ),
    "iban": _compile_number_pattern(
        r"[A-Z]{2}\d\d[A-Z\d]{11,30}", r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?"
    ),
    "card": _compile_number_pattern(
        r"[2-6]\d{12,18}", r"\d{4}(?:[ -]?\d{4}){3}", r"3\d{3}[ -]\d{6}[ -]\d{4,5}"
    ),
    "ssn": _compile_number_pattern(r"\d{3}-\d\d-\d{4}"),
    "phone": _compile_number_pattern(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
        r"\+1 ?\d{3} ?\d{3} ?\d{4}",
        r"\+[2-9](?:[ ()-]{0,2}\d){8,14}",
    ),
    "ipv4": _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
    "date": _compile_number_pattern(
        r"\d{4}-\d\d-\d\d", r"\d\d?/\d\d?/\d{4}", r"\d\d?\.\d\d?\.\d{4}"
    ),
}
_PII_PREFILTER = re.compile(b"[0-9@]")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in each `text` with pseudonyms, and add a `findings` column.

    `PATTERNS` defines the supported kinds. Each finding has a `kind` and the pseudonym's `start`
    and `end` as zero-based code point offsets. Texts without findings, including null or empty
    ones, are returned unchanged. Anyone with the key can reverse this, so keep it secret.
    """
    return _replace_pii(docs, Pseudonyms(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise`. Dates that had no leading zeros may be restored zero-padded."""
    return _replace_pii(docs, Pseudonyms(key, steps=-1))


def _replace_pii(docs: DataFrame, pseudonyms: Pseudonyms) -> DataFrame:
    def rewrite(texts: pa.Array) -> Iterator[tuple[bytes | None, list]]:
        for text in encode_utf8(texts):
            decoded = (
                text.decode(errors="surrogateescape")
                if _PII_PREFILTER.search(text)
                else ""
            )
            rewritten, findings = pseudonyms.rewrite(decoded)
            yield (
                rewritten.encode(errors="surrogateescape") if findings else None
            ), findings

    rewrite_udf = make_batch_udf(
        docs.sparkSession, f"text binary, findings {FINDINGS_SCHEMA}", rewrite
    )
    return with_derived_columns(
        docs,
        rewrite_udf("text"),
        lambda result: {
            "text": F.coalesce(result["text"].cast("string"), "text"),
            "findings": result["findings"],
        },
    )


def _replacement_sort_key(replacement: tuple) -> tuple[int, int]:
    return replacement[0], -replacement[1]


def _require_valid_checksum(is_valid: bool) -> None:
    if not is_valid:
        raise ValueError("The check digits do not fit")


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(template: str, number: str) -> str:
    new_digits = iter(number)
    return re.sub("[0-9]", lambda _: next(new_digits), template)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00".replace(" ", "")
    )
    return f"{98 - int(number) % 97:02}"
