"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Mail and IP addresses, payment cards (Luhn) and international phone numbers are
reported wherever their form is right. Bank accounts (IBAN) need a right
mod-97 checksum. Phone numbers without a country code are too common a form
for order and part numbers, so they count only next to a word that speaks of
phones. Each span has a score that words nearby raise or lower.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from retention.llm.spans import masked, spans_column

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
#: Characters on either side in which context words count, and the score that a proposal needs.
CONTEXT_CHARACTERS = 40
LEAST_SCORE = 0.5

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account number in each country that has them.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_ACCOUNTS = {length: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{length - 1}}}(?![A-Za-z0-9])") for length in set(IBAN_LENGTHS.values())}
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) |[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
#: Score without context, and words nearby that speak for a kind.
PRIORS = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
FOR = {
    "email": re.compile(r"mail|contact|write to|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|debit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|\bfax|telefon|tél", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "local_phone": re.compile(r"phone|call|\btel|mobile|\bfax|telefon|tél", re.I),
}
AGAINST = re.compile(r"version|invoice|order|isbn|serial|part no|example|sample", re.I)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        if local and (m := _DOMAIN.match(text, at + 1)):
            yield at - local, m.end()
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Capitals and numbers may follow an account number, so it ends where its country says."""
    at = 0
    while m := _IBAN.search(text, at):
        length = IBAN_LENGTHS.get(m[0][:2])
        account = _ACCOUNTS[length].match(text, m.start()) if length else m
        if account and mod97(account[0].replace(" ", "")):
            yield account.span()
            at = account.end()
        else:
            at = m.start() + 1


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", a, b) for a, b in _emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()
    yield from (("iban", a, b) for a, b in _accounts(text))
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def personal_data_in(text: str) -> Iterator[tuple[str, int, int, float]]:
    for kind, start, end in _proposals(text):
        near = text[max(0, start - CONTEXT_CHARACTERS) : start] + " " + text[end : end + CONTEXT_CHARACTERS]
        score = PRIORS[kind] + 0.3 * bool(FOR[kind].search(near)) - 0.2 * bool(AGAINST.search(near))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            yield kind, start, end, min(max(round(score, 2), 0.0), 1.0)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data`` (replaced if there is one): all spans of the whole text.

    Null and empty texts have no spans; all rows stay, repeated ones too.
    """
    return docs.withColumn("personal_data", spans_column(personal_data_in, KINDS)(text_col))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced by ``[kind]``; other texts stay as they are."""
    return docs.withColumn(text_col, masked(personal_data_in, KINDS)(text_col))
