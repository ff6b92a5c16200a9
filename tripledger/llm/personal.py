"""Personal data by anchor expansion: an automaton finds cues, local parsers find what surrounds them.

One pass of an Aho-Corasick automaton marks at-signs, plus signs, digits, link schemes and the cues of
credentials. At each mark a small parser expands to the left and right as far as the kind of data
allows and validates the result. Text without cues costs nothing but the pass.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.blocks import text_blocks

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "password", "key", "account", "secret", "private", "ssn", "ipv6")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@]+")
ASSIGNED = re.compile(r"""(?:\\?["'`])?[ \t]{0,20}(?P<sign>=>|:=|={1,3}|:)[ \t]{0,20}(?P<quote>\\?["'`])?""")
PASSWORD = re.compile(r"[^\s\"',;&]{6,}")
PASSWORD_WITH_DIGIT = re.compile(r"(?=[^\s\"',;&0-9]{0,64}[0-9])[^\s\"',;&]{6,}")
QUOTED_PASSWORD = {q: re.compile(rf"[^\s{q}][^\n{q}]{{4,126}}[^\s\\{q}](?=\\?{q})") for q in "\"'`"}
# Long, with letters and digits, and no call or index: names of variables and functions in code are no secrets.
SECRET = re.compile(r"(?=[A-Za-z_+/~-]*[0-9])(?=[0-9_+/~-]*[A-Za-z])[A-Za-z0-9_+/~-]{16,}+(?:\.[A-Za-z0-9_-]++)*+=*+(?![(\[])")
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
BANK_ACCOUNT = re.compile(r"[ :#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", re.IGNORECASE)
PRIVATE_KEY = re.compile(r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
KEY_LINES = re.compile(r"(?:\s|\\[rn]|[A-Za-z0-9+/=]{16,}+)*")
# Longest private key block whose end is looked for.
MOST_KEY_CHARACTERS = 20_000
KEY_END = re.compile(r"-----END [A-Z0-9 ]{0,60}-----")
BEARER = re.compile(r"[ \t]{1,8}(?=[A-Za-z_.~+/-]*[0-9])([A-Za-z0-9_.~+/-]{16,}=*)")
# Access tokens by their fixed beginning, and the least number of characters that follow it.
TOKEN_STARTS = {"ghp_": 36, "gho_": 36, "ghs_": 36, "ghu_": 36, "github_pat_": 22, "glpat-": 20, "xoxb-": 20, "xoxp-": 20,
                "sk_live_": 16, "AIza": 35}
TOKEN_REST = re.compile(r"[A-Za-z0-9_-]*")
SOCIAL_SECURITY = re.compile(r"[^0-9\n]{0,24}?((?!000|666|9)[0-9]{3}([ -])(?!00)[0-9]{2}\2(?!0000)[0-9]{4})(?![0-9])")
ADDRESS_V6 = re.compile(r"[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,8}(?![0-9A-Za-z_:])")
CUES = {"@": "@", "+": "+", "://": "scheme", "AKIA": "key", "ASIA": "key", "-----BEGIN ": "private", ":": "colon"} | {
    str(d): "digit" for d in range(10)} | dict.fromkeys(TOKEN_STARTS, "token")
# Words that announce personal data, found in any case.
SPOKEN_CUES = {"iban": "account", "bearer": "bearer", "ssn": "ssn", "social security": "ssn"}
# Names of credentials that are assigned a value, found in any case.
ASSIGNED_CUES = {"password": "password", "passwd": "password", "pwd": "password", "token": "secret", "secret": "secret",
                 "key": "secret"}


def luhn_valid(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def bank_account_valid(account: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue, name in CUES.items():
        automaton.add_word(cue, name)
    for cue, name in ASSIGNED_CUES.items():
        for letters in product(*zip(cue, cue.upper())):
            automaton.add_word("".join(letters), name)
    for cue, name in SPOKEN_CUES.items():
        for spelling in (cue, cue.upper(), cue.title(), cue.capitalize()):
            automaton.add_word(spelling, name)
    automaton.make_automaton()
    return automaton


def _assigned(text: str, at: int, kind: str) -> tuple[int, int] | None:
    """The place of the credential that is assigned to the name ending before ``at``.

    A password without quotes after a colon needs a digit, since prose follows colons too.
    """
    sign = ASSIGNED.match(text, at)
    if not sign:
        return None
    if kind == "secret":
        value = SECRET.match(text, sign.end())
    else:
        value = QUOTED_PASSWORD[sign["quote"][-1]].match(text, sign.end()) if sign["quote"] else None
        prose = sign["sign"] == ":" and not sign["quote"]
        value = value or (PASSWORD_WITH_DIGIT if prose else PASSWORD).match(text, sign.end())
    return value and value.span()


def _address_v6(text: str, colon: int) -> tuple[tuple[int, int] | None, int]:
    """The version 6 address around a colon, if there is one, and where to look for the next.

    An address holds a digit and at least three groups, or two around an omission: ``a::b`` in code isn't one.
    """
    start = colon
    while start > 0 and colon - start < 4 and text[start - 1] in HEX_DIGITS:
        start -= 1
    match = ADDRESS_V6.match(text, start)
    if not match or (start and (text[start - 1].isalnum() or text[start - 1] in "_:")):
        return None, colon + 1
    address = match[0]
    groups = [g for g in address.split(":") if g]
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None, match.end()
    telling = len(groups) >= 3 or (len(groups) == 2 and max(map(len, groups)) >= 3)
    return (match.span() if telling and any(map(str.isdigit, address)) else None), match.end()


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data in code points, end exclusive, by start and then kind.

    Spans of one kind never overlap. A candidate that fails validation is dropped and not tried at
    other boundaries: ips have four parts up to 255, cards 14 to 19 digits with a valid check digit,
    phones a plus sign and 10 to 15 digits.
    """
    found = []
    email_end = dotted_end = digits_end = assigned_end = private_end = colon_end = token_end = 0
    for last, cue in _automaton().iter(text):
        if cue == "digit":
            if last >= dotted_end:
                dotted_end = DOTTED_NUMBERS.match(text, last).end()
                parts = text[last:dotted_end].split(".")
                at = last
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i:i + 4]
                    end = at + sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                        found.append(("ip", at, end))
                    at = end + 1
            if last >= digits_end:
                digits_end = SPACED_DIGITS.match(text, last).end()
                if digits_end - last >= 14:
                    digits = text[last:digits_end].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn_valid(digits):
                        found.append(("card", last, digits_end))
        elif cue == "@":
            start = last
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                email_end = domain.end()
                found.append(("email", start, email_end))
        elif cue == "+":
            if (phone := PHONE.match(text, last)) and 10 <= sum(map(str.isdigit, phone[0])) <= 15:
                found.append(("phone", *phone.span()))
        elif cue == "scheme":
            if login := LOGIN.match(text, last + 1):
                found.append(("login", *login.span()))
        elif cue in ("password", "secret"):
            if last >= assigned_end and (value := _assigned(text, last + 1, cue)):
                assigned_end = value[1]
                found.append((cue, *value))
        elif cue == "key":
            if (key := ACCESS_KEY.match(text, last + 1)) and not text[max(last - 4, 0):last - 3].isalnum():
                found.append(("key", last - 3, key.end()))
        elif cue == "colon":
            if last >= colon_end:
                address, colon_end = _address_v6(text, last)
                if address:
                    found.append(("ipv6", *address))
        elif cue == "token":
            if last >= token_end:
                start = next(last + 1 - len(t) for t in TOKEN_STARTS if text.endswith(t, 0, last + 1))
                token_end = TOKEN_REST.match(text, last + 1).end()
                if token_end - last > TOKEN_STARTS[text[start:last + 1]] and not text[max(start - 1, 0):start].isalnum():
                    found.append(("key", start, token_end))
        elif cue == "private":
            if last >= private_end and (head := PRIVATE_KEY.match(text, last + 1)):
                close = text.find("-----END ", head.end(), head.end() + MOST_KEY_CHARACTERS)
                tail = KEY_END.match(text, close) if close >= 0 else None
                # A block that was cut off ends with its last full line.
                private_end = tail.end() if tail else KEY_LINES.match(text, head.end()).end()
                found.append(("private", last - 10, private_end))
        elif cue == "bearer":
            if token := BEARER.match(text, last + 1):
                found.append(("secret", *token.span(1)))
        elif cue == "ssn":
            if number := SOCIAL_SECURITY.match(text, last + 1):
                found.append(("ssn", *number.span(1)))
        elif (account := BANK_ACCOUNT.match(text, last + 1)) and bank_account_valid(account[1].replace(" ", "").upper()):
            found.append(("account", *account.span(1)))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def mask(text: str) -> str:
    """The text with each piece of personal data replaced by its kind, such as ``<EMAIL>``.

    Of spans that overlap, the first gives the name and all are covered.
    """
    out, at, open_kind = [], 0, None
    for kind, start, end in find_spans(text):
        if start >= at or open_kind is None:
            out += [text[at:start], f"<{kind.upper()}>"]
            open_kind = kind
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of personal data in each whole text, as an array of kind, start and end.

    A NULL or empty text has none. Repeated rows are searched one by one; other columns aren't read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for rows, block in text_blocks(batch):
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(block.text(i))]
                         for i in range(len(block))]
                yield pa.record_batch([rows.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("spans", SPANS)])
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; all other columns and NULL texts stay."""
    def replace(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            for rows, block in text_blocks(batch):
                gone = rows.column("text").is_null().to_pylist()
                masked = pa.array([None if none else mask(block.text(i)) for i, none in enumerate(gone)], pa.string())
                yield rows.set_column(rows.schema.get_field_index("text"), "text", masked)

    return docs.mapInArrow(replace, docs.schema)


def spans_as_text(spans: str, kinds: tuple[str, ...] = KINDS):
    """A column that writes the spans of some kinds as ``kind:start:end``, joined by commas."""
    listed = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
