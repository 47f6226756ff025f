"""Personal data in texts replaced by keyed surrogates of the same type and form.

Found are mail addresses, phone numbers, IPv4 addresses, card-like numbers and names after a form of
address, with all other mentions of the words of such a name in the same text. The same value gets the same surrogate everywhere (upper case in mail addresses and the
punctuation of numbers do not matter), and different values get different ones:

* numbers go through a keyed permutation of all numbers of their length, so two never meet; their
  punctuation stays, phone numbers keep their first digits, and card numbers stay valid or invalid;
* names and mail addresses are made from a keyed hash. Names keep their script and, by the form of
  address, their gender: made-up given names end in a vowel for women and in a consonant for men.
  Initials become other initials; particles such as "van" stay.
  Spark then looks for different values with one surrogate and gives all but one another try.

A null text stays null; a text without personal data stays as it is.
"""

from __future__ import annotations

import hmac
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.frames import settled

EMAIL = r"(?P<email>(?<![\w.+-])[\w.+-]*[\w+-]@[\w-]+(?:\.[\w-]+)+)"
ADDRESS = r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
CARD = r"(?P<card>(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-]))"
ACCOUNT = r"(?P<account>\b[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?\b)"
GAP = r"[ ./()-]{0,3}"
#: Words after which a group of digits is a phone number.
CUES = "tel|phone|telephone|téléphone|telefon|teléfono|call|mobile|móvil|portable|handy|fax|cell|appelez|llame"
PHONES = (
    rf"\+(?:[17](?:{GAP}\d){{10}}|3[34](?:[ ]?\(0\))?(?:{GAP}\d){{9}})",  # countries whose numbers have one length
    rf"\+\d(?:{GAP}\d){{7,14}}",
    r"0\d(?P<gap>[ .-])\d\d(?:(?P=gap)\d\d){3}",  # 01 23 45 67 89
    r"(?:0\d{2,4}|\(0\d{1,4}\))[ ]?[/-]?[ ]?\d\d(?:[ ]\d\d){2,3}",  # 030 12 34 56 78
    r"\(?0\d{1,4}(?:\)[ ]?|[ ]?[/-][ ]?|[ ])\d{5,8}",  # 030 1234567
    r"[6-9]\d(?:\d[ .-]\d\d|[ .-]\d{3})(?:[ .-]\d\d){2}",  # 612 34 56 78, 91 234 56 78
    r"(?:8[ -]?)?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d",  # 8 (912) 345-67-89
    r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}",
    r"\d{3}(?P<dash>[.-])\d{3}(?P=dash)\d{4}",
    r"\d{3}-\d\d-\d{4}",  # social security numbers
    # Other groups of digits may be quantities or years, so a word has to announce them.
    rf"(?i:{CUES})\b\.?:?(?:[ ](?:me|us|at|on|under|unter|au|al|is|ist|no\.?|nr\.?)){{0,2}}[ ]\d{{2,4}}(?:[ .-]?\d{{2,4}}){{2,3}}",
)
PHONE = rf"(?P<phone>(?<!\w)(?:{'|'.join(PHONES)})(?!\w))"
WOMEN, MEN, ANYONE = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Г-жа"), ("Mr", "Herr", "Monsieur", "Sr", "Señor", "Г-н"), ("Dr", "Prof")
LETTER, CAPITAL = r"[^\W\d_]", rf"[^\W\d_{''.join(c for c in map(chr, range(0x590)) if c.islower())}]"
#: A capitalised word of two letters or more; an apostrophe belongs to it unless a short ending such as 's follows.
WORD = rf"{CAPITAL}(?:{LETTER}|['’](?={CAPITAL}|{LETTER}{{3}}))+"
INITIAL = rf"{CAPITAL}(?:\.|(?=[ -]{CAPITAL}{LETTER}))"
PARTICLE = r"(?:(?:v[ao]n(?:[ ](?:de[rnm]?|het|und[ ]zu))?|vom|ter|ten|de(?:[ ](?:l[ao]s?|el))?|del|della|di|da|dos|du|la|le|bin|ibn|af|av|y)[ ]|al-|[dl]['’])"
TITLES = "|".join(WOMEN + MEN + ANYONE)
NAME_WORD = rf"(?!(?:{TITLES})\b){WORD}"
NAME = rf"(?P<title>(?:\b(?:{TITLES})\b\.?[ ])+)(?P<name>(?:(?:zu|des)[ ])?(?:{PARTICLE}?(?:{INITIAL}[ -]?|{NAME_WORD}[ -]))*{PARTICLE}?(?:{NAME_WORD}|{INITIAL}))"
PERSONAL = re.compile("|".join((EMAIL, ADDRESS, ACCOUNT, CARD, PHONE, NAME)))

#: Capitalised words in a row.
MENTION = re.compile(rf"\b{WORD}(?:[ -]{WORD})*")
ONE_WORD = re.compile(rf"\b{WORD}")
#: Names that are ordinary words too: without a form of address they count only beside another part of the name.
ORDINARY = frozenset(
    "april august baker banks bishop black brown carpenter cook day dean fields fisher ford forest grace grant gray green"
    " hall heath hill hope hunter joy june king lake lane long mark may miller moore page park price rich rose short"
    " smart stone summer taylor walker west white will winter wood woods young"
    " bauer becker braun engel fischer fuchs fuß groß jung kaiser klein koch könig krause kurz lang müller neumann richter"
    " sommer schäfer schmidt schneider schwarz vogel wagner weber weiß wolf zimmermann"
    " blanc bois boulanger dubois fontaine grand leblanc legrand marchand noir petit rivière roux"
    " blanco campos cruz flores iglesias leal león montes paz reyes ríos rojo romero santos sierra torres".split()
)
NAME_PART = re.compile(rf"\b(?:{WORD}|{CAPITAL}(?!\w))")
NUMBER_OR_EMAIL = re.compile(r"[\d@]")

LATIN = (["b", "d", "f", "g", "k", "l", "m", "n", "r", "s", "t", "v"], ["a", "e", "i", "o"])
CYRILLIC = (["б", "д", "г", "к", "л", "м", "н", "р", "с", "т", "в", "з"], ["а", "е", "и", "о"])
SYLLABLES = 8
#: Values whose surrogate met another one's, which all workers are told of.
MOST_CLASHES = 100_000


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.digest(key, "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass"), "sha256"), "big")


def permuted(key: bytes, digits: str, tweak: str) -> str:
    """A keyed permutation of all digit strings of one length (a Feistel network of ten rounds)."""
    half = len(digits) // 2
    a, b = digits[:half], digits[half:]
    for i in range(10):
        a, b = b, str((int(a or 0) + _number(key, tweak, i, b)) % 10 ** len(a)).zfill(len(a)) if a else ""
    return a + b


def _check_digit(digits: str) -> int:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _digits(key: bytes, kind: str, digits: str) -> str:
    if kind == "card":
        body = permuted(key, digits[:-1], "card")
        return body + str((_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10)
    kept = max(1, len(digits) - 9)
    return digits[:kept] + permuted(key, digits[kept:], "phone" + digits[:kept])


def _is_card(digits: str) -> bool:
    """Whether a long number may be a card's: not a book number, and unusual lengths need the check digit."""
    if len(digits) == 13 and digits[:3] in ("978", "979"):
        return False
    return len(digits) in (15, 16) or int(digits[-1]) == _check_digit(digits[:-1])


def _account(key: bytes, account: str) -> str:
    """A bank account number of the same country and form; its check digits stay right or wrong."""
    plain = account.replace(" ", "")
    places = [i for i in range(4, len(plain)) if plain[i].isdigit()]
    other = list(plain)
    for i, digit in zip(places, permuted(key, "".join(plain[i] for i in places), "account"), strict=True):
        other[i] = digit

    def check(letters: str) -> int:
        return 98 - int("".join(str(int(c, 36)) for c in letters[4:] + letters[:2] + "00")) % 97

    other[2:4] = f"{(check(''.join(other)) + int(plain[2:4]) - check(plain)) % 100:02}"
    new = iter(other)
    return re.sub(r"[A-Z\d]", lambda _: next(new), account)


def _address(key: bytes, ip: str) -> str:
    """A keyed permutation of the addresses, within those that hosts can have and within the others."""
    parts = [int(p) for p in ip.split(".")]
    usual = 0 < parts[0] < 224
    a, b = parts[0] << 8 | parts[1], parts[2] << 8 | parts[3]
    while True:
        for i in range(10):
            a, b = b, a ^ _number(key, "ip", i, b) & 0xFFFF
        if (0 < a >> 8 < 224) == usual:
            return f"{a >> 8}.{a & 255}.{b >> 8}.{b & 255}"


def _made_up(number: int, value: str, ending: str) -> str:
    """A name in the script of ``value``; ``ending`` is ``woman``, ``man`` or empty."""
    consonants, vowels = CYRILLIC if re.search("[а-яА-Я]", value) else LATIN
    out = ""
    for _ in range(SYLLABLES):
        number, c = divmod(number, len(consonants))
        number, v = divmod(number, len(vowels))
        out += consonants[c] + vowels[v]
    out += {"woman": vowels[0], "man": consonants[7]}.get(ending, "")
    return out.upper() if value.isupper() and len(value) > 1 else out.capitalize()


def _initial(key: bytes, letter: str) -> str:
    """Another capital of the same script."""
    first, count = ("А", 32) if "А" <= letter <= "Я" else ("A", 26)
    return chr(ord(first) + (ord(letter) - ord(first) + 1 + _number(key, "initial", letter) % (count - 1)) % count)


def hashed_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Surrogate of a mail address (``email``) or of one word of a name (``woman``, ``man``, ``family``)."""
    if kind != "email" and len(value) == 1:
        return _initial(key, value)
    number = _number(key, kind, _plain(value), attempt)
    if kind != "email":
        return _made_up(number, value, kind)
    domain = value.lower().rpartition("@")[2]
    return f"{_made_up(number, 'x', '').lower()}.{number % 97}@{_made_up(_number(key, 'domain', domain), 'x', '').lower()}.example.com"


def _plain(word: str) -> str:
    """One spelling for all mentions of a word."""
    return word.lower().replace("’", "'")


def _words(found: re.Match) -> list[tuple[str, str]]:
    """The kind and text of the parts of a match that get hashed surrogates."""
    if found["email"]:
        return [("email", found["email"])]
    if not found["name"]:
        return []
    titles = found["title"].replace(".", "").split()
    gender = next(("woman" if t in WOMEN else "man" for t in titles if t not in ANYONE), "given")
    words = NAME_PART.findall(found["name"])
    return [(gender, w) for w in words[:-1]] + [("family", words[-1])]


def _kinds(matches: list[re.Match]) -> dict[str, str]:
    """One kind for each word of the names in a text, so that all its mentions get one surrogate.

    A family name anywhere is one everywhere; else a form of address that tells the gender decides.
    """
    found: dict[str, set[str]] = {}
    for kind, word in (w for m in matches if m["name"] for w in _words(m)):
        found.setdefault(_plain(word), set()).add(kind)
    return {word: next((k for k in ("family", "woman", "man") if k in kinds), "family") for word, kinds in found.items()}


def _may_name(text: str) -> bool:
    """Whether a form of address occurs at all: a quick test that spares most texts the patterns."""
    return any(title in text for title in WOMEN + MEN + ANYONE)


def replace_personal(text: str | None, key: bytes, attempts: dict[str, int]) -> tuple[str | None, int]:
    """The text with surrogates, and how many values were replaced."""
    if not text or not (NUMBER_OR_EMAIL.search(text) or _may_name(text)):
        return text, 0

    def hashed(kind: str, value: str) -> str:
        return hashed_surrogate(key, kind, value, attempts.get(f"{kind} {_plain(value)}", 0))

    matches = [m for m in PERSONAL.finditer(text) if not m["card"] or _is_card(re.sub(r"\D", "", m[0]))]
    kinds = _kinds(matches)

    def named(found: re.Match) -> str:
        return hashed(kinds[_plain(found[0])], found[0])

    def surrogate(found: re.Match) -> str:
        whole = found[0]
        if found["ip"]:
            return _address(key, whole)
        if found["account"]:
            return _account(key, whole)
        if found["email"]:
            return hashed("email", whole)
        if found["name"]:
            return found["title"] + NAME_PART.sub(named, found["name"])
        digits = iter(_digits(key, "card" if found["card"] else "phone", re.sub(r"\D", "", whole)))
        return re.sub(r"\d", lambda _: next(digits), whole)

    count = len(matches)

    def mentions(found: re.Match) -> str:
        known = [_plain(w) for w in ONE_WORD.findall(found[0]) if _plain(w) in kinds]
        if all(w in ORDINARY for w in known) and len(known) < 2:
            return found[0]

        def mention(word: re.Match) -> str:
            nonlocal count
            if _plain(word[0]) not in kinds:
                return word[0]
            count += 1
            return named(word)

        return ONE_WORD.sub(mention, found[0])

    out, at = [], 0
    for found in matches:
        between = text[at : found.start()]
        out += [MENTION.sub(mentions, between) if kinds else between, surrogate(found)]
        at = found.end()
    return "".join([*out, MENTION.sub(mentions, text[at:]) if kinds else text[at:]]), count


def _hashed_values(matches: list[re.Match]) -> set[str]:
    """Kind and text of all that gets a hashed surrogate; initials may share theirs."""
    emails = {f"email {_plain(m['email'])}" for m in matches if m["email"]}
    return emails | {f"{kind} {word}" for word, kind in _kinds(matches).items() if len(word) > 1}


def clashing_values(docs: DataFrame, key: bytes) -> dict[str, int]:
    """Attempts that keep the hashed surrogates of all different values in ``docs`` different."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def hashed_values(texts: pd.Series) -> pd.Series:
        likely = (t if t and ("@" in t or _may_name(t)) else "" for t in texts)
        found = (_hashed_values(list(PERSONAL.finditer(t))) for t in likely)
        return pd.Series([sorted(f) for f in found], dtype=object)

    values = settled(docs.select(F.explode(hashed_values("text")).alias("value")).distinct())
    attempts: dict[str, int] = {}
    while True:

        @F.pandas_udf(T.StringType())
        def surrogate(batch: pd.Series) -> pd.Series:
            return pd.Series([hashed_surrogate(key, *v.split(" ", 1), attempts.get(v, 0)).lower() for v in batch], dtype=object)

        made = values.select("value", surrogate("value").alias("surrogate"))
        shared = made.groupBy("surrogate").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        again = made.join(shared, "surrogate").filter("value != first").select("value").limit(MOST_CLASHES + 1).collect()
        if not again:
            return attempts
        if len(again) + len(attempts) > MOST_CLASHES:
            raise ValueError("too many surrogates meet; raise SYLLABLES")
        attempts |= {r.value: attempts.get(r.value, 0) + 1 for r in again}


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``(doc_id, text, n_replaced)`` of every row of ``docs``, personal data replaced under ``key``."""
    attempts = clashing_values(docs, key)

    @F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_replaced", T.LongType()))
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_personal(t, key, attempts) for t in texts], columns=["text", "n_replaced"])

    return docs.select("doc_id", replaced("text").alias("r")).select("doc_id", "r.text", "r.n_replaced")
