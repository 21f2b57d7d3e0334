"""Replace personal data by surrogates of the same kind and format.

A surrogate comes from a keyed permutation of all values of one format: digits
become digits, vowels vowels and consonants consonants of the same script and
case. So one value has one surrogate wherever it stands, and two values never
share one. Valid card numbers stay valid, addresses stay addresses, and given
names on the lists below change places with others of their gender and script.

After a run, the surrogates of all documents are checked for collisions between
kinds; if there is one, the run is repeated under another key.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

#: Titles that tell the gender of a name.
FEMALE_TITLES = {"Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"}
#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): "Alice Anna Carmen Charlotte Claire Elena Emma Hannah Ingrid Julia Katharina Laura Lucía Marie Olivia Sofia".split(),
    ("latin", "m"): "Antonio Carlos David Emil Felix François George Hans Jacques James Jürgen Lucas Michael Pablo Robert Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Елена Ирина Мария Наталья Ольга Светлана".split(),
    ("cyrillic", "m"): "Алексей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "f"): "Άννα Ελένη Ζωή Μαρία Σοφία".split(),
    ("greek", "m"): "Γιώργος Δημήτρης Κώστας Νίκος Πέτρος".split(),
}
_LISTED = {name: key for key, names in GIVEN.items() for name in names}
#: A word with a capital first letter.
_WORD = r"[^\W\d_a-zà-öø-ÿа-яα-ω][^\W\d_]+"
#: Beginnings that tell whose key it is; they stay.
_PREFIX = r"(?:sk-|pk-|[sr]k_(?:live|test)_|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|AKIA|ASIA|AIza|eyJ)"
#: What people write before a name, and before a phone number or key without a shape of its own.
_BEFORE_NAME = (
    r"(?i:my name is|(?:full |first |last )?name:|signed by|(?:sincerely|regards),|mein name ist|ich hei(?:ß|ss)e|je m['’]appelle|me llamo|mi nombre es|меня зовут|με λένε)"
    r"|Dear(?! (?:Sir|Madam|All|Customer|Friend|Colleague|Team|Reader)s?\b)|Dr|Prof|Doctor|Professor"
)
_BEFORE_PHONE = r"(?i:tel|phone|telephone|telefon|mobile|cell|fax|teléfono|téléphone|тел)"
_BEFORE_SECRET = r"(?i:api[_ -]?key|access[_ -]?key|secret|token|password|passwd|pwd)"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<secret>(?<!\w)(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w))"
    r"|(?P<pem>(?<=PRIVATE KEY-----)\s+[A-Za-z0-9+/=\s]{40,}(?=-----END))"
    rf"|(?P<key>(?=[sprgxAe])(?<![\w-]){_PREFIX}[\w-]{{12,}}(?:\.[\w-]+){{0,2}})"
    rf"|(?=[AaSsTtPp])(?<![^\W_]){_BEFORE_SECRET}[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?(?P<assigned>(?:(?<=[\"'=])|(?=[^\s\"'<>,;]*\d))[^\s\"'<>,;]{{8,}})"
    r"|(?P<identity>(?=[\dA-Z])(?<![\w-])(?:\d{3}[ -]\d{2}[ -]\d{4}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)|(?<!\w)\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,5}(?!\w)"
    r"|(?=\d)(?<![\w.+-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|(?=(?:[ /-]?\d){9,12}(?!\d))0\d{1,4}[ /-]\d{3,8}(?:[ -]\d{2,6}){0,3})(?![\w-]|\.\d))"
    rf"|(?=[TtPpMmCcFfТт])\b{_BEFORE_PHONE}\b\.?:? ?(?P<called>\d{{3,5}}[ /-]?\d{{3,8}})(?![\w-])"
    rf"|(?=[MmFfLlNnSsRrIiJjМмΜμDP])\b(?:{_BEFORE_NAME})\.?\s(?P<told>{_WORD}(?:[ -]{_WORD}){{0,2}})\b"
    rf"|\b(?:(?P<title>Mr|Mrs|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа|Κύριος|Κυρία)\b\.? (?P<titled>{_WORD}(?:[ -]{_WORD}){{0,2}})"
    rf"|(?P<name>(?:{'|'.join(_LISTED)})(?:[ -]{_WORD}){{0,2}}))\b"
)
_HEX = re.compile(r"[0-9a-f]{32,64}|[0-9A-F]{32,64}")
#: Kinds of the groups that are not named like theirs.
KINDS = {"titled": "name", "told": "name", "called": "phone", "pem": "secret", "key": "secret", "assigned": "secret"}
#: Letters that take each other's place.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "äöü", "áéíóúàèêç", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "0123456789"]
_CLASS = {c: letters for letters in LETTERS for c in letters}


class Surrogates:
    def __init__(self, key: bytes) -> None:
        self.key, self.known = key, {}

    def permuted(self, number: int, size: int, kind: str) -> int:
        """A keyed one-to-one mapping of the numbers below `size` that leaves none in place: each takes its successor's in a secret order."""
        return self._ordered((self._ordered(number, size, kind) + 1) % size, size, kind, back=True)

    def _ordered(self, number: int, size: int, kind: str, back: bool = False) -> int:
        """The place of a number in the secret order, or `back`: Feistel rounds, repeated until the result is in range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1

        def mixed(turn: int, part: int) -> int:
            told = hashlib.blake2b(f"{kind} {size} {turn} {part}".encode() if half <= 256 else f"{kind} {turn} {part:x}".encode(), key=self.key, digest_size=32).digest()
            return int.from_bytes(told if half <= 256 else hashlib.shake_256(told).digest(half // 8 + 1), "big") & mask

        while True:
            left, right = number >> half, number & mask
            for turn in reversed(range(6)) if back else range(6):
                left, right = (right ^ mixed(turn, left), left) if back else (right, left ^ mixed(turn, right))
            number = left << half | right
            if number < size:
                return number

    def spelled(self, text: str, kind: str, hexadecimal: bool = False) -> str:
        """Exchange the letters and digits of a text within their classes; case and all other signs stay."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
        classes = ["0123456789abcdef" if hexadecimal else _CLASS.get(c, c) for c in lower]
        number, size = 0, 1
        for c, letters in zip(lower, classes, strict=True):
            number, size = number * len(letters) + letters.index(c), size * len(letters)
        form = "".join(letters[0] for letters in classes if len(letters) > 1)
        number, out = self.permuted(number, size, f"{kind} {form}"), []
        for c, letters in zip(reversed(text), reversed(classes), strict=True):
            number, i = divmod(number, len(letters))
            out.append(letters[i].upper() if c != c.lower() and len(letters) > 1 else letters[i] if len(letters) > 1 else c)
        return "".join(reversed(out))

    def digits(self, text: str, kind: str, fixed: int = 0) -> str:
        """Exchange the digits of a text, whatever stands between them, but for the first `fixed`."""
        given = re.sub(r"\D", "", text)
        if kind == "card":  # the distance to the right check digit stays, so valid numbers stay valid
            body = self.spelled(given[:-1], kind)
            new = body + str((_check_digit(body) + int(given[-1]) - _check_digit(given[:-1])) % 10)
        else:
            new = given[:fixed] + self.spelled(given[fixed:], kind)
        left = iter(new)
        return re.sub(r"\d", lambda _: next(left), text)

    def named(self, text: str, title: str | None) -> str:
        parts = re.split(r"([ -])", text)
        for i in range(0, len(parts), 2):
            script, gender = _LISTED.get(parts[i], (None, None))
            if script:
                names = GIVEN[script, gender]
                parts[i] = names[self.permuted(names.index(parts[i]), len(names), f"given {script} {gender}")]
            else:
                gender = ("f" if title in FEMALE_TITLES else "m") if title and i == 0 and len(parts) > 1 else ""
                parts[i] = self.spelled(parts[i], f"name {gender}")
        return "".join(parts)

    def of(self, kind: str, text: str, title: str | None = None) -> str:
        if (kind, text, title) not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            if kind == "email":
                local, _, domain = text.rpartition("@")
                host, dot, top = domain.rpartition(".")
                new = self.spelled(f"{local}@{host}", kind) + dot + top
            elif kind == "ip":
                number = self.permuted(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, kind)
                new = ".".join(map(str, number.to_bytes(4, "big")))
            elif kind == "secret":
                stays = re.match(_PREFIX, text)
                cut = stays.end() if stays else 0
                # long texts in pieces, each under what stands before it
                new = text[:cut] + "".join(self.spelled(text[i : i + 64], f"{kind} {text[cut:i]}", hexadecimal=bool(_HEX.fullmatch(text))) for i in range(cut, len(text), 64))
            elif kind == "name":
                new = self.named(text, title)
            else:
                code = re.match(r"\+(\d+)\b", text) if kind == "phone" else None
                new = self.digits(text, kind, fixed=min(len(code[1]), 3) if code else 0)
            self.known[kind, text, title] = new
        return self.known[kind, text, title]

    def replace(self, text: str) -> tuple[str, list[dict]]:
        found: list[dict] = []

        def new(m: re.Match) -> str:
            group = m.lastgroup
            kind, value, title = KINDS.get(group, group), m[group], m["title"]
            other = self.of(kind, value, title)
            found.append({"kind": kind, "start": m.start(group), "length": len(value), "original": _print(kind, value, self.key), "surrogate": other})
            return m[0][: m.start(group) - m.start()] + other

        return PATTERN.sub(new, text), found


def _print(kind: str, value: str, key: bytes) -> int:
    """A keyed fingerprint that tells originals apart without giving them away."""
    same = re.sub(r"[^\d+]", "", value) if kind in ("phone", "card") else value.lower()
    return int.from_bytes(hashlib.blake2b(same.encode(), key=key, digest_size=8).digest(), "big", signed=True)


def _check_digit(digits: str) -> int:
    """Luhn's check digit."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


ENTITIES = "array<struct<kind:string,start:int,length:int,original:long,surrogate:string>>"


def replace_personal_data(documents: DataFrame, key: bytes | None = None, tries: int = 5) -> DataFrame:
    """`doc_id`, the whole `text` with surrogates, and the `entities` replaced: kind, place in the original, surrogate.

    Without a `key`, each run draws its own, and nobody can undo it. Null texts stay
    null; repeated rows are treated alike; other columns are ignored. Names are
    found after a title or words such as "my name is", or with a listed given name.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = key or secrets.token_bytes(32)
    for turn in range(tries):
        own = hashlib.blake2b(bytes([turn]), key=key[:64], digest_size=32).digest()

        def task(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            surrogates = Surrogates(own)
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    found = [(None, []) if t is None else surrogates.replace(t) for t in part.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([t for t, _ in found], pa.string()), pa.array([e for _, e in found], _ENTITIES)], names=["doc_id", "text", "entities"])

        out = stored(texts.mapInArrow(task, f"doc_id long, text string, entities {ENTITIES}"), "surrogates")
        if collisions(out).isEmpty():
            return out
    raise ValueError(f"surrogates collide under {tries} keys")


_ENTITIES = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("original", pa.int64()), ("surrogate", pa.string())]))


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original."""
    told = replaced.select(F.explode("entities").alias("e")).select(F.when(F.col("e.kind").isin("phone", "card"), F.regexp_replace("e.surrogate", r"[^\d+]", "")).otherwise(F.lower("e.surrogate")).alias("surrogate"), "e.original", "e.kind")
    # all of a person's names can be shared by people; other values are one holder's
    return told.where("kind <> 'name'").groupBy("surrogate").agg(F.min("original").alias("a"), F.max("original").alias("b")).where("a <> b")


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
