"""Personal data in texts: exact patterns, plus kinds that are found by weak supervision.

E-mail and IP addresses, card and phone numbers are matched by patterns. Credentials, names,
dates of birth and identity numbers have no pattern that settles them: for each of these kinds
labelers (patterns, lists of known values, words nearby) vote on every candidate,
expectation-maximisation estimates how far each labeler can be trusted without any labels, and
a logistic classifier over the votes and the shape of a span learns from the outcome.
Everything on texts is SQL functions; only counts of vote patterns reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that a pattern and a check settle.
MATCHED = ["email", "ip", "card", "phone"]

# Matches may begin only where a run of their characters begins, or where the last match
# ended: elsewhere they cannot, and long runs are then read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: How many characters before a span its labelers see.
CONTEXT = 32

# Candidates of the learned kinds. Where a match can begin is tested by its first character before anything else.
TOKEN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?![@.])"
SIGNED_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
TWO_CAPITALS = r"\p{Lu}\p{Ll}++[\x20-]\p{Lu}\p{Ll}"
NAME = r"(?=\p{Lu})(?<![\p{L}\p{N}_])(?!(?:Contact|Dear|Name|Patient|Mrs?|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Sr|Sra)\b)\p{Lu}\p{Ll}++(?:[\x20-]\p{Lu}\p{Ll}++){1,3}+"
MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
DATE = rf"(?=[0-9A-Z])(?<![0-9./-])(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-][0-9]{{4}}|[0-9]{{1,2}}\.? {MONTH},? [0-9]{{4}}|{MONTH} [0-9]{{1,2}},? [0-9]{{4}})(?![0-9])"
ACCOUNT = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
IDENTITY = rf"(?=[0-9A-Z])(?<![A-Za-z0-9.+-])(?:[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}|{ACCOUNT}|[A-Z]{{1,2}}[0-9]{{6,9}}|[0-9]{{9}})(?![A-Za-z0-9-])"

#: Well-known beginnings of access keys.
KEY_BEGINNINGS = ["-----BEGIN", "AKIA", "AIza", "ASIA", "eyJ", "gho_", "ghp_", "github_pat_", "glpat-", "hf_", "sk-", "sk_live_", "xoxb-", "xoxp-"]
#: Frequent given names in some European languages.
GIVEN_NAMES = """Adam Alexander Alice Ana Andrea Andrew Anna Anne Anthony Antonio Barbara Ben Carlos Carmen Charles Christian Christine Claire
Daniel David Elena Elizabeth Emily Emma Eva Francesco George Giulia Hans Helen Isabel Jack James Jane Javier Jean Jennifer Johanna John Jonas
José Joseph Juan Julia Karen Karl Kate Klaus Laura Linda Lisa Louis Lucas Lucy Luis Manuel Marco Maria Marie Mark Martin Mary Matthew María
Michael Miguel Monika Nicolas Olivia Patricia Paul Pedro Peter Petra Philippe Pierre Rachel Richard Robert Sarah Sofia Sophie Stefan Stephen
Susan Thomas Ursula William Wolfgang""".split()
#: Words that stand in names of things, not of people.
NAMES_OF_THINGS = """Act Association Avenue Bank City College Company Corporation County Department Foundation General Government Group House
Inc Institute International License Limited Ministry Museum National Office Park Public Republic River School Society State Street Union
United University Version""".split()

# Words that end right before a value and say what it is.
SECRET_NEARBY = r"(?i)(password|passwd|pwd|token|secret|api[_-]?key|credential|auth)[\"']?\s*[=:]?\s*[\"']?$"
TITLE_BEFORE = r"(?<!\p{L})(Mrs?|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Sra?)\.?\s$"
PERSON_NEARBY = r"(?i)(?<!\p{L})(name|named|name is|i am|contact|dear|patient|signed|mrs?|ms|dr|prof|herr|frau|madame|monsieur|sra?)\.?\s*[=:,]?\s*[\"']?$"
BIRTH_NEARBY = r"(?i)(?<!\p{L})(born|birth|birthday|birthdate|dob|d\.o\.b\.|geboren|geb\.|née?|nacid[oa])(?!\p{L})[^.;\n]{0,12}$"
IDENTITY_NEARBY = r"(?i)(?<!\p{L})(ssn|social security|passport|iban|identity|national id|tax id|driver'?s? licen[cs]e|id card|ausweis|dni)(?!\p{L})[^.;\n]{0,14}$"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, pattern: str, only_if: Column) -> Column:
    """(start, end, text, before) of each match, in characters; ``before`` ends where it begins."""

    def matches(read: Column) -> Column:
        found = F.regexp_extract_all(read, F.lit(pattern), F.lit(0))
        pieces = F.zip_with(found, F.split(read, pattern, -1), lambda m, g: F.struct(m.alias("m"), g.alias("g")))
        return F.filter(pieces, lambda p: p["m"].isNotNull())

    none = F.expr("cast(array() as array<struct<start:int,end:int,text:string,before:string>>)")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["g"])
        end = start + F.length(piece["m"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["m"].alias("text"), F.right(piece["g"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    # Growing one array match by match would copy it each time. Places are therefore counted within
    # groups of about the root of the number of matches, and then moved by where each group begins.
    def grouped(matched: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(matched) + 1)).cast("int")
        groups = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.slice(matched, i * size + 1, size))
        return F.transform(groups, lambda g: F.aggregate(g, F.struct(F.lit(0).alias("at"), none.alias("found")), add))

    def moved(groups: Column) -> Column:
        first = F.aggregate(groups, F.array(F.lit(0)), lambda ends, g: F.concat(ends, F.array(F.element_at(ends, -1) + g["at"])))

        def shift(group: Column, by: Column) -> Column:
            return F.transform(group["found"], lambda f: F.struct((f["start"] + by).alias("start"), (f["end"] + by).alias("end"), f["text"].alias("text"), f["before"].alias("before")))

        return F.flatten(F.zip_with(groups, F.slice(first, 1, F.size(groups)), shift))

    return _with(_with(_with(F.when(only_if, text).otherwise(""), matches), grouped), moved)


def _is_ip(text: Column) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def _is_card(text: Column) -> Column:
    digits = F.reverse(F.translate(text, " -", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.length(digits).between(14, 19) & (F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0)


def _is_phone(text: Column) -> Column:
    return F.length(F.translate(text, "+ ().-", "")).between(10, 15)


def _any(word: Column, texts: list[str], test: Callable[[Column, str], Column]) -> Column:
    return F.exists(F.array(*[F.lit(t) for t in texts]), lambda t: test(word, t))


def _is_account(text: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    plain = F.translate(text, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _credential(word: Column, before: Column) -> tuple[list[Column], list[Column]]:
    hexadecimal = word.rlike("^[0-9a-f]+$")
    votes = [
        F.when(word.rlike(f"^{ACCOUNT}$"), 0).when(hexadecimal | word.rlike("^[A-Z0-9]+$"), 1).when(word.rlike("[a-z]{8}"), 0).otherwise(-1),
        F.when(_any(word, KEY_BEGINNINGS, F.startswith), 1).otherwise(-1),
        F.when(before.rlike(SECRET_NEARBY), 1).when(before.rlike(r"[/.?&#]$"), 0).otherwise(-1),
    ]
    digits = F.length(F.regexp_replace(word, "[^0-9]", ""))
    return votes, [F.length(word) >= 24, hexadecimal, digits * 4 >= F.length(word), word.rlike("[A-Z]"), word.rlike("[_-]"), before.rlike(r"[=:\"']\s?$"), before.rlike("/$")]


def _name(word: Column, before: Column) -> tuple[list[Column], list[Column]]:
    parts = F.split(word, "[ -]")
    given, things = (F.array(*[F.lit(t) for t in texts]) for texts in (GIVEN_NAMES, NAMES_OF_THINGS))
    votes = [
        F.when(F.size(F.array_distinct(parts)) < F.size(parts), 0).when(before.rlike(TITLE_BEFORE), 1).when(before.rlike(r"(?i)(?<!\p{L})(the|an?|der|die|das|la|le|el)\s$"), 0).otherwise(-1),
        F.when(F.arrays_overlap(parts, things), 0).when(F.array_contains(given, parts[0]), 1).otherwise(-1),
        F.when(before.rlike(PERSON_NEARBY), 1).otherwise(0),
    ]
    return votes, [F.size(parts) == 2, F.length(word) >= 24]


def _birth_date(word: Column, before: Column) -> tuple[list[Column], list[Column]]:
    year = F.regexp_extract(word, "[0-9]{4}", 0)
    votes = [
        year.between("1920", "2010").cast("int"),
        F.when(before.rlike(r"(?i)(?<!\p{L})(updated|published|posted|released|version|since|until|due|expires|dated|deadline)(?!\p{L})"), 0).otherwise(-1),
        F.when(before.rlike(BIRTH_NEARBY), 1).otherwise(0),
    ]
    return votes, [year < "2005", word.rlike("[a-z]")]


def _identity_number(word: Column, before: Column) -> tuple[list[Column], list[Column]]:
    account, social = word.rlike(f"^{ACCOUNT}$"), word.rlike("^[0-9]{3}-")
    votes = [
        F.when(account, _is_account(word).cast("int")).when(social, (~word.rlike("^(000|666|9)|-00-|-0000$")).cast("int")).when(word.rlike("^[A-Z]"), 1).otherwise(-1),
        F.when(before.rlike(r"(?i)(?<!\p{L})(part|order|invoice|model|item|isbn|version|build|ticket)(?!\p{L})|[/#=&?]$"), 0).otherwise(-1),
        F.when(before.rlike(IDENTITY_NEARBY), 1).otherwise(0),
    ]
    return votes, [account, social, word.rlike("^[0-9]+$")]


#: Learned kinds: the pattern of their candidates, and what gives the votes (1 yes, 0 no, -1 no opinion) and the shape of one.
LEARNED = {
    "credential": (f"{PRIVATE_KEY}|{SIGNED_TOKEN}|{TOKEN}", _credential),
    "name": (NAME, _name),
    "birth_date": (DATE, _birth_date),
    "identity_number": (IDENTITY, _identity_number),
}
#: Kinds in the order in which spans with one start are listed.
KINDS = [*MATCHED, *LEARNED]


def _candidates(text: Column, kind: str) -> Column:
    """Possible spans of a learned kind, each with its ``votes`` and ``shape`` (0 or 1 each)."""
    pattern, judge = LEARNED[kind]

    def judged(s: Column) -> Column:
        votes, shape = judge(s["text"], s["before"])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array(*votes).alias("votes"), F.array(*[x.cast("int") for x in shape]).alias("shape"))

    return F.transform(_spans(text, pattern, text.rlike(TWO_CAPITALS if kind == "name" else "[0-9]|-----BEGIN")), judged)


@dataclass
class SpanClassifier:
    """What is learned from the votes: each labeler's hit rates, and weights over votes and shapes."""

    prior: float
    trust: np.ndarray  #: [labelers, 2, 2]: chance of a no and a yes for a false and a true span
    weights: np.ndarray  #: of each labeler's yes, of each labeler's no, of each part of the shape, and a constant

    def probability(self, votes: Column, shape: Column) -> Column:
        labelers = len(self.trust)
        total = F.lit(float(self.weights[-1]))
        for i in range(labelers):
            total = total + F.when(votes[i] == 1, float(self.weights[i])).when(votes[i] == 0, float(self.weights[labelers + i])).otherwise(0.0)
        for i, w in enumerate(self.weights[2 * labelers : -1]):
            total = total + shape[i] * float(w)
        return 1 / (1 + F.exp(-total))


def fit_votes(votes: np.ndarray, shape: np.ndarray, count: np.ndarray, rounds: int = 50) -> SpanClassifier:
    """Learn from distinct (votes, shape) rows and how often each occurs.

    Starts from the majority of the votes; each round estimates the labelers from the spans
    and the spans from the labelers. Missing opinions are no evidence, and spans without any
    vote teach nothing. Counts are smoothed, so no labeler is ever certain, and each is taken to
    be right at least half the time; else the few true spans of a large corpus would be lost
    among groups of false ones.
    """
    given = np.stack([votes == 0, votes == 1], axis=-1).astype(float)
    count = count * (votes >= 0).any(axis=1)
    true = np.clip(0.5 + ((votes == 1).sum(axis=1) - (votes == 0).sum(axis=1)) * 0.4, 0.05, 0.95)
    for _ in range(rounds):
        prior = float(((true * count).sum() + 1) / (count.sum() + 2))
        trust = np.stack([np.einsum("n,nlv->lv", p * count, given) for p in (1 - true, true)], axis=1) + np.array([[2.0, 1.0], [1.0, 2.0]])
        trust /= trust.sum(axis=2, keepdims=True)
        right = np.maximum(trust[:, [0, 1], [0, 1]], 0.5)
        trust = np.stack([np.column_stack([right[:, 0], 1 - right[:, 0]]), np.column_stack([1 - right[:, 1], right[:, 1]])], axis=1)
        odds = np.log(prior / (1 - prior)) + np.einsum("nlv,lv->n", given, np.log(trust[:, 1] / trust[:, 0]))
        true = 1 / (1 + np.exp(-odds))
    x = np.column_stack([votes == 1, votes == 0, shape, np.ones(len(shape))]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps with a small ridge
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (count * (true - chance)) - 0.1 * weights
        weights += np.linalg.solve((x * (count * chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return SpanClassifier(prior, trust, weights)


def train_span_classifiers(docs: DataFrame) -> dict[str, SpanClassifier]:
    """Learn each kind from all its candidates in ``docs``; kinds without candidates are left out."""
    text = F.col("text").cast("string")

    def votes(kind: str) -> Column:
        return F.transform(_candidates(text, kind), lambda c: F.struct(F.lit(kind).alias("kind"), c["votes"].alias("votes"), c["shape"].alias("shape")))

    each = docs.select(F.explode(F.concat(*[votes(k) for k in LEARNED])).alias("c"))
    rows = each.groupBy("c.kind", "c.votes", "c.shape").count().collect()  # as many rows as there are patterns of votes and shape
    by_kind = {k: [r[1:] for r in rows if r.kind == k] for k in LEARNED}
    return {k: fit_votes(*(np.array(x) for x in zip(*of, strict=True))) for k, of in by_kind.items() if of}


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def find_personal_data(docs: DataFrame, classifiers: dict[str, SpanClassifier], least: float = 0.5) -> DataFrame:
    """``row`` (the document as it came) and ``spans``: (start, kind, end), kind an index of KINDS.

    Positions count characters, the end is exclusive. Spans of one kind do not overlap and
    are the leftmost ones; a match that fails its check (ranges of an IP address, digits and
    checksum of a card, digits of a phone number) is dropped. Of the learned kinds, candidates count
    to which their classifier gives ``least`` or more; a kind without a classifier is not looked for. A NULL or empty text has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digit = text.rlike("[0-9]")
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    kinds = [
        F.when(text.contains("@"), _spans(text, EMAIL, text.contains("@"))),
        F.filter(_spans(text, IP, digit), lambda s: _is_ip(s["text"])),
        F.filter(_spans(text, CARD, digit), lambda s: _is_card(s["text"])),
        F.filter(_spans(text, PHONE, text.contains("+")), lambda s: _is_phone(s["text"])),
    ]

    def likely(kind: str) -> Column:
        return F.filter(_candidates(text, kind), lambda c: classifiers[kind].probability(c["votes"], c["shape"]) >= least)

    kinds += [likely(k) if k in classifiers else none for k in LEARNED]
    found = [F.coalesce(_of_kind(k, i), none) for i, k in enumerate(kinds)]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), F.array_sort(F.concat(*found)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame, classifiers: dict[str, SpanClassifier]) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    found, text = find_personal_data(docs, classifiers), F.col("row.text")

    def cut(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        label = F.when(s["start"] >= done["at"], names[s["kind"]]).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], kept, label).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return found.select(*[clean.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
