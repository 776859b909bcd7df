"""Personal data in texts: fixed patterns, and a classifier trained by weak supervision.

Emails, IP addresses, card numbers and phone numbers are found by pattern and
checksum.  Candidates for more are strings of letters and digits, groups of
digits, and what follows a name such as ``password``.  Three labelers vote on
each (its form, a list of known prefixes and units, the word before it) or
abstain.  Expectation-maximisation estimates from all candidates how reliable each
labeler is and how likely each combination of votes means personal data; with
these as labels, a naive Bayes classifier over the candidate's form decides, also
where all labelers abstained.

All work on texts is done by column expressions.  The driver sees only the
number of candidates for each combination of votes and features.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.spans import apart, located, replace_spans, running
from concord.llm.tables import column, free_name

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and look-behinds keep the search linear in long runs; they match what the plain forms match.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Fewer digits would fail the check for cards, so they are not matched at all.
_CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TOKEN = "A-Za-z0-9_+/=-"
_NAMES = "password|passwd|passwort|pwd|secret|token|api[_-]?key|access[_-]?key"
# Texts without any of these skip the search for names, which is slow.
_NAME_PARTS = ("passw", "pwd", "secret", "token", "key")
_ASSIGNED = (
    # After a colon, words are rather prose than a password.
    rf"(?i:{_NAMES})[\"']?(?: ?= ?[\"']?[^\s\"',;]{{4,}}| ?: ?[\"']?(?=[^\s\"',;0-9]*+[0-9])[^\s\"',;]{{4,}})|")
_CANDIDATE = (
    r"(?<![0-9-])[0-9]{2,4}-[0-9]{2}-[0-9]{2,4}(?![0-9-])"
    # Phone and card numbers that run together with other digits fail the fixed patterns' checks.
    r"|\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|\+[0-9]{7,15}(?![0-9])"
    r"|(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{2,7}(?![0-9])"
    # Other runs of digits alone are plain numbers.
    rf"|(?:\G|(?<![{_TOKEN}@.%]))(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z_+/=-]*+[0-9][{_TOKEN}]*+(?!@)")

# What the labelers vote for, and against.
_FORM = (rf"^(?:(?:AKIA|ASIA)[0-9A-Z]{{12,16}}|[0-9a-f]{{24,64}}|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}"
         rf"|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}}|\+[0-9 ().-]{{10,}}|[0-9 -]{{14,}}|(?i:{_NAMES})\W.+)$",
         r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}\w*|[0-9]{2}-[0-9]{2}-[0-9]{2,4}|[0-9]+(?:st|nd|rd|th|er|e)|[A-Za-z]{1,4}-?[0-9]{1,8}|[A-Za-z]+-?[0-9]{1,4})$")
# Beginnings that issuers give their keys, and units of measurement.
_PREFIXES = "akia|asia|ghp_|gho_|ghs_|github_pat_|glpat-|sk-|sk_live_|pk_live_|rk_live_|xox[abp]-|eyj|ya29|aiza|npm_|pypi-"
_UNITS = "km|kg|cm|mm|m|g|mg|ml|l|mb|gb|kb|tb|px|pt|h|min|s|ms|kwh|kw|w|v|hz|mhz|ghz|eur|usd|gbp|chf|x"
_KNOWN = (rf"^(?:{_PREFIXES}|(?:{_NAMES})\W)", rf"^[0-9]+(?:{_UNITS})$")
_BEFORE = (rf"(?i)(?:{_NAMES}|phone|tel|telefon|mobile|card|iban|ssn|social security(?: number)?|passport|account)\W{{1,4}}$",
           r"(?i)(?:page|seite|figure|table|chapter|version|section|volume|year|order|shipped|on|no\.|nr\.)\s*$")

_SPAN = "struct<start:int,end:int,text:string,before:string>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """The matches of each kind that pass its check. A failing match is dropped and not tried again in part."""
    none = F.array().cast(f"array<{_SPAN}>")
    number = text.rlike("[0-9]")

    def found(pattern: str, where: Column, valid=None) -> Column:
        spans = located(text, pattern)
        return F.when(where, F.filter(spans, valid) if valid else spans).otherwise(none)

    def card(span: Column) -> Column:
        digits = _digits(span["text"])
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)

    return {
        "email": found(_EMAIL, text.contains("@")),
        "ip": found(_IP, number, lambda s: s["text"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": found(_CARD, number, card),
        "phone": found(_PHONE, number & text.contains("+"), lambda s: F.length(_digits(s["text"])).between(10, 15))}


def _vote(value: Column, patterns: tuple[str, str]) -> Column:
    return F.when(value.rlike(patterns[0]), 1).when(value.rlike(patterns[1]), -1).otherwise(0)


def candidates(text: Column) -> Column:
    """Strings that may be personal data of other kinds, each with its kind, the labelers' votes and its features."""
    def described(span: Column) -> Column:
        value = span["text"]
        kind = (F.when(value.rlike("[A-Za-z]"), "secret").when(value.startswith("+"), "phone")
                .when(F.length(value) >= 14, "card").otherwise("number"))
        size = F.when(F.length(value) < 10, "short").when(F.length(value) < 20, "medium").otherwise("long")
        made_of = (F.when(value.rlike(rf"^(?i:{_NAMES})\W"), "assignment").when(value.rlike("^[0-9a-f]+$"), "hex")
                   .when(value.rlike("^[0-9A-Z]+$"), "capitals").when(value.rlike("[A-Za-z]"), "mixed")
                   # Groups of digits differ by their sizes alone: 3-2-4 is no date.
                   .when((F.length(value) < 14) & ~value.startswith("+"), F.regexp_replace(value, "[0-9]", "9")).otherwise("digits"))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"),
            F.array(_vote(value, _FORM), _vote(F.lower(value), _KNOWN), _vote(span["before"], _BEFORE)).alias("votes"),
            F.array(kind, size, made_of).alias("features"))

    def plausible(span: Column) -> Column:
        number = span["text"].rlike("^[0-9][0-9 -]{13,}$")
        return (F.length(span["text"]) >= 6) & (~number | F.call_function("luhn_check", _digits(span["text"])))

    lower = F.lower(text)
    named = reduce(Column.__or__, [lower.contains(part) for part in _NAME_PARTS])
    found = (F.when(named, located(text, _ASSIGNED + _CANDIDATE, before=24))
             .when(text.rlike("[0-9]"), located(text, _CANDIDATE, before=24)))
    return F.transform(F.filter(found, plausible), described)


def vote_posteriors(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """For each combination of votes, the probability that it means personal data.

    Votes are 1, -1 or 0 (abstaining).  Labelers are taken to be right four
    times in five at first, and to err independently of each other.
    """
    labelers = range(len(next(iter(counts), ())))
    prior = 0.5
    right = {(i, truth): 0.8 for i in labelers for truth in (1, -1)}
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for votes in counts:
            odds = log(prior / (1 - prior))
            for i, vote in enumerate(votes):
                if vote:
                    yes = right[i, 1] if vote == 1 else 1 - right[i, 1]
                    no = right[i, -1] if vote == -1 else 1 - right[i, -1]
                    odds += log(yes / no)
            belief[votes] = 1 / (1 + exp(-odds))
        total = sum(counts.values())
        prior = (1 + sum(n * belief[v] for v, n in counts.items())) / (2 + total)
        for i in labelers:
            for truth in (1, -1):
                weight = {v: n * (belief[v] if truth == 1 else 1 - belief[v]) for v, n in counts.items() if v[i]}
                # Eight votes' worth of the first estimate keep a labeler that seldom votes near it.
                agreed = sum(w for v, w in weight.items() if v[i] == truth)
                right[i, truth] = min(0.99, max(0.5, (6.4 + agreed) / (8 + sum(weight.values()))))
    return belief


def accepted_features(rows: Iterable[tuple[tuple[int, ...], tuple[str, ...], int]]) -> set[tuple[str, ...]]:
    """Combinations of features that naive Bayes, trained on the votes' posteriors, takes for personal data."""
    rows = list(rows)
    counts: dict[tuple[int, ...], int] = defaultdict(int)
    for votes, _, n in rows:
        counts[votes] += n
    belief = vote_posteriors(counts)
    weight: dict[object, float] = defaultdict(float)
    for votes, features, n in rows:
        for truth, share in ((1, belief[votes]), (0, 1 - belief[votes])):
            weight[truth] += n * share
            for place, feature in enumerate(features):
                weight[truth, place, feature] += n * share
    total = weight[0] + weight[1]

    def share(truth: int, place: int, feature: str) -> float:
        # One more candidate with the features that candidates have on the whole.
        usual = (weight[0, place, feature] + weight[1, place, feature]) / total
        return (weight[truth, place, feature] + usual) / (weight[truth] + 1)

    def odds(features: tuple[str, ...]) -> float:
        return log((weight[1] + 0.5) / (weight[0] + 0.5)) + sum(
            log(share(1, i, f) / share(0, i, f)) for i, f in enumerate(features))

    return {features for _, features, _ in rows if odds(features) > 0}


def _joined(base: Column, added: Column) -> Column:
    """``base`` and those of ``added`` that do not start within a base span, in order."""
    def marked(spans: Column, new: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(new).alias("new"), s.alias("span")))

    both = F.array_sort(F.concat(marked(base, False), marked(added, True)))
    seen = running(both, F.lit(0), lambda end, s: F.when(s["new"], end).otherwise(F.greatest(end, s["span"]["end"])),
                   lambda end, s: F.struct((s["new"] & (s["start"] < end)).alias("within"), s["span"].alias("span")),
                   "struct<within:boolean,span:struct<start:int,rank:int,end:int,kind:string>>")
    return F.array_sort(F.transform(F.filter(seen, lambda s: ~s["within"]), lambda s: s["span"]))


def find_personal_data(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``personal_data``: arrays ``base`` and ``all`` of structs ``start``, ``end`` and ``kind``, in order.

    The classifier is trained on all of ``df``, which is read twice.  A NULL
    text has no spans.  ``personal_data`` replaces a column of that name.
    """
    df = df.select(*[column(c) for c in df.columns if c.lower() != "personal_data"])
    base, more = free_name(df, "base_spans"), free_name(df, "candidates")
    value = F.coalesce(F.col(column(text)), F.lit(""))

    def ranked(kind: str, spans: Column) -> Column:
        rank = KINDS.index(kind)
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    scanned = df.withColumn(base, F.array_sort(F.concat(*[ranked(k, s) for k, s in base_spans(value).items()])))
    scanned = scanned.withColumn(more, candidates(value))
    seen = (scanned.select(F.explode(more).alias("c")).groupBy("c.votes", "c.features")
            .agg(F.count(F.lit(1)).alias("n")).collect())
    known = ["|".join(f) for f in sorted(accepted_features((tuple(r.votes), tuple(r.features), r.n) for r in seen))]
    rank = F.create_map(*[F.lit(x) for i, k in enumerate((*KINDS, "number", "secret")) for x in (k, i)])
    added = F.transform(
        F.filter(F.coalesce(more, F.array()), lambda c: F.array_join(c["features"], "|").isin(known)),
        lambda c: F.struct(c["start"].alias("start"), rank[c["kind"]].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind")))
    more_spans = F.when(F.size(added) > 0, _joined(F.col(base), added)).otherwise(F.col(base))
    return scanned.withColumn("personal_data", F.struct(F.col(base).alias("base"), more_spans.alias("all"))).drop(base, more)


def redact(df: DataFrame, text: str) -> DataFrame:
    """``df`` with every span of personal data replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, the first one's kind stands for the whole stretch.
    """
    found = find_personal_data(df, text)
    named = F.transform(apart(F.col("personal_data.all")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("replacement")))
    clean = replace_spans(F.col(column(text)), named)
    return found.select(
        *[clean.alias(c) if c == text else F.col(column(c)) for c in df.columns if c.lower() != "personal_data"])
