"""Personal data in texts: exact patterns plus spans learned by weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed patterns. Credentials
have no fixed form, so every mix of letters and digits is a candidate on which three
labelers vote: a pattern for its form, a gazetteer of names that stand before
credentials, and the punctuation of its context. Expectation-maximisation estimates
from the agreement of the votes how reliable each labeler is, and so how likely each
candidate is a credential. These likelihoods train the final classifier, which judges
a candidate by its length, characters and surroundings.

Positions are code points, end exclusive. NULL and empty texts have no spans. Work on
rows is done by SQL functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.words import stored

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<start: int, rank: int, stop: int>>"

# A match may begin where the one before ended, or where no longer one could have begun: so no stretch of
# text is tried again from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{12,}+"

IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

# Names that stand before a credential.
GAZETTEER = ("token", "secret", "password", "passwd", "key", "apikey", "bearer", "auth", "credential")
LABELERS = {
    "form": lambda hit, before: hit.rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$"),
    "gazetteer": lambda hit, before: before.rlike(rf"(?i)(?:^|[^a-z])(?:{'|'.join(GAZETTEER)})[^A-Za-z0-9]*$"),
    "context": lambda hit, before: before.rlike(r"""[=:]\s*["']?$"""),
}


def _located(text: Column, pattern: str, entry, kind: str) -> Column:
    """An array with ``entry(start, stop, match, text before)`` for each match; NULL entries are left out."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        stop = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        new = F.when(part["hit"].isNotNull(), entry(start, stop, part["hit"], part["before"]))
        found = F.when(new.isNotNull(), F.concat(state["found"], F.array(new))).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.cast(kind).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    return F.aggregate(parts, begin, step, lambda state: state["found"])


def _spans(text: Column, pattern: str, kind: str, test=None) -> Column:
    def entry(start: Column, stop: Column, hit: Column, before: Column) -> Column:
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop"))
        return F.when(test(hit), span) if test else span

    return _located(text, pattern, entry, SPANS)


def _passes_luhn(hit: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(hit, "[^0-9]", "")), "")
    weighed = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(weighed, F.lit(0), lambda sum_, d: sum_ + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _has_phone_length(hit: Column) -> Column:
    return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(9, 15)


def fixed_spans(text: Column) -> Column:
    """All e-mail and IP addresses, card and phone numbers, ascending by start and kind."""
    none = F.array().cast(SPANS)
    numbers = F.when(
        text.rlike("[0-9]"),
        F.concat(
            F.when(text.contains("."), _spans(text, IP, "ip", lambda hit: hit.rlike(IP_PARTS))).otherwise(none),
            _spans(text, CARD, "card", _passes_luhn),
            F.when(text.contains("+"), _spans(text, PHONE, "phone", _has_phone_length)).otherwise(none),
        ),
    ).otherwise(none)
    emails = F.when(text.contains("@"), _spans(text, EMAIL, "email")).otherwise(none)
    return F.array_sort(F.concat(emails, numbers))


def candidates(text: Column) -> Column:
    """Possible credentials with the labelers' votes, as bits of one number, and what the classifier judges by."""
    kind = "array<struct<start: int, stop: int, votes: int, traits: array<string>>>"

    def entry(start: Column, stop: Column, hit: Column, before: Column) -> Column:
        near = F.right(before, F.lit(24))
        votes = sum((F.when(vote(hit, near), 1 << i).otherwise(0) for i, vote in enumerate(LABELERS.values())), F.lit(0))
        length = F.length(hit)
        digits = F.length(F.regexp_replace(hit, "[^0-9]", ""))
        traits = F.array(
            F.concat(F.lit("length "), F.least(F.floor(length / 8), F.lit(8)).cast("string")),
            F.concat(F.lit("digits "), F.floor(digits * 5 / length).cast("string")),
            F.concat(F.lit("one case "), ((F.upper(hit) == hit) | (F.lower(hit) == hit)).cast("string")),
            F.concat(F.lit("after "), F.regexp_replace(F.right(near, F.lit(1)), r"[\p{L}\p{N}]", "letter")),
        )
        return F.struct(start.alias("start"), stop.alias("stop"), votes.alias("votes"), traits.alias("traits"))

    return F.when(text.rlike("[0-9]"), _located(text, CANDIDATE, entry, kind)).otherwise(F.array().cast(kind))


def vote_likelihoods(counts: dict[int, int], labelers: int, rounds: int = 200) -> dict[int, float]:
    """How likely each combination of votes marks a true span, by expectation-maximisation.

    ``counts`` has how often each combination (bits of a number) occurs. Each
    labeler has one rate of votes on true spans and one on others; both are
    smoothed, so that labelers that always agree stay defined.
    """
    likely = {votes: (votes.bit_count() + 0.5) / (labelers + 1) for votes in counts}
    for _ in range(rounds):
        true = sum(n * likely[v] for v, n in counts.items())
        false = sum(n * (1 - likely[v]) for v, n in counts.items())
        rates = []
        for i in range(labelers):
            hits = [(n, likely[v]) for v, n in counts.items() if v >> i & 1]
            rates.append(((sum(n * p for n, p in hits) + 1.5) / (true + 2), (sum(n * (1 - p) for n, p in hits) + 0.5) / (false + 2)))
        prior = (true + 1) / (true + false + 2)
        for votes in counts:
            odds = math.log(prior / (1 - prior))
            for i, (on_true, on_false) in enumerate(rates):
                voted = votes >> i & 1
                odds += math.log(on_true / on_false) if voted else math.log((1 - on_true) / (1 - on_false))
            likely[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return likely


def _number_map(numbers: dict) -> Column:
    return F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))


def train_classifier(found: DataFrame) -> dict[str, float]:
    """The log odds that each trait adds, and under '' those of any candidate.

    ``found`` has a column ``candidates``. What reaches the driver is one row
    for each combination of votes and for each trait, of which there are few.
    """
    each = found.select(F.explode("candidates").alias("c")).select("c.votes", "c.traits")
    counts = {row["votes"]: row["count"] for row in each.groupBy("votes").count().collect()}
    if not counts:
        return {"": -1.0}
    likely = vote_likelihoods(counts, len(LABELERS))
    true = sum(n * likely[v] for v, n in counts.items())
    false = sum(n * (1 - likely[v]) for v, n in counts.items())
    weights = each.select(F.explode("traits").alias("trait"), _number_map(likely)[F.col("votes")].alias("p"))
    odds = {"": math.log((true + 1) / (false + 1))}
    for row in weights.groupBy("trait").agg(F.sum("p").alias("true"), F.sum(1 - F.col("p")).alias("false")).collect():
        odds[row["trait"]] = math.log((row["true"] + 1) / (true + 2) / ((row["false"] + 1) / (false + 2)))
    return odds


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of personal data of each row, as (id_column, fixed, spans).

    ``fixed`` holds those of fixed form and ``spans`` all of them, both as
    structs of start, rank (the kind's place in KINDS) and stop, ascending.
    Rows that occur repeatedly are returned as often.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = stored(
        docs.select(F.col(id_column), fixed_spans(text).alias("fixed"), candidates(text).alias("candidates")), "personal-data"
    )
    odds = _number_map(train_classifier(found))

    def is_secret(candidate: Column) -> Column:
        return F.aggregate(candidate["traits"], odds[""], lambda sum_, trait: sum_ + F.coalesce(odds[trait], F.lit(0.0))) > 0

    secrets = F.transform(
        F.filter("candidates", is_secret),
        lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("rank"), c["stop"].alias("stop")),
    )
    return found.select(id_column, "fixed", F.array_sort(F.concat("fixed", secrets.cast(SPANS))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the kind."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["text"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.get(names, span["rank"]))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= state["at"], new).otherwise(state["text"]).alias("text"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    done = F.aggregate(spans, begin, step, lambda state: F.concat(state["text"], F.substr(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    ranks = F.col("fixed.rank")
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:4])
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("fixed"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
