"""Personal data in texts: fixed formats and credentials found by voting rules.

E-mail addresses, IP addresses, payment cards and phone numbers have formats
that decide alone. Credentials have none, so several labelers vote on each
candidate string: patterns of the string, a list of words before it and its
surroundings. Expectation-maximisation over the vote patterns estimates how
reliable each labeler is without any labels; the resulting posteriors train a
naive-Bayes classifier on votes and form of the string, which decides. All of it
is SQL expressions; only the table of vote patterns, whose size the number of
labelers bounds, is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetopics.llm.expressions import let, total
from notetopics.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Where a match may start is stated so that each run of characters is read once.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Candidate credentials: 12 or more characters without a space, one a digit.
SECRET = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}+"
#: Words that announce a credential.
ANNOUNCING = (r"(?i)\b(token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|auth|bearer"
              r"|credential|private[_ -]?key)\b[^A-Za-z]*$")
CONTEXT = 24
LABELERS = 6


def matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches: array of (start, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def collect(values: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(
                start.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("spans"))

        empty = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<start:int,end:int,value:string>>").alias("spans"))
        pairs = F.filter(F.arrays_zip(between.alias("gap"), values.alias("value")),
                         lambda p: p["value"].isNotNull())
        return F.aggregate(pairs, empty, step, lambda s: s["spans"])

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), let(found, collect)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the four kinds whose format decides."""
    return {
        "email": F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)),
        "ip": F.filter(matches(text, IP), lambda s: F.regexp_like(
            s["value"], F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}\z"))),
        "card": F.filter(matches(text, CARD), lambda s: let(_digits(s["value"]), lambda d: (
            F.length(d).between(12, 19) & F.call_function("luhn_check", d)))),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            matches(text, PHONE), lambda s: F.length(_digits(s["value"])).between(9, 15))),
    }


def _votes(text: Column, span: Column) -> Column:
    """Which labelers take the candidate for a credential."""
    value = span["value"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)),
                         F.least(span["start"], F.lit(CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    votes = [
        F.regexp_like(value, F.lit(r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,})\z"))
        & F.regexp_like(value, F.lit("[A-Fa-f]")),
        F.regexp_like(value, F.lit("[A-Za-z]")) & F.regexp_like(value, F.lit("[0-9].*[0-9].*[0-9]")),
        F.size(F.array_distinct(F.split(value, ""))) >= 10,
        F.regexp_like(before, F.lit(ANNOUNCING)),
        F.regexp_like(before, F.lit(r"[=:]\s*[\"']?$")),
        F.regexp_like(before, F.lit("[\"']$")) & F.regexp_like(after, F.lit("^[\"']")),
    ]
    return F.array(*[F.coalesce(v, F.lit(False)).cast("double") for v in votes])


def _form(value: Column) -> Column:
    """Rough form of a string: its kinds of characters and its length class."""
    return F.concat(
        F.when(F.regexp_like(value, F.lit("[a-z]")), "a").otherwise(""),
        F.when(F.regexp_like(value, F.lit("[A-Z]")), "A").otherwise(""),
        F.when(F.regexp_like(value, F.lit("[_+/=-]")), "-").otherwise(""),
        F.floor(F.least(F.length(value), F.lit(64)) / 8).cast("string"))


def candidates(text: Column) -> Column:
    """Candidate credentials with their votes and form."""
    return F.transform(matches(text, SECRET), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _votes(text, s).alias("votes"),
        _form(s["value"]).alias("form")))


def _log_odds(prior: Column, hit: Column, false: Column, votes: Column) -> Column:
    """Log odds of a credential given the votes and the labelers' reliabilities."""
    terms = F.transform(votes, lambda v, j: F.when(
        v > 0, F.log(F.get(hit, j) / F.get(false, j))).otherwise(
        F.log((1 - F.get(hit, j)) / (1 - F.get(false, j)))))
    return F.log(prior / (1 - prior)) + total(terms)


def fit_reliabilities(patterns: DataFrame, rounds: int = 25) -> DataFrame:
    """One row: the prior and each labeler's hit and false-alarm rate.

    ``patterns`` has votes (array of 0 and 1) and n. Every round weighs each
    vote pattern by its posterior and counts anew; one vote each way is added,
    so rates stay inside 0 and 1. Without candidates the starting values remain.
    """
    def update(state: Column, _: Column) -> Column:
        posts = F.transform("seen", lambda p: F.struct(
            p["votes"].alias("votes"), p["n"].alias("n"),
            (1 / (1 + F.exp(-_log_odds(state["prior"], state["hit"], state["false"], p["votes"]))))
            .alias("post")))

        def rates(weighted: Column) -> Column:
            def rate(weight) -> Column:
                all_of = total(F.transform(weighted, weight))
                return F.transform(state["hit"], lambda _, j: (1 + total(F.transform(
                    weighted, lambda p: weight(p) * F.get(p["votes"], j)))) / (2 + all_of))

            yes, every = (lambda p: p["n"] * p["post"]), (lambda p: p["n"])
            return F.struct(
                ((1 + total(F.transform(weighted, yes)))
                 / (2 + total(F.transform(weighted, every)))).alias("prior"),
                rate(yes).alias("hit"), rate(lambda p: p["n"] * (1 - p["post"])).alias("false"))

        return let(posts, rates)

    start = F.struct(F.lit(0.2).cast("double").alias("prior"),
                     F.array_repeat(F.lit(0.8), LABELERS).alias("hit"),
                     F.array_repeat(F.lit(0.1), LABELERS).alias("false"))
    return (patterns.agg(F.collect_list(F.struct("votes", F.col("n").cast("double").alias("n")))
                         .alias("seen"))
            .select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, update).alias("model"))
            .select("model.*"))


def train_classifier(docs: DataFrame) -> dict[str, float]:
    """Weights of the final classifier: "prior", and one for each feature of a span.

    Features are each labeler's vote and the form of the string; their weights are log
    ratios of posterior counts. There are at most a few hundred, at any corpus size.
    """
    text = F.col("text").cast("string")
    seen = (docs.select(F.explode(candidates(text)).alias("c"))
            .groupBy("c.votes", "c.form").agg(F.count("*").alias("n")))
    seen = seen.sparkSession.createDataFrame(seen.collect(), seen.schema)
    model = fit_reliabilities(seen.groupBy("votes").agg(F.sum("n").alias("n"))).first()
    rates = [F.array(*[F.lit(x) for x in r]) for r in (model["hit"], model["false"])]
    post = 1 / (1 + F.exp(-_log_odds(F.lit(model["prior"]), *rates, F.col("votes"))))
    features = F.array_append(F.transform("votes", lambda v, j: F.concat_ws(
        ":", j.cast("string"), v.cast("int").cast("string"))), F.col("form"))
    rows = (seen.withColumn("post", post).withColumn("feature", F.explode(features))
            .groupBy("feature").agg(F.sum(F.col("n") * F.col("post")).alias("yes"),
                                    F.sum(F.col("n") * (1 - F.col("post"))).alias("no")).collect())
    from math import log
    yes, no = (sum(r[c] for r in rows) / (LABELERS + 1) + 1 for c in ("yes", "no"))
    return {"prior": log(yes / no)} | {
        r["feature"]: log((r["yes"] + 0.5) / yes) - log((r["no"] + 0.5) / no) for r in rows}


def secret_spans(text: Column, weights: dict[str, float]) -> Column:
    """Candidates that the classifier takes for credentials."""
    known = F.create_map(*[F.lit(x) for item in weights.items() for x in item])

    def weight(key: Column) -> Column:
        return F.coalesce(F.try_element_at(known, key), F.lit(0.0))

    return F.filter(candidates(text), lambda c: F.lit(weights["prior"]) + weight(c["form"]) + total(
        F.transform(c["votes"], lambda v, j: weight(F.concat_ws(
            ":", j.cast("string"), v.cast("int").cast("string"))))) > 0)


def _listed(spans: dict[str, Column]) -> Column:
    """All spans as (start, rank of the kind, end), in order."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def of_kind(found: Column, kind: str) -> Column:
        rank = F.lit(KINDS.index(kind))
        return F.coalesce(F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), rank.alias("kind"), s["end"].alias("end"))), none)

    return F.sort_array(F.concat(*[of_kind(found, kind) for kind, found in spans.items()]))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans of the four fixed formats) and spans (all), per row of ``docs``.

    Spans are (start, kind, end) in code points, end exclusive, sorted by start
    and kind. A null text is empty and has none; repeated rows are answered one
    by one; other columns are ignored.
    """
    weights = train_classifier(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", _listed(base_spans(F.col("text"))).alias("base"),
        _listed({"secret": secret_spans(F.col("text"), weights)}).alias("added"))
    return found.select("doc_id", "base", F.sort_array(F.concat("base", "added")).alias("spans"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one replacement, named for the first. n_chars follows the new
    text where that column exists; null texts stay null.
    """
    weights = train_classifier(docs)
    text = F.col("text").cast("string")
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(
            s["end"].alias("at"), F.concat(state["parts"], F.array(gap, F.get(names, s["kind"])))
            .alias("parts"))).otherwise(F.struct(
                F.greatest(s["end"], state["at"]).alias("at"), state["parts"].alias("parts")))

    spans = _listed(base_spans(text) | {"secret": secret_spans(text, weights)})
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rebuilt = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    out = docs.withColumn("text", rebuilt)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a digest of the spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        rank = KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
