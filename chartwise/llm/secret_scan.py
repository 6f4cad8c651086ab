"""Credentials in texts, found through a trigram inverted index.

From each rule's pattern follow the character triples that any match must
hold, as an AND of ORs. Posting lists tell which texts hold each triple (by the
text's hash, so rows without an id count too); only texts that satisfy a rule's condition are searched with its pattern.
A rule without mandatory triples is searched for in every text.
"""

from __future__ import annotations

from re import _constants as parts
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import find_spans, no_spans, span_text

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind, pattern, and the least length of a match. The first three are the base kinds.
RULES = [
    ("assign", _ASSIGN, 0),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0),
    ("google", r"AIza[A-Za-z0-9_-]{35,}", 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
]
BASE_KINDS = 3
LEAST_ASSIGNED = 6
MASK = "[secret]"
#: Strings that a part of a pattern may stand for before it counts as open.
MOST_STRINGS = 64

#: Each clause: alternatives, each the set of triples that one of them needs.
Clause = frozenset[frozenset[str]]


def mandatory_triples(pattern: str) -> list[Clause]:
    """The conditions, all of which a text with a match fulfils, over lower-case triples."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        if min(map(len, run)) >= 3:
            clauses.append(frozenset(frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in run))

    def strings(item: tuple) -> set[str] | None:
        """Every string that an element can match, in lower case; None if open."""
        kind, value = item
        if kind is parts.LITERAL:
            return {chr(value).lower()}
        if kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is parts.SUBPATTERN:
            return sequence(value[-1])
        if kind is parts.BRANCH:
            found = [sequence(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind is parts.MAX_REPEAT and value[1] == 1:
            inner = sequence(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    def sequence(items) -> set[str] | None:
        run = {""}
        for item in items:
            own = strings(item)
            if own is None or len(run) * len(own) > MOST_STRINGS:
                return None
            run = {a + b for a in run for b in own}
        return run

    run = {""}
    for item in _parser.parse(pattern):
        own = strings(item)
        if own is None or len(run) * len(own) > MOST_STRINGS:
            close(run)
            run = {""}
            own = own or {""}
        run = {a + b for a in run for b in own}
    close(run)
    return clauses


def trigram_postings(docs: DataFrame, triples: list[str]) -> DataFrame:
    """The inverted index: a row (triple, text_key) for each text that holds one of ``triples``."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in triples]))
    return docs.select(F.explode(held).alias("triple"), F.xxhash64("text").alias("text_key"))


def candidate_texts(postings: DataFrame, rules: dict[str, list[Clause]]) -> DataFrame:
    """Intersect the postings: texts that meet some rule's condition, with those rules (``kinds``)."""
    held = postings.groupBy("text_key").agg(F.collect_set("triple").alias("held"))

    def meets(clauses: list[Clause]) -> Column:
        condition = F.lit(True)
        for clause in clauses:
            either = F.lit(False)
            for needed in clause:
                every = F.lit(True)
                for triple in sorted(needed):
                    every = every & F.array_contains("held", triple)
                either = either | every
            condition = condition & either
        return condition

    kinds = F.array_compact(F.array(*[F.when(meets(clauses), F.lit(kind)) for kind, clauses in rules.items()]))
    return held.select("text_key", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _matches(text: Column, place: int) -> Column:
    """Valid matches of one rule as an array of (start, order, kind, end)."""
    kind, pattern, least = RULES[place]
    valid = F.filter(find_spans(text, pattern), lambda s: (
        F.length(F.regexp_extract(s["match"], pattern, 2)) >= LEAST_ASSIGNED if kind == "assign"
        else F.length(s["match"]) >= least))
    return F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _rows_with_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``kept`` (a row's columns ``keep``) and the ``spans`` of its secrets."""
    kept = F.struct(*[docs[c] for c in keep]).alias("kept")
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), kept)
    conditions = {kind: mandatory_triples(pattern) for kind, pattern, _ in RULES}
    indexed = {kind: clauses for kind, clauses in conditions.items() if clauses}
    triples = sorted({t for clauses in indexed.values() for clause in clauses for needed in clause for t in needed})
    candidates = candidate_texts(trigram_postings(docs, triples), indexed)
    key = F.xxhash64("text").alias("text_key")
    none = no_spans()

    def either(condition: Column, place: int) -> Column:
        return F.when(condition, _matches(F.col("text"), place)).otherwise(
            F.transform(none, lambda s: F.struct(s["start"], F.lit(place).alias("order"), F.lit("").alias("kind"), s["end"])))

    open_rules = [k for k, rule in enumerate(RULES) if rule[0] not in indexed]
    scanned = docs.select("kept", key, F.concat(*[
        either(F.col("text").rlike(RULES[k][1]), k) for k in open_rules]).alias("open"))
    verified = docs.select("text", key).join(candidates, "text_key").select("text_key", F.concat(*[
        either(F.array_contains("kinds", rule[0]), k) for k, rule in enumerate(RULES) if k not in open_rules]
    ).alias("indexed")).dropDuplicates(["text_key"])
    return scanned.join(verified, "text_key", "left").select("kept", F.array_sort(
        F.when(F.col("indexed").isNull(), F.col("open")).otherwise(F.concat("open", "indexed"))).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every secret of every text: doc_id and ``spans``, sorted by start and then by rule.

    A null or empty text has none. Repeated rows, and rows without a doc_id, are reported each.
    """
    return _rows_with_spans(docs, ["doc_id"]).select("kept.doc_id", "spans")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by MASK; a null text stays null."""
    found = _rows_with_spans(docs, docs.columns)
    text = F.col("kept.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        # A span that begins inside the one before only makes that one longer.
        mask = F.when((span["start"] >= state["at"]), F.lit(MASK)).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], before, mask).alias("text"))

    masked = F.aggregate("spans", start, cut, lambda state: F.concat(
        state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return found.select(F.col("kept").withField("text", F.when(F.size("spans") > 0, masked).otherwise(text)).alias("kept")) \
        .select("kept.*")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every row of the documents table."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["order"] < BASE_KINDS)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}")
              for kind, _, _ in RULES[:BASE_KINDS]]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
