"""Personal data in texts: exact rules, and boosted trees for what they miss.

Mail addresses, IP addresses, card and phone numbers that follow the exact
rules are always reported. Wide patterns then propose further, overlapping
spans. Boosted trees judge those that touch no exact span by their format and
the words before them. They learn from the corpus's own exact spans: rewritten
as people write such data where the exact rules miss it (no plus sign, "[at]",
dots in a card number), and rewritten as what only looks like it (dates,
versions, order numbers, failed checksums). A threshold for each kind,
calibrated for precision on held-out examples, selects from the proposals.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .spans import find_spans, no_spans, running, span_text

#: Kind, pattern, and a cheap pattern that any text with a match has. A match
#: starts where a run of its first characters starts, or where the last ended.
KINDS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
]
#: Proposals: numbers in any grouping, and addresses with any kind of "at".
PROPOSALS = [
    ("number", r"(?<![A-Za-z0-9_+])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9_])",
     r"[0-9](?:[\x20()./-]{0,2}[0-9]){6}"),
    ("address", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9]"
     r"(?:[A-Za-z0-9.-]|\x20?[\[(]dot[\])]\x20?){2,}+", r"@|[\[(]at[\])]"),
]
TREES, DEPTH = 12, 5
PRECISION = 0.99
#: By exact kind: proposal kind, whether the result is personal data, words put before it
#: (None: those of the text), what to change in the exact span, and into what.
REWRITES = [
    ("phone", "number", True, None, r"^\+", ""),
    ("phone", "number", True, None, r"^\+", "00"),
    ("phone", "number", True, "phone ", r"[^0-9]+", ""),
    ("phone", "number", True, "call ", r"^\+|[()]", ""),
    ("phone", "number", False, None, r"[^0-9]+", ""),
    ("phone", "number", False, "order no ", r"[^0-9]+", ""),
    ("phone", "number", False, "id ", r"^\+", ""),
    ("phone", "number", False, None, r"^.*([0-9]).*([0-9]).*([0-9]).*$", "20$1$2-0$3-1$1"),
    ("phone", "number", False, None, r"^.*([0-9]).*([0-9]).*([0-9]).*$", "1$1/0$2/20$3$1"),
    ("phone", "number", False, None, r"^.*([0-9]).*([0-9]).*([0-9]).*$", "20$1$2-0$3-1$1 1$2.3$3"),
    ("phone", "number", False, "version ", r"^.*([0-9]).*([0-9]).*([0-9]).*$", "$1.$2$3.$3$1$2$3"),
    ("phone", "number", False, None, r"^.*([0-9]).*([0-9]).*([0-9]).*$", "$1.$2$3.$3$1.$2$3$1"),
    ("card", "number", True, None, r"([0-9]{4})[\x20-]?(?=[0-9])", "$1."),
    ("card", "number", True, "card ", r"([0-9]{4})[\x20-]?(?=[0-9])", "$1/"),
    ("card", "number", False, None, r"^([0-9])([0-9])", "$2$1"),
    ("card", "number", False, None, r"^([0-9])([0-9])([0-9]{2})[\x20-]?([0-9]{4})[\x20-]?([0-9]{4})[\x20-]?", "$2$1$3.$4.$5."),
    ("email", "address", True, None, "@", " [at] "),
    ("email", "address", True, None, "@", "(at)"),
    ("email", "address", True, "contact ", r"@(.*)\.", " [at] $1 [dot] "),
    ("email", "address", False, None, r"@([A-Za-z0-9-]+).*$", "@$1"),
    ("email", "address", False, None, r"@([A-Za-z0-9-]+).*$", " (at) $1"),
    ("email", "address", False, None, r"@.*$", "@1.2.3"),
]

_CONTEXT = {
    "after_phone": r"(?i)\b(tel|phone|call|fax|mobile?)\b[^a-z]{0,6}$",
    "after_card": r"(?i)\b(card|visa|credit|account)\b[^a-z]{0,6}$",
    "after_mail": r"(?i)\b(e-?mail|contact|write)\b[^a-z]{0,6}$",
    "after_label": r"(?i)\b(id|no|nr|number|version|release|isbn|order|invoice|page)\b[^a-z]{0,6}$",
    "inside_word": r"[A-Za-z0-9_=/\"'-]$",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).cast("int"))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def is_card(match: Column) -> Column:
    """Whether the digits of a match make a valid card number."""
    return F.when(F.length(_digits(match)).between(13, 19), luhn(_digits(match))).otherwise(False)


def _valid(kind: str, match: Column) -> Column:
    digits = F.length(_digits(match))
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return is_card(match)
    if kind == "phone":
        return digits.between(9, 15)
    return F.lit(True)


def _found(rules: list[tuple[str, str, str]], text: Column, checked: bool = False) -> Column:
    """Matches of several rules in one array, in the rules' order, with their kind."""

    def matches(kind: str, pattern: str, hint: str) -> Column:
        spans = F.when(text.rlike(hint), find_spans(text, pattern)).otherwise(no_spans())
        if checked:
            spans = F.filter(spans, lambda s: _valid(kind, s["match"]))
        return F.transform(spans, lambda s: F.struct(
            F.lit(kind).alias("kind"), *[s[c].alias(c) for c in ("start", "end", "match", "before")]))

    return F.concat(*[matches(*rule) for rule in rules])


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of spans (``match``, ``before``) as a vector, in place of both."""
    match, before = F.col("match"), F.col("before")

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{characters}]", ""))

    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    features = {
        "size": F.length(match), "n_digits": count("0-9"), "n_letters": count("A-Za-z"), "n_dots": count("."),
        "n_dashes": count("-"), "n_slashes": count("/"), "n_spaces": count(r"\x20"), "n_brackets": count("()"), "n_at": count("@"),
        "n_groups": F.size(groups), "longest_group": F.array_max(F.transform(groups, F.length)),
        "last_group": F.length(F.element_at(groups, F.when(F.size(groups) > 0, -1))),
        "has_plus": match.startswith("+"), "has_domain": match.rlike(r"(?:\.|dot[\])]\x20?)[A-Za-z]{2,}\.?$"),
        "year_first": match.rlike(r"^(?:19|20)[0-9]{2}[./-]"),
        "checksum": is_card(match),
        **{name: before.rlike(pattern) for name, pattern in _CONTEXT.items()}}
    rows = spans.select("*", *[F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in features.items()])
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).drop("match", "before", *features)


def examples(spans: DataFrame) -> DataFrame:
    """Labelled examples made from exact spans (``kind``, ``match``, ``before``) by REWRITES."""
    def example(to: str, personal: bool, words: str | None, old: str, new: str) -> Column:
        return F.struct(F.lit(to).alias("kind"), F.lit(float(personal)).alias("label"),
                        F.regexp_replace("match", old, new).alias("match"),
                        (F.col("before") if words is None else F.lit(words)).alias("before"))

    made = F.array(*[F.when(F.col("kind") == rule[0], example(*rule[1:])) for rule in REWRITES])
    made = spans.select("dice", F.inline(F.array_compact(made)))
    # A change of digits that leaves the checksum right has made another valid number.
    return with_features(made.where((F.col("label") == 1) | ~is_card(F.col("match"))))


def train_trees(spans: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees and each proposal kind's threshold, or None where no exact span occurs.

    Half of all distinct exact spans, by hash, teach the trees. A threshold is
    the lowest score from which on PRECISION of the examples made from the
    other half are right. Examples of equal features are counted and stand in
    one weighted row, so the trees read far fewer rows than there are spans.
    """
    dice = F.xxhash64("kind", "match", "before")
    distinct = spans.select("kind", "match", "before", dice.alias("dice")).distinct()
    made = materialize(examples(distinct).groupBy("kind", "label", "features", (F.col("dice") % 2 == 0).alias("learn"))
                       .agg(F.count("*").cast("double").alias("n")))
    learn, hold = made.filter("learn"), made.filter("not learn")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=23, weightCol="n").fit(learn)
    bins = model.transform(hold).groupBy("kind", F.floor(score() * 100).alias("bin")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).orderBy("kind", F.desc("bin")).collect()
    thresholds, sums = {}, {}
    for kind, place, n, right in bins:
        total, good = sums.get(kind, (0, 0))
        sums[kind] = total + n, good + right
        if good + right >= PRECISION * (total + n):
            thresholds[kind] = place / 100
    return model, thresholds


def score() -> Column:
    return vector_to_array("probability")[1]


def untouched(proposed: Column, base: Column) -> Column:
    """The proposed spans that share no character with a base span."""
    def marked(spans: Column, is_base: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(is_base).alias("is_base"), s.alias("span")))

    def free(marks: Column) -> Column:
        reach = running(F.transform(marks, lambda m: F.when(m["is_base"], m["span"]["end"]).otherwise(0)), F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(marks, lambda m: F.when(m["is_base"], m["start"]))), F.least))
        clear = F.zip_with(marks, F.arrays_zip(reach.alias("reach"), ahead.alias("ahead")), lambda m, near: F.when(
            ~m["is_base"] & (near["reach"] <= m["start"]) & (F.coalesce(near["ahead"], m["span"]["end"]) >= m["span"]["end"]),
            m["span"]))
        return F.array_compact(clear)

    marks = F.array_sort(F.concat(marked(base, True), marked(proposed, False)))
    return F.when(F.size(proposed) == 0, proposed).otherwise(F.get(F.transform(F.array(marks), free), F.lit(0)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data: doc_id, ``base`` (exact rules) and ``added`` (selected proposals).

    Spans have kind, start and end. Null and empty texts have none. Repeated
    rows, and rows without a doc_id, are reported each.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _found(KINDS, text, checked=True).alias("base"),
                        _found(PROPOSALS, text).alias("proposed"))
    found = materialize(found.withColumn("proposed", untouched(F.col("proposed"), F.col("base"))))
    base = found.select("doc_id", "row", F.transform("base", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("base"))
    none = F.filter("base", lambda s: F.lit(False))
    trained = train_trees(found.select(F.inline("base")))
    if trained is None or not trained[1]:
        return base.select("doc_id", "base", none.alias("added"))
    model, thresholds = trained
    least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    selected = model.transform(with_features(found.select("row", F.inline("proposed")))).filter(score() >= least[F.col("kind")])
    added = selected.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("added"))
    return base.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and places of personal data in every row of the documents table."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind, _, _ in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.concat("base", "added")).alias("spans"))
