"""Personal data in texts: fixed formats, and candidates chosen by boosted trees.

E-mail and IP addresses, card and phone numbers in standard form always count.
High-recall generators propose further, overlapping spans: digit groups that may
be phone numbers and spelled-out e-mail addresses.  Boosted trees judge these by
their format and the words before them.  Everything runs as DataFrame functions;
the fitted trees become one column expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.spans import count_of_kind, spans_text
from tillsight.llm.trees import nested_tree, tree_column

KINDS = ("email", "ip", "card", "phone")

# A match starts where its first run of characters starts or the last match ended; trying
# later starts in a run cannot succeed and would make long runs slow.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NUMBER = r"(?<![0-9])\(?[0-9]{2,5}(?:[)./\x20-]{1,2}[0-9]{2,8}){1,4}+(?![0-9])|(?<![0-9])[0-9]{9,11}(?![0-9])"
_SPELLED = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\]|\{at\}|\x20at\x20)\x20?"
            r"[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|\(dot\)|\[dot\]|\{dot\}|\x20dot\x20)\x20?[A-Za-z]{2,20}){1,4}+")

#: Phone numbers by their format alone: groups after a trunk 0 (but no date), and North American ones.
_CLEAR_PHONE = (r"^(?!\(?[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})(?=(?:[^0-9]*[0-9]){9,11}[^0-9]*$)(?:"
                r"\(?0[1-9][0-9]{0,3}[)./\x20-]{1,2}[0-9]{3,8}(?:[./\x20-][0-9]{2,4}){0,3}|0[1-9]([.\x20-])[0-9]{2}(?:\1[0-9]{2}){3}"
                r"|\([2-9][0-9]{2}\)\x20?[0-9]{3}[.\x20-][0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\2[0-9]{4})$")

#: Further numbers between such a word and a candidate, as in "Tel. 1234 or 5678".
_LISTED = r"(?:[0-9][0-9()./\x20-]*+[^0-9]{0,6}+)*+$"
#: Words that stand before personal numbers and addresses, and before other numbers.
_PERSONAL = (r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|whatsapp|sms|text|ring|reach|contact|dial"
             r"|mail|e-?mail|write|telefon|appelez|llame|m[oó]vil|rufen)\b[^0-9]{0,20}" + _LISTED)
_OTHER = (r"(?i)\b(order|invoice|isbn|issn|ref|reference|no|number|version|page|pages|serial|sku|date"
          r"|total|price|usd|eur|build|article|section|lines?|id|between|from|since|ticket|years?)\b[^0-9]{0,12}" + _LISTED)


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) of a pattern's matches; before: up to 40 characters."""
    between = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    last = lambda text: F.right(text, F.lit(40))

    def step(state, x):
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        before = last(F.concat(state["before"], last(x["gap"])))
        here = F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before")))
        seen = last(F.concat(before, F.coalesce(x["value"], F.lit(""))))
        return F.struct(end.alias("at"), seen.alias("before"), F.concat(state["found"], F.when(
            x["value"].isNotNull(), here).otherwise(none)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(between, start, step, lambda s: s["found"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    turned = F.reverse(digits)
    # doubling a digit and adding the digits of the result maps 0..9 to 0246813579
    doubled = F.translate(turned, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + F.substring(
        F.when(i % 2 == 0, doubled).otherwise(turned), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def _base(text: Column) -> dict[str, Column]:
    size = lambda s: F.length(_digits(s["value"]))
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return {
        "email": _matches(text, _EMAIL),
        "ip": F.filter(_matches(text, _IP), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": F.filter(_matches(text, _CARD), lambda s: F.when(
            size(s).between(12, 19), _luhn(_digits(s["value"]))).otherwise(False)),
        "phone": F.filter(_matches(text, _PHONE), lambda s: size(s).between(9, 15)),
    }


#: Length of what ``_features`` returns.
N_FEATURES = 13


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    value, before = span["value"], span["before"]
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    return [c.cast("double") for c in (
        F.length(_digits(value)), F.regexp_count(value, F.lit("[0-9]+")), count("[./]"), count("[-\\x20]"),
        value.rlike(r"^\(?0|\("), value.rlike(r"^(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}$"),
        before.rlike(_PERSONAL), before.rlike(_OTHER), before.rlike(r"[A-Za-z0-9#$€£%_.,/:=-]$"),
        value.rlike(r"(?i)[(\[{](?:at|dot)[)\]}]"), value.rlike(r"(?i)\x20(?:at|dot)\x20"),
        value.rlike(r"(?i)(?:\.|dot[)\]}]?)\x20?(?:com|net|org|edu|gov|info|io|de|fr|es|uk|eu)$"),
        value.rlike(_CLEAR_PHONE))]


def _examples() -> Iterable[tuple[str, str, float]]:
    """Made-up labelled sentences (kind, text, label): every opening with every format of its kind."""
    phones = ["020 7946 0958", "(555) 010-4477", "555-010-2299", "06 12 34 56 78", "0171/5550199", "07700 900123",
              "5550104477", "030.555.0142"]
    addresses = ["jo.doe (at) mail.example (dot) com", "kim[at]example[dot]org", "sam at example dot net",
                 "lee_1 @ example.com"]
    personal = ["Call me on ", "My phone: ", "Tel. ", "You can reach her at ", "mobile ", "Fax ", "text him: ",
                "Please contact Ann, ", "Write to ", "E-mail: ", "Mein Telefon ist "]
    other = ["Order no. ", "Invoice ", "ISBN ", "See pages ", "The total is ", "Version ", "ref: ", "It grew from ",
             "serial number ", "ticket ", "Build ", "in the years "]
    numbers = ["2019-2021", "12.05.2021", "1999 2004", "100 200 300", "12/24", "978 316 148 410", "10-12", "2021-04-30",
               "3.14.15", "1000000000", "400 500", "24.12.1998"]
    phrases = ["look at example dot", "arrive at noon. Then", "stay at home.They", "meet at ten . We"]
    for opening in personal:
        yield from (("phone", opening + x, 1.0) for x in phones)
        yield from (("email", opening + x, 1.0) for x in addresses)
        # ten digits in a row after such a word can be called
        yield from (("phone", opening + x, float(x == "1000000000")) for x in numbers)
    neutral = ["the ", "with ", "and so, ", "Jane Roe ", "Ann Poe, Example Street, ", ""]
    for opening in [*other, *neutral]:
        # a format that only phone numbers have needs no word that announces it
        yield from (("phone", opening + x, float(opening in neutral and x != "5550104477")) for x in phones)
        yield from (("phone", opening + x, 0.0) for x in numbers)
        yield from (("email", opening + x, 0.0) for x in phrases)
    for opening in [*other, "the ", "with "]:
        yield from (("email", opening + x, 1.0) for x in addresses[:2])


def _candidates(text: Column) -> dict[str, Column]:
    return {"phone": _matches(text, _NUMBER), "email": _matches(text, _SPELLED)}


def labelled_candidates(spark: SparkSession) -> DataFrame:
    """(kind, features, label, fold) of the candidates in the labelled sentences."""
    rows = spark.createDataFrame(list(_examples()), "kind string, text string, label double").repartition(1)
    found = _candidates(F.col("text"))
    spans = F.when(F.col("kind") == "phone", found["phone"]).otherwise(found["email"])
    return rows.select("kind", "text", "label", F.explode(spans).alias("span")).select(
        "kind", F.array(*_features(F.col("span"))).alias("features"), "label",
        F.pmod(F.xxhash64("text"), F.lit(4)).alias("fold"))


class CandidateModel:
    """Boosted trees over candidates, with one calibrated threshold for each kind.

    The trees are fitted on three folds of the labelled candidates.  On the
    fourth, a kind's threshold is set just above the highest score of a
    candidate that is not personal, and never below even odds.
    """

    def __init__(self, spark: SparkSession, rounds: int = 8, depth: int = 4):
        rows = labelled_candidates(spark).withColumn("vector", array_to_vector("features")).cache()
        model = GBTClassifier(featuresCol="vector", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(
            rows.filter("fold > 0"))
        self.trees = [(w, nested_tree(t._call_java("rootNode")))
                      for w, t in zip(model.treeWeights, model.trees, strict=True)]
        score = self._score([F.col("features")[i] for i in range(N_FEATURES)])
        worst = rows.filter("fold = 0 and label = 0").groupBy("kind").agg(F.max(score)).collect()
        self.thresholds = {"phone": 0.0, "email": 0.0} | {k: max(0.0, s) for k, s in worst}
        rows.unpersist()

    def _score(self, features: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, (F.lit(w) * tree_column(t, features) for w, t in self.trees))

    def accepted(self, kind: str, candidates: Column) -> Column:
        """The candidate spans that count as personal data of this kind."""
        def passes(span: Column) -> Column:
            values = F.array(F.array(*_features(span)))   # evaluated once for all trees
            score = F.transform(values, lambda f: self._score([f[i] for i in range(N_FEATURES)]))[0]
            return score > self.thresholds[kind]

        return F.filter(candidates, passes)


_MODELS: dict[str, CandidateModel] = {}


def candidate_model(spark: SparkSession) -> CandidateModel:
    """The model, fitted once for each Spark application."""
    key = spark.sparkContext.applicationId
    if key not in _MODELS:
        _MODELS[key] = CandidateModel(spark)
    return _MODELS[key]


def _tagged(spans: dict[str, Column]) -> Column:
    """All spans as (start, order, end, kind), sorted by start and then by kind as listed."""
    def tagged(kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*map(tagged, spans)))


def with_personal_spans(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """``docs`` (with a column text) with two arrays of spans: ``base_spans`` and ``spans``.

    ``spans`` holds the base spans and every accepted candidate that does not
    overlap one.  Offsets count code points.  A null or empty text has none.
    """
    text = F.coalesce("text", F.lit(""))
    with_base = docs.withColumn("base_spans", _tagged(_base(text)))
    accepted = {kind: model.accepted(kind, spans) for kind, spans in _candidates(text).items()}
    clear = F.filter(_tagged(accepted), lambda c: ~F.exists(
        "base_spans", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return with_base.withColumn("spans", F.array_sort(F.concat("base_spans", clear)))


def redacted(text: str | Column, spans: str | Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans are one."""
    whole = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, s):
        gap = F.substring(whole, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        tag = F.when(s["start"] >= state["at"], F.concat(gap, F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.coalesce(tag, F.lit(""))).alias("out"))

    joined = F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(whole, s["at"] + 1, F.length(whole))))
    return F.when(F.size(spans) > 0, joined).otherwise(whole)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in column text replaced by tags; other columns stay as they are."""
    rows = docs.select("text", F.struct("*").alias("row"))
    found = with_personal_spans(rows, candidate_model(docs.sparkSession))
    return found.withColumn("text", redacted("text", "spans")).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data_of_documents(spark, sf_dir: str) -> DataFrame:
    """Number, digest and places of personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_personal_spans(docs, candidate_model(spark))
    return found.select(
        "doc_id", *(count_of_kind("base_spans", k).alias(f"n_{k}") for k in KINDS),
        F.sha2(spans_text("base_spans"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
