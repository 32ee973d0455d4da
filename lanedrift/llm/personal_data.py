"""Finds personal data: exact patterns, and boosted trees over looser candidates.

Addresses, IP numbers, card numbers and phone numbers in their usual form are found by
patterns and checks (number of digits, Luhn sum). People also write them so that such
patterns miss them: "name (at) host dot com", a phone number without its plus, dots
between a card's groups. Loose patterns propose these candidates. Gradient boosted trees
score them by format and context, and each kind has a threshold of its own.

The trees learn from the whole corpus: every exact find is rewritten in a loose form, in its
own context. Examples with equal features are kept once, with their number. Decoys of
like shape (amounts, dates, part numbers, words after "at") are made from the words around
each find and from digits drawn for it, so that no two are alike. A kind's threshold is the
score that only one in a hundred decoys held out of the fit exceeds.

All work is done by column expressions, without a shuffle of texts. Positions count
characters; ends are exclusive.

Defined cases: a null text is empty; without any exact find only the exact
patterns count; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanedrift.llm.shared import written

KINDS = ("email", "ip", "card", "phone")
FALSE_FINDS = 0.01  # share of held-out decoys that may pass
CONTEXT = 24  # characters on either side of a candidate
SUM_BLOCK = 256

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Written so that each start is tried once and no repetition recurses, however long a run is.
PATTERNS: dict[str, str] = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:\x20?[\[(]\x20?(?:at|@)\x20?[\])]\x20?|\x20at\x20|\x20@\x20?|@\x20)"
_DOT = r"(?:\.|\x20?[\[(]\x20?(?:dot|\.)\x20?[\])]\x20?|\x20dot\x20)"
LOOSE_PATTERNS: dict[str, str] = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{2,63}}+){{1,4}}+",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]{1,3}+(?:\x20?[\[(]\.[\])]\x20?|\x20\.\x20?|-)(?:[0-9]{1,3}+(?:\x20?[\[(]\.[\])]\x20?|\x20\.\x20?|-)){2}[0-9]{1,3}+(?![0-9])",
    "card": r"(?=[0-9])(?<![0-9])[0-9]{4}+(?:[./_]|\x20[-/]\x20)(?:[0-9]{4}+(?:[./_]|\x20[-/]\x20)){2}[0-9]{4,7}+(?![0-9])",
    "phone": r"(?=[0-9(])(?<![0-9+.-])(?<![0-9+]\x20)\(?[0-9]{2,4}+\)?[\x20./-]{1,2}+[0-9]{3,4}+[\x20./-][0-9]{3,5}+(?![.-]?[0-9])",
}
_CARD = r"^(.{4})[ -]?(.{4})[ -]?(.{4})[ -]?(.*)$"
# Loose forms of each kind: pattern on the exact find, and replacement.
REWRITES: dict[str, tuple[tuple[str, str], ...]] = {
    "email": tuple((r"^(.*)@(.*)\.([^.]*)$", form) for form in ("$1 (at) $2 (dot) $3", "$1 at $2.$3", "$1 @ $2.$3", "$1 [at] $2.$3", "$1 at $2 dot $3")),
    "ip": ((r"\.", "[.]"), (r"\.", "(.)"), (r"\.", " . ")),
    "card": tuple((_CARD, form) for form in ("$1.$2.$3.$4", "$1/$2/$3/$4", "$1_$2_$3_$4", "$1 - $2 - $3 - $4")),
    "phone": ((r"^\+[0-9]{1,3}[ .-]*", ""), (r"^\+[0-9]{1,3}[ .-]*\(?([0-9]+)\)?", "$1"), (r"^\+[0-9]{1,3}[ .-]*\(?([0-9]+)\)?[ .-]*", "$1.")),
}
# Decoys are made from three words near a find and 18 digits drawn for it, all parted by spaces.
_WORDS, _DRAWN = r"^(\S+) (\S+) (\S+) ", r"^\S* \S* \S* "
DECOYS: dict[str, tuple[tuple[str, str], ...]] = {
    "email": (
        (_WORDS + ".*$", "$1 at $2.$3"), (_WORDS + "(.)(..).*$", "$1 at $4.$5"), (_WORDS + "(.)(..).*$", "$1 @ $4.$5"), (_WORDS + "(..)(..).*$", "$2 at $4.$5"),
    ),
    "ip": (
        (_DRAWN + "(.)(.)(..).*$", "19-0$1-0$2-$3"), (_DRAWN + "(..)(..)(..)(.).*$", "$1-$2-$3-$4"), (_DRAWN + "(..)(..)(..)(..).*$", "9$1 . 8$2 . 7$3 . 6$4"),
    ),
    "card": (
        *((_DRAWN + "(.{4})(.{4})(.{4})(.{4}).*$", form) for form in ("$1.$2.$3.$4", "$1/$2/$3/$4", "$1_$2_$3_$4", "$1 - $2 - $3 - $4")),
        (_DRAWN + "(..)(..)(..)(..).*$", "20$1/20$2/20$3/20$4"),
    ),
    "phone": (
        (_DRAWN + "(..)(...)(...).*$", "$1 $2 $3"), (_DRAWN + "(...).*$", "$1 000 000"), (_DRAWN + "(..)(..)(..).*$", "19$1-20$2-20$3"),
        (_DRAWN + "(..)(..)(..).*$", "$1/20$2/20$3"),
    ),
}
CUES: dict[str, str] = {
    "email": r"(?i)(?:mail|contact|write|reach|send)\W*(?:\w+\W+)?$", "ip": r"(?i)(?:\bip\b|address|host|server|login)\W*(?:\w+\W+)?$",
    "card": r"(?i)(?:card|visa|credit|payment|account)\W*(?:\w+\W+)?$", "phone": r"(?i)(?:tel|phone|call|fax|mobile|whatsapp|dial)\W*(?:\w+\W+)?$",
}


def running_sums(lengths: Column) -> Column:
    """The sum of all elements before each one; in blocks, so that long arrays are not copied once per element."""
    def sums(values: Column, start: Column) -> Column:
        begin = F.struct(start.cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
        step = lambda state, x: F.struct((state["sum"] + x).alias("sum"), F.array_append(state["before"], state["sum"]).alias("before"))
        return F.aggregate(values, begin, step, lambda state: state["before"])

    count = F.ceil(F.size(lengths) / SUM_BLOCK).cast("int")
    blocks = F.when(count < 1, F.array().cast("array<array<bigint>>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda i: F.slice(lengths, i * SUM_BLOCK + 1, F.lit(SUM_BLOCK)))
    )
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda a, b: a + b))
    return F.flatten(F.zip_with(blocks, sums(totals, F.lit(0)), sums))


def with_finds(df: DataFrame, text: str, name: str, pattern: str, may_match: Column) -> DataFrame:
    """Adds the array ``name`` of all matches: ``text, start, end, before, after``; the latter two are the context."""
    gaps, hits, lengths = f"_{name}_gaps", f"_{name}_hits", f"_{name}_lengths"
    df = df.withColumn(hits, F.when(may_match, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.split(text, pattern, -1)))
    df = df.withColumn(lengths, F.zip_with(gaps, F.concat(hits, F.array(F.lit(""))), lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long")))
    df = df.withColumn(f"_{name}_sums", F.when(F.size(hits) > 0, running_sums(F.col(lengths))))

    def find(hit: Column, i: Column) -> Column:
        gap = F.get(F.col(gaps), i)
        start = F.get(F.col(f"_{name}_sums"), i) + F.length(gap)
        after = F.get(F.col(gaps), i + 1)
        return F.struct(
            hit.alias("text"), start.alias("start"), (start + F.length(hit)).alias("end"),
            F.right(gap, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"),
        )

    none = F.array().cast("array<struct<text:string,start:bigint,end:bigint,before:string,after:string>>")
    found = F.when(F.size(hits) > 0, F.transform(hits, find)).otherwise(none)
    return df.withColumn(name, found).drop(gaps, hits, lengths, f"_{name}_sums")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    return F.call_function("luhn_check", digits(text))


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda text: F.lit(True),
    "ip": lambda text: text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": luhn,
    "phone": lambda text: F.length(digits(text)).between(8, 15),
}


def written_plainly(kind: str, text: Column) -> Column:
    """Whether a candidate would pass its kind's check without its loose form."""
    return CHECKS[kind](F.regexp_replace(text, "[^0-9]+", ".") if kind == "ip" else text)


def exact_finds(df: DataFrame, text: str) -> DataFrame:
    """Adds an array of finds for each kind."""
    df = df.withColumn("_digits", F.col(text).rlike("[0-9]"))
    gates = {"email": F.contains(F.col(text), F.lit("@")), "phone": F.col("_digits") & F.contains(F.col(text), F.lit("+"))}
    for kind in KINDS:
        df = with_finds(df, text, kind, PATTERNS[kind], gates.get(kind, F.col("_digits")))
        check = CHECKS[kind]
        df = df.withColumn(kind, F.filter(kind, lambda x: check(x["text"])))
    return df.drop("_digits")


def features(kind: str, one: Column) -> list[Column]:
    """Format and context of a candidate as numbers."""
    text, before, after = one["text"], one["before"], one["after"]
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    has = lambda column, pattern: column.rlike(pattern).cast("double")
    groups = F.split(text, "[^0-9A-Za-z]+")
    return [
        F.length(text).cast("double"), count("[^0-9]+").cast("double"), count("[^A-Za-z]+").cast("double"), F.size(groups).cast("double"),
        F.length(F.element_at(groups, -1)).cast("double"), F.length(F.element_at(groups, 1)).cast("double"), has(text, r"[\[(]"),
        has(text, r"\x20"), has(text, "@"), has(text, r"(?i)\bdot\b"), has(text, r"(?i)\.(?:com|net|org|edu|gov|info|io|de|fr|es|uk)$"),
        has(text, r"^0|[^0-9]0[0-9]?[^0-9]"), luhn(text).cast("double"), has(text, r"(?:19|20)[0-9]{2}"), has(before, CUES[kind]),
        has(before, r"""[\w="'/]$"""), has(after, r"""^[\w="'/%€$]"""), written_plainly(kind, text).cast("double"),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Trees as nested tuples ``(feature, threshold, below, above)`` or leaf values, their weights, and a threshold for each kind."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def score(self, values: list[Column]) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, below, above = node
            return F.when(values[feature] <= threshold, walk(below)).otherwise(walk(above))

        return sum((walk(tree) * weight for tree, weight in zip(self.trees, self.weights)), F.lit(0.0))


def _nodes(node):
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def fit_spans(docs: DataFrame) -> SpanModel | None:
    """Fits the trees and thresholds on all exact finds of ``docs``; None if there are none.

    Examples are counted by their features, so that the fit grows with the number of formats, not of finds.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    found = exact_finds(texts, "text").select("document", *KINDS).where(reduce(Column.__or__, [F.size(kind) > 0 for kind in KINDS]))
    found = written(found, "exact-finds")
    examples = []
    for kind in KINDS:
        one = found.select("document", F.explode(kind).alias("find"))
        word = lambda side, pattern: F.regexp_extract(f"find.{side}", pattern, 1)
        number = F.pmod(F.xxhash64("document", "find.start"), F.lit(10**18)).cast("string")
        near = F.concat_ws(
            " ", word("before", r"(\w+)\W*$"), word("after", r"^\W*(\w+)"), word("after", r"^\W*\w+\W+(\w+)"), F.lpad(number, 18, "0")
        )
        for label, origin, forms in ((1, F.col("find.text"), REWRITES[kind]), (0, near, DECOYS[kind])):
            form = F.pmod(F.xxhash64("document", "find.start", F.lit(label)), F.lit(len(forms)))
            text = F.coalesce(*[F.when(form == i, F.regexp_replace(origin, *rewrite)) for i, rewrite in enumerate(forms)])
            made = F.struct(text.alias("text"), F.col("find.before").alias("before"), F.col("find.after").alias("after"))
            examples.append(
                one.select("document", F.lit(kind).alias("kind"), F.lit(float(label)).alias("label"), made.alias("made"))
                .where(F.col("made.text").rlike(f"^{LOOSE_PATTERNS[kind]}$"))
                .where(F.lit(label == 1 or kind != "card") | ~luhn(F.col("made.text")))  # one in ten drawn numbers could be a card's
                .select("document", "kind", "label", F.array(*features(kind, F.col("made"))).alias("features"))
            )
    held_out = F.pmod(F.xxhash64("document", F.lit("held out")), F.lit(4)) == 0
    counted = reduce(DataFrame.unionByName, examples).groupBy("kind", "label", held_out.alias("apart"), "features").agg(F.count(F.lit(1)).alias("n"))
    table, held_out = written(counted, "span-examples"), F.col("apart")
    if table.where(~held_out).select("label").distinct().count() < 2:
        held_out = F.lit(False)  # too few documents to hold any out
        if table.select("label").distinct().count() < 2:
            return None
    n = len(features("email", F.struct(*[F.lit("").alias(c) for c in ("text", "before", "after")])))
    columns = table.select("label", held_out.alias("held_out"), "kind", "n", *[F.get("features", F.lit(i)).alias(f"f{i}") for i in range(n)])
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(n)], outputCol="features").transform(columns.where(~F.col("held_out")))
    # In one order, so that sums and hence trees are the same in every run. With so many bins, splits are sought among all values.
    ordered = vectors.coalesce(1).sortWithinPartitions("kind", "label", *[f"f{i}" for i in range(n)]).select("label", "features", "n")
    fitted = GBTClassifier(maxIter=8, maxDepth=3, maxBins=1024, stepSize=0.3, seed=7, weightCol="n").fit(ordered)
    trees = tuple(_nodes(tree._call_java("rootNode")) for tree in fitted.trees)
    model = SpanModel(trees, tuple(fitted.treeWeights), {})
    decoy_score = F.when(F.col("label") == 0, model.score([F.col(f"f{i}") for i in range(n)]))
    # A kind without a decoy held out takes those of the fit.
    usual = lambda scores: F.percentile(scores, F.lit(1 - FALSE_FINDS), F.col("n"))
    least = F.coalesce(usual(F.when(F.col("held_out"), decoy_score)), usual(decoy_score), F.lit(0.0))
    thresholds = {row["kind"]: max(0.0, row["least"]) for row in columns.groupBy("kind").agg(least.alias("least")).collect()}  # one row a kind
    return SpanModel(model.trees, model.weights, thresholds)


def _places(kind: str, finds: Column) -> Column:
    return F.transform(finds, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``row`` (the input row), an array of exact finds for each kind, and ``more``: the finds of the trees, with their kind."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    df = exact_finds(packed.withColumn("_text", F.coalesce("row.text", F.lit(""))), "_text")
    more = []
    for kind in KINDS if model else ():
        if kind not in model.thresholds:
            continue
        gate = F.col("_text").rlike(r"\x20?(?:@|\bat\b|[\[(]at)" if kind == "email" else "[0-9][^0-9]{1,5}[0-9]")
        df = with_finds(df, "_text", f"_loose_{kind}", LOOSE_PATTERNS[kind], gate)
        known = F.concat(*KINDS)
        apart = lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        taken = F.filter(f"_loose_{kind}", lambda x: (model.score(features(kind, x)) > model.thresholds[kind]) & apart(x))
        more.append(_places(kind, taken))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    return df.withColumn("more", F.concat(none, *more)).select("row", *KINDS, "more")


def span_list(*kinds_and_spans: tuple[str, Column]) -> Column:
    """``kind:start:end`` of all spans, in the order of kinds, then of starts, joined by commas."""
    placed = F.concat(*[_places(kind, spans) for kind, spans in kinds_and_spans])
    return F.array_join(F.transform(placed, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The rows of ``docs`` with every find replaced by its kind in brackets."""
    found = find_personal_data(docs, model)
    text = F.coalesce("row.text", F.lit(""))

    def step(state: Column, x: Column) -> Column:
        # A find that begins inside the last one is covered by it.
        begin = F.greatest(x["start"], state["at"])
        gap = F.substring(text, (state["at"] + 1).cast("int"), (begin - state["at"]).cast("int"))
        piece = F.when(x["start"] >= state["at"], F.concat(gap, F.lit("["), x["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(x["end"], state["at"]).alias("at"), F.array_append(state["parts"], piece).alias("parts"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    spans = F.array_sort(F.concat(*[_places(kind, F.col(kind)) for kind in KINDS], "more"))
    cleaned = F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, end)).otherwise(F.col("row.text"))
    return found.select(F.col("row").withField("text", cleaned).alias("row")).select("row.*")
