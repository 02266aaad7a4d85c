"""Find personal data, and the words that would give it away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern and check. Masking them may not be enough: a name that always stands in texts with one
address reveals it. So the corpus is asked how much each term tells about the identifiers
it shares a text with: with p(e) the share of documents that hold identifier e, and p(e|t) the share of the
documents with term t that hold it, the disclosure is log(p(e|t) / p(e)) / -log p(e).
It is 1 if the term occurs only with the identifier and 0 if it says nothing.

Most identifiers stand in one text or two, where any rare word meets only them. So the disclosure is
weighed by the evidence for the link, and each piece of it halves the doubt: a text in which both stand, a text in
which the term meets another identifier of the same family (its domain or number prefix), and an address
that is spelled with the term. Texts count less the more often the term stands elsewhere. Terms
from ``GENERALISE`` on are replaced by a general placeholder, from ``REMOVE`` on they are cut,
wherever they stand, also in texts without the identifier.

Nulls: a null text is empty and has no spans. Empty tables give empty results. Repeated rows
are treated one by one; in the estimates equal texts count once. ``sanitise`` keeps all columns
and their order. Spans are in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import once, read, save

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL = "A-Za-z0-9._%+-"
#: One pattern per kind. A match may start only where a run of its characters starts or the last match
#: ended, and repetition gives nothing back; this finds what the plain patterns find, in linear time.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap signs without which a text can't hold the kind.
SIGNS = {"email": "[@]", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{11}", "phone": r"\+[0-9]"}
WORD = r"\p{L}[\p{L}\p{N}]+"

#: What a larger family of identifiers has in common: the domain, the network, the issuer, the area.
FAMILIES = {"email": "@(.*)", "ip": r"^([0-9]+\.[0-9]+\.[0-9]+)\.", "card": "^([0-9]{6})", "phone": "^([0-9]{4})"}
GENERALISE, REMOVE = 0.6, 0.9

SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, sign: str | None = None,
            keep: Callable[[Column], Column] = lambda m: F.lit(True)) -> Column:
    """The matches to keep, with their places: the pieces between all of them tell how far each one starts."""
    pieces, found = F.split(text, F.lit(pattern), -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.zip_with(found, F.slice(pieces, 1, F.greatest(F.size(found), F.lit(0))),
                      lambda m, p: F.struct(m.alias("m"), F.length(p).alias("skip")))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["skip"]
        end = start + F.length(x["m"])
        longer = F.array_append(acc["out"], F.struct(start.alias("start"), end.alias("end"), x["m"].alias("value"))).cast(SPAN)
        return F.struct(end.alias("at"), F.when(keep(x["m"]), longer).otherwise(acc["out"]).alias("out"))

    all_found = F.aggregate(both, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out")), step,
                            lambda acc: acc["out"])
    return all_found if sign is None else F.when(text.rlike(sign), all_found).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Every second digit from the right is doubled; the digit sums add up to a multiple of ten."""
    number = F.reverse(digits(value))

    def add(total: Column, i: Column) -> Column:
        d = number.substr(i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                             & (F.right(p, F.lit(3)).cast("int") <= 255)),
    "card": lambda v: (F.length(digits(v)) <= 19) & passes_luhn(v),
    "phone": lambda v: F.length(digits(v)).between(9, 15),
}


def identifiers(docs: DataFrame) -> DataFrame:
    """Add ``found``: the direct identifiers, by kind in the order of ``KINDS`` and then by place."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumns({f"_{k}": matches(text, p, SIGNS[k]) for k, p in PATTERNS.items()})

    def checked(kind: str) -> Column:
        valid = F.filter(f"_{kind}", lambda m: CHECKS[kind](m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                     m["end"].alias("end"), F.lower(m["value"]).alias("value")))

    return once(docs, F.concat(*[checked(k) for k in PATTERNS]).alias("found")).drop(*[f"_{k}" for k in PATTERNS])


def apart(text: Column, found: Column | str) -> Column:
    """The text with its identifiers blanked, so that places stay the same."""
    def step(acc: Column, e: Column) -> Column:
        gap = text.substr(acc["at"] + 1, e["start"] - acc["at"])
        blank = F.repeat(F.lit(" "), F.greatest(e["end"] - F.greatest(acc["at"], e["start"]), F.lit(0)))
        return F.struct(F.greatest(acc["at"], e["end"]).alias("at"),
                        F.array_append(acc["out"], F.concat(gap, blank)).alias("out"))

    placed = F.array_sort(F.transform(found, lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    blanked = F.aggregate(placed, start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), text.substr(acc["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, blanked).otherwise(text)


def lowered(words: str) -> Column:
    return F.array_distinct(F.transform(words, F.lower))


def family(e: Column) -> Column:
    """The kind of an identifier with its domain or number prefix."""
    value = F.when(e["kind"].isin("card", "phone"), digits(e["value"])).otherwise(e["value"])
    part = F.coalesce(*[F.when(e["kind"] == k, F.regexp_extract(value, p, 1)) for k, p in FAMILIES.items()])
    return F.concat_ws(":", e["kind"], part)


def disclosures(seen: DataFrame) -> DataFrame:
    """The terms that tell much about some identifier: ``term`` and its highest ``disclosure``.

    ``seen`` has one row per document: ``print``, a hash of the text, the identifiers ``found``
    and the distinct ``words`` beside them. A term meets every identifier of its text, however
    far apart they stand.
    """
    named = F.array_distinct(F.transform("found", lambda e: F.struct(
        F.xxhash64(e["kind"], e["value"]).alias("entity"), F.xxhash64(family(e)).alias("family"),
        F.when(e["kind"] == "email", e["value"]).otherwise("").alias("address"))))
    seen = seen.select("print", named.alias("named"), lowered("words").alias("terms"))
    some = save(seen.where(F.size("named") > 0).dropDuplicates(["print"]), "identified")
    entities = save(some.select(F.explode("named.entity").alias("entity")).groupBy("entity")
                    .agg(F.count("*").alias("n_entity")), "entities")
    total = float(max(seen.select("print").distinct().count(), 2))
    most = entities.agg(F.max("n_entity")).first()[0] or 0

    # Each of n equal texts counts as an n-th, so terms are added up where they stand.
    copies = save(seen.groupBy("print").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    part, spelled = 1 / F.coalesce("copies", F.lit(1)), lambda e: F.contains(e["address"], F.col("term"))
    terms = (seen.join(copies, "print", "left").select(part.alias("part"), "named", F.explode("terms").alias("term"))
             .groupBy("term").agg(F.round(F.sum("part")).alias("n_term"), F.max(F.exists("named", spelled)).alias("spelled"),
                                  F.round(F.sum(F.when(F.size("named") > 0, F.col("part")))).alias("n_some")))
    # No other term can reach the least disclosure: it is too common, or one text is all the evidence.
    able = (F.col("n_term") <= total * (most / total) ** GENERALISE + 1) & ((F.col("n_some") > 1) | F.col("spelled"))
    terms = save(terms.where(able).select("term", "n_term"), "terms")

    met = some.select("print", F.explode("terms").alias("term")).join(terms, "term").join(some.select("print", "named"), "print")
    pairs = (met.select("term", "n_term", F.explode("named").alias("_e"))
             .groupBy("term", "n_term", "_e.entity", "_e.family", spelled(F.col("_e")).cast("int").alias("spelled"))
             .agg(F.count("*").alias("both")))
    kin = (met.select("term", F.explode(F.array_distinct("named.family")).alias("family"))
           .groupBy("term", "family").agg(F.count("*").alias("n_kin")))
    families = some.select(F.explode(F.array_distinct("named.family")).alias("family")).groupBy("family").agg(F.count("*").alias("n_family"))
    # A firm's name stands in much of what mentions its addresses; a word that meets a large provider now and then does not.
    kin = kin.join(families, "family").withColumn("weight", F.col("n_kin") / F.col("n_family"))
    rare = F.log(total / F.col("n_entity"))
    told = F.log(total * F.col("both") / (F.col("n_entity") * F.col("n_term")))
    evidence = (F.col("both") * F.sqrt(F.col("both") / F.col("n_term")) + F.col("spelled")
                + (F.col("n_kin") - F.col("both")) * F.col("n_kin") / F.col("n_term") * F.col("weight"))
    disclosure = F.when(rare > 0, F.least(told / rare, F.lit(1.0)) * (1 - F.pow(F.lit(0.5), evidence))).otherwise(0.0)
    return (pairs.join(kin, ["term", "family"]).join(entities, "entity")
            .groupBy("term").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE))


def revealing(seen: DataFrame) -> DataFrame:
    """One row per document that has revealing terms: ``doc_id``, ``print`` and ``puts``, what replaces each word."""
    strong = save(disclosures(seen), "disclosures")
    put = F.when(F.col("disclosure") >= REMOVE, "").otherwise("[TERM]").alias("put")
    words = seen.select("doc_id", "print", F.explode("words").alias("word")).withColumn("term", F.lower("word"))
    return (words.join(strong, "term").groupBy("doc_id", "print")
            .agg(F.map_from_entries(F.collect_set(F.struct("word", put))).alias("puts")))


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` (kind, start, end, value) to every document: identifiers, then revealing terms."""
    found = identifiers(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_distinct(F.regexp_extract_all(apart(text, "found"), F.lit(WORD), F.lit(0)))
    seen = save(found.select("doc_id", F.xxhash64("text").alias("print"), "found", words.alias("words")), "words")
    terms = save(revealing(seen), "revealing").withColumnsRenamed({"doc_id": "_id", "print": "_print", "puts": "_puts"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_print"))
    put = lambda word: F.try_element_at("_puts", word)
    placed = F.transform(matches(apart(text, "found"), WORD, keep=lambda word: put(word).isNotNull()), lambda m: F.struct(
        F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"), put(m["value"]).alias("value")))
    return (found.join(terms, same, "left")
            .withColumn("spans", F.when(F.col("_puts").isNull(), F.col("found")).otherwise(F.concat("found", placed)))
            .drop("found", "_id", "_print", "_puts"))


def masked(text: Column, spans: Column) -> Column:
    """Replace each span by its placeholder; where spans overlap, the one that starts first is named."""
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"),
        F.when(s["kind"] == "term", s["value"]).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("put"))))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = text.substr(acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], -s["back"]).alias("at"),
                        F.when(fresh, F.array_append(acc["out"], F.concat(gap, s["put"]))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(placed, start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), text.substr(acc["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked; ``n_chars`` follows the new text."""
    boxed = with_spans(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text"))
    text = F.when(F.size("spans") > 0, masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    out = boxed.select("_row.*", text.alias("_new"))
    new = {"text": F.col("_new")} | ({"n_chars": F.length("_new").cast("long")} if "n_chars" in docs.columns else {})
    return out.withColumns(new).select(*docs.columns)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the personal data in every document, with a digest of the direct identifiers."""
    docs = with_spans(read(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    direct = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return docs.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(listed(direct).cast("binary"), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"), count("term"))
