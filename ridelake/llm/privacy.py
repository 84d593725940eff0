"""Information-theoretic sanitisation: mask personal data, and the terms beside it that would reveal it.

Personal data in known formats is protected everywhere. A reader may still
infer it from any other term of the text. How much a term tells about a protected
value is their pointwise mutual information, estimated from how often they
occur together in the corpus. At most it is the information of the value
itself, when the term occurs nowhere else. A term that discloses more than
DISCLOSURE of that is generalised, by masking its digits, if this is enough;
else it is removed.

All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.spans import let, masked, places
from ridelake.llm.tables import lookup
from ridelake.workspace import stored

#: What personal data looks like. A look-behind lets a match start only where a run starts, which keeps long runs
#: from being tried again from each character. Repeated parts never give back what they took.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Different texts in which a value and a term must stand together before anything is inferred from it.
MIN_TEXTS = 3
#: Largest share of a value's information that a term may give away.
DISCLOSURE = 0.8
WORD = r"[0-9A-Za-z[^\x00-\x7F]]++"
#: A word that personal data, hidden by the character 1, does not cut.
UNCUT_WORD = rf"(?<![\x010-9A-Za-z[^\x00-\x7F]]){WORD}(?!\x01)"

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, general: string>>"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
#: Whether the last of up to 19 digits is the check digit of the others.
_LUHN = (
    "aggregate(sequence(1, length(digits)), 0, (total, i) -> total + "
    + let("digit", "int(substring(reverse(digits), i, 1)) * (2 - i % 2)", "digit - CASE WHEN digit > 9 THEN 9 ELSE 0 END")
    + ") % 10 = 0"
)
#: What a match of a format's pattern (``value``) must fulfil to be what it looks like.
_VALID = {
    "email": "true",
    "ip": r"forall(split(value, r'\.'), x -> length(ltrim('0', x)) < 4 AND int(right(x, 3)) <= 255)",
    "card": let("digits", _DIGITS, f"CASE WHEN length(digits) BETWEEN 16 AND 19 THEN {_LUHN} ELSE false END"),
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}


def personal_data(text: str) -> str:
    """SQL of the personal data in a text, by kind and then by place: an array of kind, start, end (exclusive) and value."""

    def found(kind: str, pattern: str) -> str:
        valid = f"filter({places(text, pattern)}, spot -> {let('value', 'spot.value', _VALID[kind])})"
        return f"transform({valid}, s -> named_struct('kind', '{kind}', 'start', s.start, 'end', s.end, 'value', s.value))"

    return f"concat({', '.join(found(kind, pattern) for kind, pattern in FORMATS.items())})"


def _hidden(text: str, spans: str, by: str = "'*'") -> str:
    """SQL of the text with every span masked: by its general form if it has one, else by asterisks or what ``by`` says.

    Places stay the same. Kinds may overlap, so they are masked one after the other.
    """
    mask = f"coalesce(span.general, repeat({by}, int(span.end - span.start)))"
    return reduce(lambda text, kind: masked(text, f"filter({spans}, s -> s.kind = '{kind}')", mask), [*FORMATS, TERM], text)


def general_form(word: str) -> str:
    """SQL of a word with its digits masked, which says what kind of term it is but not which."""
    return f"translate({word}, '0123456789', '##########')"


def _forms(text: str, word: str) -> str:
    """SQL of the different words of a text, in small letters, and of their general forms."""
    own = f"array_distinct(transform(regexp_extract_all({text}, r'{word}', 0), w -> lower(w)))"
    return let("own", own, f"array_union(own, transform(filter(own, w -> w RLIKE '[0-9]'), w -> {general_form('w')}))")


def _same_texts() -> Column:
    """Aggregate that is equal for values, or for terms, that occur in the same texts."""
    return F.struct(F.count(F.lit(1)).alias("texts"), F.bit_xor("text_hash").alias("a"), F.bit_xor(F.xxhash64("text_hash")).alias("b"))


def disclosing_terms(texts: DataFrame, found: DataFrame, min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """The terms of each text that give away a protected value in it: text_hash and terms, an array of spans.

    ``texts`` has text and text_hash; ``found`` (stored) has the text_hash, spans
    and different values of each text with personal data. Every word of these
    texts is judged, however far from the value. Copies of a text count once.

    Values that occur in the same texts are judged as one, and so are terms:
    they have the same figures.
    """
    mentions = found.select("text_hash", F.explode("values").alias("value"))
    values = mentions.groupBy("value").agg(_same_texts().alias("secret")).where(F.col("secret.texts") >= min_texts)
    values = stored(values, "repeated-values")
    secrets = stored(mentions.join(lookup(values), "value").select("text_hash", "secret").distinct(), "texts-of-values")

    asked = stored(found.select("text_hash", "spans").join(secrets.select("text_hash").distinct(), "text_hash"), "texts-to-judge")
    shown = _hidden(r"translate(text, '\u0001', ' ')", "spans", r"'\u0001'")
    shown = texts.join(lookup(asked, weight=F.size("spans")), "text_hash").select("text_hash", F.expr(shown).alias("shown"))
    shown = stored(shown.groupBy("text_hash").agg(F.first("shown").alias("shown")), "texts-without-values")
    forms = shown.select("text_hash", F.explode(F.expr(_forms("shown", UNCUT_WORD))).alias("form"))
    terms = forms.groupBy("form").agg(_same_texts().alias("term")).where(F.col("term.texts") >= min_texts)

    # In how many texts each term occurs at all. The copies of a text share its count of one.
    copies = stored(texts.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies")), "copies-of-texts")
    total = float(copies.count())
    every = texts.join(lookup(stored(copies.where("copies > 1"), "repeated-texts")), "text_hash", "left")
    every = every.select((1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(F.expr(_forms("text", WORD))).alias("form"))
    every = every.groupBy("form").agg(F.round(F.sum("share")).alias("form_texts"))
    def told(value_texts: Column, both: Column) -> Column:
        """Whether a term that shares ``both`` texts with a value tells too much of it."""
        information = F.log2(total / value_texts)
        mutual = F.log2(both * total / (value_texts * F.col("term.anywhere")))
        return (information > 0) & (mutual >= disclosure * information)

    # A term tells most of a value that stands in the same texts. Most are too common to tell much even then.
    anywhere = F.greatest("form_texts", "term.texts").alias("anywhere")
    terms = terms.join(every, "form", "left").select("form", F.struct("term.*", anywhere).alias("term"))
    terms = stored(terms.where(told(F.col("term.texts"), F.col("term.texts"))), "telling-terms")
    terms = stored(forms.join(lookup(terms), "form").select("text_hash", "form", "term"), "terms-of-texts")

    together = secrets.join(terms.select("text_hash", "term").distinct(), "text_hash")
    together = together.where(told(F.col("secret.texts"), F.least("secret.texts", "term.texts")))
    together = together.groupBy("secret", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_texts)
    together = stored(together.where(told(F.col("secret.texts"), F.col("both"))).select("secret", "term"), "disclosing-terms")
    in_text = secrets.join(lookup(together), "secret").select("text_hash", "term").distinct()
    in_text = stored(terms.join(in_text, ["text_hash", "term"]).select("text_hash", "form"), "disclosing-terms-of-texts")

    words = f"transform({places('shown', UNCUT_WORD)}, w -> named_struct('start', w.start, 'end', w.end, 'form', lower(w.value)))"
    words = shown.join(in_text.select("text_hash").distinct(), "text_hash").select("text_hash", F.inline(F.expr(words)))
    words = words.join(in_text, ["text_hash", "form"]).withColumn("general", F.expr(general_form("form")))
    # The general form is left of a word unless it says too much as well.
    too_much = in_text.select("text_hash", F.col("form").alias("general"), F.lit(True).alias("too_much"))
    words = words.join(too_much, ["text_hash", "general"], "left")
    general = F.when(F.col("too_much").isNull(), F.col("general")).alias("general")
    spans = words.select("text_hash", F.struct(F.lit(TERM).alias("kind"), "start", "end", general).alias("term"))
    return spans.groupBy("text_hash").agg(F.array_sort(F.collect_list("term")).alias("terms"))


def find_personal_data(docs: DataFrame, min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """Every document with its personal data and the terms that disclose it, and its text without either.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    spans (kind, start, end and general, by kind and place; offsets in code
    points) and clean_text, in which every span is masked at its full length.
    Null texts count as empty. Texts without personal data stay as they are.
    Repeated rows get the same result, and count once as evidence. An empty
    table gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = rows.withColumn("found", F.expr(personal_data("text"))).where(F.size("found") > 0)
    spans = f"CAST(transform(found, s -> struct(s.kind, s.start, s.end, NULL)) AS {_SPANS})"
    found = found.select("text_hash", F.expr(spans).alias("spans"), F.array_distinct("found.value").alias("values"))
    found = stored(found.groupBy("text_hash").agg(F.first("spans").alias("spans"), F.first("values").alias("values")), "personal-data")

    terms = disclosing_terms(rows, found, min_texts, disclosure)
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))
    found = stored(found.join(terms, "text_hash", "left").select("text_hash", spans.alias("spans")), "all-spans")
    joined = rows.join(lookup(found, weight=F.size("spans")), "text_hash", "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))
    return joined.select("doc_id", "spans", F.expr(_hidden("text", "spans")).alias("clean_text"))
