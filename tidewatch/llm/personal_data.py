"""Personal data in texts: patterns propose spans, checks confirm them, context words adjust their score.

Everything is built-in SQL functions.  For each kind of data the text is cut
at the pattern's matches, which gives the matches, the text around each and,
by running totals of lengths, their positions in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import table_path


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a cheap test that every text with a match passes; ``valid``
    an SQL condition on a match ``m``; ``score`` the confidence of a valid
    match, to which ``CONTEXT_BONUS`` is added when the pattern ``context``
    is found within ``CONTEXT_CHARS`` before it.  Matches below
    ``MIN_SCORE`` are not reported.
    """

    name: str
    pattern: str
    needs: str
    valid: str
    score: float
    context: str


CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "AX DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
"""The length of a bank account number without spaces, and the country codes that prescribe it."""
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, codes in IBAN_LENGTHS.items())

# Possessive quantifiers and look-behinds keep matching linear on long runs of
# digits or letters; the matches are those of the plain patterns.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "contains(text, '@')", "true", 0.9, r"mail|contact|write|@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"text RLIKE '[0-9]\\.[0-9]'",
         r"forall(split(m, '\\.'), p -> coalesce(try_cast(p AS DECIMAL(38, 0)) <= 255, length(ltrim('0', p)) = 0))",
         0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++", "text RLIKE '[0-9][ -]?[0-9]'",
         "length(regexp_replace(m, '[ -]', '')) BETWEEN 13 AND 19 AND luhn_check(regexp_replace(m, '[ -]', ''))",
         0.7, r"card|visa|master|amex|credit|debit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "contains(text, '+')",
         "length(regexp_replace(m, '[^0-9]', '')) BETWEEN 9 AND 15", 0.6, r"phone|tel|call|mobile|fax|whatsapp"),
)
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
         "text RLIKE '[A-Z]{2}[0-9]{2} ?[A-Z0-9]'",
         "aggregate(split(concat(substring(replace(m, ' ', ''), 5), left(m, 4)), ''), 0, "
         "(a, c) -> if(c BETWEEN '0' AND '9', a * 10 + ascii(c) - 48, if(c = '', a, a * 100 + ascii(c) - 55)) % 97) = 1",
         0.8, r"iban|account|bank|konto"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "text RLIKE '[0-9]-[0-9]{2}-[0-9]'",
         "left(m, 3) NOT IN ('000', '666') AND left(m, 1) <> '9'", 0.3, r"\bssn\b|social security|tax.?id|national id"),
)
ALL_KINDS = BASE_KINDS + MORE_KINDS

SPAN_TYPE = "array<struct<kind: string, start: int, end: int, value: string, score: double>>"
_CHUNK = 256


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _running(array: str) -> str:
    """Running totals of a short array."""
    return (f"aggregate({array}, CAST(array() AS ARRAY<INT>), "
            "(acc, x) -> concat(acc, array(x + coalesce(get(acc, size(acc) - 1), 0))))")


def running_totals(df: DataFrame, column: str) -> DataFrame:
    """Replace an array of integers by its running totals, in chunks, so that long arrays stay cheap."""
    chunks = (f"transform(sequence(0, (size({column}) - 1) DIV {_CHUNK}), "
              f"k -> {_running(f'slice({column}, k * {_CHUNK} + 1, {_CHUNK})')})")
    df = df.withColumn("_chunks", F.expr(f"if(size({column}) = 0, CAST(array() AS ARRAY<ARRAY<INT>>), {chunks})"))
    df = df.withColumn("_before", F.expr(_running("transform(_chunks, t -> get(t, size(t) - 1))")))
    return df.withColumn(column, F.expr(
        "flatten(transform(_chunks, (t, k) -> transform(t, x -> x + if(k = 0, 0, get(_before, k - 1)))))"
    )).drop("_chunks", "_before")


def _with_spans(df: DataFrame, kind: Kind) -> DataFrame:
    """Add the spans of one kind to ``df (text, ...)`` as a column named for it."""
    pattern = _literal(kind.pattern)
    df = df.withColumn("_found", F.expr(f"if({kind.needs}, regexp_extract_all(text, {pattern}, 0), array())"))
    df = df.withColumn("_gaps", F.expr(f"if(size(_found) > 0, split(text, {pattern}, -1), array())"))
    df = df.withColumn("_starts", F.expr(
        "transform(_found, (m, i) -> char_length(_gaps[i]) + if(i = 0, 0, char_length(_found[i - 1])))"))
    df = running_totals(df, "_starts")
    near = f"lower(right(_gaps[i], {CONTEXT_CHARS})) RLIKE {_literal(kind.context)}"
    df = df.withColumn(kind.name, F.expr(
        f"filter(transform(_found, (m, i) -> if({kind.valid}, named_struct('kind', '{kind.name}', 'start', _starts[i], "
        f"'end', _starts[i] + char_length(m), 'value', m, "
        f"'score', CAST(least({kind.score} + if({near}, {CONTEXT_BONUS}, 0), 1) AS DOUBLE)), NULL)), "
        f"s -> s IS NOT NULL AND s.score >= {MIN_SCORE})").cast(SPAN_TYPE))
    return df.drop("_found", "_gaps", "_starts")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs (doc_id, text)``.

    ``spans`` is an array of ``(kind, start, end, value, score)`` ordered by
    kind as listed in ``ALL_KINDS``, then by position; ``start`` and ``end``
    count code points, the end being exclusive.  A null or empty text has no
    spans.  Repeated rows and null ids are kept; other columns are ignored.
    """
    df = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for kind in ALL_KINDS:
        df = _with_spans(df, kind)
    return df.select("doc_id", F.concat(*[F.col(k.name) for k in ALL_KINDS]).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each item of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Kinds are masked one after another, so an item that overlaps an earlier
    one is masked once.  All other columns and rows stay; a null text stays
    null.
    """
    others = [c for c in docs.columns if c != "text"]
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row") if others else F.lit(None).alias("_row"), "text")
    for kind in sorted(ALL_KINDS, key=lambda k: ("email", "iban", "card", "national_id", "ip", "phone").index(k.name)):
        pattern = _literal(kind.pattern)
        near = f"lower(right(g, {CONTEXT_CHARS})) RLIKE {_literal(kind.context)}"
        df = df.withColumn("_found", F.expr(f"if({kind.needs}, regexp_extract_all(text, {pattern}, 0), array())"))
        sure = "true" if kind.score >= MIN_SCORE else near
        df = df.withColumn("text", F.expr(
            f"if(size(_found) > 0, array_join(transform(split(text, {pattern}, -1), (g, i) -> concat(g, coalesce("
            f"transform(array(get(_found, i)), m -> if(m IS NOT NULL AND {kind.valid} AND {sure}, '<{kind.name.upper()}>', m))[0], ''))), ''), text)")).drop("_found")
    row = [F.col("_row")[c].alias(c) for c in others]
    return df.select(*row, "text").select(*[F.col(f"`{c}`") for c in docs.columns])


def _joined(kinds: tuple[Kind, ...]) -> Column:
    names = ", ".join(f"'{k.name}'" for k in kinds)
    return F.expr(f"array_join(transform(filter(spans, s -> s.kind IN ({names})), "
                  "s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every text of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(table_path(sf_dir, "documents")))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k.name}')) AS BIGINT)").alias(f"n_{k.name}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(BASE_KINDS), 256).alias("base_sha256"),
                        _joined(ALL_KINDS).alias("spans"))
