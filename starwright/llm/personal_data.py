"""Finding personal data with built-in functions only, row by row and without a shuffle.

A regular expression proposes spans, a validator confirms them, and the words around each span move
its score. The patterns use possessive loops and start only where a run of their characters starts,
so that a very long run costs linear time and no stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from starwright.llm.expressions import let, cumulative_sums, with_struct_fields

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3


def passes_luhn(digits: Column) -> Column:
    """Tell whether a non-empty string of digits has a right Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(substr(digits, -place, lit(1))) - ord("0")
        return total + when(place % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(
            2 * digit - 9
        )

    return aggregate(sequence(lit(1), length(digits)), lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Tell whether an IBAN, in capitals and without spaces, has right check digits."""

    def append(remainder: Column, place: Column) -> Column:
        code = F.ascii(substr(account, (place + 3) % length(account) + 1, lit(1)))
        as_digit = remainder * 10 + code - ord("0")
        as_letter = remainder * 100 + code - ord("A") + 10
        return when(code < ord("A"), as_digit).otherwise(as_letter) % 97

    return aggregate(sequence(lit(1), length(account)), lit(0), append) == 1


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card(span: Column) -> Column:
    return let(
        _extract_digits(span),
        lambda d: when(length(d).between(12, 19), passes_luhn(d)).otherwise(False),
    )


def _is_iban(span: Column) -> Column:
    return let(
        translate(span, " ", ""),
        lambda iban: length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_ip(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. A confirmed span starts at ``score``.

    A ``supporting`` word nearby raises the score and an ``opposing`` one lowers it. Spans of an
    ``always_reported`` kind are returned whatever their score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|isbn|tracking|version|build|release"
    always_reported: bool = False


_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: lit(True),
        score=0.7,
        supporting="email|mail|contact|write|courriel|correo",
        always_reported=True,
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        score=0.6,
        supporting="ip|host|server|address|client|login",
        always_reported=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        score=0.7,
        supporting="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        always_reported=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: length(_extract_digits(span)).between(9, 15),
        score=0.6,
        supporting=_PHONE_WORDS,
        always_reported=True,
    ),
    Recogniser(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        score=0.8,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        lambda span: ~_extract_digits(span).rlike("^(000|666|9)|^...00|0000$"),
        score=0.3,
        supporting="ssn|social security|taxpayer",
    ),
    Recogniser(
        "local_number",
        r"[(0-9](?<![\w+.-].)(?<![0-9] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        lambda span: length(_extract_digits(span)).between(9, 12),
        score=0.3,
        supporting=_PHONE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` ordered by start and then by kind.

    Positions count code points from 0, and ``end`` is exclusive. Spans of one kind never overlap,
    and a proposal that fails its validator is not retried in parts.

    Each row is searched whole and on its own, so repeated rows and null ids get their results like
    any others, and an empty table stays empty. A null or empty text has no spans. Other columns are
    kept, except one named ``spans``.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    found = concat(
        *(
            _find_spans(text, each, order, min_score)
            for order, each in enumerate(recognisers)
        )
    )
    spans = transform(
        sort_array(found),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )
    return with_struct_fields(docs, struct(spans.alias("spans")), ["spans"])


def _find_spans(
    text: Column, recogniser: Recogniser, order: int, min_score: float
) -> Column:
    """Locate the matches by adding up their lengths and those of the gaps between them."""

    def locate(matches: Column, gaps: Column) -> Column:
        def span(end: Column, i: Column) -> Column:
            fields = struct(
                (end - length(matches[i])).alias("start"),
                lit(order).alias("order"),
                lit(recogniser.kind).alias("kind"),
                end.alias("end"),
                _score_with_context(
                    recogniser, before=gaps[i], after=gaps[i + 1]
                ).alias("score"),
            )
            return when(recogniser.confirms(matches[i]), fields)

        ends = cumulative_sums(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        lowest = 0.0 if recogniser.always_reported else min_score
        return F.filter(
            transform(ends, span), lambda confirmed: confirmed["score"] >= lowest
        )

    def if_any(matches: Column) -> Column:
        located = let(
            split(text, recogniser.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(size(matches) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), if_any)


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    """Weigh the words near a span, up to the neighbouring proposals of the same kind."""
    reach = lit(CONTEXT_CHARACTERS)
    nearby = concat_ws(" ", right(before, reach), left(after, reach))

    def mentions(words: str) -> Column:
        return nearby.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    balance = mentions(recogniser.supporting) - mentions(recogniser.opposing)
    score = recogniser.score + CONTEXT_WEIGHT * balance
    return F.round(greatest(lit(0.0), least(lit(1.0), score)), 4)
